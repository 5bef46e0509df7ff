"""Manifests against a tree built by hand, and proofs that tell changed rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from quiver.llm import manifest

# made-up rows: null, empty and long texts, a source without a name, one with a single row
ROWS = ([(i, "big", None if i % 5 == 0 else "en", i, f"line {i}\nnext é") for i in range(23)]
        + [(100, None, "en", 1, "a\nb"), (101, None, "en", None, None), (102, None, None, 0, "")]
        + [(200, "", "de", 3, "x" * 5000), (201, "one", "de", 1, "\n")])
SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"


def sha(*inputs):
    return hashlib.sha256("".join(inputs).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def grown(nodes):
    """The top digest, and for each node the siblings left and right on its way there."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    ways[i].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [sha(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], ways


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(r for r in rows if r[1] == s) for s in sources]
    trees = [grown([leaf(r) for r in group]) for group in groups]
    root, ways = grown([top for top, _ in trees])
    for group, (top, own), way in zip(groups, trees, ways):
        for row, siblings in zip(group, own):
            changed = row
            if zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None:
                changed = (*row[:4], row[4].replace("\n", ""))
            seen = leaf(changed)
            for left, right in siblings + way:
                seen = sha(left, seen, right)
            yield (row[0], leaf(row), top, root, sha(*[a + b for a, b in siblings + way]), seen, changed == row)


def test_document_manifest_equals_one_built_by_hand(spark, scratch):
    spark.createDataFrame(ROWS, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = manifest.document_manifest(spark, scratch)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = sorted(map(tuple, got.collect()))
    assert rows == sorted(expected(ROWS))
    assert {row[-1] for row in rows} == {True, False}


@pytest.mark.parametrize("rows", [[], [(1, "s", "a")], [(1, "s", "a"), (1, "s", "a"), (None, "s", "b"), (2, "t", "c")]])
def test_few_repeated_and_missing_rows(spark, rows):
    leaves = spark.createDataFrame(rows, "key BIGINT, tree STRING, root STRING").withColumn(
        "leaf", manifest.row_digest(*map(manifest.F.col, ("key", "tree", "root"))))
    found = manifest.manifest(leaves, fanout=2).withColumn(
        "seen", manifest.folded(manifest.F.col("leaf"), manifest.F.col("proof"))).collect()
    assert len(found) == len(rows)
    assert len({row["root"] for row in found}) == min(1, len(rows))
    assert all(row["seen"] == row["root"] for row in found)


def test_rows_have_the_same_root_in_any_order(spark):
    leaves = spark.range(200).selectExpr("id as key", "if(id < 150, 'hot', cast(id % 7 as string)) as tree",
                                         "sha2(cast(id as string), 256) as leaf")
    roots = {manifest.manifest(some).select("root").distinct().collect()[0][0]
             for some in (leaves, leaves.orderBy(manifest.F.desc("key")).repartition(13))}
    assert len(roots) == 1
