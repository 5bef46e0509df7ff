"""Vector codes against rounds that compare every part with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from quiver.llm import codes

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def plain(rows, parts, entries, rounds):
    """Ids, codes, errors and codebooks by full comparisons."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: r[0])
    x = np.floor(np.float32([r[1] for r in rows]).astype(float) * codes.SCALE).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()

    def nearest():
        far = ((x[:, :, None, :] - books[None]) ** 2).sum(3)
        return far.argmin(2), far.min(2).sum(1)

    for _ in range(rounds):
        entry, _ = nearest()
        for part in range(parts):
            for k in range(books.shape[1]):
                own = x[entry[:, part] == k, part]
                if len(own):
                    books[part, k] = own.sum(0) // len(own)
    return [r[0] for r in rows], *nearest(), books


@pytest.mark.parametrize("grain", [1, 4096])
def test_codes_equal_full_comparisons(spark, scratch, grain):
    """``grain`` 1 puts components on whole steps from -2 to 2, where most distances tie."""
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(size=(300, 16)) * grain).clip(-2 * grain, 2 * grain) / grain
    rows = [(i, v.tolist(), None if i % 4 == 0 else i % 3) for i, v in enumerate(values)]
    rows += [(-1, None, 1), (-2, [None] * 16, 1), (-3, [math.nan] + [0.0] * 15, 1), (-4, [math.inf] + [0.0] * 15, 1)]
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(f"{scratch}/embeddings.parquet")
    ids, entry, error, books = plain(rows, codes.PARTS, codes.ENTRIES, codes.ROUNDS)
    label = {row[0]: row[2] for row in rows}
    of_label = {}
    for i, e in zip(ids, error.tolist()):
        of_label[label[i]] = of_label.get(label[i], 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    want = [(i, "".join(f"{e:02x}" for e in row), wrong, of_label[label[i]], digest)
            for i, row, wrong in zip(ids, entry.tolist(), error.tolist())]
    assert sorted(map(tuple, codes.embedding_codes(spark, scratch).collect())) == want


def test_settled_parts_compare_moved_entries_only(monkeypatch):
    """Equal to a full search, at the cost of the moved entry alone."""
    rng = np.random.default_rng(1)
    parts, book = rng.integers(-3, 4, (400, 2)), rng.integers(-3, 4, (6, 2))
    entry, distance = np.zeros(400, np.int32), np.zeros(400, np.int64)
    codes.assign(parts, book, np.ones(6, bool), entry, distance)
    settled = int((entry != 2).sum())
    book[2] += 1
    compared = []
    counted = codes.distances
    monkeypatch.setattr(codes, "distances", lambda p, e: compared.append(len(p) * len(e)) or counted(p, e))
    codes.assign(parts, book, np.arange(6) == 2, entry, distance)
    assert sum(compared) == settled + 6 * (400 - settled)
    full = counted(parts, book)
    assert (entry == full.argmin(1)).all() and (distance == full.min(1)).all()


def test_odd_tables(spark):
    vectors = [(3, [0.5, 1.0], 9, "x"), (3, [0.5, 1.0], 9, "x"), (None, [2.0, -1.0], None, None), (4, [1.0], 1, "short"),
               (5, [70000.0, 0.0], 1, "far"), (6, [], 1, "empty")]
    table = spark.createDataFrame(vectors, "vec_id BIGINT, embedding ARRAY<DOUBLE>, error INT, row STRING")
    found, books = codes.compress(table, parts=2, rounds=2)
    assert found.columns == ["vec_id", "row", "codes", "error"]
    assert sorted((r["vec_id"] or 0, r["error"]) for r in found.collect()) == [(0, 0), (3, 0), (3, 0)]
    assert books.shape == (2, 3, 1)
    assert codes.compress(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        codes.compress(table, parts=3)
