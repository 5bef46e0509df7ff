"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The leaves of a group (a source, say) are hashed in runs until one digest is left,
the digests of all groups likewise.  A level is a pivot: conditional aggregates
spread the children of a node into one column for each slot.  All columns together
give the node's digest, all but the own one the siblings of a child.  A row with
its siblings leads to the root again, so a single row can be checked without the
rest.

Places of rows come from ranges of the sort order, so no task sorts more than its
range, however many rows a group has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.session import written
from quiver.sources.tables import read_table

FANOUT = 3
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*inputs: Column) -> Column:
    """SHA-256 of all inputs in a row, as lowercase hex."""
    return F.sha2(F.concat(*inputs), 256)


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, ``-`` for null."""
    return digest(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                    for text in (column.cast("string") for column in columns)])


def with_place(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, from 0 in each ``group`` by ``order``, and the group's ``size``."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = written(rows.repartitionByRange(partitions, group, *order).withColumn(
        "range", F.spark_partition_id()), "ranges")
    counts = ranges.groupBy(group, "range").agg(F.count("*").alias("n"))
    # at most one row for each range beyond the number of groups
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy(group)).alias("size"))
    within = F.row_number().over(Window.partitionBy("range", group).orderBy(*order)) - 1
    return ranges.withColumn("within", within).join(counts, [group, "range"]).withColumn(
        "place", F.col("within") + F.col("before")).drop("range", "within", "before")


def levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The levels above ``nodes(tree, place, size, digest)``, lowest first, each written.

    A level has the same columns, ``place`` counting its own nodes, and the
    children of each node in ``child0``, ``child1``, ...  Trees that are down to
    one node take no part in the next level.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    found = []
    while largest > 1:
        slots = [F.coalesce(F.max(F.when(F.col("place") % fanout == slot, F.col("digest"))), F.lit("")).alias(
            f"child{slot}") for slot in range(fanout)]
        nodes = written(nodes.where("size > 1").groupBy(
            "tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("size") / fanout).alias("size")).agg(
            *slots).withColumn("digest", digest(*[F.col(f"child{slot}") for slot in range(fanout)])), "tree-level")
        found.append(nodes)
        largest = math.ceil(largest / fanout)
    return found


def with_proofs(nodes: DataFrame, above: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with ``proof``: for each level up to the root, the siblings left and right of the path.

    ``tops(tree, proof, ...)`` has the rest of the way from the top of each tree,
    and columns that all nodes of the tree get.
    """
    shared = [c for c in tops.columns if c not in ("tree", "proof")]

    def others(slots: range) -> Column:
        return F.concat(F.lit(""), *[F.col(f"child{slot}") for slot in slots])

    siblings = F.array(*[F.struct(others(range(slot)).alias("left"), others(range(slot + 1, fanout)).alias("right"))
                         for slot in range(fanout)])
    parents = None
    for level in reversed([nodes, *above]):
        found = level.where("size = 1").join(tops, "tree")
        if parents is not None:
            ways = parents.select(F.col("tree").alias("in"), F.col("place").alias("parent"),
                                  F.col("proof").alias("rest"), siblings.alias("siblings"), *shared)
            below = level.where("size > 1").join(ways, (F.col("tree") == F.col("in")) & (
                F.floor(F.col("place") / fanout) == F.col("parent")))
            own = F.get("siblings", (F.col("place") % fanout).cast("int"))
            found = found.unionByName(below.withColumn("proof", F.concat(F.array(own), "rest")).select(*found.columns))
        parents = found
    return parents


def manifest(leaves: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``leaves(tree, key, leaf, ...)`` with ``subroot``, ``root`` and ``proof``.

    The leaves of a tree are in order of ``key``, the trees in order of their
    names, a null name first.  Every ``fanout`` neighbours become their digest
    until one is left, the tree's ``subroot``; subroots become the ``root`` alike.
    ``proof`` lists the siblings met on the way there, see :func:`folded`.
    Rows with equal keys are in order of their digests, null keys first.  An
    empty table stays empty.  Input columns named like a result are replaced.
    """
    given = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    # names that keep their order and are never null
    name = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit(""))
    rows = leaves.select(name.alias("tree"), F.col("key").alias("key"), F.col("leaf").alias("digest"),
                         F.struct(*given).alias("row"))
    rows = written(with_place(rows, "tree", "key", "digest"), "leaves")
    above = levels(rows.select("tree", "place", "size", "digest"), fanout)
    tops = rows.where("size = 1").select("tree", "digest")
    for level in above:
        tops = tops.unionByName(level.where("size = 1").select("tree", "digest"))
    trees = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    trees = written(with_place(trees, "tree", "name"), "trees")
    crown = levels(trees.select("tree", "place", "size", "digest"), fanout)
    root = (crown[-1] if crown else trees).select(
        "tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    roots = with_proofs(trees, crown, root, fanout).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    found = with_proofs(rows, above, written(roots, "roots"), fanout)
    return found.select(*[F.col("row")[c].alias(c) for c in given], "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda done, step: digest(step["left"], done, step["right"]))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of ``documents`` by source, and what a check of each row says.

    To show that checks tell changed rows, half of the documents are checked with
    their line ends deleted; those that have any don't lead to the root.
    """
    docs = read_table(spark, folder, "documents").select(*DOCUMENT)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("key"), row_digest(*map(F.col, DOCUMENT)).alias("leaf"),
                         row_digest(*map(F.col, DOCUMENT[:-1]), changed).alias("seen"))
    found = manifest(leaves).withColumn("folded_root", folded(F.col("seen"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return found.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
