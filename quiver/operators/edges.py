"""Row-level edge operators: caps, reversal, de-duplication, role union."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cap_ids(edges: DataFrame, max_id: int) -> DataFrame:
    """Induced subgraph: edges whose both ends are strictly below ``max_id``.

    Plain predicates, so they are pushed into the Parquet scan.
    """
    return edges.where((F.col("src") < F.lit(max_id)) & (F.col("dst") < F.lit(max_id)))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the ends of every edge; a narrow projection."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per ordered pair; self-loops kept, direction kept."""
    return edges.select("src", "dst").dropDuplicates(["src", "dst"])


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Collapse the edge bag to ``(src, dst, w)``: each ordered pair with its row count.

    A partial aggregate runs before the shuffle, so repeated rows are
    collapsed where they are read and a pair repeated millions of times costs
    one shuffled row per task.
    """
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def tagged_union(**frames: DataFrame) -> DataFrame:
    """UNION ALL of same-shaped frames, each row tagged with its keyword name."""
    tagged = [df.withColumn("tag", F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def vertex_roles(edges: DataFrame) -> DataFrame:
    """Both endpoint roles of every edge: ``(src, 'out')`` and ``(dst, 'in')``.

    One scan generates both rows (no second read of the edges); duplicates are
    kept, so the count of ``'in'`` rows of an id is its in-degree.
    """
    roles = F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit("out").alias("tag")),
        F.struct(F.col("dst").alias("id"), F.lit("in").alias("tag"))))
    return edges.select(roles)


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``(a < b)`` of distinct accounts that follow each other.

    Every edge is keyed by its unordered pair and the two directions are
    counted in one aggregation; no self-join, so a hub's many edges never meet
    each other.
    """
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    pairs = (edges.where(F.col("src") != F.col("dst"))
             .groupBy(lo.alias("a"), hi.alias("b"))
             .agg(F.max(F.col("src") < F.col("dst")).alias("fwd"),
                  F.max(F.col("src") > F.col("dst")).alias("bwd")))
    return pairs.where(F.col("fwd") & F.col("bwd")).select("a", "b")


def reciprocity(edges: DataFrame) -> DataFrame:
    """``(id, follows, followed_back)`` for every account that follows someone else.

    ``follows`` counts the distinct other accounts it follows and
    ``followed_back`` how many of them follow it too.  Each edge is keyed by
    its unordered pair, so both directions meet in one aggregation and no
    self-join over a hub's edges is needed; per-account totals are then a
    partial-aggregated sum.
    """
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    pairs = (edges.where(F.col("src") != F.col("dst"))
             .groupBy(lo.alias("lo"), hi.alias("hi"))
             .agg(F.max(F.col("src") < F.col("dst")).alias("fwd"),
                  F.max(F.col("src") > F.col("dst")).alias("bwd")))
    both = F.col("fwd") & F.col("bwd")
    sides = pairs.select(F.inline(F.array(
        F.struct(F.col("lo").alias("id"), F.col("fwd").alias("out"), both.alias("mutual")),
        F.struct(F.col("hi").alias("id"), F.col("bwd").alias("out"), both.alias("mutual")))))
    return (sides.where(F.col("out"))
                 .groupBy("id")
                 .agg(F.count(F.lit(1)).alias("follows"),
                      F.count(F.when(F.col("mutual"), 1)).alias("followed_back")))
