"""Degree-based aggregates: follower counts, degrees, two-hop path totals.

All of them are hash aggregates with a partial (map-side) step, so a hub's
rows are pre-counted in every task before the shuffle and a key holding a
third of the edges costs one row per task on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follower_counts(edges: DataFrame) -> DataFrame:
    """In-degree ``(id, followers)`` of every account that is followed at least once.

    Repeated edges and self-follows count.
    """
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))


def distinct_follower_counts(edges: DataFrame) -> DataFrame:
    """``(id, followers)`` counting each follower once.

    Repeated pairs are removed by a first aggregation on ``(src, dst)``, which
    spreads a hub's followers over all tasks; the count per account is then a
    second, partial-aggregated step.  No per-key set is ever held in memory.
    """
    pairs = edges.select("src", "dst").dropDuplicates(["src", "dst"])
    return pairs.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree)`` for every account seen on either end.

    Each edge row becomes two tagged rows in the same scan and one aggregation
    sums both sides, so the edges are read and shuffled once.
    """
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")))))
    return ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                  F.sum("o").cast("bigint").alias("out_degree"))


def two_hop_paths_per_account(edges: DataFrame) -> DataFrame:
    """``(id, paths)``: two-hop paths through each account as the middle vertex.

    ``paths = in_degree * out_degree``; only accounts with both sides appear.
    """
    d = degrees(edges)
    return (d.where((F.col("in_degree") > 0) & (F.col("out_degree") > 0))
             .select("id", (F.col("in_degree") * F.col("out_degree")).alias("paths")))


def count_two_hop_paths(edges: DataFrame) -> DataFrame:
    """One row ``(paths)``: the exact number of two-hop paths, without listing them.

    ``sum(in_degree * out_degree)``; 0 on an empty graph.
    """
    d = degrees(edges)
    total = F.sum(F.col("in_degree") * F.col("out_degree"))
    return d.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("paths"))


def follower_count_histogram(edges: DataFrame) -> DataFrame:
    """``(followers, accounts)``: how many accounts have each follower count."""
    counts = follower_counts(edges)
    return counts.groupBy("followers").agg(F.count(F.lit(1)).alias("accounts"))


def top_followed_accounts(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most-followed accounts; ties go to the smaller id.

    Planned as a bounded top-k (``TakeOrderedAndProject``): each task keeps
    its own best ``k`` and only those meet at the end.
    """
    counts = follower_counts(edges)
    return counts.orderBy(F.col("followers").desc(), F.col("id").asc()).limit(k)


def adjacency(edges: DataFrame, direction: str = "in", distinct: bool = True) -> DataFrame:
    """``(id, neighbors)``: the sorted neighbour list of every account.

    ``direction="in"`` groups followers by followed account, ``"out"`` groups
    followed accounts by follower.  With ``distinct`` repeated pairs are
    removed first by a pair-keyed aggregation, so a hub's duplicate follows
    are dropped across all tasks before its list is built; the list itself is
    one output row and therefore lives in one task.
    """
    key, value = ("dst", "src") if direction == "in" else ("src", "dst")
    rows = edges.select(key, value)
    if distinct:
        rows = rows.dropDuplicates([key, value])
    return rows.groupBy(F.col(key).alias("id")).agg(
        F.array_sort(F.collect_list(value)).alias("neighbors"))


def top_two_hop_accounts(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the most two-hop paths through them; ties to the smaller id."""
    per_account = two_hop_paths_per_account(edges)
    return per_account.orderBy(F.col("paths").desc(), F.col("id").asc()).limit(k)
