"""Two-hop paths: listing, closing edges and the replicated-join form.

Listing paths is output-bound (a hub with ``i`` followers and ``o`` followees
yields ``i * o`` paths), so the joins here work on the weighted distinct pairs
of :func:`quiver.operators.edges.weighted_edges` and expand multiplicities
only at the very end.  A middle vertex with many paths through it is
split over several tasks by :func:`quiver.operators.skew.salted_join`, with
as many sub-keys as its path count needs.
Counting paths never needs this: see :func:`quiver.operators.degrees.count_two_hop_paths`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.edges import weighted_edges
from quiver.operators.skew import DEFAULT_HOT_OUTPUT, DEFAULT_HOT_ROWS, expand_multiplicity, grid_join, grid_plan

# an edge table at most this long may be replicated to every task
DEFAULT_MAX_BROADCAST_ROWS = 5_000_000


def broadcast_fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; stops counting past the bound.

    Meant for scans and narrow plans, where the limit ends the count early.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def weighted_two_hop(edges: DataFrame, strategy: str = "shuffle",
                     hot_rows: int = DEFAULT_HOT_ROWS,
                     max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                     hot_output: int = DEFAULT_HOT_OUTPUT) -> DataFrame:
    """Distinct two-hop paths ``(src, mid, dst, m)`` with ``m`` = number of edge-row pairs.

    ``strategy="broadcast"`` replicates the second edge table to every task
    when the edges have at most ``max_broadcast_rows`` rows (which bounds the
    distinct pairs), and falls back to the shuffle join otherwise.
    """
    w = weighted_edges(edges)
    first = w.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("w").alias("w1"))
    second = w.select(F.col("src").alias("b2"), F.col("dst").alias("c"), F.col("w").alias("w2"))
    if strategy == "broadcast" and broadcast_fits(edges, max_broadcast_rows):
        joined = first.join(F.broadcast(second), F.col("b") == F.col("b2"))
    else:
        plan = grid_plan(first, second, "b", "b2", hot_rows, hot_output)
        joined = grid_join(first, second, "b", "b2", plan, ["a"], ["c"])
    return joined.select(F.col("a").alias("src"), F.col("b").alias("mid"), F.col("c").alias("dst"),
                         (F.col("w1") * F.col("w2")).alias("m"))


def two_hop_paths(edges: DataFrame, round_trips: bool = True, strategy: str = "shuffle",
                  hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every two-hop path ``(src, mid, dst)``, once per pair of edge rows.

    With ``round_trips=False`` paths whose ends are equal are left out.
    """
    paths = weighted_two_hop(edges, strategy=strategy, hot_rows=hot_rows)
    if not round_trips:
        paths = paths.where(F.col("src") != F.col("dst"))
    return expand_multiplicity(paths, "m")


def needed_closing_edges(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """For every path ``a->b->c`` with ``a <> c``, the edge ``(c, a)`` that would close it.

    One row per path, whether or not the closing edge exists.
    """
    paths = weighted_two_hop(edges, hot_rows=hot_rows).where(F.col("src") != F.col("dst"))
    closing = paths.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "m")
    return expand_multiplicity(closing, "m")


def closing_total_from_paths(closing: DataFrame, edges: DataFrame) -> DataFrame:
    """One row ``(triangles)`` from listed closing edges, the reduce-side way.

    Needed closing edges and edge rows are each counted per pair, the two
    counts are joined on the pair and ``floor(sum(n_edges * n_paths) / 3)`` is
    returned.  Both sides are aggregated before the join, so no pair is
    shuffled more than once per task.
    """
    need = closing.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_paths"))
    have = weighted_edges(edges).withColumnRenamed("w", "n_edges")
    joined = need.join(have, ["src", "dst"])
    total = F.coalesce(F.sum(F.col("n_edges") * F.col("n_paths")), F.lit(0)).cast("bigint")
    return joined.agg(total.alias("_c")).select(F.expr("_c div 3").alias("triangles"))
