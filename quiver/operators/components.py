"""Connected components of a large undirected graph.

Alternating star contraction (Kiveris et al., SoCC 2014): every round ties the
larger neighbours of a vertex to its smallest neighbour, until each component
is a star around its smallest id.  Rounds grow with the logarithm of the
component size, and no component is ever gathered in one task: minima are
aggregated before the shuffle, and those of vertices with very many neighbours
are broadcast, so their edges stay where they are.  The edges of each round are
written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.skew import DEFAULT_HOT_ROWS, attach_by_key, hot_key_rows
from quiver.session import written


def _tie(edges: DataFrame, hot_rows: int | None) -> DataFrame:
    """Tie the ends ``b`` of all edges ``(a, b)`` of a vertex ``a`` to its least neighbour.

    Vertices with more than ``hot_rows`` edges are looked for unless it is None.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).select(
        F.col("a").alias("c"), F.least("a", "m").alias("m"), "n")
    hot = hot_key_rows(least, "n", hot_rows)[0] if hot_rows else []
    return attach_by_key(edges, least, "a", "c", hot).select("a", "b", "m")


def components(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges(a, b)`` that has a neighbour.

    The component is the smallest id in it.  Loops, repeated edges and edges
    with a null end don't matter.
    """
    now, last = written(edges.select("a", "b").where("a <> b"), "components"), None
    count = now.count()
    while True:
        both = now.union(now.select("b", "a"))
        # no vertex can have more edges than there are
        split = hot_rows if 2 * count >= hot_rows else None
        large = _tie(both, split).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = _tie(large.where("a > b"), split)
        small = down.select("a", F.col("m").alias("b")).union(
            down.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        now = written(small.distinct(), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        last, count = state, state[0]
