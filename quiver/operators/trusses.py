"""Truss numbers: how tightly knit the closest group is that a link belongs to.

A link's truss number is k when it lies in a set of links of which each has k - 2
triangles within the set, and in none for a greater k.  Every link starts with all its
triangles as an estimate.  A triangle counts for a link only as much as the lesser
estimate of its two other links, so the estimate falls to the greatest h for which h
triangles count h or more.  Estimates only fall, and where they come to rest they are
right (Sariyuce, Seshadhri and Pinar, "Local algorithms for hierarchical dense subgraph
discovery", VLDB 2018).

Triangles are listed once and carry the estimates of their links.  Two things keep the
steps small.  A link in a triangle can't fall below 1, so triangles with a link at 1 lift
no other link above 1 and are left out; in a follow graph those are most.  And a link is
looked at again only after one of its triangles has come to count less for it.

The triangles of a link are counted by value before they are shuffled, so a link in very
many triangles has a row for each value and no more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.operators.skew import DEFAULT_HOT_ROWS
from quiver.operators.triangles import triangle_parts
from quiver.session import written

# the links of a triangle (a, x, y), each with the column of its estimate
SIDES = {"ax": ("a", "x"), "ay": ("a", "y"), "xy": ("x", "y")}


def _corners(triangles: DataFrame) -> DataFrame:
    """``(a, b, value, worth, was)`` for each link of each triangle: its estimate, and what the triangle
    counts for it now and counted for it one step before."""
    def corner(side: str):
        others = [other for other in SIDES if other != side]
        return F.struct(F.col(SIDES[side][0]).alias("a"), F.col(SIDES[side][1]).alias("b"), F.col(side).alias("value"),
                        F.least(*SIDES).alias("worth"), F.least(side, *[f"old_{other}" for other in others]).alias("was"))
    return triangles.select(F.inline(F.array(*map(corner, SIDES))))


def _fallen(corners: DataFrame, links: DataFrame) -> DataFrame:
    """New estimates ``(a, b, value)`` of ``links(a, b, value)`` where they are less than before.

    ``corners`` are theirs in all triangles that count more than 1.
    """
    # a link may have no such triangle left
    worths = corners.select("a", "b", "value", "worth").union(links.select("a", "b", "value", F.lit(1).cast("bigint")))
    counts = worths.groupBy("a", "b", "value", "worth").agg(F.count("*").alias("n"))
    from_top = Window.partitionBy("a", "b").orderBy(F.desc("worth"))
    return counts.withColumn("n", F.sum("n").over(from_top)).groupBy("a", "b").agg(
        F.max("value").alias("old"), F.max(F.least("n", "worth")).alias("value")).where("value < old").drop("old")


def _updated(triangles: DataFrame, fallen: DataFrame) -> DataFrame:
    """``triangles`` with the estimates of ``fallen``, and those of before as ``old_...``."""
    triangles = triangles.select("a", "x", "y", *[F.col(side).alias(f"old_{side}") for side in SIDES])
    for side, (one, other) in SIDES.items():
        news = fallen.select(F.col("a").alias(one), F.col("b").alias(other), F.col("value").alias(side))
        triangles = triangles.join(news, [one, other], "left").withColumn(side, F.coalesce(side, f"old_{side}"))
    return triangles


def truss_numbers(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(a, b, truss)`` for every pair of distinct accounts ``a < b`` linked by ``edges(src, dst)``.

    Direction, repeats and self-loops play no part.  Links in no triangle have 2.
    """
    parts = triangle_parts(edges, hot_rows=hot_rows)
    triangles = written(parts.closed.select("a", "x", "y"), "triangles")
    links = triangles.select(F.inline(F.array(*[
        F.struct(F.col(one).alias("a"), F.col(other).alias("b")) for one, other in SIDES.values()])))
    steps = [written(links.groupBy("a", "b").agg(F.count("*").alias("value")), "trusses")]
    again = steps[0].where("value > 1")
    for side, (one, other) in SIDES.items():
        triangles = triangles.join(again.select(
            F.col("a").alias(one), F.col("b").alias(other), F.col("value").alias(side)), [one, other])
    triangles = written(triangles.select("*", *[F.col(side).alias(f"old_{side}") for side in SIDES]), "triangles")
    corners = _corners(triangles)
    while True:
        fallen = written(_fallen(corners, again), "trusses")
        if fallen.isEmpty():
            break
        steps.append(fallen)
        triangles = written(_updated(triangles.where(F.least(*SIDES) > 1), fallen), "triangles")
        again = written(_corners(triangles).where("value > 1 and worth < was").select("a", "b", "value").distinct(), "again")
        corners = _corners(triangles.where(F.least(*SIDES) > 1)).join(again.select("a", "b"), ["a", "b"], "left_semi")
    # estimates only fall, so the least is the last
    found = reduce(DataFrame.union, steps).groupBy("a", "b").agg(F.min("value").alias("value"))
    return parts.oriented.select("a", "b").join(found, ["a", "b"], "left").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        (F.coalesce("value", F.lit(0)) + 2).cast("int").alias("truss"))
