"""Triangle counts kept current as follows arrive.

Only triangles with a new edge can change a count.  They fall into three kinds, by
the number of new edges among their three, and each kind is a join that starts from
the new edges.  Stored edges are read, but only those at accounts of the batch are
shuffled.

Counts of a batch are written before its edges.  A batch that stopped in between and
is run again so finds the edges as they were before it, and counts the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.triangles import directed_pairs, triangle_parts
from quiver.session import written
from quiver.streaming.jobs import _run
from quiver.streaming.store import BatchLogTable

EDGES = "src BIGINT, dst BIGINT"


def _closed(first: DataFrame, second: DataFrame, third: DataFrame) -> DataFrame:
    """Triangles ``(a, b, c)`` with ``a -> b`` in ``first``, ``b -> c`` in ``second`` and ``c -> a`` in ``third``.

    From each edge of ``first`` the search goes through the end that has fewer
    edges to go on with, so a popular account is no detour for its many followers.
    """
    first = first.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    second = second.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    third = third.select(F.col("src").alias("c"), F.col("dst").alias("a"))
    sized = first.join(second.groupBy("b").agg(F.count("*").alias("ahead")), "b").join(
        third.groupBy("a").agg(F.count("*").alias("behind")), "a")
    return (sized.where("ahead <= behind").join(second, "b").join(third, ["a", "c"]).select("a", "b", "c")
            .union(sized.where("ahead > behind").join(third, "a").join(second, ["b", "c"]).select("a", "b", "c")))


def new_triangles(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Directed triangles ``(a, b, c)`` with an edge of ``new`` and all others of ``new`` or ``stored``, each once.

    Edges ``(src, dst)`` are distinct, have different ends, and none is in both tables.
    """
    # only stored edges that go on from a new one, or lead up to it, can be in a new triangle
    after = written(stored.join(new.select(F.col("dst").alias("src")).distinct(), "src", "left_semi"), "edges-after")
    before = written(stored.join(new.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select(
        "src", "dst"), "edges-before")
    among_new = triangle_parts(new).cycles.select("v1", "v2", "v3")
    return _closed(new, after, before).union(_closed(new, new, before)).union(among_new)


def triangle_counts_stream(follows: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                           compact_every: int = 50):
    """Triangles of each account ``(id, triangles)``, brought up to date with every batch of ``follows``.

    Follows with a null end, self-follows and repeated ones, in one batch or
    later, change nothing.
    """
    spark = follows.sparkSession
    counts = BatchLogTable(spark, table_path, ["id"], mode="add")
    edges = BatchLogTable(spark, f"{table_path}.edges", ["src", "dst"], mode="append")

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where("follower_id <> user_id").select(
            F.col("follower_id").alias("src"), F.col("user_id").alias("dst"))
        if edges.committed():
            stored = edges.read(EDGES)
            new = written(arrived.distinct().join(stored, ["src", "dst"], "left_anti"), "new-edges")
            triangles = new_triangles(new, stored)
        else:
            # nothing to compare with; repeats fall together where edges are folded into pairs
            parts = triangle_parts(arrived)
            new = directed_pairs(parts.oriented).select("src", "dst")
            triangles = parts.cycles.select(F.col("v1").alias("a"), F.col("v2").alias("b"), F.col("v3").alias("c"))
        corners = triangles.select(F.explode(F.array("a", "b", "c")).alias("id"))
        counts.write_batch(corners.groupBy("id").agg(F.count("*").alias("triangles")), batch_id)
        edges.write_batch(new, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            counts.compact()
            edges.compact()
    return _run(follows, sink, checkpoint, available_now)
