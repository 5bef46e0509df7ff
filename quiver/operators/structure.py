"""Strongly connected groups of a link graph, and what leads into and out of the largest.

Every round names each vertex after the smallest vertex with a path to it, and then
searches backwards from those that kept their own name.  What the search reaches
within a name is a group, as paths lead both ways (Orzan, "On distributed
verification and verified distribution", 2004).  Vertices without a way in or out are
groups by themselves and are trimmed first.  Each step of a search sends only what
changed in the step before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.messages import Links
from quiver.operators.skew import DEFAULT_HOT_ROWS
from quiver.session import fresh_folder, written


def _spread(links: Links, start: DataFrame, within: bool = False) -> DataFrame:
    """The least ``name`` that reaches each vertex from ``start(id, name)`` along ``links``.

    With ``within``, names only pass along links whose column ``name`` equals them.
    The names found in a step are one partition of a table.
    """
    spark = start.sparkSession
    folder, step, front = fresh_folder(spark, "spread"), 0, start
    while True:
        path = f"{folder}/step={step}"
        front.select("id", "name").write.parquet(path)
        front = spark.read.schema("id BIGINT, name BIGINT").parquet(path)
        known = spark.read.schema("id BIGINT, name BIGINT, step INT").parquet(folder).groupBy("id").agg(
            F.min("name").alias("name"))
        if front.isEmpty():
            return known
        sent = links.send(front.withColumnRenamed("name", "sent"))
        if within:
            sent = sent.where(F.col("name") == F.col("sent"))
        best = sent.groupBy(F.col("dst").alias("id")).agg(F.min("sent").alias("new"))
        front = best.join(known, "id", "left").where(F.col("name").isNull() | (F.col("new") < F.col("name"))).select(
            "id", F.col("new").alias("name"))
        step += 1


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                        *[c for c in edges.columns if c not in ("src", "dst")])


def _trimmed(edges: DataFrame) -> DataFrame:
    """``edges`` without those at vertices that lack a way in or a way out, again and again while that helps."""
    count = edges.count()
    while True:
        both = edges.select(F.col("src").alias("id")).intersect(edges.select(F.col("dst").alias("id")))
        inner = written(edges.join(both.withColumnRenamed("id", "src"), "src", "left_semi").join(
            both.withColumnRenamed("id", "dst"), "dst", "left_semi"), "trimmed")
        left = inner.count()
        # long chains lose one vertex a time; searches take care of what is left of them
        if left >= 0.9 * count:
            return inner
        edges, count = inner, left


def strong_groups(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(id, group_id)`` for every vertex in a group of two or more; ``group_id`` is the smallest in it.

    Two vertices share a group when paths of ``edges(src, dst)`` lead from each to
    the other.  Repeated edges and self-loops change nothing.
    """
    spark = edges.sparkSession
    folder, found = fresh_folder(spark, "groups"), 0
    edges = _trimmed(edges.where("src <> dst").distinct())
    while not edges.isEmpty():
        own = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn("name", F.col("id"))
        with Links(edges, hot_rows) as ahead:
            names = written(_spread(ahead, own), "names")
        # only edges within a name can lie in a group
        inside = edges.join(names.select(F.col("id").alias("src"), "name"), "src").join(
            names.select(F.col("id").alias("dst"), F.col("name").alias("other")), "dst").where(
            F.col("name") == F.col("other")).select("src", "dst", "name")
        inside = written(inside, "inside")
        with Links(_turned(inside), hot_rows) as back:
            group = _spread(back, names.where("id = name"), within=True)
            path = f"{folder}/round={found}"
            group.select("id", F.col("name").alias("group_id")).write.parquet(path)
        done = spark.read.schema("id BIGINT, group_id BIGINT").parquet(path)
        edges = inside.select("src", "dst")
        for end in ("src", "dst"):
            edges = edges.join(done.select(F.col("id").alias(end)), end, "left_anti")
        edges, found = _trimmed(edges.select("src", "dst")), found + 1
    if not found:
        return spark.createDataFrame([], "id BIGINT, group_id BIGINT")
    groups = spark.read.schema("id BIGINT, group_id BIGINT, round INT").parquet(folder).drop("round")
    large = groups.groupBy("group_id").agg(F.count("*").alias("n")).where("n > 1").select("group_id")
    return groups.join(large, "group_id").select("id", "group_id")


def link_structure(links: DataFrame, outside: int | None = None, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``(id, group_id, members, part)`` for every vertex of ``links(src, dst)``.

    ``group_id`` is the smallest vertex of its strongly connected group and
    ``members`` the group's size.  The largest group (of equal ones that with the
    smallest id) is the core.  ``part`` is ``core``, ``in`` (a path leads to the
    core), ``out`` (a path leads from it) or ``other``.  ``outside`` is no vertex, and
    no path leads through it.
    """
    vertices = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    edges = links.where("src <> dst").select("src", "dst")
    if outside is not None:
        vertices = vertices.where(F.col("id") != outside)
        edges = edges.where((F.col("src") != outside) & (F.col("dst") != outside))
    edges = written(edges.distinct(), "edges")
    groups = vertices.join(strong_groups(edges, hot_rows), "id", "left").select(
        "id", F.coalesce("group_id", "id").alias("group_id"))
    groups = written(groups, "strong-groups")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("members"))
    core = sizes.orderBy(F.desc("members"), "group_id").select("group_id").first()
    inner = groups.where(F.col("group_id") == (core[0] if core else None)).select("id", F.lit(0).cast("bigint").alias("name"))
    with Links(edges, hot_rows) as ahead:
        after = written(_spread(ahead, inner), "after")
    with Links(_turned(edges), hot_rows) as back:
        before = written(_spread(back, inner), "before")
    found = groups.join(sizes, "group_id").join(
        before.select("id", F.lit(True).alias("leads_in")), "id", "left").join(
        after.select("id", F.lit(True).alias("leads_out")), "id", "left")
    part = (F.when(F.col("leads_in") & F.col("leads_out"), "core").when(F.col("leads_in"), "in")
             .when(F.col("leads_out"), "out").otherwise("other"))
    return found.select("id", "group_id", "members", part.alias("part"))
