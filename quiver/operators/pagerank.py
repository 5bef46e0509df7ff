"""PageRank with dangling-mass redistribution, run as checkpointed Spark steps.

``alpha`` is the jump probability (not the damping factor):

    rank'(v) = alpha / N + (1 - alpha) * (in(v) + D / N)

``in(v)`` sums ``rank(u) / outdeg(u)`` over link rows ``u -> v``; ``D`` is the
rank that leaves the graph: all of it for a vertex without out-links, plus
the share a vertex sends to the optional sink.  The sink is not a vertex.

Layout for scale:

* links are folded to weighted distinct pairs and each carries its fixed
  ``share = rows / outdeg(src)`` once, before the loop; links to the sink are
  folded into a per-vertex ``leak`` fraction, so ``D = sum(rank * leak)``;
* links are persisted hash-partitioned by source (and by a sub-key that
  spreads the links of a hot source over several tasks), so every step is
  one join that moves only the rank table, one partial-aggregated sum per
  target and one left join back onto the rank table;
* each step is written as Parquet to the shared folder, which cuts the lineage
  (the plan does not grow with the iteration count) and survives the loss of an
  executor; compressed columns take much less room than checkpointed rows;
* ``D`` is a single double read from the written step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.skew import DEFAULT_HOT_ROWS, attach_by_key, expand_multiplicity, hot_key_rows, salt_plan
from quiver.session import shared_root, written
from quiver.sources.snapshots import write_step


@dataclass
class RankGraph:
    """A link graph prepared for ranking.

    ``links``: ``(src, dst, share)`` for links between vertices (plus
    ``_salt`` when some sources are hot),
    persisted and hash-partitioned by ``(src, _salt)`` so the per-step join
    only moves the vertex-sized rank table; ``vertices``: ``(id, leak)``;
    ``n``: number of vertices; ``salts``: ``(id, salts)`` of hot sources,
    whose links are spread over ``salts`` sub-keys.
    """

    links: DataFrame
    vertices: DataFrame
    n: int
    salts: list


def prepare(links: DataFrame, extra_vertices: DataFrame | None = None,
            sink_id: int | None = None, hot_rows: int = DEFAULT_HOT_ROWS,
            materialize: bool = True) -> RankGraph:
    """Fold a link bag ``(src, dst)`` into a :class:`RankGraph`.

    Vertices are every link end except the sink, plus the ids of
    ``extra_vertices`` (an ``id`` column).  Links from the sink are dropped.
    Out-degree counts every link row, links to the sink included.
    """
    spark = links.sparkSession
    if sink_id is not None:
        links = links.where(F.col("src") != F.lit(sink_id))
    pairs = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    if materialize:
        pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    to_sink = F.col("dst") == F.lit(sink_id) if sink_id is not None else F.lit(False)
    out = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("w").alias("outdeg"),
        F.sum(F.when(to_sink, F.col("w")).otherwise(0)).alias("sink_rows"),
        F.count(F.lit(1)).alias("fanout"))

    ends = pairs.select(F.explode(F.array("src", "dst")).alias("id"))
    if sink_id is not None:
        ends = ends.where(F.col("id") != F.lit(sink_id))
    if extra_vertices is not None:
        ends = ends.unionByName(extra_vertices.select("id"))
    vertices = (ends.distinct().join(out, "id", "left")
                    .select("id", F.when(F.col("outdeg").isNull(), F.lit(1.0))
                                   .otherwise(F.col("sink_rows") / F.col("outdeg")).alias("leak")))

    hot, piece = hot_key_rows(out.select("id", "outdeg", "fanout"), "fanout", hot_rows)
    salts = salt_plan(hot, "id", "fanout", piece)
    real = pairs.where(~to_sink) if sink_id is not None else pairs
    with_deg = attach_by_key(real, out.select("id", "outdeg"), "src", "id",
                             [(r["id"], r["outdeg"]) for r in hot])
    shares = _salted_links(spark, with_deg.select(
        "src", "dst", (F.col("w") / F.col("outdeg")).alias("share")), salts)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["src", "_salt"] if salts else ["src"]
    shares = shares.repartition(partitions, *keys)
    if materialize:
        shared_root(spark)
        shares = _cache_partitioned(spark, shares)
        vertices = vertices.checkpoint()
        pairs.unpersist()
    n = vertices.count()
    return RankGraph(links=shares, vertices=vertices, n=n, salts=salts)


def _cache_partitioned(spark, df: DataFrame) -> DataFrame:
    """Persist ``df`` keeping its hash partitioning visible to later joins.

    Adaptive execution may re-plan a cached plan and coalesce its partitions,
    which hides the partitioning and costs a shuffle of the links in every
    step; it is switched off for the cached plan only.
    """
    key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        cached.count()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    return cached


def _salt_table(spark, salts: list) -> DataFrame:
    return spark.createDataFrame([(int(k), int(n)) for k, n in salts], "_sk BIGINT, _sn INT")


def _salted_links(spark, links: DataFrame, salts: list) -> DataFrame:
    """Add ``_salt``: a hash of the link for hot sources, 0 otherwise."""
    if not salts:
        return links
    table = _salt_table(spark, salts)
    tagged = links.join(F.broadcast(table), F.col("src") == F.col("_sk"), "left")
    salt = F.when(F.col("_sn").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("src", "dst"), F.col("_sn")).cast("int"))
    return tagged.select("src", "dst", "share", salt.alias("_salt"))


def _with_leak(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """The iteration state ``(id, rank, leak)``."""
    if "leak" in ranks.columns:
        return ranks.select("id", "rank", "leak")
    return ranks.select("id", "rank").join(graph.vertices, "id")


def uniform_ranks(graph: RankGraph) -> DataFrame:
    """``(id, rank, leak)`` with every vertex at ``1 / N``."""
    n = max(graph.n, 1)
    return graph.vertices.select("id", F.lit(1.0 / n).alias("rank"), "leak")


def ranks_from(graph: RankGraph, stored: DataFrame) -> DataFrame:
    """``(id, rank, leak)`` for every vertex from a stored vector; 0.0 where it has no row."""
    return (graph.vertices.join(stored.select("id", "rank"), "id", "left")
                 .select("id", F.coalesce(F.col("rank"), F.lit(0.0)).alias("rank"), "leak"))


def contributions(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``(id, contribution)`` per distinct link: ``rank(src) * share`` sent to ``id``.

    Ranks of hot sources are replicated to each of their sub-keys; the links
    stay where they are.  The rank side is the hash-join build side, so the
    co-partitioned links stream through without being sorted or moved.
    """
    spark = ranks.sparkSession
    r = ranks.select(F.col("id").alias("rid"), "rank")
    if graph.salts:
        table = _salt_table(spark, graph.salts)
        r = (r.join(F.broadcast(table), F.col("rid") == F.col("_sk"), "left")
              .select("rid", "rank", F.explode(F.when(F.col("_sn").isNull(), F.array(F.lit(0)))
                                               .otherwise(F.sequence(F.lit(0), F.col("_sn") - 1)))
                      .alias("_rsalt")))
        on = (F.col("src") == F.col("rid")) & (F.col("_salt") == F.col("_rsalt"))
    else:
        on = F.col("src") == F.col("rid")
    joined = graph.links.join(r.hint("shuffle_hash"), on)
    return joined.select(F.col("dst").alias("id"), (F.col("rank") * F.col("share")).alias("contribution"))


def incoming_mass(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``(id, mass)`` for every vertex: the rank flowing in along its in-links, 0.0 if none."""
    inc = contributions(graph, ranks).groupBy("id").agg(F.sum("contribution").alias("mass"))
    return (graph.vertices.select("id").join(inc, "id", "left")
                 .select("id", F.coalesce(F.col("mass"), F.lit(0.0)).alias("mass")))


def dangling_mass(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """One row ``(mass)``: rank of vertices without out-links plus rank sent to the sink."""
    state = _with_leak(graph, ranks)
    return state.agg(F.coalesce(F.sum(F.col("rank") * F.col("leak")), F.lit(0.0)).alias("mass"))


def step(graph: RankGraph, ranks: DataFrame, alpha: float, checkpoint: bool = True) -> DataFrame:
    """One PageRank update; returns the state ``(id, rank, leak)``.

    With ``checkpoint`` the incoming mass of every vertex is written to the shared
    folder.  The new rank follows from it and two numbers, so nothing else is stored,
    and the returned frame has a short lineage whatever the iteration count.
    """
    state = _with_leak(graph, ranks)
    d = dangling_mass(graph, state).first()[0]
    inc = contributions(graph, state).groupBy("id").agg(F.sum("contribution").alias("mass"))
    frame = state.select("id", "leak").join(inc, "id", "left").select("id", "leak", F.coalesce("mass", F.lit(0.0)).alias("mass"))
    if checkpoint:
        frame = written(frame, "ranks")
    n = max(graph.n, 1)
    new_rank = F.lit(alpha / n) + F.lit(1.0 - alpha) * (F.col("mass") + F.lit(d / n))
    return frame.select("id", new_rank.alias("rank"), "leak")


def run(graph: RankGraph, ranks: DataFrame, alpha: float = 0.15, iterations: int = 10,
        on_step=None) -> DataFrame:
    """``iterations`` steps from ``ranks``; no convergence test.  Returns ``(id, rank)``.

    ``on_step(i, ranks)`` is called after step ``i`` (1-based) with that
    step's ``(id, rank)``, e.g. to write a snapshot or record the total.
    """
    current = _with_leak(graph, ranks)
    try:
        for i in range(1, iterations + 1):
            current = step(graph, current, alpha)
            if on_step is not None:
                on_step(i, current.select("id", "rank"))
    finally:
        # the ranks are written; kept links would be used again by a later
        # run over the same path, though its files may have changed
        graph.links.unpersist()
    return current.select("id", "rank")


def pagerank(links: DataFrame, alpha: float = 0.15, iterations: int = 10,
             sink_id: int | None = None, initial: DataFrame | None = None,
             extra_vertices: DataFrame | None = None, on_step=None,
             snapshot_dir: str | None = None) -> DataFrame:
    """PageRank ``(id, rank)`` of a link bag, from uniform ranks or ``initial``.

    With ``snapshot_dir`` every step's ranks are also written as headerless
    ``id,rank`` text in folder ``<step>`` of it, the format
    :func:`quiver.sources.text.read_ranks` reads back, so a stopped run can be
    resumed from its last committed step.
    """
    graph = prepare(links, extra_vertices=extra_vertices, sink_id=sink_id)
    start = uniform_ranks(graph) if initial is None else ranks_from(graph, initial)
    callback = on_step
    if snapshot_dir is not None:
        def callback(i, ranks):
            write_step(ranks, snapshot_dir, i)
            if on_step is not None:
                on_step(i, ranks)
    return run(graph, start, alpha=alpha, iterations=iterations, on_step=callback)


def rank_contributions(links: DataFrame, ranks: DataFrame, sink_id: int | None = None,
                       extra_vertices: DataFrame | None = None) -> DataFrame:
    """``(id, contribution)`` per link row ``u -> id``, links to the sink included.

    ``contribution = rank(u) / outdeg(u)`` with ``rank`` 0.0 for a vertex
    without a stored rank; repeated links give repeated rows.
    """
    if sink_id is not None:
        links = links.where(F.col("src") != F.lit(sink_id))
    pairs = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    out = pairs.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("outdeg"),
                                                      F.count(F.lit(1)).alias("fanout"))
    hot, _ = hot_key_rows(out, "fanout", DEFAULT_HOT_ROWS)
    rank_table = out.join(ranks.select("id", "rank"), "id", "left").select(
        "id", (F.coalesce(F.col("rank"), F.lit(0.0)) / F.col("outdeg")).alias("per_row"))
    hot_ids = [r["id"] for r in hot]
    hot_rows = rank_table.where(F.col("id").isin(hot_ids)).collect() if hot_ids else []
    with_share = attach_by_key(pairs, rank_table, "src", "id", [tuple(r) for r in hot_rows])
    rows = with_share.select(F.col("dst").alias("id"), F.col("per_row").alias("contribution"), "w")
    return expand_multiplicity(rows, "w")


def top_ranked(ranks: DataFrame, k: int = 100, sink_id: int | None = None) -> DataFrame:
    """The ``k`` highest ranks; ranks equal to 12 significant digits tie, ties to the smaller id.

    A bounded top-k (``TakeOrderedAndProject``); the sink is excluded.
    """
    if sink_id is not None:
        ranks = ranks.where(F.col("id") != F.lit(sink_id))
    rounded = F.format_string("%.11e", F.col("rank")).cast("double")
    return ranks.orderBy(rounded.desc(), F.col("id").asc()).limit(k).select("id", "rank")


def first_ranks(ranks: DataFrame, n: int = 101, sink_id: int | None = None) -> DataFrame:
    """The ``n`` vertices with the smallest ids, in numeric order; the sink excluded."""
    if sink_id is not None:
        ranks = ranks.where(F.col("id") != F.lit(sink_id))
    return ranks.orderBy(F.col("id").asc()).limit(n).select("id", "rank")


def drop_sink(ranks: DataFrame, sink_id: int) -> DataFrame:
    """Remove the dummy sink vertex from a rank table."""
    return ranks.where(F.col("id") != F.lit(sink_id))


def total_rank(ranks: DataFrame) -> DataFrame:
    """One row ``(total)``: the sum of all ranks."""
    return ranks.agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total"))


def chain_graph(spark, k: int) -> DataFrame:
    """``k`` chains of ``k`` vertices: ``i -> i + 1``, or ``i -> 0`` when ``k`` divides ``i``.

    Generated in parallel by ``spark.range`` (no driver-side list).
    """
    ids = spark.range(1, k * k + 1)
    return ids.select(F.col("id").alias("src"),
                      F.when(F.col("id") % k == 0, F.lit(0).cast("bigint"))
                       .otherwise(F.col("id") + 1).alias("dst"))
