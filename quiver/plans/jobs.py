"""File-producing jobs: the counting and triangle programs with their outputs.

Each job writes its results as text below ``out_dir`` (a fresh folder under
the session's shared folder when not given) and returns the rows read back
from what it wrote, so the returned frame is proof of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import degrees as deg
from quiver.operators import edges as edge_ops
from quiver.operators import pagerank as pr
from quiver.operators import paths as path_ops
from quiver.operators import text
from quiver.operators import triangles as tri
from quiver.plans.edge_lines import FIELD_AS_BIGINT_SQL, LINE_FIELDS_CTE
from quiver.plans.link_ranking import (ALPHA, FIRST_N, ITERATIONS, REPORT_CHAIN_K, SINK, TOP_K,
                                       link_graph)
from quiver.plans.post_text import post_line_values
from quiver.session import fresh_folder
from quiver.sources import sinks
from quiver.sources.snapshots import last_complete_step, read_snapshot, write_step
from quiver.sources.tables import follow_edges, follow_lines, start_ranks
from quiver.sources.text import edges_from_lines, read_lines

# id caps of the three triangle programs
REDUCE_SIDE_CAP = 50_000
REPLICATED_CAP = 200_000
WALKS_CAP = 20_000


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or fresh_folder(spark, label)


def _read_pairs(spark: SparkSession, path: str, pattern: str, key: str, count: str) -> DataFrame:
    """Parse written ``key``/``count`` lines back with a regex (keys are arbitrary text)."""
    lines = read_lines(spark, path)
    return lines.select(F.regexp_extract("value", pattern, 1).alias(key),
                        F.regexp_extract("value", pattern, 2).cast("bigint").alias(count))


# ---------------------------------------------------------------- follower counts from lines

_EVEN = """select unnest(list_filter(list_filter(string_split(value, ','), lambda x: x <> ''),
  lambda x, i: i % 2 = 0)) as id from follow_lines"""
FOLLOWER_COUNT_TSV_JOB_SQL = f"select id, count(*) as followers from ({_EVEN}) group by id"

_LAST = """select case when value = '' then ''
  when regexp_replace(value, ',+$', '') = '' then null
  else list_last(string_split(regexp_replace(value, ',+$', ''), ',')) end as id from follow_lines"""
FOLLOWER_COUNT_TUPLE_JOB_SQL = f"select id, count(*) as followers from ({_LAST}) where id is not null group by id"
FOLLOWER_COUNT_CSV_JOB_SQL = FOLLOWER_COUNT_TUPLE_JOB_SQL


def follower_count_tsv_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Followers per account from raw lines, every second field being a followed id.

    Writes headerless ``id<TAB>followers`` files, rows ordered by id as text
    inside each file; returns ``(id STRING, followers BIGINT)`` read back.
    """
    out = _out(spark, out_dir, "follower-count-tsv")
    counts = text.token_counts(text.even_tokens(follow_lines(spark, folder).select("value")), "followers")
    sinks.write_delimited(counts.withColumnRenamed("token", "id"), out, sep="\t", sort_by="id")
    return _read_pairs(spark, out, r"(?s)\A(.*)\t([0-9]+)\z", "id", "followers")


def _last_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    tokens = text.last_token(follow_lines(spark, folder).select("value"), ",")
    return text.token_counts(tokens, "followers").withColumnRenamed("token", "id")


def follower_count_tuple_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Followers per account from the last comma field of each raw line, written as ``(id,followers)``."""
    out = _out(spark, out_dir, "follower-count-tuples")
    sinks.write_tuples(_last_field_counts(spark, folder), out)
    return _read_pairs(spark, out, r"(?s)\A\((.*),([0-9]+)\)\z", "id", "followers")


def follower_count_csv_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The tuple job's counts written as one headerless CSV file, read back as CSV."""
    out = _out(spark, out_dir, "follower-count-csv")
    sinks.write_csv(_last_field_counts(spark, folder), out, single_file=True)
    return sinks.read_csv_back(spark, out, "id STRING, followers BIGINT")


LAST_TOKEN_COUNT_JOB_SQL = """with l as (select unnest(string_split(body, chr(10))) as value from posts),
t as (select case when value = '' then ''
                  when regexp_replace(value, ' +$', '') = '' then null
                  else list_last(string_split(regexp_replace(value, ' +$', ''), ' ')) end as token from l)
select token, count(*) as n from t where token is not null group by token"""


def last_token_count_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Line-ending token counts over post text, written as ``(token,n)`` lines."""
    out = _out(spark, out_dir, "last-token-counts")
    counts = text.last_token_counts(post_line_values(spark, folder), " ")
    sinks.write_tuples(counts, out)
    return _read_pairs(spark, out, r"(?s)\A\((.*),([0-9]+)\)\z", "token", "n")


# ---------------------------------------------------------------- path and triangle totals

_EDGES = """with e as (select follower_id as src, user_id as dst from follows
  where follower_id is not null and user_id is not null)"""

TWO_HOP_TOTAL_JOB_SQL = _EDGES + """, i as (select dst as id, count(*) as c from e group by dst),
o as (select src as id, count(*) as c from e group by src)
select coalesce(sum(i.c * o.c), 0)::bigint as paths from i join o using (id)"""


def _read_total(spark: SparkSession, path: str, sep: str, name: str) -> DataFrame:
    pattern = r"\ATotal" + ("\\t" if sep == "\t" else sep) + r"([0-9]+)\z"
    return read_lines(spark, path).select(F.regexp_extract("value", pattern, 1).cast("bigint").alias(name))


def _write_total(df: DataFrame, column: str, path: str, sep: str) -> None:
    line = df.select(F.lit("Total").alias("k"), F.col(column).cast("string").alias("v"))
    sinks.write_delimited(line, path, sep=sep, single_file=True)


def two_hop_total_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Total two-hop paths of the whole graph, one global row written as ``Total<TAB>paths``."""
    out = _out(spark, out_dir, "two-hop-total")
    total = deg.count_two_hop_paths(follow_edges(spark, folder))
    _write_total(total, "paths", out, "\t")
    return _read_total(spark, out, "\t", "paths")


def _capped(spark: SparkSession, folder: str, cap: int) -> DataFrame:
    return edge_ops.cap_ids(follow_edges(spark, folder), cap)


TRIANGLE_REDUCE_SIDE_JOB_SQL = _EDGES + f""", c as (select * from e where src < {REDUCE_SIDE_CAP} and dst < {REDUCE_SIDE_CAP}),
p as (select b.dst as src, a.src as dst, count(*) as n from c a join c b on a.dst = b.src
      where a.src <> b.dst group by 1, 2),
ec as (select src, dst, count(*) as n from c group by 1, 2)
select (coalesce(sum(p.n * ec.n), 0)::bigint // 3)::bigint as triangles from p join ec using (src, dst)"""


def triangle_reduce_side_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Directed triangles below 50,000 without round trips, the reduce-side way.

    Step one lists the closing edge ``c,a`` of every path ``a->b->c``
    (``a <> c``) into ``out_dir/closing``; step two reads it back, counts
    closing edges and edge copies per pair, joins them and writes
    ``Total,triangles`` to ``out_dir/total``.
    """
    out = _out(spark, out_dir, "triangle-reduce-side")
    edges = _capped(spark, folder, REDUCE_SIDE_CAP)
    closing_dir, total_dir = f"{out}/closing", f"{out}/total"
    sinks.write_delimited(path_ops.needed_closing_edges(edges), closing_dir, sep=",")
    closing = edges_from_lines(read_lines(spark, closing_dir))
    total = path_ops.closing_total_from_paths(closing, edges)
    _write_total(total, "triangles", total_dir, ",")
    return _read_total(spark, total_dir, ",", "triangles")


TRIANGLE_REPLICATED_JOB_SQL = _EDGES + f""", c as (select * from e where src < {REPLICATED_CAP} and dst < {REPLICATED_CAP}),
d as (select distinct src, dst from c),
s as (select i.dst as x, o.src as y, count(*) as n from d i join d o on i.src = o.dst group by 1, 2)
select (coalesce(sum(s.n), 0)::bigint // 3)::bigint as triangles from c join s on c.src = s.x and c.dst = s.y"""


def triangle_replicated_job(spark: SparkSession, folder: str) -> DataFrame:
    """Directed triangles below 200,000 by per-edge lookups against distinct follower sets.

    The oriented pair table is replicated to every task when its size check
    passes (falling back to shuffle joins otherwise).
    """
    edges = _capped(spark, folder, REPLICATED_CAP)
    return tri.triangle_count(edges, semantics="set_lookup", strategy="broadcast")


TRIANGLE_SHUFFLE_WALKS_JOB_SQL = LINE_FIELDS_CTE + """, p as (select {first} as src, {second} as dst
  from f where value <> ''),
c as (select src, dst from p where src is not null and dst is not null and src < {cap} and dst < {cap}),
pp as (select e1.src as a, e2.dst as z, count(*) as n from c e1 join c e2 on e1.dst = e2.src group by 1, 2),
ec as (select src, dst, count(*) as n from c group by 1, 2)
select (coalesce(sum(pp.n * ec.n), 0)::bigint // 3)::bigint as triangles
from pp join ec on ec.src = pp.z and ec.dst = pp.a""".format(
    first=FIELD_AS_BIGINT_SQL.format(f="parts[1]"), second=FIELD_AS_BIGINT_SQL.format(f="parts[2]"), cap=WALKS_CAP)
TRIANGLE_BROADCAST_WALKS_JOB_SQL = TRIANGLE_SHUFFLE_WALKS_JOB_SQL


def _typed_line_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges = edges_from_lines(follow_lines(spark, folder).select("value"))
    return edge_ops.cap_ids(edges, WALKS_CAP)


def triangle_shuffle_walks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed three-walks below 20,000 from typed edge lines, divided by three; shuffle joins."""
    return tri.triangle_count(_typed_line_edges(spark, folder), semantics="walks", strategy="shuffle")


def triangle_broadcast_walks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The same count with the edge table replicated to every task (size-checked)."""
    return tri.triangle_count(_typed_line_edges(spark, folder), semantics="walks", strategy="broadcast")


# ---------------------------------------------------------------- PageRank jobs

def chain_pagerank_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """PageRank on the k = 100 chain (jump 0.15, ten steps); returns the top 100.

    Also writes, below ``out_dir``, the total rank after every step
    (``trace``) and the 101 lowest ids with their ranks (``first``); the sink
    appears in no output.
    """
    out = _out(spark, out_dir, "chain-pagerank")
    graph = pr.prepare(pr.chain_graph(spark, REPORT_CHAIN_K), sink_id=SINK)
    totals = []
    ranks = pr.run(graph, pr.uniform_ranks(graph), alpha=ALPHA, iterations=ITERATIONS,
                   on_step=lambda i, r: totals.append((i, r.agg(F.sum("rank")).first()[0] or 0.0)))
    sinks.write_delimited(spark.createDataFrame(totals, "iteration INT, total DOUBLE"),
                          f"{out}/trace", single_file=True)
    sinks.write_delimited(pr.first_ranks(ranks, FIRST_N, sink_id=SINK), f"{out}/first", single_file=True)
    return pr.top_ranked(ranks, TOP_K, sink_id=SINK)


def pagerank_snapshots(spark: SparkSession, folder: str, snapshot_dir: str, first_step: int = 1,
                       start: DataFrame | None = None, iterations: int = ITERATIONS,
                       alpha: float = 0.0) -> DataFrame:
    """Run PageRank steps ``first_step..iterations`` writing each step's ranks.

    Step ``i`` is written as headerless ``id,rank`` CSV in folder ``i`` of
    ``snapshot_dir`` (see :func:`quiver.sources.snapshots.write_step`).  ``start`` is the
    vector before ``first_step``; by default the stored ``start_ranks``.
    """
    graph = link_graph(spark, folder, with_stored=True)
    stored = start if start is not None else start_ranks(spark, folder)
    ranks = pr.ranks_from(graph, stored)
    try:
        for i in range(first_step, iterations + 1):
            ranks = pr.step(graph, ranks, alpha)
            write_step(ranks, snapshot_dir, i)
    finally:
        graph.links.unpersist()
    return ranks.select("id", "rank")


def pagerank_snapshot_job(spark: SparkSession, folder: str, snapshot_dir: str | None = None) -> DataFrame:
    """Ten jump-free steps from the stored vector, saving every step as ``id,rank`` files.

    Returns the final ranks read back from the last snapshot.
    """
    snapshot_dir = _out(spark, snapshot_dir, "pagerank-snapshots")
    pagerank_snapshots(spark, folder, snapshot_dir)
    return read_snapshot(spark, snapshot_dir, ITERATIONS)


def pagerank_resume(spark: SparkSession, folder: str, snapshot_dir: str) -> DataFrame:
    """Finish a stopped snapshot run from its last complete step.

    Complete steps are found by their commit marker; an incomplete step is
    ignored and written again.  Returns the ranks after step ten.
    """
    done = last_complete_step(spark, snapshot_dir, ITERATIONS)
    if done < ITERATIONS:
        start = read_snapshot(spark, snapshot_dir, done) if done > 0 else None
        pagerank_snapshots(spark, folder, snapshot_dir, first_step=done + 1, start=start)
    return read_snapshot(spark, snapshot_dir, ITERATIONS)
