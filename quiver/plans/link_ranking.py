"""PageRank jobs over crawled links (``page_links``) and stored ranks (``start_ranks``).

Page 0 is the sink: links to it count in the out-degree and their share of
rank leaves the graph, links from it are dropped and it is never a vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import pagerank as pr
from quiver.operators.reach import click_depth
from quiver.sources.tables import page_links, start_ranks

SINK = 0
ALPHA = 0.15
ITERATIONS = 10
TOP_K = 100
FIRST_N = 101
# site-wide pages, where visitors arrive
START_PAGES = (1, 2, 3)
# chain sizes: the run with known exact ranks and the top-k report run
GOLDEN_CHAIN_K = 1000
REPORT_CHAIN_K = 100


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return page_links(spark, folder)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return start_ranks(spark, folder)


def link_graph(spark: SparkSession, folder: str, with_stored: bool, materialize: bool = True) -> pr.RankGraph:
    """The link graph; with ``with_stored`` the stored vector's pages are vertices too."""
    extra = _stored(spark, folder).select("id") if with_stored else None
    return pr.prepare(_links(spark, folder), extra_vertices=extra, sink_id=SINK, materialize=materialize)


# ---------------------------------------------------------------- reference SQL

_LINKS = f"""l as (select from_page as src, to_page as dst from page_links
  where from_page is not null and to_page is not null and from_page <> {SINK})"""
_LINK_VERTICES = f"""select src as id from l union select dst from l where dst <> {SINK}"""
_STORED_VERTICES = _LINK_VERTICES + " union select page_id from start_ranks"


def pagerank_sql(links_cte: str, vertices: str, start: str, alpha: float, iterations: int,
                 final: str, sink_condition: str) -> str:
    """PageRank unrolled as one materialised CTE per step (``r0`` .. ``rN``)."""
    parts = [
        "with " + links_cte,
        f"v as ({vertices})",
        "nn as (select count(*)::double as n from v)",
        f"""od as (select src as id, count(*)::double as outdeg,
  count(*) filter (where {sink_condition})::double as sink_rows from l group by src)""",
        """vl as (select v.id, case when od.outdeg is null then 1.0
  else od.sink_rows / od.outdeg end as leak from v left join od using (id))""",
        f"""sh as (select l.src, l.dst, 1.0 / od.outdeg as share
  from l join od on l.src = od.id where not ({sink_condition.replace('dst', 'l.dst')}))""",
        f"r0 as materialized ({start})",
    ]
    for i in range(1, iterations + 1):
        prev = f"r{i - 1}"
        parts.append(f"""r{i} as materialized (
  select vl.id, {alpha}::double / nn.n + (1 - {alpha}::double) * (coalesce(m.mass, 0.0) + d.d / nn.n) as rank
  from vl cross join nn
  cross join (select coalesce(sum(r.rank * x.leak), 0.0) as d from {prev} r join vl x using (id)) d
  left join (select sh.dst as id, sum(r.rank * sh.share) as mass
             from sh join {prev} r on sh.src = r.id group by sh.dst) m using (id))""")
    return ",\n".join(parts) + "\n" + final


_UNIFORM = "select id, 1.0 / (select n from nn) as rank from v"
_FROM_STORED = ("select v.id, coalesce(s.rank, 0.0) as rank from v "
                "left join start_ranks s on s.page_id = v.id")
_SINK_COND = f"dst = {SINK}"

PAGERANK_SQL = pagerank_sql(_LINKS, _LINK_VERTICES, _UNIFORM, ALPHA, ITERATIONS,
                            f"select id, rank from r{ITERATIONS}", _SINK_COND)

TOTAL_RANK_TRACE_SQL = pagerank_sql(
    _LINKS, _LINK_VERTICES, _UNIFORM, ALPHA, ITERATIONS,
    " union all ".join(f"select {i}::int as iteration, sum(rank) as total from r{i}"
                       for i in range(1, ITERATIONS + 1)), _SINK_COND)

TOP_RANKED_SQL = pagerank_sql(
    _LINKS, _LINK_VERTICES, _UNIFORM, ALPHA, ITERATIONS,
    f"select id, rank from r{ITERATIONS} order by printf('%.11e', rank)::double desc, id limit {TOP_K}",
    _SINK_COND)

FIRST_RANKS_SQL = pagerank_sql(
    _LINKS, _LINK_VERTICES, _UNIFORM, ALPHA, ITERATIONS,
    f"select id, rank from r{ITERATIONS} order by id limit {FIRST_N}", _SINK_COND)

PAGERANK_STEP_SQL = pagerank_sql(_LINKS, _STORED_VERTICES, _FROM_STORED, ALPHA, 1,
                                 "select id, rank from r1", _SINK_COND)

PAGERANK_SNAPSHOT_SQL = pagerank_sql(_LINKS, _STORED_VERTICES, _FROM_STORED, 0.0, ITERATIONS,
                                     f"select id, rank from r{ITERATIONS}", _SINK_COND)

UNIFORM_RANKS_SQL = f"with {_LINKS}, v as ({_LINK_VERTICES}) select id, 1.0 / count(*) over () as rank from v"

_ONE_STEP_BASE = pagerank_sql(_LINKS, _STORED_VERTICES, _FROM_STORED, ALPHA, 0, "", _SINK_COND)

INCOMING_MASS_SQL = _ONE_STEP_BASE + """select v.id, coalesce(m.mass, 0.0) as mass from v left join
  (select sh.dst as id, sum(r.rank * sh.share) as mass from sh join r0 r on sh.src = r.id group by sh.dst) m
  using (id)"""

DANGLING_MASS_SQL = _ONE_STEP_BASE + """select coalesce(sum(r.rank * vl.leak), 0.0) as mass
  from r0 r join vl using (id)"""

RANK_CONTRIBUTIONS_SQL = _ONE_STEP_BASE + """select l.dst as id, r.rank / od.outdeg as contribution
  from l join od on l.src = od.id join r0 r on r.id = l.src"""


def _chain_links(k: int) -> str:
    return (f"l as (select i as src, case when i % {k} = 0 then 0 else i + 1 end as dst "
            f"from range(1, {k * k + 1}) t(i))")


CHAIN_GRAPH_SQL = "with " + _chain_links(GOLDEN_CHAIN_K) + " select src, dst from l"

PAGERANK_CHAIN_GOLDEN_SQL = pagerank_sql(
    _chain_links(GOLDEN_CHAIN_K), _LINK_VERTICES, _UNIFORM, 0.0, ITERATIONS,
    f"select id, rank from r{ITERATIONS}", _SINK_COND)

CHAIN_PAGERANK_JOB_SQL = pagerank_sql(
    _chain_links(REPORT_CHAIN_K), _LINK_VERTICES, _UNIFORM, ALPHA, ITERATIONS,
    f"select id, rank from r{ITERATIONS} order by printf('%.11e', rank)::double desc, id limit {TOP_K}",
    _SINK_COND)

PAGERANK_FOLLOWS_SQL = pagerank_sql(
    """l as (select follower_id as src, user_id as dst from follows
  where follower_id is not null and user_id is not null)""",
    "select src as id from l union select dst from l", _UNIFORM, ALPHA, ITERATIONS,
    f"select id, rank from r{ITERATIONS}", "false")


# ---------------------------------------------------------------- jobs

def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Ten steps from uniform ranks, jump 0.15, sink page 0."""
    graph = link_graph(spark, folder, with_stored=False)
    return pr.run(graph, pr.uniform_ranks(graph), alpha=ALPHA, iterations=ITERATIONS)


def total_rank_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of ranks after each of the ten steps of :func:`pagerank`; each should be 1."""
    graph = link_graph(spark, folder, with_stored=False)
    totals = []
    pr.run(graph, pr.uniform_ranks(graph), alpha=ALPHA, iterations=ITERATIONS,
           on_step=lambda i, ranks: totals.append((i, ranks.agg(F.sum("rank")).first()[0] or 0.0)))
    return spark.createDataFrame(totals, "iteration INT, total DOUBLE")


def top_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 highest PageRank pages after ten steps."""
    return pr.top_ranked(pagerank(spark, folder), k=TOP_K, sink_id=SINK)


def first_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the 101 lowest page ids after ten steps."""
    return pr.first_ranks(pagerank(spark, folder), n=FIRST_N, sink_id=SINK)


def uniform_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the link graph at rank 1/N."""
    graph = pr.prepare(_links(spark, folder), sink_id=SINK, materialize=False)
    return pr.uniform_ranks(graph).select("id", "rank")


def _stored_start(spark: SparkSession, folder: str):
    graph = link_graph(spark, folder, with_stored=True, materialize=False)
    return graph, pr.ranks_from(graph, _stored(spark, folder))


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's stored rank split evenly over its link rows, sink links included."""
    return pr.rank_contributions(_links(spark, folder), _stored(spark, folder), sink_id=SINK)


def incoming_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Rank flowing into each page in one step from the stored vector."""
    graph, ranks = _stored_start(spark, folder)
    return pr.incoming_mass(graph, ranks)


def dangling_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Rank leaving the link graph in one step from the stored vector."""
    graph, ranks = _stored_start(spark, folder)
    return pr.dangling_mass(graph, ranks)


def pagerank_step(spark: SparkSession, folder: str) -> DataFrame:
    """One update from the stored vector with jump 0.15."""
    graph, ranks = _stored_start(spark, folder)
    return pr.step(graph, ranks, ALPHA).select("id", "rank")


def chain_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The generated k = 1000 chain graph (k chains of k pages ending in the sink).

    Generated by Spark in parallel; it stands in for a link table with the
    same id type, so ``folder`` is not read.
    """
    return pr.chain_graph(spark, GOLDEN_CHAIN_K)


def pagerank_chain_golden(spark: SparkSession, folder: str) -> DataFrame:
    """Ten jump-free steps on the k = 1000 chain with sink 0 (its ranks are known exactly)."""
    return pr.pagerank(pr.chain_graph(spark, GOLDEN_CHAIN_K), alpha=0.0,
                       iterations=ITERATIONS, sink_id=SINK)


PAGE_CLICK_DEPTH_SQL = f"""with recursive l as (select distinct from_page as src, to_page as dst from page_links
  where from_page is not null and to_page is not null),
p as (select src as id from l where src <> {SINK} union select dst from l where dst <> {SINK}),
r(id, clicks) using key (id) as (select id, 0 from p where id in {START_PAGES} union
  select l.dst, min(r.clicks) + 1 from r join l on l.src = r.id
  where l.dst <> {SINK} and l.dst not in (select id from recurring.r) group by l.dst)
select id, clicks::int as clicks from p left join r using (id)"""


def page_click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest clicks from the site-wide pages to every crawled page; null where no click path leads."""
    return click_depth(_links(spark, folder), list(START_PAGES), outside=SINK)
