"""Jobs over the typed follow edges (``follows``).

Edges are ``src = follower_id``, ``dst = user_id``; rows with a null id are
dropped, repeated rows and self-follows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiver.operators import degrees as deg
from quiver.operators import edges as edge_ops
from quiver.operators import paths as path_ops
from quiver.operators import pagerank as pr
from quiver.operators import sketches
from quiver.operators import triangles as tri
from quiver.sources.tables import follow_edges

# id cap of the path listings: without it a hub's paths run into billions
PATH_CAP = 20_000

EDGES_CTE = """with e as (
  select follower_id as src, user_id as dst from follows
  where follower_id is not null and user_id is not null)
"""
CAPPED_CTE = EDGES_CTE + f""", c as (select src, dst from e where src < {PATH_CAP} and dst < {PATH_CAP})
"""


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return follow_edges(spark, folder)


def _capped(spark: SparkSession, folder: str) -> DataFrame:
    return edge_ops.cap_ids(_edges(spark, folder), PATH_CAP)


CAP_IDS_SQL = CAPPED_CTE + "select src, dst from c"


def cap_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Follow edges with both ids below 20,000: the induced subgraph the path jobs use."""
    return _capped(spark, folder)


REVERSE_EDGES_SQL = EDGES_CTE + "select dst as src, src as dst from e"


def reverse_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every follow edge reversed (followed -> follower)."""
    return edge_ops.reverse_edges(_edges(spark, folder))


FOLLOWER_COUNTS_SQL = EDGES_CTE + "select dst as id, count(*) as followers from e group by dst"


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree of every followed account; repeats and self-follows count."""
    return deg.follower_counts(_edges(spark, folder))


DEGREES_SQL = EDGES_CTE + """
select id, sum(i)::bigint as in_degree, sum(o)::bigint as out_degree
from (select dst as id, 1 as i, 0 as o from e union all select src, 0, 1 from e)
group by id"""


def degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In- and out-degree of every account, 0 for a missing side."""
    return deg.degrees(_edges(spark, folder))


_IN_OUT = EDGES_CTE + """, i as (select dst as id, count(*) as c from e group by dst),
o as (select src as id, count(*) as c from e group by src)
"""

COUNT_TWO_HOP_PATHS_SQL = _IN_OUT + "select coalesce(sum(i.c * o.c), 0)::bigint as paths from i join o using (id)"


def count_two_hop_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of two-hop paths, as the sum of in-degree times out-degree."""
    return deg.count_two_hop_paths(_edges(spark, folder))


TWO_HOP_PATHS_PER_ACCOUNT_SQL = _IN_OUT + "select id, (i.c * o.c)::bigint as paths from i join o using (id)"


def two_hop_paths_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Two-hop paths through each account as the middle vertex."""
    return deg.two_hop_paths_per_account(_edges(spark, folder))


ADJACENCY_SETS_IN_SQL = EDGES_CTE + "select dst as id, list_sort(list(distinct src)) as neighbors from e group by dst"


def adjacency_sets_in(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct followers of every followed account."""
    return deg.adjacency(_edges(spark, folder), direction="in", distinct=True)


ADJACENCY_LISTS_OUT_SQL = EDGES_CTE + "select src as id, list_sort(list(dst)) as neighbors from e group by src"


def adjacency_lists_out(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted followed accounts of every follower, repeats kept."""
    return deg.adjacency(_edges(spark, folder), direction="out", distinct=False)


DISTINCT_EDGES_SQL = EDGES_CTE + "select distinct src, dst from e"


def distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ordered follow pair."""
    return edge_ops.distinct_edges(_edges(spark, folder))


VERTEX_ROLES_SQL = EDGES_CTE + "select src as id, 'out' as tag from e union all select dst as id, 'in' as tag from e"


def vertex_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Both endpoint roles of every follow edge, tagged 'out' and 'in'."""
    return edge_ops.vertex_roles(_edges(spark, folder))


TWO_HOP_PATHS_SQL = CAPPED_CTE + "select a.src as src, a.dst as mid, b.dst as dst from c a join c b on a.dst = b.src"


def two_hop_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every two-hop path among accounts below 20,000, with multiplicity and round trips."""
    return path_ops.two_hop_paths(_capped(spark, folder), round_trips=True)


TWO_HOP_PATHS_NO_ROUND_TRIP_SQL = TWO_HOP_PATHS_SQL + " where a.src <> b.dst"


def two_hop_paths_no_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Two-hop paths among accounts below 20,000 whose ends differ."""
    return path_ops.two_hop_paths(_capped(spark, folder), round_trips=False)


NEEDED_CLOSING_EDGES_SQL = CAPPED_CTE + """
select b.dst as src, a.src as dst from c a join c b on a.dst = b.src where a.src <> b.dst"""


def needed_closing_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The edge c->a that would close each path a->b->c (a <> c) below the cap."""
    return path_ops.needed_closing_edges(_capped(spark, folder))


CLOSE_PATHS_SQL = CAPPED_CTE + """
select e1.src as a, e1.dst as b, e2.dst as c
from c e1 join c e2 on e1.dst = e2.src join c e3 on e2.dst = e3.src and e3.dst = e1.src"""


def close_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every closed three-walk below the cap, once per rotation and multiplicity."""
    return tri.close_paths(_capped(spark, folder))


CLOSING_EDGE_COUNTS_SQL = CAPPED_CTE + """, p as (
  select b.dst as src, a.src as dst, count(*) as n_paths
  from c a join c b on a.dst = b.src where a.src <> b.dst group by 1, 2),
ne as (select src, dst, count(*) as n_edges from c group by 1, 2)
select ne.src, ne.dst, ne.n_edges, p.n_paths from ne join p using (src, dst)"""


def closing_edge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per edge below the cap: its copies and the round-trip-free paths it closes."""
    return tri.closing_edge_counts(_capped(spark, folder))


_SUPPORT = EDGES_CTE + """, d as (select distinct src, dst from e),
s as (select i.dst as x, o.src as y, count(*) as n from d i join d o on i.src = o.dst group by 1, 2)
"""

EDGE_TRIANGLE_SUPPORT_SQL = _SUPPORT + """
select e.src, e.dst, coalesce(s.n, 0)::bigint as support
from e left join s on e.src = s.x and e.dst = s.y"""


def edge_triangle_support(spark: SparkSession, folder: str) -> DataFrame:
    """For every follow edge row, the distinct accounts closing it into a triangle."""
    return tri.edge_triangle_support(_edges(spark, folder))


_CLOSED = EDGES_CTE + """, p as (select e1.src as a, e2.dst as c, count(*) as n
  from e e1 join e e2 on e1.dst = e2.src {where} group by 1, 2),
ec as (select src, dst, count(*) as n from e group by 1, 2)
select (coalesce(sum(p.n * ec.n), 0)::bigint // 3)::bigint as triangles
from p join ec on ec.src = p.c and ec.dst = p.a"""

TRIANGLE_COUNT_WALKS_SQL = _CLOSED.format(where="")


def triangle_count_walks(spark: SparkSession, folder: str) -> DataFrame:
    """Closed three-walks with full multiplicity, divided by three, whole graph."""
    return tri.triangle_count(_edges(spark, folder), semantics="walks")


TRIANGLE_COUNT_NO_ROUND_TRIP_SQL = _CLOSED.format(where="where e1.src <> e2.dst")


def triangle_count_no_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Closed two-hop paths with distinct ends, divided by three, whole graph."""
    return tri.triangle_count(_edges(spark, folder), semantics="no_round_trip")


TRIANGLE_COUNT_SET_LOOKUP_SQL = _SUPPORT + """
select (coalesce(sum(s.n), 0)::bigint // 3)::bigint as triangles
from e join s on e.src = s.x and e.dst = s.y"""


def triangle_count_set_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-edge support against distinct follower sets, summed and divided by three."""
    return tri.triangle_count(_edges(spark, folder), semantics="set_lookup")


_CYCLES = EDGES_CTE + """, d as (select distinct src, dst from e where src <> dst),
t as (select d1.src as a, d2.src as b, d3.src as c
  from d d1 join d d2 on d1.dst = d2.src join d d3 on d2.dst = d3.src and d3.dst = d1.src
  where d1.src < d2.src and d1.src < d3.src)
"""

TRIANGLE_COUNT_CLEAN_SQL = _CYCLES + "select count(*)::bigint as triangles from t"


def triangle_count_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Directed 3-cycles on distinct accounts after removing repeats and self-follows."""
    return tri.triangle_count(_edges(spark, folder), semantics="clean")


TRIANGLES_PER_ACCOUNT_SQL = _CYCLES + """
select id, count(*)::bigint as triangles
from (select a as id from t union all select b from t union all select c from t) group by id"""


def triangles_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Directed 3-cycles on distinct accounts through each account."""
    return tri.triangles_per_account(_edges(spark, folder))


MUTUAL_FOLLOW_PAIRS_SQL = EDGES_CTE + """, d as (select distinct src, dst from e where src <> dst)
select x.src as a, x.dst as b from d x join d y on x.src = y.dst and x.dst = y.src where x.src < x.dst"""


def mutual_follow_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered pairs of distinct accounts that follow each other."""
    return edge_ops.mutual_pairs(_edges(spark, folder))


TOP_FOLLOWED_ACCOUNTS_SQL = EDGES_CTE + """
select dst as id, count(*) as followers from e group by dst order by followers desc, id limit 100"""


def top_followed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most-followed accounts; ties to the smaller id."""
    return deg.top_followed_accounts(_edges(spark, folder), k=100)


DISTINCT_FOLLOWER_COUNTS_SQL = EDGES_CTE + """
select dst as id, count(distinct src) as followers from e group by dst"""


def distinct_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct followers of every followed account."""
    return deg.distinct_follower_counts(_edges(spark, folder))


FOLLOWER_COUNT_HISTOGRAM_SQL = EDGES_CTE + """
select followers, count(*) as accounts
from (select dst, count(*) as followers from e group by dst) group by followers"""


def follower_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts have each follower count."""
    return deg.follower_count_histogram(_edges(spark, folder))


def approx_distinct_followers(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct followers per followed account."""
    return sketches.approx_distinct_followers(_edges(spark, folder))


def approx_follower_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 quantiles of follower counts."""
    return sketches.approx_follower_quantiles(_edges(spark, folder))


def approx_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Wedge-sampling estimate of the clean directed triangle count."""
    return tri.approx_triangle_count(_edges(spark, folder))


def pagerank_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten PageRank steps (jump 0.15) over the follow graph, follower -> followed, no sink."""
    return pr.pagerank(_edges(spark, folder), alpha=0.15, iterations=10, sink_id=None)


RECIPROCITY_PER_ACCOUNT_SQL = EDGES_CTE + """, d as (select distinct src, dst from e where src <> dst)
select x.src as id, count(*) as follows, count(y.src) as followed_back
from d x left join d y on y.src = x.dst and y.dst = x.src group by x.src"""


def reciprocity_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """For every account: distinct accounts it follows and how many follow it back."""
    return edge_ops.reciprocity(_edges(spark, folder))


TWO_HOP_TOP_ACCOUNTS_SQL = _IN_OUT + """select id, (i.c * o.c)::bigint as paths from i join o using (id)
order by paths desc, id limit 100"""


def two_hop_top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 accounts with the most two-hop paths through them."""
    return deg.top_two_hop_accounts(_edges(spark, folder), k=100)
