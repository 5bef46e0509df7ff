"""Jobs for people features over the typed follow edges: suggestions, groups, timelines, refreshed ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import neighbourhoods, timelines
from quiver.operators import pagerank as pr
from quiver.operators import triangles as tri
from quiver.sources.tables import follow_edges, posts, read_table

SUGGESTIONS = 10
WALK_CAPS = (20_000, 50_000, 200_000)
REFRESH_CUTOFF = "2026-06-01T00:00:00Z"

_DISTINCT = """with d as (select distinct follower_id as src, user_id as dst from follows
  where follower_id is not null and user_id is not null and follower_id <> user_id)"""

WHO_TO_FOLLOW_SQL = _DISTINCT + f""", c as (
  select x.src as id, y.dst as candidate, count(*) as common from d x join d y on x.dst = y.src
  where x.src <> y.dst and (x.src, y.dst) not in (select (src, dst) from d) group by 1, 2)
select id, row_number() over (partition by id order by common desc, candidate)::int as position, candidate, common
from c qualify position <= {SUGGESTIONS}"""


def who_to_follow(spark: SparkSession, folder: str) -> DataFrame:
    """Ten accounts that each account may want to follow, by how many it follows already do."""
    return neighbourhoods.who_to_follow(follow_edges(spark, folder), SUGGESTIONS)


SIMILAR_ACCOUNTS_SQL = _DISTINCT + f""", n as (select dst, count(*) as size from d group by dst),
c as (select x.dst as id, y.dst as similar_id, count(*) as common
  from d x join d y on x.src = y.src and x.dst <> y.dst group by 1, 2),
s as (select id, similar_id, common, common / (a.size + b.size - common) as similarity
  from c join n a on a.dst = id join n b on b.dst = similar_id)
select id, row_number() over (partition by id order by similarity desc, similar_id)::int as position,
  similar_id, common, similarity from s qualify position <= {SUGGESTIONS}"""


def similar_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts whose followers overlap most with those of each followed account."""
    return neighbourhoods.similar_accounts(follow_edges(spark, folder), SUGGESTIONS)


FRIEND_GROUPS_SQL = _DISTINCT.replace("with", "with recursive", 1) + """,
f as (select x.src as a, x.dst as b from d x join d y on x.src = y.dst and x.dst = y.src),
r as (select a as id, a as other from f union select r.id, f.b from r join f on r.other = f.a),
g as (select id, min(other) as group_id from r group by id)
select id, group_id, count(*) over (partition by group_id) as members from g"""


def friend_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts that chains of mutual follows hold together."""
    return neighbourhoods.friend_groups(follow_edges(spark, folder))


CLUSTERING_COEFFICIENTS_SQL = _DISTINCT + """,
p as (select src as a, dst as b from d union select dst, src from d),
n as (select a as id, count(*) as neighbours from p group by a having count(*) >= 2),
t as (select x.a as id, count(*) as triangles from p x join p y on x.b = y.a join p z on y.b = z.a and z.b = x.a
  where x.b < y.b group by x.a)
select id, neighbours, coalesce(triangles, 0)::bigint as triangles,
  coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) as coefficient from n left join t using (id)"""


def clustering_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """How many pairs of each account's neighbours are linked themselves."""
    return tri.clustering_coefficients(follow_edges(spark, folder))


TRIANGLE_COUNT_WALKS_CAPPED_SQL = f"""with e as (
  select follower_id as s, user_id as d, count(*) as w from follows
  where follower_id is not null and user_id is not null group by all),
t as (select greatest(x.s, y.s, z.s) as top, x.w * y.w * z.w as n
  from e x join e y on x.d = y.s join e z on y.d = z.s and z.d = x.s),
k as (select unnest([{', '.join(map(str, WALK_CAPS))}])::bigint as max_id)
select max_id, (coalesce(sum(n) filter (top < max_id), 0) // 3)::bigint as triangles,
  (coalesce(sum(n), 0) // 3)::bigint as triangles_uncapped from k left join t on true group by max_id"""


def triangle_count_walks_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Closed three-walks divided by three, below each id cap and over the whole graph."""
    return tri.capped_walk_counts(follow_edges(spark, folder), list(WALK_CAPS))


HOME_TIMELINES_SQL = """with f as (select follower_id as id, user_id, min(followed_at) as since from follows
  where follower_id is not null and user_id is not null and followed_at is not null group by all),
p as (select distinct post_id, user_id, posted_at from posts where posted_at is not null)
select id, count(*) as posts, count(distinct user_id) as authors
from f join p using (user_id) where posted_at >= since group by id"""


def home_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """How many posts each account's home timeline holds, and by how many authors."""
    return timelines.home_timelines(read_table(spark, folder, "follows"), posts(spark, folder))


def pagerank_refresh_job(spark: SparkSession, folder: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Ranks of the follow graph as it stood at ``cutoff`` and as it stands now: ``(id, old_rank, new_rank)``.

    Each graph is ranked by itself, so accounts that came later have no old rank.
    """
    before = read_table(spark, folder, "follows").where(
        F.col("followed_at") < F.lit(cutoff).cast("timestamp")).select(
        F.col("follower_id").alias("src"), F.col("user_id").alias("dst")).dropna()
    old = pr.pagerank(before).withColumnRenamed("rank", "old_rank")
    new = pr.pagerank(follow_edges(spark, folder)).withColumnRenamed("rank", "new_rank")
    return new.join(old, "id", "left").select("id", "old_rank", "new_rank")
