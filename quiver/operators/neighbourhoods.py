"""Accounts near each other in the follow graph: suggestions, look-alikes, friend groups.

All of them are counts over two-hop paths or mutual pairs, and there are many more
paths than follows.  So the paths are not shuffled one by one: an account gets the
whole lists that its paths lead to, and they are counted where they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.operators.components import components
from quiver.operators.edges import distinct_edges, mutual_pairs
from quiver.operators.skew import DEFAULT_HOT_ROWS, hot_key_rows
from quiver.session import written

# accounts whose follows are shared by all their followers; each is a bit of a BIGINT
DEFAULT_HUBS = 63
# longer lists of follows are dealt out in parts of this length
DEFAULT_PART = 1000


def _best(rows: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of every ``id`` in ``order``, numbered by ``position``.

    Spark keeps only ``k`` rows of an id per task before it shuffles them.
    """
    ranked = rows.withColumn("position", F.row_number().over(Window.partitionBy("id").orderBy(*order)))
    return ranked.where(F.col("position") <= k)


def _hubs(follows: DataFrame, most: int) -> DataFrame:
    """``(hub, bit)`` of the ``most`` accounts with most paths through them, each with a bit of its own."""
    followers = follows.groupBy(F.col("dst").alias("hub")).agg(F.count("*").alias("followers"))
    followed = follows.groupBy(F.col("src").alias("hub")).agg(F.count("*").alias("followed"))
    top = followers.join(followed, "hub").orderBy(F.desc(F.col("followers") * F.col("followed")), "hub").limit(most)
    return follows.sparkSession.createDataFrame(
        [(row.hub, 1 << i) for i, row in enumerate(top.collect())], "hub BIGINT, bit BIGINT")


def who_to_follow(edges: DataFrame, k: int = 10, hubs: int = DEFAULT_HUBS) -> DataFrame:
    """``(id, position, candidate, common)``: up to ``k`` accounts that each account may want to follow.

    ``common`` is how many of the accounts followed by ``id`` follow the
    candidate.  Accounts it follows already, and itself, are no candidates;
    ties go to the smaller candidate.

    Most paths lead through a few hubs (63 at most), and all accounts that follow
    the same hubs get the same candidates from them.  These are ranked once for each
    such set of hubs.  An account needs only the first of them: ``k``, and as many
    more as it may have to leave out.  Other candidates come with the hubs that
    follow them, so every count is complete.
    """
    follows = written(distinct_edges(edges.where(F.col("src") != F.col("dst"))), "follows")
    bits = F.broadcast(_hubs(follows, hubs))
    followed_by = follows.join(bits, F.col("src") == F.col("hub"))
    by = followed_by.groupBy("dst").agg(F.bit_or("bit").alias("by"))
    # hubs: those that src follows; by: for each account in the list, the hubs that follow it
    lists = written(
        follows.join(by, "dst", "left").join(bits, F.col("dst") == F.col("hub"), "left").repartition("src").groupBy("src").agg(
            F.coalesce(F.bit_or("bit"), F.lit(0)).alias("hubs"),
            F.collect_list(F.struct("dst", F.coalesce("by", F.lit(0)).alias("by"), F.col("bit").isNotNull().alias("hub"))).alias("to"))
        .select("src", "hubs", F.col("to.dst").alias("dst"), F.col("to.by").alias("by"), F.col("to.hub").alias("hub")), "lists")

    steps = lists.select("src", "hubs", F.explode(F.arrays_zip("dst", "hub")).alias("to")).where("not to.hub").select(
        "src", "hubs", F.col("to.dst").alias("mid"))
    paths = steps.join(lists.select(F.col("src").alias("mid"), "dst", "by"), "mid")

    sets = lists.where("hubs <> 0").groupBy("hubs").agg((F.max(F.size("dst")) + k + 1).alias("needed"))
    found = sets.join(bits, F.col("hubs").bitwiseAND(F.col("bit")) != 0).select("hubs", "needed", "hub").join(
        followed_by.select("hub", "dst"), "hub").groupBy("hubs", "needed", "dst").agg(F.count("*").alias("common"))
    place = F.row_number().over(Window.partitionBy("hubs").orderBy(F.desc("common"), "dst"))
    ranked = found.withColumn("place", place).where("place <= needed").join(by, "dst").groupBy("hubs").agg(
        F.array_sort(F.collect_list(F.struct("place", "dst", "by"))).alias("best"))
    first = F.slice("best", 1, F.size("dst") + k + 1)
    shared = lists.where("hubs <> 0").select("src", "hubs", "dst").join(ranked, "hubs").select("src", "hubs", first.alias("best"))

    # followed accounts come with the same lists, which saves an anti-join over all candidates
    arrived = (paths.select("src", "hubs", "dst", "by", F.lit(1).alias("path"))
               .unionByName(shared.select("src", "hubs", F.col("best.dst").alias("dst"), F.col("best.by").alias("by"), F.lit(0).alias("path")))
               .unionByName(lists.select("src", "hubs", "dst", "by", F.lit(None).cast("int").alias("path")))).repartition("src")
    candidates = (arrived.select(F.col("src").alias("id"), "hubs", "path", F.inline(F.arrays_zip("dst", "by")))
                  .where(F.col("id") != F.col("dst")).groupBy("id", "hubs", F.col("dst").alias("candidate"), "by")
                  .agg(F.sum("path").alias("paths"), F.max(F.col("path").isNull()).alias("followed")).where(~F.col("followed"))
                  .withColumn("common", F.col("paths") + F.bit_count(F.col("hubs").bitwiseAND(F.col("by")))))
    return _best(candidates, k, F.desc("common"), F.asc("candidate")).select("id", "position", "candidate", "common")


def similar_accounts(edges: DataFrame, k: int = 10, hot_rows: int = DEFAULT_HOT_ROWS, part: int = DEFAULT_PART) -> DataFrame:
    """``(id, position, similar_id, common, similarity)``: the ``k`` accounts with the most similar followers.

    ``similarity`` is the number of common followers (``common``) over the
    number of accounts that follow either.  Self-follows and repeats play no
    part; equal similarities go to the smaller id.

    Every follower sends the list of all accounts it follows to each of them.  Lists
    for accounts with very many followers are counted before they are shuffled, and
    the followers of very many accounts send their list from several tasks.
    """
    follows = written(distinct_edges(edges.where(F.col("src") != F.col("dst"))), "follows")
    sizes = written(follows.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("size")), "sizes")
    hot = [row["id"] for row in hot_key_rows(sizes, "size", hot_rows)[0]]
    lists = written(follows.join(sizes, F.col("dst") == F.col("id")).repartition("src").groupBy("src").agg(
        F.collect_list(F.struct("dst", "size")).alias("to")).where(F.size("to") > 1).select(
        F.col("to.dst").alias("dst"), F.col("to.size").alias("size")), "lists")
    short = lists.where(F.size("dst") <= part).select(F.arrays_zip("dst", "size").alias("own"), "dst", "size")
    parts = F.transform(F.sequence(F.lit(0), F.expr(f"(size(dst) - 1) div {part}").cast("int")),
                        lambda i: F.slice(F.arrays_zip("dst", "size"), i * part + 1, part))
    long = lists.where(F.size("dst") > part).select(F.explode(parts).alias("own"), "dst", "size").repartition(F.col("own")[0]["dst"])
    sent = short.unionByName(long).select(F.explode("own").alias("own"), "dst", "size").select(
        F.col("own.dst").alias("id"), F.col("own.size").alias("own"), "dst", "size")

    def closest(met: DataFrame) -> DataFrame:
        pairs = met.select("id", "own", F.inline(F.arrays_zip(F.col("dst").alias("similar_id"), "size"))).where(
            F.col("id") != F.col("similar_id")).groupBy("id", "own", "similar_id", "size").agg(F.count("*").alias("common"))
        similarity = F.col("common") / (F.col("own") + F.col("size") - F.col("common"))
        return _best(pairs.withColumn("similarity", similarity), k, F.desc("similarity"), F.asc("similar_id")).select(
            "id", "position", "similar_id", "common", "similarity")

    many = F.col("id").isin(hot)
    found = closest(sent.where(~many).repartition("id"))
    return found.unionByName(closest(sent.where(many))) if hot else found


def friend_groups(edges: DataFrame) -> DataFrame:
    """``(id, group_id, members)`` for every account with a friend.

    Friends follow each other; a group is what chains of friends of any length
    hold together, named after its smallest account.
    """
    groups = components(mutual_pairs(edges))
    sizes = groups.groupBy(F.col("component").alias("group_id")).agg(F.count("*").alias("members"))
    return groups.join(sizes, F.col("component") == F.col("group_id")).select("id", "group_id", "members")
