"""Home timelines: the posts an account sees from those it follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def home_timelines(follows: DataFrame, posts: DataFrame) -> DataFrame:
    """``(id, posts, authors)``: posts on each account's home timeline and who wrote them.

    ``follows(follower_id, user_id, followed_at)`` counts from the earliest
    time of a pair, ``posts(post_id, user_id, posted_at)`` once per post; rows
    with a null don't count.  A post is on the timeline of whoever followed
    its author by then.

    Follows are never joined to posts, as a popular author would give the
    product of both.  A follow needs only the number of its author's later
    posts: those in later hours, summed from hourly totals, and those in the
    same hour, counted by a window over that hour.  So even the rows of one
    author are dealt to many tasks.
    """
    since = follows.dropna().groupBy(F.col("user_id").alias("author"), "follower_id").agg(
        F.min("followed_at").alias("time"))
    written = (posts.select("post_id", "user_id", "posted_at").dropna()
               .groupBy("post_id").agg(F.first("user_id").alias("author"), F.first("posted_at").alias("time")))
    hour = F.floor(F.unix_seconds("time") / 3600).alias("hour")
    events = since.select("author", hour, "time", "follower_id", F.lit(0).alias("post")).unionByName(
        written.select("author", hour, "time", F.lit(None).cast("bigint").alias("follower_id"),
                       F.lit(1).alias("post")))

    after = Window.partitionBy("author").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hourly = events.groupBy("author", "hour").agg(F.sum("post").alias("n")).select(
        "author", "hour", F.coalesce(F.sum("n").over(after), F.lit(0)).alias("later"))
    within = Window.partitionBy("author", "hour").orderBy(F.desc("time")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn("same_hour", F.sum("post").over(within)).where(F.col("post") == 0)
    seen = counted.join(hourly, ["author", "hour"]).select(
        F.col("follower_id").alias("id"), (F.col("same_hour") + F.col("later")).alias("n"))
    return seen.where(F.col("n") > 0).groupBy("id").agg(F.sum("n").alias("posts"), F.count("*").alias("authors"))
