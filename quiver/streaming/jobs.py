"""Streaming jobs: running counts, hourly windows, degree merges, line validation.

Every job takes a streaming DataFrame, so the source is the caller's choice
(a folder of arriving Parquet or text files, Kafka, ...), plus a checkpoint
folder and a table folder.  The counting jobs are stateless: each micro-batch
is pre-aggregated by Spark and merged into a :class:`BatchLogTable` in
``add`` mode, so late rows land in their own key however late they are and
the stream keeps no state that grows with the data.  The watermark job
also logs the latest event time seen, one value per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.functions.tokens import text_lines
from quiver.operators import text
from quiver.streaming.store import BatchLogTable


def _edges(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("follower_id").isNotNull() & F.col("user_id").isNotNull())
                  .select(F.col("follower_id").alias("src"), F.col("user_id").alias("dst"),
                          "followed_at"))


def _run(stream: DataFrame, sink, checkpoint: str, available_now: bool = True,
         output_mode: str = "append", query_name: str | None = None):
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _merging_sink(table: BatchLogTable, batch_transform, compact_every: int):
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch_transform(batch), batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact()
    return sink


def utc_hour(time: str):
    """The start of the UTC hour of a timestamp column, in any session time zone."""
    seconds = F.unix_seconds(F.col(time))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def follower_counts_stream(follows: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True, compact_every: int = 50):
    """Running follower counts ``(id, followers)`` merged into a table keyed by id."""
    spark = follows.sparkSession
    table = BatchLogTable(spark, table_path, ["id"], mode="add")

    def counts(batch: DataFrame) -> DataFrame:
        return _edges(batch).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))
    return _run(follows, _merging_sink(table, counts, compact_every), checkpoint, available_now)


def hourly_follows_stream(follows: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True, compact_every: int = 50):
    """New followers per account per UTC hour ``(id, window_start, follows)``; late rows count."""
    spark = follows.sparkSession
    table = BatchLogTable(spark, table_path, ["id", "window_start"], mode="add")

    def hourly(batch: DataFrame) -> DataFrame:
        e = _edges(batch).where(F.col("followed_at").isNotNull())
        return e.groupBy(F.col("dst").alias("id"),
                         utc_hour("followed_at").alias("window_start")).agg(
            F.count(F.lit(1)).alias("follows"))
    return _run(follows, _merging_sink(table, hourly, compact_every), checkpoint, available_now)


def follow_runs_stream(follows: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """First and last time and number of each account's follows in every UTC hour ``(id, hour, first, last, follows)``.

    That is all that :func:`bursts` needs to know, so a late follow is one row
    more however late it comes, and an account with a third of all follows has no
    more than a row for each hour and batch.
    """
    table = BatchLogTable(follows.sparkSession, table_path, ["id", "hour"], mode="append")

    def hourly(batch: DataFrame) -> DataFrame:
        return batch.dropna(subset=["follower_id", "user_id", "followed_at"]).groupBy(
            F.col("user_id").alias("id"), utc_hour("followed_at").alias("hour")).agg(
            F.min("followed_at").alias("first"), F.max("followed_at").alias("last"), F.count("*").alias("follows"))
    return _run(follows, _merging_sink(table, hourly, 0), checkpoint, available_now)


def bursts(hours: DataFrame, least: int = 3) -> DataFrame:
    """``(id, burst_start, burst_end, follows)``: runs of ``least`` follows or more, each at most an hour after the last.

    ``hours`` comes from :func:`follow_runs_stream`.  Follows in one hour are in
    one run, so only the gaps between hours matter.
    """
    merged = hours.groupBy("id", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("follows").alias("follows"))
    in_time = Window.partitionBy("id").orderBy("hour")
    gap = F.col("first") > F.lag("last").over(in_time) + F.expr("INTERVAL 1 HOUR")
    runs = merged.withColumn("starts", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("run", F.sum("starts").over(in_time))
    return runs.groupBy("id", "run").agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"),
                                         F.sum("follows").alias("follows")).where(F.col("follows") >= least).drop("run")


def degree_merge_stream(follows: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True, compact_every: int = 50):
    """Each batch's in- and out-degrees added into a degree table keyed by account."""
    from quiver.operators.degrees import degrees

    spark = follows.sparkSession
    table = BatchLogTable(spark, table_path, ["id"], mode="add")
    return _run(follows, _merging_sink(table, lambda b: degrees(_edges(b).select("src", "dst")),
                                       compact_every), checkpoint, available_now)


def last_token_counts_stream(posts: DataFrame, table_path: str, checkpoint: str,
                             available_now: bool = True, compact_every: int = 50):
    """Running counts ``(token, n)`` of line-ending tokens over post bodies."""
    spark = posts.sparkSession
    table = BatchLogTable(spark, table_path, ["token"], mode="add")

    def tokens(batch: DataFrame) -> DataFrame:
        lines = batch.select(F.explode(text_lines(F.col("body"))).alias("value"))
        return text.last_token_counts(lines, " ")
    return _run(posts, _merging_sink(table, tokens, compact_every), checkpoint, available_now)


def edge_line_validation_stream(lines: DataFrame, edges_path: str, quarantine_path: str,
                                checkpoint: str, available_now: bool = True):
    """Valid edges appended to an edge table, rejected lines to a quarantine table."""
    spark = lines.sparkSession
    edges = BatchLogTable(spark, edges_path, ["path", "line_no"], mode="append")
    rejected = BatchLogTable(spark, quarantine_path, ["path", "line_no"], mode="append")

    def sink(batch: DataFrame, batch_id: int) -> None:
        verdicts = text.classify_edge_lines(batch).persist()
        try:
            edges.write_batch(verdicts.where(F.col("status") == "ok")
                              .select("path", "line_no", "src", "dst"), batch_id)
            rejected.write_batch(verdicts.where(F.col("status") == "rejected")
                                 .select("path", "line_no", "value", "reason"), batch_id)
        finally:
            verdicts.unpersist()
    return _run(lines, sink, checkpoint, available_now)


# columns that tell in which order rows arrived: by file, then by row
ARRIVAL = ["file_time", "file_path", "row_index"]
# consecutive rows of a file that one task compares with each other
ROWS_PER_RUN = 100_000


def with_latest_before(rows: DataFrame, time: str, seen=None, rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """``rows`` with ``latest``: the latest ``time`` of all rows that arrived before.

    ``rows`` carry the :data:`ARRIVAL` columns; ``seen`` is the latest time
    before the first of them.  Files are cut into runs of ``rows_per_run``
    rows.  One maximum per run is carried forward from run to run; inside a
    run a window does the rest.  So no task sees more than a run, except for
    the one that orders the maxima.
    """
    run = ["file_time", "file_path", "run"]
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("run", F.floor(F.col("row_index") / rows_per_run))
    heads = rows.groupBy(*run).agg(F.max(time).alias("top")).select(
        *run, F.max("top").over(before.orderBy(*run)).alias("earlier"))
    inside = F.max(time).over(before.partitionBy(*run).orderBy("row_index"))
    return rows.withColumn("inside", inside).join(heads, run).withColumn(
        "latest", F.greatest("inside", "earlier", F.lit(seen).cast("timestamp"))).drop("run", "inside", "earlier")


def watermarked_hourly_follows_stream(follows: DataFrame, table_path: str, checkpoint: str,
                                      delay: str = "60 days", available_now: bool = True,
                                      compact_every: int = 50):
    """Hourly new followers, dropping rows older than the latest seen time minus ``delay``.

    Spark's own watermark moves between batches only, so what it drops depends
    on how files fall into batches.  Here every row is compared with the
    latest time of the rows that arrived before it, and the same rows are
    dropped whatever the batches.  ``follows`` needs the :data:`ARRIVAL`
    columns.  The latest time is logged per batch, so a replayed batch sees
    the same one.
    """
    spark = follows.sparkSession
    table = BatchLogTable(spark, table_path, ["id", "window_start"], mode="add")
    latest = BatchLogTable(spark, f"{table_path}.latest", ["k"], mode="replace")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropna(subset=["follower_id", "user_id", "followed_at"])
        seen = latest.read("k INT, latest TIMESTAMP").select(F.max("latest")).first()[0]
        kept = with_latest_before(rows, "followed_at", seen).where(
            F.col("latest").isNull() | (F.col("followed_at") >= F.col("latest") - F.expr(f"INTERVAL {delay}")))
        table.write_batch(kept.groupBy(F.col("user_id").alias("id"), utc_hour("followed_at").alias("window_start"))
                          .agg(F.count("*").alias("follows")), batch_id)
        latest.write_batch(rows.agg(F.lit(0).alias("k"), F.greatest(
            F.max("followed_at"), F.lit(seen).cast("timestamp")).alias("latest")), batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact()
            latest.compact()
    return _run(follows, sink, checkpoint, available_now)
