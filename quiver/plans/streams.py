"""Streaming jobs run over the tables read as streams.

Each function reads its table with Parquet's streaming file source (fixed
schema, files in arrival order), runs the stream until everything available
has been processed (``availableNow``) and returns the stored table.  Running
the same function again on the same folders resumes from the checkpoint and
adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.plans.edge_lines import read_quarantine_frames
from quiver.session import fresh_folder
from quiver.sources import files
from quiver.sources.tables import table_path
from quiver.streaming import jobs as streams
from quiver.streaming.store import BatchLogTable
from quiver.streaming.triangles import triangle_counts_stream

STREAMING_HOURLY_FOLLOWS_SQL = """select user_id as id, date_trunc('hour', timezone('UTC', followed_at)) as window_start,
  count(*) as follows from follows
where follower_id is not null and user_id is not null and followed_at is not null group by 1, 2"""

FOLLOW_SCHEMA = "follower_id BIGINT, user_id BIGINT, followed_at TIMESTAMP"
LINE_SCHEMA = "path STRING, line_no BIGINT, value STRING"
POST_SCHEMA = "post_id BIGINT, user_id BIGINT, posted_at TIMESTAMP, lang STRING, body STRING"


# part files per micro-batch: large enough that a table of many files does not
# become thousands of tiny batches, small enough to bound a batch's size
FILES_PER_BATCH = 64


def read_stream(spark: SparkSession, path: str, schema: str,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet table as a stream, ``files_per_batch`` files per micro-batch.

    A table stored as a folder of part files is streamed as that folder.  A
    table stored as a single file is streamed from its parent folder with a
    file-name filter, since the streaming file source watches folders.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    parent, name = files.parent_and_name(spark, path)
    return reader.option("pathGlobFilter", name).parquet(parent)


def with_arrival(stream: DataFrame) -> DataFrame:
    """A stream of files with the columns that tell in which order its rows arrived."""
    return stream.select("*", F.col("_metadata.file_modification_time").alias("file_time"),
                         "_metadata.file_path", "_metadata.row_index")


def _folders(spark: SparkSession, work_dir: str | None, label: str) -> tuple[str, str]:
    work = work_dir or fresh_folder(spark, label)
    return f"{work}/table", f"{work}/checkpoint"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_follower_counts(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Running follower counts over ``follows`` read as a stream."""
    table, checkpoint = _folders(spark, work_dir, "stream-follower-counts")
    source = read_stream(spark, table_path(folder, "follows"), FOLLOW_SCHEMA)
    _finish(streams.follower_counts_stream(source, table, checkpoint))
    return BatchLogTable(spark, table, ["id"]).read("id BIGINT, followers BIGINT")


def streaming_hourly_follows(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """New followers per account and UTC hour, late rows included."""
    table, checkpoint = _folders(spark, work_dir, "stream-hourly-follows")
    source = read_stream(spark, table_path(folder, "follows"), FOLLOW_SCHEMA)
    _finish(streams.hourly_follows_stream(source, table, checkpoint))
    return BatchLogTable(spark, table, ["id", "window_start"]).read(
        "id BIGINT, window_start TIMESTAMP, follows BIGINT")


def streaming_follows_watermark(spark: SparkSession, folder: str, work_dir: str | None = None,
                                delay: str = "60 days") -> DataFrame:
    """Hourly new followers with rows lagging the latest seen time by more than ``delay`` dropped.

    The default suits exports whose rows arrive up to two months out of order.
    """
    table, checkpoint = _folders(spark, work_dir, "stream-follows-watermark")
    source = with_arrival(read_stream(spark, table_path(folder, "follows"), FOLLOW_SCHEMA))
    _finish(streams.watermarked_hourly_follows_stream(source, table, checkpoint, delay=delay))
    return BatchLogTable(spark, table, ["id", "window_start"]).read(
        "id BIGINT, window_start TIMESTAMP, follows BIGINT")


def streaming_triangle_counts(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Follow triangles on each account, kept current over ``follows`` read as a stream."""
    table, checkpoint = _folders(spark, work_dir, "stream-triangles")
    source = read_stream(spark, table_path(folder, "follows"), FOLLOW_SCHEMA)
    _finish(triangle_counts_stream(source, table, checkpoint))
    return BatchLogTable(spark, table, ["id"]).read("id BIGINT, triangles BIGINT")


STREAMING_FOLLOWER_BURSTS_SQL = """with f as (select user_id as id, followed_at as t from follows
  where follower_id is not null and user_id is not null and followed_at is not null),
g as (select id, t, coalesce(t > lag(t) over (partition by id order by t) + interval 1 hour, false)::int as starts from f),
r as (select id, t, sum(starts) over (partition by id order by t rows unbounded preceding) as run from g)
select id, timezone('UTC', min(t)) as burst_start, timezone('UTC', max(t)) as burst_end, count(*) as follows
from r group by id, run having count(*) >= 3"""


def streaming_follower_bursts(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Runs of new followers in quick succession over ``follows`` read as a stream."""
    table, checkpoint = _folders(spark, work_dir, "stream-bursts")
    source = read_stream(spark, table_path(folder, "follows"), FOLLOW_SCHEMA)
    _finish(streams.follow_runs_stream(source, table, checkpoint))
    return streams.bursts(BatchLogTable(spark, table, ["id", "hour"], mode="append").read(
        "id BIGINT, hour TIMESTAMP, first TIMESTAMP, last TIMESTAMP, follows BIGINT"))


def streaming_last_token_counts(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Running counts of line-ending tokens over ``posts`` read as a stream."""
    table, checkpoint = _folders(spark, work_dir, "stream-last-tokens")
    source = read_stream(spark, table_path(folder, "posts"), POST_SCHEMA)
    _finish(streams.last_token_counts_stream(source, table, checkpoint))
    return BatchLogTable(spark, table, ["token"]).read("token STRING, n BIGINT")


def incremental_degree_merge(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Degree table built by merging each arriving batch of follows."""
    table, checkpoint = _folders(spark, work_dir, "stream-degree-merge")
    source = read_stream(spark, table_path(folder, "follows"), FOLLOW_SCHEMA)
    _finish(streams.degree_merge_stream(source, table, checkpoint))
    return BatchLogTable(spark, table, ["id"]).read("id BIGINT, in_degree BIGINT, out_degree BIGINT")


def streaming_edge_line_validation(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Validated edge lines: edges and quarantined lines, rebuilt as one verdict per line."""
    work = work_dir or fresh_folder(spark, "stream-edge-lines")
    edges, rejected, checkpoint = f"{work}/edges", f"{work}/quarantine", f"{work}/checkpoint"
    source = read_stream(spark, table_path(folder, "follow_lines"), LINE_SCHEMA)
    _finish(streams.edge_line_validation_stream(source, edges, rejected, checkpoint))
    ok = BatchLogTable(spark, edges, ["path", "line_no"], mode="append").read(
        "path STRING, line_no BIGINT, src BIGINT, dst BIGINT")
    bad = BatchLogTable(spark, rejected, ["path", "line_no"], mode="append").read(
        "path STRING, line_no BIGINT, value STRING, reason STRING")
    return read_quarantine_frames(ok, bad)
