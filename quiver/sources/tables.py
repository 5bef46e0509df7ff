"""Readers for the Parquet graph exports.

Each reader selects only the columns the operators use, so Parquet column
pruning applies, and states its null filters as plain predicates so they are
pushed into the scan.  Folders hold one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Typed follow edges ``(src, dst)``: follower -> followed account.

    Rows with a null id are dropped; repeated rows and self-follows stay, so
    the result is a bag of edges.  ``followed_at`` is not read.
    """
    df = read_table(spark, folder, "follows")
    return (df.where(F.col("follower_id").isNotNull() & F.col("user_id").isNotNull())
              .select(F.col("follower_id").alias("src"), F.col("user_id").alias("dst")))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled hyperlinks ``(src, dst)``; links with a null end are dropped."""
    df = read_table(spark, folder, "page_links")
    return (df.where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())
              .select(F.col("from_page").alias("src"), F.col("to_page").alias("dst")))


def start_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """A stored rank vector ``(id, rank)``."""
    df = read_table(spark, folder, "start_ranks")
    return df.select(F.col("page_id").alias("id"), F.col("rank"))


def follow_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the edge text files ``(path, line_no, value)``."""
    return read_table(spark, folder, "follow_lines").select("path", "line_no", "value")


def posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts ``(post_id, user_id, posted_at, lang, body)``."""
    return read_table(spark, folder, "posts")
