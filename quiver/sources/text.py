"""Plain-text sources: line files, headerless edge CSV and rank vectors.

Paths may be local, HDFS or S3; anything Spark's file sources accept.
Schemas are fixed and positional; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.parsing import strict_long

EDGE_SCHEMA = "src BIGINT, dst BIGINT"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(value)`` per line of a file or folder of files.

    Lines end at ``\\n`` only, so a ``\\r`` stays part of its line.
    """
    return spark.read.option("lineSep", "\n").text(path)


def edges_from_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Typed ``(src, dst)`` from a ``value`` column, the CSV-reader way.

    The first two fields become BIGINTs under the strict rule of
    :func:`quiver.functions.parsing.strict_long` (a non-number is null),
    further fields are ignored, empty lines give nothing and rows with a null
    id are dropped.
    """
    fields = F.split(F.col("value"), _regex_literal(sep), -1)
    parsed = lines.where(F.col("value") != "").select(
        strict_long(F.get(fields, 0)).alias("src"),
        strict_long(F.get(fields, 1)).alias("dst"))
    return parsed.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def read_edges(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless edge text as ``(src BIGINT, dst BIGINT)``; rows lacking an id are dropped."""
    return edges_from_lines(read_lines(spark, path), sep)


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """A rank vector stored as headerless ``id,rank`` lines: ``(id, rank)``.

    A line that isn't an id and a number fails the read, whichever columns are
    used later.  Empty lines are skipped.
    """
    fields = F.split("value", ",", -1)
    number, rank = strict_long(F.get(fields, 0)), F.get(fields, 1).try_cast("double")
    valid = (F.size(fields) == 2) & number.isNotNull() & rank.isNotNull()
    error = F.raise_error(F.concat(F.lit("invalid rank line: "), "value")).cast("boolean")
    lines = read_lines(spark, path).where(F.col("value") != "")
    return lines.where(F.when(valid, F.lit(True)).otherwise(error)).select(number.alias("id"), rank.alias("rank"))


def _regex_literal(sep: str) -> str:
    """Escape a field separator for Spark's regex-based ``split``."""
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
