"""Text sinks: delimited lines, ``(key,value)`` tuples and single-file CSV.

All writers produce headerless text.  ``single_file`` moves the finished rows
to one task with ``repartition(1)``, a shuffle boundary, so the work before it
keeps its parallelism; it is meant for outputs that must be exactly one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# written for a null and read back as null; empty text stays empty text
NULL_MARK = "\x01"


def _as_text(df: DataFrame) -> list:
    """Every column as text; a null is an empty field, so that the later ones keep their place."""
    return [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]


def write_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = False,
                    sort_by: str | None = None, mode: str = "errorifexists") -> None:
    """Write rows as headerless ``sep``-separated lines, values unquoted.

    ``sort_by`` orders the rows inside each written file by that column
    compared as text (so ``1000004`` follows ``10000039``), without a global
    sort.
    """
    out = df
    if single_file:
        out = out.repartition(1)
    if sort_by is not None:
        out = out.sortWithinPartitions(F.col(sort_by).cast("string"))
    line = F.concat_ws(sep, *_as_text(df)).alias("value")
    out.select(line).write.mode(mode).option("lineSep", "\n").text(path)


def write_tuples(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each row as a text line ``(v1,v2,...)``."""
    line = F.concat(F.lit("("), F.concat_ws(",", *_as_text(df)), F.lit(")")).alias("value")
    df.select(line).write.mode(mode).option("lineSep", "\n").text(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              mode: str = "errorifexists") -> None:
    """Headerless RFC-4180 CSV that reads back to the same rows.

    Values are written as they stand (no trimming); empty values and values
    holding a quote, CR or LF are quoted with inner quotes doubled.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode(mode)
        .option("header", "false")
        .option("quote", '"').option("escape", '"')
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("nullValue", NULL_MARK)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", "\n")
        .csv(path))


def read_csv_back(spark, path: str, schema: str) -> DataFrame:
    """Read a file written by :func:`write_csv` with the given fixed schema.

    A quoted empty field reads back as ``''``: the null marker is moved to a
    control character (``\\x01``) so that empty text is not taken for null.
    """
    return (spark.read.schema(schema)
            .option("nullValue", NULL_MARK)
            .option("header", "false").option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
