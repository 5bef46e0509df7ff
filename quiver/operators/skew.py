"""Hot-key handling for joins and multiplicity expansion.

A follow graph has accounts that hold a large share of all rows (one account
may be followed by a third of the graph).  A plain shuffle join sends every
row of such a key to one task.  Two remedies are used here:

* :func:`attach_by_key` joins a one-row-per-key table (degrees, ranks) onto a
  big table.  The hot keys and their values are broadcast; only cold keys go
  through the shuffle join, where no key is large.
* :func:`grid_join` joins two many-rows-per-key tables.  The rows of a hot key
  are cut into pieces on both sides, and every piece of one side meets every
  piece of the other in a task of its own.

A key is hot when it holds more than an average shuffle partition, so there
are never more hot keys than partitions, however large the tables are.
Hashes, not random numbers, pick the piece, so a recomputed partition after an
executor loss sends every row to the same place again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# a key with fewer rows than this is never split; one task handles it comfortably
DEFAULT_HOT_ROWS = 200_000
# joined rows that one task may comfortably produce for a single key
DEFAULT_HOT_OUTPUT = 20_000_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(stats: DataFrame, count_col: str, min_rows: int) -> tuple[list, int]:
    """The hot rows of a one-row-per-key table, and the row count of one piece.

    A piece is an average shuffle partition, or ``min_rows`` if that is more.
    Keys with at least one piece are hot; their number can't exceed the number
    of partitions.
    """
    total, largest = stats.agg(F.sum(count_col), F.max(count_col)).first()
    piece = max(min_rows, math.ceil((total or 0) / _partitions(stats)))
    return (stats.where(F.col(count_col) >= piece).collect() if (largest or 0) >= piece else []), piece


def attach_by_key(big: DataFrame, table: DataFrame, big_key, table_key,
                  hot_rows: list, how: str = "inner") -> DataFrame:
    """Join one-row-per-key ``table`` onto ``big`` with hot keys broadcast.

    ``big_key`` and ``table_key`` are a column name or a list of names.
    ``hot_rows`` are rows of ``table`` (same schema) for the keys that are hot
    in ``big``.  ``how`` is ``inner`` or ``left``.  The columns of ``table``
    other than its key are appended to ``big``.
    """
    big_keys = [big_key] if isinstance(big_key, str) else list(big_key)
    table_keys = [table_key] if isinstance(table_key, str) else list(table_key)
    extra = [c for c in table.columns if c not in table_keys]

    def equal(left, right_cols):
        cond = None
        for lk, rc in zip(big_keys, right_cols):
            term = left[lk] == rc
            cond = term if cond is None else cond & term
        return cond

    if not hot_rows:
        joined = big.join(table, equal(big, [table[k] for k in table_keys]), how)
        return joined.select(*[big[c] for c in big.columns], *[table[c] for c in extra])
    spark = big.sparkSession
    hot = spark.createDataFrame(hot_rows, table.schema)
    hot_names = [f"_hot_key{i}" for i in range(len(table_keys))]
    hot_named = hot.select(*[F.col(k).alias(n) for k, n in zip(table_keys, hot_names)],
                           *[F.col(c).alias(f"_hot_{c}") for c in extra])
    tagged = big.join(F.broadcast(hot_named), equal(big, [F.col(n) for n in hot_names]), "left")
    hit = F.col(hot_names[0]).isNotNull()
    hot_part = tagged.where(hit).select(
        *[tagged[c] for c in big.columns], *[F.col(f"_hot_{c}").alias(c) for c in extra])
    cold = tagged.where(~hit).select(*[tagged[c] for c in big.columns])
    cold_part = cold.join(table, equal(cold, [table[k] for k in table_keys]), how).select(
        *[cold[c] for c in big.columns], *[table[c] for c in extra])
    return hot_part.unionByName(cold_part)


def _cut(n_left: int, n_right: int, rows: int, output: int) -> tuple[int, int]:
    """Into how many pieces to cut both sides of a key.

    No piece has more than ``rows`` rows and no two pieces give more than
    ``output`` joined rows.  A side shorter than the root of ``output`` stays
    whole if it can, since cutting it would only replicate the other one.
    """
    left, right = math.ceil(n_left / rows), math.ceil(n_right / rows)
    side = max(1, math.isqrt(output))
    if n_right <= side:
        left = max(left, math.ceil(n_left * n_right / output))
    elif n_left <= side:
        right = max(right, math.ceil(n_left * n_right / output))
    else:
        left, right = max(left, math.ceil(n_left / side)), max(right, math.ceil(n_right / side))
    return min(left, n_left), min(right, n_right)


def grid_plan(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              hot_rows: int = DEFAULT_HOT_ROWS, hot_output: int = DEFAULT_HOT_OUTPUT) -> list:
    """``(key, left pieces, right pieces)`` of the keys too heavy for one task.

    A key is heavy by its rows on either side or by the rows it joins to, each
    measured against an average partition.
    """
    n_left = left.groupBy(F.col(left_key).alias("key")).agg(F.count("*").alias("n_left"))
    n_right = right.groupBy(F.col(right_key).alias("key")).agg(F.count("*").alias("n_right"))
    stats = n_left.join(n_right, "key").withColumn("work", F.col("n_left") * F.col("n_right"))
    rows, work, most_rows, most_work = stats.agg(
        F.sum(F.col("n_left") + F.col("n_right")), F.sum("work"),
        F.max(F.greatest("n_left", "n_right")), F.max("work")).first()
    if not work:
        return []
    rows = max(hot_rows, math.ceil(rows / _partitions(left)))
    work = max(hot_output, math.ceil(work / _partitions(left)))
    if most_rows <= rows and most_work <= work:
        return []
    heavy = stats.where((F.greatest("n_left", "n_right") > rows) | (F.col("work") > work)).collect()
    return [(r["key"], *_cut(r["n_left"], r["n_right"], rows, work)) for r in heavy]


def grid_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, plan: list,
              left_basis: list[str], right_basis: list[str]) -> DataFrame:
    """Inner join on ``left_key == right_key`` with the keys of ``plan`` cut into pieces.

    ``plan`` comes from :func:`grid_plan`.  A row's piece is a hash of its
    ``basis`` columns, which must tell the rows of one key apart (pre-aggregate
    repeated rows first).  The result is that of the plain join.
    """
    if not plan:
        return left.join(right, left[left_key] == right[right_key])
    cuts = F.broadcast(left.sparkSession.createDataFrame(plan, "_key BIGINT, _lefts INT, _rights INT"))

    def dealt(df: DataFrame, key: str, basis: list[str], own: str, other: str, cell, name: str) -> DataFrame:
        piece = F.pmod(F.xxhash64(*basis), F.coalesce(F.col(own), F.lit(1)))
        cells = F.transform(F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1), lambda i: cell(piece, i))
        return df.join(cuts, F.col(key) == F.col("_key"), "left").select(*df.columns, F.explode(cells).alias(name))

    rights = F.coalesce(F.col("_rights"), F.lit(1))
    a = dealt(left, left_key, left_basis, "_lefts", "_rights", lambda mine, i: mine * rights + i, "_left_cell")
    b = dealt(right, right_key, right_basis, "_rights", "_lefts", lambda mine, i: i * rights + mine, "_right_cell")
    return a.join(b, (F.col(left_key) == F.col(right_key)) & (F.col("_left_cell") == F.col("_right_cell"))
                  ).drop("_left_cell", "_right_cell")


def salt_plan(hot: list, key: str, count_col: str, piece: int) -> list:
    """``(key, salts)`` for the rows of :func:`hot_key_rows`: one sub-key per piece."""
    return [(row[key], max(2, math.ceil(row[count_col] / piece))) for row in hot]


def expand_multiplicity(df: DataFrame, weight: str, chunk: int = 4096) -> DataFrame:
    """Repeat every row ``weight`` times and drop the weight column.

    Two nested generators keep every intermediate array at most ``chunk`` (or
    ``weight / chunk``) long, so a row with a huge weight streams out without
    building one giant array.
    """
    w = F.col(weight)
    outer = df.withColumn("_chunk", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.floor((w - 1) / chunk).cast("bigint"))))
    inner_len = F.least(F.lit(chunk).cast("bigint"), w - F.col("_chunk") * chunk)
    inner = outer.withColumn("_one", F.explode(F.array_repeat(F.lit(True), inner_len.cast("int"))))
    return inner.drop("_chunk", "_one", weight)
