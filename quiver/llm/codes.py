"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Vectors are cut into equal parts, and each part position has a codebook of its own,
trained by Lloyd's rounds: assign every part to its nearest entry, then move each
entry to the mean of its parts.  All numbers are integers, so the result doesn't
depend on how rows fall into tasks.

Every part keeps its entry and the exact distance to it.  Once most entries stand
still, most parts need little work: a part whose entry didn't move is compared with
the moved entries only.  Parts whose entry did move are compared with all.

A round is one narrow pass over kept rows; what an executor loses is computed again
from the input.  The driver sees sums for each entry, never vectors but the first ones.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.session import written
from quiver.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
# components are rounded down to steps of one in so many
SCALE = 4096
# larger components would let squared distances outgrow 64 bits
LARGEST = 65536.0
# differences that a task holds at once
AT_ONCE = 4_000_000


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry."""
    return ((parts[:, None, :] - entries[None, :, :]) ** 2).sum(2)


def assign(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> None:
    """Bring ``entry`` and ``distance`` of one position's parts up to date; equally near entries go by index.

    ``moved`` tells which entries of ``book`` changed since the distances were taken.
    """
    there = np.flatnonzero(moved)
    settled = ~moved[entry]
    if not len(there):
        return
    step = max(1, AT_ONCE // book.size)
    for rows, among in ((np.flatnonzero(settled), there), (np.flatnonzero(~settled), np.arange(len(book)))):
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            found = distances(parts[some], book[among])
            best = found.argmin(1)
            near, name = found[np.arange(len(some)), best], among[best]
            if among is there:
                better = (near < distance[some]) | (near == distance[some]) & (name < entry[some])
                some, near, name = some[better], near[better], name[better]
            entry[some], distance[some] = name, near


def _assigned(books: np.ndarray, moved: np.ndarray):
    """A pass that reassigns the parts of all rows ``(row, vector, entry, distance)``."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vector, entry, distance = (batch.column(batch.schema.get_field_index(c)).flatten().to_numpy().reshape(
                batch.num_rows, -1) for c in ("vector", "entry", "distance"))
            parts = vector.reshape(batch.num_rows, len(books), -1).astype(np.int64)
            entry, distance = entry.copy(), distance.copy()
            for i, book in enumerate(books):
                assign(parts[:, i], book, moved[i], entry[:, i], distance[:, i])
            edges = np.arange(batch.num_rows + 1, dtype=np.int32) * len(books)
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(c)) for c in ("row", "vector")]
                + [pa.ListArray.from_arrays(edges, a.ravel()) for a in (entry, distance)],
                names=["row", "vector", "entry", "distance"])
    return run


def _sums(parts: int, entries: int):
    """For each batch: how many parts every entry has, and their sum."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vector, entry = (batch.column(batch.schema.get_field_index(c)).flatten().to_numpy().reshape(
                batch.num_rows, parts, -1) for c in ("vector", "entry"))
            place = entry[:, :, 0] + np.arange(parts) * entries
            sums = np.zeros((parts * entries, vector.shape[2] + 1), np.int64)
            np.add.at(sums[:, 0], place, 1)
            np.add.at(sums[:, 1:], place, vector)
            slot, column = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(column), pa.array(sums[slot, column])],
                                             names=["slot", "column", "total"])
    return run


def compress(vectors: DataFrame, column: str = "embedding", order: str = "vec_id", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``codes`` and ``error``, and the codebooks as an array (part, entry, component).

    ``codes`` names the entry of each part of ``column``, ``error`` is the sum of
    their squared distances, in steps of 1/4096.  The codebooks start from the
    ``entries`` vectors that come first by ``order``; where there are fewer, they
    are smaller.  Left out are vectors that are null, hold a null, a non-finite
    component or one of 65,536 and more, or have another length than the first.
    Repeated rows count as often as they occur.  The result lacks ``column``.
    """
    given = [c for c in vectors.columns if c not in (column, "codes", "error")]
    usable = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False))) & (F.size(column) > 0)
    rows = vectors.where(usable).select(
        F.struct(*given).alias("row"), F.col(order).alias("order"),
        F.transform(column, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))
    first = [row["vector"] for row in rows.orderBy("order", "vector").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    books = np.array([v for v in first if len(v) == length], np.int64).reshape(-1, parts, length // parts).swapaxes(0, 1)
    entries = books.shape[1]
    zeros = F.array_repeat(F.lit(0), parts)
    now = rows.where(F.size("vector") == length).select(
        "row", "vector", zeros.alias("entry"), zeros.cast("array<bigint>").alias("distance"))
    schema, moved, kept = now.schema, np.ones(books.shape[:2], bool), []
    try:
        for _ in range(rounds if entries else 0):
            now = now.mapInArrow(_assigned(books, moved), schema).persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(now)
            sums = np.zeros((parts * entries, length // parts + 1), np.int64)
            for slot, place, total in now.select("vector", "entry").mapInArrow(
                    _sums(parts, entries), "slot bigint, column bigint, total bigint").groupBy(
                    "slot", "column").agg(F.sum("total")).collect():
                sums[slot, place] = total
            used = sums[:, 0] > 0
            new = books.reshape(parts * entries, -1).copy()
            new[used] = sums[used, 1:] // sums[used, :1]
            new = new.reshape(books.shape)
            moved, books = (new != books).any(2), new
            for old in kept[:-1]:
                old.unpersist()
        last = now.mapInArrow(_assigned(books, moved), schema) if entries else now
        found = written(last.select("row", F.col("entry").alias("codes"), F.aggregate(
            "distance", F.lit(0).cast("bigint"), lambda done, x: done + x).alias("error")), "vector-codes")
    finally:
        for old in kept:
            old.unpersist()
    return found.select(*[F.col("row")[c].alias(c) for c in given], "codes", "error"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of the ``embeddings`` table, with the error of each label and a digest of the codebooks."""
    found, books = compress(read_table(spark, folder, "embeddings"))
    labels = found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    code = F.array_join(F.transform("codes", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return found.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
