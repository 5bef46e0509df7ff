"""Vectorised word splitting and hashing over Arrow text columns.

A word is a run of bytes other than space and the control characters 9 to 13.
Each word gets a 64-bit hash, and runs of words get one from the hashes of
their words, so that tasks compare word sequences without making strings.
Hashes depend on nothing but the words: they are equal on every executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# text bytes handled at once in a task; a longer single text is taken whole
CHUNK_BYTES = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit values for ``seed``."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * BASE + np.uint64(seed)) | np.uint64(1)


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# also splits words at ASCII punctuation
PUNCTUATED = SPACE.copy()
PUNCTUATED[[b for b in range(128) if not chr(b).isalnum()]] = True
BYTE_CODES = random_words(256, 1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = 0x2545F4914F6CDD1D
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


class Words(NamedTuple):
    """Words of several texts: ``doc`` is the text's index, ``start`` and ``end`` byte offsets."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null: empty) and the offsets of its texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every byte span; with ``lower``, A-Z count as a-z."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = 1 << max(16, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER_CODES if lower else BYTE_CODES)[data] * power[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64) * BASE)


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
                gaps: np.ndarray = SPACE) -> Words:
    """All words of the texts that ``offsets`` cut out of ``data``; ``gaps`` marks the bytes between words."""
    none = np.zeros(0, np.int64)
    if not len(data):
        return Words(none, none, none, np.zeros(0, np.uint64))
    space = gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = edge.copy()
    before[1:] |= space
    after = edge
    after[:-1] |= space
    start = np.flatnonzero(~space & before[:-1])
    end = np.flatnonzero(~space & after[1:]) + 1
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(doc, start, end, span_hashes(data, start, end, lower))


def run_hashes(hashes: np.ndarray, n: int, seed: int = 7) -> np.ndarray:
    """A hash of every run of ``n`` consecutive values; run i starts at value i."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for j, factor in enumerate(random_words(n, seed)):
        out += hashes[j:j + count] * factor
    return mix(out)


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text, or of one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def add_columns(docs: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], list],
                text: str = "text") -> DataFrame:
    """``docs`` with the columns named in ``fields`` (DDL) added by ``compute``.

    ``compute`` gets Arrow batches of bounded text size and returns one array
    for each new column.  Input columns of the same name are replaced.
    """
    new = T.StructType.fromDDL(fields)
    kept = [c for c in docs.columns if c not in new.names]
    schema = T.StructType([docs.schema[c] for c in kept] + list(new.fields))

    def run(batches):
        for batch in small_batches(batches, text):
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(
                arrays + [a if isinstance(a, pa.Array) else pa.array(a) for a in compute(batch)],
                names=kept + new.names)

    return docs.mapInArrow(run, schema)
