"""Packing of tokenised documents into as few training sequences as possible.

What matters for packing is only how many pieces there are of each length, at
most one number for each length up to the sequence length.  The plan is made
from these counts: Martello-Toth dominance first fixes the sequences that some
best packing has for certain, then best fit fills the rest, a whole group of
equal sequences at a time.  Every piece finds its place from its length and its
number among the pieces of that length, so no task ever sees more than its own
pieces.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.llm.words import small_batches
from quiver.session import fresh_folder
from quiver.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# how the vocabulary's tokenizer cuts a text before it merges bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# characters of white space in a row that the tokenizer of ranks is not given
LONG_SPACE = 10_000
LONG_SPACES = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


@lru_cache(maxsize=1)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a file of ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def full_tokenizer(path: str) -> tokenizers.Tokenizer:
    """The tokenizer with special tokens, from the ``.json`` file beside the file of ranks."""
    return tokenizers.Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def encoder(path: str) -> Callable[[str], np.ndarray]:
    """The function that gives the token ids of a text.

    The tokenizer of ranks is several times as fast, but knows no special
    tokens and fails on very long white space.  Texts with either go to the
    full one; the ids of all others are the same.
    """
    fast, full = tokenizer(path), full_tokenizer(path)
    special = [token.content for token in full.get_added_tokens_decoder().values()]

    def encode(text: str) -> np.ndarray:
        if any(token in text for token in special) or len(text) >= LONG_SPACE and LONG_SPACES.search(text):
            return np.array(full.encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, disallowed_special=())

    return encode


def cut(tokens: int, limit: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; only the first may be short."""
    first = (tokens - 1) % limit + 1
    return [(0, first)] + [(at, limit) for at in range(first, tokens, limit)]


def _pieces(path: str, limit: int):
    def run(batches):
        encode = encoder(path)
        seen = np.zeros(limit + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in small_batches(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text or ""), END_OF_TEXT).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), limit)):
                    rows.append((doc, piece, start, length, zlib.crc32(ids[start:start + length].tobytes()),
                                 part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[
                "doc_id", "piece", "start", "length", "ids_crc32", "part", "number"])
    return run


def plan(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Groups of equal sequences: how many, and the pieces of each length in one.

    ``counts[n]`` pieces have length n; the last index is the sequence length.
    """
    left, limit, groups = counts.astype(np.int64).copy(), len(counts) - 1, []

    def fix(lengths: list[int]) -> None:
        sizes, copies = np.unique(lengths, return_counts=True)
        many = int((left[sizes] // copies).min())
        if many:
            left[sizes] -= many * copies
            groups.append((many, dict(zip(sizes.tolist(), copies.tolist()))))

    # full sequences, and pairs that fill one: no other choice is better
    for n in range(limit, (limit - 1) // 2, -1):
        fix([n] if n == limit else [n, limit - n])
    while (sizes := np.flatnonzero(left)).size:
        large = int(sizes[-1])
        room = limit - large
        left[large] -= 1
        small = np.flatnonzero(left)
        two = small[:1].sum() + (small[0] if small.size and left[small[0]] > 1 else small[1:2].sum())
        chosen = [large]
        if small.size and small[0] <= room and (two > room or small.size + left[small[0]] == 2):
            # dominance: at most one more fits, so the largest that does is right
            chosen.append(int(small[np.searchsorted(small, room, side="right") - 1]))
        else:
            taken = []
            while room and (small := np.flatnonzero(left[:room + 1])).size:
                exact = small[(left[room - small] > (2 * small == room)) & (small < room)]
                best = int(exact[-1]) if exact.size and small[-1] < room else int(small[-1])
                left[best] -= 1
                taken.append(best)
                room -= best
            np.add.at(left, taken, 1)
            chosen += taken
        left[large] += 1
        fix(chosen)
    return groups


def places(groups: list[tuple[int, dict[int, int]]], limit: int) -> np.ndarray:
    """Rows ``(length, from number, copies in a sequence, first sequence, offset)`` in order."""
    used, rows, sequence = np.zeros(limit + 1, np.int64), [], 0
    for many, lengths in groups:
        offset = 0
        for length, copies in lengths.items():
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += many * copies
            offset += length * copies
        sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, ranks_path: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document goes.

    ``docs(doc_id, text)``.  A document is its tokens and a closing id 0; null
    and empty texts have the closing id only.  Longer ones than ``limit`` are
    cut.  Returns ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    path = fresh_folder(spark, "pieces")
    docs.select("doc_id", "text").mapInArrow(
        _pieces(ranks_path, limit), f"doc_id {kind}, piece bigint, start bigint, length bigint, "
                                    "ids_crc32 bigint, part bigint, number bigint").write.parquet(path)
    pieces = spark.read.parquet(path)
    parts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    counts = np.zeros(limit + 1, np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    table = places(plan(counts), limit)

    def place(batches):
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "number"))
            # rows of the table are in order of length and number
            at = np.empty(len(length), np.int64)
            for n in np.unique(length):
                low, high = np.searchsorted(table[:, 0], [n, n + 1])
                own = length == n
                at[own] = low + np.searchsorted(table[low:high, 1], number[own], side="right") - 1
            _, first, copies, sequence, offset = table[at].T
            turn = number - first
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + [pa.array(sequence + turn // copies), pa.array(offset + turn % copies * length)],
                names=batch.schema.names[:5] + ["sequence_id", "offset"])

    numbered = pieces.join(parts.select("part", "length", "before"), ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number"))
    return numbered.mapInArrow(place, f"doc_id {kind}, piece bigint, start bigint, length bigint, "
                                      "ids_crc32 bigint, sequence_id bigint, offset bigint").withColumn(
        "piece", F.col("piece").cast("int"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_table(spark, folder, "documents"), ranks)
