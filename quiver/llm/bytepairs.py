"""Byte-level BPE: texts to token ids and back, by SQL inside each task.

A text is split into words, and a word into its bytes.  In every word the
leftmost pair of neighbouring tokens whose union has the lowest rank becomes one
token, until no pair is in the vocabulary.  A recursive DuckDB query does this for
all new words of a batch at once; a task remembers the words that it has seen.
Decoding joins ids with the vocabulary and strings their bytes together in order.

Ids are kept as packed little-endian unsigned 32-bit numbers, the form in which
training files hold them; ``numpy.frombuffer(tokens, "<u4")`` unpacks them.
"""

from __future__ import annotations

import base64
import os

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.words import add_columns
from quiver.sources.tables import read_table

# how a text is cut into words before bytes are merged; white space as Unicode defines it
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# the query takes a step for every merge of a word, so longer words are left to tiktoken
LONG_WORD_BYTES = 500
# words that a task remembers
KNOWN_WORDS = 500_000

# every way to cut a token into two others
MERGES = """create table merges as
select a.id::bigint * 65536 + b.id as pair, whole.id as token
from (select id, piece, unnest(range(1, length(piece))) as cut from vocabulary) whole
join vocabulary a on a.piece = whole.piece[:cut] join vocabulary b on b.piece = whole.piece[cut + 1:]"""

# best: the token that a pair makes, then its place
ENCODE = """with recursive state(word, tokens) using key (word) as (
  select word, tokens from symbols
  union
  select word, list_concat(tokens[:best % 1048576 - 1], [(best // 1048576)::int], tokens[best % 1048576 + 2:])
  from state join (
    select word, min(token::bigint * 1048576 + place) as best from (
      select word, unnest(range(1, len(tokens))) as place,
        unnest(tokens[:-2])::bigint * 65536 + unnest(tokens[2:]) as pair from state)
    join merges using (pair) group by word) using (word))
select word, tokens from state order by word"""

DECODE = """select text, string_agg(piece, '' order by place) as bytes
from ids join vocabulary using (id) group by text order by text"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file with their ids, which are their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _vocabulary(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    """A database with the table ``vocabulary(piece, id)``; a character of a piece stands for a byte."""
    database = duckdb.connect(config={"threads": 1})
    database.register("tokens", pa.table({"piece": [token.decode("latin-1") for token in ranks],
                                          "id": pa.array(ranks.values(), pa.int32())}))
    database.execute("create table vocabulary as select * from tokens")
    return database


class Encoder:
    """Token ids of texts; words seen before are looked up."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.database = _vocabulary(self.ranks)
        self.database.execute(MERGES)
        self.of_byte = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)
        self.split = regex.compile(SPLIT)
        self.whole = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={})
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Merge the bytes of new words and remember their ids.  A word that is a token itself stays whole."""
        found, merging = [], []
        for number, word in enumerate(words):
            spelt = word.encode()
            found.append([self.ranks.get(spelt)])
            if found[-1] == [None]:
                if len(spelt) > LONG_WORD_BYTES:
                    found[-1] = self.whole.encode_ordinary(word)
                else:
                    merging.append((number, spelt))
        if merging:
            numbers, spelt = zip(*merging)
            edges = np.cumsum([0, *map(len, spelt)], dtype=np.int32)
            tokens = self.of_byte[np.frombuffer(b"".join(spelt), np.uint8)]
            self.database.register("symbols", pa.table({
                "word": numbers, "tokens": pa.ListArray.from_arrays(edges, tokens)}))
            merged = self.database.sql(ENCODE).fetchnumpy()
            for number, ids in zip(numbers, merged["tokens"]):
                found[number] = ids
        self.known |= {word: len(self.known) + number for number, word in enumerate(words)}
        self.ids = np.concatenate([self.ids, *found], dtype=np.uint32, casting="unsafe")
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [self.split.findall(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = set().union(*words) - self.known.keys()
        if new:
            self.learn(list(new))
        code = np.fromiter((self.known[word] for text in words for word in text), np.int64)
        first, size = self.ends[code], self.ends[code + 1] - self.ends[code]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(first - ends + size, size) + np.arange(size.sum())]
        return np.split(ids, np.r_[0, ends][np.cumsum([len(text) for text in words])][:-1])


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``tokens``: the packed token ids of its column ``text``.

    ``ranks_path`` is a ``.tiktoken`` file that every executor has.  There are
    no special tokens: their names are ordinary text.  Null and empty texts
    have no tokens.  An input column ``tokens`` is replaced.
    """
    held = []

    def compute(batch):
        if not held:
            held.append(Encoder(ranks_path))
        texts = [text or "" for text in batch.column(batch.schema.get_field_index("text")).to_pylist()]
        return [pa.array([ids.astype("<u4").tobytes() for ids in held[0].encode(texts)], pa.binary())]

    return add_columns(docs, "tokens binary", compute)


def decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``decoded``: the bytes that the packed ids of its column ``tokens`` stand for.

    They are UTF-8 when the ids come from a whole text.  Null and empty
    ``tokens`` give no bytes, as do ids that the vocabulary lacks.  An input
    column ``decoded`` is replaced.
    """
    held = []

    def compute(batch):
        if not held:
            held.append(_vocabulary(read_ranks(ranks_path)))
        packed = [ids or b"" for ids in batch.column(batch.schema.get_field_index("tokens")).to_pylist()]
        ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
        text = np.repeat(np.arange(len(packed)), [len(one) // 4 for one in packed])
        held[0].register("ids", pa.table({"text": text, "id": ids, "place": np.arange(len(ids))}))
        found = held[0].sql(DECODE).fetchnumpy()
        decoded = [b""] * len(packed)
        for row, spelt in zip(found["text"].tolist(), found["bytes"]):
            decoded[row] = spelt.encode("latin-1")
        return [pa.array(decoded, pa.binary())]

    return add_columns(docs, "decoded binary", compute, "tokens")


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digests of the tokens of each document of ``documents``, and of the bytes they decode to.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = decode(encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)
    return found.select("doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
