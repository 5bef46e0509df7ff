"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  A letter triple's vector
binds the three, each permuted by its place; the vectors of all triples of a
language's documents, bundled by addition, are its prototype.  A document gets
the language whose prototype has the largest cosine with its own bundle.

The cosine's dot product is a sum over the document's triples, so tasks look up
each distinct triple's product with the prototypes once and never build a
vector for a document.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.words import add_columns, buffer, mix, small_batches
from quiver.sources.tables import read_table

# numbers in a vector, a multiple of 64
SIZE = 2048
UNKNOWN = "und"
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 3 = 1"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case code point of every letter; 0 for other characters."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))], np.int64)


def triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and code of every letter triple; word ends count as a letter."""
    data, offsets = buffer(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    ends = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    # one gap before and one after each text
    letters = np.zeros(len(points) + 2 * len(offsets), np.int64)
    owner = np.full(len(letters), -1)
    place = np.arange(len(points)) + 2 * doc + 1
    letters[place], owner[place] = _letters()[points], doc
    kept = np.flatnonzero((letters > 0) | (np.r_[letters[1:], 0] > 0) | (np.r_[0, letters[:-1]] > 0))
    letters, owner = letters[kept], owner[kept]
    middle = np.flatnonzero(letters[1:-1]) + 1
    return owner[middle], letters[middle - 1] << 42 | letters[middle] << 21 | letters[middle + 1]


def vectors(codes: np.ndarray) -> np.ndarray:
    """The +1 and -1 vectors of letter triples."""
    lanes = np.arange(1, SIZE // 64 + 1, dtype=np.uint64) << np.uint64(32)
    bound = np.zeros((len(codes), len(lanes)), np.uint64)
    for place in range(3):
        letter = (codes >> (21 * place) & 0x1FFFFF).astype(np.uint64)
        bound ^= np.roll(mix(letter[:, None] + lanes), place, axis=1)
    return np.unpackbits(bound.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def bundles(texts: pa.Array, groups: np.ndarray, count: int) -> np.ndarray:
    """The summed vectors of the triples of each group of texts."""
    doc, code = triples(texts)
    code, distinct = pd.factorize(code)
    total = np.zeros((count, SIZE))
    counts = np.bincount(groups[doc] * len(distinct) + code, minlength=count * len(distinct)).reshape(count, -1)
    for at in range(0, len(distinct), 2000):
        total += counts[:, at:at + 2000].astype(np.float32) @ vectors(distinct[at:at + 2000])
    return total


class Profiles:
    """Prototypes of languages; ``sums`` holds one bundle for each."""

    def __init__(self, names: list[str], sums: np.ndarray):
        self.names = names
        unit = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        # what all languages share tells none apart
        unit = unit - unit.mean(0) if len(names) > 1 else unit
        self.prototypes = (unit / np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language, -1 without a letter, and a score from 0 to 1."""
        doc, code = triples(texts)
        code, distinct = pd.factorize(code)
        parts = [vectors(distinct[at:at + 2000]) @ self.prototypes.T for at in range(0, len(distinct), 2000)]
        product = np.concatenate(parts) if parts else np.zeros((0, len(self.names)))
        total = np.stack([np.bincount(doc, product[code, k], len(texts)) for k in range(len(self.names))], 1)
        best = total.argmax(1)
        positive = np.maximum(total, 0)
        score = positive.max(1) / np.maximum(positive.sum(1), 1e-9)
        none = np.bincount(doc, minlength=len(texts)) == 0
        return np.where(none, -1, best), np.where(none, 0.0, score)


def _sum_by_language(batches):
    sums: dict[str, np.ndarray] = {}
    for batch in small_batches(batches):
        group, names = pd.factorize(batch.column(1).to_pandas())
        for name, total in zip(names, bundles(batch.column(0), group, len(names))):
            sums[name] = sums.get(name, 0) + total
    for name, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * SIZE), pa.array(np.arange(SIZE)), pa.array(total.astype(np.int64))],
            names=["lang", "place", "value"])


def learn_profiles(docs: DataFrame) -> Profiles:
    """Profiles from all of ``docs(text, lang)`` with both.

    Only one vector for each language reaches Spark's driver.
    """
    sums = docs.select("text", "lang").where("text is not null and lang is not null").mapInArrow(
        _sum_by_language, "lang string, place bigint, value bigint").groupBy("lang", "place").agg(
        F.sum("value").alias("value")).toPandas()
    table = sums.pivot(index="lang", columns="place", values="value").sort_index()
    return Profiles(list(table.index), table.to_numpy(float).reshape(len(table), SIZE if len(table) else 0))


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged by ``text`` alone.

    Null texts and those without a letter are ``und`` with a score of 0, and so
    is every text when no language was learned.
    """
    def predict(batch):
        if not profiles.names:
            return [pa.array([UNKNOWN] * batch.num_rows), np.zeros(batch.num_rows)]
        best, score = profiles.predict(batch.column(batch.schema.get_field_index("text")))
        return [pa.array(np.array([*profiles.names, UNKNOWN], object)[best], pa.string()), score]

    return add_columns(docs, "lang_pred string, score double", predict)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``documents``; a third of them is held out from learning."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.expr(HELD_OUT))
    return identify(docs.select("doc_id", "held_out", "text"), learn_profiles(docs.where("not held_out"))).select(
        "doc_id", "held_out", "lang_pred", "score")
