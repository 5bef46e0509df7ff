"""Benchmark decontamination: find documents that hold test items, edited ones too.

Three-word seeds of the test items that are rare by the corpus's own word
counts lead to the passages that may hold an item.  Smith-Waterman alignment of
the words then scores each passage, so that changed, added and dropped words
lower the score but don't hide the copy.

The test items are taken in blocks of bounded size, each sent to all tasks; the
documents are only read, never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quiver.llm.words import PUNCTUATED, add_columns, buffer, run_hashes, small_batches, split_words
from quiver.sources.tables import read_table

SEED_WORDS = 3
# a seed is rare when chance makes fewer of it than this in a million words
CHANCE_PER_MILLION = 0.02
# share of an item's words that an alignment must be worth
LEAST_SCORE = 0.4
# and the number of words it must be worth at least
LEAST_WORDS = 6
BLOCK_CHARS = 4_000_000


def item_blocks(items: DataFrame) -> Iterator[dict]:
    """The test items ``(item_id, text)`` as word hashes, in blocks of bounded text size."""
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield _block(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _block(ids, texts)


def _block(ids: list, texts: list) -> dict:
    words = split_words(*buffer(pa.array(texts)), lower=True, gaps=PUNCTUATED)
    return {"ids": ids, "words": words.hash, "edges": np.searchsorted(words.doc, np.arange(len(ids) + 1))}


def _word_counts(vocabulary: np.ndarray):
    def run(batches):
        counts, total = np.zeros(len(vocabulary), np.int64), 0
        for batch in small_batches(batches):
            words = split_words(*buffer(batch.column(0)), lower=True, gaps=PUNCTUATED).hash
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            counts += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
            total += len(words)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, used]), pa.array(np.r_[total, counts[used]])],
                                         names=["word", "n"])
    return run


def rare_seeds(docs: DataFrame, block: dict) -> dict:
    """The block with its rare seeds: hashes in order, and the item and place of each.

    Chance is judged from the corpus counts of the single words, which a leaked
    item hardly moves.  An item of common words keeps the rarest quarter.
    """
    words, edges = block["words"], block["edges"]
    vocabulary, code = np.unique(words, return_inverse=True)
    seeds = run_hashes(words, SEED_WORDS)
    item = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    at = np.flatnonzero(item[:len(seeds)] == item[len(item) - len(seeds):])
    if not len(at):
        return block | {"seeds": seeds[at], "item": at, "place": at}
    found = docs.select("text").mapInArrow(_word_counts(vocabulary), "word bigint, n bigint").groupBy("word").agg(
        F.sum("n")).toPandas().to_numpy()
    counts = np.zeros(len(vocabulary) + 1)
    counts[found[:, 0].astype(np.int64)] = found[:, 1]
    share = (counts[:-1] / max(1.0, counts[-1]))[code]
    chance = 1e6 * np.prod([share[at + k] for k in range(SEED_WORDS)], axis=0)
    limit = np.full(len(edges) - 1, CHANCE_PER_MILLION)
    for i in np.unique(item[at]):
        limit[i] = max(CHANCE_PER_MILLION, np.quantile(chance[item[at] == i], 0.25))
    at = at[chance <= limit[item[at]]]
    at = at[np.argsort(seeds[at], kind="stable")]
    return block | {"seeds": seeds[at], "item": item[at], "place": at - edges[item[at]]}


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of rows of word hashes; 0 pads both.

    An equal word scores 1, a changed, added or dropped one -0.5.
    """
    rows, width = passages.shape
    slope = np.arange(width + 1) * 0.5
    above, best = np.zeros((rows, width + 1)), np.zeros(rows)
    for k in range(items.shape[1]):
        word = items[:, k:k + 1]
        now = np.zeros((rows, width + 1))
        now[:, 1:] = above[:, :-1] + np.where((word == passages) & (word != 0), 1.0, -0.5)
        now = np.maximum(np.maximum(now, above - 0.5), 0)
        above = np.maximum.accumulate(now + slope, axis=1) - slope
        best = np.maximum(best, above.max(1))
    return best


def find_items(texts: pa.Array, block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, item index and score of every item found in the texts."""
    none = np.zeros(0, np.int64)
    seeds, edges = block["seeds"], block["edges"]
    words = split_words(*buffer(texts), lower=True, gaps=PUNCTUATED)
    runs = run_hashes(words.hash, SEED_WORDS)
    if not len(seeds) or not len(runs):
        return none, none, none.astype(float)
    low = np.searchsorted(seeds, runs)
    hit = np.flatnonzero(seeds[np.minimum(low, len(seeds) - 1)] == runs)
    low, high = low[hit], np.searchsorted(seeds, runs[hit], side="right")
    each = np.repeat(np.arange(len(hit)), high - low)
    seed = np.arange(len(each)) - np.repeat(np.cumsum(high - low) - high, high - low)
    item = block["item"][seed]
    size = np.diff(edges)[item]
    begin = np.searchsorted(words.doc, words.doc[hit[each]])
    # where the item would start, in steps of half its length
    step = (hit[each] - begin - block["place"][seed]) // (size // 2 + 1)
    spots = np.unique(np.stack([words.doc[hit[each]], item, step], 1), axis=0)
    text, item, step = spots.T
    score = np.zeros(len(spots))
    size = np.diff(edges)[item]
    first = np.searchsorted(words.doc, text)
    last = np.searchsorted(words.doc, text, side="right")
    order = np.argsort(size, kind="stable")
    for part in np.split(order, np.arange(500, len(order), 500)):
        if len(part):
            m = size[part].max()
            a = np.arange(m)
            left = edges[item[part]][:, None] + a
            left = np.where(a < size[part][:, None], block["words"][np.minimum(left, edges[-1] - 1)], 0)
            b = (first[part] + step[part] * (size[part] // 2 + 1) - size[part] // 2)[:, None] + np.arange(3 * m)
            there = (b >= first[part][:, None]) & (b < last[part][:, None])
            score[part] = align(left, np.where(there, words.hash[np.clip(b, 0, len(words.hash) - 1)], 0))
    good = (score >= LEAST_SCORE * size) & (score >= LEAST_WORDS)
    return text[good], item[good], (score / np.maximum(size, 1))[good]


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score)`` for every test item that a document holds.

    ``score`` is 1 for a verbatim copy.  Null and empty texts hold and are
    nothing, and so does an item of fewer than six words.  Repeated documents
    or items give a row each; ids may be null.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " \
             f"item_id {items.schema['item_id'].dataType.simpleString()}, score double"
    kind = items.schema["item_id"].dataType
    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        block = rare_seeds(docs, block)

        def run(batches, block=block):
            ids = pa.array(block["ids"], to_arrow_type(kind))
            for batch in small_batches(batches):
                text, item, score = find_items(batch.column(1), block)
                pairs = pa.table({"doc_id": batch.column(0).take(pa.array(text)), "item_id": ids.take(pa.array(item)),
                                  "score": score}).group_by(["doc_id", "item_id"]).aggregate([("score", "max")])
                yield from pairs.rename_columns(["doc_id", "item_id", "score"]).to_batches()

        found = found.union(docs.mapInArrow(run, schema))
    return found


def documents_with_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``documents`` that hold an item of ``benchmark``."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    columns = docs.columns
    clean = docs.select(F.struct(*columns).alias("row"), "text")
    for block in item_blocks(items):
        block = rare_seeds(docs, block)

        def leaked(batch, block=block):
            text, _, _ = find_items(batch.column(batch.schema.get_field_index("text")), block)
            return [np.isin(np.arange(batch.num_rows), text)]

        clean = add_columns(clean, "leaked boolean", leaked).where("not leaked")
    return clean.select("row.*")
