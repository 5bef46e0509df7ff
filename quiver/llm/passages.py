"""Removal of passages that repeat within or across documents.

A window is a run of 20 words.  Every window names one phrase of six words in
it, chosen by content, so equal windows name equal phrases (winnowing,
Schleimer et al., SIGMOD 2003).  Phrases named in two places recur.  Documents
are dealt into shards; for each shard an Aho-Corasick automaton of its
recurring phrases streams the shard's documents and locates every occurrence.
Only windows that name a phrase found there are compared across the corpus, by
128 bits.

An automaton reads one letter for each word, ten bits of the word's hash, so a
phrase fits a long integer.  Different phrases that are spelled alike only
bring more windows to the comparison.

A shard sends the first occurrence of each window only, so a passage that a
third of all documents share costs one row for each shard.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.llm.words import buffer, mix, run_hashes, small_batches, split_words
from quiver.session import written
from quiver.sources.tables import read_table

WINDOW_WORDS = 20
PHRASE_WORDS = 6
LETTER_BITS = 10
# text in a shard, which one task holds at a time
SHARD_BYTES = 4_000_000


def letters(words) -> np.ndarray:
    """The letter that stands for each word."""
    return words.hash >> np.uint64(64 - LETTER_BITS)


def windows(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every window, the start of the phrase that it names, and the spelling of all phrases."""
    letter = letters(words)
    phrases = np.zeros(max(0, len(letter) - PHRASE_WORDS + 1), np.uint64)
    for j in range(PHRASE_WORDS):
        phrases |= letter[j:j + len(phrases)] << np.uint64(j * LETTER_BITS)
    count = max(0, len(words.doc) - WINDOW_WORDS + 1)
    start = np.flatnonzero(words.doc[:count] == words.doc[len(words.doc) - count:])
    if not len(start):
        return start, start, phrases
    choices = np.lib.stride_tricks.sliding_window_view(mix(phrases), WINDOW_WORDS - PHRASE_WORDS + 1)
    return start, start + choices[start].argmin(1), phrases


def _phrases(batches):
    for batch in small_batches(batches):
        words = split_words(*buffer(batch.column(batch.schema.get_field_index("text"))))
        _, named, phrases = windows(words)
        named = np.unique(named)
        shard = batch.column(batch.schema.get_field_index("shard")).to_numpy()[words.doc[named]]
        found = pd.DataFrame({"phrase": phrases[named].view(np.int64), "shard": shard})
        found = found.groupby(["phrase", "shard"], sort=False).size().reset_index(name="n")
        yield pa.RecordBatch.from_pandas(found, preserve_index=False)


def _recurring(batches):
    """Rows of phrases that occur twice or more; rows come sorted by phrase."""
    held = None
    for batch in batches:
        rows = batch.to_pandas()
        if held is not None:
            rows = pd.concat([held, rows], ignore_index=True)
        phrase, n = rows["phrase"].to_numpy(), rows["n"].to_numpy()
        often = n > 1
        same = phrase[1:] == phrase[:-1]
        often[1:] |= same
        often[:-1] |= same
        # the last row may belong with the next batch
        last = rows.iloc[-1:].copy()
        last["n"] = n[-1] + int(often[-1])
        held = last
        yield pa.RecordBatch.from_pandas(rows[["phrase", "shard"]].iloc[:-1][often[:-1]], preserve_index=False)
    if held is not None and held["n"].iloc[0] > 1:
        yield pa.RecordBatch.from_pandas(held[["phrase", "shard"]], preserve_index=False)


def _spelled(letter: np.ndarray) -> str:
    return (letter + np.uint64(1)).astype("<u4").tobytes().decode("utf-32-le")


def locate(words, phrases: np.ndarray) -> np.ndarray:
    """Which words start one of the spelled ``phrases``, found by automaton."""
    found = np.zeros(len(words.doc), bool)
    if not len(phrases):
        return found
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    shifts = np.arange(PHRASE_WORDS, dtype=np.uint64) * np.uint64(LETTER_BITS)
    spelled = _spelled(phrases[:, None] >> shifts & np.uint64((1 << LETTER_BITS) - 1))
    for at in range(0, len(spelled), PHRASE_WORDS):
        automaton.add_word(spelled[at:at + PHRASE_WORDS])
    automaton.make_automaton()
    # a match across two documents does no harm, since no window names it
    ends = np.fromiter((end for end, _ in automaton.iter(_spelled(letters(words)))), np.int64)
    found[ends - PHRASE_WORDS + 1] = True
    return found


def _candidates(docs: pa.Table, phrases: pa.Table) -> pa.Table:
    """Windows of a shard that may repeat: the first of each, and spans known to repeat one here."""
    none = np.zeros(0, np.int64)
    out = {"window": none, "check": none, "doc_id": none, "row_key": none, "start": none, "stop": none, "repeats": none.astype(bool)}
    docs = docs.combine_chunks().sort_by([("doc_id", "ascending"), ("row_key", "ascending")]) if docs.num_rows else docs
    if docs.num_rows and phrases.num_rows:
        words = split_words(*buffer(docs["text"].combine_chunks()))
        start, named, _ = windows(words)
        start = start[locate(words, phrases["phrase"].to_numpy().view(np.uint64))[named]]
        if len(start):
            window, check = (run_hashes(words.hash, WINDOW_WORDS, seed)[start].view(np.int64) for seed in (7, 9))
            doc, key = (docs[c].to_numpy()[words.doc[start]] for c in ("doc_id", "row_key"))
            begin = np.searchsorted(words.doc, words.doc[start])
            place = start - begin
            # rows are in order of document and start, so the first of each is the earliest
            _, first, code = np.unique(window, return_index=True, return_inverse=True)
            alike = check == check[first][code]
            later = (doc != doc[first][code]) | (key != key[first][code]) | (place != place[first][code])
            spans = np.flatnonzero(alike & later)
            # windows that only half of the bits confuse with another are all sent
            # in order of place, neighbouring rows are alike and take less room in the shuffle
            first = np.sort(np.r_[first, np.flatnonzero(~alike)])
            cut = np.flatnonzero(np.diff(start[spans]) > 1) + 1 if len(spans) else none
            cut = np.union1d(cut, np.flatnonzero(np.diff(words.doc[start[spans]])) + 1).astype(np.int64)
            heads = spans[np.r_[0, cut]] if len(spans) else none
            tails = spans[np.r_[cut - 1, len(spans) - 1]] if len(spans) else none
            out = {"window": np.r_[window[first], window[heads]], "check": np.r_[check[first], check[heads]],
                   "doc_id": np.r_[doc[first], doc[heads]],
                   "row_key": np.r_[key[first], key[heads]],
                   "start": np.r_[place[first], place[heads]],
                   "stop": np.r_[np.zeros(len(first), np.int64), place[tails] + WINDOW_WORDS],
                   "repeats": np.r_[np.zeros(len(first), bool), np.ones(len(heads), bool)]}
    return pa.table(out)


def _without(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """The shard's documents without the words in ``spans``."""
    data, offsets = buffer(docs["text"].combine_chunks())
    words = split_words(data, offsets)
    ids = docs["doc_id"].to_numpy()
    edges = np.searchsorted(words.doc, np.arange(len(ids) + 1))
    cover = np.zeros(len(words.doc) + 1, np.int64)
    if spans.num_rows:
        keys = {c: np.r_[docs[c].to_numpy(), spans[c].to_numpy()] for c in ("doc_id", "row_key")}
        code = pd.DataFrame(keys).groupby(list(keys), sort=False).ngroup().to_numpy()
        code, owner = code[:len(ids)], code[len(ids):]
        order = np.argsort(code, kind="stable")
        low, high = (np.searchsorted(code[order], owner, side=s) for s in ("left", "right"))
        each = np.repeat(np.arange(len(owner)), high - low)
        row = order[np.arange(len(each)) - np.repeat(np.cumsum(high - low) - high, high - low)]
        for column, step in (("start", 1), ("stop", -1)):
            at = np.minimum(edges[row] + spans[column].to_numpy()[each], edges[row + 1])
            np.add.at(cover, at, step)
    kept = np.cumsum(cover[:-1]) == 0
    doc, end = words.doc[kept], words.end[kept]
    marks = np.zeros(len(data) + 1, np.int64)
    marks[words.start[kept]] += 1
    marks[end] -= 1
    stay = np.cumsum(marks[:-1]) > 0
    gaps = end[:-1][doc[1:] == doc[:-1]] if len(doc) else end
    data = data.copy()
    data[gaps] = 32
    stay[gaps] = True
    sizes = np.r_[0, np.cumsum(stay)][offsets]
    text = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[stay]))
    n = np.diff(edges)
    return pa.table({"doc_id": docs["given_id"], "n_words": n,
                     "n_removed": n - np.bincount(doc, minlength=len(ids)), "kept_text": text.cast(pa.string())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` for every row of ``docs(doc_id, text)``.

    A word goes when a 20-word window over it also starts earlier: in a
    document with a smaller ``doc_id``, or earlier in its own.  Windows are
    judged on the input.  The words left are joined by one space.  Null and
    empty texts have no words.  Rows that share a ``doc_id`` count as one
    document and lose the same words.  Rows without one come last, each a
    document of its own; they are written once, so that their keys stay the same.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("given_id"), "text")
    nameless = written(docs.where("given_id is null").withColumn(
        "row_key", F.monotonically_increasing_id() + 1), "texts-without-id")
    docs = docs.where("given_id is not null").withColumn("row_key", F.lit(0).cast("bigint")).unionByName(nameless)
    shard = F.pmod(F.xxhash64("doc_id", "row_key"), F.lit(shards)).cast("int").alias("shard")
    docs = docs.withColumn("doc_id", F.coalesce("given_id", F.lit(2**63 - 1))).select("*", shard)
    phrases = docs.select("shard", "text").mapInArrow(_phrases, "phrase bigint, shard int, n bigint")
    phrases = phrases.repartition("phrase").sortWithinPartitions("phrase").mapInArrow(
        _recurring, "phrase bigint, shard int")
    found = docs.groupBy("shard").cogroup(phrases.groupBy("shard")).applyInArrow(
        _candidates, "window bigint, check bigint, doc_id bigint, row_key bigint, start bigint, stop bigint, "
                     "repeats boolean")
    order = Window.partitionBy("window", "check", "repeats").orderBy("doc_id", "row_key", "start")
    spans = found.withColumn("place", F.rank().over(order)).where("repeats or place > 1").select(
        shard, "doc_id", "row_key", "start",
        F.when(F.col("repeats"), F.col("stop")).otherwise(F.col("start") + WINDOW_WORDS).alias("stop"))
    return docs.groupBy("shard").cogroup(spans.groupBy("shard")).applyInArrow(
        _without, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of each document of ``documents``."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
