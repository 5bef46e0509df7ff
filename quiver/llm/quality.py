"""Quality rules whose thresholds adapt to each language and source.

Every document gets a few ratios (symbols per word, share of repeated words,
share of capitals, ...).  Mergeable quantile sketches (KLL) describe how each
ratio is spread within a language and source.  A document fails when one of
its ratios lies far outside the usual spread of its own group, or of the other
sources of its language where its own source allows more than those.

The texts are read once for the sketches and once for the verdicts.  Only the
sketches are shuffled, never a text, so a source that holds most of the corpus
costs no more than any other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.words import SPACE, add_columns, buffer, run_hashes, span_hashes, split_words
from quiver.session import fresh_folder, written
from quiver.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
PUNCTUATION = np.isin(np.arange(256), list(b"!?#*$%&|<>=_~^@"))
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
WINDOW = 5
COUNTS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, n_punctuation bigint, n_capitals bigint")
# ratio: the smallest spread it is credited with, so that a group of uniformly
# clean documents does not reject a text for a single odd character
LEAST_SPREAD = {"symbol_ratio": 0.02, "punctuation_ratio": 0.02, "capital_ratio": 0.02,
                "repeat_ratio": 0.02, "dup_line_ratio": 0.04}
# spreads (upper minus lower quartile) above the upper quartile that are still usual
REACH = 6.0
# a group with this many documents weighs as much as its whole language
PRIOR_DOCS = 50.0
# where the bound of a language lies among the limits of its sources; below the
# middle, so that of two sources the stricter one decides
BOUND_AT = 0.4


def text_counts(batch) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for the texts of an Arrow batch."""
    data, offsets = buffer(batch.column(batch.schema.get_field_index("text")))
    docs = len(offsets) - 1
    words = split_words(data, offsets)

    def per_doc(at):
        return np.bincount(np.searchsorted(offsets, at, side="right") - 1, minlength=docs)

    solid = ~SPACE[data] & ((data & 0xC0) != 0x80)
    found = [np.bincount(words.doc, minlength=docs), per_doc(np.flatnonzero(solid)),
             per_doc(np.flatnonzero(SYMBOLS[data])), _repeated_lines(data, offsets, words),
             _repeated_words(words, docs), per_doc(np.flatnonzero(PUNCTUATION[data])),
             per_doc(np.flatnonzero(CAPITALS[data]))]
    return [x.astype(np.int64) for x in found]


def _seen_before(doc: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (doc, key) pairs: which equal an earlier pair, and which occur twice or more."""
    order = np.lexsort((key, doc))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (doc[order][1:] == doc[order][:-1]) & (key[order][1:] == key[order][:-1])
    later, often = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order] = same[:-1]
    often[order] = same[:-1] | same[1:]
    return later, often


def _repeated_lines(data, offsets, words) -> np.ndarray:
    docs = len(offsets) - 1
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    start, end = cuts[:-1], cuts[1:].copy()
    end -= (end > start) & (data[end - 1] == 10) if len(end) else 0
    filled = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end = start[filled], end[filled]
    doc = np.searchsorted(offsets, start, side="right") - 1
    later, _ = _seen_before(doc, span_hashes(data, start, end))
    return np.bincount(doc[later], minlength=docs)


def _repeated_words(words, docs: int) -> np.ndarray:
    runs = run_hashes(words.hash, WINDOW)
    at = np.flatnonzero(words.doc[:len(runs)] == words.doc[len(words.doc) - len(runs):])
    _, often = _seen_before(words.doc[at], runs[at])
    cover = np.zeros(len(words.doc) + 1, np.int64)
    np.add.at(cover, at[often], 1)
    np.add.at(cover, at[often] + WINDOW, -1)
    return np.bincount(words.doc[np.cumsum(cover[:-1]) > 0], minlength=docs)


def _ratios(counted: DataFrame) -> DataFrame:
    """Ratios of documents with words; null without words, which the sketches skip."""
    n = F.nullif(F.col("n_words"), F.lit(0))
    chars = F.nullif(F.col("word_chars"), F.lit(0))
    return counted.withColumns({
        "symbol_ratio": F.col("n_symbols") / n, "punctuation_ratio": F.col("n_punctuation") / chars,
        "capital_ratio": F.col("n_capitals") / chars, "repeat_ratio": F.col("n_repeat_words") / n,
        "dup_line_ratio": F.col("n_dup_lines") / n})


def thresholds(counted: DataFrame) -> DataFrame:
    """One row for each ``(lang, source)``: the largest usual value of every ratio.

    A group's limits are averaged with those of its language, weighted by the
    group's size, so that a source with a handful of documents borrows from
    the merged sketches of the others.

    No limit is larger than a middling one of all sources of the language, each
    weighted by its size up to ``PRIOR_DOCS``.  So a source full of junk can't
    raise its own limit, nor a very large one that of its language.  A language
    with one source is bounded by the sources of all languages.
    """
    ratios = list(LEAST_SPREAD)
    groups = written(_ratios(counted).groupBy("lang", "source").agg(
        F.count("symbol_ratio").alias("docs"),
        *[F.kll_sketch_agg_double(r).alias(r) for r in ratios]), "quality-sketches").where("docs > 0")

    def limit(sketch: str, ratio: str):
        low, high = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.25, 0.75))
        return high + REACH * F.greatest(high - low, F.lit(LEAST_SPREAD[ratio]))

    def bounds(suffix: str) -> list[Column]:
        weight = F.ceil(F.least("docs", F.lit(PRIOR_DOCS))).cast("bigint")
        return [F.percentile(limit(r, r), F.lit(BOUND_AT), weight).alias(r + suffix) for r in ratios]

    languages = groups.groupBy("lang").agg(
        F.count("*").alias("sources"), *bounds("_bound"), *[F.kll_merge_agg_double(r).alias(f"{r}_lang") for r in ratios])
    own = F.col("docs") / (F.col("docs") + PRIOR_DOCS)
    both = groups.alias("g").join(languages.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang"))).crossJoin(
        F.broadcast(groups.agg(*bounds("_any"))))

    def bounded(r: str) -> Column:
        bound = F.when(F.col("sources") > 1, F.col(f"{r}_bound")).otherwise(F.col(f"{r}_any"))
        return F.least(own * limit(r, r) + (1 - own) * limit(f"{r}_lang", r), bound)

    return both.select(F.col("g.lang").alias("_lang"), F.col("g.source").alias("_source"),
                       *[bounded(r).alias(f"max_{r}") for r in ratios])


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with its counts, ``base_failed`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; a null language or source
    is a group of its own.  ``base_failed``: fewer than 10 words, or more than
    20 % of the words in repeated five-word windows.  ``kept`` is false for
    those and for documents beyond a threshold of their group.  A null or
    empty text has no words and fails.  Repeated rows are judged alike, and
    input columns named like a result are replaced.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "quality-thresholds")
    counted = add_columns(docs.select("text", "lang", "source"), COUNTS, text_counts).drop("text")
    thresholds(counted).write.parquet(path)
    limits = spark.read.parquet(path)
    full = _ratios(add_columns(docs, COUNTS, text_counts)).join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
        "left")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    beyond = reduce(or_, [F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False)) for r in LEAST_SPREAD])
    return full.withColumns({"base_failed": failed, "kept": ~failed & ~beyond}).drop(
        "_lang", "_source", *LEAST_SPREAD, *[f"max_{r}" for r in LEAST_SPREAD])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of the ``documents`` table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                              "n_repeat_words", "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass :func:`judge`, with their own columns only."""
    named = docs.select(F.struct(*docs.columns).alias("row"), "text", "lang", "source")
    return judge(named).where("kept").select("row.*")
