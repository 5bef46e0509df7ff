"""Toxicity scores from a small convolutional text classifier.

Words are embedded by hashing: a word's vector is the sum of those of the word
and of its first letters, which inflected forms share.  Filters over one, two
and three words and max pooling make a text's features, so one offending
phrase counts in a text of any length.  The network is trained in numpy on a
bounded sample of labelled documents, then applied by all tasks.

Thresholds are set for each language, as recognised from the text, and moved
to the same score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.languages import HELD_OUT, Profiles, bundles
from quiver.llm.languages import SIZE as SIZE_OF_PROFILE
from quiver.llm.words import PUNCTUATED, add_columns, buffer, small_batches, span_hashes, split_words
from quiver.sources.tables import read_table

# labelled documents of each class to learn from, at most
LEARN_DOCS = 2500
# first bytes of a word that are embedded besides the whole word
STEMS = (4, 5, 6)
BUCKETS, SIZE, WIDTHS, FILTERS = 1 << 17, 8, (1, 2, 3), 8
EPOCHS, BATCH, RATE = 6, 32, 0.05
# score at which a text counts as toxic
CUT = 0.7


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index of every word, and the buckets of the word and its stems."""
    data, offsets = buffer(texts)
    words = split_words(data, offsets, lower=True, gaps=PUNCTUATED)
    stems = [span_hashes(data, words.start, np.minimum(words.start + n, words.end), lower=True) for n in STEMS]
    return words.doc, (np.stack([words.hash, *stems], 1) >> np.uint64(40)).astype(np.int32) % BUCKETS


def in_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in arrays of bounded size."""
    for batch in small_batches(iter([pa.record_batch([texts], ["text"])])):
        yield batch.column(0)


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The words of several texts in the form that :func:`features` returns."""
    return np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)


class TextNet:
    """Hashed embeddings, convolutions of several widths, max pooling and a logistic output."""

    def __init__(self, texts: list[np.ndarray], toxic: np.ndarray):
        """Start from the log-odds of every bucket among the labelled texts."""
        rng = np.random.default_rng(5)
        seen = np.zeros((2, BUCKETS))
        for words, bad in zip(texts, toxic):
            seen[int(bad), np.unique(words)] += 1
        odds = [(seen[kind] + 0.5) / max(1, (toxic == kind).sum()) for kind in (1, 0)]
        prior = np.log(odds[0] / odds[1])
        prior[seen.sum(0) == 0] = 0
        self.words = (rng.normal(0, 0.01, (BUCKETS, SIZE))).astype(np.float32)
        self.words[:, 0] = np.clip(prior, -1, None) / 4
        self.filters = [rng.normal(0, 0.05, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[:, 0, :FILTERS // 2] += 1 / len(f)
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = np.full(len(WIDTHS) * FILTERS, 0.2, np.float32)
        self.base = np.float32(-2)
        self.steps: dict[int, np.ndarray] = {}

    def pooled(self, doc: np.ndarray, words: np.ndarray, docs: int, where: bool = False):
        """The largest answer of every filter in each text, and optionally the word where it is."""
        vectors = self.words[words].sum(1)
        best = np.zeros((docs, len(self.bias)), np.float32)
        at = np.full(best.shape, -1)
        for k, f in enumerate(self.filters):
            n = max(0, len(doc) - len(f) + 1)
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            answer = sum(vectors[j:j + n] @ f[j] for j in range(len(f))) + self.bias[own]
            inside = np.flatnonzero(doc[:n] == doc[len(doc) - n:])
            if not len(inside):
                continue
            answer, owner = answer[inside], doc[inside]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best[owner[first], own] = np.maximum(np.maximum.reduceat(answer, first), 0)
            if where:
                for a, b in zip(first, [*first[1:], len(owner)]):
                    at[owner[a], own] = inside[a + answer[a:b].argmax(0)]
        return (best, at) if where else best

    def logits(self, doc: np.ndarray, words: np.ndarray, docs: int) -> np.ndarray:
        return self.pooled(doc, words, docs) @ self.out + self.base

    def _descend(self, value: np.ndarray, rows, slope: np.ndarray) -> None:
        """An Adagrad step on some rows."""
        past = self.steps.setdefault(id(value), np.full(value.shape, 1e-2, np.float32))
        np.add.at(past, rows, slope * slope)
        np.add.at(value, rows, -RATE * slope / np.sqrt(past[rows]))

    def learn(self, doc: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> None:
        """One step on a few texts; only the words that won a filter learn."""
        best, at = self.pooled(doc, words, len(toxic), where=True)
        error = (1 / (1 + np.exp(-(best @ self.out + self.base))) - toxic) / len(toxic)
        slopes = error[:, None] * self.out * (best > 0)
        self._descend(self.out, slice(None), error @ best)
        self.base -= RATE * error.sum()
        text, unit = np.nonzero(slopes)
        for k, f in enumerate(self.filters):
            own = unit // FILTERS == k
            t, u = text[own], unit[own]
            slope = slopes[t, u][:, None]
            change = np.zeros_like(f)
            for j in range(len(f)):
                buckets = words[at[t, u] + j]
                np.add.at(change[j].T, u % FILTERS, slope * self.words[buckets].sum(1))
                self._descend(self.words, buckets, np.repeat((slope * f[j][:, u % FILTERS].T)[:, None], words.shape[1], 1))
            self._descend(f, slice(None), change)


class Scorer:
    """A trained network with a threshold for each language."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, langs: list[str | None]):
        order = np.random.default_rng(3).permutation(len(toxic))
        texts, toxic = texts.take(pa.array(order)), toxic[order].astype(np.float32)
        names = sorted({x for x in langs if x is not None})
        known = np.array([names.index(langs[i]) if langs[i] is not None else len(names) for i in order])
        self.profiles, at = None, 0
        sums, words = np.zeros((len(names) + 1, SIZE_OF_PROFILE)), []
        for part in in_parts(texts):
            sums += bundles(part, known[at:at + len(part)], len(sums))
            at += len(part)
            doc, buckets = features(part)
            words += np.split(buckets, np.searchsorted(doc, np.arange(1, len(part))))
        if names:
            self.profiles = Profiles(names, sums[:-1])
        learned = len(toxic) * 4 // 5
        self.net = TextNet(words[:learned], toxic[:learned])
        for _ in range(EPOCHS):
            for at in range(0, learned, BATCH):
                self.net.learn(*joined(words[at:min(at + BATCH, learned)]), toxic[at:min(at + BATCH, learned)])
        self.net.steps.clear()
        logit = np.concatenate([self.net.logits(*joined(words[at:at + BATCH]), len(words[at:at + BATCH]))
                                for at in range(0, len(words), BATCH)])
        weight = np.where(np.arange(len(toxic)) < learned, 0.2, 1.0)  # texts not learned from say more
        self.cuts = np.full(len(names) + 1, self._cut(logit, toxic, weight, 0.0))
        lang = np.concatenate([self.languages(part) for part in in_parts(texts)])
        for k in range(len(names)):
            own = lang == k
            self.cuts[k] = self._cut(logit[own], toxic[own], weight[own], self.cuts[-1])

    @staticmethod
    def _cut(logit, toxic, weight, usual: float) -> float:
        """The threshold with the fewest errors; the middle of the best, drawn to ``usual`` by few texts."""
        if not len(logit):
            return usual
        order = np.argsort(logit)
        value, bad = logit[order], toxic[order] > 0
        wrong = np.r_[0, np.cumsum(np.where(bad, weight[order], 0))] + np.r_[
            np.cumsum(np.where(bad, 0, weight[order])[::-1])[::-1], 0]
        edges = np.r_[value[0] - 1, value, value[-1] + 1]
        best = np.flatnonzero(wrong == wrong.min())
        middle = (edges[best[0]] + edges[best[-1] + 1]) / 2
        few = min(bad.sum(), (~bad).sum())
        return float((few * middle + 10 * usual) / (few + 10)) if usual else float(middle)

    def languages(self, texts: pa.Array) -> np.ndarray:
        return self.profiles.predict(texts)[0] if self.profiles else np.full(len(texts), -1)

    def score(self, texts: pa.Array) -> np.ndarray:
        logit = self.net.logits(*features(texts), len(texts)) - self.cuts[self.languages(texts)]
        return 1 / (1 + np.exp(-np.clip(logit + np.log(CUT / (1 - CUT)), -30, 30)))


def learn_scorer(docs: DataFrame, labels: DataFrame) -> Scorer | None:
    """A scorer from ``docs(doc_id, text, lang)`` and ``labels(doc_id, toxic)``.

    At most ``LEARN_DOCS`` labelled documents of each class are used, chosen by
    a hash of their ids.  None when there are none of a class.
    """
    labels = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(LEARN_DOCS) for kind in (0, 1)]
    chosen = chosen[0].union(chosen[1]).collect()
    ids = docs.sparkSession.createDataFrame(chosen, labels.schema)
    found = docs.select("doc_id", "text", "lang").join(F.broadcast(ids), F.col("doc_id") == F.col("id")).where("text is not null").orderBy(
        "id").select("text", "toxic", "lang").toArrow()
    toxic = found["toxic"].to_numpy()
    if not len(set(toxic)) == 2:
        return None
    return Scorer(found["text"].combine_chunks(), toxic, found["lang"].to_pylist())


def score_toxicity(docs: DataFrame, scorer: Scorer | None) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.7.

    Only ``text`` is looked at.  Null and empty texts score as texts without
    words; without a scorer all scores are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batch):
        values = shared.value.score(batch.column(batch.schema.get_field_index("text"))) if shared.value else np.zeros(
            batch.num_rows)
        return [values.astype(float), (values >= CUT).astype(np.int32)]

    return add_columns(docs, "score double, predicted int", score)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of ``documents``; a third of the ``labels`` is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    scorer = learn_scorer(docs, read_table(spark, folder, "labels").where(f"not ({HELD_OUT})"))
    return score_toxicity(docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "text"), scorer).select(
        "doc_id", "held_out", "score", "predicted")
