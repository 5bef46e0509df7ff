"""Similarity join of documents on the Jaccard index of their word shingles.

Documents with equal shingle sets are one class.  Classes whose MinHash
sketches agree in a band may be similar; connected groups of such classes are
joined exactly with signature trees: every node holds the OR of its documents'
shingle bitmaps and their range of set sizes, and a traversal of node pairs
drops those whose largest possible overlap is too small.  The links found form
the components.

With 76 bands of 7 values, two documents right at a similarity of 0.85 share no
band with probability 2e-13, and 2e-8 at 0.8; it is less for more similar ones.
Groups too large for a task are cut into blocks, and every pair of blocks is
joined in a task of its own.  Small groups share a task, about half a block in
each, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.words import buffer, mix, random_words, run_hashes, small_batches, split_words
from quiver.operators.components import components
from quiver.session import fresh_folder
from quiver.sources.tables import read_table

SHINGLE_WORDS = 4
PERCENT = 85
BANDS, ROWS = 76, 7
# shingles joined in one task, about 8 bytes each
BLOCK_SHINGLES = 1_000_000
FANOUT = 8
# wider signatures than this are folded; overlaps are then checked on the sets
SIGNATURE_BITS = 8192
PAIRS_AT_ONCE = 200_000


def shingle_sets(batch, n: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; A-Z count as a-z.

    A text of fewer than ``n`` words has one shingle, all its words; one
    without words has none.
    """
    data, offsets = buffer(batch.column(batch.schema.get_field_index("text")))
    words = split_words(data, offsets, lower=True)
    runs = run_hashes(words.hash, n)
    edges = np.searchsorted(words.doc, np.arange(len(offsets)))
    sets = []
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a >= n:
            sets.append(np.unique(runs[a:b - n + 1]))
        else:
            sets.append(run_hashes(words.hash[a:b], int(b - a), seed=8)[:int(b > a)])
    return sets


def sketch(items: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """A MinHash sketch: equal positions of two sketches estimate the Jaccard index.

    Every round deals the items into ``size`` bins; a bin keeps the least value
    of the first round that reaches it (Dahlgaard et al., FOCS 2017).
    """
    bins = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    first, rounds = 0, max(1, 4 * size // len(items))
    while bins.max() == np.iinfo(np.uint64).max:
        number = np.arange(first, first + rounds, dtype=np.uint64)
        drawn = mix(items[None, :] ^ mix(number + np.uint64(1))[:, None])
        value = (drawn >> np.uint64(20)) | (number[:, None] << np.uint64(44))
        np.minimum.at(bins, ((drawn & np.uint64(0xFFFFF)) * np.uint64(size) >> np.uint64(20)).ravel().astype(np.int64),
                      value.ravel())
        first += rounds
    return bins


def _profile(shingle_words: int):
    def run(batches):
        factors, names = random_words(ROWS, 3), random_words(BANDS, 4)
        for batch in small_batches(batches):
            sets = shingle_sets(batch, shingle_words)
            marks = [np.array([mix(s + np.uint64(k)).sum(dtype=np.uint64) for s in sets]).view(np.int64) for k in (1, 2)]
            keys = [mix((sketch(s).reshape(BANDS, ROWS) * factors).sum(1, dtype=np.uint64) ^ names).view(np.int64)
                    if len(s) else np.zeros(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("doc_id")),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(marks[0]), pa.array(marks[1]),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)], dtype=np.int32), np.concatenate(keys))],
                names=["doc_id", "n_shingles", "mark1", "mark2", "keys"])
    return run


class SignatureTree:
    """Shingle sets under nodes with OR-combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        self.order = np.argsort([s[0] for s in sets], kind="stable")
        every = np.concatenate(sets)
        values, code, seen = np.unique(every, return_inverse=True, return_counts=True)
        shared = seen > 1  # only these can be in an overlap
        bits = int(min(max(64, shared.sum()), SIGNATURE_BITS)) + 63 & ~63
        place = (np.cumsum(shared) - 1) % bits
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        in_use = shared[code]
        owner, place = owner[in_use], place[code[in_use]]
        maps = np.zeros((len(sets), bits), bool)
        maps[owner, place] = True
        common = np.bincount(owner, minlength=len(sets))
        # shingles that share a bit with another of their document
        slack = common - maps.sum(1)
        packed = np.packbits(maps, axis=1).view(np.uint64)
        low, order = self.sizes, self.order
        self.levels = [(packed[order], low[order], low[order], slack[order])]
        while len(self.levels[-1][0]) > 1:
            m, low, high, s = self.levels[-1]
            at = np.arange(0, len(m), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(m, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(s, at)))

    def close_pairs(self, percent: int):
        """Yield arrays of set pairs whose overlap may suffice, with its upper bound."""
        todo = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            level, i, j = todo.pop()
            if len(i) > PAIRS_AT_ONCE:
                todo += [(level, i[k:k + PAIRS_AT_ONCE], j[k:k + PAIRS_AT_ONCE])
                         for k in range(0, len(i), PAIRS_AT_ONCE)]
                continue
            m, low, high, slack = self.levels[level]
            fits = (100 * high[i] >= percent * low[j]) & (100 * high[j] >= percent * low[i])
            i, j = i[fits], j[fits]
            most = np.empty(len(i), np.int64)
            for k in range(0, len(i), 20_000):
                a, b = i[k:k + 20_000], j[k:k + 20_000]
                most[k:k + 20_000] = np.bitwise_count(m[a] & m[b]).sum(1, dtype=np.int64)
            most = np.minimum(most + np.minimum(slack[i], slack[j]), np.minimum(high[i], high[j]))
            fits = (100 + percent) * most >= percent * (low[i] + low[j])
            i, j, most = i[fits], j[fits], most[fits]
            if level:
                child = np.arange(FANOUT)
                a = np.repeat(i[:, None] * FANOUT + child, FANOUT, 1).ravel()
                b = np.tile(j[:, None] * FANOUT + child, (1, FANOUT)).ravel()
                there = (a <= b) & (b < len(self.levels[level - 1][0]))
                todo.append((level - 1, a[there], b[there]))
            elif (apart := i < j).any():
                yield self.order[i[apart]], self.order[j[apart]], most[apart]

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Linked pairs that connect all sets which any links connect."""
        group, found = np.arange(len(self.sets)), []
        for i, j, most in self.close_pairs(percent):
            best = np.argsort(-most, kind="stable")
            i, j = i[best], j[best]
            at = 0
            while True:
                apart = group[i[at:]] != group[j[at:]]
                i, j, at = i[at:][apart], j[at:][apart], 0
                while at < len(i):
                    a, b = int(i[at]), int(j[at])
                    at += 1
                    overlap = len(np.intersect1d(self.sets[a], self.sets[b], assume_unique=True))
                    if (100 + percent) * overlap >= percent * (len(self.sets[a]) + len(self.sets[b])):
                        found.append((a, b))
                        group[group == group[b]] = group[a]
                        break
                else:
                    break
        return found


def _link(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Links within each group of a task's rows ``(groups, doc_id, shingles)``."""
        group = table["component"].to_numpy()
        ids = table["doc_id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.diff(group[order])) + 1
        pairs = []
        for rows in np.split(order, cuts):
            if len(rows) > 1:
                tree = SignatureTree([sets[r] for r in rows])
                pairs += [(ids[rows[a]], ids[rows[b]]) for a, b in tree.links(percent)]
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _sets(shingle_words: int):
    def run(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(c)) for c in ("doc_id", "component", "blocks")]
                + [pa.array([s.tobytes() for s in shingle_sets(batch, shingle_words)], pa.binary())],
                names=["doc_id", "component", "blocks", "shingles"])
    return run


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    A set holds the distinct shingles of ``shingle_words`` words of a lower-cased
    text.  Two documents link when their overlap is at least ``percent`` % of their union;
    ``component_id`` is the smallest ``doc_id`` that links reach.  Null and
    empty texts have no shingles and link with nothing.  Rows that share a
    ``doc_id`` are one vertex; a row without one has a null component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    folder = fresh_folder(spark, "similar-documents")
    docs.mapInArrow(_profile(shingle_words), "doc_id bigint, n_shingles bigint, mark1 bigint, mark2 bigint, "
                                             "keys array<bigint>").write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    classes = profiles.where("n_shingles > 0 and doc_id is not null").groupBy("mark1", "mark2").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = profiles.where("n_shingles > 0").join(
        classes.where("first < last"), ["mark1", "mark2"], "left").where(
        "doc_id = coalesce(first, doc_id)")
    keys = firsts.select("doc_id", F.explode("keys").alias("key"))
    met = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    near = components(keys.join(met, "key").where("doc_id > low").select(
        F.col("doc_id").alias("a"), F.col("low").alias("b")).distinct())
    near = near.join(profiles.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    blocks = near.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    near.groupBy("id", "component").agg(F.sum("n_shingles").alias("n_shingles")).join(
        blocks, "component").write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    bundles = max(1, -(-2 * (near.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES))
    sets = docs.join(near, F.col("doc_id") == F.col("id")).select(
        "doc_id", "component", "blocks", "text").mapInArrow(
        _sets(shingle_words), "doc_id bigint, component bigint, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    bundle = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component"))
    tasks = (sets.withColumns({"own": own, "bundle": bundle, "large": F.col("blocks") > 1})
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")}))
    links = tasks.select("large", "bundle", "x", "y", "component", "doc_id", "shingles").groupBy(
        "large", "bundle", "x", "y").applyInArrow(_link(percent), "a bigint, b bigint")
    own_class = profiles.select("doc_id", "n_shingles", "mark1", "mark2").join(
        classes.where("first < last"), ["mark1", "mark2"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("first", "doc_id")).otherwise(F.col("doc_id")).alias("id"))
    return own_class.join(components(links), "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return similar_documents(read_table(spark, folder, "documents"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents that link to one with a smaller id."""
    copies = similar_documents(docs, shingle_words, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
