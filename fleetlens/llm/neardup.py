"""Near-duplicate documents by consistent weighted sampling.

A document is a weighted set of five-word shingles.  A shingle weighs its number of
occurrences times the mean inverse document frequency of its words; frequencies of
words, unlike those of whole shingles, do not fall for the very passages that copies
share.  Improved consistent weighted sampling draws samples on which two documents
agree with a probability equal to their weighted Jaccard similarity.  Documents that
agree in a band of samples are candidates, and the exact similarity decides.

Equal texts are one document throughout.  The main document of a bucket of candidates is the
one that meets most others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.groups import among, linked_classes, links_in_block
from fleetlens.llm.tables import once, read_corpus_table, stored

SHINGLE = 5
BANDS, BAND_ROWS = 16, 4
#: Words share this many counters of document frequency, so their table never grows.
WORD_COUNTERS = 1 << 17
_STEPS = np.random.default_rng(1).integers(1, 1 << 62, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


class WeightedSampler:
    """Samples of weighted sets, with the random draws looked up in fixed tables."""

    def __init__(self, samples: int, seed: int = 5):
        draw = np.random.default_rng(seed)
        gamma = lambda: -np.log(draw.random(1 << 16) * draw.random(1 << 16) + 1e-300)
        self.scale = gamma().astype(np.float32)
        self.log_cost = np.log(gamma() + 1e-30).astype(np.float32)
        self.shift = draw.random(1 << 16).astype(np.float32)
        self.mixers = draw.integers(1, 1 << 62, samples, np.uint64) * np.uint64(2) + np.uint64(1)

    def samples(self, ids: np.ndarray, log_weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One column per set and one row per sample.  The lowest cost also tells which
        element, at which level of its weight, was drawn."""
        out = np.empty((len(self.mixers), len(starts)), np.uint32)
        for row, mixer in zip(out, self.mixers):
            mixed = ids * mixer
            mixed ^= mixed >> np.uint64(29)
            parts = mixed.view(np.uint16).reshape(-1, 4)
            scale = self.scale[parts[:, 3]]
            level = np.floor(log_weights / scale + self.shift[parts[:, 2]])
            cost = self.log_cost[parts[:, 1]] - scale * (level - self.shift[parts[:, 2]] + np.float32(1))
            row[:] = np.minimum.reduceat(cost, starts).view(np.uint32)
        return out


def weighted_shingles(words: list[np.ndarray], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every document, their weights, and where each document starts.

    ``words`` has a non-empty array of word ids per document.  A document of fewer
    than five words is one shingle.
    """
    padded = [np.concatenate([w, np.zeros(max(0, SHINGLE - len(w)), np.int64)]) for w in words]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    joined = np.concatenate(padded)
    ids, weight = joined.view(np.uint64), idf[joined & (WORD_COUNTERS - 1)]
    n = len(joined) - SHINGLE + 1
    shingle, mean = np.zeros(n, np.uint64), np.zeros(n, np.float32)
    for k, step in enumerate(_STEPS):
        shingle = (shingle ^ (shingle >> np.uint64(31))) * step + ids[k:k + n]
        mean += weight[k:k + n]
    doc = np.repeat(np.arange(len(words), dtype=np.uint64), sizes)
    inside = doc[:n] == doc[SHINGLE - 1:]
    # sort by document, then shingle; 20 bits number the documents of a batch
    key = doc[:n][inside] << np.uint64(44) | shingle[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
    order = np.argsort(key)
    key, mean = key[order], mean[inside][order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    times = np.diff(np.append(first, len(key)))
    key = key[first]
    starts = np.flatnonzero(np.append(True, key[1:] >> np.uint64(44) != key[:-1] >> np.uint64(44)))
    return key & np.uint64((1 << 44) - 1), mean[first] / SHINGLE * times, starts


def _id_arrays(column: pa.Array) -> list[np.ndarray]:
    values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets, offsets[1:])]


def word_ids(text: str = "text"):
    """Ids of the words of a text, parted by white space."""
    return F.transform(F.array_remove(F.split(text, "\\s+"), ""), lambda w: F.xxhash64(w))


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by word counter, over all of ``docs`` (words)."""
    counter = F.transform("words", lambda w: w.bitwiseAND(F.lit(WORD_COUNTERS - 1)).cast("int"))
    rows = docs.select(F.explode_outer(F.array_distinct(counter)).alias("word")).groupBy("word").count().collect()
    counts = np.zeros(WORD_COUNTERS)  # as many rows as counters at most
    for word, n in rows:
        if word is not None:
            counts[word] = n
    return (np.log((1 + max(counts.max(), 1)) / (1 + counts)) + 1).astype(np.float32)


def band_keys(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """The sample bands of every document: ``doc`` and ``bands``, from ``doc`` and ``words``."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(BANDS * BAND_ROWS)
        for batch in batches:
            words = _id_arrays(batch.column(1))
            ends = np.cumsum([len(w) for w in words]) // 100_000  # blocks that stay in the cache
            for block in np.split(np.arange(len(words)), np.flatnonzero(np.diff(ends)) + 1):
                if not len(block):
                    continue
                ids, weights, starts = weighted_shingles([words[i] for i in block], idf)
                drawn = sampler.samples(ids, np.log(weights).astype(np.float32), starts).astype(np.uint64)
                keys = np.arange(BANDS, dtype=np.uint64)[:, None] + np.uint64(1)
                for rows in range(BAND_ROWS):
                    keys = (keys ^ keys >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + drawn[rows::BAND_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(block)),
                     pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * BANDS,
                                              np.ascontiguousarray(keys.T).view(np.int64).ravel())], ["doc", "bands"])

    return docs.select("doc", "words").mapInArrow(sample, "doc BIGINT, bands ARRAY<BIGINT>")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The class of every document of ``docs`` (doc_id, text): doc_id, class_id and is_first.

    Documents of one class are connected by equal texts or by weighted Jaccard
    similarities of ``least`` or more.  ``class_id`` is the lowest doc_id of the class,
    and ``is_first`` marks that document.  Texts that are null or have no word are in no
    class but their own.  Repeated rows give repeated rows.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    worded = F.coalesce(F.col("text").rlike("\\S"), F.lit(False))
    named = stored(rows.where("doc_id IS NOT NULL").where(worded).select(
        "doc_id", F.sha2("text", 256).alias("content")), "contents")
    copies = named.groupBy("content").agg(F.min("doc_id").alias("doc"))
    texts = rows.where("doc_id IS NOT NULL").where(worded).withColumnRenamed("doc_id", "doc")
    words = texts.select("doc", once(word_ids()).alias("words"))
    idf = word_weights(words)
    bands = stored(band_keys(words, idf), "bands").join(copies.select("doc").distinct(), "doc", "left_semi")
    keyed = bands.select("doc", F.posexplode("bands").alias("band", "key"))
    sizes = keyed.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, ["band", "key"]), "shared")
    # what lies amid a group of copies meets more of them than a copy at its edge does
    shared = shared.join(shared.groupBy("doc").agg(F.sum("n").alias("met")), "doc")
    mains = shared.groupBy("band", "key").agg((-F.max(F.struct("met", -F.col("doc")))["col2"]).alias("main"))
    # buckets with the same main document are one: copies that meet in every band count once
    members = stored(shared.join(mains, ["band", "key"]).select("main", "doc", "met").distinct(), "members")
    candidates = stored(among(texts, members, "doc").dropDuplicates(["doc"]).withColumn("size", F.length("text")), "texts")

    def compare(block: pa.Table) -> pa.Table:
        sets = weighted_shingles(_id_arrays(block.column("words").combine_chunks()), idf)
        return links_in_block(block, *sets, lambda shared, total, other: shared >= least * (total + other - shared))

    classes = linked_classes(members, candidates, word_ids(), compare)
    roots = copies.join(classes, "doc", "left").select("content", F.coalesce("root", "doc").alias("class_id"))
    classed = named.join(roots, "content").select("doc_id", "class_id")
    alone = rows.where(F.col("doc_id").isNull() | ~worded).select("doc_id", F.col("doc_id").alias("class_id"))
    return classed.unionByName(alone).withColumn("is_first", F.col("doc_id").eqNullSafe(F.col("class_id")))


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_corpus_table(spark, base, "documents").select("doc_id", "text"))
