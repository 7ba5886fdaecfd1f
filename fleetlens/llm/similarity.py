"""Documents whose sets of four-word shingles are nearly the same, by PartEnum signatures.

Two sets with a Jaccard similarity of 0.85 or more have similar sizes and differ in few
shingles.  Sizes are covered by overlapping bands, so that the sizes of any such pair lie in
one band together, and a band bounds by how many shingles its pairs differ.  All possible
shingles are then dealt to a little more than half as many parts, so that some part holds one
difference at most.  Each part is split again, and a signature stands for what a set has in
all of these splits but one.  As one of them leaves out the only difference, similar sets
always share a signature.

Sets that share a signature are candidates, and their exact similarity decides.  Equal sets
are one throughout, so a group of copies costs no comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.groups import among, linked_classes, links_in_block
from fleetlens.llm.tables import read_corpus_table, stored

SHINGLE = 4
#: Least similarity in hundredths.
LEAST = 85
#: Largest size in a band over the smallest, and splits of each part.
BAND_WIDTH, SPLITS = 1.8, 2
BLOCK_BYTES, CACHE_WORDS = 1_500_000, 400_000
_STEPS = np.random.default_rng(7).integers(1, 1 << 62, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)
SETS = "doc BIGINT, text_id BIGINT, n_shingles BIGINT, content BIGINT, least BIGINT, signatures ARRAY<BIGINT>"


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well spread 64-bit value for each of ``x``."""
    x = x + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class WordIds(dict):
    """64-bit ids of words."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_sets(texts: list[bytes], ids: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, one text after the other, and how many each has.

    Words are parted by white space of ASCII, whose capitals count as small letters.  A text of
    fewer than four words is one shingle, and one without words has none.
    """
    split = [text.lower().split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    # words of no text fill up short ones
    padded = np.where(sizes > 0, np.maximum(sizes, SHINGLE), 0)
    starts = np.cumsum(padded) - padded
    joined = np.full(int(padded.sum()) + SHINGLE, 1, np.uint64)
    for words, start in zip(split, starts):
        joined[start:start + len(words)] = np.fromiter(map(ids.__getitem__, words), np.uint64, len(words))
    n = len(joined) - SHINGLE
    shingle = np.zeros(n, np.uint64)
    for k, step in enumerate(_STEPS):
        shingle = mixed(shingle) * step + joined[k:k + n]
    text = np.repeat(np.arange(len(texts)), padded)
    last = np.arange(n) + SHINGLE <= np.repeat(starts + padded, padded)
    shingle, text = shingle[last], text[last]
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    first = np.append(True, (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1]))[:len(text)]
    return shingle[first], np.bincount(text[first], minlength=len(texts))


@lru_cache(maxsize=1)
def size_bands(most: int = 1 << 34) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest set size of each band.

    Sets that are similar enough for a link always lie in one band together.
    """
    low, high = [1], []
    while low[-1] <= most:
        high.append(max(int(low[-1] * BAND_WIDTH), low[-1] * 100 // LEAST))
        # the first size with a partner beyond this band
        low.append(-(-(high[-1] + 1) * LEAST // 100))
    return np.array(low[:-1]), np.array(high)


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The signatures of each set, one set after the other, how many each has, and how many of
    them it shares at least with any similar set."""
    low, high = size_bands()
    first, end = np.searchsorted(high, sizes), np.searchsorted(low, sizes, "right")
    bands = np.where(sizes > 0, end - first, 0)
    # one row for each band of each set
    owner = np.repeat(np.arange(len(sizes)), bands)
    band = np.arange(len(owner)) - np.repeat(np.cumsum(bands) - bands, bands) + first[owner]
    differ = 2 * (100 - LEAST) * high[band] // (100 + LEAST)
    parts = differ // 2 + 1 + differ // 12
    # a difference changes all signatures of its part but one
    shared = SPLITS * parts - (SPLITS - 1) * differ
    cells = np.cumsum(parts) - parts
    total = int(parts.sum())
    sums = np.zeros((total, SPLITS), np.uint64)
    starts = np.cumsum(sizes) - sizes
    n = sizes[owner]
    member = np.arange(n.sum()) + np.repeat(starts[owner] - np.cumsum(n) + n, n)
    value = mixed(shingles, 1)[member]
    part = (value >> np.uint64(33)).astype(np.int64) % np.repeat(parts, n) + np.repeat(cells, n)
    cell = part * SPLITS + (value & np.uint64(0xFFFFFFFF)).astype(np.int64) % SPLITS
    np.add.at(sums.reshape(-1), cell, mixed(shingles, 2)[member])
    counts = np.bincount(cell, minlength=total * SPLITS).reshape(-1, SPLITS)
    row = np.repeat(np.arange(len(owner)), parts)
    rest, left = sums.sum(1, keepdims=True) - sums, counts.sum(1, keepdims=True) - counts
    # a signature of nothing would be shared by many; it is needed only where all shared ones may be such
    empty = np.bincount(row, (left == 0).sum(1), len(owner)).astype(np.int64)
    used = (left > 0) | (empty >= shared)[row][:, None]
    place = (np.arange(total) - cells[row]) * SPLITS
    name = (band[row] << 40) + place
    keys = mixed(rest + mixed((name[:, None] + np.arange(SPLITS)).astype(np.uint64), 3))
    least = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(least, owner, np.maximum(1, shared - empty))
    return keys[used], np.bincount(owner[row], used.sum(1), len(sizes)).astype(np.int64), least


def document_sets(docs: DataFrame) -> DataFrame:
    """The size, a name and the signatures of the shingle set of each of ``docs`` (doc, text_id, text)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in batches:
            texts = [text or b"" for text in batch.column(2).to_pylist()]
            ends = np.cumsum([len(text) for text in texts]) // BLOCK_BYTES
            for block in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                if not len(block):
                    continue
                if len(ids) > CACHE_WORDS:
                    ids.clear()
                shingles, sizes = shingle_sets(texts[block[0]:block[-1] + 1], ids)
                names = np.zeros(len(block), np.uint64)
                np.add.at(names, np.repeat(np.arange(len(block)), sizes), mixed(shingles, 4))
                keys, n, least = signatures(shingles, sizes)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(block)) for c in (0, 1)), pa.array(sizes), pa.array(names.view(np.int64)),
                     pa.array(least), pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), keys.view(np.int64))],
                    ["doc", "text_id", "n_shingles", "content", "least", "signatures"])

    return docs.select("doc", "text_id", F.col("text").cast("binary")).mapInArrow(read, SETS)


def compare(block: pa.Table) -> pa.Table:
    """Links in a block of texts (words)."""
    shingles, sizes = shingle_sets(block.column("words").to_pylist(), WordIds())
    return links_in_block(block, shingles, np.ones(len(shingles)), np.cumsum(sizes) - sizes,
                          lambda shared, total, other: 100 * shared >= LEAST * (total + other - shared))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Sets and components of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents are linked if the Jaccard similarity of their sets of four-word shingles is
    0.85 or more, and ``component_id`` is the lowest doc_id that links lead to.  Null texts and
    those without words have an empty set and are linked with nothing, nor are documents without
    an id.  Repeated rows give repeated rows.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc"), F.xxhash64("text").alias("text_id"), "text")
    sets = stored(document_sets(rows), "sets")
    own = sets.where("doc IS NOT NULL AND n_shingles > 0")
    keyed = own.select("doc", F.explode("signatures").alias("signature"))
    ends = keyed.groupBy("signature").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    shared = stored(keyed.join(ends.select("signature").hint("merge"), "signature"), "shared")
    # similar sets share more signatures than chance does
    met = own.select("doc", "content", "least").join(shared.groupBy("doc").agg(F.count("*").alias("met")), "doc").where(
        "met >= least").select("doc", "content", "met").distinct()
    # from here on each content is one document, by the name of its set
    groups = stored(shared.join(met, "doc").groupBy("signature", "content").agg(F.max("met").alias("met")), "groups")
    mains = groups.groupBy("signature").agg(F.max(F.struct("met", "content"))["content"].alias("main"), F.count("*").alias("n")).where(
        "n > 1").drop("n")
    members = stored(groups.join(mains, "signature").groupBy("main", F.col("content").alias("doc")).agg(
        F.max("met").alias("met")), "members")
    firsts = among(own.select(F.col("content").alias("doc"), F.struct("doc", "text_id").alias("row")), members, "doc").groupBy(
        "doc").agg(F.min("row").alias("row"))
    row = F.struct("doc", "text_id")
    texts = among(rows.where("doc IS NOT NULL").select(row.alias("row"), "text"), firsts, "row").join(firsts, "row").dropDuplicates(["doc"])
    classes = linked_classes(members, stored(texts.select("doc", "text", F.length("text").alias("size")), "texts"),
                             F.col("text").cast("binary"), compare)
    components = own.groupBy("content").agg(F.min("doc").alias("first")).join(
        classes.withColumnRenamed("doc", "content"), "content", "left").withColumn("root", F.coalesce("root", "content"))
    lowest = components.groupBy("root").agg(F.min("first").alias("component_id"))
    components = components.join(lowest, "root").select("content", "component_id")
    linked = own.select("doc", "n_shingles", "content").join(components, "content").select("doc", "n_shingles", "component_id")
    alone = sets.where("doc IS NULL OR n_shingles = 0").select("doc", "n_shingles", F.col("doc").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("doc", "doc_id")


def run_similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Components of similar documents among all."""
    return similar_documents(read_corpus_table(spark, base, "documents").select("doc_id", "text"))
