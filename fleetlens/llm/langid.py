"""Language of documents by the nearest centroid of character n-grams.

A text is a vector of hashed three-byte grams, weighted by how few documents hold
them.  Every language has several centroids, found by clustering a bounded sample
of its documents, and a text takes the language of the centroid with the highest
cosine.  A text is rejected if it lies much farther from that centroid than texts of the
language that the centroids were not made from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus_table

GRAMS = 1 << 13
UNKNOWN = "und"
#: Leaves the bytes of letters and puts a space for every other ASCII character.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """Hashed three-byte grams of the words of each lower-cased text, one row per text.

    Digits, marks and white space only set words apart.
    """
    raw = [b"  " + b" ".join((t or "").lower().encode(errors="replace").translate(LETTERS).split()) + b" "
           for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    hashed = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77)
              + data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(19)
    ends = np.cumsum(sizes)
    out = np.empty((len(raw), GRAMS), np.float32)
    for i, (end, size) in enumerate(zip(ends, sizes)):
        out[i] = np.bincount(hashed[end - size:end - 2], minlength=GRAMS)
    return out


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weighted counts, scaled to length one."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def reach(counts: np.ndarray) -> np.ndarray:
    """How near a text can be expected to come to a centroid of its language.

    A short text holds few of the grams of its language, so its cosine is low however
    typical it is.
    """
    grams = (counts > 0).sum(axis=1)
    return np.sqrt(np.maximum(grams, 1) / (grams + 200)).astype(np.float32)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that hold each hashed gram.

    Every task adds up its own rows, so only one row per gram and task is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GRAMS + 1, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                grams = gram_counts(batch.slice(start, 128).column(0).to_pylist())
                total[:-1] += (grams > 0).sum(axis=0)
                total[-1] += len(grams)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram BIGINT, n BIGINT").groupBy("gram").agg(F.sum("n").alias("n"))
    total = np.zeros(GRAMS + 1, np.int64)
    for gram, n in rows.collect():  # GRAMS + 1 rows at most
        total[gram] = n
    return int(total[-1]), total[:-1]


def cluster(vectors: np.ndarray, clusters: int, steps: int = 12) -> np.ndarray:
    """Centroids of unit vectors by cosine."""
    # start from points that lie far from those chosen before
    chosen, nearest = [0], vectors @ vectors[0]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(steps):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = (nearest == np.arange(len(centroids))[:, None]).astype(np.float32) @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centroids)
    return centroids.astype(np.float32)


def usual_fit(vectors: np.ndarray, reaches: np.ndarray, clusters: int) -> float:
    """Cosine over reach that all but a hundredth of a language's texts exceed.

    Measured on the first fifth of the texts, with centroids made from the others.
    """
    apart = -(-len(vectors) // 5)
    centroids = cluster(vectors[apart:] if len(vectors) > 1 else vectors, clusters)
    return float(np.quantile((vectors[:apart] @ centroids.T).max(axis=1) / reaches[:apart], 0.01))


@dataclass
class LanguageModel:
    """Centroids with their languages, the gram weights, and the least cosine over reach accepted near each."""
    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray


def train(docs: DataFrame, sample: int = 1500, clusters: int = 4, slack: float = 0.6) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without a text or language are left out.

    Gram weights come from all rows.  Each language is clustered in a task of its own
    from at most ``sample`` documents, those with the lowest hashed ids in each of a few
    equal shares.  Texts whose ids hash to more than about twice the sampling rate of their
    language stay where they are, so what is shuffled doesn't grow with ``docs``.  A text is rejected
    below ``slack`` times what all but a few texts of its language reach that were held out.
    """
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL").where(F.col("text").rlike("\\p{L}"))
    total, frequency = document_frequencies(docs)
    idf = (np.log((1 + total) / (1 + frequency)) + 1).astype(np.float32)
    order = Window.partitionBy("lang", "share").orderBy(F.xxhash64("doc_id"), "doc_id")
    shares = -(-sample // 500)
    # a row for each language, as the model has
    rates = F.broadcast(docs.groupBy("lang").agg((F.lit(2 * sample + 1000) / F.count("*")).alias("rate")))
    low = docs.join(rates, "lang").where(F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 <= F.col("rate"))
    drawn = (low.select("doc_id", "text", "lang", F.pmod(F.hash("doc_id"), F.lit(shares)).alias("share"))
             .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= sample // shares))

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        texts = group.sort_values(["nth", "share"])["text"].tolist()
        vectors, reaches = np.empty((len(texts), GRAMS), np.float32), np.empty(len(texts), np.float32)
        for i in range(0, len(texts), 128):  # only one copy of the sample's vectors is held
            counts = gram_counts(texts[i:i + 128])
            vectors[i:i + 128], reaches[i:i + 128] = unit_vectors(counts, idf), reach(counts)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(cluster(vectors, clusters)),
                             "fit": usual_fit(vectors, reaches, clusters)})

    rows = drawn.groupBy("lang").applyInPandas(centroids, "lang STRING, centroid ARRAY<FLOAT>, fit FLOAT").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel([r["lang"] for r in rows], np.array([r["centroid"] for r in rows], np.float32).reshape(-1, GRAMS),
                         idf, slack * np.array([r["fit"] for r in rows], np.float32))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (the cosine, 0 to 1) and rejected to the columns of ``docs``.

    A null text or one without any letter is ``und`` with score 0 and rejected.  The
    columns lang_pred, score and rejected of ``docs`` are replaced if it has them.
    """
    added = ("lang_pred", "score", "rejected")
    docs = docs.drop(*added)
    names = docs.columns
    schema = docs.schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                known = part.column("_letters").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
                languages = np.full(len(known), UNKNOWN, object)
                scores, rejected = np.zeros(len(known)), np.ones(len(known), bool)
                if known.any():
                    texts = part.column("text").filter(pa.array(known)).to_pylist()
                    counts = gram_counts(texts)
                    cosines = unit_vectors(counts, model.idf) @ model.centroids.T
                    best = np.argmax(cosines, axis=1)
                    top = cosines[np.arange(len(best)), best]
                    languages[known] = np.array(model.languages, object)[best]
                    scores[known], rejected[known] = np.clip(top, 0, 1), top < model.least[best] * reach(counts)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), pa.array(languages, pa.string()), pa.array(scores),
                     pa.array(rejected)], [*names, *added])

    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return docs.withColumn("_letters", letters).mapInArrow(classify, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth of all that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read_corpus_table(spark, base, "documents")
    model = train(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
