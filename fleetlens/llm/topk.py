"""Exact nearest vectors by inner product over vector-approximation files.

Vectors are kept in blocks.  In a block every component is cut into a few cells, and
scanning the cells bounds the score of each vector.  Exact vectors are then read in
the order of their bounds until no vector left could still enter the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus_table

CELLS = 16


def cell_bounds(vectors: np.ndarray, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """The approximation file: lowest and highest value that each component's cell allows."""
    edges = np.quantile(vectors, np.linspace(0, 1, cells + 1), axis=0, method="lower")
    low, high = np.empty_like(vectors), np.empty_like(vectors)
    for d, column in enumerate(vectors.T):
        cell = np.clip(np.searchsorted(edges[:, d], column, "right") - 1, 0, cells - 1)
        low[:, d], high[:, d] = edges[cell, d], edges[cell + 1, d]
    return low, high


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                     k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of the k best of a block for every query.

    A vector with the query's own id is left out; equal scores go to smaller ids.
    """
    found = []
    low, high = cell_bounds(vectors)
    for first in range(0, len(queries), 256):
        block = queries[first:first + 256]
        # the highest score that a vector can reach inside its cells
        bounds = np.maximum(block, 0) @ high.T + np.minimum(block, 0) @ low.T
        for query, query_id, bound in zip(block, query_ids[first:first + 256], bounds):
            bound[ids == query_id] = -np.inf
            n = int((bound > -np.inf).sum())
            read = min(n, 8 * k)
            while True:
                nearest = np.argpartition(-bound, read - 1)[:read] if read < len(bound) else np.arange(len(bound))
                nearest = nearest[bound[nearest] > -np.inf]
                scores = vectors[nearest] @ query
                best = np.lexsort((ids[nearest], -scores))[:k]
                if read >= n:
                    break
                rest = np.ones(len(bound), bool)
                rest[nearest] = False
                if scores[best[-1]] > bound[rest].max():
                    break
                read = min(n, 4 * read)
            found += [(int(query_id), int(ids[nearest[i]]), int(scores[i])) for i in best]
    return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = 8192,
                    query_rows: int = 2048) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: query_id, rank, vec_id, score.

    Both tables have vec_id and ``values``, an array of whole numbers whose products
    stay below 2**53.  Only vectors of a query's own length are compared with it, and
    none with its id.  Each task holds one block of vectors and one of queries, of
    about ``block_rows`` and ``query_rows``, so no task grows with the tables.
    """
    blocks = 1 + vectors.count() // block_rows
    groups = 1 + queries.count() // query_rows
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    size = F.size("values").alias("size")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("vec_id", "values", size, part(blocks).alias("block"), every(groups).alias("group"))
    right = queries.distinct().select("vec_id", "values", size, part(groups).alias("group"),
                                      every(blocks).alias("block"))
    keys = ["block", "group", "size"]

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(block) and len(asked):
            rows = nearest_in_block(np.stack(asked["values"]).astype(np.float64), asked["vec_id"].to_numpy(),
                                    np.stack(block["values"]).astype(np.float64), block["vec_id"].to_numpy(), k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``values``, each component times ``scale`` and rounded down.  Vectors that
    are null or empty, or hold a null or non-finite component, are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("values"))


def run_nearest_vectors(spark: SparkSession, base: str, k: int = 5, every: int = 50) -> DataFrame:
    """The nearest vectors of each embedding whose id is divisible by ``every``, among all embeddings."""
    vectors = whole_vectors(read_corpus_table(spark, base, "embeddings"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0), k)
