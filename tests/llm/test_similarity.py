import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import groups, neardup, similarity


def copies(draw, n):
    """Made-up texts: some are copies of earlier ones with a few words changed."""
    texts = []
    for _ in range(n):
        if texts and draw.random() < .7:
            words = draw.choice(texts).split(" ")
            for _ in range(draw.choice([0, 1, 1, 2, 5])):
                words[draw.randrange(len(words))] = str(draw.random())
        else:
            words = [f"w{draw.randrange(300)}" for _ in range(draw.choice([2, 5, 9, 20, 60, 150, 400]))]
        texts.append(" ".join(words))
    return texts


def chain(n):
    """Made-up texts whose edits lead away from the first one step by step."""
    words, texts = [f"w{k}" for k in range(100)], []
    for i in range(n):
        words[i * 3 % 100] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


def classes(n, linked):
    root = list(range(n))
    for b in range(n):
        for a in range(b):
            if root[a] != root[b] and linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_bands_hold_all_similar_sizes():
    low, high = similarity.size_bands()
    for small in [*range(1, 3000), 10**6, 10**9 + 7]:
        large = small * 100 // similarity.LEAST
        assert ((low <= small) & (high >= large)).any()


@pytest.mark.parametrize("splits, width", [(2, 1.8), (3, 1.2)])
def test_similar_sets_share_a_signature(monkeypatch, splits, width):
    monkeypatch.setattr(similarity, "SPLITS", splits)
    monkeypatch.setattr(similarity, "BAND_WIDTH", width)
    similarity.size_bands.cache_clear()
    draw = np.random.default_rng(1)
    for size in [*range(1, 40), 100, 1000] * 20:
        whole = draw.integers(0, 1 << 63, size, np.uint64)
        most = 15 * size // 100  # of the union, so many may be in one set only
        apart = draw.permutation(size)[:draw.integers(0, most + 1)]
        side = draw.random(len(apart)) < draw.random()
        a, b = np.delete(whole, apart[side]), np.delete(whole, apart[~side])
        keys, n, least = similarity.signatures(np.concatenate([a, b]), np.array([len(a), len(b)]))
        assert len(keys) == n.sum() and len(set(keys[:n[0]]) & set(keys[n[0]:])) >= max(least) > 0
    similarity.size_bands.cache_clear()


def test_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_CHARS", 2_000)  # many blocks
    texts = copies(random.Random(8), 240) + chain(60)
    sets = [shingles(t) for t in texts]
    want = classes(300, lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    rows = spark.createDataFrame(list(enumerate(t.upper() for t in texts)), "doc_id BIGINT, text STRING")
    got = similarity.similar_documents(rows.repartition(3)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(sets[i]), want[i]) for i in range(300)]
    assert len(set(want)) < 220


def test_components_of_odd_documents(spark):
    long = " ".join(map(str, range(30_000)))
    rows = [(5, None), (4, ""), (3, "A b\tc"), (7, "a B c"), (7, "a B c"), (2, "a b c d"), (None, "a b c"), (9, long),
            (8, long + " x"), (6, "one two three four five six"), (6, "other words are in this text")]
    data = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").withColumns({"content": F.lit("own"), "size": F.lit(1)})
    assert sorted(map(tuple, similarity.similar_documents(data).collect()), key=str) == sorted([
        (5, 0, 5), (4, 0, 4), (3, 1, 3), (7, 1, 3), (7, 1, 3), (2, 1, 2), (None, 1, None), (9, 29_997, 8), (8, 29_998, 8),
        (6, 3, 6), (6, 3, 6)], key=str)
    assert similarity.similar_documents(data.where("false")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    """Sampling may miss a pair near the limit, but never adds one."""
    monkeypatch.setattr(groups, "BLOCK_CHARS", 2_000)
    texts = copies(random.Random(9), 190) + chain(60)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    ids = docs.orderBy("doc_id").select(neardup.word_ids().alias("words"))
    idf = neardup.word_weights(ids)
    shingle, weight, starts = neardup.weighted_shingles([np.array(r.words) for r in ids.collect()], idf)
    sets = [dict(zip(s.tolist(), w.tolist())) for s, w in zip(np.split(shingle, starts[1:]), np.split(weight, starts[1:]))]

    def similarity_of(a, b):
        shared = sum(min(w, sets[b].get(s, 0)) for s, w in sets[a].items())
        return shared / (sum(sets[a].values()) + sum(sets[b].values()) - shared)

    got = [r.class_id for r in neardup.near_duplicates(docs).orderBy("doc_id").collect()]
    assert got == classes(250, lambda a, b: similarity_of(a, b) >= .8)


def test_links_of_a_block_connect_what_all_pairs_do():
    block = pa.table({"doc": [1, 2, 3, 4], "root": [1, 2, 3, 4], "asked": [True, False, False, True]})
    ids, starts = np.array([1, 2, 3, 1, 2, 3, 7, 8, 7, 8]), np.array([0, 3, 6, 8])
    found = groups.links_in_block(block, ids, np.ones(10), starts, lambda shared, total, other: shared == other)
    assert found.to_pylist() == [{"a": 1, "b": 2}, {"a": 4, "b": 3}]
