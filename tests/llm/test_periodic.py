import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import periodic


def brute_runs(words):
    """Every maximal stretch with its smallest period, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                length = end - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw, n):
    words = []
    while len(words) < n:
        part = [draw.randrange(3) for _ in range(draw.randrange(1, 12))]
        words += part * draw.choice([1, 1, 2, 4, 9, 30])
    return words[:n]


def test_cover_meets_every_difference():
    assert {(a - b) % periodic.COVER for a in periodic.MEMBERS for b in periodic.MEMBERS} == set(range(periodic.COVER))


def test_extensions_equal_plain_comparison():
    draw = random.Random(3)
    words = np.array(repetitive(draw, 900) + [-1], np.int64)
    a, b = (np.array([draw.randrange(900) for _ in range(3000)]) for _ in range(2))
    a, b = a[a != b], b[a != b]
    plain = [next(k for k in range(901) if max(x, y) + k > 900 or words[x + k] != words[y + k]) for x, y in zip(a, b)]
    assert periodic.Extensions(words)(a, b).tolist() == plain


def test_runs_equal_brute_force():
    draw = random.Random(5)
    texts = [repetitive(draw, draw.choice([0, 1, 23, 24, 25, 60, 200, 700])) for _ in range(150)]
    found = periodic.periodic_runs([np.array(t, np.int64) for t in texts])
    assert found == [brute_runs(t) for t in texts]
    assert sum(map(len, found)) > 100


def test_grid_in_small_parts_finds_the_same(monkeypatch):
    draw = random.Random(6)
    texts = [np.array(repetitive(draw, n), np.int64) for n in (0, 500, 40, 3000)]
    whole = periodic.periodic_runs(texts)
    monkeypatch.setattr(periodic, "GRID_POINTS", 50)
    monkeypatch.setattr(periodic, "BLOCK_WORDS", 70)
    assert periodic.periodic_runs(texts) == whole


def test_report_of_odd_documents(spark):
    docs = [(1, "a b c " * 10 + "d"), (1, "a b c " * 10 + "d"), (2, None), (3, ""), (None, "x y  \t z"),
            (4, " ".join(map(str, range(5000))) + " again" * 30)]
    rows = spark.createDataFrame(docs, "doc_id BIGINT, text STRING").withColumns({"n_runs": F.lit("own"), "period": F.lit(1)})
    found = [tuple(r) for r in periodic.run_report(rows).collect()]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    nothing = (0, None, None, None, None, digest(""))
    assert sorted(found, key=str) == sorted([
        *[(1, 1, 0, 30, 3, 10_000, digest("0,30,3\n"), digest("a b c d"))] * 2,
        (2, *nothing, digest("")), (3, *nothing, digest("")), (None, *nothing, digest("x y z")),
        (4, 1, 5000, 30, 1, 30_000, digest("5000,30,1\n"), digest(" ".join(map(str, range(5000))) + " again"))], key=str)
    texts = {r.doc_id: r.text for r in periodic.collapsed_texts(rows).collect()}
    assert texts[1] == "a b c d" and texts[2] == "" and texts[4].endswith("4999 again")
    assert periodic.run_report(rows.where("false")).count() == 0
