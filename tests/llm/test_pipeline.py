import random

from pyspark.sql import functions as F

import corpus_pipeline

OWN = {"score": 1.5, "topic": "own", "n_tokens": 7, "removed_lines": 8, "copy": 9, "selected": False, "probability": 0.5,
       "lang_pred": "own", "rejected": True, "_source": "own", "n": 3}


def test_stages_keep_the_columns_of_documents(spark):
    """Made-up texts of two languages, with columns named like those that operators add."""
    draw = random.Random(1)
    syllables = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["ber", "gen", "sch", "ung"]}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(80))
    rows = [(i, text(lang), lang, "web", 1) for i, lang in enumerate(["xx", "yy"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    docs = docs.withColumns({name: F.lit(value) for name, value in OWN.items()})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *OWN], name
        assert {tuple(r[c] for c in OWN) for r in docs.collect()} == {tuple(OWN.values())}, name
    assert docs.select("doc_id").distinct().count() > 40
