"""Corpus operators on small made-up texts, against brute force, libraries and round trips."""
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from fleetlens.llm import langid, licenses, linedup, mixing, neardup, packing, quality, tokencount, topk, warc

DOCS = "doc_id BIGINT, text STRING, source STRING, lang STRING"


def words(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(*r, *(None,) * (4 - len(r))) for r in rows], DOCS)


ODD = [None, "", " ", "a", "  two  spaces ", "\n\n", "a" * 3000, " " * 300, "naïve Ünïcode 漢字 😀 \x00", "▁x", "<s> <|endoftext|>",
       words(3000, 1)]


def test_token_counts_equal_the_library(spark, tokenizers_dir):
    import sentencepiece
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = tokencount.token_counts(table(spark, list(enumerate(ODD))), path).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(ODD)}


def test_packing_keeps_every_token(spark, tokenizers_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    pieces = packing.token_pieces(table(spark, list(enumerate(ODD)) * 2), path, 256)
    rows = packing.pack_pieces(pieces, 256, ["doc_id", "piece", "ids"]).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(ODD):
        mine = sorted({(r.piece, bytes(r.ids)) for r in rows if r.doc_id == i})
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(ids for _, ids in mine), "<u4").tolist() == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= 1 + -(-sum(r.length for r in rows) // 256)


def test_plan_finds_the_perfect_fit():
    plan = packing.plan_fillings({60: 10, 50: 10, 40: 10, 30: 10, 20: 10}, 100)
    assert sum(times for _, times in plan) == 20


def test_plan_equals_the_fewest_sequences():
    def fewest(pieces, room=()):
        if not pieces:
            return len(room)
        size, rest = pieces[0], pieces[1:]
        ways = [fewest(rest, (*room[:i], r - size, *room[i + 1:])) for i, r in enumerate(room) if r >= size]
        return min([*ways, fewest(rest, (*room, 20 - size))])

    chance = random.Random(5)
    cases = [[13, 12, 10, 6, 6, 5, 4, 3]] + [[chance.randint(2, 14) for _ in range(8)] for _ in range(60)]
    for pieces in cases:
        plan = packing.plan_fillings(Counter(pieces), 20)
        assert sorted(s for filling, times in plan for s in filling * times) == sorted(pieces)
        assert sum(times for _, times in plan) == fewest(tuple(sorted(pieces, reverse=True))), pieces


def test_many_short_pieces_share_sequences():
    plan = packing.plan_fillings({1: 5000}, 2048)
    assert sum(times for _, times in plan) == 3
    histogram = {1500: 3, 7: 2000, 2: 900}
    plan = packing.plan_fillings(histogram, 2048)
    assert sum(times for _, times in plan) == -(-sum(s * n for s, n in histogram.items()) // 2048)
    assert {s: sum(f.count(s) * times for f, times in plan) for s in histogram} == histogram


def test_repeated_passages_go_and_clean_text_stays(spark):
    passage, tail = words(55, 2), words(4, 3)
    rows = [(1, f"{words(9, 4)}\n{passage}\n{tail}"), (2, f"{words(8, 5)}\n\n{passage}\n{tail}\nown end"),
            (3, f"{tail}\n{words(60, 6)}"), (4, None), (5, ""), (6, passage)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in linedup.without_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"{words(8, 5)}\n\nown end", 2), 3: (rows[2][1], 0), 4: (None, 0),
                   5: ("", 0), 6: ("", 1)}


def test_near_duplicates_share_a_class(spark):
    text = words(300, 7).split()
    near = text[:150] + ["changed"] + text[151:]
    far = text[:150] + words(150, 8).split()
    rows = [(3, " ".join(text)), (5, " ".join(near)), (7, " ".join(far)), (8, " ".join(text)), (9, None), (10, ""),
            (11, "one two"), (12, "one two")]
    got = {r.doc_id: r.class_id for r in neardup.near_duplicates(table(spark, rows)).collect()}
    assert got == {3: 3, 5: 3, 7: 7, 8: 3, 9: 9, 10: 10, 11: 11, 12: 11}


def test_notices_are_found_inside_long_texts(spark):
    rows = [(1, f"{words(400, 9)}. Released under the MIT License.\n{words(333, 10)}"), (2, words(500, 11)), (3, None),
            (4, "This work is licensed under the GNU General Public License, version 3.")]
    got = [(r.doc_id, r.license) for r in licenses.license_notices(table(spark, rows)).collect()]
    assert sorted(got) == [(1, "MIT"), (4, "GPL-3.0")]


def test_each_licence_of_a_text_is_found(spark):
    gpl = "Our work is licensed under the GNU General Public License, version"
    by = "This work is licensed under a Creative Commons Attribution 4.0 International License."
    rows = [(1, f"{gpl} 3. {by}"), (2, f"{gpl} 2. This work is licensed under the GNU General Public License, version 3.")]
    got = [(r.doc_id, r.license) for r in licenses.license_notices(table(spark, rows)).collect()]
    assert sorted(got) == [(1, "CC-BY-4.0"), (1, "GPL-3.0"), (2, "GPL-2.0"), (2, "GPL-3.0")]


def test_notices_at_the_start_of_files_are_found(spark):
    free = """/* This {} is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation{} either version {} of the License, or
 * (at your option) any later version. */ """
    headers = {"GPL-3.0": free.format("program", ":", "General Public License", ",", 3),
               "GPL-2.0": free.format("program", ";", "General Public License", ";", 2),
               "AGPL-3.0": free.format("program", ":", "Affero General Public License", ",", 3),
               "LGPL-2.1": free.format("library", ";", "Lesser General Public\n * License", ";", 2.1),
               "LGPL-3.0": free.format("program", ":", "Lesser General Public License", ",", 3),
               "ISC": "Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or "
                      "without fee is hereby granted, provided that the above\n# copyright notice and this permission "
                      "notice appear in all copies."}
    rows = [(i, f"{words(30, i)}\n{text}{words(50, i + 50)}") for i, text in enumerate(headers.values())]
    got = [(r.doc_id, r.license) for r in licenses.license_notices(table(spark, rows)).collect()]
    assert sorted(got) == list(enumerate(headers))


def test_mix_meets_its_targets(spark):
    rows = [(i, words(50, i), "big" if i % 4 else "small", "en" if i % 3 else None) for i in range(400)]
    mix = mixing.mixed(table(spark, [*rows, (401, None, "big", "en")]), {"source": 0.0, "lang": 1.0, "topic": 1.0}).collect()
    weight = {s: sum(r.n_tokens * r.probability for r in mix if r.source == s) for s in ("big", "small")}
    assert weight["big"] == pytest.approx(weight["small"], rel=0.01)
    assert not next(r for r in mix if r.doc_id == 401).selected


def test_a_tiny_source_does_not_shrink_the_mix(spark):
    rows = [(i, words(50, i), f"s{i % 2}", "en") for i in range(400)] + [(400, words(50, 400), "tiny", "en")]
    mix = mixing.mixed(table(spark, rows)).collect()
    taken = [r for r in mix if r.selected]
    assert sum(r.n_tokens * r.probability for r in mix) == pytest.approx(401 * 50, rel=0.001)
    assert sum(r.n_tokens for r in taken) == pytest.approx(401 * 50, rel=0.05)
    assert sum(r.doc_id == 400 for r in taken) > 1
    half = mixing.mixed(table(spark, rows), budget=401 * 25).collect()
    assert sum(r.n_tokens * r.probability for r in half) == pytest.approx(401 * 25, rel=0.001)


def test_languages_of_texts_not_seen(spark):
    sound = {"aa": "lomi rasu teka nolu", "bb": "schrank zwölf pfund stolz"}
    mix = lambda lang, i: " ".join(random.Random(i).choices(sound[lang].split(), k=20))
    model = langid.train(table(spark, [(i, mix(g, i), None, g) for i in range(40) for g in sound]))
    asked = [(i, mix(g, 100 + i), g) for i in range(5) for g in sound] + [(50, None, "und"), (51, "12 %", "und"), (52, "漢字", None)]
    got = langid.predict(table(spark, asked), model).collect()
    assert all(r.lang_pred == r.source for r in got if r.source)
    assert {r.doc_id for r in got if r.rejected} == {50, 51, 52}


def test_other_languages_and_random_letters_are_rejected(spark):
    def text(lang, i):  # made-up languages with syllables of their own and a few in common
        own, draw = random.Random(lang), random.Random(f"{lang}{i}")
        sounds = ["".join(own.choices("bdfgklmnprst", k=1) + own.choices("aeiou", k=1) + own.choices("lnrst", k=1))
                  for _ in range(30)] + ["the", "an", "tion", "er"]
        return " ".join("".join(draw.choices(sounds, k=draw.randint(1, 3))) for _ in range(draw.choice([3, 20, 100, 400])))

    model = langid.train(table(spark, [(i, text(g, i), None, g) for i in range(100) for g in ("aa", "bb")]))
    asked = [(i, text(g, 1000 + i), g) for i in range(50) for g in ("aa", "bb", "cc")]
    asked += [(i, words(100, i), "random") for i in range(50)]
    got = langid.predict(table(spark, asked), model).collect()
    share = {g: np.mean([r.rejected for r in got if r.source == g]) for g in ("aa", "bb", "cc", "random")}
    assert max(share["aa"], share["bb"]) <= 0.04 and min(share["cc"], share["random"]) >= 0.9, share


def test_documents_without_an_id_stay(spark):
    rows = [(None, words(50, 1)), (None, words(50, 2)), (3, words(50, 3)), (4, words(50, 3))]
    kept = corpus_pipeline.without_near_duplicates(spark, table(spark, rows), "").collect()
    assert sorted(r.text for r in kept) == sorted({text for _, text in rows})


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-9, 9, (300, 6))
    vectors[50:150] = vectors[50]  # ties
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id BIGINT, values ARRAY<BIGINT>")
    got = topk.nearest_vectors(frame, frame.where("vec_id % 50 = 0"), 5, block_rows=70).collect()
    scores = vectors @ vectors.T
    want = [(q, n + 1, i, scores[q, i]) for q in range(0, 300, 50)
            for n, i in enumerate([i for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:5])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_archives_give_back_their_pages(spark, tmp_path):
    html = "<p>" + "x" * 200 + "\r\n\r\nWARC/1.1\r\n\r\n</p>"
    pages = spark.createDataFrame([(4, "http://a b/\r\nX: y", html), (2, None, html), (3, "u", "short"), (5, "u", "short"),
                                   (6, "u", None)], "page_id BIGINT, url STRING, html STRING")
    warc.write_archives(pages, str(tmp_path / "archives"), "2026-01-01T00:00:00Z")
    records = warc.read_archives(spark, str(tmp_path / "archives"))
    assert {r.page_id: r.payload and bytes(r.payload).decode() for r in records.collect()} == {
        2: html, 3: "short", 4: None, 5: "short", 6: b""}
    got = {r.page_id: (r.record_type, r.refers_to, r.size) for r in warc.resolved_records(records).collect()}
    assert got == {2: ("response", None, len(html)), 4: ("revisit", 2, len(html)), 3: ("response", None, 5),
                   5: ("response", None, 5), 6: ("response", None, 0)}


def test_quality_measurements_and_ablation(spark):
    phrase = "one two three four five six"
    rows = [(1, words(40, 12)), (2, f"{phrase} {words(9, 13)} {phrase}"), (3, None), (4, "a # b\na # b\nc")]
    ledger = quality.rule_ledger(table(spark, rows))
    got = {r.doc_id: (r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()}
    assert got == {1: (40, 0, 0, 0), 2: (21, 0, 0, 12), 3: (0, 0, 0, 0), 4: (7, 2, 1, 0)}
    effect = {r.rule: (r.n_failed, r.n_only_this) for r in quality.ablation(ledger, "v1").collect()}
    assert effect == {"too_few_words": (2, 1), "repeated_passages": (1, 1), "symbols": (1, 0)}


def test_empty_tables(spark, tokenizers_dir):
    none = table(spark, [])
    assert linedup.without_repeated_lines(none).count() == neardup.near_duplicates(none).count() == 0
    assert mixing.mixed(none).count() == licenses.license_notices(none).count() == 0
    assert langid.predict(none, langid.train(none)).count() == quality.rule_ledger(none).count() == 0
    pieces = packing.token_pieces(none, os.path.join(tokenizers_dir, "word_bpe_49k.json"), 64)
    assert packing.pack_pieces(pieces, 64, ["doc_id", "piece"]).count() == 0
