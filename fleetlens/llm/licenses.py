"""Licence notices in documents, found by MinHash over overlapping windows.

Templates of similar length share a window size of about twice their own, with
windows that overlap by half, so every notice lies whole in some window.  A window
retrieves the templates that agree with it in a MinHash band.  The number of bands
follows from the least similarity that a window around a notice can have, so that a
notice is missed with a probability below a stated limit.  What is retrieved is then
checked by the exact share of the template's shingles in the window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import once, read_corpus_table, stored

SHINGLE = 5


def free_software(kind: str, licence: str, version: str) -> str:
    """The notice that the GNU licences ask to put at the start of each file."""
    return (f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {licence} "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version")


def only_version(kind: str, licence: str, version: str) -> str:
    """The same notice for one version alone."""
    return (f"This {kind} is free software; you can redistribute it and/or modify it under the terms of the GNU {licence} "
            f"version {version} as published by the Free Software Foundation")


def gnu_notices(licence: str, version: str, kinds: tuple[str, ...] = ("program",)) -> tuple[str, ...]:
    """Notices of one version of a GNU licence."""
    return (f"This work is licensed under the GNU {licence}, version {version}",
            *(notice(kind, licence, version) for kind in kinds for notice in (free_software, only_version)))


#: Notices by which texts and files state their licence.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": gnu_notices("Affero General Public License", "3"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "GPL-2.0": gnu_notices("General Public License", "2"),
    "GPL-3.0": gnu_notices("General Public License", "3"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
            "Released under the ISC License"),
    "LGPL-2.0": gnu_notices("Library General Public License", "2", ("library", "program")),
    "LGPL-2.1": gnu_notices("Lesser General Public License", "2.1", ("library", "program")),
    "LGPL-3.0": gnu_notices("Lesser General Public License", "3", ("library", "program")),
    "MIT": ("Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}


def word_ids(text: str) -> Column:
    """Ids of the words of a text, without case and marks."""
    words = F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(words: str) -> Column:
    """Ids of all runs of five words; ``words`` names a column of word ids."""
    run = lambda x, i: F.xxhash64(x, *[F.col(words)[i + k] for k in range(1, SHINGLE)])
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0))), run)


def min_hashes(shingle_ids: str, bands: int) -> Column:
    """The lowest value of a set of shingles under each of ``bands`` hash functions."""
    lowest = lambda k: F.array_min(F.transform(shingle_ids, lambda h: F.xxhash64(h, F.lit(k))))
    return F.array(*map(lowest, range(bands)))


def bands_needed(size: int, window: int, containment: float, missed: float) -> int:
    """Bands of one MinHash each after which a notice is missed with a probability below ``missed``.

    ``size`` is the least number of shingles of a template that uses ``window``.
    """
    shared = math.ceil(containment * size)
    similarity = shared / (window + size - shared)
    return 1 if similarity >= 1 else math.ceil(math.log(missed) / math.log(1 - similarity))


def license_notices(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, containment: float = 0.8,
                    missed: float = 1e-4) -> DataFrame:
    """Licences that the texts of ``docs`` state: doc_id, license, containment and n_windows.

    One row per document and licence, with the highest share of a notice's shingles
    found together and the number of windows that hold it.  Of notices that
    differ in a word or two, such as two versions, only the closest counts: one whose
    matching words are all matched by closer ones is left out.  A document without a
    notice has no row, nor has a null text; repeated rows count as one document.
    """
    spark = docs.sparkSession
    given = [(name, n, notice) for name, notices in (templates or TEMPLATES).items() for n, notice in enumerate(notices)]
    known = spark.createDataFrame(given, "license STRING, notice INT, text STRING").select(
        "license", "notice", word_ids("text").alias("words"))
    # as many rows as templates were given
    known = [(r["license"], r["notice"], r["shingles"]) for r in known.select(
        "license", "notice", F.array_distinct(shingles("words")).alias("shingles")).collect() if r["shingles"]]
    every = F.array(*[F.lit(h) for h in sorted({h for _, _, found in known for h in found})])
    # a window that shares no shingle with any template agrees with none in any band
    texts = stored(docs.select("doc_id", once(word_ids("text")).alias("words")).select(
        "doc_id", once(shingles("words")).alias("shingles")).where(F.arrays_overlap("shingles", every)), "noticed")
    found = None
    for level in sorted({len(s).bit_length() for _, _, s in known}):
        least, most = 1 << level - 1, (1 << level) - 1
        step = most
        bands = bands_needed(least, 2 * step, containment, missed)
        own = [t for t in known if len(t[2]).bit_length() == level]
        sizes = spark.createDataFrame(own, "license STRING, notice INT, template ARRAY<BIGINT>")
        keyed = sizes.withColumn("own", min_hashes("template", bands)).select(
            "*", F.posexplode("own").alias("band", "value"))  # as many rows as templates have bands
        starts = F.sequence(F.lit(1), F.greatest(F.size("shingles"), F.lit(1)), F.lit(step))
        windows = texts.select("doc_id", F.posexplode_outer(F.transform(
            starts, lambda s: F.slice("shingles", s, 2 * step))).alias("at", "window")).where(
            F.arrays_overlap("window", every))
        # a template that agrees in several bands counts in the first of them
        agree = F.array_position(F.zip_with("hashes", "own", lambda x, y: x == y), True)
        retrieved = (windows.withColumn("hashes", once(min_hashes("window", bands)))
                     .select("*", F.posexplode("hashes").alias("band", "value"))
                     .join(F.broadcast(keyed), ["band", "value"]).where(agree == F.col("band") + 1))
        # where in the text the shingles of the notice are
        places = F.array_compact(F.transform("window", lambda x, i: F.when(
            F.array_contains("template", x), F.col("at") * step + i)))
        share = F.size(F.array_intersect("window", "template")) / F.size("template")
        checked = retrieved.withColumn("containment", share).where(F.col("containment") >= containment).select(
            "doc_id", "license", "containment", F.struct(F.lit(level), "at").alias("window"),
            F.explode(places).alias("place"))
        found = checked if found is None else found.unionByName(checked)
    closest = F.max("containment").over(Window.partitionBy("doc_id", "place"))
    return found.withColumn("closest", closest).where("containment = closest").groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.count_distinct("window").alias("n_windows"))


def run_license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licences stated anywhere in the documents."""
    return license_notices(read_corpus_table(spark, base, "documents").select("doc_id", "text"))
