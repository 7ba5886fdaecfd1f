"""Removal of passages of whole lines that an earlier document already holds.

The lines of each document become a sequence of line ids, and each suffix of such a
sequence gets a name for its first 1, 2, 4, ... lines by prefix doubling: the name of
twice the length is made from the names of its halves.  Suffixes with one name form an
interval of the suffix array whose members share at least that many lines.  For every
suffix the names are put together to the shortest prefix that is long enough to count
as a passage.  An interval with several members is a repeated passage: its first copy
stays, and the lines of all later ones go.  Passages that repeat at greater length are
removed whole, since their shorter windows overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus_table, stored

#: Words that a repeated passage has at least.
PASSAGE_WORDS = 50


def _doubled(docs: DataFrame, least_words: int, backward: bool) -> DataFrame:
    """The shortest passage from every line on, or up to it: first, last and name.

    ``docs`` has ``lines``, an array of (at, id, words) without blank lines, so that
    ``least_words`` lines are always enough.
    """
    levels = max(1, (least_words - 1).bit_length())
    rows = docs.withColumn("lines", F.reverse("lines")) if backward else docs
    rows = rows.select("doc", "lines", F.transform("lines", lambda x: F.struct(
        x["id"].alias("id"), x["words"].cast("bigint").alias("words"))).alias("level0"))
    for k in range(1, levels):
        half = lambda i, k=k: F.get(f"level{k - 1}", i + (1 << k - 1))
        rows = rows.withColumn(f"level{k}", F.transform(f"level{k - 1}", lambda x, i: F.struct(
            F.xxhash64(x["id"], half(i)["id"]).alias("id"), (x["words"] + half(i)["words"]).alias("words"))))
    # from the longest level down, take every stretch that leaves the passage too short
    rows = rows.withColumn("reach", F.transform("level0", lambda x, i: F.struct(
        i.alias("at"), F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("id"))))
    for k in reversed(range(levels)):
        step = lambda x, k=k: F.get(f"level{k}", x["at"])
        rows = rows.withColumn("reach", F.transform("reach", lambda x: F.when(
            x["words"] + step(x)["words"] < least_words,
            F.struct((x["at"] + (1 << k)).alias("at"), (x["words"] + step(x)["words"]).alias("words"),
                     F.xxhash64(x["id"], step(x)["id"]).alias("id"))).otherwise(x)))
    found = rows.select("doc", F.inline_outer(F.transform("reach", lambda x, i: F.struct(
        F.get("lines", i)["at"].alias("first"), F.get("lines", x["at"])["at"].alias("last"),
        F.xxhash64(x["id"], F.get("level0", x["at"])["id"], F.lit(backward)).alias("name")))))
    found = found.where("last IS NOT NULL")
    return found.select("doc", F.col("last").alias("first"), F.col("first").alias("last"), "name") if backward else found


def repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Runs of lines in ``docs`` (doc, text) that an earlier document or line holds too.

    One row per document with ``runs``, ascending arrays of the first and last line,
    numbered from 0.  ``doc`` has to order the documents and tell them apart.
    """
    line = lambda x, i: F.struct(i.alias("at"), F.xxhash64(x).alias("id"),
                                 F.size(F.array_remove(F.split(F.trim(x), "\\s+"), "")).alias("words"))
    lines = docs.select("doc", F.transform(F.split("text", "\n"), line).alias("lines")).select(
        "doc", F.filter("lines", lambda x: x["words"] > 0).alias("lines"))
    windows = stored(_doubled(lines, least_words, False).unionByName(_doubled(lines, least_words, True)), "windows")
    place = F.struct("doc", "first")
    intervals = windows.groupBy("name").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(intervals.select("name", "origin"), "name").where(place > F.col("origin"))
    # merge overlapping and adjoining windows of a document
    before = Window.partitionBy("doc").orderBy("first", "last")
    reach = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opened = later.select("doc", "first", "last").distinct().withColumn(
        "opens", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    runs = opened.withColumn("run", F.sum("opens").over(before)).groupBy("doc", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def _without(runs: Column | str, lines: str) -> Column:
    """The lines outside all runs, taken as the slices between them."""
    start = lambda i: F.coalesce(F.get(runs, i - 1)["last"] + 1, F.lit(0))
    between = F.transform(runs, lambda r, i: F.slice(lines, start(i) + 1, r["first"] - start(i)))
    rest = start(F.size(runs))
    return F.concat(F.flatten(between), F.slice(lines, rest + 1, F.size(lines) - rest))


def without_repeated_lines(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with every later copy of a repeated passage cut out of ``text``.

    Adds ``removed_lines``, the number of lines cut, and replaces such a column.  A
    passage is a run of whole lines with ``least_words`` words or more; blank lines
    neither count nor part it.  The copy in the document with the lowest doc_id stays,
    or the one further up in the same document.  Rows that repeat both doc_id and text
    count as one document and stay alike.  Null texts stay null.
    """
    docs = docs.drop("removed_lines").withColumn("_doc", F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("text")))
    texts = docs.where("text IS NOT NULL").select(F.col("_doc").alias("doc"), "text")
    runs = repeated_passages(texts, least_words).withColumnRenamed("doc", "_doc").withColumnRenamed("runs", "_runs")
    joined = docs.join(runs, "_doc", "left").withColumn("_lines", F.when(
        F.col("_runs").isNotNull(), F.split("text", "\n")))
    cut = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return joined.withColumns({
        "text": F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(_without("_runs", "_lines"), "\n")),
        "removed_lines": F.coalesce(cut, F.lit(0)),
    }).select(*docs.drop("_doc").columns, "removed_lines")


def run_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return without_repeated_lines(read_corpus_table(spark, base, "documents").select("doc_id", "text"))
