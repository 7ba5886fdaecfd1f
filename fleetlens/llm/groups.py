"""Classes of linked documents, found from groups of candidates without comparing all pairs.

A group has a main document, and further members that may be similar to it or to each other.
First every member is compared with the main one.  Then further members are compared with
those still in another class, until no pair of different classes is left uncompared.  So a
group of thousands of copies costs about one comparison each, and no link between classes is
lost.  Comparisons take blocks of documents against blocks, so a text is sent once per block
and not once per pair.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

#: Characters of text in a block of documents that are compared with another block.
BLOCK_CHARS = 1_000_000
#: Documents are told apart by so many hash buckets before their texts are shuffled.
BUCKETS = 1 << 20
#: From the sets of a block: ids, weights and where each document starts, and whether a shared weight links.
Linked = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is one of ``wanted``.

    Most others are dropped by a table of hash buckets, whose size has a fixed limit, before
    anything is shuffled.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS))
    buckets = wanted.select(bucket.alias("_bucket")).distinct()
    near = rows.withColumn("_bucket", bucket).join(F.broadcast(buckets), "_bucket", "left_semi").drop("_bucket")
    return near.join(wanted.select(key).distinct(), key, "left_semi")


def links_in_block(block: pa.Table, ids: np.ndarray, weights: np.ndarray, starts: np.ndarray, linked: Linked) -> pa.Table:
    """Links between the asked documents of a block and the others: a and b.

    ``block`` has doc, root and asked.  Each document is a weighted set of ``ids``, which begins
    at its number in ``starts``.  ``linked`` tells from the weights shared and both totals which
    pairs count.  Of links that connect the same classes (root), also by way of others,
    only one is returned.
    """
    doc, root, asked = (block.column(c).to_numpy() for c in ("doc", "root", "asked"))
    ends = np.append(starts[1:], len(ids))
    total = np.add.reduceat(weights.astype(np.float64), starts)
    owner = np.repeat(np.arange(len(doc)), ends - starts)
    # the asked documents of every element, one element after the other
    listed = np.flatnonzero(asked[owner])
    listed = listed[np.argsort(ids[listed], kind="stable")]
    first, last = (np.searchsorted(ids[listed], ids, side) for side in ("left", "right"))
    joined: dict[int, int] = {}

    def top(c: int) -> int:
        while c in joined:
            c = joined[c]
        return c

    links = []
    for other in np.flatnonzero(~asked):
        own = slice(starts[other], ends[other])
        n = last[own] - first[own]
        at = listed[np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        shared = np.bincount(owner[at], np.minimum(weights[at], np.repeat(weights[own], n)), len(doc))
        for near in np.flatnonzero((shared > 0) & linked(shared, total, total[other])):
            x, y = top(root[near]), top(root[other])
            if x != y:
                joined[max(x, y)] = min(x, y)
                links.append((doc[near], doc[other]))
    return pa.table(dict(zip("ab", np.array(links, np.int64).reshape(-1, 2).T)))


def links_between(asked: DataFrame, members: DataFrame, texts: DataFrame, view: Column,
                  compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links between ``asked`` and ``members`` (both main, doc, root) with the same ``main``: a and b.

    ``texts`` has doc, size and text.  ``compare`` finds the links of a block, where ``view`` of
    the text is the column ``words``.
    """
    sizes = texts.select("doc", "size")

    def parted(side: DataFrame, part: str) -> tuple[DataFrame, DataFrame]:
        parts = side.join(sizes, "doc").groupBy("main").agg(F.ceil(F.sum("size") / BLOCK_CHARS).cast("int").alias(f"n_{part}"))
        return side.join(parts, "main").withColumn(part, F.pmod(F.xxhash64("doc"), f"n_{part}").cast("int")), parts

    (asking, n_asking), (answering, n_answering) = parted(asked, "row"), parted(members, "col")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["main", "row", "col", "doc", "root", "asked"]
    rows = asking.join(n_answering, "main").withColumns({"col": every("n_col"), "asked": F.lit(True)}).select(columns)
    cols = answering.join(n_asking, "main").withColumns({"row": every("n_row"), "asked": F.lit(False)}).select(columns)
    blocks = (rows.unionByName(cols).join(texts.select("doc", "text"), "doc").repartition("main", "row", "col")
              .select(*columns, view.alias("words")))
    return blocks.groupBy("main", "row", "col").applyInArrow(compare, "a BIGINT, b BIGINT")


def connected(links: DataFrame) -> DataFrame:
    """The lowest document that each linked one is connected with: ``doc`` and ``root``.

    Every round links each document and its neighbours to their lowest neighbour, until
    all links lead straight to the lowest document of a class.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(lowest, "a").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        down = stored(large.where("a > b").distinct(), "links")  # larger neighbours to the lowest
        small = down.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(down.join(small, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("x")).select("x.*").where("a > b").distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("doc"), F.col("b").alias("root"))
        before = now


def linked_classes(members: DataFrame, texts: DataFrame, view: Column, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """The class of each linked document, named after its lowest one: ``doc`` and ``root``.

    ``members`` has the documents of each group: main, doc and met, which is higher for those
    amid a group of copies.  A main document is a member too.  For the rest see ``links_between``.
    """
    is_main, own = F.col("doc") == F.col("main"), F.col("doc").alias("root")
    links = stored(links_between(members.where(is_main).select("main", "doc", own), members.where(~is_main).select(
        "main", "doc", own), texts, view, compare), "similar")
    members, tried = members.withColumn("used", is_main), 256
    while True:
        classes = connected(links)
        # groups that still hold members of another class than their main one's
        root = lambda c: classes.select(F.col("doc").alias(c), F.col("root").alias(f"{c}_root"))
        rooted = (members.drop("doc_root", "main_root").join(root("doc"), "doc", "left").join(root("main"), "main", "left")
                  .withColumns({c: F.coalesce(c, c.removesuffix("_root")) for c in ("doc_root", "main_root")}))
        other = (F.col("doc_root") != F.col("main_root")) & ~F.col("used")
        # what was compared with all others needs no second look, nor does a group with one class besides
        open_ = rooted.where(~F.col("used")).groupBy("main").agg(
            F.count_if(F.col("doc_root") != F.col("main_root")).alias("n_other"), F.min("doc_root").alias("_low"), F.max("doc_root").alias("_high"))
        others = open_.where("n_other > 0 AND _low < _high").select("main", "n_other")
        members = stored(rooted.drop("n_other").join(others, "main"), "members")
        if members.isEmpty():
            return classes
        # many others meet a few more central members of the main class; few meet everyone
        asks = ~F.col("used") & F.when(F.col("n_other") <= tried, F.col("doc_root") != F.col("main_root")).otherwise(
            F.col("doc_root") == F.col("main_root"))
        order = Window.partitionBy("main").orderBy(F.desc("met"), "doc")
        asked = stored(members.where(asks).withColumn("nth", F.row_number().over(order)).where(
            F.col("nth") <= tried).select("main", "doc", F.col("doc_root").alias("root")), "asked")
        # central members of the main class ask the documents of other classes; those ask everyone
        answers = members.where(other | (F.col("n_other") <= tried)).select("main", "doc", F.col("doc_root").alias("root"))
        links = links.unionByName(stored(links_between(asked, answers, texts, view, compare), "similar"))
        members = members.join(asked.select("main", "doc", F.lit(True).alias("now")), ["main", "doc"], "left").withColumn(
            "used", F.col("used") | F.coalesce("now", F.lit(False))).drop("now")
        tried *= 16
