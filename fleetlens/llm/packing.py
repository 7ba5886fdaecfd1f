"""Packing of tokenised documents into training sequences of a fixed length.

How pieces go together depends only on how many there are of each length, and
there are no more lengths than a sequence has tokens.  So the plan is made once
over that short histogram, and every piece then finds its place from its number
among the pieces of its length.  No task sees more than its own rows, and the
plan is as good for a billion documents as for a hundred.

The plan comes from bin completion: the fillings that complete the longest piece
left are enumerated, leaving out those that another one dominates, and branch and
bound over them looks for a plan without more waste than the bound.  The plan that
always takes the best fit is the first incumbent.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus_table, stored, tokenizer_file

CACHE_WORDS = 400_000
PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
Plan = list[tuple[tuple[int, ...], int]]


class WordEncoder:
    """Token ids of texts under a vocabulary in which no token spans a space.

    Texts are cut at spaces and line ends, and the ids of each distinct word are
    looked up once and kept as little-endian 32-bit integers.
    """

    #: A word of lower-case letters that normalisation leaves as it is, and one mark after it.
    PLAIN = re.compile("([a-z\u00df-\u00f6\u00f8-\u00ff]+)([.,]?)")

    def __init__(self, vocabulary_file: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        if self._whole("A, a") != self._whole("a") + self._whole(",") + self._whole("a"):
            raise ValueError("this vocabulary keeps white space, marks or capitals with a word")
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(33, 256)}
        self.model = self.tokenizer.model
        self.ids: dict[str, bytes] = {"": b""}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _add(self, word: str) -> bytes:
        plain = self.PLAIN.fullmatch(word.lower())
        if not plain:
            found = self._whole(word)
        elif plain[0] == word and not plain[2]:
            found = array("I", [t.id for t in self.model.tokenize(word.translate(self.as_bytes))]).tobytes()
        else:
            found = b"".join(self.ids.get(part) or self._add(part) for part in plain.groups() if part)
        self.ids[word] = found
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        if len(self.ids) > CACHE_WORDS:  # the first words met are the most frequent ones
            self.ids = dict(islice(self.ids.items(), CACHE_WORDS // 2))
        for word in set().union(*split).difference(self.ids):
            self._add(word)
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(vocabulary_file: str) -> WordEncoder:
    return WordEncoder(vocabulary_file)


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The documents as token ids, each ended by ``end_id`` and cut into pieces of
    at most ``capacity`` tokens: doc_id, piece, start, length and ids, which are
    little-endian unsigned 32-bit integers.

    A null or empty text is the end mark alone.  Repeated rows give repeated pieces.
    """
    end = np.asarray([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary_file)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows: list[tuple] = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    rows += [(doc_id, n, at // 4, len(ids[at:at + step]) // 4, ids[at:at + step])
                             for n, at in enumerate(range(0, len(ids), step))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(counts: dict[int, int], sizes: list[int], space: int) -> tuple[tuple[int, ...], int]:
    """The filling that always takes the longest piece that fits, and the space it leaves.

    Pieces of one length are taken together, so there are no more steps than lengths.
    """
    chosen: list[int] = []
    end = bisect_right(sizes, space)
    while end:
        size = sizes[end - 1]
        copies = min(counts[size], space // size)
        chosen += [size] * copies
        space -= copies * size
        end = bisect_right(sizes, space, 0, end - 1)
    return tuple(chosen), space


def fillings(counts: dict[int, int], sizes: list[int], space: int, most: int, looks: int,
             enough: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``space`` with the pieces left, least waste and fewest pieces first.

    ``sizes`` are the lengths left, ascending.  At most ``most`` fillings are
    returned.  The best fit is always among those found; ``looks`` limits only how many
    partial fillings the search for others tries.  It ends early at ``enough`` fillings without waste.
    """
    if counts.get(space):
        return [(space,)]  # one piece that fills the space dominates every other filling
    best, waste = best_fit(counts, sizes, space)
    found = [(waste, len(best), best)]
    exact = not waste
    stack: list[tuple[tuple[int, ...], int, int]] = [((), space, len(sizes))]
    while stack and looks > 0 and exact < enough:
        looks -= 1
        chosen, left, below = stack.pop()
        used = Counter(chosen)
        end = bisect_right(sizes, left, 0, below)
        fit = [s for s in sizes[max(0, end - most):end] if counts[s] > used[s]]
        if fit:
            stack += [((*chosen, s), left - s, bisect_right(sizes, s)) for s in fit]
        elif chosen != best and not any(counts[s] > used[s] for s in sizes[:bisect_right(sizes, left)]):
            found.append((left, len(chosen), chosen))  # a filling that still has room for a piece is dominated
            exact += not left
    return [filling for *_, filling in sorted(found)[:most]]


def plan_fillings(histogram: dict[int, int], capacity: int, branches: int = 6, nodes: int = 4_000,
                  looks: int = 200) -> Plan:
    """Fillings and how often to use each, so that all pieces are placed.

    ``histogram`` has the number of pieces of each length.  The search ends when a
    plan meets the bound of total length over capacity, or after ``nodes`` steps
    beyond the first plan; the best plan so far is returned.
    """
    counts = {s: n for s, n in histogram.items() if n}
    total = sum(s * n for s, n in counts.items())
    bound = -(-total // capacity)
    best: Plan = []
    best_bins = None
    # a state: pieces left, their total length, plan so far, sequences used
    start = (counts, total, None, 0)
    stack = [start]
    while stack and (best_bins is None or nodes > 0 and best_bins > bound):
        nodes -= best_bins is not None
        left, length, plan, bins = stack.pop()
        if best_bins is not None and bins - (-length // capacity) >= best_bins:
            continue  # even without further waste it is no better
        if not left:
            if best_bins is None:
                stack.insert(0, start)  # the first plan took the first filling without waste; now try others too
            best_bins, best = bins, []
            while plan:
                plan, step = plan
                best.append(step)
            continue
        sizes = sorted(left)
        longest = sizes[-1]
        rest = {**left, longest: left[longest] - 1}
        options = fillings(rest, sizes, capacity - longest, branches, looks, 1 if best_bins is None else branches)
        for option in reversed(options):
            filling = (longest, *option)
            need = Counter(filling)
            most = min(left[s] // k for s, k in need.items())
            # using a filling as often as it goes is only one way to go on
            for times in {1, most} if best_bins is not None else {most}:
                after = {s: m for s, n in left.items() if (m := n - times * need[s])}
                stack.append((after, length - times * sum(filling), (plan, (filling, times)), bins + times))
        if best_bins is None:
            stack = stack[-100 * branches:]
    return best[::-1]


def _places(plan: Plan) -> np.ndarray:
    """For runs of equally long pieces, numbered from 0: length, first number,
    pieces per sequence, first sequence and offset; sorted."""
    places, given, sequence = [], Counter(), 0
    for filling, times in plan:
        offset = 0
        for size, copies in sorted(Counter(filling).items(), reverse=True):
            places.append((size, given[size], copies, sequence, offset))
            given[size] += copies * times
            offset += copies * size
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int, order: list[str], group_tokens: int = 16_000_000) -> DataFrame:
    """Give every piece a sequence and its place there: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs ``length``, from 1 to ``capacity``; its other columns are kept,
    and ``order`` names those that tell pieces of one length apart.  The sequences
    have no gaps and hold at most ``capacity`` tokens.  Pieces of one length are
    numbered in groups of about ``group_tokens``, however many there are.
    """
    pieces = stored(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places = _places(plan_fillings(histogram, capacity))
    groups = pieces.sparkSession.createDataFrame(
        [(size, 1 + size * n // group_tokens) for size, n in histogram.items()], "length BIGINT, _groups BIGINT")
    grouped = pieces.join(F.broadcast(groups), "length").withColumn(
        "_group", F.pmod(F.xxhash64(*order), "_groups")).drop("_groups")
    sizes = grouped.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(*order)
    numbered = (grouped.withColumn("_nth", F.row_number().over(within) - 1).join(sizes, ["length", "_group"])
                .withColumn("_nth", F.col("_nth") + F.col("_before")).drop("_group", "_before"))

    @F.pandas_udf("sequence_id BIGINT, offset BIGINT")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        length, nth = length.to_numpy(), nth.to_numpy()
        at = np.searchsorted(places[:, 0] << 44 | places[:, 1], length << 44 | nth, "right") - 1
        _, first, copies, sequence, offset = places[at].T
        turn, slot = np.divmod(nth - first, copies)
        return pd.DataFrame({"sequence_id": sequence + turn, "offset": offset + slot * length})

    # only numbers go to Python
    placed = numbered.withColumn("_place", place("length", "_nth"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def run_packed_documents(spark: SparkSession, base: str, capacity: int = 2048) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its token ids."""
    pieces = token_pieces(read_corpus_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), capacity)
    listed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(listed, capacity, ["doc_id", "piece", "ids_crc32"])
