"""Periodic runs in texts: stretches of words that repeat with a fixed period.

Longest common extensions find them.  A difference cover picks a few positions of every
``COVER`` consecutive ones, so that any two positions meet two picked ones after the same
few steps.  Only the suffixes at picked positions are sorted, and only of texts that may hold a run.  An extension compares the
words up to the picked positions, takes the common prefix of their suffixes from a sparse
table of range minima, and compares the words that are left.

A run of period p is at least three periods long, so a grid of every second multiple of p
meets it.  Extending every grid point to both sides therefore finds all runs, and over all
periods the grids have about as many points as the harmonic series adds up to.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every difference of two positions below 31 is one of two members of the cover, modulo 31.
COVER = 31
MEMBERS = np.array([1, 5, 11, 24, 25, 27])
#: A run has at least so many words and periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of texts that are searched at a time, and grid points looked at together.
BLOCK_WORDS, GRID_POINTS = 200_000, 2_000_000

SCHEMA = ("doc_id BIGINT, n_runs BIGINT, start BIGINT, length BIGINT, period BIGINT, exponent_milli BIGINT, "
          "runs_sha256 STRING, collapsed_sha256 STRING")


def _steps_to_members() -> np.ndarray:
    """For two positions modulo COVER, the fewest steps after which both are members."""
    steps = np.empty((COVER, COVER), np.int64)
    member = np.isin(np.arange(COVER), MEMBERS)
    for a in range(COVER):
        for b in range(COVER):
            both = member[(a + np.arange(COVER)) % COVER] & member[(b + np.arange(COVER)) % COVER]
            steps[a, b] = both.argmax()
    return steps


STEPS = _steps_to_members()


class Extensions:
    """How far the words from two positions on agree.

    ``words`` has ids of words.  Texts stand one after the other, and each ends with an
    id that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        # further ids of their own, so that comparisons may look beyond the end
        self.words = np.concatenate([words, -np.arange(1, 2 * COVER + 2) - self.n]).astype(np.int64)
        self.ranked = False

    def _rank(self) -> None:
        """Sort the suffixes at picked positions and prepare range minima of their common prefixes."""
        starts = np.arange(0, self.n, COVER)
        places = (starts[None, :] + MEMBERS[:, None])
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, COVER)
        inside = places < self.n
        # one sequence per member of the cover, each ended by a name of its own
        names = np.full((len(MEMBERS), len(starts) + 1), -1, np.int64)
        rows = np.ascontiguousarray(blocks[places[inside]]).view(f"V{8 * COVER}").ravel()
        names[:, :-1][inside] = np.unique(rows, return_inverse=True)[1]
        flat = names.ravel()
        own = np.flatnonzero(flat < 0)
        flat[own] = len(rows) + np.arange(len(own))
        flat = np.unique(flat, return_inverse=True)[1]
        self.at = np.full(self.n + COVER, -1, np.int64)
        self.at[places[inside]] = np.flatnonzero(np.append(inside, np.zeros((len(MEMBERS), 1), bool), 1).ravel())
        levels = [flat]
        while levels[-1].max() + 1 < len(flat):
            last, step = levels[-1], 1 << len(levels) - 1
            after = np.append(last[step:], np.full(min(step, len(last)), -1))[:len(last)] + 1
            levels.append(np.unique(last * (last.max() + after.max() + 2) + after, return_inverse=True)[1])
        order = np.argsort(levels[-1])
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        # common prefixes of neighbours, in blocks of COVER words, from the longest names down
        a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int64)
        for k in reversed(range(len(levels))):
            fits = (a < len(flat)) & (b < len(flat))
            same = fits.copy()
            same[fits] = levels[k][a[fits]] == levels[k][b[fits]]
            for x in (a, b, common):
                x[same] += 1 << k
        self.minima = [common]
        while 2 << len(self.minima) - 1 <= len(common):
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))
        self.ranked = True

    def _compare(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, up to ``limit``."""
        found, open_ = np.zeros(len(a), np.int64), np.flatnonzero(limit > 0)
        step = 0
        while len(open_):
            open_ = open_[self.words[a[open_] + step] == self.words[b[open_] + step]]
            step += 1
            found[open_] = step
            open_ = open_[limit[open_] > step]
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from each of ``a`` and the different ``b`` on."""
        to_member = STEPS[a % COVER, b % COVER]
        found = self._compare(a, b, to_member)
        far = np.flatnonzero((found == to_member) & (np.maximum(a, b) + to_member < self.n))
        if len(far):
            if not self.ranked:
                self._rank()
            x, y = (self.rank[self.at[p[far] + to_member[far]]] for p in (a, b))
            x, y = np.minimum(x, y), np.maximum(x, y)
            level = np.frexp(y - x)[1] - 1
            common = np.empty(len(far), np.int64)
            for k in np.unique(level):
                at = level == k
                common[at] = np.minimum(self.minima[k][x[at]], self.minima[k][y[at] - (1 << k)])
            found[far] += common * COVER
            found[far] += self._compare(a[far] + found[far], b[far] + found[far], np.full(len(far), COVER))
        return found


def _grid(sizes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points and their periods, for texts of ``sizes`` words that begin at ``starts``."""
    periods = sizes // LEAST_PERIODS * (sizes >= LEAST_WORDS)
    ends = np.cumsum(periods)
    for first in range(0, int(ends[-1]) if len(ends) else 0, BLOCK_WORDS):
        pair = np.arange(first, min(first + BLOCK_WORDS, int(ends[-1])))
        text = np.searchsorted(ends, pair, "right")
        period = pair - (ends - periods)[text] + 1
        # the words of a run that equal the ones a period on are at least so many
        step = np.maximum(LEAST_WORDS - period, (LEAST_PERIODS - 1) * period)
        points = (sizes[text] - period) // step
        done = np.cumsum(points)
        cuts = np.searchsorted(done, np.arange(GRID_POINTS, int(done[-1]) + GRID_POINTS, GRID_POINTS))
        for a, b in zip([0, *cuts + 1], [*cuts + 1, len(pair)]):
            n = points[a:b]
            if n.sum():
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + 1
                yield np.repeat(starts[text[a:b]], n) + nth * np.repeat(step[a:b], n) - 1, np.repeat(period[a:b], n)


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts one after the other, each with an end of its own, their sizes and where they start."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    joined = np.empty(int(sizes.sum()) + len(texts), np.int64)
    joined[starts + sizes] = -1 - np.arange(len(texts))
    joined[_places(starts, sizes)] = np.concatenate([np.empty(0, np.int64), *texts])
    return joined, sizes, starts


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of stretches of ``sizes`` from ``starts`` on."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _promising(texts: list[np.ndarray]) -> np.ndarray:
    """Numbers of the texts that have nine equal words in a row beside a grid point, as every run has."""
    joined, sizes, starts = _joined(texts)
    joined = np.append(joined, -len(texts) - np.arange(1, 9))
    promising = np.zeros(len(texts), bool)
    for at, period in _grid(sizes, starts):
        same = joined[at] == joined[at + period]
        at, period = at[same], period[same]
        for side in (1, -1):
            x, y = at, at + period
            for _ in range(8):
                x, y = x + side, y + side
                same = joined[x] == joined[y]
                x, y = x[same], y[same]
            promising[np.searchsorted(starts, np.maximum(x, 0), "right") - 1] = True
    return np.flatnonzero(promising)


def periodic_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of the maximal runs of each text, in this order.

    ``texts`` has non-negative ids of words.
    """
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    searched = _promising(texts)
    joined, sizes, starts = _joined([texts[i] for i in searched])
    forward, backward = Extensions(joined), Extensions(joined[::-1])
    found = []
    for at, period in _grid(sizes, starts):
        same = joined[at] == joined[at + period]
        at, period = at[same], period[same]
        ahead = forward(at, at + period)
        behind = backward(len(joined) - 1 - at, len(joined) - 1 - at - period) - 1
        length = behind + ahead + period
        enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.unique(np.stack([at - behind, length, period])[:, enough], axis=1))
    runs = np.unique(np.concatenate([np.empty((3, 0), np.int64), *found], 1), axis=1)
    # a multiple of a period gives the same stretch again; the smallest comes first
    first = np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(0))[:runs.shape[1]]
    text = np.searchsorted(starts, runs[0], "right") - 1
    for t, start, length, period in zip(text[first], *runs[:, first]):
        out[searched[t]].append((int(start - starts[t]), int(length), int(period)))
    return [sorted(r, key=lambda x: (x[0], x[2])) for r in out]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words left when each run keeps only its first period."""
    if not runs:
        return words
    change = [0] * (len(words) + 1)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, inside in zip(words, accumulate(change)) if not inside]


def _described(doc_id: int | None, words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    top = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    return (doc_id, len(runs), *(top or (None,) * 3), 1000 * top[1] // top[2] if top else None,
            hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256(b" ".join(without_repeats(words, runs))).hexdigest())


def _blocks(docs: DataFrame, schema: str, describe) -> DataFrame:
    """Rows that ``describe`` makes of every document's id, words and runs."""
    names = [c.split()[0] for c in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for n, (doc_id, text) in enumerate(zip(batch.column(0), batch.column(1)), 1):
                words = (text.as_py() or b"").split()
                rows.append((doc_id.as_py(), words))
                size += len(words)
                if size < BLOCK_WORDS and n < batch.num_rows:
                    continue
                ids: defaultdict[bytes, int] = defaultdict(count().__next__)
                coded = [np.fromiter(map(ids.__getitem__, words), np.int64, len(words)) for _, words in rows]
                made = [describe(doc, words, runs) for (doc, words), runs in zip(rows, periodic_runs(coded))]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in made], kinds)
                rows, size = [], 0

    kinds = pa.schema([(c.split()[0], pa.int64() if c.endswith("BIGINT") else pa.string()) for c in schema.split(", ")])
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(search, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text of ``docs`` (doc_id, text), one row per document.

    Words are parted by white space of ASCII and numbered from 0.  A run is a stretch of at
    least 24 words and three periods that no word beside it continues.  ``n_runs`` counts
    them; start, length, period and exponent_milli (periods in it, times 1000) describe the
    one with most periods, or are null.  ``runs_sha256`` is a digest of all runs, and
    ``collapsed_sha256`` one of the text in which each run keeps only its first period.

    A null or empty text has no run.  Repeated rows give repeated rows.
    """
    return _blocks(docs, SCHEMA, _described)


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs``, where each periodic run keeps only its first period.

    The words left are parted by single spaces.  Null texts become empty.
    """
    return _blocks(docs, "doc_id BIGINT, text STRING",
                   lambda doc_id, words, runs: (doc_id, b" ".join(without_repeats(words, runs)).decode()))
