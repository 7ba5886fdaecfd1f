"""Token counts of whole texts under a byte-fallback BPE vocabulary.

A text is split where no token can span, into a mark for the space before a
word and the word itself.  Every distinct word of a batch becomes one row of a
ragged array of symbols.  In each step all rows merge their lowest-ranked pair
at once; what is left when no pair can merge is the row's token count.  Counts
of words are kept between batches, since words repeat far more often than not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus_table, tokenizer_file

SPACE = "\u2581"
CACHE_WORDS = 400_000
WORD_BLOCK = 8_192
SCHEMA = "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"


class PairMerger:
    """Merge table of a vocabulary, and the merging of many words at once.

    ``pieces`` and ``scores`` list the tokens that merging can produce; a higher
    score merges first and equal scores merge from the left.
    """

    def __init__(self, pieces: list[str], scores: list[float]):
        ids = {p: i for i, p in enumerate(pieces)}
        n = self.n = len(pieces)
        order = np.unique(-np.asarray(scores), return_inverse=True)[1]
        self.rank = order.astype(np.int64)
        self.char_id = np.full(0x110000, -1, np.int32)
        pairs, merged = [], []
        self.repeatable = np.ones(n, bool)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_id[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is None or right is None:
                    continue
                pairs.append(left * n + right)
                merged.append(i)
                # a part that can grow at an equal or better rank has to grow
                # before its next occurrence is merged
                for part in (left, right):
                    if order[i] <= order[part]:
                        self.repeatable[part] = False
        by_pair = np.argsort(pairs)
        self.pairs = np.append(np.asarray(pairs, np.int64)[by_pair], np.iinfo(np.int64).max)
        self.merged = np.append(np.asarray(merged, np.int64)[by_pair], -1)

    def merge(self, symbols: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left, each with its row; ``rows`` numbers the row of each symbol,
        ascending.  Symbols below 0 never merge.  Changes ``symbols``."""
        left_over, left_rows = [], []
        none = np.iinfo(np.int64).max
        made = self._joined(symbols, rows, np.arange(len(symbols) - 1)) if len(symbols) else symbols
        made = np.append(made, -1)[:len(symbols)]
        while len(symbols):
            rank = np.where(made >= 0, self.rank[made], none)
            starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            sizes = np.diff(np.append(starts, len(rows)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            kept = best < none
            if not kept.all():
                left_over.append(symbols[~kept])
                left_rows.append(rows[~kept])
            chosen = np.flatnonzero((rank == best) & kept)
            if len(chosen):
                # from the left: the first occurrence always, later ones if the merged
                # token cannot grow before them, and none that overlaps the one before
                first = np.append(True, rows[chosen[1:]] != rows[chosen[:-1]])
                token = made[chosen]
                lead = token[np.maximum.accumulate(np.where(first, np.arange(len(chosen)), 0))]
                chosen = chosen[first | ((token == lead) & self.repeatable[lead])]
                run = np.append(True, np.diff(chosen) != 1)
                run_start = np.maximum.accumulate(np.where(run, np.arange(len(chosen)), 0))
                chosen = chosen[(np.arange(len(chosen)) - run_start) % 2 == 0]
                symbols[chosen] = made[chosen]
                kept[chosen + 1] = False
                chosen = (np.cumsum(kept) - 1)[chosen]
            symbols, rows, made = symbols[kept], rows[kept], made[kept]
            if len(chosen):
                # only pairs beside a merged symbol have changed
                changed = np.append(chosen, chosen[chosen > 0] - 1)
                last = changed == len(symbols) - 1
                made[changed[last]] = -1
                made[changed[~last]] = self._joined(symbols, rows, changed[~last])
        if not left_rows:
            return symbols, rows
        return np.concatenate(left_over), np.concatenate(left_rows)

    def _joined(self, symbols: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The token that the symbols at ``at`` and after it merge into, or -1."""
        left, right = symbols[at], symbols[at + 1]
        keys = np.where((rows[at] == rows[at + 1]) & (left >= 0) & (right >= 0), left * self.n + right, -1)
        found = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[found] == keys, self.merged[found], -1)


class PieceCounter:
    """Token counts under a sentencepiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        kept = [i for i in range(self.model.get_piece_size())
                if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)
                        or self.model.is_byte(i))]
        pieces = [self.model.id_to_piece(i) for i in kept]
        if any(SPACE in p.lstrip(SPACE) for p in pieces) or self.model.normalize("a") != SPACE + "a":
            raise ValueError("this vocabulary does not set words apart by a leading space")
        self.merger = PairMerger(pieces, [self.model.get_score(i) for i in kept])
        # two characters that no token holds side by side always stay apart
        self.joined = np.unique([(ord(a) << 21) | ord(b) for p in pieces for a, b in zip(p, p[1:])])
        self.counts: dict[str, int] = {}

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, every one with its leading space mark."""
        text = "".join(words)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        ids = self.merger.char_id[chars].astype(np.int64)
        pair = (chars[:-1] << 21) | chars[1:]
        at = np.minimum(np.searchsorted(self.joined, pair), len(self.joined) - 1)
        apart = (word[1:] != word[:-1]) | (self.joined[at] != pair)
        rows = np.cumsum(np.r_[0, apart]) if len(chars) else np.zeros(0, np.int64)
        word_of_row = word[np.flatnonzero(np.r_[True, apart])] if len(chars) else rows
        # a character outside the vocabulary costs one token per UTF-8 byte
        width = 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)
        symbols, rows = self.merger.merge(np.where(ids < 0, -width, ids), rows)
        return np.bincount(word_of_row[rows], np.where(symbols < 0, -symbols, 1),
                           len(words)).astype(np.int64)

    def count_texts(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split = []
        for text in texts:
            # each word starts at the mark of the space before it, which is left out
            text = self.model.normalize(text) if text else ""
            split.append([w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", text)] if SPACE * 2 in text
                         else text[1:].split(SPACE) if text else [])
        counts = self.counts
        if len(counts) > CACHE_WORDS:  # the first words met are the most frequent ones
            counts = self.counts = dict(islice(counts.items(), CACHE_WORDS // 2))
        missing = list(set().union(*split).difference(counts))
        for start in range(0, len(missing), WORD_BLOCK):
            block = missing[start:start + WORD_BLOCK]
            counts.update(zip(block, self.count_words([SPACE + w for w in block]).tolist()))
        return [sum(map(counts.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def token_counts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Bytes and tokens of every document's whole text.

    ``model_file`` is a sentencepiece BPE model, at the same path on every
    machine.  A null or empty text has no bytes and no tokens; equal texts get
    equal counts; a row repeated in ``docs`` is repeated in the result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                tokens = counter.count_texts(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(tokens, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(text).alias("text"),
                          F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"))
    return columns.mapInArrow(count, SCHEMA)


def run_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 4096 tokens."""
    counts = token_counts(read_corpus_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
