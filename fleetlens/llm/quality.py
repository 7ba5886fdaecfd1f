"""Rule-based quality ledger of documents.

Every rule is evaluated once per document.  The ledger keeps the measurements and
one bit per failed rule, so a new policy, or the effect of leaving a rule out,
takes only bitwise work on the ledger and never touches the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus_table

SPACES = "[\\x20\\x09-\\x0D]+"
WINDOW = 5

#: Rule name and the condition under which a document fails it, by bit position.
#: Positions are part of stored ledgers: append new rules, never reorder.
RULES: tuple[tuple[str, str], ...] = (
    ("too_few_words", "n_words < 10"),
    ("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
)

#: Rules that each version of the policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": ("too_few_words", "repeated_passages", "symbols"),
    "v2": ("too_few_words", "repeated_passages", "symbols", "repeated_lines", "word_length"),
}


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the measurements that the rules read.

    n_words and word_chars count words and their characters, n_symbols marks such as
    ``#`` or ``|``, n_lines the lines with a word, n_dup_lines those equal to an
    earlier one, and n_repeat_words the words inside five-word windows that occur
    twice or more in the text.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("bigint").alias("n_symbols"))
    counted = split.select(
        "doc_id", "n_symbols",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    follow = [lambda i, k=k: F.col("hashes")[i + k] for k in range(1, WINDOW)]
    windows = counted.withColumn("windows", F.when(F.size("hashes") >= WINDOW, F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[f(i) for f in follow]))))
    # only texts that repeat a window pay for finding out where
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("ordered", F.when(repeats, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i: F.get("ordered", i)["h"] == x["h"]
    starts = ordered.withColumn("starts", F.sort_array(F.transform(
        F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])))
    # a start covers the words up to the next one, but no more than its window
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n)
    return starts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                         F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its measurements, and ``failed``, which has the
    bit of every rule that the document fails.  Repeated rows stay repeated."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, condition) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured(docs).withColumn("failed", failed.cast("bigint"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this
    rule removes, which are what leaving it out would bring back."""
    mask = policy_mask(policy)
    masks = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit"))
                      for i, (name, _) in enumerate(RULES) if mask >> i & 1])
    each = masks.select("failed", "n", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"))


def run_quality_rules(spark: SparkSession, base: str, policy: str = "v2") -> DataFrame:
    """Measurements of every document, and whether the current policy keeps it."""
    ledger = rule_ledger(read_corpus_table(spark, base, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes(policy).alias("kept"), "n_lines", "failed")
