"""Mixing of sources: sampling so that token shares meet target marginals.

Iterative proportional fitting rakes the token weights of all combinations of source,
language and topic until every marginal has its target share.  The weights are shares of
a token budget, which says how often each document of a combination is to be taken: those
of a combination with too few tokens more than once, those of one with too many not always.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus_table, stored

MARGINS = ("source", "lang", "topic")
#: Power of a marginal's present share that becomes its target: below 1 large ones give way to small ones.
FLATTENING = {"source": 0.8, "lang": 0.8, "topic": 1.0}


def text_topic(text: str = "text") -> Column:
    """What kind of content a text is, told by its form: table, list, note, article or long read."""
    words = F.size(F.split(text, " "))
    lines = F.size(F.split(text, "\n"))
    return (F.when(F.col(text).isNull(), "none").when(F.instr(text, " | ") > 0, "table")
            .when(words < 6 * lines, "list").when(words < 100, "note").when(words < 1000, "article")
            .otherwise("long read"))


def target_shares(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target share of every value of a marginal: its token share to ``power``, scaled to add up to 1."""
    shares = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    total = shares.agg(F.sum("target")).first()[0]
    return shares.withColumn("target", F.col("target") / F.lit(total))


def raked(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, rounds: int = 50) -> DataFrame:
    """Cells with ``weight``, shares of all tokens whose marginals meet the targets.

    ``cells`` has ``tokens`` and a column per marginal, without nulls; ``targets`` has a
    table of value and ``target`` for each.  Stops when no marginal is off by more than
    ``tolerance`` of its target, or after ``rounds``.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    cells = cells.withColumn("weight", F.col("tokens") / F.lit(total))
    for _ in range(rounds):
        worst = F.lit(0.0)
        for margin, target in targets.items():
            factor = (cells.groupBy(margin).agg(F.sum("weight").alias("now")).join(target, margin)
                      .select(margin, (F.col("target") / F.col("now")).alias(f"by_{margin}")))
            cells = cells.join(factor, margin).withColumn("weight", F.col("weight") * F.col(f"by_{margin}"))
            worst = F.greatest(worst, F.abs(F.col(f"by_{margin}") - 1))
        cells = stored(cells.withColumn("off", worst).drop(*(f"by_{m}" for m in targets)), "mix-weights")
        off = cells.agg(F.max("off")).first()[0]
        cells = cells.drop("off")
        if off is None or off <= tolerance:
            break
    return cells


def mixed(docs: DataFrame, flattening: dict[str, float] | None = None, seed: int = 17,
          budget: int | None = None) -> DataFrame:
    """``docs`` with n_tokens, topic, copy, probability and selected.

    The selected rows hold about ``budget`` tokens, by default as many as ``docs`` has,
    however small the smallest source or language is.  Tokens are counted as words.  A
    document to be taken 2.3 times has three rows with ``copy`` 0 to 2, of which the
    first two are always selected and the last with probability 0.3.  Which ones are
    selected depends on a document's id, or its text if it has none, and ``seed``.  A null source or language is
    a value of its own, and a document without tokens has one row with probability 0.
    Columns of these names are replaced.
    """
    docs = docs.drop("n_tokens", "topic", "copy", "probability", "selected").withColumns({
        "n_tokens": F.coalesce(F.size(F.array_remove(F.split("text", "\\s+"), "")), F.lit(0)).cast("bigint"),
        "topic": text_topic()})
    named = {m: F.coalesce(F.col(m), F.lit("")) for m in MARGINS}
    cells = stored(docs.where("n_tokens > 0").groupBy(*(c.alias(m) for m, c in named.items())).agg(
        F.sum("n_tokens").alias("tokens")), "mix-cells")
    if budget is None:
        budget = cells.agg(F.sum("tokens")).first()[0] or 0
    powers = flattening or FLATTENING
    weights = raked(cells, {m: target_shares(cells, m, powers[m]) for m in MARGINS})
    times = F.round(F.col("weight") * F.lit(float(budget)) / F.col("tokens"), 9)
    rates = weights.select(*(F.col(m).alias(f"_{m}") for m in MARGINS), times.alias("_times"))
    joined = docs.join(rates, [named[m] == F.col(f"_{m}") for m in MARGINS], "left").withColumn(
        "_times", F.when(F.col("n_tokens") > 0, F.col("_times")).otherwise(0.0))
    copies = F.sequence(F.lit(0), F.greatest(F.ceil("_times").cast("int") - 1, F.lit(0)))
    own = F.when(F.col("doc_id").isNull(), F.col("text"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", own, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (joined.withColumn("copy", F.explode(copies))
            .withColumn("probability", F.least(F.col("_times") - F.col("copy"), F.lit(1.0)))
            .withColumn("selected", draw < F.col("probability")).drop("_times", *(f"_{m}" for m in MARGINS)))


def run_source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Sampling probability of every document and further copy of it, and whether it is drawn."""
    return mixed(read_corpus_table(spark, base, "documents").select("doc_id", "text", "source", "lang")).drop("text")
