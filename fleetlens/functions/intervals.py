"""Exact overlap join of integer ranges on an equi key.

Spark plans a bare range condition as a nested-loop join.  Here both sides are cut
into buckets of a few widths.  Every interval has its own width, the finest at which it
spans few buckets, and is copied to all coarser ones.  Two intervals meet at the coarser
of their own widths, so in every candidate pair one side is at its own width.  Copies
never meet copies: small intervals far apart share no key, however coarse the widths go.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH_BITS = (4, 10, 16, 22, 28)
MAX_BUCKETS = 64


def _at_widths(df: DataFrame, lo: str, hi: str) -> DataFrame:
    """Valid intervals once per width from their own on: ``_width`` and ``_own_width``."""
    own = F.coalesce(*[F.when(F.shiftright(hi, bits) - F.shiftright(lo, bits) < MAX_BUCKETS, bits)
                       for bits in WIDTH_BITS[:-1]], F.lit(WIDTH_BITS[-1]))
    widths = F.filter(F.array(*map(F.lit, WIDTH_BITS)), lambda bits: bits >= own)
    return (df.where(F.col(lo) <= F.col(hi)).withColumn("_width", F.explode(widths))
            .withColumn("_own_width", F.col("_width") == own))


def _in_buckets(df: DataFrame, lo: str, hi: str) -> DataFrame:
    buckets = F.expr(f"sequence(shiftright(`{lo}`, _width), shiftright(`{hi}`, _width))")
    return df.drop("_own_width").withColumn("_bucket", F.explode(buckets))


def candidate_pairs(left: DataFrame, right: DataFrame, scope: Sequence[str],
                    lo_l: str, hi_l: str, lo_r: str, hi_r: str) -> DataFrame:
    """Pairs that share a bucket in which the left or the right interval is at its own width."""
    # _left_own tells the two cases apart: the left side is at its own width and meets every
    # right one, or it is a copy and meets only those at their own width
    lefts = _at_widths(left, lo_l, hi_l).withColumn("_left_own", F.col("_own_width"))
    rights = _at_widths(right, lo_r, hi_r).withColumn("_left_own", F.explode(
        F.when(F.col("_own_width"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    return _in_buckets(lefts, lo_l, hi_l).join(_in_buckets(rights, lo_r, hi_r),
                                               [*scope, "_width", "_bucket", "_left_own"])


def overlap_join(left: DataFrame, right: DataFrame, scope: Sequence[str],
                 lo_l: str, hi_l: str, lo_r: str, hi_r: str) -> DataFrame:
    """All (left, right) row pairs with equal scope columns whose inclusive
    intervals intersect.  Column names of the two sides must be distinct except
    for the scope columns, which appear once."""
    # a pair may share several buckets; the one where the later interval starts reports it
    starts_here = F.col("_bucket") == F.expr(f"shiftright(greatest(`{lo_l}`, `{lo_r}`), _width)")
    return (candidate_pairs(left, right, scope, lo_l, hi_l, lo_r, hi_r)
            .where(starts_here & (F.col(lo_l) <= F.col(hi_r)) & (F.col(lo_r) <= F.col(hi_l)))
            .drop("_width", "_bucket", "_left_own"))
