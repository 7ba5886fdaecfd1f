"""Ordering helpers: sort keys with SQL null placement, a distributed global
rank, and a previous-row lookup that does not put a hot key into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sort_keys(fields: Sequence[str], tie_break: str | None = "id") -> list[Column]:
    """Sort columns from names where a '-' prefix means descending.

    Ascending keys put nulls last and descending keys nulls first, as a
    relational database does by default.  ``tie_break`` is appended ascending
    when not already among the fields.
    """
    cols: list[Column] = []
    names = []
    for f in fields:
        if f.startswith("-"):
            cols.append(F.col(f[1:]).desc_nulls_first())
            names.append(f[1:])
        else:
            cols.append(F.col(f).asc_nulls_last())
            names.append(f)
    if tie_break and tie_break not in names:
        cols.append(F.col(tie_break).asc_nulls_last())
    return cols


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in the given total order without funnelling the
    table through one task.

    The table is range-partitioned and sorted by ``order`` and materialised
    once (so both passes below see the same partitions).  Each partition then
    ranks its own rows, and the row counts of the partitions before it - one
    small row per partition - give its offset.
    """
    from fleetlens.session import ensure_checkpoint_dir
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    local = Window.partitionBy("_part").orderBy(*order)
    return (sorted_df.withColumn("_local", F.row_number().over(local))
            .join(F.broadcast(offsets), "_part")  # one row per partition
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_off"))


def previous_in_key(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
                    values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the ``values`` of the previous row of the same key in ``order``.

    Rows are windowed per (key, bucket) - e.g. per node and hour - so one key
    holding a large share of the rows is spread over many tasks.  The first
    row of a bucket takes the last row of the nearest earlier non-empty
    bucket, found over a one-row-per-bucket summary.
    """
    from fleetlens.session import ensure_checkpoint_dir
    key = list(key)
    order_cols = [F.col(c) for c in order]
    ensure_checkpoint_dir(df.sparkSession)
    # the rows are read by the window and by the per-bucket summary: compute them once
    df = df.withColumn("_bk", bucket).checkpoint(eager=True)
    w = Window.partitionBy(*key, "_bk").orderBy(*order_cols)
    out = df.withColumn("_rn", F.row_number().over(w))
    for v in values:
        out = out.withColumn(prefix + v, F.lag(v).over(w))
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order_cols))
    summary = out.groupBy(*key, "_bk").agg(last.alias("_last"))
    per_key = Window.partitionBy(*key).orderBy("_bk")
    carry = summary.select(*key, "_bk", F.lag("_last").over(per_key).alias("_carry"))
    out = out.join(carry, key + ["_bk"], "left")
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col("_rn") == 1, F.col("_carry")[v]).otherwise(F.col(prefix + v)))
    out = out.withColumn("_has_prev", (F.col("_rn") > 1) | F.col("_carry").isNotNull())
    return out.drop("_bk", "_rn", "_carry")


def global_cumsum(df: DataFrame, order: Sequence[Column], value: str, name: str = "cum") -> DataFrame:
    """Running sum of ``value`` (inclusive) over all rows in the given total
    order, computed like ``global_rank``: per-partition running sums plus the
    totals of the partitions before each one."""
    from fleetlens.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    totals = sorted_df.groupBy("_part").agg(F.sum(value).alias("_t"))
    offsets = totals.select(
        "_part", F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"))
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sorted_df.withColumn("_local", F.sum(value).over(local))
            .join(F.broadcast(offsets), "_part")  # one row per partition
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local"))
            .drop("_part", "_local", "_off"))


def cumsum_in_key(df: DataFrame, key: Sequence[str], order: Sequence[Column], value: str,
                  name: str = "cum") -> DataFrame:
    """Running sum of ``value`` within each key, in order, without a window per
    key: the global running sum minus the global sum before the key's first row."""
    key = list(key)
    order = [F.col(k).asc() for k in key] + list(order)
    g = global_cumsum(df, order, value, "_g")
    start = g.groupBy(*key).agg(F.min(F.col("_g") - F.col(value)).alias("_s"))
    return g.join(start, key).withColumn(name, F.col("_g") - F.col("_s")).drop("_g", "_s")
