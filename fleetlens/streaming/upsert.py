"""Streams whose result for a key depends on the key's whole history.

Late rows (reports up to hours late, continuation lines arriving after their
header) can change results already emitted, so each micro-batch:

1. appends its rows to a history table, one folder per epoch (a replayed
   epoch overwrites its own folder, so nothing is stored twice);
2. recomputes the batch job for the keys it touched over their whole history,
   of which it reads only the parts that hold these keys;
3. replaces their rows in the result table, which is split in the same way.

The final table therefore equals the batch job over all input, and a restart
from the checkpoint resumes with the same result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.maintenance import _exists
from fleetlens.streaming.keyed import KeyedTable, part_of


def file_stream(spark: SparkSession, source: str, schema: str) -> DataFrame:
    """A Parquet file stream over a folder, a glob, or a single table file."""
    reader = spark.readStream.schema(schema)
    if _is_file(spark, source):
        # a one-file glob: the file source then lists the parent folder for that name only
        source = source[:-1] + f"[{source[-1]}]"
    return reader.parquet(source)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def history(spark: SparkSession, state_dir: str, schema: str, parts: Sequence[int] | None = None):
    """All rows read so far, or those of some parts."""
    path = os.path.join(state_dir, "history")
    if not _exists(spark, path):
        return None
    rows = spark.read.schema(schema + ",epoch BIGINT,_part INT").parquet(path)
    return (rows if parts is None else rows.where(F.col("_part").isin(parts))).drop("epoch", "_part")


def start_recompute_stream(spark: SparkSession, source: str, schema: str, state_dir: str, checkpoint: str,
                           key: str, compute: Callable[[DataFrame], DataFrame], key_value: Column | None = None,
                           available_now: bool = True):
    """Start a file-source stream maintaining ``compute(history)`` under ``state_dir``.

    ``key`` is the column of the result that scopes recomputation.  Input rows have it too, or
    ``key_value`` says how to read it from them."""
    value = F.col(key) if key_value is None else key_value
    stream = file_stream(spark, source, schema).withColumn("_key", value)

    def merge(batch: DataFrame, epoch: int) -> None:
        result = _results(spark, state_dir, key)
        split = batch.withColumn("_part", part_of(["_key"], result.now["count"]))
        split.write.mode("overwrite").partitionBy("_part").parquet(os.path.join(state_dir, "history", f"epoch={epoch}"))
        touched = batch.select(F.col("_key").alias(key)).where(F.col(key).isNotNull()).distinct()
        rows = history(spark, state_dir, schema + ",_key STRING", result.touched(touched))
        fresh = compute(rows.join(touched.withColumnRenamed(key, "_key"), "_key", "left_semi").drop("_key"))
        result.update(epoch, touched, lambda old: fresh if old is None else old.join(touched, key, "left_anti").unionByName(fresh))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _results(spark: SparkSession, state_dir: str, key: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(state_dir, "result"), [key])


def read_result(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The current result table; None before the first micro-batch."""
    return KeyedTable(spark, os.path.join(state_dir, "result"), []).rows()
