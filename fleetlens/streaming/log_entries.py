"""Entries of log files that grow, as a stream.

Each micro-batch is stitched by itself.  Of earlier lines it needs only where the open entry of
each file began, so it reads no history.  Lines that continue an entry from an earlier batch are
stored as a further piece of it, and readers put the pieces together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.maintenance import _exists
from fleetlens.sources.logs import entry_pieces
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming.keyed import KeyedTable
from fleetlens.streaming.upsert import file_stream

PIECES = ("path STRING, offset BIGINT, first BIGINT, header STRUCT<host: STRING, date: TIMESTAMP_NTZ, level: STRING>, "
          "text STRING, lines INT, epoch BIGINT")


def follow_logs(spark: SparkSession, source: str, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the entries of log lines under ``state_dir`` as the lines arrive in ``source``.

    Files are expected to grow at their end.  If a line arrives after later ones of its file, or once
    more, that file alone is stitched anew from ``source``.
    """
    def add(batch: DataFrame, epoch: int) -> None:
        files = KeyedTable(spark, os.path.join(state_dir, "files"), ["path"])
        if epoch <= files.epoch:
            return
        batch = batch.where("path IS NOT NULL")
        spans = batch.groupBy("path").agg(F.min("offset").alias("from"), F.max("offset").alias("last"))
        known, pieces = files.rows(files.touched(spans)), None
        if known is None:
            late = spans.select("path").limit(0)
        else:
            late = spans.join(known.drop("since").withColumnRenamed("last", "end"), "path").where(
                F.col("from") <= F.col("end")).select("path").checkpoint()
            if not late.isEmpty():
                again = spark.read.schema(SCHEMAS["log_lines"]).parquet(source).join(late, "path", "left_semi")
                batch, pieces = batch.join(late, "path", "left_anti"), entry_pieces(again)
        fresh = entry_pieces(batch, known)
        folder = os.path.join(state_dir, "pieces", f"epoch={epoch}")
        (fresh if pieces is None else fresh.unionByName(pieces)).write.mode("overwrite").parquet(folder)
        opened = spark.read.schema(PIECES).parquet(folder).groupBy("path").agg(F.max("offset").alias("header"))
        state = (spans.drop("from").join(opened, "path", "left")
                 .join(late.withColumn("since", F.lit(epoch).cast("bigint")), "path", "left")
                 .select("path", "header", "last", "since"))
        files.update(epoch, spans, lambda old: state if old is None else old.unionByName(state).groupBy("path").agg(
            *(F.max(c).alias(c) for c in ("header", "last", "since"))))

    writer = file_stream(spark, source, SCHEMAS["log_lines"]).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_entries(spark: SparkSession, state_dir: str) -> DataFrame:
    """All entries stored so far, as ``stitch_multiline`` gives them for the same lines."""
    folder = os.path.join(state_dir, "pieces")
    pieces = (spark.read.schema(PIECES).parquet(folder) if _exists(spark, folder) else spark.createDataFrame([], PIECES))
    files = KeyedTable(spark, os.path.join(state_dir, "files"), ["path"]).rows()
    if files is not None:  # pieces from before a file was stitched anew no longer count
        anew = files.where("since IS NOT NULL").select("path", "since")
        pieces = pieces.join(anew, "path", "left").where("since IS NULL OR epoch >= since")
    whole = pieces.groupBy("path", "offset").agg(
        F.max("header").alias("h"), F.array_sort(F.collect_list(F.struct("first", "text"))).alias("parts"),
        F.sum("lines").cast("int").alias("lines"))
    return whole.where("h.date IS NOT NULL").select(
        "path", "offset", "h.host", "h.date", "h.level", F.array_join("parts.text", "\n").alias("text"), "lines")
