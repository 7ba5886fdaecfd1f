"""State tables of streams, split by the hash of their key.

A micro-batch reads and rewrites only the parts its own keys fall into.  New parts are written
beside the old ones, and one small file switches to all of them at once, so a table is always
whole, also after a stop halfway.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators.maintenance import _exists, _read_text, _write_text


def part_of(key: Sequence[str], parts: int) -> Column:
    """Number of the part that a key belongs to."""
    return F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int")


class KeyedTable:
    """A table under ``folder`` in ``parts`` parts by the hash of ``key``; a table that exists keeps its number of parts."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str], parts: int = 64):
        self.spark, self.folder, self.key = spark, folder, list(key)
        self.pointer = os.path.join(folder, "CURRENT")
        self.now = json.loads(_read_text(spark, self.pointer)) if _exists(spark, self.pointer) else {
            "epoch": -1, "count": parts, "schema": None, "parts": {}}

    @property
    def epoch(self) -> int:
        """The last micro-batch in the table, -1 if there is none."""
        return self.now["epoch"]

    def touched(self, keys: DataFrame) -> list[int]:
        """The parts that hold these keys."""
        return sorted(r[0] for r in keys.select(part_of(self.key, self.now["count"])).distinct().collect())

    def rows(self, parts: Sequence[int] | None = None) -> DataFrame | None:
        """All rows, or those of some parts; None before the first micro-batch."""
        if self.now["schema"] is None:
            return None
        schema = StructType.fromJson(self.now["schema"])
        folders = [folder for part, folder in self.now["parts"].items() if parts is None or int(part) in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def update(self, epoch: int, keys: DataFrame, merge: Callable[[DataFrame | None], DataFrame]) -> None:
        """Replace the parts that hold ``keys`` by what ``merge`` makes of their rows.

        A micro-batch that is in the table already, as after a stop, changes nothing.
        """
        if epoch <= self.epoch:
            return
        parts = self.touched(keys)
        if not parts:
            return
        merged = merge(self.rows(parts))
        version = os.path.join(self.folder, f"epoch-{epoch}-{uuid.uuid4().hex}")
        (merged.withColumn("_part", part_of(self.key, self.now["count"])).hint("rebalance", F.col("_part"))
         .write.partitionBy("_part").parquet(version))
        left = {part: folder for part, folder in self.now["parts"].items() if int(part) not in parts}
        new = {str(part): folder for part in parts if _exists(self.spark, folder := os.path.join(version, f"_part={part}"))}
        self.now = {**self.now, "epoch": epoch, "schema": merged.schema.jsonValue(), "parts": left | new}
        _write_text(self.spark, self.pointer, json.dumps(self.now))
