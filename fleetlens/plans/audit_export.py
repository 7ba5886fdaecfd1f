"""Delivery of audit records in batches that can be stopped and resumed."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.maintenance import _exists, _read_text, _write_text
from fleetlens.sources.tables import SCHEMAS

ACKS = "batch_no BIGINT, id BIGINT, ok BOOLEAN"


def send_batches(spark: SparkSession, outbox: str, record: str, deliver: Callable[[list[dict]], Iterable[int]],
                 at_once: int = 100) -> DataFrame:
    """Deliver the batches that ``audit_log.write_export_batches`` left in ``outbox``, and return what was acknowledged.

    ``deliver`` takes the records of one batch in order of id and returns the ids that were accepted.  It runs on
    the executors, for ``at_once`` batches in parallel, whose acknowledgements are then recorded in the folder
    ``record``.  If it raises, the run stops; the next one goes on after the last recorded batch, so at most
    ``at_once`` batches are delivered again.  The result suits ``audit_log.mark_sent``.
    """
    def send(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("id")
        accepted = set(deliver(batch.drop(columns="batch_no").to_dict("records")))
        return pd.DataFrame({"batch_no": batch["batch_no"], "id": batch["id"], "ok": batch["id"].isin(accepted)})

    pointer = os.path.join(record, "SENT")
    done = json.loads(_read_text(spark, pointer)) if _exists(spark, pointer) else {"last": 0, "acks": []}
    batches = spark.read.schema(SCHEMAS["action_logs"] + ",batch_no BIGINT").json(outbox)
    last = batches.agg(F.max("batch_no")).first()[0] or 0
    while done["last"] < last:
        until, folder = min(done["last"] + at_once, last), os.path.join(record, f"acks-{uuid.uuid4().hex}")
        part = batches.where((F.col("batch_no") > done["last"]) & (F.col("batch_no") <= until))
        part.groupBy("batch_no").applyInPandas(send, ACKS).write.parquet(folder)
        done = {"last": until, "acks": [*done["acks"], folder]}
        _write_text(spark, pointer, json.dumps(done))
    return spark.read.schema(ACKS).parquet(*done["acks"]) if done["acks"] else spark.createDataFrame([], ACKS)
