"""Structured Streaming forms of the log, report and audit jobs.

Each reads Parquet files of its source table as they arrive and keeps a
result table equal to the batch job over everything read so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.agents import changed_reports, liveness
from fleetlens.operators.audit_log import action_spans
from fleetlens.sources.reports import ingest_reports
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming.log_entries import follow_logs, read_entries
from fleetlens.streaming.upsert import history, read_result, start_recompute_stream


def follow_action_spans(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                        available_now: bool = True):
    """Keep one span row per service task current as audit records arrive;
    open spans stay in the table with a null end until their closing record."""
    return start_recompute_stream(spark, source, SCHEMAS["action_logs"], state_dir, checkpoint, "task_uuid",
                                  action_spans, available_now=available_now)


def follow_changed_reports(spark: SparkSession, source: str, nodes: DataFrame, networks: DataFrame,
                           state_dir: str, checkpoint: str, available_now: bool = True):
    """Keep the per-MAC report state current as agent requests arrive.  A MAC's
    reports are re-folded whenever one of its reports arrives, so late
    reports land in their place in (ts, req_id) order."""
    def compute(rows: DataFrame) -> DataFrame:
        return changed_reports(ingest_reports(rows), nodes, networks)

    # the MAC is read from the body so that a MAC's whole history is re-folded together
    return start_recompute_stream(spark, source, SCHEMAS["api_requests"], state_dir, checkpoint, "mac", compute,
                                  F.lower(F.get_json_object("body", "$.mac")), available_now)


def read_follow(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current result table of a following stream."""
    return read_result(spark, state_dir)


def liveness_from_history(spark: SparkSession, state_dir: str, nodes: DataFrame, timeout: int = 180,
                          as_of=None) -> DataFrame:
    """Transitions over every agent request stored by a report-following
    stream, with ``as_of`` at the end of the input read so far."""
    rows = history(spark, state_dir, SCHEMAS["api_requests"])
    return liveness(ingest_reports(rows), nodes, timeout=timeout, as_of=as_of)


def _scratch(spark: SparkSession, name: str) -> tuple[str, str]:
    import uuid
    from fleetlens.session import ensure_checkpoint_dir
    root = os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    return os.path.join(root, "state"), os.path.join(root, "checkpoint")


def run_follow_logs(spark: SparkSession, base: str) -> DataFrame:
    """Follow the log table as a stream to its end and return the entries table."""
    from fleetlens.sources.tables import table_path
    state, ckpt = _scratch(spark, "follow-logs")
    follow_logs(spark, table_path(base, "log_lines"), state, ckpt).awaitTermination()
    return read_entries(spark, state)
