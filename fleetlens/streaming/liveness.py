"""Online and offline transitions of nodes, as a stream of their agents' heartbeats.

Spark keeps the open spans of heartbeats of every node in its state store.  Heartbeats may
arrive late and in any order: a transition is handed out only once the watermark has passed
it, and then once and for all, also across restarts.  A timer at the end of the first open span
takes a node offline that has fallen silent.  So a batch touches only the nodes that report or
whose timer is due, however long the history is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.sources.reports import AGENT_PATH_RE, v_string
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming.upsert import file_stream

TRANSITIONS = "node_id BIGINT, ts TIMESTAMP, online BOOLEAN"
#: Whether the node is online, whether its first open span was announced, and the spans in microseconds.
SPANS = "online BOOLEAN, announced BOOLEAN, firsts ARRAY<BIGINT>, lasts ARRAY<BIGINT>"


def joined_spans(spans: list[tuple[int, int]], beats: list[int], timeout: int) -> list[tuple[int, int]]:
    """The spans with new heartbeats in them.  Spans no more than ``timeout`` apart are one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted([*spans, *((beat, beat) for beat in beats)]):
        if out and first - out[-1][1] <= timeout:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def transitions(heartbeats: DataFrame, timeout: int = 180) -> DataFrame:
    """Transitions of each node from a stream of ``heartbeats`` (ts, node_id, online, provisioning).

    ``online`` is the node's state before its first heartbeat.  A node that is provisioning never
    goes offline.  ``ts`` needs a watermark; heartbeats that arrive later do not count.
    """
    silence = timeout * 1_000_000

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        online, announced, firsts, lasts = state.get if state.exists else (None, False, [], [])
        spans, provisioning, found = list(zip(firsts, lasts)), bool(key[1]), []
        for part in parts:
            if len(part):
                online = bool(part["online"].iloc[0]) if online is None else online
                spans = joined_spans(spans, (part["ts"].astype("datetime64[us]").astype("int64")).tolist(), silence)
        known = state.getCurrentWatermarkMs() * 1000  # nothing before this still arrives
        while spans and spans[0][0] <= known:
            if not announced:
                announced = True
                if not online:
                    found.append((spans[0][0], True))
                online = True
            end = spans[0][1] + silence
            if end > known:
                break
            if not provisioning:
                found.append((end, False))
                online = False
            spans, announced = spans[1:], False
        state.update((online, announced, [s[0] for s in spans], [s[1] for s in spans]))
        if spans:
            due = spans[0][1] + silence if announced else spans[0][0]
            state.setTimeoutTimestamp(max(due // 1000, known // 1000) + 1)
        yield pd.DataFrame({"node_id": key[0], "ts": pd.to_datetime([ts for ts, _ in found], unit="us"),
                            "online": [now for _, now in found]})

    return heartbeats.groupBy("node_id", "provisioning").applyInPandasWithState(
        follow, TRANSITIONS, SPANS, "append", GroupStateTimeout.EventTimeTimeout)


def follow_liveness(spark: SparkSession, source: str, nodes: DataFrame, target: str, checkpoint: str, timeout: int = 180,
                    lateness: str = "6 hours", available_now: bool = True) -> StreamingQuery:
    """Write the transitions of ``nodes`` to the Parquet folder ``target`` as agent requests arrive in ``source``.

    Reports of unknown machines move the clock but have no transitions.
    """
    known = nodes.select(F.col("id").alias("node_id"), F.lower("mac").alias("mac"), "online",
                         F.coalesce(F.col("status") == "provisioning", F.lit(False)).alias("provisioning"))
    requests = file_stream(spark, source, SCHEMAS["api_requests"]).where(
        (F.col("method") == "PUT") & F.col("path").rlike(AGENT_PATH_RE))
    beats = requests.select(F.col("ts").cast("timestamp").alias("ts"), F.lower(v_string(F.try_parse_json("body"), "$.mac")).alias("mac"))
    found = transitions(beats.withWatermark("ts", lateness).join(known, "mac"), timeout)
    writer = found.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_transitions(spark: SparkSession, target: str) -> DataFrame:
    """All transitions written so far: node_id, ts and online."""
    return spark.read.schema(TRANSITIONS).parquet(target).withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def with_liveness(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """The node table with the ``online`` value that each node's last transition left."""
    last = found.groupBy(F.col("node_id").alias("id")).agg(F.max_by("online", "ts").alias("now"))
    return nodes.join(last, "id", "left").withColumn("online", F.coalesce("now", "online")).select(*nodes.columns)
