"""Stateful jobs over message streams, in batch form and as Structured Streaming.

Each job's state is a mergeable partial result: a micro-batch computes the
same partial aggregate as the batch job, and ``foreachBatch`` merges it into
the stored state table, of which it rewrites only the parts that hold its keys.
Because the merge is associative and keyed, replaying a micro-batch after a
restart gives the same final table, and the result equals the batch job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import SCHEMAS, Fleet, table_path
from fleetlens.streaming.keyed import KeyedTable

NODE_FIELDS = ["status", "progress", "online", "error_type", "error_msg"]
REPLY_METHODS = ["deploy_resp", "provision_resp"]


# --------------------------------------------------------------------------- node state from replies

def file_stream(spark: SparkSession, source: str, schema: str) -> DataFrame:
    """A Parquet file stream over a folder, a glob, or a single table file."""
    from fleetlens.streaming.upsert import file_stream as _fs
    return _fs(spark, source, schema)


def unique_replies(rpc_messages: DataFrame) -> DataFrame:
    """Deploy and provision replies with a content hash, each redelivered
    message (same content, a later seq) once, at its first seq."""
    msgs = rpc_messages.where(F.col("method").isin(REPLY_METHODS))
    # as text a time keeps its microseconds, which JSON would cut off
    content = [F.col(c).cast("string").alias(c) if c == "ts" else F.col(c) for c in msgs.columns if c != "seq"]
    msgs = msgs.withColumn("_h", F.sha2(F.to_json(F.struct(*content)), 256))
    return msgs.groupBy("_h").agg(F.min_by(F.struct(*msgs.columns), "seq").alias("m")).select("m.*")


def reply_entries(replies: DataFrame) -> DataFrame:
    """Node entries of unique replies with the progress each entry leaves."""
    e = replies.select("ts", "seq", "method", F.explode("nodes").alias("n"))
    n = F.col("n")
    override = ((n["online"] == F.lit(False)) | ((n["status"] == "error") & n["progress"].isNotNull())
                | ((n["status"] == "error") & (F.col("method") == "provision_resp")))
    return e.select(
        F.col("n.uid").alias("uid"), F.struct("ts", "seq").alias("o"), "seq",
        F.col("n.status").alias("status"),
        F.when(F.coalesce(override, F.lit(False)), F.lit(100)).otherwise(n["progress"]).alias("progress"),
        F.col("n.online").alias("online"), F.col("n.error_type").alias("error_type"),
        F.col("n.error_msg").alias("error_msg"))


def partial_node_state(entries: DataFrame) -> DataFrame:
    """Per uid and field, the latest non-null value with its (ts, seq) order."""
    aggs = [F.max_by(F.struct(F.col("o").alias("o"), F.col(f).alias("v")),
                     F.when(F.col(f).isNotNull(), F.col("o"))).alias(f) for f in NODE_FIELDS]
    return entries.groupBy("uid").agg(*aggs, F.max_by("seq", "o").alias("last_seq"), F.max("o").alias("last_o"))


def merge_node_state(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two partial states: per field the later value wins."""
    u = a.unionByName(b)
    aggs = [F.max_by(F.col(f), F.col(f)["o"]).alias(f) for f in NODE_FIELDS]
    return u.groupBy("uid").agg(*aggs, F.max_by("last_seq", "last_o").alias("last_seq"), F.max("last_o").alias("last_o"))


def finish_node_state(partial: DataFrame, nodes: DataFrame) -> DataFrame:
    """Apply the merged partial state over the stored node rows; unknown uids drop."""
    base = nodes.select(F.col("id").alias("node_id"), F.col("id").cast("string").alias("uid"),
                        *[F.col(f).alias(f"_{f}") for f in NODE_FIELDS])
    j = base.join(partial, "uid")
    return j.select("node_id", *[F.coalesce(F.col(f)["v"], F.col(f"_{f}")).alias(f) for f in NODE_FIELDS],
                    "last_seq")


def fold_node_state(rpc_messages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Current state of every node mentioned in deploy and provision replies."""
    return finish_node_state(partial_node_state(reply_entries(unique_replies(rpc_messages))), nodes)


def _node_states(spark: SparkSession, state_dir: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(state_dir, "fold"), ["uid"])


def stream_node_state(spark: SparkSession, messages_dir: str, state_dir: str, checkpoint: str,
                      available_now: bool = True):
    """Fold replies arriving as Parquet files in ``messages_dir`` into the
    partial-state table under ``state_dir``; returns the started query."""
    stream = file_stream(spark, messages_dir, SCHEMAS["rpc_messages"])

    def merge(batch: DataFrame, epoch: int) -> None:
        seen = KeyedTable(spark, os.path.join(state_dir, "seen"), ["_h"])
        replies = unique_replies(batch)
        known = seen.rows(seen.touched(replies))
        if known is not None:
            replies = replies.join(known, "_h", "left_anti")
        replies = replies.cache()
        part, hashes = partial_node_state(reply_entries(replies)), replies.select("_h")
        _node_states(spark, state_dir).update(epoch, part, lambda old: part if old is None else merge_node_state(old, part))
        seen.update(epoch, hashes, lambda old: hashes if old is None else old.unionByName(hashes))
        replies.unpersist()

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --------------------------------------------------------------------------- notifications

def notification_winners(notifications: DataFrame) -> DataFrame:
    """Per (node, task, message) with both ids set, the earliest (datetime, id) row."""
    keyed = notifications.where(F.col("node_id").isNotNull() & F.col("task_id").isNotNull())
    return keyed.groupBy("node_id", "task_id", "message").agg(F.min(F.struct(*_NOTE_ORDER, *_NOTE_REST)).alias("w"))


_NOTE_KEY = ["node_id", "task_id", "message"]
_NOTE_ORDER = ["datetime", "id"]
_NOTE_REST = ["cluster_id", "topic", "status"]


def _winners(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(out_dir, "keyed"), _NOTE_KEY)


def stream_dedup_notifications(spark: SparkSession, notifications_dir: str, out_dir: str, checkpoint: str,
                               available_now: bool = True):
    """Keep the deduplicated notification table current as files arrive.
    Rows without node or task are appended; keyed rows merge into the winner table."""
    stream = file_stream(spark, notifications_dir, SCHEMAS["notifications"])

    def merge(batch: DataFrame, epoch: int) -> None:
        free = batch.where(F.col("node_id").isNull() | F.col("task_id").isNull())
        free.write.mode("overwrite").parquet(os.path.join(out_dir, "free", f"epoch={epoch}"))
        winners = notification_winners(batch)
        _winners(spark, out_dir).update(epoch, winners, lambda old: winners if old is None else (
            old.unionByName(winners).groupBy(*_NOTE_KEY).agg(F.min("w").alias("w"))))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_dedup_notifications(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deduplicated notifications maintained by ``stream_dedup_notifications``."""
    keyed = _winners(spark, out_dir).rows()
    cols = ["id", "cluster_id", "node_id", "task_id", "topic", "message", "status", "datetime"]
    kept = keyed.select(F.col("w.id").alias("id"), F.col("w.cluster_id").alias("cluster_id"), "node_id", "task_id",
                        F.col("w.topic").alias("topic"), "message", F.col("w.status").alias("status"),
                        F.col("w.datetime").alias("datetime"))
    from fleetlens.operators.maintenance import _exists
    free_path = os.path.join(out_dir, "free")
    if _exists(spark, free_path):
        free = spark.read.schema(SCHEMAS["notifications"]).parquet(os.path.join(free_path, "epoch=*"))
        return kept.select(*cols).unionByName(free.select(*cols))
    return kept.select(*cols)


def read_node_state(spark: SparkSession, state_dir: str, nodes: DataFrame) -> DataFrame:
    """Final node states kept by ``stream_node_state``."""
    return finish_node_state(_node_states(spark, state_dir).rows(), nodes)


def run_fold_node_state(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return fold_node_state(t.rpc_messages, t.nodes)


def messages_dir(base: str) -> str:
    return table_path(base, "rpc_messages")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

# Applies the replies one entry at a time in (ts, seq) order with a recursive
# query: the literal definition the grouped "latest value per field" form must equal.
FOLD_NODE_STATE_SQL = """
WITH RECURSIVE msgs AS (
  SELECT arg_min(struct_pack(ts := ts, seq := seq, method := method, nodes := nodes), seq) AS m
  FROM rpc_messages WHERE method IN ('deploy_resp', 'provision_resp')
  GROUP BY ts, method, task_uuid, status, progress, error, nodes),
e AS (SELECT x.id AS node_id, m.ts, m.seq, m.method, u.n
      FROM (SELECT m.ts, m.seq, m.method, m.nodes FROM msgs) m, unnest(m.nodes) AS u(n)
      JOIN nodes x ON CAST(x.id AS VARCHAR) = u.n.uid),
o AS (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY ts, seq) AS k FROM e),
f(node_id, k, status, progress, online, error_type, error_msg, last_seq) AS (
  SELECT id, 0, status, progress, online, error_type, error_msg, NULL::BIGINT FROM nodes
  WHERE id IN (SELECT node_id FROM o)
  UNION ALL
  SELECT f.node_id, f.k + 1, coalesce(o.n.status, f.status),
         CASE WHEN o.n.online = false OR (o.n.status = 'error' AND o.n.progress IS NOT NULL)
                   OR (o.n.status = 'error' AND o.method = 'provision_resp') THEN 100
              ELSE coalesce(o.n.progress, f.progress) END,
         coalesce(o.n.online, f.online), coalesce(o.n.error_type, f.error_type), coalesce(o.n.error_msg, f.error_msg),
         o.seq
  FROM f JOIN o ON o.node_id = f.node_id AND o.k = f.k + 1)
SELECT node_id, status, progress, online, error_type, error_msg, last_seq FROM f
WHERE (node_id, k) IN (SELECT (node_id, max(k)) FROM f GROUP BY node_id)
"""
