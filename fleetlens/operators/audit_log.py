"""Audit trail jobs: request classification, task spans, windows, paging,
export batches and notification deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.ordering import global_rank
from fleetlens.operators.documents import member_texts
from fleetlens.sources.tables import Fleet

CHANGING_METHODS = ["POST", "PUT", "DELETE", "PATCH"]

# URL endings of changing requests -> (action group, action name); {c} is a cluster id.
# Each entry: (regex over the path ending, group, name or None to take capture group 2).
_C = r"(?:^|/)clusters/([0-9]+)"
URL_ACTIONS = [
    (_C + r"/changes/?$", "cluster_changes", "deploy_changes"),
    (_C + r"/(provision|deploy|stop_deployment|reset|update)/?$", "cluster_changes", None),
    (r"(?:^|/)clusters/?$", "cluster_changes", "cluster_collection"),
    (_C + r"/?$", "cluster_changes", "cluster_instance"),
    (_C + r"/network_configuration/(nova_network|neutron)/?$", "network_configuration", None),
    (_C + r"/network_configuration/(nova_network|neutron)/verify/?$", "network_verification", None),
    (_C + r"/attributes/?$", "cluster_attributes", "attributes"),
    (_C + r"/attributes/defaults/?$", "cluster_attributes", "attributes_defaults"),
    (_C + r"/orchestrator/deployment/?$", "orchestrator", "deployment_info"),
    (_C + r"/orchestrator/provisioning/?$", "orchestrator", "provisioning_info"),
    (r"(?:^|/)settings/?$", "master_node_settings", "master_node_settings"),
    (r"(?:^|/)releases/?$", "release_changes", "releases_collection"),
    (r"(?:^|/)releases/[0-9]+/?$", "release_changes", "release_instance"),
    (r"(?:^|/)tasks/?$", "tasks_changes", "tasks_collection"),
    (r"(?:^|/)tasks/[0-9]+/?$", "tasks_changes", "task_instance"),
]


def classify_requests(api_requests: DataFrame) -> DataFrame:
    """Audit rows of changing requests on known URLs."""
    path = F.col("path")
    group = name = cluster = None
    for pattern, grp, nm in URL_ACTIONS:
        hit = path.rlike(pattern)
        g_val = F.lit(grp)
        n_val = F.lit(nm) if nm is not None else F.regexp_extract(path, pattern, 2)
        c_val = (F.regexp_extract(path, pattern, 1).try_cast("bigint") if pattern.startswith(_C)
                 else F.lit(None).cast("bigint"))
        group = F.when(hit, g_val) if group is None else group.when(hit, g_val)
        name = F.when(hit, n_val) if name is None else name.when(hit, n_val)
        cluster = F.when(hit, c_val) if cluster is None else cluster.when(hit, c_val)
    token = F.col("auth_token")
    actor = F.when(token.isNotNull() & (token != ""), F.lower(F.sha2(token, 256)))
    return (api_requests.where(F.col("method").isin(CHANGING_METHODS)).dropDuplicates(["req_id"])
            .select("req_id", F.col("ts").alias("start_timestamp"), group.alias("action_group"),
                    name.alias("action_name"), F.lit("http_request").alias("action_type"),
                    cluster.alias("cluster_id"), actor.alias("actor_id"))
            .where(F.col("action_group").isNotNull()))


def action_spans(action_logs: DataFrame) -> DataFrame:
    """One span per service task: start and end records paired by task UUID,
    top-level detail keys merged in id order (later wins)."""
    rows = action_logs.where((F.col("action_type") == "service_task") & F.col("task_uuid").isNotNull())
    head = rows.groupBy("task_uuid").agg(
        F.min_by(F.struct("action_name", "actor_id", "cluster_id"), "id").alias("h"),
        F.min("start_timestamp").alias("start_timestamp"), F.max("end_timestamp").alias("end_timestamp"),
        F.count(F.lit(1)).cast("bigint").alias("records"))
    keys = (rows.select("task_uuid", "id", F.explode(member_texts(F.col("additional_info"))).alias("k", "v"))
            .groupBy("task_uuid", "k").agg(F.max_by("v", "id").alias("v")))
    details = keys.groupBy("task_uuid").agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("details"))
    return (head.join(details, "task_uuid", "left")
            .select("task_uuid", F.col("h.action_name").alias("action_name"), F.col("h.actor_id").alias("actor_id"),
                    F.col("h.cluster_id").alias("cluster_id"), "start_timestamp", "end_timestamp", "records",
                    F.coalesce("details", F.create_map().cast("map<string,string>")).alias("details")))


def spans_in_window(action_logs: DataFrame, w1, w2) -> DataFrame:
    """Relation of every closed span [start, end) to the window [w1, w2)."""
    s, e = F.col("start_timestamp"), F.col("end_timestamp")
    a, b = F.lit(w1).cast("timestamp_ntz"), F.lit(w2).cast("timestamp_ntz")
    rel = (F.when(e < s, "invalid").when((e == a) | (s == b), "adjacent").when(e < a, "before")
           .when(s > b, "after").when((a <= s) & (e <= b), "contained").when((s <= a) & (b <= e), "contains")
           .otherwise("overlaps"))
    return action_logs.where(e.isNotNull()).select("id", rel.alias("relation"))


def page_keyset(action_logs: DataFrame, keys: Sequence[tuple[str, str]] = (("start_timestamp", "asc"), ("id", "asc")),
                marker: Sequence | None = None, limit: int = 100) -> DataFrame:
    """Rows strictly after a marker in the order of the sort keys, first ``limit`` of them."""
    keys = list(keys)
    if all(k != "id" for k, _ in keys):
        keys.append(("id", "asc"))
    df = action_logs
    if marker is not None:
        marker = list(marker) + [None] * (len(keys) - len(marker))
        cond = None
        for i, (k, d) in enumerate(keys):
            if marker[i] is None:
                continue
            term = F.col(k) > F.lit(marker[i]) if d == "asc" else F.col(k) < F.lit(marker[i])
            for j in range(i):
                pk = keys[j][0]
                term = term & (F.col(pk) == F.lit(marker[j]))
            cond = term if cond is None else (cond | term)
        df = df.where(F.coalesce(cond, F.lit(False)))
    order = [F.col(k).asc_nulls_last() if d == "asc" else F.col(k).desc_nulls_first() for k, d in keys]
    top = df.orderBy(*order).limit(limit)  # top-k: the limit is the page size
    return global_rank(top.select(*[k for k, _ in keys]), order).select("id", F.col("rank").cast("int").alias("rank"))


def export_unsent(action_logs: DataFrame, batch_size: int = 100) -> DataFrame:
    """Unsent audit records in id order, numbered into batches of ``batch_size``."""
    unsent = action_logs.where(F.col("is_sent") == F.lit(False)).select("id")
    ranked = global_rank(unsent, [F.col("id").asc()])
    return ranked.select("id", (F.floor((F.col("rank") - 1) / batch_size) + 1).cast("bigint").alias("batch_no"))


def write_export_batches(action_logs: DataFrame, batches: DataFrame, out_dir: str) -> None:
    """One folder per batch number holding that batch's records as JSON."""
    (action_logs.join(batches, "id").repartition("batch_no").write.mode("errorifexists")
     .partitionBy("batch_no").json(out_dir))


def mark_sent(action_logs: DataFrame, acks: DataFrame) -> DataFrame:
    """New audit table version: is_sent set for records acknowledged without failure.
    ``acks`` holds (id, ok)."""
    ok = acks.where(F.col("ok")).select("id").distinct().withColumn("_ack", F.lit(True))
    return (action_logs.join(ok, "id", "left")
            .withColumn("is_sent", F.col("is_sent") | F.coalesce("_ack", F.lit(False))).drop("_ack"))


def dedup_notifications(notifications: DataFrame) -> DataFrame:
    """One notification per (node, task, message) when node and task are set;
    the earliest by (datetime, id) wins.  The winners come from a grouped min,
    which combines map-side, so a burst of repeats is never one task's work."""
    keyed = notifications.where(F.col("node_id").isNotNull() & F.col("task_id").isNotNull())
    winners = (keyed.groupBy("node_id", "task_id", "message")
               .agg(F.min(F.struct("datetime", "id")).alias("w")).select(F.col("w.id").alias("id")))
    kept = keyed.join(winners, "id", "left_semi")
    free = notifications.where(F.col("node_id").isNull() | F.col("task_id").isNull())
    return kept.unionByName(free)


WINDOW = ("2026-11-01 00:00:00", "2026-11-15 00:00:00")


def run_classify_requests(spark: SparkSession, base: str) -> DataFrame:
    return classify_requests(Fleet(spark, base).api_requests)


def run_action_spans(spark: SparkSession, base: str) -> DataFrame:
    return action_spans(Fleet(spark, base).action_logs)


def run_spans_in_window(spark: SparkSession, base: str) -> DataFrame:
    return spans_in_window(Fleet(spark, base).action_logs, *WINDOW)


def run_page_keyset(spark: SparkSession, base: str) -> DataFrame:
    import datetime as dt
    return page_keyset(Fleet(spark, base).action_logs, marker=[dt.datetime(2026, 11, 1), 0], limit=100)


def run_export_unsent(spark: SparkSession, base: str) -> DataFrame:
    return export_unsent(Fleet(spark, base).action_logs)


def run_dedup_notifications(spark: SparkSession, base: str) -> DataFrame:
    return dedup_notifications(Fleet(spark, base).notifications)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

SPANS_IN_WINDOW_SQL = """
SELECT id, CASE WHEN end_timestamp < start_timestamp THEN 'invalid'
  WHEN end_timestamp = TIMESTAMP '2026-11-01 00:00:00' OR start_timestamp = TIMESTAMP '2026-11-15 00:00:00' THEN 'adjacent'
  WHEN end_timestamp < TIMESTAMP '2026-11-01 00:00:00' THEN 'before'
  WHEN start_timestamp > TIMESTAMP '2026-11-15 00:00:00' THEN 'after'
  WHEN start_timestamp >= TIMESTAMP '2026-11-01 00:00:00' AND end_timestamp <= TIMESTAMP '2026-11-15 00:00:00' THEN 'contained'
  WHEN start_timestamp <= TIMESTAMP '2026-11-01 00:00:00' AND end_timestamp >= TIMESTAMP '2026-11-15 00:00:00' THEN 'contains'
  ELSE 'overlaps' END AS relation
FROM action_logs WHERE end_timestamp IS NOT NULL
"""

EXPORT_UNSENT_SQL = """
SELECT id, CAST(floor((row_number() OVER (ORDER BY id) - 1) / 100) + 1 AS BIGINT) AS batch_no
FROM action_logs WHERE is_sent = false
"""

DEDUP_NOTIFICATIONS_SQL = """
SELECT id, cluster_id, node_id, task_id, topic, message, status, datetime FROM notifications
WHERE node_id IS NULL OR task_id IS NULL
UNION ALL
SELECT id, cluster_id, node_id, task_id, topic, message, status, datetime FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id, task_id, message ORDER BY datetime, id) AS rn
  FROM notifications WHERE node_id IS NOT NULL AND task_id IS NOT NULL) WHERE rn = 1
"""

PAGE_KEYSET_SQL = """
SELECT id, CAST(row_number() OVER (ORDER BY start_timestamp, id) AS INTEGER) AS rank FROM (
  SELECT * FROM action_logs
  WHERE start_timestamp > TIMESTAMP '2026-11-01 00:00:00'
     OR (start_timestamp = TIMESTAMP '2026-11-01 00:00:00' AND id > 0)
  ORDER BY start_timestamp, id LIMIT 100)
"""


def _duck_classify() -> str:
    cases_g, cases_n, cases_c = [], [], []
    for pattern, grp, nm in URL_ACTIONS:
        cond = f"regexp_matches(path, '{pattern}')"
        cases_g.append(f"WHEN {cond} THEN '{grp}'")
        cases_n.append(f"WHEN {cond} THEN " + (f"'{nm}'" if nm else f"regexp_extract(path, '{pattern}', 2)"))
        cases_c.append(f"WHEN {cond} THEN " + (f"try_cast(regexp_extract(path, '{pattern}', 1) AS BIGINT)"
                                                if pattern.startswith(_C) else "NULL"))
    return ("CASE " + " ".join(cases_g) + " END AS action_group, CASE " + " ".join(cases_n) + " END AS action_name, "
            "CASE " + " ".join(cases_c) + " END AS cluster_id")


CLASSIFY_REQUESTS_SQL = """
SELECT req_id, start_timestamp, action_group, action_name, 'http_request' AS action_type, cluster_id, actor_id FROM (
  SELECT req_id, ts AS start_timestamp, """ + _duck_classify() + """,
         CASE WHEN auth_token IS NOT NULL AND auth_token <> '' THEN lower(sha256(auth_token)) END AS actor_id
  FROM (SELECT DISTINCT ON (req_id) * FROM api_requests WHERE method IN ('POST', 'PUT', 'DELETE', 'PATCH')))
WHERE action_group IS NOT NULL
"""

ACTION_SPANS_SQL = """
WITH r AS (SELECT * FROM action_logs WHERE action_type = 'service_task' AND task_uuid IS NOT NULL),
h AS (SELECT task_uuid, arg_min(struct_pack(a := action_name, b := actor_id, c := cluster_id), id) AS f,
             min(start_timestamp) AS s, max(end_timestamp) AS e,
             CAST(count(*) AS BIGINT) AS records FROM r GROUP BY task_uuid),
k AS (SELECT task_uuid, key, arg_max(val, id) AS val FROM (
        SELECT r.task_uuid, r.id, t.key, CAST(json_extract(try_cast(r.additional_info AS JSON), '$."' || t.key || '"')
               AS VARCHAR) AS val
        FROM r, unnest(json_keys(try_cast(r.additional_info AS JSON))) AS t(key)
        WHERE json_type(try_cast(r.additional_info AS JSON)) = 'OBJECT') GROUP BY ALL)
SELECT h.task_uuid, h.f.a, h.f.b, h.f.c, h.s, h.e, h.records,
       coalesce((SELECT map_from_entries(list(struct_pack(k := k.key, v := k.val))) FROM k WHERE k.task_uuid = h.task_uuid),
                MAP {}) AS details
FROM h
"""
