"""Task progress and status roll-ups, node work lists and deployment targeting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.docs import role_metadata
from fleetlens.session import ensure_checkpoint_dir
from fleetlens.sources.tables import Fleet

HA_MODES = ["ha_full", "ha_compact"]
CONTROLLER_ROLES = ["controller", "primary-controller"]


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _weighted(children: DataFrame, parent: str = "parent_id") -> DataFrame:
    """Σ weight·progress / Σ weight over children reporting progress, rounded
    half away from zero; 0 when none reports, null for a zero weight sum."""
    has = F.col("progress").isNotNull()
    agg = children.groupBy(parent).agg(
        F.count(F.lit(1)).alias("subtasks"),
        F.count_if(has).alias("_n"),
        F.sum(F.when(has, F.col("weight"))).alias("_w"),
        F.sum(F.when(has, F.col("weight") * F.col("progress"))).alias("_wp"))
    progress = (F.when(F.col("_n") == 0, F.lit(0))
                .when(F.col("_w") == 0, F.lit(None))
                .otherwise(F.round(F.col("_wp") / F.col("_w"), 0)).cast("int"))
    return agg.select(F.col(parent), F.col("subtasks").cast("bigint"), progress.alias("progress"))


def weighted_progress(tasks: DataFrame) -> DataFrame:
    """Progress of every parent task from its direct subtasks."""
    return _weighted(tasks.where(F.col("parent_id").isNotNull())).withColumnRenamed("parent_id", "task_id")


def fleet_progress(nodes: DataFrame) -> DataFrame:
    """Deployment and provisioning progress of every cluster from node states."""
    st = F.col("status")
    prog = F.coalesce(F.col("progress"), F.lit(0)).cast("bigint")
    offline = (F.col("online") == F.lit(False))
    offline = F.coalesce(offline, F.lit(False))
    dep_count = ((st == "discover").cast("int") + offline.cast("int") + (st == "provisioned").cast("int")
                 + st.isin("deploying", "ready").cast("int"))
    dep_sum = F.when(offline, F.lit(100)).otherwise(F.lit(0)) + F.when(st.isin("deploying", "ready"), prog).otherwise(0)
    prov = st.isin("provisioning", "provisioned")
    agg = (nodes.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id")
           .agg(F.sum(F.coalesce(dep_count, F.lit(0))).alias("_dc"), F.sum(dep_sum).alias("_ds"),
                F.count_if(prov).alias("_pc"), F.sum(F.when(prov, prog)).alias("_ps")))
    return agg.select(
        "cluster_id",
        F.when(F.col("_dc") > 0, F.floor(F.col("_ds") / F.col("_dc"))).cast("int").alias("deploy_progress"),
        F.when(F.col("_pc") > 0, F.floor(F.col("_ps") / F.col("_pc"))).cast("int").alias("provision_progress"))


def status_rollup(tasks: DataFrame) -> DataFrame:
    """Roll subtask outcomes up the task tree, one level per pass from the
    leaves upward; each pass's table is checkpointed to cut the lineage."""
    spark = tasks.sparkSession
    ensure_checkpoint_dir(spark)
    cur = tasks.select(F.col("id"), "parent_id", "status", "progress", "message", "weight", "timestamp")
    # height: 0 for leaves, 1 + max height of children otherwise
    height = cur.select("id", F.lit(0).alias("h"))
    edges = cur.select(F.col("id").alias("child"), F.col("parent_id").alias("id")).join(cur.select("id"), "id", "left_semi")
    frontier, size = height, height.count()
    while True:
        up = (frontier.withColumnRenamed("id", "child").join(edges, "child")
              .select("id", (F.col("h") + 1).alias("h")).distinct())
        up = up.checkpoint(eager=True)
        # in a tree the tasks with longer chains below them grow fewer at every level
        before, size = size, up.count()
        if not size:
            break
        if size == before:
            raise ValueError("some tasks are their own ancestors")
        height = height.unionByName(up)
        frontier = up
    heights = height.groupBy("id").agg(F.max("h").alias("h")).checkpoint(eager=True)
    max_h = heights.agg(F.max("h")).first()[0] or 0
    cur = cur.join(heights, "id").checkpoint(eager=True)
    for h in range(1, max_h + 1):
        kids = cur.where(F.col("parent_id").isNotNull()).alias("k")
        parents_here = cur.where(F.col("h") == h).select(F.col("id").alias("parent_id"))
        kids = kids.join(parents_here, "parent_id", "left_semi")
        is_ready = F.col("status") == "ready"
        is_err = F.col("status") == "error"
        ordered_msgs = F.array_sort(F.collect_list(F.when(F.col("message").isNotNull(), F.struct(
            F.col("timestamp").isNotNull().alias("a"), F.col("timestamp").alias("b"), F.col("id").alias("c"),
            F.col("message").alias("m")))))
        err_msgs = F.array_sort(F.collect_set(F.when(is_err & (F.coalesce("message", F.lit("")) != "Task aborted"),
                                                     F.coalesce("message", F.lit("")))))
        agg = kids.groupBy("parent_id").agg(
            F.bool_and(is_ready).alias("_all_ready"), F.bool_or(is_err).alias("_any_err"),
            ordered_msgs.alias("_ready_msgs"), err_msgs.alias("_err_msgs"))
        wp = _weighted(kids)
        roll = agg.join(wp, "parent_id").withColumnRenamed("parent_id", "id")
        ready_msg = F.when(F.size("_ready_msgs") > 0,
                           F.array_join(F.transform("_ready_msgs", lambda s: s["m"]), "\n"))
        new = (cur.join(roll.withColumnRenamed("progress", "_wprog"), "id", "left")
               .withColumn("_abort_parent", F.col("_any_err") & ~F.coalesce(F.col("_all_ready"), F.lit(False))))
        new = new.select(
            "id", "parent_id", "weight", "timestamp", "h", "_abort_parent",
            F.when(F.col("_all_ready"), F.lit("ready")).when(F.col("_any_err"), F.lit("error"))
            .otherwise(F.col("status")).alias("status"),
            F.when(F.col("_all_ready") | F.col("_any_err"), F.lit(100))
            .when(F.col("_all_ready").isNotNull(), F.col("_wprog"))
            .otherwise(F.col("progress")).cast("int").alias("progress"),
            F.when(F.col("_all_ready"), ready_msg)
            .when(F.col("_any_err"), F.array_join("_err_msgs", "\n"))
            .otherwise(F.col("message")).alias("message"))
        aborting = new.where(F.col("_abort_parent")).select(F.col("id").alias("parent_id"), F.lit(True).alias("_ab"))
        new = (new.drop("_abort_parent").join(aborting, "parent_id", "left")
               .withColumn("_ab", F.col("_ab") & ~F.col("status").isin("ready", "error")))
        new = new.select(
            "id", "parent_id", "weight", "timestamp", "h",
            F.when(F.col("_ab"), F.lit("error")).otherwise(F.col("status")).alias("status"),
            F.when(F.col("_ab"), F.lit(100)).otherwise(F.col("progress")).cast("int").alias("progress"),
            F.when(F.col("_ab"), F.lit("Task aborted")).otherwise(F.col("message")).alias("message"))
        cur = new.checkpoint(eager=True)
    return cur.select(F.col("id").alias("task_id"), "status", "progress", "message")


def error_digest(nodes: DataFrame, error_types=("deploy", "provision")) -> DataFrame:
    """Per cluster, failed nodes (error of the given types, or offline) and a failure message."""
    failed = (((F.col("status") == "error") & F.col("error_type").isin(list(error_types)))
              | (F.col("online") == F.lit(False)))
    failed = F.coalesce(failed, F.lit(False))
    label = F.coalesce(F.col("name"), F.col("fqdn"), F.concat(F.lit("node-"), F.col("id").cast("string")))
    agg = (nodes.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id")
           .agg(F.count_if(failed).cast("bigint").alias("failed"),
                F.array_sort(F.collect_list(F.when(failed, F.struct(F.col("id").alias("id"),
                                                                    label.alias("label"))))).alias("_f")))
    names = F.array_join(F.transform("_f", lambda s: F.concat(F.lit("'"), s["label"], F.lit("'"))), ", ")
    return agg.select("cluster_id", "failed", F.transform("_f", lambda s: s["id"]).alias("failed_node_ids"),
                      F.when(F.col("failed") == 0, F.lit("Unknown error"))
                      .otherwise(F.concat(F.lit("Failed nodes: "), names)).alias("message"))


def latest_record(tasks: DataFrame) -> DataFrame:
    """Newest task per cluster and the newest capacity-log task of the fleet."""
    key = F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"), F.col("id"))
    pick = F.max_by(F.struct("id", "name", "status", "timestamp"), key).alias("t")
    per_cluster = (tasks.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(pick)
                   .select(F.lit("cluster").alias("scope"), "cluster_id", "t"))
    cap = (tasks.where(F.col("name") == "capacity_log").groupBy().agg(pick).where(F.col("t").isNotNull())
           .select(F.lit("capacity_log").alias("scope"), F.lit(None).cast("bigint").alias("cluster_id"), "t"))
    return per_cluster.unionByName(cap).select(
        "scope", "cluster_id", F.col("t.id").alias("task_id"), F.col("t.name").alias("name"),
        F.col("t.status").alias("status"), F.col("t.timestamp").alias("timestamp"))


def _worklist_flags() -> dict:
    st, et = F.col("status"), F.col("error_type")
    pa, pd_ = _flag("pending_addition"), _flag("pending_deletion")
    err = (st == "error")
    return {
        "to_delete": pd_ | F.coalesce(err & (et == "deletion"), F.lit(False)),
        "to_provision": pa | F.coalesce(err & (et == "provision") & ~pd_, F.lit(False)),
        "to_redeploy": F.coalesce((st.isin("error", "provisioned") | (F.size("pending_roles") > 0)) & ~pd_,
                                  F.lit(False)),
        "can_upgrade": F.coalesce(st.isin("ready", "provisioned") | (err & (et == "deploy")), F.lit(False)),
    }


def node_worklists(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Delete, provision, redeploy and upgrade flags per allocated node, and whether its cluster is locked."""
    alloc = nodes.where(F.col("cluster_id").isNotNull())
    has_ready = alloc.groupBy("cluster_id").agg(F.bool_or(F.col("status") == "ready").alias("_ready"))
    cl = clusters.select(F.col("id").alias("cluster_id"), F.col("status").alias("_cs"), F.lit(True).alias("_exists"))
    flags = _worklist_flags()
    locked = F.when(F.col("_exists").isNull(), F.lit(None).cast("boolean")).otherwise(
        ~(F.col("_cs").isin("new", "stopped") & ~F.coalesce(F.col("_ready"), F.lit(False))))
    return (alloc.join(has_ready, "cluster_id", "left").join(cl, "cluster_id", "left")
            .select(F.col("id").alias("node_id"), "cluster_id", *(v.alias(k) for k, v in flags.items()),
                    locked.alias("cluster_locked")))


def _changed() -> Column:
    st, et = F.col("status"), F.col("error_type")
    pa, pd_ = _flag("pending_addition"), _flag("pending_deletion")
    return (pa | F.coalesce((st == "error") & (et == "provision") & ~pd_, F.lit(False))
            | F.coalesce((st.isin("error", "provisioned") | (F.size("pending_roles") > 0)) & ~pd_, F.lit(False)))


def change_impact(nodes: DataFrame, clusters: DataFrame, releases: DataFrame) -> DataFrame:
    """Nodes to deploy per cluster: changed nodes, nodes holding roles the
    changes require updating, and in HA every controller once one is listed."""
    meta = role_metadata(releases).select("release_id", "role", "update_required", "update_once")
    n = (nodes.where(F.col("cluster_id").isNotNull())
         .join(clusters.select(F.col("id").alias("cluster_id"), "release_id", "mode"), "cluster_id")
         .withColumn("_changed", _changed()))
    changed = n.where("_changed")
    pending = changed.select("cluster_id", "release_id", F.explode("pending_roles").alias("role")).distinct()
    held = n.select("cluster_id", F.explode("roles").alias("role")).distinct()
    req_always = pending.join(meta, ["release_id", "role"]).select("cluster_id", F.explode("update_required").alias("req"))
    req_once = (pending.join(held, ["cluster_id", "role"], "left_anti").join(meta, ["release_id", "role"])
                .select("cluster_id", F.explode("update_once").alias("req")))
    required = req_always.unionByName(req_once).distinct()
    upd = (n.where(~F.col("_changed")).select("cluster_id", F.col("id").alias("node_id"), F.explode("roles").alias("req"))
           .join(required, ["cluster_id", "req"], "left_semi").select("cluster_id", "node_id").distinct())
    listed = (changed.select("cluster_id", F.col("id").alias("node_id"), F.lit(1).alias("prio"))
              .unionByName(upd.withColumn("prio", F.lit(2))))
    all_roles = F.concat(F.coalesce("roles", F.array()), F.coalesce("pending_roles", F.array()))
    is_ctrl = F.exists(all_roles, lambda r: r.isin(CONTROLLER_ROLES))
    ctrl = n.where(is_ctrl).select("cluster_id", F.col("id").alias("node_id"), "mode",
                                   _flag("pending_deletion").alias("_pd"))
    touched = (listed.join(ctrl.where(F.col("mode").isin(HA_MODES)).select("cluster_id", "node_id"),
                           ["cluster_id", "node_id"], "left_semi").select("cluster_id").distinct())
    ha = (ctrl.where(~F.col("_pd")).join(touched, "cluster_id", "left_semi")
          .select("cluster_id", "node_id", F.lit(3).alias("prio")))
    reason = F.element_at(F.array(F.lit("changed"), F.lit("update_required"), F.lit("ha_controller")),
                          F.col("prio"))
    return (listed.unionByName(ha).groupBy("cluster_id", "node_id").agg(F.min("prio").alias("prio"))
            .select("cluster_id", "node_id", reason.alias("reason")))


def elect_primary(nodes: DataFrame, clusters: DataFrame, releases: DataFrame) -> DataFrame:
    """Primary node of every has_primary role in HA clusters."""
    meta = role_metadata(releases).where(F.col("has_primary") == F.lit(True)).select("release_id", "role")
    cl = clusters.where(F.col("mode").isin(HA_MODES)).select(F.col("id").alias("cluster_id"), "release_id")
    cand = (nodes.where(F.col("cluster_id").isNotNull() & ~_flag("pending_deletion"))
            .select("cluster_id", "id", "status", "primary_roles",
                    F.explode(F.array_distinct(F.concat(F.coalesce("roles", F.array()),
                                                        F.coalesce("pending_roles", F.array())))).alias("role"))
            .join(cl, "cluster_id").join(meta, ["release_id", "role"], "left_semi"))
    prio = (F.when(F.coalesce(F.array_contains("primary_roles", F.col("role")), F.lit(False)), F.lit(0))
            .when(F.col("status") == "ready", F.lit(1)).otherwise(F.lit(2)))
    return (cand.groupBy("cluster_id", "role").agg(F.min(F.struct(prio.alias("p"), F.col("id").alias("id"))).alias("w"))
            .select("cluster_id", F.concat(F.lit("primary-"), F.col("role")).alias("role"),
                    F.col("w.id").alias("node_id")))


def role_targets(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes targeted by every task of each cluster's deployment graph."""
    tasks = (clusters.select(F.col("id").alias("cluster_id"), F.explode("deployment_tasks").alias("t"))
             .select("cluster_id", F.col("t.id").alias("task_id"), F.col("t.role").alias("role_list")))
    names = tasks.select("cluster_id", "task_id", F.explode(F.array_distinct("role_list")).alias("name"))
    alloc = nodes.where(F.col("cluster_id").isNotNull())
    node_names = (alloc.select("cluster_id", F.col("id").alias("node_id"),
                               F.explode(F.array_distinct(F.concat(
                                   F.coalesce("roles", F.array()), F.coalesce("pending_roles", F.array()),
                                   F.transform(F.coalesce("primary_roles", F.array()),
                                               lambda r: F.concat(F.lit("primary-"), r))))).alias("name")))
    by_role = names.join(node_names, ["cluster_id", "name"]).select("cluster_id", "task_id", "node_id")
    wildcard = (names.where(F.col("name") == "*").select("cluster_id", "task_id").distinct()
                .join(alloc.select("cluster_id", F.col("id").alias("node_id")), "cluster_id"))
    master = (names.where(F.col("name") == "master").select("cluster_id", "task_id").distinct()
              .withColumn("node_id", F.lit(None).cast("bigint")))
    return by_role.unionByName(wildcard).unionByName(master).distinct()


def propagate_status(tasks: DataFrame, clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Cluster and node statuses implied by each cluster's latest top-level deploy task."""
    key = F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"), F.col("id"))
    latest = (tasks.where((F.col("name") == "deploy") & F.col("parent_id").isNull() & F.col("cluster_id").isNotNull())
              .groupBy("cluster_id").agg(F.max_by(F.struct("id", "status"), key).alias("t"))
              .select("cluster_id", F.col("t.id").alias("task_id"), F.col("t.status").alias("task_status")))
    latest = latest.join(clusters.select(F.col("id").alias("cluster_id")), "cluster_id", "left_semi")
    cluster_status = (F.when(F.col("task_status") == "ready", F.lit("operational"))
                      .when(F.col("task_status") == "error", F.lit("error"))
                      .when(F.col("task_status") == "running", F.lit("deployment")))
    cl_rows = latest.where(cluster_status.isNotNull()).select(
        F.lit("cluster").alias("entity"), F.col("cluster_id").alias("id"), cluster_status.alias("status"),
        F.lit(None).cast("string").alias("error_type"))
    prov_failed = (tasks.where((F.col("name") == "provision") & (F.col("status") == "error"))
                   .select(F.col("parent_id").alias("task_id"), F.lit(True).alias("_pf")).distinct())
    failed = latest.where(F.col("task_status") == "error").join(prov_failed, "task_id", "left")
    node_rows = (nodes.where(F.col("status").isin("provisioning", "deploying"))
                 .join(failed, "cluster_id")
                 .select(F.lit("node").alias("entity"), F.col("id"), F.lit("error").alias("status"),
                         F.when(F.col("_pf"), F.lit("provision")).otherwise(F.lit("deploy")).alias("error_type")))
    return cl_rows.unionByName(node_rows)


def run_weighted_progress(spark: SparkSession, base: str) -> DataFrame:
    return weighted_progress(Fleet(spark, base).tasks)


def run_fleet_progress(spark: SparkSession, base: str) -> DataFrame:
    return fleet_progress(Fleet(spark, base).nodes)


def run_status_rollup(spark: SparkSession, base: str) -> DataFrame:
    return status_rollup(Fleet(spark, base).tasks)


def run_error_digest(spark: SparkSession, base: str) -> DataFrame:
    return error_digest(Fleet(spark, base).nodes, ["deploy", "provision"])


def run_latest_record(spark: SparkSession, base: str) -> DataFrame:
    return latest_record(Fleet(spark, base).tasks)


def run_node_worklists(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return node_worklists(t.nodes, t.clusters)


def run_change_impact(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return change_impact(t.nodes, t.clusters, t.releases)


def run_elect_primary(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return elect_primary(t.nodes, t.clusters, t.releases)


def run_role_targets(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return role_targets(t.clusters, t.nodes)


def run_propagate_status(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return propagate_status(t.tasks, t.clusters, t.nodes)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

WEIGHTED_PROGRESS_SQL = """
SELECT parent_id AS task_id, CAST(count(*) AS BIGINT) AS subtasks,
       CASE WHEN count(progress) = 0 THEN 0
            WHEN sum(weight) FILTER (WHERE progress IS NOT NULL) = 0 THEN NULL
            ELSE CAST(round(sum(weight * progress) FILTER (WHERE progress IS NOT NULL)
                            / sum(weight) FILTER (WHERE progress IS NOT NULL)) AS INTEGER) END AS progress
FROM tasks WHERE parent_id IS NOT NULL GROUP BY parent_id
"""

FLEET_PROGRESS_SQL = """
WITH k AS (
  SELECT cluster_id, status, coalesce(progress, 0) AS p, coalesce(online = false, false) AS off FROM nodes
  WHERE cluster_id IS NOT NULL)
SELECT cluster_id,
  CAST(CASE WHEN sum(CAST(status = 'discover' AS INT) + CAST(off AS INT) + CAST(status = 'provisioned' AS INT)
                     + CAST(status IN ('deploying', 'ready') AS INT)) > 0
       THEN floor(sum(CASE WHEN off THEN 100 ELSE 0 END + CASE WHEN status IN ('deploying', 'ready') THEN p ELSE 0 END)
                  / sum(CAST(status = 'discover' AS INT) + CAST(off AS INT) + CAST(status = 'provisioned' AS INT)
                        + CAST(status IN ('deploying', 'ready') AS INT))) END AS INTEGER) AS deploy_progress,
  CAST(floor(avg(p) FILTER (WHERE status IN ('provisioning', 'provisioned'))) AS INTEGER) AS provision_progress
FROM k GROUP BY cluster_id
"""

LATEST_RECORD_SQL = """
SELECT scope, cluster_id, t.i, t.n, t.s, t.ts FROM (
  SELECT 'cluster' AS scope, cluster_id,
         arg_max(struct_pack(i := id, n := name, s := status, ts := timestamp), (timestamp IS NOT NULL, timestamp, id)) AS t
  FROM tasks WHERE cluster_id IS NOT NULL GROUP BY cluster_id
  UNION ALL
  SELECT 'capacity_log', NULL,
         arg_max(struct_pack(i := id, n := name, s := status, ts := timestamp), (timestamp IS NOT NULL, timestamp, id))
  FROM tasks WHERE name = 'capacity_log' HAVING count(*) > 0)
"""

NODE_WORKLISTS_SQL = """
WITH r AS (SELECT cluster_id, bool_or(status = 'ready') AS ready FROM nodes WHERE cluster_id IS NOT NULL GROUP BY 1)
SELECT n.id AS node_id, n.cluster_id,
  coalesce(n.pending_deletion, false) OR coalesce(n.status = 'error' AND n.error_type = 'deletion', false),
  coalesce(n.pending_addition, false)
    OR coalesce(n.status = 'error' AND n.error_type = 'provision' AND NOT coalesce(n.pending_deletion, false), false),
  coalesce((n.status IN ('error', 'provisioned') OR len(n.pending_roles) > 0) AND NOT coalesce(n.pending_deletion, false), false),
  coalesce(n.status IN ('ready', 'provisioned') OR (n.status = 'error' AND n.error_type = 'deploy'), false),
  CASE WHEN c.id IS NULL THEN NULL ELSE NOT (c.status IN ('new', 'stopped') AND NOT coalesce(r.ready, false)) END
FROM nodes n LEFT JOIN clusters c ON c.id = n.cluster_id LEFT JOIN r ON r.cluster_id = n.cluster_id
WHERE n.cluster_id IS NOT NULL
"""

ERROR_DIGEST_IDS_SQL = """
SELECT cluster_id,
  CAST(count(*) FILTER (WHERE (status = 'error' AND error_type IN ('deploy', 'provision')) OR online = false) AS BIGINT),
  coalesce(list_sort(list(id) FILTER (WHERE (status = 'error' AND error_type IN ('deploy', 'provision')) OR online = false)), [])
FROM nodes WHERE cluster_id IS NOT NULL GROUP BY cluster_id
"""

# Roles metadata of each release as rows, in DuckDB.
_DUCK_META = """
meta AS (
  SELECT r.id AS release_id, k.key AS role,
         try_cast(json_extract(r.roles_metadata, '$."' || k.key || '".has_primary') AS BOOLEAN) AS has_primary,
         coalesce(CAST(json_extract(r.roles_metadata, '$."' || k.key || '".update_required') AS VARCHAR[]), [])
           AS update_required,
         coalesce(CAST(json_extract(r.roles_metadata, '$."' || k.key || '".update_once') AS VARCHAR[]), [])
           AS update_once
  FROM releases r, (SELECT DISTINCT unnest(json_keys(roles_metadata)) AS key, id FROM releases) k
  WHERE k.id = r.id)
"""

ELECT_PRIMARY_SQL = """
WITH """ + _DUCK_META + """,
cand AS (
  SELECT n.cluster_id, n.id, n.status, n.primary_roles, u.role
  FROM nodes n JOIN clusters c ON c.id = n.cluster_id AND c.mode IN ('ha_full', 'ha_compact'),
       unnest(list_distinct(list_concat(n.roles, n.pending_roles))) AS u(role)
  WHERE NOT coalesce(n.pending_deletion, false)
    AND EXISTS (SELECT 1 FROM meta m WHERE m.release_id = c.release_id AND m.role = u.role AND m.has_primary))
SELECT cluster_id, 'primary-' || role AS role,
       arg_min(id, (CASE WHEN list_contains(primary_roles, role) THEN 0 WHEN status = 'ready' THEN 1 ELSE 2 END, id))
         AS node_id
FROM cand GROUP BY cluster_id, role
"""

ROLE_TARGETS_SQL = """
WITH t AS (SELECT c.id AS cluster_id, u.t.id AS task_id, u.t.role AS role_list
           FROM clusters c, unnest(c.deployment_tasks) AS u(t)),
n AS (SELECT cluster_id, id, list_concat(roles, pending_roles) AS rp, primary_roles FROM nodes WHERE cluster_id IS NOT NULL)
SELECT DISTINCT t.cluster_id, t.task_id, n.id AS node_id FROM t JOIN n ON n.cluster_id = t.cluster_id
WHERE list_contains(t.role_list, '*') OR len(list_intersect(t.role_list, n.rp)) > 0
   OR len(list_intersect(t.role_list, [ 'primary-' || x FOR x IN n.primary_roles ])) > 0
UNION
SELECT DISTINCT cluster_id, task_id, NULL FROM t WHERE list_contains(role_list, 'master')
"""

PROPAGATE_STATUS_SQL = """
WITH l AS (
  SELECT cluster_id, arg_max(id, (timestamp IS NOT NULL, timestamp, id)) AS task_id,
         arg_max(status, (timestamp IS NOT NULL, timestamp, id)) AS st
  FROM tasks WHERE name = 'deploy' AND parent_id IS NULL AND cluster_id IS NOT NULL
    AND cluster_id IN (SELECT id FROM clusters) GROUP BY cluster_id)
SELECT 'cluster' AS entity, cluster_id AS id,
       CASE st WHEN 'ready' THEN 'operational' WHEN 'error' THEN 'error' WHEN 'running' THEN 'deployment' END AS status,
       NULL AS error_type
FROM l WHERE st IN ('ready', 'error', 'running')
UNION ALL
SELECT 'node', n.id, 'error',
       CASE WHEN EXISTS (SELECT 1 FROM tasks s WHERE s.parent_id = l.task_id AND s.name = 'provision' AND s.status = 'error')
            THEN 'provision' ELSE 'deploy' END
FROM nodes n JOIN l ON l.cluster_id = n.cluster_id AND l.st = 'error'
WHERE n.status IN ('provisioning', 'deploying')
"""

CHANGE_IMPACT_SQL = """
WITH """ + _DUCK_META + """,
n AS (
  SELECT x.*, c.release_id, c.mode,
    coalesce(x.pending_addition, false)
    OR coalesce(x.status = 'error' AND x.error_type = 'provision' AND NOT coalesce(x.pending_deletion, false), false)
    OR coalesce((x.status IN ('error', 'provisioned') OR len(x.pending_roles) > 0)
                AND NOT coalesce(x.pending_deletion, false), false) AS changed
  FROM nodes x JOIN clusters c ON c.id = x.cluster_id),
pend AS (SELECT DISTINCT cluster_id, release_id, unnest(pending_roles) AS role FROM n WHERE changed),
held AS (SELECT DISTINCT cluster_id, unnest(roles) AS role FROM n),
req AS (
  SELECT DISTINCT p.cluster_id, unnest(m.update_required) AS r FROM pend p JOIN meta m USING (release_id, role)
  UNION
  SELECT DISTINCT p.cluster_id, unnest(m.update_once) FROM pend p JOIN meta m USING (release_id, role)
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.cluster_id = p.cluster_id AND h.role = p.role)),
listed AS (
  SELECT cluster_id, id AS node_id, 1 AS prio FROM n WHERE changed
  UNION ALL
  SELECT DISTINCT n.cluster_id, n.id, 2 FROM n WHERE NOT changed
    AND EXISTS (SELECT 1 FROM req WHERE req.cluster_id = n.cluster_id AND list_contains(n.roles, req.r))),
ha AS (
  SELECT n.cluster_id, n.id AS node_id, 3 AS prio FROM n
  WHERE n.mode IN ('ha_full', 'ha_compact') AND NOT coalesce(n.pending_deletion, false)
    AND len(list_intersect(list_concat(n.roles, n.pending_roles), ['controller', 'primary-controller'])) > 0
    AND EXISTS (SELECT 1 FROM listed l JOIN n y ON y.id = l.node_id WHERE l.cluster_id = n.cluster_id
                AND len(list_intersect(list_concat(y.roles, y.pending_roles), ['controller', 'primary-controller'])) > 0))
SELECT cluster_id, node_id, CASE min(prio) WHEN 1 THEN 'changed' WHEN 2 THEN 'update_required' ELSE 'ha_controller' END
FROM (SELECT * FROM listed UNION ALL SELECT * FROM ha) GROUP BY cluster_id, node_id
"""


def propagate_status_versions(tasks: DataFrame, clusters: DataFrame, nodes: DataFrame):
    """New versions of the cluster and node tables with the statuses set by
    ``propagate_status``; rows it does not touch are unchanged."""
    changes = propagate_status(tasks, clusters, nodes)
    cl = changes.where(F.col("entity") == "cluster").select("id", F.col("status").alias("_s"))
    nd = changes.where(F.col("entity") == "node").select("id", F.col("status").alias("_s"),
                                                         F.col("error_type").alias("_e"))
    new_clusters = (clusters.join(cl, "id", "left")
                    .withColumn("status", F.coalesce("_s", "status")).drop("_s").select(*clusters.columns))
    new_nodes = (nodes.join(nd, "id", "left")
                 .withColumn("status", F.coalesce("_s", "status"))
                 .withColumn("error_type", F.when(F.col("_s").isNotNull(), F.col("_e")).otherwise(F.col("error_type")))
                 .drop("_s", "_e").select(*nodes.columns))
    return new_clusters, new_nodes

# Roll-up of trees with one level of parents, which is what the task tables
# hold (subtask trees of depth 2); the Spark job handles any depth.
STATUS_ROLLUP_SQL = """
WITH k AS (SELECT * FROM tasks WHERE parent_id IS NOT NULL),
a AS (SELECT parent_id AS id, bool_and(status = 'ready') AS all_ready, bool_or(status = 'error') AS any_err,
             string_agg(message, chr(10) ORDER BY timestamp NULLS FIRST, id) FILTER (WHERE message IS NOT NULL)
               AS ready_msg,
             string_agg(DISTINCT coalesce(message, ''), chr(10) ORDER BY coalesce(message, ''))
               FILTER (WHERE status = 'error' AND coalesce(message, '') <> 'Task aborted') AS err_msg,
             count(progress) AS n, sum(weight) FILTER (WHERE progress IS NOT NULL) AS w,
             sum(weight * progress) FILTER (WHERE progress IS NOT NULL) AS wp
      FROM k GROUP BY parent_id),
p AS (SELECT t.id, t.parent_id,
        CASE WHEN a.all_ready THEN 'ready' WHEN a.any_err THEN 'error' ELSE t.status END AS status,
        CAST(CASE WHEN a.all_ready OR a.any_err THEN 100
                  WHEN a.id IS NOT NULL THEN CASE WHEN a.n = 0 THEN 0 WHEN a.w = 0 THEN NULL ELSE round(a.wp / a.w) END
                  ELSE t.progress END AS INTEGER) AS progress,
        CASE WHEN a.all_ready THEN a.ready_msg WHEN a.any_err THEN coalesce(a.err_msg, '') ELSE t.message END AS message,
        coalesce(a.any_err AND NOT coalesce(a.all_ready, false), false) AS abort
      FROM tasks t LEFT JOIN a ON a.id = t.id)
SELECT c.id AS task_id,
  CASE WHEN coalesce(par.abort, false) AND c.status NOT IN ('ready', 'error') THEN 'error' ELSE c.status END,
  CASE WHEN coalesce(par.abort, false) AND c.status NOT IN ('ready', 'error') THEN 100 ELSE c.progress END,
  CASE WHEN coalesce(par.abort, false) AND c.status NOT IN ('ready', 'error') THEN 'Task aborted' ELSE c.message END
FROM p c LEFT JOIN p par ON par.id = c.parent_id
"""
