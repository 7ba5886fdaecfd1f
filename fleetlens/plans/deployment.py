"""Multi-step deployment jobs: the pre-deployment check and the apply-changes plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import audits, inventory, tasks
from fleetlens.sources.tables import Fleet


def all_violations(t: Fleet) -> DataFrame:
    """Every audit's violations as (audit, rule, cluster_id, entity_id, detail)."""
    node_cluster = t.nodes.select(F.col("id").alias("entity_id"), F.col("cluster_id").alias("_cid"))
    net_cluster = t.networks.select(F.col("id").alias("entity_id"), F.col("cluster_id").alias("_cid"))
    none = F.lit(None).cast("string")
    ready = audits.audit_readiness(t.nodes, t.clusters, t.networks).select(
        F.lit("audit_readiness").alias("audit"), "rule", "cluster_id",
        F.when(F.col("rule") == "offline_node", F.col("detail").cast("bigint")).alias("entity_id"), "detail")
    addr = (audits.audit_addresses(t.networks).withColumnRenamed("network_id", "entity_id").join(net_cluster, "entity_id")
            .select(F.lit("audit_addresses").alias("audit"), "rule", F.col("_cid").alias("cluster_id"),
                    "entity_id", "detail"))
    vlan = audits.audit_vlans(t.networks).select(F.lit("audit_vlans").alias("audit"), "rule", "cluster_id",
                                                 F.col("network_id").alias("entity_id"), none.alias("detail"))
    ifs = (audits.audit_interfaces(t.nodes, t.networks).withColumnRenamed("node_id", "entity_id")
           .join(node_cluster, "entity_id")
           .select(F.lit("audit_interfaces").alias("audit"), "rule", F.col("_cid").alias("cluster_id"),
                   "entity_id", "detail"))
    roles = audits.audit_roles(t.nodes, t.clusters, t.releases).select(
        F.lit("audit_roles").alias("audit"), "rule", "cluster_id", F.col("node_id").alias("entity_id"), "detail")
    disks = (audits.audit_disks(t.nodes, t.clusters, t.releases).withColumnRenamed("node_id", "entity_id")
             .join(node_cluster, "entity_id")
             .select(F.lit("audit_disks").alias("audit"), "rule", F.col("_cid").alias("cluster_id"), "entity_id",
                     none.alias("detail")))
    return ready.unionByName(addr).unionByName(vlan).unionByName(ifs).unionByName(roles).unionByName(disks)


def check_before_deployment(t: Fleet) -> DataFrame:
    """Violations of every cluster with pending changes."""
    checked = inventory.pending_summary(t.nodes).select("cluster_id")
    return (all_violations(t).join(checked, "cluster_id", "left_semi")
            .select("audit", "rule", "cluster_id", "entity_id", "detail"))


def check_tasks(violations: DataFrame, checked: DataFrame) -> DataFrame:
    """One check task row per checked cluster: error when it has violations."""
    bad = violations.select("cluster_id").distinct().withColumn("_bad", F.lit(True))
    return (checked.join(bad, "cluster_id", "left")
            .select("cluster_id", F.lit("check_before_deployment").alias("name"),
                    F.when(F.col("_bad"), F.lit("error")).otherwise(F.lit("ready")).alias("status"),
                    F.lit(100).alias("progress")))


def deployment_plan(t: Fleet, cluster_ids=None) -> DataFrame:
    """Delete, provision and deploy actions per node of the requested clusters,
    blocked where the readiness audit finds a violation."""
    work = tasks.node_worklists(t.nodes, t.clusters)
    impact = tasks.change_impact(t.nodes, t.clusters, t.releases)
    if cluster_ids is not None:
        ids = [int(i) for i in cluster_ids]
        work = work.where(F.col("cluster_id").isin(ids))
        impact = impact.where(F.col("cluster_id").isin(ids))
    deletes = work.where("to_delete").select("cluster_id", "node_id", F.lit("delete").alias("action"))
    provisions = work.where("to_provision").select("cluster_id", "node_id", F.lit("provision").alias("action"))
    deploys = impact.select("cluster_id", "node_id", F.lit("deploy").alias("action"))
    blocked = (audits.audit_readiness(t.nodes, t.clusters, t.networks).select("cluster_id").distinct()
               .withColumn("blocked", F.lit(True)))
    return (deletes.unionByName(provisions).unionByName(deploys).join(blocked, "cluster_id", "left")
            .select("cluster_id", "node_id", "action", F.coalesce("blocked", F.lit(False)).alias("blocked")))


#: Name and weight of a cluster's parent task, and of the subtask of each action.
PLAN_TASKS = {"": ("deploy", 1.0), "delete": ("node_deletion", 0.4), "provision": ("provision", 0.4), "deploy": ("deployment", 1.0)}


def deployment_plan_tasks(plan: DataFrame, tasks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Task rows that record a deployment plan: a parent for every cluster that is not blocked, and a
    subtask for each of its actions, with the nodes concerned.

    Each cluster of ``nodes`` has four numbers above those of ``tasks``, so the rows of a plan always get the same ids.
    """
    kinds = F.create_map(*(x for n, (action, (name, weight)) in enumerate(PLAN_TASKS.items()) for x in (
        F.lit(action), F.struct(F.lit(n).alias("nth"), F.lit(name).alias("name"), F.lit(weight).alias("weight")))))
    free = F.coalesce(tasks.select(F.max("id")).scalar(), F.lit(0)) + 1
    parent = free + 4 * (F.col("cluster_id") - nodes.select(F.min("cluster_id")).scalar())
    rows = (plan.where(~F.col("blocked")).withColumn("action", F.explode(F.array(F.lit(""), "action")))
            .groupBy("cluster_id", "action").agg(F.array_sort(F.collect_set("node_id")).alias("node_ids"))
            .withColumn("kind", kinds[F.col("action")]))
    return rows.select(
        (parent + F.col("kind.nth")).alias("task_id"), F.when(F.col("kind.nth") > 0, parent).alias("parent_id"), "cluster_id",
        "kind.name", F.lit("running").alias("status"), F.lit(0).alias("progress"), "kind.weight", "node_ids")


def tasks_with_plan(tasks: DataFrame, planned: DataFrame) -> DataFrame:
    """The task table with the rows of a plan."""
    rows = planned.select(
        F.col("task_id").alias("id"), F.expr("uuid()").alias("uuid"), "cluster_id", "parent_id", "name", "status", "progress",
        "weight", F.localtimestamp().alias("timestamp"), F.to_json(F.struct(F.col("node_ids").alias("nodes"))).alias("cache"))
    return tasks.unionByName(rows, allowMissingColumns=True)


def run_deployment_plan_tasks(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return deployment_plan_tasks(deployment_plan(t), t.tasks, t.nodes)


def run_check_before_deployment(spark: SparkSession, base: str) -> DataFrame:
    return check_before_deployment(Fleet(spark, base))


def run_deployment_plan(spark: SparkSession, base: str) -> DataFrame:
    return deployment_plan(Fleet(spark, base))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _checked_violations_sql() -> str:
    from fleetlens.operators.audits import (AUDIT_ADDRESSES_SQL, AUDIT_DISKS_SQL, AUDIT_INTERFACES_SQL,
                                            AUDIT_READINESS_SQL, AUDIT_ROLES_SQL, AUDIT_VLANS_SQL)
    return f"""
SELECT 'audit_readiness' AS audit, rule, cluster_id,
       CASE WHEN rule = 'offline_node' THEN CAST(detail AS BIGINT) END AS entity_id, detail
FROM ({AUDIT_READINESS_SQL})
UNION ALL SELECT 'audit_addresses', a.rule, w.cluster_id, a.network_id, a.detail
FROM ({AUDIT_ADDRESSES_SQL}) a JOIN networks w ON w.id = a.network_id
UNION ALL SELECT 'audit_vlans', rule, cluster_id, network_id, NULL FROM ({AUDIT_VLANS_SQL})
UNION ALL SELECT 'audit_interfaces', a.rule, n.cluster_id, a.node_id, a.detail
FROM ({AUDIT_INTERFACES_SQL}) a JOIN nodes n ON n.id = a.node_id
UNION ALL SELECT 'audit_roles', rule, cluster_id, node_id, detail FROM ({AUDIT_ROLES_SQL})
UNION ALL SELECT 'audit_disks', a.rule, n.cluster_id, a.node_id, NULL
FROM ({AUDIT_DISKS_SQL}) a JOIN nodes n ON n.id = a.node_id
"""


def check_before_deployment_sql() -> str:
    from fleetlens.operators.inventory import PENDING_SUMMARY_SQL
    return (f"SELECT * FROM ({_checked_violations_sql()}) WHERE cluster_id IN "
            f"(SELECT cluster_id FROM ({PENDING_SUMMARY_SQL}))")


def deployment_plan_sql() -> str:
    from fleetlens.operators.audits import AUDIT_READINESS_SQL
    from fleetlens.operators.tasks import CHANGE_IMPACT_SQL, NODE_WORKLISTS_SQL
    return f"""
WITH w AS (SELECT * FROM ({NODE_WORKLISTS_SQL}) AS t(node_id, cluster_id, to_delete, to_provision, to_redeploy,
                                                     can_upgrade, cluster_locked)),
i AS (SELECT * FROM ({CHANGE_IMPACT_SQL}) AS t(cluster_id, node_id, reason)),
b AS (SELECT DISTINCT cluster_id FROM ({AUDIT_READINESS_SQL})),
a AS (SELECT cluster_id, node_id, 'delete' AS action FROM w WHERE to_delete
      UNION ALL SELECT cluster_id, node_id, 'provision' FROM w WHERE to_provision
      UNION ALL SELECT cluster_id, node_id, 'deploy' FROM i)
SELECT a.cluster_id, a.node_id, a.action, a.cluster_id IN (SELECT cluster_id FROM b) AS blocked FROM a
"""


def deployment_plan_tasks_sql() -> str:
    return f"""
WITH p AS (SELECT DISTINCT cluster_id, node_id, action FROM ({deployment_plan_sql()}) WHERE NOT blocked),
a AS (SELECT cluster_id, node_id, unnest(['', action]) AS action FROM p),
k(action, nth, name, weight) AS (VALUES ('', 0, 'deploy', 1.0), ('delete', 1, 'node_deletion', 0.4),
                                        ('provision', 2, 'provision', 0.4), ('deploy', 3, 'deployment', 1.0)),
b AS (SELECT coalesce(max(id), 0) + 1 AS free FROM tasks), low AS (SELECT min(cluster_id) AS low FROM nodes)
SELECT free + 4 * (cluster_id - low) + nth AS task_id,
       CASE WHEN nth > 0 THEN free + 4 * (cluster_id - low) END AS parent_id, cluster_id, name, 'running' AS status,
       CAST(0 AS INT) AS progress, CAST(weight AS DOUBLE) AS weight, list_sort(list(DISTINCT node_id)) AS node_ids
FROM a JOIN k USING (action), b, low GROUP BY ALL
"""
