"""The fleet tables as they are after a change job, to be written as new versions together.

``maintenance.write_versions`` stores the tables that a function here returns and switches
readers to all of them in one step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.maintenance import cascade_delete, moved_nodes, repair_clusters
from fleetlens.sources.tables import Fleet

Tables = dict[str, DataFrame]


def with_values(table: DataFrame, values: DataFrame, key: str = "id") -> DataFrame:
    """``table`` with the columns of ``values`` in the rows whose key it has.  Nulls overwrite too."""
    new = [c for c in values.columns if c != key]
    packed = values.select(key, F.struct(*new).alias("_new"))
    joined = table.join(packed, key, "left")
    return joined.select(*(F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in new else c
                           for c in table.columns))


def without(table: DataFrame, ids: DataFrame) -> DataFrame:
    """``table`` without the rows of these ids."""
    return table.join(ids.select("id"), "id", "left_anti").select(*table.columns)


def tables_after_repair(clusters: DataFrame, tasks: DataFrame, names: Sequence[str] | DataFrame) -> Tables:
    """Clusters of these names operational, and without tasks."""
    rows = repair_clusters(clusters, tasks, names).checkpoint()
    repaired = rows.where("table_name = 'clusters'").select("id", F.col("result").alias("status"))
    return {"clusters": with_values(clusters, repaired), "tasks": without(tasks, rows.where("table_name = 'tasks'"))}


def tables_after_deletion(t: Fleet, cluster_ids: Sequence[int] | None = None) -> Tables:
    """All tables without the given clusters (default: status 'remove') and what depends on them.

    Notifications stay, but no longer refer to rows that are gone.
    """
    rows = cascade_delete(t, cluster_ids).checkpoint()
    gone = {name: rows.where((F.col("table_name") == name) & (F.col("action") == "delete")).select("id")
            for name in ("clusters", "nodes", "networks", "tasks", "ip_addrs")}
    notes = t.notifications
    for column, name in (("cluster_id", "clusters"), ("node_id", "nodes"), ("task_id", "tasks")):
        ids = gone[name].select(F.col("id").alias(column), F.lit(True).alias("_gone"))
        notes = notes.join(ids, column, "left").withColumn(column, F.when(F.col("_gone").isNull(), F.col(column))).drop("_gone")
    return {name: without(t.table(name), ids) for name, ids in gone.items()} | {
        "notifications": notes.select(*t.notifications.columns)}


def tables_after_moves(nodes: DataFrame, ip_addrs: DataFrame, networks: DataFrame, assign: DataFrame, unassign: DataFrame,
                       reset: DataFrame) -> Tables:
    """Nodes after bulk membership commands, and the addresses that reset nodes leave."""
    moved = moved_nodes(nodes, networks, assign, unassign, reset).checkpoint()
    values = moved.withColumnRenamed("node_id", "id").drop("was_reset")
    left = moved.where("was_reset").select(F.col("node_id").alias("node"))
    return {"nodes": with_values(nodes, values), "ip_addrs": ip_addrs.join(left, "node", "left_anti").select(*ip_addrs.columns)}


def finish_deployments(clusters: DataFrame, nodes: DataFrame, tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """What a successful deployment or update completes: entity, id, status and release_id.

    It counts if it is the latest of its cluster.  The cluster becomes operational, with its pending
    release after an update.  After a deployment its deploying nodes are ready and its pending
    changes are deleted.
    """
    latest = tasks.where(F.col("parent_id").isNull() & F.col("name").isin("deploy", "update")).groupBy("cluster_id").agg(
        F.max_by(F.struct("name", "status"), F.struct("timestamp", "id")).alias("task"))
    done = clusters.join(latest.where("task.status = 'ready'").select(F.col("cluster_id").alias("id"), "task.name"
                                                                      ).withColumnRenamed("name", "task"), "id")
    release = F.when(F.col("task") == "update", F.coalesce("pending_release_id", "release_id")).otherwise(F.col("release_id"))
    deployed = done.where("task = 'deploy'").select(F.col("id").alias("cluster_id"))
    row = lambda entity, status, release=F.lit(None).cast("bigint"): (
        F.lit(entity).alias("entity"), "id", F.lit(status).alias("status"), release.alias("release_id"))
    ready = nodes.where("status = 'deploying'").join(deployed, "cluster_id", "left_semi")
    return (done.select(*row("cluster", "operational", release)).unionByName(ready.select(*row("node", "ready")))
            .unionByName(changes.join(deployed, "cluster_id", "left_semi").select(*row("change", "deleted"))))


def tables_after_deployments(clusters: DataFrame, nodes: DataFrame, tasks: DataFrame, changes: DataFrame) -> Tables:
    """Clusters, nodes and pending changes after successful deployments and updates."""
    rows = finish_deployments(clusters, nodes, tasks, changes).checkpoint()
    of = lambda entity: rows.where(F.col("entity") == entity)
    released = of("cluster").join(clusters.select("id", F.col("release_id").alias("before"), "pending_release_id"), "id").select(
        "id", "status", "release_id", F.when(
            ~F.col("release_id").eqNullSafe(F.col("pending_release_id")), F.col("pending_release_id")).alias("pending_release_id"))
    return {"clusters": with_values(clusters, released),
            "nodes": with_values(nodes, of("node").select("id", "status", F.lit(100).alias("progress"))),
            "cluster_changes": without(changes, of("change"))}


def run_finish_deployments(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return finish_deployments(t.clusters, t.nodes, t.tasks, t.cluster_changes)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

FINISH_DEPLOYMENTS_SQL = """
WITH t AS (SELECT DISTINCT ON (cluster_id) cluster_id, name, status FROM tasks
           WHERE parent_id IS NULL AND name IN ('deploy', 'update')
           ORDER BY cluster_id, timestamp DESC NULLS LAST, id DESC),
done AS (SELECT c.*, t.name AS task FROM clusters c JOIN t ON t.cluster_id = c.id WHERE t.status = 'ready')
SELECT 'cluster' AS entity, id, 'operational' AS status,
       CASE WHEN task = 'update' THEN coalesce(pending_release_id, release_id) ELSE release_id END AS release_id FROM done
UNION ALL
SELECT 'node', id, 'ready', NULL FROM nodes
WHERE status = 'deploying' AND cluster_id IN (SELECT id FROM done WHERE task = 'deploy')
UNION ALL
SELECT 'change', id, 'deleted', NULL FROM cluster_changes WHERE cluster_id IN (SELECT id FROM done WHERE task = 'deploy')
"""
