"""Pending cluster changes and table schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.inventory import NODE_STATUSES
from fleetlens.sources.tables import Fleet

CHANGE_SCHEMA = "cluster_id bigint, name string, node_id bigint"


def pending_changes(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Changes the node and cluster state calls for: disks and interfaces of
    every node being added or given new roles, networks of a cluster gaining
    nodes, attributes and networks of a new cluster."""
    moving = nodes.where(F.col("cluster_id").isNotNull() & (
        F.coalesce(F.col("pending_addition"), F.lit(False)) | (F.coalesce(F.size("pending_roles"), F.lit(0)) > 0)))
    per_node = moving.select("cluster_id", F.explode(F.array(F.lit("disks"), F.lit("interfaces"))).alias("name"),
                             F.col("id").alias("node_id"))
    growing = (nodes.where(F.col("cluster_id").isNotNull() & F.coalesce(F.col("pending_addition"), F.lit(False)))
               .select("cluster_id", F.lit("networks").alias("name"), F.lit(None).cast("bigint").alias("node_id")))
    fresh = clusters.where(F.col("status") == "new").select(
        F.col("id").alias("cluster_id"), F.explode(F.array(F.lit("attributes"), F.lit("networks"))).alias("name"),
        F.lit(None).cast("bigint").alias("node_id"))
    return per_node.unionByName(growing).unionByName(fresh)


def insert_missing(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate change rows not yet present.  A node change is present when
    the same (cluster, name, node) exists; a change without node is present
    when any row of that cluster and name exists, counting node changes
    inserted by the same call."""
    cand = candidates.select("cluster_id", "name", "node_id").distinct()
    node_level = cand.where(F.col("node_id").isNotNull()).join(
        existing.where(F.col("node_id").isNotNull()).select("cluster_id", "name", "node_id"),
        ["cluster_id", "name", "node_id"], "left_anti")
    present = existing.select("cluster_id", "name").unionByName(node_level.select("cluster_id", "name")).distinct()
    cluster_level = (cand.where(F.col("node_id").isNull())
                     .join(present, ["cluster_id", "name"], "left_anti"))
    return node_level.unionByName(cluster_level)


def record_changes(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """The new change table: the existing rows plus the missing candidates."""
    return existing.select("cluster_id", "name", "node_id").unionByName(insert_missing(existing, candidates))


def evolve_nodes(nodes: DataFrame, networks: DataFrame, domain: str = "fleet.test") -> DataFrame:
    """Rewrite the node table to its next schema version: node groups
    backfilled from the cluster's lowest group, progress cast and bounded to
    0..100, statuses outside the domain reset to 'discover', and a new
    hostname column defaulting to the FQDN or 'node-<id>.<domain>'.  ``changed``
    lists the columns whose value the rewrite set."""
    default_group = (networks.where(F.col("cluster_id").isNotNull() & F.col("group_id").isNotNull())
                     .groupBy("cluster_id").agg(F.min("group_id").alias("_g")))
    n = nodes.join(default_group, "cluster_id", "left")
    group = F.coalesce(F.col("group_id"), F.when(F.col("cluster_id").isNotNull(), F.col("_g")))
    progress = F.when(F.col("progress").between(0, 100), F.col("progress").cast("int"))
    status_ok = F.coalesce(F.col("status").isin(NODE_STATUSES), F.lit(False))
    status = F.when(status_ok, F.col("status")).otherwise(F.lit("discover"))
    hostname = F.coalesce(F.col("fqdn"), F.concat(F.lit("node-"), F.col("id").cast("string"), F.lit("." + domain)))
    changed = F.filter(F.array(
        F.when(F.col("group_id").isNull() & group.isNotNull(), F.lit("group_id")),
        F.when(F.col("progress").isNotNull() & progress.isNull(), F.lit("progress")),
        F.when(~status_ok, F.lit("status")),
        F.lit("hostname")), lambda c: c.isNotNull())
    return n.select("id", "cluster_id", group.alias("group_id"), status.alias("status"), progress.alias("progress"),
                    hostname.alias("hostname"), changed.alias("changed"))


def run_insert_missing(spark: SparkSession, base: str) -> DataFrame:
    """Pending changes called for by the current tables, recorded into an empty change table."""
    t = Fleet(spark, base)
    empty = spark.createDataFrame([], CHANGE_SCHEMA)
    return insert_missing(empty, pending_changes(t.nodes, t.clusters))


def run_evolve_table(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return evolve_nodes(t.nodes, t.networks)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

INSERT_MISSING_SQL = """
WITH cand AS (
  SELECT DISTINCT cluster_id, unnest(['disks', 'interfaces']) AS name, id AS node_id FROM nodes
  WHERE cluster_id IS NOT NULL AND (coalesce(pending_addition, false) OR coalesce(len(pending_roles), 0) > 0)
  UNION SELECT DISTINCT cluster_id, 'networks', NULL FROM nodes
  WHERE cluster_id IS NOT NULL AND coalesce(pending_addition, false)
  UNION SELECT id, unnest(['attributes', 'networks']), NULL FROM clusters WHERE status = 'new')
SELECT * FROM cand WHERE node_id IS NOT NULL
UNION ALL
SELECT * FROM cand c WHERE node_id IS NULL
  AND NOT EXISTS (SELECT 1 FROM cand d WHERE d.node_id IS NOT NULL AND d.cluster_id = c.cluster_id AND d.name = c.name)
"""

EVOLVE_TABLE_SQL = """
WITH g AS (SELECT cluster_id, min(group_id) AS g FROM networks
           WHERE cluster_id IS NOT NULL AND group_id IS NOT NULL GROUP BY cluster_id)
SELECT n.id, n.cluster_id, coalesce(n.group_id, CASE WHEN n.cluster_id IS NOT NULL THEN g.g END) AS group_id,
  CASE WHEN coalesce(n.status IN ('ready', 'discover', 'provisioning', 'provisioned', 'deploying', 'error', 'removing'),
                     false) THEN n.status ELSE 'discover' END AS status,
  CASE WHEN n.progress BETWEEN 0 AND 100 THEN n.progress END AS progress,
  coalesce(n.fqdn, 'node-' || n.id || '.fleet.test') AS hostname,
  list_filter([CASE WHEN n.group_id IS NULL AND coalesce(n.group_id, CASE WHEN n.cluster_id IS NOT NULL THEN g.g END)
                         IS NOT NULL THEN 'group_id' END,
               CASE WHEN n.progress IS NOT NULL AND NOT (n.progress BETWEEN 0 AND 100) THEN 'progress' END,
               CASE WHEN NOT coalesce(n.status IN ('ready', 'discover', 'provisioning', 'provisioned', 'deploying',
                                                    'error', 'removing'), false) THEN 'status' END,
               'hostname'], lambda x: x IS NOT NULL) AS changed
FROM nodes n LEFT JOIN g ON g.cluster_id = n.cluster_id
"""
