"""Questions about the deployment task graphs of all clusters at once.

Each cluster's ``deployment_tasks`` array becomes edge rows keyed by
cluster_id; reachability is a semi-naive frontier iteration over those edges,
with every step's table checkpointed so that the lineage stays short.  All joins
are merge joins: sizes are estimated from the compressed input, so the planner would
broadcast whole edge tables through the driver in every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir
from fleetlens.sources.tables import Fleet


def dependency_edges(clusters: DataFrame) -> DataFrame:
    """Directed edges of every cluster's task graph: requires and tasks point
    in; required_for, groups and stage point out."""
    t = clusters.select(F.col("id").alias("cluster_id"), F.explode("deployment_tasks").alias("t"))
    me = F.col("t.id")
    out_edges = F.concat(F.coalesce("t.required_for", F.array()), F.coalesce("t.groups", F.array()),
                         F.when(F.col("t.stage").isNotNull(), F.array("t.stage")).otherwise(F.array()))
    in_edges = F.concat(F.coalesce("t.requires", F.array()), F.coalesce("t.tasks", F.array()))
    pairs = F.concat(F.transform(out_edges, lambda x: F.struct(me.alias("src"), x.alias("dst"))),
                     F.transform(in_edges, lambda x: F.struct(x.alias("src"), me.alias("dst"))))
    return (t.select("cluster_id", F.inline(pairs))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())


def vertices(edges: DataFrame) -> DataFrame:
    return (edges.select("cluster_id", F.col("src").alias("vertex"))
            .unionByName(edges.select("cluster_id", F.col("dst").alias("vertex"))).distinct())


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (cluster_id, src, dst) with a path of one or more edges."""
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select("cluster_id", "src", "dst").distinct().checkpoint(eager=True)
    nxt_edge = e.select("cluster_id", F.col("src").alias("mid"), "dst")
    reach = e
    delta = e
    while True:
        step = (delta.withColumnRenamed("dst", "mid")
                .join(nxt_edge.hint("merge"), ["cluster_id", "mid"])
                .select("cluster_id", "src", "dst").distinct())
        delta = step.join(reach.hint("merge"), ["cluster_id", "src", "dst"], "left_anti").checkpoint(eager=True)
        if delta.isEmpty():
            break
        reach = reach.unionByName(delta).checkpoint(eager=True)
    return reach


def peeled(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Levels of the vertices that no cycle leads to, and the edges that are left.

    Each pass takes away the vertices without incoming edges.  The number of the pass
    is the length of the longest path to them.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    key = ["cluster_id", "vertex"]
    edges, left, levels = edges.checkpoint(eager=True), vertices(edges).checkpoint(eager=True), []
    while True:
        targets = edges.select("cluster_id", F.col("dst").alias("vertex")).distinct()
        free = left.join(targets.hint("merge"), key, "left_anti").checkpoint(eager=True)
        levels.append(free.withColumn("level", F.lit(len(levels))))
        if free.isEmpty():
            break
        left = left.join(free.hint("merge"), key, "left_anti").checkpoint(eager=True)
        edges = edges.join(free.withColumnRenamed("vertex", "src").hint("merge"), ["cluster_id", "src"],
                           "left_anti").checkpoint(eager=True)
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found, edges


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select("cluster_id", F.col("dst").alias("src"), F.col("src").alias("dst"))


def graph_cycles(clusters: DataFrame) -> DataFrame:
    """Vertices that can reach themselves by one or more edges.

    Only what lies between cycles is left after peeling from both ends, and only
    there are paths followed.
    """
    core = _reversed(peeled(_reversed(peeled(dependency_edges(clusters))[1]))[1])
    closure = transitive_closure(core)
    return closure.where(F.col("src") == F.col("dst")).select("cluster_id", F.col("src").alias("vertex"))


def reached(edges: DataFrame, start: str) -> DataFrame:
    """The vertex ``start`` of every cluster that has it, and all vertices it leads to."""
    ensure_checkpoint_dir(edges.sparkSession)
    key = ["cluster_id", "vertex"]
    seen = frontier = vertices(edges).where(F.col("vertex") == start).checkpoint(eager=True)
    while not frontier.isEmpty():
        frontier = (frontier.withColumnRenamed("vertex", "src").join(edges.hint("merge"), ["cluster_id", "src"])
                    .select("cluster_id", F.col("dst").alias("vertex")).distinct()
                    .join(seen.hint("merge"), key, "left_anti").checkpoint(eager=True))
        seen = seen.unionByName(frontier).checkpoint(eager=True)
    return seen


def reachability(clusters: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Descendants of start (inclusive) that are also ancestors of end (inclusive)."""
    ensure_checkpoint_dir(clusters.sparkSession)
    edges = dependency_edges(clusters).checkpoint(eager=True)
    after = vertices(edges) if start is None else reached(edges, start)
    before = vertices(edges) if end is None else reached(_reversed(edges), end)
    return after.join(before.hint("merge"), ["cluster_id", "vertex"])


def dependency_levels(clusters: DataFrame) -> DataFrame:
    """Longest-path depth of every vertex; null on or downstream of a cycle."""
    edges = dependency_edges(clusters)
    levels = peeled(edges)[0]
    return vertices(edges).join(levels.hint("merge"), ["cluster_id", "vertex"], "left").select(
        "cluster_id", "vertex", F.col("level").cast("int"))


def run_dependency_edges(spark: SparkSession, base: str) -> DataFrame:
    return dependency_edges(Fleet(spark, base).clusters)


def run_graph_cycles(spark: SparkSession, base: str) -> DataFrame:
    return graph_cycles(Fleet(spark, base).clusters)


def run_reachability(spark: SparkSession, base: str) -> DataFrame:
    return reachability(Fleet(spark, base).clusters, "config-data", "deploy_end")


def run_dependency_levels(spark: SparkSession, base: str) -> DataFrame:
    return dependency_levels(Fleet(spark, base).clusters)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

DEPENDENCY_EDGES_SQL = """
WITH t AS (SELECT id AS cluster_id, unnest(deployment_tasks) AS t FROM clusters),
e AS (
  SELECT cluster_id, t.id AS src, unnest(list_concat(coalesce(t.required_for, []), coalesce(t.groups, []),
         CASE WHEN t.stage IS NOT NULL THEN [t.stage] ELSE [] END)) AS dst FROM t
  UNION ALL
  SELECT cluster_id, unnest(list_concat(coalesce(t.requires, []), coalesce(t.tasks, []))) AS src, t.id AS dst FROM t)
SELECT DISTINCT cluster_id, src, dst FROM e WHERE src IS NOT NULL AND dst IS NOT NULL
"""

GRAPH_CYCLES_SQL = """
WITH RECURSIVE e AS (""" + DEPENDENCY_EDGES_SQL + """),
r(cluster_id, src, dst) AS (
  SELECT cluster_id, src, dst FROM e
  UNION
  SELECT r.cluster_id, r.src, e.dst FROM r JOIN e ON e.cluster_id = r.cluster_id AND e.src = r.dst)
SELECT DISTINCT cluster_id, src AS vertex FROM r WHERE src = dst
"""

REACHABILITY_SQL = """
WITH RECURSIVE e AS (""" + DEPENDENCY_EDGES_SQL + """),
r(cluster_id, src, dst) AS (
  SELECT cluster_id, src, dst FROM e
  UNION
  SELECT r.cluster_id, r.src, e.dst FROM r JOIN e ON e.cluster_id = r.cluster_id AND e.src = r.dst),
v AS (SELECT DISTINCT cluster_id, src AS vertex FROM e UNION SELECT DISTINCT cluster_id, dst FROM e),
fwd AS (SELECT cluster_id, dst AS vertex FROM r WHERE src = 'config-data'
        UNION SELECT cluster_id, vertex FROM v WHERE vertex = 'config-data'),
bwd AS (SELECT cluster_id, src AS vertex FROM r WHERE dst = 'deploy_end'
        UNION SELECT cluster_id, vertex FROM v WHERE vertex = 'deploy_end')
SELECT DISTINCT f.cluster_id, f.vertex FROM fwd f JOIN bwd b USING (cluster_id, vertex)
"""

DEPENDENCY_LEVELS_SQL = """
WITH RECURSIVE e AS (""" + DEPENDENCY_EDGES_SQL + """),
r(cluster_id, src, dst) AS (
  SELECT cluster_id, src, dst FROM e
  UNION
  SELECT r.cluster_id, r.src, e.dst FROM r JOIN e ON e.cluster_id = r.cluster_id AND e.src = r.dst),
v AS (SELECT DISTINCT cluster_id, src AS vertex FROM e UNION SELECT DISTINCT cluster_id, dst FROM e),
cyc AS (SELECT DISTINCT cluster_id, src AS vertex FROM r WHERE src = dst),
taint AS (SELECT * FROM cyc UNION SELECT r.cluster_id, r.dst FROM r JOIN cyc ON cyc.cluster_id = r.cluster_id
                                                                           AND cyc.vertex = r.src),
clean AS (SELECT * FROM v EXCEPT SELECT * FROM taint),
dag AS (SELECT e.* FROM e JOIN clean a ON a.cluster_id = e.cluster_id AND a.vertex = e.src
        JOIN clean b ON b.cluster_id = e.cluster_id AND b.vertex = e.dst),
lv(cluster_id, vertex, level) AS (
  SELECT cluster_id, vertex, 0 FROM clean
  UNION
  SELECT d.cluster_id, d.dst, lv.level + 1 FROM lv JOIN dag d ON d.cluster_id = lv.cluster_id AND d.src = lv.vertex)
SELECT cluster_id, vertex, CAST(max(level) AS INTEGER) AS level FROM lv GROUP BY cluster_id, vertex
UNION ALL SELECT cluster_id, vertex, NULL FROM taint
"""
