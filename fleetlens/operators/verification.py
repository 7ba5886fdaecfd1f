"""Network verification: expected against observed VLANs, multicast peers and DHCP servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.docs import network_meta
from fleetlens.session import ensure_checkpoint_dir
from fleetlens.sources.tables import Fleet

MASTER_MAC = "02:00:00:00:00:01"
#: Rows of a cluster that are packed together; see ``silent_rows``.
PART_ROWS = 512


def last_reply(rpc_messages: DataFrame, method: str) -> DataFrame:
    """The last reply of a method per task UUID by (ts, seq)."""
    return (rpc_messages.where(F.col("method") == method).groupBy("task_uuid")
            .agg(F.max_by("nodes", F.struct("ts", "seq")).alias("nodes")))


def expected_vlans(nodes: DataFrame, networks: DataFrame) -> DataFrame:
    """(cluster_id, node_id, iface, tags) expected on every ether NIC: the VLAN
    of each assigned network (0 untagged), the whole tenant range for
    'private', and a bond's networks on each of its members."""
    ifs = F.coalesce("interfaces", F.array())
    per_entry = F.transform(F.filter(ifs, lambda e: e["type"] == "ether"), lambda e: F.struct(
        e["name"].alias("iface"),
        F.concat(F.coalesce(e["assigned_networks"], F.array().cast("array<bigint>")),
                 F.flatten(F.transform(F.filter(ifs, lambda b: b["id"] == e["parent_id"]),
                                       lambda b: F.coalesce(b["assigned_networks"],
                                                            F.array().cast("array<bigint>"))))).alias("nets")))
    entries = (nodes.where(F.col("group_id").isNotNull() & F.col("cluster_id").isNotNull())
               .select("cluster_id", F.col("id").alias("node_id"), F.explode(per_entry).alias("e"))
               .select("cluster_id", "node_id", F.col("e.iface").alias("iface"),
                       F.explode_outer(F.array_distinct("e.nets")).alias("network_id")))
    rng = network_meta(F.col("meta")).vlan_range
    nets = networks.select(F.col("id").alias("network_id"), F.when(
        (F.col("name") == "private") & (F.size(rng) >= 2),
        F.sequence(F.element_at(rng, 1), F.element_at(rng, 2)))
        .otherwise(F.array(F.coalesce("vlan_start", F.lit(0)))).alias("tags"))
    return (entries.join(nets, "network_id", "left")
            .groupBy("cluster_id", "node_id", "iface")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(
                F.coalesce("tags", F.array().cast("array<int>")))))).alias("tags")))


def replies_by_node(rpc_messages: DataFrame, tasks: DataFrame, method: str) -> tuple[DataFrame, DataFrame]:
    """The checks that got a last reply, as (task_uuid, cluster_id), and the entries of these
    replies with the node ids they name: (task_uuid, cluster_id, node_id, n)."""
    task_cluster = tasks.select(F.col("uuid").alias("task_uuid"), "cluster_id").dropDuplicates(["task_uuid"])
    reply = last_reply(rpc_messages, method).join(task_cluster, "task_uuid")
    node_id = F.col("n.uid").try_cast("bigint")
    entries = (reply.select("task_uuid", "cluster_id", F.explode("nodes").alias("n"))
               .where(node_id.cast("string") == F.col("n.uid")).withColumn("node_id", node_id))
    return reply.select("task_uuid", "cluster_id"), entries


def silent_rows(checks: DataFrame, entries: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (cluster_id, node_id, ...) of the nodes that their cluster's checks got no entry from.

    A large cluster has many nodes and many checks.  Their pairs are made last and never
    shuffled: a cluster's rows stay packed in parts, and each check meets each part once.
    """
    parts = rows.groupBy("cluster_id").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("node_id"), "parts").alias("part")
    packed = (rows.join(parts, "cluster_id").groupBy("cluster_id", part)
              .agg(F.collect_list(F.struct(*(c for c in rows.columns if c != "cluster_id"))).alias("rows")))
    heard = (entries.select("task_uuid", "cluster_id", "node_id").join(parts, "cluster_id")
             .groupBy("task_uuid", "cluster_id", part).agg(F.collect_set("node_id").alias("heard")))
    asked = (checks.join(parts, "cluster_id")
             .select("task_uuid", "cluster_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
             .join(heard, ["task_uuid", "cluster_id", "part"], "left"))
    # a merge join deals the pairs out by part, also where the packed rows would fit a broadcast
    return (asked.join(packed.hint("merge"), ["cluster_id", "part"]).select("task_uuid", "heard", F.inline("rows"))
            .where(F.col("heard").isNull() | ~F.array_contains("heard", F.col("node_id"))).drop("heard"))


def reconcile_vlans(rpc_messages: DataFrame, tasks: DataFrame, nodes: DataFrame, networks: DataFrame) -> DataFrame:
    """VLANs each node should have seen on each NIC but did not, per verification."""
    ensure_checkpoint_dir(nodes.sparkSession)
    exp = expected_vlans(nodes, networks).checkpoint()
    checks, entries = replies_by_node(rpc_messages, tasks, "verify_networks_resp")
    silent = silent_rows(checks, entries, exp.where(F.size("tags") > 0)).withColumnRenamed("tags", "absent")
    # a check is complete if it got an entry from every expected node; then its rows are no more than its entries
    expected = exp.select("cluster_id", "node_id").distinct()
    answered = entries.select("task_uuid", "cluster_id", "node_id").distinct().join(expected, ["cluster_id", "node_id"])
    complete = (answered.groupBy("task_uuid", "cluster_id").count()
                .join(expected.groupBy("cluster_id").count(), ["cluster_id", "count"]).select("task_uuid"))
    observed = (entries.select("task_uuid", "node_id", F.explode("n.networks").alias("x"))
                .groupBy("task_uuid", "node_id", F.col("x.iface").alias("iface"))
                .agg(F.array_distinct(F.flatten(F.collect_list(F.coalesce("x.vlans", F.array().cast("array<int>")))))
                     .alias("seen")))
    unseen = (answered.join(complete, "task_uuid", "left_semi").join(exp, ["cluster_id", "node_id"])
              .join(observed, ["task_uuid", "node_id", "iface"], "left")
              .select("task_uuid", "node_id", "iface",
                      F.array_sort(F.array_except("tags", F.coalesce("seen", F.array().cast("array<int>"))))
                      .alias("absent")))
    return silent.unionByName(unseen.where(F.size("absent") > 0))


def reconcile_peers(rpc_messages: DataFrame, tasks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Silent nodes, and per responder the responding peers it did not hear.
    The responder list of a reply is collected once per task (it is the size
    of one reply message) and compared with each responder's own peer list,
    so only missing pairs are produced."""
    checks, entries = replies_by_node(rpc_messages, tasks, "multicast_verification_resp")
    members = nodes.where(F.col("cluster_id").isNotNull()).select("cluster_id", F.col("id").alias("node_id"))
    resp = (entries.join(members, ["cluster_id", "node_id"])
            .groupBy("task_uuid", "node_id", F.col("n.uid").alias("uid"))
            .agg(F.array_distinct(F.flatten(F.collect_list(F.coalesce("n.peers", F.array().cast("array<string>")))))
                 .alias("peers")))
    silent = silent_rows(checks, entries, members).select(
        "task_uuid", "node_id", F.lit("silent").alias("kind"), F.lit(None).cast("bigint").alias("peer_id"))
    group = resp.groupBy("task_uuid").agg(F.collect_list("uid").alias("all_uids"))
    missing = (resp.join(group, "task_uuid")
               .select("task_uuid", "node_id", F.explode(F.array_except(
                   F.array_except("all_uids", F.array("uid")), "peers")).alias("peer"))
               .select("task_uuid", "node_id", F.lit("missing_peer").alias("kind"),
                       F.col("peer").cast("bigint").alias("peer_id")))
    return silent.unionByName(missing)


def rogue_servers(rpc_messages: DataFrame, nodes: DataFrame, master_mac: str = MASTER_MAC) -> DataFrame:
    """DHCP offers seen by known, ready nodes from a server other than the master."""
    ready = nodes.where(F.col("status") == "ready").select(F.col("id").alias("node_id"),
                                                           F.col("id").cast("string").alias("uid"))
    entries = (rpc_messages.where(F.col("method") == "check_dhcp_resp")
               .select("task_uuid", F.explode("nodes").alias("n"))
               .where(F.col("n.status") == "ready")
               .select("task_uuid", F.col("n.uid").alias("uid"), F.explode("n.dhcp").alias("d")))
    return (entries.join(ready, "uid")
            .where(F.coalesce(F.lower("d.mac") != F.lit(master_mac.lower()), F.lit(True)))
            .select("task_uuid", "node_id", F.lower("d.mac").alias("mac"), F.col("d.server_id").alias("server_id"),
                    F.col("d.yiaddr").alias("yiaddr"), F.col("d.iface").alias("iface"))
            .distinct())


def network_verification(tasks: DataFrame, rpc_messages: DataFrame, nodes: DataFrame,
                         networks: DataFrame) -> DataFrame:
    """Outcome of every network check task from its subtasks' reconciliations."""
    checks = tasks.where(F.col("name") == "check_networks").select(F.col("id").alias("task_id"))
    subs = tasks.where(F.col("name").isin("verify_networks", "multicast_verification", "check_dhcp")).select(
        F.col("parent_id").alias("task_id"), F.col("uuid").alias("task_uuid"), "name")

    def count_rows(df: DataFrame, name: str, alias: str) -> DataFrame:
        # counted where they arise: only one number per check moves, not its rows
        return (subs.where(F.col("name") == name).join(df.groupBy("task_uuid").count(), "task_uuid")
                .groupBy("task_id").agg(F.sum("count").alias(alias)))

    vl = count_rows(reconcile_vlans(rpc_messages, tasks, nodes, networks), "verify_networks", "absent_rows")
    pr = count_rows(reconcile_peers(rpc_messages, tasks, nodes), "multicast_verification", "peer_rows")
    rg = count_rows(rogue_servers(rpc_messages, nodes), "check_dhcp", "rogue_rows")
    answered = rpc_messages.select("task_uuid").distinct()
    un = (subs.join(answered, "task_uuid", "left_anti").groupBy("task_id")
          .agg(F.count(F.lit(1)).alias("unanswered")))
    out = checks
    for part in (vl, pr, rg, un):
        out = out.join(part, "task_id", "left")
    cols = ["absent_rows", "peer_rows", "rogue_rows", "unanswered"]
    out = out.select("task_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols))
    bad = F.greatest(*[F.col(c) for c in cols]) > 0
    return out.withColumn("status", F.when(bad, F.lit("error")).otherwise(F.lit("ready")))


def run_reconcile_vlans(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return reconcile_vlans(t.rpc_messages, t.tasks, t.nodes, t.networks)


def run_reconcile_peers(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return reconcile_peers(t.rpc_messages, t.tasks, t.nodes)


def run_rogue_servers(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return rogue_servers(t.rpc_messages, t.nodes)


def run_network_verification(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return network_verification(t.tasks, t.rpc_messages, t.nodes, t.networks)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

ROGUE_SERVERS_SQL = """
WITH e AS (SELECT task_uuid, unnest(nodes) AS n FROM rpc_messages WHERE method = 'check_dhcp_resp'),
d AS (SELECT task_uuid, n.uid AS uid, unnest(n.dhcp) AS d FROM e WHERE n.status = 'ready')
SELECT DISTINCT d.task_uuid, x.id AS node_id, lower(d.d.mac) AS mac, d.d.server_id, d.d.yiaddr, d.d.iface
FROM d JOIN nodes x ON CAST(x.id AS VARCHAR) = d.uid AND x.status = 'ready'
WHERE coalesce(lower(d.d.mac) <> '02:00:00:00:00:01', true)
"""

_DUCK_LAST_REPLY = """
last_{m} AS (SELECT task_uuid, arg_max(nodes, (ts, seq)) AS nodes FROM rpc_messages WHERE method = '{m}'
             GROUP BY task_uuid)
"""

RECONCILE_VLANS_SQL = "WITH " + _DUCK_LAST_REPLY.format(m="verify_networks_resp") + """,
tc AS (SELECT uuid AS task_uuid, any_value(cluster_id) AS cluster_id FROM tasks GROUP BY uuid),
ent AS (SELECT n.cluster_id, n.id AS node_id, e.i.name AS iface,
               list_distinct(list_concat(coalesce(e.i.assigned_networks, []),
                 flatten([coalesce(b.assigned_networks, []) FOR b IN n.interfaces IF b.id = e.i.parent_id]))) AS nets
        FROM nodes n, unnest(n.interfaces) AS e(i)
        WHERE n.group_id IS NOT NULL AND n.cluster_id IS NOT NULL AND e.i.type = 'ether'),
tags AS (SELECT ent.cluster_id, ent.node_id, ent.iface,
                list_sort(list_distinct(flatten(list(coalesce(
                  CASE WHEN w.name = 'private' AND json_array_length(w.meta, '$.vlan_range') >= 2
                       THEN range(CAST(json_extract(w.meta, '$.vlan_range[0]') AS INTEGER),
                                  CAST(json_extract(w.meta, '$.vlan_range[1]') AS INTEGER) + 1)
                       WHEN w.id IS NOT NULL THEN [coalesce(w.vlan_start, 0)] END, []))))) AS tags
         FROM ent LEFT JOIN (SELECT node_id, iface, unnest(nets) AS nid FROM ent) x
              ON x.node_id = ent.node_id AND x.iface = ent.iface
         LEFT JOIN networks w ON w.id = x.nid
         GROUP BY ent.cluster_id, ent.node_id, ent.iface),
exp AS (SELECT l.task_uuid, t.node_id, t.iface, t.tags FROM last_verify_networks_resp l
        JOIN tc USING (task_uuid) JOIN tags t ON t.cluster_id = tc.cluster_id),
seen AS (SELECT l.task_uuid, x.n.uid AS uid, x.n.networks AS nets FROM last_verify_networks_resp l, unnest(l.nodes) AS x(n)),
obs AS (SELECT task_uuid, uid, y.k.iface AS iface, list_distinct(flatten(list(coalesce(y.k.vlans, [])))) AS vl
        FROM seen, unnest(seen.nets) AS y(k) GROUP BY ALL),
absent AS (SELECT DISTINCT e.task_uuid, e.node_id FROM exp e
           WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.task_uuid = e.task_uuid AND s.uid = CAST(e.node_id AS VARCHAR)))
SELECT e.task_uuid, e.node_id, e.iface, e.tags AS absent FROM exp e JOIN absent a USING (task_uuid, node_id)
WHERE len(e.tags) > 0
UNION ALL
SELECT e.task_uuid, e.node_id, e.iface, list_sort(list_filter(e.tags, lambda x: NOT list_contains(coalesce(o.vl, []), x)))
FROM exp e LEFT JOIN obs o ON o.task_uuid = e.task_uuid AND o.uid = CAST(e.node_id AS VARCHAR) AND o.iface = e.iface
WHERE e.task_uuid NOT IN (SELECT task_uuid FROM absent)
  AND len(list_filter(e.tags, lambda x: NOT list_contains(coalesce(o.vl, []), x))) > 0
"""

RECONCILE_PEERS_SQL = "WITH " + _DUCK_LAST_REPLY.format(m="multicast_verification_resp") + """,
tc AS (SELECT uuid AS task_uuid, any_value(cluster_id) AS cluster_id FROM tasks GROUP BY uuid),
exp AS (SELECT l.task_uuid, n.id AS node_id FROM last_multicast_verification_resp l JOIN tc USING (task_uuid)
        JOIN nodes n ON n.cluster_id = tc.cluster_id),
ent AS (SELECT l.task_uuid, x.n.uid AS uid, coalesce(x.n.peers, []) AS peers
        FROM last_multicast_verification_resp l, unnest(l.nodes) AS x(n)),
resp AS (SELECT e.task_uuid, e.node_id, list_distinct(flatten(list(t.peers))) AS peers
         FROM exp e JOIN ent t ON t.task_uuid = e.task_uuid AND t.uid = CAST(e.node_id AS VARCHAR) GROUP BY ALL)
SELECT e.task_uuid, e.node_id, 'silent' AS kind, NULL AS peer_id FROM exp e
WHERE NOT EXISTS (SELECT 1 FROM resp r WHERE r.task_uuid = e.task_uuid AND r.node_id = e.node_id)
UNION ALL
SELECT a.task_uuid, a.node_id, 'missing_peer', b.node_id FROM resp a JOIN resp b
  ON a.task_uuid = b.task_uuid AND a.node_id <> b.node_id
WHERE NOT list_contains(a.peers, CAST(b.node_id AS VARCHAR))
"""

NETWORK_VERIFICATION_SQL = """
WITH subs AS (SELECT parent_id AS task_id, uuid AS task_uuid, name FROM tasks
              WHERE name IN ('verify_networks', 'multicast_verification', 'check_dhcp')),
v AS (SELECT s.task_id, count(*) AS k FROM subs s JOIN (""" + RECONCILE_VLANS_SQL + """) x USING (task_uuid)
      WHERE s.name = 'verify_networks' GROUP BY s.task_id),
p AS (SELECT s.task_id, count(*) AS k FROM subs s JOIN (""" + RECONCILE_PEERS_SQL + """) x USING (task_uuid)
      WHERE s.name = 'multicast_verification' GROUP BY s.task_id),
g AS (SELECT s.task_id, count(*) AS k FROM subs s JOIN (""" + ROGUE_SERVERS_SQL + """) x USING (task_uuid)
      WHERE s.name = 'check_dhcp' GROUP BY s.task_id),
u AS (SELECT task_id, count(*) AS k FROM subs WHERE task_uuid NOT IN (SELECT task_uuid FROM rpc_messages)
      GROUP BY task_id)
SELECT c.id AS task_id, CAST(coalesce(v.k, 0) AS BIGINT), CAST(coalesce(p.k, 0) AS BIGINT),
       CAST(coalesce(g.k, 0) AS BIGINT), CAST(coalesce(u.k, 0) AS BIGINT),
       CASE WHEN greatest(coalesce(v.k, 0), coalesce(p.k, 0), coalesce(g.k, 0), coalesce(u.k, 0)) > 0
            THEN 'error' ELSE 'ready' END
FROM tasks c LEFT JOIN v ON v.task_id = c.id LEFT JOIN p ON p.task_id = c.id LEFT JOIN g ON g.task_id = c.id
LEFT JOIN u ON u.task_id = c.id WHERE c.name = 'check_networks'
"""


def check_task_updates(tasks: DataFrame, rpc_messages: DataFrame, nodes: DataFrame, networks: DataFrame) -> DataFrame:
    """New version of the task table: every network check task gets the
    status of ``network_verification`` and a message counting its findings."""
    outcome = network_verification(tasks, rpc_messages, nodes, networks)
    message = F.when(F.col("_st") == "ready", F.lit(None).cast("string")).otherwise(F.format_string(
        "%d VLAN gaps, %d missing peers, %d rogue DHCP offers, %d unanswered checks",
        "absent_rows", "peer_rows", "rogue_rows", "unanswered"))
    upd = outcome.select(F.col("task_id").alias("id"), F.col("status").alias("_st"), "absent_rows", "peer_rows",
                         "rogue_rows", "unanswered").withColumn("_msg", message)
    return (tasks.join(upd, "id", "left")
            .withColumn("status", F.coalesce("_st", "status"))
            .withColumn("progress", F.when(F.col("_st").isNotNull(), F.lit(100)).otherwise(F.col("progress")))
            .withColumn("message", F.when(F.col("_st").isNotNull(), F.col("_msg")).otherwise(F.col("message")))
            .select(*tasks.columns))
