"""Agent reports against the node table: identity, changes, liveness, NIC sync.

The batch forms here are the reference results of the streaming jobs in
``fleetlens.streaming``.  Per-node ordering uses ``previous_in_key`` with an
hourly bucket, so a node or MAC sending a large share of all reports does not
end up in a single task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fleetlens.functions.net import CIDR_RE, cidr_bounds, ipv4_to_long
from fleetlens.operators.network import DUCK_IPV4_SQL
from fleetlens.functions.ordering import previous_in_key
from fleetlens.session import ensure_checkpoint_dir
from fleetlens.sources.reports import INGEST_REPORTS_SQL, ingest_reports
from fleetlens.sources.tables import Fleet

def _hour():
    return F.date_trunc("hour", F.col("ts"))


def resolve_identity(reports: DataFrame, nodes: DataFrame) -> DataFrame:
    """Match each report to a node by IP, then power IP, then any MAC; else new."""
    ensure_checkpoint_dir(reports.sparkSession)
    r = reports.select("req_id", F.col("ip").alias("rip"), F.array_distinct(F.concat(
        F.array("mac"), F.transform(F.coalesce("interfaces", F.array()), lambda i: i["mac"]))).alias("macs")).checkpoint()

    def lowest(key: Column) -> DataFrame:
        """The only node that can win by a key that many may share."""
        return nodes.groupBy(key.alias("key")).agg(F.min("id").alias("node_id"))

    by_ip = r.join(lowest(F.col("ip")), F.col("rip") == F.col("key")).select("req_id", F.lit(1).alias("p"), "node_id")
    by_pip = r.join(lowest(F.col("power_ip")), F.col("rip") == F.col("key")).select("req_id", F.lit(2).alias("p"), "node_id")
    by_mac = (r.select("req_id", F.explode("macs").alias("key")).join(lowest(F.lower("mac")), "key")
              .select("req_id", F.lit(3).alias("p"), "node_id"))
    best = (by_ip.unionByName(by_pip).unionByName(by_mac).groupBy("req_id")
            .agg(F.min(F.struct("p", "node_id")).alias("b")))
    how = F.when(F.col("b.p") == 1, "ip").when(F.col("b.p") == 2, "power_ip").when(F.col("b.p") == 3, "mac").otherwise("new")
    return (r.select("req_id").join(best, "req_id", "left")
            .select("req_id", F.col("b.node_id").alias("node_id"), how.alias("matched_by")))


def admin_reports(reports: DataFrame, networks: DataFrame) -> DataFrame:
    """Reports whose IP lies in the CIDR of the global admin network (the
    lowest-id 'admin' row without cluster; its bounds are scalar subqueries)."""
    lo, hi, _ = cidr_bounds(F.col("cidr"))
    admin = (networks.where((F.col("name") == "admin") & F.col("cluster_id").isNull())
             .select("id", lo.alias("_lo"), hi.alias("_hi")))
    a_lo = admin.select(F.min_by("_lo", "id")).scalar()
    a_hi = admin.select(F.min_by("_hi", "id")).scalar()
    ip = ipv4_to_long(F.col("ip"))
    return reports.where((ip >= a_lo) & (ip <= a_hi))


def changed_reports(reports: DataFrame, nodes: DataFrame, networks: DataFrame) -> DataFrame:
    """Per MAC, the reports that change the stored state and the final state.

    A report is accepted when its checksum is null or differs from the state's.
    The state's checksum before a report always equals the previous report's
    checksum (accepted reports set it; rejected ones equal it), so acceptance
    needs only the previous row.  The final status follows from the last
    accepted non-discover report and whether a discover report came after it.
    """
    start = (nodes.groupBy(F.lower("mac").alias("mac"))
             .agg(F.min_by(F.struct(F.col("status").alias("s0"), F.col("agent_checksum").alias("c0")), "id").alias("s"))
             .select("mac", "s.s0", "s.c0"))
    r = admin_reports(reports, networks)
    r = previous_in_key(r, ["mac"], ["ts", "req_id"], _hour(), ["agent_checksum"])
    r = r.join(start, "mac", "left").checkpoint(eager=True)
    prev_c = F.when(F.col("_has_prev"), F.col("prev_agent_checksum")).otherwise(F.col("c0"))
    acc = F.col("agent_checksum").isNull() | ~F.col("agent_checksum").eqNullSafe(prev_c)
    r = r.withColumn("_acc", acc)
    order = F.struct("ts", "req_id")
    is_discover = F.coalesce(F.col("status") == "discover", F.lit(False))
    a = r.where("_acc")
    agg_acc = a.groupBy("mac").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.max_by("req_id", order).alias("last_req_id"),
        F.max_by("agent_checksum", order).alias("_c"),
        F.max_by(F.struct("status"), F.when(~is_discover, order)).alias("_n"),
        F.max(F.when(is_discover, order)).alias("_d_last"),
        F.max(F.when(~is_discover, order)).alias("_n_last"),
        F.max_by("interfaces", F.when(F.size("interfaces") > 0, order)).alias("_if"))
    macs = r.groupBy("mac").agg(F.first("s0").alias("s0"), F.first("c0").alias("c0"))
    j = macs.join(agg_acc, "mac", "left")
    base = F.when(F.col("_n_last").isNotNull(), F.col("_n.status")).otherwise(F.col("s0"))
    discover_after = F.col("_d_last").isNotNull() & (F.col("_n_last").isNull() | (F.col("_d_last") > F.col("_n_last")))
    status = F.when(discover_after & ~F.coalesce(base.isin("provisioning", "error"), F.lit(False)),
                    F.lit("discover")).otherwise(base)
    return j.select("mac", F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"), "last_req_id",
                    status.alias("status"),
                    F.when(F.col("accepted").isNotNull(), F.col("_c")).otherwise(F.col("c0")).alias("agent_checksum"),
                    F.col("_if").alias("interfaces"))


def liveness(reports: DataFrame, nodes: DataFrame, timeout: int = 180, as_of=None) -> DataFrame:
    """Online/offline transitions of every node from its heartbeats."""
    n = nodes.select(F.col("id").alias("node_id"), F.lower("mac").alias("mac"), "online", "status")
    hb = reports.select("req_id", "ts", "mac").join(n, "mac")
    hb = previous_in_key(hb, ["node_id"], ["ts", "req_id"], _hour(), ["ts"]).checkpoint(eager=True)
    tmo = F.expr(f"INTERVAL {int(timeout)} SECONDS")
    gap_us = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("ts"))
    prov = F.coalesce(F.col("status") == "provisioning", F.lit(False))
    first_online = hb.where(~F.col("_has_prev") & (F.col("online") == F.lit(False))).select(
        "node_id", "ts", F.lit(True).alias("online"))
    gaps = hb.where(F.col("_has_prev") & (gap_us > F.lit(timeout * 1_000_000)) & ~prov)
    went_off = gaps.select("node_id", (F.col("prev_ts") + tmo).alias("ts"), F.lit(False).alias("online"))
    came_back = gaps.select("node_id", "ts", F.lit(True).alias("online"))
    last = hb.groupBy("node_id").agg(F.max("ts").alias("ts"), F.first("status").alias("status"))
    end = (F.lit(as_of).cast("timestamp_ntz") if as_of is not None
           else hb.select(F.max("ts")).scalar())
    final_off = (last.where((F.timestamp_diff("MICROSECOND", F.col("ts"), end) > F.lit(timeout * 1_000_000))
                            & ~F.coalesce(F.col("status") == "provisioning", F.lit(False)))
                 .select("node_id", (F.col("ts") + tmo).alias("ts"), F.lit(False).alias("online")))
    return first_online.unionByName(went_off).unionByName(came_back).unionByName(final_off).distinct()


def mac_drift(nodes: DataFrame, changed: DataFrame) -> DataFrame:
    """Per node, NIC MACs stored but no longer reported, reported but not stored, or both."""
    rep = (changed.where(F.col("interfaces").isNotNull())
           .select("mac", F.array_distinct(F.transform("interfaces", lambda i: F.lower(i["mac"]))).alias("rep")))
    n = nodes.select(F.col("id").alias("node_id"), F.lower("mac").alias("mac"),
                     F.array_distinct(F.filter(F.transform(F.coalesce("interfaces", F.array()),
                                                           lambda i: F.lower(i["mac"])),
                                               lambda m: m.isNotNull())).alias("sto"))
    j = n.join(rep, "mac")
    rows = F.concat(
        F.transform(F.array_intersect("sto", "rep"), lambda m: F.struct(m.alias("mac"), F.lit("both").alias("side"))),
        F.transform(F.array_except("sto", "rep"), lambda m: F.struct(m.alias("mac"), F.lit("stored_only").alias("side"))),
        F.transform(F.array_except("rep", "sto"), lambda m: F.struct(m.alias("mac"),
                                                                     F.lit("reported_only").alias("side"))))
    return j.select("node_id", F.inline(rows)).where(F.col("mac").isNotNull())


_SYNC_SCHEMA = ArrayType(StructType([StructField("name", StringType()), StructField("action", StringType()),
                                     StructField("interface_id", LongType())]))


@pandas_udf(_SYNC_SCHEMA)
def _sync_plan(reported: pd.Series, stored: pd.Series, node_ip: pd.Series) -> pd.Series:
    """Per node: match reported NICs to stored ether entries by MAC, then by
    name, each stored entry used once (lowest id first)."""
    out = []
    for rep, sto, ip in zip(reported, stored, node_ip):
        rep = list(rep) if rep is not None else []
        sto = sorted((dict(s) for s in (sto if sto is not None else [])),
                     key=lambda s: (s["id"] is None, s["id"]))
        used = set()
        plan = []
        pending = []
        for r in rep:
            mac = (r["mac"] or "").lower()
            hit = next((s for s in sto if s["id"] not in used and (s["mac"] or "").lower() == mac and mac), None)
            if hit is None:
                pending.append(r)
            else:
                used.add(hit["id"])
                plan.append({"name": r["name"], "action": "update", "interface_id": hit["id"]})
        for r in pending:
            hit = next((s for s in sto if s["id"] not in used and s["name"] == r["name"]), None)
            if hit is None:
                plan.append({"name": r["name"], "action": "insert", "interface_id": None})
            else:
                used.add(hit["id"])
                plan.append({"name": r["name"], "action": "update", "interface_id": hit["id"]})
        deleted = [s for s in sto if s["id"] not in used]
        for s in deleted:
            plan.append({"name": s["name"], "action": "delete", "interface_id": s["id"]})
        has_admin = any(r["ip"] is not None and r["ip"] == ip for r in rep)
        loses_used = any(len(s["assigned_networks"] if s["assigned_networks"] is not None else []) > 0
                         for s in deleted)
        if not has_admin or loses_used:
            plan = [{"name": None, "action": "skip", "interface_id": None}]
        out.append(plan)
    return pd.Series(out)


def sync_interfaces(nodes: DataFrame, changed: DataFrame) -> DataFrame:
    """Update, insert and delete actions reconciling stored NICs with the latest report."""
    rep = changed.where(F.size("interfaces") > 0).select("mac", F.col("interfaces").alias("rep"))
    ether = F.filter(F.coalesce("interfaces", F.array()), lambda i: i["type"] == "ether")
    n = nodes.select(F.col("id").alias("node_id"), F.lower("mac").alias("mac"), "ip",
                     F.transform(ether, lambda i: F.struct(i["id"].alias("id"), i["name"].alias("name"),
                                                           i["mac"].alias("mac"),
                                                           i["assigned_networks"].alias("assigned_networks")))
                     .alias("sto"))
    j = n.join(rep, "mac")
    return (j.select("node_id", F.inline(_sync_plan(F.col("rep"), F.col("sto"), F.col("ip"))))
            .select("node_id", "name", "action", "interface_id"))


def reporting_nodes_approx(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting MACs per hour (HyperLogLog++, mergeable
    partial sketches) with the exact report count."""
    return (reports.groupBy(_hour().cast("timestamp_ntz").alias("hour"))
            .agg(F.approx_count_distinct("mac", rsd).cast("bigint").alias("nodes"),
                 F.count(F.lit(1)).cast("bigint").alias("reports")))


def run_resolve_identity(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return resolve_identity(ingest_reports(t.api_requests), t.nodes)


def run_changed_reports(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return changed_reports(ingest_reports(t.api_requests), t.nodes, t.networks)


def run_liveness(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return liveness(ingest_reports(t.api_requests), t.nodes)


def run_mac_drift(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return mac_drift(t.nodes, changed_reports(ingest_reports(t.api_requests), t.nodes, t.networks))


def run_sync_interfaces(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return sync_interfaces(t.nodes, changed_reports(ingest_reports(t.api_requests), t.nodes, t.networks))


def run_reporting_nodes_approx(spark: SparkSession, base: str) -> DataFrame:
    return reporting_nodes_approx(ingest_reports(Fleet(spark, base).api_requests))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

RESOLVE_IDENTITY_SQL = "WITH reports AS (" + INGEST_REPORTS_SQL + """),
m AS (
  SELECT r.req_id, 1 AS p, n.id FROM reports r JOIN nodes n ON n.ip = r.ip
  UNION ALL SELECT r.req_id, 2, n.id FROM reports r JOIN nodes n ON n.power_ip = r.ip
  UNION ALL SELECT r.req_id, 3, n.id FROM reports r JOIN nodes n
    ON lower(n.mac) = r.mac OR list_contains([x.mac FOR x IN r.interfaces], lower(n.mac))),
b AS (SELECT req_id, min(p) AS p FROM m GROUP BY req_id),
w AS (SELECT m.req_id, m.p, min(m.id) AS id FROM m JOIN b USING (req_id, p) GROUP BY ALL)
SELECT r.req_id, w.id AS node_id, CASE w.p WHEN 1 THEN 'ip' WHEN 2 THEN 'power_ip' WHEN 3 THEN 'mac' ELSE 'new' END
FROM reports r LEFT JOIN w USING (req_id)
"""

CHANGED_REPORTS_SQL = "WITH RECURSIVE reports AS (" + INGEST_REPORTS_SQL + """),
adm AS (SELECT arg_min(lo, id) AS lo, arg_min(hi, id) AS hi FROM (
          SELECT id, """ + DUCK_IPV4_SQL.format(x="split_part(cidr, '/', 1)") + """
                 - """ + DUCK_IPV4_SQL.format(x="split_part(cidr, '/', 1)") + """ % (CAST(1 AS BIGINT) << (32 - CAST(split_part(cidr, '/', 2) AS INTEGER))) AS lo,
                 """ + DUCK_IPV4_SQL.format(x="split_part(cidr, '/', 1)") + """
                 - """ + DUCK_IPV4_SQL.format(x="split_part(cidr, '/', 1)") + """ % (CAST(1 AS BIGINT) << (32 - CAST(split_part(cidr, '/', 2) AS INTEGER)))
                 + (CAST(1 AS BIGINT) << (32 - CAST(split_part(cidr, '/', 2) AS INTEGER))) - 1 AS hi
          FROM networks WHERE name = 'admin' AND cluster_id IS NULL AND regexp_matches(cidr, '""" + CIDR_RE + """'))),
rep AS (SELECT r.*, row_number() OVER (PARTITION BY r.mac ORDER BY r.ts, r.req_id) AS rn FROM reports r, adm
        WHERE """ + DUCK_IPV4_SQL.format(x="r.ip") + """ BETWEEN adm.lo AND adm.hi),
start AS (SELECT mac, f.s AS status, f.c AS cs FROM (
            SELECT lower(mac) AS mac, arg_min(struct_pack(s := status, c := agent_checksum), id) AS f
            FROM nodes GROUP BY lower(mac))),
fold(mac, rn, status, cs, ifs, accepted, last_req) AS (
  SELECT m.mac, 0, s.status, s.cs, NULL::STRUCT(name VARCHAR, mac VARCHAR, ip VARCHAR, max_speed INTEGER,
         current_speed INTEGER)[], 0, NULL::BIGINT
  FROM (SELECT DISTINCT mac FROM rep) m LEFT JOIN start s USING (mac)
  UNION ALL
  SELECT f.mac, f.rn + 1,
    CASE WHEN r.agent_checksum IS NULL OR r.agent_checksum IS DISTINCT FROM f.cs THEN
      CASE WHEN r.status = 'discover' AND f.status IN ('provisioning', 'error') THEN f.status ELSE r.status END
      ELSE f.status END,
    CASE WHEN r.agent_checksum IS NULL OR r.agent_checksum IS DISTINCT FROM f.cs THEN r.agent_checksum ELSE f.cs END,
    CASE WHEN (r.agent_checksum IS NULL OR r.agent_checksum IS DISTINCT FROM f.cs) AND len(r.interfaces) > 0
         THEN r.interfaces ELSE f.ifs END,
    f.accepted + CASE WHEN r.agent_checksum IS NULL OR r.agent_checksum IS DISTINCT FROM f.cs THEN 1 ELSE 0 END,
    CASE WHEN r.agent_checksum IS NULL OR r.agent_checksum IS DISTINCT FROM f.cs THEN r.req_id ELSE f.last_req END
  FROM fold f JOIN rep r ON r.mac = f.mac AND r.rn = f.rn + 1)
SELECT mac, CAST(accepted AS BIGINT), last_req, status, cs, ifs FROM fold
WHERE (mac, rn) IN (SELECT (mac, max(rn)) FROM fold GROUP BY mac)
"""

LIVENESS_SQL = "WITH reports AS (" + INGEST_REPORTS_SQL + """),
n AS (SELECT id AS node_id, lower(mac) AS mac, online, status FROM nodes),
hb AS (SELECT n.node_id, n.online, n.status, r.ts, r.req_id,
              lag(r.ts) OVER (PARTITION BY n.node_id ORDER BY r.ts, r.req_id) AS prev_ts
       FROM reports r JOIN n ON n.mac = r.mac),
endts AS (SELECT max(r.ts) AS e FROM reports r WHERE r.mac IN (SELECT mac FROM n)),
last AS (SELECT node_id, max(ts) AS ts, any_value(status) AS status FROM hb GROUP BY node_id)
SELECT DISTINCT * FROM (
  SELECT node_id, ts, true AS online FROM hb WHERE prev_ts IS NULL AND online = false
  UNION ALL
  SELECT node_id, prev_ts + INTERVAL 180 SECOND, false FROM hb
  WHERE prev_ts IS NOT NULL AND epoch_us(ts) - epoch_us(prev_ts) > 180000000 AND status IS DISTINCT FROM 'provisioning'
  UNION ALL
  SELECT node_id, ts, true FROM hb
  WHERE prev_ts IS NOT NULL AND epoch_us(ts) - epoch_us(prev_ts) > 180000000 AND status IS DISTINCT FROM 'provisioning'
  UNION ALL
  SELECT node_id, ts + INTERVAL 180 SECOND, false FROM last, endts
  WHERE epoch_us(endts.e) - epoch_us(ts) > 180000000 AND status IS DISTINCT FROM 'provisioning')
"""

MAC_DRIFT_SQL = CHANGED_REPORTS_SQL.replace(
    "SELECT mac, CAST(accepted AS BIGINT), last_req, status, cs, ifs FROM fold\n"
    "WHERE (mac, rn) IN (SELECT (mac, max(rn)) FROM fold GROUP BY mac)",
    """, fin AS (SELECT mac, ifs FROM fold WHERE (mac, rn) IN (SELECT (mac, max(rn)) FROM fold GROUP BY mac)
                          AND ifs IS NOT NULL),
x AS (SELECT n.id AS node_id, list_distinct([lower(i.mac) FOR i IN n.interfaces IF i.mac IS NOT NULL]) AS sto,
             list_distinct([lower(i.mac) FOR i IN f.ifs]) AS rep
      FROM nodes n JOIN fin f ON f.mac = lower(n.mac))
SELECT node_id, m AS mac, CASE WHEN list_contains(sto, m) AND list_contains(rep, m) THEN 'both'
                               WHEN list_contains(sto, m) THEN 'stored_only' ELSE 'reported_only' END AS side
FROM (SELECT node_id, sto, rep, unnest(list_distinct(list_concat(sto, rep))) AS m FROM x) WHERE m IS NOT NULL""")
