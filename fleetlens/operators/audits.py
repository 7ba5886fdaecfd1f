"""Data-quality and configuration audits.  Each returns violation rows
instead of stopping at the first problem, for every cluster at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.docs import network_meta, role_metadata, volume_metadata
from fleetlens.functions.intervals import overlap_join
from fleetlens.functions.net import CIDR_RE, cidr_bounds, cidr_valid, ipv4_to_long
from fleetlens.operators.network import DUCK_IPV4_SQL
from fleetlens.sources.tables import Fleet

NODE_STATUSES = ["ready", "discover", "provisioning", "provisioned", "deploying", "error", "removing"]
ERROR_TYPES = ["deploy", "provision", "deletion"]
RESERVED_CIDRS = [("224.0.0.0", 3), ("127.0.0.0", 8)]  # multicast-and-above and loopback blocks


def _roles(c_roles: str = "roles", c_pending: str = "pending_roles") -> Column:
    return F.array_distinct(F.concat(F.coalesce(c_roles, F.array()), F.coalesce(c_pending, F.array())))


def audit_vlans(networks: DataFrame) -> DataFrame:
    """VLAN tags out of range, shared within a node group, or inside the tenant range."""
    v = F.col("vlan_start")
    out_of_range = networks.where(v.isNotNull() & ~v.between(2, 4094)).select(
        F.lit("vlan_out_of_range").alias("rule"), F.col("id").alias("network_id"), "cluster_id", v.alias("vlan"))
    tagged = networks.where((F.col("name") != "private") & v.isNotNull() & F.col("group_id").isNotNull())
    shared_keys = (tagged.groupBy("group_id", "vlan_start").agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") > 1))
    shared = tagged.join(shared_keys, ["group_id", "vlan_start"], "left_semi").select(
        F.lit("vlan_shared").alias("rule"), F.col("id").alias("network_id"), "cluster_id", v.alias("vlan"))
    rng = network_meta(F.col("meta")).vlan_range
    tenant = (networks.where((F.col("name") == "private") & F.col("cluster_id").isNotNull() & (F.size(rng) >= 2))
              .select("cluster_id", F.element_at(rng, 1).cast("bigint").alias("t_lo"),
                      F.element_at(rng, 2).cast("bigint").alias("t_hi")))
    pts = (networks.where((F.col("name") != "private") & v.isNotNull() & F.col("cluster_id").isNotNull())
           .select("cluster_id", F.col("id").alias("network_id"), v.alias("vlan"),
                   v.cast("bigint").alias("p_lo"), v.cast("bigint").alias("p_hi")))
    inside = (overlap_join(pts, tenant, ["cluster_id"], "p_lo", "p_hi", "t_lo", "t_hi")
              .select(F.lit("vlan_in_tenant_range").alias("rule"), "network_id", "cluster_id", "vlan"))
    return out_of_range.unionByName(shared).unionByName(inside).dropDuplicates(["rule", "network_id"])


def audit_interfaces(nodes: DataFrame, networks: DataFrame) -> DataFrame:
    """Interface violations per node in a node group."""
    n = nodes.where(F.col("group_id").isNotNull()).select(F.col("id").alias("node_id"), "group_id", "interfaces")
    e = n.select("node_id", "group_id", F.explode("interfaces").alias("i"))
    nets = networks.select(F.col("id").alias("network_id"), "name", "group_id", "vlan_start", "cluster_id")
    # two untagged known networks on one entry
    carried = e.select("node_id", "group_id", F.col("i.name").alias("iname"), F.col("i.id").alias("iid"),
                       F.explode(F.array_distinct("i.assigned_networks")).alias("network_id"))
    untagged = (carried.join(nets.select("network_id", "vlan_start"), "network_id")
                .where(F.col("vlan_start").isNull()).groupBy("node_id", "iid", "iname")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
                .select(F.lit("two_untagged").alias("rule"), "node_id", F.col("iname").alias("detail")))
    # bonds: members are entries whose parent_id is the bond id
    ifs = F.coalesce("interfaces", F.array())
    bonds = n.select("node_id", F.explode(F.filter(ifs, lambda i: i["type"] == "bond")).alias("b"), "interfaces")
    members = F.filter(F.coalesce("interfaces", F.array()), lambda m: m["parent_id"] == F.col("b.id"))
    bonds = bonds.select("node_id", F.col("b.name").alias("bname"), members.alias("m"))
    few = bonds.where(F.size("m") < 2).select(F.lit("bond_too_few").alias("rule"), "node_id",
                                              F.col("bname").alias("detail"))
    speeds = F.transform("m", lambda x: x["max_speed"])
    mixed = bonds.where((F.size(F.array_distinct(speeds)) > 1) | F.exists(speeds, lambda s: s.isNull())).select(
        F.lit("bond_mixed_speed").alias("rule"), "node_id", F.col("bname").alias("detail"))
    bonded = e.where(F.col("i.parent_id").isNotNull() & (F.size("i.assigned_networks") > 0)).select(
        F.lit("bonded_with_networks").alias("rule"), "node_id", F.col("i.name").alias("detail"))
    # assignment checks
    all_assigned = e.select("node_id", "group_id", F.explode("i.assigned_networks").alias("network_id"))
    admin_ids = networks.where((F.col("name") == "admin") & F.col("cluster_id").isNull()).select("id")
    admin_id = admin_ids.select(F.min("id")).scalar()
    known = nets.select("network_id", "group_id")
    unknown = (all_assigned.join(known, ["network_id", "group_id"], "left_anti")
               .where(F.coalesce(F.col("network_id") != admin_id, F.lit(True)))
               .select(F.lit("network_unknown").alias("rule"), "node_id",
                       F.col("network_id").cast("string").alias("detail")).distinct())
    twice = (all_assigned.groupBy("node_id", "network_id").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1)
             .select(F.lit("network_twice").alias("rule"), "node_id", F.col("network_id").cast("string").alias("detail")))
    group_nets = (n.select("node_id", "group_id").join(nets.where(F.col("name") != "private"), "group_id")
                  .select("node_id", "network_id"))
    unassigned = (group_nets.join(all_assigned.select("node_id", "network_id"), ["node_id", "network_id"], "left_anti")
                  .select(F.lit("network_unassigned").alias("rule"), "node_id",
                          F.col("network_id").cast("string").alias("detail")).distinct())
    out = untagged
    for part in (few, mixed, bonded, unknown, twice, unassigned):
        out = out.unionByName(part)
    return out.distinct()


def audit_roles(nodes: DataFrame, clusters: DataFrame, releases: DataFrame) -> DataFrame:
    """Unknown roles, conflicting pairs on a node, and role counts outside the release limits."""
    meta = role_metadata(releases)
    cl = clusters.select(F.col("id").alias("cluster_id"), "release_id")
    n = (nodes.where(F.col("cluster_id").isNotNull()).join(cl, "cluster_id")
         .select("cluster_id", "release_id", F.col("id").alias("node_id"), "pending_deletion",
                 _roles().alias("all_roles")))
    held = n.select("cluster_id", "release_id", "node_id", "pending_deletion", F.explode("all_roles").alias("role"))
    unknown = (held.join(meta.select("release_id", "role"), ["release_id", "role"], "left_anti")
               .select(F.lit("unknown_role").alias("rule"), "cluster_id", "node_id", F.col("role").alias("detail")))
    conf = (held.join(meta.select("release_id", "role", "conflicts"), ["release_id", "role"])
            .select("cluster_id", "node_id", "role", F.explode("conflicts").alias("other")))
    conf = conf.join(held.select("node_id", F.col("role").alias("other")), ["node_id", "other"], "left_semi")
    pairs = (conf.where(F.col("role") != F.col("other"))
             .select(F.lit("role_conflict").alias("rule"), "cluster_id", "node_id",
                     F.concat(F.least("role", "other"), F.lit("+"), F.greatest("role", "other")).alias("detail"))
             .distinct())
    counts = (held.where(~F.coalesce(F.col("pending_deletion"), F.lit(False)))
              .groupBy("cluster_id", "role").agg(F.count(F.lit(1)).alias("_n")))
    limits = (cl.join(meta.select("release_id", "role", "limit_min", "limit_max", "limit_recommended"), "release_id")
              .join(counts, ["cluster_id", "role"], "left"))
    cnt = F.coalesce(F.col("_n"), F.lit(0))

    def limit_rule(key: str, rule: str, bad) -> DataFrame:
        num = F.col(f"limit_{key}")
        return (limits.where(num.isNotNull() & bad(cnt, num))
                .select(F.lit(rule).alias("rule"), "cluster_id", F.lit(None).cast("bigint").alias("node_id"),
                        F.col("role").alias("detail")))

    below_min = limit_rule("min", "below_min", lambda c, x: c < x)
    above_max = limit_rule("max", "above_max", lambda c, x: c > x)
    below_rec = limit_rule("recommended", "below_recommended", lambda c, x: c < x)
    return unknown.unionByName(pairs).unionByName(below_min).unionByName(above_max).unionByName(below_rec).distinct()


def audit_disks(nodes: DataFrame, clusters: DataFrame, releases: DataFrame) -> DataFrame:
    """Nodes without disks, and nodes with less disk than their roles' volumes need."""
    vols = volume_metadata(releases).select("release_id", "role", "volume_id", "min_size_mb")
    cl = clusters.select(F.col("id").alias("cluster_id"), "release_id")
    zero = F.lit(0).cast("bigint")
    n = (nodes.where(F.col("cluster_id").isNotNull()).join(cl, "cluster_id", "left")
         .select(F.col("id").alias("node_id"), "release_id", _roles().alias("all_roles"),
                 F.coalesce(F.size("meta.disks"), F.lit(0)).alias("ndisks"),
                 F.aggregate(F.coalesce("meta.disks", F.array()), zero,
                             lambda a, d: a + F.coalesce(d["size"], zero)).alias("bytes")))
    no_disks = n.where(F.col("ndisks") == 0).select(
        F.lit("no_disks").alias("rule"), "node_id", F.lit(None).cast("bigint").alias("required_mb"),
        F.lit(None).cast("bigint").alias("available_mb"))
    need = (n.select("node_id", "release_id", F.explode("all_roles").alias("role"))
            .join(vols, ["release_id", "role"]).select("node_id", "volume_id", "min_size_mb")
            .groupBy("node_id", "volume_id").agg(F.max(F.coalesce("min_size_mb", zero)).alias("m"))
            .groupBy("node_id").agg(F.sum("m").alias("vol_mb")))
    avail = F.floor(F.col("bytes") / F.lit(float(1 << 20))).cast("bigint")
    space = (n.join(need, "node_id", "left")
             .select("node_id", (F.col("ndisks") * 800 + F.coalesce("vol_mb", zero)).cast("bigint").alias("required_mb"),
                     avail.alias("available_mb"), (F.col("bytes") / F.lit(float(1 << 20))).alias("_mb"))
             .where(F.col("_mb") < F.col("required_mb"))
             .select(F.lit("disk_space").alias("rule"), "node_id", "required_mb", "available_mb"))
    return no_disks.unionByName(space)


def _range_bounds(networks: DataFrame) -> DataFrame:
    return (networks.select(F.col("id").alias("network_id"), "cluster_id", "cidr", "gateway",
                            F.posexplode("ip_ranges").alias("pos", "r"))
            .select("network_id", "cluster_id", "cidr", "gateway", "pos",
                    F.concat(F.col("r.first"), F.lit("-"), F.col("r.last")).alias("detail"),
                    ipv4_to_long(F.col("r.first")).alias("lo"), ipv4_to_long(F.col("r.last")).alias("hi")))


def pool_sizes(networks: DataFrame, key: str = "network_id") -> DataFrame:
    """Number of distinct addresses in the union of the ranges of each key
    (a network, or every network of a cluster)."""
    r = _range_bounds(networks).where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))
    merged = r.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("lo", "hi"))).alias("rs"))
    # sweep the sorted ranges of one key (a handful of range entries) keeping (covered, reach)
    init = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).cast("bigint").alias("reach"))
    swept = F.aggregate("rs", init, lambda acc, x: F.struct(
        (acc["n"] + F.greatest(F.lit(0).cast("bigint"), x["hi"] - F.greatest(x["lo"], acc["reach"] + 1) + 1))
        .alias("n"), F.greatest(acc["reach"], x["hi"]).alias("reach")))
    return merged.select(key, swept["n"].alias("pool"))


def audit_addresses(networks: DataFrame) -> DataFrame:
    """Ranges that leave their CIDR, touch its edges, hold the gateway or
    overlap within a cluster; reserved and invalid CIDRs."""
    r = _range_bounds(networks)
    net, bc, _ = cidr_bounds(F.col("cidr"))
    gw = ipv4_to_long(F.col("gateway"))
    rb = r.withColumn("_n", net).withColumn("_b", bc).withColumn("_g", gw)
    valid = F.coalesce(cidr_valid(F.col("cidr")), F.lit(False))
    outside = rb.where(valid & ~F.coalesce((F.col("lo") >= F.col("_n")) & (F.col("hi") <= F.col("_b")), F.lit(False)))
    edge = rb.where(valid & (F.col("_n").between(F.col("lo"), F.col("hi")) | F.col("_b").between(F.col("lo"), F.col("hi"))))
    holds = rb.where(F.col("_g").isNotNull() & F.col("_g").between(F.col("lo"), F.col("hi")))

    def rows(df, rule):
        return df.select(F.lit(rule).alias("rule"), "network_id", "detail")

    a = r.where(F.col("cluster_id").isNotNull()).select(
        "cluster_id", F.col("network_id").alias("na"), F.col("pos").alias("pa"), F.col("detail").alias("da"),
        F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"))
    b = a.select("cluster_id", F.col("na").alias("nb"), F.col("pa").alias("pb"), F.col("da").alias("db"),
                 F.col("lo_a").alias("lo_b"), F.col("hi_a").alias("hi_b"))
    ov = (overlap_join(a, b, ["cluster_id"], "lo_a", "hi_a", "lo_b", "hi_b")
          .where((F.col("na") < F.col("nb")) | ((F.col("na") == F.col("nb")) & (F.col("pa") < F.col("pb"))))
          .select(F.lit("range_overlap").alias("rule"), F.col("na").alias("network_id"), F.col("db").alias("detail")))
    cidrs = networks.where(F.col("cidr").isNotNull()).select(F.col("id").alias("network_id"), "cidr")
    cn, _, cp = cidr_bounds(F.col("cidr"))
    reserved = None
    for base, prefix in RESERVED_CIDRS:
        block = F.lit(1 << (32 - prefix)).cast("bigint")
        start = ipv4_to_long(F.lit(base))
        cond = (cp >= prefix) & (cn >= start) & (cn < start + block)
        reserved = cond if reserved is None else (reserved | cond)
    res = cidrs.where(F.coalesce(reserved, F.lit(False))).select(
        F.lit("cidr_reserved").alias("rule"), "network_id", F.col("cidr").alias("detail"))
    inval = cidrs.where(~cidr_valid(F.col("cidr"))).select(
        F.lit("cidr_invalid").alias("rule"), "network_id", F.col("cidr").alias("detail"))
    out = rows(outside, "range_outside_cidr").unionByName(rows(edge, "range_touches_edge")) \
        .unionByName(rows(holds, "range_holds_gateway")).unionByName(ov).unionByName(res).unionByName(inval)
    return out.distinct()


def audit_readiness(nodes: DataFrame, clusters: DataFrame, networks: DataFrame) -> DataFrame:
    """Offline nodes, missing controller, too few storage nodes, small public pool."""
    active = nodes.where(F.col("cluster_id").isNotNull() & ~F.coalesce(F.col("pending_deletion"), F.lit(False)))
    offline = active.where((F.col("online") == F.lit(False)) & (F.col("status") != "ready")).select(
        F.lit("offline_node").alias("rule"), "cluster_id", F.col("id").cast("string").alias("detail"))
    per = active.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.array_contains(_roles(), "controller")).alias("ctrl"),
        F.count_if(F.array_contains(_roles(), "ceph-osd")).alias("osd"))
    ed = F.try_parse_json(F.col("editable"))
    cl = clusters.select(F.col("id").alias("cluster_id"), "cluster_type",
                         F.try_variant_get(ed, "$.storage.volumes_ceph.value", "boolean").alias("ceph"),
                         F.try_variant_get(ed, "$.storage.osd_pool_size.value", "string").alias("_pool"))
    j = cl.join(per, "cluster_id", "left")
    prod = F.col("cluster_type") == 1
    no_ctrl = j.where(prod & (F.coalesce("ctrl", F.lit(0)) == 0)).select(
        F.lit("no_controller").alias("rule"), "cluster_id", F.lit(None).cast("string").alias("detail"))
    pool_need = F.col("_pool").try_cast("int")
    storage = j.where((F.col("ceph") == F.lit(True)) & pool_need.isNotNull()
                      & (F.coalesce("osd", F.lit(0)) < pool_need)).select(
        F.lit("too_few_storage").alias("rule"), "cluster_id",
        F.concat(F.coalesce("osd", F.lit(0)).cast("string"), F.lit("/"), pool_need.cast("string")).alias("detail"))
    public = networks.where((F.col("name") == "public") & F.col("cluster_id").isNotNull())
    # the union of the ranges of all public networks of a cluster
    pools = pool_sizes(public, key="cluster_id")
    pub = (j.where(prod).join(pools, "cluster_id", "left")
           .where(F.coalesce("pool", F.lit(0)) < F.coalesce("active", F.lit(0)) + 1)
           .select(F.lit("public_pool_small").alias("rule"), "cluster_id",
                   F.concat(F.coalesce("pool", F.lit(0)).cast("string"), F.lit("/"),
                            (F.coalesce("active", F.lit(0)) + 1).cast("string")).alias("detail")))
    return offline.unionByName(no_ctrl).unionByName(storage).unionByName(pub)


# Declared foreign keys among the fleet tables: (table, column, target table).
REFERENCES = [
    ("nodes", "cluster_id", "clusters"), ("networks", "cluster_id", "clusters"),
    ("tasks", "cluster_id", "clusters"), ("notifications", "cluster_id", "clusters"),
    ("clusters", "release_id", "releases"), ("clusters", "pending_release_id", "releases"),
    ("ip_addrs", "node", "nodes"), ("notifications", "node_id", "nodes"),
    ("ip_addrs", "network", "networks"), ("tasks", "parent_id", "tasks"), ("notifications", "task_id", "tasks"),
]


def dangling_references(tables: dict) -> DataFrame:
    """Rows whose foreign-key value matches no row of the target table."""
    out = None
    for table, column, target in REFERENCES:
        ids = tables[target].select(F.col("id").alias("value"))
        refs = tables[table].where(F.col(column).isNotNull()).select(
            F.col("id").alias("row_id"), F.col(column).alias("value"))
        bad = refs.join(ids, "value", "left_anti").select(F.lit(f"{table}.{column}").alias("reference"), "row_id", "value")
        out = bad if out is None else out.unionByName(bad)
    return out


def validate_records(nodes: DataFrame) -> DataFrame:
    """Failed rules of every node row; valid when none failed."""
    mac = r"^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}\z"
    octet = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    ip = rf"^{octet}\.{octet}\.{octet}\.{octet}\z"
    rules = F.array(
        F.when(~F.coalesce(F.col("status").isin(NODE_STATUSES), F.lit(False)), F.lit("status_enum")),
        F.when(F.col("error_type").isNotNull() & ~F.col("error_type").isin(ERROR_TYPES), F.lit("error_type_enum")),
        F.when(~F.coalesce(F.col("mac").rlike(mac), F.lit(False)), F.lit("mac_format")),
        F.when(F.col("ip").isNotNull() & ~F.col("ip").rlike(ip), F.lit("ip_format")),
        F.when(F.col("progress").isNotNull() & ~F.col("progress").between(0, 100), F.lit("progress_range")),
        F.when(F.col("name").isNotNull() & (F.char_length("name") > 100), F.lit("name_length")))
    failed = F.array_sort(F.filter(rules, lambda r: r.isNotNull()))
    return nodes.select(F.col("id").alias("node_id"), failed.alias("failed_rules")).select(
        "node_id", (F.size("failed_rules") == 0).alias("valid"), "failed_rules")


def split_valid(nodes: DataFrame, valid_path: str, rejected_path: str) -> None:
    """Write valid and rejected node rows to separate tables."""
    checked = nodes.join(validate_records(nodes).withColumnRenamed("node_id", "id"), "id")
    checked.where("valid").drop("valid", "failed_rules").write.mode("errorifexists").parquet(valid_path)
    checked.where(~F.col("valid")).drop("valid").write.mode("errorifexists").parquet(rejected_path)


def run_audit_vlans(spark: SparkSession, base: str) -> DataFrame:
    return audit_vlans(Fleet(spark, base).networks)


def run_audit_interfaces(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return audit_interfaces(t.nodes, t.networks)


def run_audit_roles(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return audit_roles(t.nodes, t.clusters, t.releases)


def run_audit_disks(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return audit_disks(t.nodes, t.clusters, t.releases)


def run_audit_addresses(spark: SparkSession, base: str) -> DataFrame:
    return audit_addresses(Fleet(spark, base).networks)


def run_audit_readiness(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return audit_readiness(t.nodes, t.clusters, t.networks)


def run_dangling_references(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return dangling_references({name: t.table(name) for name in
                                ("clusters", "releases", "nodes", "networks", "ip_addrs", "tasks", "notifications")})


def run_validate_records(spark: SparkSession, base: str) -> DataFrame:
    return validate_records(Fleet(spark, base).nodes)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS reference, id AS row_id, {c} AS value FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {g} WHERE id IS NOT NULL)"
    for t, c, g in REFERENCES)

VALIDATE_RECORDS_SQL = r"""
WITH r AS (
  SELECT id, list_sort(list_filter([
    CASE WHEN coalesce(status IN ('ready', 'discover', 'provisioning', 'provisioned', 'deploying', 'error', 'removing'), false) THEN NULL ELSE 'status_enum' END,
    CASE WHEN error_type IS NOT NULL AND error_type NOT IN ('deploy', 'provision', 'deletion') THEN 'error_type_enum' END,
    CASE WHEN coalesce(regexp_full_match(mac, '[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}'), false) THEN NULL ELSE 'mac_format' END,
    CASE WHEN ip IS NOT NULL AND NOT regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN 'ip_format' END,
    CASE WHEN progress IS NOT NULL AND progress NOT BETWEEN 0 AND 100 THEN 'progress_range' END,
    CASE WHEN name IS NOT NULL AND length(name) > 100 THEN 'name_length' END], lambda x: x IS NOT NULL)) AS f
  FROM nodes)
SELECT id AS node_id, len(f) = 0 AS valid, f AS failed_rules FROM r
"""

AUDIT_VLANS_SQL = """
WITH t AS (SELECT cluster_id, CAST(json_extract(meta, '$.vlan_range[0]') AS BIGINT) AS lo,
                  CAST(json_extract(meta, '$.vlan_range[1]') AS BIGINT) AS hi
           FROM networks WHERE name = 'private' AND cluster_id IS NOT NULL AND json_array_length(meta, '$.vlan_range') >= 2),
s AS (SELECT group_id, vlan_start FROM networks WHERE name <> 'private' AND vlan_start IS NOT NULL
      AND group_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT DISTINCT * FROM (
SELECT 'vlan_out_of_range' AS rule, id AS network_id, cluster_id, vlan_start AS vlan FROM networks
WHERE vlan_start IS NOT NULL AND vlan_start NOT BETWEEN 2 AND 4094
UNION ALL
SELECT 'vlan_shared', n.id, n.cluster_id, n.vlan_start FROM networks n JOIN s USING (group_id, vlan_start)
WHERE n.name <> 'private'
UNION ALL
SELECT 'vlan_in_tenant_range', n.id, n.cluster_id, n.vlan_start FROM networks n JOIN t ON t.cluster_id = n.cluster_id
WHERE n.name <> 'private' AND n.vlan_start BETWEEN t.lo AND t.hi)
"""

_DUCK_ROLE_META = """
meta AS (
  SELECT r.id AS release_id, k.key AS role,
         coalesce(CAST(json_extract(r.roles_metadata, '$."' || k.key || '".conflicts') AS VARCHAR[]), []) AS conflicts,
         json_extract(r.roles_metadata, '$."' || k.key || '".limits') AS limits
  FROM releases r, (SELECT id, unnest(json_keys(roles_metadata)) AS key FROM releases) k WHERE k.id = r.id)
"""


def _duck_limit(key: str) -> str:
    x = f"json_extract(limits, '$.{key}')"
    return f"CASE WHEN json_type({x}) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'INTEGER') THEN CAST({x} AS DOUBLE) END"


AUDIT_ROLES_SQL = """
WITH """ + _DUCK_ROLE_META + """,
n AS (SELECT x.cluster_id, c.release_id, x.id AS node_id, coalesce(x.pending_deletion, false) AS pd,
             list_distinct(list_concat(x.roles, x.pending_roles)) AS rs
      FROM nodes x JOIN clusters c ON c.id = x.cluster_id),
held AS (SELECT cluster_id, release_id, node_id, pd, unnest(rs) AS role FROM n),
cnt AS (SELECT cluster_id, role, count(*) AS k FROM held WHERE NOT pd GROUP BY ALL),
lim AS (SELECT c.id AS cluster_id, m.role, coalesce(cnt.k, 0) AS k, """ + _duck_limit("min") + """ AS lmin,
               """ + _duck_limit("max") + """ AS lmax, """ + _duck_limit("recommended") + """ AS lrec
        FROM clusters c JOIN meta m ON m.release_id = c.release_id
        LEFT JOIN cnt ON cnt.cluster_id = c.id AND cnt.role = m.role)
SELECT DISTINCT * FROM (
  SELECT 'unknown_role' AS rule, cluster_id, node_id, role AS detail FROM held h
  WHERE NOT EXISTS (SELECT 1 FROM meta m WHERE m.release_id = h.release_id AND m.role = h.role)
  UNION ALL
  SELECT 'role_conflict', a.cluster_id, a.node_id, least(a.role, b.role) || '+' || greatest(a.role, b.role)
  FROM held a JOIN held b ON a.node_id = b.node_id AND a.role <> b.role
  JOIN meta m ON m.release_id = a.release_id AND m.role = a.role AND list_contains(m.conflicts, b.role)
  UNION ALL SELECT 'below_min', cluster_id, NULL, role FROM lim WHERE lmin IS NOT NULL AND k < lmin
  UNION ALL SELECT 'above_max', cluster_id, NULL, role FROM lim WHERE lmax IS NOT NULL AND k > lmax
  UNION ALL SELECT 'below_recommended', cluster_id, NULL, role FROM lim WHERE lrec IS NOT NULL AND k < lrec)
"""

AUDIT_DISKS_SQL = """
WITH vols AS (
  SELECT r.id AS release_id, u.v->>'id' AS volume_id,
         CASE WHEN json_type(u.v->'min_size') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'INTEGER')
              THEN CAST(floor(CAST(u.v->'min_size' AS DOUBLE)) AS BIGINT) END AS min_mb
  FROM releases r, unnest(CAST(json_extract(r.volumes_metadata, '$.volumes') AS JSON[])) AS u(v)),
vols1 AS (SELECT DISTINCT ON (release_id, volume_id) * FROM vols),
mapping AS (
  SELECT r.id AS release_id, k.key AS role,
         unnest(CAST(json_extract(r.volumes_metadata, '$.volumes_roles_mapping."' || k.key || '"') AS JSON[]))->>'id'
           AS volume_id
  FROM releases r, (SELECT id, unnest(json_keys(json_extract(volumes_metadata, '$.volumes_roles_mapping'))) AS key
                    FROM releases) k WHERE k.id = r.id),
n AS (SELECT x.id AS node_id, c.release_id, list_distinct(list_concat(x.roles, x.pending_roles)) AS rs,
             coalesce(len(x.meta.disks), 0) AS nd,
             coalesce((SELECT sum(coalesce(d.size, 0)) FROM unnest(x.meta.disks) AS t(d)), 0) AS bytes
      FROM nodes x LEFT JOIN clusters c ON c.id = x.cluster_id WHERE x.cluster_id IS NOT NULL),
need AS (SELECT n.node_id, sum(coalesce(v.min_mb, 0)) AS vol_mb FROM (
           SELECT DISTINCT n.node_id, m.volume_id, n.release_id FROM n, unnest(n.rs) AS u(role)
           JOIN mapping m ON m.release_id = n.release_id AND m.role = u.role) n
         LEFT JOIN vols1 v ON v.release_id = n.release_id AND v.volume_id = n.volume_id GROUP BY n.node_id)
SELECT 'no_disks' AS rule, node_id, NULL AS required_mb, NULL AS available_mb FROM n WHERE nd = 0
UNION ALL
SELECT 'disk_space', n.node_id, CAST(800 * n.nd + coalesce(need.vol_mb, 0) AS BIGINT),
       CAST(floor(n.bytes / 1048576.0) AS BIGINT)
FROM n LEFT JOIN need USING (node_id) WHERE n.bytes / 1048576.0 < 800 * n.nd + coalesce(need.vol_mb, 0)
"""

AUDIT_READINESS_SQL = """
WITH act AS (SELECT * FROM nodes WHERE cluster_id IS NOT NULL AND NOT coalesce(pending_deletion, false)),
per AS (SELECT cluster_id, count(*) AS active,
               count(*) FILTER (WHERE list_contains(list_concat(roles, pending_roles), 'controller')) AS ctrl,
               count(*) FILTER (WHERE list_contains(list_concat(roles, pending_roles), 'ceph-osd')) AS osd
        FROM act GROUP BY cluster_id),
r AS (SELECT n.cluster_id, """ + DUCK_IPV4_SQL.format(x="u.r.first") + """ AS lo, """ + DUCK_IPV4_SQL.format(x="u.r.last") + """ AS hi
      FROM networks n, unnest(n.ip_ranges) AS u(r) WHERE n.name = 'public' AND n.cluster_id IS NOT NULL),
o AS (SELECT *, max(hi) OVER (PARTITION BY cluster_id ORDER BY lo, hi
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM r WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi),
pool AS (SELECT cluster_id, sum(greatest(0, hi - greatest(lo, coalesce(reach, -1) + 1) + 1)) AS pool
         FROM o GROUP BY cluster_id),
c AS (SELECT c.id AS cluster_id, c.cluster_type,
             try_cast(json_extract(try_cast(c.editable AS JSON), '$.storage.volumes_ceph.value') AS BOOLEAN) AS ceph,
             try_cast(json_extract_string(try_cast(c.editable AS JSON), '$.storage.osd_pool_size.value') AS INTEGER)
               AS need,
             coalesce(p.active, 0) AS active, coalesce(p.ctrl, 0) AS ctrl, coalesce(p.osd, 0) AS osd,
             coalesce(pool.pool, 0) AS pool
      FROM clusters c LEFT JOIN per p ON p.cluster_id = c.id LEFT JOIN pool ON pool.cluster_id = c.id)
SELECT 'offline_node' AS rule, cluster_id, CAST(id AS VARCHAR) AS detail FROM act WHERE online = false AND status <> 'ready'
UNION ALL SELECT 'no_controller', cluster_id, NULL FROM c WHERE cluster_type = 1 AND ctrl = 0
UNION ALL SELECT 'too_few_storage', cluster_id, osd || '/' || need FROM c WHERE ceph AND need IS NOT NULL AND osd < need
UNION ALL SELECT 'public_pool_small', cluster_id, pool || '/' || (active + 1) FROM c
          WHERE cluster_type = 1 AND pool < active + 1
"""

AUDIT_INTERFACES_SQL = """
WITH n AS (SELECT id AS node_id, group_id, interfaces FROM nodes WHERE group_id IS NOT NULL),
e AS (SELECT n.node_id, n.group_id, u.i AS i FROM n, unnest(n.interfaces) AS u(i)),
assigned AS (SELECT node_id, group_id, unnest(i.assigned_networks) AS network_id FROM e),
adm AS (SELECT min(id) AS id FROM networks WHERE name = 'admin' AND cluster_id IS NULL)
SELECT DISTINCT * FROM (
  SELECT 'two_untagged' AS rule, e.node_id, e.i.name AS detail FROM e
  WHERE (SELECT count(*) FROM unnest(list_distinct(e.i.assigned_networks)) AS t(x)
         JOIN networks w ON w.id = t.x AND w.vlan_start IS NULL) >= 2
  UNION ALL
  SELECT 'bond_too_few', b.node_id, b.i.name FROM e b WHERE b.i.type = 'bond'
    AND (SELECT count(*) FROM e m WHERE m.node_id = b.node_id AND m.i.parent_id = b.i.id) < 2
  UNION ALL
  SELECT 'bond_mixed_speed', b.node_id, b.i.name FROM e b WHERE b.i.type = 'bond'
    AND ((SELECT count(DISTINCT m.i.max_speed) FROM e m WHERE m.node_id = b.node_id AND m.i.parent_id = b.i.id) > 1
      OR EXISTS (SELECT 1 FROM e m WHERE m.node_id = b.node_id AND m.i.parent_id = b.i.id AND m.i.max_speed IS NULL))
  UNION ALL
  SELECT 'bonded_with_networks', node_id, i.name FROM e WHERE i.parent_id IS NOT NULL AND len(i.assigned_networks) > 0
  UNION ALL
  SELECT 'network_unknown', a.node_id, CAST(a.network_id AS VARCHAR) FROM assigned a
  WHERE NOT EXISTS (SELECT 1 FROM networks w WHERE w.id = a.network_id AND w.group_id = a.group_id)
    AND a.network_id IS DISTINCT FROM (SELECT id FROM adm)
  UNION ALL
  SELECT 'network_twice', node_id, CAST(network_id AS VARCHAR) FROM assigned GROUP BY ALL HAVING count(*) > 1
  UNION ALL
  SELECT 'network_unassigned', n.node_id, CAST(w.id AS VARCHAR) FROM n JOIN networks w ON w.group_id = n.group_id
  WHERE w.name <> 'private'
    AND NOT EXISTS (SELECT 1 FROM assigned a WHERE a.node_id = n.node_id AND a.network_id = w.id))
"""

AUDIT_ADDRESSES_SQL = """
WITH s AS (
  SELECT id, cluster_id, cidr, gateway, ip_ranges,
         CASE WHEN regexp_matches(cidr, '""" + CIDR_RE + """') THEN CAST(split_part(cidr, '/', 2) AS INTEGER) END AS prefix,
         """ + DUCK_IPV4_SQL.format(x="split_part(cidr, '/', 1)") + """ AS addr, """ + DUCK_IPV4_SQL.format(x="gateway") + """ AS gw
  FROM networks),
b AS (SELECT *, CASE WHEN prefix IS NOT NULL THEN addr - addr % (CAST(1 AS BIGINT) << (32 - prefix)) END AS net,
             CASE WHEN prefix IS NOT NULL THEN addr - addr % (CAST(1 AS BIGINT) << (32 - prefix))
                  + (CAST(1 AS BIGINT) << (32 - prefix)) - 1 END AS bc FROM s),
r AS (SELECT b.id AS network_id, b.cluster_id, b.net, b.bc, b.gw, b.prefix, u.pos,
             u.r.first || '-' || u.r.last AS detail,
             """ + DUCK_IPV4_SQL.format(x="u.r.first") + """ AS lo, """ + DUCK_IPV4_SQL.format(x="u.r.last") + """ AS hi
      FROM b, unnest(b.ip_ranges) WITH ORDINALITY AS u(r, pos))
SELECT DISTINCT * FROM (
  SELECT 'range_outside_cidr' AS rule, network_id, detail FROM r
  WHERE prefix IS NOT NULL AND NOT coalesce(lo >= net AND hi <= bc, false)
  UNION ALL SELECT 'range_touches_edge', network_id, detail FROM r
  WHERE prefix IS NOT NULL AND (net BETWEEN lo AND hi OR bc BETWEEN lo AND hi)
  UNION ALL SELECT 'range_holds_gateway', network_id, detail FROM r WHERE gw BETWEEN lo AND hi
  UNION ALL SELECT 'range_overlap', a.network_id, b2.detail FROM r a JOIN r b2 ON a.cluster_id = b2.cluster_id
    AND (a.network_id < b2.network_id OR (a.network_id = b2.network_id AND a.pos < b2.pos))
    AND a.lo <= a.hi AND b2.lo <= b2.hi AND a.lo <= b2.hi AND b2.lo <= a.hi
  UNION ALL SELECT 'cidr_reserved', id, cidr FROM b WHERE prefix IS NOT NULL AND (
    (prefix >= 3 AND net >= 3758096384) OR (prefix >= 8 AND net >= 2130706432 AND net < 2147483648))
  UNION ALL SELECT 'cidr_invalid', id, cidr FROM s WHERE cidr IS NOT NULL AND prefix IS NULL)
"""
