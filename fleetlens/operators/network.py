"""Address planning over networks, address assignments and node interfaces.

Addresses are compared as 32-bit integers.  Joins of points or ranges against
ranges go through the bucketed equi-join in ``fleetlens.functions.intervals``
instead of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.intervals import overlap_join
from fleetlens.functions.net import (CIDR_RE, IPV4_RE, cidr_bounds, cidr_valid, ipv4_to_long, ipv4_valid, long_to_ipv4,
                                     mac_canonical, mac_valid, prefix_mask)
from fleetlens.sources.tables import Fleet


def expand_cidrs(networks: DataFrame) -> DataFrame:
    """Network, broadcast, netmask, size and usable range of every CIDR."""
    net, bc, prefix = cidr_bounds(F.col("cidr"))
    first = F.when(F.col("gateway").isNotNull(), net + 2).otherwise(net + 1)
    return (networks.where(F.col("cidr").isNotNull())
            .select(F.col("id").alias("network_id"), cidr_valid(F.col("cidr")).alias("valid"),
                    net.alias("_n"), bc.alias("_b"), prefix.alias("prefix"), first.alias("_f"))
            .select("network_id", "valid", long_to_ipv4(F.col("_n")).alias("network"),
                    F.col("prefix").cast("int"),
                    F.when(F.col("valid"), long_to_ipv4(prefix_mask(F.col("prefix")))).alias("netmask"),
                    long_to_ipv4(F.col("_b")).alias("broadcast"),
                    F.when(F.col("valid"), F.pow(F.lit(2), 32 - F.col("prefix")).cast("bigint")).alias("size"),
                    long_to_ipv4(F.col("_f")).alias("first_usable"),
                    long_to_ipv4(F.col("_b") - 1).alias("last_usable")))


def network_spaces(networks: DataFrame) -> DataFrame:
    """Networks with a valid CIDR as inclusive integer intervals [lo, hi]."""
    net, bc, prefix = cidr_bounds(F.col("cidr"))
    return (networks.where(cidr_valid(F.col("cidr")))
            .select("id", "name", "cluster_id", "group_id", net.alias("lo"), bc.alias("hi"),
                    prefix.alias("prefix")))


def address_in_range(ip_addrs: DataFrame, networks: DataFrame) -> DataFrame:
    """Whether every assigned address lies in its network's CIDR and in one of its ranges."""
    net, bc, _ = cidr_bounds(F.col("cidr"))
    nets = networks.select(F.col("id").alias("network"), F.lit(True).alias("_found"),
                           net.alias("_lo"), bc.alias("_hi"), "ip_ranges")
    ip = ipv4_to_long(F.col("ip_addr"))
    joined = ip_addrs.select("id", "network", "ip_addr", ip.alias("_ip")).join(nets, "network", "left")
    in_cidr = F.when(F.col("_found").isNull() | F.col("_lo").isNull() | F.col("_ip").isNull(),
                     F.lit(None).cast("boolean")).otherwise(F.col("_ip").between(F.col("_lo"), F.col("_hi")))
    hit = F.exists(F.coalesce("ip_ranges", F.array()),
                   lambda r: F.coalesce((ipv4_to_long(r["first"]) <= F.col("_ip"))
                                        & (F.col("_ip") <= ipv4_to_long(r["last"])), F.lit(False)))
    in_range = F.when(F.col("_found").isNull() | F.col("_ip").isNull(), F.lit(None).cast("boolean")).otherwise(hit)
    return joined.select(F.col("id").alias("ip_addr_id"), F.col("network").alias("network_id"),
                         in_cidr.alias("in_cidr"), in_range.alias("in_range"))


def interval_overlaps(networks: DataFrame) -> DataFrame:
    """Intersecting address spaces within each cluster, and of each cluster's
    networks against the global admin network."""
    spaces = network_spaces(networks)
    cl = spaces.where(F.col("cluster_id").isNotNull())
    admin = spaces.where(F.col("cluster_id").isNull() & (F.col("name") == "admin"))

    def side(df, tag, scope=True):
        cols = [F.col("id").alias(f"id_{tag}"), F.col("lo").alias(f"lo_{tag}"), F.col("hi").alias(f"hi_{tag}")]
        if scope:
            cols.append(F.col("cluster_id"))
        else:
            cols.append(F.lit(0).cast("bigint").alias("_scope"))
        return df.select(*cols)

    within = overlap_join(side(cl, "a"), side(cl, "b"), ["cluster_id"], "lo_a", "hi_a", "lo_b", "hi_b") \
        .where(F.col("id_a") < F.col("id_b"))
    cl_scope = cl.select(F.col("id").alias("id_a"), F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"),
                         F.col("cluster_id"), F.lit(0).cast("bigint").alias("_scope"))
    vs_admin = overlap_join(cl_scope, side(admin, "b", scope=False), ["_scope"], "lo_a", "hi_a", "lo_b", "hi_b") \
        .where(F.col("id_a") != F.col("id_b")).drop("_scope")
    pairs = within.unionByName(vs_admin)
    return pairs.select(
        "cluster_id",
        F.least("id_a", "id_b").alias("network_a"), F.greatest("id_a", "id_b").alias("network_b"),
        long_to_ipv4(F.greatest("lo_a", "lo_b")).alias("overlap_first"),
        long_to_ipv4(F.least("hi_a", "hi_b")).alias("overlap_last"))


def network_interfaces(nodes: DataFrame) -> DataFrame:
    """Every interface (ether or bond) carrying each network id."""
    ifaces = nodes.select(F.col("id").alias("node_id"), F.explode("interfaces").alias("i"))
    return (ifaces.select(F.explode(F.array_distinct("i.assigned_networks")).alias("network_id"),
                          F.col("i.id").alias("interface_id"), "node_id", F.col("i.type").alias("type"))
            .dropDuplicates(["network_id", "interface_id"]))


def node_networks(nodes: DataFrame, networks: DataFrame, ip_addrs: DataFrame) -> DataFrame:
    """Every network a node carries, with device, VLAN, address/prefix, netmask and broadcast."""
    carried = (nodes.select(F.col("id").alias("node_id"), F.col("ip").alias("node_ip"),
                            F.explode("interfaces").alias("i"))
               .select("node_id", "node_ip", F.col("i.id").alias("iid"), F.col("i.name").alias("iname"),
                       F.explode(F.array_distinct("i.assigned_networks")).alias("network_id"))
               .groupBy("node_id", "network_id")
               .agg(F.min(F.struct("iid", "iname")).alias("_dev"), F.first("node_ip").alias("node_ip")))
    net, bc, prefix = cidr_bounds(F.col("cidr"))
    nets = networks.select(F.col("id").alias("network_id"), F.col("name").alias("network_name"),
                           F.col("vlan_start").alias("vlan"), "cidr", prefix.alias("_prefix"),
                           F.when(cidr_valid(F.col("cidr")), long_to_ipv4(prefix_mask(prefix))).alias("netmask"),
                           long_to_ipv4(bc).alias("broadcast"))
    addr = (ip_addrs.where(F.col("node").isNotNull())
            .groupBy(F.col("node").alias("node_id"), F.col("network").alias("network_id"))
            .agg(F.min_by("ip_addr", "id").alias("_addr")))
    j = carried.join(nets, "network_id", "left").join(addr, ["node_id", "network_id"], "left")
    address = F.coalesce(F.col("_addr"), F.when(F.col("network_name") == "admin", F.col("node_ip")))
    ip = F.when(address.isNotNull() & F.col("_prefix").isNotNull(),
                F.concat(address, F.lit("/"), F.col("_prefix").cast("string")))
    return j.select("node_id", "network_id", "network_name", F.col("_dev.iname").alias("device"), "vlan",
                    "cidr", ip.alias("ip"), "netmask", "broadcast")


def foreign_networks(nodes: DataFrame, networks: DataFrame) -> DataFrame:
    """Per node, network names whose (name, cidr) pairs differ between the
    node's group and its own interface assignments (symmetric difference)."""
    nets = networks.select(F.col("id").alias("nid"), "name", "cidr", "group_id")
    admin_ids = networks.where((F.col("name") == "admin")).select(F.col("id").alias("nid"))
    group_set = (nodes.where(F.col("group_id").isNotNull()).select(F.col("id").alias("node_id"), "group_id")
                 .join(nets, "group_id").select("node_id", "name", "cidr").distinct())
    assigned = (nodes.select(F.col("id").alias("node_id"), F.explode("interfaces").alias("i"))
                .select("node_id", F.explode("i.assigned_networks").alias("nid")).distinct()
                .join(admin_ids, "nid", "left_anti"))
    node_set = assigned.join(nets, "nid").select("node_id", "name", "cidr").distinct()
    key = ["node_id", "name", "cidr"]
    only_group = group_set.join(node_set, [group_set[k].eqNullSafe(node_set[k]) for k in key], "left_anti")
    only_node = node_set.join(group_set, [node_set[k].eqNullSafe(group_set[k]) for k in key], "left_anti")
    diff = only_group.unionByName(only_node)
    grouped = (diff.groupBy("node_id", "name")
               .agg(F.array_sort(F.collect_set("cidr")).alias("_c"), F.bool_or(F.col("cidr").isNull()).alias("_n")))
    with_null = F.concat(F.col("_c"), F.array(F.lit(None).cast("string")))
    return grouped.select("node_id", "name", F.when(F.col("_n"), with_null).otherwise(F.col("_c")).alias("cidrs"))


def fallback_join(nodes: DataFrame, networks: DataFrame) -> DataFrame:
    """Admin network and admin interface of every node, with fallbacks: the
    group's admin network else the global one; the interface carrying it, else
    one whose address is in its CIDR, else the lowest id."""
    admins = networks.where(F.col("name") == "admin")
    by_group = (admins.where(F.col("group_id").isNotNull()).groupBy("group_id")
                .agg(F.min("id").alias("_grp_admin")))
    glob = admins.where(F.col("group_id").isNull()).select(F.min("id")).scalar()
    n = (nodes.select("id", "group_id", "interfaces")
         .join(by_group, "group_id", "left")
         .withColumn("admin_network_id", F.coalesce("_grp_admin", glob)))
    net, bc, _ = cidr_bounds(F.col("cidr"))
    cidr_of = admins.select(F.col("id").alias("admin_network_id"), net.alias("_lo"), bc.alias("_hi"))
    n = n.join(cidr_of, "admin_network_id", "left")
    ifs = F.coalesce("interfaces", F.array())
    carrying = F.filter(ifs, lambda i: F.coalesce(F.array_contains(i["assigned_networks"], F.col("admin_network_id")),
                                                  F.lit(False)))
    in_cidr = F.filter(ifs, lambda i: F.coalesce(ipv4_to_long(i["ip_addr"]).between(F.col("_lo"), F.col("_hi")),
                                                 F.lit(False)))

    def lowest(arr):
        return F.array_min(F.transform(arr, lambda i: F.struct(i["id"].alias("id"), i["name"].alias("name"))))

    pick = F.coalesce(lowest(carrying), lowest(in_cidr), lowest(ifs))
    return n.select(F.col("id").alias("node_id"), "admin_network_id",
                    pick["id"].alias("admin_interface_id"), pick["name"].alias("admin_interface"))


def address_conflicts(nodes: DataFrame) -> DataFrame:
    """Interface IPs on NICs with different MACs, and MACs on more than one node."""
    e = (nodes.select(F.col("id").alias("node_id"), F.explode("interfaces").alias("i"))
         .select("node_id", F.col("i.ip_addr").alias("ip"), F.lower("i.mac").alias("mac")))
    ip_rows = (e.where(F.col("ip").isNotNull()).groupBy("ip")
               .agg(F.array_sort(F.collect_set("mac")).alias("macs"),
                    F.array_sort(F.collect_set("node_id")).alias("node_ids"))
               .where(F.size("macs") >= 2)
               .select(F.lit("ip_on_two_macs").alias("kind"), F.col("ip").alias("value"), "macs", "node_ids"))
    mac_rows = (e.where(F.col("mac").isNotNull()).groupBy("mac")
                .agg(F.array_sort(F.collect_set("node_id")).alias("node_ids"))
                .where(F.size("node_ids") >= 2)
                .select(F.lit("mac_on_two_nodes").alias("kind"), F.col("mac").alias("value"),
                        F.array(F.col("mac")).alias("macs"), "node_ids"))
    return ip_rows.unionByName(mac_rows)


def dedup_keep_latest(ip_addrs: DataFrame) -> DataFrame:
    """Flag the highest id per (network, ip_addr) as kept, the others not.
    The highest ids come from a grouped max (combined map-side), so a key
    repeated on a large share of the rows is never one task's window."""
    top = ip_addrs.groupBy("network", "ip_addr").agg(F.max("id").alias("_top"))
    keyed = ip_addrs.select("id", "network", "ip_addr")
    return (keyed.join(top, [keyed.network.eqNullSafe(top.network), keyed.ip_addr.eqNullSafe(top.ip_addr)], "left")
            .select("id", (F.col("id") == F.col("_top")).alias("kept")))


def dedup_table_version(ip_addrs: DataFrame, soft: bool = False) -> DataFrame:
    """The new address table: losers removed, or kept and marked deleted when soft."""
    flagged = ip_addrs.join(dedup_keep_latest(ip_addrs), "id")
    if soft:
        return flagged.withColumn("deleted", ~F.col("kept")).drop("kept")
    return flagged.where("kept").drop("kept")


def normalize_addresses(nodes: DataFrame) -> DataFrame:
    """Validity flags, integer IPv4 values and canonical MACs of the node table."""
    return nodes.select(F.col("id").alias("node_id"), ipv4_valid(F.col("ip")).alias("ip_valid"),
                        ipv4_to_long(F.col("ip")).alias("ip_int"), mac_valid(F.col("mac")).alias("mac_valid"),
                        mac_canonical(F.col("mac")).alias("mac_canonical"))


def run_expand_cidrs(spark: SparkSession, base: str) -> DataFrame:
    return expand_cidrs(Fleet(spark, base).networks)


def run_address_in_range(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return address_in_range(t.ip_addrs, t.networks)


def run_interval_overlaps(spark: SparkSession, base: str) -> DataFrame:
    return interval_overlaps(Fleet(spark, base).networks)


def run_network_interfaces(spark: SparkSession, base: str) -> DataFrame:
    return network_interfaces(Fleet(spark, base).nodes)


def run_node_networks(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return node_networks(t.nodes, t.networks, t.ip_addrs)


def run_foreign_networks(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return foreign_networks(t.nodes, t.networks)


def run_fallback_join(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return fallback_join(t.nodes, t.networks)


def run_address_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return address_conflicts(Fleet(spark, base).nodes)


def run_dedup_keep_latest(spark: SparkSession, base: str) -> DataFrame:
    return dedup_keep_latest(Fleet(spark, base).ip_addrs)


def run_normalize_addresses(spark: SparkSession, base: str) -> DataFrame:
    return normalize_addresses(Fleet(spark, base).nodes)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

NETWORK_INTERFACES_SQL = """
SELECT DISTINCT ON (network_id, interface_id) network_id, interface_id, node_id, type FROM (
  SELECT unnest(list_distinct(i.assigned_networks)) AS network_id, i.id AS interface_id, n.id AS node_id, i.type
  FROM nodes n, unnest(n.interfaces) AS u(i))
"""

DEDUP_KEEP_LATEST_SQL = """
SELECT id, id = max(id) OVER (PARTITION BY network, ip_addr) AS kept FROM ip_addrs
"""

ADDRESS_CONFLICTS_SQL = """
WITH e AS (SELECT n.id AS node_id, i.ip_addr AS ip, lower(i.mac) AS mac FROM nodes n, unnest(n.interfaces) AS u(i))
SELECT 'ip_on_two_macs' AS kind, ip AS value, list_sort(list(DISTINCT mac) FILTER (WHERE mac IS NOT NULL)) AS macs,
       list_sort(list(DISTINCT node_id)) AS node_ids
FROM e WHERE ip IS NOT NULL GROUP BY ip HAVING count(DISTINCT mac) >= 2
UNION ALL
SELECT 'mac_on_two_nodes', mac, [mac], list_sort(list(DISTINCT node_id)) FROM e WHERE mac IS NOT NULL
GROUP BY mac HAVING count(DISTINCT node_id) >= 2
"""

DUCK_DOTTED_SQL = "concat_ws('.', ({x} >> 24) & 255, ({x} >> 16) & 255, ({x} >> 8) & 255, {x} & 255)"

EXPAND_CIDRS_SQL = """
WITH c AS (
  SELECT id, cidr, gateway, regexp_matches(cidr, '""" + CIDR_RE + """') AS valid
  FROM networks WHERE cidr IS NOT NULL),
p AS (
  SELECT id, valid, gateway,
         CASE WHEN valid THEN CAST(split_part(cidr, '/', 2) AS INTEGER) END AS prefix,
         CASE WHEN valid THEN CAST(split_part(split_part(cidr, '/', 1), '.', 1) AS BIGINT) * 16777216
              + CAST(split_part(split_part(cidr, '/', 1), '.', 2) AS BIGINT) * 65536
              + CAST(split_part(split_part(cidr, '/', 1), '.', 3) AS BIGINT) * 256
              + CAST(split_part(split_part(cidr, '/', 1), '.', 4) AS BIGINT) END AS addr
  FROM c),
q AS (SELECT *, (CAST(1 AS BIGINT) << (32 - prefix)) AS block FROM p),
r AS (SELECT *, addr - addr % block AS net FROM q)
SELECT id AS network_id, valid,
       CASE WHEN valid THEN """ + DUCK_DOTTED_SQL.format(x="net") + """ END AS network,
       prefix,
       CASE WHEN valid THEN """ + DUCK_DOTTED_SQL.format(x="(4294967296 - block)") + """ END AS netmask,
       CASE WHEN valid THEN """ + DUCK_DOTTED_SQL.format(x="(net + block - 1)") + """ END AS broadcast,
       CASE WHEN valid THEN block END AS size,
       CASE WHEN valid THEN """ + DUCK_DOTTED_SQL.format(x="(net + CASE WHEN gateway IS NOT NULL THEN 2 ELSE 1 END)") + """ END
         AS first_usable,
       CASE WHEN valid THEN """ + DUCK_DOTTED_SQL.format(x="(net + block - 2)") + """ END AS last_usable
FROM r
"""

# IPv4 text to integer in DuckDB, null unless the text is a valid dotted address.
DUCK_IPV4_SQL = ("CASE WHEN regexp_matches({x}, '" + IPV4_RE
            + "') THEN CAST(split_part({x}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({x}, '.', 2) AS BIGINT) * 65536"
            " + CAST(split_part({x}, '.', 3) AS BIGINT) * 256 + CAST(split_part({x}, '.', 4) AS BIGINT) END")

_DUCK_SPACES = """
spaces AS (
  SELECT id, name, cluster_id, group_id, gateway, ip_ranges,
         CASE WHEN regexp_matches(cidr, '""" + CIDR_RE + """') THEN CAST(split_part(cidr, '/', 2) AS INTEGER) END AS prefix,
         """ + DUCK_IPV4_SQL.format(x="split_part(cidr, '/', 1)") + """ AS addr
  FROM networks),
bounds AS (
  SELECT *, addr - addr % (CAST(1 AS BIGINT) << (32 - prefix)) AS lo,
         addr - addr % (CAST(1 AS BIGINT) << (32 - prefix)) + (CAST(1 AS BIGINT) << (32 - prefix)) - 1 AS hi
  FROM spaces WHERE prefix IS NOT NULL)
"""

ADDRESS_IN_RANGE_SQL = """
WITH """ + _DUCK_SPACES + """,
a AS (SELECT id, network, """ + DUCK_IPV4_SQL.format(x="ip_addr") + """ AS ip FROM ip_addrs)
SELECT a.id AS ip_addr_id, a.network AS network_id,
  CASE WHEN n.id IS NULL OR a.ip IS NULL OR b.lo IS NULL THEN NULL ELSE a.ip BETWEEN b.lo AND b.hi END AS in_cidr,
  CASE WHEN n.id IS NULL OR a.ip IS NULL THEN NULL
       ELSE coalesce((SELECT bool_or(coalesce(a.ip BETWEEN """ + DUCK_IPV4_SQL.format(x="r.first") + """ AND """ + \
    DUCK_IPV4_SQL.format(x="r.last") + """, false)) FROM unnest(n.ip_ranges) AS u(r)), false) END AS in_range
FROM a LEFT JOIN networks n ON n.id = a.network LEFT JOIN bounds b ON b.id = a.network
"""

INTERVAL_OVERLAPS_SQL = """
WITH """ + _DUCK_SPACES + """,
cl AS (SELECT * FROM bounds WHERE cluster_id IS NOT NULL),
adm AS (SELECT * FROM bounds WHERE cluster_id IS NULL AND name = 'admin')
SELECT a.cluster_id, least(a.id, b.id) AS network_a, greatest(a.id, b.id) AS network_b,
       """ + DUCK_DOTTED_SQL.format(x="greatest(a.lo, b.lo)") + """ AS overlap_first,
       """ + DUCK_DOTTED_SQL.format(x="least(a.hi, b.hi)") + """ AS overlap_last
FROM cl a JOIN cl b ON a.cluster_id = b.cluster_id AND a.id < b.id AND a.lo <= b.hi AND b.lo <= a.hi
UNION ALL
SELECT a.cluster_id, least(a.id, b.id), greatest(a.id, b.id),
       """ + DUCK_DOTTED_SQL.format(x="greatest(a.lo, b.lo)") + """, """ + DUCK_DOTTED_SQL.format(x="least(a.hi, b.hi)") + """
FROM cl a JOIN adm b ON a.id <> b.id AND a.lo <= b.hi AND b.lo <= a.hi
"""

NORMALIZE_ADDRESSES_SQL = """
SELECT id AS node_id, CASE WHEN ip IS NULL THEN NULL ELSE regexp_matches(ip, '""" + IPV4_RE + """') END AS ip_valid,
  """ + DUCK_IPV4_SQL.format(x="ip") + """ AS ip_int,
  CASE WHEN mac IS NULL THEN NULL ELSE regexp_matches(mac, '^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}$')
       OR regexp_matches(mac, '^[0-9A-Fa-f]{2}(-[0-9A-Fa-f]{2}){5}$') END AS mac_valid,
  CASE WHEN regexp_matches(mac, '^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}$')
         OR regexp_matches(mac, '^[0-9A-Fa-f]{2}(-[0-9A-Fa-f]{2}){5}$') THEN lower(replace(mac, '-', ':')) END
    AS mac_canonical
FROM nodes
"""

FALLBACK_JOIN_SQL = """
WITH """ + _DUCK_SPACES + """,
g AS (SELECT group_id, min(id) AS gid FROM networks WHERE name = 'admin' AND group_id IS NOT NULL GROUP BY group_id),
n AS (SELECT x.id, x.interfaces, coalesce(g.gid, (SELECT min(id) FROM networks WHERE name = 'admin' AND group_id IS NULL))
        AS admin_network_id FROM nodes x LEFT JOIN g ON g.group_id = x.group_id),
e AS (SELECT n.id, n.admin_network_id, u.i.id AS iid, u.i.name AS iname,
             coalesce(list_contains(u.i.assigned_networks, n.admin_network_id), false) AS carries,
             coalesce(""" + DUCK_IPV4_SQL.format(x="u.i.ip_addr") + """ BETWEEN b.lo AND b.hi, false) AS in_cidr
      FROM n LEFT JOIN bounds b ON b.id = n.admin_network_id, unnest(n.interfaces) AS u(i)),
pick AS (SELECT id, f.i AS iid, f.n AS iname FROM (
           SELECT id, arg_min(struct_pack(i := iid, n := iname), (CASE WHEN carries THEN 0 WHEN in_cidr THEN 1 ELSE 2 END, iid))
                  AS f FROM e GROUP BY id))
SELECT n.id AS node_id, n.admin_network_id, pick.iid AS admin_interface_id, pick.iname AS admin_interface
FROM n LEFT JOIN pick ON pick.id = n.id
"""

NODE_NETWORKS_SQL = """
WITH """ + _DUCK_SPACES + """,
c AS (SELECT x.id AS node_id, x.ip AS node_ip, u.i.id AS iid, u.i.name AS iname,
             unnest(list_distinct(u.i.assigned_networks)) AS network_id
      FROM nodes x, unnest(x.interfaces) AS u(i)),
d AS (SELECT node_id, network_id, any_value(node_ip) AS node_ip, arg_min(struct_pack(n := iname), iid).n AS device
      FROM c GROUP BY node_id, network_id),
a AS (SELECT node, network, arg_min(ip_addr, id) AS ip FROM ip_addrs WHERE node IS NOT NULL GROUP BY ALL)
SELECT d.node_id, d.network_id, n.name AS network_name, d.device, n.vlan_start AS vlan, n.cidr,
       CASE WHEN coalesce(a.ip, CASE WHEN n.name = 'admin' THEN d.node_ip END) IS NOT NULL AND b.prefix IS NOT NULL
            THEN coalesce(a.ip, CASE WHEN n.name = 'admin' THEN d.node_ip END) || '/' || b.prefix END AS ip,
       CASE WHEN b.prefix IS NOT NULL THEN """ + DUCK_DOTTED_SQL.format(x="(4294967296 - (CAST(1 AS BIGINT) << (32 - b.prefix)))") + """ END AS netmask,
       CASE WHEN b.prefix IS NOT NULL THEN """ + DUCK_DOTTED_SQL.format(x="b.hi") + """ END AS broadcast
FROM d LEFT JOIN networks n ON n.id = d.network_id LEFT JOIN bounds b ON b.id = d.network_id
LEFT JOIN a ON a.node = d.node_id AND a.network = d.network_id
"""

FOREIGN_NETWORKS_SQL = """
WITH g AS (SELECT DISTINCT n.id AS node_id, w.name, w.cidr FROM nodes n JOIN networks w ON w.group_id = n.group_id
           WHERE n.group_id IS NOT NULL),
a AS (SELECT DISTINCT n.id AS node_id, unnest(u.i.assigned_networks) AS nid FROM nodes n, unnest(n.interfaces) AS u(i)),
s AS (SELECT DISTINCT a.node_id, w.name, w.cidr FROM a JOIN networks w ON w.id = a.nid
      WHERE a.nid NOT IN (SELECT id FROM networks WHERE name = 'admin')),
d AS ((SELECT * FROM g EXCEPT SELECT * FROM s) UNION ALL (SELECT * FROM s EXCEPT SELECT * FROM g))
SELECT node_id, name, list_sort(list(DISTINCT cidr), 'ASC', 'NULLS LAST') AS cidrs FROM d GROUP BY node_id, name
"""
