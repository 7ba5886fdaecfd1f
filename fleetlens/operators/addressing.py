"""Free-address search and address assignment without expanding address ranges.

A network's ranges are merged into disjoint intervals; every used address
(any ip_addrs row, plus the network's gateway) that falls inside cuts an
interval into free segments.  Running sums of segment sizes give each free
address its rank, so only the addresses that are actually handed out are ever
materialised.  Prefix sums and per-key ranks are computed over the whole
table in range-partitioned order, so one network holding a large share of the
addresses is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.functions.intervals import overlap_join
from fleetlens.functions.net import ipv4_to_long, long_to_ipv4
from fleetlens.functions.ordering import cumsum_in_key, global_rank, previous_in_key
from fleetlens.sources.tables import Fleet

ASSIGNED_NETWORKS = ["public", "management", "storage"]


def merged_ranges(networks: DataFrame) -> DataFrame:
    """Disjoint, non-adjacent intervals (network_id, lo, hi) covering each
    network's ranges; entries with first > last or invalid bounds are empty."""
    r = (networks.select(F.col("id").alias("network_id"), F.explode("ip_ranges").alias("r"))
         .select("network_id", ipv4_to_long(F.col("r.first")).alias("lo"), ipv4_to_long(F.col("r.last")).alias("hi"))
         .where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))))
    # a network has a handful of range entries: a window per network is small
    w = Window.partitionBy("network_id").orderBy("lo", "hi")
    prev_reach = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = r.withColumn("_new", F.when(prev_reach.isNull() | (F.col("lo") > prev_reach + 1), 1).otherwise(0))
    islands = flagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("network_id", "_island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")) \
        .drop("_island")


def free_segments(networks: DataFrame, ip_addrs: DataFrame) -> DataFrame:
    """Free segments (network_id, seg_lo, seg_hi, size) in address order."""
    ranges = merged_ranges(networks)
    used = (ip_addrs.select(ipv4_to_long(F.col("ip_addr")).alias("p")).where(F.col("p").isNotNull()).distinct())
    spans = ranges.select("network_id", F.col("lo").alias("r_lo"), F.col("hi").alias("r_hi"),
                          F.lit(0).alias("_s"))
    pts = used.select(F.col("p").alias("p_lo"), F.col("p").alias("p_hi"), F.lit(0).alias("_s"))
    hits = overlap_join(pts, spans, ["_s"], "p_lo", "p_hi", "r_lo", "r_hi").select(
        "network_id", "r_lo", "r_hi", F.col("p_lo").alias("p"))
    gw = (networks.select(F.col("id").alias("network_id"), ipv4_to_long(F.col("gateway")).alias("p"))
          .where(F.col("p").isNotNull()).join(spans.drop("_s"), "network_id")
          .where(F.col("p").between(F.col("r_lo"), F.col("r_hi"))).select("network_id", "r_lo", "r_hi", "p"))
    blocked = hits.unionByName(gw).distinct()
    # each blocked point closes the segment that starts after the previous one
    prev = previous_in_key(blocked, ["network_id", "r_lo"], ["p"], F.shiftright(F.col("p"), 16), ["p"])
    before = prev.select("network_id", F.when(F.col("prev_p").isNotNull(), F.col("prev_p") + 1)
                         .otherwise(F.col("r_lo")).alias("seg_lo"), (F.col("p") - 1).alias("seg_hi"))
    last_point = blocked.groupBy("network_id", "r_lo", "r_hi").agg(F.max("p").alias("m"))
    tails = (spans.drop("_s").join(last_point, ["network_id", "r_lo", "r_hi"], "left")
             .select("network_id", F.coalesce(F.col("m") + 1, F.col("r_lo")).alias("seg_lo"),
                     F.col("r_hi").alias("seg_hi")))
    segs = before.unionByName(tails).where(F.col("seg_lo") <= F.col("seg_hi"))
    return segs.withColumn("size", F.col("seg_hi") - F.col("seg_lo") + 1)


def ranked_free(networks: DataFrame, ip_addrs: DataFrame, demand: DataFrame) -> DataFrame:
    """The first ``want`` free addresses of each network in ``demand``
    (network_id, want) as (network_id, rank, ip)."""
    segs = free_segments(networks, ip_addrs).join(demand, "network_id")
    segs = cumsum_in_key(segs, ["network_id"], [F.col("seg_lo").asc()], "size", "cum")
    segs = segs.withColumn("before", F.col("cum") - F.col("size")).where(F.col("before") < F.col("want"))
    take = F.least(F.col("size"), F.col("want") - F.col("before"))
    return (segs.select("network_id", "seg_lo", "before", F.explode(F.sequence(F.lit(0).cast("bigint"), take - 1)).alias("k"))
            .select("network_id", (F.col("before") + F.col("k") + 1).alias("rank"), (F.col("seg_lo") + F.col("k")).alias("ip")))


def free_addresses(networks: DataFrame, ip_addrs: DataFrame, n: int = 1) -> DataFrame:
    """The first N free addresses of every network with ranges; null past the end."""
    with_ranges = networks.where(F.size("ip_ranges") > 0).select(F.col("id").alias("network_id"))
    demand = with_ranges.withColumn("want", F.lit(n).cast("bigint"))
    got = ranked_free(networks, ip_addrs, demand)
    slots = with_ranges.select("network_id", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("rank"))
    return (slots.join(got.withColumn("rank", F.col("rank").cast("int")), ["network_id", "rank"], "left")
            .select("network_id", F.col("rank").cast("int").alias("rank"), long_to_ipv4(F.col("ip")).alias("ip_addr")))


def assign_addresses(nodes: DataFrame, networks: DataFrame, ip_addrs: DataFrame) -> DataFrame:
    """One address per deployable node in each public, management and storage
    network of its group: a valid existing one is kept, the k-th waiting node
    of a network takes its k-th free address."""
    nets = networks.where(F.col("name").isin(ASSIGNED_NETWORKS) & (F.size("ip_ranges") > 0)
                          & F.col("group_id").isNotNull()).select(F.col("id").alias("network_id"), "group_id")
    pairs = (nodes.where(F.col("group_id").isNotNull() & ~F.coalesce(F.col("pending_deletion"), F.lit(False)))
             .select(F.col("id").alias("node_id"), "group_id").join(nets, "group_id").drop("group_id"))
    ranges = merged_ranges(networks)
    own = (ip_addrs.where(F.col("node").isNotNull())
           .select("id", F.col("node").alias("node_id"), F.col("network").alias("network_id"), "ip_addr",
                   ipv4_to_long(F.col("ip_addr")).alias("p"))
           .join(pairs, ["node_id", "network_id"], "left_semi"))
    in_range = (own.join(ranges, "network_id").where(F.col("p").between(F.col("lo"), F.col("hi")))
                .groupBy("node_id", "network_id").agg(F.min_by("ip_addr", "id").alias("kept_ip")))
    waiting = pairs.join(in_range, ["node_id", "network_id"], "left_anti")
    ranked = global_rank(waiting, [F.col("network_id").asc(), F.col("node_id").asc()], "_g")
    first = ranked.groupBy("network_id").agg(F.min("_g").alias("_f"), F.count(F.lit(1)).alias("want"))
    ranked = ranked.join(first.select("network_id", "_f"), "network_id").select(
        "node_id", "network_id", (F.col("_g") - F.col("_f") + 1).alias("rank"))
    free = ranked_free(networks, ip_addrs, first.select("network_id", "want"))
    given = (ranked.join(free, ["network_id", "rank"], "left")
             .select("node_id", "network_id", long_to_ipv4(F.col("ip")).alias("ip_addr"), F.lit(False).alias("kept")))
    kept = in_range.select("node_id", "network_id", F.col("kept_ip").alias("ip_addr"), F.lit(True).alias("kept"))
    return kept.unionByName(given)


def run_free_addresses(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return free_addresses(t.networks, t.ip_addrs, n=1)


def run_assign_addresses(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return assign_addresses(t.nodes, t.networks, t.ip_addrs)


# --------------------------------------------------------------------------- reference SQL (DuckDB)
# The literal definition: every address of every range is listed, which is
# only affordable on small tables; the Spark job never expands a range.

def _free_sql() -> tuple[str, str]:
    from fleetlens.operators.network import DUCK_DOTTED_SQL, DUCK_IPV4_SQL
    return """
WITH r AS (SELECT w.id AS network_id, """ + DUCK_IPV4_SQL.format(x="u.r.first") + """ AS lo,
                  """ + DUCK_IPV4_SQL.format(x="u.r.last") + """ AS hi, """ + DUCK_IPV4_SQL.format(x="w.gateway") + """ AS gw
           FROM networks w, unnest(w.ip_ranges) AS u(r)),
cand AS (SELECT DISTINCT network_id, gw, unnest(generate_series(lo, hi)) AS a FROM r
         WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi),
used AS (SELECT DISTINCT """ + DUCK_IPV4_SQL.format(x="ip_addr") + """ AS a FROM ip_addrs),
free AS (SELECT network_id, a, row_number() OVER (PARTITION BY network_id ORDER BY a) AS rank FROM cand
         WHERE a IS DISTINCT FROM gw AND a NOT IN (SELECT a FROM used WHERE a IS NOT NULL))
""", DUCK_DOTTED_SQL


def _free_addresses_sql(n: int) -> str:
    head, dotted = _free_sql()
    return head + f""",
slots AS (SELECT id AS network_id, unnest(range(1, {n} + 1)) AS rank FROM networks WHERE len(ip_ranges) > 0)
SELECT s.network_id, CAST(s.rank AS INTEGER) AS rank,
       CASE WHEN f.a IS NOT NULL THEN """ + dotted.format(x="f.a") + """ END AS ip_addr
FROM slots s LEFT JOIN free f ON f.network_id = s.network_id AND f.rank = s.rank
"""


FREE_ADDRESSES_SQL = _free_addresses_sql(1)


def _assign_sql() -> str:
    from fleetlens.operators.network import DUCK_IPV4_SQL
    head, dotted = _free_sql()
    return head + """,
nets AS (SELECT id AS network_id, group_id FROM networks
         WHERE name IN ('public', 'management', 'storage') AND len(ip_ranges) > 0 AND group_id IS NOT NULL),
pairs AS (SELECT n.id AS node_id, w.network_id FROM nodes n JOIN nets w ON w.group_id = n.group_id
          WHERE n.group_id IS NOT NULL AND NOT coalesce(n.pending_deletion, false)),
kept AS (SELECT p.node_id, p.network_id, arg_min(a.ip_addr, a.id) AS ip FROM pairs p
         JOIN ip_addrs a ON a.node = p.node_id AND a.network = p.network_id
         JOIN r ON r.network_id = p.network_id
           AND """ + DUCK_IPV4_SQL.format(x="a.ip_addr") + """ BETWEEN r.lo AND r.hi
         GROUP BY ALL),
waiting AS (SELECT p.*, row_number() OVER (PARTITION BY p.network_id ORDER BY p.node_id) AS rank FROM pairs p
            WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.node_id = p.node_id AND k.network_id = p.network_id))
SELECT node_id, network_id, ip AS ip_addr, true AS kept FROM kept
UNION ALL
SELECT w.node_id, w.network_id, CASE WHEN f.a IS NOT NULL THEN """ + dotted.format(x="f.a") + """ END, false
FROM waiting w LEFT JOIN free f ON f.network_id = w.network_id AND f.rank = w.rank
"""


ASSIGN_ADDRESSES_SQL = _assign_sql()
