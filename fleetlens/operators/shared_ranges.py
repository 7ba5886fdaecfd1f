"""Addresses for networks whose ranges overlap, so that one given out is lost to the others.

Networks take their addresses in id order, each the lowest ones still free.  Networks that
share addresses with no other one are served by ranks alone.  Those that do form a space of
overlapping ranges; its networks are served one after the other in one task.  A space gives
out at most the addresses it has, and only that many free ones are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.docs import network_meta
from fleetlens.functions.intervals import overlap_join
from fleetlens.functions.net import ipv4_to_long, long_to_ipv4
from fleetlens.functions.ordering import cumsum_in_key, global_rank
from fleetlens.operators.addressing import free_segments, merged_ranges, ranked_free
from fleetlens.operators.network import fallback_join
from fleetlens.session import ensure_checkpoint_dir
from fleetlens.sources.tables import Fleet

HA_MODES = ("ha_full", "ha_compact")


def address_spaces(ranges: DataFrame) -> DataFrame:
    """The space of each network of ``ranges`` (network_id, lo, hi): network_id and space.

    Networks are in one space if their ranges overlap, also by way of others.  A space is named
    after its lowest address.
    """
    ensure_checkpoint_dir(ranges.sparkSession)
    ranges = ranges.select("network_id", "lo", "hi").checkpoint()
    blocks = ranges.select("lo", "hi").distinct().withColumn("_s", F.lit(0))
    other = blocks.select("_s", F.col("lo").alias("lo2"), F.col("hi").alias("hi2"))
    near = overlap_join(blocks, other, ["_s"], "lo", "hi", "lo2", "hi2").select("lo", "hi", "lo2", "hi2").checkpoint()
    named, before = ranges.withColumn("space", F.col("lo")), None
    while True:
        own = named.groupBy("network_id").agg(F.min("space").alias("own"))
        block = named.join(own, "network_id").groupBy(F.col("lo").alias("lo2"), F.col("hi").alias("hi2")).agg(
            F.min("own").alias("space"))
        named = ranges.join(near.join(block, ["lo2", "hi2"]).groupBy("lo", "hi").agg(F.min("space").alias("space")),
                            ["lo", "hi"]).checkpoint()
        now = named.agg(F.sum("space")).first()[0]  # names only get lower
        if now == before:
            return named.groupBy("network_id").agg(F.min("space").alias("space"))
        before = now


def _served(space: pd.DataFrame) -> Iterator[tuple[int, int, int]]:
    """Network, rank and address for every address that a space gives out."""
    after: dict[int, int] = {}  # from an address given out to one that may be free

    def free(address: int) -> int:
        passed = []
        while address in after:
            passed.append(address)
            address = after[address]
        after.update(dict.fromkeys(passed, address))
        return address

    for network, segments in space.sort_values(["network_id", "seg_lo"]).groupby("network_id"):
        given = 0
        for low, high, want in segments[["seg_lo", "seg_hi", "want"]].itertuples(index=False):
            while given < want and (address := free(low)) <= high:
                given += 1
                after[address] = address + 1
                yield network, given, address


def claimed_free(networks: DataFrame, ip_addrs: DataFrame, demand: DataFrame) -> DataFrame:
    """Free addresses for ``demand`` (network_id, want), none of them twice: network_id, rank and ip.

    Networks come in id order, and each takes the lowest addresses of its ranges that are in no
    row of ``ip_addrs``, are not its gateway and were not taken before.
    """
    asking = networks.join(demand.select(F.col("network_id").alias("id")), "id", "left_semi")
    spaces = address_spaces(merged_ranges(asking)).join(demand, "network_id")
    total = spaces.groupBy("space").agg(F.sum("want").alias("total"), F.count("*").alias("n"))
    spaces = spaces.join(total, "space").checkpoint()
    alone = ranked_free(asking, ip_addrs, spaces.where("n = 1").select("network_id", "want"))
    segments = free_segments(asking, ip_addrs).join(spaces.where("n > 1"), "network_id")
    segments = cumsum_in_key(segments, ["network_id"], [F.col("seg_lo").asc()], "size", "cum")
    # the others of a space take at most what all want together
    segments = segments.where(F.col("cum") - F.col("size") < F.col("total")).select("space", "network_id", "want", "seg_lo", "seg_hi")
    shared = segments.groupBy("space").applyInPandas(
        lambda space: pd.DataFrame(_served(space), columns=["network_id", "rank", "ip"]), "network_id BIGINT, rank BIGINT, ip BIGINT")
    return alone.select("network_id", F.col("rank").cast("bigint").alias("rank"), "ip").unionByName(shared)


def virtual_networks(clusters: DataFrame, nodes: DataFrame, networks: DataFrame) -> DataFrame:
    """Networks that need a virtual address: those of each high-availability cluster's controllers
    whose metadata asks for one."""
    ha = clusters.where(F.col("mode").isin(*HA_MODES)).select(F.col("id").alias("cluster_id"))
    staying = nodes.where(F.col("group_id").isNotNull() & (F.col("pending_deletion") == F.lit(False)))
    first = lambda roles: F.min(F.when(F.array_contains(roles, "controller"), F.struct("id", "group_id")))["group_id"]
    groups = staying.groupBy("cluster_id").agg(first("roles").alias("deployed"), first("pending_roles").alias("pending"))
    lowest = networks.groupBy("cluster_id").agg(F.min("group_id").alias("lowest"))
    chosen = ha.join(groups, "cluster_id", "left").join(lowest, "cluster_id", "left").select(
        "cluster_id", F.coalesce("deployed", "pending", "lowest").alias("group_id"))
    return networks.where(network_meta(F.col("meta"))["assign_vip"]).join(chosen, ["cluster_id", "group_id"], "left_semi")


def assign_virtual_ips(clusters: DataFrame, nodes: DataFrame, networks: DataFrame, ip_addrs: DataFrame) -> DataFrame:
    """One virtual address in each network that needs one: cluster_id, network_id, network_name,
    ip_addr and kept.

    Of the virtual addresses that a network has in its ranges, the one with the lowest id stays.
    The address is null if none is free.
    """
    needing = virtual_networks(clusters, nodes, networks).select(
        "cluster_id", F.col("id").alias("network_id"), F.col("name").alias("network_name"))
    stored = ip_addrs.where("node IS NULL").select("id", F.col("network").alias("network_id"), "ip_addr",
                                                   ipv4_to_long(F.col("ip_addr")).alias("at"))
    valid = (stored.join(merged_ranges(networks), "network_id").where(F.col("at").between(F.col("lo"), F.col("hi")))
             .groupBy("network_id").agg(F.min_by("ip_addr", "id").alias("stored")))
    needing = needing.join(valid, "network_id", "left")
    demand = needing.where("stored IS NULL").select("network_id", F.lit(1).cast("bigint").alias("want"))
    new = claimed_free(networks, ip_addrs, demand).select("network_id", long_to_ipv4(F.col("ip")).alias("new"))
    return needing.join(new, "network_id", "left").select(
        "cluster_id", "network_id", "network_name", F.coalesce("stored", "new").alias("ip_addr"),
        F.col("stored").isNotNull().alias("kept"))


def assign_admin_addresses(nodes: DataFrame, networks: DataFrame, ip_addrs: DataFrame) -> DataFrame:
    """An address for every node in its admin network: node_id, network_id, ip_addr and source.

    ``source`` is 'stored' for an address that the node already has there, 'reported' for its own
    one, which is taken unchecked, and 'free' for a new one, which is null if none is left.
    """
    admin = fallback_join(nodes, networks).where("admin_network_id IS NOT NULL").select(
        "node_id", F.col("admin_network_id").alias("network_id"))
    stored = ip_addrs.groupBy(F.col("node").alias("node_id"), F.col("network").alias("network_id")).agg(
        F.min_by("ip_addr", "id").alias("stored"))
    known = admin.join(stored, ["node_id", "network_id"], "left").join(
        nodes.select(F.col("id").alias("node_id"), F.col("ip").alias("reported")), "node_id")
    source = F.when(F.col("stored").isNotNull(), "stored").when(F.col("reported").isNotNull(), "reported").otherwise("free")
    known = known.select("node_id", "network_id", F.coalesce("stored", "reported").alias("known"), source.alias("source")).checkpoint()
    ranked = global_rank(known.where("source = 'free'"), [F.col("network_id").asc(), F.col("node_id").asc()], "_g")
    first = ranked.groupBy("network_id").agg((F.min("_g") - 1).alias("_before"), F.count("*").alias("want"))
    used = ip_addrs.select("ip_addr").unionByName(known.where("source = 'reported'").select(F.col("known").alias("ip_addr")))
    free = claimed_free(networks, used, first.select("network_id", "want"))
    given = ranked.join(first, "network_id").select("node_id", "network_id", (F.col("_g") - F.col("_before")).alias("rank")).join(
        free, ["network_id", "rank"], "left").select("node_id", "network_id", long_to_ipv4(F.col("ip")).alias("ip_addr"),
                                                     F.lit("free").alias("source"))
    return known.where("source <> 'free'").withColumnRenamed("known", "ip_addr").unionByName(given)


def with_new_addresses(ip_addrs: DataFrame, given: DataFrame) -> DataFrame:
    """The address table with the addresses of ``given`` added under new ids.

    ``given`` has network and ip_addr, and may have node and vip_type.  Rows without an address
    and those that the table already holds are left out.
    """
    for column in {"node", "vip_type"} - {*given.columns}:
        given = given.withColumn(column, F.lit(None).cast(ip_addrs.schema[column].dataType))
    key = ["network", "ip_addr", "node"]
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in key]
    new = given.where("ip_addr IS NOT NULL").alias("new").join(ip_addrs.select(*key).alias("old"), same, "left_anti")
    ranked = global_rank(new, [F.col(c).asc() for c in key], "_nth")
    last = ip_addrs.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return ip_addrs.unionByName(ranked.withColumn("id", (last + F.col("_nth")).cast("bigint")).select(*ip_addrs.columns))


def run_assign_admin_addresses(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return assign_admin_addresses(t.nodes, t.networks, t.ip_addrs)
