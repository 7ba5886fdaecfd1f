"""New machines: their registration from first reports, and the records the install server boots them with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.net import cidr_bounds, cidr_valid, long_to_ipv4, prefix_mask
from fleetlens.functions.ordering import global_rank
from fleetlens.operators.agents import resolve_identity
from fleetlens.operators.network import fallback_join
from fleetlens.operators.tasks import node_worklists
from fleetlens.session import ensure_checkpoint_dir
from fleetlens.sources.inventory import enrich_assets, import_inventory
from fleetlens.sources.reports import ingest_reports
from fleetlens.sources.tables import Fleet


def register_nodes(reports: DataFrame, nodes: DataFrame, register: DataFrame) -> DataFrame:
    """A node for every MAC whose reports match none of ``nodes``, as its first report describes it.

    The asset ``register`` gives name, address and use type to machines whose NICs it knows.
    """
    ensure_checkpoint_dir(reports.sparkSession)
    reports = reports.checkpoint()  # parsing them costs more than all that follows
    new = resolve_identity(reports, nodes).where("matched_by = 'new'").select("req_id").distinct()
    first = (reports.join(new, "req_id", "left_semi").groupBy("mac")
             .agg(F.min_by(F.struct("req_id", "ip", "status", "cpu_total", "memory_total", "disks_bytes", "interfaces"),
                           F.struct("ts", "req_id")).alias("r")).select("mac", "r.*"))
    assets = enrich_assets(first.select(F.col("req_id").alias("id"), "ip", F.struct("interfaces").alias("meta")), register)
    return first.join(assets.withColumnRenamed("node_id", "req_id"), "req_id").select(
        "mac", "req_id", F.col("asset_name").alias("name"), F.coalesce("asset_ip", "ip").alias("ip"), F.col("ip").alias("power_ip"),
        F.col("use_type").alias("node_type"), F.coalesce("status", F.lit("discover")).alias("status"),
        "cpu_total", "memory_total", "disks_bytes")


def tables_after_registration(nodes: DataFrame, notifications: DataFrame, registered: DataFrame) -> dict[str, DataFrame]:
    """The node table with the registered nodes, and a notification for each; to be written as new versions together."""
    top = lambda table: F.coalesce(table.select(F.max("id")).scalar(), F.lit(0))
    ranked = global_rank(registered, [F.col("mac").asc()]).checkpoint()
    none = F.array().cast("array<string>")
    added = ranked.select(
        (top(nodes) + F.col("rank")).alias("id"), "mac", "name", "ip", "power_ip", "node_type", "status", F.lit(True).alias("online"),
        F.lit(0).alias("progress"), *(F.lit(False).alias(c) for c in ("pending_addition", "pending_deletion")),
        *(none.alias(c) for c in ("roles", "pending_roles", "primary_roles")))
    notes = ranked.select(
        (top(notifications) + F.col("rank")).alias("id"), (top(nodes) + F.col("rank")).alias("node_id"), F.lit("discover").alias("topic"),
        F.concat(F.lit("New node: "), F.coalesce("name", "mac")).alias("message"), F.lit("unread").alias("status"),
        F.localtimestamp().alias("datetime"))
    return {"nodes": nodes.unionByName(added, allowMissingColumns=True),
            "notifications": notifications.unionByName(notes, allowMissingColumns=True)}


def provisioning_records(nodes: DataFrame, clusters: DataFrame, networks: DataFrame, ip_addrs: DataFrame) -> DataFrame:
    """Boot and name records of every NIC of the nodes to be provisioned.

    Any NIC may boot, but only the one in the admin network gets the node's name and address.  If a
    bond is there, that is its slave with the node's own MAC, else its first slave.
    """
    work = node_worklists(nodes, clusters).where("to_provision").select("node_id").distinct()
    addresses = (ip_addrs.groupBy(F.col("node").alias("node_id"), F.col("network").alias("admin_network_id"))
                 .agg(F.min_by("ip_addr", "id").alias("address")))
    _, _, prefix = cidr_bounds(F.col("cidr"))
    masks = networks.select(F.col("id").alias("admin_network_id"),
                            F.when(cidr_valid(F.col("cidr")), long_to_ipv4(prefix_mask(prefix))).alias("mask"))
    n = (nodes.select(F.col("id").alias("node_id"), F.lower("mac").alias("node_mac"), "fqdn", "interfaces")
         .join(work, "node_id", "left_semi").join(fallback_join(nodes, networks).drop("admin_interface"), "node_id")
         .join(addresses, ["node_id", "admin_network_id"], "left").join(masks, "admin_network_id", "left"))
    lowest = lambda found: F.array_min(F.transform(found, lambda i: i["id"]))
    slaves = F.filter("interfaces", lambda i: i["parent_id"] == F.col("admin_interface_id"))
    own = F.filter(slaves, lambda i: F.lower(i["mac"]) == F.col("node_mac"))
    bond = F.exists("interfaces", lambda i: (i["id"] == F.col("admin_interface_id")) & (i["type"] == "bond"))
    boots = F.when(bond, F.coalesce(lowest(own), lowest(slaves))).otherwise(F.col("admin_interface_id"))
    nics = n.withColumn("boots", boots).withColumn("i", F.explode("interfaces")).where("i.type = 'ether'")
    onboot = F.coalesce(F.col("i.id") == F.col("boots"), F.lit(False))
    return nics.select("node_id", F.col("i.id").alias("interface_id"), "i.name", "i.mac", onboot.alias("onboot"),
                       *(F.when(onboot, F.col(c)).alias(name) for c, name in (
                           ("fqdn", "dns_name"), ("address", "ip_addr"), ("mask", "netmask"))))


def run_register_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Machines found again from their reports as if only the nodes in clusters were known."""
    t = Fleet(spark, base)
    return register_nodes(ingest_reports(t.api_requests), t.nodes.where("cluster_id IS NOT NULL"), import_inventory(t.asset_rows))


def run_provisioning_records(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return provisioning_records(t.nodes, t.clusters, t.networks, t.ip_addrs)
