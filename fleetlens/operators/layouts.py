"""Checks of the disk layouts that users submit for their nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.docs import volume_metadata
from fleetlens.sources.tables import Fleet


def audit_layouts(layouts: DataFrame, nodes: DataFrame, clusters: DataFrame, releases: DataFrame) -> DataFrame:
    """What is wrong with each layout (node_id, disks): rule, node_id, detail, size_mb and limit_mb.

    A layout without disks, a disk whose volumes are larger than itself, the base system on
    several disks where Ubuntu is installed, and a volume of one of the node's roles that is
    smaller than the release asks for.  Null sizes count as 0, and null disks and volumes as absent.
    """
    mb = lambda x: F.coalesce(x["size"], F.lit(0).cast("bigint"))
    there = lambda items: F.filter(F.coalesce(items, F.array()), lambda x: x.isNotNull())
    total = lambda volumes: F.aggregate(volumes, F.lit(0).cast("bigint"), lambda n, x: n + mb(x))
    rows = layouts.select("node_id", there(F.col("disks")).alias("disks"))
    nothing = F.lit(None).cast("bigint")
    columns = lambda rule, detail=F.lit(None), size=nothing, limit=nothing: (
        F.lit(rule).alias("rule"), "node_id", detail.cast("string").alias("detail"), size.alias("size_mb"), limit.alias("limit_mb"))
    empty = rows.where(F.size("disks") == 0).select(*columns("no_disks"))
    disks = rows.select("node_id", F.explode("disks").alias("disk")).select(
        "node_id", F.col("disk.id").alias("disk"), mb(F.col("disk")).alias("limit"), total(there(F.col("disk.volumes"))).alias("size"))
    overfull = disks.where("size > limit").select(*columns("disk_overfull", F.col("disk"), F.col("size"), F.col("limit")))
    placed = rows.where(F.size("disks") > 0).withColumn("volumes", F.flatten(F.transform("disks", lambda d: there(d["volumes"]))))
    released = placed.join(nodes.select(F.col("id").alias("node_id"), "cluster_id", F.array_union(
        F.coalesce("roles", F.array()), F.coalesce("pending_roles", F.array())).alias("held")), "node_id").join(
        clusters.select(F.col("id").alias("cluster_id"), "release_id"), "cluster_id").join(
        releases.select(F.col("id").alias("release_id"), F.lower("operating_system").alias("system")), "release_id")
    systems = F.size(F.filter("volumes", lambda v: (v["name"] == "os") & (mb(v) > 0)))
    split = released.where((F.col("system") == "ubuntu") & (systems > 1)).select(*columns("os_split"))
    needed = volume_metadata(releases).where("min_size_mb IS NOT NULL").select("release_id", "role", "volume_id", "min_size_mb")
    asked = released.select("node_id", "release_id", "volumes", F.explode("held").alias("role")).join(
        needed, ["release_id", "role"]).withColumn("size", total(F.filter("volumes", lambda v: v["name"] == F.col("volume_id"))))
    small = asked.where("size < min_size_mb").select(
        *columns("volume_too_small", F.col("volume_id"), F.col("size"), F.col("min_size_mb"))).distinct()
    return empty.unionByName(overfull).unionByName(split).unionByName(small)


def run_audit_layouts(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return audit_layouts(t.disk_layouts, t.nodes, t.clusters, t.releases)
