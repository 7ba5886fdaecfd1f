"""Node and cluster roll-ups: capacity report, sizes, roles, hardware, listings.

Each operator takes DataFrames of the fleet tables and returns a DataFrame;
``run_*`` functions read the tables under a base folder first.  Aggregations
are plain ``groupBy`` so Spark combines map-side before the shuffle, which
keeps a cluster holding a third of all nodes from becoming one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.ordering import global_rank, sort_keys
from fleetlens.sources.tables import Fleet

NODE_STATUSES = ["ready", "discover", "provisioning", "provisioned", "deploying", "error", "removing"]
ERROR_TYPES = ["deploy", "provision", "deletion"]


def role_combination(roles: Column) -> Column:
    """Deployed roles of a node as one key: distinct, code-point sorted, '+'-joined."""
    return F.array_join(F.array_sort(F.array_distinct(roles)), "+")


# --------------------------------------------------------------------------- capacity


def cluster_sizes(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes per cluster, clusters without nodes included with 0."""
    per_cluster = (nodes.where(F.col("cluster_id").isNotNull())
                   .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("nodes")))
    return (clusters.select(F.col("id").alias("cluster_id"), "name")
            .join(per_cluster, "cluster_id", "left")
            .select("cluster_id", "name", F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes")))


def allocation_stats(nodes: DataFrame) -> DataFrame:
    """Total, allocated and unallocated nodes in one pass (one row even when empty)."""
    return nodes.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("cluster_id").alias("allocated"),
        F.count_if(F.col("cluster_id").isNull()).alias("unallocated"),
    ).select(*(F.col(c).cast("bigint") for c in ("total", "allocated", "unallocated")))


def role_combinations(nodes: DataFrame) -> DataFrame:
    """Histogram of nodes by their deployed role combination; role-less nodes left out."""
    return (nodes.where(F.size("roles") > 0)
            .groupBy(role_combination(F.col("roles")).alias("combination"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("nodes")))


def capacity_report(clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """The capacity report as (section, key, cluster_id, nodes) rows in three
    sections: environment_stats, allocation_stats and roles_stat."""
    env = cluster_sizes(clusters, nodes).select(
        F.lit("environment_stats").alias("section"), F.col("name").alias("key"),
        "cluster_id", "nodes")
    alloc = allocation_stats(nodes).select(
        F.lit("allocation_stats").alias("section"),
        F.inline(F.array(
            F.struct(F.lit("allocated").alias("key"), F.col("allocated").alias("nodes")),
            F.struct(F.lit("unallocated").alias("key"), F.col("unallocated").alias("nodes")))))
    alloc = alloc.select("section", "key", F.lit(None).cast("bigint").alias("cluster_id"), "nodes")
    roles = role_combinations(nodes).select(
        F.lit("roles_stat").alias("section"), F.col("combination").alias("key"),
        F.lit(None).cast("bigint").alias("cluster_id"), "nodes")
    return env.unionByName(alloc).unionByName(roles)


def store_capacity_report(report: DataFrame, capacity_log_path: str, created_at=None) -> str:
    """Append a report to the capacity log as one record: every entry row of the
    report carries the same new report id and creation time.  Returns the id."""
    import uuid
    report_id = str(uuid.uuid4())
    stamp = F.lit(created_at).cast("timestamp_ntz") if created_at is not None else F.localtimestamp()
    (report.select(F.lit(report_id).alias("report_id"), stamp.alias("created_at"), "*")
     .write.mode("append").parquet(capacity_log_path))
    return report_id


def run_capacity_report(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return capacity_report(t.clusters, t.nodes)


def run_cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return cluster_sizes(t.clusters, t.nodes)


def run_allocation_stats(spark: SparkSession, base: str) -> DataFrame:
    return allocation_stats(Fleet(spark, base).nodes)


def run_role_combinations(spark: SparkSession, base: str) -> DataFrame:
    return role_combinations(Fleet(spark, base).nodes)


# --------------------------------------------------------------------------- summaries


def installation_summary(clusters: DataFrame, nodes: DataFrame, releases: DataFrame) -> DataFrame:
    """Per-cluster release, mode and node counts, plus one fleet total row."""
    counts = [
        F.count(F.lit(1)).alias("nodes_num"),
        F.count_distinct("group_id").alias("groups_num"),
        F.count_if(F.col("online")).alias("online_num"),
        F.count_if(F.col("status") == "error").alias("error_num"),
    ]
    per_cluster = nodes.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(*counts)
    rel = releases.select(F.col("id").alias("release_id"), F.col("name").alias("release_name"),
                          F.col("version").alias("release_version"),
                          F.col("operating_system").alias("release_os"))
    rows = (clusters.select(F.col("id").alias("cluster_id"), "release_id", "mode", "status", "net_provider")
            .join(rel, "release_id", "left")
            .join(per_cluster, "cluster_id", "left"))
    count_cols = ["nodes_num", "groups_num", "online_num", "error_num"]
    text_cols = ["release_name", "release_version", "release_os", "mode", "status", "net_provider"]
    rows = rows.select("cluster_id", *text_cols,
                       *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in count_cols))
    total = nodes.agg(*counts).select(
        F.lit(None).cast("bigint").alias("cluster_id"),
        *(F.lit(None).cast("string").alias(c) for c in text_cols),
        *(F.col(c).cast("bigint") for c in count_cols))
    return rows.unionByName(total)


def hardware_totals(nodes: DataFrame) -> DataFrame:
    """Cores, threads, RAM, disk bytes and NIC count per node, summed per cluster."""
    zero = F.lit(0).cast("bigint")
    per_node = nodes.select(
        F.col("cluster_id"), F.col("id").alias("node_id"),
        F.coalesce(F.col("meta.cpu.real").cast("bigint"), zero).alias("cores"),
        F.coalesce(F.col("meta.cpu.total").cast("bigint"), zero).alias("ht_cores"),
        F.coalesce(F.col("meta.memory.total"), zero).alias("ram"),
        F.coalesce(F.aggregate(F.col("meta.disks"), zero,
                               lambda acc, d: acc + F.coalesce(d["size"], zero)), zero).alias("hdd"),
        F.coalesce(F.size(F.col("meta.interfaces")).cast("bigint"), zero).alias("interfaces"),
    )
    metrics = ["cores", "ht_cores", "ram", "hdd", "interfaces"]
    node_rows = per_node.select(F.lit("node").alias("level"), "cluster_id", "node_id",
                                F.lit(1).cast("bigint").alias("nodes"), *metrics)
    cluster_rows = (per_node.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id")
                    .agg(F.count(F.lit(1)).alias("nodes"), *(F.sum(m).alias(m) for m in metrics))
                    .select(F.lit("cluster").alias("level"), "cluster_id",
                            F.lit(None).cast("bigint").alias("node_id"),
                            F.col("nodes").cast("bigint"), *(F.col(m).cast("bigint") for m in metrics)))
    return node_rows.unionByName(cluster_rows)


def _one_decimal(x: Column) -> Column:
    return F.format_string("%.1f", F.round(x, 1))


def group_nodes(nodes: DataFrame, needle: str = "", mode: str = "roles") -> DataFrame:
    """Nodes whose lower-cased name or MAC contains the needle, grouped by a
    roles label, a hardware label or both."""
    n = needle.lower()
    match = (F.coalesce(F.lower("name").contains(n), F.lit(False))
             | F.coalesce(F.lower("mac").contains(n), F.lit(False)))
    if n == "":
        match = F.lit(True)
    roles_label = F.array_join(F.array_sort(F.array_distinct(
        F.concat(F.coalesce("roles", F.array()), F.coalesce("pending_roles", F.array())))), ", ")
    zero = F.lit(0).cast("bigint")
    disk = F.coalesce(F.aggregate(F.col("meta.disks"), zero, lambda a, d: a + F.coalesce(d["size"], zero)), zero)
    ram = F.coalesce(F.col("meta.memory.total"), zero)
    hw_label = F.concat(F.lit("HDD: "), _one_decimal(disk / F.lit(1e9)), F.lit(" GB RAM: "),
                        _one_decimal(ram / F.lit(float(1 << 30))), F.lit(" GB"))
    if mode == "roles":
        label = roles_label
    elif mode == "hardware":
        label = hw_label
    elif mode == "both":
        label = F.concat(roles_label, F.lit("; "), hw_label)
    else:
        raise ValueError(f"unknown grouping mode {mode!r}")
    return (nodes.where(match).groupBy(label.alias("label"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("nodes"),
                 F.array_sort(F.collect_list("id")).alias("node_ids")))


def pending_summary(nodes: DataFrame) -> DataFrame:
    """Per cluster, nodes being added, deleted or reconfigured, with their ids."""
    added = F.coalesce(F.col("pending_addition"), F.lit(False))
    deleted = F.coalesce(F.col("pending_deletion"), F.lit(False))
    reconf = ~added & ~deleted & (F.coalesce(F.size("pending_roles"), F.lit(0)) > 0)
    return (nodes.where(F.col("cluster_id").isNotNull())
            .groupBy("cluster_id")
            .agg(F.count_if(added).alias("added"), F.count_if(deleted).alias("deleted"),
                 F.count_if(reconf).alias("reconfigured"),
                 F.count_if(added | deleted | reconf).alias("changed"),
                 F.array_sort(F.collect_list(F.when(added, F.col("id")))).alias("added_ids"),
                 F.array_sort(F.collect_list(F.when(deleted, F.col("id")))).alias("deleted_ids"),
                 F.array_sort(F.collect_list(F.when(reconf, F.col("id")))).alias("reconfigured_ids"))
            .where(F.col("changed") > 0)
            .select("cluster_id", *(F.col(c).cast("bigint") for c in ("added", "deleted", "reconfigured", "changed")),
                    "added_ids", "deleted_ids", "reconfigured_ids"))


def role_directory(nodes: DataFrame) -> DataFrame:
    """Per cluster and deployed role, the admin IPs of its nodes in node-id order."""
    held = (nodes.where(F.col("cluster_id").isNotNull() & F.col("ip").isNotNull())
            .select("cluster_id", "id", "ip", F.explode(F.array_distinct("roles")).alias("role")))
    return (held.groupBy("cluster_id", "role")
            .agg(F.array_sort(F.collect_list(F.struct("id", "ip"))).alias("_m"))
            .select("cluster_id", "role", F.transform("_m", lambda s: s["id"]).alias("node_ids"),
                    F.transform("_m", lambda s: s["ip"]).alias("ips")))


def cluster_controllers(nodes: DataFrame) -> DataFrame:
    """Deployed and pending controllers of every cluster as a bag union."""
    alloc = nodes.where(F.col("cluster_id").isNotNull())
    deployed = alloc.where(F.array_contains("roles", "controller")).select(
        "cluster_id", F.col("id").alias("node_id"), F.lit("deployed").alias("source"))
    pending = alloc.where(F.array_contains("pending_roles", "controller")).select(
        "cluster_id", F.col("id").alias("node_id"), F.lit("pending").alias("source"))
    return deployed.unionByName(pending)


def membership_diff(nodes: DataFrame) -> DataFrame:
    """Desired against current membership.  Both come from the same node row,
    so the comparison needs no join: each node has at most one cluster."""
    pa = F.coalesce(F.col("pending_addition"), F.lit(False))
    pd_ = F.coalesce(F.col("pending_deletion"), F.lit(False))
    desired = F.col("cluster_id").isNotNull() & (pa | ~pd_)
    current = F.col("cluster_id").isNotNull() & ~pa
    return (nodes.where(desired != current)
            .select("cluster_id", F.col("id").alias("node_id"),
                    F.when(desired, F.lit("add")).otherwise(F.lit("remove")).alias("change"),
                    (desired & (F.col("online") == F.lit(False))).alias("violation"))
            .select("cluster_id", "node_id", "change", F.coalesce("violation", F.lit(False)).alias("violation")))


# --------------------------------------------------------------------------- nesting and projection


def nest_children(clusters: DataFrame, nodes: DataFrame, networks: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per cluster with ordered arrays of nodes, network ids and top-level task ids.
    Children are aggregated per cluster before the join, so each join is one-to-one."""
    node_arr = (nodes.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id")
                .agg(F.array_sort(F.collect_list(F.struct(
                    F.col("id"), F.col("name"), F.col("status"), F.col("roles")))).alias("nodes")))
    net_arr = (networks.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id")
               .agg(F.array_sort(F.collect_list("id")).alias("networks")))
    task_arr = (tasks.where(F.col("cluster_id").isNotNull() & F.col("parent_id").isNull())
                .groupBy("cluster_id").agg(F.array_sort(F.collect_list("id")).alias("tasks")))
    empty_nodes = F.array().cast("array<struct<id:bigint,name:string,status:string,roles:array<string>>>")
    return (clusters.select(F.col("id").alias("cluster_id"))
            .join(node_arr, "cluster_id", "left").join(net_arr, "cluster_id", "left")
            .join(task_arr, "cluster_id", "left")
            .select("cluster_id", F.coalesce("nodes", empty_nodes).alias("nodes"),
                    F.coalesce("networks", F.array().cast("array<bigint>")).alias("networks"),
                    F.coalesce("tasks", F.array().cast("array<bigint>")).alias("tasks")))


def project_fields(nodes: DataFrame, ip_addrs: DataFrame) -> DataFrame:
    """Nodes with relations collapsed to ids: interface ids and address ids."""
    addr = (ip_addrs.where(F.col("node").isNotNull()).groupBy(F.col("node").alias("id"))
            .agg(F.array_sort(F.collect_list("id")).alias("ip_addr_ids")))
    return (nodes.select("id", "name", "status", "mac", "cluster_id",
                         F.array_sort(F.transform(F.coalesce("interfaces", F.array()), lambda i: i["id"]))
                         .alias("interface_ids"))
            .join(addr, "id", "left")
            .select("id", "name", "status", "mac", "cluster_id", "interface_ids",
                    F.coalesce("ip_addr_ids", F.array().cast("array<bigint>")).alias("ip_addr_ids")))


# --------------------------------------------------------------------------- filters, lookups, listings


def filter_by(df: DataFrame, **equal) -> DataFrame:
    """AND of equalities; a None value means IS NULL; unknown fields are an error."""
    cond = F.lit(True)
    for field, value in equal.items():
        if field not in df.columns:
            raise ValueError(f"unknown field {field!r}")
        cond = cond & (F.col(field).isNull() if value is None else (F.col(field) == F.lit(value)))
    return df.where(cond)


def filter_by_not(df: DataFrame, **equal) -> DataFrame:
    """NOT (a AND b ...) under SQL three-valued logic: a null comparison drops the row."""
    if not equal:
        return df
    cond = F.lit(True)
    for field, value in equal.items():
        if field not in df.columns:
            raise ValueError(f"unknown field {field!r}")
        cond = cond & (F.col(field).isNull() if value is None else (F.col(field) == F.lit(value)))
    return df.where(~cond)


def filter_by_list(df: DataFrame, field: str, values) -> DataFrame:
    """IN list; an empty list matches nothing.  A DataFrame of values is semi-joined."""
    if field not in df.columns:
        raise ValueError(f"unknown field {field!r}")
    if isinstance(values, DataFrame):
        return df.join(values.select(F.col(values.columns[0]).alias(field)).distinct(), field, "left_semi")
    values = list(values)
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(field).isin(values))


def node_listing(nodes: DataFrame, eq: dict | None = None, not_eq: dict | None = None,
                 in_field: str | None = None, in_values=None, order: Sequence[str] = ("id",),
                 page: int = 0, page_size: int = 50) -> DataFrame:
    """Filter nodes by equalities, a negated condition and a value list, sort
    by several keys (then id) and cut 1-based pages; page 0 returns all rows."""
    df = filter_by(nodes, **(eq or {}))
    df = filter_by_not(df, **(not_eq or {}))
    if in_field is not None and in_values is not None:
        df = filter_by_list(df, in_field, in_values)
    keys = sort_keys(order, tie_break="id")
    if page and page > 0:
        # Top-k: only the rows up to the end of the page are ever sorted fully.
        top = df.orderBy(*keys).limit(page * page_size).select("id", *[c for c in _order_fields(order) if c != "id"])
        ranked = global_rank(top, keys)
        return ranked.where(F.col("rank") > (page - 1) * page_size).select("id", "rank")
    return global_rank(df.select("id", *[c for c in _order_fields(order) if c != "id"]), keys).select("id", "rank")


def _order_fields(order: Sequence[str]) -> list[str]:
    return [o.lstrip("-") for o in order]


def lookup_keys(nodes: DataFrame, ids) -> DataFrame:
    """Requested ids with found flag, status and cluster; ids may repeat and
    may come as a list or a one-column DataFrame."""
    spark = nodes.sparkSession
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).cast("bigint").alias("id"))
    else:
        wanted = spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    found = nodes.select("id", "status", "cluster_id", F.lit(True).alias("found"))
    return (wanted.where(F.col("id").isNotNull()).distinct().join(found, "id", "left")
            .select("id", F.coalesce("found", F.lit(False)).alias("found"), "status", "cluster_id"))


# --------------------------------------------------------------------------- per-node columns


def _size_label(b: Column, threshold: int) -> Column:
    units = ["B", "KB", "MB", "GB", "TB"]
    expr = None
    for i, unit in enumerate(units):
        value = b / F.lit(float(1024 ** i))
        branch = F.concat(F.format_string("%.1f", value), F.lit(" " + unit))
        expr = F.when(value < threshold, branch) if expr is None else expr.when(value < threshold, branch)
    tb = F.concat(F.format_string("%.1f", b / F.lit(float(1024 ** 4))), F.lit(" TB"))
    return F.when(b.isNull(), F.lit(None).cast("string")).when(b == 0, F.lit("0 B")).otherwise(expr.otherwise(tb))


def display_labels(nodes: DataFrame, domain: str = "fleet.test") -> DataFrame:
    """Human-readable report columns: sizes, FQDN, name-or-MAC label, last-seen date and time."""
    zero = F.lit(0).cast("bigint")
    disk = F.aggregate(F.col("meta.disks"), zero, lambda a, d: a + F.coalesce(d["size"], zero))
    name_ok = F.col("name").isNotNull() & (F.length(F.trim("name")) > 0)
    return nodes.select(
        F.col("id").alias("node_id"),
        _size_label(F.col("meta.memory.total"), 1024).alias("ram_label"),
        _size_label(disk, 256).alias("disk_label"),
        F.coalesce(F.col("fqdn"), F.concat(F.lit("node-"), F.col("id").cast("string"), F.lit("." + domain)))
        .alias("fqdn"),
        F.when(name_ok, F.col("name")).otherwise(F.col("mac")).alias("label"),
        F.date_format("timestamp", "dd-MM-yyyy").alias("seen_date"),
        F.date_format("timestamp", "HH:mm:ss").alias("seen_time"),
    )


def natural_key(name: Column) -> Column:
    """Sort key for natural order: trimmed, lower-cased name split into digit
    and non-digit runs.  A digit run becomes (0, digit count, digits) with
    leading zeros stripped and other runs (1, 0, text), so plain array
    comparison orders digit runs numerically, puts a digit run before a
    non-digit run, and a prefix first."""
    norm = F.lower(F.trim(name))
    runs = F.regexp_extract_all(norm, F.lit(r"([0-9]+|[^0-9]+)"), 1)
    return F.transform(runs, lambda r: F.when(
        r.rlike("^[0-9]+$"),
        F.struct(F.lit(0).alias("k"), F.length(F.regexp_replace(r, "^0+(?=.)", "")).alias("n"),
                 F.regexp_replace(r, "^0+(?=.)", "").alias("t")))
        .otherwise(F.struct(F.lit(1).alias("k"), F.lit(0).alias("n"), r.alias("t"))))


def natural_sort(nodes: DataFrame) -> DataFrame:
    """Position of every interface of a node in natural name order (eth2 before
    eth10).  Each node's array is sorted in place, so no shuffle is needed."""
    keyed = F.transform(F.coalesce("interfaces", F.array()), lambda i: F.struct(
        natural_key(i["name"]).alias("k"), i["name"].alias("name"), i["id"].alias("interface_id")))
    return (nodes.select(F.col("id").alias("node_id"), F.posexplode(F.array_sort(keyed)).alias("p", "e"))
            .select("node_id", "e.interface_id", "e.name", (F.col("p") + 1).cast("int").alias("position")))


def size_volumes(nodes: DataFrame) -> DataFrame:
    """Swap and root volume sizes (MB) of every node from its RAM and first disk."""
    ram_mb = F.floor(F.col("meta.memory.total") / F.lit(float(1 << 20))).cast("bigint")
    swap = (F.when(ram_mb.isNull(), F.lit(None).cast("bigint"))
            .when(ram_mb <= 2048, ram_mb * 2)
            .when(ram_mb <= 8192, ram_mb)
            .when(ram_mb <= 65536, F.floor(ram_mb / 2).cast("bigint"))
            .otherwise(F.lit(4096).cast("bigint")))
    first = F.array_min(F.transform(F.col("meta.disks"), lambda d: F.struct(d["name"].alias("n"), d["size"].alias("s"))))
    disk_mb = F.floor(first["s"] / F.lit(float(1 << 20))).cast("bigint")
    root = F.greatest(F.floor(disk_mb * F.lit(0.2)).cast("bigint"), F.lit(15360).cast("bigint"))
    root = F.when(disk_mb.isNull(), F.lit(None).cast("bigint")).when(root > 51200, F.lit(102400).cast("bigint")).otherwise(root)
    return nodes.select(F.col("id").alias("node_id"), ram_mb.alias("ram_mb"), swap.alias("swap_mb"),
                        root.alias("root_mb"))


def usable_disk(nodes: DataFrame, vgs: int = 2) -> DataFrame:
    """Per disk, space left for volumes after service partitions and LVM
    metadata.  Disks are ordered by name inside each node's array."""
    ordered = F.array_sort(F.transform(F.coalesce("meta.disks", F.array()),
                                       lambda d: F.struct(d["name"].alias("disk"), d["size"].alias("size"))))
    disks = nodes.select(F.col("id").alias("node_id"), F.posexplode(ordered).alias("p", "d")).select(
        "node_id", "p", F.col("d.disk").alias("disk"), F.col("d.size").alias("size"))
    size_mb = F.floor(F.col("size") / F.lit(float(1 << 20))).cast("bigint")
    reserved = F.when(F.col("p") == 0, F.lit(800)).otherwise(F.lit(300)).cast("bigint")
    known = F.col("size").isNotNull()
    return disks.select(
        "node_id", "disk", size_mb.alias("size_mb"),
        F.when(known, reserved).alias("reserved_mb"),
        F.when(known, F.greatest(size_mb - reserved - F.lit(64 * vgs), F.lit(0)).cast("bigint")).alias("usable_mb"))


def run_installation_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return installation_summary(t.clusters, t.nodes, t.releases)


def run_hardware_totals(spark: SparkSession, base: str) -> DataFrame:
    return hardware_totals(Fleet(spark, base).nodes)


def run_group_nodes(spark: SparkSession, base: str) -> DataFrame:
    return group_nodes(Fleet(spark, base).nodes, needle="", mode="both")


def run_pending_summary(spark: SparkSession, base: str) -> DataFrame:
    return pending_summary(Fleet(spark, base).nodes)


def run_role_directory(spark: SparkSession, base: str) -> DataFrame:
    return role_directory(Fleet(spark, base).nodes)


def run_cluster_controllers(spark: SparkSession, base: str) -> DataFrame:
    return cluster_controllers(Fleet(spark, base).nodes)


def run_membership_diff(spark: SparkSession, base: str) -> DataFrame:
    return membership_diff(Fleet(spark, base).nodes)


def run_nest_children(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return nest_children(t.clusters, t.nodes, t.networks, t.tasks)


def run_project_fields(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return project_fields(t.nodes, t.ip_addrs)


def run_node_listing(spark: SparkSession, base: str) -> DataFrame:
    """Online nodes that are not in error, in clusters 1-20, newest heartbeat first, page 1 of 50."""
    return node_listing(Fleet(spark, base).nodes, eq={"online": True}, not_eq={"status": "error"},
                        in_field="cluster_id", in_values=list(range(1, 21)),
                        order=["cluster_id", "-timestamp"], page=1, page_size=50)


def run_lookup_keys(spark: SparkSession, base: str) -> DataFrame:
    """Looks up every node id present in the address table plus ids that may not exist."""
    t = Fleet(spark, base)
    return lookup_keys(t.nodes, t.ip_addrs.select("node"))


def run_display_labels(spark: SparkSession, base: str) -> DataFrame:
    return display_labels(Fleet(spark, base).nodes)


def run_natural_sort(spark: SparkSession, base: str) -> DataFrame:
    return natural_sort(Fleet(spark, base).nodes)


def run_size_volumes(spark: SparkSession, base: str) -> DataFrame:
    return size_volumes(Fleet(spark, base).nodes)


def run_usable_disk(spark: SparkSession, base: str) -> DataFrame:
    return usable_disk(Fleet(spark, base).nodes)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

CAPACITY_REPORT_SQL = """
SELECT 'environment_stats' AS section, c.name AS key, c.id AS cluster_id, CAST(count(n.id) AS BIGINT) AS nodes
FROM clusters c LEFT JOIN nodes n ON n.cluster_id = c.id GROUP BY c.id, c.name
UNION ALL
SELECT 'allocation_stats', 'allocated', NULL, CAST(count(cluster_id) AS BIGINT) FROM nodes
UNION ALL
SELECT 'allocation_stats', 'unallocated', NULL, CAST(count(*) - count(cluster_id) AS BIGINT) FROM nodes
UNION ALL
SELECT 'roles_stat', array_to_string(list_sort(list_distinct(roles)), '+'), NULL, CAST(count(*) AS BIGINT)
FROM nodes WHERE len(roles) > 0 GROUP BY 2
"""

CLUSTER_SIZES_SQL = """
SELECT c.id AS cluster_id, c.name, CAST(count(n.id) AS BIGINT) AS nodes
FROM clusters c LEFT JOIN nodes n ON n.cluster_id = c.id GROUP BY c.id, c.name
"""

ALLOCATION_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(cluster_id) AS BIGINT) AS allocated,
       CAST(count(*) - count(cluster_id) AS BIGINT) AS unallocated FROM nodes
"""

ROLE_COMBINATIONS_SQL = """
SELECT array_to_string(list_sort(list_distinct(roles)), '+') AS combination, CAST(count(*) AS BIGINT) AS nodes
FROM nodes WHERE len(roles) > 0 GROUP BY 1
"""

INSTALLATION_SUMMARY_SQL = """
WITH per AS (
  SELECT cluster_id, count(*) AS nodes_num, count(DISTINCT group_id) AS groups_num,
         count(*) FILTER (WHERE online) AS online_num, count(*) FILTER (WHERE status = 'error') AS error_num
  FROM nodes WHERE cluster_id IS NOT NULL GROUP BY cluster_id)
SELECT c.id AS cluster_id, r.name AS release_name, r.version AS release_version, r.operating_system AS release_os,
       c.mode, c.status, c.net_provider,
       CAST(coalesce(p.nodes_num, 0) AS BIGINT), CAST(coalesce(p.groups_num, 0) AS BIGINT),
       CAST(coalesce(p.online_num, 0) AS BIGINT), CAST(coalesce(p.error_num, 0) AS BIGINT)
FROM clusters c LEFT JOIN releases r ON r.id = c.release_id LEFT JOIN per p ON p.cluster_id = c.id
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, CAST(count(*) AS BIGINT), CAST(count(DISTINCT group_id) AS BIGINT),
       CAST(count(*) FILTER (WHERE online) AS BIGINT), CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT)
FROM nodes
"""

HARDWARE_TOTALS_SQL = """
WITH n AS (
  SELECT cluster_id, id AS node_id,
         CAST(coalesce(meta.cpu.real, 0) AS BIGINT) AS cores, CAST(coalesce(meta.cpu.total, 0) AS BIGINT) AS ht_cores,
         CAST(coalesce(meta.memory.total, 0) AS BIGINT) AS ram,
         CAST(coalesce((SELECT sum(d.size) FROM unnest(meta.disks) AS t(d)), 0) AS BIGINT) AS hdd,
         CAST(coalesce(len(meta.interfaces), 0) AS BIGINT) AS interfaces
  FROM nodes)
SELECT 'node', cluster_id, node_id, CAST(1 AS BIGINT), cores, ht_cores, ram, hdd, interfaces FROM n
UNION ALL
SELECT 'cluster', cluster_id, NULL, CAST(count(*) AS BIGINT), CAST(sum(cores) AS BIGINT), CAST(sum(ht_cores) AS BIGINT),
       CAST(sum(ram) AS BIGINT), CAST(sum(hdd) AS BIGINT), CAST(sum(interfaces) AS BIGINT)
FROM n WHERE cluster_id IS NOT NULL GROUP BY cluster_id
"""

PENDING_SUMMARY_SQL = """
WITH k AS (
  SELECT cluster_id, id, coalesce(pending_addition, false) AS a, coalesce(pending_deletion, false) AS d,
         NOT coalesce(pending_addition, false) AND NOT coalesce(pending_deletion, false)
           AND coalesce(len(pending_roles), 0) > 0 AS r
  FROM nodes WHERE cluster_id IS NOT NULL)
SELECT cluster_id, CAST(count(*) FILTER (WHERE a) AS BIGINT), CAST(count(*) FILTER (WHERE d) AS BIGINT),
       CAST(count(*) FILTER (WHERE r) AS BIGINT), CAST(count(*) FILTER (WHERE a OR d OR r) AS BIGINT),
       coalesce(list_sort(list(id) FILTER (WHERE a)), []), coalesce(list_sort(list(id) FILTER (WHERE d)), []),
       coalesce(list_sort(list(id) FILTER (WHERE r)), [])
FROM k GROUP BY cluster_id HAVING count(*) FILTER (WHERE a OR d OR r) > 0
"""

ROLE_DIRECTORY_SQL = """
WITH h AS (SELECT DISTINCT cluster_id, id, ip, unnest(roles) AS role FROM nodes
           WHERE cluster_id IS NOT NULL AND ip IS NOT NULL)
SELECT cluster_id, role, list(id ORDER BY id) AS node_ids, list(ip ORDER BY id) AS ips FROM h GROUP BY cluster_id, role
"""

CLUSTER_CONTROLLERS_SQL = """
SELECT cluster_id, id AS node_id, 'deployed' AS source FROM nodes
WHERE cluster_id IS NOT NULL AND list_contains(roles, 'controller')
UNION ALL
SELECT cluster_id, id, 'pending' FROM nodes WHERE cluster_id IS NOT NULL AND list_contains(pending_roles, 'controller')
"""

MEMBERSHIP_DIFF_SQL = """
WITH m AS (
  SELECT cluster_id, id, online,
         cluster_id IS NOT NULL AND (coalesce(pending_addition, false) OR NOT coalesce(pending_deletion, false)) AS desired,
         cluster_id IS NOT NULL AND NOT coalesce(pending_addition, false) AS cur
  FROM nodes)
SELECT cluster_id, id AS node_id, CASE WHEN desired THEN 'add' ELSE 'remove' END AS change,
       coalesce(desired AND online = false, false) AS violation
FROM m WHERE desired <> cur
"""

PROJECT_FIELDS_SQL = """
SELECT n.id, n.name, n.status, n.mac, n.cluster_id,
       list_sort([i.id FOR i IN n.interfaces]) AS interface_ids,
       coalesce((SELECT list_sort(list(a.id)) FROM ip_addrs a WHERE a.node = n.id), []) AS ip_addr_ids
FROM nodes n
"""

SIZE_VOLUMES_SQL = """
WITH b AS (
  SELECT id, CAST(floor(meta.memory.total / 1048576.0) AS BIGINT) AS ram_mb,
         (SELECT CAST(floor(d.size / 1048576.0) AS BIGINT) FROM unnest(meta.disks) AS t(d)
          ORDER BY d.name LIMIT 1) AS disk_mb
  FROM nodes)
SELECT id AS node_id, ram_mb,
       CASE WHEN ram_mb IS NULL THEN NULL WHEN ram_mb <= 2048 THEN 2 * ram_mb WHEN ram_mb <= 8192 THEN ram_mb
            WHEN ram_mb <= 65536 THEN CAST(floor(ram_mb / 2) AS BIGINT) ELSE 4096 END AS swap_mb,
       CASE WHEN disk_mb IS NULL THEN NULL
            WHEN greatest(CAST(floor(disk_mb * 0.2) AS BIGINT), 15360) > 51200 THEN 102400
            ELSE greatest(CAST(floor(disk_mb * 0.2) AS BIGINT), 15360) END AS root_mb
FROM b
"""

USABLE_DISK_SQL = """
WITH d AS (
  SELECT n.id AS node_id, u.d.name AS disk, u.d.size AS size,
         row_number() OVER (PARTITION BY n.id ORDER BY u.d.name, u.d.size) AS p
  FROM nodes n, unnest(n.meta.disks) AS u(d))
SELECT node_id, disk, CAST(floor(size / 1048576.0) AS BIGINT) AS size_mb,
       CASE WHEN size IS NULL THEN NULL WHEN p = 1 THEN 800 ELSE 300 END AS reserved_mb,
       CASE WHEN size IS NULL THEN NULL
            ELSE greatest(CAST(floor(size / 1048576.0) AS BIGINT) - CASE WHEN p = 1 THEN 800 ELSE 300 END - 128, 0)
       END AS usable_mb
FROM d
"""

LOOKUP_KEYS_SQL = """
SELECT k.id, n.id IS NOT NULL AS found, n.status, n.cluster_id
FROM (SELECT DISTINCT node AS id FROM ip_addrs WHERE node IS NOT NULL) k LEFT JOIN nodes n ON n.id = k.id
"""

NODE_LISTING_SQL = """
WITH f AS (
  SELECT id, cluster_id, timestamp FROM nodes
  WHERE online = true AND NOT (status = 'error') AND cluster_id IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15,
                                                                     16, 17, 18, 19, 20)),
r AS (SELECT id, row_number() OVER (ORDER BY cluster_id ASC NULLS LAST, timestamp DESC NULLS FIRST, id) AS rank FROM f)
SELECT id, rank FROM r WHERE rank BETWEEN 1 AND 50
"""

NEST_CHILDREN_SQL = """
SELECT c.id AS cluster_id,
  coalesce((SELECT list(struct_pack(id := n.id, name := n.name, status := n.status, roles := n.roles) ORDER BY n.id)
            FROM nodes n WHERE n.cluster_id = c.id), []) AS nodes,
  coalesce((SELECT list(w.id ORDER BY w.id) FROM networks w WHERE w.cluster_id = c.id), []) AS networks,
  coalesce((SELECT list(t.id ORDER BY t.id) FROM tasks t WHERE t.cluster_id = c.id AND t.parent_id IS NULL), [])
    AS tasks
FROM clusters c
"""

GROUP_NODES_SQL = """
WITH n AS (
  SELECT id,
    array_to_string(list_sort(list_distinct(list_concat(coalesce(roles, []), coalesce(pending_roles, []))))
                    , ', ') AS rl,
    'HDD: ' || printf('%.1f', round(coalesce((SELECT sum(coalesce(d.size, 0)) FROM unnest(meta.disks) AS t(d)), 0)
                                    / 1e9, 1))
    || ' GB RAM: ' || printf('%.1f', round(coalesce(meta.memory.total, 0) / 1073741824.0, 1)) || ' GB' AS hw
  FROM nodes)
SELECT rl || '; ' || hw AS label, CAST(count(*) AS BIGINT) AS nodes, list_sort(list(id)) AS node_ids
FROM n GROUP BY 1
"""


def _duck_size_label(x: str, threshold: int) -> str:
    units = ["B", "KB", "MB", "GB", "TB"]
    branches = " ".join(f"WHEN {x} / {float(1024 ** i)} < {threshold} THEN printf('%.1f', {x} / {float(1024 ** i)}) || ' {u}'"
                        for i, u in enumerate(units))
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} = 0 THEN '0 B' {branches} "
            f"ELSE printf('%.1f', {x} / {float(1024 ** 4)}) || ' TB' END")


DISPLAY_LABELS_SQL = """
WITH n AS (SELECT *, (SELECT sum(coalesce(d.size, 0)) FROM unnest(meta.disks) AS t(d)) AS disk FROM nodes)
SELECT id AS node_id, """ + _duck_size_label("meta.memory.total", 1024) + """ AS ram_label,
       """ + _duck_size_label("CASE WHEN meta.disks IS NULL THEN NULL ELSE coalesce(disk, 0) END", 256) + """ AS disk_label,
       coalesce(fqdn, 'node-' || id || '.fleet.test') AS fqdn,
       CASE WHEN name IS NOT NULL AND length(trim(name)) > 0 THEN name ELSE mac END AS label,
       strftime(timestamp, '%d-%m-%Y') AS seen_date, strftime(timestamp, '%H:%M:%S') AS seen_time
FROM n
"""

NATURAL_SORT_SQL = """
WITH e AS (SELECT n.id AS node_id, u.i.id AS interface_id, u.i.name AS name FROM nodes n, unnest(n.interfaces) AS u(i)),
k AS (SELECT *, [CASE WHEN regexp_matches(r, '^[0-9]+$')
                      THEN struct_pack(k := 0, n := length(regexp_replace(r, '^0+(.)', '\\1')),
                                       t := regexp_replace(r, '^0+(.)', '\\1'))
                      ELSE struct_pack(k := 1, n := 0, t := r) END
                 FOR r IN regexp_extract_all(lower(trim(name)), '([0-9]+|[^0-9]+)')] AS key FROM e)
SELECT node_id, interface_id, name,
       CAST(row_number() OVER (PARTITION BY node_id ORDER BY key NULLS LAST, name NULLS LAST, interface_id NULLS LAST)
            AS INTEGER) AS position
FROM k
"""
