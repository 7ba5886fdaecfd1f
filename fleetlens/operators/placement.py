"""Default placement of volumes onto disks and networks onto NICs, and the
size generators that volume metadata may refer to.

Both placements are joins and windows over one node's few disks, volumes, NICs
and networks, so nodes are spread over the cluster and nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.docs import network_meta, volume_metadata
from fleetlens.operators.inventory import size_volumes
from fleetlens.operators.network import fallback_join
from fleetlens.sources.tables import Fleet

MB = 1 << 20

# --------------------------------------------------------------------------- size generators

#: Sizes in MB that volume metadata may ask for by name, from a node's own figures.
GENERATORS: dict[str, Callable[[dict], Column]] = {
    "swap": lambda node: node["swap_mb"],
    "root": lambda node: node["root_mb"],
    "system": lambda node: node["root_mb"] + node["swap_mb"],
    "all_disks": lambda node: node["disk_mb"],
}


def register_generator(name: str, build: Callable[[dict], Column]) -> None:
    """Add a named generator: ``build(node)`` returns a Column from the node's
    columns (``ram_mb``, ``swap_mb``, ``root_mb``, ``disk_mb``)."""
    GENERATORS[name] = build


def generator_context(nodes: DataFrame) -> DataFrame:
    """Per-node inputs of the generators: RAM, swap, root and total disk (MB)."""
    sizes = size_volumes(nodes)
    zero = F.lit(0).cast("bigint")
    disk = F.floor(F.aggregate(F.coalesce("meta.disks", F.array()), zero,
                               lambda a, d: a + F.coalesce(d["size"], zero)) / F.lit(float(MB))).cast("bigint")
    return nodes.select(F.col("id").alias("node_id"), disk.alias("disk_mb")).join(sizes, "node_id")


def column_generators(nodes: DataFrame, names=None) -> DataFrame:
    """One column per named generator with its value for every node."""
    names = list(names or GENERATORS)
    unknown = [n for n in names if n not in GENERATORS]
    if unknown:
        raise KeyError(f"cannot find generators {unknown}")
    ctx_df = generator_context(nodes)
    ctx = {c: F.col(c) for c in ("ram_mb", "swap_mb", "root_mb", "disk_mb")}
    return ctx_df.select("node_id", *[GENERATORS[n](ctx).alias(n) for n in names])


def volume_sizes(nodes: DataFrame, clusters: DataFrame, releases: DataFrame) -> DataFrame:
    """(node_id, volume_id, allocate_size, volume_type, min_size_mb) for every
    volume the node's roles need; a min_size that names a generator
    ({"generator": name}) is expanded for the node."""
    meta = volume_metadata(releases)
    gen = F.try_variant_get(F.try_parse_json(F.col("volumes_metadata")), "$.volumes", "array<variant>")
    gen_names = (releases.select(F.col("id").alias("release_id"), F.explode(gen).alias("v"))
                 .select("release_id", F.try_variant_get("v", "$.id", "string").alias("volume_id"),
                         F.try_variant_get("v", "$.min_size.generator", "string").alias("generator"))
                 .where(F.col("generator").isNotNull()))
    roles = F.array_distinct(F.concat(F.coalesce("roles", F.array()), F.coalesce("pending_roles", F.array())))
    need = (nodes.where(F.col("cluster_id").isNotNull())
            .join(clusters.select(F.col("id").alias("cluster_id"), "release_id"), "cluster_id")
            .select(F.col("id").alias("node_id"), "release_id", F.explode(roles).alias("role"))
            .join(meta, ["release_id", "role"])
            .join(gen_names, ["release_id", "volume_id"], "left"))
    ctx_df = generator_context(nodes)
    ctx = {c: F.col(c) for c in ("ram_mb", "swap_mb", "root_mb", "disk_mb")}
    expanded = None
    for name, build in GENERATORS.items():
        branch = F.when(F.col("generator") == name, build(ctx))
        expanded = branch if expanded is None else F.coalesce(expanded, branch)
    rank = (F.when(F.col("allocate_size") == "full-disk", 3).when(F.col("allocate_size") == "all", 2)
            .when(F.col("allocate_size") == "min", 1).otherwise(0))
    return (need.join(ctx_df, "node_id")
            .withColumn("size", F.coalesce(expanded, F.col("min_size_mb"), F.lit(0).cast("bigint")))
            .groupBy("node_id", "volume_id")
            .agg(F.max_by(F.struct(F.col("allocate_size"), F.col("volume_type"), F.col("size").alias("min_size_mb")),
                          rank).alias("v"),
                 F.min("pos").alias("pos"))
            .select("node_id", "volume_id", "pos", "v.allocate_size", "v.volume_type", "v.min_size_mb"))


# --------------------------------------------------------------------------- disk layout

def disk_layout(nodes: DataFrame, clusters: DataFrame, releases: DataFrame, vgs_per_disk: int | None = None) -> DataFrame:
    """(node_id, disk, volume_id, size_mb) of the default layout of every
    allocated node.  Each disk first loses 300 MB (800 MB on the first disk)
    and 64 MB of LVM metadata per volume group the node uses.

    Think of a node's disks, in order of name, as one line of space.  The minimum
    volumes lie on it one behind the other.  Disks that they leave untouched go to
    full-disk volumes in turn; the others share what is left, the last one taking
    the remainder of the division.
    """
    node = Window.partitionBy("node_id")
    in_order = node.orderBy("pos", "volume_id")
    wanted = F.when(F.col("allocate_size") == "min", F.greatest("min_size_mb", F.lit(0))).otherwise(0)
    volumes = (volume_sizes(nodes, clusters, releases)
               .withColumn("end", F.sum(wanted).over(in_order)).withColumn("start", F.col("end") - wanted)
               .withColumn("minimum", F.sum(wanted).over(node))
               .withColumn("vgs", F.count_if(F.col("volume_type") == "vg").over(node))
               .withColumn("nth", F.row_number().over(Window.partitionBy("node_id", "allocate_size")
                                                      .orderBy("pos", "volume_id")) - 1)
               .withColumn("n_full", F.count_if(F.col("allocate_size") == "full-disk").over(node))
               .withColumn("n_all", F.count_if(F.col("allocate_size") == "all").over(node)))
    per_node = volumes.select("node_id", "minimum", "vgs", "n_full", "n_all").distinct()

    by_name = node.orderBy("disk", "size")
    vgs = F.col("vgs") if vgs_per_disk is None else F.lit(vgs_per_disk)
    reserved = F.when(F.row_number().over(by_name) == 1, 800).otherwise(300) + vgs * 64
    disks = (nodes.select(F.col("id").alias("node_id"), F.explode("meta.disks").alias("d"))
             .select("node_id", F.col("d.name").alias("disk"), F.col("d.size").alias("size")).join(per_node, "node_id")
             .withColumn("usable", F.greatest(F.coalesce(F.floor(F.col("size") / MB) - reserved, F.lit(0)), F.lit(0)))
             .withColumn("disk_end", F.sum("usable").over(by_name.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("disk_start", F.col("disk_end") - F.col("usable"))
             .withColumn("whole", (F.col("n_full") > 0) & (F.col("usable") > 0) & (F.col("disk_start") >= F.col("minimum")))
             .withColumn("turn", F.count_if("whole").over(by_name.rowsBetween(Window.unboundedPreceding, 0)) - 1))

    overlap = F.least("end", "disk_end") - F.greatest("start", "disk_start")
    left = F.col("disk_end") - F.greatest("disk_start", F.least("minimum", "disk_end"))
    share = F.floor(left / F.col("n_all"))
    size = (F.when(F.col("allocate_size") == "min", overlap)
            .when(F.col("allocate_size") == "full-disk",
                  F.when(F.col("whole") & (F.col("turn") % F.col("n_full") == F.col("nth")), F.col("usable")))
            .when((F.col("allocate_size") == "all") & ~F.col("whole"),
                  F.when(F.col("nth") < F.col("n_all") - 1, share).otherwise(left - share * (F.col("n_all") - 1))))
    return (disks.join(volumes.select("node_id", "volume_id", "allocate_size", "start", "end", "nth"), "node_id")
            .select("node_id", "disk", "volume_id", size.cast("bigint").alias("size_mb")).where("size_mb > 0"))


# --------------------------------------------------------------------------- NIC placement

def nic_assignment(nodes: DataFrame, networks: DataFrame) -> DataFrame:
    """(node_id, interface_id, interface, network_id) of the default placement
    of each node's group networks and admin network onto its ether NICs.

    The admin network lies on the admin NIC.  A dedicated network needs a NIC of its
    own and an untagged one the untagged side of a NIC, so these claim the other NICs
    one each, by priority.  Tagged networks share the first NIC that no dedicated
    network of higher priority holds, beside the first untagged one if that NIC is
    free.  Networks that find no NIC share the first.
    """
    meta = network_meta(F.col("meta"))
    described = networks.select(
        F.col("id").alias("network_id"), "group_id",
        F.struct(F.coalesce(meta.map_priority, F.lit(1 << 30)).alias("priority"), "id").alias("place"),
        F.coalesce(F.get_json_object("meta", "$.dedicated_nic").try_cast("boolean"), F.lit(False)).alias("dedicated"),
        (F.col("vlan_start").isNull() & (F.coalesce(F.size(meta.vlan_range), F.lit(0)) == 0)).alias("untagged"))

    ether = F.array_sort(F.transform(F.filter("interfaces", lambda i: i["type"] == "ether"),
                                     lambda i: F.struct(i["id"].alias("id"), i["name"].alias("name"))))
    hosts = (nodes.select(F.col("id").alias("node_id"), "group_id", ether.alias("nics")).where(F.size("nics") > 0)
             .join(fallback_join(nodes, networks), "node_id")
             .withColumn("admin_nic", F.array_position(F.col("nics.id"), F.col("admin_interface_id")) - 1)
             .withColumn("admin_nic", F.when(F.col("admin_nic") >= 0, F.col("admin_nic"))))

    node = Window.partitionBy("node_id")
    first_shared = F.min(F.when(~F.col("dedicated"), F.col("place"))).over(node)
    first_untagged = F.min(F.when(~F.col("dedicated") & F.col("untagged"), F.col("place"))).over(node)
    others = (hosts.join(described, "group_id").where(~F.col("network_id").eqNullSafe(F.col("admin_network_id")))
              .withColumn("first_shared", first_shared).withColumn("first_untagged", first_untagged)
              .withColumn("ahead", F.count_if(F.col("dedicated") & (F.col("place") < F.col("first_shared"))).over(node))
              .withColumn("beside_admin", F.coalesce(F.col("admin_nic") <= F.col("ahead"), F.lit(False))))
    # the first untagged network joins the tagged ones, unless the admin network is there
    joins = (F.col("place") == F.col("first_untagged")) & ~F.col("beside_admin")
    claims = F.col("dedicated") | F.col("untagged")
    turn = F.row_number().over(Window.partitionBy("node_id", claims).orderBy(
        F.when(joins, F.col("first_shared")).otherwise(F.col("place")))) - 1
    own = turn + F.when(turn >= F.col("admin_nic"), 1).otherwise(0)
    placed = others.withColumn("nic", F.when(claims, own).otherwise(F.least("ahead", "admin_nic")))
    admin = hosts.where("admin_network_id IS NOT NULL").select(
        "node_id", "nics", F.col("admin_network_id").alias("network_id"), F.col("admin_nic").alias("nic"))
    chosen = F.coalesce(F.get("nics", F.col("nic").cast("int")), F.get("nics", F.lit(0)))
    return (placed.select("node_id", "nics", "network_id", "nic").unionByName(admin)
            .select("node_id", chosen["id"].alias("interface_id"), chosen["name"].alias("interface"), "network_id"))


def run_disk_layout(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return disk_layout(t.nodes, t.clusters, t.releases)


def run_nic_assignment(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return nic_assignment(t.nodes, t.networks)


def run_column_generators(spark: SparkSession, base: str) -> DataFrame:
    """Volume sizes of every allocated node with generator references in the
    release metadata expanded, beside the built-in generator values."""
    t = Fleet(spark, base)
    return volume_sizes(t.nodes, t.clusters, t.releases).join(column_generators(t.nodes), "node_id")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _column_generators_sql() -> str:
    from fleetlens.operators.inventory import SIZE_VOLUMES_SQL
    return """
WITH sv AS (""" + SIZE_VOLUMES_SQL + """),
ctx AS (SELECT n.id AS node_id, sv.ram_mb, sv.swap_mb, sv.root_mb,
               CAST(floor(coalesce((SELECT sum(coalesce(d.size, 0)) FROM unnest(n.meta.disks) AS t(d)), 0) / 1048576.0)
                    AS BIGINT) AS disk_mb
        FROM nodes n JOIN sv ON sv.node_id = n.id),
vols AS (SELECT r.id AS release_id, u.v->>'id' AS volume_id, u.v->>'type' AS volume_type,
                CASE WHEN json_type(u.v->'min_size') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'INTEGER')
                     THEN CAST(floor(CAST(u.v->'min_size' AS DOUBLE)) AS BIGINT) END AS min_size_mb
         FROM releases r, unnest(CAST(json_extract(r.volumes_metadata, '$.volumes') AS JSON[])) AS u(v)),
vols1 AS (SELECT DISTINCT ON (release_id, volume_id) * FROM vols),
mapping AS (SELECT r.id AS release_id, k.key AS role, m.pos - 1 AS pos, m.e->>'id' AS volume_id,
                   m.e->>'allocate_size' AS allocate_size
            FROM releases r, (SELECT id, unnest(json_keys(json_extract(volumes_metadata, '$.volumes_roles_mapping')))
                                AS key FROM releases) k,
                 unnest(CAST(json_extract(r.volumes_metadata, '$.volumes_roles_mapping."' || k.key || '"') AS JSON[]))
                   WITH ORDINALITY AS m(e, pos)
            WHERE k.id = r.id),
need AS (SELECT n.id AS node_id, c.release_id, u.role FROM nodes n JOIN clusters c ON c.id = n.cluster_id,
              unnest(list_distinct(list_concat(coalesce(n.roles, []), coalesce(n.pending_roles, [])))) AS u(role)),
vs AS (SELECT need.node_id, m.volume_id, min(m.pos) AS pos,
              arg_max(struct_pack(a := m.allocate_size, t := v.volume_type, s := coalesce(v.min_size_mb, 0)),
                      CASE m.allocate_size WHEN 'full-disk' THEN 3 WHEN 'all' THEN 2 WHEN 'min' THEN 1 ELSE 0 END) AS x
       FROM need JOIN mapping m ON m.release_id = need.release_id AND m.role = need.role
       LEFT JOIN vols1 v ON v.release_id = m.release_id AND v.volume_id = m.volume_id
       GROUP BY need.node_id, m.volume_id)
SELECT vs.node_id, vs.volume_id, vs.pos, vs.x.a AS allocate_size, vs.x.t AS volume_type, vs.x.s AS min_size_mb,
       ctx.swap_mb AS swap, ctx.root_mb AS root, ctx.root_mb + ctx.swap_mb AS system, ctx.disk_mb AS all_disks
FROM vs JOIN ctx ON ctx.node_id = vs.node_id
"""


COLUMN_GENERATORS_SQL = _column_generators_sql()
