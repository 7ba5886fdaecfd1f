"""Typed views of the JSON documents stored in text columns.

Release metadata is parsed once with an explicit schema and exploded into
small per-role rows, which the operators join on (release_id, role).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NETWORK_META_SCHEMA = ("STRUCT<notation: STRING, use_gateway: BOOLEAN, map_priority: INT, assign_vip: BOOLEAN, "
                       "render_type: STRING, vlan_range: ARRAY<INT>>")


_NUMBER_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def role_metadata(releases: DataFrame) -> DataFrame:
    """One row per (release_id, role) of the releases' roles metadata.  Limits
    are kept only when they are JSON numbers (a value such as
    'cluster:replicas' is a rule, not a count)."""
    v = F.try_parse_json(F.col("roles_metadata"))
    roles = F.try_variant_get(v, "$", "map<string,variant>")

    def strings(m: Column, key: str) -> Column:
        return F.coalesce(F.try_variant_get(m, f"$.{key}", "array<string>"), F.array().cast("array<string>"))

    def number(m: Column, key: str) -> Column:
        x = F.try_variant_get(m, f"$.limits.{key}", "variant")
        return F.when(F.schema_of_variant(x).rlike(_NUMBER_KINDS), F.try_variant_get(x, "$", "double"))

    m = F.col("m")
    return (releases.select(F.col("id").alias("release_id"), F.explode(roles).alias("role", "m"))
            .select("release_id", "role", F.try_variant_get(m, "$.has_primary", "boolean").alias("has_primary"),
                    strings(m, "conflicts").alias("conflicts"), strings(m, "update_required").alias("update_required"),
                    strings(m, "update_once").alias("update_once"), number(m, "min").alias("limit_min"),
                    number(m, "max").alias("limit_max"), number(m, "recommended").alias("limit_recommended")))


def volume_metadata(releases: DataFrame) -> DataFrame:
    """(release_id, role, pos, volume_id, allocate_size, volume_type,
    min_size_mb) rows of the releases' volume metadata; min_size_mb is null
    unless the document gives a JSON number."""
    v = F.try_parse_json(F.col("volumes_metadata"))
    base = releases.select(F.col("id").alias("release_id"), v.alias("v"))
    vols = F.try_variant_get(F.col("v"), "$.volumes", "array<variant>")
    size = F.try_variant_get(F.col("vol"), "$.min_size", "variant")
    sizes = (base.select("release_id", F.explode(vols).alias("vol"))
             .select("release_id", F.try_variant_get("vol", "$.id", "string").alias("volume_id"),
                     F.try_variant_get("vol", "$.type", "string").alias("volume_type"),
                     F.when(F.schema_of_variant(size).rlike(_NUMBER_KINDS),
                            F.floor(F.try_variant_get(size, "$", "double"))).cast("bigint").alias("min_size_mb"))
             .dropDuplicates(["release_id", "volume_id"]))
    mapping = F.try_variant_get(F.col("v"), "$.volumes_roles_mapping", "map<string,array<variant>>")
    roles = (base.select("release_id", F.explode(mapping).alias("role", "vols"))
             .select("release_id", "role", F.posexplode("vols").alias("pos", "vol"))
             .select("release_id", "role", "pos", F.try_variant_get("vol", "$.id", "string").alias("volume_id"),
                     F.try_variant_get("vol", "$.allocate_size", "string").alias("allocate_size")))
    return roles.join(sizes, ["release_id", "volume_id"], "left")


def network_meta(meta: Column) -> Column:
    return F.from_json(meta, NETWORK_META_SCHEMA)
