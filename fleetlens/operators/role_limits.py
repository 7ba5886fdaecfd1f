"""Numbers of nodes with a role, against limits that may depend on a cluster's settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.rules import rule_values
from fleetlens.sources.tables import Fleet

LIMITS = ("min", "max", "recommended")


def release_limits(releases: DataFrame) -> DataFrame:
    """The roles of each release with their own limits, as numbers or paths in text."""
    roles = F.try_variant_get(F.try_parse_json("roles_metadata"), "$", "map<string,variant>")
    limit = lambda name: F.try_variant_get("metadata", f"$.limits.{name}", "variant")
    text = lambda x: F.coalesce(F.try_variant_get(x, "$", "string"), F.to_json(x))
    return releases.select(F.col("id").alias("release_id"), F.explode(roles).alias("role", "metadata")).select(
        "release_id", "role", *(text(limit(name)).alias(name) for name in LIMITS))


def role_limits(clusters: DataFrame, nodes: DataFrame, releases: DataFrame, overrides: DataFrame) -> DataFrame:
    """Role counts outside the limits that apply to their cluster: cluster_id, role, limit_type,
    count, limit_value and message.

    ``overrides`` are conditional limits.  Where conditions hold, their limits replace the
    release's own of the same type.  A limit is a whole number or the path of one in the cluster's
    columns or settings; any other is never violated.  Of several violated ones, the strictest is
    reported.
    """
    roles = release_limits(releases)
    each = F.explode(F.array(*(F.struct(F.lit(x).alias("limit_type"), F.col(x).alias("value")) for x in LIMITS))).alias("x")
    columns = ["release_id", "role", "id", "condition", "message", "x.limit_type", "x.value"]
    own = roles.withColumns({"id": F.lit(None).cast("bigint"), "condition": F.lit("true"), "message": F.lit(None).cast("string")})
    given = overrides.join(roles.select("release_id", "role"), ["release_id", "role"], "left_semi")
    limits = own.select("*", each).select(columns).unionByName(given.select("*", each).select(columns)).where("value IS NOT NULL")
    # each cluster's document is read once for all rules of its release
    rules = limits.select("release_id", F.explode(F.array("condition", "value")).alias("rule")).groupBy("release_id").agg(
        F.collect_set("rule").alias("rules"))
    plain = [c for c in clusters.columns if c not in ("editable", "system_attrs", "plugins", "deployment_tasks")]
    read = clusters.join(rules, "release_id").select(
        F.col("id").alias("cluster_id"), "release_id", "rules",
        rule_values(F.to_json(F.struct(*plain)), "editable", "rules").alias("values")).select(
        "cluster_id", "release_id", F.map_from_arrays("rules", "values").alias("read"))
    holds = ~F.coalesce(F.col("read")[F.col("condition")], F.lit("null")).isin("false", "null", "0", '""', "[]", "{}")
    number = F.regexp_extract(F.col("read")[F.col("value")], r'^"?(-?[0-9]+)"?\z', 1).try_cast("bigint")
    is_limit = F.col("value").rlike(r"^\s*(-?[0-9]+|(cluster|settings):\S+)\s*\z")
    applying = read.join(limits, "release_id").where(holds).withColumn("limit_value", F.when(is_limit, number))
    key = ["cluster_id", "role", "limit_type"]
    replaced = applying.where("id IS NOT NULL").select(key).distinct().withColumn("replaced", F.lit(True))
    applying = applying.join(replaced, key, "left").where("id IS NOT NULL OR replaced IS NULL")
    held = nodes.where("NOT pending_deletion").select("cluster_id", F.explode(F.array_union(
        F.coalesce("roles", F.array()), F.coalesce("pending_roles", F.array()))).alias("role")).groupBy("cluster_id", "role").count()
    counted = applying.join(held, ["cluster_id", "role"], "left").withColumn("count", F.coalesce("count", F.lit(0).cast("bigint")))
    above = F.col("limit_type") == "max"
    violated = counted.where(F.when(above, F.col("count") > F.col("limit_value")).otherwise(F.col("count") < F.col("limit_value")))
    strictest = F.struct(F.when(above, F.col("limit_value")).otherwise(-F.col("limit_value")), "id")
    return violated.groupBy(*key, "count").agg(F.min_by(F.struct("limit_value", "message"), strictest).alias("x")).select(
        *key, "count", "x.limit_value", "x.message")


def run_role_limits(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return role_limits(t.clusters, t.nodes, t.releases, t.role_limit_overrides)
