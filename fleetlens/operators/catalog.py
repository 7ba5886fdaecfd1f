"""Release catalog and plugin questions: upgrade paths, compatibility, versions, ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.ordering import global_rank
from fleetlens.sources.tables import Fleet


def version_key(v: Column) -> Column:
    """Component-wise sort key of a version string.

    Runs of digits are numbers, runs of letters are text, and every other
    character except '.' is a one-character text element.  A number is
    encoded as (0, digit count, digits) with leading zeros stripped, so that
    comparing keys compares numbers numerically; text is (1, 0, text), so a
    number sorts below text.  Arrays compare element by element with a prefix
    first, which is the required order.
    """
    runs = F.regexp_extract_all(v, F.lit(r"([0-9]+|\p{L}+|[^0-9\p{L}.])"), 1)
    return F.transform(runs, lambda r: F.when(
        r.rlike("^[0-9]+$"),
        F.struct(F.lit(0).alias("k"), F.length(F.regexp_replace(r, "^0+(?=.)", "")).alias("n"),
                 F.regexp_replace(r, "^0+(?=.)", "").alias("t")))
        .otherwise(F.struct(F.lit(1).alias("k"), F.lit(0).alias("n"), r.alias("t"))))


def upgrade_paths(clusters: DataFrame, releases: DataFrame) -> DataFrame:
    """Releases every cluster may be redeployed or moved to.  Allowed release
    pairs are computed on the catalog first; clusters then join on their release."""
    a = releases.select(F.col("id").alias("a_id"), F.col("operating_system").alias("os"),
                        F.col("version").alias("a_ver"), F.col("can_update_from_versions").alias("a_from"))
    b = releases.select(F.col("id").alias("b_id"), F.col("operating_system").alias("os"),
                        F.col("version").alias("b_ver"), F.col("can_update_from_versions").alias("b_from"))
    same_os = a.join(b, "os").where(
        F.coalesce(F.array_contains("b_from", F.col("a_ver")), F.lit(False))
        | F.coalesce(F.array_contains("a_from", F.col("b_ver")), F.lit(False))
        | (F.col("a_id") == F.col("b_id")))
    itself = releases.select(F.col("id").alias("a_id"), F.col("id").alias("b_id"))
    pairs = same_os.select("a_id", "b_id").unionByName(itself).distinct()
    return (clusters.select(F.col("id").alias("cluster_id"), F.col("release_id").alias("a_id"), "pending_release_id")
            .join(pairs, "a_id")
            .select("cluster_id", F.col("b_id").alias("release_id"),
                    F.coalesce(F.col("b_id") == F.col("pending_release_id"), F.lit(False)).alias("pending_ok")))


def plugin_compatibility(clusters: DataFrame, releases: DataFrame) -> DataFrame:
    """Whether each enabled plugin supports its cluster's OS, release version and mode."""
    rel = releases.select(F.col("id").alias("release_id"), F.col("operating_system").alias("_os"),
                          F.col("version").alias("_ver"))
    entries = (clusters.select(F.col("id").alias("cluster_id"), "release_id", "mode", F.explode("plugins").alias("p"))
               .join(rel, "release_id", "left"))
    ok = F.exists(F.coalesce("p.releases", F.array()), lambda r: F.coalesce(
        (F.lower(r["os"]) == F.lower(F.col("_os"))) & (r["version"] == F.col("_ver"))
        & F.exists(F.coalesce(r["mode"], F.array()), lambda m: F.instr(F.col("mode"), m) > 0), F.lit(False)))
    ok = F.when(F.col("_os").isNull() & F.col("_ver").isNull(), F.lit(False)).otherwise(ok)
    return (entries.groupBy("cluster_id", F.col("p.name").alias("plugin"), F.col("p.version").alias("version"))
            .agg(F.bool_or(F.coalesce(ok, F.lit(False))).alias("compatible")))


def newest_version(clusters: DataFrame) -> DataFrame:
    """The highest version of every plugin name across all clusters."""
    seen = (clusters.select(F.explode("plugins").alias("p"))
            .select(F.col("p.name").alias("name"), F.col("p.version").alias("version"))
            .where(F.col("version").isNotNull()).distinct()
            .withColumn("_k", version_key(F.col("version"))))
    top = seen.groupBy("name").agg(F.max("_k").alias("_k"))
    return seen.join(top, ["name", "_k"]).groupBy("name").agg(F.min("version").alias("version"))


def rank_releases(releases: DataFrame) -> DataFrame:
    """Catalog order: newest platform version, then upstream version, then Ubuntu, CentOS, others."""
    has_dash = F.instr(F.col("version"), "-") > 0
    upstream = F.when(has_dash, F.substring_index(F.col("version"), "-", 1)).otherwise(F.col("version"))
    platform = F.when(has_dash, F.expr("substr(version, instr(version, '-') + 1)")).otherwise(F.lit(""))
    os_rank = (F.when(F.col("operating_system") == "Ubuntu", F.lit(0))
               .when(F.col("operating_system") == "CentOS", F.lit(1)).otherwise(F.lit(2)))
    df = releases.select(F.col("id").alias("release_id"), platform.alias("_p"), upstream.alias("_u"),
                         os_rank.alias("_o"), F.col("operating_system").alias("_os"))
    order = [F.col("_p").desc_nulls_last(), F.col("_u").desc_nulls_last(), F.col("_o").asc(),
             F.col("_os").asc_nulls_last(), F.col("release_id").asc()]
    return global_rank(df, order).select("release_id", F.col("rank").cast("int").alias("rank"))


def run_upgrade_paths(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return upgrade_paths(t.clusters, t.releases)


def run_plugin_compatibility(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return plugin_compatibility(t.clusters, t.releases)


def run_newest_version(spark: SparkSession, base: str) -> DataFrame:
    return newest_version(Fleet(spark, base).clusters)


def run_rank_releases(spark: SparkSession, base: str) -> DataFrame:
    return rank_releases(Fleet(spark, base).releases)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

UPGRADE_PATHS_SQL = """
SELECT DISTINCT c.id AS cluster_id, b.id AS release_id, coalesce(b.id = c.pending_release_id, false) AS pending_ok
FROM clusters c JOIN releases a ON a.id = c.release_id
JOIN releases b ON b.id = a.id OR (b.operating_system = a.operating_system
     AND (list_contains(b.can_update_from_versions, a.version) OR list_contains(a.can_update_from_versions, b.version)))
"""

PLUGIN_COMPATIBILITY_SQL = """
WITH e AS (SELECT c.id AS cluster_id, c.mode, c.release_id, unnest(c.plugins) AS p FROM clusters c)
SELECT e.cluster_id, e.p.name AS plugin, e.p.version AS version,
       coalesce(bool_or(coalesce(r.id IS NOT NULL AND len(list_filter(coalesce(e.p.releases, []),
           lambda x: lower(x.os) = lower(r.operating_system) AND x.version = r.version
                AND len(list_filter(coalesce(x.mode, []), lambda m: instr(e.mode, m) > 0)) > 0)) > 0, false)), false)
FROM e LEFT JOIN releases r ON r.id = e.release_id
GROUP BY e.cluster_id, e.p.name, e.p.version
"""

RANK_RELEASES_SQL = """
SELECT id AS release_id, CAST(row_number() OVER (ORDER BY
    CASE WHEN instr(version, '-') > 0 THEN substr(version, instr(version, '-') + 1) ELSE '' END DESC,
    CASE WHEN instr(version, '-') > 0 THEN split_part(version, '-', 1) ELSE version END DESC,
    CASE operating_system WHEN 'Ubuntu' THEN 0 WHEN 'CentOS' THEN 1 ELSE 2 END, operating_system, id) AS INTEGER) AS rank
FROM releases
"""

NEWEST_VERSION_SQL = r"""
WITH p AS (SELECT DISTINCT u.p.name AS name, u.p.version AS version FROM clusters c, unnest(c.plugins) AS u(p)
           WHERE u.p.version IS NOT NULL),
k AS (SELECT *, [CASE WHEN regexp_matches(r, '^[0-9]+$')
                      THEN struct_pack(k := 0, n := length(regexp_replace(r, '^0+(.)', '\1')),
                                       t := regexp_replace(r, '^0+(.)', '\1'))
                      ELSE struct_pack(k := 1, n := 0, t := r) END
                 FOR r IN regexp_extract_all(version, '([0-9]+|\p{L}+|[^0-9\p{L}.])')] AS key FROM p)
SELECT name, min(version) AS version FROM k
WHERE (name, key) IN (SELECT (name, max(key)) FROM k GROUP BY name) GROUP BY name
"""
