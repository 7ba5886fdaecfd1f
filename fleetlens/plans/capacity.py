"""The downloadable capacity report: a sectioned CSV ending with a checksum line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.ordering import global_rank
from fleetlens.operators.inventory import cluster_sizes, allocation_stats, role_combinations
from fleetlens.sources.tables import Fleet


def csv_field(c: Column) -> Column:
    """A field as written: wrapped in '|' (inner '|' doubled) when it holds a
    comma, '|', CR or LF; otherwise unchanged."""
    needs = c.rlike("[,|\r\n]")
    return F.when(needs, F.concat(F.lit("|"), F.replace(c, F.lit("|"), F.lit("||")), F.lit("|"))).otherwise(c)


def _line(*fields: Column) -> Column:
    return F.concat_ws(",", *[csv_field(f) for f in fields])


def capacity_csv(clusters: DataFrame, nodes: DataFrame, version: str, installation_id: str) -> DataFrame:
    """(line_no, line) of the capacity CSV.  Cluster and role lines are ranked
    with a distributed global rank; the checksum is the MD5 of the file's
    lines, which is inherently one ordered pass over the (report-sized) file."""
    spark = clusters.sparkSession
    envs = global_rank(cluster_sizes(clusters, nodes), [F.col("cluster_id").asc()])
    roles = global_rank(role_combinations(nodes), [F.col("combination").asc()])
    n_env = envs.count()
    n_roles = roles.count()
    alloc = allocation_stats(nodes)
    head = spark.createDataFrame(
        [(1, f"Platform version,{version}"), (2, f"Installation ID,{installation_id}"),
         (3, "Environment Name,Node Count")], "line_no int, raw string")
    head = head.select("line_no", F.when(F.col("line_no") == 1, _line(F.lit("Platform version"), F.lit(version)))
                       .when(F.col("line_no") == 2, _line(F.lit("Installation ID"), F.lit(installation_id)))
                       .otherwise(F.col("raw")).alias("line"))
    env_lines = envs.select((F.col("rank") + 3).cast("int").alias("line_no"),
                            _line(F.col("name"), F.col("nodes").cast("string")).alias("line"))
    base = 3 + n_env
    def entry(no: int, text: Column) -> Column:
        return F.struct(F.lit(no).alias("line_no"), text.alias("line"))

    totals = alloc.select(F.inline(F.array(
        entry(base + 1, _line(F.lit("Total number allocated of nodes"), F.col("allocated").cast("string"))),
        entry(base + 2, _line(F.lit("Total number of unallocated nodes"), F.col("unallocated").cast("string"))),
        entry(base + 3, F.lit("")),
        entry(base + 4, F.lit("Node role(s),Number of nodes with this configuration")))))
    role_lines = roles.select((F.col("rank") + base + 4).cast("int").alias("line_no"),
                              _line(F.col("combination"), F.col("nodes").cast("string")).alias("line"))
    body = head.unionByName(env_lines).unionByName(totals.select(F.col("line_no").cast("int"), "line")) \
        .unionByName(role_lines)
    last = base + 4 + n_roles
    digest = body.agg(F.md5(F.concat(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                                              lambda s: s["line"]), "\r\n"), F.lit("\r\n"))).alias("h"))
    tail = digest.select(F.inline(F.array(
        entry(last + 1, F.lit("")), entry(last + 2, F.concat(F.lit("Checksum,"), F.col("h"))))))
    return body.unionByName(tail.select(F.col("line_no").cast("int"), "line"))


def write_capacity_csv(lines: DataFrame, path: str) -> None:
    """The CSV as one text file, lines in order, CR LF endings."""
    (lines.orderBy("line_no").select("line").coalesce(1).write.mode("errorifexists")
     .option("lineSep", "\r\n").text(path))


def run_capacity_csv(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return capacity_csv(t.clusters, t.nodes, version="8.0", installation_id="fleet-0001")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _duck_field(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '[,|\\r\\n]') THEN '|' || replace({x}, '|', '||') || '|' "
            f"ELSE {x} END")


CAPACITY_CSV_SQL = """
WITH env AS (SELECT c.id, c.name, count(n.id) AS k, row_number() OVER (ORDER BY c.id) AS r
             FROM clusters c LEFT JOIN nodes n ON n.cluster_id = c.id GROUP BY c.id, c.name),
ne AS (SELECT count(*) AS n FROM clusters),
roles AS (SELECT array_to_string(list_sort(list_distinct(roles)), '+') AS combo, count(*) AS k FROM nodes
          WHERE len(roles) > 0 GROUP BY 1),
rr AS (SELECT combo, k, row_number() OVER (ORDER BY combo) AS r FROM roles),
nr AS (SELECT count(*) AS n FROM roles),
body AS (
  SELECT 1 AS line_no, 'Platform version,8.0' AS line
  UNION ALL SELECT 2, 'Installation ID,fleet-0001'
  UNION ALL SELECT 3, 'Environment Name,Node Count'
  UNION ALL SELECT 3 + r, """ + _duck_field("name") + """ || ',' || k FROM env
  UNION ALL SELECT 4 + n, 'Total number allocated of nodes,' || (SELECT count(cluster_id) FROM nodes) FROM ne
  UNION ALL SELECT 5 + n, 'Total number of unallocated nodes,' || (SELECT count(*) - count(cluster_id) FROM nodes) FROM ne
  UNION ALL SELECT 6 + n, '' FROM ne
  UNION ALL SELECT 7 + n, 'Node role(s),Number of nodes with this configuration' FROM ne
  UNION ALL SELECT 7 + ne.n + rr.r, """ + _duck_field("rr.combo") + """ || ',' || rr.k FROM rr, ne)
SELECT CAST(line_no AS INTEGER), line FROM body
UNION ALL SELECT CAST(8 + ne.n + nr.n AS INTEGER), '' FROM ne, nr
UNION ALL SELECT CAST(9 + ne.n + nr.n AS INTEGER), 'Checksum,' || (SELECT md5(string_agg(line || chr(13) || chr(10), ''
                                                                  ORDER BY line_no)) FROM body) FROM ne, nr
"""
