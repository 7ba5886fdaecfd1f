"""Asset register sheets: validation, import, export and matching to nodes.

Uploaded sheets arrive cell by cell as strings; rows 1-4 of every sheet are
titles and headers.  Uniqueness checks count values with a distributed
aggregate and join the counts back, so a value repeated on a large share of
rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.net import IPV4_RE, ipv4_valid
from fleetlens.sources.tables import Fleet

CELLS = ["name", "ip", "mp_ip", "mp_username", "mp_passwd", "cabinet", "gene_room", "power_status", "mac", "use_type"]
EXPORT_COLUMNS = ["name", "ip", "mp_ip", "mp_username", "cabinet", "gene_room", "power_status", "mac", "use_type"]
HEADER_ROWS = 4
_MAC = r"^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}\z"
_UINT = r"^[0-9]+\z"


def data_rows(asset_rows: DataFrame) -> DataFrame:
    """Sheet rows below the headers, each (batch_id, row_no) once."""
    return asset_rows.where(F.col("row_no") > HEADER_ROWS).dropDuplicates(["batch_id", "row_no"])


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def validate_inventory(asset_rows: DataFrame) -> DataFrame:
    """Violation rows (rule, batch_id, row_no, detail) of every data row."""
    rows = data_rows(asset_rows).withColumn("_mac", F.lower("mac"))
    missing = F.coalesce(*[F.when(_empty(F.col(c)), F.lit(c)) for c in CELLS])
    bad_number = F.coalesce(F.when(~F.coalesce(F.col("power_status").rlike(_UINT), F.lit(False)), F.col("power_status")),
                            F.when(~F.coalesce(F.col("use_type").rlike(_UINT), F.lit(False)), F.col("use_type")))
    num_bad = (~F.coalesce(F.col("power_status").rlike(_UINT), F.lit(False))
               | ~F.coalesce(F.col("use_type").rlike(_UINT), F.lit(False)))
    def rule(name: str, detail: Column) -> Column:
        return F.struct(F.lit(name).alias("rule"), detail.cast("string").alias("detail"))

    row_rules = F.array(
        F.when(missing.isNotNull(), rule("missing", missing)),
        F.when(~F.coalesce(ipv4_valid(F.col("ip")), F.lit(False)), rule("bad_ip", F.col("ip"))),
        F.when(~F.coalesce(ipv4_valid(F.col("mp_ip")), F.lit(False)), rule("bad_mp_ip", F.col("mp_ip"))),
        F.when(~F.coalesce(F.col("mac").rlike(_MAC), F.lit(False)), rule("bad_mac", F.col("mac"))),
        F.when(num_bad, rule("bad_number", bad_number)))
    per_row = (rows.select("batch_id", "row_no", F.explode(row_rules).alias("v")).where(F.col("v").isNotNull())
               .select(F.col("v.rule").alias("rule"), "batch_id", "row_no", F.col("v.detail").alias("detail")))

    def duplicates(col: str, rule: str) -> DataFrame:
        vals = rows.where(~_empty(F.col(col))).select("batch_id", "row_no", F.col(col).alias("v"))
        counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        return vals.join(counts, "v", "left_semi").select(F.lit(rule).alias("rule"), "batch_id", "row_no",
                                                           F.col("v").alias("detail"))

    dups = [duplicates("name", "duplicate_name"), duplicates("ip", "duplicate_ip"),
            duplicates("mp_ip", "duplicate_mp_ip"), duplicates("_mac", "duplicate_mac")]
    ip_macs = (rows.where(F.col("ip").isNotNull()).groupBy("ip")
               .agg(F.count_distinct("_mac").alias("_m")).where(F.col("_m") >= 2))
    two_macs = (rows.join(ip_macs, "ip", "left_semi")
                .select(F.lit("ip_on_two_macs").alias("rule"), "batch_id", "row_no", F.col("ip").alias("detail")))
    out = per_row
    for d in dups + [two_macs]:
        out = out.unionByName(d)
    return out


def import_inventory(asset_rows: DataFrame) -> DataFrame:
    """Accepted data rows as typed register rows with operation_status 1."""
    rows = data_rows(asset_rows)
    rejected = validate_inventory(asset_rows).select("batch_id", "row_no").distinct()
    return (rows.join(rejected, ["batch_id", "row_no"], "left_anti")
            .select("batch_id", "row_no", "name", "ip", "mp_ip", "mp_username", "mp_passwd", "cabinet",
                    "gene_room", F.col("power_status").try_cast("int").alias("power_status"),
                    F.lower("mac").alias("mac"), F.col("use_type").try_cast("int").alias("use_type"),
                    F.lit(1).alias("operation_status")))


def quarantine_inventory(asset_rows: DataFrame) -> DataFrame:
    """Rejected data rows with the list of their violations."""
    v = validate_inventory(asset_rows)
    return (data_rows(asset_rows).join(
        v.groupBy("batch_id", "row_no").agg(F.array_sort(F.collect_list(F.struct("rule", "detail"))).alias("violations")),
        ["batch_id", "row_no"]))


def export_inventory(register: DataFrame) -> DataFrame:
    """The register's positional export columns; the management password is never included."""
    return register.select("batch_id", "row_no", *EXPORT_COLUMNS)


def write_inventory_csv(register: DataFrame, path: str) -> None:
    """One delimited file with a header line, rows in (batch_id, row_no) order.
    A single output file is written by one task; the sort before it is distributed."""
    (export_inventory(register).orderBy("batch_id", "row_no").drop("batch_id", "row_no")
     .coalesce(1).write.mode("errorifexists").option("header", True).csv(path))


def enrich_assets(nodes: DataFrame, register: DataFrame) -> DataFrame:
    """Asset name, address and use type of every node via its reported NIC MACs."""
    reg = (register.groupBy("mac").agg(F.min(F.struct("batch_id", "row_no", "name", "ip", "use_type")).alias("r")))
    nics = nodes.select(F.col("id").alias("node_id"),
                        F.posexplode(F.transform(F.coalesce("meta.interfaces", F.array()),
                                                 lambda i: F.lower(i["mac"]))).alias("pos", "mac"))
    hit = (nics.join(reg, "mac").groupBy("node_id").agg(F.min_by("r", "pos").alias("r")))
    j = nodes.select(F.col("id").alias("node_id"), "ip").join(hit, "node_id", "left")
    named = F.col("r").isNotNull() & F.col("r.name").isNotNull() & (F.col("r.name") != "")
    fallback = F.when(F.col("ip").isNotNull(), F.concat(F.lit("node"), F.substring_index(F.col("ip"), ".", -1)))
    return j.select("node_id", F.when(named, F.col("r.name")).otherwise(fallback).alias("asset_name"),
                    F.when(named, F.col("r.ip")).alias("asset_ip"),
                    F.when(named, F.col("r.use_type")).otherwise(F.lit(-1)).cast("int").alias("use_type"))


def asset_node_status(register: DataFrame, nodes: DataFrame) -> DataFrame:
    """Status of the node holding each register row's IP ('' when none)."""
    by_ip = nodes.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.min_by(F.struct("id", "status"), "id").alias("n"))
    return (register.select("batch_id", "row_no", "ip").join(by_ip, "ip", "left")
            .select("batch_id", "row_no", F.col("n.id").alias("node_id"),
                    F.coalesce(F.col("n.status"), F.lit("")).alias("node_status")))


def run_validate_inventory(spark: SparkSession, base: str) -> DataFrame:
    return validate_inventory(Fleet(spark, base).asset_rows)


def run_import_inventory(spark: SparkSession, base: str) -> DataFrame:
    return import_inventory(Fleet(spark, base).asset_rows)


def run_export_inventory(spark: SparkSession, base: str) -> DataFrame:
    return export_inventory(import_inventory(Fleet(spark, base).asset_rows))


def run_enrich_assets(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return enrich_assets(t.nodes, import_inventory(t.asset_rows))


def run_asset_node_status(spark: SparkSession, base: str) -> DataFrame:
    t = Fleet(spark, base)
    return asset_node_status(import_inventory(t.asset_rows), t.nodes)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_DUCK_ROWS = r"""
rows AS (SELECT DISTINCT ON (batch_id, row_no) * FROM asset_rows WHERE row_no > 4),
v AS (
  SELECT * FROM (
    SELECT 'missing' AS rule, batch_id, row_no,
      CASE WHEN name IS NULL OR name = '' THEN 'name' WHEN ip IS NULL OR ip = '' THEN 'ip'
           WHEN mp_ip IS NULL OR mp_ip = '' THEN 'mp_ip' WHEN mp_username IS NULL OR mp_username = '' THEN 'mp_username'
           WHEN mp_passwd IS NULL OR mp_passwd = '' THEN 'mp_passwd' WHEN cabinet IS NULL OR cabinet = '' THEN 'cabinet'
           WHEN gene_room IS NULL OR gene_room = '' THEN 'gene_room'
           WHEN power_status IS NULL OR power_status = '' THEN 'power_status'
           WHEN mac IS NULL OR mac = '' THEN 'mac' WHEN use_type IS NULL OR use_type = '' THEN 'use_type' END AS detail
    FROM rows) WHERE detail IS NOT NULL
  UNION ALL SELECT 'bad_ip', batch_id, row_no, ip FROM rows WHERE NOT coalesce(regexp_matches(ip, '{ip}'), false)
  UNION ALL SELECT 'bad_mp_ip', batch_id, row_no, mp_ip FROM rows WHERE NOT coalesce(regexp_matches(mp_ip, '{ip}'), false)
  UNION ALL SELECT 'bad_mac', batch_id, row_no, mac FROM rows
            WHERE NOT coalesce(regexp_matches(mac, '^[0-9A-Fa-f]{{2}}(:[0-9A-Fa-f]{{2}}){{5}}$'), false)
  UNION ALL SELECT 'bad_number', batch_id, row_no,
            CASE WHEN NOT coalesce(regexp_matches(power_status, '^[0-9]+$'), false) THEN power_status ELSE use_type END
            FROM rows WHERE NOT coalesce(regexp_matches(power_status, '^[0-9]+$'), false)
                         OR NOT coalesce(regexp_matches(use_type, '^[0-9]+$'), false)
  UNION ALL SELECT 'duplicate_name', batch_id, row_no, name FROM rows WHERE name <> ''
            AND name IN (SELECT name FROM rows WHERE name <> '' GROUP BY name HAVING count(*) > 1)
  UNION ALL SELECT 'duplicate_ip', batch_id, row_no, ip FROM rows WHERE ip <> ''
            AND ip IN (SELECT ip FROM rows WHERE ip <> '' GROUP BY ip HAVING count(*) > 1)
  UNION ALL SELECT 'duplicate_mp_ip', batch_id, row_no, mp_ip FROM rows WHERE mp_ip <> ''
            AND mp_ip IN (SELECT mp_ip FROM rows WHERE mp_ip <> '' GROUP BY mp_ip HAVING count(*) > 1)
  UNION ALL SELECT 'duplicate_mac', batch_id, row_no, lower(mac) FROM rows WHERE mac <> ''
            AND lower(mac) IN (SELECT lower(mac) FROM rows WHERE mac <> '' GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'ip_on_two_macs', batch_id, row_no, ip FROM rows
            WHERE ip IN (SELECT ip FROM rows WHERE ip IS NOT NULL GROUP BY ip HAVING count(DISTINCT lower(mac)) >= 2))
"""

VALIDATE_INVENTORY_SQL = "WITH " + _DUCK_ROWS.format(ip=IPV4_RE) + \
    "SELECT rule, batch_id, row_no, detail FROM v"

IMPORT_INVENTORY_SQL = "WITH " + _DUCK_ROWS.format(ip=IPV4_RE) + """,
reg AS (SELECT batch_id, row_no, name, ip, mp_ip, mp_username, mp_passwd, cabinet, gene_room,
               try_cast(power_status AS INTEGER) AS power_status, lower(mac) AS mac,
               try_cast(use_type AS INTEGER) AS use_type, 1 AS operation_status
        FROM rows WHERE (batch_id, row_no) NOT IN (SELECT (batch_id, row_no) FROM v))
SELECT * FROM reg
"""

ASSET_NODE_STATUS_SQL = IMPORT_INVENTORY_SQL.replace("SELECT * FROM reg", """
SELECT r.batch_id, r.row_no, n.id AS node_id, coalesce(n.status, '') AS node_status FROM reg r
LEFT JOIN (SELECT ip, min(id) AS id, arg_min(status, id) AS status FROM nodes WHERE ip IS NOT NULL GROUP BY ip) n
  ON n.ip = r.ip""")

ENRICH_ASSETS_SQL = IMPORT_INVENTORY_SQL.replace("SELECT * FROM reg", """,
m AS (SELECT mac, arg_min(name, (batch_id, row_no)) AS name, arg_min(ip, (batch_id, row_no)) AS ip,
             arg_min(use_type, (batch_id, row_no)) AS use_type FROM reg GROUP BY mac),
e AS (SELECT x.id AS node_id, lower(u.i.mac) AS mac, u.pos
      FROM nodes x, unnest(x.meta.interfaces) WITH ORDINALITY AS u(i, pos)),
hit AS (SELECT e.node_id, arg_min(m.name, e.pos) AS name, arg_min(m.ip, e.pos) AS ip,
               arg_min(m.use_type, e.pos) AS use_type, arg_min(true, e.pos) AS found
        FROM e JOIN m ON m.mac = e.mac GROUP BY e.node_id)
SELECT x.id AS node_id,
  CASE WHEN h.found AND h.name IS NOT NULL AND h.name <> '' THEN h.name
       WHEN x.ip IS NOT NULL THEN 'node' || split_part(x.ip, '.', -1) END AS asset_name,
  CASE WHEN h.found AND h.name IS NOT NULL AND h.name <> '' THEN h.ip END AS asset_ip,
  CAST(CASE WHEN h.found AND h.name IS NOT NULL AND h.name <> '' THEN h.use_type ELSE -1 END AS INTEGER) AS use_type
FROM nodes x LEFT JOIN hit h ON h.node_id = x.id""")

EXPORT_INVENTORY_SQL = IMPORT_INVENTORY_SQL.replace(
    "SELECT * FROM reg",
    "SELECT batch_id, row_no, name, ip, mp_ip, mp_username, cabinet, gene_room, power_status, mac, use_type FROM reg")
