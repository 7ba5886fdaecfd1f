"""Agent hardware reports: read from the raw request log and normalised.

Bodies are parsed into VARIANT and every field is read with its expected
type, so a mistyped or missing value becomes null instead of failing the
record.  Unusable bodies go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import Fleet

AGENT_PATH_RE = r"^/api(/v1)?/nodes/agent/?$"
_INTEGER_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT)$"

REPORT_INTERFACE = "array<struct<name:string,mac:string,ip:string,max_speed:int,current_speed:int>>"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def v_string(doc: Column, path: str) -> Column:
    """String at a path, null when missing or not a JSON string."""
    x = F.try_variant_get(doc, path, "variant")
    return F.when(_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))


def v_integer(doc: Column, path: str, kind: str = "bigint") -> Column:
    """Integer at a path, null when missing or not a JSON integer."""
    x = F.try_variant_get(doc, path, "variant")
    return F.when(_kind(x).rlike(_INTEGER_KINDS), F.try_variant_get(x, "$", kind))


def _speed(x: Column) -> Column:
    """An integer >= 0, given as a number or a digit string; else null."""
    num = F.when(_kind(x).rlike(_INTEGER_KINDS), F.try_variant_get(x, "$", "bigint"))
    txt = F.when(_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))
    from_txt = F.when(txt.rlike("^[0-9]+$"), txt.try_cast("bigint"))
    value = F.coalesce(num, from_txt)
    return F.when(value >= 0, value.try_cast("int"))


def agent_requests(api_requests: DataFrame) -> DataFrame:
    """Agent report requests, each redelivered req_id once."""
    return (api_requests.where((F.col("method") == "PUT") & F.col("path").rlike(AGENT_PATH_RE))
            .dropDuplicates(["req_id"]))


def _parsed(api_requests: DataFrame) -> DataFrame:
    """Agent requests with their parsed body.

    The optimiser would copy the parsing into every field that is read from the body; it does
    not do so past a generator.
    """
    return agent_requests(api_requests).select("req_id", "ts", F.explode_outer(F.array(F.try_parse_json("body"))).alias("doc"))


def ingest_reports(api_requests: DataFrame) -> DataFrame:
    """Usable agent reports with typed, normalised fields."""
    doc = F.col("doc")
    is_object = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
    mac = v_string(doc, "$.mac")
    ifaces = F.try_variant_get(doc, "$.meta.interfaces", "array<variant>")
    entries = F.transform(F.coalesce(ifaces, F.array().cast("array<variant>")), lambda e: F.struct(
        v_string(e, "$.name").alias("name"), F.lower(v_string(e, "$.mac")).alias("mac"),
        v_string(e, "$.ip").alias("ip"),
        _speed(F.try_variant_get(e, "$.max_speed", "variant")).alias("max_speed"),
        _speed(F.try_variant_get(e, "$.current_speed", "variant")).alias("current_speed")))
    kept = F.filter(entries, lambda e: e["name"].isNotNull() & (e["name"] != "")
                    & e["mac"].isNotNull() & (e["mac"] != ""))
    disks = F.try_variant_get(doc, "$.meta.disks", "array<variant>")
    sizes = F.transform(F.coalesce(disks, F.array().cast("array<variant>")), lambda d: v_integer(d, "$.size"))
    disk_total = F.when(F.size(sizes) > 0, F.aggregate(sizes, F.lit(0).cast("bigint"),
                                                       lambda a, s: a + F.coalesce(s, F.lit(0).cast("bigint"))))
    return (_parsed(api_requests).where(is_object & mac.isNotNull() & (mac != ""))
            .select("req_id", "ts", F.lower(mac).alias("mac"), v_string(doc, "$.ip").alias("ip"),
                    v_string(doc, "$.status").alias("status"),
                    v_string(doc, "$.agent_checksum").alias("agent_checksum"),
                    v_integer(doc, "$.meta.memory.total").alias("memory_total"),
                    v_integer(doc, "$.meta.cpu.total", "int").alias("cpu_total"),
                    disk_total.alias("disks_bytes"),
                    kept.cast(REPORT_INTERFACE).alias("interfaces")))


def quarantined_reports(api_requests: DataFrame) -> DataFrame:
    """Agent requests whose body cannot be used, with the reason."""
    doc = F.col("doc")
    is_object = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
    mac = v_string(doc, "$.mac")
    reason = (F.when(doc.isNull(), F.lit("unparseable body"))
              .when(~is_object, F.lit("body is not an object"))
              .when(mac.isNull() | (mac == ""), F.lit("no mac")))
    return _parsed(api_requests).select("req_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def write_reports(api_requests: DataFrame, reports_path: str, quarantine_path: str) -> None:
    """Store parsed reports and the quarantine as Parquet tables."""
    ingest_reports(api_requests).write.mode("errorifexists").parquet(reports_path)
    quarantined_reports(api_requests).write.mode("errorifexists").parquet(quarantine_path)


def run_ingest_reports(spark: SparkSession, base: str) -> DataFrame:
    return ingest_reports(Fleet(spark, base).api_requests)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _duck_str(x: str) -> str:
    return f"CASE WHEN json_type({x}) = 'VARCHAR' THEN {x}->>'$' END"


def _duck_int(x: str, kind: str = "BIGINT") -> str:
    return f"CASE WHEN json_type({x}) IN ('UBIGINT', 'BIGINT') THEN try_cast({x} AS {kind}) END"


def _duck_speed(x: str) -> str:
    return (f"CASE WHEN json_type({x}) IN ('UBIGINT', 'BIGINT') AND try_cast({x} AS BIGINT) >= 0 "
            f"THEN try_cast({x} AS INTEGER) WHEN json_type({x}) = 'VARCHAR' AND regexp_matches({x}->>'$', '^[0-9]+$') "
            f"THEN try_cast({x}->>'$' AS INTEGER) END")


INGEST_REPORTS_SQL = """
WITH r AS (SELECT DISTINCT ON (req_id) req_id, ts, try_cast(body AS JSON) AS j FROM api_requests
           WHERE method = 'PUT' AND regexp_matches(path, '^/api(/v1)?/nodes/agent/?$')),
u AS (SELECT * FROM r WHERE json_type(j) = 'OBJECT' AND """ + _duck_str("j->'mac'") + """ <> ''),
i AS (SELECT req_id, list(struct_pack(name := nm, mac := mc, ip := ip, max_speed := ms, current_speed := cs)
                         ORDER BY pos) FILTER (WHERE nm IS NOT NULL AND nm <> '' AND mc IS NOT NULL AND mc <> '') AS ifs
      FROM (SELECT req_id, t.pos, """ + _duck_str("t.e->'name'") + """ AS nm, lower(""" + _duck_str("t.e->'mac'") + """) AS mc,
                   """ + _duck_str("t.e->'ip'") + """ AS ip, """ + _duck_speed("t.e->'max_speed'") + """ AS ms,
                   """ + _duck_speed("t.e->'current_speed'") + """ AS cs
            FROM u, unnest(CAST(j->'meta'->'interfaces' AS JSON[])) WITH ORDINALITY AS t(e, pos)
            WHERE json_type(j->'meta'->'interfaces') = 'ARRAY') GROUP BY req_id),
d AS (SELECT req_id, count(*) AS nd, sum(""" + _duck_int("t.e->'size'") + """) AS b
      FROM u, unnest(CAST(j->'meta'->'disks' AS JSON[])) AS t(e) WHERE json_type(j->'meta'->'disks') = 'ARRAY'
      GROUP BY req_id)
SELECT u.req_id, u.ts, lower(""" + _duck_str("u.j->'mac'") + """) AS mac, """ + _duck_str("u.j->'ip'") + """ AS ip,
       """ + _duck_str("u.j->'status'") + """ AS status, """ + _duck_str("u.j->'agent_checksum'") + """ AS agent_checksum,
       """ + _duck_int("u.j->'meta'->'memory'->'total'") + """ AS memory_total,
       """ + _duck_int("u.j->'meta'->'cpu'->'total'", "INTEGER") + """ AS cpu_total,
       CASE WHEN coalesce(d.nd, 0) > 0 THEN coalesce(d.b, 0) END AS disks_bytes,
       coalesce(i.ifs, []) AS interfaces
FROM u LEFT JOIN i USING (req_id) LEFT JOIN d USING (req_id)
"""
