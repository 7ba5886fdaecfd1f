"""Loading model/key/fields records into tables.

Records are rows (model, pk, field, value_json), e.g. the output of
``maintenance.dump_records``.  Loading skips records without a key and keys
already in the target table, reports references that resolve to nothing,
and turns the remaining records into typed rows of the target's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared references between loadable models: (model, field, target model).
RECORD_REFERENCES = [("node", "cluster_id", "cluster"), ("cluster", "release_id", "release"),
                     ("cluster", "pending_release_id", "release")]


def load_records(records: DataFrame, targets: dict) -> DataFrame:
    """One row per distinct (model, pk) with action 'loaded', 'skipped_null'
    or 'skipped_existing', plus 'unresolved' rows naming each reference field
    whose value is neither in the target table nor among the loaded keys."""
    recs = records.dropDuplicates(["model", "pk", "field"])
    keys = recs.select("model", "pk").distinct()
    existing = None
    for model, table in targets.items():
        k = table.select(F.lit(model).alias("model"), F.col("id").alias("pk"))
        existing = k if existing is None else existing.unionByName(k)
    existing = existing.withColumn("_exists", F.lit(True))
    status = (keys.join(existing, ["model", "pk"], "left")
              .select("model", "pk", F.when(F.col("pk").isNull(), F.lit("skipped_null"))
                      .when(F.col("_exists"), F.lit("skipped_existing")).otherwise(F.lit("loaded")).alias("action"),
                      F.lit(None).cast("string").alias("detail")))
    loaded = status.where(F.col("action") == "loaded").select("model", "pk")
    known = loaded.unionByName(existing.select("model", "pk")).distinct()
    refs = None
    for model, field, target in RECORD_REFERENCES:
        if model not in targets:
            continue
        vals = (recs.join(loaded, ["model", "pk"], "left_semi")
                .where((F.col("model") == model) & (F.col("field") == field) & (F.col("value_json") != "null"))
                .select("model", "pk", F.lit(target).alias("_t"), F.col("value_json").try_cast("bigint").alias("_v"),
                        F.lit(field).alias("_f")))
        if target in targets:
            bad = vals.join(known.select(F.col("model").alias("_t"), F.col("pk").alias("_v")), ["_t", "_v"], "left_anti")
            r = bad.select("model", "pk", F.lit("unresolved").alias("action"),
                           F.concat(F.col("_f"), F.lit("="), F.col("_v").cast("string")).alias("detail"))
            refs = r if refs is None else refs.unionByName(r)
    return status if refs is None else status.unionByName(refs)


def loaded_rows(records: DataFrame, model: str, target: DataFrame) -> DataFrame:
    """Typed rows of ``target``'s schema for the records of ``model`` that load
    (keyed and not yet present)."""
    recs = (records.where((F.col("model") == model) & F.col("pk").isNotNull())
            .dropDuplicates(["pk", "field"])
            .join(target.select(F.col("id").alias("pk")), "pk", "left_anti"))
    fields = recs.groupBy("pk").agg(F.map_from_entries(F.collect_list(F.struct("field", "value_json"))).alias("f"))
    cols = [F.col("pk").alias("id")]
    for fld in target.schema.fields:
        if fld.name == "id":
            continue
        wrapped = F.concat(F.lit('{"v":'), F.col("f")[fld.name], F.lit("}"))
        cols.append(F.from_json(wrapped, f"v {fld.dataType.simpleString()}")["v"].alias(fld.name))
    return fields.select(*cols)
