"""Deeply nested or chained inputs are worked through to their end, and faulty ones refused."""
import json

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import graph, tasks


def test_parent_cycle_is_refused(spark):
    rows = spark.createDataFrame([(1, 2), (2, 1), (3, None)], "id BIGINT, parent_id BIGINT").withColumns({
        "status": F.lit("ready"), "progress": F.lit(100), "message": F.lit("x"), "weight": F.lit(1.0),
        "timestamp": F.lit(None).cast("timestamp_ntz")})
    with pytest.raises(ValueError, match="ancestors"):
        tasks.status_rollup(rows)


def test_levels_stop_at_a_cycle(spark):
    task = "ARRAY<STRUCT<id: STRING, stage: STRING, requires: ARRAY<STRING>, required_for: ARRAY<STRING>, " \
           "groups: ARRAY<STRING>, tasks: ARRAY<STRING>>>"
    one = lambda name, *requires: (name, None, list(requires), [], [], [])
    rows = spark.createDataFrame([(1, [one("b", "a"), one("c", "b", "a"), one("d", "c", "e"), one("e", "d"),
                                       one("f", "e")])], f"id BIGINT, deployment_tasks {task}")
    levels = {r.vertex: r.level for r in graph.dependency_levels(rows).collect()}
    assert levels == {"a": 0, "b": 1, "c": 2, "d": None, "e": None, "f": None}
    assert {r.vertex for r in graph.graph_cycles(rows).collect()} == {"d", "e"}
    assert {r.vertex for r in graph.reachability(rows, "b", "d").collect()} == {"b", "c", "d", "e"}


def test_graph_passes_broadcast_nothing(spark, monkeypatch, tmp_path):
    task = "ARRAY<STRUCT<id: STRING, stage: STRING, requires: ARRAY<STRING>, required_for: ARRAY<STRING>, " \
           "groups: ARRAY<STRING>, tasks: ARRAY<STRING>>>"
    rows = spark.createDataFrame([(1, [(b, None, [a], [], [], []) for a, b in ("ab", "bc", "cd", "dc")])],
                                 f"id BIGINT, deployment_tasks {task}")
    rows.write.parquet(f"{tmp_path}/clusters")  # only files have an estimated size
    rows = spark.read.parquet(f"{tmp_path}/clusters")
    plans, checkpoint = [], type(rows).checkpoint

    def recorded(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(rows), "checkpoint", recorded)
    for found in (graph.reachability(rows, "a", "d"), graph.graph_cycles(rows), graph.dependency_levels(rows)):
        plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
