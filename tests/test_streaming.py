"""Streams over Parquet file sources equal their batch forms, also across a restart."""

import os
import tempfile

from fleetlens.operators.audit_log import dedup_notifications
from fleetlens.sources.tables import read_table
from fleetlens.streaming import state




def test_node_state_stream_equals_batch_with_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="fold-")
    msgs = read_table(spark, sf001, "rpc_messages")
    nodes = read_table(spark, sf001, "nodes")
    src = os.path.join(work, "in")
    # two arrival waves of files in arrival (seq) order; the second lands after the first run stops
    mid = msgs.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)").first()[0]
    msgs.where(f"seq <= {mid}").write.parquet(os.path.join(src, "wave1"))
    ckpt, st = os.path.join(work, "ckpt"), os.path.join(work, "state")
    state.stream_node_state(spark, os.path.join(src, "*"), st, ckpt).awaitTermination()
    msgs.where(f"seq > {mid}").write.parquet(os.path.join(src, "wave2"))
    state.stream_node_state(spark, os.path.join(src, "*"), st, ckpt).awaitTermination()
    streamed = state.read_node_state(spark, st, nodes)
    batch = state.fold_node_state(msgs, nodes)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_dedup_stream_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="dedup-")
    notes = read_table(spark, sf001, "notifications")
    src = os.path.join(work, "in")
    notes.where("id % 3 = 0").write.parquet(os.path.join(src, "a"))
    ckpt, out = os.path.join(work, "ckpt"), os.path.join(work, "out")
    state.stream_dedup_notifications(spark, os.path.join(src, "*"), out, ckpt).awaitTermination()
    notes.where("id % 3 <> 0").write.parquet(os.path.join(src, "b"))
    state.stream_dedup_notifications(spark, os.path.join(src, "*"), out, ckpt).awaitTermination()
    got = sorted(map(tuple, state.read_dedup_notifications(spark, out).collect()))
    want = sorted(map(tuple, dedup_notifications(notes).collect()))
    assert got == want


def _waves(df, order_col, folder):
    """Write a table as two arrival waves split at the median of a column."""
    mid = df.selectExpr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {order_col})").first()[0]
    df.where(f"{order_col} <= {mid}").write.parquet(os.path.join(folder, "wave1"))
    return lambda: df.where(f"{order_col} > {mid}").write.parquet(os.path.join(folder, "wave2"))


def test_a_batch_rewrites_only_its_parts(spark, tmp_path):
    from fleetlens.streaming.keyed import KeyedTable
    table = lambda: KeyedTable(spark, str(tmp_path / "t"), ["k"], 8)
    rows = lambda *r: spark.createDataFrame(list(r), "k BIGINT, v BIGINT")
    first = rows(*((k, 0) for k in range(100)))
    table().update(0, first, lambda old: first)
    before = table().now["parts"]
    change = rows((5, 1))
    for epoch in (1, 1, 0):  # a batch that comes again changes nothing
        table().update(epoch, change, lambda old: old.where("k <> 5").union(change))
    after = table().now["parts"]
    assert len(before) == 8 and sum(before[p] != after[p] for p in before) == 1
    assert sorted(map(tuple, table().rows().collect())) == [(k, int(k == 5)) for k in range(100)]


def test_follow_changed_reports_with_late_rows(spark, sf001):
    from fleetlens.operators.agents import changed_reports
    from fleetlens.sources.reports import ingest_reports
    from fleetlens.streaming import jobs
    work = tempfile.mkdtemp(prefix="reports-")
    reqs = read_table(spark, sf001, "api_requests")
    nodes, nets = read_table(spark, sf001, "nodes"), read_table(spark, sf001, "networks")
    src = os.path.join(work, "in")
    second = _waves(reqs, "req_id", src)
    st, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    jobs.follow_changed_reports(spark, os.path.join(src, "*"), nodes, nets, st, ckpt).awaitTermination()
    second()
    jobs.follow_changed_reports(spark, os.path.join(src, "*"), nodes, nets, st, ckpt).awaitTermination()
    got = sorted(map(repr, jobs.read_follow(spark, st).collect()))
    want = sorted(map(repr, changed_reports(ingest_reports(reqs), nodes, nets).collect()))
    assert got == want


def test_follow_action_spans_keeps_open_spans(spark, sf001):
    from fleetlens.operators.audit_log import action_spans
    from fleetlens.streaming import jobs
    work = tempfile.mkdtemp(prefix="spans-")
    logs = read_table(spark, sf001, "action_logs")
    src = os.path.join(work, "in")
    # closing records (higher ids) arrive in the second wave, after the first run has stored open spans
    second = _waves(logs, "id", src)
    st, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    jobs.follow_action_spans(spark, os.path.join(src, "*"), st, ckpt).awaitTermination()
    second()
    jobs.follow_action_spans(spark, os.path.join(src, "*"), st, ckpt).awaitTermination()

    def norm(r):  # map entries compared as sorted pairs
        d = r.asDict()
        d["details"] = sorted(d["details"].items())
        return repr(sorted(d.items()))

    got = sorted(map(norm, jobs.read_follow(spark, st).collect()))
    assert got == sorted(map(norm, action_spans(logs).collect()))


def test_liveness_from_streamed_history(spark, sf001):
    from fleetlens.operators.agents import liveness
    from fleetlens.sources.reports import ingest_reports
    from fleetlens.streaming import jobs
    work = tempfile.mkdtemp(prefix="live-")
    reqs = read_table(spark, sf001, "api_requests")
    nodes, nets = read_table(spark, sf001, "nodes"), read_table(spark, sf001, "networks")
    src = os.path.join(work, "in")
    second = _waves(reqs, "req_id", src)
    st, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    jobs.follow_changed_reports(spark, os.path.join(src, "*"), nodes, nets, st, ckpt).awaitTermination()
    second()
    jobs.follow_changed_reports(spark, os.path.join(src, "*"), nodes, nets, st, ckpt).awaitTermination()
    got = sorted(map(tuple, jobs.liveness_from_history(spark, st, nodes, timeout=86_400).collect()))
    assert got == sorted(map(tuple, liveness(ingest_reports(reqs), nodes, timeout=86_400).collect()))


def test_liveness_stream_equals_batch_across_restart(spark, sf001):
    from pyspark.sql import functions as F

    from fleetlens.operators.agents import liveness
    from fleetlens.sources.reports import ingest_reports
    from fleetlens.streaming import liveness as stream
    work = tempfile.mkdtemp(prefix="liveness-")
    requests, nodes = read_table(spark, sf001, "api_requests"), read_table(spark, sf001, "nodes")
    # a made-up report of an unknown machine, long after all others, moves the clock on
    late = requests.where("method = 'PUT' AND path LIKE '%nodes/agent'").limit(1).withColumns(
        {"ts": F.lit("2027-02-01 00:00:00").cast("timestamp_ntz"), "body": F.lit('{"mac": "unknown"}'), "req_id": F.lit(-1).cast("bigint")})
    second = _waves(requests, "req_id", os.path.join(work, "in"))
    source, target, ckpt = (os.path.join(work, x) for x in ("in/*", "out", "ckpt"))
    run = lambda: stream.follow_liveness(spark, source, nodes, target, ckpt, lateness="12 hours").awaitTermination()
    run()
    first = stream.read_transitions(spark, target).count()
    second()
    run()
    late.write.parquet(os.path.join(work, "in", "wave3"))
    run()
    found = stream.read_transitions(spark, target)
    got, want = (sorted(map(tuple, x.select("node_id", "ts", "online").collect())) for x in (
        found, liveness(ingest_reports(requests), nodes, as_of="2027-01-31 12:00:00")))
    assert got == want and 0 < first < len(got)
    online = {r.id: r.online for r in stream.with_liveness(nodes, found).collect()}
    last = {node: now for node, _, now in want}  # in order of time
    assert online == {r.id: last.get(r.id, r.online) for r in nodes.select("id", "online").collect()}
