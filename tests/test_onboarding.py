"""New machines, their boot records, the tasks of a plan, and the delivery of audit records."""

import ipaddress
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import agents, audit_log, network, onboarding, tasks
from fleetlens.plans import audit_export, deployment
from fleetlens.sources.reports import ingest_reports
from fleetlens.sources.tables import SCHEMAS, Fleet


def test_new_machines_are_registered_once(spark):
    """Made-up reports: a known node, a machine in the asset register that reports twice, and an unknown one."""
    body = '{{"mac": "{}", "ip": "{}", "meta": {{"interfaces": [{{"name": "eth1", "mac": "{}"}}]}}}}'
    requests = spark.createDataFrame(
        [(n, f"2026-11-01 10:0{n}:00", "PUT", "/api/nodes/agent", body.format(*report)) for n, report in enumerate([
            ("AA:00:00:00:00:01", "10.0.0.1", "AA:00:00:00:00:01"), ("AA:00:00:00:00:02", "10.0.0.2", "AA:00:00:00:00:22"),
            ("aa:00:00:00:00:02", "10.0.0.9", "AA:00:00:00:00:22"), ("AA:00:00:00:00:03", "10.0.0.3", "AA:00:00:00:00:03")])],
        "req_id BIGINT, ts STRING, method STRING, path STRING, body STRING").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    requests = spark.createDataFrame([], SCHEMAS["api_requests"]).unionByName(requests, allowMissingColumns=True)
    nodes = spark.createDataFrame([], SCHEMAS["nodes"]).unionByName(
        spark.createDataFrame([(7, "aa:00:00:00:00:01")], "id BIGINT, mac STRING"), allowMissingColumns=True)
    register = spark.createDataFrame([(1, 5, "web1", "10.9.0.1", "3", "aa:00:00:00:00:22")],
                                     "batch_id BIGINT, row_no INT, name STRING, ip STRING, use_type STRING, mac STRING")
    found = onboarding.register_nodes(ingest_reports(requests.union(requests)), nodes, register)
    rows = sorted(map(tuple, found.select("mac", "req_id", "name", "ip", "power_ip", "node_type", "status").collect()))
    assert rows == [("aa:00:00:00:00:02", 1, "web1", "10.9.0.1", "10.0.0.2", 3, "discover"),
                    ("aa:00:00:00:00:03", 3, "node3", "10.0.0.3", "10.0.0.3", -1, "discover")]
    after = onboarding.tables_after_registration(nodes, spark.createDataFrame([], SCHEMAS["notifications"]), found)
    assert sorted((r.id, r.name) for r in after["nodes"].collect()) == [(7, None), (8, "web1"), (9, "node3")]
    assert sorted((r.id, r.node_id, r.topic) for r in after["notifications"].collect()) == [(1, 8, "discover"), (2, 9, "discover")]


def test_reports_are_parsed_once(spark, sf001):
    t = Fleet(spark, sf001)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString().lower()
    reports = ingest_reports(t.api_requests)
    assert plan(reports).count("parsejson") == 1
    register = spark.createDataFrame([], "batch_id BIGINT, row_no INT, name STRING, ip STRING, use_type STRING, mac STRING")
    assert "parsejson" not in plan(onboarding.register_nodes(reports, t.nodes, register))
    assert "parsejson" not in plan(agents.resolve_identity(reports, t.nodes))


def test_boot_records_equal_a_plain_loop(spark, sf001):
    t = Fleet(spark, sf001)
    work = {r.node_id for r in tasks.node_worklists(t.nodes, t.clusters).where("to_provision").collect()}
    admin = {r.node_id: r for r in network.fallback_join(t.nodes, t.networks).collect()}
    cidrs = {r.id: r.cidr for r in t.networks.collect()}
    addresses = defaultdict(list)
    for r in t.ip_addrs.collect():
        addresses[r.node, r.network].append((r.id, r.ip_addr))
    want = []
    for n in t.nodes.where("interfaces IS NOT NULL").collect():
        if n.id not in work:
            continue
        boots, net = admin[n.id].admin_interface_id, admin[n.id].admin_network_id
        if any(i.id == boots and i.type == "bond" for i in n.interfaces):
            slaves = [i for i in n.interfaces if i.parent_id == boots]
            own = [i for i in slaves if i.mac and n.mac and i.mac.lower() == n.mac.lower()]
            boots = min((i.id for i in own or slaves), default=None)
        for i in n.interfaces:
            if i.type == "ether":
                mask = str(ipaddress.ip_network(cidrs[net], strict=False).netmask)
                own = (n.fqdn, min(addresses[n.id, net], default=(0, None))[1], mask) if i.id == boots else (None,) * 3
                want.append((n.id, i.id, i.name, i.mac, i.id == boots, *own))
    got = onboarding.provisioning_records(t.nodes, t.clusters, t.networks, t.ip_addrs)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want)) and want


def test_a_plan_becomes_tasks(spark):
    plan = spark.createDataFrame([(3, 1, "delete", False), (3, 2, "deploy", False), (3, 1, "deploy", False), (4, 5, "deploy", True)],
                                 "cluster_id BIGINT, node_id BIGINT, action STRING, blocked BOOLEAN")
    old = spark.createDataFrame([], SCHEMAS["tasks"]).unionByName(
        spark.createDataFrame([(9,)], "id BIGINT"), allowMissingColumns=True)
    rows = deployment.deployment_plan_tasks(plan, old, plan)
    assert sorted((r.task_id, r.parent_id, r.name, r.node_ids) for r in rows.collect()) == [
        (10, None, "deploy", [1, 2]), (11, 10, "node_deletion", [1]), (13, 10, "deployment", [1, 2])]
    assert sorted(r.id for r in deployment.tasks_with_plan(old, rows).collect()) == [9, 10, 11, 13]


def test_delivery_resumes_after_a_stop(spark, tmp_path):
    logs = spark.createDataFrame([], SCHEMAS["action_logs"]).unionByName(
        spark.range(1, 26).withColumn("is_sent", F.col("id") <= 3), allowMissingColumns=True)
    outbox, record, seen = (str(tmp_path / x) for x in ("outbox", "record", "seen"))
    audit_log.write_export_batches(logs, audit_log.export_unsent(logs, 5), outbox)

    def collector(broken):
        def deliver(records):
            ids = [r["id"] for r in records]
            if broken and 14 in ids:  # the third batch
                raise ConnectionError("made-up failure")
            with open(seen, "a") as f:
                f.write(f"{ids[0]}\n")
            return [i for i in ids if i != 20]  # one record is refused
        return deliver

    with pytest.raises(Exception, match="made-up failure"):
        audit_export.send_batches(spark, outbox, record, collector(True), at_once=1)
    acks = audit_export.send_batches(spark, outbox, record, collector(False), at_once=1)
    assert open(seen).read().split() == ["4", "9", "14", "19", "24"]  # no batch twice
    left = audit_log.mark_sent(logs, acks).where("NOT is_sent").collect()
    assert [r.id for r in left] == [20]
