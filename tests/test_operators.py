"""Small hand-built cases for the fleet operators, including odd rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetlens.functions.net import cidr_bounds, ipv4_to_long, ipv4_valid, mac_canonical
from fleetlens.functions.intervals import overlap_join
from fleetlens.functions.ordering import global_rank, previous_in_key
from fleetlens.operators import catalog, graph, inventory, tasks
from fleetlens.sources.tables import SCHEMAS, read_table

NODE_SCHEMA = SCHEMAS["nodes"]


def node(id, cluster_id=1, status="ready", roles=(), pending_roles=(), online=True, progress=None,
         pending_addition=False, pending_deletion=False, error_type=None, mac=None, ip=None, name=None,
         primary_roles=(), memory=None, disks=()):
    meta = {"cpu": None, "memory": {"total": memory} if memory is not None else None,
            "disks": [{"name": n, "model": None, "size": s, "disk": None, "extra": None, "removable": None}
                      for n, s in disks],
            "interfaces": [], "system": None}
    return {"id": id, "cluster_id": cluster_id, "group_id": None, "name": name, "status": status,
            "mac": mac or f"02:00:00:00:00:{id:02x}", "ip": ip, "power_ip": None, "fqdn": None,
            "progress": progress, "online": online, "pending_addition": pending_addition,
            "pending_deletion": pending_deletion, "error_type": error_type, "error_msg": None,
            "timestamp": dt.datetime(2026, 10, 1), "node_type": 0, "agent_checksum": None,
            "roles": list(roles), "pending_roles": list(pending_roles), "primary_roles": list(primary_roles),
            "meta": meta, "interfaces": []}


def nodes_df(spark, rows):
    return spark.createDataFrame(rows, NODE_SCHEMA)


def test_capacity_report_roles(spark):
    rows = [node(1, roles=["controller"]), node(2, roles=["controller"]),
            node(3, roles=["controller", "cinder"]), node(4, roles=["compute", "cinder"]),
            node(5, roles=["compute"]), node(6, roles=["cinder"]),
            node(7, cluster_id=None, roles=[]), node(8, roles=["compute", "compute"])]
    n = nodes_df(spark, rows)
    c = spark.createDataFrame([(1, "env one "), (2, "empty")], "id bigint, name string")
    got = {(r.section, r.key): r.nodes for r in inventory.capacity_report(c, n).collect()}
    assert got[("allocation_stats", "allocated")] == 7
    assert got[("allocation_stats", "unallocated")] == 1
    assert got[("environment_stats", "env one ")] == 7
    assert got[("environment_stats", "empty")] == 0
    assert got[("roles_stat", "controller")] == 2
    assert got[("roles_stat", "cinder+controller")] == 1
    assert got[("roles_stat", "compute")] == 2  # duplicates inside a node count once


def test_allocation_stats_empty(spark):
    r = inventory.allocation_stats(nodes_df(spark, [])).collect()
    assert [tuple(x) for x in r] == [(0, 0, 0)]


def test_fleet_progress_examples(spark):
    rows = [node(1, status="provisioned", progress=100), node(2, status="deploying", progress=100),
            node(3, status="ready", progress=0), node(4, status="discover", progress=0)]
    r = tasks.fleet_progress(nodes_df(spark, rows)).collect()[0]
    assert r.deploy_progress == 25
    rows = [node(1, status="provisioned", progress=100), node(2, status="provisioning", progress=0)]
    assert tasks.fleet_progress(nodes_df(spark, rows)).collect()[0].provision_progress == 50


def test_size_volumes_examples(spark):
    mb = 1 << 20
    rams = [2, 2048, 2049, 8192, 8193, 65536, 65537]
    rows = [node(i + 1, memory=r * mb, disks=[("sdb", 10 * mb), ("sda", 300000 * mb)]) for i, r in enumerate(rams)]
    rows.append(node(99, memory=None, disks=[]))
    got = {r.node_id: r for r in inventory.size_volumes(nodes_df(spark, rows)).collect()}
    assert [got[i + 1].swap_mb for i in range(7)] == [4, 4096, 2049, 8192, 4096, 32768, 4096]
    assert got[1].root_mb == 102400  # 20% of sda is 60000 MB, above 51200
    assert got[99].swap_mb is None and got[99].root_mb is None


def test_address_functions(spark):
    df = spark.createDataFrame([("10.0.0.1",), ("010.0.0.255",), ("256.1.1.1",), (" 1.1.1.1",), (None,)], "ip string")
    r = df.select(ipv4_valid(F.col("ip")).alias("v"), ipv4_to_long(F.col("ip")).alias("n")).collect()
    assert [x.v for x in r] == [True, True, False, False, None]
    assert r[0].n == 167772161 and r[1].n == 167772415
    lo, hi, p = cidr_bounds(F.lit("10.1.2.3/8"))
    row = spark.range(1).select(lo.alias("lo"), hi.alias("hi"), p.alias("p")).first()
    assert (row.lo, row.hi, row.p) == (167772160, 184549375, 8)
    m = spark.createDataFrame([("AA-bb-CC-dd-EE-ff",), ("aa:bb:cc:dd:ee",)], "m string")
    assert [x[0] for x in m.select(mac_canonical(F.col("m"))).collect()] == ["aa:bb:cc:dd:ee:ff", None]


def test_overlap_join_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    left = [(i, rnd.randint(0, 1 << 32), 0) for i in range(60)]
    left = [(i, a, a + rnd.choice([0, 5, 5000, 1 << 22, 1 << 30])) for i, a, _ in left]
    right = [(i, a, a + rnd.choice([0, 100, 1 << 16, 1 << 26])) for i, a in
             ((j, rnd.randint(0, 1 << 32)) for j in range(60))]
    l_df = spark.createDataFrame([(1, i, a, b) for i, a, b in left], "s int, li int, llo long, lhi long")
    r_df = spark.createDataFrame([(1, i, a, b) for i, a, b in right], "s int, ri int, rlo long, rhi long")
    got = {(r.li, r.ri) for r in overlap_join(l_df, r_df, ["s"], "llo", "lhi", "rlo", "rhi").collect()}
    want = {(i, j) for i, a, b in left for j, c, d in right if a <= d and c <= b}
    assert got == want


def test_overlap_candidates_grow_with_the_input(spark):
    from fleetlens.functions.intervals import candidate_pairs
    side = lambda n, name: spark.range(n).select(F.lit(1).alias("s"), (F.col("id") * 4096).alias(f"lo_{name}"),
                                                 (F.col("id") * 4096 + 9).alias(f"hi_{name}"))
    count = lambda n: candidate_pairs(side(n, "a"), side(n, "b"), ["s"], "lo_a", "hi_a", "lo_b", "hi_b").count()
    assert count(2000) == 2000 and count(4000) == 4000


def test_global_rank_and_previous(spark):
    df = spark.range(0, 500).withColumn("k", (F.col("id") * 7919) % 500)
    ranked = global_rank(df, [F.col("k").desc()]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 501))
    assert all(r["rank"] == 500 - r["k"] for r in ranked)
    ev = spark.createDataFrame([("a", i, i * 1000) for i in range(50)], "key string, seq int, v int")
    out = previous_in_key(ev, ["key"], ["seq"], F.floor(F.col("seq") / 7), ["v"]).collect()
    got = {r.seq: r.prev_v for r in out}
    assert got[0] is None and all(got[i] == (i - 1) * 1000 for i in range(1, 50))


def test_status_rollup_tree(spark):
    schema = SCHEMAS["tasks"]
    t0 = dt.datetime(2026, 10, 1)

    def task(id, parent, status, progress, weight=1.0, message=None, ts=t0):
        return (id, f"u{id}", 1, parent, "deploy", status, progress, weight, message, ts, "{}", "{}")

    rows = [task(1, None, "running", 0), task(2, 1, "ready", 100, message="b"), task(3, 1, "ready", 100,
                                                                                     message="a", ts=None),
            task(10, None, "running", 0), task(11, 10, "error", 50, message="boom"), task(12, 10, "running", 20),
            task(20, None, "running", 0), task(21, 20, "running", 50, weight=1.0),
            task(22, 20, "running", 100, weight=3.0)]
    got = {r.task_id: r for r in tasks.status_rollup(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1].status, got[1].progress, got[1].message) == ("ready", 100, "a\nb")
    assert (got[10].status, got[10].message) == ("error", "boom")
    assert (got[12].status, got[12].message, got[12].progress) == ("error", "Task aborted", 100)
    assert got[20].progress == 88 and got[20].status == "running"


def test_newest_version_and_key(spark):
    rows = [("p", v) for v in ["1.0.0", "2.0.0", "0.0.1"]] + [("q", v) for v in ["1.9.2", "1.10.0"]] + \
           [("r", v) for v in ["2.0.0", "2.0.0-rc1"]]
    plugins = [{"name": n, "version": v, "package_version": None, "releases": []} for n, v in rows]
    c = spark.createDataFrame([(1, plugins)], "id bigint, plugins array<struct<name:string,version:string,"
                                              "package_version:string,releases:array<struct<os:string,"
                                              "version:string,mode:array<string>>>>>")
    got = dict(tuple(r) for r in catalog.newest_version(c).collect())
    assert got == {"p": "2.0.0", "q": "1.10.0", "r": "2.0.0-rc1"}


def test_dependency_levels_example(spark):
    def t(id, required_for=(), requires=()):
        return {"id": id, "type": "group", "stage": None, "role": [], "requires": list(requires),
                "required_for": list(required_for), "groups": [], "tasks": []}

    graph_tasks = [t("primary-controller", required_for=["controller"]),
                   t("controller", required_for=["network", "cinder", "compute"]),
                   t("network", required_for=["compute"]), t("cinder"), t("compute"),
                   t("x", required_for=["y"]), t("y", required_for=["x", "z"]), t("z")]
    c = spark.createDataFrame([(1, graph_tasks)], "id bigint, deployment_tasks array<struct<id:string,type:string,"
                              "stage:string,role:array<string>,requires:array<string>,required_for:array<string>,"
                              "groups:array<string>,tasks:array<string>>>")
    got = {r.vertex: r.level for r in graph.dependency_levels(c).collect()}
    assert got["primary-controller"] == 0 and got["controller"] == 1
    assert got["network"] == 2 and got["cinder"] == 2 and got["compute"] == 3
    assert got["x"] is None and got["y"] is None and got["z"] is None
    cyc = {r.vertex for r in graph.graph_cycles(c).collect()}
    assert cyc == {"x", "y"}


def test_filter_by_not_three_valued(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", "x"), (3, "b", "x")], "id bigint, s string, t string")
    got = sorted(r.id for r in inventory.filter_by_not(df, s="a", t="x").collect())
    assert got == [3]  # row 1 compares null and drops out
    assert inventory.filter_by_list(df, "s", []).count() == 0


def test_capacity_csv_checksum(spark):
    import hashlib
    from fleetlens.plans.capacity import capacity_csv
    c = spark.createDataFrame([(2, "b,c"), (1, "a|x")], "id bigint, name string")
    n = nodes_df(spark, [node(1, cluster_id=1, roles=["compute"]), node(2, cluster_id=None, roles=[])])
    lines = [r.line for r in sorted(capacity_csv(c, n, "8.0", "inst").collect(), key=lambda r: r.line_no)]
    assert lines[:5] == ["Platform version,8.0", "Installation ID,inst", "Environment Name,Node Count",
                         "|a||x|,1", "|b,c|,0"]
    assert lines[-2] == ""
    body = "".join(line + "\r\n" for line in lines[:-2])
    assert lines[-1] == "Checksum," + hashlib.md5(body.encode("utf-8")).hexdigest()


def _brute_free(nets, used, n):
    import ipaddress
    out = {}
    for nid, ranges, gw in nets:
        cand = sorted({a for f, l in ranges
                       for a in range(int(ipaddress.ip_address(f)), int(ipaddress.ip_address(l)) + 1)})
        blocked = {int(ipaddress.ip_address(u)) for u in used if u.count(".") == 3}
        if gw:
            blocked.add(int(ipaddress.ip_address(gw)))
        free = [a for a in cand if a not in blocked]
        for r in range(1, n + 1):
            out[(nid, r)] = str(ipaddress.ip_address(free[r - 1])) if r <= len(free) else None
    return out


def test_free_addresses_brute_force(spark):
    from fleetlens.operators.addressing import assign_addresses, free_addresses
    nets = [(1, [("10.0.0.1", "10.0.0.6"), ("10.0.0.5", "10.0.0.9"), ("10.0.0.20", "10.0.0.19")], "10.0.0.2"),
            (2, [("10.0.1.1", "10.0.1.3")], None), (3, [("10.0.2.1", "10.0.2.2")], "10.0.2.1")]
    used = ["10.0.0.3", "10.0.0.4", "10.0.0.8", "10.0.1.1", "10.0.1.2", "10.0.1.3", "bad"]
    net_df = spark.createDataFrame(
        [(i, "public", 7, 1, None, None, g, "{}", [{"first": f, "last": l} for f, l in rs]) for i, rs, g in nets],
        SCHEMAS["networks"])
    addr_df = spark.createDataFrame([(k, 1, None, u, None) for k, u in enumerate(used)], SCHEMAS["ip_addrs"])
    got = {(r.network_id, r.rank): r.ip_addr for r in free_addresses(net_df, addr_df, 4).collect()}
    assert got == _brute_free(nets, used, 4)
    # node 5 keeps its in-range address; nodes 6 and 7 take the first free ones in node order
    ns = nodes_df(spark, [dict(node(i), group_id=7) for i in (5, 6, 7)])
    mine = spark.createDataFrame([(100, 1, 5, "10.0.0.9", None)], SCHEMAS["ip_addrs"])
    res = {(r.node_id, r.network_id): (r.ip_addr, r.kept) for r in
           assign_addresses(ns, net_df.where("id = 1"), addr_df.unionByName(mine)).collect()}
    assert res == {(5, 1): ("10.0.0.9", True), (6, 1): ("10.0.0.1", False), (7, 1): ("10.0.0.5", False)}


def test_evaluate_rules_semantics(spark):
    from fleetlens.operators.rules import evaluate_rules
    c = spark.createDataFrame([(1, "ha_compact", '{"common": {"debug": {"value": null}, "n": {"value": 123}}}'),
                               (2, "multinode", "not json")], "id bigint, mode string, editable string")
    rules = [("nulls", "null == null"), ("null_false", "null == false"), ("types", "123 != '123'"),
             ("num", "settings:common.n.value == 123"), ("dbg", "settings:common.debug.value == null"),
             ("missing", "settings:common.x.value == 1"), ("short_and", "false and settings:common.x.value"),
             ("short_or", "true or settings:common.x.value"), ("late_err", "true and settings:common.x.value"),
             ("in_list", "cluster:mode in ['ha_compact', 'ha_full']"), ("prec", "not 'a' == true"),
             ("paren", "not (cluster:mode == 'multinode')"),
             ("nocol", "cluster:nope == 1")]
    strict = {(r.cluster_id, r.rule_id): r.result for r in evaluate_rules(c, rules, strict=True).collect()}
    assert strict[(1, "nulls")] == "true" and strict[(1, "null_false")] == "false"
    assert strict[(1, "types")] == "true" and strict[(1, "num")] == "true" and strict[(1, "dbg")] == "true"
    assert strict[(1, "missing")] == "error" and strict[(1, "short_and")] == "false"
    assert strict[(1, "short_or")] == "true" and strict[(1, "late_err")] == "error"
    assert strict[(1, "in_list")] == "true" and strict[(2, "in_list")] == "false"
    assert strict[(1, "prec")] == "false"  # (not 'a') == true; not ('a' == true) would be true
    assert strict[(1, "paren")] == "true" and strict[(2, "paren")] == "false"
    assert strict[(2, "num")] == "error" and strict[(1, "nocol")] == "error"
    loose = {(r.cluster_id, r.rule_id): r.result for r in evaluate_rules(c, rules, strict=False).collect()}
    assert loose[(1, "missing")] == "false" and loose[(2, "dbg")] == "true"


def _release_row(roles_meta, volumes_meta):
    import json as _json
    return (1, "r", "2016.1-8.0", "Ubuntu", "available", [], None, True, _json.dumps(roles_meta),
            _json.dumps(volumes_meta))


def test_disk_layout_adds_up(spark):
    from fleetlens.operators.placement import disk_layout
    mb = 1 << 20
    vols = {"volumes": [{"id": "os", "min_size": 20000, "type": "vg"}, {"id": "vm", "min_size": 5120, "type": "vg"},
                        {"id": "ceph", "min_size": 0, "type": "partition"}],
            "volumes_roles_mapping": {"compute": [{"allocate_size": "min", "id": "os"}, {"allocate_size": "all", "id": "vm"}],
                                      "ceph-osd": [{"allocate_size": "min", "id": "os"},
                                                   {"allocate_size": "full-disk", "id": "ceph"}]}}
    rel = spark.createDataFrame([_release_row({}, vols)], SCHEMAS["releases"])
    cl = spark.createDataFrame([(1, 1)], "id bigint, release_id bigint")
    ns = nodes_df(spark, [node(1, roles=["compute"], disks=[("sdb", 50000 * mb), ("sda", 10000 * mb)]),
                          node(2, roles=["ceph-osd"], disks=[("sda", 30000 * mb), ("sdb", 40000 * mb)])])
    got = disk_layout(ns, cl, rel).collect()
    by = {}
    for r in got:
        by.setdefault((r.node_id, r.disk), 0)
        by[(r.node_id, r.disk)] += r.size_mb
    # node 1: sda is first by name and loses 800 MB, sdb 300 MB, 128 MB of metadata each; all space is used
    assert by[(1, "sda")] == 10000 - 800 - 128 and by[(1, "sdb")] == 50000 - 300 - 128
    os_total = sum(r.size_mb for r in got if r.node_id == 1 and r.volume_id == "os")
    assert os_total == 20000
    # node 2: os fits on sda, so sdb stays untouched and ceph takes all of it
    two = {(r.disk, r.volume_id): r.size_mb for r in got if r.node_id == 2}
    assert two == {("sda", "os"): 20000, ("sdb", "ceph"): 40000 - 300 - 64}


def test_nic_assignment_places_every_network_once(spark):
    from fleetlens.operators.placement import nic_assignment
    ifaces = [{"id": i, "name": n, "mac": None, "type": "ether", "bond_mode": None, "parent_id": None,
               "max_speed": None, "current_speed": None, "ip_addr": ip, "netmask": None, "state": None,
               "assigned_networks": []} for i, n, ip in [(11, "eth0", "10.0.0.5"), (12, "eth1", None)]]
    n = nodes_df(spark, [dict(node(1), group_id=7, interfaces=ifaces)])
    nets = spark.createDataFrame([
        (1, "admin", None, None, None, "10.0.0.0/24", None, '{"map_priority": 0}', []),
        (2, "public", 7, 1, None, "172.16.0.0/24", None, '{"map_priority": 1}', []),
        (3, "management", 7, 1, 101, "192.168.0.0/24", None, '{"map_priority": 2}', []),
        (4, "storage", 7, 1, None, "192.168.1.0/24", None, '{"map_priority": 3}', [])], SCHEMAS["networks"])
    got = {r.network_id: r.interface for r in nic_assignment(n, nets).collect()}
    # admin (untagged) and the tagged network on the admin NIC, one untagged network on eth1,
    # and the untagged network left over goes to the first NIC
    assert got == {1: "eth0", 2: "eth1", 3: "eth0", 4: "eth0"}


def test_nic_assignment_dedicated_and_tagged(spark):
    from fleetlens.operators.placement import nic_assignment
    nic = lambda i: {"id": i, "name": f"eth{i}", "mac": None, "type": "ether", "bond_mode": None, "parent_id": None,
                     "max_speed": None, "current_speed": None, "ip_addr": "10.0.0.5" if i == 3 else None,
                     "netmask": None, "state": None, "assigned_networks": []}
    n = nodes_df(spark, [dict(node(1), group_id=7, interfaces=[nic(i) for i in (4, 3, 2, 1)]),
                         dict(node(2), group_id=7, interfaces=[])])
    net = lambda i, vlan, priority, dedicated="false": (
        i, f"n{i}", 7, 1, vlan, None, None, f'{{"map_priority": {priority}, "dedicated_nic": {dedicated}}}', [])
    nets = spark.createDataFrame([
        (1, "admin", None, None, None, "10.0.0.0/24", None, '{"map_priority": 0}', []),
        net(2, None, 1, "true"), net(3, 101, 2), net(4, None, 4), net(5, 102, 5), net(6, 103, 3, "true")],
        SCHEMAS["networks"])
    got = {r.network_id: r.interface for r in nic_assignment(n, nets).collect()}
    # eth1 goes to the first dedicated network; eth2 to the tagged ones and the untagged one;
    # eth3 is the admin NIC; eth4 goes to the second dedicated network
    assert got == {1: "eth3", 2: "eth1", 3: "eth2", 5: "eth2", 4: "eth2", 6: "eth4"}


def test_volume_size_from_named_generator(spark):
    from fleetlens.operators.placement import column_generators, volume_sizes
    vols = {"volumes": [{"id": "os", "min_size": {"generator": "all_disks"}, "type": "vg"}],
            "volumes_roles_mapping": {"compute": [{"allocate_size": "min", "id": "os"}]}}
    rel = spark.createDataFrame([_release_row({}, vols)], SCHEMAS["releases"])
    cl = spark.createDataFrame([(1, 1)], "id bigint, release_id bigint")
    ns = nodes_df(spark, [node(1, roles=["compute"], disks=[("sda", 3 << 30), ("sdb", 1 << 30)])])
    assert [(r.volume_id, r.min_size_mb) for r in volume_sizes(ns, cl, rel).collect()] == [("os", 4096)]
    assert column_generators(ns, ["all_disks"]).first().all_disks == 4096


def test_insert_missing_keys(spark):
    from fleetlens.operators.changes import CHANGE_SCHEMA, insert_missing
    existing = spark.createDataFrame([(1, "disks", 5), (2, "networks", 9)], CHANGE_SCHEMA)
    cand = spark.createDataFrame([(1, "disks", 5), (1, "disks", 6), (1, "networks", None), (2, "networks", None),
                                  (3, "attributes", None), (3, "attributes", None), (1, "disks", None)], CHANGE_SCHEMA)
    got = sorted(map(tuple, insert_missing(existing, cand).collect()), key=repr)
    # (2, networks, -) is present through a node row; (1, disks, -) through the existing node row
    assert got == sorted([(1, "disks", 6), (1, "networks", None), (3, "attributes", None)], key=repr)


def test_reporting_nodes_within_five_percent(spark, sf001):
    from fleetlens.operators.agents import reporting_nodes_approx
    from fleetlens.sources.reports import ingest_reports
    from fleetlens.sources.tables import read_table
    reports = ingest_reports(read_table(spark, sf001, "api_requests"))
    approx = {r.hour: (r.nodes, r.reports) for r in reporting_nodes_approx(reports).collect()}
    exact = (reports.groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"))
             .agg(F.count_distinct("mac").alias("n"), F.count(F.lit(1)).alias("k")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        nodes, count = approx[r.hour]
        assert count == r.k
        assert abs(nodes - r.n) <= 0.05 * r.n


def test_sync_interfaces_matching_and_skips(spark):
    from fleetlens.operators.agents import sync_interfaces

    def stored(i, name, mac, nets=()):
        return {"id": i, "name": name, "mac": mac, "type": "ether", "bond_mode": None, "parent_id": None,
                "max_speed": None, "current_speed": None, "ip_addr": None, "netmask": None, "state": None,
                "assigned_networks": list(nets)}

    n1 = dict(node(1, mac="02:00:00:00:00:01", ip="10.0.0.5"),
              interfaces=[stored(11, "eth0", "02:00:00:00:00:01"), stored(12, "eth1", "aa:aa:aa:aa:aa:aa"),
                          stored(13, "eth9", "bb:bb:bb:bb:bb:bb")])
    n2 = dict(node(2, mac="02:00:00:00:00:02", ip="10.0.0.6"),
              interfaces=[stored(21, "eth0", "02:00:00:00:00:02"), stored(22, "eth1", "cc:cc:cc:cc:cc:cc", [5])])
    nodes = nodes_df(spark, [n1, n2])
    schema = ("mac string, interfaces array<struct<name:string,mac:string,ip:string,max_speed:int,"
              "current_speed:int>>")
    changed = spark.createDataFrame([
        ("02:00:00:00:00:01", [("eth0", "02:00:00:00:00:01", "10.0.0.5", None, None),
                               ("eth1", "dd:dd:dd:dd:dd:dd", None, None, None),
                               ("eth2", "ee:ee:ee:ee:ee:ee", None, None, None)]),
        ("02:00:00:00:00:02", [("eth0", "02:00:00:00:00:02", "10.0.0.6", None, None)])], schema)
    got = sorted(((r.node_id, r.name, r.action, r.interface_id) for r in sync_interfaces(nodes, changed).collect()),
                 key=repr)
    # node 1: eth0 by MAC, eth1 by name, eth2 new, eth9 unreported; node 2 would drop a NIC carrying networks
    assert got == sorted([(1, "eth0", "update", 11), (1, "eth1", "update", 12), (1, "eth2", "insert", None),
                          (1, "eth9", "delete", 13), (2, None, "skip", None)], key=repr)


def test_propagate_status_versions(spark):
    from fleetlens.operators.tasks import propagate_status_versions
    t0 = dt.datetime(2026, 10, 1)
    tasks_df = spark.createDataFrame(
        [(1, "u1", 1, None, "deploy", "error", 100, 1.0, None, t0, "{}", "{}"),
         (2, "u2", 1, 1, "provision", "error", 100, 1.0, None, t0, "{}", "{}"),
         (3, "u3", 2, None, "deploy", "ready", 100, 1.0, None, t0, "{}", "{}")], SCHEMAS["tasks"])
    clusters = spark.createDataFrame([(1, "deployment"), (2, "deployment"), (3, "new")], "id bigint, status string")
    ns = nodes_df(spark, [node(10, cluster_id=1, status="deploying"), node(11, cluster_id=1, status="ready"),
                          node(12, cluster_id=2, status="deploying")])
    new_c, new_n = propagate_status_versions(tasks_df, clusters, ns)
    assert {r.id: r.status for r in new_c.collect()} == {1: "error", 2: "operational", 3: "new"}
    got = {r.id: (r.status, r.error_type) for r in new_n.collect()}
    assert got == {10: ("error", "provision"), 11: ("ready", None), 12: ("deploying", None)}


def test_error_digest_lists_failed_nodes(spark):
    ns = nodes_df(spark, [dict(node(1, cluster_id=1, status="error", error_type="deploy"), name="alpha"),
                          dict(node(2, cluster_id=1, status="error", error_type="deletion"), name="beta"),
                          dict(node(3, cluster_id=1, online=False), fqdn="node-3.fleet.test"),
                          node(4, cluster_id=2), dict(node(5, cluster_id=None, status="error", error_type="deploy"))])
    got = {r.cluster_id: r for r in tasks.error_digest(ns, ["deploy", "provision"]).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1].failed, got[1].failed_node_ids) == (2, [1, 3])
    assert "alpha" in got[1].message and "node-3.fleet.test" in got[1].message and "beta" not in got[1].message
    assert (got[2].failed, got[2].failed_node_ids, got[2].message) == (0, [], "Unknown error")


def test_store_capacity_report_appends_one_record(spark, sf001):
    import tempfile
    from fleetlens.operators.inventory import run_capacity_report, store_capacity_report
    log = os.path.join(tempfile.mkdtemp(prefix="caplog-"), "capacity_log")
    report = run_capacity_report(spark, sf001)
    first = store_capacity_report(report, log)
    second = store_capacity_report(report, log)
    stored = spark.read.parquet(log)
    assert {r.report_id for r in stored.select("report_id").distinct().collect()} == {first, second}
    assert stored.where(F.col("report_id") == first).count() == report.count()


def test_address_conflicts_on_shared_ip_and_mac(spark):
    from fleetlens.operators.network import address_conflicts
    nic = lambda i, mac, ip: {"id": i, "name": f"eth{i}", "mac": mac, "type": "ether", "bond_mode": None,
                              "parent_id": None, "max_speed": None, "current_speed": None, "ip_addr": ip,
                              "netmask": None, "state": None, "assigned_networks": []}
    ns = nodes_df(spark, [dict(node(1), interfaces=[nic(1, "02:AA", "10.0.0.1"), nic(2, "02:bb", None)]),
                          dict(node(2), interfaces=[nic(3, "02:cc", "10.0.0.1"), nic(4, "02:BB", "10.0.0.2")]),
                          dict(node(3), interfaces=[nic(5, None, None), nic(6, "02:dd", "10.0.0.3")])])
    assert {(r.kind, r.value, tuple(r.macs), tuple(r.node_ids)) for r in address_conflicts(ns).collect()} == {
        ("ip_on_two_macs", "10.0.0.1", ("02:aa", "02:cc"), (1, 2)), ("mac_on_two_nodes", "02:bb", ("02:bb",), (1, 2))}
