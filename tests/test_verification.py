"""Network verification where one cluster has many nodes and many checks."""
import pytest

from fleetlens.operators import verification
from fleetlens.sources.tables import SCHEMAS

from plan_metrics import shuffled_rows

NODES, CHECKS = 300, 100


@pytest.fixture(scope="module")
def tables(spark):
    """One cluster; each check heard nodes 0 and 1, and the last check all nodes.  Made up for these tests."""
    def table(name, columns, rows):
        given = spark.createDataFrame(rows, columns)
        return spark.createDataFrame([], SCHEMAS[name]).unionByName(given, allowMissingColumns=True)

    nic = "interfaces ARRAY<STRUCT<id: BIGINT, name: STRING, mac: STRING, type: STRING, bond_mode: STRING, parent_id: BIGINT, " \
          "max_speed: INT, current_speed: INT, ip_addr: STRING, netmask: STRING, state: STRING, assigned_networks: ARRAY<BIGINT>>>"
    eth0 = (1, "eth0", None, "ether", None, None, None, None, None, None, None, [7])
    nodes = table("nodes", f"id BIGINT, cluster_id BIGINT, group_id BIGINT, {nic}", [(n, 1, 1, [eth0]) for n in range(NODES)])
    networks = table("networks", "id BIGINT, name STRING, vlan_start INT, meta STRING", [(7, "storage", 102, "{}")])
    names = ("verify_networks", "multicast_verification")
    tasks = table("tasks", "id BIGINT, uuid STRING, cluster_id BIGINT, parent_id BIGINT, name STRING",
                  [(1, "top", 1, None, "check_networks")]
                  + [(10 + 2 * c + k, f"{name}-{c}", 1, 1, name) for c in range(CHECKS) for k, name in enumerate(names)])
    entry = lambda n, heard: (str(n), None, None, None, None, None, [("eth0", [102] if n else [])], None, [str(h) for h in heard])
    replies = []
    for c in range(CHECKS):
        heard = range(NODES if c == CHECKS - 1 else 2)
        replies += [(2 * c + k, f"{name}_resp", f"{name}-{c}", [entry(n, heard) for n in heard]) for k, name in enumerate(names)]
    kind = SCHEMAS["rpc_messages"][SCHEMAS["rpc_messages"].index("nodes ARRAY"):]
    return tasks, table("rpc_messages", f"seq BIGINT, method STRING, task_uuid STRING, {kind}", replies).withColumn(
        "ts", verification.F.lit("2024-01-01").cast("timestamp_ntz")), nodes, networks


def test_silent_nodes_of_many_checks_are_not_shuffled(tables):
    tasks, messages, nodes, networks = tables
    found = verification.reconcile_vlans(messages, tasks, nodes, networks)
    rows = found.collect()
    expected = {(f"verify_networks-{c}", n) for c in range(CHECKS - 1) for n in range(2, NODES)}
    assert {(r.task_uuid, r.node_id) for r in rows} == expected | {(f"verify_networks-{CHECKS - 1}", 0)}
    assert len(rows) == len(expected) + 1 and all((r.iface, r.absent) == ("eth0", [102]) for r in rows)
    assert shuffled_rows(found) < len(rows) / 2


def test_findings_of_a_check_are_counted_before_they_move(tables):
    tasks, messages, nodes, networks = tables
    found = verification.network_verification(tasks, messages, nodes, networks)
    [row] = found.collect()
    silent = (CHECKS - 1) * (NODES - 2)
    assert tuple(row) == (1, silent + 1, silent, 0, 0, "error")
    assert shuffled_rows(found) < silent / 2
