"""Rules, limits, layouts and package indexes on small rows."""

import json

import pytest

from fleetlens.operators import layouts, role_limits, rules, tasks
from fleetlens.sources import packages
from fleetlens.sources.tables import SCHEMAS

CHAINS = {"1 == 1 == true": True, "true == 'x' in ['x']": True, "'a' in ['a'] == true": True, "not 1 == 2": False,
          "not 'a' in ['a']": False, "123 != '123'": True, "null == cluster:missing": True, "'in' == 'in' and not false": True,
          "settings:a.b.value in [1, 2] or cluster:mode == 'x'": True, "settings:a.b == null": False, "1 == 2 != true": True}


def rows(spark, table, *given):
    """Rows of a table from some of their columns."""
    schema = spark.createDataFrame([], SCHEMAS[table]).schema
    return spark.createDataFrame([tuple(g.get(c) for c in schema.names) for g in given], schema)


def test_chained_rules_as_columns_and_as_values(spark):
    clusters = rows(spark, "clusters", {"id": 1, "mode": "ha", "editable": json.dumps({"a": {"b": {"value": 2}}})})
    known = [(rule, rule) for rule in CHAINS if "missing" not in rule]
    got = {r.rule_id: r.result == "true" for r in rules.evaluate_rules(clusters, known, strict=False).collect()}
    assert got == {rule: CHAINS[rule] for rule, _ in known}
    for rule, want in CHAINS.items():
        assert rules.rule_value(rules.read_rule(rule), {"mode": "ha"}, {"a": {"b": {"value": 2}}}) is want


@pytest.mark.parametrize("rule", ["", "1 ==", "(1", "[1 2]", "1 2", "nonsense", "cluster:", "== 1"])
def test_unreadable_rules(rule):
    with pytest.raises(rules.RuleError):
        rules.read_rule(rule)


def test_conditional_limits_replace_those_of_the_release(spark):
    limits = {"a": {"limits": {"min": 2, "max": "cluster:most", "recommended": 9}}, "b": {"limits": {"max": 0}}, "c": {}}
    releases = rows(spark, "releases", {"id": 1, "roles_metadata": json.dumps(limits)})
    settings = lambda n: json.dumps({"s": {"n": {"value": n}}})
    clusters = rows(spark, "clusters", {"id": 1, "release_id": 1, "mode": "ha", "editable": settings("5")},
                    {"id": 2, "release_id": 1, "mode": "one", "editable": "not json"})
    nodes = rows(spark, "nodes", *({"id": i, "cluster_id": 1 + i % 2, "roles": ["a"], "pending_roles": ["b", "a"][:i % 3],
                                    "pending_deletion": i == 5} for i in range(6)))
    path, ha = "settings:s.n.value", "cluster:mode == 'ha'"
    overrides = rows(
        spark, "role_limit_overrides",
        {"id": 1, "release_id": 1, "role": "a", "condition": ha, "min": path, "recommended": "none", "message": "by path"},
        {"id": 2, "release_id": 1, "role": "a", "condition": ha, "min": "4", "message": "less strict"},
        {"id": 3, "release_id": 1, "role": "a", "condition": "cannot be read", "min": "100"},
        {"id": 4, "release_id": 1, "role": "c", "condition": f"{path} == null", "min": "1", "message": "no settings"},
        {"id": 5, "release_id": 1, "role": "unknown", "condition": "true", "min": "1"})
    assert {tuple(r) for r in role_limits.role_limits(clusters, nodes, releases, overrides).collect()} == {
        (1, "a", "min", 3, 5, "by path"), (1, "b", "max", 2, 0, None),
        (2, "a", "recommended", 2, 9, None), (2, "b", "max", 1, 0, None), (2, "c", "min", 0, 1, "no settings")}


def test_layout_violations(spark):
    volumes = {"volumes_roles_mapping": {"compute": [{"id": "os"}, {"id": "vm"}]},
               "volumes": [{"id": "os", "min_size": 100}, {"id": "vm", "min_size": 50}]}
    releases = rows(spark, "releases", {"id": 1, "operating_system": "UBUNTU", "volumes_metadata": json.dumps(volumes)})
    clusters = rows(spark, "clusters", {"id": 1, "release_id": 1})
    nodes = rows(spark, "nodes", *({"id": i, "cluster_id": 1, "roles": ["compute"], "pending_roles": ["compute"]} for i in (1, 2, 3)))
    given = rows(
        spark, "disk_layouts", {"node_id": 1, "disks": [None]}, {"node_id": 4, "disks": [("a", None, [("os", 1), None])]},
        {"node_id": 2, "disks": [("a", 90, [("os", 60), ("vm", 31)]), ("b", 70, [("os", 40), ("vm", 30)])]},
        {"node_id": 3, "disks": [("a", 900, [("os", 99), ("os", None)]), ("b", 10, None)]})
    assert {tuple(r) for r in layouts.audit_layouts(given, nodes, clusters, releases).collect()} == {
        ("no_disks", 1, None, None, None), ("disk_overfull", 4, "a", 1, 0), ("disk_overfull", 2, "a", 91, 90),
        ("os_split", 2, None, None, None), ("volume_too_small", 3, "os", 99, 100), ("volume_too_small", 3, "vm", 0, 50)}


def test_package_index_of_damaged_files(spark):
    a, b = "A" * 32, "b" * 40
    files = {
        "whole": f"Origin: One\nSuite: stable\nArchive: old\nversion: 8.10\nLabel:\nLabel: x \nMD5Sum:\n {a} 12 main/Packages\n"
                 f"SHA1:\n {b}   7 main/a b.gz\nDescription: SHA1:\n",
        "windows": f"Codename:\tn1\r\nSHA1:\r\n\t{b}\t7\tmain/x\r\n {a} 1 wrong/length\r\n",
        "cut": f"Suite: s\nMD5Sum:\n {a} 12 main/Pack", "page": "<html>\n<p>Not found: Release</p>\n", "empty": ""}
    got = packages.package_index(spark.createDataFrame(list(files.items()), SCHEMAS["release_files"]))
    pin = "a=old,a=stable,v=8.10,o=One,l=x"
    assert {tuple(r) for r in got.collect()} == {
        ("whole", pin, False, "md5sum", a.lower(), 12, "main/Packages"), ("whole", pin, False, "sha1", b, 7, "main/a b.gz"),
        ("windows", "n=n1", False, "sha1", b, 7, "main/x"), ("cut", "a=s", True, "md5sum", a.lower(), 12, "main/Pack"),
        ("page", None, False, None, None, None, None), ("empty", None, True, None, None, None, None)}


def test_tasks_whose_parent_is_missing_have_final_values(spark):
    given = rows(spark, "tasks", {"id": 1, "parent_id": 99, "status": "ready", "weight": 1.0, "progress": 7})
    assert [tuple(r) for r in tasks.status_rollup(given).collect()] == [(1, "ready", 7, None)]
