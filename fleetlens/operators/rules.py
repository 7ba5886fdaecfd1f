"""Rule sets of boolean expressions evaluated over every cluster's documents.

A rule such as ``settings:common.debug.value == true and cluster:mode in
['ha_compact', 'ha_full']`` is translated once, on the driver, into one Spark
Column; every cluster is then evaluated inside the JVM.  Values are compared
as JSON text, so equality checks type and value (``123 != '123'``, ``null ==
null``).  A missing path is JSON null, or an error in strict mode unless the
left side of ``and``/``or`` already decides the result.

Rules that come as rows of a table are evaluated where they are joined to a cluster
(``rule_values``), however many there are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import lru_cache, reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from fleetlens.sources.tables import Fleet

_TOKEN = re.compile(r"""\s*(?:(?P<str>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<num>-?\d+(?:\.\d+)?)"""
                    r"""|(?P<op>==|!=|\(|\)|\[|\]|,)|(?P<word>[A-Za-z_][\w\-]*:[\w.\-]+|[A-Za-z_]\w*))""")
_CONSTANTS = {"true": True, "false": False, "null": None}
_FALSY = ["false", "null", "0", '""', "[]", "{}"]


class RuleError(ValueError):
    """A rule expression that cannot be read."""


def _tokens(text: str) -> list[tuple[str, str]]:
    out, pos = [], 0
    text = text.rstrip()
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            raise RuleError(f"cannot read rule at {text[pos:]!r}")
        kind = m.lastgroup
        out.append((kind, m.group(kind)))
        pos = m.end()
    return out


class _Grammar:
    """Reads a rule into nested tuples: an operation and its operands."""

    def __init__(self, text: str):
        self.t, self.i = _tokens(text), 0

    def peek(self, *values: str) -> str | None:
        """The next token, if it is one of ``values``.  Quoted text is no operator."""
        if self.i < len(self.t) and self.t[self.i][0] != "str" and self.t[self.i][1] in values:
            return self.t[self.i][1]
        return None

    def take(self, value: str | None = None) -> tuple[str, str]:
        if self.i == len(self.t) or value and not self.peek(value):
            raise RuleError(f"expected {value or 'a value'!r}")
        self.i += 1
        return self.t[self.i - 1]

    def whole(self) -> tuple:
        tree = self.level(0)
        if self.i < len(self.t):
            raise RuleError(f"unexpected {self.t[self.i][1]!r}")
        return tree

    #: Operators from the loosest to the tightest.  Those of a level are read from left to right.
    LEVELS = (("or",), ("and",), ("==", "!="), ("in",))

    def level(self, n: int) -> tuple:
        if n == len(self.LEVELS):
            return self.single()
        tree = self.level(n + 1)
        while self.peek(*self.LEVELS[n]):
            tree = (self.take()[1], tree, self.level(n + 1))
        return tree

    def single(self) -> tuple:
        kind, text = self.take()
        if kind == "str":
            raw = text[1:-1].encode("utf-8").decode("unicode_escape") if "\\" in text else text[1:-1]
            return "literal", raw
        if kind == "num":
            return "literal", json.loads(text)
        if text in _CONSTANTS:
            return "literal", _CONSTANTS[text]
        if text == "not":
            return "not", self.single()
        if text == "(":
            tree = self.level(0)
            self.take(")")
            return tree
        if text == "[":
            items = []
            while not self.peek("]"):
                items.append(self.single())
                if not self.peek("]"):
                    self.take(",")
            self.take("]")
            return "list", *items
        source, _, path = text.partition(":")
        if path and source in ("cluster", "settings"):
            return source, path
        raise RuleError(f"unexpected {text!r}")


@lru_cache(maxsize=10_000)
def read_rule(text: str) -> tuple:
    """The rule as nested tuples.  Raises ``RuleError`` if it cannot be read."""
    return _Grammar(text).whole()


def as_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


class _Value:
    """A compiled operand: JSON text ``v`` and an error flag ``err``."""

    def __init__(self, v: Column, err: Column):
        self.v, self.err = v, err


def _truthy(v: Column) -> Column:
    return ~F.coalesce(v, F.lit("null")).isin(_FALSY)


def _bool(b: Column, err: Column) -> _Value:
    return _Value(F.when(b, F.lit("true")).otherwise(F.lit("false")), err)


def _compiled(tree: tuple, columns: set[str], strict: bool) -> _Value:
    kind, *rest = tree
    ok = F.lit(False)
    if kind == "literal":
        return _Value(F.lit(as_json(rest[0])), ok)
    if kind == "cluster":
        if rest[0] not in columns:
            return _Value(F.lit("null"), F.lit(strict))
        column = F.col(rest[0])
        inner = F.regexp_extract(F.to_json(F.struct(column.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
        return _Value(F.when(column.isNull(), F.lit("null")).otherwise(inner), ok)
    if kind == "settings":
        path = "$" + "".join(f"['{p}']" for p in rest[0].split("."))
        got = F.to_json(F.try_variant_get(F.try_parse_json(F.col("editable")), path, "variant"))
        return _Value(F.coalesce(got, F.lit("null")), got.isNull() if strict else ok)
    values = [_compiled(x, columns, strict) for x in rest]
    if kind == "list":
        return _Value(F.concat(F.lit("["), F.concat_ws(",", *[x.v for x in values]), F.lit("]")),
                      reduce(or_, [x.err for x in values], ok))
    a, b = values[0], values[-1]
    if kind == "not":
        return _bool(~_truthy(a.v), a.err)
    if kind == "or":
        return _bool(_truthy(a.v) | _truthy(b.v), a.err | (~_truthy(a.v) & b.err))
    if kind == "and":
        return _bool(_truthy(a.v) & _truthy(b.v), a.err | (_truthy(a.v) & b.err))
    if kind == "in" and rest[1][0] == "list":
        items = [_compiled(x, columns, strict) for x in rest[1][1:]]
        return _bool(reduce(or_, [a.v == x.v for x in items], ok), a.err | b.err)
    if kind == "in":
        listed = F.try_variant_get(F.try_parse_json(b.v), "$", "array<variant>")
        return _bool(F.coalesce(F.exists(listed, lambda x: F.to_json(x) == a.v), ok), a.err | b.err)
    return _bool(a.v == b.v if kind == "==" else a.v != b.v, a.err | b.err)


def compile_rule(expression: str, columns: Sequence[str], strict: bool) -> Column:
    """The rule as a Column yielding 'true', 'false' or 'error'."""
    v = _compiled(read_rule(expression), set(columns), strict)
    return F.when(v.err, F.lit("error")).when(_truthy(v.v), F.lit("true")).otherwise(F.lit("false"))


def rule_value(tree: tuple, cluster: dict, settings: object) -> object:
    """The value of a rule for one cluster's columns and settings.  A missing path is None."""
    kind, *rest = tree
    if kind == "literal":
        return rest[0]
    if kind == "cluster":
        return cluster.get(rest[0])
    if kind == "settings":
        return reduce(lambda found, key: found.get(key) if isinstance(found, dict) else None, rest[0].split("."), settings)
    values = [rule_value(x, cluster, settings) for x in rest]
    if kind == "list":
        return values
    if kind == "not":
        return not values[0]
    if kind in ("and", "or"):
        return (all if kind == "and" else any)(values)
    texts = [as_json(x) for x in values]  # equal values have the same type
    if kind == "in":
        return isinstance(values[1], list) and texts[0] in map(as_json, values[1])
    return (texts[0] == texts[1]) == (kind == "==")


@F.pandas_udf(ArrayType(StringType()))
def rule_values(cluster: pd.Series, settings: pd.Series, rules: pd.Series) -> pd.Series:
    """JSON values of the rules listed for each cluster; null for a rule that cannot be read."""
    def parsed(text: str | None) -> object:
        try:
            return json.loads(text) if text else None
        except ValueError:
            return None

    def value(rule: str, cluster: dict, settings: object) -> str | None:
        try:
            return as_json(rule_value(read_rule(rule), cluster, settings))
        except RuleError:
            return None

    return pd.Series([[value(rule, c, s) for rule in listed] for c, s, listed in zip(
        map(parsed, cluster), map(parsed, settings), rules)])


def evaluate_rules(clusters: DataFrame, rules: Sequence[tuple[str, str]], strict: bool = True) -> DataFrame:
    """One row per (cluster, rule) with result 'true', 'false' or 'error'."""
    results = F.array(*[F.struct(F.lit(rid).alias("rule_id"), compile_rule(expr, clusters.columns, strict).alias("result"))
                        for rid, expr in rules])
    return clusters.select(F.col("id").alias("cluster_id"), F.inline(results))


# Consistency rules checked on every cluster's settings.
DEFAULT_RULES = [
    ("ha_mode", "cluster:mode in ['ha_compact', 'ha_full']"),
    ("debug_on", "settings:common.debug.value == true"),
    ("ceph_replicas", "settings:storage.volumes_ceph.value == true and settings:storage.osd_pool_size.value in ['2', '3']"),
    ("kvm_on_neutron", "not (cluster:net_provider == 'neutron') or settings:common.libvirt_type.value == 'kvm'"),
    ("telemetry_string", "settings:additional_components.telemetry.value != 'false'"),
    ("unknown_setting", "settings:missing.section.value == null"),
    ("short_circuit", "cluster:status == 'no-such-status' and settings:missing.section.value == 1"),
    ("new_or_flag", "cluster:status in ['new', 'stopped'] or settings:syslog.syslog_server.value == ''"),
]


def run_evaluate_rules(spark: SparkSession, base: str) -> DataFrame:
    return evaluate_rules(Fleet(spark, base).clusters, DEFAULT_RULES, strict=True)


# --------------------------------------------------------------------------- reference SQL (DuckDB)
# The default rules written out by hand with the same semantics: values as
# JSON text, a missing settings path is an error, and/or decide left first.

def _setting(path: str) -> str:
    return f"CAST(json_extract(try_cast(editable AS JSON), '$.{path}') AS VARCHAR)"


_R = {name: _setting(p) for name, p in [
    ("debug", "common.debug.value"), ("ceph", "storage.volumes_ceph.value"), ("pool", "storage.osd_pool_size.value"),
    ("libvirt", "common.libvirt_type.value"), ("telemetry", "additional_components.telemetry.value"),
    ("missing", "missing.section.value"), ("syslog", "syslog.syslog_server.value")]}

EVALUATE_RULES_SQL = f"""
SELECT id AS cluster_id, rule_id, result FROM (
  SELECT id, 'ha_mode' AS rule_id, CASE WHEN mode IN ('ha_compact', 'ha_full') THEN 'true' ELSE 'false' END AS result
  FROM clusters
  UNION ALL SELECT id, 'debug_on', CASE WHEN {_R['debug']} IS NULL THEN 'error'
                                        WHEN {_R['debug']} = 'true' THEN 'true' ELSE 'false' END FROM clusters
  UNION ALL SELECT id, 'ceph_replicas', CASE WHEN {_R['ceph']} IS NULL THEN 'error'
                                             WHEN {_R['ceph']} <> 'true' THEN 'false'
                                             WHEN {_R['pool']} IS NULL THEN 'error'
                                             WHEN {_R['pool']} IN ('"2"', '"3"') THEN 'true' ELSE 'false' END FROM clusters
  UNION ALL SELECT id, 'kvm_on_neutron', CASE WHEN NOT (net_provider = 'neutron') THEN 'true'
                                              WHEN {_R['libvirt']} IS NULL THEN 'error'
                                              WHEN {_R['libvirt']} = '"kvm"' THEN 'true' ELSE 'false' END FROM clusters
  UNION ALL SELECT id, 'telemetry_string', CASE WHEN {_R['telemetry']} IS NULL THEN 'error'
                                                WHEN {_R['telemetry']} <> '"false"' THEN 'true' ELSE 'false' END
            FROM clusters
  UNION ALL SELECT id, 'unknown_setting', CASE WHEN {_R['missing']} IS NULL THEN 'error'
                                               WHEN {_R['missing']} = 'null' THEN 'true' ELSE 'false' END FROM clusters
  UNION ALL SELECT id, 'short_circuit', CASE WHEN status <> 'no-such-status' THEN 'false'
                                             WHEN {_R['missing']} IS NULL THEN 'error'
                                             WHEN {_R['missing']} = '1' THEN 'true' ELSE 'false' END FROM clusters
  UNION ALL SELECT id, 'new_or_flag', CASE WHEN status IN ('new', 'stopped') THEN 'true'
                                           WHEN {_R['syslog']} IS NULL THEN 'error'
                                           WHEN {_R['syslog']} = '""' THEN 'true' ELSE 'false' END FROM clusters)
"""
