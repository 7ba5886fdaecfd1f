"""Addresses given out where networks overlap, against plain loops."""

import ipaddress
import random

from fleetlens.operators import shared_ranges
from fleetlens.sources.tables import SCHEMAS, read_table

dotted = lambda n: str(ipaddress.ip_address(n))


def networks_of(spark, ranges):
    """Networks by id: their ranges as pairs of numbers, and a gateway."""
    text = [(i, "public", 1, 1, None, None, gateway and dotted(gateway), "{}", [(dotted(a), dotted(b)) for a, b in pairs])
            for i, (pairs, gateway) in ranges.items()]
    return spark.createDataFrame(text, SCHEMAS["networks"])


def test_claims_equal_a_plain_loop(spark):
    draw = random.Random(3)
    for _ in range(3):
        ranges = {i: ([(start := draw.randrange(1000, 1100), start + draw.randrange(-1, 12)) for _ in range(draw.randrange(1, 3))],
                      draw.choice([None, 1005])) for i in range(25)}
        want = {i: draw.randrange(1, 5) for i in ranges}
        used = {draw.randrange(1000, 1110) for _ in range(15)}
        addresses = spark.createDataFrame([(k, 1, None, dotted(a), None) for k, a in enumerate(used)], SCHEMAS["ip_addrs"])
        demand = spark.createDataFrame(list(want.items()), "network_id BIGINT, want BIGINT")
        got = {tuple(r) for r in shared_ranges.claimed_free(networks_of(spark, ranges), addresses, demand).collect()}
        taken, expected = set(used), set()
        for i, (pairs, gateway) in ranges.items():
            free = sorted({x for a, b in pairs for x in range(a, b + 1)} - taken - {gateway})[:want[i]]
            taken |= {*free}
            expected |= {(i, rank, x) for rank, x in enumerate(free, 1)}
        assert got == expected


def test_second_run_keeps_every_address(spark, sf001):
    table = lambda name: read_table(spark, sf001, name)
    stored = table("ip_addrs").where("node IS NOT NULL")
    run = lambda addresses: shared_ranges.assign_virtual_ips(table("clusters"), table("nodes"), table("networks"), addresses)
    first = run(stored).checkpoint()
    new = first.where("NOT kept AND ip_addr IS NOT NULL").count()
    assert 20 < new <= first.count() == first.where("NOT kept").count()
    given = first.selectExpr("network_id AS network", "ip_addr", "network_name AS vip_type")
    extended = shared_ranges.with_new_addresses(stored, given).checkpoint()
    assert extended.count() == extended.select("id").distinct().count() == stored.count() + new
    assert {tuple(r) for r in run(extended).collect()} == {(*r[:4], r.ip_addr is not None) for r in first.collect()}


def test_admin_addresses_by_source(spark, sf001):
    nodes, networks = read_table(spark, sf001, "nodes"), read_table(spark, sf001, "networks")
    silent = nodes.withColumn("ip", nodes.ip.substr(1, 0)).selectExpr(*[c if c != "ip" else "NULLIF(ip, '') AS ip" for c in nodes.columns])
    addresses = read_table(spark, sf001, "ip_addrs").where("node % 2 = 0")
    first = shared_ranges.assign_admin_addresses(silent, networks, addresses).checkpoint()
    new = first.where("source = 'free'")
    assert new.count() == new.select("ip_addr").distinct().count() > 100
    assert not new.join(addresses, "ip_addr", "left_semi").count()
    extended = shared_ranges.with_new_addresses(addresses, new.selectExpr("network_id AS network", "ip_addr", "node_id AS node"))
    again = shared_ranges.assign_admin_addresses(silent, networks, extended.checkpoint())
    assert {r[:3] + ("stored",) for r in first.collect()} == {tuple(r) for r in again.collect()}
