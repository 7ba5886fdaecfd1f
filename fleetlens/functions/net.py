"""IPv4 and MAC column expressions built from Spark built-ins.

All functions take and return Columns, so they stay inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One octet: a decimal number 0-255, leading zeros allowed.
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_BODY = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
_IPV4 = rf"^{_IPV4_BODY}\z"
IPV4_RE = _IPV4
CIDR_RE = rf"^{_IPV4_BODY}/(?:[12]?[0-9]|3[0-2]|0[0-9])\z"
_MAC_COLON = r"^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}\z"
_MAC_DASH = r"^[0-9A-Fa-f]{2}(-[0-9A-Fa-f]{2}){5}\z"


def ipv4_valid(c: Column) -> Column:
    """True for four dot-separated decimal numbers 0-255 (leading zeros allowed),
    false otherwise, null for null input."""
    return c.rlike(_IPV4)


def _dotted_value(c: Column) -> Column:
    return F.aggregate(F.split(c, r"\."), F.lit(0).cast("bigint"),
                       lambda acc, x: acc * 256 + x.try_cast("bigint"))


def ipv4_to_long(c: Column) -> Column:
    """Integer value of a dotted IPv4 address, null when invalid."""
    return F.when(c.rlike(_IPV4), _dotted_value(c))


def long_to_ipv4(c: Column) -> Column:
    """Dotted form of an integer IPv4 address; null for null."""
    return F.when(c.isNotNull(), F.concat_ws(".",
                       F.shiftright(c, 24).bitwiseAND(255).cast("string"),
                       F.shiftright(c, 16).bitwiseAND(255).cast("string"),
                       F.shiftright(c, 8).bitwiseAND(255).cast("string"),
                       c.bitwiseAND(255).cast("string")))


def cidr_valid(c: Column) -> Column:
    """True when the string is a valid IPv4 address, '/', and a prefix 0-32."""
    return c.rlike(CIDR_RE)


def cidr_address(c: Column) -> Column:
    return F.substring_index(c, "/", 1)


def cidr_prefix(c: Column) -> Column:
    """Prefix length of a CIDR string, null when the CIDR is invalid."""
    return F.when(c.rlike(CIDR_RE), F.substring_index(c, "/", -1).try_cast("int"))


def prefix_mask(prefix: Column) -> Column:
    """Netmask of a prefix length as an integer."""
    return F.lit(1 << 32).cast("bigint") - F.pow(F.lit(2), 32 - prefix).cast("bigint")


def cidr_bounds(c: Column) -> tuple[Column, Column, Column]:
    """(network, broadcast, prefix) of a CIDR string as integers; nulls if invalid."""
    prefix = cidr_prefix(c)
    addr = _dotted_value(cidr_address(c))
    block = F.pow(F.lit(2), 32 - prefix).cast("bigint")
    network = F.when(c.rlike(CIDR_RE), addr - F.pmod(addr, block))
    broadcast = network + block - 1
    return network, broadcast, prefix


def mac_valid(c: Column) -> Column:
    """Six hex pairs separated all by ':' or all by '-', any case."""
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(c.rlike(_MAC_COLON) | c.rlike(_MAC_DASH))


def mac_canonical(c: Column) -> Column:
    """Lower-case colon form of a valid MAC, else null."""
    return F.when(mac_valid(c), F.lower(F.regexp_replace(c, "-", ":")))
