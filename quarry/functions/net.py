"""IP address expressions: IPv4 numbers, IPv6 prefixes and CIDR blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ipv4_number(col) -> Column:
    """IPv4 text to its 32-bit number; null unless it is a dotted quad of 0-255.

    Built from ``split`` and casts only (no regex, no higher-order function), so
    it stays inside whole-stage code generation.
    """
    c = _c(col)
    parts = F.split(c, r"\.")
    ok = F.size(parts) == 4
    num = F.lit(0).cast("long")
    for i in range(4):
        p = F.element_at(parts, i + 1)
        v = p.try_cast("int")
        ok = ok & F.length(p).between(1, 3) & v.isNotNull() & (v >= 0) & (v <= 255) & ((F.length(p) == 1) | ~p.startswith("0"))
        num = num * 256 + v
    return F.when(F.coalesce(ok, F.lit(False)), num)


def is_ipv6(col) -> Column:
    return _c(col).contains(":")


def ipv6_groups(col) -> Column:
    """The eight 16-bit group texts of an IPv6 address (``::`` expanded to zeros)."""
    c = F.lower(_c(col))
    halves = F.split(c, "::", 2)
    empty = F.array().cast("array<string>")
    head = F.when(F.element_at(halves, 1) == "", empty).otherwise(F.split(F.element_at(halves, 1), ":"))
    second = F.when(F.size(halves) >= 2, F.element_at(halves, 2))
    tail = F.when(second.isNull() | (second == ""), empty).otherwise(F.split(second, ":"))
    fill = F.array_repeat(F.lit("0"), F.greatest(F.lit(0), F.lit(8) - F.size(head) - F.size(tail)))
    return F.when(F.size(halves) < 2, head).otherwise(F.concat(head, fill, tail))


def ipv6_prefix48(col) -> Column:
    """The /48 prefix of an IPv6 address as a 48-bit number (its first three groups)."""
    g = ipv6_groups(col)

    def group(i: int) -> Column:
        return F.conv(F.element_at(g, i), 16, 10).cast("long")

    return group(1) * F.lit(1 << 32) + group(2) * F.lit(1 << 16) + group(3)


def cidr_parts(col) -> tuple[Column, Column]:
    """(address text, prefix length) of a CIDR block."""
    c = _c(col)
    return F.substring_index(c, "/", 1), F.substring_index(c, "/", -1).cast("int")


def ipv4_block_range(col) -> tuple[Column, Column]:
    """[first, last] address numbers of an IPv4 CIDR block."""
    addr, bits = cidr_parts(col)
    size = F.pow(F.lit(2.0), F.lit(32) - bits).cast("long")
    start = F.floor(ipv4_number(addr) / size).cast("long") * size
    return start, start + size - 1
