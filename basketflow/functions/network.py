"""Client address tests."""

from __future__ import annotations

import ipaddress
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blocklist of client addresses, as the ingest jobs are configured.
BLOCKED_ADDRESSES: list[str] = ["127.0.0.1", "10.0.0.0/8", "172.16.0.0/12", "191.0.0.0/24"]

# Four dot-separated decimal numbers of one to three digits, nothing else.
# ``\z`` anchors at the very end (Java's ``$`` also matches before a final newline).
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def is_blocked_text(ip: Column, blocklist: list[str] | None = None) -> Column:
    """True when the address text equals a blocklist entry exactly; NULL is never blocked."""
    blocklist = BLOCKED_ADDRESSES if blocklist is None else blocklist
    return F.coalesce(ip.isin(*blocklist), F.lit(False))


def ipv4_number(ip: Column) -> Column:
    """The address as a 32-bit number, or NULL when the text is not a dotted IPv4 address."""
    parts = F.split(ip, r"\.", 4)
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    valid = ip.rlike(IPV4_PATTERN) & reduce(lambda a, b: a & b, [o <= 255 for o in octets])
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, number)


def network_bounds(networks: list[str]) -> list[tuple[int, int]]:
    """First and last address of each network; a bare address is a /32 network."""
    bounds = []
    for net in networks:
        n = ipaddress.ip_network(net, strict=False)
        bounds.append((int(n.network_address), int(n.broadcast_address)))
    return bounds


def in_networks(ip: Column, networks: list[str] | None = None) -> Column:
    """True when the text is an IPv4 address inside one of the networks; else False."""
    networks = BLOCKED_ADDRESSES if networks is None else networks
    number = ipv4_number(ip)
    tests = [number.between(lo, hi) for lo, hi in network_bounds(networks)]
    return F.coalesce(reduce(or_, tests), F.lit(False))
