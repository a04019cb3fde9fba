"""Helpers for client IP addresses, HTTP status codes and request paths."""

from __future__ import annotations

from collections.abc import Sequence
from ipaddress import IPv4Network

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, split, when

from opslake.functions.conditions import any_of, first_matching_case
from opslake.functions.text import full_match

_OCTET_PATTERN = r"(25[0-5]|2[0-4]\d|[01]?\d?\d)"


def ipv4_number(address: Column) -> Column:
    """Convert a dotted IPv4 address to an integer; null for IPv6 or invalid input."""
    octets = split(address, r"\.")
    ip_number = sum(
        get(octets, index).try_cast("long") * 256 ** (3 - index) for index in range(4)
    )
    return when(
        full_match(address, rf"{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}"), ip_number
    )


def longest_prefix_match(ip_number: Column, networks: Sequence[str]) -> Column:
    """Return the most specific CIDR block in ``networks`` that contains ``ip_number``, or null."""
    if not networks:
        return lit(None).cast("string")
    networks_by_cidr = {cidr: IPv4Network(cidr, strict=False) for cidr in networks}
    sorted_networks = sorted(
        networks_by_cidr.items(), key=lambda entry: entry[1].num_addresses
    )
    return first_matching_case(
        {
            cidr: ip_number.between(int(network[0]), int(network[-1]))
            for cidr, network in sorted_networks
        }
    )


def status_in_class(status: Column, *classes: int) -> Column:
    """True for a three-digit status code whose first digit is one of ``classes``."""
    matches_class = any_of(status.startswith(str(digit)) for digit in classes)
    return matches_class & full_match(status, r"\d{3}")


def origin_path(path: Column) -> Column:
    """Resolve a path to its origin file: add ``index.html`` to folders, ``.html`` if it has no dot."""
    return (
        when(path.endswith("/"), concat(path, lit("index.html")))
        .when(~path.contains("."), concat(path, lit(".html")))
        .otherwise(path)
    )
