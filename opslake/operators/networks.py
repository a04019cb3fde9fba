"""Longest-prefix match of addresses against a table of IPv4 and IPv6 networks of any size.

An address is represented as an IP version and two 64-bit words. It is masked to each prefix length
in use for that version and equi-joined to the networks, so it is only compared with networks that
contain it. Addresses are deduplicated first, so each one is resolved only once.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    format_string,
    get,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    max_by,
    regexp_count,
    repeat,
    replace,
    shiftleft,
    shiftright,
    split,
    struct,
    substring_index,
    to_json,
    when,
)

from opslake.execution import checkpoint
from opslake.functions.conditions import first_matching_case, holds
from opslake.functions.text import full_match
from opslake.functions.web import ipv4_number
from opslake.operators.joins import Lookup, join_lookup
from opslake.operators.shaping import route

_ADDRESS_BITS = {4: 32, 6: 128}
_HEXTET_PATTERN = "[0-9A-Fa-f]{1,4}"
_NETWORK_KEYS = ["ip_version", "prefix_length", "high", "low"]


class NetworkTable:
    """Lookup table of ``rules`` keyed by a CIDR ``network`` such as ``10.1.0.0/16`` or ``::/0``.

    Host bits are ignored. If several rules share a network, the one with the highest
    ``priority_col`` value applies. Invalid rules never match and are exposed in ``malformed``,
    with a ``problem`` of ``bad_address`` or ``bad_length``.
    """

    def __init__(self, rules: DataFrame, priority_col: str = "rule_id"):
        self._names = rules.columns
        cidr_parts = split("network", "/", 2)
        length_text = get(cidr_parts, 1)
        prefix_length = when(
            full_match(length_text, r"\d{1,3}"), length_text.try_cast("int")
        )
        split_rules = rules.select(struct("*"), get(cidr_parts, 0), prefix_length)
        parsed = checkpoint(
            _parse_ip_address(split_rules.toDF("rule", "text", "prefix_length"))
        )
        is_valid_length = holds(
            col("prefix_length") <= _value_for_ip_version(_ADDRESS_BITS)
        )
        problem = first_matching_case(
            {"bad_address": isnull("ip_version"), "bad_length": ~is_valid_length}
        )
        valid, malformed = route(
            parsed.withColumn("problem", problem), isnull("problem")
        )
        self.malformed = malformed.select("rule.*", "problem")

        top_rule = max_by("rule", struct(col("rule")[priority_col])).alias("rule")
        used_lengths = to_json(collect_set(array("ip_version", "prefix_length")))
        self._networks = Lookup(
            _mask_host_bits(valid).groupBy(*_NETWORK_KEYS).agg(top_rule),
            in_use=used_lengths,
        )

    def match(self, df: DataFrame, address_col: str) -> DataFrame:
        """Add ``ip_version`` and the ``prefix_length`` and columns of the longest-prefix rule.

        IPv4 addresses are four octets of up to three digits. IPv6 addresses may use any RFC 4291
        format, without a zone ID. Other values get a null version and rule. Matches never cross
        IP versions, even for IPv4-mapped addresses.
        """
        raw_addresses = df.select(col(address_col).alias("text")).distinct()
        addresses = checkpoint(_parse_ip_address(raw_addresses))
        used_lengths = json.loads(self._networks.figures["in_use"])
        # Always probe prefix length 0 so that addresses with no matching network are not dropped.
        lengths = {
            version: sorted({0, *(n for v, n in used_lengths if v == version)})
            for version in _ADDRESS_BITS
        }
        probes = _mask_host_bits(
            addresses.withColumn(
                "prefix_length", explode(_value_for_ip_version(lengths))
            )
        )
        match_length = when(isnotnull("rule"), col("prefix_length"))
        best_matches = (
            self._networks.onto(probes, _NETWORK_KEYS, "left")
            .groupBy(col("text").alias(address_col), "ip_version")
            .agg(
                F.max(match_length).alias("prefix_length"),
                max_by("rule", match_length).alias("rule"),
            )
        )
        best_matches = best_matches.select(
            address_col, "ip_version", "prefix_length", "rule.*"
        )
        enriched = join_lookup(df, best_matches, [address_col], "left")
        return enriched.select(*df.columns, "ip_version", "prefix_length", *self._names)


def _parse_ip_address(df: DataFrame) -> DataFrame:
    """Parse ``text`` into ``ip_version`` and left-aligned address bits in ``high`` and ``low``."""
    text, ipv4_int, hex_text, missing_hextets = map(
        col, ["text", "dotted", "hexed", "missing"]
    )
    suffix = substring_index(text, ":", -1)
    ipv4_hextets = format_string(
        "%x:%x", shiftright(ipv4_int, 16), ipv4_int.bitwiseAND(0xFFFF)
    )
    normalized = concat(left(text, F.length(text) - F.length(suffix)), ipv4_hextets)

    optional_hextets = f"({_HEXTET_PATTERN}(:{_HEXTET_PATTERN}){{0,6}})?"
    is_compressed = full_match(hex_text, f"{optional_hextets}::{optional_hextets}") & (
        missing_hextets > 0
    )
    is_ipv6 = is_compressed | full_match(
        hex_text, f"{_HEXTET_PATTERN}(:{_HEXTET_PATTERN}){{7}}"
    )
    version = when(is_ipv6, 6).when(ipv4_int.isNotNull() & (suffix == text), 4)
    expanded = replace(
        hex_text, lit("::"), concat(lit(":"), repeat(lit("0:"), missing_hextets))
    )
    hextets = when(is_ipv6, split(btrim(expanded, lit(":")), ":"))

    def pack_hextets(start: int) -> Column:
        values = (conv(get("groups", start + i), 16, 10).cast("long") for i in range(4))
        return reduce(lambda acc, hextet: shiftleft(acc, 16).bitwiseOR(hextet), values)

    return (
        df.withColumn("dotted", ipv4_number(suffix))
        .withColumn("hexed", when(ipv4_int.isNull(), text).otherwise(normalized))
        .withColumn("missing", 8 - regexp_count(hex_text, lit(_HEXTET_PATTERN)))
        .withColumns({"ip_version": version, "groups": hextets})
        .select(
            *df.columns,
            "ip_version",
            coalesce(pack_hextets(0), shiftleft(ipv4_int, 32)).alias("high"),
            coalesce(pack_hextets(4), lit(0)).alias("low"),
        )
    )


def _mask_host_bits(df: DataFrame) -> DataFrame:
    """Clear the bits beyond ``prefix_length``."""

    def mask_word(word_col: str, bits: Column) -> Column:
        mask = call_function(
            "shiftleft", lit(-1).cast("long"), 64 - least(bits, lit(64))
        )
        return when(bits > 0, col(word_col).bitwiseAND(mask)).otherwise(0)

    length = col("prefix_length")
    return df.withColumns(
        {"high": mask_word("high", length), "low": mask_word("low", length - 64)}
    )


def _value_for_ip_version(values: dict[int, object]) -> Column:
    return coalesce(*(when(col("ip_version") == v, lit(values[v])) for v in values))
