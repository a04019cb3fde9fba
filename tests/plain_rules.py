"""Pure-Python reference implementations of operators driven by user-supplied rules or statements."""

import ipaddress
import json
import re
from decimal import Context, Decimal


def parse_object(text):
    """Parse a JSON object with numbers as Decimals; return None if it is not a valid object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def shortest_json(value):
    if isinstance(value, dict):
        members = (
            f"{shortest_json(name)}:{shortest_json(value[name])}"
            for name in sorted(value)
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(shortest_json, value)) + "]"
    if isinstance(value, Decimal):
        return f"{value.normalize(Context(prec=400)):f}" if value else "0"
    return json.dumps(value, ensure_ascii=False)


def typed(value):
    """Recursively wrap a parsed JSON value in DynamoDB-style type descriptors."""
    match value:
        case dict():
            return {"M": {name: typed(member) for name, member in value.items()}}
        case list():
            return {"L": list(map(typed, value))}
        case bool():
            return {"BOOL": value}
        case Decimal():
            return {"N": shortest_json(value)}
    return {"NULL": True} if value is None else {"S": value}


def to_export_line(item):
    return shortest_json({"Item": typed(item)["M"]})


def replay_schemaless_attributes(statements):
    """Replay ordered (id, key, operation, JSON) writes into (key, name, type, text, write id) rows."""
    items = {}
    for write_id, key, operation, text in statements:
        attributes, exists = parse_object(text), key in items
        if operation == "DELETE":
            items.pop(key, None)
        elif (
            key
            and attributes is not None
            and operation in ("PUT", "UPDATE" if exists else "INSERT")
        ):
            base_attributes = items[key] if operation == "UPDATE" else {}
            items[key] = base_attributes | {
                name: (value, write_id) for name, value in attributes.items()
            }
    type_names = {
        str: "string",
        Decimal: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return [
        (key, name, type_names.get(type(value), "null"), text, write_id)
        for key, item in items.items()
        for name, (value, write_id) in item.items()
        for text in [value if isinstance(value, str) else shortest_json(value)]
    ]


def matches(pattern, value):
    """Return whether a value matches a well-formed pattern or a leaf list of match terms."""
    if isinstance(pattern, dict):
        members = value if isinstance(value, dict) else {}
        return all(
            matches(subpattern, members.get(name))
            for name, subpattern in pattern.items()
        )
    return isinstance(value, str) and any(
        _matches_term(value, term) for term in pattern
    )


def _matches_term(value, term):
    match term:
        case {"prefix": text}:
            return value.startswith(text)
        case {"suffix": text}:
            return value.endswith(text)
        case {"equals-ignore-case": text}:
            return value.lower() == text.lower()
    return value == term


def address_of(text):
    """Parse an IP address, or return None if invalid. IPv4 octets may have leading zeros."""
    head, colon, tail = (text or "").rpartition(":")
    if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", tail):
        tail = ".".join(str(int(octet)) for octet in tail.split("."))
    try:
        return None if "%" in tail else ipaddress.ip_address(head + colon + tail)
    except ValueError:
        return None


def build_longest_prefix_matcher(rules):
    """Build a longest-prefix matcher over (id, address, length) rules that returns (length, id)."""

    def network_key(address, length):
        return address.version, length, int(address) >> address.max_prefixlen - length

    rule_ids = {
        network_key(address, length): rule_id
        for rule_id, address, length in sorted(set(rules))
    }

    def match_longest_prefix(address):
        lengths = range(address.max_prefixlen, -1, -1) if address else []
        candidates = (
            (n, rule_ids[network_key(address, n)])
            for n in lengths
            if network_key(address, n) in rule_ids
        )
        return next(candidates, (None, None))

    return match_longest_prefix
