"""Tests for large pattern and network rule tables against pure Python reference implementations."""

import ipaddress
import json
import random

from pyspark.sql.functions import parse_json

from opslake.operators import patterns
from opslake.operators.networks import NetworkTable
from opslake.operators.patterns import PatternTable, build_event_documents
from opslake.sources.tables import stream_table
from opslake.streaming.routing import PatternRouter
from tests.plain_rules import address_of, matches, build_longest_prefix_matcher
from tests.support import (
    assert_same_rows,
    append_table_file,
    make_table_df,
    make_object_event,
    make_df,
    to_tuples,
)

EDGE_CASE_ADDRESSES = [
    None,
    "",
    "-",
    " 1.2.3.4",
    "1.2.3.4\n",
    "1.2.3",
    "1.2.3.256",
    "001.02.3.4",
    "1.2.3.0004",
    "255.255.255.255",
    "0.0.0.0",
    "::",
    "::1",
    "1::",
    "FFFF::ffff",
    "1:2:3:4:5:6:7:8",
    "1:2:3:4:5:6:7::",
    "::2:3:4:5:6:7:8",
    "1:2:3:4::5:6:7:8",
    "1:2:3:4:5:6:7",
    "1::2::3",
    ":::",
    ":1::2",
    "1::2:",
    "12345::",
    "g::",
    "fe80::1%eth0",
    "::ffff:1.2.3.4",
    "1:2:3:4:5:6:1.2.3.4",
    "1:2:3:4:5:6:7:1.2.3.4",
    "1.2.3.4::",
    ":1.2.3.4",
    "::1.2.3",
    "[::1]",
    "١.٢.٣.٤",
]


def match_documents(spark, rules, documents):
    table = PatternTable(make_df(spark, rules, "rule int, pattern string"))
    json_df = make_df(
        spark, [(n, json.dumps(body)) for n, body in documents], "n int, text string"
    )
    return table, table.match(json_df.withColumn("document", parse_json("text")), "n")


def test_only_candidate_prefixes_and_suffixes_are_probed(spark):
    terms = [
        {"prefix": "in/"},
        {"suffix": ".é"},
        {"prefix": ""},
        {"equals-ignore-case": "AB"},
    ]
    rules = [*enumerate(json.dumps({"x": [term]}) for term in terms), (4, None)]
    documents = [(0, "in/a.é"), (1, "other"), (2, ""), (3, None), (None, "aB")]
    table, matches_df = match_documents(
        spark, rules * 2, [(n, {"x": text}) for n, text in documents * 2]
    )
    assert_same_rows(
        matches_df, [(0, 0), (1, 0), (2, 0), (2, 1), (2, 2), (2, None), (3, None)]
    )
    document_df = spark.sql(
        """SELECT 1 AS _key, parse_json('{"x": "other"}') AS document"""
    )
    assert to_tuples(table._probes(document_df), "text") == [("",)]


def test_random_nested_patterns_match_brute_force_results(spark, at_any_scale):
    rng = random.Random(3)
    words = ["", "a", "A", "ab", "abc", "b", "é\U0001f642", "1"]
    field_names = ["x", "y", "x.y", ""]

    def random_object(make_leaf, depth):
        fields = rng.sample(field_names, rng.randint(1, 3))
        nest_flags = [depth and rng.random() < 0.3 for _ in fields]
        return {
            n: random_object(make_leaf, depth - 1) if nest else make_leaf()
            for n, nest in zip(fields, nest_flags)
        }

    def random_terms():
        operators = rng.choices([None, "prefix", "suffix", "equals-ignore-case"], k=3)
        operands = rng.choices(words, k=3)
        return [
            {op: operand} if op else operand for op, operand in zip(operators, operands)
        ]

    def nest_deeply(leaf):
        return {"a": {"b": {"c": {"d": {"e": {"f": leaf}}}}}}

    values = [*words, *words, None, 1, ["a"], {}]
    rules = list(
        enumerate(
            [
                *(random_object(random_terms, 2) for _ in range(300)),
                {},
                nest_deeply(["z"]),
                nest_deeply(["z"]),
            ]
        )
    )
    bodies = [random_object(lambda: rng.choice(values), 2) for _ in range(300)]
    documents = list(enumerate([*bodies, nest_deeply("z"), {}, [], None]))
    _, matches_df = match_documents(
        spark, [(n, json.dumps(rule)) for n, rule in rules] * 2, documents * 2
    )
    expected = [
        (r, d) for r, rule in rules for d, body in documents if matches(rule, body)
    ]
    assert len(expected) > 2000
    assert_same_rows(matches_df, expected)


def test_matching_100000_rules_avoids_candidate_fan_out(spark, monkeypatch):
    candidate_counts = []
    original_checkpoint = patterns.checkpoint_with

    def checkpoint_spy(df, **metric_exprs):
        checkpointed_df, metrics = original_checkpoint(df, **metric_exprs)
        candidate_counts.append(metrics.get("walkers", 0))
        return checkpointed_df, metrics

    monkeypatch.setattr(patterns, "checkpoint_with", checkpoint_spy)
    # No field is selective alone: hundreds of rules share each bucket or prefix, and all share the source.
    template = '{"source":["s"],"detail":{"bucket":["b%d"],"key":[{"prefix":"f%d/"}]}}'
    rules = [(n, template % divmod(n, 400)) for n in range(100_000)]
    locations = {n: divmod(37 * n, 400) for n in range(3000)}
    documents = [
        (
            n,
            {
                "source": "s",
                "detail": {"bucket": f"b{bucket}", "key": f"f{folder}/{n}"},
            },
        )
        for n, (bucket, folder) in locations.items()
    ]
    _, matches_df = match_documents(spark, rules, documents)
    assert_same_rows(matches_df, [(37 * n, n) for n in locations if 37 * n < 100_000])
    assert max(candidate_counts) <= len(documents)


def test_malformed_patterns_are_reported_without_blocking_valid_rules(spark):
    expected_errors = {
        None: "not_an_object",
        '{"a": ["x"]} more': "not_an_object",
        '["x"]': "not_an_object",
        '{"source": ["aws.s3"], "a": "x"}': "not_a_list",
        '{"a": {}}': "not_a_list",
        '{"a": []}': "empty_list",
        '{"source": ["aws.s3", 1]}': "unknown_test",
        '{"a": [{"prefix": "x", "suffix": "y"}]}': "unknown_test",
        '{"a": [{"equals": "x"}]}': "unknown_test",
        '{"a": [{"suffix": 1}, {}]}': "unknown_test",
    }
    valid_pattern = '{"detail": {"object": {"key": [{"prefix": "in/"}]}}, "data": {"a": {"b": ["c"]}}}'
    rules_df = make_df(
        spark, enumerate([valid_pattern, *expected_errors]), "rule int, pattern string"
    )
    table = PatternTable(rules_df)
    assert dict(to_tuples(table.malformed, "pattern", "problem")) == expected_errors
    payloads = ['{"a": {"b": "c"}}', '{"a": {"b": "c"}', None]
    events = [
        make_object_event("b", "in/x", event_data=payload) for payload in payloads
    ]
    documents_df = build_event_documents(make_table_df(spark, "storage_events", events))
    assert to_tuples(table.match(documents_df, "event_id")) == [
        (0, events[0]["event_id"])
    ]
    assert (
        to_tuples(PatternTable(rules_df.limit(0)).match(documents_df, "event_id")) == []
    )


def test_stream_is_routed_exactly_once_using_current_rules(
    spark, tmp_path, crash_before_writing
):
    def add_rule(name, term):
        rule = name, json.dumps({"detail": {"object": {"key": [term]}}})
        make_df(spark, [rule], "rule string, pattern string").write.parquet(
            rules_path, mode="append"
        )

    def run_batch(*events):
        append_table_file(tmp_path, "storage_events", events)
        router.drain(stream_table(spark, str(tmp_path), "storage_events"))

    rules_path = str(tmp_path / "rules")
    router = PatternRouter(
        spark, str(tmp_path / "job"), lambda: spark.read.parquet(rules_path)
    )
    first, second, third = (
        make_object_event("b", "in/a.zip", event_id=event_id) for event_id in "123"
    )
    add_rule("zip", {"suffix": ".zip"})
    add_rule("broken", {"ending": ".zip"})
    with crash_before_writing("deliveries"):
        run_batch(first)
    run_batch(first, second)
    assert router.malformed.version() == 1
    add_rule("in", {"prefix": "in/"})
    run_batch(first, third)

    expected = [("zip", "1"), ("zip", "2"), ("zip", "3"), ("in", "3")]
    assert_same_rows(router.deliveries.read(), expected)
    assert to_tuples(router.malformed.read(), "rule", "problem") == [
        ("broken", "unknown_test")
    ]


def match_addresses(spark, rules, ip_strings):
    table = NetworkTable(make_df(spark, rules, "rule_id long, network string"))
    matches_df = table.match(
        make_df(spark, [(ip,) for ip in ip_strings], "ip string"), "ip"
    )
    return table, matches_df.drop("network")


def test_addresses_match_longest_prefix_among_100000_networks(spark, at_any_scale):
    rng, rules, ip_strings = (
        random.Random(4),
        [],
        [*EDGE_CASE_ADDRESSES, *["10.0.0.1"] * 1000],
    )
    for rule_id in range(100_000):
        address_cls, bits = rng.choice(
            [(ipaddress.IPv4Address, 32), (ipaddress.IPv6Address, 128)]
        )
        value = rng.getrandbits(bits) >> rng.choice([0, 0, bits // 3, 2 * bits // 3])
        rules.append((rule_id, address_cls(value), rng.randint(14, bits)))
        if rule_id % 30 == 0:
            bit_flipped_ip = address_cls(value ^ 1 << rng.randrange(bits))
            ip_strings.append(
                rng.choice([bit_flipped_ip.compressed, bit_flipped_ip.exploded.upper()])
            )
    valid_edge_cases = filter(None, map(address_of, EDGE_CASE_ADDRESSES))
    rules += [
        (-n, address, address.max_prefixlen)
        for n, address in enumerate(valid_edge_cases, 1)
    ]

    _, matches_df = match_addresses(
        spark, [(n, f"{address}/{length}") for n, address, length in rules], ip_strings
    )
    find_rule = build_longest_prefix_matcher(rules)
    addresses = map(address_of, ip_strings)
    assert_same_rows(
        matches_df,
        [(ip, a and a.version, *find_rule(a)) for ip, a in zip(ip_strings, addresses)],
    )


def test_zero_length_prefix_matches_one_ip_version_and_malformed_networks_never_match(
    spark,
):
    expected_errors = dict.fromkeys([None, "/8", "1.2.3/8", "::1%a/8"], "bad_address")
    expected_errors |= dict.fromkeys(
        ["::1", "1.2.3.4/33", "::/129", "::/-1", "::/1/1"], "bad_length"
    )
    rules = list(enumerate(["9.9.9.9/0", "0.0.0.0/0", *expected_errors]))
    table, matches_df = match_addresses(
        spark, rules, ["1.2.3.4", "::ffff:1.2.3.4", "x"]
    )
    assert dict(to_tuples(table.malformed, "network", "problem")) == expected_errors
    assert_same_rows(
        matches_df,
        [
            ("1.2.3.4", 4, 0, 1),
            ("::ffff:1.2.3.4", 6, None, None),
            ("x", None, None, None),
        ],
    )
    assert to_tuples(match_addresses(spark, [], ["::"])[1]) == [("::", 6, None, None)]
