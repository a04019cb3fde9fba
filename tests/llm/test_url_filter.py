"""Test sweep-based URL rule matching against a brute-force check of every URL and rule."""

import re
from random import Random

from opslake.llm.url_filter import apply_url_rules
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    table,
    get_preserved_columns,
    with_conflicting_columns,
)

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def brute_force_url_filter(pages, rules):
    for page_id, url in pages:
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        yield page_id, host, path, rule, verdict


def test_matches_brute_force_with_nested_rules_and_skewed_hosts(spark, as_if_large):
    rng = Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path(max_length):
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = [
        (random_host(), random_path(3), rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    pages = [
        (n, f"https://{random_host() if n % 3 else 'a.ab'}{random_path(6)}?x=/")
        for n in range(900)
    ]
    result_df = apply_url_rules(table(spark, pages, PAGES), table(spark, rules, RULES))
    assert to_multiset(result_df.select(COLUMNS).collect()) == to_multiset(
        brute_force_url_filter(pages, rules)
    )


def test_edge_case_urls_and_rules(spark):
    long_path = "/" + "x" * 300_000
    rules = [
        ("NET", "/", "block"),
        ("net", "/", "allow"),
        ("org", None, "allow"),
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
    ]
    cases = [
        (1, None, "", "", None, "unknown"),
        (2, "example.net/a", "", "", None, "unknown"),
        (3, "http://É.Example.NET/A#b", "É.example.net", "/A", "net/", "block"),
        (3, "http://É.Example.NET/A#b", "É.example.net", "/A", "net/", "block"),
        (4, "http://example.net?to=http://a.org/", "example.net", "", None, "unknown"),
        (5, "http://planet/", "planet", "/", None, "unknown"),
        (6, "://org", "org", "", "org", "allow"),
        (7, "http://a.com/", "a.com", "/", None, "unknown"),
        (None, f"ftp://net{long_path}", "net", long_path, "net/", "block"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [case[:2] for case in cases], PAGES)
    )
    result_df = apply_url_rules(pages_df, table(spark, rules, RULES), default="unknown")
    assert to_multiset(result_df.select(COLUMNS).collect()) == to_multiset(
        (case[0], *case[2:]) for case in cases
    )
    assert get_preserved_columns(result_df) == set(CONFLICTING_COLUMNS) - {
        "host",
        "rule",
    }


def test_empty_tables(spark):
    pages = [(1, "http://net/")]
    rules = [("net", "/", "block")]
    assert (
        apply_url_rules(table(spark, [], PAGES), table(spark, rules, RULES)).collect()
        == []
    )
    assert (
        apply_url_rules(table(spark, pages, PAGES), table(spark, [], RULES))
        .first()
        .verdict
        == "allow"
    )
