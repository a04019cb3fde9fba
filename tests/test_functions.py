"""Test column functions against Python's standard library using random and hand-picked inputs."""

import csv
import fnmatch
import io
import ipaddress
import json
import posixpath
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from urllib.parse import unquote, unquote_plus

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opslake.functions import paths, payloads, text, times, web
from tests.support import to_tuples

VALUE = "value"


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies column functions to values, producing one list per function."""

    def run(values, *functions):
        df = spark.createDataFrame(pa.table({VALUE: values}))
        columns = [f(F.col(VALUE)).alias(f"c{i}") for i, f in enumerate(functions)]
        results = [list(column) for column in zip(*to_tuples(df.select(*columns)))]
        return results if len(functions) > 1 else results[0]

    return run


def random_texts(tokens, count=400, longest=7):
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_glob_matching_agrees_with_fnmatch(evaluate):
    patterns = [
        "*.x",
        "?a*",
        "[a-c]*",
        "[!a]*",
        "[]]*",
        "[!]]",
        "[",
        "[c-a]*",
        "[a-]",
        "*[&&^\\]",
        "[!]",
    ]
    names = random_texts(
        ["a", "b", ".x", "]", "[", "!", "-", "&", "^", "\\", "\n"], longest=3
    )
    actual = evaluate(
        names, *(lambda n, p=p: paths.matches_glob(n, p) for p in patterns)
    )
    assert actual == [
        [fnmatch.fnmatchcase(name, p) for name in names] for p in patterns
    ]


def test_url_decode_preserves_malformed_escapes(evaluate):
    texts = random_texts(
        ["a", "+", "%", "%2", "%2F", "%2b", "%25", "%C3%A0", "%FF", "%zz", "à"]
    )
    form_decoded, percent_decoded = evaluate(
        texts, paths.url_decode, lambda t: paths.url_decode(t, False)
    )
    assert form_decoded == list(map(unquote_plus, texts))
    assert percent_decoded == list(map(unquote, texts))


def test_archive_member_sanitization_prevents_path_traversal(evaluate):
    names = random_texts(["a", "b.c", "/", "/", ".", "..", "..."], count=1500)
    contained_paths, rewritten_paths = evaluate(
        names, paths.contained_path, paths.rewritten_path
    )
    for name, contained_path, rewritten_path in zip(
        names, contained_paths, rewritten_paths
    ):
        segments = [segment for segment in name.split("/") if segment not in ("", ".")]
        assert contained_path == (
            None if ".." in segments else "/".join(segments) or None
        )
        sanitized_path = posixpath.normpath(name).replace("..", "").lstrip("/")
        assert rewritten_path == (
            None if sanitized_path in ("", ".") else sanitized_path
        )


def test_extracts_object_key_components(evaluate):
    keys = random_texts(["a", "雲", "😀", "/", ".", ".ZIP", "\n"])
    functions = (
        paths.file_name,
        paths.parent_folder,
        paths.enclosing_folders,
        paths.depth,
    )
    actual = evaluate(keys, *functions, lambda key: paths.has_extension(key, "zip"))
    for key, name, parent, folders, depth, is_zip in zip(keys, *actual):
        assert (parent + name, "/" in name) == (key, False)
        assert folders == [
            "",
            *(key[: end + 1] for end, c in enumerate(key) if c == "/"),
        ]
        assert (depth, is_zip) == (key.count("/"), key.lower().endswith(".zip"))


def test_validates_object_keys(evaluate):
    cases = {
        "": "missing_name",
        "a\0": "nul_character",
        "/a": "absolute_path",
        "../a": "traversal",
        "a/../b": "traversal",
        ".//..a": "traversal",
        "é" * 513: "too_long",
        "é" * 512: None,
        "a/..b": None,
        "v1..2.txt": None,
    }
    assert evaluate(list(cases), paths.key_problem) == list(cases.values())


def test_validates_identifiers(evaluate):
    cases = {
        "imported_data": True,
        "1abc": False,
        "a-b": False,
        "a\n": False,
        "": False,
    }
    cases |= {"a" * 64: True, "a" * 65: False, None: False}
    assert evaluate(list(cases), text.is_identifier) == list(cases.values())
    with pytest.raises(ValueError):
        text.require_identifier("a\n")


def test_parse_json_accepts_only_complete_objects(evaluate):
    valid_json = '{"a": [1, {"b": null}], "c": "x\\"y", "d": {"e": 1.5}}'
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    texts += [
        valid_json + suffix
        for suffix in (" ", "x", "}", ",{}", valid_json, ",null] junk", ',"b":1')
    ]
    texts += ['{"a": {"k": 1, "k": 2}}', '"{}"']
    texts += [
        "{'a': 1}",
        "[{}]",
        "null",
        "7",
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": 1, "a": 1}',
    ]

    def is_json_object(candidate):
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    schemas = (payloads.JSON_OBJECT_TYPE, "struct<c: string>")
    actual = evaluate(
        texts, *(lambda t, s=s: payloads.parse_json(t, s).isNotNull() for s in schemas)
    )
    assert actual == [list(map(is_json_object, texts))] * 2


def test_parse_json_keeps_last_value_for_duplicate_keys(evaluate):
    texts = ['{"a": "first", "a": "last"}', '{"a": {"k": 1, "k": 2}}']
    actual = evaluate(texts, lambda col: payloads.parse_json(col)["a"].cast("string"))
    assert actual == ["last", '{"k":2}']


def test_to_readable_json_matches_json_dumps(evaluate):
    texts = [
        None,
        *random_texts(
            ["\\", "u001F", "\x1f", "\x0b", '"', "\n\b\f", "é😀/\x7f", "\0A"]
        ),
    ]
    expected = [json.dumps({VALUE: value}, ensure_ascii=False) for value in texts]
    assert evaluate(texts, lambda _: payloads.to_readable_json([VALUE])) == expected


def test_field_accessors_respect_json_types(evaluate):
    large_integer = "9" * 25
    cases = {
        "60": (False, None, "60", 60.0),
        "60.0": (False, None, None, 60.0),
        "-6e1": (False, None, None, -60.0),
        large_integer: (False, None, large_integer, 1e25),
        '"60"': (False, "60", None, 60.0),
        '" .5 "': (False, " .5 ", None, 0.5),
        '"NaN"': (False, "NaN", None, None),
        '"1e999"': (False, "1e999", None, None),
        '"1d"': (False, "1d", None, None),
        "true": (False, None, None, None),
        "[6]": (False, None, None, None),
        "null": (True, None, None, None),
    }
    accessors = (
        payloads.is_missing,
        payloads.as_string,
        payloads.integer_text,
        payloads.as_number,
    )
    functions = (lambda t, f=f: f(payloads.parse_json(t)["a"]) for f in accessors)
    actual = evaluate([f'{{"a": {value}}}' for value in cases], *functions)
    assert list(zip(*actual)) == list(cases.values())


def test_invalid_utf8_decodes_to_replacement_characters(evaluate):
    rng = random.Random(3)
    alphabet = b"A\x80\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\x9f\xf4\x90\xff"
    blobs = [bytes(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(2000)]
    assert evaluate(blobs, text.lenient_utf8) == [
        blob.decode(errors="replace") for blob in blobs
    ]


def test_number_text_strips_only_fractional_trailing_zeros(evaluate):
    numbers = list(
        map(Decimal, ["100.000000", "2.500000", "-0.050000", "0.000000", "0.000001"])
    )
    assert evaluate(numbers, text.number_text) == [
        "100",
        "2.5",
        "-0.05",
        "0",
        "0.000001",
    ]


def test_time_functions_use_utc_across_dst_and_before_epoch(evaluate):
    starts = [
        datetime(*day, tzinfo=timezone.utc)
        for day in [(2025, 3, 9), (2024, 11, 3), (1969, 12, 31)]
    ]
    timestamps = [
        start + timedelta(minutes=47 * n, microseconds=n)
        for start in starts
        for n in range(32)
    ]
    actual = evaluate(
        timestamps,
        times.utc_date,
        times.utc_hour,
        lambda t: times.format_iso_timestamp(t, "+00:00", micros=True),
        lambda t: times.period_start(t, 300),
        lambda t: times.from_epoch_seconds(times.to_epoch_seconds(t)),
    )
    for ts, day, hour, iso, period_start, round_tripped in zip(timestamps, *actual):
        assert (day, hour, round_tripped) == (ts.date(), ts.hour, ts)
        assert iso == ts.isoformat(timespec="microseconds")
        assert period_start == ts.replace(
            minute=ts.minute // 5 * 5, second=0, microsecond=0
        )


def test_ipv4_addresses_match_longest_prefix(evaluate):
    networks = ["10.0.0.0/17", "10.0.1.0/24", "203.0.113.7/32"]
    cases = {
        "10.0.1.255": "10.0.1.0/24",
        "010.000.127.001": "10.0.0.0/17",
        "10.0.128.0": None,
        "203.0.113.7": "203.0.113.7/32",
        "10.0.0.256": None,
        "10.0.1": None,
        "10.0.1.1\n": None,
        "::ffff:10.0.1.1": None,
    }
    ip_numbers, matched_networks = evaluate(
        list(cases),
        web.ipv4_number,
        lambda a: web.longest_prefix_match(web.ipv4_number(a), networks),
    )
    assert matched_networks == list(cases.values())
    assert ip_numbers[0] == int(ipaddress.ip_address("10.0.1.255"))


def test_origin_path_rewrites_urls_to_html_files(evaluate):
    actual = evaluate(["/a/", "/b", "/c.css", "/v1.2/d"], web.origin_path)
    assert actual == ["/a/index.html", "/b.html", "/c.css", "/v1.2/d"]
