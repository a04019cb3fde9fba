"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col

from opslake.llm import expressions, pii
from tests.llm.support import random_prose, table, with_conflicting_columns


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(pii.synthetic_examples(spark))


def collect_redacted_texts(docs_df, model):
    text_col = col("text")
    return [
        row[0]
        for row in docs_df.select(
            pii.redact(text_col, pii.personal_spans(text_col, model))
        ).collect()
    ]


def test_rule_based_spans_match_reference_patterns(spark, model):
    rng = Random(1)
    parts = [*"@.-+ (😀x_1\n", "a@b.c", "+1 ", "00", "255", "256", "1.2.3.4"]
    parts += ["4111111111111111", "555 0100 12"]
    rows = [
        (i, "".join(rng.choices(parts, k=rng.choice([12, 12, 1500]))))
        for i in range(90)
    ]
    actual = (
        table(spark, rows)
        .select("text", pii.personal_spans(col("text"), model))
        .collect()
    )
    seen_kinds = set()
    for text, spans in actual:
        expected = [
            (match.start(), match.end(), kind)
            for kind, pattern, is_valid in REFERENCE_PATTERNS
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [span[:3] for span in spans if span.certain] == sorted(
            expected, key=lambda s: s[0]
        )
        seen_kinds |= {kind for *_, kind in expected}
    assert len(seen_kinds) == 4


def test_exclusive_scan_computes_prefix_sums_across_block_levels(spark, monkeypatch):
    monkeypatch.setattr(expressions, "_FOLD_BLOCK", 3)
    arrays = [
        Random(size).choices(range(9), k=size) for size in (0, 1, 3, 4, 9, 10, 27, 100)
    ]
    prefix_sums = expressions.exclusive_scan(col("values"), lambda acc, x: acc + x)
    rows = (
        table(spark, zip(arrays), "values array<int>")
        .select("values", prefix_sums)
        .collect()
    )
    assert all(actual == [0, *accumulate(values)][:-1] for values, actual in rows)


def test_high_precision_and_recall_on_held_out_examples(spark, model):
    examples_df = pii.synthetic_examples(spark, count=1000, seed=99)
    rows = examples_df.select("spans", pii.personal_spans(col("text"), model)).collect()
    true_spans = {(i, *span[:2]) for i, (spans, _) in enumerate(rows) for span in spans}
    detected_spans = {
        (i, *span[:2]): span.certain
        for i, (_, spans) in enumerate(rows)
        for span in spans
    }
    model_spans = {
        span for span, is_certain in detected_spans.items() if not is_certain
    }
    assert len(true_spans & set(detected_spans)) > 0.97 * len(true_spans)
    assert len(true_spans & model_spans) > 0.97 * len(model_spans)


def test_redaction_depends_on_context(spark, model):
    digest = "3f786850e387550fdab836ed7e6dc881de23001b"
    non_pii_texts = [
        f"see commit {digest}",
        "invoice 2125550142",
        "was 9807915762804490 then",
        "version 2.0",
    ]
    cases = {
        f'😀 token = "{digest}" é': '😀 token = "[SECRET]" é',
        "call me on 2125550142.": "call me on [PHONE].",
        "born on 1980-02-17, released 1999-03-21": "born on [BIRTH_DATE], released 1999-03-21",
        "ann [at] example [dot] org or a.b@example.org": "[EMAIL] or [EMAIL]",
        "+1 (212) 555-0142 4111111111111111": "[PHONE] [CARD]",
        "x@10.1.2.3 +1 (212) 555-0142": "[EMAIL] [PHONE]",
        **{text: text for text in [*non_pii_texts, "", None]},
    }
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in cases] * 2)
    )
    assert collect_redacted_texts(docs_df, model) == list(cases.values()) * 2


def test_redacts_long_texts_without_stack_overflow_or_quadratic_time(spark, model):
    filler = random_prose(Random(2), 100_000)
    pathological_texts = [
        "1 " * 100_000,
        "a" * 300_000 + " @",
        "1." * 50_000 + "1" * 100_000,
    ]
    texts = [
        f"{filler} a@b.example {filler}",
        "é a@b.example " * 5000,
        *pathological_texts[:2],
    ]
    expected = [
        f"{filler} [EMAIL] {filler}",
        "é [EMAIL] " * 5000,
        *pathological_texts[:2],
    ]
    assert (
        collect_redacted_texts(
            table(spark, enumerate(texts + pathological_texts[2:])), model
        )[:4]
        == expected
    )


def test_empty_tables(spark, model):
    assert collect_redacted_texts(table(spark, []), model) == []
    untrained_model = pii.fit_pii_model(pii.synthetic_examples(spark, count=0))
    docs_df = table(spark, [(1, "a@b.example, phone 2125550142")])
    assert collect_redacted_texts(docs_df, untrained_model) == [
        "[EMAIL], phone 2125550142"
    ]
