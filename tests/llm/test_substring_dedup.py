"""Test substring deduplication against a brute-force set of previously seen windows."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from opslake.llm import substring_dedup
from opslake.llm.lempel_ziv import find_long_factors
from opslake.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    split_ascii_words,
    to_multiset,
    random_prose,
    table,
    get_preserved_columns,
    with_conflicting_columns,
    words,
)


def brute_force_substring_dedup(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        tokens, removed = split_ascii_words(text), set()
        for start in range(len(tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduped_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        )
        results[doc_id, text] = doc_id, len(tokens), len(removed), deduped_text
    return [results[row] for row in rows]


def outcome(deduped_df):
    """Assert that every removed word has an earlier source and return the results as a multiset."""
    rows = deduped_df.select("doc_id", "text", "deduplicated.*").collect()
    tokens = {row.doc_id: split_ascii_words(row.text) for row in rows}
    for row in rows:
        for start, end, source_id, source in row.factors:
            assert (
                tokens[row.doc_id][start:end]
                == tokens[source_id][source : source + end - start]
            )
            assert (source_id is None, source_id, source) < (
                row.doc_id is None,
                row.doc_id,
                start,
            )
        duplicate_positions = {
            pos for factor in row.factors for pos in range(factor.start, factor.end)
        }
        assert duplicate_positions == {
            pos for span in row.spans for pos in range(*span)
        }
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, row.kept) for row in rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 2), max_size=25), min_size=1), st.integers(1, 5)
)
def test_factors_cover_exactly_the_repeated_windows(passages, width):
    seen, repeated, offset = set(), set(), 0
    for passage in passages:
        for start in range(len(passage) - width + 1):
            window = tuple(passage[start : start + width])
            repeated |= {offset + start} if window in seen else set()
            seen.add(window)
        offset += len(passage)
    tokens = np.array([word for passage in passages for word in passage], np.uint64)
    factors = find_long_factors(tokens, np.array(list(map(len, passages))), width).T
    assert {
        pos for start, end, _ in factors for pos in range(start, end - width + 1)
    } == repeated
    for start, end, source in factors:
        assert (
            source < start
            and (tokens[start:end] == tokens[source : source + end - start]).all()
        )


@pytest.mark.parametrize("width", [3, 20])
def test_matches_brute_force_with_shared_passages_and_skewed_anchors(
    spark, as_if_large, width
):
    rng = Random(width)
    word_pool = words(rng, 1500)
    boilerplate = words(rng, 16)

    def random_passage():
        start = rng.randrange(len(word_pool))
        excerpt = word_pool[start : start + rng.randint(15, 45)]
        return rng.choice(
            [excerpt, boilerplate, boilerplate, words(rng, 3) * 12, words(rng, 9)]
        )

    texts = [[word for _ in range(6) for word in random_passage()] for _ in range(200)]
    ids = rng.sample(range(-300, 300), 220)
    rows = [
        (i, rng.choice([" ", "\n "]).join(t)) for i, t in zip(ids, texts + texts[:20])
    ]
    assert outcome(
        remove_duplicate_substrings(table(spark, rows), width)
    ) == to_multiset(brute_force_substring_dedup(rows, width))


def test_duplicate_spanning_multiple_passages_yields_one_factor(spark):
    tokens = words(Random(2), 900)
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(["x", *tokens[100:800], "y"])),
        (3, " ".join(tokens)),
    ]
    deduped_df = remove_duplicate_substrings(table(spark, rows), window=20)
    assert dict(deduped_df.select("doc_id", "deduplicated.factors").collect()) == {
        1: [],
        2: [(1, 701, 1, 100)],
        3: [(0, 900, 1, 0)],
    }


def test_only_factors_are_removed(spark, monkeypatch):
    original_parse = substring_dedup._parse
    with monkeypatch.context() as patch:
        patch.setattr(
            substring_dedup,
            "_parse",
            lambda block, window: original_parse(block, window)[:0],
        )
        deduped_df = remove_duplicate_substrings(
            table(spark, enumerate([random_prose(Random(3), 90)] * 3)), window=20
        )
    assert [row.deduplicated.n_removed for row in deduped_df.collect()] == [0, 0, 0]


def test_preserves_first_document_with_skewed_duplicate_texts_and_rows(
    spark, as_if_large
):
    text = random_prose(Random(4), 40)
    rows = [(7, text)] * 30 + [(doc_id, text) for doc_id in range(8, 40)]
    assert outcome(remove_duplicate_substrings(table(spark, rows), 20)) == to_multiset(
        brute_force_substring_dedup(rows, 20)
    )


def test_edge_case_rows(spark):
    rng = Random(1)
    text = random_prose(rng, 30)
    long_text = random_prose(rng, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, text),
        (4, text),
        (5, text.upper()),
        (None, text),
        (6, "too short"),
        (7, "too short"),
        (8, f"{long_text} {text} {long_text}"),
        (9, "é " * 5000),
    ]
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(table(spark, rows)), window=20
    ).cache()
    assert outcome(deduped_df) == to_multiset(brute_force_substring_dedup(rows, 20))
    assert get_preserved_columns(deduped_df) == set(CONFLICTING_COLUMNS)
    assert deduped_df.filter("doc_id = 9").first().deduplicated.spans == [(1, 5000)]


def test_breaks_ties_between_texts_with_the_same_id(spark):
    deduped_df = remove_duplicate_substrings(
        table(spark, [(1, "a b c x"), (1, "y a b c")]), window=3
    )
    assert sorted(row.deduplicated.n_removed for row in deduped_df.collect()) == [0, 3]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []
