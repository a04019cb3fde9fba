"""Test that the q-gram filter has no false negatives compared with brute-force edit distance."""

from random import Random

import pyarrow as pa
import pytest

from opslake.llm import qgram_index
from opslake.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_benchmark_matches,
    skipped_items,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    random_prose,
    table,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != passage_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def add_typos(rng, text, num_edits):
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x"])
    return "".join(chars)


@pytest.mark.parametrize("max_hits", [50, 10**6])
def test_index_matches_brute_force_edit_distance(monkeypatch, max_hits):
    monkeypatch.setattr(qgram_index, "_MAX_HITS", max_hits)
    rng = Random(1)

    def random_string(length):
        return "".join(rng.choices("abc", k=length))

    passages = [random_string(length) for length in (12, 25, 40, 60)] + ["ab" * 15]
    texts = [
        random_string(rng.choice([0, 20]))
        + add_typos(rng, rng.choice(passages), rng.randint(0, 9))
        + random_string(rng.choice([0, 20]))
        for _ in range(150)
    ]
    index = qgram_index.QGramIndex(passages, q=5, error_rate=0.12)
    expected = {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, text)) <= index.budgets[passage_idx]
    }
    matches = sorted(index.find(pa.array(texts)).T.tolist(), key=lambda row: -row[-1])
    assert 40 < len(expected) < 140
    assert {
        (text_idx, passage_idx): edits for text_idx, passage_idx, _, _, edits in matches
    } == expected


@pytest.mark.parametrize("period", ["0", "abc"])
def test_search_cost_scales_linearly_on_periodic_text(monkeypatch, period):
    original_agreeing = qgram_index.QGramIndex._agreeing
    original_seeds = qgram_index.QGramIndex._seeds
    step_counts = []

    def spy_agreeing(*args):
        counts = original_agreeing(*args)
        step_counts.append(counts.sum())
        return counts

    def spy_seeds(index, positions, diagonals):
        step_counts.append(len(positions))
        return original_seeds(index, positions, diagonals)

    def measure_cost(item_periods, text_periods):
        step_counts.clear()
        matches = (
            MatchRule()
            .index([period * item_periods])
            .find(pa.array([period * text_periods]))
        )
        assert (matches[2].min(), matches[3].max()) == (0, len(period) * text_periods)
        return sum(step_counts)

    monkeypatch.setattr(qgram_index.QGramIndex, "_agreeing", spy_agreeing)
    monkeypatch.setattr(qgram_index.QGramIndex, "_seeds", spy_seeds)
    assert measure_cost(4000, 16_000) < 4.5 * measure_cost(1000, 4000)


def test_long_quote_with_periodic_section_yields_single_match(spark):
    rng = Random(5)
    item = f"{random_prose(rng, 300)} {'na ' * 500}{random_prose(rng, 300)}"
    docs_df = table(
        spark, [(1, f"12345 {item} 67890"), (2, "na " * 40), (3, "na " * 20)]
    )
    matches_df = find_benchmark_matches(
        docs_df, table(spark, [(9, item)], ITEMS_SCHEMA)
    )
    assert dict(matches_df.select("doc_id", "matches").collect()) == {
        1: [(6, 6 + len(item), 9, 0)],
        2: [(0, 119, 9, 0)],
        3: [],
    }


def test_finds_edited_reformatted_and_partial_items_across_blocks(spark):
    rng = Random(2)
    items = [(item_id, random_prose(rng, 50)) for item_id in range(6)]
    texts = dict(items)
    rows = [
        (0, f"Ünïcode 😀, first. {texts[0]}! And more."),
        (1, f"{random_prose(rng, 40)} {add_typos(rng, texts[1], 15)}"),
        (2, texts[2].upper().replace(" ", ",\n  ")),
        (3, f"{random_prose(rng, 20)} {texts[3][40:200]} {random_prose(rng, 20)}"),
        (4, f"{random_prose(rng, 400_000)} {texts[4]}"),
        (10, random_prose(rng, 300) + " " + texts[5][:60]),
        (11, texts[5][60:120] + " " + random_prose(rng, 300)),
    ]
    rule = MatchRule(block_passages=20)
    matches_df = find_benchmark_matches(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), rule
    )
    matches = dict(matches_df.select("doc_id", "matches").collect())
    for doc_id, _ in rows:
        assert {match.item_id for match in matches[doc_id]} == {doc_id} - {10, 11}
    clean_df = drop_contaminated(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), rule
    )
    assert " Exchange" not in get_physical_plan(
        clean_df
    ) and "FileScan" not in get_physical_plan(clean_df)
    assert to_multiset(clean_df.collect()) == to_multiset(rows[-2:])
    single_block_df = drop_contaminated(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    assert "Exchange" not in get_physical_plan(single_block_df)
    (match,) = matches[0]
    assert (rows[0][1][match.start : match.end], match.edits) == (texts[0], 0)


def test_finds_partial_quotes_at_every_offset(spark):
    # The benchmark item and the documents that quote it are synthetic.
    item = random_prose(Random(5), 60)
    quotes = [
        item[i : i + size] for size in (80, 125) for i in range(len(item) - size + 1)
    ]
    rows = [
        (doc_id, f"0123456789{quote}9876543210") for doc_id, quote in enumerate(quotes)
    ]
    docs_df = table(spark, rows)
    benchmark_df = table(spark, [(7, item)], ITEMS_SCHEMA)
    actual = {
        row.doc_id: [
            (row.text[match.start : match.end], match.edits) for match in row.matches
        ]
        for row in find_benchmark_matches(docs_df, benchmark_df).collect()
    }
    assert actual == {
        doc_id: [(quote.strip(), 0)] for doc_id, quote in enumerate(quotes)
    }
    assert drop_contaminated(docs_df, benchmark_df).collect() == []


@pytest.mark.parametrize("max_hits", [50, 10**6])
def test_substring_search_matches_brute_force_edit_distance(monkeypatch, max_hits):
    monkeypatch.setattr(qgram_index, "_MAX_HITS", max_hits)
    rng = Random(max_hits)
    rule = MatchRule(
        quote_chars=20, passage_chars=25, error_rate=0.12, q=5, min_chars=10
    )
    # Generate synthetic items, then inject typos into excerpts of them.
    items = ["".join(rng.choices("abc", k=size)) for size in (14, 22, 45)] + ["ab" * 15]
    excerpts = [item[rng.randrange(len(item) // 3) :][:28] for item in items * 20]
    texts = [add_typos(rng, excerpt, rng.randint(0, 6)) for excerpt in excerpts]

    def get_distances_within_budget(item, text):
        sizes = range(min(len(item), rule.quote_chars), rule.passage_chars + 1)
        substrings = {
            item[i : i + size] for size in sizes for i in range(len(item) - size + 1)
        }
        distances = {
            substring: min_edit_distance(substring, text) for substring in substrings
        }
        return [
            distance
            for substring, distance in distances.items()
            if distance <= len(substring) * rule.error_rate
        ]

    expected = {
        (text_idx, item_idx): min(distances)
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (distances := get_distances_within_budget(item, text))
    }
    matches = sorted(
        rule.index(items).find(pa.array(texts)).T.tolist(), key=lambda row: -row[-1]
    )
    assert 0 < len(expected) < len(texts)
    assert {
        (text_idx, item_idx): edits for text_idx, item_idx, _, _, edits in matches
    } == expected


@pytest.mark.parametrize("size, edits", [(100, 15), (100, 29), (38, 3)])
def test_error_rate_allows_exact_edit_budget(size, edits):
    item = "".join(Random(7).choices("abcdefghij", k=size))

    def substitute_chars(count):
        positions = {(2 * i + 1) * size // (2 * count) for i in range(count)}
        return "".join(
            "x" if pos in positions else char for pos, char in enumerate(item)
        )

    index = MatchRule(error_rate=edits / size, quote_chars=100).index([item])
    text_indices, *_, distances = index.find(
        pa.array([substitute_chars(edits), substitute_chars(edits + 1)])
    )
    assert set(text_indices) == {0} and distances.min() == edits


def test_short_items_are_reported_as_skipped_or_matched_in_full(spark, caplog):
    question = "What is the capital of Peru?"
    benchmark_df = table(
        spark, [(1, question), (2, None), (3, question * 2)], ITEMS_SCHEMA
    )
    docs_df = table(spark, [(1, f"Quiz: {question}"), (2, "What is the capital")])
    assert to_multiset(skipped_items(benchmark_df).collect()) == to_multiset(
        [(1, question), (2, None)]
    )
    assert (
        drop_contaminated(docs_df, benchmark_df).count() == 2
        and "2 benchmark items" in caplog.text
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, MatchRule(min_chars=5))
    assert [row.doc_id for row in clean_df.collect()] == [2]


def test_chunking_oversized_item_preserves_every_passage():
    item = random_prose(Random(6), 150)
    chunks = MatchRule(block_passages=2).pieces(item)
    assert len(chunks) > 2 and {len(chunk) for chunk in chunks} == {200}
    for start in range(len(item) - 99):
        assert any(item[start : start + 100] in chunk for chunk in chunks)


def test_handles_nulls_duplicates_and_conflicting_columns_in_both_inputs(
    spark, as_if_large
):
    item = random_prose(Random(3), 12)
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "too short")]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (None, "?!"),
        (4, "clean"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, clean_rows + [(4, item), (None, item)] + [(5, item)] * 20)
    )
    clean_df = drop_contaminated(
        docs_df, with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    )
    assert to_multiset(clean_df.select("doc_id", "text").collect()) == to_multiset(
        clean_rows
    )
    assert clean_df.columns == docs_df.columns and get_preserved_columns(
        clean_df
    ) == set(CONFLICTING_COLUMNS)


def test_handles_empty_inputs(spark):
    rows = [(1, random_prose(Random(4), 30))]
    assert to_multiset(
        drop_contaminated(table(spark, rows), table(spark, [], ITEMS_SCHEMA)).collect()
    ) == to_multiset(rows)
    assert (
        drop_contaminated(table(spark, []), table(spark, rows, ITEMS_SCHEMA)).collect()
        == []
    )
