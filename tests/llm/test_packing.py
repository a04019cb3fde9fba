"""Tests that chunks preserve token IDs and bin completion minimizes the number of sequences."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from opslake.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from opslake.llm.packing import assemble_sequences, pack_chunks
from opslake.llm.tokens import tokenize_into_chunks, get_tokenizer_path
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    random_prose,
    table,
    get_preserved_columns,
    with_conflicting_columns,
)


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count, using a bitmask DP of (bin count, last bin fill) per subset."""
    best = {0: (0, capacity)}
    for subset in range(1, 1 << len(lengths)):
        candidates = []
        for i, length in enumerate(lengths):
            if subset >> i & 1:
                num_bins, fill = best[subset ^ 1 << i]
                candidates.append(
                    (num_bins, fill + length)
                    if fill + length <= capacity
                    else (num_bins + 1, length)
                )
        best[subset] = min(candidates)
    return best[(1 << len(lengths)) - 1][0]


def test_packs_small_inputs_optimally():
    rng, num_improved = Random(1), 0
    for _ in range(600):
        low, high = rng.choice([(1, 30), (5, 14), (6, 17)])
        lengths = [rng.randint(low, high) for _ in range(rng.randint(0, 10))]
        bins = pack_bins(lengths, 30, max_steps=10**6)
        assert sorted(length for bin_items in bins for length in bin_items) == sorted(
            lengths
        )
        assert all(sum(bin_items) <= 30 for bin_items in bins)
        assert lower_bound(lengths, 30) <= len(bins) == optimal_bin_count(lengths, 30)
        num_improved += len(bins) < len(best_fit_decreasing(lengths, 30))
    assert num_improved > 5


def test_zero_max_steps_returns_initial_solution():
    lengths = [5, 4, 4, 3, 2, 2]
    assert len(pack_bins(lengths, 10, max_steps=0)) == 3
    assert len(pack_bins(lengths, 10, max_steps=100)) == 2


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_packed_sequences_preserve_all_token_ids(spark, name, by_word):
    rng = Random(2)
    path = get_tokenizer_path(f"{name}.json")
    edge_case_text = "It's ΟΔΟΣ é ́a\xa0b\x1c 1234 a<|endoftext|>b   😀 " + "x" * 500
    rows = [(doc_id, random_prose(rng, rng.randint(1, 90))) for doc_id in range(150)]
    rows += [
        (200, None),
        (201, ""),
        (202, edge_case_text),
        (202, edge_case_text),
        (None, "a"),
        (203, random_prose(rng, 30_000)),
    ]
    tokenizer, expected = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, tuple(token_ids[start : start + 64]))
            for start in range(0, len(token_ids), 64)
        ]

    chunks_df = tokenize_into_chunks(
        with_conflicting_columns(table(spark, rows)), path, 64, 0, by_word
    )
    packed_df = pack_chunks(chunks_df, 64, block_pieces=400).cache()
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual, sequence_lengths = [], defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        token_ids = ids_by_sequence[row.sequence_id][
            row.offset : row.offset + row.length
        ]
        actual.append((row.doc_id, row.piece, row.start, tuple(token_ids)))
    assert to_multiset(actual) == to_multiset(expected)
    assert max(sequence_lengths.values()) == 64
    assert len(sequence_lengths) <= 1.01 * lower_bound(
        [len(token_ids) for *_, token_ids in expected], 64
    )


def test_distributes_duplicates_across_blocks_and_leaves_invalid_lengths_unassigned(
    spark,
):
    rows = [(5,)] * 400 + [(None,), (0,), (11,)]
    packed_df = pack_chunks(
        with_conflicting_columns(table(spark, rows, "length int")), 10, 100
    ).cache()
    assignments = packed_df.select("length", "sequence_id").collect()
    assert {length for length, sequence_id in assignments if sequence_id is None} == {
        None,
        0,
        11,
    }
    assert (
        len({sequence_id >> 32 for length, sequence_id in assignments if length == 5})
        > 2
    )
    assert get_preserved_columns(packed_df) == set(CONFLICTING_COLUMNS) - {
        "sequence_id",
        "offset",
    }


def test_rows_in_identical_partitions_get_unique_assignments(spark):
    chunks_df = spark.range(120, numPartitions=4).selectExpr("5 as length")
    assignments = pack_chunks(chunks_df, 10).select("sequence_id", "offset").collect()
    assert len(assignments) == len(set(assignments)) == 120
    assert len({sequence_id for sequence_id, _ in assignments}) == 60


def test_empty_input_returns_no_chunks(spark):
    chunks_df = tokenize_into_chunks(
        table(spark, []), get_tokenizer_path("word_bpe_49k.json"), 8, 0
    )
    assert pack_chunks(chunks_df, 8).collect() == []
