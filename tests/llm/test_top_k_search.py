"""Test bit-sliced top-k search against brute-force integer dot products."""

import math
from random import Random

import numpy as np
import pytest

from opslake.llm import bit_slices
from opslake.llm.top_k_search import build_index, quantise, search
from tests.llm.support import to_multiset, table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(64 * x) for x in embedding] for vec_id, embedding in rows
    }
    for query_id, query in vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def search_top_k(embeddings_df, k):
    vectors_df = quantise(embeddings_df)
    return to_multiset(
        search(
            build_index(vectors_df, block_rows=70), vectors_df, k, block_queries=90
        ).collect()
    )


@pytest.mark.parametrize("largest", [1, 40, 10**8])
def test_weighted_sums_equal_the_matrix_product(largest):
    rng = np.random.default_rng(largest)
    rows, weights = (
        rng.integers(-largest, largest + 1, (count, 6)) for count in (130, 9)
    )
    expected = weights @ rows.T
    bit_width = int(np.abs(expected).max()).bit_length() + 1
    sums = bit_slices.weighted_sums(
        bit_slices.to_bit_slices(rows.T), weights, bit_width
    )
    query_indices, row_indices = np.indices(expected.shape).reshape(2, -1)
    assert (
        bit_slices.decode_values(sums, query_indices, row_indices) == expected.ravel()
    ).all()


def test_breaks_ties_across_blocks_by_smallest_id(spark):
    rng = Random(1)
    vectors = [[rng.uniform(-0.05, 0.05) for _ in range(5)] for _ in range(200)]
    rows = list(zip(rng.sample(range(-500, 500), 300), vectors + vectors[:1] * 100))
    assert search_top_k(table(spark, rows, SCHEMA), 7) == to_multiset(
        brute_force_top_k(rows, 7)
    )


def test_edge_case_rows_with_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [0.5, -2.0]),
        (2, [-1000.0]),
        (3, []),
        (4, [0.0, 0.0]),
        (5, [0.25] * 300),
    ]
    excluded_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
        (1, [0.5, -2.0]),
        (2, [-2000.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, valid_rows + excluded_rows, SCHEMA)
    )
    assert search_top_k(embeddings_df, 20) == to_multiset(
        brute_force_top_k(valid_rows, 20)
    )


def test_scores_are_exact_up_to_64_bits_and_overflow_raises(spark):
    rows = [(1, [2.0**40, 0.0]), (2, [0.0, 2.0**40]), (3, [-2048.0, 2047.0])]
    assert search_top_k(table(spark, rows, SCHEMA), 2) == to_multiset(
        brute_force_top_k(rows, 2)
    )
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        search_top_k(table(spark, [*rows, (4, [2048.0, 0.0])], SCHEMA), 2)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_returns_no_matches(spark, rows):
    assert not search_top_k(table(spark, rows, SCHEMA), 3)
