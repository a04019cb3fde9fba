"""Greedy Lempel-Ziv factorization of passages, relative to the preceding reference block."""

from __future__ import annotations

import numpy as np

from opslake.llm.arrays import lengths_to_offsets, concat_ranges, row_fingerprints


def find_long_factors(
    words: np.ndarray, lengths: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the start, end and source offsets of factors with at least ``min_length`` words.

    ``words`` holds concatenated passages of the given ``lengths``, earliest first. A factor can
    reference any earlier position in the block and is extended greedily, word by word. A match may
    start inside one factor and extend past it, so parsing resumes at the first window that crosses
    the factor's end. Every window with an earlier occurrence is therefore covered by some factor.

    Parsing is vectorized across passages, one factor per iteration.
    """
    offsets = lengths_to_offsets(lengths)
    passage_end = np.repeat(offsets[1:], lengths)
    seeds, sources = _index_repeated_windows(words, offsets, min_length)
    cursor, stop = offsets[:-1], offsets[1:]
    factors = [np.empty((3, 0), np.int64)]
    while len(cursor):
        seed_index = np.searchsorted(seeds, cursor)
        has_seed = seeds[seed_index] < stop
        start = seeds[seed_index[has_seed]]
        source = sources[seed_index[has_seed]]
        stop = stop[has_seed]
        max_lengths = np.minimum(stop - start, passage_end[source] - source)
        length = _common_prefix_lengths(words, start, source, max_lengths)
        factors.append(
            np.array([start, start + length, source])[:, length >= min_length]
        )
        cursor = start + np.maximum(length - min_length, 0) + 1
    return np.concatenate(factors, axis=1)


def _index_repeated_windows(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of repeated windows and of their first occurrences.

    Windows are compared by fingerprint. The first array ends with a sentinel.
    """
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    fingerprints = row_fingerprints(*(words[starts + shift] for shift in range(width)))
    _, first_indices, inverse = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    sources = starts[first_indices[inverse]]
    return np.append(starts[sources < starts], len(words)), sources[sources < starts]


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in words for each offset pair, capped at ``max_lengths``."""
    lengths = np.zeros_like(max_lengths)
    active = np.arange(len(max_lengths))
    step = 0
    while len(active):
        active = active[max_lengths[active] > step]
        active = active[words[left[active] + step] == words[right[active] + step]]
        step += 1
        lengths[active] = step
    return lengths
