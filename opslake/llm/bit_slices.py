"""Arithmetic on bit-sliced integers (O'Neil and Quass, 1997; Rinfret et al., 2001).

The first array axis indexes the bits of two's-complement integers, least significant first. The
last axis is a bitmap with one bit per row, so one machine instruction processes 64 rows.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Convert integers to bit slices of minimal signed width. The last axis indexes rows."""
    num_bits = int(np.maximum(values, ~values).max(initial=0)).bit_length() + 1
    return np.stack(
        [to_bitmap((values >> bit & 1).astype(bool)) for bit in range(num_bits)]
    )


def weighted_sums(
    attributes: np.ndarray, weights: np.ndarray, num_bits: int
) -> np.ndarray:
    """Compute a weighted sum of attributes for each row of ``weights``, modulo ``2 ** num_bits``.

    ``attributes`` has axes (bit, attribute, word) and the result has axes (bit, weights row, word).
    Each attribute is multiplied once per distinct weight, and the product is reused across sums.
    """
    sums = np.zeros((num_bits, len(weights), attributes.shape[2]), np.uint64)
    sign_extended = attributes[np.minimum(np.arange(num_bits), len(attributes) - 1)]
    for attribute, attribute_weights in zip(sign_extended.swapaxes(0, 1), weights.T):
        factors, factor_idx = np.unique(attribute_weights, return_inverse=True)
        _add_in_place(
            sums,
            (
                product[factor_idx]
                for product in _multiply_by_factors(attribute, factors)
            ),
        )
    return sums


def top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and row indices of the ``k`` highest-scoring eligible rows for each sum.

    Bits are scanned from the sign bit down. Tied rows whose current bit ranks higher are selected
    if they all fit in the top ``k``; otherwise they become the only remaining candidates. Rows
    still tied at the end have equal values and fill the remaining slots in row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for preferred_bits in (~sums[-1], *sums[:-1][::-1]):
        candidates = tied & preferred_bits
        fits = (_popcounts(selected | candidates) <= k)[:, None]
        selected = np.where(fits, selected | candidates, selected)
        tied = np.where(fits, tied ^ candidates, candidates)
    sum_idx, row_idx = _set_bit_indices(tied)
    in_top_k = (
        np.arange(len(sum_idx)) - np.searchsorted(sum_idx, sum_idx)
        < (k - _popcounts(selected))[sum_idx]
    )
    selected_sum_idx, selected_row_idx = _set_bit_indices(selected)
    return np.concatenate([selected_sum_idx, sum_idx[in_top_k]]), np.concatenate(
        [selected_row_idx, row_idx[in_top_k]]
    )


def decode_values(
    sums: np.ndarray, sum_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the value at each (sum, row) index. Raise ``OverflowError`` if any exceeds 64 bits."""
    bits = (sums[:, sum_idx, row_idx // 64].view(np.int64) >> row_idx % 64) & 1
    if (bits[63:] != bits[-1]).any():
        raise OverflowError("a score does not fit in 64 bits")
    bits = bits[:64]
    bits[-1] *= -1
    return (bits << np.arange(len(bits))[:, None]).sum(axis=0)


def _add_in_place(total: np.ndarray, addend: Iterable[np.ndarray]) -> None:
    """Perform ripple-carry addition in place. Also overwrites the slices of ``addend``."""
    carry = np.zeros_like(total[0])
    half_sum = np.empty_like(total[0])
    for total_slice, addend_slice in zip(total, addend):
        np.bitwise_xor(total_slice, addend_slice, out=half_sum)
        addend_slice &= total_slice
        np.bitwise_xor(half_sum, carry, out=total_slice)
        carry &= half_sum
        carry |= addend_slice


def _multiply_by_factors(attribute: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply an attribute by each factor using shift-and-add."""
    negated = ~attribute
    one = np.zeros_like(attribute)
    one[0] = ~np.uint64(0)
    _add_in_place(negated, one)
    signed = np.where((factors < 0)[:, None], negated[:, None], attribute[:, None])
    magnitudes = np.abs(factors).view(np.uint64)
    products = np.zeros_like(signed)
    for shift in range(min(int(magnitudes.max()).bit_length(), len(attribute))):
        mask = -(magnitudes >> np.uint64(shift) & np.uint64(1))
        _add_in_place(
            products[shift:], (bit_slice & mask[:, None] for bit_slice in signed)
        )
    return products


def _popcounts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)


def _set_bit_indices(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    positions = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little")
    )
    return bitmap_idx[positions // 64], word_idx[positions // 64] * 64 + positions % 64
