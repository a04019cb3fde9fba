"""Ragged array and 64-bit fingerprint helpers for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive identical rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of True values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def row_fingerprints(*columns: np.ndarray) -> np.ndarray:
    """Return a fingerprint for each row of the given integer columns."""
    hashes = columns[0].astype(np.uint64)
    for column in columns[1:]:
        hashes *= _HASH_MULTIPLIER
        hashes += column.astype(np.uint64, copy=False)
    return splitmix64(hashes)


def window_fingerprints(values: np.ndarray, width: int) -> np.ndarray:
    """Return a fingerprint for each sliding window of ``width`` values."""
    values, num_windows = values.astype(np.uint64, copy=False), max(
        len(values) - width + 1, 0
    )
    return row_fingerprints(
        *(values[shift : shift + num_windows] for shift in range(width))
    )


def span_fingerprints(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a fingerprint for each non-empty ``values[start:end]``, hashed in 8-byte chunks."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, sizes = starts * values.itemsize, (ends - starts) * values.itemsize

    def hash_chunks(
        byte_offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        chunks = (
            uint64_view[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return row_fingerprints(remaining_bytes, chunks)

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    tail_chunk_counts = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, sizes[span_indices] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
