"""Represent text batches as flat arrays of words or characters. Nulls are treated as empty text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from opslake.llm.arrays import lengths_to_offsets, runs, span_fingerprints, true_spans

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Flat arrays use tens of bytes per character, so limit how much text a task processes at once.
_SLICE_BYTES = 2 << 20


def slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of roughly 2 MB each, without splitting individual texts."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, length in zip(*runs(np.cumsum(sizes) // _SLICE_BYTES)):
        yield slice(int(start), int(start + length))


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to row slices sized by the first (text) column."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, return_type)


class WordBatch:
    """A batch of texts split into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        encoded = _to_bytes(texts)
        self.data = b" ".join(encoded)
        byte_values = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends = true_spans(
            (byte_values != 0x20) & (byte_values - np.uint8(0x09) > 4)
        )
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        self.counts = np.diff(self.offsets)

    def prints(self) -> np.ndarray:
        """Return the fingerprint of each word."""
        return span_fingerprints(
            np.frombuffer(self.data, np.uint8), self.starts, self.ends
        )

    def passages(self, first_words: np.ndarray, last_words: np.ndarray) -> list[bytes]:
        """Return the bytes spanned by each pair of first and last word indices, inclusive."""
        spans = zip(self.starts[first_words].tolist(), self.ends[last_words].tolist())
        return [self.data[start:end] for start, end in spans]


def lowercase_code_points(
    texts: pa.Array, predicate: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's lowercased code points and the start offset of each text.

    Characters that fail ``predicate`` map to 0, and every text is delimited by 0 on both sides.
    """
    decoded = [text.decode(errors="replace") for text in _to_bytes(texts)]
    code_points = np.frombuffer(
        " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    counts = np.bincount(code_points)
    lowercase_lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if predicate(chr(code_point)):
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    return (
        lowercase_lookup[code_points],
        lengths_to_offsets([len(text) + 1 for text in decoded]) + 1,
    )


def _to_bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
