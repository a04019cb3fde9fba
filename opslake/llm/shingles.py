"""Word shingle sets of texts, represented as 64-bit fingerprints."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from opslake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    struct_array,
    window_fingerprints,
)
from opslake.llm.texts import WordBatch, text_udf

PARITY_WORDS = 16


def shingle_fingerprints(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle fingerprints, and their text indices.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle,
    and a text with no words produces none.
    """
    words = WordBatch(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still fills one shingle.
    offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.prints()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    fingerprints = window_fingerprints(padded, width)[
        concat_ranges(offsets[:-1], counts)
    ]
    text_idx = parent_indices(counts)
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        fingerprints[start:end].sort()
    distinct, _ = runs(text_idx, fingerprints)
    return fingerprints[distinct], text_idx[distinct]


def shingle_set(text: Column | str, width: int) -> Column:
    """Return a struct column with a text's ``shingles`` and their ``parity`` bitmap.

    Each shingle flips one parity bit, so the Hamming distance between two bitmaps is a lower bound
    on the size of the symmetric difference of their sets.
    """

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        fingerprints, text_idx = shingle_fingerprints(texts, width)
        word, bit = np.divmod(
            fingerprints % np.uint64(64 * PARITY_WORDS), np.uint64(64)
        )
        parity = np.zeros(len(texts) * PARITY_WORDS, np.uint64)
        np.bitwise_xor.at(
            parity, text_idx * PARITY_WORDS + word.view(np.int64), np.uint64(1) << bit
        )
        return struct_array(
            shingles=list_array(
                np.bincount(text_idx, minlength=len(texts)), fingerprints.view(np.int64)
            ),
            parity=list_array(np.full(len(texts), PARITY_WORDS), parity.view(np.int64)),
        )

    return text_udf(compute_shingle_sets, "shingles array<long>, parity array<long>")(
        text
    )
