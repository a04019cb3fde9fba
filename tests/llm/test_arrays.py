"""Test the array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from opslake.llm.shingles import shingle_fingerprints
from opslake.llm.texts import WordBatch, slices
from tests.llm.support import split_ascii_words

TEXTS = st.lists(
    st.none() | st.text("abAé\0 \t\n\x0b\x1c\xa0", max_size=40), min_size=1
)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS)
def test_word_batch_splits_on_ascii_whitespace_with_unique_fingerprints(texts):
    batch = WordBatch(pa.array(texts, pa.string()))
    expected = [word.encode() for text in texts for word in split_ascii_words(text)]
    indices = np.arange(len(expected))
    assert batch.passages(indices, indices) == expected
    assert batch.counts.tolist() == [len(split_ascii_words(text)) for text in texts]
    fingerprints = batch.prints().tolist()
    assert (
        len(set(zip(fingerprints, expected)))
        == len(set(fingerprints))
        == len(set(expected))
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 4))
def test_one_fingerprint_per_distinct_shingle(texts, width):
    _, text_indices = shingle_fingerprints(pa.array(texts, pa.string()), width)
    for text_idx, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        assert (text_indices == text_idx).sum() == len(
            {tuple(words[i : i + width]) for i in starts}
        )


def test_slices_cover_batch_in_order():
    texts = pa.array(["x" * 900_000, None, "", "y" * 5_000_000, "z"] * 2)
    chunks = list(slices(texts))
    assert len(chunks) > 2
    assert pa.concat_arrays([texts[chunk] for chunk in chunks]) == texts
