"""Tokenize documents and split them into chunks of token ids."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer

from opslake.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from opslake.llm.texts import WordBatch, slices

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_CACHE_SLOTS = 1 << 21
_CACHED_IDS = 10
_WORDS_PER_CALL = 256


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    docs_df: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``. Documents longer than
    ``max_tokens`` are split into chunks of that size, and only the last chunk may be shorter.
    ``ids`` contains little-endian unsigned 32-bit integers.

    Set ``by_word`` if the tokenizer discards whitespace, so that a word's ids do not depend on its
    context. Each worker then caches word encodings, which is many times faster.

    Null or empty text is encoded as just ``end_id``. Every row produces its own chunks, even if its
    id is null or duplicated. Empty input produces no chunks.
    """
    encoder_cls = _WordEncoder if by_word else _TextEncoder
    # The vocabulary has a fixed size, so it is safe to broadcast. The value also lives as long as
    # the worker, so it can cache the encoder.
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = encoder_cls(
                tokenizer_broadcast.value["definition"]
            )
        for batch in (
            input_batch[row_slice]
            for input_batch in batches
            for row_slice in slices(input_batch["text"])
        ):
            ids, counts = tokenizer_broadcast.value["encoder"].encode(batch["text"])
            ids_with_eos = np.insert(ids, np.cumsum(counts), end_id)
            yield _build_chunk_batch(
                batch["doc_id"], ids_with_eos, counts + 1, max_tokens
            )

    return docs_df.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _CHUNK_SCHEMA
    )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, chunk_size: int
) -> pa.RecordBatch:
    chunk_counts = -(-counts // chunk_size)
    doc_indices = parent_indices(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    lengths = np.minimum(counts[doc_indices] - chunk_indices * chunk_size, chunk_size)
    byte_offsets = (4 * lengths_to_offsets(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids.astype("<u4"))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * chunk_size,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(chunk_indices), buffers),
        }
    )


class _TextEncoder:
    """Encodes whole texts."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text."""
        ids_per_text = [self._ids(text or "") for text in texts.to_pylist()]
        return np.concatenate(ids_per_text), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


class _WordEncoder(_TextEncoder):
    """Encodes distinct words, using a fixed-size cache keyed by fingerprint."""

    def __init__(self, definition: str):
        super().__init__(definition)
        # Words never contain a newline, so a newline token can delimit each word's ids.
        self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self._word_end = self._tokenizer.token_to_id("\n")
        id_dtype = np.min_scalar_type(self._tokenizer.get_vocab_size())
        self._cache = np.zeros(
            _CACHE_SLOTS,
            [("print", np.uint64), ("count", np.uint8), ("ids", id_dtype, _CACHED_IDS)],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch(texts)
        dict_encoded = pa.array(words.prints()).dictionary_encode()
        fingerprints = dict_encoded.dictionary.to_numpy()
        dict_indices = dict_encoded.indices.to_numpy()
        word_indices = np.empty(len(fingerprints), np.int64)
        word_indices[dict_indices] = np.arange(len(dict_indices))

        cached = self._cache.take(_slots(fingerprints))
        cache_misses = np.flatnonzero(cached["print"] != fingerprints)
        new_ids, new_counts = self._encode_words(
            words.passages(word_indices[cache_misses], word_indices[cache_misses])
        )
        self._remember(fingerprints[cache_misses], new_ids, new_counts)

        id_buffer = np.concatenate([cached["ids"].ravel(), new_ids])
        starts = np.arange(len(fingerprints)) * _CACHED_IDS
        counts = cached["count"].astype(np.int64)
        starts[cache_misses] = cached["ids"].size + lengths_to_offsets(new_counts)[:-1]
        counts[cache_misses] = new_counts
        counts = counts[dict_indices]
        return id_buffer[concat_ranges(starts[dict_indices], counts)], np.diff(
            lengths_to_offsets(counts)[words.offsets]
        )

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        id_batches = [np.empty(0, np.uint32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            lines = b"\n".join([*words[start : start + _WORDS_PER_CALL], b""])
            id_batches.append(self._ids(lines.decode(errors="replace")))
        ids = np.concatenate(id_batches)
        is_delimiter = ids == self._word_end
        return ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1

    def _remember(
        self, fingerprints: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        is_cacheable = counts <= _CACHED_IDS
        entries = np.zeros(is_cacheable.sum(), self._cache.dtype)
        entries["print"], entries["count"] = (
            fingerprints[is_cacheable],
            counts[is_cacheable],
        )
        entries["ids"][np.arange(_CACHED_IDS) < counts[is_cacheable, None]] = ids[
            np.repeat(is_cacheable, counts)
        ]
        self._cache[_slots(fingerprints[is_cacheable])] = entries


def _slots(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints % np.uint64(_CACHE_SLOTS)).view(np.int64)
