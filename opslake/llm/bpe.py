"""Encodes text to BPE token ids with a compiled tokenization automaton, and decodes ids to text.

The merges are compiled once and broadcast; their size scales with the vocabulary. Rows are encoded
within their partitions, so there is no shuffle. The ``tokenizers`` library only runs the
normalisation and pre-tokenization steps.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from opslake.functions.text import lenient_utf8
from opslake.llm.arrays import list_array, lengths_to_offsets, concat_ranges, runs
from opslake.llm.texts import slices
from opslake.llm.token_automaton import TokenAutomaton

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_TIKTOKEN_SUFFIX = ".tiktoken"
_REMEMBERED_WORDS, _REMEMBERED_CHARS = 600_000, 32
_IDS_PER_SLICE = 1 << 20
# Lookup table of the bytes that can end a UTF-8 encoded whitespace character.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)


class Vocabulary:
    """A byte-level BPE vocabulary, compiled for encoding.

    For ``tokenizers`` JSON files, truncation, padding and the post-processor are ignored. A
    ``.tiktoken`` file contains only ranks, so it uses the standard ``tokenizers`` byte-level
    pre-tokenizer. Options that the automaton cannot support, such as dropout, raise
    ``ValueError``.
    """

    def __init__(self, path: str):
        content = Path(path).read_text("utf-8")
        definition = json.loads(
            _definition_from_ranks(content)
            if Path(path).suffix == _TIKTOKEN_SUFFIX
            else content
        )
        _require_supported(definition)
        model = definition["model"]
        char_to_byte = _char_to_byte_map()
        token_to_id = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | added_tokens).items()
        }

        # Each added token is a single-symbol word, using a placeholder outside the byte alphabet.
        self._stand_ins = {
            token: chr(code_point) for code_point, token in enumerate(added_tokens, 512)
        }
        self._inner, self._final = np.zeros((2, 512 + len(added_tokens)), np.int64)
        for char in char_to_byte:
            self._inner[ord(char)] = token_to_id[char]
            self._final[ord(char)] = token_to_id[char + suffix]
        self._final[512:] = list(added_tokens.values())

        alphabet = {
            token_to_id[c + end] for c in char_to_byte for end in ("", suffix)
        } | {*added_tokens.values()}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        self.automaton = TokenAutomaton(max(id_to_token) + 1, sorted(alphabet), merges)
        self._splitter = json.dumps(
            definition | {"model": model | {"vocab": {}, "merges": []}}
        )

        def token_to_bytes(token: str) -> bytes:
            is_literal = token in added_tokens or not definition["decoder"]
            return token.encode() if is_literal else bytes(map(char_to_byte.get, token))

        self.labels = [
            token_to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]
        self.separator = b"" if definition["decoder"] else b" "
        self.space_starts_word = _has_standard_pretokenizer(
            definition
        ) and " " not in "".join(added_tokens)

    def word_splitter(self) -> Callable[[str], list[str]]:
        """Return a function that splits text into normalised words with one character per byte."""
        tokenizer = Tokenizer.from_str(self._splitter)
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self._stand_ins, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        def split_words(text: str) -> list[str]:
            words = []
            for part in filter(None, split_on_added_tokens(text)):
                if part in self._stand_ins:
                    words.append(self._stand_ins[part])
                else:
                    words += [word for word, _span in pre_tokenise(normalise(part))]
            return words

        return split_words

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words from ``word_splitter``, returning token ids and the token count per word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._inner[code_points]
        word_ends = np.cumsum(lengths) - 1
        symbols[word_ends] = self._final[code_points[word_ends]]
        return self.automaton.encode(symbols, lengths)


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, output_col: str = "ids"
) -> DataFrame:
    """Replace ``text`` with ``output_col``, an array of token ids for the full text.

    The ids match ``tokenizers`` with no special tokens added; a special token that appears in the
    text is encoded as its id. Null or empty text produces an empty array. Runtime is linear in text
    length, even for a single long word. Rows are encoded independently, so duplicates are preserved
    and empty input gives empty output. Other columns pass through unchanged.
    """
    # Broadcast values last for the worker's lifetime, so the encoder's word cache does too.
    state_bc = docs_df.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def encode(texts: pa.Array) -> Iterator[pa.Array]:
        if "encoder" not in state_bc.value:
            state_bc.value["encoder"] = _Encoder(state_bc.value["vocabulary"])
        return (
            state_bc.value["encoder"].encode(texts[row_slice])
            for row_slice in slices(texts)
        )

    text = make_valid_utf8(coalesce("text", lit("")))
    return _convert_column(docs_df, "text", text, encode, output_col, "array<int>")


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, output_col: str = "text"
) -> DataFrame:
    """Replace the ``ids`` array with ``output_col``, the text formed by joining the token labels.

    Special tokens are kept. With a byte-level decoder, this restores the encoded text, using U+FFFD
    for incomplete characters. Without a decoder, the token strings are joined with spaces. Null and
    unknown ids are skipped, and a null or empty array decodes to an empty string. Rows and other
    columns are preserved as in ``encode_texts``.
    """
    separator = pa.scalar(vocabulary.separator)
    labels_bc = df.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary.labels, pa.binary())
    )

    def decode(id_lists: pa.Array) -> Iterator[pa.Array]:
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        for start, length in zip(*runs(np.cumsum(counts) // _IDS_PER_SLICE)):
            ids = id_lists[start : start + length].flatten().fill_null(-1).to_numpy()
            labels = labels_bc.value.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(labels_bc.value)))
            )
            valid_offsets = lengths_to_offsets(
                labels.is_valid().to_numpy(zero_copy_only=False)
            )
            valid_counts = np.diff(
                valid_offsets[lengths_to_offsets(counts[start : start + length])]
            )
            yield pc.binary_join(
                list_array(valid_counts, labels.drop_null()), separator
            )

    decoded_df = _convert_column(df, "ids", col("ids"), decode, output_col, "binary")
    return decoded_df.withColumn(output_col, lenient_utf8(col(output_col)))


class _Encoder:
    """Encodes the distinct segments in a batch of texts, with a bounded cache of short segments.

    Words never cross segment boundaries. If the vocabulary drops whitespace, segments are split on
    whitespace. If a space starts a word, it also starts a segment. Otherwise each text is a single
    segment.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._words_of = vocabulary.word_splitter()
        self._drops_space = self._words_of("a b\t\n\v\f\r. .") == ["a", "b", ".", "."]
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if self._drops_space:
            segments = pc.ascii_split_whitespace(texts)
        elif self._vocabulary.space_starts_word:
            segments = _split_before_spaces(texts)
        else:
            segments = list_array(np.ones(len(texts), int), texts)
        dict_encoded = segments.flatten().dictionary_encode()
        packed = self._packed(dict_encoded.dictionary.to_pylist())
        indices = dict_encoded.indices.to_numpy()
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        counts = sizes[indices]
        ids = np.frombuffer(b"".join(packed), np.int32)[
            concat_ranges(lengths_to_offsets(sizes)[indices], counts)
        ]
        return list_array(
            np.diff(lengths_to_offsets(counts)[segments.offsets.to_numpy()]), ids
        )

    def _packed(self, segments: list[str]) -> list[bytes]:
        """Return each segment's token ids as packed int32 bytes."""
        packed = list(map(self._remembered.get, segments))
        cache_misses = [idx for idx, ids in enumerate(packed) if ids is None]
        words = [self._words_of(segments[idx]) for idx in cache_misses]
        ids, counts = self._vocabulary.encode_words(list(chain.from_iterable(words)))
        byte_offsets = (
            4
            * lengths_to_offsets(counts)[
                lengths_to_offsets(np.fromiter(map(len, words), np.int64))
            ]
        )
        data = ids.astype(np.int32).tobytes()
        if len(self._remembered) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            for _ in range(len(self._remembered) - _REMEMBERED_WORDS // 2):
                self._remembered.popitem()
        for idx, (start, end) in zip(cache_misses, pairwise(byte_offsets.tolist())):
            packed[idx] = data[start:end]
            if len(segments[idx]) <= _REMEMBERED_CHARS:
                self._remembered[segments[idx]] = packed[idx]
        return packed


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text before spaces that are known not to follow other whitespace."""
    texts = texts.cast(pa.large_string())
    _validity, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    split_points = np.flatnonzero(
        (values[1:] == 0x20) & ~_IS_WHITESPACE_LAST_BYTE[values[:-1]]
    )
    starts = np.union1d(bounds, bounds[0] + 1 + split_points)
    segments = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), data
    )
    return list_array(np.diff(np.searchsorted(starts, bounds)), segments)


def _convert_column(
    df: DataFrame,
    input_col: str,
    input_expr: Column,
    convert: Callable[[pa.Array], Iterator[pa.Array]],
    output_col: str,
    output_type: str,
) -> DataFrame:
    """Replace ``input_col`` with ``output_col`` by converting ``input_expr`` one slice at a time."""
    passthrough_df = df.drop(input_col, output_col)
    temp_names = [f"kept_{i}" for i in range(len(passthrough_df.columns))]
    row_struct = struct("*")
    input_df = df.select(
        *(row_struct[name] for name in passthrough_df.columns), input_expr
    ).toDF(*temp_names, "value")

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for converted in convert(batch["value"]):
                yield batch.slice(offset, len(converted)).set_column(
                    len(temp_names), "value", converted
                )
                offset += len(converted)

    fields = (
        input_df.schema.fields[:-1] + StructType.fromDDL(f"value {output_type}").fields
    )
    return input_df.mapInArrow(convert_batches, StructType(fields)).toDF(
        *passthrough_df.columns, output_col
    )


def _char_to_byte_map() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onwards."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    non_visible = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(n): b for n, b in enumerate(non_visible, 256)
    }


def _definition_from_ranks(content: str) -> str:
    """Build a tokenizer JSON definition from lines containing a base64 token and its rank.

    Each token's merge is the pair of parts left after applying all lower-ranked merges to it.
    """
    byte_to_char = {byte: char for char, byte in _char_to_byte_map().items()}
    ranks = {
        "".join(map(byte_to_char.get, b64decode(token))): int(rank)
        for token, rank in map(str.split, filter(None, content.splitlines()))
    }

    def recover_merge(token: str) -> tuple[str, ...]:
        parts, token_rank = list(token), ranks[token]
        while len(parts) > 2:
            rank, idx = min(
                (ranks.get(a + b, token_rank), idx)
                for idx, (a, b) in enumerate(pairwise(parts))
            )
            if rank >= token_rank:
                raise ValueError(f"token {token_rank} is not made of two earlier ones")
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return tuple(parts)

    merges = [
        recover_merge(token) for token in sorted(ranks, key=ranks.get) if len(token) > 1
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def _has_standard_pretokenizer(definition: dict) -> bool:
    """Return whether only the byte-level regex is applied, with no normaliser or prefix space."""
    pre_tokenizer = definition["pre_tokenizer"]
    is_plain_byte_level = (
        pre_tokenizer["type"] == "ByteLevel" and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_plain_byte_level
        and pre_tokenizer.get("use_regex", True)
        and not definition["normalizer"]
    )


def _require_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {"type": None}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    decoder = definition["decoder"] or last_step
    if model.get("type", "BPE") != "BPE" or {last_step["type"], decoder["type"]} != {
        "ByteLevel"
    }:
        raise ValueError("only byte-level BPE vocabularies can be compiled")
    flags = ["lstrip", "rstrip", "single_word"] + ["normalized"] * bool(
        definition["normalizer"]
    )
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        flag
        for flag in flags
        if any(token[flag] for token in definition["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"a vocabulary with {', '.join(unsupported)} cannot be compiled"
        )
