"""Test the automaton against a reference BPE, and the operators against ``tokenizers``."""

import hashlib
import itertools
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from opslake.llm import queries
from opslake.llm.bpe import Vocabulary, _Encoder, decode_ids, encode_texts
from opslake.llm.token_automaton import TokenAutomaton
from opslake.llm.tokens import get_tokenizer_path
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    random_prose,
    table,
    get_preserved_columns,
    with_conflicting_columns,
)

# Synthetic edge cases for whitespace, casing, Unicode composition, scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "It's  WE'LL they'd 'sand 12345 ...!?",
    "é ́e İSTANBUL ΟΔΟΣ ﬁn Å 가",
    "a b c\u0085d\x1ce\x00f​g ",
    "雲箱。\U0001f642\U0001f3fd \U00031350 \U0010ffff Ȁȁ",
    "x<|endoftext|>y <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| >",
    "a" * 1001 + " " + "!" * 333 + " " + "ha" * 500,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = get_tokenizer_path(request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


def reference_bpe_merge(word, merges):
    for left, right, merged in merges:
        output = []
        for token in word:
            if token == right and output[-1:] == [left]:
                output[-1] = merged
            else:
                output.append(token)
        word = output
    return word


def random_merges(rng, num_symbols, num_merges):
    merges = []
    for merged in range(num_symbols, num_symbols + num_merges):
        left, right = (min(rng.choices(range(merged), k=2)) for _ in range(2))
        merges.append((left, right, merged))
    return merges


@pytest.mark.parametrize("words_at_once", [3, 200])
def test_automaton_encoding_matches_reference_bpe(words_at_once):
    for seed in range(60):
        rng = random.Random(seed)
        num_symbols = rng.randint(1, 3)
        merges = random_merges(rng, num_symbols, 25)
        automaton = TokenAutomaton(num_symbols + 25, range(num_symbols), merges)
        words = [
            rng.choices(range(num_symbols), k=rng.randint(0, 30))
            for _ in range(words_at_once)
        ]
        tokens, counts = automaton.encode(
            np.array(sum(words, [])), np.array([*map(len, words)])
        )
        expected = [reference_bpe_merge(word, merges) for word in words]
        assert tokens.tolist() == sum(expected, [])
        assert counts.tolist() == [*map(len, expected)]


def test_automaton_accepts_only_canonical_tokenizations():
    for seed in range(10):
        merges = random_merges(random.Random(seed), 2, 7)
        symbols_by_token = {0: [0], 1: [1]}
        for left, right, merged in merges:
            symbols_by_token[merged] = symbols_by_token[left] + symbols_by_token[right]
        automaton = TokenAutomaton(9, [0, 1], merges)
        assert 1 < automaton.state_count <= len(merges) + 1
        for tokens in itertools.product(symbols_by_token, repeat=3):
            word = sum(map(symbols_by_token.get, tokens), [])
            assert automaton.accepts(tokens) == (
                reference_bpe_merge(word, merges) == list(tokens)
            )


def test_encode_and_decode_match_reference_tokenizer(spark, both):
    vocabulary, tokenizer = both
    rng = random.Random(1)
    code_points = [
        *range(0x800),
        *range(0x2000, 0x3100),
        *range(0x1F300, 0x1F700),
        *[0x20] * 900,
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(map(chr, rng.choices(code_points, k=300))) for _ in range(50)
    ]
    texts += [
        random_prose(rng, 400_000),
        "".join(rng.choices("acgt", k=300_000)),
        texts[3],
    ]
    encoded_df = encode_texts(table(spark, enumerate(texts)), vocabulary)
    actual = (
        decode_ids(encoded_df.withColumn("kept", encoded_df.ids), vocabulary)
        .toArrow()
        .to_pylist()
    )

    assert len(actual) == len(texts)
    for row in actual:
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["kept"] == ids
        assert row["text"] == tokenizer.decode(ids, skip_special_tokens=False)
        assert tokenizer.decoder is None or row["text"] == (texts[row["doc_id"]] or "")


def test_whitespace_encoding_matches_reference_tokenizer(both):
    vocabulary, tokenizer = both
    fragments = [" ", "\n", "\xa0", "\u3000", "a", "à", "'s", "<|endoftext|>"]
    texts = ["", *map("".join, itertools.product(fragments, repeat=4)), ""]
    expected = [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    for batch_slice in (slice(None), slice(1), slice(700, 900)):
        assert (
            _Encoder(vocabulary).encode(pa.array(texts)[batch_slice]).to_pylist()
            == expected[batch_slice]
        )


def test_encoder_caches_repeated_words(both, monkeypatch):
    vocabulary, _ = both
    encoded_words = []
    original_encode = Vocabulary.encode_words

    def spy_encode_words(self, words):
        encoded_words.extend(words)
        return original_encode(self, words)

    monkeypatch.setattr(Vocabulary, "encode_words", spy_encode_words)
    encoder = _Encoder(vocabulary)
    for count in (1000, 2000):
        encoder.encode(pa.array([" ba ku" * count]))
    assert len(encoded_words) == 2


def test_decode_handles_arbitrary_and_invalid_ids(spark, both):
    vocabulary, tokenizer = both
    rng = random.Random(2)
    id_lists = [
        None,
        [],
        [None, -1, 70, 10**6],
        *(rng.sample(range(400), 9) for _ in range(50)),
    ]
    ids_df = table(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    filtered_id_lists = (
        [n for n in ids or [] if n is not None and n >= 0] for ids in id_lists
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in filtered_id_lists
    ]
    assert to_multiset(decode_ids(ids_df, vocabulary).collect()) == to_multiset(
        enumerate(expected)
    )


def test_round_trip_handles_extra_columns_duplicates_and_empty_input(spark, both):
    vocabulary, _ = both
    docs_df = with_conflicting_columns(table(spark, [(None, "ba ku")] * 2))
    docs_df = docs_df.withColumns(
        dict.fromkeys(["ids", "value", "kept_0"], docs_df.doc_id)
    )
    decoded_df = decode_ids(encode_texts(docs_df, vocabulary), vocabulary)
    assert get_preserved_columns(decoded_df) == set(CONFLICTING_COLUMNS)
    assert decoded_df.count() == 2 and decoded_df.select("text").distinct().count() == 1
    assert (
        decode_ids(encode_texts(docs_df.limit(0), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_dropout_and_out_of_order_merges(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("word_bpe_49k.json")).read_text("utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(tmp_path / "dropout.json")
    with pytest.raises(ValueError, match="known ones"):
        TokenAutomaton(3, [0], [(0, 2, 1), (0, 0, 2)])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_round_trip_query_digests_match_reference_tokenizer(spark, data_root, tables):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc in pq.read_table(data_root / tables / "documents.parquet").to_pylist():
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    actual_df = queries.token_round_trips(spark, str(data_root / tables))
    assert actual_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert to_multiset(actual_df.collect()) == to_multiset(expected)
