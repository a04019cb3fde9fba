"""Test rank-based vocabularies against ``tiktoken``. All test text is synthetic."""

from base64 import b64decode, b64encode
from pathlib import Path
from random import Random

import pytest
import tiktoken

from opslake.llm.bpe import Vocabulary, decode_ids, encode_texts
from opslake.llm.tokens import get_tokenizer_path
from tests.llm.support import table

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    lines = Path(get_tokenizer_path(name)).read_text().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    encoding = tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokens = Random(1).sample(list(ranks), len(ranks))
    chunks = (b"".join(tokens[i : i + 200]) for i in range(0, len(tokens), 200))
    texts = [chunk.decode(errors="ignore") for chunk in chunks] + [
        "",
        "it's  \n 😀 ",
        "a" * 999,
    ]

    vocabulary = Vocabulary(get_tokenizer_path(name))
    encoded_df = encode_texts(
        table(spark, enumerate(texts)).coalesce(2), vocabulary
    ).cache()
    assert dict(encoded_df.collect()) == dict(
        enumerate(map(encoding.encode_ordinary, texts))
    )
    assert dict(decode_ids(encoded_df, vocabulary).collect()) == dict(enumerate(texts))


def test_rejects_tokens_unreachable_by_merges(tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b"abc"]
    path = tmp_path / "unmerged.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (b64encode(t), rank) for rank, t in enumerate(tokens))
    )
    with pytest.raises(ValueError, match="token 256"):
        Vocabulary(str(path))
