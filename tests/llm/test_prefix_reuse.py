"""Tests for conversation prefix reuse and last-turn lookup against a list-based reference."""

import random
from os.path import commonprefix

from pyspark.sql.functions import col

from opslake.llm.prefix_trie import build_prefix_trie
from tests.llm.support import to_multiset, table

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


def total_text_bytes(turns):
    return sum(len(text.encode()) for _role, text in turns)


def test_prefix_reuse_and_last_turns_match_reference(spark, at_any_scale):
    rng = random.Random(6)
    # Synthetic conversations with few distinct texts and up to two rows per turn number.
    rows = [
        (conv_id, position // 2, "user", rng.choice(["ba", "ba", "kü", None]))
        for conv_id in range(60)
        for position in range(rng.randint(1, 6))
    ]
    turns_by_conv = {conv_id: [] for conv_id in range(60)}
    for conv_id, _turn, role, text in sorted((*row[:3], row[3] or "") for row in rows):
        turns_by_conv[conv_id].append((role, text))
    forked_convs = [
        turns_by_conv[i - i % 4][: i % 3] + own_turns[i % 3 :]
        for i, own_turns in turns_by_conv.items()
    ]
    expected = []
    for conv_id, turns in enumerate(forked_convs):
        common_prefixes = [
            commonprefix([turns, other]) for other in forked_convs[:conv_id]
        ]
        longest_prefix = max(common_prefixes, key=len, default=[])
        stats = (
            len(turns),
            total_text_bytes(turns),
            len(longest_prefix),
            total_text_bytes(longest_prefix),
        )
        expected.append(
            (
                conv_id,
                *stats,
                common_prefixes.index(longest_prefix) if longest_prefix else None,
            )
        )

    conv_id_col = col("conv_id")
    trie = build_prefix_trie(
        table(spark, rows, TURNS_SCHEMA), conv_id_col - conv_id_col % 4, conv_id_col % 3
    )
    assert to_multiset(trie.reuse().collect()) == to_multiset(expected)
    last_turns_df = trie.with_last_turns(trie.endings).select("conv_id", "last_turn.*")
    assert to_multiset(last_turns_df.collect()) == to_multiset(
        (i, *turns[-1]) for i, turns in enumerate(forked_convs)
    )
    root = trie.with_last_turns(trie.nodes.filter("depth = 0")).first()
    assert root.last_turn is None and root.saved_bytes == sum(
        row[4] for row in expected
    )
