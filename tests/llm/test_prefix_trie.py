"""Tests for the prefix trie against a reference built turn by turn. All turns are synthetic."""

import hashlib
import random
import zlib
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from opslake.llm import prefix_trie, queries
from opslake.llm.digests import compute_list_digests
from opslake.llm.prefix_trie import build_prefix_trie
from opslake.llm.turn_monoid import PRIME, TurnMonoid
from opslake.operators.joins import MAX_BROADCAST_BYTES_SETTING
from tests.llm.support import to_multiset, table, with_conflicting_columns
from tests.support import get_physical_plan, settings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_STATS_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
]


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def build_reference_trie(rows, get_base_id, get_head_turns):
    """Return each node's ``NODE_STATS_COLUMNS`` and a digest of conversation IDs ending there."""
    turns_by_conv = defaultdict(list)
    normalized_rows = (
        (c, t is not None, t or 0, r or "", x or "")
        for c, t, r, x in rows
        if c is not None
    )
    for conv_id, _, _, role, text in sorted(normalized_rows):
        turns_by_conv[conv_id].append((role, text))
    members = defaultdict(list)
    endings = defaultdict(list)
    children = defaultdict(set)
    for conv_id, own_turns in turns_by_conv.items():
        head_turns = get_head_turns(conv_id)
        path = tuple(
            turns_by_conv.get(get_base_id(conv_id), [])[:head_turns]
            + own_turns[head_turns:]
        )
        endings[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]] |= {path[: depth + 1]} - {path[:depth]}

    def get_subtree(path):
        return [
            path,
            *(node for child in children[path] for node in get_subtree(child)),
        ]

    return [
        (
            min(members[path]),
            len(path),
            min(members[path[:-1]]) if path else None,
            len(members[path]),
            len(children[path]),
            sum(not children[node] for node in get_subtree(path)),
            sum(
                (len(members[p]) - 1) * len(p[-1][1].encode())
                for p in get_subtree(path)
                if p
            ),
            hash_ids(endings[path]),
        )
        for path in members
    ]


def summarize_trie(trie):
    endings = defaultdict(list)
    for conv_id, node in trie.endings.collect():
        endings[node].append(conv_id)
    nodes = trie.nodes.collect()
    return to_multiset(
        (*(row[name] for name in NODE_STATS_COLUMNS), hash_ids(endings[row.node]))
        for row in nodes
    )


def generate_conversations(seed, num_conversations):
    rng = random.Random(seed)
    texts = [None, "", "hi", "hé \U0001f642", "yes"]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 8 + [0, None]),
            rng.choice(["u", "u", None]),
            text,
        )
        for conv_id in rng.sample(range(2 * num_conversations), num_conversations)
        for turn, text in enumerate(rng.choices(texts, k=rng.randint(1, 6)))
    ]
    return rows + rows[:5] + [(None, 0, "u", "hi")]


def test_forked_conversations_match_reference_trie(spark, at_any_scale):
    long_text = "ba " * 400_000
    rows = generate_conversations(1, 80) + [
        (0, turn, "u", "hi") for turn in range(10, 300)
    ]
    rows += [(900, 0, "u", long_text + "a"), (906, 0, "u", long_text + "b")]
    rows += [(912, 0, "u", long_text + "a"), (918, 0, "uh", "i"), (924, 0, "u", "hi")]
    conv_id_col = col("conv_id")
    turns_df = with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
    turns_df = turns_df.withColumns(
        dict.fromkeys(["content", "tie", "position", "base_id"], lit(7))
    )
    trie = build_prefix_trie(
        turns_df, base_id=conv_id_col % 4, head_turns=conv_id_col % 6
    )
    assert summarize_trie(trie) == to_multiset(
        build_reference_trie(rows, lambda c: c % 4, lambda c: c % 6)
    )


def test_detects_and_recovers_from_fingerprint_collisions(spark, monkeypatch):
    check_results = []
    original_is_sound = prefix_trie._is_sound

    def is_sound_spy(*args):
        check_results.append(original_is_sound(*args))
        return check_results[-1]

    monkeypatch.setattr(prefix_trie, "_is_sound", is_sound_spy)
    rows = generate_conversations(2, 60)
    trie = build_prefix_trie(table(spark, rows, TURNS_SCHEMA), lanes=1, prime=251)
    assert not check_results[0]
    assert summarize_trie(trie) == to_multiset(
        build_reference_trie(rows, lambda c: None, lambda c: 0)
    )


def test_shuffles_only_referenced_turns_for_comparison(spark):
    monoid = TurnMonoid(4, PRIME)
    turns_df = spark.range(3000).selectExpr(
        "struct(id div 3 AS conv_id, id % 3 AS turn) AS stored_turn",
        "struct('u' AS role, if(id % 3 = 0, 'hi', string(id)) AS text) AS content",
    )
    references_df = turns_df.filter("stored_turn.turn = 0").select(
        prefix_trie._turn_reference(monoid)
    )
    with settings(spark, {MAX_BROADCAST_BYTES_SETTING: "1000"}):
        joined_df = prefix_trie._join_turn_contents(references_df, turns_df, monoid)
        assert get_physical_plan(joined_df).index("Exchange hash") < get_physical_plan(
            joined_df
        ).index("LeftSemi")
        assert to_multiset(joined_df.select("content.text").collect()) == {
            ("hi",): 1000
        }


def test_shared_node_references_base_conversation_turn(spark):
    rows = [(5, 10, "u", "a"), (5, 20, "u", "b"), (1, 0, "u", "x"), (1, 1, "u", "y")]
    trie = build_prefix_trie(
        table(spark, rows, TURNS_SCHEMA), base_id=lit(5), head_turns=lit(1)
    )
    actual = {(row.conv_id, row.depth): row.stored_turn for row in trie.nodes.collect()}
    assert actual == {(1, 0): None, (1, 1): (5, 10), (5, 2): (5, 20), (1, 2): (1, 1)}


def test_empty_input_returns_no_nodes(spark, tmp_path):
    table(spark, [], TURNS_SCHEMA).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    assert queries.conversation_prefixes(spark, str(tmp_path)).collect() == []


def test_chunked_list_digests_match_reference(spark, at_any_scale):
    ids_by_key = {
        "long": random.Random(3).sample(range(-900, 9000), 700),
        "full": range(7),
        "one": [4],
    }
    rows = [(key, item_id) for key, ids in ids_by_key.items() for item_id in ids]
    input_df = table(spark, rows, "name string, n long").repartition(3)
    digests_df = compute_list_digests(input_df, "name", "n", chunk_size=7)
    assert dict(digests_df.collect()) == {
        key: hash_ids(ids) for key, ids in ids_by_key.items()
    }


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_reference_trie_and_sql(spark, data_root, tables):
    path = data_root / tables / "conversations.parquet"
    rows = [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
    expected = build_reference_trie(
        rows, lambda c: c - c % 5, lambda c: zlib.crc32(b"%d" % c) % 9
    )
    with duckdb.connect() as connection:
        connection.read_parquet(str(path)).create_view("conversations")
        sql_result = connection.sql(queries.get_query_sql("conversation_prefixes"))
        actual_df = queries.conversation_prefixes(spark, str(data_root / tables))
        assert actual_df.columns == sql_result.columns
        assert (
            to_multiset(actual_df.collect())
            == to_multiset(expected)
            == to_multiset(sql_result.fetchall())
        )
