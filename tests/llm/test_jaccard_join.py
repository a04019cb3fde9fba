"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from opslake.llm import components, prefix_join
from opslake.llm.components import connected_components
from opslake.llm.frames import stored
from opslake.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from opslake.operators.joins import salted_join
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    random_prose,
    table,
    get_preserved_columns,
    with_conflicting_columns,
    words,
)
from tests.support import get_physical_plan, settings


def brute_force_clusters(rows, shingle_size, threshold):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and (
            overlap := len(shingle_sets[i] & shingle_sets[j])
        ):
            if overlap >= Fraction(str(threshold)) * len(
                shingle_sets[i] | shingle_sets[j]
            ):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    ids_by_label = {label: [] for label in labels}
    for label, (doc_id, _) in zip(labels, rows):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingles), min(ids_by_label[label], default=None))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    ]


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def test_large_clusters_chains_and_boilerplate_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_join, "_TILE_POSTINGS", 16)
    rng = Random(1)
    original = words(rng, 120)
    chain = [words(rng, 150)]
    footer = words(rng, 40)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(300)
    ] + chain
    texts += [words(rng, rng.randint(0, 12)) + footer for _ in range(80)]
    texts += [words(rng, 30, syllables="a") for _ in range(40)]
    texts += [words(rng, 60) for _ in range(40)]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    expected = brute_force_clusters(rows, 4, 0.85)
    assert 50 < len({component for *_, component in expected}) < len(rows) - 50
    assert to_multiset(
        cluster_by_jaccard(table(spark, rows), 4, 0.85).collect()
    ) == to_multiset(expected)


def test_prefix_group_can_span_multiple_clusters(spark):
    # The first four texts have the same length and share their three rarest tokens.
    # The remaining texts make all the other tokens frequent.
    texts = [
        "1 2 3 a b c d e f g",
        "1 2 3 a b c d e f h",
        "1 2 3 k l m n o p q",
        "1 2 3 k l m n o p r",
    ]
    texts += [f"a b c d e f g h k l m n o p q r {suffix}" for suffix in range(10, 15)]
    clusters_df = cluster_by_jaccard(
        table(spark, enumerate(texts)), shingle_words=1
    ).orderBy("doc_id")
    assert [row.component_id for row in clusters_df.collect()] == [
        0,
        0,
        2,
        2,
        4,
        4,
        4,
        4,
        4,
    ]


def test_clustering_handles_edge_cases_and_threshold_boundary(spark, as_if_large):
    rng = Random(2)
    long_text = random_prose(rng, 300_000)
    numbers = [str(number) for number in range(24)]
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS"),
        (6, "two\tWORDS"),
        (6, "one id, other text"),
        (None, "two words"),
        (None, "alone"),
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, long_text + " more"),
        (11, " ".join(numbers)),
        (12, " ".join(numbers[:20])),
        (13, " ".join(numbers[5:])),
    ]
    actual = cluster_by_jaccard(with_conflicting_columns(table(spark, rows))).collect()
    assert to_multiset(actual) == to_multiset(brute_force_clusters(rows, 5, 0.8))
    assert {(12, 16, 11), (13, 15, 13), (2, 0, 2), (None, 1, 5)} <= set(
        to_multiset(actual)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, as_if_large
):
    text = random_prose(Random(3), 200)
    rows = [
        (4, text),
        (4, text),
        (9, text),
        (None, text),
        (7, text + " x"),
        (1, None),
        (2, ""),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(table(spark, rows)))
    assert "Exchange" not in get_physical_plan(deduped_df)
    assert to_multiset(deduped_df.select("doc_id", "text").collect()) == to_multiset(
        [(4, text), (1, None), (2, "")]
    )
    assert get_preserved_columns(deduped_df) == set(CONFLICTING_COLUMNS)


def test_large_cluster_does_not_skew_partitions_with_aqe_disabled(
    spark, as_if_large, monkeypatch
):
    max_share_by_key = {}

    def salted_join_spy(facts_df, lookup_df, join_keys, *args):
        joined_df = salted_join(facts_df, lookup_df, join_keys, *args)
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        if sum(sizes) > 1000:
            max_share_by_key[join_keys[0]] = max(
                max_share_by_key.get(join_keys[0], 0), max(sizes) / sum(sizes)
            )
        return joined_df

    for module in (components, prefix_join):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    text = random_prose(Random(5), 40)
    docs_df = table(spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(2000)])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert [row.doc_id for row in drop_near_duplicates(docs_df).collect()] == [0]
    assert (
        set(max_share_by_key) == {"token", "left", "right", "root"}
        and max(max_share_by_key.values()) < 0.3
    )


def test_final_pass_avoids_recomputation(spark, monkeypatch):
    plans = []

    def stored_spy(df):
        plans.append(get_physical_plan(df))
        return stored(df)

    monkeypatch.setattr(prefix_join, "stored", stored_spy)
    monkeypatch.setattr(prefix_join, "_FEW_COMPARISONS", 0)
    # Every pair shares one or two tokens but is below the threshold, so no pivot finds a match.
    rows = list(enumerate(map(" ".join, combinations("abcde", 3))))
    actual = cluster_by_jaccard(table(spark, rows), shingle_words=1).collect()
    assert to_multiset(actual) == to_multiset(brute_force_clusters(rows, 1, 0.8))
    (tile_plan,) = (plan for plan in plans if "bit_count" in plan)
    assert tile_plan.count("Join ") == 1
    assert sum("bit_and" in plan for plan in plans) == 2


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(table(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(table(spark, []), threshold=0)


def test_shuffled_path_graph_forms_one_component(spark):
    nodes = Random(4).sample(range(40), 40)
    edges_df = table(
        spark, [*zip(nodes, nodes[1:]), (51, 50), (60, 60)], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 40)] + [(51, 50)]
    assert to_multiset(connected_components(edges_df).collect()) == to_multiset(
        expected
    )
