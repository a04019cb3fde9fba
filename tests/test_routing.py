"""Tests that routing by tuple space search matches brute-force rule evaluation."""

import random

from pyspark.sql.functions import array, col, explode, format_string, lit, sequence

from opslake.operators.routing import match_patterns, match_subscriptions
from tests.support import (
    assert_same_rows,
    make_table_df,
    make_object_event,
    get_physical_plan,
)


def random_short_text(rng, max_length):
    """Return None or a random mixed-case string of one- to four-byte UTF-8 characters."""
    chars = rng.choices("aAé\U0001f642", k=rng.randint(0, max_length))
    return None if rng.random() < 0.1 else "".join(chars)


def random_short_list(rng, max_length):
    values = [random_short_text(rng, max_length) for _ in range(rng.randint(0, 3))]
    return None if rng.random() < 0.2 else values


def matches_any(value, terms, predicate=str.__eq__):
    return not terms or any(
        None not in (value, term) and predicate(value, term) for term in terms
    )


def test_random_patterns_match_brute_force_results(spark, at_any_scale):
    rng = random.Random(1)
    max_lengths = {
        "event_sources": 1,
        "event_types": 1,
        "bucket_names": 1,
        "key_prefixes": 3,
    }
    rules = [
        {"rule_name": f"r{n}", "rule_kind": "pattern"}
        | {
            field: random_short_list(rng, max_length)
            for field, max_length in max_lengths.items()
        }
        for n in range(300)
    ]
    events, expected = [], []
    for _ in range(200):
        source, event_type, bucket, key = (
            random_short_text(rng, max_length) for max_length in (1, 1, 1, 4)
        )
        events.append(
            make_object_event(bucket, key, event_type=event_type, event_source=source)
        )
        expected += [
            (rule["rule_name"], events[-1]["event_id"], event_type, bucket, key)
            for rule in rules
            if matches_any(source, rule["event_sources"])
            and matches_any(event_type, rule["event_types"])
            and matches_any(bucket, rule["bucket_names"])
            and matches_any(key, rule["key_prefixes"], str.startswith)
        ]
    input_dfs = make_table_df(spark, "storage_events", events), make_table_df(
        spark, "event_rules", rules
    )
    assert_same_rows(match_patterns(*input_dfs), expected)


def test_random_subscriptions_match_brute_force_results(spark, at_any_scale):
    rng = random.Random(2)
    rules = [
        {
            "rule_name": f"r{n}",
            "rule_kind": "subscription",
            "event_types": random_short_list(rng, 1),
            "subject_begins": random_short_text(rng, 2),
            "subject_ends": random_short_text(rng, 2),
            "case_sensitive": rng.choice([None, False, True]),
        }
        for n in range(300)
    ]

    def matches_affix(subject, rule, field, predicate):
        normalize = str if rule["case_sensitive"] else str.lower
        return not rule[field] or (
            subject is not None
            and predicate(normalize(subject), normalize(rule[field]))
        )

    events, expected = [], []
    for _ in range(200):
        event_type, subject = random_short_text(rng, 1), random_short_text(rng, 4)
        blob_fields = {
            "event_type": event_type,
            "event_source": "azure.storage",
            "subject": subject,
        }
        events.append(make_object_event(None, None, **blob_fields))
        expected += [
            (rule["rule_name"], events[-1]["event_id"], event_type, subject)
            for rule in rules
            if matches_any(event_type, rule["event_types"])
            and matches_affix(subject, rule, "subject_begins", str.startswith)
            and matches_affix(subject, rule, "subject_ends", str.endswith)
        ]
    input_dfs = make_table_df(spark, "storage_events", events), make_table_df(
        spark, "event_rules", rules
    )
    assert_same_rows(match_subscriptions(*input_dfs), expected)


def test_rules_without_bucket_filter_avoid_cross_join(spark):
    ids_df = spark.range(50_000)
    prefix_col = format_string("tenant-%d/", "id")
    rules_df = ids_df.select(
        prefix_col.alias("rule_name"),
        lit("pattern").alias("rule_kind"),
        array(prefix_col).alias("key_prefixes"),
    ).unionByName(make_table_df(spark, "event_rules", []), allowMissingColumns=True)
    events_df = make_table_df(
        spark, "storage_events", [make_object_event("files", None)]
    )
    events_df = events_df.withColumn(
        "id", explode(sequence(lit(0), lit(59_999)))
    ).withColumns(
        {
            "event_id": prefix_col,
            "detail": col("detail").withField("object.key", prefix_col),
        }
    )
    matches_df = match_patterns(events_df, rules_df)
    assert (
        matches_df.filter("rule_name = event_id").count()
        == matches_df.count()
        == 50_000
    )
    assert "StartsWith" not in get_physical_plan(
        matches_df
    ) and "NestedLoop" not in get_physical_plan(matches_df)
