"""Matches events against any number of routing rules using tuple space search.

A rule's *shape* specifies which event values it tests, and how many characters of each. Rules with
the same shape differ only in their match strings, so one lookup per shape finds all of an event's
rules (Srinivasan, Suri and Varghese, 1999). This is a single equi-join that produces only matching
pairs. The number of shapes is bounded by the lengths in use, regardless of the number of rules.

For patterns on arbitrary event paths, see ``patterns``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    collect_set,
    exists,
    explode,
    forall,
    isnull,
    left,
    lit,
    lower,
    right,
    struct,
    transform,
    when,
)

from opslake.functions.conditions import holds
from opslake.functions.payloads import as_string, with_parsed_json
from opslake.functions.text import is_non_empty
from opslake.operators.events import BLOB_STORE
from opslake.operators.joins import Lookup
from opslake.operators.skew import json_literal

# Sentinel lengths in a shape: _WHOLE requires an exact match, and _OPEN accepts any value.
_WHOLE, _OPEN = -1, -2


@dataclass(frozen=True)
class Condition:
    """An event's ``value`` must equal one of a rule's ``texts``, unless that list is null or empty.

    Set ``end`` to ``F.left`` for a prefix match or ``F.right`` for a suffix match.
    Nulls on either side of a comparison never match.
    """

    value: Column
    texts: Column
    end: Callable[[Column, Column], Column] | None = None


def match_rules(
    events: DataFrame,
    rules: DataFrame,
    conditions: Sequence[Condition],
    *rule_cols: str,
) -> DataFrame:
    """Join each event to the ``rule_cols`` of every rule whose ``conditions`` it satisfies.

    A rule is indexed under each combination of its match strings, so an event-rule pair appears
    once per matching combination.
    """
    index = rules
    key_cols = [f"_text_{i}" for i in range(len(conditions))]
    for name, condition in zip(key_cols, conditions):
        index = index.withColumn(name, explode(_condition_alternatives(condition)))
    index = index.select(
        *rule_cols,
        array(*(col(name)["length"] for name in key_cols)).alias("_shape"),
        *(col(name)["text"].alias(name) for name in key_cols),
    )
    lookup = Lookup(index, shapes=collect_set("_shape"))
    shapes = json_literal(
        json.dumps(sorted(map(list, lookup.figures["shapes"]))), "array<array<int>>"
    )
    probes = events.withColumn("_shape", explode(shapes)).withColumns(
        {
            name: _extract_match_text(conditions[i], col("_shape")[i])
            for i, name in enumerate(key_cols)
        }
    )
    return lookup.onto(probes, ["_shape", *key_cols]).drop("_shape", *key_cols)


def match_patterns(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per distinct event and matching rule of kind ``pattern``.

    Every non-empty list in the rule must have at least one matching element.
    """
    flat_events = events.select(
        "event_id",
        "event_source",
        "event_type",
        col("detail.bucket.name").alias("bucket"),
        col("detail.object.key").alias("object_key"),
    )
    conditions = [
        Condition(col("event_source"), col("event_sources")),
        Condition(col("event_type"), col("event_types")),
        Condition(col("bucket"), col("bucket_names")),
        Condition(col("object_key"), col("key_prefixes"), left),
    ]
    patterns = rules.filter(col("rule_kind") == "pattern")
    matches = match_rules(flat_events, patterns, conditions, "rule_name")
    return matches.select(
        "rule_name", "event_id", "event_type", "bucket", "object_key"
    ).distinct()


def match_subscriptions(
    events: DataFrame, rules: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per distinct blob event and matching rule of kind ``subscription``.

    The event type, subject prefix and suffix, and every text filter on the event's data must match.
    Text filters are evaluated only on pairs that pass the other conditions. ``extra_cols`` names
    additional event columns to return.
    """

    def matches_filter(entry: Column) -> Column:
        text = lower(as_string(col("data")[entry["field"]]))
        return entry.isNull() | holds(
            exists(entry["terms"], lambda t: text.contains(lower(t)))
        )

    subject = col("subject")
    is_case_sensitive = holds(col("case_sensitive"))
    conditions = [Condition(col("event_type"), col("event_types"))]
    for text, substring_fn in (
        (col("subject_begins"), left),
        (col("subject_ends"), right),
    ):
        case_sensitive_texts = when(is_non_empty(text) & is_case_sensitive, array(text))
        lowercase_texts = when(
            is_non_empty(text) & ~is_case_sensitive, array(lower(text))
        )
        conditions.append(Condition(subject, case_sensitive_texts, substring_fn))
        conditions.append(Condition(lower(subject), lowercase_texts, substring_fn))
    blob_events = events.filter(col("event_source") == BLOB_STORE)
    parsed = with_parsed_json(blob_events, "data", col("event_data"))
    subscriptions = rules.filter(col("rule_kind") == "subscription")
    matches = match_rules(
        parsed, subscriptions, conditions, "rule_name", "contains_filters"
    )
    matches = matches.filter(
        isnull("contains_filters") | forall("contains_filters", matches_filter)
    )
    return matches.select(
        "rule_name", "event_id", "event_type", "subject", *extra_cols
    ).distinct()


def _condition_alternatives(condition: Condition) -> Column:
    """Return a (``length``, ``text``) struct for each alternative that satisfies a condition."""

    def build_alternative(length: Column, text: Column) -> Column:
        return struct(length.alias("length"), text.alias("text"))

    alternatives = transform(
        array_distinct(array_compact(condition.texts)),
        lambda text: build_alternative(
            F.length(text) if condition.end else lit(_WHOLE), text
        ),
    )
    wildcard = array(build_alternative(lit(_OPEN), lit("")))
    return when(array_size(condition.texts) > 0, alternatives).otherwise(wildcard)


def _extract_match_text(condition: Condition, length: Column) -> Column:
    match_text = (
        condition.end(condition.value, length) if condition.end else condition.value
    )
    return when(length == _OPEN, "").otherwise(match_text)
