"""Matches JSON documents against any number of nested patterns without a cross join.

A pattern is a JSON object whose leaves are lists. A leaf is a *condition* on the string at its
path, and each of its elements is a *term*: an exact string, ``{"prefix": text}``,
``{"suffix": text}`` or ``{"equals-ignore-case": text}``. A document matches if it satisfies at
least one term of every condition.

A single equi-join finds the terms that a document matches, using each tested value and its prefixes
and suffixes of the lengths in use. The patterns then form a trie over their conditions, most
selective first, which documents traverse with one join per level. A condition shared by a million
patterns is therefore evaluated once, and a pattern is joined only to the documents that match it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    explode_outer,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    map_keys,
    map_values,
    posexplode,
    right,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform,
    unhex,
    when,
)

from opslake.execution import checkpoint, checkpoint_with
from opslake.functions.conditions import first_matching_case
from opslake.functions.payloads import (
    JSON_OBJECT_TYPE,
    as_string,
    parse_json,
    with_parsed_json,
)
from opslake.functions.variants import descend
from opslake.operators.joins import Lookup, join_lookup

_LEVELS_PER_PASS = 4
_PREFIX, _SUFFIX, _ANY_CASE = _NAMED_TESTS = "prefix", "suffix", "equals-ignore-case"


class PatternTable:
    """Compiles ``rules``, whose ``pattern`` column is a JSON string, for matching.

    Wildcards are not supported. A missing or non-string value matches no term, not even the empty
    prefix. The pattern ``{}`` matches everything. Duplicate rules are removed.

    ``malformed`` holds the invalid rules, which never match, with their ``problem``:
    ``not_an_object``, ``not_a_list``, ``empty_list`` or ``unknown_test``.
    """

    def __init__(self, rules: DataFrame):
        self._names = [name for name in rules.columns if name != "pattern"]
        rules = checkpoint(
            rules.distinct().withColumn("_pattern", _digest(array("pattern")))
        )
        leaves = _leaves(rules.select("_pattern", "pattern").distinct())
        errors = leaves.select("_pattern", "problem").dropna().groupBy("_pattern")
        errors = Lookup(errors.agg(F.min("problem").alias("problem")))
        self.malformed = errors.onto(rules, ["_pattern"]).drop("_pattern")
        self._rules = rules.drop("pattern")
        self._leaves = errors.onto(leaves, ["_pattern"], "left_anti")

        terms = self._leaves.select("path", inline("terms")).distinct()
        self._terms = Lookup(terms, depth=F.max(size("path")))
        # The collected arrays stay small: lengths per test are bounded by the longest term, and
        # boundary characters per length by the alphabet size.
        boundary_chars = collect_set(_boundary_char(col("text"), col("test"))).alias(
            "borders"
        )
        lengths = self._terms.rows.groupBy("path", "test", "length").agg(boundary_chars)
        probe_specs = collect_list(struct("test", "length", "borders")).alias("cuts")
        self._paths = Lookup(lengths.groupBy("path").agg(probe_specs))

    def match(self, documents: DataFrame, key: str) -> DataFrame:
        """Return one row per match, with the rule's columns (except ``pattern``) and ``key``.

        ``documents`` must have a VARIANT ``document`` column. Rows that share a key are assumed to
        be duplicates.
        """
        documents = documents.select(col(key).alias("_key"), "document")
        matched_terms = checkpoint(self._terms_met(documents))
        chains, metrics = checkpoint_with(
            self._chains(matched_terms),
            longest=F.max(size("chain")),
            shortest=F.min(size("chain")),
        )
        chain = col("chain")
        transitions = chains.select(
            chain, posexplode("chain.terms").alias("level", "terms")
        ).select(
            _node(chain, col("level")).alias("_node"),
            _node(chain, col("level") + 1).alias("child"),
            "terms",
        )
        edges = Lookup(
            transitions.select(
                "_node", "child", explode("terms").alias("term")
            ).distinct()
        )

        root = _digest(array().cast("array<binary>")).alias("_node")
        keys_at_root = documents.select("_key", root).distinct()
        visited = [keys_at_root.filter(lit(metrics["shortest"] == 0))]
        frontier = matched_terms.select("_key", "terms", root)
        for _ in range(metrics["longest"] or 0):
            matched_edges = edges.onto(
                frontier.withColumn("term", explode("terms")), ["_node", "term"]
            )
            next_frontier = matched_edges.select(
                "_key", "terms", col("child").alias("_node")
            ).distinct()
            frontier, frontier_metrics = checkpoint_with(
                next_frontier, walkers=count("*")
            )
            if not frontier_metrics["walkers"]:
                break
            visited.append(frontier.select("_key", "_node"))

        terminal_nodes = chains.select(
            "_pattern", _node(chain, size(chain)).alias("_node")
        )
        rules = join_lookup(self._rules, terminal_nodes, ["_pattern"])
        matches = join_lookup(reduce(DataFrame.union, visited), rules, ["_node"])
        return matches.select(*self._names, col("_key").alias(key)).distinct()

    def _terms_met(self, documents: DataFrame) -> DataFrame:
        """Collect the matched ``terms`` per ``_key``. Document length bounds the array size."""
        matches = self._terms.onto(
            self._probes(documents), ["path", "test", "length", "text"]
        )
        return matches.groupBy("_key").agg(
            sort_array(collect_set("term")).alias("terms")
        )

    def _probes(self, documents: DataFrame) -> DataFrame:
        """Build the term lookup keys, pruned by boundary character for each test and length."""
        roots = documents.select("_key", _empty_path(), col("document").alias("value"))
        values = descend(roots, self._terms.figures["depth"] or 0)
        tested_values = self._paths.onto(values, ["path"]).withColumn(
            "whole", as_string(col("value"))
        )
        full_text = col("whole")
        probe_specs = inline(
            F.filter("cuts", lambda spec: spec["length"] <= F.length(full_text))
        )
        probes = tested_values.select("_key", "path", full_text, probe_specs)
        probes = probes.withColumn(
            "text", _match_key(full_text, col("test"), col("length"))
        )
        is_candidate = array_contains(
            "borders", _boundary_char(col("text"), col("test"))
        )
        return probes.filter(is_candidate).drop("whole", "borders")

    def _chains(self, matched_terms: DataFrame) -> DataFrame:
        """Build each pattern's condition ``chain``, dropping those with an unmatched condition."""
        counts = (
            matched_terms.select(explode("terms").alias("term")).groupBy("term").count()
        )
        terms = self._leaves.select(
            "_pattern", "path", explode_outer("terms.term").alias("term")
        )
        active_terms = sort_array(collect_set(when(isnotnull("count"), col("term"))))
        conditions = (
            join_lookup(terms, counts, ["term"], "left")
            .groupBy("_pattern", "path")
            .agg(F.sum("count").alias("weight"), active_terms.alias("terms"))
        )
        is_leaf = size("path") > 0
        condition = struct("weight", _digest(col("terms")).alias("id"), "terms")
        patterns = conditions.groupBy("_pattern").agg(
            sort_array(collect_list(when(is_leaf, condition))).alias("chain"),
            bool_or(is_leaf & isnull("weight")).alias("is_unmet"),
        )
        return patterns.filter(~col("is_unmet"))


def build_event_documents(events: DataFrame) -> DataFrame:
    """Return each ``event_id`` of ``storage_events`` with a ``document`` for pattern matching."""
    fields = struct(
        col("event_source").alias("source"),
        col("event_type").alias("detail-type"),
        "subject",
        "detail",
        parse_json(col("event_data")).alias("data"),
    )
    return events.select("event_id", to_variant_object(fields).alias("document"))


def _leaves(patterns: DataFrame) -> DataFrame:
    """Flatten patterns to one row per leaf, with its ``path`` and its ``terms`` or ``problem``.

    A pattern with no fields produces one row with an empty path.
    """
    value, path = col("value"), col("path")
    nodes = with_parsed_json(patterns, "value", col("pattern"), "variant")
    nodes = nodes.select("_pattern", _empty_path(), value)
    pending_objects = True
    while pending_objects:
        object_count = count_if(size(value.try_cast(JSON_OBJECT_TYPE)) > 0)
        nodes, metrics = checkpoint_with(
            descend(nodes, _LEVELS_PER_PASS), objects=object_count
        )
        pending_objects = metrics["objects"]

    def parse_predicate(element: Column) -> Column:
        fields = element.try_cast(JSON_OBJECT_TYPE)
        name, field_value = (
            get(accessor(fields), 0) for accessor in (map_keys, map_values)
        )
        argument = when((size(fields) == 1) & name.isin(*_NAMED_TESTS), field_value)
        text = as_string(when(fields.isNull(), element).otherwise(argument))
        return struct(coalesce(name, lit("equals")).alias("test"), text.alias("text"))

    def build_term(predicate: Column) -> Column:
        match_type = predicate["test"]
        text = predicate["text"]
        length = when(match_type.isin(_PREFIX, _SUFFIX), F.length(text)).otherwise(0)
        return struct(
            match_type.alias("test"),
            length.alias("length"),
            _match_key(text, match_type, length).alias("text"),
            _digest(struct(path, predicate.alias("given"))).alias("term"),
        )

    terms = transform(
        transform(value.try_cast("array<variant>"), parse_predicate), build_term
    )
    validation_error = first_matching_case(
        {
            "not_an_object": (size(path) == 0)
            & value.try_cast(JSON_OBJECT_TYPE).isNull(),
            "not_a_list": (size(path) > 0) & isnull("terms"),
            "empty_list": array_size("terms") == 0,
            "unknown_test": exists("terms", lambda term: term["text"].isNull()),
        }
    )
    leaves = nodes.withColumn("terms", terms).withColumn("problem", validation_error)
    return checkpoint(leaves.drop("value"))


def _match_key(text: Column, match_type: Column, length: Column) -> Column:
    """Return the join key for a match type: the prefix, suffix, lowercased or unchanged text."""
    return (
        when(match_type == _PREFIX, left(text, length))
        .when(match_type == _SUFFIX, right(text, length))
        .when(match_type == _ANY_CASE, lower(text))
        .otherwise(text)
    )


def _boundary_char(text: Column, match_type: Column) -> Column:
    """Return the first character for a suffix match, otherwise the last."""
    return when(match_type == _SUFFIX, left(text, lit(1))).otherwise(
        right(text, lit(1))
    )


def _node(chain: Column, length: Column) -> Column:
    """Return the trie node ID for the first ``length`` conditions of a chain."""
    return _digest(F.slice(chain["id"], 1, length))


def _empty_path() -> Column:
    return array().cast("array<string>").alias("path")


def _digest(value: Column) -> Column:
    """Return a 16-byte hash of an array or struct."""
    return unhex(left(sha2(to_json(value), 256), lit(32)))
