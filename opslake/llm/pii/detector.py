"""Train a classifier on PII candidates, detect PII spans and redact them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    exp,
    explode,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from opslake.llm.expressions import chunk_text, chunked_substring, exclusive_scan, let
from opslake.llm.pii import boosting
from opslake.llm.pii.candidates import (
    PREFILTER_PATTERN,
    PII_TYPES,
    find_candidate_spans,
    find_strict_spans,
)

# Sorted by distance from 0.5, so that ties resolve to the threshold closest to 0.5.
_THRESHOLDS = sorted(
    (step / 20 for step in range(1, 20)), key=lambda value: abs(value - 0.5)
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, their calibration parameters and a decision threshold per PII type.

    The default model rejects every candidate, so only the strict patterns apply.
    """

    trees: Sequence[boosting.ObliviousTree] = ()
    slope: float = 1.0
    intercept: float = 0.0
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability that a candidate is PII."""
        margin = (
            self.slope * boosting.predict_margin(features, self.trees) + self.intercept
        )
        return 1 / (1 + exp(-margin))

    def threshold(self, kind: Column) -> Column:
        """Return the decision threshold for a PII type, or null if it was not seen in training."""
        values = array(
            *(
                lit(self.thresholds.get(pii_type)).cast("double")
                for pii_type in PII_TYPES
            )
        )
        return map_from_arrays(lit(list(PII_TYPES)), values)[kind]


def fit_pii_model(
    labelled_df: DataFrame,
    max_candidates: int = 20_000,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Fit a model on rows of ``text`` and ground-truth ``spans`` (``start``, ``end``, ``kind``).

    Spark extracts the candidates and their features; at most ``max_candidates`` are sampled by hash
    for fitting. A quarter of the texts is held out to calibrate the probabilities and choose the
    lowest-cost threshold per PII type, where a false positive costs 1 and a false negative costs
    ``false_negative_cost``. Null spans are treated as empty. If there are no candidates, the
    returned model rejects every candidate.
    """
    candidate = col("found")
    span_fields = ("start", "end", "kind")
    is_pii = exists(
        "spans",
        lambda span: struct(*(span[name] for name in span_fields))
        == struct(*(candidate[name] for name in span_fields)),
    )
    sample = (
        labelled_df.select(
            "text", "spans", explode(find_candidate_spans(col("text"))).alias("found")
        )
        .select(
            "found.features",
            "found.kind",
            coalesce(is_pii, lit(False)),
            pmod(xxhash64("text"), lit(4)) == 0,
            xxhash64("text", candidate).alias("draw"),
        )
        .orderBy("draw")
        .limit(max_candidates)
        .collect()
    )
    if not sample:
        return PiiModel()
    feature_matrix, kinds, labels, holdout_mask, _ = map(np.array, zip(*sample))
    train_mask = ~holdout_mask | holdout_mask.all()
    trees = boosting.fit_trees(feature_matrix[train_mask], labels[train_mask])
    margins = sum(tree.predict(feature_matrix) for tree in trees)
    holdout_mask |= not holdout_mask.any()
    slope, intercept = boosting.fit_calibration(
        margins[holdout_mask], labels[holdout_mask]
    )
    probs = boosting.sigmoid(slope * margins + intercept)

    def find_best_threshold(mask: np.ndarray) -> float:
        costs = np.where(labels[mask], false_negative_cost, 1.0)
        return min(
            _THRESHOLDS,
            key=lambda threshold: costs[
                (probs[mask] >= threshold) != labels[mask]
            ].sum(),
        )

    thresholds = {
        kind: find_best_threshold(holdout_mask & (kinds == kind))
        for kind in set(kinds.tolist())
    }
    return PiiModel(trees, slope, intercept, thresholds)


def personal_spans(text: Column, model: PiiModel) -> Column:
    """Return an array of the PII spans in the full text, sorted by start, then ``PII_TYPES`` order.

    A span has ``start`` and exclusive ``end`` in code points, ``kind``, ``score`` and ``certain``.
    Strict pattern matches are marked ``certain`` and always kept. A candidate is kept if it meets
    the threshold for its type and is not contained in another span; among candidates with the same
    offsets, the highest-scoring one is kept. Null or empty text has no spans. The result does not
    depend on any other row or column.
    """

    def to_sort_key(span: Column, score: Column, is_candidate: bool) -> Column:
        """Build a struct that sorts the span after every span that would make it redundant."""
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("minus_end"),
            lit(is_candidate).alias("is_candidate"),
            (-score).alias("minus_score"),
            span["kind"].alias("kind"),
        )

    def to_output_entry(span: Column, max_prev_end: Column) -> Column:
        result = struct(
            span["start"].alias("start"),
            (-span["minus_end"]).alias("end"),
            span["kind"].alias("kind"),
            F.round(-span["minus_score"], 6).alias("score"),
            (~span["is_candidate"]).alias("certain"),
        )
        type_order = array_position(lit(list(PII_TYPES)), span["kind"])
        should_keep = ~span["is_candidate"] | (-span["minus_end"] > max_prev_end)
        return when(
            should_keep, struct(span["start"], type_order, result.alias("span"))
        )

    def drop_redundant_spans(spans: Column) -> Column:
        max_prev_ends = exclusive_scan(
            transform(spans, lambda span: -span["minus_end"]), greatest
        )
        return sort_array(
            array_compact(zip_with(spans, max_prev_ends, to_output_entry))
        )["span"]

    strict_spans = transform(
        find_strict_spans(text), lambda span: to_sort_key(span, lit(1.0), False)
    )
    scored = transform(
        find_candidate_spans(text),
        lambda span: to_sort_key(span, model.probability(span["features"]), True),
    )
    accepted = F.filter(
        scored, lambda span: -span["minus_score"] >= model.threshold(span["kind"])
    )
    spans = let(sort_array(concat(strict_spans, accepted)), drop_redundant_spans)
    return when(text.rlike(PREFILTER_PATTERN), spans).otherwise(array())


def redact(text: Column, spans: Column) -> Column:
    """Replace each span found by ``personal_spans`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the placeholder of the first span. Null text and text
    without spans are returned unchanged.
    """

    def replace_spans(spans: Column, chunks: Column) -> Column:
        def build_segment(span: Column, max_prev_end: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            gap = chunked_substring(chunks, max_prev_end, span["start"])
            return when(span["start"] >= max_prev_end, concat(gap, placeholder))

        segments = zip_with(
            spans, exclusive_scan(spans["end"], greatest), build_segment
        )
        tail = chunked_substring(chunks, array_max(spans["end"]), length(text))
        return concat(array_join(segments, ""), tail)

    def redact_if_nonempty(spans: Column) -> Column:
        redacted = let(chunk_text(text), lambda chunks: replace_spans(spans, chunks))
        return when(size(spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_nonempty)
