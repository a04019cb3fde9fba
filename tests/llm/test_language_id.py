"""Tests for exact CRF marginals and language identification of held-out and code-switched text."""

import tracemalloc
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from opslake.llm import crf
from opslake.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    random_prose,
    table,
    get_preserved_columns,
    with_conflicting_columns,
)

# Three synthetic languages with overlapping syllables.
SYLLABLES = {
    "aa": "the an ing er st on",
    "bb": "sch ein ung er ü on",
    "cc": "que ción os an ñ la",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def sample(rng, num_docs):
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=num_docs)
    return [
        (doc_id, random_prose(rng, 40, syllables=SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "aa"), (2, "no label", None), (3, "123", "digits")]
    return fit_language_model(
        table(spark, sample(Random(1), 300) + invalid_rows, LABELLED_SCHEMA), 120
    )


@pytest.mark.parametrize("max_lane_labels", [2, 3])
def test_forward_backward_matches_brute_force(monkeypatch, max_lane_labels):
    monkeypatch.setattr(crf, "_MAX_LANE_LABELS", max_lane_labels)
    rng = np.random.default_rng(1)
    crf_model = crf.Crf(rng.normal(size=(3, crf.NUM_FEATURES)), rng.normal(size=(3, 3)))
    lengths = [1, 6, 2, 7, 1, 5]
    word_indices = np.arange(sum(lengths))
    bounds = np.cumsum([0, *lengths])
    batch = crf.SequenceBatch(
        word_indices, np.isin(word_indices, bounds), word_indices, word_indices
    )
    marginals = np.zeros((3, len(word_indices)))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)))
        scores = crf_model.weights[paths, word_indices[start:end]].sum(axis=1)
        scores += crf_model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[path, word_indices[start:end]] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert np.allclose(crf_model.marginals(batch), marginals)
    transition_counts[0, 0] -= len(word_indices) - len(lengths)
    assert np.allclose(
        crf_model.gradients(batch, np.zeros_like(word_indices))[1], -transition_counts
    )


def test_classifies_held_out_documents_correctly(spark, model):
    predictions = identify_languages(
        table(spark, sample(Random(2), 200), LABELLED_SCHEMA), model
    ).collect()
    assert list(model.languages) == list(SYLLABLES)
    assert all(
        row.language.lang == row.lang and 0.8 < row.language.score <= 1
        for row in predictions
    )


def test_detects_code_switches_and_dominant_language(spark, model):
    rng = Random(3)
    prefix = "😀 " + random_prose(rng, 5000, syllables=SYLLABLES["bb"]) + " schein. "
    text = prefix + "Queción " + random_prose(rng, 300_000, syllables=SYLLABLES["cc"])
    prediction = identify_languages(table(spark, [(1, text)]), model).first().language
    assert prediction.lang == "cc" and 0.95 < prediction.score < 0.99
    assert (
        prediction.spans[0].start,
        prediction.spans[0].lang,
        prediction.spans[-1].end,
    ) == (2, "bb", len(text))
    assert (len(prefix), "cc") in [(span.start, span.lang) for span in prediction.spans]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (None, "12 ² _ 😀"), (2, "")]
    predictions = (
        identify_languages(table(spark, rows), model).select("language.*").collect()
    )
    assert [tuple(row) for row in predictions] == [("und", 0.0, [])] * 4


def test_filter_keeps_confident_predictions_in_target_languages(spark, model):
    rng = Random(4)
    aa, bb, cc = (
        random_prose(rng, 50, syllables=syllables) for syllables in SYLLABLES.values()
    )
    rows = [(1, aa), (1, aa), (None, bb), (3, cc), (4, f"{aa} {bb} {cc}"), (5, None)]
    filtered_df = filter_by_language(
        with_conflicting_columns(table(spark, rows)), model, ["aa", "bb"]
    )
    assert to_multiset(filtered_df.select("doc_id", "lang").collect()) == to_multiset(
        [(1, "aa"), (1, "aa"), (None, "bb")]
    )
    assert get_preserved_columns(filtered_df) == set(CONFLICTING_COLUMNS)


def test_empty_tables(spark, model):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        table(spark, [(1, "words")]), fit_language_model(empty_df)
    )
    assert predictions_df.first().language[:2] == ("und", 0.0)


def test_batched_training_limits_peak_memory(spark):
    rng = Random(6)
    rows = [
        (doc_id, random_prose(rng, 100, syllables=SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 1400)
    ]
    labelled_df = table(spark, rows, LABELLED_SCHEMA)
    tracemalloc.start()
    try:
        fitted_model = fit_language_model(labelled_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert fitted_model.languages == list(SYLLABLES)
    assert peak_bytes < 50 << 20
