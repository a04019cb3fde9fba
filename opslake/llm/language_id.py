"""Word-level language identification of code-switched text with a conditional random field."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from opslake.functions.names import unique_column_name
from opslake.llm import crf
from opslake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_fingerprints,
    runs,
    span_fingerprints,
    struct_array,
    true_spans,
    window_fingerprints,
)
from opslake.llm.texts import lowercase_code_points, text_udf
from opslake.operators.joins import Lookup
from opslake.operators.keys import top_by_key

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_WORDS = 200
_MEAN_RUN_WORDS = 30
_RUNS_PER_SEQUENCE = 4
_RUNS_PER_BATCH = 400
_EPOCHS, _MIN_STEPS = 2, 30


class _TokenBatch:
    """A batch of texts tokenized into words, defined as lowercased runs of letters."""

    def __init__(self, texts: pa.Array):
        self.codes, self.text_starts = lowercase_code_points(texts, str.isalpha)
        self.starts, self.ends = true_spans(self.codes > 0)
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owner = parent_indices(self.counts)
        encoded = pa.array(
            span_fingerprints(self.codes, self.starts, self.ends)
        ).dictionary_encode()
        self.distinct = encoded.dictionary.to_numpy()
        self.word = encoded.indices.to_numpy()

    def chains(
        self, sequence_ids: np.ndarray, lexicons: Sequence[np.ndarray]
    ) -> crf.SequenceBatch:
        """Build CRF input sequences with affix, n-gram and lexicon features for each word."""
        token_indices = np.empty(len(self.distinct), np.int64)
        token_indices[self.word] = np.arange(len(self.word))
        lengths = (self.ends - self.starts)[token_indices]
        letters = self.codes[concat_ranges(self.starts[token_indices], lengths)]
        offsets = lengths_to_offsets(lengths)

        feature_groups = [(np.arange(len(lengths)), self.distinct)]
        for lexicon in lexicons:
            lexicon_hits = np.flatnonzero(
                np.isin(self.distinct, lexicon, assume_unique=True)
            )
            feature_groups.append(
                (lexicon_hits, np.zeros(len(lexicon_hits), np.uint64))
            )
        for size in range(1, _LONGEST_AFFIX + 1):
            ngrams, word_ids = window_fingerprints(letters, size), np.flatnonzero(
                lengths >= size
            )
            feature_groups += [
                (word_ids, ngrams[offsets[word_ids]]),
                (word_ids, ngrams[offsets[word_ids + 1] - size]),
            ]
            if size <= _LONGEST_GRAM:
                counts = np.maximum(lengths - size + 1, 0)
                feature_groups.append(
                    (
                        parent_indices(counts),
                        ngrams[concat_ranges(offsets[:-1], counts)],
                    )
                )

        salts = row_fingerprints(np.arange(len(feature_groups)))
        features = np.concatenate(
            [
                fingerprints ^ salt
                for (_, fingerprints), salt in zip(feature_groups, salts)
            ]
        )
        return crf.SequenceBatch(
            word=self.word,
            is_first=np.diff(sequence_ids, prepend=-1) != 0,
            feature_word=np.concatenate([word_ids for word_ids, _ in feature_groups]),
            feature=(features % np.uint64(crf.NUM_FEATURES)).view(np.int64),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A model trained by ``fit_language_model``. Uses 1 MB per language for any corpus size."""

    languages: Sequence[str] = ()
    lexicons: Sequence[np.ndarray] = ()
    field: crf.Crf | None = None

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``identify_languages`` result for a batch of texts."""
        tokens = _TokenBatch(texts)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        if self.field and len(tokens.word):
            marginals = self.field.marginals(tokens.chains(tokens.owner, self.lexicons))
        else:
            marginals = np.zeros((1, len(tokens.word)))
        expected_counts = np.array(
            [np.bincount(tokens.owner, row, len(texts)) for row in marginals]
        )
        labels = marginals.argmax(axis=0)
        run_starts, run_lengths = runs(tokens.owner, labels)
        text_indices = tokens.owner[run_starts]
        spans = struct_array(
            start=tokens.starts[run_starts] - tokens.text_starts[text_indices],
            end=tokens.ends[run_starts + run_lengths - 1]
            - tokens.text_starts[text_indices],
            lang=lang_names.take(labels[run_starts]),
        )
        return struct_array(
            lang=lang_names.take(
                np.where(
                    tokens.counts > 0,
                    expected_counts.argmax(axis=0),
                    len(lang_names) - 1,
                )
            ),
            score=np.round(
                expected_counts.max(axis=0) / np.maximum(tokens.counts, 1), 6
            ),
            spans=list_array(np.bincount(text_indices, minlength=len(texts)), spans),
        )


def fit_language_model(
    labelled: DataFrame, max_examples: int = 4000, example_chars: int = 600
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null or without any letters.

    Samples at most ``max_examples`` distinct rows, balanced across languages, and takes an excerpt
    of ``example_chars`` characters at an arbitrary offset in each. Each row has a single label, so
    segments of the excerpts are spliced into code-switched sequences to learn the transitions.
    If there are no usable rows, the model labels every text as undetermined.
    """
    rng = np.random.default_rng(0)
    segments = _shuffle_segments(
        _sample_examples(labelled, max_examples, example_chars), rng
    )
    if not segments:
        return LanguageModel()
    languages = sorted({lang for lang, _ in segments})

    def tokenize_with_labels(
        batch: Sequence[tuple[str, str]],
    ) -> tuple[_TokenBatch, np.ndarray]:
        tokens = _TokenBatch(pa.array([text for _, text in batch]))
        return (
            tokens,
            np.array([languages.index(lang) for lang, _ in batch])[tokens.owner],
        )

    batches = list(batched(segments, _RUNS_PER_BATCH))
    lexicons = _build_lexicons(map(tokenize_with_labels, batches), len(languages))
    num_steps = max(_EPOCHS * len(batches), _MIN_STEPS)
    # Features are tens of times larger than their text, so generate them lazily for each step.
    training_batches = (
        (tokens.chains(tokens.owner // _RUNS_PER_SEQUENCE, lexicons), labels)
        for tokens, labels in map(
            tokenize_with_labels, islice(cycle(batches), num_steps)
        )
    )
    return LanguageModel(languages, lexicons, crf.fit(training_batches, len(languages)))


def identify_languages(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct ``output_col`` with the ``lang``, ``score`` and ``spans`` of each full text.

    Forward-backward computes per-language probabilities for each word. ``lang`` is the language
    with the highest expected fraction of words and ``score`` is that fraction. Ties are broken by
    name. ``spans`` are runs of words in one language, as code point offsets with exclusive ends.

    A text that is null or has no letters gets ``und``, score 0 and no spans. The result depends
    only on the row's text, so duplicate rows get the same result and no shuffle is needed. Empty
    input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
    identify_udf = text_udf(
        lambda texts: cloudpickle.loads(broadcast_model.value).identify(texts),
        _RESULT_SCHEMA,
    )
    return docs.withColumn(output_col, identify_udf("text"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows detected as one of ``languages`` (default: any) with at least ``min_score``.

    Undetermined texts are dropped. ``lang`` is set to the detected language and all other columns
    are unchanged.
    """
    detected_col = unique_column_name(docs, "found")
    accepted_col = unique_column_name(docs, "accepted")
    lang = col(detected_col)["lang"]
    is_allowed = lang.isin(list(model.languages if languages is None else languages))
    accepted_langs = when(
        is_allowed & (col(detected_col)["score"] >= min_score), array(lang)
    )
    # Use explode because a filter would be pushed below the projection and run the UDF twice.
    filtered = identify_languages(docs, model, detected_col).withColumn(
        accepted_col, explode(accepted_langs)
    )
    return filtered.withColumn("lang", col(accepted_col)).drop(
        detected_col, accepted_col
    )


def _sample_examples(
    labelled: DataFrame, max_examples: int, example_chars: int
) -> list[tuple[str, str]]:
    """Sample ``(lang, excerpt)`` pairs by text hash, so the result is independent of row order."""
    labelled = labelled.select("lang", "text").filter(isnotnull("lang"))
    distinct_texts = approx_count_distinct("text").alias("texts")
    counts_by_lang = Lookup(
        labelled.groupBy("lang").agg(distinct_texts), languages=count("*")
    )
    quota = max(1, max_examples // max(1, counts_by_lang.figures["languages"]))
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    start = (
        pmod(F.hash("text"), greatest(F.length("text") - example_chars + 1, lit(1))) + 1
    )
    candidates = (
        counts_by_lang.onto(labelled, ["lang"])
        .filter(sample_key * col("texts") < 2 * quota)
        .select(
            "lang",
            sample_key.alias("draw"),
            substring("text", start, example_chars).alias("stretch"),
        )
        .filter(col("stretch").rlike(r"\p{L}"))
        .distinct()
    )
    sampled = top_by_key(candidates, ["lang"], ["draw", "stretch"], quota)
    sampled = sampled.orderBy("position", "lang").limit(max_examples)
    return [(row.lang, row.stretch) for row in sampled.collect()]


def _shuffle_segments(
    examples: Sequence[tuple[str, str]], rng: np.random.Generator
) -> list[tuple[str, str]]:
    """Split the examples into segments of a few words to a few sentences and shuffle them."""
    segments = []
    for lang, text in examples:
        words = text.split()
        while words:
            length = rng.geometric(1 / _MEAN_RUN_WORDS)
            segment = " ".join(words[:length])
            words = words[length:]
            if any(map(str.isalpha, segment)):
                segments.append((lang, segment))
    return [segments[index] for index in rng.permutation(len(segments))]


def _build_lexicons(
    batches: Iterable[tuple[_TokenBatch, np.ndarray]], num_languages: int
) -> list[np.ndarray]:
    """Return the fingerprints of the most frequent words in each language."""
    fingerprint_batches = (
        (tokens.distinct[tokens.word], labels) for tokens, labels in batches
    )
    fingerprints, labels = map(np.concatenate, zip(*fingerprint_batches))
    encoded = pa.array(fingerprints).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    word_ids = encoded.indices.to_numpy()
    lexicons = []
    for language in range(num_languages):
        unique_ids, counts = np.unique(word_ids[labels == language], return_counts=True)
        lexicons.append(
            vocabulary[unique_ids[np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]]]
        )
    return lexicons
