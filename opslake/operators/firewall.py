"""Train and apply a model that predicts the probability of the firewall blocking a request."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from opslake.execution import checkpoint_with

FEATURES = ["uri", "user_agent", "http_method", "country", "site"]

_NUM_HASHED_FEATURES = 1 << 13
# Precision of the Gaussian prior on the weights; regularization weakens as the training set grows.
_PRIOR_PRECISION = 3.0
_MIN_PROBABILITY = 1e-6


def get_firewall_decisions(request_log: DataFrame) -> DataFrame:
    """Return firewall rows with features and a nullable ``blocked`` label, keeping duplicates."""
    blocked = (col("waf_action") == "Block").alias("blocked")
    firewall_log = request_log.filter(col("category") == "firewall")
    return firewall_log.select("request_id", "requested_at", blocked, *FEATURES)


def train(decisions: DataFrame, model_path: str) -> float:
    """Fit and save a logistic regression on the labelled ``decisions``; return their block rate.

    Identical examples are merged into one weighted row. One featureless example per class is added
    so that training succeeds even if the input is empty or has only one class.
    """
    labelled = decisions.filter(col("blocked").isNotNull()).select(
        _tokenize_features(), "blocked"
    )
    empty_tokens = array().cast("array<string>")
    dummy_examples = decisions.sparkSession.range(2, numPartitions=1).select(
        empty_tokens, col("id") == 1
    )
    label = col("blocked").cast("double").alias("label")
    examples, totals = checkpoint_with(
        labelled.union(dummy_examples).groupBy("tokens", label).count(),
        rows=F.sum("count"),
        blocks=F.sum(col("count") * col("label")),
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / totals["rows"],
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    estimator.fit(_hash_features(examples)).save(model_path)
    return (totals["blocks"] - 1) / max(totals["rows"] - 2, 1)


def score(requests: DataFrame, model_path: str) -> DataFrame:
    """Add ``block_probability`` from a saved model, clipped to lie strictly between 0 and 1."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(_hash_features(requests.select("*", _tokenize_features())))
    probability = _clip_probability(vector_to_array(col("probability"))[1])
    return scored.select(*requests.columns, probability.alias("block_probability"))


def compute_log_loss(scored: DataFrame, baseline_probability: float) -> DataFrame:
    """Return one row with the model's and a constant baseline's mean log loss on labelled rows."""

    def mean_log_loss(probability: Column) -> Column:
        return -avg(log(when(col("blocked"), probability).otherwise(1 - probability)))

    return scored.filter(col("blocked").isNotNull()).agg(
        count("*").alias("labelled_rows"),
        mean_log_loss(col("block_probability")).alias("model_log_loss"),
        mean_log_loss(_clip_probability(lit(baseline_probability))).alias(
            "constant_log_loss"
        ),
    )


def _tokenize_features() -> Column:
    """Return distinct word and punctuation tokens prefixed by feature name, ignoring digits."""

    def tokenize(name: str) -> Column:
        matches = regexp_extract_all(lower(name), lit(r"\p{L}+|[^\p{L}\d\s]+"), 0)
        tokens = coalesce(matches, array(lit("")))
        return transform(tokens, lambda token: concat(lit(f"{name}="), token))

    return array_distinct(concat(*map(tokenize, FEATURES))).alias("tokens")


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    return hasher.transform(df)


def _clip_probability(probability: Column) -> Column:
    return least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
