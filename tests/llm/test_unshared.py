"""Test counts of fingerprints unique to one document against a pure-Python reference."""

from collections import Counter
from random import Random

import pytest

from opslake.llm import unshared
from opslake.llm.shingles import shingle_fingerprints
from opslake.llm.unshared import OwnedFingerprints, count_unique_fingerprints
from tests.llm.support import random_prose, table


@pytest.fixture
def holdings():
    """Return a function that extracts each document's word fingerprints from a batch."""
    return lambda batch: OwnedFingerprints(
        *shingle_fingerprints(batch["text"], 1), [batch["doc_id"].to_numpy()]
    )


@pytest.mark.parametrize("fan_out", [3, 4096])
def test_counts_words_unique_to_one_document_across_partitions(
    spark, monkeypatch, holdings, fan_out
):
    monkeypatch.setattr(unshared, "_MAX_FAN_OUT", fan_out)
    rng = Random(1)
    rows = [(doc_id, random_prose(rng, rng.randint(0, 8))) for doc_id in range(900)]
    doc_freq = Counter(word for _, text in rows for word in set(text.split()))
    expected = Counter(
        doc_id
        for doc_id, text in rows
        for word in set(text.split())
        if doc_freq[word] == 1
    )
    counts_df = count_unique_fingerprints(
        table(spark, rows).repartition(5), holdings, "doc_id long", 2e7
    )
    assert sorted(map(tuple, counts_df.collect())) == sorted(expected.items())


def test_shuffle_fan_out_stays_bounded_as_corpus_grows(spark, monkeypatch, holdings):
    original_pack = unshared._packed

    def pack_and_check_fan_out(*args):
        packed_rows = original_pack(*args)
        assert len(packed_rows) <= 8
        return packed_rows

    monkeypatch.setattr(unshared, "_MAX_FAN_OUT", 8)
    monkeypatch.setattr(unshared, "_PRINTS_PER_BUCKET", 100)
    monkeypatch.setattr(unshared, "_packed", pack_and_check_fan_out)
    for num_docs in (800, 6400):
        docs_df = spark.range(num_docs, numPartitions=num_docs // 800).selectExpr(
            "id doc_id", "hex(id) text"
        )
        assert (
            count_unique_fingerprints(
                docs_df, holdings, "doc_id long", num_docs
            ).count()
            == num_docs
        )
