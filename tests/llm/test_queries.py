"""Tests that the built-in queries match their reference SQL or known expected results."""

import hashlib
import re
import struct
import zlib
from collections import Counter
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from opslake.llm import queries
from opslake.llm.tokens import get_tokenizer_path
from tests.llm.support import to_multiset, random_prose, table
from tests.llm.test_decontamination import min_edit_distance, add_typos
from tests.llm.test_pii import REFERENCE_PATTERNS


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings", "benchmark"):
        connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    return connection


@pytest.mark.parametrize(
    "query",
    [
        queries.warc_revisits,
        queries.nearest_embeddings,
        queries.url_verdicts,
        queries.near_duplicate_classes,
        queries.repeated_passages,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, database, query):
    actual_df = query(spark, str(data_dir))
    expected = database.sql(queries.get_query_sql(query.__name__))
    assert actual_df.columns == expected.columns
    assert to_multiset(actual_df.collect()) == to_multiset(expected.fetchall())


def test_flags_documents_containing_benchmark_items(spark, data_dir, database):
    expected_ids = database.sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b"
        " ON contains(lower(d.text), lower(b.text))"
    ).fetchall()
    contaminated_df = queries.benchmark_contamination(spark, str(data_dir)).filter(
        "contaminated"
    )
    assert expected_ids and to_multiset(
        contaminated_df.select("doc_id").collect()
    ) == to_multiset(expected_ids)


def test_contamination_matches_edit_distance_reference(spark, tmp_path):
    # Synthetic benchmark items, quoted in documents with deliberate typos and digit separators.
    rng = Random(1)
    items = ["".join(rng.choices("abcde", k=size)) for size in (30, 45, 60, 79)]
    texts, expected = [], []
    for doc_id in range(40):
        text, spans = "", []
        for item_id, item in rng.choices(list(enumerate(items)), k=rng.randint(0, 3)):
            quote = item[:9] + add_typos(rng, item[9:-9], rng.randint(0, 9)) + item[-9:]
            if min_edit_distance(item, quote) <= 0.08 * len(item):
                spans.append(f"{item_id}:{len(text)}:{len(text) + len(quote)}")
            text += quote + "0123456789"
        texts.append(text)
        expected.append((doc_id, bool(spans), len(spans), ",".join(spans)))
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = table(spark, enumerate(items), "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert to_multiset(
        queries.benchmark_contamination(spark, str(tmp_path)).collect()
    ) == to_multiset(expected)


def test_predicts_held_out_languages_without_label_leakage(
    spark, data_dir, database, tmp_path
):
    true_labels = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    masked_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "lang", masked_lang
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: doc_id in held_out_ids for doc_id in true_labels
    }
    assert all(row.lang_pred != "xx" and 0 <= row.score <= 1 for row in predictions)
    num_correct = sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    )
    assert num_correct >= 0.95 * len(held_out_ids) > 0


def test_rule_based_pii_matches_reference_patterns(spark, data_dir, database):
    texts = dict(database.sql("SELECT doc_id, text FROM documents").fetchall())
    rows = queries.personal_data(spark, str(data_dir)).collect()
    assert len(rows) == len(texts) and sum(row.n_email for row in rows) > 0
    for row in rows:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, is_valid) in enumerate(
                REFERENCE_PATTERNS
            )
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if is_valid(match[0])
        )
        span_strings, counts = [text for *_, text in spans], Counter(
            pattern_index for _, pattern_index, _ in spans
        )
        assert row[1:5] == tuple(counts[pattern_index] for pattern_index in range(4))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert (
            set(span_strings) <= set(row.spans.split(","))
            and row.spans.count(":") == 2 * row.n_spans
        )


def test_packed_chunk_checksums_match_tokenizer_output(spark, data_dir, database):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    max_tokens, expected = queries.SEQUENCE_TOKENS, []
    for doc_id, text in database.sql("SELECT doc_id, text FROM documents").fetchall():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), max_tokens):
            chunk = token_ids[start : start + max_tokens]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, start // max_tokens, start, len(chunk), checksum))

    actual, sequence_lengths = [], Counter()
    for row in (
        queries.packed_sequences(spark, str(data_dir)).orderBy("offset").collect()
    ):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        actual.append((row.doc_id, row.piece, row.start, row.length, row.ids_crc32))
    assert to_multiset(actual) == to_multiset(expected)
    assert max(sequence_lengths.values()) <= max_tokens
