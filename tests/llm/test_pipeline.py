"""End-to-end tests for the corpus pipeline stages. The texts and email address are synthetic."""

from random import Random

import corpus_pipeline
from opslake.llm.frames import stored
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    random_prose,
    table,
    get_preserved_columns,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_benchmark(spark, data_dir, items):
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_applies_every_stage_to_edge_case_rows(spark, tmp_path):
    rng = Random(1)
    clean_text, benchmark_text, email_prefix = (random_prose(rng, 80) for _ in range(3))
    texts = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text + " ba"),
        (3, None),
        (4, ""),
        (5, "1 2 3"),
        (6, f"{random_prose(rng, 200)} {benchmark_text}"),
        (7, f"{email_prefix} ann@example.org"),
        (8, random_prose(rng, 100_000)),
        (None, random_prose(rng, 30)),
    ]
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, None) for doc_id, text in texts
    ]
    write_benchmark(spark, tmp_path, [(1, benchmark_text), (2, None)])
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    expected_ids_by_stage = [
        [0, 1, 1, 2, 6, 7, 8],
        [0, 1, 6, 7, 8],
        [0, 1, 7, 8],
        [0, 1, 7, 8],
    ]
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(
        cleaning_stages, expected_ids_by_stage, strict=True
    ):
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes and get_preserved_columns(
            docs_df
        ) == set(CONFLICTING_COLUMNS)
        assert (
            sorted(row.doc_id or 0 for row in docs_df.select("doc_id").collect())
            == expected_ids
        )
    docs_by_id = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
    assert docs_by_id[1] == (clean_text, len(clean_text)) and docs_by_id[7] == (
        f"{email_prefix} [EMAIL]",
        len(email_prefix) + 8,
    )
    chunks = packing_stage(spark, docs_df, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in chunks} == set(docs_by_id)
    assert max(chunk.offset + chunk.length for chunk in chunks) == 2048


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
