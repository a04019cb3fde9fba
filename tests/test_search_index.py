"""Tests that compare the persisted trigram index with a brute-force scan of all keys."""

import random

import pyarrow.parquet as pq
import pytest

from opslake.jobs.search_index import SearchIndex
from opslake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_folder_files,
    make_table_df,
    make_df,
    count_rows_scanned,
)

EDGE_CASE_KEYS = [
    "",
    "a",
    "Ab",
    "100%_x.csv",
    "CITTÀ/雲箱\U0001f642.txt",
    "aaaa",
    "AAAA",
    "a b/'q'",
]


@pytest.fixture(scope="module")
def indexed(spark, data_root, tmp_path_factory):
    """Index the same listings twice; return the index, entries, initial files and directory."""
    index_dir = tmp_path_factory.mktemp("index")
    data_dir = data_root / "sf0.01"
    listings_df = read_table(spark, str(data_dir), "object_listings")
    edge_case_rows = [{"bucket": "odd", "object_key": key} for key in EDGE_CASE_KEYS]
    SearchIndex(spark, str(index_dir)).add(listings_df)
    initial_files = read_folder_files(index_dir)
    index = SearchIndex(spark, str(index_dir))
    index.add(
        listings_df.union(make_table_df(spark, "object_listings", edge_case_rows))
    )
    rows = (
        pq.read_table(data_dir / "object_listings.parquet").to_pylist() + edge_case_rows
    )
    return (
        index,
        {(row["bucket"], row["object_key"]) for row in rows},
        initial_files,
        index_dir,
    )


def test_incremental_add_appends_only_new_entries(indexed):
    index, entries, initial_files, index_dir = indexed
    assert initial_files.items() <= read_folder_files(index_dir).items()
    assert_same_rows(index.entries(), list(entries))


def test_search_all_matches_brute_force_substring_search(spark, indexed, at_any_scale):
    index, entries, *_ = indexed
    rng = random.Random(5)
    terms = {"", "%", "_", "à/", "città", "箱\U0001f642", "aaaaa", "zzzz"}
    for _, key in rng.sample(sorted(entries), 150):
        start = rng.randint(0, len(key))
        terms.add(key[start : start + rng.choice([1, 2, 3, 4, 9, 30])].upper())
    matches_df = index.search_all(
        make_df(spark, [(t,) for t in [*terms, "%", None]], "term string")
    )
    expected = [
        (t, *entry) for t in terms for entry in entries if t.lower() in entry[1].lower()
    ]
    assert_same_rows(matches_df, expected)


def test_long_term_scans_only_posting_range_of_one_trigram(indexed):
    index, entries, *_ = indexed
    index.compact()
    matches_df = index.search("Report_")
    assert_same_rows(
        matches_df, [entry for entry in entries if "report_" in entry[1].lower()]
    )
    assert 0 < count_rows_scanned(matches_df) < count_rows_scanned(index.summary()) / 10


def test_search_skips_posting_lists_of_frequent_trigrams(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    for keys in ([f"{n}.csv" for n in range(30)], ["q.csv", "Q.CSV"]):
        index.add(
            make_df(
                spark, [("b", key) for key in keys], "bucket string, object_key string"
            )
        )
    postings_df = spark.read.parquet(str(tmp_path)).filter("object_key IS NOT NULL")
    shard_by_gram = dict(postings_df.select("gram", "shard").distinct().collect())
    frequent_gram_files = list(
        tmp_path.glob(f"*/shard={shard_by_gram['csv']}/*.parquet")
    )
    assert frequent_gram_files and shard_by_gram["csv"] != shard_by_gram["q.c"]
    for file in frequent_gram_files:
        # Corrupt the file so that the search fails if it reads it.
        file.write_bytes(b"no longer Parquet")
    assert_same_rows(index.search("q.csv"), [("b", "q.csv"), ("b", "Q.CSV")])
