"""Test round-tripping pages through deduplicated WARC archives."""

import gzip
import hashlib
import io
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql.functions import explode, lit

from opslake.llm import places, queries, warc, warc_format
from tests.llm.support import to_multiset, random_prose, table, with_conflicting_columns
from tests.support import get_physical_plan, settings

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 4, 1, tzinfo=UTC)


def round_trip(pages_df, archive_dir):
    manifest = warc.write_archives(
        pages_df, str(archive_dir), CAPTURED_AT, archive_bytes=2000
    )
    records_df = warc.read_archives(manifest, str(archive_dir)).cache()
    return warc.resolve_revisits(records_df).collect()


def test_round_trip_restores_payloads_and_deduplicates_storage(
    spark, as_if_large, tmp_path
):
    frequent_html = "é" * 50
    long_html = random_prose(Random(1), 500_000)
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4
    cases = [(page_id, frequent_html, 3) for page_id in range(100, 160)] + [
        (3, frequent_html, None),
        (3, frequent_html, None),
        (None, frequent_html, 3),
        (100, frequent_html, 3),
        (4, "x" * 99, None),
        (5, "x" * 99, None),
        (6, None, None),
        (7, "", None),
        (8, long_html, None),
        (9, long_html, 8),
        (10, fake_boundary, None),
        (None, "y" * 200, None),
    ]
    urls = [None, "http://example.org/a", "http://example.org/\r\nWARC-Type: revisit"]
    rows = [(page_id, urls[i % 3], html) for i, (page_id, html, _) in enumerate(cases)]
    actual = round_trip(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)), tmp_path
    )
    assert to_multiset(
        (r.page_id, r.payload.decode(), r.refers_to, r.record_type) for r in actual
    ) == to_multiset(
        (page_id, html or "", original_id, "revisit" if original_id else "response")
        for page_id, html, original_id in cases
    )
    page_id_by_record_id = {row.record_id: row.page_id for row in actual}
    assert all(
        page_id_by_record_id.get(row.refers_to_record) == row.refers_to
        for row in actual
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        content.count(long_html.encode()),
        content.count(frequent_html.encode()),
    ) == (1, 2)
    assert b"WARC-Refers-To-Date: 2025-04-01T00:00:00Z\r\n" in content


def test_query_deduplicates_pages_without_shuffling_payloads(
    spark, as_if_large, tmp_path, monkeypatch
):
    rng = Random(2)
    plans = []
    map_in_arrow = type(spark.range(0)).mapInArrow
    bodies = [random_prose(rng, rng.randint(5, 40)) for _ in range(300)]
    pages = [
        (page_id, "http://example.org/", rng.choice(bodies)) for page_id in range(600)
    ]
    writer = (
        table(spark, pages, PAGES_SCHEMA)
        .repartition(3)
        .write.option("parquet.block.size", 2000)
    )
    writer.parquet(str(tmp_path / "pages.parquet"))

    def map_in_arrow_spy(df, *args):
        plans.extend([get_physical_plan(df)] * ("payload" in df.columns))
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(places, "_STRETCH_ROWS", 64)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        actual = queries.warc_revisits(spark, str(tmp_path)).collect()
    assert len(plans) == 1 and "Exchange" not in plans[0]

    expected, first_id_by_html = [], {}
    for page_id, _, html in pages:
        original_id = (
            first_id_by_html.setdefault(html, page_id) if len(html) >= 100 else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(html),
                hashlib.sha256(html.encode()).hexdigest(),
                *record_fields,
            )
        )
    assert to_multiset(actual) == to_multiset(expected)


def test_distinguishes_pages_exploded_from_the_same_source_row(spark, tmp_path):
    table(spark, [(None, None, "x" * 100)], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "one")
    )
    pages_df = spark.read.parquet(f"{tmp_path}/one").withColumn(
        "page_id", explode(lit([1, 2]))
    )
    actual = round_trip(pages_df, tmp_path / "archives")
    assert to_multiset((row.page_id, row.refers_to) for row in actual) == to_multiset(
        [(1, None), (2, 1)]
    )


def test_ignores_orphan_files_from_failed_tasks(spark, tmp_path):
    (tmp_path / "lost.warc.gz").write_bytes(
        warc_format.encode_record({"WARC-Type": "response"}, b"")
    )
    assert len(round_trip(table(spark, [(1, None, "a")], PAGES_SCHEMA), tmp_path)) == 1


def test_revisit_without_matching_response_stays_unresolved(spark):
    schema = "page_id long, record_type string, declared_digest string, payload binary"
    resolved_df = warc.resolve_revisits(
        table(spark, [(1, "revisit", "sha256:00", None)], schema)
    )
    assert to_multiset(
        resolved_df.select("page_id", "payload", "refers_to").collect()
    ) == to_multiset([(1, None, None)])


def test_rejects_truncated_archive():
    record = gzip.decompress(
        warc_format.encode_record({"WARC-Type": "response"}, b"x" * 50)
    )
    with pytest.raises(ValueError, match="cut short"):
        list(warc_format.decode_records(io.BytesIO(record[:-10])))


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert round_trip(table(spark, [], PAGES_SCHEMA), tmp_path) == []
    assert not list(tmp_path.glob("*.warc.gz"))
