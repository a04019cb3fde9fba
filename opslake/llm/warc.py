"""Write web pages to deduplicated WARC archives, read archives, and resolve revisit records."""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    md5,
    min_by,
    regexp_replace,
    sha2,
    struct,
    to_json,
)

from opslake.execution import flat_map_rows
from opslake.functions.names import unique_column_name
from opslake.llm import warc_format
from opslake.llm.frames import block_count, stored
from opslake.llm.places import lookup_by_locator, with_row_locators
from opslake.llm.texts import slices
from opslake.objects import LocalObjectStore
from opslake.operators.joins import join_lookup

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST_SCHEMA = "archive string, records long, bytes long"
_RECORD_SCHEMA = """
    record_id string, record_type string, page_id long, url string, declared_digest string,
    refers_to_record string, payload binary"""
_BYTES_PER_TASK = 64 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_bytes: int = 100,
    archive_bytes: int = 32 << 20,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Payloads of at least ``min_bytes`` are deduplicated: the page with the smallest ID becomes a
    response, and the rest become revisit records that reference it and have no payload. Smaller
    payloads are always responses. Only headers are shuffled by digest, after map-side aggregation,
    and revisits are written from those headers. Responses are written without a shuffle, using row
    locators to skip duplicates. This requires staging the input as Parquet if it is not already.

    Archives of roughly ``archive_bytes`` are written to a new ``folder``. The manifest is committed
    last and lists only files from successful tasks, so task retries do not duplicate records.

    Null ``html`` becomes an empty payload, and payloads are never truncated or split. The header
    for a null ID or URL is omitted. Rows tied for the smallest ID all become responses, and null
    IDs sort last. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    pages = with_row_locators(pages.select("page_id", "url", "html"))
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload"), "place"
    )
    captures = captures.withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    )
    captures = captures.withColumn("record_id", _record_id())
    revisits = stored(
        _find_revisits(
            stored(captures.filter(col("size") >= min_bytes).drop("payload"))
        )
    )
    responses = captures.filter(
        lookup_by_locator("place", revisits.select("place", lit(1))).isNull()
    )
    records = responses.unionByName(revisits, allowMissingColumns=True).drop("place")

    store = LocalObjectStore(spark, folder)
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["payload"])
        )
        encoded_records = (
            _encode_capture_record(row, warc_date)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        for archive_records in _split_into_archives(encoded_records, archive_bytes):
            filename = f"{uuid.uuid4().hex}.warc.gz"
            content = b"".join(
                [_encode_warcinfo_record(filename, warc_date), *archive_records]
            )
            store.put(filename, io.BytesIO(content))
            entry = {
                "archive": filename,
                "records": len(archive_records),
                "bytes": len(content),
            }
            yield pa.RecordBatch.from_pylist([entry])

    records.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``write_archives`` manifest: ``archive``, ``records`` and ``bytes`` per file."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Read response and revisit records from the files in ``folder`` listed in ``manifest``.

    Files are streamed, and decompressed if they end in ``.gz``. A corrupt file fails the job.
    """
    spark = manifest.sparkSession
    store = LocalObjectStore(spark, folder)

    def read_records(filename: str) -> Iterator[tuple]:
        with store.open(filename) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw)
                if filename.endswith(".gz")
                else io.BufferedReader(raw)
            )
            for headers, block in warc_format.decode_records(stream):
                record_type, page_id = headers.get("warc-type"), headers.get("page-id")
                if record_type in ("response", "revisit"):
                    yield (
                        headers.get("warc-record-id"),
                        record_type,
                        int(page_id) if page_id else None,
                        headers.get("warc-target-uri"),
                        headers.get("warc-payload-digest"),
                        headers.get("warc-refers-to"),
                        (
                            warc_format.extract_payload(headers, block)
                            if record_type == "response"
                            else None
                        ),
                    )

    # The manifest is tiny compared with the archives, so base the partition count on archive size.
    num_partitions = block_count(
        manifest.agg(F.sum("bytes")).first()[0], _BYTES_PER_TASK
    )
    archive_names = manifest.select("archive", col("archive").alias("name"))
    repartitioned = archive_names.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism)
    )
    return flat_map_rows(repartitioned, ["name"], read_records, _RECORD_SCHEMA)


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``inherited_cols`` from the response with the same payload digest.

    Adds ``refers_to``, the page ID of that response (the smallest if several match). It is null for
    responses and for unmatched revisits, which keep their own values. ``records`` is scanned
    multiple times, so select only the required columns and materialize it first.
    """
    original_col = unique_column_name(records, "original")
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit)
    revisit_digests = revisits.select("declared_digest").distinct()
    first_response = min_by(
        struct("page_id", *inherited_cols), struct(isnull("page_id"), "page_id")
    )
    originals = (
        join_lookup(responses, revisit_digests, ["declared_digest"], "left_semi")
        .groupBy("declared_digest")
        .agg(first_response.alias(original_col))
    )
    inherited_values = {
        name: coalesce(col(original_col)[name], name) for name in inherited_cols
    }
    resolved_revisits = join_lookup(
        revisits, originals, ["declared_digest"], "left"
    ).withColumns({**inherited_values, "refers_to": col(original_col)["page_id"]})
    output_responses = responses.withColumn("refers_to", lit(None).cast("long"))
    return output_responses.unionByName(resolved_revisits.drop(original_col))


def _record_id() -> Column:
    """Derive a deterministic UUID so a revisit can reference a response before it is written."""
    hex_digest = md5(to_json(struct("page_id", "url", "digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return the header of each duplicate capture, joined to the header of its ``original``."""
    candidate = struct(
        isnull("page_id").alias("has_no_id"), "page_id", "record_id", "url"
    )
    originals = (
        headers.groupBy("digest")
        .agg(F.min(candidate).alias("original"), count("*").alias("captures"))
        .filter("captures > 1")
        .drop("captures")
    )
    return join_lookup(headers, originals, ["digest"]).filter(
        "not page_id <=> original.page_id"
    )


def _encode_capture_record(capture: dict, warc_date: str) -> bytes:
    original = capture["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": warc_date,
        }
    http_header = warc_format.build_http_header(
        "text/html; charset=utf-8", capture["size"]
    )
    return warc_format.encode_record(headers, http_header + (capture["payload"] or b""))


def _encode_warcinfo_record(filename: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.encode_record(
        headers, b"software: opslake\r\nformat: WARC 1.1\r\n"
    )


def _split_into_archives(
    records: Iterator[bytes], archive_bytes: int
) -> Iterator[list[bytes]]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record)
        if buffered_bytes >= archive_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer
