"""Find fingerprints that occur only once in a corpus, using a few bytes per fingerprint.

Most shingles and passages in a corpus are unique and cannot be part of a duplicate. Filtering them
out here means the exact operators do not have to shuffle them.

Each slice of texts sends every bucket one request containing raw fingerprints, and the bucket
responds with a uniqueness bitmap. Owner metadata is sent only once per slice and is matched up with
the responses afterwards.

Fan-out per slice is bounded, so the number of messages grows linearly with the corpus. When this
makes buckets too large for one task, *relays* collect requests from many slices, repartition their
fingerprints into sub-buckets using the same protocol, and route the responses back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opslake.llm.arrays import lengths_to_offsets, row_fingerprints, runs
from opslake.llm.frames import block_count
from opslake.llm.texts import slices

_PRINTS_PER_BUCKET = 2_000_000
_MAX_FAN_OUT = 4096
_MESSAGE_SCHEMA = "bucket long, source long, start long, content binary, holders binary, held_by binary"


@dataclass(frozen=True)
class OwnedFingerprints:
    """Fingerprints and their owners; ``held_by`` holds row indices into the ``holders`` columns."""

    prints: np.ndarray
    held_by: np.ndarray
    holders: list[np.ndarray]


def count_unique_fingerprints(
    rows: DataFrame,
    extract_fingerprints: Callable[[pa.RecordBatch], OwnedFingerprints],
    owner_schema: str,
    estimated_count: float,
) -> DataFrame:
    """Return the owners that have unique fingerprints, with the count in ``unshared``.

    ``extract_fingerprints`` is called on batches of ``rows``, which must have a ``text`` column.
    ``owner_schema`` is the DDL for the integer columns that identify an owner, and
    ``estimated_count`` is the approximate total number of fingerprints.

    Fingerprints are truncated for the shuffle, so counts may be too low but never too high. Each
    fingerprint is sent once per slice, regardless of its frequency. If a lost task is retried with
    different slices, an owner's count may be split across two rows.
    """
    spark = rows.sparkSession
    required_buckets = max(
        block_count(estimated_count, _PRINTS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    sub_buckets = block_count(required_buckets, _MAX_FAN_OUT)
    buckets = block_count(required_buckets, sub_buckets)
    fingerprint_dtype = np.uint32 if sub_buckets == 1 else np.uint64
    owner_fields = to_arrow_schema(StructType.fromDDL(owner_schema))
    owner_dtype = np.dtype(
        [(field.name, f"<i{field.type.byte_width}") for field in owner_fields]
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                extracted = extract_fingerprints(batch[row_slice])
                if len(extracted.prints):
                    yield _bucket_fingerprints(
                        extracted, owner_dtype, buckets, fingerprint_dtype
                    )

    requests_df = rows.mapInArrow(build_requests, _MESSAGE_SCHEMA)
    if sub_buckets > 1:
        # Route all of a task's slices to one relay, so its input is complete even after a task retry.
        relay_df = requests_df.withColumn("relay", spark_partition_id() % sub_buckets)
        requests_df = relay_df.groupBy("bucket", "relay").applyInArrow(
            lambda group: _relay_requests(
                group.drop_columns("relay"), buckets, sub_buckets
            ),
            _MESSAGE_SCHEMA,
        )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _flag_unique, _MESSAGE_SCHEMA
    )
    if sub_buckets > 1:
        responses_df = responses_df.groupBy("source").applyInArrow(
            _relay_responses, _MESSAGE_SCHEMA
        )
    return responses_df.groupBy("source").applyInArrow(
        lambda parcels: _count_unique_by_owner(parcels, owner_dtype),
        f"{owner_schema}, unshared long",
    )


def _bucket_fingerprints(
    extracted: OwnedFingerprints,
    owner_dtype: np.dtype,
    buckets: int,
    fingerprint_dtype: type,
) -> pa.RecordBatch:
    """Deduplicate and bucket a slice's fingerprints, casting them to ``fingerprint_dtype``."""
    order = np.argsort(extracted.prints)
    run_starts, occurrences = runs(extracted.prints[order])
    num_owners = len(extracted.holders[0])
    fingerprints = extracted.prints[order[run_starts]]
    owner_indices = np.where(
        occurrences == 1, extracted.held_by[order[run_starts]], num_owners
    )

    bucket = ((fingerprints >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket * (num_owners + 1) + owner_indices, kind="stable")
    source = (
        row_fingerprints(np.arange(num_owners), *extracted.holders).view(np.int64).sum()
    )
    owners = np.rec.fromarrays(extracted.holders, dtype=owner_dtype).tobytes()
    owner_indices = (
        owner_indices[order].astype(np.min_scalar_type(num_owners)).tobytes()
    )
    return _packed(
        bucket[order],
        fingerprints[order].astype(fingerprint_dtype),
        source,
        owners,
        owner_indices,
    )


def _packed(
    bucket: np.ndarray, prints: np.ndarray, source: int, holders: bytes, held_by: bytes
) -> pa.RecordBatch:
    """Build one message per run of equal ``bucket`` values. Only one carries the metadata."""
    starts, _ = runs(bucket)

    def build_metadata_column(value: bytes) -> pa.Array:
        column = [None] * len(starts)
        column[source % len(starts)] = value
        return pa.array(column, pa.binary())

    return pa.record_batch(
        {
            "bucket": bucket[starts],
            "source": np.full(len(starts), source),
            "start": starts,
            "content": [content.tobytes() for content in np.split(prints, starts[1:])],
            "holders": build_metadata_column(holders),
            "held_by": build_metadata_column(held_by),
        }
    )


def _flag_unique(parcels: pa.Table) -> pa.Table:
    """Replace each fingerprint in a bucket with a bit that is set if it occurs exactly once."""
    fingerprints, sizes = _decode_payloads(parcels, np.uint32)
    _, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    return _with_bitmap_payload(parcels, (counts == 1)[inverse], sizes)


def _relay_requests(parcels: pa.Table, buckets: int, sub_buckets: int) -> pa.Table:
    """Repartition a relay's incoming requests into sub-buckets.

    The metadata records the original requests and the sub-bucket of each fingerprint.
    """
    parcels = parcels.sort_by("source")
    fingerprints, sizes = _decode_payloads(parcels, np.uint64)
    sub_bucket_ids = (
        (fingerprints >> np.uint64(32)) // np.uint64(buckets) % np.uint64(sub_buckets)
    ).astype(np.uint32)
    order = np.argsort(sub_bucket_ids, kind="stable")
    routing_keys = (parcels[name].to_numpy() for name in ("source", "bucket"))
    source = row_fingerprints(*routing_keys).view(np.int64).sum()
    request_headers = _with_payload(parcels, pa.array(sizes))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, request_headers.schema) as writer:
        writer.write_table(request_headers)
    bucket = parcels["bucket"][0].as_py() * sub_buckets + sub_bucket_ids[order].astype(
        np.int64
    )
    metadata = sink.getvalue().to_pybytes(), sub_bucket_ids.tobytes()
    return pa.table(
        _packed(bucket, fingerprints[order].astype(np.uint32), source, *metadata)
    )


def _relay_responses(answers: pa.Table) -> pa.Table:
    """Reassemble sub-bucket responses into responses to the relay's incoming requests."""
    if not (serialised_headers := _directory(answers, "holders")):
        return answers[:0]
    request_headers = pa.ipc.open_stream(serialised_headers).read_all()
    order = np.argsort(
        np.frombuffer(_directory(answers, "held_by"), np.uint32), kind="stable"
    )
    is_unique = np.zeros(len(order), bool)
    is_unique[order[_unique_positions(answers)]] = True
    return _with_bitmap_payload(
        request_headers, is_unique, request_headers["content"].to_numpy()
    )


def _count_unique_by_owner(answers: pa.Table, owner_dtype: np.dtype) -> pa.Table:
    """Count unique fingerprints per owner from one slice's responses and owner metadata."""
    owners = np.frombuffer(_directory(answers, "holders"), owner_dtype)
    owner_indices = np.frombuffer(
        _directory(answers, "held_by"), np.min_scalar_type(len(owners))
    )
    unique_fingerprint_owners = owner_indices[
        _unique_positions(answers if len(owners) else answers[:0])
    ].astype(np.int64)
    counts = np.bincount(unique_fingerprint_owners, minlength=len(owners))[
        : len(owners)
    ]
    columns = {name: owners[name][counts > 0] for name in owner_dtype.names}
    return pa.table({**columns, "unshared": counts[counts > 0]})


def _decode_payloads(parcels: pa.Table, dtype: type) -> tuple[np.ndarray, list[int]]:
    payloads = [
        np.frombuffer(content, dtype) for content in parcels["content"].to_pylist()
    ]
    return np.concatenate(payloads), list(map(len, payloads))


def _with_bitmap_payload(
    parcels: pa.Table, bits: np.ndarray, sizes: np.ndarray | list[int]
) -> pa.Table:
    bitmaps = [
        np.packbits(chunk).tobytes()
        for chunk in np.split(bits, lengths_to_offsets(sizes)[1:-1])
    ]
    return _with_payload(parcels, pa.array(bitmaps, pa.binary()))


def _with_payload(parcels: pa.Table, content: pa.Array) -> pa.Table:
    return parcels.set_column(parcels.column_names.index("content"), "content", content)


def _directory(answers: pa.Table, column_name: str) -> bytes:
    return next(iter(answers[column_name].drop_null().to_pylist()), b"")


def _unique_positions(answers: pa.Table) -> np.ndarray:
    """Return the indices of the unique fingerprints among those sent by one source."""
    positions = [np.empty(0, np.int64)]
    for response in answers.select(["start", "content"]).to_pylist():
        bits = np.unpackbits(np.frombuffer(response["content"], np.uint8))
        positions.append(response["start"] + np.flatnonzero(bits))
    return np.concatenate(positions)
