"""Writers that store files by object key, directly from executor tasks.

Files are replaced atomically, so task retries and reruns are idempotent. Each writer returns a
manifest of ``key`` and ``error``; a key that is invalid for the folder does not fail other writes.
"""

from __future__ import annotations

import io
import logging
from collections.abc import Iterator
from itertools import chain
from zipfile import ZipFile

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from opslake import storage
from opslake.execution import checkpoint_with, flat_map_rows
from opslake.functions.delimited import join_record, joined_lines
from opslake.objects import LocalObjectStore
from opslake.operators.joins import Lookup
from opslake.operators.shaping import route
from opslake.sources.contents import join_uploads

RECORDS_PER_CHUNK = 100_000

_LOGGER = logging.getLogger(__name__)
_MANIFEST_SCHEMA = "key string, error string"


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's non-null ``content`` to its ``key``, passing other columns through."""
    target_store = LocalObjectStore(files.sparkSession, folder)

    def write_file(key: str, content: bytes | None) -> Iterator[tuple]:
        yield key, (
            "unreadable"
            if content is None
            else target_store.put(key, io.BytesIO(content))
        )

    return _run(
        flat_map_rows(files, ["key", "content"], write_file, _MANIFEST_SCHEMA), folder
    )


def write_members(archives: DataFrame, members: DataFrame, folder: str) -> DataFrame:
    """Stream archive ``members`` (``file_id``, ``member_no``, ``output_key``) into ``folder``."""
    target_store = LocalObjectStore(archives.sparkSession, folder)

    def extract_members(
        content: bytes, selected_members: list[dict]
    ) -> Iterator[tuple]:
        archive = ZipFile(io.BytesIO(content))
        entries = archive.infolist()
        for member in selected_members:
            with archive.open(entries[member["member_no"] - 1]) as stream:
                yield member["output_key"], target_store.put(
                    member["output_key"], stream
                )

    # collect_list is bounded by the number of entries in one archive, which the size limit caps.
    member_list = collect_list(struct("member_no", "output_key")).alias("wanted")
    members_by_archive = members.groupBy("file_id").agg(member_list)
    archives_to_extract = join_uploads(archives, Lookup(members_by_archive)).select(
        "file_id", "content", "wanted"
    )
    return _run(
        flat_map_rows(
            archives_to_extract,
            ["content", "wanted"],
            extract_members,
            _MANIFEST_SCHEMA,
        ),
        folder,
    )


def write_delimited(
    records: DataFrame,
    folder: str,
    separator: str,
    records_per_chunk: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Write one delimited file per ``key``, each with its own ``header``.

    ``records`` must also have ``record_no`` and ``fields``. Every file needs a row with record
    number 1, which is a placeholder for the header. No task holds more than ``records_per_chunk``
    records: for a large file, the chunks after the first are serialized in parallel to a shared
    staging folder, then streamed into the output after the first chunk.
    """
    spark = records.sparkSession
    staging_path = storage.make_unique_path(spark, "pieces")
    staging_store = LocalObjectStore(spark, staging_path)
    target_store = LocalObjectStore(spark, folder)

    def concat_chunks(
        key: str, content: bytes, chunk_keys: list[str] | None
    ) -> Iterator[tuple]:
        streams = chain(
            [io.BytesIO(content)], map(staging_store.open, chunk_keys or ())
        )
        yield key, target_store.put_joined(key, streams)

    fields = when(col("record_no") == 1, col("header")).otherwise(col("fields"))
    line = concat(join_record(fields, separator), lit("\n"))
    content = joined_lines("record_no", line).cast("binary").alias("content")
    chunk_index = floor((col("record_no") - 1) / records_per_chunk).alias("piece")
    first_chunk_records, remaining_records = route(
        records, col("record_no") <= records_per_chunk
    )
    files = first_chunk_records.groupBy("key").agg(content)
    if remaining_records.isEmpty():
        return write_files(files, folder)
    chunks = remaining_records.groupBy(col("key").alias("whole"), chunk_index).agg(
        content
    )
    chunks = chunks.withColumn("key", concat_ws("/", sha2("whole", 256), "piece"))
    sorted_chunk_keys = sort_array(collect_list(struct("piece", "key")))["key"]
    staged_chunks = (
        write_files(chunks, staging_path)
        .groupBy("whole")
        .agg(sorted_chunk_keys)
        .toDF("key", "later")
    )
    files = files.join(staged_chunks.hint("shuffle_hash"), "key", "left")
    return _run(
        flat_map_rows(
            files, ["key", "content", "later"], concat_chunks, _MANIFEST_SCHEMA
        ),
        folder,
    )


def _run(writes: DataFrame, folder: str) -> DataFrame:
    manifest, metrics = checkpoint_with(writes, failed=count("error"))
    if metrics["failed"]:
        _LOGGER.warning(
            "%d keys could not be written under %s", metrics["failed"], folder
        )
    return manifest
