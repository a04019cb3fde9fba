"""Expose zip archives, including workbooks, as a single table of lazily extracted members.

Tasks read only each archive's central directory, producing one row per member. Extraction is a
column derived from that row, so Spark's optimizer pushes filters on directory columns below it and
prunes it when it is not selected. Before extraction, members are repartitioned into splits by their
declared sizes, so that multiple tasks can process one large archive in parallel.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO, Self
from zipfile import BadZipFile, ZipExtFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, isnotnull, isnull, lower, when

from opslake.execution import checkpoint, flat_map_rows
from opslake.objects import LocalObjectStore
from opslake.sources.archives import MAX_ARCHIVE_BYTES
from opslake.sources.folders import MAX_VALUE_BYTES, scan_folder, repartition_by_size

SPLIT_BYTES = 64 << 20

_MEMBER_METADATA_COLUMNS = [
    "compression_method",
    "packed_bytes",
    "member_bytes",
    "crc32",
]
_DIRECTORY_SCHEMA = """problem string, member_no int, member_name string, compression_method int,
    packed_bytes bigint, member_bytes bigint, crc32 bigint,
    _bytes_before double, _header_at bigint, _stored binary"""
_EXTRACTED_MEMBER_TYPE = pa.struct(
    {"outcome": pa.string(), "member_md5": pa.string(), "content": pa.binary()}
)
# Local file header: the signature and the lengths of the file name and extra field that follow.
_LOCAL_HEADER = "<4s22xHH"
_LOCAL_HEADER_BYTES = 30
_LOCAL_SIGNATURE = b"PK\x03\x04"
_ONE_READ_BYTES, _BATCH_BYTES = 4096, 32 << 20
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    NotImplementedError,
    ValueError,
    zlib.error,
    lzma.LZMAError,
)


def is_archive_name(key: Column | str = "object_key") -> Column:
    """Return whether the key ends with .zip or .xlsx, ignoring case."""
    return lower(key).endswith(".zip") | lower(key).endswith(".xlsx")


class ArchiveTable:
    """Archive members, loaded by ``of_folder`` or ``of_uploads``. Nested zips are not expanded."""

    def __init__(self, directory_df: DataFrame, folder: LocalObjectStore | None = None):
        self._directory = directory_df
        self._folder = folder
        self._archive = directory_df.columns[: directory_df.columns.index("problem")]

    @classmethod
    def of_folder(
        cls,
        spark: SparkSession,
        folder: str,
        where: Column | None = None,
        max_bytes: int = MAX_ARCHIVE_BYTES,
    ) -> Self:
        """Recursively load the files matching ``where``, which defaults to ``is_archive_name``.

        Only central directories and requested members are read, so ``max_bytes`` can be any size.
        """
        store = LocalObjectStore(spark, folder)

        def read_entries(key: str, size: int) -> Iterator[tuple]:
            is_small = size <= _ONE_READ_BYTES
            stream = (
                io.BytesIO(store.get(key) or b"") if is_small else store.try_open(key)
            )
            with stream or io.BytesIO() as stream:
                yield from (
                    (key, *row) for row in _entries(stream, size > max_bytes, False)
                )

        files_df = scan_folder(spark, folder).filter(
            is_archive_name() if where is None else where
        )
        files_df = repartition_by_size(files_df.select("object_key", "size_bytes"))
        directory_df = flat_map_rows(
            files_df,
            files_df.columns,
            read_entries,
            f"object_key string, {_DIRECTORY_SCHEMA}",
        )
        return cls(checkpoint(directory_df), store)

    @classmethod
    def of_uploads(cls, uploads: DataFrame, max_bytes: int = MAX_ARCHIVE_BYTES) -> Self:
        """Load ``stored_files`` rows. Only requested members' compressed bytes are shuffled."""

        def read_entries(size: int, content: bytes | None) -> Iterator[tuple]:
            return _entries(io.BytesIO(content or b""), size > max_bytes, True)

        content = when(col("size_bytes") <= max_bytes, col("content")).alias("content")
        files_df = uploads.select("file_id", "object_key", "size_bytes", content)
        return cls(
            flat_map_rows(
                files_df, ["size_bytes", "content"], read_entries, _DIRECTORY_SCHEMA
            )
        )

    def refused(self) -> DataFrame:
        """Return the rejected archives, with ``problem`` set to too_large or unreadable."""
        return self._directory.filter(isnotnull("problem")).select(
            *self._archive, "problem"
        )

    def members(
        self,
        extract_filter: Column | None = None,
        with_content: bool = False,
        split_bytes: int = SPLIT_BYTES,
    ) -> DataFrame:
        """Return one row per raw directory entry, including folders and unsafe or duplicate names.

        Members matching ``extract_filter`` (by default, all that pass the caller's filters) are
        extracted. Their ``outcome`` is ``read`` if the declared size and checksum match, otherwise
        ``damaged``; the rest are ``listed``. A member that was read has a ``member_md5`` and, if
        ``with_content`` is set and it fits in a single Spark value, its ``content``.
        """
        metadata_columns = [
            *self._archive,
            "member_no",
            "member_name",
            *_MEMBER_METADATA_COLUMNS,
        ]
        source = F.struct(
            "object_key", "_header_at", "_stored", *_MEMBER_METADATA_COLUMNS
        )
        entries_df = self._directory.filter(isnull("problem")).select(
            *metadata_columns,
            (source if extract_filter is None else when(extract_filter, source)).alias(
                "_source"
            ),
            floor(col("_bytes_before") / split_bytes).alias("_split"),
        )
        # Rows are small before extraction, so their size must not determine the partition count.
        num_partitions = int(
            entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned_df = entries_df.repartition(
            num_partitions, *self._archive, "_split"
        )
        extracted_df = partitioned_df.withColumn(
            "_unpacked", self._unpacked("_source", with_content)
        )
        result_fields = (
            _EXTRACTED_MEMBER_TYPE.names
            if with_content
            else _EXTRACTED_MEMBER_TYPE.names[:-1]
        )
        return extracted_df.select(
            *metadata_columns, *(f"_unpacked.{name}" for name in result_fields)
        )

    def _unpacked(self, source: str, with_content: bool) -> Column:
        folder = self._folder

        def extract_members(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            open_archive = lru_cache(maxsize=1)(lambda key: folder.open(key))
            for batch in batches:
                results, buffered_bytes = [], 0
                for member in (scalar.as_py() for scalar in batch):
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.array(results, _EXTRACTED_MEMBER_TYPE)
                        results, buffered_bytes = [], 0
                    if member is None:
                        results.append(("listed", None, None))
                        continue
                    key, raw_bytes = member["object_key"], member["_stored"]
                    archive = open_archive(key) if folder else io.BytesIO(raw_bytes)
                    results.append(_unpack(archive, member, with_content))
                    buffered_bytes += len(results[-1][-1] or b"")
                yield pa.array(results, _EXTRACTED_MEMBER_TYPE)

        return arrow_udf(
            extract_members, "outcome string, member_md5 string, content binary"
        )(source)


def _entries(
    archive: BinaryIO, too_large: bool, include_bytes: bool
) -> Iterator[tuple]:
    """Yield ``_DIRECTORY_SCHEMA`` rows, with each member's raw bytes if ``include_bytes``."""
    entries = None if too_large else _read_directory(archive)
    if entries is None:
        yield "too_large" if too_large else "unreadable", *[None] * 9
        return
    cumulative_bytes = 0.0
    for member_no, entry in enumerate(entries, 1):
        metadata = entry.compress_type, entry.compress_size, entry.file_size, entry.CRC
        header_offset = entry.header_offset
        raw_bytes = None
        if include_bytes:
            header = _read_local_header(archive, header_offset)
            header_offset = 0
            raw_bytes = header + archive.read(entry.compress_size) if header else b""
        yield None, member_no, entry.orig_filename, *metadata, cumulative_bytes, header_offset, raw_bytes
        cumulative_bytes += entry.file_size


def _read_directory(archive: BinaryIO) -> list[ZipInfo] | None:
    try:
        entries = ZipFile(archive).infolist()
    except (*_CORRUPT_ARCHIVE_ERRORS, OverflowError, struct.error):
        return None
    sizes = (max(e.file_size, e.compress_size, abs(e.header_offset)) for e in entries)
    return entries if max(sizes, default=0) < 2**63 else None


def _read_local_header(archive: BinaryIO, header_offset: int) -> bytes | None:
    """Read the local file header up to the compressed data, or return None if it is missing."""
    if not 0 <= header_offset <= archive.seek(0, io.SEEK_END) - _LOCAL_HEADER_BYTES:
        return None
    archive.seek(header_offset)
    header = archive.read(_LOCAL_HEADER_BYTES)
    signature, *lengths = struct.unpack(_LOCAL_HEADER, header)
    return (
        header + archive.read(sum(lengths)) if signature == _LOCAL_SIGNATURE else None
    )


def _unpack(archive: BinaryIO, member: dict, with_content: bool) -> tuple:
    """Extract a member as an ``_EXTRACTED_MEMBER_TYPE`` row, streaming it to support any size."""
    corrupt_result = "damaged", None, None
    if not _read_local_header(archive, member["_header_at"]):
        return corrupt_result
    entry = ZipInfo()
    entry.compress_type, entry.compress_size, remaining_bytes, entry.CRC = (
        member[n] for n in _MEMBER_METADATA_COLUMNS
    )
    # Allow one extra byte to detect a member that exceeds its declared size.
    entry.file_size = remaining_bytes + 1
    keep_content = with_content and remaining_bytes <= MAX_VALUE_BYTES
    digest = hashlib.md5(usedforsecurity=False)
    chunks = []
    try:
        with ZipExtFile(archive, "r", entry) as stream:
            while chunk := stream.read(1 << 20):
                digest.update(chunk)
                chunks += [chunk] * keep_content
                remaining_bytes -= len(chunk)
    except _CORRUPT_ARCHIVE_ERRORS:
        return corrupt_result
    except OSError as error:
        # Only bzip2 reports corruption as OSError. Re-raise storage errors so that Spark retries.
        if str(error) != "Invalid data stream":
            raise
        return corrupt_result
    return (
        corrupt_result
        if remaining_bytes
        else ("read", digest.hexdigest(), b"".join(chunks) if keep_content else None)
    )
