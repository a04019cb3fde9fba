"""List and read directory trees on the executors, including hidden files."""

from __future__ import annotations

import mimetypes
from collections import deque
from collections.abc import Iterator
from functools import reduce

from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from opslake.execution import checkpoint_with, flat_map_rows
from opslake.objects import LocalObjectStore

# Maximum size of a single value in a Spark row.
MAX_VALUE_BYTES = 2_000_000_000

_ENTRIES_PER_VISIT = 20_000
_BYTES_PER_TASK = 128 << 20
_FILES_PER_TASK = 10_000


def scan_folder(
    spark: SparkSession, folder: str, entries_per_visit: int = _ENTRIES_PER_VISIT
) -> DataFrame:
    """Recursively list files with their ``object_key``, ``size_bytes`` and ``last_modified``.

    Each task traverses its folder until it has listed ``entries_per_visit`` entries, then returns
    the unvisited subfolders. These are repartitioned, so even a skewed tree is listed by the whole
    cluster. The listing is a snapshot: later changes to the tree do not affect it.
    """
    store = LocalObjectStore(spark, folder)

    def list_prefix(start_prefix: str) -> Iterator[tuple]:
        pending, entry_count = deque([start_prefix]), 0
        while pending and entry_count < entries_per_visit:
            for key, entry in store.children(pending.popleft()):
                entry_count += 1
                if entry.type == FileType.Directory:
                    pending.append(f"{key}/")
                elif entry.is_file:
                    yield None, key, entry.size, entry.mtime
        yield from ((prefix, None, None, None) for prefix in pending)

    output_schema = (
        "prefix string, object_key string, size_bytes bigint, last_modified timestamp"
    )
    prefixes_df = spark.range(1, numPartitions=1).select(lit("").alias("prefix"))
    listings = []
    while True:
        entries_df = flat_map_rows(prefixes_df, ["prefix"], list_prefix, output_schema)
        entries_df, metrics = checkpoint_with(entries_df, waiting=count("prefix"))
        listings.append(entries_df.filter(col("prefix").isNull()).drop("prefix"))
        if not metrics["waiting"]:
            return reduce(DataFrame.union, listings)
        num_partitions = min(
            metrics["waiting"], 2 * spark.sparkContext.defaultParallelism
        )
        prefixes_df = (
            entries_df.select("prefix").dropna().repartition(num_partitions, "prefix")
        )


def read_uploads(
    spark: SparkSession,
    folder: str,
    where: Column | None = None,
    max_bytes: int = MAX_VALUE_BYTES,
) -> DataFrame:
    """Read a folder's files into the ``stored_files`` schema, using the folder as the bucket.

    ``where`` filters on ``object_key``, ``size_bytes`` or ``last_modified`` before any file is
    opened. Files larger than ``max_bytes`` are not opened and have null content.
    """
    listing_df = scan_folder(spark, folder).filter(
        lit(True) if where is None else where
    )
    return fetch_uploads(listing_df, folder, max_bytes)


def fetch_uploads(
    listing_df: DataFrame, folder: str, max_bytes: int = MAX_VALUE_BYTES
) -> DataFrame:
    """Read the files in a ``scan_folder`` listing, with the same output as ``read_uploads``."""
    store = LocalObjectStore(listing_df.sparkSession, folder)

    def fetch_file(key: str, size: int) -> Iterator[tuple]:
        content = store.get(key) if size <= max_bytes else None
        yield key, size, mimetypes.guess_type(key)[0], content

    files_df = repartition_by_size(listing_df).select(
        xxhash64("object_key", "last_modified").alias("file_id"),
        lit(folder).alias("bucket"),
        col("last_modified").alias("uploaded_at"),
        "object_key",
        "size_bytes",
    )
    output_schema = (
        "object_key string, size_bytes bigint, content_type string, content binary"
    )
    return flat_map_rows(
        files_df, ["object_key", "size_bytes"], fetch_file, output_schema
    )


def repartition_by_size(listing_df: DataFrame) -> DataFrame:
    """Repartition a file listing based on its total ``size_bytes`` and row count."""
    row_count, total_bytes = listing_df.agg(count("*"), F.sum("size_bytes")).first()
    target_partitions = max(
        (total_bytes or 0) // _BYTES_PER_TASK, row_count // _FILES_PER_TASK
    )
    num_partitions = min(
        max(target_partitions, listing_df.sparkSession.sparkContext.defaultParallelism),
        max(row_count, 1),
    )
    return listing_df.repartition(num_partitions, *listing_df.columns)
