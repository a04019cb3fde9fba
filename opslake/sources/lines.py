"""Read the lines of all files under a folder.

Spark's text reader handles most files. However, it skips hidden and empty files, cannot open names
containing a colon, decompresses by extension and strips byte order marks. Only the affected files
fall back to a Python reader, which also reads in splits.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sequence,
    substr,
    url_decode,
)

from opslake import storage
from opslake.execution import flat_map_rows
from opslake.objects import ESCAPE_MARK, LocalObjectStore
from opslake.operators.joins import Lookup
from opslake.sources.folders import scan_folder, repartition_by_size

SPLIT_BYTES = 32 << 20

_SPARK_UNSUPPORTED_PATH_PATTERN = (
    rf"(?i)(\A|/)([._]|{ESCAPE_MARK})|:|\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zstd?)\z"
)


def read_lines(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read lines as ``value``, with ``object_key``, ``last_modified`` and the sort key ``place``.

    Lines retain their raw bytes, even invalid UTF-8, and their line terminator, which a file's last
    line may lack. An empty file produces one empty value.
    """
    listing_df = scan_folder(spark, folder)
    if not storage.exists(spark, folder):
        return read_listed_lines(listing_df, folder, split_bytes)
    metadata = col("_metadata")
    sort_key = array(metadata["file_block_start"], monotonically_increasing_id())
    native_df = _scan_files(spark, folder, "text").select(
        metadata["file_modification_time"].alias("last_modified"),
        "object_key",
        sort_key.alias("place"),
        concat("value", lit("\n")).alias("value"),
    )
    fallback_files = _find_python_fallback_files(listing_df, folder)
    if fallback_files.is_empty:
        return native_df
    native_df = fallback_files.onto(native_df, ["object_key"], "left_anti")
    return native_df.unionByName(
        read_listed_lines(fallback_files.rows, folder, split_bytes)
    )


def read_listed_lines(
    listing_df: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the files in a ``scan_folder`` listing like ``read_lines``, supporting any file name."""
    store = LocalObjectStore(listing_df.sparkSession, folder)

    def read_split(key: str, start: int) -> Iterator[tuple]:
        with io.BufferedReader(store.open(key), 1 << 20) as stream:
            offset = stream.seek(start - 1) + len(stream.readline()) if start else 0
            while offset < start + split_bytes and (
                (line := stream.readline()) or not offset
            ):
                yield key, [offset], line
                offset += len(line) or 1

    last_byte = greatest(col("size_bytes") - 1, lit(0))
    start_offsets = explode(sequence(lit(0), last_byte, lit(split_bytes)))
    splits_df = listing_df.withColumn("start", start_offsets).withColumn(
        "size_bytes", least(col("size_bytes") - col("start"), lit(split_bytes))
    )
    input_columns = ["object_key", "start"]
    output_schema = "object_key string, place array<bigint>, value binary"
    lines_df = flat_map_rows(
        repartition_by_size(splits_df).select("last_modified", *input_columns),
        input_columns,
        read_split,
        output_schema,
    )
    return lines_df.withColumn("value", col("value").cast("string"))


def _find_python_fallback_files(listing_df: DataFrame, folder: str) -> Lookup:
    """Find the files that the native Spark scan omits or that start with a byte order mark."""
    store = LocalObjectStore(listing_df.sparkSession, folder)

    def emit_fallback_key(key: str, length: int | None) -> Iterator[tuple]:
        if length:
            with store.open(key) as stream:
                if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
                    return
        yield (key,)

    native_df = _scan_files(listing_df.sparkSession, folder, "binaryFile").select(
        "object_key", "length"
    )
    joined_df = listing_df.join(native_df, "object_key", "left")
    return Lookup(
        flat_map_rows(
            joined_df, native_df.columns, emit_fallback_key, "object_key string"
        )
    )


def _scan_files(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    """Read the files with Spark-supported paths as ``file_format`` and add ``object_key``."""
    root = storage.qualify_path(spark, folder).rstrip("/")
    escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root)
    df = spark.read.load(
        escaped_root, file_format, recursiveFileLookup=True, lineSep="\n"
    )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    # Spark reports local file URIs with either one or three slashes.
    key = substr(regexp_replace(path, r"\Afile:/+", "file:/"), lit(len(root) + 2))
    return df.filter(~key.rlike(_SPARK_UNSUPPORTED_PATH_PATTERN)).withColumn(
        "object_key", key
    )
