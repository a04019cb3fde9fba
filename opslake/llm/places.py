"""Attach per-row results to a table without shuffling it.

Results are computed from keys and headers, and joining them back would shuffle all of the text.
Instead, each row of a Parquet table gets a *locator*: a block of rows in a file (``stretch``) and an
offset within that block (``row``). Results are written to shared storage, one bounded-size file per
block, and each scan task reads only the files for its own rows.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    struct,
    xxhash64,
)

from opslake.llm.arrays import runs
from opslake.llm.frames import stored
from opslake.objects import LocalObjectStore
from opslake.sinks.files import write_files
from opslake.storage import make_unique_path

_STRETCH_ROWS = 1 << 16


def with_row_locators(rows: DataFrame, name: str = "place") -> DataFrame:
    """Add a locator column, materialising ``rows`` first unless each maps to a distinct Parquet row."""

    def add_locator(scan_df: DataFrame) -> DataFrame:
        metadata = scan_df.metadataColumn("_metadata")
        offset = metadata["row_index"] % _STRETCH_ROWS
        block_id = xxhash64(metadata["file_path"], metadata["row_index"] - offset)
        return scan_df.withColumn(
            name, struct(block_id.alias("stretch"), offset.alias("row"))
        )

    with suppress(AnalysisException):
        located_df = add_locator(rows)
        locator_counts = located_df.groupBy(f"{name}.stretch", f"{name}.row").count()
        if locator_counts.filter("count > 1 or row is null").isEmpty():
            return located_df
    return add_locator(stored(rows))


def lookup_by_locator(place: str, lookup_df: DataFrame) -> Column:
    """Look up the locator column ``place`` in rows of (locator, integer); return null if unmatched."""
    spark = lookup_df.sparkSession
    lookup_df = lookup_df.toDF("place", "number")
    pairs = array_join(collect_list(concat_ws(" ", "place.row", "number")), " ")
    files_df = lookup_df.groupBy(col("place.stretch").cast("string")).agg(
        pairs.cast("binary")
    )
    path = make_unique_path(spark, "marks")
    write_files(files_df.toDF("key", "content"), path)
    store = LocalObjectStore(spark, path)
    store.put("complete", io.BytesIO())

    def load_block(block_id: int) -> pa.Array:
        values = np.ma.masked_all(_STRETCH_ROWS, np.int64)
        with suppress(FileNotFoundError), store.open(str(block_id)) as block_file:
            flat_pairs = np.array(block_file.read().split(), np.int64)
            values[flat_pairs[::2]] = flat_pairs[1::2]
        return pa.array(values)

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Blocks without values have no file, so check the marker to fail on a missing directory.
        store.open("complete").close()
        load_cached = lru_cache(maxsize=16)(load_block)
        for locators in batches:
            block_ids, offsets = (field.to_numpy() for field in locators.flatten())
            block_runs = zip(*runs(block_ids))
            yield pa.concat_arrays(
                [
                    load_cached(block_ids[i]).take(offsets[i : i + n])
                    for i, n in block_runs
                ]
            )

    return arrow_udf(look_up, "long")(place)
