"""Join uploads without shuffling their binary content.

An upload read from a Parquet table has ``stored_at``, its file path and row index. It is joined
without ``content``, which is then read directly from the table for the resulting rows only.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from opslake.execution import flat_map_rows
from opslake.objects import locate
from opslake.operators.joins import Lookup

_READ_BATCH_ROWS = 4


def with_storage_location(scan_df: DataFrame) -> DataFrame:
    """Add ``stored_at`` to a batch or streaming scan of ``stored_files``."""
    metadata = scan_df.metadataColumn("_metadata")
    return scan_df.withColumn(
        "stored_at",
        struct(metadata["file_path"].alias("file"), metadata["row_index"].alias("row")),
    )


def join_uploads(uploads: DataFrame, lookup: Lookup, how: str = "inner") -> DataFrame:
    """Join ``uploads`` to ``lookup`` on ``file_id``. See ``Lookup.onto`` for ``how``.

    A broadcast join already avoids shuffling the content. Otherwise, uploads without ``stored_at``
    cannot be re-read, so their content must be shuffled.
    """
    if lookup.is_small or "stored_at" not in uploads.columns:
        return lookup.onto(uploads, ["file_id"], how)
    joined_df = lookup.onto(uploads.drop("content"), ["file_id"], how)
    # Rows are small until content is loaded, so their size must not determine the partition count.
    num_partitions = int(uploads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = joined_df.repartitionByRange(
        num_partitions, "stored_at"
    ).sortWithinPartitions("stored_at")
    locations_df = sorted_df.withColumn("_place", col("stored_at"))
    return flat_map_rows(
        locations_df, ["_place"], _ContentReader().read, "content binary"
    )


class _ContentReader:
    """Reads content in ascending row order, opening only the required Parquet row groups."""

    def __init__(self):
        self._file = None
        self._next = 0
        self._end = 0
        self._values = iter(())

    def read(self, location: dict) -> Iterator[tuple]:
        """Yield the content at the given file and row index."""
        if (
            location["file"] != self._file
            or not self._next <= location["row"] < self._end
        ):
            self._open_group(location["file"], location["row"])
        while self._next <= location["row"]:
            value, self._next = next(self._values), self._next + 1
        yield (value.as_py(),)

    def _open_group(self, file_uri: str, row_index: int) -> None:
        file_system, path = locate(unquote(file_uri))
        parquet_file = pq.ParquetFile(path, filesystem=file_system, buffer_size=1 << 20)
        self._file, self._end, row_group = file_uri, 0, -1
        while self._end <= row_index:
            row_group += 1
            self._next, self._end = (
                self._end,
                self._end + parquet_file.metadata.row_group(row_group).num_rows,
            )
        batches = parquet_file.iter_batches(_READ_BATCH_ROWS, [row_group], ["content"])
        self._values = (value for batch in batches for value in batch["content"])
