"""A table bucketed by key hash, so that lookup cost scales with the number of requested keys."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_set,
    count,
    format_string,
    isnotnull,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StructType

from opslake import storage
from opslake.execution import checkpoint_with
from opslake.functions.conditions import holds
from opslake.functions.names import column_named
from opslake.functions.text import require_identifier
from opslake.operators.joins import join_lookup

# Up to this many keys use an IN filter, which also prunes row groups; larger lookups use a join.
MAX_FILTER_KEYS = 100
# Spark appends the bucket ID to the file name, before any extensions.
_BUCKET_ID_PATTERN = r"_(\d+)(?:\..*)?$"


class BucketedTable:
    """A snapshot with one row per ``key``, stored as a bucketed Parquet table in ``folder``.

    A filter on the key reads one bucket and uses statistics and a Bloom filter to skip row groups.
    A join on the key does not shuffle the table. Spark reads bucketing metadata only from its
    catalog, so opening a folder registers the table there as ``name``, for use in SQL.
    """

    def __init__(self, spark: SparkSession, folder: str):
        """Open a table written to ``folder`` by ``create``, from this or any other session."""
        metadata = json.loads(storage.read_text(spark, f"{folder}/table.json"))
        self.spark = spark
        self.name, self.key = (
            require_identifier(metadata[field]) for field in ("name", "key")
        )
        self.buckets = metadata["buckets"]
        location = storage.qualify_path(spark, f"{folder}/{self.name}")
        schema_ddl = metadata["columns"].replace("{", "{{").replace("}", "}}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING parquet"
            f" CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets:d} BUCKETS"
            " LOCATION {location}",
            location=location,
        )

    @classmethod
    def create(
        cls, rows: DataFrame, folder: str, key: str, buckets: int | None = None
    ) -> Self:
        """Write ``rows`` to a new folder, with one bucket per shuffle partition by default."""
        buckets = buckets or int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return cls._store(rows.repartition(buckets, key), folder, key, buckets)

    def changed(
        self, folder: str, upserts: DataFrame, delete: DataFrame | None = None
    ) -> Self:
        """Write a snapshot to a new folder, removing the ``delete`` keys, then applying ``upserts``.

        ``upserts`` must have one row per key, which fully replaces any existing row and may add
        columns. Only the changes are shuffled, and this snapshot stays readable during the write.
        """
        existing = self.read()
        merged_schema = (
            existing.limit(0)
            .unionByName(upserts.drop(self.key), allowMissingColumns=True)
            .schema
        )
        changes = upserts.select(
            self._key_as_stored(), _align_to_struct(upserts, merged_schema).alias("new")
        )
        if delete is not None:
            delete_keys = delete.select(self._key_as_stored())
            changes = changes.unionByName(delete_keys, allowMissingColumns=True)
        invalid_key_error = raise_error(
            format_string("the key %s is null or put twice", self.key)
        )
        is_valid = count("new") <= isnotnull(self.key).cast("int")
        new_row = when(is_valid, any_value("new", True)).otherwise(invalid_key_error)
        changes_by_key = changes.groupBy(self.key).agg(new_row.alias("new"))
        bucketed_changes = changes_by_key.withColumn("changed", lit(True)).repartition(
            self.buckets, self.key
        )
        old_rows = existing.select(
            self.key, _align_to_struct(existing, merged_schema).alias("old")
        )
        merged_row = when(col("changed"), col("new")).otherwise(col("old"))
        joined = old_rows.join(bucketed_changes.hint("merge"), self.key, "full").filter(
            merged_row.isNotNull()
        )
        result = joined.select(merged_row.alias("row")).select("row.*")
        return self._store(result, folder, self.key, self.buckets)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.spark.table(self.name)

    def get(self, keys: Sequence[object]) -> DataFrame:
        """Return the rows for ``keys``, scanning only their buckets."""
        return self.read().filter(col(self.key).isin(list(keys)))

    def get_all(self, requests: DataFrame) -> DataFrame:
        """Left-join ``requests`` to the table by key and add a ``found`` flag.

        Requested keys are cast to the table's key type and deduplicated before the lookup. Only
        the buckets for those keys are scanned.
        """
        distinct_keys, metrics = checkpoint_with(
            requests.select(self._key_as_stored()).dropna().distinct(),
            keys=count("*"),
            buckets=collect_set(pmod(F.hash(self.key), lit(self.buckets))),
        )
        if metrics["keys"] <= MAX_FILTER_KEYS:
            rows = self.get([value for (value,) in distinct_keys.collect()])
        else:
            bucket_id = regexp_extract(
                "_metadata.file_name", _BUCKET_ID_PATTERN, 1
            ).cast("int")
            bucketed_keys = distinct_keys.repartition(self.buckets, self.key).hint(
                "merge"
            )
            rows = self.read().filter(bucket_id.isin(list(metrics["buckets"])))
            rows = rows.join(bucketed_keys, self.key, "left_semi")
        joined = join_lookup(
            requests, rows.withColumn("found", lit(True)), [self.key], "left"
        )
        return joined.withColumn("found", holds(col("found")))

    def _key_as_stored(self) -> Column:
        return (
            col(self.key)
            .try_cast(self.read().schema[self.key].dataType)
            .alias(self.key)
        )

    @classmethod
    def _store(cls, rows: DataFrame, folder: str, key: str, buckets: int) -> Self:
        """Write rows that are already partitioned by bucket, producing one file per bucket.

        The metadata file is written last, so an interrupted write leaves no table to open.
        """
        spark = rows.sparkSession
        name = f"hashed_{uuid.uuid4().hex}"
        if storage.exists(spark, f"{folder}/table.json"):
            raise FileExistsError(f"{folder} already holds a table")
        options = {
            "path": storage.qualify_path(spark, f"{folder}/{name}"),
            f"parquet.bloom.filter.enabled#{require_identifier(key)}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        rows.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
            name, "parquet", **options
        )
        schema_ddl = spark.table(name).schema.toDDL()
        metadata = {"name": name, "key": key, "buckets": buckets, "columns": schema_ddl}
        storage.write_marker(spark, f"{folder}/table.json", json.dumps(metadata))
        return cls(spark, folder)


def _align_to_struct(rows: DataFrame, schema: StructType) -> Column:
    """Build a struct column matching ``schema``, filling missing columns with null."""
    existing_columns = {name.lower() for name in rows.columns}
    values = (
        column_named(n) if n.lower() in existing_columns else lit(None)
        for n in schema.names
    )
    return struct(
        *(v.cast(field.dataType).alias(field.name) for v, field in zip(values, schema))
    )
