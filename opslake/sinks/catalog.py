"""Databases of document collections, backed by the session's Spark catalog."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from opslake import storage
from opslake.functions.conditions import holds
from opslake.functions.payloads import to_readable_json
from opslake.functions.text import require_identifier
from opslake.operators.joins import join_lookup

MAX_PREVIEW = 20


class Database:
    """A catalog database, created if absent, whose collections are Parquet tables in ``folder``."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = require_identifier(name)
        self.folder = storage.qualify_path(spark, folder)
        statement = f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {{folder}}"
        spark.sql(statement, folder=self.folder)

    def append(self, collection: str, documents: DataFrame) -> None:
        """Append documents to a collection, creating it if it does not exist."""
        writer = documents.write.format("parquet").mode("append")
        if not self.spark.catalog.tableExists(self._table(collection)):
            writer = writer.option(
                "path", f"{self.folder}/{collection}-{uuid.uuid4().hex}"
            )
        writer.saveAsTable(self._table(collection))

    def insert(
        self, collection: str, documents: DataFrame, id_column: str = "_id"
    ) -> None:
        """Append documents with generated UUIDs, which are stable once written."""
        self.append(collection, documents.withColumn(id_column, F.uuid()))

    def read(self, collection: str) -> DataFrame:
        """Return all documents in a collection."""
        return self.spark.table(self._table(collection))

    def find(self, collection: str) -> DataFrame:
        """Return each ``document`` as JSON, with its ``_id`` and an ``in_preview`` flag."""
        documents = self.read(collection)
        preview_ids = _get_first_documents(
            documents.select("_id"), MAX_PREVIEW
        ).withColumn("shown", lit(True))
        json_documents = documents.select(
            "_id", to_readable_json(documents.columns).alias("document")
        )
        joined = join_lookup(json_documents, preview_ids, ["_id"], "left")
        return joined.select(
            *json_documents.columns, holds(col("shown")).alias("in_preview")
        )

    def preview(self, collection: str, limit: int = MAX_PREVIEW) -> DataFrame:
        """Return the first documents by ``_id`` (at most 20) as JSON; empty for a missing collection."""
        if not self.spark.catalog.tableExists(self._table(collection)):
            return self.spark.range(0).select(lit("").alias("document"))
        documents = _get_first_documents(self.read(collection), min(limit, MAX_PREVIEW))
        return documents.select(to_readable_json(documents.columns).alias("document"))

    def drop(self, collection: str) -> None:
        """Drop a collection from the catalog if it exists, without deleting its data files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table(collection)}")

    def collections(self) -> list[str]:
        """Return the sorted names of this database's collections."""
        tables = self.spark.sql(f"SHOW TABLES IN `{self.name}`").filter(
            "NOT isTemporary"
        )
        return sorted(row.tableName for row in tables.collect())

    def _table(self, collection: str) -> str:
        return f"`{self.name}`.`{require_identifier(collection)}`"


def count_collection_rows(
    spark: SparkSession, databases: Mapping[str, Database]
) -> DataFrame:
    """Count the rows in each collection, using the keys of ``databases`` as database names."""
    counts = [
        database.read(collection).select(lit(label), lit(collection), count("*"))
        for label, database in databases.items()
        for collection in database.collections()
    ]
    schema = "database_name string, collection_name string, row_count bigint"
    return reduce(DataFrame.union, counts, spark.createDataFrame([], schema).limit(0))


def _get_first_documents(documents: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` documents by ``_id``, sorting integer IDs numerically.

    The order is undefined if there is no ``_id`` column.
    """
    if "_id" in documents.columns:
        documents = documents.orderBy(
            col("_id").try_cast("long").asc_nulls_last(), "_id"
        )
    return documents.limit(limit)
