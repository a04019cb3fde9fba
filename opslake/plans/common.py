"""Constants and helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.execution import repartition_small_scan
from opslake.functions.times import parse_utc
from opslake.sinks.operation_log import OperationLog
from opslake.sinks.tables import Table
from opslake.sources.contents import with_storage_location
from opslake.sources.tables import read_table
from opslake.storage import make_unique_path

# Cutoff timestamp of the standard tables. Operators and jobs take the current time as a parameter.
NOW = parse_utc("2025-04-01 00:00:00")


def stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads, repartitioning small scans so that file processing uses all cores."""
    return repartition_small_scan(
        with_storage_location(read_table(spark, data_dir, "stored_files")), "file_id"
    )


def create_temp_table(spark: SparkSession, name: str, *partition_by: str) -> Table:
    """Create an empty temporary table for this run."""
    return Table(spark, make_unique_path(spark, name), partition_by)


def create_temp_log(spark: SparkSession) -> OperationLog:
    """Create an empty temporary operation log for this run."""
    return OperationLog(spark, make_unique_path(spark, "operation-log"))
