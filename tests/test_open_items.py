"""Tests that batched statements on schemaless items match sequential execution."""

import json
import random

from pyspark.sql.functions import expr, timestamp_seconds
from opslake.streaming.items import SchemalessItems
from tests.support import make_df, to_tuples

VALUES = [
    "2.0",
    "-0.0",
    "100",
    "1E2",
    "2e23",
    "-1.50e-7",
    "0e5",
    "1e300",
    "12345678901234567890.125",
    "null",
    "true",
    '""',
    '"1e3 \\"2e2\\" \\u0000é"',
    "[]",
    "{}",
    '[1.10, "3e1\\u001f", {"b": 1e-2, "a": null, "B": [], "b": 5e0}]',
]


def make_statements_df(spark, rows):
    df = make_df(
        spark, rows, "write_id long, item_key string, verb string, item_json string"
    )
    return df.withColumn("written_at", timestamp_seconds(expr("write_id div 3")))


def test_late_delete_changes_effective_insert_and_compaction_drops_deleted_item(
    spark, tmp_path
):
    def run_batch(*rows):
        make_statements_df(spark, rows).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        stream_df = spark.readStream.schema(
            make_statements_df(spark, []).schema
        ).parquet(str(tmp_path / "in"))
        job = SchemalessItems(spark, str(tmp_path / "job")).drain(stream_df)
        return job, dict(
            to_tuples(job.table.failed_statements(), "write_id", "problem")
        )

    job, failures = run_batch(
        (1, "u", "INSERT", '{"name": "first", "nickname": "gone"}'),
        (3, "u", "INSERT", '{"name": "second", "age": "unknown"}'),
        (4, "u", "INSERT", '{"name": "third", "age": 3}'),
        (5, "u", "UPDATE", '{"city": "Padova"}'),
    )
    schema = "name string, age int, city string"
    assert to_tuples(job.table.columns(schema)) == [("u", "first", None, "Padova")]
    assert failures == {3: "item_exists", 4: "item_exists"}

    job, failures = run_batch((2, "u", "DELETE", None))
    job.compact()
    assert to_tuples(job.table.columns(schema)) == [("u", "second", None, "Padova")]
    assert failures == {4: "item_exists"}
    live_paths = {*map(str, tmp_path.glob("job/cells/table-*"))} - {
        *job.table.obsolete_paths()
    }
    attributes_df = spark.read.parquet(*live_paths, recursiveFileLookup=True).select(
        "attribute_name"
    )
    assert {name for (name,) in to_tuples(attributes_df)} == {
        None,
        "name",
        "age",
        "city",
    }
