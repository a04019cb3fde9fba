"""What streams write to the operation log."""

import json

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, isnotnull

from opslake.operators.logs import compute_stream_totals
from opslake.plans.logs import stream_operation_log
from opslake.sinks.operation_log import OperationLog
from opslake.sources.tables import stream_table
from opslake.streaming.logged import LoggedStream, StreamLog
from tests.support import assert_same_rows, append_table_file, to_tuples

STREAM_FILTERS = {
    "store_events": (
        "storage_events",
        "detail.bucket.name <> '' AND detail.object.key <> ''",
    ),
    "store_samples": ("metric_points", "metric_value IS NOT NULL"),
    "store_errors": ("log_lines", "contains(message, '[ERROR]')"),
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes one metrics file per list of values and streams the table."""

    def append_and_stream(*batches):
        for values in batches:
            append_table_file(
                tmp_path, "metric_points", [{"metric_value": value} for value in values]
            )
        return stream_table(spark, str(tmp_path), "metric_points", max_files=1)

    return append_and_stream


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_logged_row_counts_match_source_tables(spark, data_root, tables):
    expected = []
    for operation, (table, predicate) in STREAM_FILTERS.items():
        relation = duckdb.read_parquet(str(data_root / tables / f"{table}.parquet"))
        rows_read = len(relation)
        rows_written = len(relation.filter(predicate))
        expected.append(
            (operation, rows_read, rows_written, rows_read - rows_written, 1)
        )
    assert_same_rows(stream_operation_log(spark, str(data_root / tables)), expected)


def test_failure_is_logged_and_retried_batch_is_counted_once(
    spark, tmp_path, feed, crash_before_writing
):
    log = OperationLog(spark, str(tmp_path / "log"))
    downstream_job = LoggedStream(
        spark, f"{tmp_path}/copy", OperationLog(spark, f"{tmp_path}/other"), "c"
    )

    def run_job(*batches):
        job = LoggedStream(
            spark,
            f"{tmp_path}/job",
            log,
            "big",
            col("metric_value") > 1,
            downstream_job,
        )
        return job.drain(feed(*batches))

    run_job([1.0, 2.0, None])
    with crash_before_writing("copy/kept"):
        run_job([3.0, 3.0])
    job = run_job([])

    assert job.kept.read().count() == downstream_job.kept.read().count() == 3
    totals_df = compute_stream_totals(log.read(), ["big", "idle"])
    assert_same_rows(totals_df, [("big", 5, 3, 2, 4), ("idle", 0, 0, 0, 0)])
    [(details,)] = to_tuples(log.read().filter("outcome = 'error'"), "details")
    assert "simulated crash" in json.loads(details)["error"]


def test_listener_logs_query_with_arbitrary_sink(spark, tmp_path, feed):
    log = OperationLog(spark, str(tmp_path / "log"))
    listener = StreamLog(log, "inverses")
    filtered_df = listener.counted(
        feed([1.0, None], [2.0]), keep=isnotnull("metric_value")
    )
    writer = filtered_df.selectExpr("1 / metric_value AS inverse").writeStream
    query = listener.attach(
        writer.start(f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/job")
    )
    query.processAllAvailable()
    feed([0.0])
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)

    assert to_tuples(compute_stream_totals(log.read(), ["inverses"])) == [
        ("inverses", 3, 2, 1, 3)
    ]
    [(details,)] = to_tuples(log.read().filter("outcome = 'error'"), "details")
    assert "DIVIDE_BY_ZERO" in details


def test_stream_continues_after_log_failure_and_backfills_entries(
    spark, tmp_path, feed, caplog
):
    (tmp_path / "log").write_text("a file where the log's folder should be")
    log = OperationLog(spark, str(tmp_path / "log"))
    job = LoggedStream(spark, str(tmp_path / "job"), log, "all").drain(
        feed([1.0], [2.0])
    )
    assert (
        job.kept.read().count() == 2
        and "could not write to the operation log" in caplog.text
    )

    (tmp_path / "log").unlink()
    job.drain(feed([3.0]))
    assert to_tuples(compute_stream_totals(log.read(), ["all"])) == [
        ("all", 3, 3, 0, 3)
    ]
