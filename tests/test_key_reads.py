"""Tests for key lookups and parameterized SQL on hash-bucketed tables."""

from decimal import Decimal

import duckdb
import pytest
from pyspark.sql.functions import concat, lit

from opslake.jobs.statements import Statement, bind_statement, run_statements
from opslake.sinks import hashed
from opslake.sinks.hashed import BucketedTable
from opslake.sinks.operation_log import OperationLog
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_df,
    count_rows_scanned,
    settings,
    to_tuples,
)

# Synthetic values that would alter a statement if interpolated into its SQL text.
SQL_INJECTION_KEYS = [
    "x' OR '1'='1",
    "'; DROP TABLE items; --?",
    "\\",
    "\\'",
    "${spark.app.name}",
    ":a ?\n",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("hashed") / "it's here"
    base_df = spark.range(8000).selectExpr("concat('k', id) AS name", "id AS n")
    injection_df = make_df(
        spark, [(key, -1) for key in SQL_INJECTION_KEYS], "name string, n long"
    )
    BucketedTable.create(base_df.union(injection_df), str(path), "name", buckets=16)
    return path


@pytest.fixture
def table(spark, folder):
    """Reopen the table without a catalog entry, as a new session would."""
    spark.sql(f"DROP TABLE {BucketedTable(spark, str(folder)).name}")
    return BucketedTable(spark, str(folder))


def test_single_key_lookup_scans_one_bucket(spark, folder, table):
    assert to_tuples(table.get(["k7"])) == [("k7", 7)]
    assert 0 < count_rows_scanned(table.get(["k7"])) < 8000 / 8
    with settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        assert "SelectedBucketsCount: 1 out of 16" in get_physical_plan(
            table.get(["k7"])
        )
    with pytest.raises(FileExistsError):
        BucketedTable.create(table.read(), str(folder), "name")


def test_bloom_filter_skips_scan_for_missing_key(folder, table):
    files = [str(path) for path in folder.rglob("*.parquet")]
    offsets_sql = "SELECT bloom_filter_offset FROM parquet_metadata(?) WHERE path_in_schema = 'name'"
    assert len(files) == 16 and all(
        row[0] for row in duckdb.execute(offsets_sql, [files]).fetchall()
    )
    assert count_rows_scanned(table.get(["k7x"])) == 0


@pytest.mark.parametrize("count", [20, 5000])
def test_batch_lookup_does_not_shuffle_table(spark, table, monkeypatch, count):
    plans, original_join = [], hashed.join_lookup

    def join_spy(requests_df, table_df, *args):
        plans.append(get_physical_plan(table_df))
        return original_join(requests_df, table_df, *args)

    monkeypatch.setattr(hashed, "join_lookup", join_spy)
    lookup_ids = [*range(0, 3 * count, 3), 3, 3, None]
    requests_df = make_df(spark, [(n,) for n in lookup_ids], "asked long")
    result_df = table.get_all(requests_df.withColumn("name", concat(lit("k"), "asked")))
    expected = [
        (n, True, n) if n in range(8000) else (n, False, None) for n in lookup_ids
    ]
    assert_same_rows(result_df.select("asked", "found", "n"), expected)
    assert "Exchange" not in plans[0].partition("FileScan")[0]


def test_bound_parameters_prevent_sql_injection(spark, table):
    statements = [
        Statement("SELECT name FROM items WHERE name = ?", [key])
        for key in SQL_INJECTION_KEYS
    ]
    results = run_statements(spark, table.name, statements)
    assert results.errors == {}
    assert_same_rows(results.all_rows(), list(enumerate(SQL_INJECTION_KEYS, 1)))
    assert (
        0
        < count_rows_scanned(bind_statement(spark, table.name, statements[0]))
        < 8000 / 8
    )


def test_failed_statements_are_reported_without_aborting_batch(spark, tmp_path, table):
    log = OperationLog(spark, str(tmp_path))
    statements = [
        Statement(
            "SELECT n FROM t WHERE n BETWEEN :a AND :b;", {"a": 1, "b": Decimal("2.5")}
        ),
        Statement("SELECT * FROM t WHERE name = ?"),
        Statement(f"DROP TABLE {table.name}"),
        Statement(f"INSERT INTO {table.name} VALUES ('new', 1)"),
        Statement("SELECT 1 / (n - ?) FROM t", [5]),
        Statement(
            f"SELECT count(*) AS total FROM {table.name} WHERE name <> ? -- why?",
            [None],
        ),
        Statement("SELECT absent FROM t"),
    ]
    results = run_statements(spark, table.name, statements, alias="t", log=log)
    assert_same_rows(results.all_rows(), [(1, 1, None), (1, 2, None), (6, None, 0)])
    assert (
        sorted(results.errors) == [2, 3, 4, 5, 7]
        and "DIVIDE_BY_ZERO" in results.errors[5]
    )
    assert to_tuples(log.read(), "outcome") == [("error",)] * 5
    assert table.read().count() == 8000 + len(SQL_INJECTION_KEYS)
    assert (
        to_tuples(
            run_statements(spark, f"{table.name}; --", statements[:1], "t").all_rows()
        )
        == []
    )


def test_large_batch_lookup_prunes_buckets(spark, tmp_path, at_any_scale):
    source_df = spark.range(2000).selectExpr("id", "id * 2 AS twice")
    table = BucketedTable.create(source_df, str(tmp_path), "id", buckets=8)
    for file in tmp_path.rglob("*_0000[2-7].*parquet"):
        # Corrupt the file so the read fails unless this bucket is pruned.
        file.write_bytes(b"no longer Parquet")
    requests_df = (
        spark.range(2400).filter("pmod(hash(id), 8) < 2").selectExpr("int(id) AS id")
    )
    expected = [
        (key, 2 * key if key < 2000 else None, key < 2000)
        for (key,) in requests_df.collect()
    ]
    assert len(expected) > 500
    assert_same_rows(table.get_all(requests_df), expected)


def test_upserts_and_deletes_create_new_snapshot_without_shuffling_table(
    spark, tmp_path, monkeypatch
):
    source_df = spark.range(2000).selectExpr("id * 2 AS new", "id")
    table = BucketedTable.create(source_df, str(tmp_path / "first"), "id", buckets=4)
    plans, original_store = [], table._store

    def store_spy(df, *args):
        plans.append(get_physical_plan(df))
        return original_store(df, *args)

    monkeypatch.setattr(table, "_store", store_spy)
    upserts_df = spark.range(1990, 2010).selectExpr("int(id) AS id", "'put' AS note")
    deletes_df = make_df(spark, zip([None, 5, 5, 1990, 9999]), "id long")
    updated_table = table.changed(str(tmp_path / "second"), upserts_df, deletes_df)

    unchanged_rows = [(2 * n, n, None) for n in range(1990) if n != 5]
    assert_same_rows(
        updated_table.read(),
        unchanged_rows + [(None, n, "put") for n in range(1990, 2010)],
    )
    assert "Exchange" not in plans[0].partition("FileScan")[0]
    assert len(list(tmp_path.glob("second/*/*.parquet"))) == 4
    assert (
        to_tuples(updated_table.get([2005])) == [(None, 2005, "put")]
        and table.read().count() == 2000
    )
    with pytest.raises(Exception, match="put twice"):
        table.changed(str(tmp_path / "third"), upserts_df.union(upserts_df))
