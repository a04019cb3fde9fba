"""Tests for timer-based item expiry (TTL) across micro-batches and restarts."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import to_json

from opslake.plans.common import NOW
from opslake.sources.tables import stream_table
from opslake.streaming import expiry
from opslake.streaming.expiry import ItemExpiry
from opslake.streaming.state import read_state
from tests.support import (
    assert_same_rows,
    at,
    append_table_file,
    compute_expected_rows,
    make_df,
    to_tuples,
)


def write(number, user, verb, second, expires=None, delay=0, **attributes):
    row = {
        "write_id": number,
        "user_id": user,
        "verb": verb,
        "replica_region": "r",
        **attributes,
    }
    expires_at = None if expires is None else int(at(expires).timestamp())
    timestamps = {"written_at": at(second), "received_at": at(second + delay)}
    return {**row, **timestamps, "expires_at": expires_at}


def test_timer_fires_for_idle_key_and_is_rescheduled_on_write(
    spark, tmp_path, two_partitions
):
    def run_batch(*rows):
        append_table_file(tmp_path, "item_writes", rows)
        job = ItemExpiry(spark, str(tmp_path / "job"), max_delay_seconds=100)
        return job.drain(stream_table(spark, str(tmp_path), "item_writes"))

    def get_removals(job):
        return sorted(
            to_tuples(job.removals.read(), "user_id", "expired_at", "last_write_id")
        )

    users = ["idle", "moved", "deleted"]
    job = run_batch(
        *(
            write(write_id, user, "PUT", 0, expires=50)
            for write_id, user in enumerate(users)
        ),
        write(3, "forever", "PUT", 150),
    )
    assert get_removals(job) == []

    job = run_batch(
        write(4, "moved", "UPDATE", 50, expires=900, delay=100),
        write(5, "deleted", "DELETE", 50, delay=100),
        write(6, "idle", "UPDATE", 49, expires=900, delay=102),
        write(7, "renewed", "PUT", 151, expires=200),
        write(8, "renewed", "UPDATE", 199, expires=900, delay=100),
        write(9, "forever", "INSERT", 400, expires=1),
    )
    assert get_removals(job) == sorted(
        (user, at(50), write_id) for write_id, user in enumerate(users)
    )
    timers_df = read_state(spark, job.folder, readRegisteredTimers="true")
    assert_same_rows(
        timers_df.selectExpr(
            "key.key", "timestamp_millis(expiration_timestamp_ms - 1)"
        ),
        [("renewed", at(900)), ("forever", at(400))],
    )
    assert dict(to_tuples(job.items(), "user_id", "last_write_id")) == {
        "forever": 3,
        "renewed": 8,
    }

    job = run_batch(
        write(10, "renewed", "DELETE", 160), write(11, "unknown", "PUT", 0, expires=-5)
    )
    assert dict(to_tuples(job.ignored.read(), "write_id", "reason")) == {
        6: "too_late",
        10: "out_of_order",
    }
    assert get_removals(job)[3:] == [("unknown", at(0), 11)]


def test_output_is_unaffected_by_batching_paging_duplicates_and_crash(
    spark, tmp_path, two_partitions, crash_before_writing, monkeypatch
):
    monkeypatch.setattr(expiry, "_PAGE_STATEMENTS", 7)
    monkeypatch.setattr(expiry, "_SORTED_AT_ONCE", 30)
    rng, rows = random.Random(2), []
    for write_id in range(900):
        second = 3600 * rng.randrange(500)
        user = rng.choice(["hot"] * 5 + list("abcdefghij"))
        verb = rng.choice(["PUT", "INSERT", "INSERT", "UPDATE", "UPDATE", "DELETE"])
        expires = rng.choice([None, second + 3600 * rng.randint(-2, 30), 10**10])
        delay = rng.choice([0, 5, 3600 * 47, 3600 * 48, 3600 * 48 + 1])
        email = rng.choice([None, f"{write_id}@example.org"])
        rows.append(write(write_id, user, verb, second, expires, delay, email=email))
    rows = sorted(rows + rows[::5], key=lambda row: row["received_at"])

    def run_job():
        job = ItemExpiry(spark, str(tmp_path / "job"))
        return job.drain(stream_table(spark, str(tmp_path), "item_writes"))

    append_table_file(tmp_path, "item_writes", rows[:300])
    assert run_job().removals.read().count() > 0
    append_table_file(tmp_path, "item_writes", rows[290:700])
    with crash_before_writing("ignored"):
        run_job()
    append_table_file(tmp_path, "item_writes", rows[700:])
    job = ItemExpiry(spark, str(tmp_path / "job"))
    job.finish(stream_table(spark, str(tmp_path), "item_writes"), NOW)

    assert_same_rows(
        job.removals.read(), compute_expected_rows("item_expiry_stream", tmp_path)
    )
    delays = {row["write_id"]: row["received_at"] - row["written_at"] for row in rows}
    late_ids = [
        (write_id,)
        for write_id, delay in delays.items()
        if delay.total_seconds() > 3600 * 48
    ]
    assert_same_rows(job.ignored.read().select("write_id"), late_ids)


def make_statement_stream(spark, input_dir, rows, columns):
    """Build a statement stream with written_at and received_at set to start + write_id seconds."""
    timestamped_rows = [
        (write_id, at(write_id), at(write_id), *rest) for write_id, *rest in rows
    ]
    schema = f"write_id long, written_at timestamp, received_at timestamp, verb string, {columns}"
    make_df(spark, timestamped_rows, schema).write.parquet(str(input_dir))
    return spark.readStream.schema(schema).parquet(str(input_dir))


def test_schemaless_items_expire_by_custom_ttl_attribute(
    spark, tmp_path, two_partitions
):
    expires_at = int(at(50).timestamp())
    statements = [
        (1, "INSERT", "grown", json.dumps({"ttl": expires_at, "tags": ["a"]})),
        (
            2,
            "UPDATE",
            "grown",
            json.dumps({"ttl": expires_at + 0.25, "address": {"city": None}}),
        ),
        (3, "PUT", "saved", json.dumps({"ttl": expires_at})),
        (4, "UPDATE", "saved", '{"ttl": null}'),
        (5, "PUT", "quoted", json.dumps({"ttl": str(expires_at), "expires_at": 1})),
        (6, "PUT", "empty", "{}"),
        (7, "INSERT", "empty", '{"ttl": 1}'),
        (8, "PUT", "grown", '{"ttl": 1'),
        (9, "PUT", None, '{"ttl": 1}'),
        (10, "PUT", "past", '{"ttl": 1e3}'),
        (11, "DELETE", "past", None),
    ]
    stream_df = make_statement_stream(
        spark, tmp_path / "in", statements, "item_key string, item_json string"
    )
    job = ItemExpiry(
        spark, str(tmp_path / "job"), key="item_key", attributes=None, expires="ttl"
    )
    job.finish(stream_df, until=at(100))

    removals_df = job.removals.read().withColumn("item", to_json("item"))
    merged_json = f'{{"address":{{"city":null}},"tags":["a"],"ttl":{expires_at}.25}}'
    assert_same_rows(
        removals_df,
        [
            ("grown", 1, at(50.25), 2, merged_json),
            ("past", 1, at(10), 10, '{"ttl":1000}'),
        ],
    )
    assert dict(to_tuples(job.items().drop("item"))) == {
        "saved": 4,
        "quoted": 5,
        "empty": 6,
    }
    ignored_rows = to_tuples(job.ignored.read(), "write_id", "reason")
    assert dict(ignored_rows) == {8: "not_an_object", 9: "no_key"}


def test_preserves_custom_key_and_attribute_types(spark, tmp_path, two_partitions):
    attribute_types = {
        "seen": "timestamp",
        "token": "binary",
        "parts": "array<double>",
        "until": "int",
    }
    values = at(0.000001), b"\x00\xff", [1e-20, None], int(at(50).timestamp())
    columns = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {"session": "int", **attribute_types}.items()
    )
    stream_df = make_statement_stream(
        spark, tmp_path / "in", [(1, "PUT", 7, *values)], columns
    )
    job = ItemExpiry(
        spark,
        str(tmp_path / "job"),
        key="session",
        attributes=attribute_types,
        expires="until",
    )
    assert to_tuples(job.finish(stream_df, until=at(100)).removals.read()) == [
        (7, 1, at(50), 1, *values)
    ]


def test_stateful_processor_input_and_output_use_only_string_and_bigint(
    spark, tmp_path, monkeypatch
):
    captured_fields = []
    original_transform = GroupedData.transformWithState

    def spy_transform(grouped_data, processor, output_schema, *modes):
        captured_fields.extend(
            [*grouped_data._df.drop("_clock").schema, *output_schema]
        )
        return original_transform(grouped_data, processor, output_schema, *modes)

    monkeypatch.setattr(GroupedData, "transformWithState", spy_transform)
    append_table_file(tmp_path, "item_writes", [])
    job = ItemExpiry(spark, str(tmp_path / "job"))
    job.prepare(stream_table(spark, str(tmp_path), "item_writes"))
    assert {field.dataType.simpleString() for field in captured_fields} == {
        "string",
        "bigint",
    }


@pytest.mark.parametrize(
    ("kind", "extra"), [("double", 1e-300), ("array<binary>", [b"\xff"])]
)
def test_preserves_edge_case_values_in_expired_and_ignored_rows(
    spark, tmp_path, two_partitions, kind, extra
):
    # Synthetic email address that exercises JSON escaping.
    email = ' "\\\n\x00\u2028é\U0001f642'
    credit = Decimal("-0.10")
    expires_at = int(at(5).timestamp())
    schema = f"""write_id long, user_id string, verb string, written_at timestamp,
        received_at timestamp, email string, credit decimal(12,2), expires_at long, extra {kind}"""
    late_rows = [
        (1, "a", "PUT", at(0.000001), at(200.999999), email, credit, 2**63 - 1, extra),
        (2, None, None, at(0), at(200), "", None, None, None),
    ]
    on_time_rows = [
        (3, None, "PUT", at(1), at(1), email, credit, expires_at, None),
        (4, "", "PUT", at(1), at(1), None, None, expires_at, None),
        (4, "", "UPDATE", at(1), at(1), "same id", None, None, None),
        (5, "", None, at(2), at(2), None, None, None, None),
    ]
    make_df(spark, (late_rows + on_time_rows) * 2, schema).write.parquet(
        str(tmp_path / "in")
    )
    stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    attribute_types = {
        "email": "string",
        "credit": "decimal(12,2)",
        "expires_at": "bigint",
    }
    job = ItemExpiry(
        spark, str(tmp_path / "job"), max_delay_seconds=100, attributes=attribute_types
    )
    job.drain(stream_df)

    assert_same_rows(job.ignored.read(), [(*row, "too_late") for row in late_rows])
    assert_same_rows(
        job.removals.read(),
        [
            (None, 1, at(5), 3, email, credit, expires_at),
            ("", 1, at(5), 4, None, None, expires_at),
        ],
    )
