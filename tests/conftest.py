"""Shared fixtures: the Spark session, test data, and settings that force large-data query plans."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from opslake.operators.joins import MAX_BROADCAST_BYTES_SETTING
from opslake.operators.skew import MAX_GROUP_ROWS_SETTING
from opslake.session import build_session
from opslake.sinks.tables import Table
from tests.support import settings


def pytest_addoption(parser):
    parser.addoption(
        "--thorough", action="store_true", help="also run the tests marked slow"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough", default=False):
        slow_items = [item for item in items if item.get_closest_marker("slow")]
        config.hook.pytest_deselected(items=slow_items)
        items[:] = [item for item in items if item not in slow_items]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour offset and DST expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Lower the thresholds so that small inputs trigger skew handling and are not broadcast."""
    with settings(
        spark, {MAX_GROUP_ROWS_SETTING: "5", MAX_BROADCAST_BYTES_SETTING: "0"}
    ):
        yield


@pytest.fixture
def two_partitions(spark):
    """Use two shuffle partitions to limit per-partition state store overhead in stateful streams."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_scale(request):
    """Run a test with both the small-data and large-data query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def crash_before_writing(monkeypatch):
    """Return a context manager that injects and expects a write failure for a table path suffix."""

    @contextmanager
    def inject_write_failure(path_suffix):
        def write_or_raise(table, *args, **kwargs):
            if table.path.endswith(f"/{path_suffix}"):
                raise RuntimeError("simulated crash")
            return original_write(table, *args, **kwargs)

        original_write = Table._write
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Table, "_write", write_or_raise)
            yield

    return inject_write_failure
