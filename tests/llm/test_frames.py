"""Test scratch tables and the shuffle cleanup config that entry points use when writing them."""

import pytest
from pyspark.sql.conf import RuntimeConfig

from opslake.llm.frames import SHUFFLE_CLEANUP_CONF, freeing_shuffles, stored

(SETTING,) = SHUFFLE_CLEANUP_CONF


def test_materializing_table_does_not_modify_session_config(spark, monkeypatch):
    monkeypatch.setattr(
        RuntimeConfig, "set", lambda *args: pytest.fail(f"changed {args}")
    )
    assert stored(spark.range(9).repartition(2)).count() == 9


def test_shuffle_cleanup_is_enabled_only_while_entry_point_runs(spark):
    @freeing_shuffles
    def raise_with_conf_value(session):
        raise RuntimeError(session.conf.get(SETTING))

    with pytest.raises(RuntimeError, match="true"):
        raise_with_conf_value(spark)
    assert spark.conf.get(SETTING) == "false"
