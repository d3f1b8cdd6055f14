"""Tests for per-DataFrame config overrides and concurrent actions."""

import pytest

from linkloom.operators.execution import run_concurrently, with_settings
from linkloom.session import build_session

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_config_overrides_apply_only_to_given_dataframe(spark):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.session.timeZone", "Pacific/Fiji")
    for session in (other_session, spark):
        df = with_settings(
            session.sql("SELECT current_timezone()"), {SHUFFLE_PARTITIONS_KEY: "3"}
        )
        assert df.first()[0] == session.conf.get("spark.sql.session.timeZone")
        assert (
            df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY),
            session.conf.get(SHUFFLE_PARTITIONS_KEY),
        ) == ("3", original_partitions)
    assert (
        with_settings(spark.range(1), {}).sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
        == original_partitions
    )


def test_with_settings_copies_config_added_by_later_builder(spark):
    build_session(settings={"spark.driver.maxResultSize": "2g"})
    assert (
        with_settings(spark.range(1), {}).sparkSession.conf.getAll == spark.conf.getAll
    )


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
