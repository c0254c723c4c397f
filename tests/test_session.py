"""Tests that session helpers restore the caller's SparkSession state and propagate errors."""

import pytest
from cardsieve.session import cached, defaults_applied, meanwhile, run_concurrently

MAX_PARTITION_NUM_KEY = "spark.sql.files.maxPartitionNum"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_defaults_respect_user_config_and_last_until_outermost_block_exits(spark):
    with defaults_applied(
        spark, {MAX_PARTITION_NUM_KEY: "5", SHUFFLE_PARTITIONS_KEY: "99"}
    ):
        with defaults_applied(spark, {MAX_PARTITION_NUM_KEY: "6"}):
            assert (
                spark.conf.get(MAX_PARTITION_NUM_KEY),
                spark.conf.get(SHUFFLE_PARTITIONS_KEY),
            ) == ("5", "8")
        assert spark.conf.get(MAX_PARTITION_NUM_KEY) == "5"
    assert spark.conf.get(MAX_PARTITION_NUM_KEY, None) is None


def test_concurrent_action_failure_propagates_and_cache_is_released(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        run_concurrently(spark, df.count, lambda: 1 / 0)
    assert not df.is_cached


def test_background_action_failure_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        spark.range(3).count()
