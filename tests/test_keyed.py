"""Tests for skewed joins and broadcast size checks."""

import pytest

from cardsieve.operators.keyed import (
    MAX_BROADCAST_ROWS,
    lookup_join,
    prefilter_by_keys,
    salts_for_hot_keys,
    split_by_bloom_filter,
    broadcast_or_shuffle_join,
)
from cardsieve.session import defaults_applied
from tests.builders import get_physical_plan

# Thresholds scaled down so that a small table is planned like a large one.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    with defaults_applied(spark, LARGE_TABLE_CONF):
        yield spark.range(90_000).selectExpr(
            "if(id % 3 = 0, 'hot', string(id)) AS key", "id"
        )


def test_skew_join_applies_when_lookup_is_aggregated_by_join_key(rows):
    joined_df = lookup_join(rows, rows.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_is_broadcast_only_within_row_limit(rows):
    def get_join_plan(size):
        return get_physical_plan(
            broadcast_or_shuffle_join(
                rows, rows.select("key"), ["key"], "left_semi", size
            )
        )

    assert "Broadcast" in get_join_plan(MAX_BROADCAST_ROWS)
    assert "Broadcast" not in get_join_plan(MAX_BROADCAST_ROWS + 1)


def test_prefilter_is_skipped_above_broadcast_limit(spark, rows):
    assert prefilter_by_keys(rows, spark.range(5, 8), ["id"]).count() == 3
    assert prefilter_by_keys(rows, spark.range(MAX_BROADCAST_ROWS + 1), ["id"]) is rows


def test_bloom_filter_keeps_all_matches_and_stays_selective_above_broadcast_limit(
    spark,
):
    keys_df = spark.range(2 * MAX_BROADCAST_ROWS)
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(-10_000, 1_000), keys_df, ["id"]
    )
    assert candidates_df.filter("id >= 0").count() == 1_000
    assert 11_000 - unmatched_df.count() == candidates_df.count() < 1_100


def test_only_hot_keys_are_salted(rows):
    assert salts_for_hot_keys(rows, "key") == {"hot": 3}
    assert salts_for_hot_keys(rows.limit(0), "key") == {}
