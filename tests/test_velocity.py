"""Tests for sliding and tumbling window assignment and per-window transaction counts."""

from collections import Counter
from random import Random

import pytest

from cardsieve.operators.velocity import (
    attach_velocity,
    filter_burst_rows,
    high_velocity_windows,
    assign_sliding_windows,
    assign_tumbling_windows,
)
from cardsieve.rules import VelocityRule
from cardsieve.schemas import TRANSACTION
from tests.builders import (
    CARD,
    NOON,
    OTHER_CARD,
    timestamp_at,
    make_df,
    collect_records,
    make_transaction,
    values,
)

# Each case is (payment times in seconds, start minute of the first window, count per window).
VELOCITY_CASES = {
    "alone": ([0], -4, [1] * 5),
    "simultaneous": ([30] * 6, -4, [6] * 5),
    "overlapping": ([10, 70, 130], -4, [1, 2, 3, 3, 3, 2, 1]),
    "end excluded": ([0, 300], -4, [1] * 10),
    "just inside": ([0, 299.999999], -4, [1, 1, 1, 1, 2, 1, 1, 1, 1]),
    "across a boundary": (range(295, 305), 0, [5, 10, 10, 10, 10, 5]),
    "between the slides": (range(30, 306, 55), -4, [1, 2, 3, 4, 5, 5, 4, 3, 2, 1]),
}


def payments(spark, events):
    rows = (
        make_transaction(n, seconds, card_id=card)
        for n, (card, seconds) in enumerate(events)
    )
    return make_df(spark, TRANSACTION, rows)


@pytest.fixture(scope="module")
def windowed(spark):
    events = [
        (name, seconds)
        for name, (times, _, _) in VELOCITY_CASES.items()
        for seconds in times
    ]
    return collect_records(attach_velocity(payments(spark, events)))


@pytest.mark.parametrize("name", VELOCITY_CASES)
def test_attaches_per_card_window_count_to_every_row(windowed, name):
    _, first_minute, counts = VELOCITY_CASES[name]
    actual = Counter(
        (row["window_start"], row["window_end"], row["window_tx_count"])
        for row in windowed
        if row["card_id"] == name
    )
    window_counts = enumerate(counts, first_minute)
    assert actual == {
        (timestamp_at(60 * minute), timestamp_at(60 * minute + 300), n): n
        for minute, n in window_counts
    }


def test_assigns_each_payment_to_five_windows_and_preserves_columns(windowed):
    assert set(Counter(row["message_id"] for row in windowed).values()) == {5}
    assert set(TRANSACTION.names) < set(windowed[0])


def test_count_equal_to_threshold_is_not_a_burst(spark):
    df = payments(spark, [(CARD, 0)] * 6 + [(OTHER_CARD, 0)] * 5)
    assert values(high_velocity_windows(df), "card_id", "tx_count") == [(CARD, 6)] * 5


def test_custom_rule_matches_spark_windows_including_pre_epoch_timestamps(spark):
    rule = VelocityRule(window_seconds=90, slide_seconds=30, threshold=3)
    rng = Random(4)
    times = (rng.randint(-900, 900) - NOON.timestamp() for _ in range(100))
    df = payments(
        spark, [(rng.choice([CARD, OTHER_CARD]), seconds) for seconds in times]
    )
    expected_df = df.selectExpr(
        "*", "window(publish_time, '90 seconds', '30 seconds')"
    ).selectExpr(
        "message_id",
        "window.start",
        "count(*) OVER (PARTITION BY card_id, window) AS held",
    )
    velocity_df = attach_velocity(df, rule=rule)
    assert values(
        velocity_df, "message_id", "window_start", "window_tx_count"
    ) == values(expected_df)
    windowed_df = assign_sliding_windows(df, "publish_time", rule)
    assert values(windowed_df, "message_id", "window_start") == values(
        expected_df.drop("held")
    )
    expected_bursts_df = expected_df.filter("held > 3").select("message_id").distinct()
    assert values(filter_burst_rows(df, rule=rule), "message_id") == values(
        expected_bursts_df
    )


def test_tumbling_window_includes_start_and_excludes_end(spark):
    df = assign_tumbling_windows(
        payments(spark, [(CARD, 299.9), (CARD, 300)]), "publish_time", 300
    )
    assert values(df, "window_start", "window_end") == [
        (NOON, timestamp_at(300)),
        (timestamp_at(300), timestamp_at(600)),
    ]


@pytest.mark.parametrize("window, slide", [(300, 0), (60, 120), (300, 90), (14, 7)])
def test_rejects_invalid_window_and_slide_combinations(window, slide):
    with pytest.raises(ValueError, match="slide_seconds"):
        VelocityRule(window, slide)
