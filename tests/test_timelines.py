"""Ordered operators match a brute-force reference whether or not a key is split into blocks."""

import math
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from cardsieve.operators import keyed
from cardsieve.operators.ranks import exact_percentiles, with_rank
from cardsieve.operators.timelines import (
    Timelines,
    TrailingMax,
    trailing_count,
    trailing_spend,
)
from cardsieve.schemas import TRANSACTION
from tests.builders import (
    CARD,
    OTHER_CARD,
    make_df,
    collect_records,
    make_transaction,
    values,
)


@pytest.fixture(scope="module")
def rows():
    """Skewed transactions for two cards, with many ties and rows exactly one window apart."""
    rng = Random(5)
    return [
        make_transaction(
            index,
            150 * rng.randint(-60, 60) + rng.choice([0, 0, 1e-6, -1e-6, 10**6]),
            card_id=rng.choice([CARD, CARD, CARD, OTHER_CARD]),
            amount=f"{rng.randrange(999_999)}.{rng.randrange(10**9):09d}",
        )
        for index in range(400)
    ]


def make_timelines(spark, rows):
    df = make_df(spark, TRANSACTION, rows)
    return Timelines(df, ["card_id"], "publish_time", busy_rows=200), df


@pytest.mark.parametrize("earlier_only", [False, True])
def test_trailing_aggregates_match_brute_force(spark, rows, earlier_only):
    def get_window_amounts(row, seconds):
        span = timedelta(seconds=seconds)
        zero = timedelta()
        card_rows = (other for other in rows if other["card_id"] == row["card_id"])
        ages = (
            (row["publish_time"] - other["publish_time"], other) for other in card_rows
        )
        excluded = zero if earlier_only else span
        return [
            other["amount"]
            for age, other in ages
            if zero <= age <= span and age != excluded
        ]

    timelines, df = make_timelines(spark, rows)
    result_df = timelines.trailing(
        df,
        earlier_only=earlier_only,
        uses=trailing_count(300),
        spend=trailing_spend(3600),
        largest=TrailingMax(col("amount"), 900),
    )
    actual = collect_records(result_df)
    assert len(actual) == len(rows)
    for row in actual:
        assert row["uses"] == len(get_window_amounts(row, 300))
        assert row["spend"] == sum(get_window_amounts(row, 3600))
        assert row["largest"] == max(get_window_amounts(row, 900), default=None)


@pytest.mark.parametrize("broadcast_limit", [0, keyed.MAX_BROADCAST_ROWS])
def test_attaches_previous_row_per_card(spark, rows, monkeypatch, broadcast_limit):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", broadcast_limit)
    expected, latest_id_by_card = {}, {}
    for row in sorted(rows, key=lambda row: (row["publish_time"], row["message_id"])):
        expected[row["message_id"]] = latest_id_by_card.get(row["card_id"])
        latest_id_by_card[row["card_id"]] = row["message_id"]
    timelines, df = make_timelines(spark, rows)
    previous_id = col("previous.message_id")
    result_df = timelines.with_previous(df, "message_id").withColumn(
        "before", previous_id
    )
    assert values(result_df, "message_id", "before") == sorted(expected.items())


@pytest.fixture(scope="module")
def groups():
    rng = Random(6)
    return {
        "one": [7],
        "two": [-1, 1],
        "equal": [5] * 40,
        "close": [10**17 + rng.randrange(50) for _ in range(200)],
        "wide": [rng.randint(-9, 9) * 10 ** rng.randrange(15) for _ in range(301)],
    }


def make_grouped_values_df(spark, groups):
    rows = (
        {"key": key, "value": value} for key, group in groups.items() for value in group
    )
    return make_df(spark, "key string, value bigint", rows)


def test_exact_percentiles(spark, groups):
    percentiles = {"low": 1, "middle": 50, "high": 99, "top": 100}
    expected = [
        (
            key,
            *(
                sorted(group)[math.ceil(len(group) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, group in sorted(groups.items())
    ]
    result_df = exact_percentiles(
        make_grouped_values_df(spark, groups), ["key"], "value", **percentiles
    )
    assert values(result_df) == expected


def test_equal_values_share_a_rank(spark, groups):
    expected = sorted(
        (key, value, 1 + sum(other < value for other in group))
        for key, group in groups.items()
        for value in group
    )
    assert (
        values(
            with_rank(
                make_grouped_values_df(spark, groups), ["key"], col("value"), "rank"
            )
        )
        == expected
    )
