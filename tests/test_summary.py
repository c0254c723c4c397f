"""Tests for Silver's transaction and window grains and Gold's daily metrics."""

from decimal import Decimal

import pytest

from cardsieve.functions.times import DAY
from cardsieve.operators.silver import aggregate_with_window_counts
from cardsieve.operators.summary import daily_summary
from cardsieve.schemas import GOLD, SILVER_ROW
from tests.builders import (
    OTHER_CARD,
    timestamp_at,
    make_df,
    collect_records,
    make_silver_row,
)

HIGH = {"risk_zone": "HIGH_RISK"}
MEDIUM = {"risk_zone": "MEDIUM_RISK"}
# Each case pairs one day's transactions with the expected metrics.
DAILY_SUMMARY_CASES = {
    "nothing flagged": (
        [{"risk_score": 99}],
        {
            "total_flagged": 0,
            "total_amount_flagged": 0,
            "fraud_rate_pct": 0,
            "top_risk_zone": None,
        },
    ),
    "zones tie": (
        [HIGH, MEDIUM, {}],
        {"top_risk_zone": "HIGH_RISK", "fraud_rate_pct": 66.67},
    ),
    "medium leads": (
        [HIGH, MEDIUM, MEDIUM],
        {"top_risk_zone": "MEDIUM_RISK", "total_flagged": 3},
    ),
    "mean on a tie": (
        [{"risk_score": 1}] * 199 + [{"risk_score": 2}],
        {"avg_risk_score": 1.01},
    ),
    "half a cent": (
        [{"amount": "0.001"}, HIGH | {"amount": "0.004"}],
        {"total_amount_processed": Decimal("0.01"), "total_amount_flagged": 0},
    ),
    "one card bursts twice": (
        [{"window_tx_count": count} for count in (6, 9, None)]
        + [{"window_tx_count": 5, "card_id": OTHER_CARD}],
        {"high_velocity_cards": 1, "total_transactions": 4},
    ),
}


@pytest.fixture(scope="module")
def summaries(spark):
    rows = (
        make_silver_row(n, day * DAY, **overrides)
        for day, (transactions, _) in enumerate(DAILY_SUMMARY_CASES.values())
        for n, overrides in enumerate(transactions)
    )
    results = collect_records(
        daily_summary(make_df(spark, SILVER_ROW, rows)).sort("summary_date")
    )
    return dict(zip(DAILY_SUMMARY_CASES, results, strict=True))


@pytest.mark.parametrize("name", DAILY_SUMMARY_CASES)
def test_daily_summary_metrics(summaries, name):
    assert list(summaries[name]) == GOLD.names
    assert summaries[name] == summaries[name] | DAILY_SUMMARY_CASES[name][1]


def test_window_grain_multiplies_only_counts_and_sums(spark):
    window_rows = (
        make_silver_row(1, window_start=timestamp_at(-60 * n), **HIGH) for n in range(5)
    )
    silver_df = make_df(spark, SILVER_ROW, window_rows)
    (tx_summary,), (window_summary,) = (
        collect_records(daily_summary(silver_df, g)) for g in ("transaction", "window")
    )
    totals = {
        name: 5 * value
        for name, value in tx_summary.items()
        if name.startswith("total_")
    }
    assert tx_summary["total_transactions"] == 1
    assert window_summary == tx_summary | totals


def test_distinct_window_count_is_exact_regardless_of_spacing(spark):
    starts = [*range(-6_000, 6_000, 60), 0, 0.000001, 30, -2e9]
    silver_df = make_df(
        spark,
        SILVER_ROW,
        (make_silver_row(1, window_start=timestamp_at(start)) for start in starts),
    )
    (row,) = collect_records(aggregate_with_window_counts(silver_df))
    assert row["windows"] == len(set(starts))


def test_empty_input_returns_empty_summary(spark):
    assert daily_summary(make_df(spark, SILVER_ROW, [])).isEmpty()
