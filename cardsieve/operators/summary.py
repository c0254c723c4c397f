"""The eight daily metrics of the Gold layer.

Each metric is an aggregate over rows with `amount`, `risk_zone`, `risk_score` and `bursting_card`.
Transaction rows have a null `bursting_card`. They are unioned with one marker row per card and day
with a velocity burst, in which the other three columns are null. Counting markers instead of
distinct cards makes every metric additive, so batch and streaming share one aggregation.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from cardsieve.functions.choices import first_match
from cardsieve.functions.money import rounded_ratio, rounded_sum
from cardsieve.functions.times import utc_date
from cardsieve.operators.scoring import flagged_by_zone
from cardsieve.operators.shaping import alias_columns
from cardsieve.operators.silver import aggregate_by_transaction
from cardsieve.rules import FLAGGED_ZONES, DEFAULT_VELOCITY_RULE, VelocityRule

Grain = Literal["transaction", "window"]


def total_transactions() -> Column:
    """Count the transactions."""
    return F.count("risk_zone")


def total_flagged() -> Column:
    """Count the transactions in a flagged zone."""
    return count_if(flagged_by_zone())


def total_amount_processed() -> Column:
    """Sum all amounts regardless of currency, rounded to cents."""
    return rounded_sum()


def total_amount_flagged() -> Column:
    """Sum the amounts of flagged transactions regardless of currency, rounded to cents."""
    return rounded_sum(where=flagged_by_zone())


def avg_risk_score() -> Column:
    """Return the mean risk score, rounded to two decimal places."""
    return rounded_ratio(F.sum("risk_score"), total_transactions())


def top_risk_zone() -> Column:
    """Return the most frequent flagged zone, or null if none. Ties go to the more severe zone."""
    counts = {zone: count_if(col("risk_zone") == zone) for zone in FLAGGED_ZONES}
    max_count = greatest(lit(1), *counts.values())
    return first_match((count == max_count, zone) for zone, count in counts.items())


def high_velocity_cards() -> Column:
    """Count the cards with a velocity burst."""
    return F.count("bursting_card")


def fraud_rate_pct() -> Column:
    """Return the percentage of transactions that are flagged, rounded to two decimal places."""
    return rounded_ratio(100 * total_flagged(), total_transactions())


def aggregate_daily_metrics(scored_df: DataFrame, bursts: DataFrame) -> DataFrame:
    """Return one Gold row per UTC date of `event_timestamp` in `scored_df`.

    `bursts` has a `card_id` and an `event_timestamp` for each burst, and may contain duplicates.
    """
    summary_date = utc_date("event_timestamp").alias("summary_date")
    transactions = scored_df.select(summary_date, "amount", "risk_zone", "risk_score")
    markers = bursts.select(
        summary_date, col("card_id").alias("bursting_card")
    ).distinct()
    metrics = alias_columns(
        total_transactions=total_transactions(),
        total_flagged=total_flagged(),
        total_amount_processed=total_amount_processed(),
        total_amount_flagged=total_amount_flagged(),
        avg_risk_score=avg_risk_score(),
        top_risk_zone=top_risk_zone(),
        high_velocity_cards=high_velocity_cards(),
        fraud_rate_pct=fraud_rate_pct(),
    )
    combined_df = transactions.unionByName(markers, allowMissingColumns=True)
    return combined_df.groupBy("summary_date").agg(*metrics)


def daily_summary(
    silver: DataFrame,
    grain: Grain = "transaction",
    rule: VelocityRule = DEFAULT_VELOCITY_RULE,
) -> DataFrame:
    """Aggregate stored Silver rows by day. Days without data are omitted.

    The `transaction` grain gives true totals. The `window` grain counts every stored row, so its
    counts and sums are about five times as large; it needs no wide shuffle and supports streaming.
    """
    if grain not in ("transaction", "window"):
        raise ValueError(f"grain must be 'transaction' or 'window', not {grain!r}")
    bursts = silver.filter(col("window_tx_count") > rule.threshold)
    return aggregate_daily_metrics(
        aggregate_by_transaction(silver) if grain == "transaction" else silver, bursts
    )
