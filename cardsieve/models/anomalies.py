"""Unsupervised anomaly ranking of transactions by deviation from each card's usual behaviour."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    log,
    log1p,
    var_pop,
    xxhash64,
)

from cardsieve.functions.choices import first_match
from cardsieve.functions.times import utc_date, utc_hour
from cardsieve.operators.keyed import distinct_transactions, lookup_join
from cardsieve.operators.ranks import with_rank
from cardsieve.operators.shaping import alias_columns
from cardsieve.sources.workspace import Workspace

BEHAVIOUR_FEATURES = ("place", "merchant", "hour")
LOCATION_CELL_DEGREES = 4
HOURS_PER_BUCKET = 4
# Pseudo-count and variance of the prior used to smooth each card's log-amount variance.
PRIOR_PAYMENTS = 4
PRIOR_VARIANCE = 0.6


def _amount_surprisal() -> Column:
    """Return a heavy-tailed surprisal for the deviation from the card's mean log amount."""
    n_payments = col("payments")
    sum_of_squares = col("variance") * n_payments + PRIOR_VARIANCE * PRIOR_PAYMENTS
    variance = sum_of_squares / (n_payments + PRIOR_PAYMENTS)
    return log1p((col("size") - col("mean_size")) ** 2 / variance)


def _with_surprisals(df: DataFrame) -> DataFrame:
    """Compute the surprisal, in nats, of the amount and of each behaviour feature.

    A feature value's frequency is the fraction of the card's active days on which it occurs.
    Counting days rather than payments keeps a burst of fraud from inflating its own baseline.
    """
    card_aggregates = alias_columns(
        payments=count("*"),
        mean_size=avg("size"),
        variance=var_pop("size"),
        active_days=count_distinct("day"),
    )
    joined = lookup_join(df, df.groupBy("card_id").agg(*card_aggregates), ["card_id"])
    surprisals = {"amount_surprise": _amount_surprisal()}
    for feature in BEHAVIOUR_FEATURES:
        days_col = f"{feature}_days"
        day_counts = df.groupBy("card_id", feature).agg(
            count_distinct("day").alias(days_col)
        )
        joined = lookup_join(
            joined, day_counts.filter(col(days_col) > 1), ["card_id", feature], "left"
        )
        surprisals[f"{feature}_surprise"] = log(
            col("active_days") / coalesce(days_col, lit(1))
        )
    return joined.select("message_id", "card_id", *alias_columns(**surprisals))


def transaction_anomalies(transactions: DataFrame) -> DataFrame:
    """Return each transaction's four surprisals, total score, top contributor and rank."""
    workspace = Workspace(transactions.sparkSession, "anomalies")
    lat_cell, lon_cell = (
        floor(col(axis) / LOCATION_CELL_DEGREES) for axis in ("lat", "lon")
    )
    features_df = workspace.materialize(
        distinct_transactions(
            transactions,
            "card_id",
            day=utc_date("event_timestamp"),
            size=log1p("amount"),
            place=lat_cell * 360 + lon_cell,
            merchant=xxhash64("merchant_id"),
            hour=floor(utc_hour("event_timestamp") / HOURS_PER_BUCKET),
        )
    )
    surprisals = {
        reason: col(f"{reason}_surprise") for reason in ("amount", *BEHAVIOUR_FEATURES)
    }
    max_surprisal = greatest(*surprisals.values())
    score_columns = {
        "anomaly_score": F.round(reduce(add, surprisals.values()), 3),
        "main_reason": first_match(
            (value == max_surprisal, reason) for reason, value in surprisals.items()
        ),
    }
    scored = workspace.materialize(
        _with_surprisals(features_df).withColumns(score_columns)
    )
    return with_rank(scored, [], -col("anomaly_score"), "anomaly_rank")
