"""A fraud classifier trained on analyst review labels."""

from datetime import datetime
from functools import reduce
from operator import add

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    isnotnull,
    lit,
    log1p,
    sqrt,
)

from cardsieve.functions.geo import EARTH_RADIUS_KM, unit_vector
from cardsieve.functions.times import MINUTE, timestamp_literal, interval_index
from cardsieve.operators.keyed import distinct_transactions, lookup_join
from cardsieve.operators.labels import with_labels
from cardsieve.operators.scoring import assign_risk_zone
from cardsieve.operators.shaping import alias_columns
from cardsieve.session import cached
from cardsieve.sources.workspace import Workspace

_AXES = ("x", "y", "z")
_BASE_FEATURES = ("size", *_AXES)
# Baseline velocity is measured over at least this many minutes, so it is near zero for new cards.
_VELOCITY_MINUTES = 7 * 24 * 60


def _with_base_features(df: DataFrame) -> DataFrame:
    """Add each payment's `minute`, log amount and unit-sphere coordinates."""
    features = dict(zip(_BASE_FEATURES, (log1p("amount"), *unit_vector()), strict=True))
    return df.withColumns(
        {"minute": interval_index("publish_time", MINUTE), **features}
    )


def _card_histories(transactions: DataFrame) -> DataFrame:
    """Compute totals over the preceding minutes for each card and active minute.

    Payments are pre-aggregated by minute, so even a high-volume card has only one row per minute.
    """
    deduplicated = distinct_transactions(
        transactions, "card_id", "publish_time", "amount", "lat", "lon"
    )
    by_minute = _with_base_features(deduplicated).groupBy("card_id", "minute")
    sums = alias_columns(
        uses=count("*"), **{feature: F.sum(feature) for feature in _BASE_FEATURES}
    )
    card_window = Window.partitionBy("card_id").orderBy("minute")

    def sum_preceding(name: str, start: int = Window.unboundedPreceding) -> Column:
        return coalesce(F.sum(name).over(card_window.rangeBetween(start, -1)), lit(0))

    history_columns = alias_columns(
        known=sum_preceding("uses"),
        last_minutes=sum_preceding("uses", -5),
        last_hour=sum_preceding("uses", -60),
        age=col("minute") - first("minute").over(card_window),
        **{f"past_{feature}": sum_preceding(feature) for feature in _BASE_FEATURES},
    )
    minute_totals = by_minute.agg(F.min("publish_time").alias("first_in_minute"), *sums)
    return minute_totals.select(
        "card_id", "minute", "first_in_minute", *history_columns
    )


def _feature_columns() -> list[Column]:
    """Build amount, velocity, distance and zone features from a payment and its card's history."""
    log_amount = col("size")
    prior_count = col("known")
    baseline_velocity = prior_count / (col("age") + _VELOCITY_MINUTES)
    has_prior_in_minute = (col("publish_time") > col("first_in_minute")).cast("int")

    def deviation(feature: str) -> Column:
        """Return the deviation from the card's mean including this payment, so 0 for a new card."""
        return (col(feature) * prior_count - col(f"past_{feature}")) / (prior_count + 1)

    def relative_velocity(count_col: str, minutes: int) -> Column:
        return log1p(
            (col(count_col) + has_prior_in_minute)
            / (1 + 10 * minutes * baseline_velocity)
        )

    km_from_centroid = EARTH_RADIUS_KM * sqrt(
        reduce(add, (deviation(axis) ** 2 for axis in _AXES))
    )
    log_distance = log1p(km_from_centroid / 100)
    velocity_5m = relative_velocity("last_minutes", 5)
    velocity_1h = relative_velocity("last_hour", 60)
    amount_deviation = deviation("size")
    zone_score = col("base_score").cast("double")
    return [
        log_amount,
        log_amount**2,
        amount_deviation,
        F.abs(amount_deviation),
        velocity_5m,
        velocity_1h,
        log_distance,
        log_distance * velocity_1h,
        zone_score,
    ]


def _build_examples(
    transactions: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build features for the transactions that are labelled or need scoring."""
    is_scored = col("publish_time") >= timestamp_literal(cutoff)
    eligible = with_labels(transactions, reviews).filter(
        is_scored | isnotnull("is_fraud")
    )
    deduplicated = distinct_transactions(
        eligible, "tx_id", "card_id", "publish_time", "amount", "lat", "lon", "is_fraud"
    )
    enriched = lookup_join(
        _with_base_features(deduplicated),
        _card_histories(transactions),
        ["card_id", "minute"],
    )
    example_columns = alias_columns(
        is_scored=is_scored, features=array(*_feature_columns())
    )
    return assign_risk_zone(enriched).select(
        "message_id", "tx_id", "is_fraud", *example_columns
    )


def fraud_probabilities(
    transactions: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit a logistic regression on labelled transactions before `cutoff`; score those from then on.

    Features never look ahead in publish time. A payment republished at or after the cutoff is
    excluded from training to avoid label leakage, since a scored transaction shares its label.
    If the training set lacks either class, every prediction is the Laplace-smoothed fraud rate.
    """
    workspace = Workspace(transactions.sparkSession, "classifier")
    examples = workspace.materialize(
        _build_examples(transactions, reviews, cutoff)
    ).withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("is_fraud").cast("double"),
        }
    )
    scored = examples.filter("is_scored")
    holdout_ids = scored.filter("is_fraud IS NOT NULL").select("tx_id").distinct()
    training_examples = lookup_join(
        examples.filter("NOT is_scored"), holdout_ids, ["tx_id"], "left_anti"
    )

    with cached(training_examples.select("features", "label")) as training_df:
        n_examples, n_frauds = training_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if 0 < n_frauds < n_examples:
            regression = GeneralizedLinearRegression(
                family="binomial", regParam=1e-3, tol=1e-2
            )
            scored = regression.fit(training_df).transform(scored)
        else:
            scored = scored.withColumn(
                "prediction", lit((n_frauds + 1) / (n_examples + 2))
            )
    return scored.select(
        "message_id", "is_fraud", col("prediction").alias("fraud_probability")
    )
