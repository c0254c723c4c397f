"""Queries for approximate aggregation, sampling and machine learning."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cardsieve.models import anomalies, calibration, classifier, forecast, segments
from cardsieve.reports import estimates
from cardsieve.sources.datasets import load

TRAINING_CUTOFF = datetime(2025, 6, 16, tzinfo=UTC)
FORECAST_START = datetime(2025, 6, 24, tzinfo=UTC)


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per zone over multi-day periods, as daily counts are not additive."""
    return estimates.approx_active_cards(load(spark, data_dir, "silver_rows"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per merchant to evaluate the risk score's amount thresholds."""
    return estimates.approx_amount_quantiles(load(spark, data_dir, "card_transactions"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter cards and merchants in each day's traffic."""
    return estimates.approx_heavy_keys(load(spark, data_dir, "card_transactions"))


def sample_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty transactions per day and zone for manual review, with sampling weights."""
    return estimates.sample_for_review(load(spark, data_dir, "card_transactions"))


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on verdicts before the cutoff and predict fraud probability for later transactions."""
    return classifier.fraud_probabilities(
        load(spark, data_dir, "card_transactions"),
        load(spark, data_dir, "fraud_reviews"),
        cutoff,
    )


def calibrate_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the rule-based score to a monotonically non-decreasing fraud rate."""
    return calibration.calibrate_risk_score(
        load(spark, data_dir, "card_transactions"),
        load(spark, data_dir, "fraud_reviews"),
    )


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into five segments so that thresholds can be set per segment."""
    return segments.card_segments(load(spark, data_dir, "card_transactions"))


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly transaction volume per zone as a baseline for spike detection."""
    return forecast.forecast_hourly_volume(
        load(spark, data_dir, "card_transactions"), start
    )


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions by how anomalous amount, location, merchant and hour are for the card."""
    return anomalies.transaction_anomalies(load(spark, data_dir, "card_transactions"))
