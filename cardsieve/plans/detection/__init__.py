"""Queries that detect additional fraud patterns and evaluate the standard rules."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.reports import case_queue, detection, networks
from cardsieve.sources.datasets import load


def _load_transactions_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "card_transactions"), load(
        spark, data_dir, "fraud_reviews"
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag consecutive transactions on a card that imply an impossible travel speed."""
    return detection.impossible_travel(load(spark, data_dir, "card_transactions"))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards charged the same amount twice by the same merchant within a minute."""
    return detection.double_charges(load(spark, data_dir, "card_transactions"))


def amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts far above a card's recent spending, which the fixed amount bonus misses."""
    return detection.amount_spikes(load(spark, data_dir, "card_transactions"))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely points of compromise: merchants where cards were used shortly before fraud."""
    return detection.common_purchase_points(
        *_load_transactions_and_reviews(spark, data_dir)
    )


def backtest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the zone, score and velocity rules against analyst verdicts."""
    return detection.backtest_rules(*_load_transactions_and_reviews(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cards linked by bursts at the same merchant in the same hour."""
    return networks.fraud_rings(load(spark, data_dir, "card_transactions"))


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new geofences from adjacent grid cells with high levels of confirmed fraud."""
    return networks.fraud_hotspots(*_load_transactions_and_reviews(spark, data_dir))


def propagate_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watchlist by propagating fraud risk through the card-merchant graph."""
    return networks.propagate_fraud_risk(
        *_load_transactions_and_reviews(spark, data_dir)
    )


def card_testing_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing: large payments that follow a series of very small ones."""
    return detection.card_testing_probes(load(spark, data_dir, "card_transactions"))


def daily_case_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the findings of six fraud rules into one ranked case per card and day."""
    return case_queue.daily_case_queue(load(spark, data_dir, "card_transactions"))


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage, latency and consistency of the verdicts used as training labels."""
    return detection.review_turnaround(*_load_transactions_and_reviews(spark, data_dir))
