"""Queries on card and merchant transaction velocity."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import velocity
from cardsieve.operators.keyed import distinct_transactions
from cardsieve.reports import bursts
from cardsieve.sources.datasets import load


def attach_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five window counts that the streaming job would write for each transaction."""
    transactions_df = load(spark, data_dir, "card_transactions")
    return velocity.attach_velocity(
        distinct_transactions(transactions_df, "card_id", "publish_time")
    )


def high_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card and sliding window with more than five transactions."""
    transactions_df = load(spark, data_dir, "card_transactions")
    return velocity.high_velocity_windows(
        distinct_transactions(transactions_df, "card_id", "publish_time", "amount")
    )


def trailing_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's exact trailing count and spend at each transaction.

    The results do not depend on window alignment.
    """
    return bursts.trailing_velocity(load(spark, data_dir, "card_transactions"))


def window_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with bursts that tumbling windows miss, and those that sliding windows also miss."""
    return bursts.window_blind_spots(load(spark, data_dir, "card_transactions"))


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a card's overlapping alerts into incidents, so that analysts see each attack once."""
    return bursts.burst_episodes(load(spark, data_dir, "card_transactions"))


def velocity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert volume for each window length and threshold, to tune the velocity rule."""
    return bursts.velocity_threshold_sweep(load(spark, data_dir, "card_transactions"))


def velocity_clock_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts that appear in either event time or publish time, but not both.

    Examples include bulk uploads and attacks whose transactions are reported slowly.
    """
    return bursts.velocity_clock_disagreement(
        load(spark, data_dir, "card_transactions")
    )


def merchant_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where several cards are being tested in the same window."""
    return bursts.merchant_velocity_windows(load(spark, data_dir, "card_transactions"))


def spend_after_first_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the spend that blocking a card for a day after its first alert would prevent."""
    return bursts.spend_after_first_alert(
        load(spark, data_dir, "card_transactions"),
        load(spark, data_dir, "fraud_reviews"),
    )
