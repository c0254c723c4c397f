"""Queries that score transactions and aggregate risk by day, card, merchant, zone and location."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.geofences import assign_configured_zone
from cardsieve.operators.keyed import distinct_transactions
from cardsieve.operators.scoring import risk_score, score
from cardsieve.operators.silver import aggregate_with_window_counts
from cardsieve.reports import audits, cards, exposure
from cardsieve.sources.datasets import load


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction a zone from the standard geofences and score it by zone and amount."""
    scored_df = score(load(spark, data_dir, "card_transactions"))
    score_cols = ("risk_zone", "base_score", "amount_bonus", "risk_score", "is_flagged")
    return distinct_transactions(scored_df, "tx_id", "card_id", *score_cols)


def assign_configured_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions against the configured geofences, using the first match on overlap."""
    transactions_df = load(spark, data_dir, "card_transactions")
    points_df = distinct_transactions(transactions_df, "lat", "lon", "amount")
    scored_df = risk_score(
        assign_configured_zone(points_df, load(spark, data_dir, "zone_boxes"))
    )
    return scored_df.select(
        "message_id", "box_id", "risk_zone", "base_score", "risk_score"
    )


def zone_box_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which geofence boxes determine scores and which are unused or shadowed."""
    return audits.zone_box_usage(
        load(spark, data_dir, "card_transactions"), load(spark, data_dir, "zone_boxes")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in stored scores by comparing each day with the previous four weeks."""
    return audits.score_drift(load(spark, data_dir, "silver_rows"))


def daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each day's share of risky transactions, exposure and number of cards with bursts."""
    return exposure.daily_risk_summary(load(spark, data_dir, "card_transactions"))


def collapse_silver_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Silver's per-window rows to one row per transaction, with its peak count."""
    return aggregate_with_window_counts(load(spark, data_dir, "silver_rows"))


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions for each card and date range requested by analysts."""
    return cards.card_history(
        load(spark, data_dir, "silver_rows"), load(spark, data_dir, "card_lookups")
    )


def card_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each card's full history in Silver."""
    return cards.card_risk_profiles(load(spark, data_dir, "silver_rows"))


def compare_flag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare zone-based and score-based flagging by day."""
    return exposure.compare_flag_rules(load(spark, data_dir, "silver_rows"))


def top_merchants_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten merchants by flagged amount."""
    return exposure.top_merchants_by_exposure(
        load(spark, data_dir, "card_transactions")
    )


def exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and all subtotals by day, zone and currency for dashboard drill-downs."""
    return exposure.exposure_cube(load(spark, data_dir, "silver_rows"))


def exposure_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume and exposure converted to CAD, to avoid summing mixed currencies."""
    return exposure.exposure_in_one_currency(
        load(spark, data_dir, "card_transactions"), load(spark, data_dir, "fx_rates")
    )


def zone_exposure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly and monthly trends in each zone's daily transaction amount."""
    return exposure.zone_exposure_trends(load(spark, data_dir, "silver_rows"))


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map tiles of volume and risk at three zoom levels."""
    return exposure.risk_heatmap(load(spark, data_dir, "card_transactions"))
