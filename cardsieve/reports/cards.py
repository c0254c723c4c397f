"""Card-level reports built from the Silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, unix_date

from cardsieve.functions.money import exact_sum
from cardsieve.operators.keyed import lookup_join, prefilter_by_keys
from cardsieve.operators.pruning import date_within, time_within
from cardsieve.operators.ranks import exact_percentiles
from cardsieve.operators.scoring import flagged_by_zone
from cardsieve.operators.shaping import pushdown_barrier, alias_columns
from cardsieve.operators.silver import (
    TRANSACTION_KEY_COLUMNS,
    aggregate_by_transaction,
    with_event_date,
)
from cardsieve.operators.summary import top_risk_zone, total_flagged


def _prune_to_requested_days(silver: DataFrame, lookups: DataFrame) -> DataFrame:
    """Filter Silver to the requested date ranges, using partition pruning when available."""
    widest_ranges = lookups.groupBy(unix_date("from_date")).agg(
        F.max(unix_date("until_date"))
    )
    date_ranges = map(tuple, widest_ranges.collect())
    if "event_date" in silver.columns:
        return silver.filter(date_within("event_date", date_ranges))
    return silver.filter(time_within("event_timestamp", date_ranges))


def card_history(silver: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the transactions matching each lookup's card and date range.

    Each lookup is first matched to its card's active dates. Transactions are then joined on card
    and date, so a single-day lookup on a high-volume card does not fan out to its full history.
    """
    valid_lookups = lookups.filter("card_id IS NOT NULL AND from_date <= until_date")
    candidates = prefilter_by_keys(
        _prune_to_requested_days(silver, valid_lookups), valid_lookups, ["card_id"]
    )
    active_dates = (
        with_event_date(candidates).select("card_id", "event_date").distinct()
    )
    lookup_dates = (
        lookup_join(lookups, active_dates, ["card_id"])
        .filter("event_date BETWEEN from_date AND until_date")
        .select("lookup_id", "card_id", "event_date")
    )
    transactions = with_event_date(aggregate_by_transaction(candidates))
    matched = lookup_join(transactions, lookup_dates, ["card_id", "event_date"])
    return matched.select("lookup_id", *TRANSACTION_KEY_COLUMNS, "peak_window_count")


def card_risk_profiles(silver: DataFrame) -> DataFrame:
    """Aggregate lifetime spend, exposure, scores, top zone, peak velocity and activity per card."""
    transactions = pushdown_barrier(
        with_event_date(aggregate_by_transaction(silver)),
        "card_id",
        "peak_window_count",
    )
    spend_metrics = {
        "transactions": count("*"),
        "flagged": total_flagged(),
        "total_amount": exact_sum(),
        "flagged_amount": exact_sum(where=flagged_by_zone()),
    }
    activity_metrics = {
        "avg_risk_score": avg("risk_score"),
        "top_risk_zone": top_risk_zone(),
        "peak_window_count": F.max("peak_window_count"),
        "merchants": count_distinct("merchant_id"),
        "active_days": count_distinct("event_date"),
        "last_event": F.max("event_timestamp"),
    }
    medians = exact_percentiles(transactions, ["card_id"], "amount", median_amount=50)
    profiles = transactions.groupBy("card_id").agg(
        *alias_columns(**spend_metrics, **activity_metrics)
    )
    return profiles.join(medians, "card_id").select(
        "card_id", *spend_metrics, "median_amount", *activity_metrics
    )
