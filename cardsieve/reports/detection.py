"""Detect fraud patterns that the zone, amount and velocity rules miss, and backtest those rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lag,
    lit,
    try_divide,
    when,
)

from cardsieve.functions.geo import distance_km
from cardsieve.functions.ids import canonical_tx_id
from cardsieve.functions.money import exact_sum, ratio
from cardsieve.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    add_seconds,
    utc_date,
)
from cardsieve.operators.keyed import distinct_transactions, first_per_key, lookup_join
from cardsieve.operators.labels import filter_confirmed_fraud, filter_labelled
from cardsieve.operators.scoring import flagged_by_score, flagged_by_zone, score
from cardsieve.operators.shaping import explode_variants, alias_columns
from cardsieve.operators.timelines import (
    Timelines,
    TrailingMax,
    TrailingSum,
    assign_overlapping_blocks,
    trailing_count,
    trailing_spend,
)
from cardsieve.operators.velocity import find_burst_panes, pane_index


def impossible_travel(
    transactions: DataFrame, min_km: float = 100.0, max_kmh: float = 900.0
) -> DataFrame:
    """Find transactions over `min_km` from the card's previous one and unreachable at `max_kmh`."""
    deduped = distinct_transactions(
        transactions, "card_id", "event_timestamp", "lat", "lon"
    )
    timelines = Timelines(transactions, ["card_id"], "event_timestamp")
    previous = col("previous")
    gap_us = micros_between(previous.event_timestamp, "event_timestamp")
    pairs = timelines.with_previous(deduped, "message_id", "lat", "lon").select(
        "message_id",
        "card_id",
        *alias_columns(
            previous_message_id=previous.message_id,
            distance_km=distance_km(previous.lat, previous.lon, col("lat"), col("lon")),
            gap_seconds=gap_us / MICROS_PER_SECOND,
        ),
    )
    distance = col("distance_km")
    hours = col("gap_seconds") / HOUR
    flagged = pairs.filter(distance > greatest(lit(min_km), max_kmh * hours))
    return flagged.withColumn("speed_kmh", try_divide(distance, hours))


def double_charges(transactions: DataFrame, within_seconds: int = MINUTE) -> DataFrame:
    """Find payments with the same card, merchant, currency and amount as a recent earlier one."""
    charge_keys = ("card_id", "merchant_id", "currency", "amount")
    messages = transactions.select(
        canonical_tx_id("tx_id").alias("payment"),
        "publish_time",
        "message_id",
        "event_timestamp",
        *charge_keys,
    )
    payments = first_per_key(messages, ["payment"], ["publish_time", "message_id"])
    with_blocks = assign_overlapping_blocks(
        payments, "event_timestamp", within_seconds, 15 * within_seconds
    )
    charge_window = Window.partitionBy("block", *charge_keys).orderBy(
        "event_timestamp", "message_id"
    )
    lag_cols = {
        "previous_message_id": lag("message_id").over(charge_window),
        "gap_us": micros_between(
            lag("event_timestamp").over(charge_window), "event_timestamp"
        ),
    }
    return (
        with_blocks.withColumns(lag_cols)
        .filter(col("is_own") & (col("gap_us") <= within_seconds * MICROS_PER_SECOND))
        .select("message_id", "previous_message_id", *charge_keys, "gap_us")
    )


def amount_spikes(
    transactions: DataFrame,
    history_days: int = 30,
    min_history: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Find amounts above `factor` times the card's trailing mean in the same currency."""
    keys = ["card_id", "currency"]
    amount = col("amount")
    lookback_seconds = history_days * DAY
    history = Timelines(transactions, keys, "event_timestamp").trailing(
        distinct_transactions(transactions, *keys, "event_timestamp", "amount"),
        earlier_only=True,
        history_count=trailing_count(lookback_seconds),
        history_total=trailing_spend(lookback_seconds),
        history_max=TrailingMax(amount, lookback_seconds),
    )
    count = col("history_count")
    total = col("history_total")
    is_spike = (count >= min_history) & (
        amount * count.cast("decimal(18, 0)") > total * factor
    )
    mean = ratio(total, count).alias("history_mean")
    return history.filter(is_spike).select(
        "message_id", *keys, amount, count, mean, "history_max"
    )


def common_purchase_points(
    transactions: DataFrame,
    reviews: DataFrame,
    lookback_days: int = 30,
    min_victims: int = 2,
) -> DataFrame:
    """Find merchants where multiple cards were used shortly before their first confirmed fraud.

    All metrics count distinct cards, so the input does not need to be deduplicated.
    """
    event_time = col("event_timestamp")
    confirmed_fraud = filter_confirmed_fraud(transactions, reviews)
    first_fraud_times = confirmed_fraud.groupBy("card_id").agg(
        F.min(event_time).alias("onset")
    )
    return (
        lookup_join(transactions, first_fraud_times, ["card_id"], "left")
        .filter("onset IS NULL OR event_timestamp < onset")
        .groupBy("merchant_id", "card_id")
        .agg(
            bool_or(event_time >= add_seconds("onset", -lookback_days * DAY)).alias(
                "is_victim"
            )
        )
        .groupBy("merchant_id")
        .agg(*alias_columns(cards=F.count("*"), victims=count_if("is_victim")))
        .filter(col("victims") >= min_victims)
        .withColumn("victim_share", ratio("victims", "cards"))
    )


def backtest_rules(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute confusion matrices for zone, score and velocity rules on reviewed transactions."""
    publish_times = distinct_transactions(transactions, "card_id", "publish_time")
    columns = ("card_id", "amount", "risk_zone", "risk_score", "is_fraud")
    reviewed = distinct_transactions(
        score(filter_labelled(transactions, reviews)),
        *columns,
        pane=pane_index("publish_time"),
    )
    in_burst = isnotnull("peak")
    rules = {
        "zone": flagged_by_zone(),
        "score": flagged_by_score(),
        "velocity": in_burst,
    }
    rules["any"] = greatest(*rules.values())

    is_fraud = col("is_fraud")
    rule_metrics = [
        {
            "rule": name,
            "true_positives": count_if(is_flagged & is_fraud),
            "false_positives": count_if(is_flagged & ~is_fraud),
            "false_negatives": count_if(~is_flagged & is_fraud),
            "true_negatives": count_if(~is_flagged & ~is_fraud),
            "precision": ratio(count_if(is_flagged & is_fraud), count_if(is_flagged)),
            "recall": ratio(count_if(is_flagged & is_fraud), count_if(is_fraud)),
            "fraud_amount_caught": exact_sum(where=is_flagged & is_fraud),
        }
        for name, is_flagged in rules.items()
    ]
    with_bursts = lookup_join(
        reviewed, find_burst_panes(publish_times), ["card_id", "pane"], "left"
    )
    return with_bursts.agg(explode_variants(*rule_metrics))


def card_testing_probes(
    transactions: DataFrame,
    probe_threshold: int = 5,
    min_probes: int = 3,
    cash_out_threshold: int = 100,
) -> DataFrame:
    """Find large payments made within an hour after several small ones on the same card.

    Fraudsters test a stolen card with small amounts before cashing out. These probes get the lowest
    risk scores and can be too few or too far apart to trigger the velocity rule.
    """
    amount = col("amount")
    is_probe = amount < probe_threshold
    is_cash_out = amount >= cash_out_threshold
    candidates = transactions.filter(is_probe | is_cash_out)
    with_probes = Timelines(candidates, ["card_id"], "event_timestamp").trailing(
        distinct_transactions(candidates, "card_id", "event_timestamp", "amount"),
        earlier_only=True,
        probes=TrailingSum(is_probe.cast("int"), HOUR, "bigint"),
        last_probe_at=TrailingMax(when(is_probe, col("event_timestamp")), HOUR),
    )
    return with_probes.filter(is_cash_out & (col("probes") >= min_probes))


def review_turnaround(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Report review coverage, wait time and conflicting verdicts per publish date and zone."""
    review_stats = reviews.groupBy("tx_id").agg(
        F.min("reviewed_at").alias("first_review"),
        count_distinct("is_fraud").alias("verdicts"),
    )
    deduped = distinct_transactions(
        score(transactions), "tx_id", "risk_zone", "publish_time"
    )
    wait_hours = micros_between("publish_time", "first_review") / (
        HOUR * MICROS_PER_SECOND
    )
    metrics = alias_columns(
        transactions=F.count("*"),
        reviewed=F.count("first_review"),
        undecided=count_if(col("verdicts") == 0),
        contradicted=count_if(col("verdicts") > 1),
        backdated=count_if(wait_hours < 0),
        mean_wait_hours=avg(when(wait_hours >= 0, wait_hours)),
    )
    publish_date = utc_date("publish_time").alias("publish_date")
    return (
        lookup_join(deduped, review_stats, ["tx_id"], "left")
        .groupBy(publish_date, "risk_zone")
        .agg(*metrics)
    )
