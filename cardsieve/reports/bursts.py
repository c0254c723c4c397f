"""Card velocity reports beyond the stored window counts, and tools for tuning the velocity rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cardsieve.functions.money import exact_sum
from cardsieve.functions.times import DAY, HOUR, MINUTE, add_seconds
from cardsieve.operators.keyed import distinct_transactions, lookup_join
from cardsieve.operators.labels import with_fraud_flag
from cardsieve.operators.shaping import (
    explode_variants,
    pushdown_barrier,
    alias_columns,
)
from cardsieve.operators.timelines import Timelines, trailing_count, trailing_spend
from cardsieve.operators.velocity import (
    find_burst_windows,
    find_burst_panes,
    filter_burst_rows,
    find_candidate_panes,
    pane_range_window,
    pane_index,
    pane_start,
    assign_sliding_windows,
)
from cardsieve.rules import DEFAULT_VELOCITY_RULE, VelocityRule
from cardsieve.schemas import EXACT_TOTAL

TRAILING_SPANS = {"5m": 5 * MINUTE, "1h": HOUR, "24h": DAY}


def trailing_velocity(transactions: DataFrame) -> DataFrame:
    """Return the card's trailing 5-minute, 1-hour and 24-hour count and spend per transaction."""
    deduped = distinct_transactions(transactions, "card_id", "publish_time", "amount")
    counts = {
        f"count_{name}": trailing_count(span) for name, span in TRAILING_SPANS.items()
    }
    sums = {
        f"amount_{name}": trailing_spend(span) for name, span in TRAILING_SPANS.items()
    }
    totals = Timelines(transactions, ["card_id"], "publish_time").trailing(
        deduped, **counts, **sums
    )
    amount_cols = (col(name).cast(EXACT_TOTAL) for name in sums)
    return totals.select("message_id", "card_id", *counts, *amount_cols)


def window_blind_spots(
    transactions: DataFrame, rule: VelocityRule = DEFAULT_VELOCITY_RULE
) -> DataFrame:
    """Find cards with a burst and report whether fixed or sliding windows would detect it."""
    deduped = distinct_transactions(transactions, "card_id", "publish_time")
    trailing_counts = Timelines(transactions, ["card_id"], "publish_time").trailing(
        deduped, anywhere=trailing_count(rule.window_seconds)
    )
    fixed_window = Window.partitionBy("card_id", floor(col("pane") / rule.panes))
    window_counts = {
        "fixed": F.sum("pane_count").over(fixed_window),
        "sliding": F.sum("pane_count").over(
            pane_range_window("card_id", rule.panes - 1, 0)
        ),
    }
    caught_by = (
        when(col("peak_fixed") > rule.threshold, "fixed")
        .when(col("peak_sliding") > rule.threshold, "sliding")
        .otherwise("neither")
    )
    return (
        trailing_counts.groupBy(
            "card_id", pane_index("publish_time", rule).alias("pane")
        )
        .agg(*alias_columns(pane_count=F.count("*"), any=F.max("anywhere")))
        .withColumns(window_counts)
        .groupBy("card_id")
        .agg(*(F.max(kind).alias(f"peak_{kind}") for kind in (*window_counts, "any")))
        .filter(col("peak_any") > rule.threshold)
        .withColumn("caught_by", caught_by)
    )


def _assign_panes_to_episodes(transactions: DataFrame, rule: VelocityRule) -> DataFrame:
    """Return each pane covered by an alert, with the bounds and metrics of its episode."""
    alerts = find_burst_windows(
        find_candidate_panes(transactions, "publish_time", "card_id", rule),
        "card_id",
        rule,
    )
    start = col("first_pane")
    card_window = Window.partitionBy("card_id").orderBy(start)
    covered_until = lag(start).over(card_window) + rule.panes
    is_new_episode = coalesce(start > col("covered_until"), lit(True))
    episode_window = Window.partitionBy("card_id", "episode")
    new_panes = sequence(greatest(start, "covered_until"), start + rule.panes - 1)
    return (
        alerts.withColumn("covered_until", covered_until)
        .withColumn("episode", F.max(when(is_new_episode, start)).over(card_window))
        .select(
            "card_id",
            *alias_columns(
                episode_start=pane_start(col("episode"), rule),
                episode_end=pane_start(
                    F.max(start).over(episode_window) + rule.panes, rule
                ),
                alert_windows=F.count("*").over(episode_window),
                peak_count=F.max("tx_count").over(episode_window),
                pane=new_panes,
            ),
        )
        .withColumn("pane", explode("pane"))
    )


def burst_episodes(
    transactions: DataFrame, rule: VelocityRule = DEFAULT_VELOCITY_RULE
) -> DataFrame:
    """Merge each card's overlapping or adjacent alerts into episodes and aggregate their spend."""
    deduped = distinct_transactions(
        transactions, "card_id", "publish_time", "amount", "merchant_id"
    )
    deduped = pushdown_barrier(deduped, "card_id", "publish_time")
    panes = _assign_panes_to_episodes(deduped, rule)
    with_pane = deduped.withColumn("pane", pane_index("publish_time", rule))
    metrics = alias_columns(
        tx_count=F.count("*"),
        total_amount=exact_sum(),
        merchants=count_distinct("merchant_id"),
    )
    episode_cols = panes.drop("pane").columns
    return (
        lookup_join(with_pane, panes, ["card_id", "pane"])
        .groupBy(*episode_cols)
        .agg(*metrics)
    )


def _window_runs(panes: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Run-length encode window counts per card and window length, as `level` and `windows`.

    The count only changes when a pane enters or leaves, so cost is independent of window length.
    """
    pane, count = col("pane"), col("pane_count")
    deltas = []
    for minutes in lengths:
        deltas.append({"window_minutes": minutes, "at": pane, "change": count})
        deltas.append(
            {"window_minutes": minutes, "at": pane + minutes, "change": -count}
        )
    window_spec = Window.partitionBy("card_id", "window_minutes").orderBy("at")
    return panes.select("card_id", explode_variants(*deltas)).select(
        "card_id",
        "window_minutes",
        F.sum("change").over(window_spec).alias("level"),
        (lead("at").over(window_spec) - col("at")).alias("windows"),
    )


def _pane_peaks(panes: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return each pane's transaction count and peak window count (`level`) per window length.

    Only windows ending on a non-empty pane are checked, since a peak window can always be shifted
    back to end on one.
    """
    trailing_counts, peaks = {}, {}
    for minutes in lengths:
        name = f"over_{minutes}"
        trailing_counts[name] = F.sum("pane_count").over(
            pane_range_window("card_id", minutes - 1, 0)
        )
        peaks[name] = F.max(name).over(pane_range_window("card_id", 0, minutes - 1))
    levels = (
        {"window_minutes": length, "level": col(f"over_{length}")} for length in lengths
    )
    with_peaks = panes.withColumns(trailing_counts).withColumns(peaks)
    return with_peaks.select(
        "card_id", col("pane_count").alias("transactions"), explode_variants(*levels)
    )


def velocity_threshold_sweep(
    transactions: DataFrame,
    lengths: Sequence[int] = (1, 5, 15, 60),
    thresholds: Sequence[int] = range(2, 13),
) -> DataFrame:
    """Count the alerted windows, cards and transactions for each window length and threshold."""
    deduped = distinct_transactions(transactions, "card_id", "publish_time")
    broadest_rule = VelocityRule(max(lengths) * MINUTE, MINUTE, min(thresholds))
    panes = find_candidate_panes(deduped, "publish_time", "card_id", broadest_rule)
    levels = _window_runs(panes, lengths).unionByName(
        _pane_peaks(panes, lengths), allowMissingColumns=True
    )
    grid_keys = ["window_minutes", "threshold"]
    threshold_col = explode(lit(list(thresholds)))
    alerts = (
        levels.withColumn("level", least("level", lit(max(thresholds) + 1)))
        .filter(col("level") > min(thresholds))
        .groupBy("card_id", "window_minutes", "level")
        .agg(
            *alias_columns(windows=F.sum("windows"), transactions=F.sum("transactions"))
        )
        .withColumn("threshold", threshold_col)
        .filter("level > threshold")
        .groupBy(*grid_keys)
        .agg(
            F.sum("windows").alias("alert_windows"),
            count_distinct("card_id").alias("alerted_cards"),
            F.sum("transactions").alias("alerted_transactions"),
        )
    )
    length_col = explode(lit(list(lengths))).alias("window_minutes")
    grid = transactions.sparkSession.range(1).select(length_col)
    return (
        grid.withColumn("threshold", threshold_col)
        .join(alerts, grid_keys, "left")
        .fillna(0)
    )


def velocity_clock_disagreement(
    transactions: DataFrame, rule: VelocityRule = DEFAULT_VELOCITY_RULE
) -> DataFrame:
    """Return transactions that are in a burst by publish time or by event time, but not both."""
    time_cols = {"publish_peak": "publish_time", "event_peak": "event_timestamp"}
    deduped = distinct_transactions(transactions, "card_id", *time_cols.values())
    deduped = peaks = pushdown_barrier(deduped, "card_id", *time_cols.values())
    multi_tx_rule = VelocityRule(rule.window_seconds, rule.slide_seconds, threshold=1)
    for name, time_col in time_cols.items():
        panes = find_burst_panes(deduped, time_col, "card_id", multi_tx_rule).select(
            "card_id", "pane", "peak"
        )
        with_pane = peaks.withColumn("pane", pane_index(time_col, rule))
        joined = lookup_join(with_pane, panes, ["card_id", "pane"], "left")
        peaks = joined.withColumnRenamed("peak", name)

    in_publish_burst, in_event_burst = (
        col(name) > rule.threshold for name in time_cols
    )
    seen_on = when(in_publish_burst, "publish").otherwise("event").alias("seen_on")
    mismatches = peaks.fillna(1, list(time_cols)).filter(
        in_publish_burst != in_event_burst
    )
    return mismatches.select("message_id", "card_id", *time_cols, seen_on)


def merchant_velocity_windows(
    transactions: DataFrame, rule: VelocityRule = DEFAULT_VELOCITY_RULE
) -> DataFrame:
    """Return the windows in which a merchant receives a burst of payments from multiple cards."""
    deduped = distinct_transactions(
        transactions, "merchant_id", "card_id", "publish_time", "amount"
    )
    burst_rows = filter_burst_rows(deduped, "publish_time", "merchant_id", rule)
    metrics = alias_columns(
        tx_count=F.sum("uses"),
        cards=F.count("*"),
        busiest_card=F.min(struct(-col("uses"), "card_id"))["card_id"],
        busiest_card_count=F.max("uses"),
        total_amount=exact_sum(),
    )
    return (
        assign_sliding_windows(burst_rows, "publish_time", rule)
        .groupBy("window_start", "merchant_id", "card_id")
        .agg(*alias_columns(uses=F.count("*"), amount=F.sum("amount")))
        .groupBy("merchant_id", "window_start")
        .agg(*metrics)
        .filter((col("tx_count") > rule.threshold) & (col("cards") > 1))
    )


def spend_after_first_alert(
    transactions: DataFrame,
    reviews: DataFrame,
    block_seconds: int = DAY,
    rule: VelocityRule = DEFAULT_VELOCITY_RULE,
) -> DataFrame:
    """Simulate blocking each card when its first alert ends; report total and fraud blocked."""
    publish_times = distinct_transactions(transactions, "card_id", "publish_time")
    alerts = (
        find_burst_windows(
            find_candidate_panes(publish_times, "publish_time", "card_id", rule),
            "card_id",
            rule,
        )
        .groupBy("card_id")
        .agg(pane_start(F.min("first_pane") + rule.panes, rule).alias("alert_time"))
    )
    # Include the alert window itself so cards with no blocked transactions stay in the output.
    publish_time = col("publish_time")
    around_alert = lookup_join(transactions, alerts, ["card_id"]).filter(
        (publish_time >= add_seconds("alert_time", -rule.window_seconds))
        & (publish_time < add_seconds("alert_time", block_seconds))
    )
    deduped = distinct_transactions(
        around_alert, "card_id", "alert_time", "tx_id", "amount", "publish_time"
    )
    is_blocked = publish_time >= col("alert_time")
    is_blocked_fraud = is_blocked & col("is_fraud")
    metrics = alias_columns(
        blocked=count_if(is_blocked),
        blocked_fraud=count_if(is_blocked_fraud),
        blocked_amount=exact_sum(where=is_blocked),
        blocked_fraud_amount=exact_sum(where=is_blocked_fraud),
    )
    return (
        with_fraud_flag(deduped, reviews).groupBy("card_id", "alert_time").agg(*metrics)
    )
