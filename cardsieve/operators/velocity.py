"""Sliding-window row counts per key.

A pane is one slide interval, and a window is a sequence of consecutive panes. Rows are
pre-aggregated to one count per key and pane before windowing, so even a hot card contributes at
most one row per minute, and the raw rows are never collected by key.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    sequence,
)

from cardsieve.functions.money import exact_sum
from cardsieve.functions.times import (
    floor_time,
    interval_index,
    interval_start,
    add_seconds,
)
from cardsieve.operators.keyed import lookup_join
from cardsieve.operators.shaping import pushdown_barrier, alias_columns
from cardsieve.rules import DEFAULT_VELOCITY_RULE, VelocityRule


def pane_index(time_col: str, rule: VelocityRule = DEFAULT_VELOCITY_RULE) -> Column:
    """Return the index of the slide interval that contains the timestamp."""
    return interval_index(time_col, rule.slide_seconds)


def pane_start(pane: Column, rule: VelocityRule = DEFAULT_VELOCITY_RULE) -> Column:
    """Return the start timestamp of a pane."""
    return interval_start(pane, rule.slide_seconds)


def window_bounds(
    first_pane: Column, rule: VelocityRule = DEFAULT_VELOCITY_RULE
) -> dict[str, Column]:
    """Return `window_start` and `window_end` for the window starting at `first_pane`."""
    start = pane_start(first_pane, rule)
    return {
        "window_start": start,
        "window_end": add_seconds(start, rule.window_seconds),
    }


def explode_window_starts(
    pane: Column, rule: VelocityRule = DEFAULT_VELOCITY_RULE
) -> Column:
    """Explode `pane` into the first pane index of each window that contains it."""
    return explode(sequence(pane - (rule.panes - 1), pane))


def pane_range_window(key: str, preceding: int, following: int) -> WindowSpec:
    """Return a per-key range frame from `preceding` panes back to `following` panes ahead."""
    return Window.partitionBy(key).orderBy("pane").rangeBetween(-preceding, following)


def assign_tumbling_windows(
    rows: DataFrame, time_col: str, window_seconds: int
) -> DataFrame:
    """Add the `window_start` and `window_end` of each row's tumbling window."""
    start = floor_time(time_col, window_seconds)
    return rows.withColumns(
        {"window_start": start, "window_end": add_seconds(start, window_seconds)}
    )


def assign_sliding_windows(
    rows: DataFrame, time_col: str, rule: VelocityRule = DEFAULT_VELOCITY_RULE
) -> DataFrame:
    """Explode each row into one row per sliding window, with `window_start` and `window_end`."""
    exploded_df = rows.withColumn(
        "_first_pane", explode_window_starts(pane_index(time_col, rule), rule)
    )
    return exploded_df.withColumns(window_bounds(col("_first_pane"), rule)).drop(
        "_first_pane"
    )


def find_candidate_panes(
    rows: DataFrame, time_col: str, key: str, rule: VelocityRule, **aggregates: Column
) -> DataFrame:
    """Return `pane`, `pane_count` and `aggregates` per key for panes that could be in a burst.

    Most panes are pruned because the total row count across the span of their windows does not
    exceed the threshold. Every window above the threshold retains all its panes.
    """
    max_offset = rule.panes - 1
    return (
        rows.groupBy(key, pane_index(time_col, rule).alias("pane"))
        .agg(*alias_columns(pane_count=count("*"), **aggregates))
        .withColumn(
            "_nearby",
            F.sum("pane_count").over(pane_range_window(key, max_offset, max_offset)),
        )
        .filter(col("_nearby") > rule.threshold)
        .drop("_nearby")
    )


def find_burst_windows(
    panes_df: DataFrame,
    key: str,
    rule: VelocityRule = DEFAULT_VELOCITY_RULE,
    **aggregates: Column
) -> DataFrame:
    """Return `first_pane` and `tx_count` for each window above the threshold.

    Expects the output of `find_candidate_panes`.
    """
    return (
        panes_df.withColumn("first_pane", explode_window_starts(col("pane"), rule))
        .groupBy(key, "first_pane")
        .agg(*alias_columns(tx_count=F.sum("pane_count"), **aggregates))
        .filter(col("tx_count") > rule.threshold)
    )


def high_velocity_windows(
    rows: DataFrame,
    time_col: str = "publish_time",
    key: str = "card_id",
    rule: VelocityRule = DEFAULT_VELOCITY_RULE,
) -> DataFrame:
    """Return bounds, `tx_count` and `total_amount` for each key and window above the threshold.

    Also includes `max_risk_score` if the input has a `risk_score` column.
    """
    pane_aggs = {"amount": F.sum("amount")}
    window_aggs = {"total_amount": exact_sum()}
    if "risk_score" in rows.columns:
        pane_aggs["risk_score"] = window_aggs["max_risk_score"] = F.max("risk_score")
    panes_df = find_candidate_panes(rows, time_col, key, rule, **pane_aggs)
    bounds = alias_columns(**window_bounds(col("first_pane"), rule))
    windows_df = find_burst_windows(panes_df, key, rule, **window_aggs)
    return windows_df.select(key, *bounds, "tx_count", *window_aggs)


def find_burst_panes(
    rows: DataFrame,
    time_col: str = "publish_time",
    key: str = "card_id",
    rule: VelocityRule = DEFAULT_VELOCITY_RULE,
) -> DataFrame:
    """Return each key's non-empty panes in windows above the threshold, with their `peak` count.

    `window_counts[k]` is the count for the window starting k panes before this one. Counts at or
    below the threshold may be underestimated, unless the threshold is 1.
    """
    window_counts = (
        F.sum("pane_count").over(
            pane_range_window(key, offset, rule.panes - 1 - offset)
        )
        for offset in range(rule.panes)
    )
    return (
        find_candidate_panes(rows, time_col, key, rule)
        .select(key, "pane", array(*window_counts).alias("window_counts"))
        .withColumn("peak", array_max("window_counts"))
        .filter(col("peak") > rule.threshold)
    )


def _join_bursts(
    rows: DataFrame, time_col: str, key: str, rule: VelocityRule, how: str
) -> DataFrame:
    shared_df = pushdown_barrier(rows, key, time_col)
    bursts_df = find_burst_panes(shared_df, time_col, key, rule)
    with_pane_df = shared_df.withColumn("pane", pane_index(time_col, rule))
    return lookup_join(with_pane_df, bursts_df, [key, "pane"], how).drop("pane")


def filter_burst_rows(
    rows: DataFrame,
    time_col: str = "publish_time",
    key: str = "card_id",
    rule: VelocityRule = DEFAULT_VELOCITY_RULE,
) -> DataFrame:
    """Keep rows that fall in a window where their key's row count exceeds the threshold."""
    return _join_bursts(rows, time_col, key, rule, "left_semi")


def attach_window_counts(
    rows: DataFrame,
    time_col: str = "publish_time",
    key: str = "card_id",
    rule: VelocityRule = DEFAULT_VELOCITY_RULE,
) -> DataFrame:
    """Add exact `window_counts` and `peak` columns to every row (see `find_burst_panes`).

    Most payments have a count of 1 in every window, so their panes are excluded from the lookup
    side of the join and their counts default to 1.
    """
    multi_row_rule = VelocityRule(rule.window_seconds, rule.slide_seconds, threshold=1)
    default_count = lit(1).cast("bigint")
    return _join_bursts(rows, time_col, key, multi_row_rule, "left").withColumns(
        {
            "window_counts": coalesce(
                "window_counts", array_repeat(default_count, rule.panes)
            ),
            "peak": coalesce("peak", default_count),
        }
    )


def explode_windows(
    counts_df: DataFrame, time_col: str, rule: VelocityRule = DEFAULT_VELOCITY_RULE
) -> DataFrame:
    """Explode `attach_window_counts` output into one row per window, with bounds and count."""
    exploded_df = counts_df.select(
        "*", posexplode("window_counts").alias("_back", "window_tx_count")
    )
    bounds = window_bounds(pane_index(time_col, rule) - col("_back"), rule)
    return exploded_df.withColumns(bounds).drop("window_counts", "peak", "_back")


def attach_velocity(
    rows: DataFrame,
    time_col: str = "publish_time",
    key: str = "card_id",
    rule: VelocityRule = DEFAULT_VELOCITY_RULE,
) -> DataFrame:
    """Explode rows by window, adding the key's count over the full window as `window_tx_count`."""
    return explode_windows(
        attach_window_counts(rows, time_col, key, rule), time_col, rule
    )
