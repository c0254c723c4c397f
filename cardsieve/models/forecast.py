"""A seasonal forecast of hourly volume per zone.

All past weeks are used. A week's weight decays with age and grows with the fraction of its hours
that have any traffic, so sparse weeks have little effect on the forecast.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expm1,
    floor,
    lit,
    log1p,
    pmod,
    try_divide,
)

from cardsieve.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    WEEK,
    epoch_micros,
    interval_index,
    interval_start,
)
from cardsieve.operators.keyed import distinct_transactions
from cardsieve.operators.scoring import assign_risk_zone
from cardsieve.operators.shaping import alias_columns
from cardsieve.rules import RISK_ZONES
from cardsieve.sources.workspace import Workspace

HOURS_PER_WEEK = WEEK // HOUR
WEEKLY_DECAY = 0.85


def _weighted_weeks(history: DataFrame) -> DataFrame:
    """Compute each past week's `total` and `weight`."""
    coverage = count_distinct("hour") / HOURS_PER_WEEK
    weight = F.pow(WEEKLY_DECAY, -col("week")) * coverage**2
    return history.groupBy("week").agg(
        *alias_columns(total=F.sum("count").cast("double"), weight=weight)
    )


def _forecast_weekly_total(weeks: DataFrame) -> tuple[float, float]:
    """Return next week's forecast total and the sum of the weights.

    The linear trend of the weekly totals is damped by its R-squared.
    """

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(col("weight") * value), F.sum("weight"))

    week, total = col("week"), col("total")
    mean_week, level, weight_sum = weeks.agg(
        weighted_mean(week), weighted_mean(total), F.sum("weight")
    ).first()
    if not weight_sum:
        return 0.0, 1.0
    x, y = week - mean_week, total - level
    var_x, cov_xy, var_y = weeks.agg(
        weighted_mean(x * x), weighted_mean(x * y), weighted_mean(y * y)
    ).first()
    trend = (
        -mean_week * cov_xy / var_x * cov_xy**2 / (var_x * var_y)
        if min(var_x, var_y) > 1e-12
        else 0.0
    )
    return max(level + trend, 0.0), weight_sum


def _seasonal_forecast(history: DataFrame, workspace: Workspace) -> DataFrame:
    """Allocate the forecast total across zones and hours of the week by their seasonal profile.

    Counts are averaged on a log scale to limit the effect of one-off spikes.
    """
    weeks = workspace.materialize(_weighted_weeks(history))
    total, weight_sum = _forecast_weekly_total(weeks)
    typical_count = expm1(F.sum(col("weight") * log1p("count")) / weight_sum)
    profile = (
        history.join(weeks, "week")
        .groupBy("risk_zone", "hour")
        .agg(typical_count.alias("usual"))
    )
    profile_total = profile.agg(F.sum("usual")).first()[0] or 1
    return profile.withColumn("forecast", col("usual") * total / profile_total).drop(
        "usual"
    )


def forecast_hourly_volume(transactions: DataFrame, start: datetime) -> DataFrame:
    """Forecast hourly volume per zone for the week from `start`, using data published before it.

    Each row also includes the `actual` count and the `week_before` count as a naive baseline.
    """
    spark = transactions.sparkSession
    workspace = Workspace(spark, "forecast")
    first_hour = epoch_micros(start) // (HOUR * MICROS_PER_SECOND)
    offset = col("offset")
    deduplicated = distinct_transactions(
        assign_risk_zone(transactions),
        "risk_zone",
        offset=interval_index("publish_time", HOUR) - first_hour,
    )
    time_buckets = alias_columns(
        week=floor(offset / HOURS_PER_WEEK), hour=pmod(offset, HOURS_PER_WEEK)
    )
    hourly_counts = workspace.materialize(
        deduplicated.groupBy("risk_zone", *time_buckets).count()
    )

    keys = ["risk_zone", "hour"]
    observed = hourly_counts.groupBy(*keys).pivot("week", [0, -1]).sum("count")
    grid = (
        spark.range(HOURS_PER_WEEK)
        .select(explode(lit(list(RISK_ZONES))), "id")
        .toDF(*keys)
    )
    hour_start = interval_start(col("hour") + first_hour, HOUR).alias("hour_start")
    return (
        grid.join(observed.toDF(*keys, "actual", "week_before"), keys, "left")
        .join(
            _seasonal_forecast(hourly_counts.filter("week < 0"), workspace),
            keys,
            "left",
        )
        .select("risk_zone", hour_start, "actual", "week_before", "forecast")
        .fillna(0)
    )
