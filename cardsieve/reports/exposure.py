"""Volume and risk exposure reports by day, zone, merchant, currency and location."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    lit,
    row_number,
    trunc,
    unix_date,
)

from cardsieve.functions.geo import cell_index
from cardsieve.functions.money import exact_sum, ratio, rounded_sum
from cardsieve.operators.exchange_rates import with_cad_rate
from cardsieve.operators.keyed import distinct_transactions
from cardsieve.operators.scoring import flagged_by_score, flagged_by_zone, score
from cardsieve.operators.shaping import pushdown_barrier, alias_columns
from cardsieve.operators.silver import aggregate_by_transaction, with_event_date
from cardsieve.operators.summary import aggregate_daily_metrics
from cardsieve.operators.velocity import find_burst_panes, pane_start
from cardsieve.rules import DEFAULT_VELOCITY_RULE
from cardsieve.schemas import EXACT_TOTAL


def daily_risk_summary(transactions: DataFrame) -> DataFrame:
    """Compute Gold metrics directly from clean transactions, detecting bursts by event time."""
    columns = ("card_id", "event_timestamp", "amount", "risk_zone", "risk_score")
    deduped = distinct_transactions(score(transactions), *columns)
    bursts = find_burst_panes(deduped, "event_timestamp")
    return aggregate_daily_metrics(
        deduped, bursts.withColumn("event_timestamp", pane_start(col("pane")))
    )


def compare_flag_rules(silver: DataFrame) -> DataFrame:
    """Report the daily overlap between transactions flagged by zone and by score."""
    by_zone = flagged_by_zone()
    by_score = flagged_by_score()
    metrics = alias_columns(
        both_rules=count_if(by_zone & by_score),
        zone_only=count_if(by_zone & ~by_score),
        score_only=count_if(~by_zone & by_score),
        neither_rule=count_if(~by_zone & ~by_score),
        amount_by_zone=exact_sum(where=by_zone),
        amount_by_score=exact_sum(where=by_score),
    )
    return (
        with_event_date(aggregate_by_transaction(silver))
        .groupBy("event_date")
        .agg(*metrics)
    )


def top_merchants_by_exposure(transactions: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top merchants by flagged amount, with their share of the flagged total.

    Spark applies the limit on `place` before the shuffle, so no task sorts a whole day.
    """
    flagged = with_event_date(score(transactions).filter("is_flagged"))
    metrics = {
        "flagged_amount": exact_sum(),
        "flagged": count("*"),
        "cards": count_distinct("card_id"),
    }
    merchants = (
        distinct_transactions(flagged, "event_date", "merchant_id", "card_id", "amount")
        .groupBy("event_date", "merchant_id")
        .agg(*alias_columns(**metrics))
    )
    merchants = pushdown_barrier(merchants, "event_date", *metrics)
    daily_totals = merchants.groupBy("event_date").agg(
        F.sum("flagged_amount").alias("day_amount")
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("flagged_amount"), "merchant_id"
    )
    share = ratio("flagged_amount", "day_amount").alias("share_of_day")
    return (
        merchants.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(daily_totals, "event_date")
        .select("event_date", "place", "merchant_id", *metrics, share)
    )


def exposure_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of totals over day, zone and currency.

    Sums are rolled up from the finest grain. Distinct card counts are non-additive, so they are
    computed separately on a narrow projection that needs no prior deduplication.
    """
    dimensions = ("event_date", "risk_zone", "currency")
    sums = (
        with_event_date(aggregate_by_transaction(silver))
        .groupBy(*dimensions)
        .agg(
            *alias_columns(
                rows=count("*"), amount=F.sum("amount"), points=F.sum("risk_score")
            )
        )
        .cube(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in ("rows", "amount", "points")))
    )
    grouping_sets = [
        ["card_id", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    card_peaks = (
        with_event_date(silver)
        .groupBy("card_id", *dimensions)
        .agg(F.max("window_tx_count").alias("peak"))
        .groupingSets(grouping_sets, "card_id", *dimensions)
        .agg(F.max("peak").alias("peak"))
    )
    metrics = alias_columns(
        transactions=F.sum("rows"),
        cards=count("card_id"),
        total_amount=exact_sum(),
        avg_risk_score=F.sum("points") / F.sum("rows"),
        high_velocity_cards=count_if(col("peak") > DEFAULT_VELOCITY_RULE.threshold),
    )
    return (
        sums.unionByName(card_peaks, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(*metrics)
    )


def exposure_in_one_currency(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Report daily volume and flagged exposure in CAD, using the rate as of each transaction."""
    columns = ("currency", "event_timestamp", "amount", "is_flagged")
    with_rates = with_cad_rate(
        distinct_transactions(score(transactions), *columns), rates
    )
    metrics = alias_columns(
        transactions=count("*"),
        unconverted=count_if(isnull("cad_rate")),
        amount_cad=rounded_sum("cad"),
        flagged_amount_cad=rounded_sum("cad", where=col("is_flagged")),
    )
    converted = with_rates.withColumn("cad", col("amount") * col("cad_rate"))
    return with_event_date(converted).groupBy("event_date").agg(*metrics)


def zone_exposure_trends(silver: DataFrame) -> DataFrame:
    """Compute daily, 7-day and month-to-date amounts and the week-over-week ratio per zone."""
    epoch_day = unix_date("event_date")
    zone_window = Window.partitionBy("risk_zone").orderBy(epoch_day)
    month_window = Window.partitionBy(
        "risk_zone", trunc("event_date", "month")
    ).orderBy(epoch_day)
    current_week = F.sum("amount").over(zone_window.rangeBetween(-6, 0))
    previous_week = F.sum("amount").over(zone_window.rangeBetween(-13, -7))
    trends = {
        "amount_7d": current_week.cast(EXACT_TOTAL),
        "amount_month_to_date": F.sum("amount").over(month_window).cast(EXACT_TOTAL),
        "week_ratio": ratio(current_week, previous_week),
    }
    return (
        with_event_date(aggregate_by_transaction(silver))
        .groupBy("risk_zone", "event_date")
        .agg(*alias_columns(transactions=count("*"), amount=exact_sum()))
        .withColumns(trends)
    )


def risk_heatmap(
    transactions: DataFrame, levels: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate volume and risk by grid cell at each resolution in `levels` (cells per degree)."""
    max_resolution = max(levels)
    if any(max_resolution % level for level in levels):
        raise ValueError("every level must divide the finest one")
    cells = {
        f"{axis}_cell": cell_index(col(axis), max_resolution) for axis in ("lat", "lon")
    }
    deduped = distinct_transactions(
        score(transactions), "card_id", "amount", "risk_score", "is_flagged", **cells
    )
    partial_aggs = {
        "rows": count("*"),
        "flagged": count_if("is_flagged"),
        "amount": F.sum("amount"),
        "points": F.sum("risk_score"),
    }
    resolution = col("cells_per_degree")
    scaled_cells = {
        cell: floor(col(cell) * resolution / max_resolution).cast("int")
        for cell in cells
    }
    metrics = alias_columns(
        transactions=F.sum("rows"),
        flagged=F.sum("flagged"),
        cards=count_distinct("card_id"),
        total_amount=exact_sum(),
        avg_risk_score=F.sum("points") / F.sum("rows"),
    )
    return (
        deduped.groupBy("card_id", *cells)
        .agg(*alias_columns(**partial_aggs))
        .withColumn("cells_per_degree", explode(lit(list(levels))))
        .withColumns(scaled_cells)
        .groupBy(resolution, *cells)
        .agg(*metrics)
    )
