"""Data quality audits for stored tables and the configuration used to populate them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    explode,
    get,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from cardsieve.functions.money import exact_sum, ratio
from cardsieve.functions.times import utc_date
from cardsieve.operators.geofences import is_inverted, with_containing_boxes
from cardsieve.operators.keyed import distinct_transactions
from cardsieve.operators.scoring import score
from cardsieve.operators.shaping import alias_columns
from cardsieve.operators.silver import (
    TRANSACTION_KEY_COLUMNS,
    aggregate_by_transaction,
    with_event_date,
)
from cardsieve.rules import DEFAULT_SCORING_RULE, ScoringRule


def audit_silver_windows(silver_df: DataFrame) -> DataFrame:
    """Return card windows whose stored counts do not match the actual rows."""
    transaction_aggs = alias_columns(
        row_count=F.count("*"),
        min_stored=F.min("window_tx_count"),
        max_stored=F.max("window_tx_count"),
        null_counts=count_if(isnull("window_tx_count")),
    )
    window_aggs = alias_columns(
        row_count=F.sum("row_count"),
        transactions=F.count("*"),
        min_stored=F.min("min_stored"),
        max_stored=F.max("max_stored"),
        null_counts=F.sum("null_counts"),
    )
    return (
        silver_df.groupBy(*TRANSACTION_KEY_COLUMNS, "window_start")
        .agg(*transaction_aggs)
        .groupBy("card_id", "window_start")
        .agg(*window_aggs)
        .filter(
            "null_counts > 0 OR row_count <> transactions "
            "OR min_stored <> transactions OR max_stored <> transactions"
        )
    )


def audit_gold_freshness(silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Report each day's Gold freshness and the data that arrived too late for a same-day refresh."""
    event_date = utc_date("event_timestamp")
    is_late = utc_date("ingestion_timestamp") > event_date
    aggregates = {
        "silver_total": F.count("*"),
        "late_rows": count_if(is_late),
        "late_amount": exact_sum(where=is_late),
    }
    silver_totals_df = silver_df.groupBy(event_date.alias("summary_date")).agg(
        *alias_columns(**aggregates)
    )
    gold_totals_df = gold_df.select(
        "summary_date", col("total_transactions").alias("gold_total")
    )
    status = (
        when(isnull("gold_total"), "missing")
        .when(isnull("silver_total"), "orphan")
        .when(col("gold_total") == col("silver_total"), "current")
        .otherwise("stale")
    )
    comparison_df = gold_totals_df.join(
        silver_totals_df, "summary_date", "full"
    ).withColumn("status", status)
    return comparison_df.fillna(0, list(aggregates))


def zone_box_usage(transactions_df: DataFrame, boxes_df: DataFrame) -> DataFrame:
    """Count the transactions contained in and assigned to each configured geofence box.

    Also reports the box that most often shadows it.
    """
    points_df = distinct_transactions(transactions_df, "lat", "lon")
    match_counts_df = (
        with_containing_boxes(points_df, boxes_df)
        .select(
            get("boxes.box_id", 0).alias("winner"),
            explode("boxes.box_id").alias("box_id"),
        )
        .groupBy("box_id", "winner")
        .count()
    )
    is_first_match = col("winner") == col("box_id")
    usage_df = match_counts_df.groupBy("box_id").agg(
        *alias_columns(
            held=F.sum("count"),
            won=F.sum(when(is_first_match, col("count"))),
            hidden_by=F.min(when(~is_first_match, struct(-col("count"), "winner")))[
                "winner"
            ],
        )
    )
    status = (
        when(is_inverted(), "inverted")
        .when(col("held") == 0, "unused")
        .when(col("won") == 0, "shadowed")
        .otherwise("active")
    )
    all_boxes_df = boxes_df.join(usage_df, "box_id", "left").fillna(0, ["held", "won"])
    return all_boxes_df.select(*usage_df.columns, status.alias("status"))


def score_drift(silver_df: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each day's scores and a trailing baseline.

    Cumulative proportions are compared by cross-multiplying counts, so ties between scores are
    detected exactly.
    """
    transactions_df = with_event_date(aggregate_by_transaction(silver_df))
    histogram_df = transactions_df.groupBy("event_date", "risk_score").count()
    age, count = col("age"), col("count")
    comparison_df = (
        histogram_df.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("event_date", age).alias("event_date"), "risk_score")
        .agg(
            F.sum(when(age == 0, count).otherwise(0)).alias("own"),
            F.sum(when(age > 0, count).otherwise(0)).alias("baseline"),
        )
    )
    day_window = Window.partitionBy("event_date")
    day_cumsum, baseline_cumsum = (
        F.sum(name).over(day_window.orderBy("risk_score"))
        for name in ("own", "baseline")
    )
    day_total = F.sum("own").over(day_window).cast("decimal(18, 0)")
    baseline_total = F.sum("baseline").over(day_window).cast("decimal(18, 0)")
    cdf_gaps_df = comparison_df.withColumns(
        {
            "gap": F.abs(day_cumsum * baseline_total - baseline_cumsum * day_total),
            "scale": day_total * baseline_total,
        }
    )
    max_gap_score = F.min(struct(-col("gap"), "risk_score"))["risk_score"]
    drift_at_score = when(F.max("gap") > 0, max_gap_score).when(F.max("scale") > 0, 0)
    aggregates = alias_columns(
        transactions=F.sum("own"),
        baseline_transactions=F.sum("baseline"),
        drift=ratio(F.max("gap"), F.max("scale")),
        drift_at_score=drift_at_score.cast("int"),
    )
    return cdf_gaps_df.groupBy("event_date").agg(*aggregates).filter("transactions > 0")


def audit_silver_scores(
    silver_df: DataFrame, scoring_rule: ScoringRule = DEFAULT_SCORING_RULE
) -> DataFrame:
    """Count rows per day whose stored zone or score does not match the current scoring rules."""
    stored_df = silver_df.withColumnsRenamed(
        {"risk_zone": "stored_zone", "risk_score": "stored_score"}
    )
    score_diff = col("stored_score") - col("risk_score")
    is_zone_mismatch = col("stored_zone") != col("risk_zone")
    aggregates = alias_columns(
        row_count=F.count("*"),
        other_zone=count_if(is_zone_mismatch),
        scored_too_high=count_if(score_diff > 0),
        scored_too_low=count_if(score_diff < 0),
        last_outdated_at=F.max(
            when(is_zone_mismatch | (score_diff != 0), col("ingestion_timestamp"))
        ),
    )
    return (
        with_event_date(score(stored_df, scoring_rule))
        .groupBy("event_date")
        .agg(*aggregates)
    )
