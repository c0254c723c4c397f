"""Approximate reports that use sketches and sampling where exact results are too expensive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from cardsieve.functions.times import utc_date
from cardsieve.operators.keyed import distinct_transactions
from cardsieve.operators.scoring import assign_risk_zone
from cardsieve.operators.shaping import (
    explode_variants,
    pushdown_barrier,
    alias_columns,
)
from cardsieve.operators.silver import with_event_date
from cardsieve.schemas import AMOUNT

# A theta sketch of 2^14 entries is exact up to that many cards and within about 0.8% beyond.
CARD_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# With this many counters, the error in a key's count is below 0.2% of the total row count.
HEAVY_KEY_COUNTERS = 1_000


def approx_active_cards(silver: DataFrame) -> DataFrame:
    """Estimate distinct cards per zone and date over trailing 1-, 7- and 30-day windows.

    Daily sketches are built once and merged for longer windows. A theta sketch keeps the smallest
    hashes of a set, so estimates are unaffected by row order or duplicates.
    """
    zone_window = Window.partitionBy("risk_zone").orderBy(unix_date("event_date"))

    def estimate_cards(days: int) -> Column:
        merged_sketch = theta_union_agg("cards", CARD_SKETCH_BITS).over(
            zone_window.rangeBetween(1 - days, 0)
        )
        return theta_sketch_estimate(merged_sketch).alias(f"cards_{days}d")

    return (
        with_event_date(silver)
        .groupBy("event_date", "risk_zone")
        .agg(theta_sketch_agg("card_id", CARD_SKETCH_BITS).alias("cards"))
        .select(
            "risk_zone",
            "event_date",
            estimate_cards(1),
            estimate_cards(7),
            estimate_cards(30),
        )
    )


def approx_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per merchant and currency.

    The sketch uses doubles, so amounts are scaled to integer billionths, which doubles represent
    exactly. Each estimate is therefore an amount present in the input.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    scale_factor = 10**AMOUNT.scale
    estimates = percentile_approx(
        (col("amount") * scale_factor).cast("bigint"),
        list(quantiles.values()),
        QUANTILE_ACCURACY,
    )
    quantile_cols = {
        name: (estimates[i].cast("decimal(18, 0)") / scale_factor).cast(AMOUNT)
        for i, name in enumerate(quantiles)
    }
    return (
        distinct_transactions(transactions, "merchant_id", "currency", "amount")
        .groupBy("merchant_id", "currency")
        .agg(
            *alias_columns(
                transactions=count("*"), **quantile_cols, max_amount=F.max("amount")
            )
        )
    )


def approx_heavy_keys(transactions: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find heavy hitters: cards and merchants with an estimated `min_share` or more of daily rows.

    Duplicate rows are counted. Each task keeps a fixed number of counters per day, which avoids
    shuffling by key.
    """
    key_cols = {"card": "card_id", "merchant": "merchant_id"}
    num_counters = lit(HEAVY_KEY_COUNTERS)
    sketches = {
        kind: call_function("approx_top_k", key, num_counters, num_counters)
        for kind, key in key_cols.items()
    }
    return (
        transactions.groupBy(utc_date("publish_time").alias("publish_date"))
        .agg(*alias_columns(day_rows=count("*"), **sketches))
        .select(
            "*",
            explode_variants(*({"kind": kind, "keys": col(kind)} for kind in key_cols)),
        )
        .select("*", inline("keys").alias("key_value", "estimated_rows"))
        .select("publish_date", "kind", "key_value", "estimated_rows", "day_rows")
        .filter(col("estimated_rows") >= min_share * col("day_rows"))
    )


def sample_for_review(
    transactions: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample stratified by day and zone, with sampling weights.

    Rows are ranked by a seeded hash of the message id. Each task emits only its top `size` rows per
    stratum, so no task sorts a whole stratum.
    """
    strata_cols = ["event_date", "risk_zone"]
    with_strata = with_event_date(assign_risk_zone(transactions))
    deduped = pushdown_barrier(
        distinct_transactions(with_strata, *strata_cols), *strata_cols
    )
    stratum_sizes = deduped.groupBy(*strata_cols).agg(count("*").alias("stratum_size"))
    sample_hash = xxhash64(lit(seed), "message_id")
    stratum_window = Window.partitionBy(*strata_cols).orderBy(sample_hash, "message_id")
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return (
        deduped.withColumn("draw", row_number().over(stratum_window))
        .filter(col("draw") <= size)
        .join(stratum_sizes, strata_cols)
        .select(
            *strata_cols, "draw", "message_id", "stratum_size", weight.alias("weight")
        )
    )
