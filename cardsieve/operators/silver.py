"""Silver at two grains: one row per transaction and window (as stored), or per transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    current_timestamp,
    lit,
    pmod,
    struct,
    unix_micros,
    xxhash64,
)

from cardsieve.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    interval_index,
    add_seconds,
    utc_date,
)
from cardsieve.operators.shaping import alias_columns
from cardsieve.rules import DEFAULT_VELOCITY_RULE, VelocityRule
from cardsieve.schemas import PAYMENT_COLUMNS, SILVER

# Stored message IDs can be null or empty, so a composite key is needed to identify a transaction.
TRANSACTION_KEY_COLUMNS = ("message_id", *PAYMENT_COLUMNS, "risk_zone", "risk_score")


def with_event_date(df: DataFrame) -> DataFrame:
    """Add the `event_date` partition column unless it is already present."""
    if "event_date" in df.columns:
        return df
    return df.withColumn("event_date", utc_date("event_timestamp"))


def to_silver(df: DataFrame, rule: VelocityRule = DEFAULT_VELOCITY_RULE) -> DataFrame:
    """Project scored, windowed rows onto the Silver schema, with defaults for missing columns."""
    defaults = {
        "ingestion_timestamp": current_timestamp(),
        "message_id": lit(""),
        "window_end": add_seconds("window_start", rule.window_seconds),
        "ingestion_id": lit(None).cast("string"),
    }
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return (
        with_event_date(df).select("*", *alias_columns(**missing)).select(*SILVER.names)
    )


def aggregate_by_transaction(silver: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per transaction, with its `peak_window_count` and any extra `aggregates`.

    A transaction's rows are colocated, so partial aggregation merges most before the shuffle.
    """
    measures = alias_columns(peak_window_count=F.max("window_tx_count"), **aggregates)
    return silver.groupBy(*TRANSACTION_KEY_COLUMNS).agg(*measures)


def aggregate_with_window_counts(silver: DataFrame) -> DataFrame:
    """Like `aggregate_by_transaction`, adding a distinct `windows` count and `first_ingested_at`.

    A distinct count would shuffle every window row. Instead, window starts that are whole minutes
    apart are encoded in 64-bit bitmaps, which allows partial aggregation and keeps the count exact.
    """
    bit_index = pmod(interval_index("window_start", MINUTE), 64)
    bitmap_bucket = unix_micros("window_start") - bit_index * (
        MINUTE * MICROS_PER_SECOND
    )
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
    bucket_aggregates = alias_columns(
        window_tx_count=F.max("window_tx_count"),
        starts=bit_count(bit_or(bit_mask)),
        ingested=F.min("ingestion_timestamp"),
    )
    buckets = silver.groupBy(*TRANSACTION_KEY_COLUMNS, bitmap_bucket).agg(
        *bucket_aggregates
    )
    return aggregate_by_transaction(
        buckets, windows=F.sum("starts"), first_ingested_at=F.min("ingested")
    )


def get_latest_versions(silver: DataFrame) -> DataFrame:
    """Return the latest row for each transaction and window, by `ingestion_timestamp`.

    Ties are broken by the highest `window_tx_count`.
    """
    keys = (*TRANSACTION_KEY_COLUMNS, "window_start")
    order_columns = ("ingestion_timestamp", "window_tx_count")
    other_columns = [
        column for column in silver.columns if column not in (*keys, *order_columns)
    ]
    latest = F.max(struct(*order_columns, *other_columns)).alias("_latest")
    return silver.groupBy(xxhash64(*keys), *keys).agg(latest).select(*keys, "_latest.*")
