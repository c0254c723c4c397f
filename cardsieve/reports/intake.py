"""Ingestion data quality reports: schema drift, latency, duplicates and rejected messages."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from cardsieve.functions.ids import canonical_tx_id
from cardsieve.functions.money import exact_sum
from cardsieve.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    interval_index,
    micros_between,
    utc_date,
)
from cardsieve.operators.dead_letters import parse_lines
from cardsieve.operators.keyed import distinct_transactions, lookup_join
from cardsieve.operators.messages import ARRIVAL_ORDER, dedup_messages
from cardsieve.operators.parsing import parse_payload
from cardsieve.operators.ranks import exact_percentiles
from cardsieve.operators.shaping import (
    explode_variants,
    pushdown_barrier,
    alias_columns,
)
from cardsieve.operators.validation import validate
from cardsieve.rules import DEFAULT_VELOCITY_RULE
from cardsieve.schemas import EXACT_TOTAL, PAYLOAD, PAYMENT_COLUMNS

CANDIDATE_DELAYS = (0, 10, MINUTE, 5 * MINUTE, HOUR, DAY)


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Count well-formed payloads per day, top-level field and JSON type."""
    # Add a null-key sentinel entry to each payload so the same pass also counts total payloads.
    sentinel = array(lit(None).cast("struct<key: string, value: string>"))
    entries = inline(concat(sentinel, "types")).alias("field", "json_type")
    counts = (
        parse_payload(messages)
        .filter("status = 'ok'")
        .select(utc_date("publish_time").alias("publish_date"), entries)
        .groupBy("publish_date", "field", "json_type")
        .agg(count("*").alias("deliveries"))
    )
    shared_counts = pushdown_barrier(counts, "publish_date", "field")
    daily_totals = shared_counts.filter("field IS NULL").select(
        "publish_date", col("deliveries").alias("total")
    )
    return lookup_join(
        shared_counts.filter("field IS NOT NULL"), daily_totals, ["publish_date"]
    ).select(
        *counts.columns,
        *alias_columns(
            share=col("deliveries") / col("total"),
            is_known=col("field").isin(*PAYLOAD.names),
            first_seen=F.min("publish_date").over(
                Window.partitionBy("field", "json_type")
            ),
        ),
    )


def _add_arrival_lag(first_deliveries: DataFrame) -> DataFrame:
    """Add `lag`: microseconds behind the latest publish time among previously received messages.

    Messages are first aggregated to one row per arrival timestamp. The running max of publish time
    is computed within each minute and carried forward across minutes, so the unpartitioned window
    only sorts one row per minute.
    """
    first_deliveries = pushdown_barrier(first_deliveries, *first_deliveries.columns)
    arrivals = first_deliveries.groupBy("received_at").agg(
        F.max("publish_time").alias("published")
    )
    arrivals = arrivals.withColumn("minute", interval_index("received_at", MINUTE))
    arrivals = pushdown_barrier(arrivals, *arrivals.columns)
    prior_minutes_window = Window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_forward = arrivals.groupBy("minute").agg(F.max("published").alias("carried"))
    carry_forward = carry_forward.withColumn(
        "carried", F.max("carried").over(prior_minutes_window)
    )

    minute_window = Window.partitionBy("minute").orderBy("received_at")
    running_max = F.max("published").over(
        minute_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    high_watermarks = (
        arrivals.withColumn("in_minute", running_max)
        .join(carry_forward, "minute")
        .select("received_at", greatest("in_minute", "carried").alias("newest"))
    )
    lag = micros_between("publish_time", greatest("newest", "publish_time"))
    return lookup_join(first_deliveries, high_watermarks, ["received_at"]).withColumn(
        "lag", lag
    )


def lateness_delay_sweep(
    messages: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count late messages per day for each candidate watermark delay in `delays` (seconds)."""
    first_deliveries = dedup_messages(
        messages.select("message_id", *ARRIVAL_ORDER, "publish_time")
    )
    late_counts = [count_if(col("lag") > delay * MICROS_PER_SECOND) for delay in delays]
    late_by_delay = map_from_arrays(lit(list(delays)), array(*late_counts))
    return (
        _add_arrival_lag(first_deliveries.select("received_at", "publish_time"))
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(*alias_columns(messages=count("*"), late=late_by_delay))
        .select("*", explode("late").alias("delay_seconds", "late_messages"))
        .select("received_date", "delay_seconds", "messages", "late_messages")
    )


def reconcile_layers(messages: DataFrame) -> DataFrame:
    """Compute hourly control totals: delivery outcomes and expected row counts for each layer.

    Two grouping sets find each message's first delivery and count each hour's deliveries, so the
    payloads are validated only once.
    """
    validated = validate(messages).withColumn(
        "hour_start", floor_time("publish_time", HOUR)
    )
    outcome = struct("hour_start", isnull("error_code").alias("is_valid"), "amount")
    message_keys = ["id_hash", "message_id"]
    grouped = (
        validated.withColumn("id_hash", xxhash64("message_id"))
        .select(
            "id_hash", "message_id", "hour_start", *ARRIVAL_ORDER, outcome.alias("fate")
        )
        .groupingSets([message_keys, ["hour_start"]], *message_keys, "hour_start")
        .agg(
            *alias_columns(
                first=min_by("fate", struct(*ARRIVAL_ORDER)),
                deliveries=count("*"),
                invalid=count_if(~col("fate.is_valid")),
            )
        )
    )
    is_message = isnull("hour_start")
    is_valid = col("first.is_valid")
    accepted = count_if(is_message & is_valid)
    deliveries = F.sum(when(~is_message, col("deliveries")))
    totals = alias_columns(
        redelivered=deliveries - count_if(is_message),
        rejected=count_if(is_message & ~is_valid),
        accepted=accepted,
        bronze_expected=deliveries,
        dead_letters_expected=F.sum(when(~is_message, col("invalid"))),
        silver_expected=accepted * DEFAULT_VELOCITY_RULE.panes,
        accepted_amount=exact_sum("first.amount", where=is_message & is_valid),
    )
    return grouped.groupBy(col("first.hour_start").alias("hour_start")).agg(*totals)


def dead_letter_causes(lines: DataFrame) -> DataFrame:
    """Count dead letters and distinct payloads by hour and error type, with the top message."""
    keys = ("hour_start", "error_type")
    unpivoted = parse_lines(lines).select(
        floor_time("batch_start", HOUR).alias("hour_start"),
        coalesce("error_type", lit("unreadable")).alias("error_type"),
        explode_variants(
            {"is_payload": True, "text": col("original_payload")},
            {"is_payload": False, "text": col("error_message")},
        ),
    )
    is_payload = col("is_payload")
    has_text = isnotnull("text")
    message_rank = when(~is_payload & has_text, struct(-col("count"), "text"))
    metrics = alias_columns(
        line_count=F.sum(when(is_payload, col("count"))),
        distinct_payloads=count_if(is_payload & has_text),
        top_message=F.min(message_rank)["text"],
    )
    return unpivoted.groupBy(*unpivoted.columns).count().groupBy(*keys).agg(*metrics)


def publish_lag_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag from event time to publish time, per publish date."""
    lags = distinct_transactions(
        transactions,
        publish_date=utc_date("publish_time"),
        lag=micros_between("event_timestamp", "publish_time"),
        from_earlier_day=utc_date("event_timestamp") < utc_date("publish_time"),
    )
    lags = pushdown_barrier(lags.drop("message_id"), "publish_date")
    percentiles = {"p50_lag_us": 50, "p95_lag_us": 95, "p99_lag_us": 99}
    metrics = {
        "max_lag_us": F.max("lag"),
        "clock_ahead": count_if(col("lag") < 0),
        "from_earlier_days": count_if("from_earlier_day"),
    }
    return (
        lags.groupBy("publish_date")
        .agg(*alias_columns(transactions=count("*"), **metrics))
        .join(
            exact_percentiles(lags, ["publish_date"], "lag", **percentiles),
            "publish_date",
        )
        .select("publish_date", "transactions", *percentiles, *metrics)
    )


def repeated_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Find payments published under multiple message ids, matched by canonical transaction id.

    Prefiltering on duplicate id hashes eliminates most rows before the full comparison.
    """
    canonical_id = canonical_tx_id("tx_id")
    hashed = transactions.withColumn("id_hash", xxhash64(canonical_id))
    duplicate_hashes = (
        hashed.groupBy("id_hash").count().filter("count > 1").drop("count")
    )
    candidates = lookup_join(hashed, duplicate_hashes, ["id_hash"], "left_semi")

    details = struct(*(column for column in PAYMENT_COLUMNS if column != "tx_id"))
    first_message = F.min(struct("publish_time", "message_id", "amount"))
    metrics = alias_columns(
        messages=count("*"),
        spellings=count_distinct("tx_id"),
        first_message_id=first_message["message_id"],
        conflicting=F.min(details) != F.max(details),
        excess_amount=(F.sum("amount") - first_message["amount"]).cast(EXACT_TOTAL),
    )
    messages = distinct_transactions(candidates, *PAYMENT_COLUMNS, "publish_time")
    return (
        messages.groupBy(canonical_id.alias("canonical_tx_id"))
        .agg(*metrics)
        .filter("messages > 1")
    )


def merchant_id_variants(transactions: DataFrame) -> DataFrame:
    """Find merchant ids that differ from the most frequent form only in padding or ASCII case.

    Ids are stored without normalization, so each variant splits a merchant's exposure and velocity.
    """
    normalized_id = translate(trim("merchant_id"), ascii_lowercase, ascii_uppercase)
    id_counts = (
        distinct_transactions(transactions, "merchant_id")
        .groupBy("merchant_id")
        .agg(*alias_columns(transactions=count("*"), folded=normalized_id))
    )
    id_counts = pushdown_barrier(id_counts, *id_counts.columns)
    most_frequent_id = F.min(struct(-col("transactions"), "merchant_id"))["merchant_id"]
    merchants = id_counts.groupBy("folded").agg(
        *alias_columns(usual_id=most_frequent_id, total=F.sum("transactions"))
    )
    share = (col("transactions") / col("total")).alias("share_of_merchant")
    variants = lookup_join(id_counts, merchants, ["folded"]).filter(
        "merchant_id <> usual_id"
    )
    return variants.select("merchant_id", "usual_id", "transactions", share)
