"""Encode and deduplicate message bus deliveries, and convert them to and from Bronze."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    current_timestamp,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from cardsieve.functions.ids import deterministic_uuid
from cardsieve.functions.times import JSON_TIME_OPTIONS, WEEK, parse_timestamp, utc_date
from cardsieve.operators.keyed import first_per_key
from cardsieve.operators.parsing import payload_text
from cardsieve.operators.shaping import alias_columns
from cardsieve.schemas import PAYLOAD

ARRIVAL_ORDER = ("received_at", "delivery_id")
# The bus can redeliver a message at any point within this retention period.
BUS_RETENTION_SECONDS = WEEK


def ingestion_id() -> Column:
    """Return the deterministic UUID of a delivery's Bronze row."""
    return deterministic_uuid("delivery_id", "message_id", "received_at")


def decode_payload() -> Column:
    """Decode the payload as UTF-8, replacing each invalid byte sequence with U+FFFD."""
    return make_valid_utf8(payload_text())


def as_messages(df: DataFrame, payload: Column) -> DataFrame:
    """Build new deliveries from the text `payload`. Requires `message_id` and `publish_time`."""
    now = current_timestamp()
    return df.select(
        xxhash64("message_id", now).alias("delivery_id"),
        "message_id",
        payload.cast("binary").alias("data"),
        create_map().cast("map<string, string>").alias("attributes"),
        "publish_time",
        now.alias("received_at"),
    )


def encode_messages(transactions: DataFrame) -> DataFrame:
    """Serialize transactions as deliveries with a UTF-8 JSON payload and no attributes."""
    payloads = transactions.withColumnRenamed("event_timestamp", "timestamp")
    return as_messages(payloads, to_json(struct(*PAYLOAD.names), JSON_TIME_OPTIONS))


def dedup_messages(messages: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the first delivery of each message, with any `aggregates` over all its deliveries."""
    return first_per_key(messages, ["message_id"], ARRIVAL_ORDER, **aggregates)


def to_bronze(messages: DataFrame) -> DataFrame:
    """Convert each delivery to a Bronze audit row from which its exact bytes can be recovered.

    A relay's `message_id` and `publish_time` attributes take precedence over the bus metadata.
    """
    relayed_id = try_element_at("attributes", lit("message_id"))
    relayed_time = parse_timestamp(try_element_at("attributes", lit("publish_time")))
    audit_df = messages.select(
        "delivery_id",
        *alias_columns(
            ingestion_id=ingestion_id(),
            raw_payload=decode_payload(),
            raw_bytes=when(~is_valid_utf8(payload_text()), col("data")),
            message_id=coalesce(relayed_id, "message_id"),
            publish_time=coalesce(relayed_time, "publish_time"),
        ),
    )
    return audit_df.withColumns(
        {
            "publish_date": utc_date("publish_time"),
            "ingestion_timestamp": current_timestamp(),
        }
    )


def from_bronze(bronze: DataFrame) -> DataFrame:
    """Return the first stored delivery of each message, with its bytes restored as `data`.

    Rows with a null or empty message ID cannot be matched to their duplicates, so each is treated
    as a separate message. This also avoids skew on a single key.
    """
    has_id = coalesce("message_id", lit("")) != ""
    delivery_id = col("delivery_id") if "delivery_id" in bronze.columns else lit(None)
    deliveries = bronze.select(
        "ingestion_id",
        "message_id",
        "publish_time",
        "ingestion_timestamp",
        *alias_columns(
            _has_id=has_id,
            _identity=when(has_id, col("message_id")).otherwise(col("ingestion_id")),
            delivery_id=delivery_id.cast("bigint"),
            data=coalesce("raw_bytes", col("raw_payload").cast("binary")),
        ),
    )
    dedup_keys = ["_has_id", "_identity"]
    deduped_df = first_per_key(
        deliveries, dedup_keys, ["ingestion_timestamp", "ingestion_id"]
    )
    return deduped_df.drop(*dedup_keys, "ingestion_timestamp")
