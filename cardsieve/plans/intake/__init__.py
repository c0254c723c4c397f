"""Queries on raw message deliveries: parsing, validation, deduplication and latency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, octet_length

from cardsieve.functions.times import timestamp_literal
from cardsieve.operators import messages, parsing, validation
from cardsieve.operators.shaping import repartition_if_needed
from cardsieve.reports import intake
from cardsieve.schemas import PAYMENT_COLUMNS
from cardsieve.sources.datasets import load, load_repartitioned
from cardsieve.sources.workspace import Workspace


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify payloads as undecodable, malformed JSON, non-object JSON or well-formed."""
    return parsing.parse_payload(
        load_repartitioned(spark, data_dir, "bus_messages")
    ).select(
        "delivery_id",
        "status",
        octet_length("data").cast("bigint").alias("payload_bytes"),
        array_size("types").cast("bigint").alias("key_count"),
    )


def check_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation failures for each well-formed payload, not just the first."""
    return validation.list_field_failures(
        load_repartitioned(spark, data_dir, "bus_messages")
    )


def extract_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid payloads to typed payment records."""
    valid_df, _ = validation.validate_split(
        load_repartitioned(spark, data_dir, "bus_messages")
    )
    return valid_df.select("delivery_id", *PAYMENT_COLUMNS)


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first delivery of each message, with its delivery count and last received time."""
    return messages.dedup_messages(
        load(spark, data_dir, "bus_messages").drop("attributes"),
        deliveries=count("*"),
        last_received_at=F.max("received_at"),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys and JSON types by day, including fields that Silver drops."""
    return intake.payload_schema_drift(
        load_repartitioned(spark, data_dir, "bus_messages")
    )


def lateness_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that would be late under each candidate lateness threshold."""
    return intake.lateness_delay_sweep(load(spark, data_dir, "bus_messages"))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly deliveries against duplicate, rejected and accepted counts."""
    return intake.reconcile_layers(load_repartitioned(spark, data_dir, "bus_messages"))


def scan_dead_letters(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime.min,
    end: datetime = datetime.max,
) -> DataFrame:
    """Summarise dead letters in `[start, end)` by hour and error type. Defaults to all hours."""
    lines_df = load(spark, data_dir, "dead_letter_lines")
    in_range = (col("batch_start") >= timestamp_literal(start)) & (
        col("batch_start") < timestamp_literal(end)
    )
    return intake.dead_letter_causes(repartition_if_needed(lines_df.filter(in_range)))


def publish_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of the lag between transaction time and publish time."""
    return intake.publish_lag_percentiles(load(spark, data_dir, "card_transactions"))


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find republished payments, which message-level deduplication cannot catch."""
    return intake.repeated_transaction_ids(load(spark, data_dir, "card_transactions"))


def merchant_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map whitespace and case variants of each merchant ID to its most common spelling."""
    return intake.merchant_id_variants(load(spark, data_dir, "card_transactions"))
