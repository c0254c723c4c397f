"""Table audits, and queries that run batch jobs on workspace tables and return their output."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, size

from cardsieve import schemas
from cardsieve.functions.times import timestamp_literal, utc_midnight, utc_date
from cardsieve.jobs import gold, maintenance, redrive, retention
from cardsieve.operators.messages import decode_payload
from cardsieve.operators.parsing import read_fields
from cardsieve.operators.silver import to_silver
from cardsieve.reports import audits
from cardsieve.schemas import PAYMENT_COLUMNS
from cardsieve.session import run_concurrently
from cardsieve.sources.bus import publish_transactions, read_messages
from cardsieve.sources.datasets import dataset_path, load, load_repartitioned
from cardsieve.sources.lake import BRONZE, GOLD, SILVER, Lake, write_bronze
from cardsieve.sources.tables import TableLayout, Table
from cardsieve.sources.workspace import Workspace

# Covers an existing date, a new date refreshed twice, and a date with no rows.
REFRESH_SCHEDULE = (
    date(2025, 6, 29),
    date(2025, 6, 30),
    date(2025, 6, 30),
    date(2025, 7, 9),
)
# Earliest arrival dates of the second and third nightly incremental loads.
INCREMENT_DATES = (date(2025, 6, 29), date(2025, 6, 30))
RETENTION_DATE = date(2025, 7, 1)


def export_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish transactions as bus messages in the stream's input format and read them back."""
    bus_path = Workspace(spark, "export") / "bus"
    publish_transactions(load(spark, data_dir, "card_transactions"), bus_path)
    messages_df = read_fields(read_messages(spark, bus_path)).withColumn(
        "amount", col("exact_amount")
    )
    return messages_df.select(
        "message_id",
        decode_payload().alias("payload"),
        size("attributes").alias("attribute_count"),
        *PAYMENT_COLUMNS,
    )


def enforce_silver_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged rows that conform to the Silver schema and quarantine the rest."""
    workspace = Workspace(spark, "conformance")
    typed_table = Table(
        spark, workspace / "typed", TableLayout(schemas.TYPED_STAGED_ROW)
    )
    quarantine_table = Lake(spark, workspace.path).quarantine
    staged_df = load_repartitioned(spark, data_dir, "staged_rows")
    maintenance.enforce_schema(staged_df, typed_table, quarantine_table, "staged")
    valid_df = typed_table.read().select(
        "row_id", lit(True), array().cast("array<string>")
    )
    invalid_df = quarantine_table.read().select("row_id", lit(False), "bad_columns")
    return valid_df.union(invalid_df).toDF("row_id", "conforms", "bad_columns")


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive payments rejected only for a padded or lowercase card ID or currency."""
    workspace = Workspace(spark, "recovered")
    remaining_table = Table(
        spark, workspace / "dead_letters", redrive.REMAINING_LINES_LAYOUT
    )
    lines_df = load_repartitioned(spark, data_dir, "dead_letter_lines")
    return redrive.redrive_lines(
        lines_df, workspace / "bus", remaining_table, "redrive"
    )


def expire_partitions(
    spark: SparkSession, data_dir: str, as_of: date = RETENTION_DATE
) -> DataFrame:
    """Apply retention to workspace copies of the four layers and report what was deleted."""
    bronze_df = load(spark, data_dir, "bronze_rows").withColumns(
        {"delivery_id": lit(None), "publish_date": utc_date("publish_time")}
    )
    lines_df = redrive.with_batch_date(load(spark, data_dir, "dead_letter_lines"))
    layers = [
        ("bronze", BRONZE, bronze_df),
        ("silver", SILVER, to_silver(load(spark, data_dir, "silver_rows"))),
        ("gold", GOLD, load(spark, data_dir, "gold_days")),
        ("dead_letters", redrive.REMAINING_LINES_LAYOUT, lines_df),
    ]
    workspace = Workspace(spark, "retention")
    tasks = (
        partial(retention.rehearse_retention, workspace, *layer, as_of)
        for layer in layers
    )
    return reduce(lambda acc, df: acc.union(df), run_concurrently(spark, *tasks))


def audit_silver_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card windows in Silver whose counts indicate missing or duplicate appends."""
    return audits.audit_silver_windows(load(spark, data_dir, "silver_rows"))


def audit_gold_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days whose Gold row is missing or stale."""
    return audits.audit_gold_freshness(
        load(spark, data_dir, "silver_rows"), load(spark, data_dir, "gold_days")
    )


def audit_silver_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days in Silver that were scored with outdated rules and need a replay."""
    return audits.audit_silver_scores(load(spark, data_dir, "silver_rows"))
