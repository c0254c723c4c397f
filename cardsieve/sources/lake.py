"""Table layouts, writers and readers for the data lake layers."""

import logging
from collections.abc import Collection
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_timestamp,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cardsieve import schemas
from cardsieve.functions.times import (
    HOUR,
    JSON_TIME_OPTIONS,
    timestamp_literal,
    interval_index,
    utc_midnight,
)
from cardsieve.operators.dead_letters import BATCH_SECONDS, to_dead_letters
from cardsieve.operators.messages import to_bronze
from cardsieve.operators.pruning import in_hours_of
from cardsieve.operators.silver import to_silver
from cardsieve.operators.summary import Grain
from cardsieve.session import cached
from cardsieve.sources.files import COMPRESSED_PARQUET_OPTIONS
from cardsieve.sources.tables import TableLayout, Table

log = logging.getLogger(__name__)

BRONZE = TableLayout(
    schemas.BRONZE,
    ("publish_date",),
    ("ingestion_id",),
    options=COMPRESSED_PARQUET_OPTIONS,
)
# With five rows per payment, every column looks suited to dictionary encoding, but only these are.
_LOW_CARDINALITY_COLUMNS = (
    "card_id",
    "currency",
    "risk_zone",
    "risk_score",
    "window_tx_count",
)
SILVER = TableLayout(
    schemas.SILVER,
    partition_by=("event_date",),
    cluster_by=("card_id", "risk_zone", "tx_id", "message_id"),
    options={
        **COMPRESSED_PARQUET_OPTIONS,
        "parquet.enable.dictionary": "false",
        **{
            f"parquet.enable.dictionary#{column}": "true"
            for column in _LOW_CARDINALITY_COLUMNS
        },
    },
)
GOLD = TableLayout(schemas.GOLD, ("summary_date",), loaded=False, small=True)
QUARANTINE = TableLayout(schemas.QUARANTINED_ROW)
LOAD_LOG = TableLayout(schemas.LOAD_LOG)
DEAD_LETTERS = TableLayout(
    schemas.DEAD_LETTER,
    partition_by=("year", "month", "day", "hour"),
    cluster_by=("publish_time", "delivery_id"),
    file_format="json",
    options=JSON_TIME_OPTIONS,
)

BATCHES_PER_HOUR = HOUR // BATCH_SECONDS
DEAD_LETTERS_PER_TASK = 1_000_000


class Lake:
    """The data lake tables under one root location. Dead letters may use a separate path."""

    def __init__(
        self, spark: SparkSession, location: str, dead_letters: str | None = None
    ) -> None:
        if not location:
            raise ValueError("a table location is required")
        self.spark = spark
        self.bronze = Table(spark, f"{location}/bronze", BRONZE)
        self.silver = Table(spark, f"{location}/silver", SILVER)
        self.gold = Table(spark, f"{location}/gold", GOLD)
        self.quarantine = Table(spark, f"{location}/quarantine", QUARANTINE)
        self.load_log = Table(spark, f"{location}/load_log", LOAD_LOG)
        self.staging = f"{location}/staging"
        self.dead_letters = Table(
            spark, dead_letters or f"{location}/dead_letters", DEAD_LETTERS
        )


def write_bronze(table: Table, messages: DataFrame, load: str) -> None:
    """Append one audit row per delivery to Bronze.

    Deliveries arrive roughly in time order and their ids are random, so shuffling the payloads
    would have no benefit. Each file is sorted by `ingestion_id`.
    """
    table.append_once(to_bronze(messages), load, shuffle=False)


def write_silver(
    table: Table, windowed: DataFrame, load: str, shuffle: bool = True
) -> None:
    """Append scored rows, with their window and its transaction count, to Silver."""
    table.append_once(to_silver(windowed), load, shuffle)


def merge_silver(table: Table, rows: DataFrame, load: str, staging: str) -> None:
    """Upsert Silver rows by message, transaction and window. `rows` should be cached."""
    pruning_filter = in_hours_of(rows, "window_start")
    table.merge_once(
        rows, ["message_id", "tx_id", "window_start"], load, staging, pruning_filter
    )


def _repartition_by_batch(dead_letters: DataFrame) -> DataFrame:
    """Repartition dead letters so that no output file mixes two of an hour's twelve batches.

    Each of the twelve batch slots gets its own set of buckets, scaled to the data volume. Hours
    are assigned to buckets round-robin, and batches are sharded only if one is too large for a
    single task.
    """
    batch_sizes = dead_letters.groupBy("batch_start").count()
    total_rows, max_batch_rows = batch_sizes.agg(F.sum("count"), F.max("count")).first()
    num_shards = 1 + (max_batch_rows or 0) // DEAD_LETTERS_PER_TASK
    num_buckets = num_shards + (total_rows or 0) // (
        BATCHES_PER_HOUR * DEAD_LETTERS_PER_TASK
    )

    batch_slot = pmod(interval_index("batch_start", BATCH_SECONDS), BATCHES_PER_HOUR)
    shard = pmod(xxhash64("delivery_id", "message_id", "publish_time"), num_shards)
    bucket = pmod(interval_index("batch_start", HOUR) * num_shards + shard, num_buckets)
    return dead_letters.repartitionById(
        BATCHES_PER_HOUR * num_buckets, (batch_slot * num_buckets + bucket).cast("int")
    )


def write_dead_letters(table: Table, rejected: DataFrame, load: str) -> None:
    """Append rejected deliveries as JSON Lines, in five-minute files under hourly partitions."""
    with cached(to_dead_letters(rejected)) as dead_letters:
        table.append_once(_repartition_by_batch(dead_letters), load, shuffle=False)


def upsert_gold(table: Table, summaries: DataFrame, grain: Grain) -> None:
    """Upsert one summary row per date, overwriting only the partitions for those dates.

    Records the grain in a metadata file and logs a warning if the table has also been written
    with another grain.
    """
    table.replace(summaries)
    table.folder.write_note(f"_grains/{grain}.json", {"grain": grain})
    if len(table.folder.glob("_grains/*.json")) > 1:
        log.warning("%s mixes grains, whose totals differ five-fold", table.folder.path)


def _day_predicate(time_column: str, day: date) -> Column:
    start = utc_midnight(day)
    return (col(time_column) >= timestamp_literal(start)) & (
        col(time_column) < timestamp_literal(start + timedelta(days=1))
    )


def scan_silver_days(table: Table, dates: Collection[date]) -> DataFrame:
    """Read the Silver rows for the given event dates. At least one date is required.

    For a partitioned table, only the matching partitions are read. For an unpartitioned export,
    the dates become timestamp range predicates that are pushed down to Parquet.
    """
    if not dates:
        raise ValueError("at least one date is required")
    if table.existing().day_folders():
        return table.read_days(lambda day: day in dates).select(
            *schemas.SILVER_ROW.names
        )
    export = table.spark.read.schema(schemas.SILVER_ROW).parquet(table.folder.path)
    return export.filter(
        reduce(or_, (_day_predicate("event_timestamp", day) for day in dates))
    )


def get_silver_scan_bytes(table: Table, dates: Collection[date]) -> int:
    """Return the total size in bytes of the files that `scan_silver_days` opens."""
    partitions = table.day_folders()
    paths = (
        [path for path, day in partitions.items() if day in dates]
        if partitions
        else [""]
    )
    return sum(map(table.folder.size, paths))


def scan_card(table: Table, card_id: str, dates: Collection[date]) -> DataFrame:
    """Read one card's Silver rows. Clustering lets Parquet skip nearly all of each partition."""
    return scan_silver_days(table, dates).filter(col("card_id") == card_id)


def scan_dead_letter_lines(
    spark: SparkSession, folder: str, start: datetime, end: datetime
) -> DataFrame:
    """Read raw dead-letter lines from the hourly partitions that start in [`start`, `end`).

    `batch_start` is the hour derived from the partition columns, so other partitions are pruned
    and even malformed lines have a value.
    """
    partition_hour = make_timestamp(
        "year", "month", "day", "hour", lit(0), lit(0), lit("UTC")
    )
    read_schema = "line string, year int, month int, day int, hour int, load string"
    line_id = monotonically_increasing_id()
    return (
        spark.read.schema(read_schema)
        .text(folder)
        .filter(
            (partition_hour >= timestamp_literal(start))
            & (partition_hour < timestamp_literal(end))
        )
        .select(line_id.alias("line_id"), partition_hour.alias("batch_start"), "line")
    )
