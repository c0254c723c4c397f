"""Job entry points that take paths and dates. Each is exposed as a CLI subcommand."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.jobs import gold, loading, maintenance, retention
from cardsieve.jobs.redrive import REMAINING_LINES_LAYOUT, redrive_lines
from cardsieve.operators.keyed import salts_for_hot_keys
from cardsieve.operators.silver import aggregate_by_transaction
from cardsieve.operators.summary import Grain
from cardsieve.plans.catalog import discover_queries
from cardsieve.reports.intake import dead_letter_causes
from cardsieve.sources.bus import (
    publish_transactions,
    read_parquet_folder,
    read_messages,
    stream_messages,
)
from cardsieve.sources.files import Folder
from cardsieve.sources.lake import Lake, scan_card, scan_dead_letter_lines
from cardsieve.sources.tables import Table
from cardsieve.streaming.cases import CardSessions, ReviewMatcher
from cardsieve.streaming.clocks import DEFAULT_LATENESS_SECONDS
from cardsieve.streaming.ingest import Deduplicator, Ingest
from cardsieve.streaming.job import StreamJob
from cardsieve.streaming.novelty import seen_ids
from cardsieve.streaming.totals import (
    CardState,
    GoldRefresher,
    RejectRate,
    ZoneExposure,
)
from cardsieve.streaming.velocity import BoundedVelocity, VelocityAlerts
from cardsieve.streaming.windows import DEFAULT_TIMING, Timing, admitted_payments

TRIGGER_INTERVAL = "1 minute"
# Monitor name -> (input schema, job factory taking a session, target path and allowed lateness).
MONITORS = {
    "first-deliveries": (
        schemas.MESSAGE,
        lambda spark, target, _: Deduplicator(spark, target),
    ),
    "reject-rate": (
        schemas.MESSAGE,
        lambda spark, target, _: RejectRate(spark, target),
    ),
    "alerts": (schemas.MESSAGE, VelocityAlerts),
    "velocity": (schemas.MESSAGE, BoundedVelocity),
    "card-state": (schemas.TRANSACTION, CardState),
    "sessions": (schemas.TRANSACTION, CardSessions),
}


def _run_streaming_job(job: StreamJob, *streams: DataFrame, once: bool) -> None:
    if once:
        job.catch_up(*streams)
    else:
        job.run(*streams, processingTime=TRIGGER_INTERVAL)


def _ingest_checkpoint(location: str) -> str:
    return f"{location}/checkpoints/ingest"


def ingest(
    spark: SparkSession,
    source: str,
    location: str,
    dead_letters: str,
    source_kind: str = "deliveries",
    lateness: int = DEFAULT_LATENESS_SECONDS,
    correct_every: int = DEFAULT_TIMING.correction_seconds,
    once: bool = False,
    finish: bool = False,
) -> None:
    """Stream messages into Bronze, dead letters and Silver, resuming from the last checkpoint."""
    if not dead_letters:
        raise ValueError("a dead-letter folder is required")
    messages_df = stream_messages(spark, source, source_kind)
    lake = Lake(spark, location, dead_letters)
    job = Ingest(lake, _ingest_checkpoint(location), Timing(lateness, correct_every))
    _run_streaming_job(job, messages_df, once=once or finish)
    if finish:
        job.finish()


def watch(
    spark: SparkSession,
    monitor: str,
    source: str,
    target: str,
    lateness: int = DEFAULT_LATENESS_SECONDS,
    once: bool = False,
) -> None:
    """Run a streaming monitor and keep its output table up to date."""
    schema, job_factory = MONITORS[monitor]
    job = job_factory(spark, target, lateness)
    _run_streaming_job(
        job, read_parquet_folder(spark, source, schema, streaming=True), once=once
    )


def watch_gold(
    spark: SparkSession, source: str, location: str, once: bool = False
) -> None:
    """Incrementally refresh Gold from an append-only folder of Silver rows."""
    job = GoldRefresher(Lake(spark, location).gold, f"{location}/checkpoints/gold")
    _run_streaming_job(
        job,
        read_parquet_folder(spark, source, schemas.SILVER_ROW, streaming=True),
        once=once,
    )


def watch_zones(
    spark: SparkSession,
    source: str,
    boxes: str,
    target: str,
    lateness: int = DEFAULT_LATENESS_SECONDS,
    once: bool = False,
) -> None:
    """Aggregate a transaction stream into hourly exposure per configured zone."""
    job = ZoneExposure(
        spark.read.schema(schemas.ZONE_BOX).parquet(boxes), target, lateness
    )
    _run_streaming_job(
        job,
        read_parquet_folder(spark, source, schemas.TRANSACTION, streaming=True),
        once=once,
    )


def watch_reviews(
    spark: SparkSession,
    source: str,
    reviews: str,
    target: str,
    lateness: int = DEFAULT_LATENESS_SECONDS,
    once: bool = False,
) -> None:
    """Join a stream of transactions with a stream of analyst reviews."""
    transactions_df = read_parquet_folder(
        spark, source, schemas.TRANSACTION, streaming=True
    )
    reviews_df = read_parquet_folder(spark, reviews, schemas.REVIEW, streaming=True)
    # Salts are part of the state store keys, so restarts must reuse those from the first run.
    target_folder = Folder(spark, target)
    if not target_folder.exists("salts.json"):
        snapshot_df = read_parquet_folder(
            spark, source, schemas.TRANSACTION, streaming=False
        )
        target_folder.write_note("salts.json", salts_for_hot_keys(snapshot_df, "tx_id"))
    job = ReviewMatcher(spark, target, lateness, target_folder.read_note("salts.json"))
    _run_streaming_job(job, transactions_df, reviews_df, once=once)


def load_messages(spark: SparkSession, source: str, location: str, load: str) -> None:
    """Load one batch of messages through Bronze, Silver and Gold, and log the changes."""
    loading.load_messages(Lake(spark, location), read_messages(spark, source), load)


def load_history(
    spark: SparkSession, transactions: str, location: str, load: str
) -> None:
    """Bulk-load historical transactions into Silver."""
    transactions_df = spark.read.schema(schemas.TRANSACTION).parquet(transactions)
    loading.load_history(Lake(spark, location).silver, transactions_df, load)


def refresh_gold(
    spark: SparkSession,
    location: str,
    dates: Sequence[date] | None = None,
    grain: Grain = "window",
) -> str:
    """Aggregate Silver into Gold for the given dates (default: today in UTC)."""
    lake = Lake(spark, location)
    return str(gold.refresh_gold(lake.silver, lake.gold, dates, grain))


def backfill_gold(spark: SparkSession, location: str) -> DataFrame:
    """Recompute Gold at transaction grain for every date in Silver."""
    lake = Lake(spark, location)
    return (
        gold.backfill_gold(lake.silver.existing().read(), lake.gold)
        .groupBy("action")
        .count()
    )


def replay(
    spark: SparkSession,
    location: str,
    target: str,
    first: date = date.min,
    last: date = date.max,
) -> None:
    """Rebuild Silver and dead letters from Bronze at the target location."""
    bronze = Lake(spark, location).bronze.existing()
    loading.replay_bronze(bronze.read(), Lake(spark, target), first, last)


def merge(spark: SparkSession, staged: str, location: str, load: str) -> DataFrame:
    """Merge untyped rows into Silver exactly once, and quarantine the malformed ones."""
    staged_df = spark.read.schema(schemas.STAGED_ROW).parquet(staged)
    return (
        maintenance.merge_staged(Lake(spark, location), staged_df, load)
        .groupBy("outcome")
        .count()
    )


def compact(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Compact Silver into the target location, dropping superseded rows."""
    silver = Lake(spark, location).silver.existing()
    return maintenance.compact_silver(silver.read(), Lake(spark, target).silver)


def compact_bronze(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Compact Bronze into the target location, sorted by ingestion id."""
    bronze = Lake(spark, location).bronze.existing()
    return maintenance.compact_bronze(bronze, Lake(spark, target).bronze)


def rescore(spark: SparkSession, location: str, boxes: str, target: str) -> DataFrame:
    """Rewrite Silver to the target location with zones and scores from a geofence table."""
    silver = Lake(spark, location).silver.existing()
    geofences_df = spark.read.schema(schemas.ZONE_BOX).parquet(boxes)
    return maintenance.rescore_silver(
        silver.read(), geofences_df, Lake(spark, target).silver
    )


def rejections(
    spark: SparkSession, dead_letters: str, start: datetime, end: datetime
) -> DataFrame:
    """Summarise dead letters by cause for a range of hours."""
    return dead_letter_causes(scan_dead_letter_lines(spark, dead_letters, start, end))


def redrive(
    spark: SparkSession,
    dead_letters: str,
    start: datetime,
    end: datetime,
    bus: str,
    target: str,
) -> DataFrame:
    """Republish repairable dead letters and write the rest to the target location."""
    lines_df = scan_dead_letter_lines(spark, dead_letters, start, end)
    remaining_table = Table(spark, target, REMAINING_LINES_LAYOUT)
    outcomes_df = redrive_lines(
        lines_df, bus, remaining_table, f"redrive-{start:%Y%m%dT%H}-{end:%Y%m%dT%H}"
    )
    return outcomes_df.groupBy("outcome").count()


def card(
    spark: SparkSession, location: str, card_id: str, dates: Sequence[date]
) -> DataFrame:
    """Show one card's transactions on the given dates."""
    return aggregate_by_transaction(
        scan_card(Lake(spark, location).silver, card_id, dates)
    )


def expired(
    spark: SparkSession,
    location: str,
    dead_letters: str | None = None,
    as_of: date | None = None,
) -> str:
    """List the date partitions that are past their retention period. Nothing is deleted."""
    lake = Lake(spark, location, dead_letters)
    tables = {
        "bronze": lake.bronze,
        "silver": lake.silver,
        "gold": lake.gold,
        "dead_letters": lake.dead_letters,
        "payments": admitted_payments(
            spark, _ingest_checkpoint(location), schemas.TRANSACTION
        ),
        "seen_ids": seen_ids(spark, _ingest_checkpoint(location)),
    }
    return "\n".join(retention.expired_paths(tables, as_of or datetime.now(UTC).date()))


def export(spark: SparkSession, transactions: str, bus: str) -> None:
    """Publish a table of transactions as messages."""
    publish_transactions(
        spark.read.schema(schemas.TRANSACTION).parquet(transactions), bus
    )


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query over a folder of datasets."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


COMMANDS = (
    ingest,
    watch,
    watch_gold,
    watch_zones,
    watch_reviews,
    load_messages,
    load_history,
    refresh_gold,
    backfill_gold,
    replay,
    merge,
    compact,
    compact_bronze,
    rescore,
    rejections,
    redrive,
    card,
    expired,
    export,
    query,
)
