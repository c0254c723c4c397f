"""Jobs that refresh and backfill Gold from Silver."""

import logging
from collections.abc import Collection
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardsieve.operators.summary import Grain, daily_summary
from cardsieve.session import cached
from cardsieve.sources.lake import scan_silver_days, get_silver_scan_bytes, upsert_gold
from cardsieve.sources.tables import Table
from cardsieve.sources.workspace import Workspace

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """Refresh metrics: the number of Gold rows written and the size of the Silver files scanned."""

    rows_affected: int
    bytes_read: int

    def __str__(self) -> str:
        return f"Rows affected: {self.rows_affected}, bytes read: {self.bytes_read}"


def refresh_gold(
    silver: Table,
    gold: Table,
    dates: Collection[date] | None = None,
    grain: Grain = "window",
) -> RefreshResult:
    """Recompute the Gold rows for the given dates (default: today in UTC).

    Only the matching Silver partitions are read. Dates with no rows leave Gold unchanged.
    """
    dates = [datetime.now(UTC).date()] if dates is None else dates
    with cached(daily_summary(scan_silver_days(silver, dates), grain)) as summary_df:
        rows_affected = summary_df.count()
        if rows_affected:
            upsert_gold(gold, summary_df, grain)
    result = RefreshResult(rows_affected, get_silver_scan_bytes(silver, dates))
    log.info("Gold refreshed for %s. %s", ", ".join(map(str, sorted(dates))), result)
    return result


def backfill_gold(silver_df: DataFrame, gold: Table) -> DataFrame:
    """Recompute every date in `silver_df` at transaction grain and upsert the results into Gold.

    Returns the merged table with the `action` taken on each row: `updated`, `inserted` or `kept`.
    """
    existing_df = gold.read().select("summary_date", lit("updated").alias("action"))
    summary_df = daily_summary(silver_df, "transaction").join(
        existing_df, "summary_date", "left"
    )
    workspace = Workspace(gold.spark, "backfill")
    changes_df = workspace.materialize(summary_df.fillna({"action": "inserted"}))
    upsert_gold(gold, changes_df, "transaction")
    merged_df = gold.read().join(
        changes_df.select("summary_date", "action"), "summary_date", "left"
    )
    return merged_df.fillna({"action": "kept"})
