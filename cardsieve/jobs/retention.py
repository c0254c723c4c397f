"""Data retention: find and drop expired date partitions."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, datediff, lit

from cardsieve.sources.files import NewFolder
from cardsieve.sources.tables import TableLayout, Table

RETENTION_DAYS = {"bronze": 90, "silver": 90, "gold": 90, "dead_letters": 30}
# A stream must retain its payments and seen ids for as long as dead letters can be redriven.
RETENTION_DAYS |= dict.fromkeys(
    ["payments", "seen_ids"], RETENTION_DAYS["dead_letters"]
)


def expired_folders(table: Table, as_of: date, retention_days: int) -> list[str]:
    """List partition folders dated more than `retention_days` before `as_of`. No rows are read."""
    return [
        name
        for name, day in table.day_folders().items()
        if (as_of - day).days > retention_days
    ]


def expired_paths(tables_by_layer: Mapping[str, Table], as_of: date) -> list[str]:
    """Return the paths of the expired date partitions in each layer's table."""
    return [
        table.folder / name
        for layer, table in tables_by_layer.items()
        for name in expired_folders(table, as_of, RETENTION_DAYS[layer])
    ]


def drop_expired(
    home: NewFolder,
    table_name: str,
    layout: TableLayout,
    as_of: date,
    retention_days: int,
) -> list[str]:
    """Delete the expired partitions of a table created by this run, and return their folder names.

    Data is never deleted from pre-existing tables. For those, pass the output of `expired_paths`
    to the storage system's lifecycle tooling.
    """
    expired = expired_folders(
        Table(home.spark, home / table_name, layout), as_of, retention_days
    )
    for folder in expired:
        home.remove(f"{table_name}/{folder}")
    return expired


def rehearse_retention(
    home: NewFolder, layer: str, layout: TableLayout, rows: DataFrame, as_of: date
) -> DataFrame:
    """Dry-run a layer's retention policy on a copy, counting rows per date before and after."""
    (partition_col,) = layout.partition_by
    scratch_table = Table(home.spark, home / layer, layout)
    scratch_table.create(rows)
    drop_expired(home, layer, layout, as_of, RETENTION_DAYS[layer])

    before_counts_df = rows.groupBy(partition_col).agg(count("*").alias("rows_before"))
    after_counts_df = (
        scratch_table.read().groupBy(partition_col).agg(count("*").alias("rows_after"))
    )
    return before_counts_df.join(after_counts_df, partition_col, "left").select(
        lit(layer).alias("layer"),
        col(partition_col).alias("partition_date"),
        "rows_before",
        (datediff(lit(as_of), partition_col) > RETENTION_DAYS[layer]).alias("expired"),
        coalesce("rows_after", lit(0)).alias("rows_after"),
    )
