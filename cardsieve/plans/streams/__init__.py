"""Queries that replay a dataset through a streaming job and return its output."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from cardsieve.functions.times import epoch_micros, utc_date
from cardsieve.operators.keyed import salts_for_hot_keys
from cardsieve.operators.shaping import has_low_parallelism, alias_columns
from cardsieve.sources.bus import read_messages
from cardsieve.sources.datasets import dataset_path, load
from cardsieve.sources.lake import Lake
from cardsieve.sources.workspace import Workspace
from cardsieve.streaming.cases import CardSessions, ReviewMatcher
from cardsieve.streaming.totals import (
    CardState,
    GoldRefresher,
    RejectRate,
    ZoneExposure,
)

RESTART_TIME = datetime(2025, 6, 30, tzinfo=UTC)


def _create_workspace_path(spark: SparkSession) -> str:
    return Workspace(spark, "stream").path


def _count_daily_outputs(lake: Lake) -> DataFrame:
    """Count rows and distinct messages per day in the Bronze, dead-letter and Silver tables."""

    def project_layer(
        layer: str, df: DataFrame, day: Column, window_count: Column
    ) -> DataFrame:
        return df.select(
            *alias_columns(layer=lit(layer), day=day, count=window_count), "message_id"
        )

    null_col = lit(None)
    bronze_df = project_layer(
        "bronze", lake.bronze.read(), col("publish_date"), null_col
    )
    dead_letters_df = project_layer(
        "dead_letters", lake.dead_letters.read(), utc_date("publish_time"), null_col
    )
    silver_df = project_layer(
        "silver", lake.silver.read(), col("event_date"), col("window_tx_count")
    )
    aggregates = alias_columns(
        row_count=count("*"),
        message_count=count_distinct("message_id"),
        window_count_sum=F.sum("count"),
    )
    return (
        bronze_df.union(dead_letters_df)
        .union(silver_df)
        .groupBy("layer", "day")
        .agg(*aggregates)
    )
