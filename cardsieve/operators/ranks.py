"""Exact ranks and percentiles of groups too large to sort in one task.

Values are binned on a logarithmic scale. Each group's histogram (at most about ten thousand rows)
gives the cumulative count before each bin, so values only need to be sorted within a bin.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    when,
)

from cardsieve.operators.keyed import lookup_join, broadcast_or_shuffle_join
from cardsieve.operators.shaping import pushdown_barrier, alias_columns
from cardsieve.sources.workspace import Workspace

# Gives each bin a relative width of about 0.1%.
BINS_PER_LOG_UNIT = 1024


def _assign_bins(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    double_value = col("_value").cast("double")
    bin_index = (
        signum(double_value) * log1p(F.abs(double_value)) * BINS_PER_LOG_UNIT
    ).cast("int")
    return pushdown_barrier(
        rows.withColumn("_value", value).withColumn("_bin", bin_index), *keys, "_bin"
    )


def _histogram(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key and bin, adding the count in lower bins (`_below`) and the key's `_total`."""
    key_window = Window.partitionBy(*keys)
    count_below = F.sum("count").over(key_window.orderBy("_bin")) - col("count")
    counts = binned_df.groupBy(*keys, "_bin").count()
    return counts.withColumns(
        {"_below": count_below, "_total": F.sum("count").over(key_window)}
    )


def _ranked_values(
    binned_df: DataFrame, bins: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct value in `bins` with its `count` and last sorted position (`_last`)."""
    bin_window = Window.partitionBy(*keys, "_bin").orderBy("_value")
    return (
        lookup_join(binned_df, bins.drop("count"), [*keys, "_bin"])
        .groupBy(*keys, "_bin", "_below", "_total", "_value")
        .count()
        .withColumn("_last", col("_below") + F.sum("count").over(bin_window))
    )


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the values at position ceil(n * percent / 100)."""

    def reaches_percentile(position: Column, percent: int) -> Column:
        return position * 100 >= col("_total") * percent

    binned_df = _assign_bins(rows.select(*keys, value), keys, col(value))
    count_below = col("_below")
    bin_conditions = (
        reaches_percentile(count_below + col("count"), percent)
        & ~reaches_percentile(count_below, percent)
        for percent in percentiles.values()
    )
    percentile_bins = _histogram(binned_df, keys).filter(reduce(or_, bin_conditions))
    aggregates = {
        name: F.min(when(reaches_percentile(col("_last"), percent), col("_value")))
        for name, percent in percentiles.items()
    }
    return (
        _ranked_values(binned_df, percentile_bins, keys)
        .groupBy(*keys)
        .agg(*alias_columns(**aggregates))
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add each row's 1-based rank within its key by ascending `value`. Ties share a rank."""
    binned_df = _assign_bins(rows, keys, value)
    rank = (col("_last") - col("count") + 1).alias(output_col)
    ranks = _ranked_values(binned_df, _histogram(binned_df, keys), keys).select(
        *keys, "_value", rank
    )
    return lookup_join(binned_df, ranks, [*keys, "_value"]).select(
        *rows.columns, output_col
    )


def with_position(rows: DataFrame, order: Column, output_col: str) -> DataFrame:
    """Add a global 0-based row number sorted by `order`, which may be of any type.

    Ties get consecutive numbers. Each task sorts one range partition, and only each partition's
    row count and first row ID are collected to the driver.
    """
    spark = rows.sparkSession
    id_columns = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    sorted_df = Workspace(spark, "positions").materialize(
        rows.repartitionByRange(order)
        .sortWithinPartitions(order)
        .withColumns(id_columns)
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    offsets, cumulative_count = [], 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, cumulative_count - first_row_id))
        cumulative_count += row_count
    offsets_df = spark.createDataFrame(offsets, "_range int, _shift long")
    joined_df = broadcast_or_shuffle_join(
        sorted_df, offsets_df, ["_range"], "inner", len(offsets)
    )
    return joined_df.withColumn(output_col, col("_row") + col("_shift")).drop(
        *id_columns, "_shift"
    )
