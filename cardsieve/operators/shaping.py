"""DataFrame helpers for projection, predicate pushdown and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword, for `select`, `groupBy` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def explode_variants(*variants: dict[str, object]) -> Column:
    """Explode each row into one row per variant, given as a dict of columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters on `columns` from being pushed down into the plan of `df`.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse a payload once per reference. It also pushes different filters into each consumer of a
    shared shuffle, which then runs once per consumer. It cannot push a filter below a generator.
    """
    other_columns = [column for column in df.columns if column not in columns]
    return df.select(*other_columns, inline(array(struct(*columns))))


def has_low_parallelism(scan_df: DataFrame) -> bool:
    """Return whether a file scan would use at most half the cores, e.g. due to few row groups."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(scan_df.inputFiles()) < num_cores:
        return False
    return 2 * scan_df.select(spark_partition_id()).distinct().count() <= num_cores


def repartition_if_needed(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has low parallelism; otherwise return it as is.

    This is worthwhile before parsing or encoding, which cost far more per row than a shuffle.
    """
    if not has_low_parallelism(scan_df):
        return scan_df
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return scan_df.repartition(num_cores, monotonically_increasing_id())
