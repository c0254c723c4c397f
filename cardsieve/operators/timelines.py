"""Skew-aware window calculations over each key's rows in time order.

A window partitioned by key alone sorts all of that key's rows in one task. That is cheapest for a
typical card, so it is used only for keys known to be small. A hot key's rows are split into time
blocks that are processed independently. A second pass combines just one row per block, so its size
depends on the time range rather than the data volume.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from cardsieve.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    interval_index,
    add_seconds,
)
from cardsieve.operators.keyed import broadcast_or_shuffle_join
from cardsieve.operators.shaping import alias_columns

HOT_KEY_ROWS = 2_000
BLOCK_SECONDS = 5 * MINUTE


@dataclass(frozen=True, eq=False)
class TrailingSum:
    """The sum of `value` over a trailing window of `seconds`; 0 if the window is empty.

    Partial sums are cast to `total_type`. A decimal type needs spare precision, because Spark
    reduces the scale when it adds decimals at maximum precision.
    """

    value: Column
    seconds: int
    total_type: str

    aggregate = staticmethod(F.sum)

    def merge(self, *partial_sums: Column) -> Column:
        """Combine partial sums, treating nulls as 0."""
        return reduce(
            add,
            (
                coalesce(partial_sum, lit(0)).cast(self.total_type)
                for partial_sum in partial_sums
            ),
        )

    def between(
        self, value: Column, window: WindowSpec, start: int, end: int
    ) -> Column:
        """Sum over a range frame in linear time, as the difference of two running sums."""
        sum_through_end = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, end)
        )
        sum_before_start = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, start - 1)
        )
        return self.merge(sum_through_end, -sum_before_start)


def trailing_count(seconds: int) -> TrailingSum:
    """Return a measure for the number of rows in the last `seconds`."""
    return TrailingSum(lit(1), seconds, "bigint")


def trailing_spend(seconds: int) -> TrailingSum:
    """Return a measure for the exact sum of `amount` over the last `seconds`."""
    return TrailingSum(col("amount"), seconds, "decimal(28, 9)")


@dataclass(frozen=True, eq=False)
class TrailingMax:
    """The maximum `value` over a trailing window of `seconds`; null if the window is empty."""

    value: Column
    seconds: int

    aggregate = staticmethod(F.max)
    merge = staticmethod(greatest)

    @staticmethod
    def between(value: Column, window: WindowSpec, start: int, end: int) -> Column:
        """Return the maximum value in a range frame."""
        return F.max(value).over(window.rangeBetween(start, end))


Trailing = TrailingSum | TrailingMax


class Timelines:
    """Window operations over each key's rows, ordered by a timestamp column.

    The constructor runs a count to detect hot keys in `keys_df`, which must cover all rows passed
    in later. Pass it before deduplication so that the count scans only the key columns.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        keys: Sequence[str],
        timestamp_col: str,
        busy_rows: int = HOT_KEY_ROWS,
    ) -> None:
        self.keys = list(keys)
        self.clock = timestamp_col
        self._busy = (
            keys_df.groupBy(*keys)
            .count()
            .filter(col("count") > busy_rows)
            .drop("count")
        )
        self._busy_count = self._busy.count()

    def _split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split into regular-key and hot-key rows. The latter is None if there are no hot keys."""
        if not self._busy_count:
            return rows, None
        regular_df = broadcast_or_shuffle_join(
            rows, self._busy, self.keys, "left_anti", self._busy_count
        )
        return regular_df, broadcast_or_shuffle_join(
            rows, self._busy, self.keys, "left_semi", self._busy_count
        )

    def with_previous(
        self, rows: DataFrame, tie_breaker: str, *lag_columns: str
    ) -> DataFrame:
        """Add `previous`: the timestamp, tie breaker and `lag_columns` of the key's previous row."""
        regular_df, hot_df = self._split(rows)
        order_columns = (self.clock, tie_breaker)
        current_row = struct(*order_columns, *lag_columns)
        key_window = Window.partitionBy(*self.keys)
        lagged_df = regular_df.withColumn(
            "previous", lag(current_row).over(key_window.orderBy(*order_columns))
        )
        if hot_df is None:
            return lagged_df

        block_keys = ["_block", *self.keys]
        blocked_df = hot_df.withColumn(
            "_block", interval_index(self.clock, BLOCK_SECONDS)
        )
        block_boundaries = (
            blocked_df.groupBy(*block_keys)
            .agg(F.max(current_row).alias("_last"))
            .select(
                *block_keys,
                lag("_last").over(key_window.orderBy("_block")).alias("_before_block"),
            )
        )
        previous_in_block = lag(current_row).over(
            Window.partitionBy(*block_keys).orderBy(*order_columns)
        )
        joined_df = blocked_df.withColumn("_in_block", previous_in_block).join(
            block_boundaries, block_keys
        )
        previous = coalesce("_in_block", "_before_block").alias("previous")
        return lagged_df.unionByName(joined_df.select(*rows.columns, previous))

    def trailing(
        self, rows: DataFrame, *, earlier_only: bool = False, **measures: Trailing
    ) -> DataFrame:
        """Add each measure over the key's rows in (t - seconds, t], where t is the row's timestamp.

        With `earlier_only` the window is [t - seconds, t), which excludes all rows at time t.
        """
        regular_df, hot_df = self._split(
            rows.withColumn("_at", unix_micros(self.clock))
        )
        frame_end = -1 if earlier_only else 0
        window = Window.partitionBy(*self.keys).orderBy("_at")
        window_aggregates = {}
        for name, measure in measures.items():
            frame_start = frame_end + 1 - measure.seconds * MICROS_PER_SECOND
            window_aggregates[name] = measure.between(
                measure.value, window, frame_start, frame_end
            )
        result = regular_df.withColumns(window_aggregates)
        if hot_df is not None:
            result = result.unionByName(
                self._trailing_by_block(hot_df, frame_end, measures)
            )
        return result.select(*rows.columns, *measures)

    def _trailing_by_block(
        self, rows: DataFrame, frame_end: int, measures: Mapping[str, Trailing]
    ) -> DataFrame:
        """Compute trailing measures for hot keys by merging per-block partial aggregates.

        A window covers the start of the row's own block, zero or more full blocks, and the end of
        an earlier block. The block size divides every window duration, so a copy of a row shifted
        forward by a duration falls in the one block that needs it for that last part. There it
        contributes to the rows that precede its shifted timestamp.
        """
        durations = sorted({measure.seconds for measure in measures.values()})
        block_seconds = math.gcd(HOUR, *durations)
        block_keys = ["_block", *self.keys]
        blocked_df = rows.withColumn(
            "_block", interval_index(self.clock, block_seconds)
        )

        shift_seconds = col("_moved").cast("bigint")
        replicated_df = blocked_df.withColumn(
            "_moved", explode(lit([0, *durations]))
        ).withColumns(
            {
                "_at": col("_at") + shift_seconds * MICROS_PER_SECOND,
                "_block": col("_block") + floor(shift_seconds / block_seconds),
            }
        )
        block_window = Window.partitionBy(*block_keys)
        preceding_frame = block_window.orderBy("_at").rangeBetween(
            Window.unboundedPreceding, frame_end
        )
        following_frame = block_window.orderBy(desc("_at")).rangeBetween(
            Window.unboundedPreceding, -1 - frame_end
        )
        boundary_aggregates = {
            name: measure.merge(
                measure.aggregate(when(shift_seconds == 0, measure.value)).over(
                    preceding_frame
                ),
                measure.aggregate(
                    when(shift_seconds == measure.seconds, measure.value)
                ).over(following_frame),
            )
            for name, measure in measures.items()
        }
        result = replicated_df.withColumns(boundary_aggregates).filter(
            shift_seconds == 0
        )

        multi_block_measures = {
            name: m for name, m in measures.items() if m.seconds > block_seconds
        }
        if multi_block_measures:
            merged = {
                n: m.merge(col(n), col(f"_whole_{n}"))
                for n, m in multi_block_measures.items()
            }
            whole_blocks_df = self._whole_blocks(
                blocked_df, block_seconds, multi_block_measures
            )
            result = result.join(whole_blocks_df, block_keys).withColumns(merged)
        return result.drop(
            "_block", "_moved", *(f"_whole_{name}" for name in multi_block_measures)
        )

    def _whole_blocks(
        self,
        blocked_df: DataFrame,
        block_seconds: int,
        measures: Mapping[str, Trailing],
    ) -> DataFrame:
        """Per block, compute each measure as `_whole_<name>` over the blocks it fully covers."""
        block_totals = blocked_df.groupBy("_block", *self.keys).agg(
            *alias_columns(
                **{name: m.aggregate(m.value) for name, m in measures.items()}
            )
        )
        window = Window.partitionBy(*self.keys).orderBy("_block")
        window_aggregates = {
            f"_whole_{name}": m.between(
                col(name), window, 1 - m.seconds // block_seconds, -1
            )
            for name, m in measures.items()
        }
        return block_totals.select(
            "_block", *self.keys, *alias_columns(**window_aggregates)
        )


def assign_overlapping_blocks(
    rows: DataFrame, timestamp_col: str, lookback_seconds: int, block_seconds: int
) -> DataFrame:
    """Add `block`, and replicate the rows in each block's last `lookback_seconds` into the next.

    A window partitioned by key and block then has the full lookback for each original row, marked
    by `is_own`. For short lookbacks this splits a hot key with very little overhead.
    """
    source_block = interval_index(timestamp_col, block_seconds)
    last_block = interval_index(
        add_seconds(timestamp_col, lookback_seconds), block_seconds
    )
    blocked_df = rows.withColumn("block", explode(sequence(source_block, last_block)))
    return blocked_df.withColumn("is_own", col("block") == source_block)
