"""Cases for analysts, each appended exactly once when the watermark finalizes it."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    trunc,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardsieve import schemas as S
from cardsieve.functions.choices import first_match
from cardsieve.functions.money import exact_sum
from cardsieve.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    WEEK,
    timestamp_literal,
    interval_index,
    micros_between,
    add_seconds,
    utc_date,
)
from cardsieve.operators.scoring import score
from cardsieve.operators.shaping import alias_columns
from cardsieve.rules import DEFAULT_VELOCITY_RULE
from cardsieve.session import cached
from cardsieve.sources.tables import TableLayout, Table
from cardsieve.streaming.clocks import (
    DEFAULT_LATENESS_SECONDS,
    END_OF_STREAM,
    bound_lateness,
)
from cardsieve.streaming.job import StreamJob

log = logging.getLogger(__name__)

REVIEW_DEADLINE_SECONDS = WEEK
# The schema and event-time column of each input stream.
INPUTS = {
    "transactions": (S.TRANSACTION, "publish_time"),
    "reviews": (S.REVIEW, "reviewed_at"),
}


class CaseJob(StreamJob):
    """Base job that appends cases with `schema` to a table partitioned by the month of `clock`.

    An emitted case cannot be reopened, so rows that arrive more than `lateness_seconds` out of order
    are written in full to a `late` table, one for each of the job's `inputs`.
    """

    emits_on_watermark = True
    schema: StructType
    clock: str
    inputs = ("transactions",)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    ) -> None:
        super().__init__(spark, f"{location}/checkpoint")
        layout = TableLayout(
            S.extend_schema(self.schema, month=S.DATE), ("month",), ("card_id",)
        )
        self.table = Table(spark, f"{location}/table", layout)
        self.late = {
            name: Table(spark, f"{location}/late_{name}", TableLayout(INPUTS[name][0]))
            for name in self.inputs
        }
        self.lateness_seconds = lateness_seconds

    def read(self) -> DataFrame:
        """Read the cases finalized so far."""
        return self.table.read().drop("month")

    def _append_cases(self, cases_df: DataFrame, batch_id: int) -> None:
        output_df = cases_df.withColumn("month", trunc(utc_date(self.clock), "month"))
        self.table.append_once(output_df, self.load_name(batch_id), shuffle=False)

    def _set_aside(self, input_name: str, late_df: DataFrame, batch_id: int) -> None:
        table = self.late[input_name]
        if count := late_df.count():
            log.warning(
                "batch %d: %d late rows went to %s", batch_id, count, table.folder.path
            )
            missing_cols = dict.fromkeys(
                set(table.layout.schema.names) - set(late_df.columns), lit(None)
            )
            table.append_once(
                late_df.withColumns(missing_cols), self.load_name(batch_id)
            )


def _session_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial sessions into one."""
    return alias_columns(
        session_start=F.min("session_start"),
        session_end=F.max("session_end"),
        tx_count=F.sum("tx_count"),
        total_amount=exact_sum("total_amount"),
        flagged=F.sum("flagged"),
    )


def _merge_sessions(
    sessions_df: DataFrame, gap_seconds: int, session_filter: Column
) -> DataFrame:
    """Merge each card's sessions that are at most `gap_seconds` apart, then apply `session_filter`.

    Sessions that end in the same gap-sized time bucket are pre-aggregated, so even a hot card has
    only one row per bucket to sort. Most sessions are isolated and are filtered out early.
    """

    def exceeds_gap(earlier: Column, later: Column) -> Column:
        return coalesce(
            micros_between(earlier, later) > gap_seconds * MICROS_PER_SECOND, lit(True)
        )

    start = col("session_start")
    end = col("session_end")
    card_window = Window.partitionBy("card_hash", "card_id").orderBy(end)
    boundary_cols = {
        "opens": exceeds_gap(lag(end).over(card_window), start),
        "closes": exceeds_gap(end, lead(start).over(card_window)),
    }
    running_window = card_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sessions_df.groupBy("card_id", interval_index(end, gap_seconds))
        .agg(*_session_aggregates())
        .withColumn("card_hash", xxhash64("card_id"))
        .withColumns(boundary_cols)
        .filter(~(col("opens") & col("closes")) | session_filter)
        .withColumn("run", count_if("opens").over(running_window))
        .groupBy("card_hash", "card_id", "run")
        .agg(*_session_aggregates())
        .filter(session_filter)
        .drop("card_hash", "run")
    )


class CardSessions(CaseJob):
    """Emits card sessions of any duration with more transactions than the velocity threshold.

    A session ends at the first gap longer than the velocity window. Nearly all sessions start and
    end within one batch, so they never enter state. Only open sessions and transactions ahead of
    the watermark, whose duplicates may still arrive, are carried over to the next batch.
    """

    clock = "session_start"
    schema = S.build_schema(
        card_id=S.STRING,
        session_start=S.TIMESTAMP,
        session_end=S.TIMESTAMP,
        tx_count=S.BIGINT,
        total_amount=S.EXACT_TOTAL,
        flagged=S.BIGINT,
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    ) -> None:
        super().__init__(spark, location, lateness_seconds)
        # Batches alternate between two slots, so a retry can still read the previous batch's state.
        metadata_fields = {"batch_id": S.BIGINT, "slot": S.INT}
        state_schema = S.extend_schema(
            self.schema, message_id=S.STRING, message_hash=S.BIGINT, **metadata_fields
        )
        self._open = Table(
            spark,
            self.checkpoint / "open",
            TableLayout(state_schema, ("slot",), loaded=False),
        )

    def plan(self, transactions_df: DataFrame) -> DataFrame:
        end_markers_df = transactions_df.filter(
            col("publish_time") >= timestamp_literal(END_OF_STREAM)
        )
        return bound_lateness(
            transactions_df, "publish_time", self.lateness_seconds
        ).unionByName(end_markers_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        publish_time = col("publish_time")
        end = col("session_end")
        gap_seconds = DEFAULT_VELOCITY_RULE.window_seconds
        watermark = self.watermark(batch_id)
        candidate_ms = unix_millis(F.max(publish_time)) - 1_000 * self.lateness_seconds
        (next_watermark_ms,) = batch_df.agg(
            greatest(candidate_ms, unix_millis(watermark))
        ).first()
        next_watermark = timestamp_millis(lit(next_watermark_ms))

        on_time_df = batch_df.filter(
            (publish_time > watermark)
            & (publish_time < timestamp_literal(END_OF_STREAM))
        )
        session_cols = alias_columns(
            message_hash=xxhash64("message_id"),
            session_start=publish_time,
            session_end=publish_time,
            tx_count=lit(1),
            total_amount=col("amount"),
            flagged=col("is_flagged").cast("int"),
        )
        state_df = self._open.read_partition((batch_id - 1) % 2)
        state_df = state_df.filter(col("batch_id") == batch_id - 1).drop(
            "batch_id", "slot"
        )
        is_session = isnull("message_hash")
        dedup_keys = ["message_hash", "message_id", "session_end"]
        incoming_df = score(on_time_df).select("message_id", "card_id", *session_cols)
        transactions_df = (
            state_df.filter(~is_session)
            .unionByName(incoming_df)
            .dropDuplicates(dedup_keys)
        )
        pending_df = transactions_df.filter(end > next_watermark)
        ready_df = transactions_df.filter(end <= next_watermark).unionByName(
            state_df.filter(is_session)
        )
        is_open = add_seconds(end, gap_seconds) > next_watermark
        exceeds_threshold = col("tx_count") > DEFAULT_VELOCITY_RULE.threshold
        with cached(
            _merge_sessions(ready_df, gap_seconds, is_open | exceeds_threshold)
        ) as sessions_df:
            self._append_cases(sessions_df.filter(~is_open), batch_id)
            next_state_df = pending_df.unionByName(
                sessions_df.filter(is_open), allowMissingColumns=True
            )
            metadata_cols = {"batch_id": lit(batch_id), "slot": lit(batch_id % 2)}
            self._open.replace(next_state_df.withColumns(metadata_cols), shuffle=False)
        self._set_aside(
            "transactions", batch_df.filter(publish_time <= watermark), batch_id
        )


class ReviewMatcher(CaseJob):
    """Joins each flagged transaction to its reviews within seven days, or emits it as unreviewed.

    The join keeps all state for a key in one task. `salts` maps skewed transaction IDs to the number
    of salt buckets to spread their transactions over. Only reviews for those IDs are replicated.
    """

    clock = "publish_time"
    inputs = ("transactions", "reviews")
    schema = S.build_schema(
        message_id=S.STRING,
        review_id=S.BIGINT,
        tx_id=S.STRING,
        card_id=S.STRING,
        publish_time=S.TIMESTAMP,
        is_fraud=S.BOOLEAN,
        reviewed_at=S.TIMESTAMP,
        optional={"review_id", "is_fraud", "reviewed_at"},
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
        salts: Mapping[str, int] | None = None,
    ) -> None:
        super().__init__(spark, location, lateness_seconds)
        self._salts = salts or {}

    def _salt_count(self) -> Column:
        tx_id = col("tx_id")
        return first_match(
            ((tx_id == hot_key, count) for hot_key, count in self._salts.items()), 1
        )

    def plan(self, *streams: DataFrame) -> DataFrame:
        output_df = self.cases(*streams)
        for name, stream in zip(self.inputs, streams, strict=True):
            raw_df = stream.select(struct("*").alias(name))
            output_df = output_df.unionByName(raw_df, allowMissingColumns=True)
        return output_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._append_cases(batch_df.filter(isnotnull(self.clock)), batch_id)
        # Spark identifies late rows using the previous batch's watermark.
        watermark = self.watermark(max(batch_id - 1, 0))
        for name in self.inputs:
            late_df = batch_df.select(f"{name}.*").filter(
                col(INPUTS[name][1]) <= watermark
            )
            self._set_aside(name, late_df, batch_id)

    def cases(self, transactions_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
        """Build the stream of finalized cases."""
        flagged_df = (
            score(
                bound_lateness(transactions_df, "publish_time", self.lateness_seconds)
            )
            .filter("is_flagged")
            .select("message_id", "tx_id", "card_id", "publish_time")
            .dropDuplicates(["message_id", "publish_time"])
            .withColumn("salt", pmod(F.hash("message_id"), self._salt_count()))
        )
        salted_reviews_df = (
            bound_lateness(reviews_df, "reviewed_at", self.lateness_seconds)
            .withColumn(
                "review_salt", explode(sequence(lit(0), self._salt_count() - 1))
            )
            .withColumnRenamed("tx_id", "reviewed_tx_id")
        )
        # Spark derives state eviction from the interval. Interval arithmetic follows daylight saving
        # time, so the bound is padded and the exact deadline is checked against elapsed time.
        join_condition = expr(
            "tx_id = reviewed_tx_id AND salt = review_salt AND reviewed_at >= publish_time AND "
            f"reviewed_at <= publish_time + INTERVAL {REVIEW_DEADLINE_SECONDS + 2 * HOUR} SECONDS"
        )
        elapsed_micros = micros_between("publish_time", "reviewed_at")
        within_deadline = elapsed_micros <= REVIEW_DEADLINE_SECONDS * MICROS_PER_SECOND
        return flagged_df.join(
            salted_reviews_df, join_condition & within_deadline, "left"
        ).select(*self.schema.names)
