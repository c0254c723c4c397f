"""Running aggregates, where each micro-batch writes only the totals that changed."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from cardsieve import schemas as S
from cardsieve.functions.money import exact_sum
from cardsieve.functions.times import HOUR, floor_time, utc_date
from cardsieve.operators.dead_letters import BATCH_SECONDS
from cardsieve.operators.geofences import assign_configured_zone
from cardsieve.operators.keyed import first_per_key, broadcast_or_shuffle_join
from cardsieve.operators.scoring import risk_score, score
from cardsieve.operators.shaping import alias_columns
from cardsieve.operators.summary import daily_summary
from cardsieve.operators.validation import check_syntax, standard_checks, validate
from cardsieve.sources.lake import upsert_gold
from cardsieve.sources.tables import TableLayout, Table
from cardsieve.streaming.clocks import DEFAULT_LATENESS_SECONDS
from cardsieve.streaming.job import StreamJob
from cardsieve.streaming.novelty import SeenMessages


class GoldRefresher(StreamJob):
    """Incrementally updates Gold from a stream of all Silver rows, without deduplication.

    State is one row per day plus one per day and card with a burst. There is no watermark, because
    a row must count toward its day however late it arrives.
    """

    output_mode = "update"

    def __init__(self, gold: Table, checkpoint_path: str) -> None:
        super().__init__(gold.spark, checkpoint_path)
        self.table = gold

    def plan(self, silver_df: DataFrame) -> DataFrame:
        return daily_summary(silver_df, "window")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_gold(self.table, batch_df, "window")


class RejectRate(StreamJob):
    """Tracks the delivery reject rate and top error code per five-minute publish-time window.

    The set of error codes is fixed, so one counter per code keeps this to a single aggregation.
    """

    output_mode = "update"
    schema = S.build_schema(
        window_start=S.TIMESTAMP,
        deliveries=S.BIGINT,
        rejected=S.BIGINT,
        reject_pct=S.DOUBLE,
        top_error_code=S.STRING,
        optional={"top_error_code"},
    )

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, f"{location}/checkpoint")
        table_schema = S.extend_schema(self.schema, month=S.DATE)
        layout = TableLayout(
            table_schema, ("month",), ("window_start",), loaded=False, small=True
        )
        self.table = Table(spark, f"{location}/table", layout)

    def plan(self, messages_df: DataFrame) -> DataFrame:
        checks = standard_checks()
        codes = sorted(check.error_code for check in (*check_syntax(), *checks))
        error_code = col("error_code")
        counts_df = (
            validate(messages_df, checks)
            .groupBy(floor_time("publish_time", BATCH_SECONDS).alias("window_start"))
            .agg(
                *alias_columns(
                    deliveries=count("*"),
                    rejected=count(error_code),
                    causes=array(*(count_if(error_code == code) for code in codes)),
                )
            )
        )
        top_position = array_position("causes", array_max("causes"))
        top_error_code = element_at(lit(codes), top_position.cast("int"))
        return counts_df.withColumns(
            {
                "reject_pct": 100 * col("rejected") / col("deliveries"),
                "top_error_code": when(col("rejected") > 0, top_error_code),
            }
        ).drop("causes")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.withColumn(
            "month", trunc(utc_date("window_start"), "month")
        )
        self.table.upsert(changes_df, ["window_start"], self.staging_folder(batch_id))

    def read(self) -> DataFrame:
        """Read the reject rates computed so far."""
        return self.table.read().drop("month")


class TransactionTotals(StreamJob):
    """Maintains totals with `schema` per `keys`, counting each message exactly once, however late.

    Each batch appends a new version of only the changed totals. Every `generation_batches` batches,
    a full snapshot starts a new generation, after which older generations are no longer read.
    """

    schema: StructType
    keys: tuple[str, ...]
    generation_batches = 60

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    ) -> None:
        super().__init__(spark, f"{location}/checkpoint")
        table_schema = S.extend_schema(
            self.schema, version=S.BIGINT, generation=S.BIGINT
        )
        self.table = Table(
            spark,
            f"{location}/table",
            TableLayout(table_schema, ("generation",), self.keys),
        )
        self._seen = SeenMessages.of_transactions(self, lateness_seconds)

    @abstractmethod
    def contributions(self, transactions_df: DataFrame) -> DataFrame:
        """Map each transaction to a single-row partial aggregate with the columns of `schema`."""

    @abstractmethod
    def combine(self, totals_df: DataFrame) -> DataFrame:
        """Merge partial aggregates with `schema` into one row per key."""

    def plan(self, transactions_df: DataFrame) -> DataFrame:
        columns = ("message_id", "publish_time", *self.schema.names)
        contributions_df = self.contributions(transactions_df).select(*columns)
        return self._seen.with_sightings(contributions_df, transactions_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        generation, batch_offset = divmod(batch_id, self.generation_batches)
        with self._seen.new_in(batch_df, batch_id) as new_df:
            versions_df = self._versions(batch_id - 1)
            if batch_offset:
                changed_keys_df = new_df.select(*self.keys).distinct()
                versions_df = broadcast_or_shuffle_join(
                    versions_df, changed_keys_df, self.keys, "left_semi", new_df.count()
                )
            totals_df = self.combine(
                self._latest(versions_df).union(new_df.select(*self.schema.names))
            )
            metadata_cols = {"version": lit(batch_id), "generation": lit(generation)}
            load_name = self.load_name(batch_id)
            self.table.append_once(
                totals_df.withColumns(metadata_cols), load_name, shuffle=False
            )

    def read(self) -> DataFrame:
        """Read the latest committed totals for each key."""
        batch_ids = (
            int(load_name.rpartition("-")[2]) for load_name in self.table.loads()
        )
        return self._latest(self._versions(max(batch_ids, default=-1)))

    def _versions(self, last_batch_id: int) -> DataFrame:
        generation_df = self.table.read_partition(
            last_batch_id // self.generation_batches
        )
        return generation_df.filter(col("version") <= last_batch_id)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, self.keys, [-col("version")]).select(
            *self.schema.names
        )


class CardState(TransactionTotals):
    """Tracks each card's running totals and the location of its latest event."""

    keys = ("card_id",)
    schema = S.build_schema(
        card_id=S.STRING,
        transactions=S.BIGINT,
        flagged=S.BIGINT,
        total_amount=S.EXACT_TOTAL,
        max_risk_score=S.BIGINT,
        last_message_id=S.STRING,
        last_event=S.TIMESTAMP,
        last_lat=S.DOUBLE,
        last_lon=S.DOUBLE,
        last_risk_zone=S.STRING,
    )

    def contributions(self, transactions_df: DataFrame) -> DataFrame:
        return score(transactions_df).withColumns(
            {
                "transactions": lit(1),
                "flagged": col("is_flagged").cast("int"),
                "total_amount": col("amount"),
                "max_risk_score": col("risk_score"),
                "last_event": col("event_timestamp"),
                "last_message_id": col("message_id"),
                "last_lat": col("lat"),
                "last_lon": col("lon"),
                "last_risk_zone": col("risk_zone"),
            }
        )

    def combine(self, totals_df: DataFrame) -> DataFrame:
        last_event = struct(
            "last_event", "last_message_id", "last_lat", "last_lon", "last_risk_zone"
        )
        aggregates = alias_columns(
            transactions=F.sum("transactions"),
            flagged=F.sum("flagged"),
            total_amount=exact_sum("total_amount"),
            max_risk_score=F.max("max_risk_score"),
            last=F.max(last_event),
        )
        return (
            totals_df.groupBy("card_id")
            .agg(*aggregates)
            .select("*", "last.*")
            .drop("last")
        )


class ZoneExposure(TransactionTotals):
    """Aggregates amounts and risk scores by event hour, configured zone and currency.

    Windows never close, so a late event updates its own hour and a future-dated one evicts nothing.
    """

    keys = ("hour_start", "risk_zone", "currency")
    schema = S.build_schema(
        hour_start=S.TIMESTAMP,
        risk_zone=S.STRING,
        currency=S.STRING,
        transactions=S.BIGINT,
        total_amount=S.EXACT_TOTAL,
        score_sum=S.BIGINT,
    )

    def __init__(
        self,
        boxes: DataFrame,
        location: str,
        lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    ) -> None:
        super().__init__(boxes.sparkSession, location, lateness_seconds)
        self._boxes = boxes

    def contributions(self, transactions_df: DataFrame) -> DataFrame:
        return risk_score(
            assign_configured_zone(transactions_df, self._boxes)
        ).withColumns(
            {
                "hour_start": floor_time("event_timestamp", HOUR),
                "transactions": lit(1),
                "total_amount": col("amount"),
                "score_sum": col("risk_score"),
            }
        )

    def combine(self, totals_df: DataFrame) -> DataFrame:
        aggregates = alias_columns(
            transactions=F.sum("transactions"),
            total_amount=exact_sum("total_amount"),
            score_sum=F.sum("score_sum"),
        )
        return totals_df.groupBy(*self.keys).agg(*aggregates)

    def read(self) -> DataFrame:
        avg_score = col("score_sum") / col("transactions")
        return super().read().withColumn("avg_risk_score", avg_score).drop("score_sum")
