"""Message bus I/O, backed by a folder of Parquet files or a Kafka topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    lit,
    make_valid_utf8,
    map_from_entries,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardsieve.operators.keyed import distinct_transactions
from cardsieve.operators.messages import encode_messages
from cardsieve.operators.shaping import alias_columns
from cardsieve.schemas import BROKER_RECORD, MESSAGE, PAYMENT_COLUMNS
from cardsieve.session import get_shuffle_partitions

# Per-task limits on micro-batch size, so that a stream processes a backlog in bounded batches.
BATCH_BYTES_PER_TASK = 128 * 2**20
BATCH_RECORDS_PER_TASK = 500_000
SOURCE_KINDS = ("deliveries", "records", "kafka")


def read_parquet_folder(
    spark: SparkSession, source: str, schema: StructType, streaming: bool
) -> DataFrame:
    """Recursively read the Parquet files under `source` in batch or streaming mode."""
    if not source:
        raise ValueError("a source is required")
    reader = spark.read
    if streaming:
        batch_bytes = BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
        reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return reader.schema(schema).option("recursiveFileLookup", True).parquet(source)


def read_messages(
    spark: SparkSession, source: str, streaming: bool = False
) -> DataFrame:
    """Read the deliveries under `source` in batch or streaming mode."""
    return read_parquet_folder(spark, source, MESSAGE, streaming)


def publish_messages(messages: DataFrame, target: str) -> None:
    """Append deliveries to a folder that `read_messages` can read."""
    messages.select(*MESSAGE.names).write.mode("append").parquet(target)


def publish_transactions(transactions: DataFrame, target: str) -> None:
    """Deduplicate transactions by message id and publish one message for each."""
    deduped = distinct_transactions(transactions, *PAYMENT_COLUMNS, "publish_time")
    publish_messages(encode_messages(deduped), target)


def _headers_to_map() -> Column:
    """Convert Kafka headers to a string map, keeping the last value of each duplicate key."""

    def is_last_for_key(header: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice("headers.key", index + 2, size("headers")), header.key
        )

    def decode_header(header: Column) -> Column:
        return struct(header.key, make_valid_utf8(header.value.cast("string")))

    return map_from_entries(
        transform(F.filter("headers", is_last_for_key), decode_header)
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source, read with `includeHeaders`, to deliveries.

    The message id is built from the record's topic, partition and offset.
    """
    message_id = concat_ws("/", "topic", "partition", "offset")
    return records.select(
        *alias_columns(
            delivery_id=xxhash64(message_id),
            message_id=message_id,
            data=coalesce("value", lit(b"")),
            attributes=_headers_to_map(),
            publish_time=col("timestamp"),
            received_at=current_timestamp(),
        )
    )


def kafka_options(source: str, records_per_batch: int) -> dict[str, str]:
    """Build the options for Spark's Kafka source from a `host:port,.../topic` string."""
    servers, _, topic = source.rpartition("/")
    if not (servers and topic):
        raise ValueError(
            f"a Kafka source is written as host:port/topic, not {source!r}"
        )
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "includeHeaders": "true",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(records_per_batch),
    }


def stream_messages(
    spark: SparkSession, source: str, kind: str = "deliveries"
) -> DataFrame:
    """Stream messages from a folder of `deliveries` or broker `records`, or a `kafka` topic."""
    if kind == "deliveries":
        return read_messages(spark, source, streaming=True)
    if kind == "records":
        return from_kafka(
            read_parquet_folder(spark, source, BROKER_RECORD, streaming=True)
        )
    if kind == "kafka":
        options = kafka_options(
            source, BATCH_RECORDS_PER_TASK * get_shuffle_partitions(spark)
        )
        return from_kafka(spark.readStream.format("kafka").options(**options).load())
    raise ValueError(
        f"the kind of source must be one of {', '.join(SOURCE_KINDS)}, not {kind!r}"
    )
