"""Base class for streaming jobs: checkpointing, default settings and idempotent batch writes."""

import json
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from cardsieve.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    SHUFFLE_PARTITIONS,
    cached,
    defaults_applied,
    get_shuffle_partitions,
)
from cardsieve.sources.files import Folder

_STREAMING = "org.apache.spark.sql.execution.streaming"
_DEFAULT_SETTINGS = {
    **PARQUET_TIMESTAMP_SETTINGS,
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state partition preallocates about 70 MB of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Pre-aggregate a hot card's rows into a few sessions per task before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# A mounted disk provides native checksums and atomic renames, which are several times cheaper.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A streaming query plan and its `foreachBatch` sink.

    Spark replays a batch if the query stopped before committing it, so `store` must be idempotent.
    """

    output_mode = "append"
    # Whether advancing the watermark alone can emit rows, which requires no-data micro-batches.
    emits_on_watermark = False

    def __init__(self, spark: SparkSession, checkpoint_path: str) -> None:
        if not checkpoint_path:
            raise ValueError("a checkpoint folder is required")
        self.spark = spark
        self.checkpoint = Folder(spark, checkpoint_path)
        self.checkpoint.write_note("job.json", {"id": uuid.uuid4().hex[:12]})
        self._id = self.checkpoint.read_note("job.json")["id"]

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. `batch_df` is already cached."""

    def settle(self) -> None:
        """Run deferred work after the job has caught up and stopped."""

    def finish(self) -> None:
        """Finalize any open state after the job has caught up and stopped."""

    def watermark(self, batch_id: int) -> Column:
        """Read a batch's starting watermark from the offset log, so it is stable across retries."""
        _, metadata, *_ = self.checkpoint.read_bytes(
            f"stream/offsets/{batch_id}"
        ).splitlines()
        return timestamp_millis(lit(json.loads(metadata)["batchWatermarkMs"]))

    def load_name(self, step: int | str) -> str:
        """Return a batch's load name, with the job ID because batch IDs restart per checkpoint."""
        return f"stream-{self._id}-{step}"

    def staging_folder(self, step: int | str) -> str:
        """Return the path where a batch's upsert stages its replacement partitions."""
        return self.checkpoint / f"staging/{step}"

    def start(self, *streams: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job, passing any keyword arguments to `DataStreamWriter.trigger`."""
        defaults = {
            **_DEFAULT_SETTINGS,
            **(_MOUNTED_DISK_SETTINGS if self.checkpoint.is_mounted else {}),
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark)),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.emits_on_watermark
            ),
        }
        with defaults_applied(self.spark, defaults):
            writer = self.plan(*streams).writeStream.outputMode(self.output_mode)
            writer = writer.option("checkpointLocation", self.checkpoint / "stream")
            if trigger:
                writer = writer.trigger(**trigger)
            return writer.foreachBatch(self._store_batch).start()

    def run(self, *streams: DataFrame, **trigger: bool | str) -> None:
        """Run the job and block until it terminates."""
        query = self.start(*streams, **trigger)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that arrived since the last run, then stop and run deferred work."""
        self.run(*streams, availableNow=True)
        self.settle()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            self.store(cached_df, batch_id)
