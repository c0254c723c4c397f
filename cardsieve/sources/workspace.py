"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cardsieve.session import defaults_applied
from cardsieve.sources.files import NewFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsieve-"))
    return sc.getCheckpointDir()


class Workspace(NewFolder):
    """A unique directory in shared storage for one job's intermediate tables.

    Results are read from it lazily, so it is retained until the application exits.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(
            spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
        )
        self.remove_at_exit()
        self._steps = count()

    def materialize(self, rows: DataFrame, **options: str) -> DataFrame:
        """Compute `rows` once and truncate the lineage by writing to Parquet and reading it back.

        Parquet also gives downstream steps column pruning and accurate sizes for join planning.
        Upstream shuffle files are released immediately. `options` are passed to the writer.
        """
        name = f"step-{next(self._steps)}"
        with defaults_applied(self.spark, _SHUFFLE_CLEANUP_SETTINGS):
            self.save(rows.write.format("parquet").options(**options), name)
        return self.spark.read.schema(rows.schema).parquet(self / name)
