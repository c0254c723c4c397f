"""Measure the shuffle write size of a Spark action."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for file in Path(spark.conf.get("spark.local.dir")).glob(
        "blockmgr-*/*/shuffle_*.data"
    ):
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total size of the new shuffle files left in `spark.local.dir`."""
    existing_files = _get_shuffle_file_sizes(spark)
    action()
    return sum(
        size
        for file, size in _get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )
