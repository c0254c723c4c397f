"""Helpers for running this package's Arrow and NumPy code in Spark's Python workers."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from cardsieve.functions import ColumnOrName
from cardsieve.sources.workspace import Workspace

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    workspace = Workspace(spark, "library")
    name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    workspace.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(workspace / name)
    _shipped_contexts.add(spark.sparkContext)


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def arrow_column(
    func: Callable[..., pa.Array], return_type: pa.DataType, *inputs: ColumnOrName
) -> Column:
    """Apply `func` as an Arrow UDF that takes one array per input and returns `return_type`."""
    ship_library(SparkSession.active())

    def compute(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        _release_memory()
        return result

    return arrow_udf(compute, from_arrow_type(return_type))(*inputs)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)

    def compute(batches: Batches) -> Batches:
        for batch in func(batches):
            yield batch
            _release_memory()
        _release_memory()

    return df.mapInArrow(compute, schema)
