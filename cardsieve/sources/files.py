"""File operations through the Hadoop FileSystem API, using the Spark session's configuration."""

import json
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from cardsieve.session import PARQUET_TIMESTAMP_SETTINGS, defaults_applied

# Hexadecimal ids make up most of the data, and Snappy compresses them poorly.
COMPRESSED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# A task reads whole row groups, whose rows take over ten times their stored size in memory.
SPLIT_BYTES = 8 * 2**20
SPLITTABLE_PARQUET_OPTIONS = {
    **COMPRESSED_PARQUET_OPTIONS,
    "parquet.block.size": str(SPLIT_BYTES // 2),
}

# On a local file system, Hadoop would otherwise write a checksum file for every data file.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# The driver can list this many local folders faster than a parallel listing job can start.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
}


class Folder:
    """A folder on HDFS, an object store or a locally mounted file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not path:
            raise ValueError("a folder needs a path")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        scheme = self._fs.getUri().getScheme()
        self.is_mounted = scheme == "file"
        self.renames_atomically = scheme in ("file", "hdfs")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str = "") -> JavaObject:
        return self._hadoop_path(self / name)

    def save(self, writer: DataFrameWriter, name: str = "") -> None:
        """Write to the folder, or the subfolder `name`, using a configured writer."""
        with defaults_applied(self.spark, PARQUET_TIMESTAMP_SETTINGS):
            writer.options(**(_NO_CHECKSUM_FILES if self.is_mounted else {})).save(
                self / name
            )

    def load(self, reader: DataFrameReader, names: Iterable[str]) -> DataFrame:
        """Read the given subfolders as partitions of this folder, using a configured reader."""
        with defaults_applied(
            self.spark, _DRIVER_LISTING_SETTINGS if self.is_mounted else {}
        ):
            return reader.option("basePath", self.path).load(
                [self / name for name in names]
            )

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the entry `name` in it, exists."""
        return self._fs.exists(self._locate(name))

    def make(self, name: str = "") -> None:
        """Create the folder, or the subfolder `name`, with any missing parents."""
        self._fs.mkdirs(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as `a=*/b=*`."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._locate(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def rename(self, src: str, dst: str) -> None:
        """Rename an entry. Raise OSError if `dst` already exists or the rename fails."""
        if self.exists(dst) or not self._fs.rename(
            self._locate(src), self._locate(dst)
        ):
            raise OSError(f"could not rename {self / src} to {self / dst}")

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of the folder, or of the entry `name`."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def read_note(self, name: str) -> dict | None:
        """Read the small JSON file `name`, or return None if it does not exist."""
        return json.loads(self.read_bytes(name)) if self.exists(name) else None

    def read_bytes(self, name: str) -> bytes:
        """Read the full contents of a small file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, document: dict) -> None:
        """Write a small JSON file atomically. Do nothing if it already exists."""
        self.write_bytes(name, json.dumps(document).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Do nothing if it already exists."""
        if self.exists(name):
            return
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)


class NewFolder(Folder):
    """A folder created by the current run. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make()

    def remove(self, name: str = "") -> None:
        """Recursively delete the entry `name`, or the whole folder."""
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} is not inside {self.path}")
        self._fs.delete(self._locate(name), True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application ends."""
        self._fs.deleteOnExit(self._locate())
