"""Partitioned tables in plain directories, with idempotent writes.

Any engine that supports Hive-style partitioning can read them. Each table has one writer at a time.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import MAXYEAR, MINYEAR, date
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    expr,
    isnull,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from cardsieve.operators.keyed import split_by_bloom_filter
from cardsieve.schemas import STRING, extend_schema
from cardsieve.session import cached, defaults_applied, get_shuffle_partitions
from cardsieve.sources.files import (
    SPLIT_BYTES,
    SPLITTABLE_PARQUET_OPTIONS,
    Folder,
    NewFolder,
)

LOAD_COLUMN = "load"
MAX_ROWS_PER_FILE = 5_000_000
_COMPLETION_MARKER = "complete.json"
_LOAD_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


@dataclass(frozen=True)
class TableLayout:
    """The schema, partitioning and file format of a table.

    If `loaded` is set, the load name is the innermost partition column, so a load can be rerun
    without affecting any other. If `small` is set, partitions are not expected to grow with data
    volume, so each is written as a single file.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    loaded: bool = True
    small: bool = False
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_schema(self) -> StructType:
        """The full schema, including the load column if the table has one."""
        return (
            extend_schema(self.schema, **{LOAD_COLUMN: STRING})
            if self.loaded
            else self.schema
        )

    @property
    def folder_levels(self) -> tuple[str, ...]:
        """All partition columns, outermost first."""
        return (*self.partition_by, LOAD_COLUMN) if self.loaded else self.partition_by


def _validate_load_name(load_name: str) -> str:
    if not _LOAD_NAME.fullmatch(load_name):
        raise ValueError(
            f"a load is named with letters, digits, '_', '.' and '-', not {load_name!r}"
        )
    return load_name


def _parse_partition_date(name: str) -> date:
    """Parse a partition path's date, clamping years that an offset pushed out of Python's range."""
    year, month, day = map(int, re.findall(r"\d+", name)[:3])
    if not MINYEAR <= year <= MAXYEAR:
        return date.min if year < MINYEAR else date.max
    return date(year, month, day)


def _partition_path(partition_cols: Sequence[str]) -> Column:
    """Build each row's Hive-style partition path from the given columns."""
    parts = (
        concat(lit(f"{col}="), F.col(col).cast("string")) for col in partition_cols
    )
    return concat_ws("/", *parts)


def _match_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    shuffle_keys: Sequence[str],
) -> DataFrame:
    """Union target rows with changes and match them by key.

    `_superseded` flags target rows that a change replaces, and `_homes` lists the loads that contain
    each key. Change rows have a null load. Repartitioning by `shuffle_keys`, a subset of `keys`,
    colocates similar rows so that they compress well. As in a join, null keys never match.
    """
    key_window = Window.partitionBy(*keys)
    is_change = isnull(LOAD_COLUMN)
    has_keys = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    union_df = target_df.unionByName(changes_df, allowMissingColumns=True).repartition(
        *shuffle_keys
    )
    return union_df.withColumns(
        {
            "_superseded": ~is_change & has_keys & bool_or(is_change).over(key_window),
            "_homes": collect_set(when(has_keys, F.col(LOAD_COLUMN))).over(key_window),
        }
    )


class Table:
    """A file-based table defined by a path and a `TableLayout`."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout

    def existing(self) -> Self:
        """Return this table, or raise if it is missing, so a mistyped path is not read as empty."""
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return self

    def day_folders(self) -> dict[str, date]:
        """Map each daily partition path to its date, for date or year/month/day partitioning."""
        pattern = "/".join(f"{col}=*" for col in self.layout.partition_by[:3])
        return {path: _parse_partition_date(path) for path in self.folder.glob(pattern)}

    def load_folders(self, load_name: str) -> dict[str, date]:
        """Map each partition path written by the given load to its date."""
        pattern = (
            "".join(f"{col}=*/" for col in self.layout.partition_by)
            + f"{LOAD_COLUMN}={load_name}"
        )
        return {path: _parse_partition_date(path) for path in self.folder.glob(pattern)}

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the dates of the existing partitions that the rows of `df` belong to."""
        return set(
            map(
                _parse_partition_date,
                self._folders_of(df, self.layout.partition_by[:3]),
            )
        )

    def loads(self) -> list[str]:
        """Return the names of the committed loads."""
        markers = self.folder.glob("_loads/*.json")
        return [path.removeprefix("_loads/").removesuffix(".json") for path in markers]

    def has_load(self, load_name: str) -> bool:
        """Return whether the given load has been committed."""
        return self.folder.exists(f"_loads/{_validate_load_name(load_name)}.json")

    def read(self, exclude_load: str | None = None) -> DataFrame:
        """Read all rows except those of `exclude_load`. An unwritten table reads as empty."""
        return self._read_folders([""] if self.folder.exists() else [], exclude_load)

    def read_days(
        self, date_filter: Callable[[date], bool], exclude_load: str | None = None
    ) -> DataFrame:
        """Like `read`, for dates matching `date_filter`. Files of other dates are not listed."""
        paths = [path for path, day in self.day_folders().items() if date_filter(day)]
        return self._read_folders(paths, exclude_load)

    def read_partition(self, value: object) -> DataFrame:
        """Read one top-level partition without listing any other."""
        path = f"{self.layout.partition_by[0]}={value}"
        return self._read_folders([path] if self.folder.exists(path) else [])

    def read_load(self, load_name: str) -> DataFrame:
        """Read the rows added by the given load."""
        return self._read_folders(list(self.load_folders(load_name)))

    def cluster(self, df: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Range-partition and sort by partition columns and cluster keys into evenly sized tasks.

        Large days are split across tasks and small days share one, so the file count is roughly
        the number of tasks plus table partitions, and key ranges do not overlap. The input
        partition ID breaks ties, so even rows with equal keys can span several files.
        Adaptive query execution chooses the task count unless `num_tasks` is set.
        """
        partition_cols = (col for col in self.layout.folder_levels if col in df.columns)
        keys = (*partition_cols, *self.layout.cluster_by)
        if not keys:
            return df
        if self.layout.small:
            return df.repartition(
                get_shuffle_partitions(self.spark), *self.layout.partition_by
            )
        num_tasks_arg = [num_tasks] if num_tasks else []
        partitioned_df = df.repartitionByRange(
            *num_tasks_arg, *keys, spark_partition_id()
        )
        return partitioned_df.sortWithinPartitions(*keys)

    def create(self, df: DataFrame, shuffle: bool = True) -> None:
        """Write the initial load, or retry an interrupted one. Fails if any load is committed."""
        if self.loads():
            raise FileExistsError(f"there is a table at {self.folder.path} already")
        self.append_once(df, "initial", shuffle)

    def replace(self, df: DataFrame, load_name: str = "", shuffle: bool = True) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Without `shuffle`, each task writes its own rows, sorted by the cluster keys. Rows that carry
        their own load column also skip the shuffle, as they come from the table already clustered.
        """
        is_rewrite = self.layout.loaded and not load_name
        writer = self._writer(df, load_name, shuffle and not is_rewrite)
        if self.folder.exists():
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        self.folder.save(writer)

    def append_once(self, df: DataFrame, load_name: str, shuffle: bool = True) -> None:
        """Append `df` as the given load, unless that load is already committed.

        Partial output from an interrupted attempt is overwritten.
        """
        if not self.has_load(load_name):
            self.replace(df, load_name, shuffle)
            self._acknowledge(load_name)

    def merge_once(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        load_name: str,
        staging_path: str,
        near: Column,
    ) -> None:
        """Like `append_once`, but a change that matches another load's row on `keys` replaces it.

        The existing row must be in the same partition and satisfy the pruning predicate `near`.
        Only partitions with a match are rewritten, through `staging_path` as in `upsert`, and nearly
        all their unchanged rows are copied without a shuffle. `changes_df` should be cached.
        """
        if self.has_load(load_name):
            return
        if not self.finish_replacing(staging_path):
            self._merge(changes_df, keys, load_name, staging_path, near)
        self._acknowledge(load_name)

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], staging_path: str
    ) -> None:
        """Update or insert rows by `keys`, rewriting only the affected partitions.

        `changes_df` is read several times, so it should be cached. New partitions are fully written
        to `staging_path` before any existing one is overwritten. A retry with the same path reuses
        the staged data, so a crash during the overwrite loses no rows.
        """
        if self.finish_replacing(staging_path):
            return
        if affected_paths := self._folders_of(changes_df, self.layout.partition_by):
            unchanged_df = self._scan(affected_paths).join(
                changes_df, list(keys), "left_anti"
            )
            self._replace_via(staging_path, unchanged_df.unionByName(changes_df))
        else:
            self.replace(changes_df)

    def finish_replacing(self, staging_path: str) -> bool:
        """Apply a fully staged overwrite from `staging_path`, and return whether there was one."""
        staging_dir = Folder(self.spark, staging_path)
        markers = staging_dir.glob(f"attempt-*/{_COMPLETION_MARKER}")
        if markers:
            path = markers[0].replace(_COMPLETION_MARKER, "rows")
            staged_df = self.spark.read.schema(self.layout.stored_schema).parquet(
                staging_dir / path
            )
            num_splits = max(
                math.ceil(staging_dir.size(path) / SPLIT_BYTES),
                get_shuffle_partitions(self.spark),
            )
            with defaults_applied(
                self.spark, {"spark.sql.files.minPartitionNum": str(num_splits)}
            ):
                self.replace(staged_df)
        return bool(markers)

    def _merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        load_name: str,
        staging_path: str,
        near: Column,
    ) -> None:
        partition_cols = self.layout.folder_levels
        columns = self.layout.stored_schema.names
        shuffle_keys = [key for key in keys if key in self.layout.cluster_by] or keys
        in_scope = coalesce(near & (F.col(LOAD_COLUMN) != load_name), lit(False))
        changes_df = self._typed(changes_df, load_name)
        target_df = self._scan(self._folders_of(changes_df, self.layout.partition_by))
        candidates_df, unmatched_df = split_by_bloom_filter(
            target_df.filter(in_scope), changes_df, shuffle_keys
        )
        with cached(
            _match_changes(candidates_df, changes_df, keys, shuffle_keys)
        ) as matched_df:
            affected_paths = self._folders_of(
                matched_df.filter("_superseded"), partition_cols
            )
            if not affected_paths:
                self.replace(changes_df, load_name)
                return
            is_change = isnull(LOAD_COLUMN)
            needs_rewrite = _partition_path(partition_cols).isin(affected_paths)
            upserts_df = matched_df.filter(is_change).withColumn(
                LOAD_COLUMN, explode_outer("_homes")
            )
            unchanged_df = matched_df.filter(
                ~is_change & ~F.col("_superseded") & needs_rewrite
            )
            shuffled_df = (
                upserts_df.fillna({LOAD_COLUMN: load_name})
                .unionByName(unchanged_df)
                .select(*columns)
            )
            passthrough_df = unmatched_df.unionByName(
                target_df.filter(~in_scope)
            ).filter(needs_rewrite)
            self._replace_via(
                staging_path, passthrough_df.unionByName(self.cluster(shuffled_df))
            )

    def _replace_via(self, staging_path: str, df: DataFrame) -> None:
        staging_dir = Folder(self.spark, staging_path)
        attempt_dir = NewFolder(
            self.spark, staging_dir / f"attempt-{len(staging_dir.glob('attempt-*'))}"
        )
        attempt_dir.save(
            self._typed(df)
            .write.format("parquet")
            .options(**SPLITTABLE_PARQUET_OPTIONS),
            "rows",
        )
        attempt_dir.write_note(_COMPLETION_MARKER, {"table": self.folder.path})
        self.finish_replacing(staging_path)
        # Delete the marker first, so a partially deleted attempt never looks complete.
        attempt_dir.remove(_COMPLETION_MARKER)
        attempt_dir.remove()

    def _acknowledge(self, load_name: str) -> None:
        self.folder.write_note(f"_loads/{load_name}.json", {LOAD_COLUMN: load_name})

    def _folders_of(self, df: DataFrame, partition_cols: Sequence[str]) -> list[str]:
        """Return the existing partition paths for the values of `partition_cols` in `df`."""
        paths = (
            df.select(*partition_cols)
            .distinct()
            .select(_partition_path(partition_cols))
            .collect()
        )
        return [path for (path,) in paths if self.folder.exists(path)]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given partition paths, including the load column if the table has one."""
        layout = self.layout
        if not paths:
            fields = layout.stored_schema
            null_exprs = (
                f"cast(NULL AS {f.dataType.simpleString()}) {f.name}" for f in fields
            )
            return self.spark.range(0).limit(0).selectExpr(*null_exprs)
        reader = self.spark.read.format(layout.file_format).schema(layout.stored_schema)
        return self.folder.load(reader.options(**layout.options), paths)

    def _read_folders(
        self, paths: Sequence[str], exclude_load: str | None = None
    ) -> DataFrame:
        df = self._scan(paths)
        filtered_df = (
            df.filter(F.col(LOAD_COLUMN) != exclude_load) if exclude_load else df
        )
        return filtered_df.select(*self.layout.schema.names)

    def _typed(self, df: DataFrame, load_name: str = "") -> DataFrame:
        """Cast `df` to the table schema. Without `load_name`, any load column must come from `df`."""
        fields = self.layout.schema if load_name else self.layout.stored_schema
        cast_exprs = (
            f"cast({f.name} AS {f.dataType.simpleString()}) {f.name}" for f in fields
        )
        return df.selectExpr(*cast_exprs)

    def _writer(self, df: DataFrame, load_name: str, shuffle: bool) -> DataFrameWriter:
        layout = self.layout
        output_df = self._typed(df, load_name)
        if shuffle:
            output_df = self.cluster(output_df)
        if layout.loaded and load_name:
            output_df = output_df.withColumn(
                LOAD_COLUMN, lit(_validate_load_name(load_name))
            )
        writer = output_df.sortWithinPartitions(
            *layout.folder_levels, *layout.cluster_by
        ).write
        writer = writer.format(layout.file_format).partitionBy(*layout.folder_levels)
        return writer.options(maxRecordsPerFile=MAX_ROWS_PER_FILE, **layout.options)
