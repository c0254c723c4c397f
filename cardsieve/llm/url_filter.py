"""URL allowlist and blocklist filtering backed by sorted arrays of rule hashes.

Rules are stored in shards, each an Arrow file sorted by the 64-bit xxhash of the rule. Executors
write the shards, Spark copies them once to each machine, and workers memory-map them, so that all
workers on a machine share one copy. Each candidate rule for a URL is looked up by binary search,
then compared by string to rule out hash collisions. Pages are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    left,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsieve.llm.arrays import (
    from_list_array,
    offsets_to_parent_indices,
    concat_ranges,
)
from cardsieve.llm.urls import normalise_host, url_host, url_path
from cardsieve.llm.workers import Batches, arrow_column, ship_library
from cardsieve.operators.shaping import alias_columns
from cardsieve.sources.workspace import Workspace

ALLOW, BLOCK = "allow", "block"
SHARD_BYTES = 32 << 20
MAX_INDEX_BYTES = 8 << 30
# Storage overhead per rule, excluding its string: a digest, an offset and a verdict.
_BYTES_PER_RULE = 13


def _digest(rule: Column) -> Column:
    return xxhash64(rule)


def _serialise_shard(rules: pa.Table) -> pa.Table:
    """Serialise a shard to Arrow IPC bytes, returned as a single-row table."""
    table = rules.drop_columns("shard").sort_by("digest").combine_chunks()
    table = table.replace_schema_metadata({"shard": str(rules["shard"][0].as_py())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _probe_shard(
    shard: pa.RecordBatch, digests: np.ndarray, rules: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the indices of the `rules` found in the shard, and their block flags."""
    shard_digests = shard["digest"].to_numpy()
    starts = np.searchsorted(shard_digests, digests, "left")
    n_matches = np.searchsorted(shard_digests, digests, "right") - starts
    query_indices = np.repeat(np.arange(len(digests)), n_matches)
    candidates = shard.take(concat_ranges(starts, n_matches))
    is_match = pc.equal(candidates["rule"], rules.take(query_indices)).to_numpy(
        zero_copy_only=False
    )
    return (
        query_indices[is_match],
        candidates["blocks"].to_numpy(zero_copy_only=False)[is_match],
    )


@dataclass(frozen=True)
class UrlFilter:
    """A sharded index of URL rules, created by `build_url_filter`.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by the longer host. A null URL, or one without
    `://`, has an empty host and path and gets the default verdict.
    """

    files: tuple[str, ...]
    n_shards: int
    host_depths: tuple[int, ...]
    path_lengths: tuple[int, ...]
    default: str

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add each `url`'s `host`, `path`, best matching `rule` (null if none) and `verdict`."""
        added_columns = ["host", "path", "rule", "verdict"]
        classified = self._judged(pages).withColumn(
            "page", col("page").dropFields(*added_columns)
        )
        return classified.select("page.*", *added_columns)

    def keep_allowed(self, pages: DataFrame) -> DataFrame:
        """Return the rows whose `url` is allowed."""
        return self._judged(pages).filter(col("verdict") == ALLOW).select("page.*")

    def _judged(self, pages: DataFrame) -> DataFrame:
        match_type = pa.struct({"rule": pa.string(), "blocks": pa.bool_()})
        match = arrow_column(
            self._best_rules, match_type, "rules", transform("rules", _digest)
        )
        is_blocked = col("match.blocks")
        verdict = (
            when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(self.default)
        )
        return (
            pages.select(
                *alias_columns(page=struct("*"), host=url_host(), path=url_path())
            )
            .withColumn("rules", self._possible_rules(col("host"), col("path")))
            .withColumn("match", match)
            .select("page", "host", "path", "match.rule", verdict.alias("verdict"))
        )

    def _possible_rules(self, host: Column, path: Column) -> Column:
        """Combine each host suffix with each path prefix, at the indexed depths and lengths."""
        depths = lit(list(self.host_depths)).cast("array<int>")
        lengths = lit(list(self.path_lengths)).cast("array<int>")
        prefix_lengths = F.filter(lengths, lambda length: length <= F.length(path))

        def host_suffix(depth: Column) -> Column:
            return call_function("substring_index", host, lit("."), -depth)

        def append_path_prefixes(domain: Column) -> Column:
            return transform(
                prefix_lengths, lambda length: concat(domain, left(path, length))
            )

        return flatten(
            transform(
                array_distinct(transform(depths, host_suffix)), append_path_prefixes
            )
        )

    def _mapped_shards(self) -> Batches:
        for name in self.files:
            mapped_file = pa.memory_map(SparkFiles.get(name))
            # Spark's first task writes a file even if its partition is empty.
            if mapped_file.size():
                yield from pa.ipc.open_stream(mapped_file)

    def _best_rules(self, rule_lists: pa.Array, digest_lists: pa.Array) -> pa.Array:
        rules, (digests, offsets) = rule_lists.flatten(), from_list_array(digest_lists)
        is_match, is_blocked = np.zeros((2, len(rules)), bool)
        shard_ids = digests % self.n_shards
        for shard in self._mapped_shards():
            indices = np.flatnonzero(shard_ids == int(shard.schema.metadata[b"shard"]))
            hits, verdicts = _probe_shard(shard, digests[indices], rules.take(indices))
            is_match[indices[hits]], is_blocked[indices[hits]] = True, verdicts

        # A URL's candidates are ordered by increasing host length, so the index breaks ties.
        hits = np.flatnonzero(is_match)
        priorities = (
            pc.utf8_length(rules.take(hits)).to_numpy().astype(np.int64) << 32 | hits
        )
        max_priorities = np.full(len(rule_lists), -1)
        np.maximum.at(
            max_priorities, offsets_to_parent_indices(offsets)[hits], priorities
        )
        best_indices = pa.array(max_priorities & 0xFFFFFFFF, mask=max_priorities < 0)
        fields = [rules.take(best_indices), pa.array(is_blocked).take(best_indices)]
        return pa.StructArray.from_arrays(fields, ["rule", "blocks"])


def build_url_filter(
    rules: DataFrame,
    default: str = ALLOW,
    shard_bytes: int = SHARD_BYTES,
    max_bytes: int = MAX_INDEX_BYTES,
) -> UrlFilter:
    """Build an index of `rules` (`host`, `path`, `verdict`) and distribute it to the executors.

    A null or empty path matches the whole host, and any other gets a leading `/` if it lacks one.
    Rules without a host or a known verdict are ignored. A rule listed with both verdicts blocks.
    Every machine stores the full index on disk, so exceeding `max_bytes` raises `ValueError`.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    spark = rules.sparkSession
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        concat(normalise_host("host"), path).alias("rule"),
        (col("verdict") == BLOCK).alias("blocks"),
        size(split("host", r"\.")).alias("depth"),
        F.length(path).alias("path_length"),
    )
    index_bytes, depths, lengths = valid_rules.agg(
        coalesce(F.sum(octet_length("rule") + _BYTES_PER_RULE), lit(0)),
        sort_array(collect_set("depth")),
        sort_array(collect_set("path_length")),
    ).first()
    if index_bytes > max_bytes:
        raise ValueError(
            f"the rules take {index_bytes} bytes, and max_bytes is {max_bytes}"
        )

    ship_library(spark)
    n_shards = max(1, math.ceil(index_bytes / shard_bytes))
    shards = (
        valid_rules.groupBy("rule")
        .agg(F.max("blocks").alias("blocks"))
        .withColumn("digest", _digest(col("rule")))
        .withColumn("shard", pmod("digest", lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(_serialise_shard, "content binary")
    )
    # The text format writes the bytes unchanged. Arrow readers stop before the trailing newline.
    writer = shards.select(col("content").cast("string")).write.format("text")
    workspace = Workspace(spark, "url-rules")
    workspace.save(writer.options(maxRecordsPerFile=1, compression="none"), "shards")
    shard_paths = workspace.glob("shards/part-*")
    for shard_path in shard_paths:
        spark.sparkContext.addFile(workspace / shard_path)
    files = tuple(shard_path.rpartition("/")[2] for shard_path in shard_paths)
    return UrlFilter(files, n_shards, tuple(depths), tuple(lengths), default)
