"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

A single tree over all fingerprints would prune poorly, because unrelated fingerprints are all about
32 bits apart. They are therefore bucketed by blocks of bits first, such that any two within the
radius share a bucket (Manku, Jain and Das Sarma, 2007). Each bucket is split into shards of bounded
size, each shard is indexed as a tree, and each tree is queried with its whole bucket's fingerprints.
Tasks emit only enough edges to preserve connectivity.

A very large group of near-duplicates skews its buckets regardless of the bucket keys. Their trees
are searched in rounds, and a fingerprint is no longer queried once it is connected to the bucket's
dominant (largest) component. The result is still exact: an edge within that component changes no
group, and any other edge is found from its endpoint outside it, which is queried against every tree.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from cardsieve.functions import ColumnOrName
from cardsieve.llm import bk_trees
from cardsieve.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    chunk_by_size,
    to_list_array,
)
from cardsieve.llm.leaders import (
    select_representatives,
    document_key,
    filter_to_representatives,
)
from cardsieve.llm.text import (
    hash_strings,
    text_batch_slices,
    split_words,
    sanitise_text,
)
from cardsieve.llm.workers import Batches, arrow_column, map_batches
from cardsieve.operators.graphs import connected_components
from cardsieve.operators.keyed import lookup_join, broadcast_or_shuffle_join
from cardsieve.session import get_shuffle_partitions
from cardsieve.sources.workspace import Workspace

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 256
# Each extra block in the key shrinks the buckets, but replicates a fingerprint into more of them.
MAX_KEY_BLOCKS = 4
# Number of trees searched per bucket in the first round, and the growth factor for later rounds.
FIRST_ROUND_TREES, ROUND_GROWTH = 4, 16

# Shingle strings are built in batches of this many words, regardless of text length.
_WORD_BATCH_SIZE = 1 << 18
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all space-joined shingles, and the shingle count per text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    starts = concat_ranges(offsets[:-1], counts)
    lengths = np.repeat(np.minimum(n_words, shingle_words), counts)
    hashes = np.empty(len(starts), "<u8")
    for chunk in chunk_by_size(lengths, _WORD_BATCH_SIZE):
        chunk_words = words.take(concat_ranges(starts[chunk], lengths[chunk]))
        shingles = to_list_array(chunk_words, lengths_to_offsets(lengths[chunk]))
        hashes[chunk] = hash_strings(
            pc.binary_join(shingles, pa.scalar(" ", words.type))
        )
    return hashes, counts


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 8, 8), bool)
    for chunk in text_batch_slices(texts):
        hashes, counts = _shingle_hashes(texts[chunk], shingle_words)
        hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
        bin_offsets = offsets_to_parent_indices(lengths_to_offsets(counts)) * 256
        for byte_index in range(8):
            histogram = np.bincount(
                bin_offsets + hash_bytes[:, byte_index], minlength=len(counts) * 256
            )
            majority_bits[chunk, byte_index] = (
                2 * (histogram.reshape(-1, 256) @ _BITS_OF_BYTE) > counts[:, None]
            )
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def simhash(text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's fingerprint: the bits set in over half the XXH64 hashes of its word shingles.

    ASCII letters are lower-cased, and every occurrence of a shingle counts. A text with too few
    words forms a single shingle. Null texts and texts with no words have the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_fingerprints, shingle_words=shingle_words)
    return arrow_column(fingerprint_fn, pa.int64(), sanitise_text(text))


def bucket_masks(radius: int, n_fingerprints: int, shard_size: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `radius` match under at least one.

    Out of radius + k blocks of bits, at least k must be identical. This picks the smallest k, up to
    MAX_KEY_BLOCKS, for which unrelated fingerprints fill at most half a shard per bucket.
    """
    for key_blocks in range(1, MAX_KEY_BLOCKS + 1):
        n_blocks = radius + key_blocks
        if n_fingerprints <= 2 ** (BITS * key_blocks / n_blocks) * shard_size / 2:
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_trees(nodes: pa.Array) -> pa.Array:
    values, offsets = from_list_array(nodes)
    return to_list_array(bk_trees.build_trees(values, offsets), offsets)


def _shard_buckets(
    entries: DataFrame, shard_size: int, workspace: Workspace
) -> DataFrame:
    """Hash-partition each `bucket` into `shards` lists of fingerprints (`nodes`), one per `shard`."""
    oversized_buckets = workspace.materialize(
        entries.groupBy("bucket")
        .agg(ceil(count("*") / shard_size).alias("shards"))
        .filter("shards > 1")
    )
    shard = pmod(xxhash64("fingerprint"), "shards").alias("shard")
    return (
        broadcast_or_shuffle_join(
            entries, oversized_buckets, ["bucket"], "left", oversized_buckets.count()
        )
        .fillna({"shards": 1})
        .groupBy(*entries.drop("fingerprint").columns, "shards", shard)
        .agg(collect_set("fingerprint").alias("nodes"))
    )


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, shard_size: int, workspace: Workspace
) -> DataFrame:
    """Build one tree (`nodes`, `parents`) per `bucket` and `shard`; `shards` is the shard count."""
    masks = bucket_masks(radius, fingerprints.count(), shard_size)
    buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    return workspace.materialize(
        _shard_buckets(entries, shard_size, workspace)
        .filter((size("nodes") > 1) | (col("shards") > 1))
        .withColumn(
            "parents", arrow_column(_build_trees, pa.list_(pa.int32()), "nodes")
        )
    )


def _spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one from each value to the minimum of its connected component."""
    values, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(values))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = values != values[roots]
    return pa.record_batch({"a": values[roots][is_non_root], "b": values[is_non_root]})


def _find_edges(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        nodes, offsets = from_list_array(batch["nodes"])
        forest = bk_trees.BKForest(nodes, from_list_array(batch["parents"])[0], offsets)
        queries, query_offsets = from_list_array(batch["queries"])
        for matched_queries, neighbours in forest.search(
            queries, offsets_to_parent_indices(query_offsets), radius
        ):
            yield _spanning_edges(matched_queries, neighbours)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each `fingerprint`'s `component`, defaulting to itself if it has no neighbours."""
    joined = lookup_join(df, components, ["fingerprint"], "left")
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _dominant_component_fingerprints(
    entries: DataFrame, components: DataFrame
) -> DataFrame:
    """Return one `fingerprint` per `bucket`, from the component with the most entries in it."""
    sizes = _with_component(entries, components).groupBy("bucket", "component").count()
    largest = F.max(struct("count", "component"))["component"]
    return sizes.groupBy("bucket").agg(largest.alias("fingerprint"))


@dataclass(frozen=True)
class _TreeSearch:
    """Finds connected components in the materialized `trees` from `_build_shard_trees`."""

    trees: DataFrame
    radius: int
    shard_size: int
    workspace: Workspace

    def components(self) -> DataFrame:
        """Return the connected components of the fingerprints.

        In the first round, each shard is queried against its own tree and any lower-numbered trees
        among its bucket's first FIRST_ROUND_TREES.
        """
        self_searches = self.trees.withColumns(
            {"queries": col("nodes"), "reach": col("shard")}
        )
        searches = self._visits(self_searches, range(FIRST_ROUND_TREES))
        components = self._connect(
            self._links(self_searches.select(*searches.columns).union(searches))
        )
        max_shards = self.trees.agg(F.max("shards")).first()[0] or 0
        if max_shards <= FIRST_ROUND_TREES:
            return components
        return self._after_further_rounds(components, max_shards)

    def _after_further_rounds(
        self, components: DataFrame, max_shards: int
    ) -> DataFrame:
        """Search the remaining trees in growing rounds, skipping queries in a dominant component."""
        pending = self.trees.filter(col("shard") >= FIRST_ROUND_TREES).select(
            "bucket",
            col("shards").alias("reach"),
            explode("nodes").alias("fingerprint"),
        )
        dominant = self.workspace.materialize(
            _dominant_component_fingerprints(pending, components)
        )
        n_dominant = dominant.count()
        n_searched = FIRST_ROUND_TREES
        join_keys = ["bucket", "component"]
        while n_searched < max_shards:
            candidates = _with_component(
                pending.filter(col("reach") > n_searched), components
            )
            dominant_keys = _with_component(dominant, components).select(*join_keys)
            pending = self.workspace.materialize(
                broadcast_or_shuffle_join(
                    candidates, dominant_keys, join_keys, "left_anti", n_dominant
                ).drop("component")
            )
            query_blocks = _shard_buckets(pending, self.shard_size, self.workspace)
            shards = range(n_searched, n_searched * ROUND_GROWTH)
            searches = self._visits(
                query_blocks.withColumnRenamed("nodes", "queries"), shards
            )
            components = self._connect(self._links(searches).union(components))
            n_searched = shards.stop
        return components

    def _visits(self, query_blocks: DataFrame, shards: range) -> DataFrame:
        """Join blocks of `queries` to their bucket's trees in `shards` and below their `reach`.

        The trees are broadcast if their total node count is small enough.
        """
        is_target = (col("shards") > 1) & col("shard").between(shards[0], shards[-1])
        target_trees = self.trees.filter(is_target).drop("shards")
        n_nodes = target_trees.agg(F.sum(size("nodes"))).first()[0] or 0
        target_shards = sequence(
            lit(shards.start), least("reach", lit(shards.stop)) - 1
        )
        shard_queries = (
            query_blocks.filter(col("reach") > shards.start)
            .select("bucket", explode(target_shards).alias("shard"), "queries")
            .repartition(
                get_shuffle_partitions(query_blocks.sparkSession),
                "shard",
                col("queries")[0],
            )
        )
        searches = broadcast_or_shuffle_join(
            shard_queries, target_trees, ["bucket", "shard"], "inner", n_nodes
        )
        return searches.select("nodes", "parents", "queries")

    def _links(self, searches: DataFrame) -> DataFrame:
        return map_batches(
            searches, partial(_find_edges, radius=self.radius), "a long, b long"
        )

    def _connect(self, edges: DataFrame) -> DataFrame:
        components = connected_components(edges, self.workspace)
        return self.workspace.materialize(
            components.withColumnRenamed("node", "fingerprint")
        )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Label each `fingerprint` that has a neighbour with the smallest one in its `component`.

    `shard_size` is the mean tree size in an oversized bucket. It does not affect the result.
    """
    if not 0 <= max_distance < BITS or shard_size < 1:
        raise ValueError("max_distance must be from 0 to 63, and shard_size positive")
    workspace = Workspace(fingerprints.sparkSession, "bk-trees")
    distinct = workspace.materialize(fingerprints.select("fingerprint").distinct())
    trees = _build_shard_trees(distinct, max_distance, shard_size, workspace)
    return _TreeSearch(trees, max_distance, shard_size, workspace).components()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `identity`, `fingerprint`, `keep_id` (the group's
    smallest id), `group_size` and `kept`, which is true for exactly one row per group. Null texts
    and texts with no words all have the fingerprint 0 and are grouped like any others.
    """
    fingerprinted = Workspace(docs.sparkSession, "simhash").materialize(
        docs.select(
            document_key(), simhash("text", shingle_words).alias("fingerprint")
        ).withColumn("row", monotonically_increasing_id())
    )
    components = fingerprint_components(fingerprinted, max_distance)
    members = broadcast_or_shuffle_join(
        fingerprinted, components, ["fingerprint"], "left", components.count()
    )
    group = coalesce("component", "fingerprint").alias("group")
    return select_representatives(
        members.select("identity", "fingerprint", "row", group), "smallest"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping one full row per group from `near_duplicate_groups`."""
    return filter_to_representatives(
        docs, near_duplicate_groups(docs, shingle_words, max_distance)
    )
