"""Group exact and near duplicates so that each group counts as one text in model training.

Texts are linked if they share a MinHash band over their word shingles (Broder, 1997), ignoring
case, whitespace and punctuation. Unlike a SimHash radius search, this also matches short texts with
a few words changed. Each text is linked to one other per band, which avoids generating all pairs.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, xxhash64

from cardsieve.llm.arrays import (
    offsets_to_parent_indices,
    splitmix64_mix,
    to_list_array,
)
from cardsieve.llm.text import (
    split_alphanumeric_words,
    normalise_words,
    hash_strings,
    text_batch_slices,
    sanitise_text,
)
from cardsieve.llm.workers import arrow_column
from cardsieve.operators.graphs import connected_components
from cardsieve.operators.keyed import lookup_join, broadcast_or_shuffle_join
from cardsieve.sources.workspace import Workspace

SHINGLE_WORDS = 3
# Two texts are linked with about 99% probability at a Jaccard similarity of 0.8, and 1% at 0.3.
BANDS, BAND_HASHES = 16, 6

_MULTIPLIERS = (
    splitmix64_mix(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64)).astype("u4")
    | 1
)


def _text_hash() -> Column:
    return xxhash64(sanitise_text()).alias("key")


def _shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the shingle ending at each word, and the offsets of the texts."""
    words, offsets = split_alphanumeric_words(texts)
    shingles = word_hashes = hash_strings(normalise_words(words.dictionary))[
        words.indices.to_numpy()
    ]
    positions = (
        np.arange(len(word_hashes)) - offsets[offsets_to_parent_indices(offsets)]
    )
    for lag in range(1, SHINGLE_WORDS):
        shingles = splitmix64_mix(shingles) + np.roll(word_hashes, lag) * (
            positions >= lag
        )
    return splitmix64_mix(shingles).astype(np.uint32), offsets


def _band_hashes(texts: pa.Array) -> pa.Array:
    """Return one hash per MinHash band for each text, or all zeros for a text with no words."""
    bands = np.zeros((len(texts), BANDS), np.uint64)
    for batch_slice in text_batch_slices(texts):
        shingles, offsets = _shingle_hashes(texts[batch_slice])
        non_empty = np.flatnonzero(np.diff(offsets))
        for hash_index, multiplier in enumerate(_MULTIPLIERS):
            min_hashes = np.minimum.reduceat(shingles * multiplier, offsets[non_empty])
            indices = batch_slice.start + non_empty, hash_index // BAND_HASHES
            bands[indices] = splitmix64_mix(bands[indices] + min_hashes)
    return to_list_array(
        bands.view(np.int64).ravel(), np.arange(len(texts) + 1) * BANDS
    )


@dataclass(frozen=True)
class DuplicateGroups:
    """A mapping from `key` to `group` for `n_members` texts. Other texts are singleton groups."""

    members: DataFrame
    n_members: int
    workspace: Workspace

    @classmethod
    def find(cls, docs: DataFrame) -> Self:
        """Find the duplicate groups in `docs`. Only hashes are shuffled."""
        workspace = Workspace(docs.sparkSession, "copy-groups")
        bands = arrow_column(_band_hashes, pa.list_(pa.int64()), sanitise_text()).alias(
            "bands"
        )
        signatures = workspace.materialize(docs.select(_text_hash(), bands).distinct())
        band_entries = signatures.select("key", explode("bands").alias("band"))
        representatives = workspace.materialize(
            band_entries.groupBy("band")
            .agg(F.min("key").alias("hub"), F.max("key").alias("last"))
            .filter("hub <> last")
            .drop("last")
        )
        edges = broadcast_or_shuffle_join(
            band_entries, representatives, ["band"], "inner", representatives.count()
        ).select("hub", "key")
        components = connected_components(edges.toDF("a", "b").distinct(), workspace)
        members = workspace.materialize(components.toDF("key", "group"))
        return cls(members, members.count(), workspace)

    def with_group(self, docs: DataFrame, *columns: str) -> DataFrame:
        """Return each row's `key`, `group` and `columns`, without its text."""
        keyed = docs.select(_text_hash(), *columns)
        joined = broadcast_or_shuffle_join(
            keyed, self.members, ["key"], "left", self.n_members
        )
        return joined.withColumn("group", coalesce("group", "key"))

    def with_share(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key`, `text` and `share`, a weight that sums to 1 per group."""
        counts = self.workspace.materialize(
            self.with_group(docs).groupBy("key", "group").count()
        )
        group_sizes = (
            counts.groupBy("group").agg(F.sum("count").alias("rows")).filter("rows > 1")
        )
        shares = self.workspace.materialize(
            lookup_join(counts, group_sizes, ["group"]).select(
                "key", (1 / col("rows")).alias("share")
            )
        )
        texts = docs.select(_text_hash(), sanitise_text().alias("text"))
        return broadcast_or_shuffle_join(
            texts, shares, ["key"], "left", shares.count()
        ).fillna({"share": 1.0})

    def sample(self, docs: DataFrame, limit: int) -> DataFrame:
        """Sample up to `limit` groups in `docs` by hash and return one `key` and `text` each."""
        representatives = (
            self.with_group(docs).groupBy("group").agg(F.min("key").alias("key"))
        )
        sampled_keys = (
            representatives.orderBy(xxhash64("group")).limit(limit).select("key")
        )
        texts = docs.select(_text_hash(), sanitise_text().alias("text"))
        return broadcast_or_shuffle_join(
            texts, sampled_keys, ["key"], "left_semi", limit
        ).distinct()
