"""SimHash fingerprints, BK-tree search and connected components, checked against brute force."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from cardsieve.llm import bk_trees
from cardsieve.llm.queries import near_duplicates
from cardsieve.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    fingerprint_components,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    read_sample_table,
    with_clashing_columns,
    split_words,
)


def plain_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    values: np.ndarray, labels: np.ndarray, radius: int = 4
) -> np.ndarray:
    """Return the minimum label in each value's connected component."""
    adjacency = bk_trees.hamming(values[:, None], values[None, :]) <= radius
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = min_labels
    return labels


def generate_clustered_values(count: int) -> np.ndarray:
    """Generate distinct values by flipping bits in earlier ones to form clusters, chains and near misses."""
    rng, values = Random(3), [0, 2**64 - 1]
    while len(values) < count:
        distance = rng.choice([1, 2, 4, 4, 5, 30])
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        values.append(rng.choice(values[-30:]) ^ flip_mask)
    return np.unique(np.array(values, np.uint64)).view(np.int64)


def test_fingerprints_match_reference_on_edge_cases(spark):
    actual = collect_sorted_rows(
        documents(spark, EDGE_CASE_TEXTS).select("doc_id", simhash().alias("bits"))
    )
    assert [row["bits"] % 2**64 for row in actual] == list(
        map(plain_simhash, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_search_matches_brute_force_with_fewer_comparisons(monkeypatch, radius):
    values = generate_clustered_values(600)
    bounds = np.array([0, 1, 200, len(values)])
    forest = bk_trees.BKForest(values, bk_trees.build_trees(values, bounds), bounds)
    tree_ids = np.arange(len(values)) % 3
    expected = {
        (query, value)
        for query, tree_id in zip(values, tree_ids, strict=True)
        for value in values[bounds[tree_id] : bounds[tree_id + 1]]
        if (int(query ^ value) % 2**64).bit_count() <= radius
    }
    comparison_counts, hamming = [], bk_trees.hamming
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    monkeypatch.setattr(bk_trees, "MAX_VISITS", 5_000)
    actual = {
        pair
        for batch in forest.search(values, tree_ids, radius)
        for pair in zip(*batch)
    }
    assert actual == expected
    assert sum(comparison_counts) < 0.7 * np.diff(bounds)[tree_ids].sum()


@pytest.mark.parametrize("corpus_size, tables", [(10**5, 5), (10**8, 15), (10**10, 35)])
def test_fingerprints_within_radius_share_a_bucket_at_any_corpus_size(
    corpus_size, tables
):
    masks = bucket_masks(4, corpus_size, 256)
    rng = Random(1)
    assert len(masks) == tables
    for _ in range(2_000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flip_mask & mask for mask in masks)


@pytest.mark.parametrize("broadcast", [True, False])
def test_sharding_oversized_buckets_preserves_components(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    values = generate_clustered_values(400)
    df = spark.createDataFrame(pa.table({"fingerprint": np.tile(values, 2)}))
    components = dict(fingerprint_components(df, shard_size=3).collect())
    assert [components.get(value, value) for value in values] == list(
        reference_components(values, values)
    )


def test_multi_round_search_of_oversized_bucket_preserves_components(
    spark, monkeypatch
):
    monkeypatch.setattr("cardsieve.llm.simhash.FIRST_ROUND_TREES", 2)
    # All values share one bucket: a dense cluster with outliers, a second cluster, and isolated pairs.
    rng = Random(5)
    bucket_mask = bucket_masks(4, 1_000, 8)[0]
    unmasked_bits = [1 << bit for bit in range(64) if not bucket_mask >> bit & 1]

    def flip_random_bits(centre: int, max_flips: int) -> int:
        return centre ^ sum(rng.sample(unmasked_bits[:24], rng.randint(1, max_flips)))

    centres = [sum(rng.sample(unmasked_bits, 20)) for _ in range(40)]
    clusters = [flip_random_bits(0, 8) for _ in range(500)] + [
        flip_random_bits(centres[0], 5) for _ in range(150)
    ]
    pairs = [*centres, *(flip_random_bits(value, 4) for value in centres)]
    values = np.unique(np.array(clusters + pairs, np.uint64)).view(np.int64)
    monkeypatch.setattr("cardsieve.llm.simhash.bucket_masks", lambda *_: [bucket_mask])
    df = spark.createDataFrame(pa.table({"fingerprint": values}))
    components = dict(fingerprint_components(df, shard_size=8).collect())
    assert [components.get(value, value) for value in values] == list(
        reference_components(values, values)
    )


def test_sample_components_match_brute_force(spark, sample_dir):
    docs = sorted(
        read_sample_table(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    values = np.array([plain_simhash(row["text"]) for row in docs], np.uint64)
    expected = reference_components(values, np.array([row["doc_id"] for row in docs]))
    actual = collect_sorted_rows(near_duplicates(spark, sample_dir))
    assert [row["fingerprint"] for row in actual] == [
        f"{value:016x}" for value in values
    ]
    assert [row["component_id"] for row in actual] == list(expected)


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = generate_text(1, 3_000)
    texts = [
        text,
        text + " and more",
        text,
        generate_text(2, 3_000),
        None,
        " ",
        "alone",
    ]
    docs = with_clashing_columns(documents(spark, texts, [7, 8, 7, 9, 3, 2, None]))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted_rows(deduped_df)] == [2, 7, 9, None]
