"""Tests for source mixing: water-filling targets and how closely seeded samples match them."""

from collections import Counter, defaultdict

import pytest

from cardsieve.llm.mixing import plan_mixture
from cardsieve.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    read_sample_table,
    with_clashing_columns,
    split_words,
)

WEIGHT_SCHEMA = "source string, weight double"


def assert_near_targets(rows: list[dict], sizes: list[int], max_epochs: int) -> None:
    docs_by_source = defaultdict(list)
    for row, size in zip(rows, sizes, strict=True):
        docs_by_source[row["source"], row["source_size"], row["target"]].append(
            (size, row["copies"])
        )
    for (_, source_size, target), docs in docs_by_source.items():
        doc_sizes, copies = zip(*docs, strict=True)
        assert sum(doc_sizes) == source_size
        assert (
            abs(sum(size * n for size, n in docs) - target) <= max(doc_sizes) / 2 + 1e-6
        )
        assert max(copies) <= min(min(copies) + 1, max_epochs)


def test_redistributed_budget_can_cap_another_source(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr("cardsieve.llm.mixing.SLICE_BITS", 2)
    sources = ["tiny"] * 2 + [None] * 14 + ["large"] * 84
    docs_df = with_clashing_columns(documents(spark, ["w " * 10] * 100, source=sources))
    weights_df = spark.createDataFrame(
        [("tiny", 2.0), (None, 1.0), ("large", 1.0)], WEIGHT_SCHEMA
    )
    mixture = plan_mixture(docs_df, weights_df, max_epochs=2)
    rows = collect_sorted_rows(mixture.annotate(docs_df))
    assert {row["source"]: row["target"] for row in rows} == {
        "tiny": 40,
        None: 280,
        "large": 680,
    }
    assert_near_targets(rows, [10] * 100, 2)

    sample_df = mixture.sample(docs_df)
    assert sample_df.columns == docs_df.columns
    copy_counts = Counter(row["doc_id"] for row in collect_sorted_rows(sample_df))
    assert [copy_counts[n] for n in range(100)] == [row["copies"] for row in rows]


def test_edge_case_sources_with_budget_exceeding_all_caps(spark):
    texts = [*EDGE_CASE_TEXTS, "a b", "a b", "", "a", "a"]
    sources = ["odd"] * len(EDGE_CASE_TEXTS) + [
        "twice",
        "twice",
        "wordless",
        "unlisted",
        "unwanted",
    ]
    docs_df = documents(
        spark,
        texts,
        [*range(len(EDGE_CASE_TEXTS)), 50, 50, 51, 52, None],
        source=sources,
    )
    valid_weights = [
        ("odd", 1.0),
        ("twice", 1.0),
        ("twice", 1.0),
        ("wordless", 1.0),
        ("absent", 9.0),
    ]
    weights_df = spark.createDataFrame(
        [*valid_weights, ("unwanted", None), ("unwanted", -1.0)], WEIGHT_SCHEMA
    )
    rows = collect_sorted_rows(
        plan_mixture(docs_df, weights_df, budget_share=10).annotate(docs_df)
    )
    assert [row["copies"] for row in rows] == [3] * (len(texts) - 3) + [0, 0, 0]
    assert_near_targets(rows, [len(split_words(text)) for text in texts], 3)


def test_sample_depends_on_seed_not_partitioning(spark):
    docs_df = documents(spark, ["w"] * 200, source=["only"] * 200)
    weights_df = spark.createDataFrame([("only", 1.0)], WEIGHT_SCHEMA)

    def sample_doc_ids(df, seed):
        sample_df = plan_mixture(df, weights_df, budget_share=0.25, seed=seed).sample(
            df
        )
        return [row["doc_id"] for row in collect_sorted_rows(sample_df)]

    baseline_ids = sample_doc_ids(docs_df, 1)
    assert len(baseline_ids) == 50
    assert (
        baseline_ids
        == sample_doc_ids(docs_df.repartition(5), 1)
        != sample_doc_ids(docs_df, 2)
    )


def test_sample_sources_get_round_robin_weights(spark, sample_dir):
    docs = sorted(
        read_sample_table(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    sizes = [len(split_words(doc["text"])) for doc in docs]
    rows = collect_sorted_rows(source_mix(spark, sample_dir))
    assert [row["size"] for row in rows] == sizes
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert_near_targets(rows, sizes, 3)

    sources = sorted(
        {(row["source"], row["source_size"], row["target"]) for row in rows}
    )
    water_level = max(target / (1 + n % 3) for n, (_, _, target) in enumerate(sources))
    expected = [
        min(3 * size, water_level * (1 + n % 3))
        for n, (_, size, _) in enumerate(sources)
    ]
    assert [target for _, _, target in sources] == pytest.approx(expected)
    assert sum(expected) == pytest.approx(sum(sizes))
