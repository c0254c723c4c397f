"""Tests for Order MinHash k-mer selection and signature similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cardsieve.llm.order_minhash import OrderMinHash, signature_similarity, to_hex
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
)

HIGH_PRECISION_SKETCH = OrderMinHash(tuples=1024)


def compute_similarities(
    spark,
    base_text: str,
    texts: list[str],
    sketch: OrderMinHash = HIGH_PRECISION_SKETCH,
) -> list[float]:
    pairs_df = documents(spark, texts, base=[base_text] * len(texts))
    similarity = signature_similarity(
        sketch.signature("base"), sketch.signature("text")
    ).alias("alike")
    return [
        row["alike"]
        for row in collect_sorted_rows(pairs_df.select("doc_id", similarity))
    ]


def test_edge_case_signatures_depend_only_on_text(spark, many_small_batches):
    docs_df = documents(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1])
    signatures_df = docs_df.select(
        "doc_id", to_hex(OrderMinHash().signature()).alias("hex")
    )
    signatures = [row["hex"] for row in collect_sorted_rows(signatures_df)]
    assert signatures == signatures[::-1]
    assert signatures[0] == signatures[1]
    assert len(set(signatures)) == len(EDGE_CASE_TEXTS) - 1
    assert {len(bytes.fromhex(signature)) for signature in signatures} == {4 * 64}


def test_kmer_hashes_match_only_for_same_kmer_and_occurrence():
    sketch = OrderMinHash(kmer_length=2)
    hash_by_occurrence = {}
    for text in ("ababab", "baxbaab"):
        kmers = [text[n : n + 2] for n in range(len(text) - 1)]
        for position, kmer_hash in enumerate(sketch._numbered_kmers(text)):
            occurrence = kmers[position], kmers[:position].count(kmers[position])
            assert hash_by_occurrence.setdefault(occurrence, kmer_hash) == kmer_hash
    assert len(set(hash_by_occurrence.values())) == len(hash_by_occurrence)


@pytest.mark.parametrize("n_words", [1, 100, 5_000])
def test_selects_smallest_kmer_hashes_across_entire_text(n_words):
    sketch = OrderMinHash(tuple_size=3)
    kmers = sketch._numbered_kmers(generate_text(1, n_words))
    expected = np.argsort(sketch._permutations * kmers, axis=1)[:, :3]
    assert np.array_equal(sketch._least_positions(kmers), expected)


def test_similarity_decreases_with_edit_distance(spark):
    base_text = generate_text(1, 800)
    edited_texts = [
        "".join(c if n % gap else "#" for n, c in enumerate(base_text))
        for gap in (200, 50, 20)
    ]
    similarities = compute_similarities(
        spark, base_text, [base_text, *edited_texts, generate_text(2, 800)]
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[-1] < 0.03


def test_detects_reordering_that_plain_minhash_misses(spark):
    first = generate_text(1, 500, 10**9)
    second = generate_text(2, 500, 10**9)
    swapped = [second + first]
    assert compute_similarities(spark, first + second, swapped) == [
        pytest.approx(0.5, abs=0.07)
    ]
    assert (
        compute_similarities(
            spark, first + second, swapped, OrderMinHash(tuple_size=1)
        )[0]
        > 0.95
    )


def test_repetition_and_long_text_truncation_reduce_similarity(spark):
    line = generate_text(1, 100)
    assert compute_similarities(spark, line * 2, [line * 4]) == [
        pytest.approx(0.25, abs=0.06)
    ]
    assert (
        compute_similarities(
            spark, LONG_TEXT, [LONG_TEXT[: len(LONG_TEXT) // 2]], OrderMinHash()
        )[0]
        < 0.5
    )


def test_null_signature_yields_null_similarity(spark):
    null_signature = lit(None).cast("array<int>")
    assert (
        spark.range(1).select(signature_similarity(lit([1]), null_signature)).first()[0]
        is None
    )
