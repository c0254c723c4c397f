"""Tests for deleted interpolation: parity with a reference model and gains on held-out text."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from xxhash import xxh64_intdigest

from cardsieve.llm.language_model import NUM_LOG2_BINS, maximise_likelihood, score_texts
from cardsieve.llm.ngram_counts import Routing, pack, unpack
from cardsieve.llm.queries import language_model_scores
from tests.builders import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    read_sample_table,
    with_clashing_columns,
    split_words,
)


class ReferenceTrigramModel:
    """In-memory trigram model used as a reference implementation."""

    def __init__(self, texts: list[str | None]) -> None:
        ngrams = [ngram for text in texts for ngram in trigrams(text)]
        self.counts = Counter(ngram[start:] for ngram in ngrams for start in range(3))
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
        self.n_words = sum(len(ngram) == 1 for ngram in self.counts)

    def estimates(self, ngram: tuple) -> tuple[int, list[float]]:
        bucket, estimates = 0, [1 / (self.n_words + 1)]
        for order in (1, 2, 3):
            if context_count := self.contexts[ngram[-order:-1]]:
                bucket = order * NUM_LOG2_BINS + (
                    context_count.bit_length() if order > 1 else 0
                )
                estimates.append(self.counts[ngram[-order:]] / context_count)
        return bucket, estimates

    def baseline(self, text: str | None) -> dict:
        counts = [self.counts[ngram[2:]] for ngram in trigrams(text)]
        total = self.contexts[()]
        score = sum(
            math.log10((count + 1) / (total + self.n_words + 1)) for count in counts
        )
        token_stats = {"n_tokens": len(counts), "n_known": np.count_nonzero(counts)}
        return token_stats | {"train_tokens": total, "base_score": pytest.approx(score)}


def trigrams(text: str | None) -> list[tuple]:
    tokens = ["<s> ", "<s> ", *split_words(text), "</s> "]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def chained(seed: int) -> str:
    """Generate synthetic text from a mostly deterministic second-order Markov chain."""
    rng, words = Random(seed), [seed % 7, seed % 5]
    for _ in range(40):
        next_word = (3 * words[-2] + words[-1]) % 23
        words.append(next_word if rng.random() < 0.8 else rng.randrange(30))
    return " ".join(f"W{word}" for word in words)


@pytest.fixture(scope="module")
def scored(spark):
    long_text = " ".join(map(chained, range(99)))
    texts = [*map(chained, range(400)), *EDGE_CASE_TEXTS[:-1], chained(1), long_text]
    texts += [chained(999), " ".join(reversed(chained(999).split())), "never seen"]
    docs_df = with_clashing_columns(documents(spark, texts))
    result = score_texts(docs_df, when(col("doc_id") < len(texts) - 3, True))
    assert get_physical_plan(result.scores).count("Exchange") == 2
    return texts, collect_sorted_rows(result.scores), result.weights


def test_scores_match_reference_model(scored):
    texts, rows, weights = scored
    model = ReferenceTrigramModel(texts[:-3])
    assert weights.sum(axis=1) == pytest.approx(1)
    assert [row["held_out"] for row in rows] == [False] * (len(texts) - 3) + [True] * 3
    for text, row in zip(texts, rows, strict=True):
        token_estimates = map(model.estimates, trigrams(text))
        score = sum(
            math.log10(weights[bucket, : len(probs)] @ probs)
            for bucket, probs in token_estimates
        )
        assert row == row | model.baseline(text) | {"score": pytest.approx(score)}


@pytest.mark.parametrize(
    "routing", [Routing(fan_out=3, levels=2), Routing(fan_out=2, levels=3)]
)
def test_multi_level_routing_preserves_scores(spark, scored, monkeypatch, routing):
    texts, expected_rows, weights = scored
    monkeypatch.setattr(Routing, "to_reach", lambda n_shards: routing)
    result = score_texts(documents(spark, texts), col("doc_id") < len(texts) - 3)
    assert result.weights == pytest.approx(weights)
    assert collect_sorted_rows(result.scores) == [
        pytest.approx(row) for row in expected_rows
    ]


@pytest.mark.parametrize(
    "n_shards, expected",
    [
        (1, (1, 1)),
        (4096, (4096, 1)),
        (4097, (65, 2)),
        (10**7, (3163, 2)),
        (10**9, (1000, 3)),
    ],
)
def test_routing_fan_out_is_bounded_for_any_shard_count(n_shards, expected):
    assert Routing.to_reach(n_shards) == expected


def test_probabilities_sum_to_one_for_any_context(scored):
    texts, _, weights = scored
    model = ReferenceTrigramModel(texts[:-3])
    words = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unseen"]
    for context in [("<s> ", "<s> "), ("w1", "w2"), ("unseen", "w2"), ("w1", "unseen")]:
        token_estimates = (model.estimates((*context, word)) for word in words)
        assert sum(
            weights[bucket, : len(probs)] @ probs for bucket, probs in token_estimates
        ) == pytest.approx(1)


def test_weights_match_likelihood_of_em_on_all_validation_tokens(scored):
    texts, _, weights = scored
    hashes = np.array(
        [xxh64_intdigest(text or "", 42) for text in texts[:-3]], np.uint64
    )
    validation_texts = {
        text
        for text, text_hash in zip(texts, hashes.view(np.int64))
        if text_hash % 10 == 0
    }
    model = ReferenceTrigramModel(
        [text for text in texts[:-3] if text not in validation_texts]
    )
    model.n_words = ReferenceTrigramModel(texts[:-3]).n_words
    token_estimates = [
        model.estimates(ngram)
        for text in texts
        if text in validation_texts
        for ngram in trigrams(text)
    ]
    actual_loglik = optimal_loglik = 0
    for bucket in {bucket for bucket, _ in token_estimates}:
        estimates = np.array(
            [probs for token_bucket, probs in token_estimates if token_bucket == bucket]
        )
        optimal_loglik += np.log(
            estimates @ maximise_likelihood(np.ones(len(estimates)), estimates)
        ).sum()
        actual_loglik += np.log(estimates @ weights[bucket, : estimates.shape[1]]).sum()
    assert actual_loglik == pytest.approx(optimal_loglik, rel=1e-3)


def test_word_order_affects_held_out_score(scored):
    original_row, reversed_row, _ = scored[1][-3:]
    assert original_row["base_score"] == pytest.approx(reversed_row["base_score"])
    assert (
        original_row["score"] > 0.7 * original_row["base_score"] > reversed_row["score"]
    )


def test_em_recovers_mixture_weights():
    estimates = np.array([[0.9, 0.2], [0.1, 0.8]])
    token_counts = 1e6 * estimates @ [0.3, 0.7]
    assert maximise_likelihood(token_counts, estimates) == pytest.approx(
        [0.3, 0.7], abs=1e-3
    )


@pytest.mark.parametrize("numbers", [[], [0], [255, 256], [2**32, 1], [2**64 - 1, 0]])
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


def test_empty_training_set_yields_zero_log_probabilities(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS))
    rows = collect_sorted_rows(
        score_texts(docs_df, lit(False), order=2).scores, "n_tokens"
    )
    assert [row["n_tokens"] for row in rows] == sorted(
        len(trigrams(text)) for text in EDGE_CASE_TEXTS
    )
    assert {(row["n_known"], row["base_score"], row["score"]) for row in rows} == {
        (0, 0, 0)
    }


def test_sample_baseline_matches_reference_and_model_outperforms_it(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(sample_dir, "documents")
    }
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    model = ReferenceTrigramModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    rows = collect_sorted_rows(language_model_scores(spark, sample_dir))
    assert rows == [row | model.baseline(texts[row["doc_id"]]) for row in rows]
    assert {row["doc_id"] for row in rows if row["held_out"]} == held_out_ids
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
