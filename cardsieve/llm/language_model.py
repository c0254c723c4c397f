"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of a uniform estimate and the maximum-likelihood estimates
of each n-gram order. The reliability of a long context depends on its frequency, so each
context-frequency bucket has its own weights. To fit them, some training texts (the deleted split)
are excluded from the counts, and expectation-maximisation (EM) finds the weights that maximise
their likelihood. Scoring then uses the counts of all training texts.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, when, xxhash64

from cardsieve.llm.arrays import lengths_to_offsets
from cardsieve.llm.ngram_counts import (
    Block,
    DataSplit,
    count_ngrams,
    store_blocks,
    cogroup_with_responses,
)
from cardsieve.llm.text import sanitise_text
from cardsieve.sources.workspace import Workspace

MAX_ORDER = 5
# Number of power-of-two bins used to quantise counts and probabilities.
NUM_LOG2_BINS = 64
EM_STEPS = 200
# Pseudocount added to every estimate in a bucket so that no weight falls to zero.
PRIOR_TOKENS = 0.5


class ScoredTexts(NamedTuple):
    """Per-text scores and interpolation weights (one row per bucket, one column per estimate)."""

    scores: DataFrame
    weights: np.ndarray


@dataclass(frozen=True)
class _Estimator:
    """Estimates probabilities from a count `column` over `n_texts` texts and `n_tokens` tokens."""

    column: str
    order: int
    n_texts: int
    n_tokens: int
    n_words: int

    def apply(self, block: Block, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and estimates: uniform first, then one per n-gram order.

        The bucket encodes the order of the longest observed context and the log2 bin of its count.
        """
        estimates = np.zeros((self.order + 1, len(block.tokens)))
        estimates[0] = 1 / (self.n_words + 1)
        buckets = np.zeros(len(block.tokens), np.int64)
        context_counts = np.full(len(block.tokens), float(self.n_tokens))
        for order in range(1, self.order + 1):
            counts = block.counts(answers, order, self.column)
            seen = context_counts > 0
            np.divide(counts, context_counts, out=estimates[order], where=seen)
            log2_bins = np.frexp(context_counts)[1] if order > 1 else 0
            np.copyto(buckets, order * NUM_LOG2_BINS + log2_bins, where=seen)
            context_counts = block.preceding(counts, self.n_texts)
        return buckets, estimates


def _aggregate_held_out_estimates(
    estimator: _Estimator, stored: pa.Table, answers: pa.Table
) -> pa.Table:
    """Group tokens by bucket and the log2 bins of their estimates, then sum the estimates."""
    buckets, estimates = estimator.apply(Block.of_row(stored.to_pylist()[0]), answers)
    keys = buckets
    for estimate in estimates[1:]:
        log2_bins = np.where(
            estimate > 0, np.minimum(2 - np.frexp(estimate)[1], NUM_LOG2_BINS - 1), 0
        )
        keys = keys * NUM_LOG2_BINS + log2_bins
    cells, cell_indices, token_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    sums = {
        f"sum_{n}": np.bincount(cell_indices, estimate)
        for n, estimate in enumerate(estimates)
    }
    bucket = cells // NUM_LOG2_BINS**estimator.order
    return pa.table({"bucket": bucket, "cell": cells, "tokens": token_counts, **sums})


def maximise_likelihood(token_counts: np.ndarray, estimates: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of `estimates` by EM, weighting rows by token count."""
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(EM_STEPS):
        expected_counts = (
            weights * ((token_counts / (estimates @ weights)) @ estimates)
            + PRIOR_TOKENS
        )
        weights = expected_counts / expected_counts.sum()
    return weights


def _fit_bucket(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by("cell")
    bucket = cells["bucket"][0].as_py()
    token_counts = cells["tokens"].to_numpy()
    means = [
        cells[f"sum_{n}"].to_numpy() / token_counts
        for n in range(bucket // NUM_LOG2_BINS + 1)
    ]
    weights = maximise_likelihood(token_counts, np.stack(means, axis=1))
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _learn_weights(
    blocks: DataFrame, answers: DataFrame, estimator: _Estimator
) -> np.ndarray:
    """Fit interpolation weights for all buckets.

    A bucket with no tokens in the deleted split falls back to the next lower-frequency bucket.
    """
    sum_columns = [f"sum_{n}" for n in range(estimator.order + 1)]
    schema = ", ".join(
        ["bucket long, cell long, tokens long", *(f"{n} double" for n in sum_columns)]
    )
    deleted_blocks = blocks.filter(col("part") == DataSplit.DELETED.value)
    fitted_weights = dict(
        cogroup_with_responses(
            deleted_blocks, answers.filter(col("kept").isNotNull()).drop("trained")
        )
        .applyInArrow(partial(_aggregate_held_out_estimates, estimator), schema)
        .groupBy("bucket", "cell")
        .agg(*(F.sum(name).alias(name) for name in ["tokens", *sum_columns]))
        .groupBy("bucket")
        .applyInArrow(_fit_bucket, "bucket long, weights array<double>")
        .collect()
    )
    weights = np.zeros((len(sum_columns) * NUM_LOG2_BINS, len(sum_columns)))
    for order in range(len(sum_columns)):
        fallback = 1 / (order + 1)
        for bucket in range(order * NUM_LOG2_BINS, (order + 1) * NUM_LOG2_BINS):
            weights[bucket, : order + 1] = fallback = fitted_weights.get(
                bucket, fallback
            )
    return weights


def _score_block(
    estimator: _Estimator, weights: np.ndarray, stored: pa.Table, answers: pa.Table
) -> pa.Table:
    (row,) = stored.to_pylist()
    block = Block.of_row(row)
    buckets, estimates = estimator.apply(block, answers)
    interpolated_probs = sum(
        weights[buckets, n] * estimate for n, estimate in enumerate(estimates)
    )
    unigram_counts = np.rint(estimates[1] * estimator.n_tokens)
    add_one_probs = (unigram_counts + 1) / (estimator.n_tokens + estimator.n_words + 1)
    sum_per_text = partial(
        np.add.reduceat, indices=lengths_to_offsets(block.lengths)[:-1]
    )
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "held_out": np.full(
                len(block.lengths), row["part"] == DataSplit.SCORED_ONLY
            ),
            "n_tokens": block.lengths,
            "n_known": sum_per_text(unigram_counts > 0, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), estimator.n_tokens),
            "base_score": sum_per_text(np.log10(add_one_probs)),
            "score": sum_per_text(np.log10(interpolated_probs)),
        }
    )


def score_texts(
    docs: DataFrame, learn_from: Column, order: int = 3, deleted_one_in: int = 10
) -> ScoredTexts:
    """Train a model on the documents where `learn_from` is true, and score all documents.

    Tokens are ASCII-lower-cased words followed by an end token. A null or empty text has only the
    end token. N-grams are identified by 64-bit hashes. Duplicate rows are counted each time. One in
    `deleted_one_in` training texts goes to the deleted split, which is used to fit the weights. The
    split is assigned by text hash, so exact duplicates cannot leak across it.

    `scores` has one row per document: `doc_id`, `held_out` (not used in training), `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens`, `score` (the model's log10 probability) and
    `base_score` (the same for an add-one unigram baseline). All out-of-vocabulary words share one
    extra vocabulary entry, so with no training texts both scores are 0.
    """
    if not 1 <= order <= MAX_ORDER or deleted_one_in < 2:
        raise ValueError(
            f"order must be from 1 to {MAX_ORDER}, and deleted_one_in at least 2"
        )
    workspace = Workspace(docs.sparkSession, "language-model")
    is_deleted = pmod(xxhash64(sanitise_text()), lit(deleted_one_in)) == 0
    training_split = when(is_deleted, DataSplit.DELETED.value).otherwise(
        DataSplit.KEPT.value
    )
    split = (
        when(learn_from, training_split)
        .otherwise(DataSplit.SCORED_ONLY.value)
        .alias("part")
    )
    texts = docs.select(
        col("doc_id").cast("long"), sanitise_text().alias("text"), split
    )
    blocks = store_blocks(texts, workspace)

    split_sizes = np.zeros((len(DataSplit), 2), np.int64)
    totals = blocks.groupBy("part").agg(F.sum(size("doc_ids")), F.sum("n_tokens"))
    for split_id, n_texts, n_tokens in totals.collect():
        split_sizes[split_id] = n_texts, n_tokens
    ngram_counts, vocab_size = count_ngrams(
        blocks, order, int(split_sizes[:, 1].sum()), workspace
    )

    tuning_estimator = _Estimator(
        "kept", order, *split_sizes[DataSplit.KEPT], vocab_size
    )
    scoring_estimator = _Estimator(
        "trained",
        order,
        *(split_sizes[DataSplit.KEPT] + split_sizes[DataSplit.DELETED]),
        vocab_size,
    )
    weights = _learn_weights(blocks, ngram_counts, tuning_estimator)
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    by_block = cogroup_with_responses(blocks, ngram_counts.drop("kept"))
    scores = by_block.applyInArrow(
        partial(_score_block, scoring_estimator, weights), schema
    )
    return ScoredTexts(scores, weights)
