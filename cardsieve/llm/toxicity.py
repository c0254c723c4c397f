"""A toxicity classifier trained on confirmed toxic and unlabelled texts, with no labelled negatives.

Training has two steps. First, the words and stems that are much more frequent in the confirmed
texts than in the whole corpus are selected as the model's terms. Then the corpus is partitioned into
shards of bounded size, an executor fits one classifier per shard by non-negative positive-unlabelled
learning, and their weights are averaged. Both steps use every unlabelled text.

Each group of duplicates and near-duplicates is weighted as one text throughout, so that large groups
do not dominate training.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, pmod, xxhash64

from cardsieve.functions import ColumnOrName
from cardsieve.llm.arrays import (
    from_list_array,
    offsets_to_parent_indices,
    to_list_array,
)
from cardsieve.llm.copy_groups import DuplicateGroups
from cardsieve.llm.pu_learning import Examples, PULearner, sigmoid
from cardsieve.llm.text import (
    TEXT_BATCH_BYTES,
    split_alphanumeric_words,
    normalise_words,
    text_batch_slices,
    sanitise_text,
)
from cardsieve.llm.workers import Batches, arrow_column, map_batches
from cardsieve.sources.workspace import Workspace

# A word's terms are the word itself and its prefixes (stems) of these lengths, suffixed with "*".
STEM_LENGTHS = (4, 5, 6, 7)
# Longer strings are not treated as words and contribute only their stems.
MAX_WORD_LENGTH = 40
# A term must occur in at least MIN_SUPPORT groups of confirmed texts, and be over-represented there
# with a likelihood-ratio statistic of at least MIN_EVIDENCE (a p-value of about 0.001).
MIN_SUPPORT, MIN_EVIDENCE = 3, 10.0

log = logging.getLogger(__name__)

_FEATURES_TYPE = pa.struct(
    {"columns": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return the normalised words followed by their stems of each length, with null where absent."""
    words = normalise_words(words)
    lengths = pc.utf8_length(words).to_numpy()
    terms = [pc.if_else((lengths > 0) & (lengths <= MAX_WORD_LENGTH), words, None)]
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        terms.append(pc.if_else(lengths > stem_length, stems, None))
    return pa.concat_arrays(terms)


def _term_frequencies(
    words: pa.DictionaryArray, offsets: np.ndarray, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term counts as (text indices, term ids, counts), sorted by text and term."""
    id_matrix = term_ids.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
    text_keys = offsets_to_parent_indices(offsets) << 32
    pairs = [
        text_keys[row >= 0] | row[row >= 0]
        for row in id_matrix[:, words.indices.to_numpy()]
    ]
    unique_pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF, counts


def _count_all_terms(batches: Batches) -> Batches:
    """Yield each term's document frequency (`texts`) per chunk of deduplicated texts."""
    for batch in batches:
        for chunk in text_batch_slices(batch["text"]):
            words, offsets = split_alphanumeric_words(batch["text"][chunk])
            terms = _extract_terms(words.dictionary).dictionary_encode()
            doc_freqs = np.bincount(_term_frequencies(words, offsets, terms.indices)[1])
            yield pa.record_batch({"term": terms.dictionary, "texts": doc_freqs})


def _count_given_terms(batches: Batches, given: Broadcast) -> Batches:
    """Yield a partition's weighted document frequency per `given` term, summing others under null."""
    totals = np.zeros(len(given.value) + 1)
    for batch in batches:
        for chunk in text_batch_slices(batch["text"], 2 * TEXT_BATCH_BYTES):
            words, offsets = split_alphanumeric_words(batch["text"][chunk])
            terms = _extract_terms(words.dictionary).dictionary_encode()
            rows, term_ids, _ = _term_frequencies(words, offsets, terms.indices)
            doc_freqs = np.bincount(term_ids, batch["share"][chunk].to_numpy()[rows])
            candidate_ids = pc.index_in(terms.dictionary, given.value).fill_null(
                len(given.value)
            )
            totals += np.bincount(candidate_ids.to_numpy(), doc_freqs, len(totals))
    output_terms = pa.concat_arrays([given.value, pa.nulls(1, pa.string())])
    yield pa.record_batch({"term": output_terms, "texts": totals}).filter(totals > 0)


def _count_candidates(
    candidates: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the `overall` weighted count per candidate `term`, summing other terms under null."""
    broadcast_terms = texts.sparkSession.sparkContext.broadcast(
        _sorted_terms(candidates)
    )
    # Round so that floating-point summation order does not push a term across a threshold.
    counts = workspace.materialize(
        map_batches(
            texts,
            partial(_count_given_terms, given=broadcast_terms),
            "term string, texts double",
        )
        .groupBy("term")
        .agg(F.round(F.sum("texts"), 6).alias("overall"))
    )
    broadcast_terms.unpersist()
    return counts


def _select_terms(
    sample: DataFrame, unlabelled: DataFrame, prior: float, candidates_per_pass: int
) -> pa.Array:
    """Select all terms that are significantly more frequent in confirmed than unlabelled texts."""
    workspace = Workspace(sample.sparkSession, "terms")
    sample_counts = workspace.materialize(
        map_batches(sample, _count_all_terms, "term string, texts long")
        .groupBy("term")
        .agg(F.sum("texts").alias("support"))
    )
    candidates = sample_counts.filter(col("support") >= MIN_SUPPORT)
    n_passes = max(1, math.ceil(candidates.count() / candidates_per_pass))
    pass_index = pmod(xxhash64("term"), lit(n_passes))
    pass_counts = [
        _count_candidates(candidates.filter(pass_index == n), unlabelled, workspace)
        for n in range(n_passes)
    ]
    corpus_counts = reduce(DataFrame.union, pass_counts)

    # Normalise by term count, not text count, so a few long texts do not inflate every term's lift.
    sample_total = sample_counts.agg(F.sum("support")).first()[0] or 1
    corpus_total = pass_counts[0].agg(F.round(F.sum("overall"))).first()[0] or 1
    lift = (
        col("support") / greatest("overall", "support") * (corpus_total / sample_total)
    )
    lr_statistic = 2 * col("support") * (F.log(lift) - 1 + 1 / lift)
    # A lift above this threshold at least doubles the odds that a text is toxic.
    high_lift_terms = candidates.join(corpus_counts, "term").filter(
        lift >= 2 / (1 + prior)
    )
    return _sorted_terms(high_lift_terms.filter(lr_statistic >= MIN_EVIDENCE))


def _sorted_terms(terms: DataFrame) -> pa.Array:
    return (
        terms.select("term").toArrow()["term"].combine_chunks().cast(pa.string()).sort()
    )


def _extract_features(texts: pa.Array, terms: pa.Array) -> pa.Array:
    """Return a sparse vector per text of square-root term counts, scaled down for longer texts."""
    feature_chunks = [pa.array([], _FEATURES_TYPE)]
    for chunk in text_batch_slices(texts):
        words, word_offsets = split_alphanumeric_words(texts[chunk])
        term_ids = pc.index_in(_extract_terms(words.dictionary), terms)
        rows, columns, counts = _term_frequencies(words, word_offsets, term_ids)
        values = np.sqrt(counts) * (200 / (np.diff(word_offsets)[rows] + 100)) ** 0.25
        row_offsets = np.searchsorted(rows, np.arange(len(word_offsets)))
        fields = to_list_array(columns.astype(np.int32), row_offsets), to_list_array(
            values.astype(np.float32), row_offsets
        )
        feature_chunks.append(pa.StructArray.from_arrays(fields, type=_FEATURES_TYPE))
    return pa.concat_arrays(feature_chunks)


def _build_feature_matrix(features: pa.Array, n_terms: int) -> Examples:
    """Build a sparse feature matrix, appending a column of ones for the bias."""
    columns, values = features.flatten()
    (columns, offsets), row_indices = from_list_array(columns), np.arange(len(features))
    return Examples(
        len(features),
        np.concatenate([offsets_to_parent_indices(offsets), row_indices]),
        np.concatenate([columns, np.full_like(row_indices, n_terms)]),
        np.concatenate([from_list_array(values)[0], np.ones(len(row_indices))]),
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear classifier with one weight for each of its `terms`, followed by the bias."""

    terms: pa.Array
    weights: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty texts use only the bias."""
        return arrow_column(self._score_all, pa.float64(), sanitise_text(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table of `term` and `weight`. The bias has a null term."""
        terms = pa.concat_arrays([self.terms, pa.nulls(1, pa.string())])
        spark.createDataFrame(
            pa.table({"term": terms, "weight": self.weights})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`, for scoring other corpora or streams."""
        table = spark.read.parquet(path).toArrow().sort_by("term")
        terms = table["term"].drop_null().combine_chunks().cast(pa.string())
        if len(terms) != len(table) - 1:
            raise ValueError(
                f"{path} must have exactly one row without a term, for the bias"
            )
        return cls(terms, table["weight"].to_numpy())

    def _score_all(self, texts: pa.Array) -> pa.Array:
        examples = _build_feature_matrix(
            _extract_features(texts, self.terms), len(self.terms)
        )
        return pa.array(sigmoid(examples.margins(self.weights)))


def train_toxicity(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_confirmed: int = 20_000,
    candidates_per_pass: int = 300_000,
    shard_texts: int = 50_000,
    groups: DuplicateGroups | None = None,
) -> ToxicityModel:
    """Train on confirmed toxic and unlabelled documents, weighting each duplicate group as one text.

    `prior` is the toxic fraction of the unlabelled texts under that weighting. `groups` is computed
    if not provided. At most `max_confirmed` confirmed texts are sampled, one per group. Their terms
    are tested in passes over the unlabelled texts, about `candidates_per_pass` at a time, and every
    significant term gets a weight. If either table is empty or no term is significant, a warning
    is logged and the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share, from 0 to 1")
    spark = unlabelled.sparkSession
    sc = unlabelled.sparkSession.sparkContext
    groups = groups or DuplicateGroups.find(
        confirmed.select("text").union(unlabelled.select("text"))
    )
    workspace = Workspace(spark, "toxicity")
    weighted_texts = groups.with_share(unlabelled)
    sample = workspace.materialize(groups.sample(confirmed, max_confirmed))
    terms = _select_terms(sample, weighted_texts, prior, candidates_per_pass)
    initial_weights = np.append(
        np.zeros(len(terms)), math.log((prior + 1e-9) / (1 - prior + 1e-9))
    )
    if not len(terms):
        log.warning(
            "No term marks the confirmed texts, so every text scores %.3f", prior
        )
        return ToxicityModel(terms, initial_weights)

    features = arrow_column(
        partial(_extract_features, terms=terms), _FEATURES_TYPE, "text"
    ).alias("features")
    positives = sample.select("key", features).toArrow().sort_by("key")
    broadcast_positives = sc.broadcast(
        _build_feature_matrix(positives["features"].combine_chunks(), len(terms))
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        examples = _build_feature_matrix(shard["features"].combine_chunks(), len(terms))
        sample_weights = shard["share"].to_numpy()
        weights = PULearner(prior).fit(
            initial_weights,
            broadcast_positives.value,
            examples._replace(shares=sample_weights),
        )
        return pa.table(
            {
                "column": np.arange(len(initial_weights)),
                "vote": weights * sample_weights.sum(),
            }
        )

    examples = workspace.materialize(
        weighted_texts.select("key", "share", features)
        .groupBy("key", "features")
        .agg((F.max("share") * count("*")).alias("share"))
    )
    n_examples, n_groups = examples.agg(count("*"), F.round(F.sum("share"))).first()
    weighted_sums = (
        examples.withColumn(
            "shard", pmod("key", lit(math.ceil(n_examples / shard_texts)))
        )
        .groupBy("shard")
        .applyInArrow(fit_shard, "column long, vote double")
        .groupBy("column")
        .sum("vote")
    )
    return ToxicityModel(
        terms, np.array(sorted(weighted_sums.collect()))[:, 1] / n_groups
    )
