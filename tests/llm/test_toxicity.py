"""Positive-unlabelled learning, and the toxicity model's accuracy on held-out texts."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardsieve.llm import recipe
from cardsieve.llm.pu_learning import Examples, PULearner, sigmoid
from cardsieve.llm.queries import toxicity_scores
from cardsieve.llm.toxicity import ToxicityModel, train_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    read_sample_table,
    with_clashing_columns,
)

# Made-up insults. The last two share a stem.
INSULTS = ["blarg", "Fnord!", "“snirf”", "grumpling", "grumplest"]


def rude(seed: int) -> str:
    return f"{generate_text(seed, 30)} {INSULTS[seed % 5]} {generate_text(-seed, 30)} {INSULTS[seed // 5 % 5]}"


def make_dense_examples(features: np.ndarray) -> Examples:
    matrix = np.column_stack([features, np.ones(len(features))])
    return Examples(
        len(matrix), *np.indices(matrix.shape).reshape(2, -1), matrix.ravel()
    )


def scores(spark, model, texts) -> list[float]:
    scored_df = documents(spark, texts).select("doc_id", model.score().alias("score"))
    return [row["score"] for row in collect_sorted_rows(scored_df)]


def assert_accurate_with_duplicates(
    spark, data_dir, duplicates: list[str], toxic: bool
) -> None:
    """Train on `duplicates` and twice as many other texts (40% labelled), then check held-out accuracy."""
    n_others = 2 * len(duplicates)
    other_texts = [
        rude(n // 9) if n % 9 == 0 else generate_text(10_000 + n, 60)
        for n in range(n_others)
    ]
    true_labels = [n % 9 == 0 for n in range(n_others)] + [toxic] * len(duplicates)
    labels = [
        {"doc_id": n, "toxic": int(label)}
        for n, label in enumerate(true_labels)
        if n % 20 < 8
    ]
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    model = recipe.toxicity_model(documents(spark, other_texts + duplicates), data_dir)

    held_out = [
        *map(rude, range(500, 600)),
        *(generate_text(n, 60) for n in range(20_000, 20_200)),
    ]
    flagged = (
        np.array(scores(spark, model, held_out + duplicates[:10]))
        >= recipe.TOXICITY_THRESHOLD
    )
    assert flagged[:100].mean() > 0.9
    assert flagged[100:300].mean() < 0.02
    assert list(flagged[300:]) == [toxic] * 10


def make_long_text(toxic: bool) -> str:
    return (
        generate_text(-7, 2_000, vocabulary=10**9) + f" {' '.join(INSULTS)}" * 4 * toxic
    )


def test_pu_risk_matches_fully_supervised_risk():
    rng = np.random.default_rng(0)
    weights = np.array([0.7, -0.2])
    positive = rng.normal(2, 1, 300)
    negative = rng.normal(-2, 1, 700)
    errors = np.concatenate(
        [
            -make_dense_examples(positive).margins(weights),
            make_dense_examples(negative).margins(weights),
        ]
    )
    samples = (
        make_dense_examples(positive),
        make_dense_examples(np.concatenate([positive, negative])),
    )
    learner = PULearner(0.3)
    risk, gradient = learner.risk(weights, *samples)
    assert risk == pytest.approx(sigmoid(errors).mean())
    perturbed_risks = [
        learner.risk(weights + step, *samples)[0] for step in 1e-7 * np.eye(2)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_risks) - risk) / 1e-7, rel=1e-4
    )

    fitted_weights = learner.fit(
        np.zeros(2), make_dense_examples(positive[:100]), samples[1]
    )
    assert (
        make_dense_examples(positive[100:]).margins(fitted_weights) > 0
    ).mean() > 0.9
    assert (make_dense_examples(negative).margins(fitted_weights) < 0).mean() > 0.95


def test_negative_risk_is_clipped_and_gradient_is_reversed():
    overfit_weights = np.array([8.0, -4.0])
    risk, gradient = PULearner(0.5).risk(
        overfit_weights,
        make_dense_examples(np.ones(5)),
        make_dense_examples(np.zeros(50)),
    )
    assert risk == pytest.approx(0.5 * sigmoid(-4.0))
    assert gradient[0] > 0


@pytest.mark.parametrize(
    "copies, clean_below",
    [(0, 0.3), (1_000, 0.5)],
    ids=["all differ", "a third are copies"],
)
def test_model_learns_toxicity_from_few_labelled_positives(spark, copies, clean_below):
    texts = [
        rude(n // 10) if n % 10 == 0 else generate_text(10_000 + n, 60)
        for n in range(2_000)
    ]
    unlabelled_df = with_clashing_columns(
        documents(spark, texts + EDGE_CASE_TEXTS + [rude(7)] * copies)
    )
    positive_df = documents(
        spark, [*map(rude, range(80)), *[rude(7)] * (copies * 2 // 5), None]
    )
    prior = recipe.PRIOR_MARGIN * (200 + copies) / (2_000 + copies)
    max_positives = 70 + copies
    model = train_toxicity(
        positive_df, unlabelled_df, prior, max_confirmed=max_positives, shard_texts=700
    )
    assert {"blarg", "fnord", "snirf", "grumpl*"} <= set(model.terms.to_pylist())

    toxic = [*map(rude, range(100, 300)), LONG_TEXT + " blarg fnord" * 2_000]
    clean = [generate_text(n, 60) for n in range(20_000, 20_200)] + EDGE_CASE_TEXTS
    actual = np.array(scores(spark, model, toxic + clean))
    assert actual[: len(toxic)].min() >= 0.7
    assert 0 <= actual[len(toxic) :].min() <= actual[len(toxic) :].max() < clean_below


@pytest.mark.parametrize("toxic", [True, False], ids=["toxic", "clean"])
def test_duplicates_of_long_text_do_not_bias_training(spark, tmp_path, toxic):
    text = make_long_text(toxic)
    duplicates = [text if n % 2 else text.upper() + " !" * n for n in range(600)]
    assert_accurate_with_duplicates(spark, tmp_path, duplicates, toxic)


def test_near_duplicates_of_long_toxic_text_do_not_bias_training(spark, tmp_path):
    words = make_long_text(toxic=True).split()
    near_duplicates = [
        " ".join(
            f"edit{n}" if i in (n, 1_000 + 2 * n) else word
            for i, word in enumerate(words)
        )
        for n in range(450)
    ]
    assert_accurate_with_duplicates(spark, tmp_path, near_duplicates, toxic=True)


def test_every_discriminative_term_gets_a_weight(spark):
    # Made-up insults, too short to have stems. Each appears in ten texts, with varying co-occurring terms.
    insults = [f"z{n:03x}" for n in range(2_400)]
    rng = np.random.default_rng(0)
    shuffled_terms = np.concatenate([rng.permutation(insults) for _ in range(10)])
    toxic = [" ".join(words) for words in shuffled_terms.reshape(-1, 100)]
    texts = toxic + [generate_text(n, 100) for n in range(960)]
    training_dfs = documents(spark, toxic), documents(spark, texts)
    model = train_toxicity(*training_dfs, 0.2, candidates_per_pass=1_500)
    assert model.terms.to_pylist() == insults
    assert model.weights[:-1].min() > 0


@pytest.mark.parametrize("n_confirmed, n_unlabelled", [(0, 20), (20, 0)])
def test_scores_fall_back_to_prior_when_either_training_set_is_empty(
    spark, n_confirmed, n_unlabelled
):
    training_dfs = (
        documents(spark, map(rude, range(n))) for n in (n_confirmed, n_unlabelled)
    )
    assert scores(
        spark, train_toxicity(*training_dfs, 0.2), [None, rude(1)]
    ) == pytest.approx([0.2] * 2)


@pytest.mark.parametrize(
    "terms", [["fnord", "blarg", "grumpl*"], []], ids=["terms", "bias only"]
)
def test_save_load_round_trip_preserves_scores(spark, tmp_path, terms):
    model = ToxicityModel(
        pa.array(terms, pa.string()), np.linspace(3, -2, len(terms) + 1)
    )
    model.save(spark, path := str(tmp_path / "model"))
    loaded = ToxicityModel.load(spark, path)
    texts = [None, *map(rude, range(10))]
    assert scores(spark, loaded, texts) == pytest.approx(scores(spark, model, texts))


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, sample_dir, tmp_path
):
    predictions = {
        row["doc_id"]: row
        for row in collect_sorted_rows(toxicity_scores(spark, sample_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.7) for row in predictions.values()
    )
    labels = [
        label | predictions[label["doc_id"]]
        for label in read_sample_table(sample_dir, "labels")
    ]
    held_out = [row for row in labels if row["held_out"]]
    assert np.mean([row["predicted"] for row in held_out if row["toxic"]]) > 0.7
    assert np.mean([row["predicted"] for row in held_out if not row["toxic"]]) < 0.02

    flipped_labels = [
        {"doc_id": row["doc_id"], "toxic": row["toxic"] ^ row["held_out"]}
        for row in labels
    ]
    invalid_labels = [{"doc_id": None, "toxic": 1}, {"doc_id": 0, "toxic": None}]
    pq.write_table(
        pa.Table.from_pylist(2 * flipped_labels + invalid_labels),
        tmp_path / "labels.parquet",
    )
    docs = recipe.read_table(spark, sample_dir, "documents").repartition(3)
    score_col = recipe.toxicity_model(docs, tmp_path).score().alias("score")
    retrained_scores = [
        row["score"] for row in collect_sorted_rows(docs.select("doc_id", score_col))
    ]
    assert retrained_scores == pytest.approx(
        [row["score"] for row in predictions.values()]
    )
