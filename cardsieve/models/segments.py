"""Card segmentation by clustering on behavioural features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    log1p,
    stddev_pop,
)

from cardsieve.operators.keyed import distinct_transactions
from cardsieve.operators.scoring import score
from cardsieve.operators.shaping import alias_columns
from cardsieve.sources.workspace import Workspace

# A standard deviation below this is floating-point noise in a constant feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def card_behaviour(transactions: DataFrame) -> DataFrame:
    """Compute per-card features for transaction count, amount, flag rate and merchant count."""
    columns = ("card_id", "merchant_id", "amount", "is_flagged")
    deduplicated = distinct_transactions(score(transactions), *columns)
    features = alias_columns(
        log_transactions=log(count("*")),
        mean_log_amount=avg(log1p("amount")),
        flagged_share=count_if("is_flagged") / count("*"),
        log_merchants=log(count_distinct("merchant_id")),
    )
    return deduplicated.groupBy("card_id").agg(*features)


def _standardise_features(cards: DataFrame) -> list[Column]:
    """Return the non-constant features, each scaled to unit variance."""
    names = cards.drop("card_id").columns
    stddevs = cards.agg(*(stddev_pop(name).alias(name) for name in names)).first()
    non_constant = (
        name for name in names if (stddevs[name] or 0) > _CONSTANT_FEATURE_TOLERANCE
    )
    return [col(name) / stddevs[name] for name in non_constant]


def card_segments(
    transactions: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each card's features and its k-means `segment`, numbered from 0."""
    workspace = Workspace(transactions.sparkSession, "segments")
    cards = workspace.materialize(card_behaviour(transactions))
    features = _standardise_features(cards)
    if not features:
        return cards.withColumn("segment", lit(0))
    features_df = cards.withColumn("features", array_to_vector(array(*features)))
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=100, tol=0.02, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
