"""Calibration of the rule-based risk score against observed fraud rates."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from cardsieve.functions.money import ratio
from cardsieve.operators.keyed import distinct_transactions
from cardsieve.operators.labels import filter_labelled
from cardsieve.operators.scoring import score
from cardsieve.operators.shaping import alias_columns
from cardsieve.sources.workspace import Workspace


def calibrate_risk_score(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each risk score's observed fraud rate and a non-decreasing calibrated rate.

    The isotonic regression is fitted on one weighted row per score, regardless of review volume.
    """
    scored = filter_labelled(score(transactions), reviews)
    reviewed = distinct_transactions(scored, "risk_score", "is_fraud")
    rates = Workspace(transactions.sparkSession, "calibration").materialize(
        reviewed.groupBy("risk_score")
        .agg(*alias_columns(labelled=count("*"), frauds=count_if("is_fraud")))
        .withColumn("observed_rate", ratio("frauds", "labelled"))
    )
    if rates.isEmpty():
        return rates.withColumn("calibrated_rate", col("observed_rate"))
    features_df = rates.withColumn("features", col("risk_score").cast("double"))
    regression = IsotonicRegression(
        labelCol="observed_rate", weightCol="labelled", predictionCol="calibrated_rate"
    )
    return regression.fit(features_df).transform(features_df).drop("features")
