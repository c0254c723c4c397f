"""Transaction fraud labels derived from analyst reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, isnotnull

from cardsieve.operators.keyed import lookup_join


def labels_from_reviews(reviews: DataFrame) -> DataFrame:
    """Return one label per `tx_id` with a resolved review; `is_fraud` is true if any found fraud."""
    resolved_reviews = reviews.filter("is_fraud IS NOT NULL")
    return resolved_reviews.groupBy("tx_id").agg(bool_or("is_fraud").alias("is_fraud"))


def with_labels(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `is_fraud`: true if fraudulent, false if legitimate, null without a resolved review."""
    return lookup_join(transactions, labels_from_reviews(reviews), ["tx_id"], "left")


def filter_labelled(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the transactions that have a resolved review, with their `is_fraud` label."""
    return lookup_join(transactions, labels_from_reviews(reviews), ["tx_id"])


def filter_confirmed_fraud(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the transactions confirmed as fraud by a review."""
    return filter_labelled(transactions, reviews.filter("is_fraud")).drop("is_fraud")


def with_fraud_flag(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `is_fraud`: true if a review confirmed the transaction as fraud, otherwise false."""
    labelled = with_labels(transactions, reviews.filter("is_fraud"))
    return labelled.withColumn("is_fraud", isnotnull("is_fraud"))
