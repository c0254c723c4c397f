"""Queries that apply each corpus operator to a full table, using the settings in `recipe`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cardsieve.llm import recipe
from cardsieve.llm.exact_dedup import exact_duplicate_groups
from cardsieve.llm.language_model import score_texts
from cardsieve.llm.recipe import read_table
from cardsieve.llm.secret_scan import DETECTORS, scan_secrets
from cardsieve.llm.simhash import near_duplicate_groups
from cardsieve.llm.style_tree import StyleTreeExtractor
from cardsieve.llm.text import word_count
from cardsieve.llm.url_filter import build_url_filter


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        docs, recipe.SIMHASH_SHINGLE_WORDS, recipe.SIMHASH_MAX_DISTANCE
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("keep_id").alias("component_id"),
        col("group_size").alias("component_size"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = recipe.toxicity_model(docs, data_dir).score().alias("score")
    scored = docs.select(
        "doc_id", recipe.is_toxicity_holdout().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = StyleTreeExtractor().extract(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return recipe.packing_manifest(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL verdict and matching rule. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(
        recipe.URL_RULES, "host string, path string, verdict string"
    )
    classified = build_url_filter(rules).judge(read_table(spark, data_dir, "pages"))
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mixture."""
    docs = read_table(spark, data_dir, "documents")
    mixed = recipe.source_mixture(docs).annotate(docs).withColumn("size", word_count())
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, their verdicts and the counts by kind."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda x: x.kind.isin(*kinds))

    base_kinds = [detector.kind for detector in DETECTORS if not detector.tentative]
    docs = read_table(spark, data_dir, "documents")
    return scan_secrets(docs, owner="source", repository="doc_id").select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_join("secrets.verdict", ",").alias("verdicts"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    groups = exact_duplicate_groups(
        read_table(spark, data_dir, "documents"), recipe.EXACT_DEDUP_KEEP
    )
    digest = lower(F.hex("content_sha256")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a corpus trigram model and a baseline."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(
        docs, learn_from=~recipe.is_language_model_holdout(), order=3
    ).scores
