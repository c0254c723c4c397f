"""Production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, crc32, get, lit

from cardsieve.llm.copy_groups import DuplicateGroups
from cardsieve.llm.mixing import Mixture, plan_mixture
from cardsieve.llm.packing import chunk_documents, pack_chunks
from cardsieve.llm.tokens import tokenizer_path
from cardsieve.llm.toxicity import ToxicityModel, train_toxicity
from cardsieve.operators.keyed import broadcast_or_shuffle_join
from cardsieve.operators.ranks import with_position
from cardsieve.operators.shaping import repartition_if_needed
from cardsieve.sources.datasets import dataset_path

TOXICITY_THRESHOLD = 0.7
# Underestimating the prior hurts recall on toxic texts, while a slight overestimate costs little.
PRIOR_MARGIN = 1.1
EXACT_DEDUP_KEEP = "largest"
SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE = 4, 4
SOURCE_WEIGHTS, MAX_EPOCHS = [1, 2, 3], 3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents` or `pages`, repartitioning if needed to use all cores."""
    return repartition_if_needed(spark.read.parquet(dataset_path(data_dir, name)))


def _in_fold(fold: int, n_folds: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def is_toxicity_holdout() -> Column:
    """Flag the third of ids held out from toxicity model training. False for null ids."""
    return _in_fold(1, 3)


def is_language_model_holdout() -> Column:
    """Flag the seventh of ids held out from language model training. False for null ids."""
    return _in_fold(2, 7)


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on `docs`, using documents marked toxic in the `labels` table as positives.

    Non-toxic labels are only used to estimate the prior, with each duplicate group counted once.
    Null labels are treated as missing, and conflicting labels resolve to toxic. Labels for ids
    not in `docs` are ignored.
    """
    training = docs.select("doc_id", "text").filter(~is_toxicity_holdout())
    labels = docs.sparkSession.read.parquet(dataset_path(data_dir, "labels"))
    doc_labels = (
        labels.filter(~is_toxicity_holdout())
        .groupBy("doc_id")
        .agg(F.max(col("toxic") == 1).alias("toxic"))
    )
    labelled = broadcast_or_shuffle_join(
        training, doc_labels, ["doc_id"], "inner", labels.count()
    )
    groups = DuplicateGroups.find(training)
    group_rates = (
        groups.with_group(labelled, "toxic")
        .groupBy("group")
        .agg(avg(col("toxic").cast("int")).alias("toxic"))
    )
    # Round so that floating-point summation order does not change the model.
    toxic_rate = group_rates.agg(F.round(avg("toxic"), 9)).first()[0] or 0.0
    prior = min(1.0, toxic_rate * PRIOR_MARGIN)
    return train_toxicity(labelled.filter("toxic"), training, prior, groups=groups)


def source_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture the size of `docs`, cycling weights over the sorted sources (nulls last)."""
    sources = with_position(
        docs.select("source").distinct(), asc_nulls_last("source"), "place"
    )
    weight_index = (col("place") % len(SOURCE_WEIGHTS)).cast("int")
    weights = sources.withColumn("weight", get(lit(SOURCE_WEIGHTS), weight_index))
    return plan_mixture(docs, weights, budget_share=1.0, max_epochs=MAX_EPOCHS)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's sequence and offset, with a checksum in place of its token ids."""
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    chunks = chunk_documents(docs, tokenizer_file, END_ID, SEQUENCE_TOKENS)
    with_checksum = chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_chunks(with_checksum, SEQUENCE_TOKENS)
