"""Five-stage pipeline that turns raw documents into a packing manifest of training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. All
but the last return rows of `docs` with the schema unchanged. Null text is treated as empty, and
every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm import recipe
from cardsieve.llm.exact_dedup import drop_exact_duplicates
from cardsieve.llm.simhash import drop_near_duplicates
from cardsieve.sources.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on `docs`. A no-op without toxic labels."""
    return docs.filter(
        recipe.toxicity_model(docs, sf_dir).score() < recipe.TOXICITY_THRESHOLD
    )


def dedup_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by case-insensitive text, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs, recipe.EXACT_DEDUP_KEEP)


def dedup_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(
        docs, recipe.SIMHASH_SHINGLE_WORDS, recipe.SIMHASH_MAX_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their ID."""
    return recipe.source_mixture(docs).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, including repeats, a position in a training sequence."""
    return recipe.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", dedup_exactly),
    ("simhash_near_dedup", dedup_nearly),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output stays materialized until the next is complete."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, name)
        docs = workspace.materialize(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs
