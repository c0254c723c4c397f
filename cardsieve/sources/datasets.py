"""Input datasets for the named queries, each a Parquet file or folder in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.operators.shaping import repartition_if_needed

DATASETS = {
    "bronze_rows": schemas.BRONZE_ROW,
    "bus_messages": schemas.MESSAGE,
    "card_lookups": schemas.CARD_LOOKUP,
    "card_transactions": schemas.TRANSACTION,
    "dead_letter_lines": schemas.DEAD_LETTER_LINE,
    "fraud_reviews": schemas.REVIEW,
    "fx_rates": schemas.FX_RATE,
    "gold_days": schemas.GOLD,
    "silver_rows": schemas.SILVER_ROW,
    "staged_rows": schemas.STAGED_ROW,
    "zone_boxes": schemas.ZONE_BOX,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset `name`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(data_dir, name))


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset, repartitioning if needed so that expensive per-row work uses all cores."""
    return repartition_if_needed(load(spark, data_dir, name))
