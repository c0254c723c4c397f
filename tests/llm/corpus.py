"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row group identity document content hash head run fingerprint kept keep_id key draw size "
    "copies target score length piece page tree layout host path rule rules verdict match a.b"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}x" for _ in range(n_words))


LONG_TEXT = generate_text(0, 450_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    " two\twords ",
    "ÉCOLE école İ 😀 e\u0301 no\u00a0break\u2003here \x00 \x1c",
    "again " * 40,
    LONG_TEXT,
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **extra_columns: list,
) -> DataFrame:
    """Build a documents DataFrame with optional extra string columns. IDs default to 0, 1, 2, ..."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(column, pa.string())
            for name, column in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of `CLASHING_NAMES`, with the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def collect_sorted_rows(df: DataFrame, *order: str) -> list[dict]:
    """Collect rows as dicts, sorted by the `order` columns (default `doc_id`) with nulls last."""
    sort_keys = [(name, "ascending") for name in order or ["doc_id"]]
    return df.toArrow().sort_by(sort_keys).to_pylist()


def read_sample_table(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
