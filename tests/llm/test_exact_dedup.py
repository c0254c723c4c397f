"""Tests for exact deduplication: text equality, survivor selection and cross-partition groups."""

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from cardsieve.llm import exact_dedup
from cardsieve.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from cardsieve.llm.leaders import document_key
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    collect_sorted_rows,
    with_clashing_columns,
)


def test_ignores_ascii_case_only(spark):
    texts = [
        "Ab",
        "aB",
        "ab ",
        "É",
        "é",
        None,
        "",
        LONG_TEXT,
        LONG_TEXT.upper(),
        LONG_TEXT + ".",
    ]
    rows = collect_sorted_rows(exact_duplicate_groups(documents(spark, texts)))
    assert [row["keep_id"] for row in rows] == [0, 0, 2, 3, 4, 5, 5, 7, 7, 9]
    assert [row["group_size"] for row in rows] == [2, 2, 1, 1, 1, 2, 2, 2, 2, 1]
    assert all(row["kept"] == (row["doc_id"] == row["keep_id"]) for row in rows)
    assert rows[0]["content_sha256"] == hashlib.sha256(b"ab").digest()


def test_skewed_group_is_split_across_partitions_and_merged(spark, many_small_batches):
    texts = ["the same" if n % 3 else f"text {n % 60}" for n in range(300)]
    docs_df = documents(spark, texts)
    contents_df = docs_df.select(
        document_key(), col("text").cast("binary").alias("content")
    )
    runs_df = exact_dedup._sorted_runs(contents_df).filter("content IS NULL")
    assert (
        max(
            row["count"]
            for row in runs_df.groupBy(spark_partition_id()).count().collect()
        )
        < 80
    )

    max_ids = {text: n for n, text in enumerate(texts)}
    group_sizes = Counter(texts)
    rows = collect_sorted_rows(exact_duplicate_groups(docs_df, "largest"))
    assert [(row["keep_id"], row["group_size"]) for row in rows] == [
        (max_ids[text], group_sizes[text]) for text in texts
    ]


def test_hash_collisions_get_separate_runs_and_emit_all_boundary_contents():
    contents = [b"a", b"a", b"b", b"c", b"d", b"e", b"e"]
    hashes = [1, 1, 1, 2, 3, 3, 3]
    table = pa.table({"content": contents, "hash": hashes, "row": range(7)})
    output = pa.Table.from_batches(
        exact_dedup._assign_run_ids(table.to_batches(2))
    ).to_pylist()
    assert [row["run"] for row in output if not row["content"]] == [0, 0, 2, 3, 4, 5, 5]
    assert [row["content"] for row in output if row["content"]] == [
        b"a",
        b"b",
        b"d",
        b"e",
    ]


@pytest.mark.parametrize("keep, winner", [("smallest", -5), ("largest", 1)])
def test_keeps_one_full_row_per_group_with_duplicate_and_null_ids(
    spark, no_broadcasts, keep, winner
):
    ids = [1, 1, -5, None, 2, 2, 2, None, None]
    texts = [*"aaAa", *"bbc", None, None]
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    deduplicated_df = drop_exact_duplicates(docs_df, keep)
    assert deduplicated_df.columns == docs_df.columns
    rows = collect_sorted_rows(deduplicated_df, "doc_id", "text")
    assert [row["doc_id"] for row in rows] == [winner, 2, 2, None]
    assert [row["text"] for row in rows[1:]] == ["b", "c", None]
    assert {(row["identity"], row["a.b"]) for row in rows} == {("identity", "a.b")}
