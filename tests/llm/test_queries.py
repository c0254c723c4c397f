"""Corpus queries: parity with the reference SQL, empty inputs, and per-stage pipeline output."""

import inspect
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardsieve.llm import cli, queries
from cardsieve.llm.statements import get_query_sql
from cardsieve.sources.workspace import Workspace
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_toxicity import rude

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
]


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name, table", [("exact_duplicates", "documents"), ("url_verdicts", "pages")]
)
def test_query_matches_reference_sql(spark, sample_dir, name, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = pa.table(connection.sql(get_query_sql(name)))
    sort_key = expected.column_names[0]
    actual = collect_sorted_rows(getattr(queries, name)(spark, sample_dir), sort_key)
    assert actual == expected.sort_by(sort_key).to_pylist()


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_cli_exposes_all_queries_and_writes_output(spark, sample_dir, tmp_path):
    assert set(cli.QUERIES) == set(QUERIES)
    output = str(tmp_path / "verdicts")
    cli.main(["url-verdicts", "--data-dir", sample_dir, "--output", output])
    expected = queries.url_verdicts(spark, sample_dir)
    assert collect_sorted_rows(
        spark.read.parquet(output), "page_id"
    ) == collect_sorted_rows(expected, "page_id")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = generate_text(-1, 3_000)
    clean_texts = [generate_text(1_000 + n, 60) for n in range(400)]
    texts = [
        *clean_texts,
        long_text,
        long_text.upper(),
        long_text + " extra",
        None,
        "",
        *map(rude, range(100)),
    ]
    ids = list(range(len(texts)))
    sources = [("a", "b", None)[n % 3] for n in range(len(texts))]
    labelled_ids = ids[::2]
    labels = pa.table(
        {"doc_id": labelled_ids, "toxic": [int(n >= 405) for n in labelled_ids]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    docs = with_clashing_columns(documents(spark, texts, ids, source=sources))
    docs, columns, ids_by_stage = (
        docs.union(docs.filter("doc_id = 7")),
        docs.columns,
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = Workspace(spark, "test").materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = [row["doc_id"] for row in collect_sorted_rows(docs)]

    assert ids_by_stage["toxicity"] == sorted([*range(405), 7])
    assert ids_by_stage["exact_dedup"] == [*range(400), 401, 402, 404]
    assert ids_by_stage["simhash_near_dedup"] == [*range(400), 401, 404]
    copy_counts = Counter(ids_by_stage["source_mixing"])
    assert {copy_counts[n] for n in range(0, 400, 3)} == {0, 1}
    assert {copy_counts[n] for n in range(2, 400, 3)} == {1, 2}
    chunks = collect_sorted_rows(docs)
    assert (
        Counter(chunk["doc_id"] for chunk in chunks if chunk["piece"] == 0)
        == copy_counts
    )
    assert max(get_sequence_lengths(chunks)) == 4096
