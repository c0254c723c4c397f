"""Tests for table storage: idempotent writes, file layout, pruning and deletion safeguards."""

from datetime import date
from itertools import pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, isnull, lit, to_timestamp, year

from cardsieve import schemas
from cardsieve.functions.times import DAY
from cardsieve.reports.cards import card_history
from cardsieve.session import defaults_applied
from cardsieve.sources.datasets import load
from cardsieve.sources.files import NewFolder
from cardsieve.sources.lake import (
    SILVER,
    Lake,
    scan_card,
    scan_silver_days,
    write_silver,
)
from cardsieve.sources.tables import TableLayout, Table
from cardsieve.sources.workspace import (
    SHARED_FOLDER_SETTING,
    Workspace,
    get_shared_folder,
)
from tests.builders import (
    CARD,
    NOON,
    make_df,
    get_physical_plan,
    make_silver_row,
    values,
)
from tests.metering import measure_shuffle_bytes

ENTRY_SCHEMA = schemas.build_schema(
    part=schemas.INT, key=schemas.INT, value=schemas.STRING
)


def make_entries_df(spark, *rows):
    return make_df(
        spark,
        ENTRY_SCHEMA,
        (dict(zip(ENTRY_SCHEMA.names, row, strict=True)) for row in rows),
    )


def test_append_once_is_idempotent_after_partial_write(spark, tmp_path):
    table = Table(spark, tmp_path / "table", TableLayout(ENTRY_SCHEMA, ("part",)))
    assert table.read().isEmpty()
    table.append_once(make_entries_df(spark, (1, 1, "first")), "one")
    table.replace(make_entries_df(spark, (1, 2, "half written")), "two")
    for _ in range(2):
        table.append_once(
            make_entries_df(spark, (1, 2, "second"), (2, 3, "second")), "two"
        )
    assert values(table.read()) == [(1, 1, "first"), (1, 2, "second"), (2, 3, "second")]
    assert table.loads() == ["one", "two"]
    with pytest.raises(ValueError, match="a load is named"):
        table.append_once(make_entries_df(spark), "../elsewhere")


def test_upsert_retry_after_failed_overwrite_loses_no_rows(
    spark, tmp_path, monkeypatch
):
    table = Table(
        spark,
        tmp_path / "table",
        TableLayout(ENTRY_SCHEMA, ("part",), ("key",), loaded=False),
    )
    table.create(
        make_entries_df(spark, (1, 1, "old"), (1, 2, "kept"), (2, 3, "elsewhere"))
    )
    untouched_files = list(tmp_path.glob("table/part=2/*"))
    updates_df = make_entries_df(spark, (1, 1, "new"), (3, 4, "added"))

    def fail_mid_write(rows):
        Table.replace(table, rows.filter("key = 1"))
        raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(table, "replace", fail_mid_write)
        table.upsert(updates_df, ["key"], tmp_path / "staging")
    table.upsert(updates_df, ["key"], tmp_path / "staging")
    assert [row[2] for row in values(table.read())] == [
        "new",
        "kept",
        "elsewhere",
        "added",
    ]
    assert list(tmp_path.glob("table/part=2/*")) == untouched_files


def test_merge_rewrites_only_loads_with_matching_keys_even_after_crash(
    spark, tmp_path, monkeypatch
):
    table = Table(
        spark, tmp_path / "table", TableLayout(ENTRY_SCHEMA, ("part",), ("key",))
    )
    table.append_once(make_entries_df(spark, (1, 1, "old"), (1, 2, "kept")), "one")
    table.append_once(make_entries_df(spark, (1, 3, "elsewhere")), "two")
    untouched_files = list(tmp_path.glob("table/part=1/load=two/*"))
    merge_args = (
        make_entries_df(spark, (1, 1, "new"), (1, 4, "added")),
        ["key"],
        "three",
        tmp_path / "staging",
    )

    def fail_mid_write(rows):
        Table.replace(table, rows.filter("key = 1"))
        raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(table, "replace", fail_mid_write)
        table.merge_once(*merge_args, near=lit(True))
    table.merge_once(*merge_args, near=lit(True))
    assert [row[2] for row in values(table.read())] == [
        "new",
        "kept",
        "elsewhere",
        "added",
    ]
    assert list(tmp_path.glob("table/part=1/load=two/*")) == untouched_files


def test_merge_does_not_shuffle_unchanged_rows(spark, tmp_path):
    table = Table(
        spark, tmp_path / "table", TableLayout(ENTRY_SCHEMA, ("part",), ("key",))
    )
    existing_df = spark.range(5_000).selectExpr(
        "1 part", "id key", "sha2(string(id), 256) value"
    )
    table.append_once(existing_df, "one")
    merge_args = (
        make_entries_df(spark, (1, 0, "new")),
        ["key"],
        "two",
        tmp_path / "staging",
        lit(True),
    )
    assert measure_shuffle_bytes(spark, lambda: table.merge_once(*merge_args)) < 20_000
    assert values(table.read()) == [(1, 0, "new"), *values(existing_df)[1:]]


def test_merge_is_exact_with_saturated_bloom_filter_and_null_keys(
    spark, tmp_path, monkeypatch
):
    def make_nullable_df(*rows):
        records = (dict(zip(ENTRY_SCHEMA.names, row, strict=True)) for row in rows)
        return make_df(spark, "part int, key int, value string", records)

    monkeypatch.setattr("cardsieve.operators.keyed.MAX_BROADCAST_ROWS", 1)
    table = Table(
        spark, tmp_path / "table", TableLayout(ENTRY_SCHEMA, ("part",), ("key",))
    )
    unchanged = [(1, None, "old"), *((1, key, "old") for key in range(200, 400))]
    table.append_once(
        make_nullable_df(*unchanged, *((1, key, "old") for key in range(100))), "one"
    )
    table.append_once(make_nullable_df((1, -1, "elsewhere")), "two")
    untouched_files = list(tmp_path.glob("table/part=1/load=two/*"))
    updates = [(1, None, "new"), *((1, key, "new") for key in range(200))]
    scan_filter = isnull("key") | (col("key") < 300)
    table.merge_once(
        make_nullable_df(*updates), ["key"], "three", tmp_path / "staging", scan_filter
    )
    assert values(table.read()) == values(
        make_nullable_df(*unchanged, *updates, (1, -1, "elsewhere"))
    )
    assert list(tmp_path.glob("table/part=1/load=two/*")) == untouched_files


def test_write_respects_max_rows_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cardsieve.sources.tables.MAX_ROWS_PER_FILE", 4)
    table = Table(
        spark, tmp_path / "table", TableLayout(ENTRY_SCHEMA, ("part",), ("key",))
    )
    table.create(make_entries_df(spark, *((1, key, "") for key in range(10))))
    assert sorted(
        pq.read_metadata(f).num_rows for f in tmp_path.rglob("*.parquet")
    ) == [2, 4, 4]


@pytest.fixture(scope="module")
def silver_folder(spark, tmp_path_factory):
    """Write a three-day Silver table skewed toward one day and one card, and return its path."""
    lake_dir = tmp_path_factory.mktemp("lake")
    rows = [
        make_silver_row(n, card_id=CARD if n % 4 else f"CARD-{n:08d}")
        for n in range(800)
    ]
    rows += [make_silver_row(800, DAY), make_silver_row(801, -DAY)]
    with defaults_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_silver(
            Lake(spark, lake_dir).silver,
            make_df(spark, schemas.SILVER_ROW, rows),
            "test",
        )
    return lake_dir / "silver"


def test_skewed_day_and_card_are_split_into_files_with_non_overlapping_ranges(
    silver_folder,
):
    files = sorted(silver_folder.glob("event_date=2025-06-29/load=test/*.parquet"))
    cards_per_file = [
        pq.ParquetFile(file).read()["card_id"].to_pylist() for file in files
    ]
    assert max(map(len, cards_per_file)) < 800 / 4
    assert all(card_ids == sorted(card_ids) for card_ids in cards_per_file)
    assert all(
        previous[-1] <= current[0] for previous, current in pairwise(cards_per_file)
    )


def test_card_lookup_prunes_partitions_and_pushes_down_card_filter(
    spark, silver_folder
):
    df = scan_card(Table(spark, silver_folder, SILVER), CARD, [date(2025, 6, 30)])
    assert values(df, "message_id") == [("m800",)]
    assert all("event_date=2025-06-30" in file for file in df.inputFiles())
    assert f"EqualTo(card_id,{CARD})" in get_physical_plan(df)


def test_date_filter_is_pushed_down_for_unpartitioned_export(spark, sample_dir):
    export = Table(spark, f"{sample_dir}/silver_rows.parquet", SILVER)
    assert "GreaterThanOrEqual(event_timestamp" in get_physical_plan(
        scan_silver_days(export, [NOON.date()])
    )


def test_card_history_prunes_every_scan_to_requested_dates(
    spark, silver_folder, sample_dir
):
    date_range = {"from_date": NOON.date(), "until_date": NOON.date()}
    lookups_df = make_df(
        spark, schemas.CARD_LOOKUP, [{"lookup_id": 1, "card_id": CARD, **date_range}]
    )
    sources = {
        "PartitionFilters: [isnotnull(event_date": Table(
            spark, silver_folder, SILVER
        ).read(),
        "GreaterThanOrEqual(event_timestamp": load(spark, sample_dir, "silver_rows"),
    }
    with defaults_applied(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for expected_filter, silver_df in sources.items():
            plan = get_physical_plan(card_history(silver_df, lookups_df))
            assert plan.count(expected_filter) == plan.count("FileScan") > 0


def test_scan_requires_dates_and_existing_table(spark, silver_folder, tmp_path):
    with pytest.raises(ValueError, match="at least one date"):
        scan_silver_days(Table(spark, silver_folder, SILVER), [])
    with pytest.raises(FileNotFoundError):
        scan_silver_days(Lake(spark, tmp_path).silver, [NOON.date()])


def test_extreme_timestamps_can_be_stored(spark, tmp_path):
    extremes = explode(lit(["0001-01-01T00:00:00+18:00", "9999-12-31T23:00:00-18:00"]))
    df = make_df(spark, schemas.SILVER_ROW, [make_silver_row(1)]).withColumn(
        "text", extremes
    )
    silver = Lake(spark, tmp_path).silver
    write_silver(silver, df.withColumn("event_timestamp", to_timestamp("text")), "test")
    stored_df = silver.read_days(lambda day: day in (date.min, date.max))
    assert values(stored_df.select(year("event_date").alias("year"))) == [
        (0,),
        (10_000,),
    ]


def test_deletion_is_restricted_to_folders_created_by_this_run(spark, tmp_path):
    with pytest.raises(FileExistsError):
        NewFolder(spark, tmp_path)
    with pytest.raises(ValueError, match="is not inside"):
        NewFolder(spark, tmp_path / "own").remove("../other")


def test_intermediate_tables_are_written_to_shared_folder(spark):
    (file,) = (
        Workspace(spark, "test").materialize(spark.range(3).coalesce(1)).inputFiles()
    )
    assert spark.conf.get(SHARED_FOLDER_SETTING) in file


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
