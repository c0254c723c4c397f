"""Tests for batch job output and idempotency."""

import json
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from cardsieve import schemas
from cardsieve.functions.times import DAY, HOUR
from cardsieve.jobs import gold, maintenance, retention
from cardsieve.jobs.redrive import REMAINING_LINES_LAYOUT, redrive_lines
from cardsieve.operators.silver import to_silver
from cardsieve.operators.validation import filter_rejected, validate
from cardsieve.session import defaults_applied
from cardsieve.sources import lake as layers
from cardsieve.sources.bus import read_messages
from cardsieve.sources.lake import Lake
from cardsieve.sources.tables import Table
from cardsieve.sources.workspace import Workspace
from tests.builders import (
    CARD,
    NOON,
    timestamp_at,
    make_df,
    message,
    make_payload,
    get_physical_plan,
    collect_records,
    make_silver_row,
    values,
)

TODAY = NOON.date()
TOMORROW = timestamp_at(DAY).date()
MIDNIGHT = 12 * HOUR


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


def test_warns_when_gold_table_mixes_grains(spark, lake, caplog):
    layers.write_silver(
        lake.silver, make_df(spark, schemas.SILVER_ROW, [make_silver_row(1)]), "test"
    )
    gold.refresh_gold(lake.silver, lake.gold, [TODAY])
    assert "mixes grains" not in caplog.text
    gold.backfill_gold(lake.silver.read(), lake.gold)
    assert "mixes grains" in caplog.text


def test_merge_scans_only_matching_hours_of_silver(spark, lake):
    df = make_df(
        spark, schemas.SILVER_ROW, [make_silver_row(1), make_silver_row(2, HOUR)]
    )
    layers.write_silver(lake.silver, df, "test")
    matches_df = maintenance.find_candidate_matches(
        lake.silver, df.filter("message_id = 'm2'")
    )
    assert values(matches_df, "message_id") == [("m2",)]
    assert "GreaterThanOrEqual(window_start" in get_physical_plan(matches_df)


def test_refresh_upserts_summaries_and_skips_empty_days(spark, lake, tmp_path):
    def write_load(load_id, *rows):
        layers.write_silver(
            lake.silver, make_df(spark, schemas.SILVER_ROW, rows), load_id
        )

    def read_totals():
        return values(lake.gold.read(), "summary_date", "total_transactions")

    write_load("first", make_silver_row(1), make_silver_row(2, DAY))
    assert (
        gold.refresh_gold(lake.silver, lake.gold, [TODAY, TOMORROW]).rows_affected == 2
    )
    write_load("second", make_silver_row(3), make_silver_row(4, DAY))
    size = sum(
        file.stat().st_size
        for file in tmp_path.glob(f"lake/silver/*{TODAY}/*/*.parquet")
    )
    for _ in range(2):
        assert gold.refresh_gold(lake.silver, lake.gold, [TODAY]) == (1, size)
        assert read_totals() == [(TODAY, 2), (TOMORROW, 1)]
    assert gold.refresh_gold(lake.silver, lake.gold) == (0, 0)
    assert read_totals() == [(TODAY, 2), (TOMORROW, 1)]


@pytest.mark.parametrize("flood", [0, 150])
def test_dead_letter_files_contain_one_batch_each_and_can_be_scanned(
    spark, tmp_path, monkeypatch, flood
):
    monkeypatch.setattr(layers, "DEAD_LETTERS_PER_TASK", 100)
    times = [*range(0, 2 * HOUR, 50), *[0] * flood]
    # The malformed payload is synthetic test data.
    deliveries = (
        message(n, t, data="\ufeff{\n\r".encode()) for n, t in enumerate(times)
    )
    table = Lake(spark, tmp_path).dead_letters
    validated_df = validate(make_df(spark, schemas.MESSAGE, deliveries))
    layers.write_dead_letters(table, filter_rejected(validated_df), "test")

    files = list(
        tmp_path.glob("dead_letters/year=2025/month=6/day=29/hour=1[23]/*/*.json")
    )
    assert len(files) > 24 if flood else len(files) == 24
    for file in files:
        batch_starts = [
            json.loads(line)["batch_start"] for line in file.read_text().splitlines()
        ]
        assert len(set(batch_starts)) == 1
        assert len(batch_starts) <= 100
    assert set(values(table.read(), "original_payload")) == {("\ufeff{\n\r",)}

    (files[0].parent / "damaged.json").write_text('{"error_type": "Val')
    lines_df = layers.scan_dead_letter_lines(
        spark, table.folder.path, NOON, timestamp_at(2 * HOUR)
    )
    assert lines_df.count() == len(times) + 1
    assert layers.scan_dead_letter_lines(
        spark, table.folder.path, timestamp_at(-HOUR), NOON
    ).isEmpty()


def test_redriven_payloads_are_valid_and_preserve_other_fields(spark, tmp_path):
    repairable = make_payload(
        card_id=f" {CARD.lower()}", currency="eur ", memo={"a": [1.5, None]}
    )
    payloads = [repairable, repairable, make_payload(currency="yen")]
    lines = [
        json.dumps({"error_type": "x", "original_payload": p.decode()})
        for p in payloads
    ]
    rows = (
        {"line_id": n, "batch_start": NOON, "line": t}
        for n, t in enumerate([*lines, ""])
    )
    remaining = Table(spark, tmp_path / "remaining", REMAINING_LINES_LAYOUT)
    bus = str(tmp_path / "bus")
    outcomes_df = redrive_lines(
        make_df(spark, schemas.DEAD_LETTER_LINE, rows), bus, remaining, "test"
    )

    expected = ["recovered", "duplicate", "rejected", "unreadable"]
    assert values(outcomes_df, "line_id", "outcome") == list(enumerate(expected))
    assert values(remaining.read(), "line_id") == [(1,), (2,), (3,)]
    (published,) = collect_records(read_messages(spark, bus))
    repaired = json.loads(repairable) | {"card_id": CARD, "currency": "EUR"}
    assert json.loads(published["data"]) == repaired


def test_merging_the_same_rows_again_inserts_nothing(spark, lake):
    def make_row(row_id, **overrides):
        time_cols = ("event_timestamp", "ingestion_timestamp", "window_start")
        row = {column: str(value) for column, value in make_silver_row(1).items()}
        return (
            row
            | dict.fromkeys(time_cols, "2025-06-29T12:00:00Z")
            | {"row_id": row_id}
            | overrides
        )

    rows = [
        make_row(1, message_id=None),
        make_row(2, message_id=None),
        make_row(3, message_id=""),
    ]
    staged_df = make_df(
        spark, schemas.STAGED_ROW, [*rows, make_row(4, lat="north", amount=None)]
    )
    first_run = values(
        maintenance.merge_staged(lake, staged_df, "first"), "row_id", "outcome"
    )
    second_run = values(
        maintenance.merge_staged(lake, staged_df, "again"), "row_id", "outcome"
    )
    assert [outcome for _, outcome in first_run] == [
        "inserted",
        "duplicate",
        "inserted",
        "rejected",
    ]
    assert [outcome for _, outcome in second_run] == ["already_stored"] * 3 + [
        "rejected"
    ]
    assert values(lake.silver.read(), "message_id", "event_date") == [
        (None, TODAY),
        ("", TODAY),
    ]
    quarantined = values(lake.quarantine.read().distinct(), "lat", "bad_columns")
    assert quarantined == [("north", ["amount", "lat"])]


def test_silver_compaction_keeps_latest_version_and_is_idempotent(
    spark, lake, tmp_path
):
    versions = [(0, 9), (60, None), (60, 2), (60, 2), (60, 1)]
    rows = [
        make_silver_row(1, ingestion_timestamp=timestamp_at(t), window_tx_count=n)
        for t, n in versions
    ]
    rows.append(
        make_silver_row(1, window_start=timestamp_at(-60), window_tx_count=None)
    )
    first_run = maintenance.compact_silver(
        make_df(spark, schemas.SILVER_ROW, rows), lake.silver
    )
    second_run = maintenance.compact_silver(
        lake.silver.read(), Lake(spark, tmp_path / "again").silver
    )
    assert values(first_run) == [(TODAY, 6, 2, 2, 1)]
    assert values(second_run) == [(TODAY, 2, 2, 2, 1)]
    with pytest.raises(FileExistsError):
        maintenance.compact_silver(lake.silver.read(), lake.silver)


def test_bronze_compaction_preserves_rows_and_writes_non_overlapping_id_ranges(
    spark, lake, tmp_path
):
    for load_id in range(3):
        deliveries = [message(40 * load_id + n, n % 2 * DAY) for n in range(40)]
        duplicate = message(-1, data=b"\xff")
        batch_df = make_df(spark, schemas.MESSAGE, [*deliveries, duplicate])
        layers.write_bronze(lake.bronze, batch_df, str(load_id))
    target = Lake(spark, tmp_path / "compacted").bronze
    with defaults_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report_df = maintenance.compact_bronze(lake.bronze, target)
    assert values(target.read()) == values(lake.bronze.read())
    assert values(report_df, "publish_date", "row_count") == [
        (TODAY, 63),
        (TOMORROW, 60),
    ]

    by_file = target.read_partition(TODAY).groupBy(input_file_name())
    bounds_df = by_file.agg(
        F.min("ingestion_id").alias("low"), F.max("ingestion_id").alias("high")
    )
    id_ranges = values(bounds_df, "low", "high")
    assert len(id_ranges) == values(report_df, "publish_date", "files")[0][1] > 1
    assert all(high <= low for (_, high), (low, _) in pairwise(id_ranges))


def test_rescoring_changes_only_zone_and_score(spark, lake):
    df = make_df(
        spark,
        schemas.SILVER_ROW,
        [make_silver_row(1), make_silver_row(1), make_silver_row(2, lat=0)],
    )
    bounds = {"lat_min": 40, "lat_max": 50, "lon_min": -130, "lon_max": -120}
    box = {"box_id": 1, "risk_zone": "HIGH_RISK", "base_score": 90, **bounds}
    transitions_df = maintenance.rescore_silver(
        df, make_df(spark, schemas.ZONE_BOX, [box]), lake.silver
    )
    assert values(transitions_df) == [
        (TODAY, "STANDARD", "HIGH_RISK", 2, 2, 160),
        (TODAY, "STANDARD", "STANDARD", 1, 0, 0),
    ]
    assert "Join" not in get_physical_plan(transitions_df)
    assert lake.silver.read().columns == schemas.SILVER.names
    unchanged_df = df.drop("risk_zone", "risk_score")
    assert values(lake.silver.read(), *unchanged_df.columns) == values(unchanged_df)
    scores = values(lake.silver.read(), "risk_zone", "risk_score")
    assert scores == [("HIGH_RISK", 90), ("HIGH_RISK", 90), ("STANDARD", 10)]


def test_retention_drops_only_expired_partitions_and_is_idempotent(spark):
    workspace = Workspace(spark, "test")
    lake = Lake(spark, workspace.path)
    rows = [make_silver_row(age, -age * DAY) for age in (91, 90, 0, -5)]
    lake.silver.create(to_silver(make_df(spark, schemas.SILVER_ROW, rows)))
    expired = f"event_date={date(2025, 3, 30)}"
    retained_files = {
        file for file in lake.silver.read().inputFiles() if expired not in file
    }

    assert retention.expired_paths({"silver": lake.silver}, TODAY) == [
        lake.silver.folder / expired
    ]
    assert retention.drop_expired(workspace, "silver", layers.SILVER, TODAY, 90) == [
        expired
    ]
    assert retention.drop_expired(workspace, "silver", layers.SILVER, TODAY, 90) == []
    assert set(lake.silver.read().inputFiles()) == retained_files
