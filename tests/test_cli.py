"""End-to-end CLI tests, covering ingestion through to Gold and the maintenance jobs."""

import pytest

from cardsieve.cli import main
from cardsieve.schemas import BROKER_RECORD
from cardsieve.sources.bus import kafka_options, stream_messages
from cardsieve.sources.datasets import dataset_path
from cardsieve.sources.lake import Lake
from tests.builders import NOON, make_df, make_payload, values
from tests.traffic import generate_transactions, generate_steady_arrivals


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run_command(command, *flags, **options):
        option_args = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        assert main([command, *option_args, *flags]) == 0
        return capsys.readouterr().out

    return run_command


def test_generated_traffic_reaches_gold(spark, tmp_path, run):
    bus = tmp_path / "bus"
    location = tmp_path / "lake"
    transactions_df = generate_transactions(
        generate_steady_arrivals(spark, 300, rate=5, until=NOON)
    )
    transactions_df.write.parquet(str(tmp_path / "payments"))
    run("export", transactions=tmp_path / "payments", bus=bus)
    run(
        "ingest",
        "--finish",
        source=bus,
        location=location,
        dead_letters=tmp_path / "dead",
    )
    lake = Lake(spark, location)
    dates = [str(day) for day in lake.silver.day_folders().values()]
    assert f"Rows affected: {len(dates)}" in run(
        "refresh-gold", "--dates", *dates, location=location
    )
    assert sum(n for (n,) in values(lake.gold.read(), "total_transactions")) == 5 * 300
    assert "updated" in run("backfill-gold", location=location)
    assert sum(n for (n,) in values(lake.gold.read(), "total_transactions")) == 300
    assert "MERCH-" in run(
        "card", "--dates", *dates, location=location, card_id="CARD-00000003"
    )
    assert f"silver/event_date={dates[0]}" in run(
        "expired", location=location, as_of="2999-01-01"
    )

    run("replay", location=location, target=tmp_path / "replayed")
    run("compact", location=tmp_path / "replayed", target=tmp_path / "compacted")
    rebuilt_df = (
        Lake(spark, tmp_path / "compacted").silver.read().drop("ingestion_timestamp")
    )
    assert values(rebuilt_df) == values(lake.silver.read(), *rebuilt_df.columns)


def test_ingest_reads_broker_records(spark, tmp_path, run):
    record = {
        "topic": "t",
        "partition": 3,
        "offset": 7,
        "value": make_payload(),
        "timestamp": NOON,
    }
    records_df = make_df(
        spark, BROKER_RECORD, [record, record, record | {"offset": 8, "value": None}]
    )
    records_df.write.parquet(str(tmp_path / "log"))
    output_paths = {"location": tmp_path, "dead_letters": tmp_path / "dead_letters"}
    run(
        "ingest",
        "--finish",
        source=tmp_path / "log",
        source_kind="records",
        **output_paths,
    )
    lake = Lake(spark, tmp_path)
    assert lake.bronze.read().count() == 3
    assert values(lake.silver.read(), "message_id") == [("t/3/7",)] * 5
    assert values(lake.dead_letters.read(), "message_id", "error_code") == [
        ("t/3/8", "bad_json")
    ]


def test_source_kind_and_kafka_address_are_validated(spark):
    options = kafka_options("a:9092,b:9092/payments", 10)
    assert options["kafka.bootstrap.servers"] == "a:9092,b:9092"
    assert options["subscribe"] == "payments"
    with pytest.raises(ValueError, match="host:port/topic"):
        stream_messages(spark, "payments", "kafka")
    with pytest.raises(ValueError, match="kind of source"):
        stream_messages(spark, "bus", "pigeon")


def test_dead_letters_can_be_analysed_and_redriven(spark, tmp_path, awkward_dir, run):
    location = tmp_path / "lake"
    bus = tmp_path / "bus"
    run(
        "load-messages",
        source=f"{awkward_dir}/bus_messages.parquet",
        location=location,
        load="a",
    )
    dlq_options = {
        "dead_letters": location / "dead_letters",
        "start": "2025-06-29",
        "end": "2025-07-01",
    }
    assert "JSONDecodeError" in run("rejections", **dlq_options)
    assert "recovered" in run(
        "redrive", **dlq_options, bus=bus, target=tmp_path / "remaining"
    )
    assert not spark.read.parquet(str(bus)).isEmpty()


def test_tables_can_be_loaded_merged_rescored_and_exported(
    spark, tmp_path, awkward_dir, run
):
    location = tmp_path / "lake"
    transactions = f"{awkward_dir}/card_transactions.parquet"
    staged = f"{awkward_dir}/staged_rows.parquet"
    boxes = f"{awkward_dir}/zone_boxes.parquet"
    run("load-history", transactions=transactions, location=location, load="a")
    assert "inserted" in run("merge", staged=staged, location=location, load="b")
    assert "new_zone" in run(
        "rescore", location=location, boxes=boxes, target=tmp_path / "new"
    )
    run("export", transactions=transactions, bus=tmp_path / "bus")
    run(
        "query",
        name="score_transactions",
        data_dir=awkward_dir,
        output=tmp_path / "scores",
    )
    exported_df, scored_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("bus", "scores")
    )
    assert values(exported_df, "message_id") == values(scored_df, "message_id")


def test_watch_commands_populate_their_output_tables(spark, tmp_path, awkward_dir, run):
    source, boxes, reviews, silver_rows = (
        dataset_path(awkward_dir, name)
        for name in ("card_transactions", "zone_boxes", "fraud_reviews", "silver_rows")
    )
    run(
        "watch",
        "--once",
        monitor="card-state",
        source=source,
        target=tmp_path / "cards",
    )
    run("watch-zones", "--once", source=source, boxes=boxes, target=tmp_path / "zones")
    run(
        "watch-reviews",
        "--once",
        source=source,
        reviews=reviews,
        target=tmp_path / "cases",
    )
    run("watch-gold", "--once", source=silver_rows, location=tmp_path)
    for table in ("cards/table", "zones/table", "cases/table", "gold"):
        assert not spark.read.parquet(str(tmp_path / table)).isEmpty()


def test_missing_required_option_is_reported(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["ingest", "--source=bus", "--location=lake"])
    assert exc_info.value.code == 2
    assert "required: --dead-letters" in capsys.readouterr().err


def test_failed_job_logs_error_and_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert main(["refresh-gold", f"--location={tmp_path}"]) == 1
    assert "there is no table" in caplog.text
