"""Tests for streaming restarts, replayed batches, late data and varying micro-batch boundaries."""

import pyarrow.parquet as pq
import pytest

from cardsieve.functions.times import DAY, HOUR, WEEK
from cardsieve.schemas import MESSAGE, REVIEW, TRANSACTION
from cardsieve.sources.bus import read_parquet_folder
from cardsieve.sources.datasets import load
from cardsieve.streaming.cases import CardSessions
from cardsieve.streaming.totals import CardState, ZoneExposure
from tests.builders import (
    OTHER_CARD,
    timestamp_at,
    make_df,
    message,
    make_payload,
    make_transaction,
    values,
)


def send_transactions(job, source_dir, *batches):
    for rows in batches:
        make_df(job.spark, TRANSACTION, rows).write.mode("append").parquet(
            str(source_dir)
        )
        job.catch_up(
            read_parquet_folder(job.spark, str(source_dir), TRANSACTION, streaming=True)
        )


def expected_isolated_counts(*names):
    return [(name, 1) for name in names for _ in range(5)]


def expected_minute_apart_counts(*names):
    return [(name, count) for name in names for count in (1, 2, 2, 2, 2)]


def make_distinct_card_messages(indices):
    return [message(n, data=make_payload(card_id=f"CARD-{n:08d}")) for n in indices]


def test_state_retains_only_open_sessions_and_recent_transactions(spark, tmp_path):
    closed_rows = [
        make_transaction(n, -HOUR, card_id=f"CARD-{n:08d}") for n in range(10, 200)
    ]
    open_rows = [make_transaction(n, 100 * n) for n in range(6)]
    job = CardSessions(spark, tmp_path)
    source_dir = tmp_path / "source"
    send_transactions(
        job, source_dir, [*closed_rows, *open_rows, make_transaction(0, amount=1)]
    )
    assert not list(tmp_path.glob("checkpoint/stream/state/*"))
    state_df = spark.read.parquet(f"{tmp_path}/checkpoint/open")
    assert values(state_df, "message_id", "tx_count") == [(None, 5), ("m5", 1)]

    next_batches = (
        [open_rows[5], make_transaction(6, 450)],
        [make_transaction(7, DAY)],
        [make_transaction(8, WEEK)],
    )
    send_transactions(CardSessions(spark, tmp_path), source_dir, *next_batches)
    assert values(job.read(), "session_start", "session_end", "tx_count") == [
        (timestamp_at(0), timestamp_at(500), 7)
    ]


@pytest.mark.parametrize("kind", [CardState, ZoneExposure])
def test_late_transaction_is_counted_once(spark, tmp_path, awkward_dir, kind):
    job = kind(
        spark if kind is CardState else load(spark, awkward_dir, "zone_boxes"), tmp_path
    )
    first = make_transaction(0, HOUR)
    late = make_transaction(2)
    batches = [first], [make_transaction(1, 2 * HOUR)], [late], [late, first]
    send_transactions(job, tmp_path / "source", *batches)
    assert sum(count for (count,) in values(job.read(), "transactions")) == 3


def test_batch_writes_only_updated_cards_until_new_generation_starts(spark, tmp_path):
    job = CardState(spark, tmp_path)
    job.generation_batches = 2
    first_batch = [make_transaction(0), make_transaction(1, card_id=OTHER_CARD)]
    send_transactions(
        job,
        tmp_path / "source",
        first_batch,
        [make_transaction(2)],
        [make_transaction(3)],
    )
    written = [
        values(job.table.read().filter(f"version = {n}"), "transactions")
        for n in (1, 2)
    ]
    assert written == [[(2,)], [(1,), (3,)]]
    assert all("generation=1" in file for file in job.read().inputFiles())


def test_rows_too_late_for_their_session_are_routed_to_late_table(spark, tmp_path):
    job = CardSessions(spark, tmp_path)
    session_rows = [make_transaction(n, HOUR) for n in range(6)]
    late_rows = [
        make_transaction(6),
        make_transaction(7, HOUR - 60),
        make_transaction(8, HOUR - 59.999),
    ]
    send_transactions(
        job, tmp_path / "source", session_rows, [*late_rows, make_transaction(9, DAY)]
    )
    assert values(job.read(), "tx_count") == [(7,)]
    assert values(job.late["transactions"].read(), "message_id") == [("m6",), ("m7",)]
