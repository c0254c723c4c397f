"""Tests for message conversion to and from the bus and Bronze. Malformed bytes are synthetic."""

import json
import uuid
from collections import Counter
from decimal import Decimal
from random import Random

import pytest

from cardsieve import schemas
from cardsieve.operators.messages import (
    dedup_messages,
    encode_messages,
    from_bronze,
    to_bronze,
)
from cardsieve.operators.scoring import score
from cardsieve.operators.validation import validate
from cardsieve.sources.bus import from_kafka
from tests.builders import (
    NOON,
    timestamp_at,
    make_df,
    message,
    collect_records,
    make_transaction,
    values,
)
from tests.traffic import generate_transactions, generate_steady_arrivals


def test_bronze_round_trip_preserves_payload_bytes(spark):
    rng = Random(2)
    edge_case_bytes = (
        b"a\x00\x80\x90\xa0\xbf\xc0\xc2\xe0\xe2\xed\xef\xbd\xf0\xf4\xf5\xff"
    )
    payloads = [
        bytes(rng.choices(edge_case_bytes, k=rng.randrange(7))) for _ in range(3_000)
    ]
    bronze_df = to_bronze(
        make_df(
            spark,
            schemas.MESSAGE,
            (message(n, data=data) for n, data in enumerate(payloads)),
        )
    )
    assert values(from_bronze(bronze_df), "delivery_id", "data") == list(
        enumerate(payloads)
    )
    rows = collect_records(bronze_df)
    for row in rows:
        assert row["raw_payload"] == payloads[row["delivery_id"]].decode(
            errors="replace"
        )
    assert len({uuid.UUID(row["ingestion_id"]) for row in rows}) == len(payloads)


def test_relay_attributes_take_precedence_when_valid(spark):
    attributes = [
        {"message_id": "relayed", "publish_time": "2025-06-29T14:00+01:00"},
        {"message_id": "", "publish_time": "soon"},
        {"message_id": None, "Publish_Time": "2020-01-01"},
        None,
    ]
    deliveries = (message(n, attributes=attrs) for n, attrs in enumerate(attributes))
    df = make_df(spark, schemas.MESSAGE, deliveries)
    assert values(to_bronze(df), "delivery_id", "message_id", "publish_time") == [
        (0, "relayed", timestamp_at(3600)),
        (1, "", NOON),
        (2, "m2", NOON),
        (3, "m3", NOON),
    ]


def test_dedup_keeps_earliest_delivery_and_breaks_ties_by_lowest_id(spark):
    arrivals = [(1, 9, "a"), (3, 5, "a"), (2, 5, "a"), (4, 7, "A")]
    df = make_df(
        spark, schemas.MESSAGE, (message(n, t, message_id=m) for n, t, m in arrivals)
    )
    assert values(dedup_messages(df), "message_id", "delivery_id") == [
        ("A", 4),
        ("a", 2),
    ]


def test_json_encoding_preserves_values_and_field_order(spark):
    row = make_transaction(
        1, 0.000001, amount="0.000000001", lat=1e-7, merchant_id=' "é"\n\U0001f6d2'
    )
    (encoded,) = collect_records(
        encode_messages(make_df(spark, schemas.TRANSACTION, [row]))
    )
    fields = json.loads(encoded["data"], parse_float=Decimal)
    assert list(fields) == schemas.PAYLOAD.names
    assert (fields["amount"], float(fields["lat"])) == (row["amount"], row["lat"])
    assert fields["merchant_id"] == row["merchant_id"]
    assert fields["timestamp"] == "2025-06-29T12:00:00.000001Z"
    assert encoded["attributes"] == []


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = (
        "topic string, partition int, offset bigint, value binary, timestamp timestamp, "
        "headers array<struct<key: string, value: binary>>"
    )
    headers = [{"key": "k", "value": b"old"}, {"key": "k", "value": b"new"}]
    metadata = {"topic": "pay", "partition": 3, "timestamp": NOON}
    rows = [
        metadata | {"offset": 7, "value": b"{}", "headers": headers},
        metadata | {"offset": 8},
    ]
    first, second = collect_records(
        from_kafka(make_df(spark, schema, rows)).sort("message_id")
    )
    assert (first["message_id"], first["attributes"]) == ("pay/3/7", [("k", "new")])
    assert (second["data"], second["attributes"], second["publish_time"]) == (
        b"",
        None,
        NOON,
    )
    assert list(first) == schemas.MESSAGE.names


def test_generated_transactions_are_valid_and_match_expected_distribution(spark):
    count = 20_000
    generated_df = generate_transactions(
        generate_steady_arrivals(spark, count, rate=5, until=NOON)
    )
    rows = collect_records(score(validate(encode_messages(generated_df))))
    assert {row["error_code"] for row in rows} == {None}
    assert len({row["tx_id"] for row in rows}) == count
    for column, cardinality in {
        "card_id": 10,
        "merchant_id": 10,
        "currency": 4,
    }.items():
        shares = [
            freq / count for freq in Counter(row[column] for row in rows).values()
        ]
        assert shares == pytest.approx([1 / cardinality] * cardinality, abs=0.015)
    base_score_counts = Counter(row["base_score"] for row in rows)
    shares = [base_score_counts[base_score] / count for base_score in (80, 75, 50, 45)]
    assert shares == pytest.approx([0.15, 0.08, 0.04, 0.03], abs=0.012)
    assert all(1 <= row["amount"] == round(row["amount"], 2) <= 5000 for row in rows)
    assert min(row["publish_time"] for row in rows) == timestamp_at(-(count - 1) / 5)


def test_generated_transactions_depend_on_seed_not_partitioning(spark):
    arrivals_df = generate_steady_arrivals(spark, 50, rate=1, until=NOON)
    generated = values(generate_transactions(arrivals_df))
    assert generated == values(generate_transactions(arrivals_df.repartition(3)))
    assert generated != values(generate_transactions(arrivals_df, seed=1))
