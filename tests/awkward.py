"""Synthetic edge-case datasets that satisfy their schemas but give no other guarantees.

Timestamps are coarse-grained to produce ties and hit window boundaries. Payments are skewed to one
card, redeliveries differ from their originals, and some payloads and lines are deliberately corrupted.
"""

import json
import uuid
from datetime import timedelta
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq

from cardsieve.functions.times import DAY, HOUR, WEEK
from cardsieve.operators.timelines import HOT_KEY_ROWS
from cardsieve.rules import CURRENCIES, RISK_ZONES
from cardsieve.schemas import GOLD, SILVER_ROW
from cardsieve.sources.datasets import DATASETS, dataset_path
from tests.builders import (
    ABSENT,
    NOON,
    make_arrow_table,
    timestamp_at,
    message,
    make_payload,
    make_silver_row,
    make_transaction,
)

CARDS = [f"CARD-ODD{i:05d}" for i in range(40)]
MERCHANTS = [
    "shop",
    "SHOP",
    " shop",
    "caf\u00e9",
    "cafe\u0301",
    '"a"\n',
    "\uff5e",
    "\U0001f6d2",
]
AMOUNTS = [
    "0.000000001",
    "0.005",
    "9.99",
    "9.99",
    "20",
    "20",
    "499.999999999",
    "500",
    "2000",
]
COORDINATES = [
    (1.0, 100.0),
    (0.999, 100.0),
    (1.5, 100.5),
    (15.0, 50.0),
    (45.0, 25.0),
    (-20.0, 35.0),
    (-19.9, 34.9),
    (90.0, 180.0),
    (90.0, -180.0),
    (-0.25, -0.25),
    (0.0, 0.0),
]
# Payments cluster around these offsets, in seconds from noon; +12 hours is midnight.
TIME_OFFSETS = [0, HOUR, 12 * HOUR, DAY, -DAY, -WEEK, -13 * DAY, -28 * DAY, -30 * DAY]
FIELD_DEFECTS = [
    {"tx_id": 7},
    {"tx_id": "pending"},
    {"card_id": None},
    {"card_id": " card-odd00001 "},
    {"card_id": "\tCARD-ODD00001"},
    {"amount": True},
    {"amount": 1e6},
    {"merchant_id": "\u2003", "currency": ["CAD"]},
    {"currency": "usd"},
    {"currency": "usd", "lat": 90.5},
    {"lat": "1", "lon": 181},
    {"lon": None, "timestamp": ABSENT},
    {"timestamp": 1750000000},
    {"timestamp": "2025-02-30"},
]
MALFORMED_PAYLOADS = [
    b"",
    b"\xff{}",
    b"[]",
    b"{}",
    b"{} x",
    b'{"a":1,"a":2}',
    b'{"a":"\xed\xa0\x80\xf0\x9f"}',
]


def _random_offset_seconds(rng: Random) -> float:
    jitter = rng.choice([0, 0, 1e-6, -1e-6])
    return rng.choice(TIME_OFFSETS) + 30 * rng.randint(-12, 12) + jitter


def _generate_payment(rng: Random, index: int) -> dict:
    tx_uuid = uuid.UUID(int=rng.choice([index, index, index // 2]) + 0xABC << 64)
    lat, lon = rng.choice(COORDINATES)
    return {
        "tx_id": rng.choice(
            [str(tx_uuid)] * 4 + [tx_uuid.hex.upper(), tx_uuid.urn, f"{{{tx_uuid}}}"]
        ),
        "amount": rng.choice(AMOUNTS),
        "currency": rng.choice(CURRENCIES),
        "merchant_id": rng.choice(MERCHANTS),
        "lat": lat,
        "lon": lon,
    }


def _generate_transactions(rng: Random) -> list[dict]:
    rows = []
    for i in range(HOT_KEY_ROWS + 1_500):
        seconds = _random_offset_seconds(rng)
        fields = _generate_payment(rng, i)
        if i <= HOT_KEY_ROWS:
            fields |= {
                "card_id": "CARD-FLEET000",
                "currency": "USD",
                "merchant_id": "fuel",
            }
            seconds -= rng.choice([0, 300 * rng.randrange(9_000)])
        else:
            fields["card_id"] = rng.choice(CARDS)
        lag = rng.choice([0, 0, 0, 0, 60, -HOUR, 5 * DAY, 9_000 * DAY])
        rows.append(
            make_transaction(
                i, seconds, event_timestamp=timestamp_at(seconds - lag), **fields
            )
        )
    return rows + rng.choices(rows, k=200) + [rows[-1]] * 300


def _reviews(rng: Random, transactions: list[dict]) -> list[dict]:
    delays = [-1e-6, 0, HOUR, WEEK, WEEK + 1e-6, 40 * DAY]
    return [
        {
            "review_id": review_id,
            "tx_id": rng.choice([row["tx_id"]] * 9 + [""]),
            "is_fraud": rng.choice([True, True, False, None]),
            "reviewed_at": row["publish_time"] + timedelta(seconds=rng.choice(delays)),
        }
        for review_id, row in enumerate(rng.choices(transactions, k=800))
    ]


def _generate_payload(rng: Random, index: int) -> bytes:
    fields = _generate_payment(rng, index)
    timestamps = [
        "2025-06-29",
        "2025-06-29 23:30-01:00",
        "2025-06-30T00:00:00.000000999+18:00",
    ]
    fields |= {"card_id": rng.choice(CARDS[:3]), "timestamp": rng.choice(timestamps)}
    fields |= {"amount": float(fields["amount"])} | rng.choice(
        [{}, {"a.b": None}, {"": [1]}]
    )
    if rng.random() < 0.08:
        return rng.choice(MALFORMED_PAYLOADS)
    return make_payload(
        **fields | (rng.choice(FIELD_DEFECTS) if rng.random() < 0.2 else {})
    )


def _generate_messages(rng: Random) -> list[dict]:
    attributes = [
        None,
        {},
        {"message_id": ""},
        {"message_id": None, "publish_time": "soon"},
    ]
    attributes.append({"Message_ID": "x", "publish_time": "2025-01-01T00:00+01:00"})
    rows = []
    for i in rng.sample(range(500), 500):
        seconds = rng.choice([0, 12 * HOUR]) + 30 * rng.randint(-20, 20)
        overrides = {
            "message_id": rng.choice([f"m{i}"] * 4 + [f"m{i // 2}", ""]),
            "data": _generate_payload(rng, i),
            "attributes": rng.choice(attributes),
            "received_at": timestamp_at(
                seconds + rng.choice([0, 0, 10, 60, 300, 2 * DAY, -120])
            ),
        }
        rows.append(message(i, seconds, **overrides))
    return rows


def _generate_bronze_rows(rng: Random, messages: list[dict]) -> list[dict]:
    rows = []
    for delivery in messages:
        text = delivery["data"].decode(errors="replace")
        bronze_fields = {
            "ingestion_id": str(uuid.UUID(int=rng.getrandbits(128))),
            "raw_payload": text,
            "raw_bytes": (
                None if text.encode() == delivery["data"] else delivery["data"]
            ),
            "message_id": rng.choice([delivery["message_id"]] * 5 + [None]),
            "ingestion_timestamp": delivery["received_at"],
        }
        rows.append(delivery | bronze_fields)
    return rows + rows[:50]


def _generate_silver_rows(rng: Random) -> list[dict]:
    rows = []
    for i in range(400):
        seconds = _random_offset_seconds(rng) - rng.choice([0] * 9 + [88 * DAY])
        fields = _generate_payment(rng, i) | {
            "card_id": rng.choice(CARDS[:9]),
            "message_id": rng.choice([f"m{i}", f"m{i}", "", None]),
            "risk_zone": rng.choice(RISK_ZONES),
            "risk_score": rng.choice([0, 10, 69, 70, 100]),
        }
        for _ in range(rng.randint(1, 6)):
            version = {
                "window_start": timestamp_at((seconds // 60 - rng.randrange(5)) * 60),
                "window_tx_count": rng.choice([None, 1, 1, 1, 1, 2, 5, 6]),
                "ingestion_timestamp": timestamp_at(seconds + rng.choice([0, DAY])),
            }
            rows.append(make_silver_row(i, seconds, **fields, **version))
    return rows


def _generate_staged_rows(rng: Random, silver_rows: list[dict]) -> list[dict]:
    def to_string(value: object) -> str | None:
        if hasattr(value, "strftime"):
            return value.strftime(
                rng.choice(["%Y-%m-%dT%H:%M:%S.%fZ", "%Y-%m-%dT%H:%M:%SZ"])
            )
        return None if value is None else str(value)

    corrupt_values = [
        None,
        "",
        " 1",
        "1\n",
        "1e999",
        "-0",
        "\u0661",
        "1" * 19,
        "2025-02-30T00:00:00Z",
    ]
    rows = []
    for row_id, silver_row in enumerate(rng.choices(silver_rows[:150], k=400)):
        row = {column: to_string(silver_row[column]) for column in SILVER_ROW.names}
        row["message_id"] = rng.choice([row["message_id"], row["message_id"], None, ""])
        for column in rng.sample(SILVER_ROW.names, rng.choice([0, 0, 0, 1, 3])):
            row[column] = rng.choice(corrupt_values)
        rows.append(row | {"row_id": row_id})
    return rows


def _generate_dead_letter_lines(rng: Random) -> list[dict]:
    payloads = (
        [make_payload(**defect) for defect in FIELD_DEFECTS]
        + MALFORMED_PAYLOADS
        + [make_payload()]
    )
    rows = []
    for line_id in rng.sample(range(400), 400):
        record = {
            "original_payload": rng.choice(payloads).decode(errors="replace"),
            "error_type": rng.choice(
                ["ValueError"] * 4 + ["UnicodeDecodeError", "unreadable"]
            ),
            "error_message": rng.choice([*MERCHANTS, None, 3]),
        }
        record |= rng.choice([{}] * 8 + [{"error_type": 1}, {"original_payload": {}}])
        line = json.dumps(record)
        line = rng.choice([line] * 9 + ["", line[:-1], line + line])
        batch_start = timestamp_at(rng.choice([0, HOUR, -28 * DAY, -29 * DAY]))
        rows.append({"line_id": line_id, "batch_start": batch_start, "line": line})
    return rows


def _boxes(rng: Random) -> list[dict]:
    rows = []
    for box_id in rng.sample(range(100), 40):
        lat, lon = rng.choice(COORDINATES)
        height, width = (
            rng.choice([0.0, 0.5, 0.5, 30.0, 500.0, -1.0]) for _ in range(2)
        )
        bounds = {
            "lat_min": lat,
            "lat_max": lat + height,
            "lon_min": lon - width,
            "lon_max": lon,
        }
        bounds["lat_min"] += rng.choice([0.0, 0.0, 1e-9])
        zone = {
            "risk_zone": rng.choice(RISK_ZONES),
            "base_score": rng.choice([0, 50, 96]),
        }
        rows.append({"box_id": box_id, **zone, **bounds})
    return rows


def _generate_fx_rates(rng: Random) -> list[dict]:
    return [
        {
            "rate_id": rate_id,
            "currency": rng.choice(["USD", "USD", "EUR", "CAD", "usd"]),
            "valid_from": timestamp_at(
                rng.choice(TIME_OFFSETS[:3] + TIME_OFFSETS[4:-1])
            ),
            "cad_rate": rng.choice(
                [None, Decimal(rng.randint(1, 3_000_000)).scaleb(-6)]
            ),
        }
        for rate_id in rng.sample(range(80), 80)
    ]


def _generate_card_lookups(rng: Random) -> list[dict]:
    dates = [
        None,
        NOON.date().min,
        NOON.date().max,
        *(timestamp_at(offset).date() for offset in TIME_OFFSETS),
    ]
    return [
        {
            "lookup_id": lookup_id,
            "card_id": rng.choice([*CARDS[:4], CARDS[0].lower(), None]),
            "from_date": rng.choice(dates),
            "until_date": rng.choice(dates),
        }
        for lookup_id in range(60)
    ]


def _generate_gold_rows() -> list[dict]:
    stale_row = dict.fromkeys(GOLD.names, 1) | {"top_risk_zone": None}
    return [
        stale_row | {"summary_date": timestamp_at(days * DAY).date()}
        for days in (-89, -88, -2, 0, 10)
    ]


def write_edge_case_datasets(output_dir: str, seed: int = 0) -> None:
    """Write one Parquet file per dataset to an existing directory."""
    rng = Random(seed)
    transactions = _generate_transactions(rng)
    messages = _generate_messages(rng)
    silver_rows = _generate_silver_rows(rng)
    datasets = {
        "bronze_rows": _generate_bronze_rows(rng, messages),
        "bus_messages": messages,
        "card_lookups": _generate_card_lookups(rng),
        "card_transactions": transactions,
        "dead_letter_lines": _generate_dead_letter_lines(rng),
        "fraud_reviews": _reviews(rng, transactions),
        "fx_rates": _generate_fx_rates(rng),
        "gold_days": _generate_gold_rows(),
        "silver_rows": silver_rows,
        "staged_rows": _generate_staged_rows(rng, silver_rows),
        "zone_boxes": _boxes(rng),
    }
    for name, rows in datasets.items():
        pq.write_table(
            make_arrow_table(DATASETS[name], rows), dataset_path(output_dir, name)
        )
