"""Test data builders. All cards, merchants and payments are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NOON = datetime(2025, 6, 29, 12, tzinfo=UTC)
TX_ID = "7c9e6679-7425-40de-944b-e07fc1f90ae7"
CARD = "CARD-TEST0001"
OTHER_CARD = "CARD-TEST0002"
ABSENT = object()

PAYMENT = {
    "tx_id": TX_ID,
    "card_id": CARD,
    "amount": 120.5,
    "currency": "CAD",
    "merchant_id": "SHOP-1",
    "lat": 49.25,
    "lon": -123.1,
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp at an offset of `seconds` from noon."""
    return NOON + timedelta(seconds=seconds)


def make_payload(**overrides: object) -> bytes:
    """Build a JSON payload from valid defaults and overrides, omitting fields set to `ABSENT`."""
    fields = PAYMENT | {"timestamp": "2025-06-29T12:00:00Z"} | overrides
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    ).encode()


def message(number: int, seconds: float = 0, **overrides: object) -> dict:
    """Build a valid message that is published and received at `seconds` from noon."""
    timestamps = {
        "publish_time": timestamp_at(seconds),
        "received_at": timestamp_at(seconds),
    }
    return {
        "delivery_id": number,
        "message_id": f"m{number}",
        "data": make_payload(),
        **timestamps,
    } | overrides


def make_transaction(number: int, seconds: float = 0, **overrides: object) -> dict:
    """Build a valid transaction with event and publish times at `seconds` from noon."""
    timestamps = {
        "event_timestamp": timestamp_at(seconds),
        "publish_time": timestamp_at(seconds),
    }
    row = PAYMENT | {"message_id": f"m{number}", **timestamps} | overrides
    return row | {"amount": Decimal(str(row["amount"]))}


def make_silver_row(number: int, seconds: float = 0, **overrides: object) -> dict:
    """Build a Silver row for an unflagged payment that is the only one in its window."""
    defaults = {"risk_zone": "STANDARD", "risk_score": 10, "window_tx_count": 1}
    timestamps = {
        "window_start": timestamp_at(seconds // 60 * 60),
        "ingestion_timestamp": timestamp_at(seconds + 300),
    }
    return make_transaction(number, seconds, **(defaults | timestamps | overrides))


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. Keys outside the schema are ignored, and missing keys become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from dicts, using a StructType or DDL schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(struct_type, rows), struct_type)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    table = df.toArrow()
    utc_fields = (
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    )
    return table.cast(pa.schema(utc_fields)).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (
        tuple(row.values())
        for row in collect_records(df.select(*columns or df.columns))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
