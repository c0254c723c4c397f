"""Schema validation and strict casting of raw string columns."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cardsieve import schemas as S
from cardsieve.operators.conformance import (
    check_schema,
    get_valid_rows,
    get_invalid_rows,
    strict_cast,
)
from tests.builders import NOON, make_df, collect_records

TARGET_SCHEMA = S.build_schema(
    name=S.STRING,
    count=S.BIGINT,
    amount=S.AMOUNT,
    lat=S.DOUBLE,
    day=S.DATE,
    moment=S.TIMESTAMP,
    optional={"count"},
)
VALID_ROW = {
    "name": "",
    "count": None,
    "amount": "-999999999.999999999",
    "lat": "1.5E+1",
    "day": "2024-02-29",
    "moment": "2025-06-29T12:00:00.000000Z",
}
INVALID_VALUES = {
    "name": [None],
    "count": ["", "+1", "1.0", "1\n", "1" * 19, "١"],
    "amount": [None, " 9.10", "1e2", ".5", "1.", "1" * 10, "0." + "1" * 10],
    "lat": ["NaN", "Infinity", "1e999", "1d", "0x1p1"],
    "day": ["2025-02-29", "0000-01-01", "2025-6-9"],
    "moment": [
        "2025-06-29T12:00:00",
        "2025-06-29T24:00:00Z",
        "2025-06-29T12:00:00.1234567Z",
    ],
}


def run_schema_check(spark, rows):
    return check_schema(
        make_df(spark, ", ".join(f"{name} string" for name in VALID_ROW), rows),
        TARGET_SCHEMA,
    )


def test_valid_rows_are_cast_to_target_schema(spark):
    (row,) = collect_records(get_valid_rows(run_schema_check(spark, [VALID_ROW, {}])))
    assert list(row.values()) == [
        "",
        None,
        Decimal(VALID_ROW["amount"]),
        15.0,
        date(2024, 2, 29),
        NOON,
    ]


def test_invalid_rows_are_flagged_and_keep_raw_values(spark):
    rows = [
        VALID_ROW | {name: value, "bad_columns": [name]}
        for name in INVALID_VALUES
        for value in INVALID_VALUES[name]
    ]
    assert (
        collect_records(get_invalid_rows(run_schema_check(spark, [VALID_ROW, *rows])))
        == rows
    )


def test_invalid_columns_are_listed_alphabetically(spark):
    (row,) = collect_records(run_schema_check(spark, [{}]).select("bad_columns"))
    assert row["bad_columns"] == ["amount", "day", "lat", "moment", "name"]


def test_strict_cast_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="binary"):
        strict_cast(col("name"), S.BINARY)
