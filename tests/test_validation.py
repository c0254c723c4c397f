"""Tests for payload schema validation. All malformed payloads are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from cardsieve.operators.validation import (
    ValidationCheck,
    check_currency,
    list_field_failures,
    standard_checks,
    validate,
    validate_split,
)
from cardsieve.rules import CURRENCIES
from cardsieve.schemas import MESSAGE
from tests.builders import (
    ABSENT,
    CARD,
    NOON,
    TX_ID,
    make_df,
    message,
    make_payload,
    get_physical_plan,
    collect_records,
    values,
)
from tests.payload_model import first_error_code


def make_payload_with_literal(field: str, literal: str) -> bytes:
    """Build a payload with `literal` inserted verbatim as the JSON value of `field`."""
    return make_payload(**{field: "?"}).replace(b'"?"', literal.encode())


def make_payload_variants(field: str, *field_values: object) -> list[bytes]:
    return [make_payload(**{field: value}) for value in field_values]


VALID_PAYLOADS = [
    *make_payload_variants("currency", *CURRENCIES),
    *make_payload_variants(
        "tx_id",
        TX_ID.upper(),
        TX_ID.replace("-", ""),
        f"{{{TX_ID}}}",
        f"urn:uuid:{TX_ID}",
    ),
    *make_payload_variants("tx_id", TX_ID.replace("-40de", "-10de")),
    *make_payload_variants("amount", 0.01, 999999.99, 7),
    *make_payload_variants("merchant_id", " x ", 'a"b\n', "é" * 3000, "]"),
    *make_payload_variants(
        "timestamp", "0001-01-01", "9999-12-31T23:59:59Z", "2024-02-29 10:00-18:00"
    ),
    *make_payload_variants("memo", None, True, {"amount": "x", "a": [1, {"a": 2}]}),
    *make_payload_variants("memo", {"\ud800": 1, "?": 2}, ["\udc00\ud800"], "\\ud800"),
    make_payload(**{"\ud800": 1, "\ud801": 2, "?": 3}),
    make_payload(lat=90, lon=180),
    make_payload(lat=-90, lon=-180),
    b" \r\n\t" + make_payload() + b"\n",
    make_payload().replace(b"card_id", b"card\\u005fid"),
]
INVALID_PAYLOADS_BY_ERROR = {
    ("bad_utf8", "UnicodeDecodeError"): [
        b"\xff",
        make_payload().replace(b"SHOP", b"\xed\xa0\x80"),
    ],
    ("bad_json", "JSONDecodeError"): [
        *(
            b"",
            b" ",
            b"\xef\xbb\xbf" + make_payload(),
            make_payload()[:-1],
            make_payload().replace(b'"', b"'"),
        ),
        *(
            make_payload() + suffix
            for suffix in (b"x", b"]", b"}", b",", b",1", b",1]", b"{}", b"\x00")
        ),
        *(
            make_payload_with_literal("amount", text)
            for text in ("NaN", "Infinity", "01", "1.", ".5", "+1", "-")
        ),
        *(
            make_payload_with_literal("memo", text)
            for text in ("1,", '"\t"', '{"a":1,"\\u0061":2}', '1,"lat":1')
        ),
        make_payload()[:-1] + b',"lat":true}',
    ],
    ("not_object", "AttributeError"): [b"[1]", b"null", b"7", b'"{}"', b"true"],
    ("tx_id_type", "AssertionError"): [
        b"{}",
        *make_payload_variants("tx_id", None, ABSENT, int("1" * 32), [TX_ID]),
    ],
    ("tx_id_format", "ValueError"): make_payload_variants(
        "tx_id", "pending", "", TX_ID[1:], TX_ID + "\n"
    ),
    ("card_id_type", "TypeError"): make_payload_variants(
        "card_id", None, 12345678, {"id": CARD}
    ),
    ("card_id_format", "AssertionError"): make_payload_variants(
        "card_id",
        ABSENT,
        "",
        CARD.lower(),
        CARD[:-1],
        CARD + "\n",
        CARD.replace("-", "_"),
    ),
    ("amount_type", "AssertionError"): make_payload_variants(
        "amount", "150", True, None, ABSENT, [1]
    ),
    ("amount_range", "AssertionError"): [
        *make_payload_variants("amount", 0, -50, 1_000_000, 10**40),
        make_payload_with_literal("amount", "1e999999999"),
    ],
    ("merchant_blank", "AssertionError"): make_payload_variants(
        "merchant_id", None, 5, "", "   ", "\u00a0\u2003"
    ),
    ("currency_type", "TypeError"): make_payload_variants("currency", ["CAD"], {}),
    ("currency_value", "AssertionError"): make_payload_variants(
        "currency", "JPY", "cad", "", None, ABSENT, 124
    ),
    ("lat_type", "AssertionError"): make_payload_variants("lat", "1", False, None),
    ("lon_type", "AssertionError"): [
        make_payload(lon=ABSENT),
        make_payload(lat=91, lon=None),
    ],
    ("lat_range", "AssertionError"): make_payload_variants("lat", 91, -90.000001),
    ("lon_range", "AssertionError"): make_payload_variants("lon", -200, 180.000001),
    ("timestamp_missing", "KeyError"): make_payload_variants("timestamp", ABSENT),
    ("timestamp_type", "AttributeError"): make_payload_variants(
        "timestamp", None, 1750000000
    ),
    ("timestamp_format", "ValueError"): [
        *make_payload_variants(
            "timestamp",
            "29 June",
            "2025",
            "2025-6-9",
            "12:00:00",
            "2025-02-29",
            "0000-01-01",
        ),
        *make_payload_variants(
            "timestamp", "2025-06-29Z", "2025-06-29T24:00", "2025-06-29T12:00:60"
        ),
        *make_payload_variants(
            "timestamp", "2025-06-29T12:00+18:01", "2025-06-29T12", " 2025-06-29"
        ),
    ],
}
VALIDATION_CASES = [(data, (None, None)) for data in VALID_PAYLOADS]
VALIDATION_CASES += [
    (data, error)
    for error, payloads in INVALID_PAYLOADS_BY_ERROR.items()
    for data in payloads
]
PARSING_CASES = [
    (make_payload_with_literal("amount", "7.5e1"), "amount", Decimal(75)),
    (
        make_payload_with_literal("amount", "0.0000000005"),
        "amount",
        Decimal("0.000000001"),
    ),
    (
        make_payload_with_literal("amount", "9.999991234567894999e5"),
        "amount",
        Decimal("999999.123456789"),
    ),
    (
        make_payload_with_literal("lat", "-19.437677358765313"),
        "lat",
        -19.437677358765313,
    ),
    (make_payload_with_literal("merchant_id", '" \\u00e9\\n"'), "merchant_id", " é\n"),
    (
        make_payload(merchant_id="a\ud800b\U0001f6d2"),
        "merchant_id",
        "a\\ud800b\U0001f6d2",
    ),
    (make_payload_with_literal("amount", "999999.9999999999"), "error_code", None),
    (
        make_payload_with_literal("amount", "999999.99999999999"),
        "error_code",
        "amount_range",
    ),
    (make_payload_with_literal("amount", "1e-400"), "error_code", "amount_range"),
    (
        make_payload(timestamp="2025-06-29"),
        "event_timestamp",
        datetime(2025, 6, 29, tzinfo=UTC),
    ),
    (make_payload(timestamp="2025-06-29 12:00"), "event_timestamp", NOON),
    (make_payload(timestamp="2025-06-29T17:30+05:30"), "event_timestamp", NOON),
    (make_payload(timestamp="2025-06-29T12:00:00.000000999"), "event_timestamp", NOON),
]


def make_messages_df(spark, payloads):
    return make_df(
        spark, MESSAGE, (message(n, data=data) for n, data in enumerate(payloads))
    )


def judge(spark, payloads, checks=None) -> dict[bytes, dict]:
    validated_df = validate(make_messages_df(spark, payloads).select("data"), checks)
    return {row.pop("data"): row for row in collect_records(validated_df)}


@pytest.fixture(scope="module")
def judged(spark):
    return judge(spark, [case[0] for case in VALIDATION_CASES + PARSING_CASES])


@pytest.mark.parametrize(
    "data, verdict", VALIDATION_CASES, ids=range(len(VALIDATION_CASES))
)
def test_reports_first_failed_check(judged, data, verdict):
    row = judged[data]
    assert (row["error_code"], row["error_type"]) == verdict
    assert bool(row["error_message"]) == bool(row["error_code"])


@pytest.mark.parametrize(
    "data, column, value", PARSING_CASES, ids=range(len(PARSING_CASES))
)
def test_parses_values_exactly(judged, data, column, value):
    assert judged[data][column] == value


def test_error_message_quotes_invalid_card_id_or_currency(judged):
    assert '"JPY"' in judged[make_payload(currency="JPY")]["error_message"]
    assert (
        f'"{CARD.lower()}"'
        in judged[make_payload(card_id=CARD.lower())]["error_message"]
    )


def test_oversized_extra_fields_do_not_affect_validation(spark):
    long_key, long_number = "k" * 60_000, "1" * 1_200
    expected_codes = {
        make_payload_with_literal("memo", f"[-{long_number}.5e3]"): None,
        make_payload(**{long_key: 1, f"{long_key}2": 2}): None,
        make_payload(memo="x" * 21_000_000, merchant_id=long_key): None,
        make_payload_with_literal("memo", f"0{long_number}"): "bad_json",
        make_payload_with_literal("memo", f'"{long_key}\\x"'): "bad_json",
        make_payload_with_literal(
            "memo", f'{{"{long_key}": 1, "{long_key}": 2}}'
        ): "bad_json",
    }
    results = judge(spark, expected_codes)
    assert [results[data]["error_code"] for data in expected_codes] == [
        *expected_codes.values()
    ]
    assert long_key in {row["merchant_id"] for row in results.values()}


def test_rejects_excessive_nesting_and_overlong_numbers_in_schema_fields(spark):
    nested = [
        make_payload_with_literal("memo", "[" * depth + "]" * depth)
        for depth in (998, 999)
    ]
    amounts = [
        make_payload_with_literal("amount", "1." + "0" * digits)
        for digits in (990, 1_010)
    ]
    results = judge(spark, nested + amounts)
    assert [results[data]["error_code"] for data in nested + amounts] == [
        None,
        "bad_json",
    ] * 2


ESCAPE_FRAGMENTS = [b"\\ud800", b"\\uDC00", b"\\u0041", b"\\\\", b"\\u12", b"ud800"]


def generate_mutated_payloads(count: int) -> list[bytes]:
    rng, payloads = Random(1), []
    for _ in range(count):
        data = bytearray(rng.choice([make_payload(), make_payload(tap=True)]))
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(data) + 1)
            patch = rng.choices(
                b'0123456789"\\{}[],:.-+eETZ \n\xc3\xa9', k=rng.randint(0, 2)
            )
            if rng.random() < 0.15:
                patch = b"".join(rng.choices(ESCAPE_FRAGMENTS, k=rng.randint(1, 3)))
            data[start : start + rng.randint(0, 2)] = patch
        payloads.append(bytes(data))
    return payloads


def test_mutated_payloads_match_reference_parser_regardless_of_leading_whitespace(
    spark,
):
    payloads = generate_mutated_payloads(6_000)
    results = judge(spark, payloads + [b" " + data for data in payloads])
    for data in payloads:
        assert results[data]["error_code"] == first_error_code(data), data
        assert results[data] == results[b" " + data], data


def test_routes_each_delivery_to_exactly_one_output(spark):
    payloads = [make_payload(), b"?", make_payload(), make_payload(lat=99)]
    valid_df, rejected_df = validate_split(make_messages_df(spark, payloads))
    assert values(valid_df, "delivery_id") == [(0,), (2,)]
    assert values(rejected_df, "delivery_id", "error_code") == [
        (1, "bad_json"),
        (3, "lat_range"),
    ]


def test_filtering_valid_rows_does_not_reparse_json(spark, sample_dir):
    valid_df, _ = validate_split(
        spark.read.parquet(f"{sample_dir}/bus_messages.parquet")
    )
    assert get_physical_plan(valid_df.filter("amount > 5")).count("parseJson") == 1


def test_all_failed_checks_are_listed_in_order(spark):
    data = make_payload(card_id=None, currency=[], lat=91, lon="x", timestamp=ABSENT)
    expected_codes = [
        "card_id_type",
        "currency_type",
        "lon_type",
        "lat_range",
        "timestamp_missing",
    ]
    failures_df = list_field_failures(
        make_messages_df(spark, [data, make_payload(), b"["])
    )
    assert values(failures_df, "position", "error_code") == list(
        enumerate(expected_codes, 1)
    )


def test_checks_can_be_added_or_replaced(spark):
    large_payment = make_payload(amount=5000)
    jpy_payment = make_payload(currency="JPY")
    checks = [
        *standard_checks(),
        ValidationCheck("too_large", col("amount") > 1000, "needs approval"),
    ]
    assert (
        judge(spark, [large_payment], checks)[large_payment]["error_code"]
        == "too_large"
    )
    assert (
        judge(spark, [jpy_payment], check_currency(["JPY"]))[jpy_payment]["error_code"]
        is None
    )
