"""Schema validation: ordered checks that split deliveries into valid payments and rejected rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from cardsieve.functions.choices import all_matches, first_match
from cardsieve.functions.ids import is_uuid
from cardsieve.operators.parsing import read_fields
from cardsieve.operators.shaping import pushdown_barrier
from cardsieve.rules import AMOUNT_LIMIT, CARD_PATTERN, CURRENCIES
from cardsieve.schemas import PAYMENT_COLUMNS

ERROR_COLUMNS = ("error_code", "error_type", "error_message")


@dataclass(frozen=True, eq=False)
class ValidationCheck:
    """A validation rule. `fails_when` is a condition on the columns that `read_fields` adds.

    A null condition passes, so a value check need not repeat the type check. `quotes` names a
    payment column whose rejected value is appended to the message. `error_type` is the stable
    label that dead-letter consumers group by.
    """

    error_code: str
    fails_when: Column
    message: str
    error_type: str = "AssertionError"
    quotes: str | None = None


def check_syntax() -> list[ValidationCheck]:
    """Check that the payload is UTF-8 text containing exactly one JSON object."""
    status = col("status")
    return [
        ValidationCheck(
            "bad_utf8",
            status == "bad_utf8",
            "payload is not UTF-8",
            "UnicodeDecodeError",
        ),
        ValidationCheck(
            "bad_json",
            status == "bad_json",
            "payload is not one JSON value",
            "JSONDecodeError",
        ),
        ValidationCheck(
            "not_object",
            status == "not_object",
            "payload is no JSON object",
            "AttributeError",
        ),
    ]


def check_tx_id() -> list[ValidationCheck]:
    """Check that `tx_id` is a valid UUID string."""
    return [
        ValidationCheck("tx_id_type", isnull("tx_id"), "tx_id must be a string"),
        ValidationCheck(
            "tx_id_format", ~is_uuid(col("tx_id")), "tx_id must be a UUID", "ValueError"
        ),
    ]


def check_card_id(pattern: str = CARD_PATTERN) -> list[ValidationCheck]:
    """Check that `card_id` is a string matching `pattern`."""
    is_wrong_type = col("card_id_type") != "string"
    is_malformed = isnull("card_id_type") | ~col("card_id").rlike(pattern)
    return [
        ValidationCheck(
            "card_id_type", is_wrong_type, "card_id must be a string", "TypeError"
        ),
        ValidationCheck(
            "card_id_format",
            is_malformed,
            "card_id is absent or malformed",
            quotes="card_id",
        ),
    ]


def check_amount(limit: int = AMOUNT_LIMIT) -> list[ValidationCheck]:
    """Check that `amount` is a number strictly between 0 and `limit`.

    It is compared as the nearest double, as producers' JSON libraries would read it. So `1e-400`
    is 0, and a number below the limit only in its seventeenth digit rounds up to the limit.
    """
    amount = col("amount")
    is_out_of_range = (amount <= 0) | (amount >= limit)
    return [
        ValidationCheck("amount_type", isnull(amount), "amount must be a number"),
        ValidationCheck(
            "amount_range", is_out_of_range, f"amount must be above 0 and below {limit}"
        ),
    ]


def check_merchant() -> list[ValidationCheck]:
    """Check that `merchant_id` is a string with at least one non-whitespace character."""
    is_blank = isnull("merchant_id") | ~col("merchant_id").rlike(r"\P{IsWhite_Space}")
    return [
        ValidationCheck(
            "merchant_blank", is_blank, "merchant_id must be a string that is not blank"
        )
    ]


def check_currency(codes: Sequence[str] = CURRENCIES) -> list[ValidationCheck]:
    """Check that `currency` exactly matches one of `codes`."""
    is_nested = col("currency_type").isin("array", "object")
    is_unknown = isnull("currency") | ~col("currency").isin(*codes)
    is_invalid_value = when(is_nested, False).otherwise(is_unknown)
    return [
        ValidationCheck(
            "currency_type", is_nested, "currency must be a single value", "TypeError"
        ),
        ValidationCheck(
            "currency_value",
            is_invalid_value,
            "currency is absent or not accepted",
            quotes="currency",
        ),
    ]


def check_coordinates() -> list[ValidationCheck]:
    """Check that `lat` and `lon` are numbers within the valid latitude and longitude ranges."""
    return [
        ValidationCheck("lat_type", isnull("lat"), "lat must be a number"),
        ValidationCheck("lon_type", isnull("lon"), "lon must be a number"),
        ValidationCheck("lat_range", F.abs("lat") > 90, "lat must lie from -90 to 90"),
        ValidationCheck(
            "lon_range", F.abs("lon") > 180, "lon must lie from -180 to 180"
        ),
    ]


def check_timestamp() -> list[ValidationCheck]:
    """Check that `timestamp` is in ISO-8601 format. Any past or future time is accepted."""
    is_wrong_type = col("timestamp_type") != "string"
    is_malformed = isnotnull("timestamp") & isnull("event_timestamp")
    return [
        ValidationCheck(
            "timestamp_missing",
            isnull("timestamp_type"),
            "timestamp is absent",
            "KeyError",
        ),
        ValidationCheck(
            "timestamp_type",
            is_wrong_type,
            "timestamp must be a string",
            "AttributeError",
        ),
        ValidationCheck(
            "timestamp_format",
            is_malformed,
            "timestamp must be an ISO-8601 time",
            "ValueError",
        ),
    ]


def standard_checks() -> list[ValidationCheck]:
    """Return the checks for the eight fields, in order. Each field fails at most one check."""
    return [
        *check_tx_id(),
        *check_card_id(),
        *check_amount(),
        *check_merchant(),
        *check_currency(),
        *check_coordinates(),
        *check_timestamp(),
    ]


def _build_error_columns(checks: Sequence[ValidationCheck]) -> dict[str, Column]:
    """Build the error columns for the check whose index is in `_failed`."""
    failed_index = col("_failed")
    value_suffix = first_match(
        (failed_index == index, concat(lit(': "'), check.quotes, lit('"')))
        for index, check in enumerate(checks)
        if check.quotes
    )
    message = get(lit([check.message for check in checks]), failed_index)
    return {
        "error_code": get(lit([check.error_code for check in checks]), failed_index),
        "error_type": get(lit([check.error_type for check in checks]), failed_index),
        "error_message": concat(message, coalesce(value_suffix, lit(""))),
    }


def validate_fields(
    parsed_df: DataFrame,
    passthrough_columns: Sequence[str],
    checks: Sequence[ValidationCheck] | None = None,
) -> DataFrame:
    """Validate the output of `read_fields`.

    Returns `passthrough_columns`, the typed payment columns and the error from the first failure.
    """
    ordered_checks = [
        *check_syntax(),
        *(standard_checks() if checks is None else checks),
    ]
    failed_index = first_match(
        (check.fails_when, index) for index, check in enumerate(ordered_checks)
    )
    validated_df = parsed_df.withColumns(
        {"_failed": failed_index, "amount": col("exact_amount")}
    )
    result_columns = (*PAYMENT_COLUMNS, "_failed")
    barrier_df = pushdown_barrier(
        validated_df.select(*passthrough_columns, *result_columns), *result_columns
    )
    return barrier_df.withColumns(_build_error_columns(ordered_checks)).drop("_failed")


def validate(
    messages: DataFrame, checks: Sequence[ValidationCheck] | None = None
) -> DataFrame:
    """Validate the bytes in `data` with the standard or given checks, in batch or streaming.

    Adds the typed payment columns and `ERROR_COLUMNS`, which are null exactly for valid rows.
    """
    return validate_fields(read_fields(messages), messages.columns, checks)


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of `validate`."""
    return validated_df.filter("error_code IS NULL").drop(*ERROR_COLUMNS)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows from the output of `validate`."""
    return validated_df.filter("error_code IS NOT NULL").drop(*PAYMENT_COLUMNS)


def validate_split(
    messages: DataFrame, checks: Sequence[ValidationCheck] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the valid and the rejected deliveries. Each delivery is in exactly one of them."""
    validated_df = validate(messages, checks)
    return filter_valid(validated_df), filter_rejected(validated_df)


def list_field_failures(
    messages: DataFrame, checks: Sequence[ValidationCheck] | None = None
) -> DataFrame:
    """Return one row per check that a well-formed payload fails, numbered from 1 in `position`."""
    checks = standard_checks() if checks is None else checks
    error_codes = all_matches((check.fails_when, check.error_code) for check in checks)
    return (
        read_fields(messages)
        .withColumn("codes", when(col("status") == "ok", error_codes))
        .select("delivery_id", posexplode_outer("codes").alias("index", "error_code"))
        .filter("error_code IS NOT NULL")
        .select("delivery_id", "error_code", (col("index") + 1).alias("position"))
    )
