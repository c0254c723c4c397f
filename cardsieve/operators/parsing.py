"""Strict decoding and parsing of the bytes in `data`. Malformed input never raises an error."""

from collections.abc import Callable
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    split,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from cardsieve.functions.choices import let_binding
from cardsieve.functions.documents import (
    shorten_json_scalars,
    json_type,
    members,
    parse_json,
)
from cardsieve.functions.times import parse_timestamp
from cardsieve.operators.shaping import pushdown_barrier, alias_columns
from cardsieve.schemas import AMOUNT, PAYLOAD, STRING

JSON_TYPES = {
    field.name: "string" if field.dataType == STRING else "number" for field in PAYLOAD
}
_AMOUNT_POSITION = PAYLOAD.names.index("amount")

# Fast path: nearly all producers write the eight fields in order, in plain ASCII, without exponents
# and with at most one extra boolean flag. Such payloads are always valid JSON, and a single regex
# match extracts their values several times faster than a parser. All other payloads fall back to
# the JSON parser. Both paths give the same results.
_FAST_PATH_VALUE_PATTERNS = {
    "string": f'"([{ascii_letters}{digits} _.:+-]*+)"',
    "number": r"(-?(?!0\d)\d{1,9}+(?:\.\d{1,20}+)?+)",
}
_FAST_PATH_FIELDS_PATTERN = ", ?".join(
    f'"{name}": ?{_FAST_PATH_VALUE_PATTERNS[kind]}' for name, kind in JSON_TYPES.items()
)
_EXTRA_FLAG_PATTERN = (
    rf', ?"(?!(?:{"|".join(JSON_TYPES)})")\w{{1,99}}": ?(?:true|false)'
)


def payload_text() -> Column:
    """Cast the bytes in `data` to a string without validating the encoding."""
    return col("data").cast("string")


def _has_only_fast_path_fields(text: Column) -> Column:
    return text.rlike(rf"\A\{{{_FAST_PATH_FIELDS_PATTERN}\}}\z")


def _extract_fast_path_values(text: Column) -> Column:
    """Extract the eight values of a fast-path payload, or eight empty strings if it is not one."""
    pattern = (
        rf"(?s)\A(?:\{{{_FAST_PATH_FIELDS_PATTERN}(?:{_EXTRA_FLAG_PATTERN})?\}}|.*)\z"
    )
    replacement = '"'.join(f"${index + 1}" for index in range(len(JSON_TYPES)))
    return split(regexp_replace(text, pattern, replacement), '"')


def _parse_json_object(
    text: Column, **extractors: Callable[[Column], Column]
) -> Column:
    """Return a struct of the parse `status` and each extractor applied to the top-level members."""

    def build_result(document: Column, entries: Column) -> Column:
        status = (
            when(~is_valid_utf8(text), "bad_utf8")
            .when(isnull(document), "bad_json")
            .when(isnull(entries), "not_object")
            .otherwise("ok")
        )
        return struct(
            *alias_columns(
                status=status,
                **{key: extract(entries) for key, extract in extractors.items()},
            )
        )

    return let_binding(
        parse_json(shorten_json_scalars(text, JSON_TYPES)),
        lambda document: let_binding(
            members(document), lambda entries: build_result(document, entries)
        ),
    )


def parse_payload(messages: DataFrame) -> DataFrame:
    """Add each payload's `status` and, if that is `ok`, the `types` of its top-level members.

    The status is `bad_utf8`, `bad_json`, `not_object` or `ok`, whichever applies first. The types
    are `(key, value)` pairs, because a constant map would prevent Spark from reusing a shuffle.
    """

    def extract_types(entries: Column) -> Column:
        return map_entries(transform_values(entries, lambda _, value: json_type(value)))

    text = payload_text()
    fast_path_types = map_from_arrays(
        lit(list(JSON_TYPES)), lit(list(JSON_TYPES.values()))
    )
    fast_path_result = struct(
        *alias_columns(status=lit("ok"), types=map_entries(fast_path_types))
    )
    parse_result = when(_has_only_fast_path_fields(text), fast_path_result).otherwise(
        _parse_json_object(text, types=extract_types)
    )
    parsed_df = pushdown_barrier(
        messages.withColumn("_outline", parse_result), "_outline"
    )
    flattened_df = parsed_df.select(*messages.columns, "_outline.*")
    return flattened_df.withColumn("types", when(col("status") == "ok", col("types")))


def _extract_field_texts(text: Column) -> Column:
    """Return a struct of the parse `status` and the eight field values as strings in `texts`.

    The JSON parser fallback also populates `types`, and reparses `amount` as a decimal when the
    variant holds it as a double. Extreme magnitudes are skipped because they are very slow to round.
    """

    def extract_values(entries: Column) -> Column:
        return transform(lit(PAYLOAD.names), lambda key: try_element_at(entries, key))

    def parse_exact_amount(entries: Column) -> Column:
        amount = try_element_at(entries, lit("amount"))
        in_range = amount.try_cast("double").between(1e-12, 1e9)
        decimal_amount = from_json(
            shorten_json_scalars(text, JSON_TYPES), f"amount {AMOUNT.simpleString()}"
        ).amount
        return when(
            in_range, when(schema_of_variant(amount) == "DOUBLE", decimal_amount)
        )

    fallback_result = _parse_json_object(
        text,
        texts=lambda entries: extract_values(entries).cast("array<string>"),
        types=lambda entries: transform(extract_values(entries), json_type),
        amount=parse_exact_amount,
    )

    def select_result(texts: Column) -> Column:
        fast_path_fields = alias_columns(
            status=lit("ok"), texts=texts, types=lit(None), amount=lit(None)
        )
        return when(texts[_AMOUNT_POSITION] != "", struct(*fast_path_fields)).otherwise(
            fallback_result
        )

    return let_binding(_extract_fast_path_values(text), select_result)


def read_fields(messages: DataFrame) -> DataFrame:
    """Add the `status` and the payload's fields, each null unless it has the expected JSON type.

    `<field>_type` holds each field's JSON type, or null if it is absent. Numbers are doubles so
    that any magnitude can be validated. `exact_amount` is the amount as written, rounded half-up to
    nine decimal places, and `event_timestamp` is the parsed `timestamp`.
    """
    was_parsed = isnotnull("_read.types")
    fields = {"status": col("_read.status")}
    for index, (name, expected_type) in enumerate(JSON_TYPES.items()):
        actual_type = when(was_parsed, get("_read.types", index)).otherwise(
            expected_type
        )
        text = when(actual_type == expected_type, get("_read.texts", index))
        fields[name] = text if expected_type == "string" else text.try_cast("double")
        fields[f"{name}_type"] = actual_type
        if index == _AMOUNT_POSITION:
            fields["exact_amount"] = coalesce("_read.amount", text.try_cast(AMOUNT))
    parsed_df = messages.withColumn(
        "_read", _extract_field_texts(payload_text())
    ).withColumns(fields)
    return parsed_df.drop("_read").withColumn(
        "event_timestamp", parse_timestamp(col("timestamp"))
    )
