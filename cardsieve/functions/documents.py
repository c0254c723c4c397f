"""Strict parsing of JSON into Spark's variant type, and typed access to the result."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    isnotnull,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sha2,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cardsieve.functions.choices import first_match, let_binding

# Spark SQL type -> JSON scalar type. All other scalar types are numeric.
_SCALAR_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
# Group 1 matches a valid surrogate pair or escaped backslash; groups 2-3 match a lone surrogate.
_LONE_SURROGATE = (
    r"(\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}|\\\\)"
    r"|(\\)(u[dD][89a-fA-F]\p{XDigit}{2})"
)
# Length limits of Spark's JSON parser. String values have a much higher limit.
_LONGEST_NUMBER, _LONGEST_KEY = 1_000, 50_000
_VALID_NUMBER = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_VALID_STRING = r'\A"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"\z'
_STRING_OR_NUMBER = r'"(?:[^"\\]++|\\.)*+"?|[\d-][\d.eE+-]*+'


def _keep_lone_surrogates_escaped(text: Column) -> Column:
    """Double-escape lone surrogates. Spark decodes them as `?`, risking duplicate-key errors."""
    may_have_surrogate = text.contains("\\ud") | text.contains("\\uD")
    return when(
        may_have_surrogate, regexp_replace(text, _LONE_SURROGATE, "$1$2$2$3")
    ).otherwise(text)


def shorten_json_scalars(text: Column, preserved_keys: Iterable[str]) -> Column:
    """Shorten JSON scalars to fit the limits of `parse_json` without affecting validity.

    Oversized numbers are replaced with 0, and oversized keys and strings with their hash. The
    values of `preserved_keys` are left unchanged.
    """

    def shorten_token(token: Column) -> Column:
        size = octet_length(token)
        digest = concat(lit('"'), sha2(token, 256), lit('"'))
        return (
            when((size > _LONGEST_NUMBER) & token.rlike(_VALID_NUMBER), "0")
            .when((size > _LONGEST_KEY) & token.rlike(_VALID_STRING), digest)
            .otherwise(token)
        )

    def build_key_pattern(key: str) -> str:
        return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)

    preserved_key_pattern = (
        rf'"(?:{"|".join(map(build_key_pattern, preserved_keys))})"\s*+:\s*+'
    )
    token_pattern = (
        rf'(?s)(?:{preserved_key_pattern})?(?:{_STRING_OR_NUMBER})|[^"\d-]++'
    )
    tokens = transform(regexp_extract_all(text, lit(token_pattern), 0), shorten_token)
    return when(octet_length(text) > _LONGEST_NUMBER, array_join(tokens, "")).otherwise(
        text
    )


def parse_json(text: Column) -> Column:
    """Parse `text` as exactly one RFC 8259 value; return null if invalid or a key is duplicated.

    Spark's parser is strict, except that it ignores trailing content. To detect that, the text is
    wrapped in an array and followed by its own hash as a sentinel. The sentinel is the second
    element only if the text is exactly one value.

    An escaped lone surrogate is not a valid character, so it is kept as its six-character escape
    sequence. Values nested 1,000 or more levels deep return null.
    """

    def parse_with_sentinel(escaped_text: Column) -> Column:
        sentinel = xxhash64(escaped_text)
        wrapped = concat(
            lit("["), escaped_text, lit(","), sentinel.cast("string"), lit("]")
        )

        def extract_value(pair: Column) -> Column:
            sentinel_matches = try_variant_get(pair, "$[1]", "bigint") == sentinel
            return when(sentinel_matches, try_variant_get(pair, "$[0]", "variant"))

        return let_binding(try_parse_json(wrapped), extract_value)

    return let_binding(
        let_binding(text, _keep_lone_surrogates_escaped), parse_with_sentinel
    )


def members(value: Column) -> Column:
    """Return a JSON object's top-level entries as a map, or null for any other value."""
    return value.try_cast("map<string, variant>")


def json_type(value: Column) -> Column:
    """Return `string`, `number`, `boolean`, `null`, `array` or `object`; SQL null if missing.

    Objects and arrays are checked first because inferring their full schema is slow and can fail.
    """

    def get_scalar_type(sql_type: Column) -> Column:
        branches = (
            (sql_type == sql_name, json_name)
            for sql_name, json_name in _SCALAR_TYPES.items()
        )
        return first_match(branches, "number")

    return (
        when(isnotnull(members(value)), "object")
        .when(isnotnull(value.try_cast("array<variant>")), "array")
        .when(isnotnull(value), let_binding(schema_of_variant(value), get_scalar_type))
    )


def string_value(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other value."""
    return when(json_type(value) == "string", value.cast("string"))
