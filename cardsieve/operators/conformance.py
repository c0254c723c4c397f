"""Validation of string columns against a table schema, which Parquet does not enforce on write."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, struct, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cardsieve.functions.choices import all_matches
from cardsieve.functions.times import parse_utc_timestamp
from cardsieve.operators.shaping import pushdown_barrier


def _cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type.simpleString()))


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, or return null if it is invalid or needs trimming or rounding."""
    match data_type:
        case StringType():
            return text
        case LongType():
            return _cast_if_matches(text, r"-?\d{1,18}", data_type)
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(?:\.\d{{1,{scale}}})?" if scale else ""
            return _cast_if_matches(
                text, rf"-?\d{{1,{max(precision - scale, 1)}}}{fraction}", data_type
            )
        case DoubleType():
            number = _cast_if_matches(
                text, r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?", data_type
            )
            return when(F.abs(number) < math.inf, number)
        case DateType():
            return _cast_if_matches(text, r"(?!0000)\d{4}-\d\d-\d\d", data_type)
        case TimestampType():
            return parse_utc_timestamp(text)
    raise TypeError(
        f"text cannot be checked against the type {data_type.simpleString()}"
    )


def check_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a `typed` struct of values cast to `schema`, and a sorted `bad_columns` array.

    A column is invalid if its value fails the strict cast, or if it is null but not nullable.
    """
    cast_columns = (
        strict_cast(df[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    violations = []
    for field in sorted(schema, key=lambda field: field.name):
        cast_is_null = isnull(f"typed.{field.name}")
        is_invalid = (
            cast_is_null & isnotnull(field.name) if field.nullable else cast_is_null
        )
        violations.append((is_invalid, field.name))
    typed_df = pushdown_barrier(df.withColumn("typed", struct(*cast_columns)), "typed")
    return typed_df.withColumn("bad_columns", all_matches(violations))


def get_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed `check_schema`, with typed values replacing the raw strings."""
    typed_columns = checked_df.schema["typed"].dataType.names
    extra_columns = checked_df.drop("typed", "bad_columns", *typed_columns).columns
    return checked_df.filter("size(bad_columns) = 0").select(*extra_columns, "typed.*")


def get_invalid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that failed `check_schema`, with their raw values and `bad_columns`."""
    return checked_df.filter("size(bad_columns) > 0").drop("typed")
