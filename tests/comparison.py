"""Holding a query's result to its DuckDB statement."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.plans.statements import get_omitted_columns, build_query_sql
from cardsieve.sources.datasets import DATASETS, dataset_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view of each dataset in a folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in DATASETS:
        if Path(path := dataset_path(data_dir, name)).exists():
            connection.read_parquet(path).create_view(name)
    return connection


def _values(column: pa.ChunkedArray) -> list:
    """A column's values, with dates and times as numbers, which have no zone and no last year."""
    if pa.types.is_temporal(column.type):
        column = column.cast(f"int{column.type.bit_width}")
    return column.to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """The rows, ordered so that rounding noise cannot reorder them."""

    def order(row: tuple) -> tuple:
        exact = [value for value in row if not isinstance(value, float)]
        return repr(exact), [value for value in row if isinstance(value, float)]

    return sorted(zip(*map(_values, table.columns), strict=True), key=order)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _column_types(table: pa.Table) -> list[tuple]:
    """Column names and types, apart from time zones and the names of list elements."""
    return [
        (field.name, field.type if pa.types.is_decimal(field.type) else field.type.id)
        for field in table.schema
    ]


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> int:
    """Assert equal columns, types and rows in any order, and return the number of rows."""
    whole = result.toArrow()
    assert all(whole[column].null_count == 0 for column in get_omitted_columns(name))
    found = whole.drop_columns(get_omitted_columns(name))
    wanted = pa.table(connect_duckdb(data_dir).sql(build_query_sql(name)))
    assert _column_types(found) == _column_types(
        wanted
    ), f"{found.schema}\ninstead of\n{wanted.schema}"
    for row, expected in zip(_sorted_rows(found), _sorted_rows(wanted), strict=False):
        assert all(map(_values_match, row, expected)), f"{row} instead of {expected}"
    assert (
        found.num_rows == wanted.num_rows
    ), f"{found.num_rows} rows instead of {wanted.num_rows}"
    return found.num_rows
