"""Helpers for building CASE WHEN expressions and reusing subexpressions across branches."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, lit, transform, when


def first_match(
    branches: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the result of the first `(condition, result)` pair whose condition is true."""
    case_expr = None
    for condition, result in branches:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def all_matches(branches: Iterable[tuple[Column, str]]) -> Column:
    """Return an array of the labels of all matching `(condition, label)` pairs, in input order."""
    labels = (when(condition, label).otherwise("") for condition, label in branches)
    return array_remove(array(*labels), "")


def let_binding(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating an expensive `value` once however often it is referenced.

    Spark's own subexpression elimination does not apply inside conditional branches.
    """
    return transform(array(value), body)[0]
