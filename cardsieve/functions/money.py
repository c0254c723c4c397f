"""Exact decimal sums and rounding. Monetary amounts are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

from cardsieve.functions import ColumnOrName


def _sum_where(amount_col: str, where: Column | None) -> Column:
    filtered_amount = amount_col if where is None else when(where, col(amount_col))
    return coalesce(F.sum(filtered_amount), lit(0))


def exact_sum(amount_col: str = "amount", where: Column | None = None) -> Column:
    """Aggregate the amounts matching `where` into an exact sum, or 0 if there are none."""
    return _sum_where(amount_col, where).cast("decimal(38, 9)")


def rounded_sum(amount_col: str = "amount", where: Column | None = None) -> Column:
    """Aggregate like `exact_sum`, rounding only the final total half-up to cents."""
    return _sum_where(amount_col, where).cast("decimal(38, 2)")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half-up to two decimal places; return 0 if undefined.

    Decimal division ensures that ties such as 201/200 round up, which doubles cannot guarantee.
    """
    quotient = try_divide(numerator.cast("decimal(20, 0)"), denominator)
    return coalesce(F.round(quotient, 2).cast("double"), lit(0.0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(call_function("double", numerator), denominator)
