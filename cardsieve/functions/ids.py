"""Transaction id validation and normalisation, and deterministic UUIDs."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    replace,
    xxhash64,
)

from cardsieve.functions import ColumnOrName

_USUAL_UUID = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def _remove_substrings(text: Column, *substrings: str) -> Column:
    return reduce(lambda acc, substring: replace(acc, lit(substring)), substrings, text)


def is_uuid(text: Column) -> Column:
    """Check whether text is a UUID of any version; hyphens, braces and URN prefix are optional."""
    hex_digits = _remove_substrings(
        btrim(_remove_substrings(text, "urn:", "uuid:"), lit("{}")), "-"
    )
    return text.rlike(_USUAL_UUID) | hex_digits.rlike(r"\A\p{XDigit}{32}\z")


def canonical_tx_id(text: ColumnOrName) -> Column:
    """Normalise a transaction id: lowercase it and strip any URN prefix, braces and hyphens."""
    return _remove_substrings(lower(text), "urn:", "uuid:", "{", "}", "-")


def deterministic_uuid(*cols: ColumnOrName) -> Column:
    """Build a UUID in version 4 format from a hash of `cols`.

    Unlike `uuid()`, the result is stable across task retries and batch reruns.
    """
    high, low = (lpad(F.hex(xxhash64(lit(seed), *cols)), 16, "0") for seed in (1, 2))
    groups = (
        F.substring(high, 1, 8),
        F.substring(high, 9, 4),
        concat(lit("4"), F.substring(high, 14, 3)),
        concat(lit("8"), F.substring(low, 2, 3)),
        F.substring(low, 5, 12),
    )
    return lower(concat_ws("-", *groups))
