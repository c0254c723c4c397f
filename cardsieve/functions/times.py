"""Timestamps, UTC dates and epoch-aligned intervals, all independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    pmod,
    substr,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from cardsieve.functions import ColumnOrName

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Spark JSON reader and writer options that preserve microsecond precision and use UTC.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_ANY_ISO_TIME = (
    rf"\A{_DATE}(?:[T ]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d{{1,9}})?)?{_OFFSET}?)?\z"
)
_UTC_ISO_TIME = rf"\A{_DATE}T{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?Z\z"


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC on the given date as a Python datetime."""
    return datetime.combine(day, time.min, UTC)


def epoch_day(day: date) -> int:
    """Convert a Python date to days since the epoch."""
    return (day - EPOCH.date()).days


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(epoch_micros(dt)))


def interval_index(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index, from the epoch, of the `seconds`-long interval containing a timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def interval_start(index: Column, seconds: int) -> Column:
    """Return the start timestamp of the interval with the given index."""
    return timestamp_seconds(index.cast("bigint") * seconds)


def floor_time(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    return interval_start(interval_index(timestamp, seconds), seconds)


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(interval_index(timestamp, HOUR), 24).cast("int")


def parse_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp, or null. Time, seconds and offset are optional.

    Spark's cast is both too lenient (`2025`, `2025-6-9`) and too strict (`12:00Z`), and defaults
    to the session time zone. So the format is validated and optional parts are filled in first.
    """
    suffix = substr(text, lit(17))
    default_seconds = when(suffix.startswith(":"), "").otherwise(":00")
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    default_offset = when(has_offset, "").otherwise("Z")
    with_time = concat(substring(text, 1, 16), default_seconds, suffix, default_offset)
    normalised = when(octet_length(text) > 10, with_time).otherwise(
        concat(text, lit("T00:00:00Z"))
    )
    return when(text.rlike(_ANY_ISO_TIME), normalised.try_cast("timestamp"))


def parse_utc_timestamp(text: Column) -> Column:
    """Like `parse_timestamp`, but accept only full UTC timestamps up to microsecond precision."""
    return when(text.rlike(_UTC_ISO_TIME), text.try_cast("timestamp"))
