"""Date and time functions. Timestamp strings and dates use UTC in any session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3_600, 86_400

# Spark's parsers accept extra spaces, missing fields and trailing text. These patterns are strict.
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]\z"
ISO_TIMESTAMP_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9] (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
US_TIMESTAMP_PATTERN = (
    rf"\A[0-9][0-9]?/[0-9][0-9]?/{_YEAR_PATTERN} (?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"
)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def leading_date(text: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of a string, returning null if invalid."""
    return parse_date(F.substring(text, 1, 10))


def parse_utc(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss timestamp, returning null if invalid."""
    seconds = (text.try_cast("timestamp_ntz") - _epoch()).cast("bigint")
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), F.timestamp_seconds(seconds))


def parse_month_first(text: Column) -> Column:
    """Parse an M/d/yyyy H:mm timestamp with optional leading zeros, returning null if invalid."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("M/d/yyyy H:mmX"))
    return F.when(text.rlike(US_TIMESTAMP_PATTERN), parsed)


def format_utc(time: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return (_epoch() + F.unix_seconds(time).cast("interval second")).cast("string")


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def add_seconds(time: Column, seconds: int) -> Column:
    """Add the given number of seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * 1_000_000)


def time_bucket_index(time: Column, seconds: int) -> Column:
    """Return the timestamp's bucket index, counting buckets of `seconds` from the epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def floor_time(time: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its bucket of length `seconds`."""
    return F.timestamp_seconds(time_bucket_index(time, seconds) * seconds)


def utc_day(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def utc_week(time: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return week_start(utc_day(time))


def utc_month(time: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(time), "month")
