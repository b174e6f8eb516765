"""Parsing and formatting of source date strings.

Timestamps are `timestamp_ntz` values in UTC. These helpers avoid the implicit conversion to a
time-zone-aware timestamp in `date_format` and `timestampdiff`, so results are independent of the
session time zone.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    substring_index,
    translate,
    when,
)

from tenderlake.arguments import to_naive_utc

UNKNOWN_MONTH = "unknown"

_CENTURY_BOUNDS = ("2000", "2100")

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET_PATTERN = "[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"


def day_of(text: Column) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, or return null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}"), substring(text, 1, 10).try_cast("date")
    )


def extract_year_month(text: Column) -> Column:
    """Extract yyyy-MM from a date string, or return 'unknown' if the date is invalid."""
    return when(day_of(text).isNotNull(), substring(text, 1, 7)).otherwise(
        UNKNOWN_MONTH
    )


def day_bucket(text: Column) -> Column:
    """Map a string to one of a bounded set of day buckets for data skipping.

    The bucket is the first ten characters if they look like a date in this century, or the nearest
    century bound if the string sorts outside it. Other strings map to '', which matches any range.
    Min/max statistics are not enough: a single 31/12/2025 or mistyped year widens the range until
    nothing can be skipped.
    """
    lower, upper = _CENTURY_BOUNDS
    day = regexp_extract(text, r"\A20[0-9][0-9]-[01][0-9]-[0-3][0-9]", 0)
    return when(text < lower, lower).when(text >= upper, upper).otherwise(day)


def may_overlap_range(day_buckets: Iterable[str], start: str, end: str) -> bool:
    """Return whether a string with one of these `day_bucket` values could sort in [start, end]."""
    lower, upper = (
        min(max(bound[:10], _CENTURY_BOUNDS[0]), _CENTURY_BOUNDS[1])
        for bound in (start, end)
    )
    return any(not bucket or lower <= bucket <= upper for bucket in day_buckets)


def parse_timestamp_seconds(text: Column) -> Column:
    """Parse the first 19 characters as a timestamp, or return null if invalid."""
    matches_format = text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}")
    return when(matches_format, substring(text, 1, 19).try_cast("timestamp_ntz"))


def instant_of(text: Column) -> Column:
    """Parse the full string as a UTC timestamp. Time, fractional seconds and zone are optional."""
    matches_format = text.rlike(
        rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?(?:Z|{_UTC_OFFSET_PATTERN})?)?\z"
    )
    local_time = regexp_replace(text, f"(?:Z|{_UTC_OFFSET_PATTERN})$", "").try_cast(
        "timestamp_ntz"
    )
    offset = coalesce(regexp_substr(text, lit(f"{_UTC_OFFSET_PATTERN}$")), lit("00:00"))
    return when(matches_format, local_time - offset.cast("interval hour to minute"))


def parse_compact_date_column(text: Column) -> Column:
    """Parse a yyyyMMdd string as a date, or return null if invalid."""
    iso_date = regexp_replace(text, "(....)(..)(..)", "$1-$2-$3")
    return when(text.rlike(r"\A[0-9]{8}\z"), day_of(iso_date))


def format_compact_date(day: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return translate(day.cast("string"), "-", "")


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss, truncating fractional seconds."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), " ", "T")


def add_days(timestamp: Column, days: Column | int) -> Column:
    """Add the given number of 24-hour days to a timestamp."""
    return timestamp + make_dt_interval(lit(days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a UTC `timestamp_ntz` literal."""
    return lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")
