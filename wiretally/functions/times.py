"""Column expressions for wall-clock timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_*`` functions first convert these values to the
session time zone, which shifts timestamps that fall in a daylight saving gap. These expressions use
interval arithmetic instead, so their results are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wiretally.functions.numbers import int_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)

# Matches month/day/year hour:minute:second when not followed by another digit.
_MONTH_FIRST_TIME_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-5]?[0-9](?![0-9])"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the number of full ``width`` buckets from the start of year 1 to ``timestamp``."""
    return int_div(timestamp - timestamp_ntz_literal(datetime.min), F.lit(width))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket; the inverse of :func:`time_bucket_index`."""
    return timestamp_ntz_literal(datetime.min) + F.lit(width) * bucket_index


def floor_time(timestamp: Column, width: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its bucket, such as the minute or hour."""
    return time_bucket_start(time_bucket_index(timestamp, width), width)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, which may be fractional or negative."""
    return (end - start).cast("decimal(20, 6)")


def as_utc_instant(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC for watermarks, which require a zoned timestamp."""
    return F.timestamp_micros(
        int_div(timestamp - timestamp_ntz_literal(_EPOCH), F.lit(MICROSECOND))
    )


def from_utc_instant(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC; the inverse of :func:`as_utc_instant`."""
    return timestamp_ntz_literal(_EPOCH) + F.lit(MICROSECOND) * F.unix_micros(instant)


def parse_month_first(text: Column) -> Column:
    """Parse a leading ``MM/dd/yyyy HH:mm:ss`` timestamp, returning null if missing or invalid.

    Fields other than the year may have one digit, and text after the seconds is ignored.
    """
    matched = F.regexp_extract(text, _MONTH_FIRST_TIME_PATTERN, 0)
    return F.regexp_replace(matched, r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2").try_cast(
        "timestamp_ntz"
    )
