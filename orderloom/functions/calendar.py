"""UTC date and time helpers that are independent of the session time zone.

These use epoch arithmetic instead of casts, because casting between timestamp and date depends on
`spark.sql.session.timeZone`.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = dt.timedelta(hours=1)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def utc_day_start(day: dt.date) -> dt.datetime:
    """Return midnight UTC at the start of the given date."""
    return dt.datetime.combine(day, dt.time(), dt.UTC)


def to_microseconds(duration: dt.timedelta) -> int:
    """Convert a duration to microseconds, the unit of `unix_micros`."""
    return duration // dt.timedelta(microseconds=1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return (
        F.pmod(F.unix_seconds(timestamp), _SECONDS_PER_DAY) / _SECONDS_PER_HOUR
    ).cast("int")


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the calendar date of a timestamp in `time_zone`."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a string's leading ISO date, ignoring any offset; return null if missing or invalid."""
    return F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})(?!\d)", 1).try_cast("date")


def floor_timestamp(timestamp: Column | str, interval: dt.timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval` since the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, to_microseconds(interval)))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")
