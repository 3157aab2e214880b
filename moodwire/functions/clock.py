"""Bucket, format and parse timestamps in UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.sql import ColumnOrName

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regexes for a timestamp (T or space separator, optional fractional seconds) and an ISO 8601 zone designator.
TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)
TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark triggers, windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_time(time: ColumnOrName, interval: timedelta) -> Column:
    """Round `time` down to the start of its epoch-aligned interval."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`. Clock skew can make the result negative."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of `time`."""
    return _to_utc_ntz(time).cast("date")


def format_timestamp_seconds(time: ColumnOrName) -> Column:
    """Format `time` with second precision, e.g. `2021-04-05 10:00:01`."""
    return F.substring_index(_to_utc_string(time), ".", 1)


def precise_stamp(time: ColumnOrName, separator: str = "T") -> Column:
    """Like `2021-04-05T10:00:04.250000`; a zero fraction is left out."""
    seconds = F.replace(format_timestamp_seconds(time), F.lit(" "), F.lit(separator))
    fraction = F.lpad(
        F.pmod(F.unix_micros(time), F.lit(1_000_000)).cast("string"), 6, "0"
    )
    return F.replace(F.concat(seconds, F.lit("."), fraction), F.lit(".000000"))


def format_time_of_day(time: ColumnOrName) -> Column:
    """Format the UTC time of day, e.g. `10:00:04`."""
    return F.substring_index(format_timestamp_seconds(time), " ", -1)


def time_of_day(stamp: ColumnOrName) -> Column:
    """Split a timestamp string on `T` and return the second element, or null if there is no `T`."""
    return F.get(F.split(stamp, "T"), 1)


def parse_stamp(stamp: ColumnOrName) -> Column:
    """Parse a timestamp string that has no time zone as UTC. Return null if it is invalid."""
    matches_format = F.rlike(stamp, F.lit(rf"\A{TIMESTAMP_PATTERN}\z"))
    return F.when(matches_format, F.concat(stamp, F.lit("Z"))).try_cast("timestamp")


def parse_instant(stamp: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone. Return null if it is invalid."""
    timestamp_with_tz = F.regexp_substr(
        stamp, F.lit(rf"\A{TIMESTAMP_PATTERN}{TIMEZONE_PATTERN}\z")
    )
    return F.coalesce(timestamp_with_tz.try_cast("timestamp"), parse_stamp(stamp))


def _to_utc_string(time: ColumnOrName) -> Column:
    # Avoid date_format: it converts through the session time zone, where some local times don't exist (DST gaps).
    return _to_utc_ntz(time).cast("string")


def _to_utc_ntz(time: ColumnOrName) -> Column:
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
