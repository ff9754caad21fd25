"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    when,
)

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_TIME_OF_DAY_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as already in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime) -> Column:
    """Build a timestamp literal that is independent of the session time zone."""
    return timestamp_micros(lit((to_utc(moment) - EPOCH) // timedelta(microseconds=1)))


def micros_of_day(moment: Column | str) -> Column:
    return pmod(unix_micros(moment), lit(DAY))


def _units_since_epoch(moment: Column | str, unit_micros: int) -> Column:
    micros = unix_micros(moment)
    return call_function(
        "div", micros - pmod(micros, lit(unit_micros)), lit(unit_micros)
    )


def epoch_seconds(moment: Column | str) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return _units_since_epoch(moment, SECOND)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return when(seconds.between(*_EPOCH_SECONDS_RANGE), timestamp_seconds(seconds))


def utc_day(moment: Column | str) -> Column:
    return date_from_unix_date(_units_since_epoch(moment, DAY).cast("int"))


def month_start(day: Column) -> Column:
    return trunc(day, "month")


def timestamp_from_day_micros(
    day: Column | str | date, micros: Column | int = 0
) -> Column:
    """Return UTC midnight on ``day`` plus ``micros`` microseconds; null if either is null."""
    day = lit(day) if isinstance(day, date) else day
    return timestamp_micros(unix_date(day).cast("bigint") * DAY + micros)


def whole_second_of_day(moment: Column | str) -> Column:
    """Return the seconds since UTC midnight; null if the timestamp has fractional seconds."""
    micros = micros_of_day(moment)
    return when(micros % SECOND == 0, (micros / SECOND).cast("bigint"))


def parse_clock_text(text: Column) -> Column:
    """Parse ``HH:MM:SS`` into seconds since midnight; null if invalid."""
    hours, minutes, seconds = (
        substring(text, pos, 2).try_cast("bigint") for pos in (1, 4, 7)
    )
    return when(
        text.rlike(_TIME_OF_DAY_PATTERN), hours * 3_600 + minutes * 60 + seconds
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset or ``Z``; null for any other input."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as a UTC timestamp; null if invalid."""
    return when(
        text.rlike(_UTC_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )
