"""Timestamp parsing and date arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    pmod,
    regexp_replace,
    struct,
    substring,
    timestamp_micros,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_DAY = 86_400

_CLOCK = r"\d\d:\d\d:\d\d"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_LOCAL = rf"{_ISO_DATE}[T ]{_CLOCK}(?:\.\d{{1,6}})?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_YEAR_FIRST = rf"\A(\d{{4}})/(\d\d)/(\d\d) ({_CLOCK})\z"
_MONTH_FIRST = rf"\A(\d\d)/(\d\d)/(\d{{4}}) ({_CLOCK})\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. A naive datetime is treated as UTC."""
    return to_micros((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - _EPOCH)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. A naive datetime is treated as UTC."""
    return timestamp_micros(lit(epoch_micros(dt)))


def slashes_to_iso(text: Column) -> Column:
    """Convert 'yyyy/MM/dd HH:mm:ss' and 'MM/dd/yyyy HH:mm:ss' to ISO format. Other strings are unchanged."""
    year_first = regexp_replace(text, _YEAR_FIRST, "$1-$2-$3 $4")
    normalized = regexp_replace(year_first, _MONTH_FIRST, "$3-$1-$2 $4")
    return when(text.contains("/"), normalized).otherwise(text)


def parse_iso(text: Column) -> Column:
    """Parse an ISO date or datetime, assuming UTC if it has no offset. Return null for other strings.

    A plain Spark cast would accept partial input, e.g. filling in today's date for '10:30'.
    """

    def parse_as_utc(local_text: Column) -> Column:
        return concat(local_text, lit("Z")).try_cast("timestamp")

    # Apply the offset manually because the JVM rejects offsets beyond 18 hours.
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    without_offset = left(text, length(text) - 6)
    return (
        when(text.rlike(rf"{_ISO_LOCAL}Z\z"), text.try_cast("timestamp"))
        .when(
            text.rlike(rf"{_ISO_LOCAL}{_OFFSET}\z"),
            _subtract_utc_offset(parse_as_utc(without_offset), offset),
        )
        .when(text.rlike(rf"{_ISO_LOCAL}\z"), parse_as_utc(text))
        .when(
            text.rlike(rf"{_ISO_DATE}\z"), parse_as_utc(concat(text, lit("T00:00:00")))
        )
    )


def _subtract_utc_offset(timestamp: Column, offset: Column) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) - offset.cast("long") * to_micros(timedelta(minutes=1))
    )


def iso_text(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. 2025-04-01T08:00:03.000000+00:00."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return to_csv(struct(timestamp), options)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(interval))))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded toward negative infinity."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def descending_time_key(timestamp: Column | str) -> Column:
    """Return a sort key that puts the latest timestamp first, for orderings that are compared as structs."""
    return -unix_micros(timestamp)
