"""Timestamp parsing, arithmetic and formatting, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    get,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    sequence,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from orderloom.rules import LOCAL_TIMEZONE

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)
# Inclusive epoch-millisecond bounds for the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_microseconds(to_utc(dt) - _EPOCH)))


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add an exact duration. Adding an interval would use calendar days in the session time zone."""
    return timestamp_micros(unix_micros(time) + to_microseconds(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / 3.6e9


def time_bucket_index(time: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size bucket containing ``time``, counted from the epoch."""
    epoch_micros = unix_micros(time)
    bucket_micros = lit(to_microseconds(bucket_size))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def utc_date(time: Column | str) -> Column:
    """Return the date of a timestamp in UTC."""
    return date_from_unix_date(time_bucket_index(time, timedelta(days=1)).cast("int"))


def local_date(time: Column | str, zone: str = LOCAL_TIMEZONE) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return utc_date(from_utc_timestamp(time, zone))


def sliding_window_ends(
    time: Column | str, length: timedelta, step: timedelta
) -> Column:
    """Return an array of the end timestamps of all sliding windows containing ``time``.

    Windows are ``length`` long, end on every multiple of ``step``, and are start-inclusive and
    end-exclusive. A null timestamp belongs to no window.
    """
    if min(length, step) <= timedelta(0):
        raise ValueError("A window's length and step must be positive")
    first_index = time_bucket_index(time, step) + 1
    last_index = time_bucket_index(add_duration(time, length), step)
    indices = when(first_index <= last_index, sequence(first_index, last_index))
    return transform(
        indices, lambda index: timestamp_micros(index * to_microseconds(step))
    )


def read_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD``, with an optional time, fraction and offset; anything else is null.

    Input without an offset is treated as UTC, whereas Spark's parser uses the session time zone.
    """
    has_time = F.length(text) > 10
    clock = when(has_time, regexp_replace(text, r"(Z|[+-]..:..)\z", "")).otherwise(
        concat(text, lit(" 00:00:00"))
    )
    offset = when(
        has_time & substring(text, -6, 1).isin("+", "-"), substring(text, -6, 6)
    )
    offset_minutes = coalesce(
        offset.try_cast("interval hour to minute").cast("bigint"), lit(0)
    )
    epoch_micros = unix_micros(_parse_as_utc(clock)) - offset_minutes * 60_000_000
    return when(text.rlike(_TIMESTAMP_PATTERN), timestamp_micros(epoch_micros))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; values outside the years 1 to 9999 are null."""
    return timestamp_millis(when(millis.between(*_EPOCH_MILLIS_RANGE), millis))


def from_local_clock(clock: Column, zone: str = LOCAL_TIMEZONE) -> Column:
    """Convert a wall-clock time in ``zone`` to a timestamp; null in a DST gap or overlap."""
    as_utc = _parse_as_utc(clock.cast("string"))
    adjacent_days = array(
        add_duration(as_utc, timedelta(days=-1)),
        add_duration(as_utc, timedelta(days=1)),
    )
    candidates = transform(
        adjacent_days,
        lambda day: timestamp_micros(
            unix_micros(as_utc) - _utc_offset_seconds(day, zone) * 1_000_000
        ),
    )
    valid_candidates = F.filter(
        array_distinct(candidates),
        lambda candidate: from_utc_timestamp(candidate, zone) == as_utc,
    )
    return when(array_size(valid_candidates) == 1, get(valid_candidates, 0))


def iso_utc(time: Column | str) -> Column:
    """Format like ``2026-04-06T14:45:00+00:00``, adding six-digit microseconds if nonzero."""
    micros = pmod(unix_micros(time), lit(1_000_000))
    fraction_suffix = when(
        micros != 0, concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    )
    return concat(
        _format_iso_seconds(time), fraction_suffix.otherwise(""), lit("+00:00")
    )


def iso_local(time: Column | str, zone: str = LOCAL_TIMEZONE) -> Column:
    """Format like ``2026-04-04T23:30:00-03:00``: whole seconds, with the UTC offset in effect."""
    offset = _utc_offset_seconds(time, zone)
    sign = when(offset < 0, "-").otherwise("+")
    # Only historical offsets that predate standard time have a seconds component.
    offset_length = when(offset % 60 == 0, 5).otherwise(8)
    offset_text = substring(
        _format_iso_seconds(timestamp_seconds(F.abs(offset))), lit(12), offset_length
    )
    return concat(
        _format_iso_seconds(from_utc_timestamp(time, zone)), sign, offset_text
    )


def _utc_offset_seconds(time: Column | str, zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(time, zone)) - unix_seconds(time)


def _parse_as_utc(clock: Column) -> Column:
    return concat(clock, lit("Z")).try_cast("timestamp_ltz")


def _format_iso_seconds(time: Column | str) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = timestamp_add("SECOND", unix_seconds(time), epoch)
    return replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))
