"""Helpers for timestamps, observing nights and months.

Everything is computed from epoch microseconds, so results are in UTC regardless of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    month,
    pmod,
    replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

TimestampLike = datetime | date | str

MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NIGHT_START_OFFSET = timedelta(hours=12)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def as_utc(moment: TimestampLike) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    parsed = (
        moment if isinstance(moment, datetime) else datetime.fromisoformat(str(moment))
    )
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def default_to_now(moment: TimestampLike | None) -> TimestampLike:
    return datetime.now(UTC) if moment is None else moment


def instant(moment: TimestampLike) -> Column:
    """Return a timestamp literal."""
    return timestamp_micros(lit(to_micros(as_utc(moment) - EPOCH)))


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def slot(ts: Column | str, interval: timedelta) -> Column:
    """Return the time bucket index of ``ts``: the number of intervals since the epoch, rounded down."""
    epoch_micros = unix_micros(ts)
    interval_micros = lit(to_micros(interval))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, interval_micros), interval_micros
    )


def slot_start(slot_index: Column, interval: timedelta) -> Column:
    return timestamp_micros(slot_index * to_micros(interval))


def floor_to(ts: Column | str, interval: timedelta) -> Column:
    return slot_start(slot(ts, interval), interval)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(slot(ts, DAY).cast("int"))


def night(ts: Column | str = "ts") -> Column:
    """Return the start date of the observing night, which runs from noon UTC to the following noon."""
    return utc_date(shift_timestamp(ts, -NIGHT_START_OFFSET))


def month_key_of_date(date_col: Column) -> Column:
    return replace(substring_index(date_col.cast("string"), "-", 2), lit("-"), lit("_"))


def month_key(ts: Column | str = "ts") -> Column:
    """Return the UTC month key, e.g. ``2024_11``."""
    return month_key_of_date(utc_date(ts))


def month_first_day(key: Column | str) -> Column:
    return replace(key, lit("_"), lit("-")).try_cast("date")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two timestamps."""
    start_date = utc_date(start)
    end_date = utc_date(end)
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def _format_utc_timestamp(ts: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(ts), epoch).cast("string")


def utc_text(ts: Column | str = "ts") -> Column:
    """Format as ``2024-11-18 00:10:00``. Fractional seconds are truncated, not rounded."""
    return substring_index(_format_utc_timestamp(ts), ".", 1)


def iso_text(ts: Column | str = "ts") -> Column:
    """Format as ISO 8601, e.g. ``2024-11-18T00:10:00.9+00:00``. Fractional seconds have no trailing zeros."""
    return concat(replace(_format_utc_timestamp(ts), lit(" "), lit("T")), lit("+00:00"))


def parse_iso(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp with ``Z`` or an offset. Return null for any other input."""
    is_full_iso = text.rlike(
        r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
    )
    return when(is_full_iso, text.try_cast("timestamp"))
