"""Row filters on time, emitter and content. Timestamp and name predicates are pushed down to the Parquet scan."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, when

from skyledger.functions.clock import TimestampLike, as_utc, instant
from skyledger.functions.logic import any_of, is_true
from skyledger.functions.months import in_months
from skyledger.instrument import EmitterFilter


def is_allowlisted(allowlist: Iterable[EmitterFilter]) -> Column:
    """Build a predicate that matches rows from allowlisted emitters. Names must match exactly."""
    devices_by_code: dict[str | None, set[str]] = {}
    for emitter_filter in allowlist:
        devices_by_code.setdefault(emitter_filter.ec, set()).update(
            emitter_filter.devices
        )

    def matches(ec: str | None, devices: set[str]) -> Column:
        device_matches = col("device").isin(sorted(devices))
        return device_matches if ec is None else device_matches & (col("ec") == ec)

    return any_of(matches(ec, devices) for ec, devices in devices_by_code.items())


def filter_allowlist(
    events: DataFrame, allowlist: Iterable[EmitterFilter]
) -> DataFrame:
    return events.filter(is_allowlisted(allowlist))


def filter_event_code(events: DataFrame, ec: str) -> DataFrame:
    return events.filter(col("ec") == ec)


def filter_between(
    events: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Keep events from ``start`` to ``end``, inclusive. A date-only ``end`` means midnight at the start of that day."""
    return events.filter(col("ts").between(instant(start), instant(end)))


def filter_since(events: DataFrame, since: TimestampLike) -> DataFrame:
    return events.filter(col("ts") >= instant(since))


def filter_recent(
    events: DataFrame, now: TimestampLike, lookback: timedelta
) -> DataFrame:
    """Keep events strictly after ``now - lookback``, including any later than ``now``."""
    return events.filter(col("ts") > instant(as_utc(now) - lookback))


def drop_null_timestamps(events: DataFrame) -> DataFrame:
    return events.filter(col("ts").isNotNull())


def filter_any_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of the given string columns is non-null. Empty strings count as non-null.

    Uses ``explode`` instead of a filter: the optimizer infers 2^n constraints from a filter on n computed
    columns, so planning a report with 23 settings would take minutes.
    """
    singleton_or_null = when(isnotnull(coalesce(*columns)), lit([True]))
    return df.withColumn("_kept", explode(singleton_or_null)).drop("_kept")


def filter_routable(events: DataFrame, months: Iterable[str]) -> DataFrame:
    return events.filter(in_months(months))


def filter_unroutable(events: DataFrame, months: Iterable[str]) -> DataFrame:
    """Keep the events that ``filter_routable`` excludes, including those with a null timestamp."""
    return events.filter(~is_true(in_months(months)))
