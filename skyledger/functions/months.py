"""Helpers for month keys such as ``2024_11``, whose lexicographic order is chronological."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from skyledger.functions.clock import TimestampLike, as_utc, instant
from skyledger.functions.logic import any_of


def month_of(moment: TimestampLike) -> str:
    utc_datetime = as_utc(moment)
    return f"{utc_datetime.year:04d}_{utc_datetime.month:02d}"


def first_day(month: str) -> date:
    """Return the first day of the month. Raise ``ValueError`` for an invalid month key."""
    return date.fromisoformat(f"{month.replace('_', '-')}-01")


def add_months(month: str, n_months: int) -> str:
    start = first_day(month)
    year, month_index = divmod(start.year * 12 + start.month - 1 + n_months, 12)
    return month_of(date(year, month_index + 1, 1))


def months_until(start: TimestampLike, end: TimestampLike) -> list[str]:
    """Return the month containing ``start`` and all later months that begin before ``end``."""
    months = [month_of(start)]
    while as_utc(first_day(next_month := add_months(months[-1], 1))) < as_utc(end):
        months.append(next_month)
    return months


def in_months(months: Iterable[str], ts: str = "ts") -> Column:
    """Check whether ``ts`` falls in any of the months, using range filters to enable Parquet predicate pushdown."""
    return any_of(
        (col(ts) >= instant(first_day(month)))
        & (col(ts) < instant(first_day(add_months(month, 1))))
        for month in months
    )
