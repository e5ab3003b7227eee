"""Rolling retention window covering the previous, current and next month."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.curation.rules import TELEMETRY
from skyledger.functions.clock import TimestampLike, month_key, default_to_now
from skyledger.functions.months import add_months, first_day, in_months, month_of
from skyledger.operators.filters import filter_routable
from skyledger.tables.monthly import MonthlyTable
from skyledger.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

TEST_TABLE_NAME = f"test_{TELEMETRY.name}"
DROPPED = "dropped"
CREATED = "created"
KEPT = "kept"


def plan_retention(
    months: Iterable[str], as_of: TimestampLike, sweep: bool = False
) -> dict[str, str]:
    """Return the action for each month: drop the month before last, and create the current and next if missing.

    Older months are kept, since they may have been restored on purpose, unless ``sweep`` is set.
    """
    current = month_of(as_of)
    expiring = add_months(current, -2)
    actions = dict.fromkeys([current, add_months(current, 1)], CREATED)
    for month in months:
        actions[month] = (
            DROPPED if month == expiring or (sweep and month < expiring) else KEPT
        )
    return dict(sorted(actions.items()))


def roll_retention(
    table: MonthlyTable,
    as_of: TimestampLike,
    sweep: bool = False,
    dry_run: bool = False,
) -> dict[str, str]:
    """Apply ``plan_retention`` to a table and return the actions. No rows are read or rewritten."""
    actions = plan_retention(table.months(), as_of, sweep)
    if not dry_run:
        to_drop, to_create = (
            [month for month in actions if actions[month] == action]
            for action in (DROPPED, CREATED)
        )
        table.switch({}, to_drop, to_create)
        table.tidy()
    for month, action in actions.items():
        if action != KEPT:
            log.info(
                "%s: month %s %s %s",
                table.name,
                month,
                "would be" if dry_run else "was",
                action,
            )
    return actions


def get_telemetry_table(warehouse: Warehouse, testing: bool = False) -> MonthlyTable:
    """Return the curated telemetry table, or the test table if ``testing`` is set."""
    return MonthlyTable(
        warehouse, TEST_TABLE_NAME if testing else TELEMETRY.name, TELEMETRY.schema
    )


def roll_telemetry(
    warehouse: Warehouse,
    as_of: TimestampLike | None = None,
    testing: bool = False,
    sweep: bool = False,
    dry_run: bool = False,
) -> dict[str, str]:
    """Run monthly retention on the telemetry table, or the test table if ``testing`` is set. ``as_of`` defaults to now."""
    return roll_retention(
        get_telemetry_table(warehouse, testing), default_to_now(as_of), sweep, dry_run
    )


class MonthlyLoadStats(NamedTuple):
    """Row counts from loading one month of deliveries into a table."""

    received_month: str
    n_dropped: int
    n_stored: int
    n_skipped: int
    n_held: int


def route_month_by_month(
    deliveries: DataFrame, table: MonthlyTable
) -> list[MonthlyLoadStats]:
    """Load deliveries in order of arrival month, advancing the retention window before each month's load.

    Rows outside the window are skipped, so late-arriving data never recreates a dropped partition.
    """
    received_counts = dict(
        deliveries.groupBy(month_key("received_at")).count().collect()
    )
    row_counts, load_stats = table.row_counts(), []
    for month in sorted(received_counts):
        actions = roll_retention(table, first_day(month), sweep=True)
        n_dropped = sum(
            row_counts[expired]
            for expired, action in actions.items()
            if action == DROPPED
        )
        n_retained = sum(row_counts.values()) - n_dropped
        window = [add_months(month, offset) for offset in (-1, 0, 1)]
        table.provision(window)
        batch = deliveries.filter(in_months([month], "received_at"))
        table.append(filter_routable(batch, window), f"received-{month}")
        row_counts = table.row_counts()
        n_stored = sum(row_counts.values()) - n_retained
        load_stats.append(
            MonthlyLoadStats(
                month,
                n_dropped,
                n_stored,
                received_counts[month] - n_stored,
                n_retained + n_stored,
            )
        )
    return load_stats
