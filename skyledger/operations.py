"""Idempotent jobs for operating a persistent warehouse. Each needs only the warehouse's location."""

import hashlib
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger.curation.loading import CuratedTable, select_telemetry, select_user_log
from skyledger.curation.rules import TELEMETRY, USER_LOG
from skyledger.functions.clock import TimestampLike, default_to_now
from skyledger.functions.months import months_until
from skyledger.instrument import COMMENT_CODE, LIVE_ALLOWLIST
from skyledger.maintenance import compaction
from skyledger.maintenance.inventory import month_inventory
from skyledger.operators.filters import (
    drop_null_timestamps,
    filter_allowlist,
    filter_event_code,
)
from skyledger.reports import logs
from skyledger.reports.events import extract_markers
from skyledger.runtime import run_concurrently
from skyledger.sources.archive import HEARTBEAT_SCHEMA, Archive
from skyledger.sources.files import qualify_path
from skyledger.tables.base import Table
from skyledger.tables.monthly import MonthlyTable
from skyledger.tables.warehouse import Warehouse


def _get_curated_tables(
    warehouse: Warehouse, publish: bool = False
) -> list[CuratedTable]:
    return [CuratedTable(warehouse, rules, publish) for rules in (TELEMETRY, USER_LOG)]


def _get_heartbeat_table(warehouse: Warehouse) -> MonthlyTable:
    return MonthlyTable(warehouse, "active_observing_partition", HEARTBEAT_SCHEMA)


def backfill(
    warehouse: Warehouse,
    archive: Archive,
    since: TimestampLike,
    until: TimestampLike | None = None,
    log_since: TimestampLike | None = None,
    strict: bool = False,
) -> None:
    """Rebuild both curated tables with the months from ``since`` up to ``until``, which defaults to now."""
    telemetry, user_log = _get_curated_tables(warehouse)
    until = default_to_now(until)
    log_since = log_since or since
    rebuilds = (
        partial(
            telemetry.rebuild,
            select_telemetry(archive.read("telem"), since, until),
            months_until(since, until),
        ),
        partial(
            user_log.rebuild,
            select_user_log(archive.read("user_log"), log_since),
            months_until(log_since, until),
        ),
    )
    run_concurrently(
        warehouse.spark, [partial(rebuild, strict) for rebuild in rebuilds]
    )


def store_heartbeats(warehouse: Warehouse, archive: Archive) -> None:
    """Write heartbeats with non-null timestamps, overwriting their monthly partitions. Required by the observing log."""
    _get_heartbeat_table(warehouse).replace_months(
        drop_null_timestamps(archive.read("active_observing")), "backfill"
    )


def provision(warehouse: Warehouse, months: Sequence[str]) -> None:
    """Provision monthly partitions in both curated tables so that rows can be routed to them."""
    for curated in _get_curated_tables(warehouse):
        curated.table.provision(months)


def route_deliveries(warehouse: Warehouse, archive: Archive) -> None:
    """Route an archive's re-sent rows to existing monthly partitions and publish them, as the live service would.

    The load ID is derived from the archive path, so rerunning on the same folder adds only new rows.
    """
    telemetry, user_log = _get_curated_tables(warehouse, publish=True)
    load_id = f"resent-{hashlib.sha256(qualify_path(warehouse.spark, archive.folder).encode()).hexdigest()[:16]}"
    loads = (
        partial(
            telemetry.load,
            filter_allowlist(archive.read("telem_resend"), LIVE_ALLOWLIST),
            load_id,
        ),
        partial(
            user_log.load,
            filter_event_code(archive.read("user_log_resend"), COMMENT_CODE),
            load_id,
        ),
    )
    run_concurrently(warehouse.spark, loads)


def compact(warehouse: Warehouse, as_of: TimestampLike | None = None) -> None:
    """Compact the partitions of both curated tables that are closed at ``as_of``, which defaults to now."""
    compactions = [
        partial(compaction.compact, curated.table, default_to_now(as_of))
        for curated in _get_curated_tables(warehouse)
    ]
    run_concurrently(warehouse.spark, compactions)


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count and time range of every monthly partition in both curated tables."""
    inventories = (
        month_inventory(curated.table).select(lit(curated.rules.name), "*")
        for curated in _get_curated_tables(warehouse)
    )
    return reduce(DataFrame.union, inventories).toDF(
        "parent_table", "month_key", "n_rows", "first_ts", "last_ts"
    )


def write_reports(
    warehouse: Warehouse,
    output: Warehouse,
    since: TimestampLike,
    until: TimestampLike,
    marker_month: str,
) -> dict[str, Table]:
    """Overwrite the three reports in ``output`` for an inclusive time range, using only the stored tables.

    Markers from ``marker_month`` bound the observing periods, even if they fall outside the range. Only
    that month and the months in the range are read, and the source warehouse is not modified.
    """
    telemetry, user_log = (curated.table for curated in _get_curated_tables(warehouse))
    sources = user_log, _get_heartbeat_table(warehouse), telemetry
    if missing := [table.name for table in sources if not table.exists()]:
        raise FileNotFoundError(
            f"{warehouse.location} has no table {' or '.join(missing)}. Backfill it first."
        )
    comments, heartbeats, events = (
        table.read_between(since, until) for table in sources
    )
    reports = {
        "telemetry_report": logs.instrument_report(events),
        "observing_report": logs.report_between_markers(
            events, extract_markers(telemetry.read_month(marker_month))
        ),
        "combined_log_clean": logs.observing_log(comments, heartbeats, events),
    }
    tables = {
        name: Table(output, name, report.schema.toNullable().toDDL())
        for name, report in reports.items()
    }
    run_concurrently(
        warehouse.spark,
        [partial(tables[name].replace, report) for name, report in reports.items()],
    )
    return tables
