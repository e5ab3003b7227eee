"""Date constants and curated datasets for the 2024/25 observing campaign."""

from pyspark.sql import DataFrame

from skyledger.curation.loading import CuratedTable, select_telemetry, select_user_log
from skyledger.curation.rules import TELEMETRY, USER_LOG, filter_loadable_rows
from skyledger.sources.archive import Archive
from skyledger.tables.warehouse import Warehouse

# Dates are interpreted as midnight UTC, and ranges are inclusive at both ends.
FIRST_CURATED_DAY = "2024-10-01"
BACKFILL_RANGE = ("2024-11-01", "2025-01-01")
TELEMETRY_MONTHS = ("2024_10", "2024_11", "2024_12")
USER_LOG_MONTHS = ("2024_11", "2024_12")
OBSERVING_MONTH = "2024_11"
LOG_RANGE = ("2024-11-18", "2024-11-20")
REPORT_RANGE = ("2024-11-20", "2024-12-11")
LIVE_SINCE = "2024-11-18"
TRAIN_UNTIL = "2024-12-01"
ROLL_DATE = "2024-12-15"
MAINTENANCE_DATE = "2025-01-15"
LAST_DAY = "2025-01-17"


def read_selected_telemetry(archive: Archive) -> DataFrame:
    return select_telemetry(archive.read("telem"), *BACKFILL_RANGE)


def read_selected_user_log(archive: Archive) -> DataFrame:
    return select_user_log(archive.read("user_log"), BACKFILL_RANGE[0])


def build_curated_telemetry(archive: Archive) -> DataFrame:
    """Return the rows the telemetry backfill would load, without writing them."""
    return filter_loadable_rows(
        read_selected_telemetry(archive), TELEMETRY, TELEMETRY_MONTHS
    )


def build_curated_user_log(archive: Archive) -> DataFrame:
    """Return the rows the user log backfill would load, without writing them."""
    return filter_loadable_rows(
        read_selected_user_log(archive), USER_LOG, USER_LOG_MONTHS
    )


def backfill_telemetry(
    archive: Archive, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Rebuild the curated telemetry table and return its contents."""
    curated = CuratedTable(warehouse, TELEMETRY)
    curated.rebuild(read_selected_telemetry(archive), TELEMETRY_MONTHS, strict)
    return curated.table.read()


def backfill_user_log(
    archive: Archive, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Rebuild the curated user log table and return its contents."""
    curated = CuratedTable(warehouse, USER_LOG)
    curated.rebuild(read_selected_user_log(archive), USER_LOG_MONTHS, strict)
    return curated.table.read()
