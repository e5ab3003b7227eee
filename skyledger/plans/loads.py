"""Batch loads and merges."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from skyledger.curation import merging
from skyledger.curation.loading import CuratedTable, load_batches_atomically
from skyledger.curation.rules import TELEMETRY, USER_LOG
from skyledger.instrument import COMMENT_CODE, LIVE_ALLOWLIST
from skyledger.operators.filters import (
    drop_null_timestamps,
    filter_allowlist,
    filter_event_code,
    filter_since,
)
from skyledger.plans import campaign
from skyledger.reports import logbook, logs, settings
from skyledger.reports.events import filter_comment_rows
from skyledger.reports.nights import NightlyLogs
from skyledger.runtime import run_concurrently
from skyledger.sources.archive import Archive
from skyledger.tables.base import LOAD_ID
from skyledger.tables.monthly import MONTH, MonthlyTable
from skyledger.tables.warehouse import Warehouse

PREVIEW_ROWS = 100
STATE_UPDATES = 3


def telemetry_backfill(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Rebuild the month-partitioned telemetry table from allowlisted raw rows and return its contents."""
    return campaign.backfill_telemetry(
        Archive(spark, data_dir), Warehouse.for_run(spark), strict
    )


def user_log_backfill(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Rebuild the month-partitioned user log with one comment row per timestamp and return its contents."""
    return campaign.backfill_user_log(
        Archive(spark, data_dir), Warehouse.for_run(spark), strict
    )


def curated_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ``PREVIEW_ROWS`` curated telemetry rows. The scan stops once the limit is reached."""
    return campaign.build_curated_telemetry(Archive(spark, data_dir)).limit(
        PREVIEW_ROWS
    )


def user_log_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user log with the change feed enabled and return the published messages."""
    curated = CuratedTable(Warehouse.for_run(spark), USER_LOG, publish=True)
    curated.table.provision(campaign.USER_LOG_MONTHS)
    curated.load(campaign.read_selected_user_log(Archive(spark, data_dir)), "backfill")
    return curated.feed.read()


def user_log_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the user log from redelivered batches, overwrite it with the raw log and return a two-day range."""
    archive = Archive(spark, data_dir)
    curated = CuratedTable(Warehouse.for_run(spark), USER_LOG)
    curated.rebuild(
        filter_event_code(archive.read("user_log_resend"), COMMENT_CODE),
        campaign.USER_LOG_MONTHS,
    )
    curated.reload(campaign.read_selected_user_log(archive))
    return curated.table.read_between(*campaign.LOG_RANGE)


def atomic_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each incoming telemetry batch atomically and return the outcome per batch."""
    archive = Archive(spark, data_dir)
    curated = CuratedTable(Warehouse.for_run(spark), TELEMETRY)
    curated.table.provision(archive.provisioned_months().get(TELEMETRY.name, ()))
    return load_batches_atomically(archive.read("telem_resend"), curated)


def backfill_live_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table partially populated by live routing and count the added rows per month and device."""
    telemetry = campaign.build_curated_telemetry(Archive(spark, data_dir))
    table = MonthlyTable(Warehouse.for_run(spark), TELEMETRY.name, TELEMETRY.schema)
    table.append(
        filter_allowlist(filter_since(telemetry, campaign.LIVE_SINCE), LIVE_ALLOWLIST),
        "live",
    )
    merging.merge_backfill(table, telemetry, *campaign.BACKFILL_RANGE, "backfill")
    return (
        table.stored()
        .groupBy(MONTH, "device")
        .agg(
            count_if(col(LOAD_ID) == "live").alias("n_before"),
            count_if(col(LOAD_ID) == "backfill").alias("n_added"),
            count("*").alias("n_after"),
        )
    )


def telemetry_resend_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge redelivered batches into the raw telemetry and return the events whose row count increased."""
    archive = Archive(spark, data_dir)
    table = MonthlyTable(Warehouse.for_run(spark), "telem", TELEMETRY.schema)
    table.append(archive.read("telem"), "original")
    return merging.merge_redelivered(table, archive.read("telem_resend"), "resent")


def user_log_resend_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving batches into the user log by key and return each row with its source batch."""
    archive = Archive(spark, data_dir)
    merged_log = merging.MergedLog(Warehouse.for_run(spark))
    merged_log.start_from(filter_comment_rows(archive.read("user_log")))
    merged_log.merge(filter_comment_rows(archive.read("user_log_resend")), "resent")
    return merged_log.read()


def latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payload per emitter after loading raw telemetry and upserting late-arriving batches."""
    archive = Archive(spark, data_dir)
    state = merging.LatestState(Warehouse.for_run(spark))
    state.update(archive.read("telem"), version=0)
    updates = archive.read("telem_resend")
    received_at = col("received_at")
    min_ts, max_ts = updates.agg(
        unix_micros(F.min(received_at)), unix_micros(F.max(received_at))
    ).first()
    if min_ts is not None:
        bounds = [
            min_ts + (max_ts + 1 - min_ts) * step // STATE_UPDATES
            for step in range(STATE_UPDATES + 1)
        ]
        for version, (start, end) in enumerate(
            pairwise(timestamp_micros(lit(bound)) for bound in bounds), 1
        ):
            state.update(
                updates.filter((received_at >= start) & (received_at < end)), version
            )
    return state.read()


def camera_settings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write camera settings as numeric columns to a month-partitioned table and return its contents."""
    table = MonthlyTable(
        Warehouse.for_run(spark), "camera_settings", settings.CAMERA_SCHEMA
    )
    table.replace_months(
        settings.typed_camera_settings(
            drop_null_timestamps(Archive(spark, data_dir).read("telem"))
        ),
        "typed",
    )
    return table.read().drop(MONTH)


def hourly_settings_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an hourly summary of all settings, to be retained after the raw partitions expire."""
    table = MonthlyTable(
        Warehouse.for_run(spark),
        "hourly_settings",
        settings.HOURLY_SCHEMA,
        time="hour_start",
    )
    table.replace_months(
        settings.hourly_summary(Archive(spark, data_dir).read("telem")), "archived"
    )
    return table.read().drop(MONTH)


def nightly_log_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill both curated tables, export the observing log partitioned by night and return a summary per night."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse(spark, output_dir) if output_dir else Warehouse.for_run(spark)
    backfills = campaign.backfill_telemetry, campaign.backfill_user_log
    telemetry, user_log = run_concurrently(
        spark, [partial(backfill, archive, warehouse) for backfill in backfills]
    )
    nightly_logs = NightlyLogs(warehouse)
    nightly_logs.replace_nights(
        logs.nightly_entries(user_log, archive.read("active_observing"), telemetry)
    )
    return nightly_logs.contents()


def observation_logbook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each observer's logbook of initial settings, changes and comments per session."""
    archive = Archive(spark, data_dir)
    logbooks = logbook.Logbooks(
        Warehouse(spark, output_dir) if output_dir else Warehouse.for_run(spark)
    )
    logbooks.write(logbook.entries(archive.read("telem"), archive.read("user_log")))
    return logbooks.read()
