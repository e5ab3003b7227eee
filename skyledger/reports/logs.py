"""The instrument report and the observing log: sparse tables in which every column is a string."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from skyledger.functions.clock import night, utc_text
from skyledger.functions.payload import with_fields
from skyledger.instrument import LOG_SETTINGS, OBSERVATION_NAME, SETTING_NAMES, SETTINGS
from skyledger.operators.filters import filter_routable
from skyledger.operators.intervals import with_marker_period_counts
from skyledger.operators.multiset import COPIES, CHUNK_ID, explode_copies
from skyledger.operators.ordering import sort_by_time, cluster_by
from skyledger.operators.widening import setting_rows, widen
from skyledger.reports.events import (
    OBSERVATION,
    OBSERVATION_FIELDS,
    extract_markers,
    observation_starts,
)
from skyledger.runtime import get_parallelism

COMMENT = "comments_changes"
SOURCE_COLUMNS = ("ts_utc", COMMENT, *OBSERVATION, *SETTING_NAMES)
LOG_COLUMNS = ("ts_utc", *OBSERVATION, COMMENT, *SETTING_NAMES)

_REPORT_SETTINGS = (OBSERVATION_NAME, *SETTINGS)


def union_log_parts(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by name, filling missing columns with nulls, and add ``ts_utc``."""
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined_df.withColumn("ts_utc", utc_text())


def _extract_comment_column(user_log: DataFrame) -> DataFrame:
    return with_fields(user_log, {COMMENT: "message"}).select("ts", COMMENT)


def comment_entries(user_log: DataFrame) -> DataFrame:
    return _extract_comment_column(user_log).filter(isnotnull(COMMENT))


def _select_report_columns(wide_df: DataFrame) -> DataFrame:
    return wide_df.select(
        utc_text().alias("ts_utc"), *(setting.name for setting in _REPORT_SETTINGS)
    )


def instrument_report(telemetry: DataFrame, drop_invalid: bool = False) -> DataFrame:
    """Return one 25-column row per event, sorted by time.

    ``drop_invalid`` drops malformed payloads, so raw input does not need a separate validation pass.
    """
    # Parse payloads after sorting; otherwise the sort's sampling pass would parse them all a second time.
    return _select_report_columns(
        widen(sort_by_time(telemetry), _REPORT_SETTINGS, drop_invalid)
    )


def report_between_markers(
    telemetry: DataFrame, markers: DataFrame, drop_invalid: bool = False
) -> DataFrame:
    """Build ``instrument_report``, emitting each event once per marker-to-marker period that contains it.

    Both period bounds are inclusive. Rows are sorted and parsed before they are exploded.
    """
    # Fix the partition count, because AQE would size partitions before the rows are exploded.
    chunks = cluster_by(
        with_marker_period_counts(telemetry, markers),
        ["ts", CHUNK_ID],
        get_parallelism(telemetry.sparkSession),
    )
    return _select_report_columns(
        explode_copies(widen(chunks, _REPORT_SETTINGS, drop_invalid, keep=[COPIES]))
    )


def report_while_observing(
    telemetry: DataFrame, marker_month: str | None = None, drop_invalid: bool = False
) -> DataFrame:
    """Run ``report_between_markers`` with the telemetry's own observing markers, optionally limited to one month."""
    source_df = (
        telemetry
        if marker_month is None
        else filter_routable(telemetry, [marker_month])
    )
    return report_between_markers(source_df, extract_markers(source_df), drop_invalid)


def union_sources(
    user_log: DataFrame, heartbeats: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Union the three sources, producing one sparse 27-column row per input row."""
    observations = with_fields(heartbeats, OBSERVATION_FIELDS).select(
        "ts", *OBSERVATION
    )
    return union_log_parts(
        [
            _extract_comment_column(user_log),
            observations,
            widen(telemetry, LOG_SETTINGS),
        ]
    ).select(*SOURCE_COLUMNS)


def observing_log(
    user_log: DataFrame, heartbeats: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Return each observation's first occurrence, every comment, and every event that reports a setting."""
    entries = [
        observation_starts(heartbeats),
        comment_entries(user_log),
        setting_rows(telemetry, LOG_SETTINGS),
    ]
    return union_log_parts(entries).select(*LOG_COLUMNS)


def legacy_observing_log(
    user_log: DataFrame, heartbeats: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Return the log in its legacy layout, for consumers that depend on it. Prefer ``observing_log``.

    Observations and comments are unioned by position with all rows of ``union_sources``. In those
    rows the comment ends up in ``obsname``, the observation name in ``observer``, and the observer in
    ``comments_changes``.
    """
    null_settings = dict.fromkeys(SETTING_NAMES, lit(None).cast("string"))
    entries = union_log_parts(
        [observation_starts(heartbeats), comment_entries(user_log)]
    ).withColumns(null_settings)
    return entries.select(*LOG_COLUMNS).union(
        union_sources(user_log, heartbeats, telemetry)
    )


def nightly_entries(
    user_log: DataFrame, heartbeats: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Build ``observing_log`` with ``night`` and ``ts`` added, listing an observation once per night it occurs in."""
    starts = observation_starts(
        heartbeats.withColumn("night", night()), per=("night",)
    ).drop("night")
    entries = union_log_parts(
        [starts, comment_entries(user_log), setting_rows(telemetry)]
    )
    return entries.select(night().alias("night"), "ts", *LOG_COLUMNS)
