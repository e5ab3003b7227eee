"""Observing periods and sessions, the events within them, and observing time per observer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    grouping_id,
    inline,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from skyledger.functions.clock import micros_between, month_key
from skyledger.functions.logic import is_true
from skyledger.operators.intervals import join_disjoint_periods
from skyledger.operators.multiset import COPIES, count_copies, repeat_rows
from skyledger.operators.timeline import max_per_timestamp, collapse_runs, with_next
from skyledger.reports.events import (
    OBSERVATION,
    OBSERVING,
    extract_markers,
    extract_status_rows,
    deduplicate_statuses,
)


def periods_between_markers(telemetry: DataFrame) -> DataFrame:
    """Return one period per marker, ending at the next marker. The last period is open-ended.

    A "not observing" status does not close these periods, and markers with the same timestamp
    produce zero-length periods. See ``periods_until_next_status`` for a stricter definition.
    """
    marker_counts = with_next(
        count_copies(extract_markers(telemetry).select("ts")), {"next_ts": "ts"}
    )
    period_ends = array(
        struct(col("ts").alias("observing_end"), (col(COPIES) - 1).alias(COPIES)),
        struct(col("next_ts").alias("observing_end"), lit(1).alias(COPIES)),
    )
    return repeat_rows(
        marker_counts.select(col("ts").alias("observing_start"), inline(period_ends))
    )


def _extract_active_flags(telemetry: DataFrame) -> DataFrame:
    return extract_status_rows(telemetry).select(
        "ts", is_true(col("observing") == OBSERVING).alias("active")
    )


def periods_until_next_status(telemetry: DataFrame) -> DataFrame:
    """Return non-overlapping periods, one per marker timestamp, each ending at the next status row of any kind."""
    intervals = with_next(
        max_per_timestamp(_extract_active_flags(telemetry)), {"observing_end": "ts"}
    )
    return intervals.filter("active").select(
        col("ts").alias("observing_start"), "observing_end"
    )


def events_while_observing(events: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return each event within a ``periods_until_next_status`` period once, with its ``observing_start``."""
    return join_disjoint_periods(events, periods_until_next_status(telemetry)).drop(
        "observing_end"
    )


def build_sessions(telemetry: DataFrame) -> DataFrame:
    """Return one session per consecutive run of the same observation. Gaps in the data do not end a session."""
    intervals = collapse_runs(
        deduplicate_statuses(telemetry), ["observing", *OBSERVATION]
    )
    return intervals.filter(col("observing") == OBSERVING).select(
        col("ts").alias("session_start"),
        col("until").alias("session_end"),
        *OBSERVATION,
        col("n_instants").alias("n_statuses"),
    )


def observing_time(telemetry: DataFrame) -> DataFrame:
    """Sum observing time by observer and month, with subtotals and a grand total identified by ``grain``.

    Each status lasts until the next one, and its full duration is attributed to the month in which it began.
    """
    intervals = with_next(deduplicate_statuses(telemetry), {"until": "ts"})
    active_intervals = intervals.filter(
        (col("observing") == OBSERVING) & isnotnull("observer")
    )
    durations = active_intervals.groupBy(
        "observer", month_key().alias("month_key"), "obsname"
    ).agg(F.sum(zeroifnull(micros_between("ts", "until"))).alias("us"))
    grain = lit(["observer_month", "observer", "month", "total"])[
        grouping_id().cast("int")
    ]
    totals = durations.cube("observer", "month_key").agg(
        grain.alias("grain"),
        F.sum("us").alias("observing_us"),
        count_distinct("obsname").alias("n_obsnames"),
    )
    return totals.select("grain", "observer", "month_key", "observing_us", "n_obsnames")
