"""Read-only health reports built from snapshots of database sessions and scan counters."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, isnotnull, when

from skyledger.functions.clock import DAY, MINUTE, to_micros, micros_between
from skyledger.functions.logic import integer_divide
from skyledger.functions.text import statement_shape
from skyledger.operators.timeline import with_previous

# Values the database reports for a statement the monitor lacks permission to view and for an idle session.
HIDDEN_STATEMENT = "<insufficient privilege>"
IDLE = "idle"

_TABLE_KEYS = ("schemaname", "relname")


def _filter_long_running(activity: DataFrame, min_age: timedelta) -> DataFrame:
    is_active = (col("query") != HIDDEN_STATEMENT) & (col("state") != IDLE)
    with_age = activity.withColumn(
        "age_us", micros_between("query_start", "sampled_at")
    )
    return with_age.filter(
        is_active
        & (col("pid") != col("monitor_pid"))
        & (col("age_us") > to_micros(min_age))
    )


def long_running_sessions(
    activity: DataFrame, min_age: timedelta = MINUTE
) -> DataFrame:
    """Return each snapshot's sessions whose statement is older than ``min_age``, most recently started first."""
    sessions = (
        _filter_long_running(activity, min_age)
        .select("sampled_at", "pid", "query_start")
        .distinct()
    )
    return sessions.orderBy(desc("query_start"), "sampled_at", "pid")


def slow_statement_shapes(
    activity: DataFrame, min_age: timedelta = MINUTE
) -> DataFrame:
    """Aggregate long-running statements by normalized text. An execution seen in several snapshots counts once."""
    executions = (
        _filter_long_running(activity, min_age)
        .groupBy("pid", "query_start", "query")
        .agg(F.max("age_us").alias("age_us"))
    )
    return executions.groupBy(statement_shape("query").alias("shape")).agg(
        count("*").alias("n_executions"),
        count_distinct("pid").alias("n_sessions"),
        F.sum("age_us").alias("total_age_us"),
        F.max("age_us").alias("max_age_us"),
    )


def full_scan_ranking(stats: DataFrame) -> DataFrame:
    """Rank snapshots of sequentially scanned tables by rows read, descending, with the average rows per scan."""
    counters = stats.select(
        *_TABLE_KEYS, "sampled_at", "seq_scan", "seq_tup_read", "idx_scan"
    )
    scanned = counters.filter(col("seq_scan") > 0).distinct()
    with_avg = scanned.withColumn(
        "avg", integer_divide(col("seq_tup_read"), col("seq_scan"))
    )
    return with_avg.orderBy(desc("seq_tup_read"), *_TABLE_KEYS, "sampled_at")


def scan_deltas(stats: DataFrame) -> DataFrame:
    """Compute the scans and rows read between consecutive snapshots. After a counter reset, the baseline is zero."""
    snapshots = stats.select(
        *_TABLE_KEYS, col("sampled_at").alias("ts"), "seq_scan", "seq_tup_read"
    ).distinct()
    lag_columns = {
        "previous_at": "ts",
        "scans_then": "seq_scan",
        "rows_then": "seq_tup_read",
    }
    lagged = with_previous(snapshots, lag_columns, _TABLE_KEYS, spans=[DAY]).filter(
        isnotnull("previous_at")
    )
    was_reset = (col("seq_scan") < col("scans_then")) | (
        col("seq_tup_read") < col("rows_then")
    )
    new_scans = col("seq_scan") - when(was_reset, 0).otherwise(col("scans_then"))
    new_rows = col("seq_tup_read") - when(was_reset, 0).otherwise(col("rows_then"))
    return lagged.select(
        *_TABLE_KEYS,
        col("ts").alias("sampled_at"),
        "previous_at",
        was_reset.alias("was_reset"),
        new_scans.alias("new_scans"),
        new_rows.alias("new_rows_read"),
        integer_divide(new_rows, new_scans).alias("rows_per_scan"),
    )
