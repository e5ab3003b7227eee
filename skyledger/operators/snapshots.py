"""Point-in-time snapshots of multiple time series, computed without sorting their full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from skyledger.functions.clock import (
    MIN_TIMESTAMP,
    MICROSECOND,
    instant,
    shift_timestamp,
)
from skyledger.operators.filters import drop_null_timestamps
from skyledger.operators.intervals import join_disjoint_periods
from skyledger.operators.timeline import forward_fill, with_previous


def snapshots_at(
    timestamps: DataFrame, updates: DataFrame, setting_names: Sequence[str]
) -> DataFrame:
    """Return each setting's latest value as of each distinct ``ts`` in ``timestamps``, with one column per setting.

    ``updates`` has ``setting``, ``ts`` and ``setting_value``. Each update is assigned to the first snapshot at or
    after it, and only the latest per setting is kept, so the window functions process one row per snapshot.
    """
    snapshot_times = drop_null_timestamps(timestamps).select("ts").distinct()
    since = coalesce(
        shift_timestamp("_previous", MICROSECOND), instant(MIN_TIMESTAMP)
    ).alias("_since")
    periods = with_previous(snapshot_times, {"_previous": "ts"}).select(
        since, shift_timestamp("ts", MICROSECOND).alias("_until")
    )
    joined = join_disjoint_periods(updates, periods, ("_since", "_until"))

    # Values repeat, so hash-aggregating first shrinks the input to the sort that max() over structs requires.
    last_seen = joined.groupBy("_until", "setting", "setting_value").agg(
        F.max("ts").alias("_seen")
    )
    aligned = last_seen.withColumn(
        "ts", shift_timestamp("_until", -MICROSECOND)
    ).unionByName(snapshot_times, allowMissingColumns=True)
    update = struct("_seen", "setting_value")
    latest_values = (
        F.max(when(col("setting") == name, update))["setting_value"].alias(name)
        for name in setting_names
    )
    return forward_fill(aligned.groupBy("ts").agg(*latest_values)).drop("until")
