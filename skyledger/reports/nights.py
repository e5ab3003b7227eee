"""Per-night summaries, telemetry gap detection and the nightly log table."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lead, zeroifnull

from skyledger.functions.clock import to_micros, micros_between, night, slot
from skyledger.functions.payload import with_fields
from skyledger.instrument import SETTING_NAMES
from skyledger.operators.filters import drop_null_timestamps
from skyledger.operators.multiset import count_copies
from skyledger.operators.ordering import cluster_by_auto_sized
from skyledger.operators.quantiles import medians
from skyledger.reports.events import (
    OBSERVATION,
    OBSERVATION_FIELDS,
    extract_comments,
    readings,
)
from skyledger.reports.logs import COMMENT, LOG_COLUMNS
from skyledger.runtime import checkpoint
from skyledger.tables.base import Table
from skyledger.tables.warehouse import Warehouse


def summarize_nights(
    telemetry: DataFrame, user_log: DataFrame, heartbeats: DataFrame
) -> DataFrame:
    """Return one summary row for each night with data in any source."""
    night_col = night().alias("night")
    telemetry_counts = (
        drop_null_timestamps(telemetry)
        .groupBy(night_col)
        .agg(
            count("*").alias("n_telemetry"), count_distinct("device").alias("n_devices")
        )
    )
    observation_counts = (
        with_fields(drop_null_timestamps(heartbeats), OBSERVATION_FIELDS)
        .groupBy(night_col)
        .agg(
            count_distinct("obsname").alias("n_obsnames"),
            count_distinct("observer").alias("n_observers"),
        )
    )
    comment_counts = (
        extract_comments(user_log)
        .groupBy(night_col)
        .agg(count("*").alias("n_comments"))
    )
    log_nights = drop_null_timestamps(user_log).select(night_col).distinct()
    histogram = count_copies(readings(telemetry).select(night_col, "seeing"))
    metrics = medians(histogram, ["night"], "seeing", "median_seeing")
    for df in (telemetry_counts, observation_counts, comment_counts, log_nights):
        metrics = metrics.unionByName(df, allowMissingColumns=True)
    count_cols = ("n_telemetry", "n_devices", "n_obsnames", "n_observers", "n_comments")
    return metrics.groupBy("night").agg(
        *(zeroifnull(F.max(name)).alias(name) for name in count_cols),
        F.max("median_seeing").alias("median_seeing"),
    )


def device_activity(
    telemetry: DataFrame, bucket_width: timedelta, *group_cols: str
) -> DataFrame:
    """Aggregate ``first_ts``, ``last_ts`` and ``n_rows`` per device and time bucket.

    A gap longer than ``bucket_width`` cannot fit inside a bucket, so this pre-aggregation preserves all such gaps.
    """
    return (
        telemetry.dropna(subset=["ts", "device"])
        .groupBy("device", *group_cols, slot("ts", bucket_width).alias("_slot"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_rows"),
        )
        .drop("_slot")
    )


def find_device_gaps(
    telemetry: DataFrame, threshold: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return gaps longer than ``threshold`` between a device's consecutive events within one night."""
    activity = device_activity(
        telemetry.withColumn("night", night()), threshold, "night"
    )
    next_ts = lead("first_ts").over(
        Window.partitionBy("device", "night").orderBy("first_ts")
    )
    gaps = activity.select(
        "device", col("last_ts").alias("silent_from"), next_ts.alias("silent_until")
    )
    gaps_with_duration = gaps.withColumn(
        "silent_us", micros_between("silent_from", "silent_until")
    )
    return gaps_with_duration.filter(col("silent_us") > to_micros(threshold))


class NightlyLogs(Table):
    """Log entries partitioned by night. Reading a partition's files in name order yields time order."""

    def __init__(self, warehouse: Warehouse):
        schema = ", ".join(f"{column} string" for column in LOG_COLUMNS)
        super().__init__(warehouse, "nightly_log", schema, "night date")

    def replace_nights(self, entries: DataFrame) -> None:
        """Write the output of ``nightly_entries``, overwriting only the night partitions it contains."""
        self.replace_partitions(
            cluster_by_auto_sized(checkpoint(entries), ["night", "ts"])
        )

    def contents(self) -> DataFrame:
        """Return entry counts by type and the first and last timestamp for each stored night."""
        # Cast to timestamp, because min/max on a string would make Spark use a sort-based aggregation.
        entry_ts = col("ts_utc").cast("timestamp_ntz")
        return (
            self.stored()
            .groupBy("night")
            .agg(
                count(coalesce(*OBSERVATION)).alias("n_observations"),
                count(COMMENT).alias("n_comments"),
                count(coalesce(*SETTING_NAMES)).alias("n_setting_rows"),
                F.min(entry_ts).cast("string").alias("first_ts_utc"),
                F.max(entry_ts).cast("string").alias("last_ts_utc"),
            )
        )
