"""Streaming tables for monitoring device event rates and uptime.

State is kept in the target table. Each micro-batch reads back only the time ranges it affects.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, row_number, some
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import floor_to, to_micros, micros_between
from skyledger.operators.filters import drop_null_timestamps
from skyledger.operators.footprint import Footprint
from skyledger.operators.joins import bloom_prefilter
from skyledger.operators.multiset import (
    COPIES,
    DIGEST_COLUMNS,
    count_copies,
    with_digest,
)
from skyledger.reports.nights import device_activity
from skyledger.runtime import run_concurrently, materialize
from skyledger.streaming.deliveries import MicroBatch, Trigger, for_each_micro_batch
from skyledger.tables.base import LOAD_ID
from skyledger.tables.monthly import MonthlyTable
from skyledger.tables.versioned import RETRACTED, VersionedTable
from skyledger.tables.warehouse import Warehouse


def _union_with_stored(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    return incoming.withColumn("arrived", lit(True)).unionByName(
        existing.withColumn("arrived", lit(False))
    )


class DeviceRates(VersionedTable):
    """Total and distinct row counts per device and tumbling window.

    Duplicates can arrive weeks after the original. Tracking every event would outgrow a state store,
    so digests of the distinct events are kept in a separate monthly table for deduplication.
    """

    def __init__(self, warehouse: Warehouse, width: timedelta = timedelta(minutes=5)):
        schema = (
            "window_start timestamp, device string, n_rows bigint, n_distinct bigint"
        )
        super().__init__(warehouse, "device_rates", schema, ["window_start", "device"])
        digest_schema = "window_start timestamp, " + ", ".join(
            f"{column} bigint" for column in DIGEST_COLUMNS
        )
        self.seen = MonthlyTable(
            warehouse, "device_rates_seen", digest_schema, time="window_start"
        )
        self.width = width

    def start(self, telemetry: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        hashed = with_digest(
            drop_null_timestamps(telemetry), ["ts", "device", "msg", "ec"]
        )
        events = hashed.select(
            floor_to("ts", self.width).alias("window_start"), "device", *DIGEST_COLUMNS
        )
        return for_each_micro_batch(events, self, self._apply, trigger)

    def _apply(self, batch: MicroBatch) -> None:
        incoming = materialize(count_copies(batch.rows))
        # One row per window, so the broadcast size is bounded by the time range covered.
        windows = incoming.select("window_start").distinct()
        affected_ranges = Footprint.of(windows.toDF("ts"))
        seen = self.seen.stored_within(affected_ranges).filter(
            col(LOAD_ID) != batch.load_id
        )
        candidates = bloom_prefilter(
            seen.join(broadcast(windows), "window_start", "left_semi"),
            incoming,
            DIGEST_COLUMNS,
        )
        unseen = materialize(
            incoming.join(
                candidates.select(*DIGEST_COLUMNS), list(DIGEST_COLUMNS), "left_anti"
            )
        )

        row_counts = incoming.select(
            *self.keys, col(COPIES).alias("n_rows"), lit(0).alias("n_distinct")
        )
        increments = row_counts.union(unseen.select(*self.keys, lit(0), lit(1)))
        existing = self.read(batch.number, affected_ranges.contains("window_start"))
        totals = (
            _union_with_stored(increments, existing)
            .groupBy(*self.keys)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_distinct").alias("n_distinct"),
                some("arrived").alias("changed"),
            )
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.seen.append(unseen, batch.load_id, batch.is_repeat),
                lambda: self.upsert(totals.filter("changed"), batch.number),
            ],
        )


class DeviceUptime(VersionedTable):
    """Device uptime sessions, in which consecutive events are at most ``max_gap`` apart.

    Each micro-batch is pre-aggregated to one row per device and time bucket of width ``max_gap``,
    so even the busiest device contributes only a few dozen rows per day to the merge.
    """

    def __init__(
        self, warehouse: Warehouse, max_gap: timedelta = timedelta(minutes=30)
    ):
        schema = "device string, first_ts timestamp, last_ts timestamp, n_rows bigint"
        super().__init__(warehouse, "device_uptime", schema, ["device", "first_ts"])
        self.max_gap = max_gap

    def start(self, telemetry: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        return for_each_micro_batch(
            telemetry.select("ts", "device"), self, self._apply, trigger
        )

    def _apply(self, batch: MicroBatch) -> None:
        # Sessions only grow, so if a stale row overlaps the affected ranges, the row that supersedes it does too.
        affected_ranges = Footprint.of(batch.rows).widened(self.max_gap, self.max_gap)
        existing = self.read(
            batch.number, affected_ranges.overlaps("first_ts", "last_ts")
        )
        intervals = _union_with_stored(
            device_activity(batch.rows, self.max_gap), existing
        )

        device_window = Window.partitionBy("device").orderBy("first_ts", "arrived")
        prev_end = F.max("last_ts").over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized = intervals.withColumn(
            "after_gap", micros_between(prev_end, "first_ts") > to_micros(self.max_gap)
        )
        sessionized = sessionized.withColumn(
            "stretch", count_if("after_gap").over(device_window)
        )

        session_window = Window.partitionBy("device", "stretch").orderBy(
            "first_ts", "arrived"
        )
        full_session_window = session_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        merged = sessionized.withColumns(
            {
                "last_ts": F.max("last_ts").over(full_session_window),
                "n_rows": F.sum("n_rows").over(full_session_window),
                "changed": some("arrived").over(full_session_window),
                RETRACTED: row_number().over(session_window) > 1,
            }
        )
        self.upsert(
            merged.filter(col("changed") & ~(col(RETRACTED) & col("arrived"))),
            batch.number,
        )
