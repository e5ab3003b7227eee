"""Streaming tables in which late events update existing rows that are nearby in event time.

State is kept in the target table. Each micro-batch reads back only the time ranges it affects.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    some,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import to_micros, micros_between
from skyledger.operators.filters import drop_null_timestamps
from skyledger.operators.footprint import Footprint
from skyledger.operators.multiset import COPIES, repeat_rows
from skyledger.operators.timeline import as_of_join, with_next
from skyledger.reports.events import extract_comments, extract_markers, readings
from skyledger.runtime import checkpoint, run_concurrently
from skyledger.streaming.deliveries import MicroBatch, Trigger, for_each_micro_batch
from skyledger.tables.monthly import MonthlyTable
from skyledger.tables.versioned import VersionedTable
from skyledger.tables.warehouse import Warehouse

# Sentinel in epoch microseconds, earlier than any real event.
_MIN_TIMESTAMP = -(2**62)


def _to_marker_rows(
    df: DataFrame, ts: Column | str, n_markers: Column | int, arrived: bool
) -> DataFrame:
    return df.select(ts, lit(n_markers), lit(arrived)).toDF(
        "ts", "n_markers", "arrived"
    )


class LivePeriods:
    """Maintains the observing periods between consecutive marker timestamps.

    A hidden sentinel period with no markers precedes the first marker. Every new marker, even the earliest
    so far, therefore falls within a stored period whose bounds give its previous and next markers.
    """

    def __init__(self, warehouse: Warehouse):
        schema = "observing_start timestamp, observing_end timestamp, n_markers bigint"
        self.table = VersionedTable(
            warehouse, "observing_periods", schema, ["observing_start"]
        )

    def start(self, telemetry: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        return for_each_micro_batch(
            extract_markers(telemetry).select("ts"), self.table, self._apply, trigger
        )

    def read(self) -> DataFrame:
        return self.table.read().filter(col("n_markers") > 0)

    def _apply(self, batch: MicroBatch) -> None:
        incoming = checkpoint(batch.rows)
        # This read may include stale periods. That is safe: their bounds are real markers and they are never rewritten.
        existing = self.table.read(
            batch.number,
            Footprint.of(incoming).overlaps("observing_start", "observing_end"),
        )
        marker_dfs = [
            _to_marker_rows(incoming, "ts", 1, arrived=True),
            _to_marker_rows(
                existing, "observing_start", col("n_markers"), arrived=False
            ),
            _to_marker_rows(existing, "observing_end", 0, arrived=False),
        ]
        if batch.number == 0:
            marker_dfs.append(
                _to_marker_rows(
                    incoming.sparkSession.range(1),
                    timestamp_micros(lit(_MIN_TIMESTAMP)),
                    0,
                    arrived=True,
                )
            )
        boundaries = (
            drop_null_timestamps(reduce(DataFrame.union, marker_dfs))
            .groupBy("ts")
            .agg(
                F.sum("n_markers").alias("n_markers"), some("arrived").alias("arrived")
            )
        )
        periods = with_next(
            boundaries, {"observing_end": "ts", "end_arrived": "arrived"}
        )
        changed = periods.filter(col("arrived") | col("end_arrived"))
        self.table.upsert(
            changed.withColumnRenamed("ts", "observing_start"), batch.number
        )


class CommentSeeing:
    """Enriches each comment with the latest seeing reading taken at most ``max_age`` before it.

    A stream-stream join would delay comments until the watermark passes and drop readings that arrive later.
    Instead, each comment is written immediately and updated if a better-matching reading arrives.
    """

    _OUTCOME = ("reading_ts", "seeing", COPIES)

    def __init__(
        self, warehouse: Warehouse, max_age: timedelta = timedelta(minutes=10)
    ):
        schema = f"ts timestamp, message string, reading_ts timestamp, seeing double, {COPIES} bigint"
        self.table = VersionedTable(
            warehouse, "comment_seeing", schema, ["ts", "message"]
        )
        self.readings = MonthlyTable(
            warehouse, "comment_seeing_readings", "ts timestamp, seeing double"
        )
        self.max_age = max_age

    def start(
        self, user_log: DataFrame, telemetry: DataFrame, trigger: Trigger = None
    ) -> StreamingQuery:
        events = (
            extract_comments(user_log)
            .drop("device")
            .unionByName(readings(telemetry), allowMissingColumns=True)
        )
        return for_each_micro_batch(events, self.table, self._apply, trigger)

    def read(self) -> DataFrame:
        return repeat_rows(self.table.read())

    def _apply(self, batch: MicroBatch) -> None:
        incoming = checkpoint(batch.rows)
        affected_ranges = Footprint.of(incoming).widened(later=self.max_age)
        # Duplicate readings do not affect the as-of join, so a retried micro-batch needs no deduplication.
        _, affected_comments = run_concurrently(
            incoming.sparkSession,
            [
                lambda: self.readings.append(
                    incoming.filter(isnotnull("seeing")), batch.load_id
                ),
                lambda: checkpoint(
                    self._comments_within(affected_ranges, incoming, batch.number)
                ),
            ],
        )
        candidates = self.readings.stored_within(
            affected_ranges.widened(earlier=self.max_age)
        )
        matched = as_of_join(
            affected_comments,
            candidates.select("ts", col("ts").alias("reading_ts"), "seeing"),
        )
        within_max_age = micros_between("reading_ts", "ts") <= to_micros(self.max_age)
        enriched = matched.withColumns(
            {name: when(within_max_age, col(name)) for name in ("reading_ts", "seeing")}
        )
        self.table.upsert(
            enriched.filter(~struct(*self._OUTCOME).eqNullSafe(col("stored"))),
            batch.number,
        )

    def _comments_within(
        self, affected_ranges: Footprint, arrived: DataFrame, version: int
    ) -> DataFrame:
        """Merge new and existing comments, summing their counts. ``stored`` holds the previously written values."""
        incoming = arrived.filter(isnotnull("message")).select(
            "ts", "message", lit(1).alias(COPIES)
        )
        existing = self.table.read(version, affected_ranges.contains()).withColumn(
            "stored", struct(*self._OUTCOME)
        )
        combined = existing.unionByName(incoming, allowMissingColumns=True)
        return combined.groupBy("ts", "message").agg(
            F.sum(COPIES).alias(COPIES), F.max("stored").alias("stored")
        )
