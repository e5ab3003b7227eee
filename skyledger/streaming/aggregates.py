"""Tables maintained by native streaming aggregations. Each micro-batch upserts only the rows it changed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import to_micros
from skyledger.operators.widening import setting_reports
from skyledger.reports.events import readings
from skyledger.runtime import shuffle_partitions_of
from skyledger.streaming.deliveries import MicroBatch, Trigger, for_each_micro_batch
from skyledger.tables.versioned import VersionedTable
from skyledger.tables.warehouse import Warehouse

# Tasks partially aggregate before the shuffle and key cardinality is low, so a few state stores
# are enough on any cluster. Each additional store would write its own files for every micro-batch.
STATE_PARTITIONS = 4


def _start_upsert_stream(
    aggregation: DataFrame, table: VersionedTable, trigger: Trigger
) -> StreamingQuery:
    def upsert_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows, batch.number)

    with shuffle_partitions_of(aggregation.sparkSession, STATE_PARTITIONS):
        return for_each_micro_batch(
            aggregation, table, upsert_batch, trigger, mode="update"
        )


class InstrumentState(VersionedTable):
    """The latest value and report count for each setting."""

    def __init__(self, warehouse: Warehouse):
        schema = "setting string, setting_value string, reported_at timestamp, n_reports bigint"
        super().__init__(warehouse, "instrument_state", schema, ["setting"])

    def start(self, telemetry: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        latest = F.max(struct(col("ts").alias("reported_at"), "setting_value")).alias(
            "newest"
        )
        state = (
            setting_reports(telemetry)
            .groupBy("setting")
            .agg(latest, count("*").alias("n_reports"))
        )
        return _start_upsert_stream(
            state.select("setting", "newest.*", "n_reports"), self, trigger
        )


class SeeingWindows(VersionedTable):
    """Seeing statistics over sliding windows. State size scales with the time range covered, not the data volume."""

    def __init__(
        self,
        warehouse: Warehouse,
        length: timedelta = timedelta(minutes=10),
        step: timedelta = timedelta(minutes=2),
    ):
        schema = "window_start timestamp, n_readings bigint, min_seeing double, mean_seeing double, max_seeing double"
        super().__init__(warehouse, "seeing_windows", schema, ["window_start"])
        self.length, self.step = length, step

    def start(self, telemetry: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        window = F.window(
            "ts",
            f"{to_micros(self.length)} microseconds",
            f"{to_micros(self.step)} microseconds",
        )
        window_stats = (
            readings(telemetry)
            .groupBy(window)
            .agg(
                count("*").alias("n_readings"),
                F.min("seeing").alias("min_seeing"),
                avg("seeing").alias("mean_seeing"),
                F.max("seeing").alias("max_seeing"),
            )
        )
        return _start_upsert_stream(
            window_stats.withColumn("window_start", col("window.start")), self, trigger
        )
