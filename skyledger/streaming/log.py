"""The observing log, updated incrementally from the user log, heartbeat and telemetry streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from skyledger.instrument import SETTING_NAMES
from skyledger.operators.joins import lookup_join
from skyledger.operators.widening import setting_rows
from skyledger.reports.events import (
    OBSERVATION,
    filter_comment_rows,
    observation_starts,
)
from skyledger.reports.logs import (
    COMMENT,
    LOG_COLUMNS,
    comment_entries,
    union_log_parts,
)
from skyledger.streaming.deliveries import MicroBatch, Trigger, for_each_micro_batch
from skyledger.tables.monthly import MonthlyTable
from skyledger.tables.versioned import VersionedTable
from skyledger.tables.warehouse import Warehouse


class LiveLog:
    """Appends comments and settings. Upserts observations, since a late heartbeat can move their start time earlier."""

    def __init__(self, warehouse: Warehouse):
        string_fields = ", ".join(
            f"{column} string" for column in (COMMENT, *SETTING_NAMES)
        )
        self.entries = MonthlyTable(
            warehouse, "log_entries", f"ts timestamp, {string_fields}"
        )
        self.observations = VersionedTable(
            warehouse,
            "log_observations",
            "obsname string, observer string, ts timestamp",
            OBSERVATION,
        )

    def start(
        self,
        user_log: DataFrame,
        heartbeats: DataFrame,
        telemetry: DataFrame,
        trigger: Trigger = None,
    ) -> list[StreamingQuery]:
        entries = union_log_parts(
            [comment_entries(filter_comment_rows(user_log)), setting_rows(telemetry)]
        ).drop("ts_utc")
        return [
            for_each_micro_batch(entries, self.entries, self._append_entries, trigger),
            for_each_micro_batch(
                heartbeats, self.observations, self._update_observations, trigger
            ),
        ]

    def read(self) -> DataFrame:
        return union_log_parts([self.observations.read(), self.entries.read()]).select(
            *LOG_COLUMNS
        )

    def _append_entries(self, batch: MicroBatch) -> None:
        self.entries.append(batch.rows, batch.load_id, batch.is_repeat)

    def _update_observations(self, batch: MicroBatch) -> None:
        existing = self.observations.read(batch.number).withColumnRenamed(
            "ts", "known_since"
        )
        joined = lookup_join(observation_starts(batch.rows), existing, OBSERVATION)
        new_or_earlier = joined.filter(
            isnull("known_since") | (col("ts") < col("known_since"))
        )
        self.observations.upsert(new_or_earlier, batch.number)
