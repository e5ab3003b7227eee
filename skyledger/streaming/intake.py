"""Streaming ingestion of JSON relay files and change feed messages as typed events."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skyledger.curation.feed import ChangeFeed
from skyledger.runtime import cached, run_concurrently
from skyledger.sources import archive
from skyledger.sources.lines import BLANK, LOADED, parse_lines, stream_lines, with_event
from skyledger.streaming.deliveries import MicroBatch, Trigger, for_each_micro_batch
from skyledger.tables.base import AppendTable
from skyledger.tables.monthly import MonthlyTable
from skyledger.tables.warehouse import Warehouse


class RelayIngestor:
    """Ingests each JSON-lines file in a folder exactly once. Malformed lines are quarantined unmodified."""

    def __init__(self, warehouse: Warehouse):
        self.table = MonthlyTable(
            warehouse, "relayed_telemetry", archive.TELEMETRY_SCHEMA
        )
        schema = "file_name string, raw_line string, outcome string"
        self.quarantine = AppendTable(warehouse, "relay_quarantine", schema)

    def start(
        self, folder: str, trigger: Trigger = None, max_bytes: int | None = None
    ) -> StreamingQuery:
        lines = parse_lines(stream_lines(self.table.spark, folder, max_bytes)).filter(
            col("outcome") != BLANK
        )
        return for_each_micro_batch(lines, self.table, self._load, trigger)

    def _load(self, batch: MicroBatch) -> None:
        is_valid = col("outcome") == LOADED
        with cached(batch.rows) as lines:
            run_concurrently(
                lines.sparkSession,
                [
                    lambda: self.table.append(
                        lines.filter(is_valid), batch.load_id, batch.is_repeat
                    ),
                    lambda: self.quarantine.append(
                        lines.filter(~is_valid), batch.load_id, batch.is_repeat
                    ),
                ],
            )


class Replica:
    """A replica of the published rows, built solely from change feed messages."""

    def __init__(self, warehouse: Warehouse):
        self.table = MonthlyTable(
            warehouse, "replica", f"channel string, {archive.USER_LOG}"
        )

    def start(
        self, feeds: Sequence[ChangeFeed], trigger: Trigger = None
    ) -> StreamingQuery:
        messages = reduce(DataFrame.unionByName, [feed.listen() for feed in feeds])
        return for_each_micro_batch(
            with_event(messages, "payload"), self.table, self._append, trigger
        )

    def _append(self, batch: MicroBatch) -> None:
        self.table.append(batch.rows, batch.load_id, batch.is_repeat)
