"""Streaming curation: route each accepted event to its monthly partition by event time, however late it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.curation.loading import CuratedTable
from skyledger.curation.rules import TELEMETRY, USER_LOG
from skyledger.instrument import COMMENT_CODE, LIVE_ALLOWLIST
from skyledger.operators.filters import filter_allowlist, filter_event_code
from skyledger.streaming.deliveries import MicroBatch, Trigger, for_each_micro_batch
from skyledger.tables.warehouse import Warehouse


def route(
    events: DataFrame, curated: CuratedTable, trigger: Trigger = None
) -> StreamingQuery:
    """Load a stream into a curated table, refreshing the list of monthly partitions for every micro-batch."""

    def load_batch(batch: MicroBatch) -> None:
        curated.load(batch.rows, batch.load_id, resume=batch.is_repeat)

    return for_each_micro_batch(events, curated.table, load_batch, trigger)


def route_telemetry(
    telemetry: DataFrame, curated: CuratedTable, trigger: Trigger = None
) -> StreamingQuery:
    return route(filter_allowlist(telemetry, LIVE_ALLOWLIST), curated, trigger)


def route_user_log(
    user_log: DataFrame, curated: CuratedTable, trigger: Trigger = None
) -> StreamingQuery:
    return route(filter_event_code(user_log, COMMENT_CODE), curated, trigger)


class CurationService:
    """Curates the telemetry and user log streams and publishes the stored rows. Safe to stop at any point."""

    def __init__(self, warehouse: Warehouse):
        self.telemetry = CuratedTable(warehouse, TELEMETRY, publish=True)
        self.user_log = CuratedTable(warehouse, USER_LOG, publish=True)

    @property
    def tables(self) -> tuple[CuratedTable, CuratedTable]:
        return self.telemetry, self.user_log

    def start(
        self, telemetry: DataFrame, user_log: DataFrame, trigger: Trigger = None
    ) -> list[StreamingQuery]:
        return [
            route_telemetry(telemetry, self.telemetry, trigger),
            route_user_log(user_log, self.user_log, trigger),
        ]
