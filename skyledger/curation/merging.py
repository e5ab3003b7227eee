"""Merge redelivered and backfilled events into tables that may already contain some of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from skyledger.curation.rules import KEY_TIE_BREAK, deduplicate_by_ts
from skyledger.functions.clock import TimestampLike
from skyledger.operators.filters import filter_between
from skyledger.operators.footprint import Footprint
from skyledger.operators.joins import lookup_join, bloom_prefilter
from skyledger.operators.multiset import (
    COPIES,
    DIGEST_COLUMNS,
    count_copies,
    repeat_rows,
    subtract,
    with_digest,
)
from skyledger.operators.ordering import ascending, first_per_key
from skyledger.runtime import checkpoint, run_concurrently, materialize
from skyledger.sources import archive
from skyledger.tables.base import AppendTable
from skyledger.tables.monthly import MONTH, UNDATED_PARTITION, MonthlyTable
from skyledger.tables.versioned import VersionedTable
from skyledger.tables.warehouse import Warehouse


def merge_backfill(
    table: MonthlyTable,
    events: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    load_id: str,
) -> None:
    """Merge ``events`` in an inclusive time range into a keyless table, preserving their duplicate counts.

    Only missing copies are appended and nothing is deleted, so the merge is idempotent.
    """
    incoming = filter_between(events, start, end).select(*table.columns)
    table.append(subtract(incoming, table.read_between(start, end)), load_id)


def merge_redelivered(
    table: MonthlyTable, deliveries: DataFrame, load_id: str
) -> DataFrame:
    """Merge redelivered events into a keyless table, up to each event's maximum count in any one batch.

    Duplicates within a batch are separate occurrences, while duplicates across batches are redeliveries.
    Only missing copies are appended, so the merge is idempotent and independent of batch order.
    Returns the events whose count increased, with ``n_before`` and ``n_after``. For existing rows, only the
    digests of possible matches are shuffled.
    """
    batch_counts = count_copies(deliveries.select("batch_id", *table.columns))
    max_counts = batch_counts.groupBy(*table.columns).agg(
        F.max(COPIES).alias("n_after")
    )
    target_counts = materialize(with_digest(max_counts, table.columns))
    existing = table.stored().filter(
        Footprint.of(target_counts).contains_month(MONTH)
        | (col(MONTH) == UNDATED_PARTITION)
    )
    existing_counts = count_copies(
        bloom_prefilter(
            with_digest(existing, table.columns).select(*DIGEST_COLUMNS),
            target_counts,
            DIGEST_COLUMNS,
        )
    )

    counts = target_counts.join(
        existing_counts, list(DIGEST_COLUMNS), "left"
    ).withColumn("n_before", zeroifnull(COPIES))
    changes = materialize(
        counts.filter("n_after > n_before").select(
            *table.columns, "n_before", "n_after"
        )
    )
    table.append(
        repeat_rows(changes.withColumn(COPIES, col("n_after") - col("n_before"))),
        load_id,
    )
    return changes


class MergedLog:
    """An operator log keyed by ``ts`` that accepts late-arriving batches through insert-only merges."""

    def __init__(self, warehouse: Warehouse):
        self.table = MonthlyTable(
            warehouse, "merged_user_log", f"{archive.USER_LOG}, batch_id bigint"
        )
        self.conflicts = AppendTable(
            warehouse, "merged_user_log_conflicts", archive.SCHEMAS["user_log_resend"]
        )

    def start_from(self, comments: DataFrame) -> None:
        """Overwrite the log with ``comments``, deduplicated by timestamp."""
        staged = self.table.stage_load(
            deduplicate_by_ts(comments).withColumn("batch_id", lit(None)), "start"
        )
        self.table.switch(staged, dropped=self.table.partitions())
        self.conflicts.clear()

    def merge(self, deliveries: DataFrame, load_id: str) -> None:
        """Insert the earliest delivery per new ``ts``, and record rows that differ from the stored one as conflicts."""
        existing = self.table.stored_within(Footprint.of(deliveries)).select(
            *self.table.columns
        )
        earliest = first_per_key(
            deliveries, ["ts"], ascending(["received_at", "batch_id", *KEY_TIE_BREAK])
        )
        content = struct("device", "ec", "msg")
        existing_content = existing.select("ts", content.alias("_stored"))
        joined = checkpoint(earliest.join(existing_content, "ts", "left"))
        resolved_content = joined.select(
            "ts", coalesce("_stored", content).alias("_winner")
        )
        conflicts = (
            lookup_join(deliveries, resolved_content, ["ts"])
            .filter(content != col("_winner"))
            .drop("_winner")
        )
        run_concurrently(
            deliveries.sparkSession,
            [
                lambda: self.table.append(joined.filter(isnull("_stored")), load_id),
                lambda: self.conflicts.append(
                    subtract(conflicts, self.conflicts.read()), load_id
                ),
            ],
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(MONTH)


class LatestState:
    """The latest payload per emitter. Timestamp ties are broken by payload, descending with nulls last."""

    _EMITTER = ("device", "ec")

    def __init__(self, warehouse: Warehouse):
        schema = "device string, ec string, ts timestamp, msg string"
        self.table = VersionedTable(warehouse, "latest_state", schema, self._EMITTER)

    def update(self, telemetry: DataFrame, version: int) -> None:
        """Upsert a batch of telemetry, writing only emitters that are new or have a newer state."""
        valid_rows = telemetry.dropna(subset=["ts", *self._EMITTER]).select(
            *self._EMITTER, "ts", "msg"
        )
        latest = first_per_key(
            valid_rows, self._EMITTER, [desc("ts"), desc_nulls_last("msg")]
        )
        state = struct("ts", "msg")
        existing = self.table.read(before=version).select(
            *self._EMITTER, state.alias("_stored")
        )
        joined = latest.join(existing, list(self._EMITTER), "left")
        self.table.upsert(
            joined.filter(isnull("_stored") | (state > col("_stored"))), version
        )

    def read(self) -> DataFrame:
        return self.table.read()
