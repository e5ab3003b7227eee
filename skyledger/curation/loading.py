"""Curated table loads: validate rows, write the valid ones, quarantine the rest and publish changes."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    every,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from skyledger.curation.feed import ChangeFeed
from skyledger.curation.rules import (
    DUPLICATE_KEY,
    KEY_TIE_BREAK,
    TableRules,
    rejection_reason,
)
from skyledger.functions.clock import TimestampLike
from skyledger.instrument import BACKFILL_ALLOWLIST, COMMENT_CODE, EmitterFilter
from skyledger.operators.filters import (
    filter_allowlist,
    filter_between,
    filter_event_code,
    filter_since,
    is_allowlisted,
)
from skyledger.operators.footprint import Footprint
from skyledger.operators.joins import lookup_join, bloom_prefilter
from skyledger.operators.multiset import subtract
from skyledger.runtime import cached, checkpoint, run_concurrently, materialize
from skyledger.tables.base import LOAD_ID, SOURCE_FILE, AppendTable, with_source_file
from skyledger.tables.monthly import MonthlyTable
from skyledger.tables.warehouse import Warehouse


class LoadRejectedError(Exception):
    """Raised when a strict load finds invalid rows. Nothing has been written."""

    def __init__(self, table: str, reasons: dict[str, int]):
        super().__init__(
            f"Nothing was stored in {table}. Bad rows by reason: {reasons}"
        )
        self.reasons = reasons


def select_telemetry(
    raw: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Select the allowlisted telemetry to backfill for an inclusive time range."""
    return filter_allowlist(filter_between(raw, start, end), BACKFILL_ALLOWLIST)


def select_user_log(raw: DataFrame, since: TimestampLike) -> DataFrame:
    """Select the operator comments to backfill."""
    return filter_event_code(filter_since(raw, since), COMMENT_CODE)


class CuratedTable:
    """A month-partitioned table with enforced constraints, a rejects table and an optional change feed.

    Batch and streaming jobs share the same load path. Every input row ends up in ``table`` or ``rejects``.
    """

    def __init__(self, warehouse: Warehouse, rules: TableRules, publish: bool = False):
        self.rules = rules
        self.table = MonthlyTable(warehouse, rules.name, rules.schema)
        self.rejects = AppendTable(
            warehouse, f"{rules.name}_rejects", f"{rules.schema}, reason string"
        )
        self.feed = ChangeFeed(warehouse, rules.channel) if publish else None

    def load(
        self, events: DataFrame, load_id: str, resume: bool = True, strict: bool = False
    ) -> None:
        """Append events to the provisioned months without modifying existing rows or creating partitions.

        Retrying with the same events and ``load_id`` is idempotent: it finishes an interrupted load and adds
        nothing to a completed one. ``resume=False`` skips that check for an id known to be new. With
        ``strict``, any invalid row raises ``LoadRejectedError`` before anything is written.
        """
        with self._judged(events, self.table.months(), strict, load_id) as (
            accepted,
            rejected,
        ):

            def write_and_publish() -> None:
                self.table.append(accepted, load_id, resume)
                if self.feed:
                    self.feed.publish(accepted, load_id, resume)

            write_rejects = partial(self.rejects.append, rejected, load_id, resume)
            run_concurrently(events.sparkSession, [write_and_publish, write_rejects])

    def rebuild(
        self, events: DataFrame, months: Sequence[str], strict: bool = False
    ) -> None:
        """Overwrite the table with the given events and month partitions. Existing rows are preserved on failure."""
        load_id = f"rebuild-{uuid.uuid4().hex}"
        with self._judged(events, months, strict) as (accepted, rejected):
            writes = partial(self.table.stage_load, accepted), partial(
                self.rejects.stage_load, rejected
            )
            staged_rows, staged_rejects = run_concurrently(
                events.sparkSession, [partial(write, load_id) for write in writes]
            )
        self.table.switch(staged_rows, dropped=self.table.partitions(), ensured=months)
        self.rejects.switch(staged_rejects)

    def clear(self) -> None:
        """Truncate the table, keeping its month partitions provisioned."""
        self.table.clear()
        self.rejects.clear()

    def reload(self, events: DataFrame) -> None:
        """Overwrite the table's rows, keeping the same month partitions."""
        self.rebuild(events, self.table.months())

    @contextmanager
    def _judged(
        self,
        events: DataFrame,
        months: Sequence[str],
        strict: bool,
        load_id: str | None = None,
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield accepted rows and rejected rows with a ``reason``. Without ``load_id``, treat the table as empty.

        The result is cached, so events are read and validated only once across all downstream writes.
        """
        incoming = with_source_file(events).select(*self.table.columns, SOURCE_FILE)
        with cached(
            incoming.withColumn("reason", rejection_reason(self.rules, months))
        ) as validated:
            accepted, rejected = validated.filter(isnull("reason")).drop(
                "reason"
            ), validated.filter(isnotnull("reason"))
            if self.rules.keyed:
                accepted, duplicates = self._settle_keys(accepted, load_id)
                rejected = rejected.unionByName(
                    duplicates.withColumn("reason", lit(DUPLICATE_KEY))
                )
            if strict and (
                reasons := dict(rejected.groupBy("reason").count().collect())
            ):
                raise LoadRejectedError(self.rules.name, reasons)
            yield accepted, rejected

    def _settle_keys(
        self, events: DataFrame, load_id: str | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split events into accepted rows and duplicates, checking only conflicting keys for duplicates.

        Keys written by an earlier attempt of the same load do not count as conflicts. Ties are broken on all
        columns, so retries deterministically select the same row.
        """
        sort_cols = [*KEY_TIE_BREAK, *events.drop("ts", *KEY_TIE_BREAK).columns]
        nulls_last_key = struct(
            *(expr for name in sort_cols for expr in (isnull(name), col(name)))
        )
        candidates = events.select("ts", nulls_last_key.alias("claim"))
        if load_id is not None:
            existing = self.table.stored_within(Footprint.of(events)).filter(
                col(LOAD_ID) != load_id
            )
            candidates = candidates.unionByName(
                existing.select("ts"), allowMissingColumns=True
            )
        key_summary = candidates.groupBy("ts").agg(
            F.min("claim").alias("best"),
            every(isnotnull("claim")).alias("free"),
            count("*").alias("n_claims"),
        )
        deduplicated = materialize(
            key_summary.filter(isnotnull("best")).select(
                "ts", "best.*", "free", "n_claims"
            )
        )
        accepted = deduplicated.filter("free").select(*events.columns)
        conflicts = deduplicated.filter("n_claims > 1")
        return accepted, subtract(
            *(bloom_prefilter(df, conflicts, ["ts"]) for df in (events, accepted))
        )


def load_batches_atomically(
    deliveries: DataFrame,
    curated: CuratedTable,
    allowlist: Sequence[EmitterFilter] = BACKFILL_ALLOWLIST,
) -> DataFrame:
    """Load each batch's allowlisted rows only if all are valid, and return a summary per ``batch_id``.

    All batches are validated in one aggregation and stored in one write, regardless of how many there are.
    Invalid rows are written to the rejects table under their batch's load id.
    """
    if curated.rules.keyed or curated.feed:
        raise ValueError(
            "A table with a key or a feed takes its batches one by one, as strict loads."
        )
    is_selected = is_allowlisted(allowlist)
    validated = deliveries.withColumns(
        {
            LOAD_ID: concat(lit("batch-"), col("batch_id").cast("string")),
            "reason": when(
                is_selected, rejection_reason(curated.rules, curated.table.months())
            ),
        }
    )
    batch_stats = checkpoint(
        validated.groupBy("batch_id", LOAD_ID).agg(
            count_if(is_selected).alias("n_selected"), count("reason").alias("n_bad")
        )
    )
    is_rejected = col("n_bad") > 0
    accepted = lookup_join(
        validated.filter(is_selected),
        batch_stats.filter(is_rejected),
        ["batch_id"],
        "left_anti",
    )
    invalid_rows = validated.filter(is_selected & isnotnull("reason"))
    run_concurrently(
        deliveries.sparkSession,
        [
            lambda: curated.table.append_loads(accepted),
            lambda: curated.rejects.append_loads(invalid_rows),
        ],
    )
    stored_counts = (
        curated.table.stored().groupBy(LOAD_ID).agg(count("*").alias("n_stored"))
    )
    return batch_stats.join(stored_counts, LOAD_ID, "left").select(
        "batch_id",
        when(is_rejected, "refused").otherwise("loaded").alias("outcome"),
        "n_selected",
        "n_bad",
        zeroifnull("n_stored").alias("n_stored"),
    )
