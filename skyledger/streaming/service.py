"""Streaming curation of watched folders, with reconciliation counts for every line and row received."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from skyledger.curation.loading import CuratedTable
from skyledger.curation.rules import PARTITION_REJECTION_REASONS
from skyledger.functions.logic import is_true
from skyledger.instrument import COMMENT_CODE, LIVE_ALLOWLIST
from skyledger.operators.filters import is_allowlisted
from skyledger.runtime import cached, run_concurrently
from skyledger.sources import archive
from skyledger.sources.lines import BLANK, LOADED, file_name, parse_lines, stream_lines
from skyledger.streaming.deliveries import MicroBatch, Trigger, for_each_micro_batch
from skyledger.streaming.routing import CurationService
from skyledger.tables.base import SOURCE_FILE, AppendTable
from skyledger.tables.warehouse import Warehouse

COUNT_COLUMNS = (
    "n_received",
    "n_unreadable",
    "n_ignored",
    "n_no_month",
    "n_refused",
    "n_stored",
    "n_published",
)


def _to_count_rows(df: DataFrame, count_column: str) -> DataFrame:
    return df.select(SOURCE_FILE, lit(1).alias(count_column))


class _SourceIngestor:
    """Loads one source into its curated table and records per-file counts of received and ignored rows."""

    def __init__(self, curated: CuratedTable, row_filter: Column):
        self.curated = curated
        self.wanted = is_true(row_filter)
        name = f"{curated.rules.name}_receipts"
        self.receipts = AppendTable(
            curated.table.warehouse, name, "n_received bigint, n_ignored bigint"
        )

    def take(
        self, df: DataFrame, batch: MicroBatch, received: Column, readable: Column
    ) -> None:
        counts_df = df.groupBy(SOURCE_FILE).agg(
            count_if(received).alias("n_received"),
            count_if(readable & ~self.wanted).alias("n_ignored"),
        )
        writes = partial(self.curated.load, df.filter(readable & self.wanted)), partial(
            self.receipts.append, counts_df
        )
        run_concurrently(
            df.sparkSession,
            [partial(write, batch.load_id, batch.is_repeat) for write in writes],
        )

    def entries(self, *extra_dfs: DataFrame) -> DataFrame:
        """Return sparse counts by ``source_file``, each derived from the table those rows were written to."""
        rejects_df = self.curated.rejects.stored()
        has_no_month = col("reason").isin(*PARTITION_REJECTION_REASONS)
        count_dfs = (
            _to_count_rows(rejects_df.filter(has_no_month), "n_no_month"),
            _to_count_rows(rejects_df.filter(~has_no_month), "n_refused"),
            _to_count_rows(self.curated.table.stored(), "n_stored"),
            _to_count_rows(self.curated.feed.table.stored(), "n_published"),
            *extra_dfs,
        )
        union_df = reduce(
            lambda acc, df: acc.unionByName(df, True), count_dfs, self.receipts.stored()
        )
        return union_df.filter(isnotnull(SOURCE_FILE))


class FolderService:
    """Curates and publishes new files from two folders: relay JSON lines and Parquet log files.

    Files must appear atomically, so write them elsewhere and move them in. The service can be stopped at any point.
    """

    def __init__(self, warehouse: Warehouse):
        self.curation = CurationService(warehouse)
        self.unreadable = AppendTable(
            warehouse, "unreadable_lines", "raw_line string, outcome string"
        )
        self._telemetry = _SourceIngestor(
            self.curation.telemetry, is_allowlisted(LIVE_ALLOWLIST)
        )
        self._user_log = _SourceIngestor(
            self.curation.user_log, col("ec") == COMMENT_CODE
        )

    def start(
        self,
        relay_folder: str,
        log_folder: str,
        max_bytes: int | None = None,
        trigger: Trigger = None,
    ) -> list[StreamingQuery]:
        """Start or resume both streams. ``max_bytes`` limits the input size of each micro-batch."""
        spark = self.unreadable.spark
        lines_df = stream_lines(spark, relay_folder, max_bytes).withColumnRenamed(
            "file_name", SOURCE_FILE
        )
        raw_log_df = archive.file_stream_reader(
            spark, archive.USER_LOG, max_bytes
        ).parquet(log_folder)
        log_df = raw_log_df.withColumn(SOURCE_FILE, file_name())
        return [
            for_each_micro_batch(
                parse_lines(lines_df),
                self._telemetry.receipts,
                self._take_lines,
                trigger,
            ),
            for_each_micro_batch(
                log_df, self._user_log.receipts, self._take_log_rows, trigger
            ),
        ]

    def account(self) -> DataFrame:
        """Return counts by outcome: one row per relay file, and one row for all log files combined."""
        totals = [zeroifnull(F.sum(column)).alias(column) for column in COUNT_COLUMNS]
        line_counts_df = self._telemetry.entries(
            _to_count_rows(self.unreadable.stored(), "n_unreadable")
        )
        per_file_df = line_counts_df.groupBy(col(SOURCE_FILE).alias("file_name")).agg(
            *totals
        )
        log_df = (
            self._user_log.entries().withColumn("n_unreadable", lit(0)).agg(*totals)
        )
        telemetry, user_log = (
            lit(curated.rules.channel).alias("channel")
            for curated in self.curation.tables
        )
        return per_file_df.select(telemetry, "*").unionByName(
            log_df.select(user_log, "*"), allowMissingColumns=True
        )

    def _take_lines(self, batch: MicroBatch) -> None:
        received = col("outcome") != BLANK
        readable = col("outcome") == LOADED
        with cached(batch.rows) as lines_df:
            self.unreadable.append(
                lines_df.filter(received & ~readable), batch.load_id, batch.is_repeat
            )
            self._telemetry.take(lines_df, batch, received, readable)

    def _take_log_rows(self, batch: MicroBatch) -> None:
        self._user_log.take(batch.rows, batch, received=lit(True), readable=lit(True))
