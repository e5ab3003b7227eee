"""Event tables partitioned by UTC month."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from skyledger.functions.clock import TimestampLike, instant, month_key
from skyledger.functions.months import month_of
from skyledger.operators.footprint import Footprint
from skyledger.operators.ordering import (
    cluster_by,
    cluster_by_auto_sized,
    estimate_sort_partitions,
)
from skyledger.runtime import checkpoint
from skyledger.tables.base import AppendTable
from skyledger.tables.warehouse import Warehouse

MONTH = "month_key"
UNDATED_PARTITION = "undated"


class MonthlyTable(AppendTable):
    """A table partitioned by month. A month is provisioned if its partition exists, even when empty.

    The table accepts all rows, creating partitions as needed and writing rows with a null timestamp to
    the ``undated`` partition. Callers that must stay within ``months()`` should filter their input first.
    With ``clustered_by``, every write is clustered so that filters on those columns skip most files.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        time: str = "ts",
        clustered_by: Sequence[str] = (),
    ):
        super().__init__(warehouse, name, schema, f"{MONTH} string")
        self.time = time
        self.clustered_by = clustered_by

    def stored_within(self, footprint: Footprint) -> DataFrame:
        return self.stored().filter(
            footprint.contains_month(MONTH) & footprint.contains(self.time)
        )

    def read_month(self, month: str) -> DataFrame:
        return self.stored(lambda name: name == month).select(*self.columns)

    def read_between(self, start: TimestampLike, end: TimestampLike) -> DataFrame:
        """Read an inclusive time range. Only overlapping month partitions are listed and scanned."""
        pruned_df = self.stored(lambda month: month_of(start) <= month <= month_of(end))
        return pruned_df.filter(
            col(self.time).between(instant(start), instant(end))
        ).select(*self.columns)

    def months(self) -> list[str]:
        return [name for name in self.partitions() if name != UNDATED_PARTITION]

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each provisioned month."""
        counts = dict(self.stored().groupBy(MONTH).count().collect())
        return {month: counts.get(month, 0) for month in self.months()}

    def provision(self, months: Iterable[str]) -> None:
        self.switch({}, ensured=months)

    def reset(self, months: Iterable[str]) -> None:
        """Drop all partitions and create empty ones for the given months."""
        self.switch({}, dropped=self.partitions(), ensured=months)

    def replace_months(self, df: DataFrame, load_id: str) -> None:
        """Overwrite only the month partitions present in ``df``."""
        self.switch(self.stage_load(df, load_id))

    def rewrite(self, month: str, max_files: int) -> None:
        """Compact a month into at most ``max_files`` sorted files. Different months can be compacted concurrently.

        A file too large for a single sort is coalesced from separately sorted ranges. Spark coalesces adjacent
        ranges, unless the shared folder is on storage such as HDFS, where it prefers ranges on the same host.
        """
        df = self.stored(lambda name: name == month)
        sort_keys = [MONTH, *(self.clustered_by or [self.time])]
        num_ranges = max(max_files, estimate_sort_partitions(df))
        sorted_df = cluster_by(df, sort_keys, num_ranges)
        staged = self.stage(
            checkpoint(sorted_df).coalesce(max_files)
            if num_ranges > max_files
            else sorted_df
        )
        if set(self.read_month(month).inputFiles()) != set(df.inputFiles()):
            raise RuntimeError(
                f"{month} of {self.name} got new rows while it was rewritten, and is left as it is."
            )
        self.switch(staged)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Add the month partition column and apply clustering if configured.

        Events arrive roughly in time order, so each task writes to few months even without a shuffle.
        """
        df = df.withColumn(
            MONTH, coalesce(month_key(self.time), lit(UNDATED_PARTITION))
        )
        return (
            cluster_by_auto_sized(df, [MONTH, *self.clustered_by])
            if self.clustered_by
            else df
        )
