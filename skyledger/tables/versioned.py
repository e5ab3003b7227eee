"""Keyed tables that support upserts on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from skyledger.operators.ordering import first_per_key
from skyledger.tables.base import Table
from skyledger.tables.warehouse import Warehouse

LAYER = "layer"
RETRACTED = "retracted"
MAX_LAYERS = 16


def _layer_for_version(version: int) -> int:
    """Map a version to an even layer number, reserving the preceding odd number for a snapshot."""
    return 2 * version


class VersionedTable(Table):
    """A merge-on-read table: each update is a partition of changed rows, and reads return the latest row per key.

    Update cost therefore scales with the change, not the table size. Each partition is committed atomically,
    so an update replayed after a crash is either skipped as already committed or rewritten from scratch.
    The writer compacts the updates whenever there are more than ``MAX_LAYERS``.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(
            warehouse, name, f"{schema}, {RETRACTED} boolean", f"{LAYER} bigint"
        )
        self.keys = keys

    def read(
        self, before: int | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Read the current rows, or the snapshot just before version ``before``.

        ``predicate`` is pushed down to the scan, before versions are merged. If it references non-key
        columns, it can return a stale row whose newer version was filtered out.
        """
        history_df = self.stored()
        if before is not None:
            history_df = history_df.filter(col(LAYER) < _layer_for_version(before))
        if predicate is not None:
            history_df = history_df.filter(predicate)
        latest_df = first_per_key(history_df, self.keys, [desc(LAYER)])
        return latest_df.filter(~col(RETRACTED)).drop(LAYER, RETRACTED)

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert changes with at most one row per key. A row with the optional ``retracted`` set deletes its key."""
        layers = self.partitions()
        if str(_layer_for_version(version)) not in layers:
            self.switch(self._stage_layer(changes_df, _layer_for_version(version)))
        else:
            # Force evaluation: a streaming aggregation saves its state only when its output is computed.
            changes_df.write.format("noop").mode("append").save()
        if len(layers) >= MAX_LAYERS:
            self.squash()

    def squash(self) -> None:
        """Compact older updates into one snapshot to keep reads fast. The latest is kept, as it may be replayed."""
        *older, latest = sorted(map(int, self.partitions())) or [0]
        if len(older) > 1:
            self.switch(
                self._stage_layer(self.read(before=latest // 2), latest - 1),
                dropped=map(str, older),
            )

    def _stage_layer(self, df: DataFrame, layer: int) -> dict[str, str]:
        if RETRACTED not in df.columns:
            df = df.withColumn(RETRACTED, lit(False))
        return self.stage(df.withColumn(LAYER, lit(layer)))
