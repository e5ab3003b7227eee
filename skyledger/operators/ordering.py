"""Sorting, file clustering and top-N selection."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    lit,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

# Target bytes per sort task. Spark sizes tasks by compressed bytes, but the data is many times larger in memory.
SORT_BYTES = 256 * 2**20
_ROW_BYTES = 48
_FIELD_BYTES = 12


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort keys with nulls last. Spark's default puts them first."""
    return [asc_nulls_last(column) for column in columns]


def latest(events: DataFrame, limit: int, ties: Sequence[str] = ()) -> DataFrame:
    return events.orderBy(desc_nulls_first("ts"), *ascending(ties)).limit(limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows for each key. Null keys are grouped together.

    Spark applies the limit in each task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def _with_partition_salt(df: DataFrame) -> DataFrame:
    """Add the source partition ID as a salt, since a range partitioner never splits equal keys."""
    return df.withColumn("_origin", spark_partition_id())


def sort_by_time(events: DataFrame) -> DataFrame:
    """Sort events by ``ts``, nulls last. Salting spreads hot timestamps across tasks."""
    return (
        _with_partition_salt(events)
        .orderBy(asc_nulls_last("ts"), "_origin")
        .drop("_origin")
    )


def cluster_by(
    df: DataFrame, keys: Sequence[str], n_files: int | None = None
) -> DataFrame:
    """Range-partition and sort rows so that each output file covers its own key range.

    Parquet statistics then allow data skipping for filters on the leading keys. Two files share a key
    only at their range boundary.
    """
    partition_args = [] if n_files is None else [n_files]
    partitioned = _with_partition_salt(df).repartitionByRange(
        *partition_args, *keys, "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions(*keys)


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed to sort ``df`` with about ``SORT_BYTES`` of memory each. Scans ``df`` once."""
    byte_lengths = (
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = sum(
        byte_lengths, lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")
    )
    return math.ceil(df.agg(zeroifnull(F.sum(row_bytes))).first()[0] / SORT_BYTES)


def cluster_by_auto_sized(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``cluster_by`` with enough partitions to keep each task's sort small. ``df`` should be cheap to recompute."""
    n_partitions = estimate_sort_partitions(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return cluster_by(
        df, keys, max(n_partitions, n_cores) if n_partitions > 1 else None
    )
