"""Multiset operations that count, repeat and subtract rows when exact duplicates are valid and must be preserved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    xxhash64,
)

from skyledger.runtime import get_parallelism

COPIES = "n_copies"
DIGEST_COLUMNS = ("digest_high", "digest_low")
CHUNK_ID = "lot"
MAX_LOCAL_COPIES = 32
COPIES_PER_CHUNK = 20_000


def with_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 128-bit hash of ``columns`` that can be shuffled in their place. Nulls are treated as equal."""
    hash_inputs = [*columns, *map(isnull, columns)]
    return df.withColumns(
        {name: xxhash64(lit(name), *hash_inputs) for name in DIGEST_COLUMNS}
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``n_copies``. Nulls are treated as equal."""
    return df.groupBy(*df.columns).agg(count("*").alias(COPIES))


def explode_copies(counts: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times within its current partition."""
    copy = explode(array_repeat(lit(True), col(COPIES).cast("int")))
    return counts.withColumn("_copy", copy).drop(COPIES, "_copy")


def _split_counts(counts: DataFrame, chunk_size: int) -> DataFrame:
    start = col("_start")
    offsets = counts.withColumn(
        "_start", explode(sequence(lit(0), col(COPIES) - 1, lit(chunk_size)))
    )
    chunks = offsets.withColumns(
        {
            COPIES: least(col(COPIES) - start, lit(chunk_size)),
            CHUNK_ID: col(CHUNK_ID) + start,
        }
    )
    return chunks.drop("_start")


def distribute_in_chunks(counts: DataFrame) -> DataFrame:
    """Distribute positive counts across partitions in chunks small enough to explode locally. ``lot`` is the chunk ID."""
    chunks = _split_counts(counts.withColumn(CHUNK_ID, lit(0)), COPIES_PER_CHUNK)
    return _split_counts(
        chunks.repartition(get_parallelism(counts.sparkSession), *chunks.columns),
        MAX_LOCAL_COPIES,
    )


def repeat_rows(counts: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, inverting ``count_copies``. Large counts are spread across tasks to avoid skew."""
    is_small = col(COPIES) <= MAX_LOCAL_COPIES
    return explode_copies(
        counts.filter(is_small).unionByName(
            distribute_in_chunks(counts.filter(~is_small)).drop(CHUNK_ID)
        )
    )


def subtract(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the multiset difference. Unlike ``exceptAll``, avoids building all of a row's copies in one task's memory."""
    signed_counts = df.withColumn(COPIES, lit(1)).unionByName(
        other.select(*df.columns, lit(-1).alias(COPIES))
    )
    return repeat_rows(
        signed_counts.groupBy(*df.columns)
        .agg(F.sum(COPIES).alias(COPIES))
        .filter(col(COPIES) > 0)
    )
