"""Deterministic, fixed-size uniform sampling per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from skyledger.operators.joins import bloom_prefilter
from skyledger.operators.multiset import (
    COPIES,
    DIGEST_COLUMNS,
    count_copies,
    with_digest,
)
from skyledger.operators.ordering import ascending, first_per_key
from skyledger.runtime import materialize


def sample_per_key(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per key without replacement (all rows for smaller groups), independent of row order.

    Each row gets an exponentially distributed arrival time from its content hash, and the earliest rows are
    selected. Duplicates share a hash, so their times are drawn sequentially: with n copies remaining, the
    next interarrival time has rate n. This gives each copy the same selection probability as any other row.

    Sampling runs on the digests, and full rows are fetched only for the selected ones.
    """

    def draw_interarrival_time(copy_index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), copy_index, *DIGEST_COLUMNS), 12)
            + 0.5
        ) / 2**52
        return -log(uniform) / (col(COPIES) - copy_index)

    hashed = with_digest(df, df.columns)
    arrival_order = ascending(["_time", *DIGEST_COLUMNS])
    first_index = lit(0).cast("long")
    counts = count_copies(hashed.select(*keys, *DIGEST_COLUMNS))
    candidates = first_per_key(
        counts.withColumn("_time", draw_interarrival_time(first_index)),
        keys,
        arrival_order,
        size,
    )
    copy_indices = explode(sequence(first_index, least(col(COPIES), lit(size)) - 1))
    window = Window.partitionBy(*keys, *DIGEST_COLUMNS).orderBy("_turn")
    copies = candidates.withColumn("_turn", copy_indices).withColumn(
        "_time", F.sum(draw_interarrival_time(col("_turn"))).over(window)
    )
    sampled_digests = materialize(
        first_per_key(copies, keys, arrival_order, size).select(*DIGEST_COLUMNS)
    )
    prefiltered = bloom_prefilter(hashed, sampled_digests, DIGEST_COLUMNS).distinct()
    return prefiltered.join(sampled_digests, list(DIGEST_COLUMNS)).select(*df.columns)
