"""Weighted rendezvous hashing using only built-in Spark functions.

For each record, every shard samples an exponential arrival time with a rate equal to its weight, and the earliest
shard is selected (Schindelhauer and Schomaker, "Weighted Distributed Hash Tables", SPAA 2005). A sample depends only
on the record's key and the shard index, so adding, retiring or reweighting a shard moves records only
into or out of that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

# Approximate number of row-numbering stripes across all shards. Bounds the size of the broadcast offset table.
STRIPES = 1 << 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for a key, as an index into ``weights``. A weight of 0 retires a shard.

    The key is hashed as a string, so its integer width does not matter. All null keys map to the same shard.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), shard), 12) + 0.5
        ) * 2.0**-52
        arrival_time = when(weight > 0, -log(uniform) / weight).otherwise(math.inf)
        return struct(arrival_time.alias("wait"), shard.alias("shard"))

    return array_min(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Assign each record a ``shard`` and a contiguous, zero-based ``slot`` in it, replacing any such columns.

    Slots are ordered by record hash, which shuffles each shard deterministically. Rows are numbered per
    stripe, so no task processes an entire shard or hot key. Records with equal or null keys share a
    shard but get distinct slots; duplicate rows are kept.
    """
    payload = records.drop("shard", "slot")
    sharded = payload.select(
        struct("*").alias("record"),
        shard_of(col(key), weights).alias("shard"),
        xxhash64(to_json(struct("*"))).alias("draw"),
    ).withColumn("stripe", pmod("draw", lit(math.ceil(STRIPES / len(weights)))))

    stripe_counts = sharded.groupBy("shard", "stripe").count()
    stripe_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - col("count")
    offsets = stripe_counts.select("shard", "stripe", stripe_offset.alias("offset"))
    window = Window.partitionBy("shard", "stripe").orderBy("draw")
    numbered = sharded.withColumn("number", row_number().over(window)).join(
        broadcast(offsets), ["shard", "stripe"]
    )
    return numbered.select(
        "record.*", "shard", (col("offset") + col("number") - 1).alias("slot")
    )


def find_shard_moves(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the records whose shard differs between two sets of weights, with ``from_shard`` and ``to_shard``."""
    assignments = records.withColumns(
        {
            "from_shard": shard_of(col(key), old_weights),
            "to_shard": shard_of(col(key), new_weights),
        }
    )
    return assignments.filter(col("from_shard") != col("to_shard"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
