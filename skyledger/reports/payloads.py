"""Profile payload cardinality and frequency using sketches and samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from skyledger.functions.clock import month_key
from skyledger.operators.joins import lookup_join
from skyledger.operators.sampling import sample_per_key
from skyledger.runtime import checkpoint, get_parallelism
from skyledger.tables.base import Table
from skyledger.tables.warehouse import Warehouse

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
SKETCH_PRECISION = 14
BUCKETS_PER_FREQUENT_PAIR = 16


class PayloadSketches(Table):
    """HyperLogLog sketches of payloads per device and month, small enough to keep after the source data expires."""

    def __init__(self, warehouse: Warehouse):
        schema = "device string, n_rows bigint, sketch binary"
        super().__init__(
            warehouse, "payload_sketches", schema, partition="month_key string"
        )

    def replace_months(self, telemetry: DataFrame) -> None:
        """Build sketches for complete months of telemetry, overwriting those months' partitions.

        Each task builds one sketch per group, so the task count is capped at the cluster's parallelism.
        """
        # Hash the payloads first because the sketch ignores empty strings.
        sketch = hll_sketch_agg(xxhash64("msg"), SKETCH_PRECISION)
        summaries = (
            telemetry.dropna(subset=["ts", "device", "msg"])
            .coalesce(get_parallelism(self.spark))
            .groupBy("device", month_key().alias("month_key"))
            .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
        )
        self.replace_partitions(summaries)

    def estimates(self) -> DataFrame:
        """Estimate distinct payloads per device and month, with a per-device rollup under the month key ``all``."""
        sketches = self.stored().withColumn(
            "month_key", explode(array("month_key", lit("all")))
        )
        return sketches.groupBy("device", "month_key").agg(
            F.sum("n_rows").alias("n_rows"),
            _estimate_cardinality(hll_union_agg("sketch")).alias("approx_payloads"),
        )


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself: its estimate depends on update order until it has been merged.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def frequent_payloads(telemetry: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return the (device, payload) pairs that make up at least ``1 / one_in_n`` of the rows, with their counts.

    Most payloads are unique, so grouping by them would shuffle the whole table. The first pass counts
    rows per hash bucket instead. Only buckets that reach the threshold can contain a heavy hitter, and
    at most ``one_in_n`` do. The second pass counts the pairs in those buckets. The result is exact.
    """
    bucket = pmod(xxhash64("device", "msg"), lit(BUCKETS_PER_FREQUENT_PAIR * one_in_n))
    pairs = telemetry.select("device", "msg").dropna().withColumn("bucket", bucket)
    bucket_counts = checkpoint(pairs.groupBy("bucket").count())
    (total,) = bucket_counts.agg(zeroifnull(F.sum("count"))).first()
    is_frequent = col("count") * one_in_n >= total
    candidates = pairs.join(
        broadcast(bucket_counts.filter(is_frequent)), "bucket", "left_semi"
    )
    heavy_hitters = candidates.groupBy("device", "msg").count().filter(is_frequent)
    return heavy_hitters.withColumnRenamed("count", "approx_rows").withColumn(
        "total_rows", lit(total).cast("long")
    )


def sample_of_devices(telemetry: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Return a reproducible uniform sample of each device's rows, with the device's total row count."""
    device_counts = telemetry.groupBy("device").agg(count("*").alias("device_rows"))
    return lookup_join(
        sample_per_key(telemetry, ["device"], size, seed), device_counts, ["device"]
    )
