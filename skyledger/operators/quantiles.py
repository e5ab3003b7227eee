"""Exact order statistics for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task. This module locates each rank using
successively finer log-scale histograms: first to a thousandth of a log2 unit, then to a billionth, then
to the exact value. The 64-bit number format limits each step to a few million rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    lit,
    log2,
    shiftright,
    signum,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.logic import integer_divide
from skyledger.operators.joins import lookup_join
from skyledger.operators.multiset import COPIES

Position = Callable[[Column], Column]

# Offset greater than -log2 of the smallest positive double, so that the shifted logarithm is always positive.
_OCTAVES_BELOW_ONE = 1075
_FINE_BITS = 30
_COARSE_BITS = 10


def percentile_position(percent: int) -> Position:
    """Return a function that computes the nearest-rank position, ``ceil(n * percent / 100)``, for a group of size n."""
    return lambda n: integer_divide(n * percent + 99, lit(100))


def order_statistics(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return each key's values at the given 1-based positions in ascending sort order.

    ``histogram`` has one row per key and finite value, with its count in ``n_copies``. ``positions`` maps
    each output column name to a function that computes the position from the group size.
    """
    signed_log = zeroifnull(
        signum(value_col) * (log2(F.abs(value_col)) + _OCTAVES_BELOW_ONE)
    )
    binned_values = histogram.withColumn("_fine", floor(signed_log * 2**_FINE_BITS))
    bin_count = F.sum(COPIES).alias(COPIES)
    fine_bins = binned_values.groupBy(*keys, "_fine").agg(bin_count)
    fine_bins = fine_bins.withColumn(
        "_coarse", shiftright("_fine", _FINE_BITS - _COARSE_BITS)
    )
    coarse_bins = fine_bins.groupBy(*keys, "_coarse").agg(bin_count)

    def locate_positions(bins: DataFrame, bin_col: str) -> DataFrame:
        """Find the bin that contains each position, and the relative position within that bin."""
        cumulative_count = F.sum(COPIES).over(
            Window.partitionBy(*keys, "_name").orderBy(bin_col)
        )
        relative_positions = bins.withColumn(
            "_position", col("_position") - cumulative_count + col(COPIES)
        )
        matching_bins = relative_positions.filter(
            col("_position").between(1, col(COPIES))
        )
        return matching_bins.select(*keys, "_name", "_position", bin_col)

    targets = [
        struct(
            lit(name).alias("_name"),
            position(col("_size")).cast("long").alias("_position"),
        )
        for name, position in positions.items()
    ]
    with_group_size = coarse_bins.withColumn(
        "_size", F.sum(COPIES).over(Window.partitionBy(*keys))
    )
    matches = locate_positions(
        with_group_size.select("*", inline(array(*targets))), "_coarse"
    )
    matches = locate_positions(
        lookup_join(fine_bins, matches, [*keys, "_coarse"], "inner"), "_fine"
    )
    matches = locate_positions(
        lookup_join(binned_values, matches, [*keys, "_fine"], "inner"), value_col
    )
    return matches.groupBy(*keys).agg(
        *(
            F.max(when(col("_name") == name, col(value_col))).alias(name)
            for name in positions
        )
    )


def medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median for each key as ``output_col``. For an even count, average the two middle values."""
    middle_positions = {
        "_low": percentile_position(50),
        "_high": lambda n: integer_divide(n, lit(2)) + 1,
    }
    middle_values = order_statistics(histogram, keys, value_col, middle_positions)
    return middle_values.select(
        *keys, (col("_low") / 2 + col("_high") / 2).alias(output_col)
    )
