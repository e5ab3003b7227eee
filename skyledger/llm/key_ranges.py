"""Range-partitioned lag and lead: find each row's neighbours in key order with one shuffle and no global window."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    from_json,
    get,
    inline,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from skyledger.runtime import get_parallelism

RANGES_PER_TASK = 16
MAX_RANGES = 200_000


def _array_literal(keys: list, key_type: DataType) -> Column:
    return from_json(lit(json.dumps(keys)), ArrayType(key_type))


def _find_range_index(key: Column, lower_bounds: list, key_type: DataType) -> Column:
    """Binary search for the last range that starts at or before the key."""
    starts = _array_literal(lower_bounds, key_type)
    steps = lit([1 << bit for bit in range(len(lower_bounds).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda i, step: when(get(starts, i + step) <= key, i + step).otherwise(i),
    )


@dataclass(frozen=True)
class KeyRanges:
    """Inclusive bounds of roughly equal-sized key ranges. Keys must be non-null integers or strings."""

    firsts: list
    lasts: list
    key_type: DataType

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> "KeyRanges":
        """Build ranges from split points sampled by key hash. Only the columns that make up the key are read."""
        keys = df.select(key.alias("key"))
        key_type = keys.schema["key"].dataType
        num_ranges = min(RANGES_PER_TASK * get_parallelism(df.sparkSession), MAX_RANGES)
        split_points = sorted(
            row.key for row in keys.distinct().orderBy(xxhash64("key")).take(num_ranges)
        )
        ranges = keys.groupBy(
            _find_range_index(col("key"), split_points, key_type).alias("range")
        )
        bounds = sorted(
            ranges.agg(
                F.min("key").alias("first"), F.max("key").alias("last")
            ).collect()
        )
        return cls(
            [row.first for row in bounds], [row.last for row in bounds], key_type
        )

    def with_neighbours(
        self, df: DataFrame, key: Column, value: Column, tiebreaker: Column
    ) -> DataFrame:
        """Add ``previous`` and ``following``: the lag and lead of ``value``, ordered by ``key`` and ``tiebreaker``.

        The order wraps around, so the first row follows the last. Rows on a range boundary are replicated to
        the adjacent range. ``range`` and ``position`` columns are also added, and together identify a row.
        """
        range_index = col("_home")
        num_ranges = max(len(self.firsts), 1)

        def build_target(offset: int) -> Column:
            return struct(
                pmod(range_index + offset, num_ranges).alias("range"),
                lit(-offset).alias("_side"),
            )

        is_first, is_last = (
            key == get(_array_literal(bounds, self.key_type), range_index)
            for bounds in (self.firsts, self.lasts)
        )
        targets = array_compact(
            array(
                build_target(0),
                when(is_first, build_target(-1)),
                when(is_last, build_target(1)),
            )
        )
        replicated = df.withColumn(
            "_home", _find_range_index(key, self.firsts, self.key_type)
        ).select("*", inline(targets))
        window = Window.partitionBy("range").orderBy("_side", key, tiebreaker)
        window_exprs = {
            "previous": lag(value),
            "following": lead(value),
            "position": row_number(),
        }
        windowed = replicated.withColumns(
            {name: column.over(window) for name, column in window_exprs.items()}
        )
        return windowed.filter(col("_side") == 0).drop("_home", "_side")
