"""Detect recurring levels in a numeric series, such as the two setpoints of a heater."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    lag,
    lit,
    percentile_approx,
    rint,
    row_number,
    size,
    sort_array,
    transform,
    when,
)

from skyledger.functions.clock import MINUTE, slot
from skyledger.operators.joins import lookup_join

PERCENTILES = [(n + 0.5) / 100 for n in range(100)]
# Values are split into bands at gaps larger than this multiple of the typical minute-to-minute change.
GAP_STEPS = 1.5
# A run within a band ends only after this many reported minutes outside it, so spikes do not split runs.
MINUTES_AWAY = 3
# A band is a level if it covers RECURRING_SHARE of the minutes excluding its longest run, or LASTING_SHARE in total.
RECURRING_SHARE = 0.05
LASTING_SHARE = 0.25


def _resolution(value: Column) -> Column:
    """Return the unit of the value's last decimal place, or zero if it is smaller than 1e-6."""
    units = (
        when(rint(value * 10**decimals) / 10**decimals == value, 10.0**-decimals)
        for decimals in range(7)
    )
    return coalesce(*units, lit(0.0))


def _find_boundaries(values: Column, gap: Column) -> Column:
    """Return the midpoints between adjacent values of a sorted array that are more than ``gap`` apart."""

    def gap_midpoint(value: Column, index: Column) -> Column:
        next_value = get(values, index + 1)
        return when(next_value - value > gap, value / 2 + next_value / 2)

    return array_compact(transform(values, gap_midpoint))


def level_index() -> Column:
    """Return the row's band index: the number of ``borders`` below its ``value``."""
    return size(F.filter("borders", lambda boundary: boundary < col("value"))).alias(
        "band"
    )


def _median_and_resolution() -> tuple[Column, Column]:
    return percentile_approx("value", 0.5, 1000).alias("value"), F.min(
        "resolution"
    ).alias("resolution")


def aggregate_by_minute(
    readings_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Compute the median ``value``, finest ``resolution`` and ``n_readings`` per series and ``minute``."""
    with_resolution_df = readings_df.withColumn("resolution", _resolution(col("value")))
    grouped = with_resolution_df.groupBy(
        *series_keys, slot("ts", MINUTE).alias("minute")
    )
    return grouped.agg(*_median_and_resolution(), count("*").alias("n_readings")).drop(
        "_hash"
    )


def find_level_boundaries(
    minutes_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Return each series' level boundaries (``borders``), if it has multiple levels, and its value ``resolution``.

    Expects the output of ``aggregate_by_minute``. Window partitions hold one row per minute of a series, so their
    size is bounded by the time range.
    """
    value, (median, resolution) = col("value"), _median_and_resolution()
    series_window = Window.partitionBy(*series_keys)
    ordered_window = series_window.orderBy("minute")
    band_window = Window.partitionBy(*series_keys, "band").orderBy("minute")

    minutes_df = minutes_df.withColumns(
        {
            "step": F.abs(value - lag(value).over(ordered_window)),
            "position": row_number().over(ordered_window),
        }
    )
    distributions_df = minutes_df.groupBy(*series_keys).agg(
        percentile_approx(value, PERCENTILES, 1000).alias("percentiles"),
        (
            GAP_STEPS
            * greatest(percentile_approx("step", 0.5, 1000), F.min("resolution"))
        ).alias("gap"),
    )
    boundaries_df = distributions_df.select(
        *series_keys, _find_boundaries(col("percentiles"), col("gap")).alias("borders")
    )

    is_new_run = col("position") - lag("position").over(band_window) > MINUTES_AWAY
    banded_df = (
        lookup_join(minutes_df, boundaries_df, series_keys, "inner")
        .select(*minutes_df.columns, level_index())
        .withColumn("returns", is_new_run)
    )
    runs_df = banded_df.withColumn("stay", count_if("returns").over(band_window))
    runs_df = runs_df.withColumn(
        "length", count("*").over(Window.partitionBy(*series_keys, "band", "stay"))
    )
    bands_df = runs_df.groupBy(*series_keys, "band").agg(
        median, resolution, count("*").alias("size"), F.max("length").alias("longest")
    )
    band_minutes = col("size")
    total_minutes = F.sum("size").over(series_window)
    is_level = (band_minutes - col("longest") >= RECURRING_SHARE * total_minutes) | (
        band_minutes >= LASTING_SHARE * total_minutes
    )
    grouped = bands_df.withColumn("level", when(is_level, value)).groupBy(*series_keys)
    levels_df = grouped.agg(
        sort_array(collect_list("level")).alias("levels"), resolution
    )
    return levels_df.select(
        *series_keys,
        _find_boundaries(col("levels"), lit(0)).alias("borders"),
        "resolution"
    )
