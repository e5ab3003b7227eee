"""Detect intervals in which a numeric payload field deviates from its emitter's baseline.

Baseline levels are fitted on all readings in a series, and each reading is scored against the nearest level.
A minute is anomalous if most of its readings are outliers. Only runs of anomalous minutes are reported, so
isolated spikes are ignored. Minutes without readings are skipped: three consecutive anomalous minutes with
data form an interval, whether the device reports every second or once an hour.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    percentile_approx,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from skyledger.functions.clock import MINUTE, night, slot
from skyledger.functions.payload import explode_numbers
from skyledger.learning.levels import (
    PERCENTILES,
    level_index,
    find_level_boundaries,
    aggregate_by_minute,
)
from skyledger.learning.packs import pack_readings, unpack_readings
from skyledger.operators.joins import lookup_join
from skyledger.runtime import materialize

SERIES_KEYS = ("device", "ec", "field")
THRESHOLD = 6
MIN_ANOMALY_MINUTES = 3
# A gap in the data ends a run if it exceeds both SHORT_GAP and GAP_INTERVALS times the series' reporting interval.
SHORT_GAP = timedelta(minutes=30)
GAP_INTERVALS = 5
# Minimum fraction of readings and number of nights for an outlier value to count as an operating mode, not a fault.
MODE_SHARE = 0.02
MODE_NIGHTS = 3

# Interdecile range (10th to 90th percentile) of a normal distribution, in standard deviations.
NORMAL_DECILE_RANGE = 2.563
# Interquartile range (25th to 75th percentile), in the same units.
NORMAL_QUARTILE_RANGE = 1.349
# Lower bounds on the spread: integer rounding error, a fraction of a constant value, and a floor for constant zero.
ROUNDING_SPREAD = 1 / math.sqrt(12)
RELATIVE_SPREAD = 1e-3
MIN_SPREAD = 1e-9


def extract_numeric_readings(telemetry_df: DataFrame) -> DataFrame:
    """Extract the ``value`` of every numeric field from timestamped events. Fields are discovered automatically."""
    return explode_numbers(telemetry_df.dropna(subset=["ts"])).select(
        *SERIES_KEYS, "ts", "value"
    )


def _quantile(array_col: str, fraction: float) -> Column:
    return get(array_col, (size(array_col) * fraction).cast("int"))


def _fit_levels(packed_df: DataFrame, minutes_df: DataFrame) -> DataFrame:
    """Fit each level's median and spread, first removing outliers by IQR so faults cannot inflate the spread."""
    readings_df = unpack_readings(
        lookup_join(
            packed_df,
            materialize(find_level_boundaries(minutes_df, SERIES_KEYS)),
            SERIES_KEYS,
            "inner",
        )
    )
    levels_df = readings_df.groupBy(*SERIES_KEYS, "resolution", level_index()).agg(
        percentile_approx("value", PERCENTILES, 1000).alias("values"),
        count("*").alias("n_fitted"),
    )
    iqr_spread = greatest(
        (_quantile("values", 0.75) - _quantile("values", 0.25)) / NORMAL_QUARTILE_RANGE,
        "resolution",
    )
    inliers = F.filter(
        "values",
        lambda value: F.abs(value - _quantile("values", 0.5)) <= THRESHOLD * iqr_spread,
    )
    p10, median, p90 = (_quantile("near", fraction) for fraction in (0.1, 0.5, 0.9))
    spread = greatest(
        (p90 - p10) / NORMAL_DECILE_RANGE,
        when(col("resolution") == 1, ROUNDING_SPREAD),
        F.abs(median) * RELATIVE_SPREAD * (p90 == p10).cast("int"),
        lit(MIN_SPREAD),
    )
    level = struct(
        "n_fitted", median.alias("normal_value"), spread.alias("normal_spread")
    )
    return levels_df.withColumn("near", inliers).select(
        *SERIES_KEYS, level.alias("level")
    )


def fit_baselines(
    readings_df: DataFrame, minutes_df: DataFrame | None = None
) -> DataFrame:
    """Fit ``normal_value`` and ``normal_spread`` for each series' most frequent level and its ``other_levels``.

    ``readings_df`` may already be packed by ``pack_readings``. Pass the output of ``aggregate_by_minute`` as
    ``minutes_df`` to avoid recomputing it.
    """
    packed_df = pack_readings(readings_df, SERIES_KEYS)
    minutes_df = (
        aggregate_by_minute(unpack_readings(packed_df), SERIES_KEYS)
        if minutes_df is None
        else minutes_df
    )
    levels = sort_array(collect_list("level"), asc=False)
    return (
        _fit_levels(packed_df, minutes_df)
        .groupBy(*SERIES_KEYS)
        .agg(
            *(
                levels[0][name].alias(name)
                for name in ("normal_value", "normal_spread")
            ),
            F.slice(levels, 2, size(levels)).alias("other_levels"),
            F.sum("level.n_fitted").alias("n_fitted"),
        )
    )


def _find_outliers(
    packed_df: DataFrame, baselines_df: DataFrame, threshold: float
) -> DataFrame:
    """Return readings whose ``score``, the lowest absolute z-score across all levels, exceeds ``threshold``.

    Most readings are close to the most frequent level, so they are filtered out before scoring against every level.
    """

    def z_score(center: Column, spread: Column) -> Column:
        return (F.abs(col("value") - center) / spread).alias("score")

    def score_level(center: Column, spread: Column) -> Column:
        return struct(
            z_score(center, spread),
            center.alias("normal_value"),
            spread.alias("normal_spread"),
        )

    primary_level = col("normal_value"), col("normal_spread")
    other_scores = transform(
        "other_levels",
        lambda level: score_level(level["normal_value"], level["normal_spread"]),
    )
    nearest_level = least(score_level(*primary_level), array_min(other_scores))
    candidates_df = unpack_readings(
        lookup_join(packed_df, baselines_df, SERIES_KEYS, "inner")
    ).filter(z_score(*primary_level) > threshold)
    scored_df = candidates_df.select(
        *SERIES_KEYS, "ts", "value", "n_fitted", inline(array(nearest_level))
    )
    return scored_df.filter(col("score") > threshold)


def _find_outlier_modes(outliers_df: DataFrame) -> DataFrame:
    is_mode = (count("*") >= MODE_SHARE * F.max("n_fitted")) & (
        count_distinct(night()) >= MODE_NIGHTS
    )
    modes_df = (
        outliers_df.groupBy(*SERIES_KEYS, "value")
        .agg(is_mode.alias("is_mode"))
        .filter("is_mode")
    )
    return modes_df.groupBy(*SERIES_KEYS).agg(collect_list("value").alias("modes"))


def _aggregate_outliers_by_minute(
    packed_df: DataFrame, baselines_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the outlier count, time range and peak for each series and minute that has outliers."""
    outliers_df = materialize(_find_outliers(packed_df, baselines_df, threshold))
    score = when(array_contains("modes", col("value")), 0.0).otherwise(col("score"))
    scored_df = lookup_join(
        outliers_df, materialize(_find_outlier_modes(outliers_df)), SERIES_KEYS
    ).withColumn("score", score)
    return (
        scored_df.filter(col("score") > threshold)
        .groupBy(*SERIES_KEYS, slot("ts", MINUTE).alias("minute"))
        .agg(
            count("ts").alias("n_outlying"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max(
                struct("score", "ts", "value", "normal_value", "normal_spread")
            ).alias("peak"),
        )
    )


def find_anomalous_intervals(
    readings_df: DataFrame,
    baselines_df: DataFrame,
    threshold: float = THRESHOLD,
    minutes_df: DataFrame | None = None,
) -> DataFrame:
    """Find runs of minutes in which most readings are more than ``threshold`` spreads from the baseline.

    A run ends at a normal minute or at a gap that is long relative to the series' reporting interval, defined as
    the 75th percentile of the gaps between minutes with data. ``n_readings`` is the number of outliers in a run.
    Window partitions hold one row per minute of a series, so their size is bounded by the time range. See
    ``fit_baselines`` for ``readings_df`` and ``minutes_df``.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    ordered_window = series_window.orderBy("minute")
    is_anomalous = 2 * zeroifnull("n_outlying") > col("n_readings")
    reporting_interval = percentile_approx("gap", 0.75, 1000).over(series_window)
    is_long_gap = col("gap") > greatest(
        lit(SHORT_GAP // MINUTE), GAP_INTERVALS * reporting_interval
    )
    packed_df = pack_readings(readings_df, SERIES_KEYS)
    outlier_minutes_df = materialize(
        _aggregate_outliers_by_minute(packed_df, baselines_df, threshold)
    )
    candidate_series_df = (
        outlier_minutes_df.groupBy(*SERIES_KEYS)
        .count()
        .filter(col("count") >= MIN_ANOMALY_MINUTES)
    )
    minutes_df = (
        aggregate_by_minute(unpack_readings(packed_df), SERIES_KEYS)
        if minutes_df is None
        else minutes_df
    )
    minutes_df = lookup_join(
        minutes_df.select(*SERIES_KEYS, "minute", "n_readings"),
        candidate_series_df,
        SERIES_KEYS,
        "left_semi",
    )
    minutes_df = lookup_join(minutes_df, outlier_minutes_df, [*SERIES_KEYS, "minute"])
    minutes_df = minutes_df.withColumn(
        "gap", col("minute") - lag("minute").over(ordered_window)
    )
    minutes_df = minutes_df.withColumn("breaks", ~is_anomalous | is_long_gap)
    grouped_runs = (
        minutes_df.withColumn("run", count_if("breaks").over(ordered_window))
        .filter(is_anomalous)
        .groupBy(*SERIES_KEYS, "run")
    )
    intervals_df = grouped_runs.agg(
        count("*").alias("n_minutes"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_outlying").alias("n_readings"),
        *(
            F.max("peak")[field].alias(f"peak_{field}")
            for field in ("ts", "value", "score")
        ),
        *(
            F.max("peak")[name].alias(name)
            for name in ("normal_value", "normal_spread")
        ),
    )
    return intervals_df.filter(col("n_minutes") >= MIN_ANOMALY_MINUTES).drop(
        "run", "n_minutes"
    )


def find_anomalies(telemetry_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Fit a baseline for each series and return the anomalous intervals in the same telemetry."""
    packed_df = materialize(
        pack_readings(extract_numeric_readings(telemetry_df), SERIES_KEYS)
    )
    minutes_df = materialize(
        aggregate_by_minute(unpack_readings(packed_df), SERIES_KEYS)
    )
    return find_anomalous_intervals(
        packed_df,
        materialize(fit_baselines(packed_df, minutes_df)),
        threshold,
        minutes_df,
    )
