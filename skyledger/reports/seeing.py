"""Statistics on seeing: the atmospheric blur, measured in arcseconds, that determines data quality."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnan,
    isnotnull,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from skyledger.functions.clock import MINUTE, month_key, night, slot, slot_start
from skyledger.operators.joins import lookup_join
from skyledger.operators.multiset import COPIES, count_copies
from skyledger.operators.quantiles import medians
from skyledger.operators.timeline import as_of_join, trailing_sums
from skyledger.reports.events import (
    OBSERVING,
    readings,
    filter_seeing_rows,
    extract_status_reports,
    with_seeing,
)
from skyledger.runtime import checkpoint, get_parallelism

# Tolerances by which a value must exceed a threshold, so floating-point rounding never decides an exact tie.
SPIKE_MARGIN = 1e-9
CLIP_MARGIN = 1e-12


def _weighted_mean() -> Column:
    return F.sum(col("seeing") * col(COPIES)) / F.sum(COPIES)


def summarize_by_observation(telemetry: DataFrame) -> DataFrame:
    """Compute statistics for the seeing readings taken during each named observation."""
    joined_df = as_of_join(
        filter_seeing_rows(telemetry), extract_status_reports(telemetry)
    )
    observing_df = joined_df.filter(
        (col("status.observing") == OBSERVING) & isnotnull("status.obsname")
    )
    histogram = checkpoint(
        count_copies(with_seeing(observing_df.select("status.obsname", "msg")))
    )
    stats = histogram.groupBy("obsname").agg(
        F.sum(COPIES).alias("n_readings"),
        F.min("seeing").alias("min_seeing"),
        _weighted_mean().alias("mean_seeing"),
        F.max("seeing").alias("max_seeing"),
    )
    return stats.join(
        medians(histogram, ["obsname"], "seeing", "median_seeing"), "obsname"
    ).select(
        "obsname",
        "n_readings",
        "min_seeing",
        "mean_seeing",
        "median_seeing",
        "max_seeing",
    )


def resample_by_minute(telemetry: DataFrame) -> DataFrame:
    """Return per-minute means from each night's first reading to its last, linearly interpolating empty minutes."""
    minute_stats = (
        readings(telemetry)
        .groupBy(night().alias("night"), slot("ts", MINUTE).alias("minute"))
        .agg(count("*").alias("n"), avg("seeing").alias("mean"))
    )
    night_window = Window.partitionBy("night").orderBy("minute")
    segments = minute_stats.withColumns(
        {
            "length": coalesce(
                lead("minute").over(night_window) - col("minute"), lit(1)
            ),
            "rise": zeroifnull(lead("mean").over(night_window) - col("mean")),
        }
    )
    step = col("step")
    return segments.withColumn(
        "step", explode(sequence(lit(0), col("length") - 1))
    ).select(
        slot_start(col("minute") + step, MINUTE).alias("minute_start"),
        when(step == 0, col("n")).otherwise(0).alias("n_readings"),
        (col("mean") + col("rise") * step / col("length")).alias("seeing"),
    )


def detect_spikes(
    telemetry: DataFrame, lookback: timedelta = timedelta(minutes=30), factor: float = 2
) -> DataFrame:
    """Return the readings that exceed ``factor`` times the mean over the preceding ``lookback`` window."""
    readings_df = checkpoint(readings(telemetry))
    totals_by_ts = readings_df.groupBy("ts").agg(
        count("*").alias("n_baseline"), F.sum("seeing").alias("total")
    )
    baselines = trailing_sums(totals_by_ts, lookback).select(
        "ts", "n_baseline", try_divide("total", "n_baseline").alias("baseline_mean")
    )
    joined_df = lookup_join(readings_df, baselines, ["ts"])
    return joined_df.filter(
        col("seeing") - factor * col("baseline_mean") > SPIKE_MARGIN
    )


def approximate_quantiles(telemetry: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles per night, per month and overall, with rank error 1/accuracy.

    Each task aggregates its readings into sketches, and only those are shuffled. The task count is capped
    at the cluster's parallelism, so the number of sketches to merge does not grow with the input.
    """
    labels = {"night": night().cast("string"), "month": month_key(), "all": lit("all")}
    groups = [
        struct(lit(grain).alias("grain"), label.alias("label"))
        for grain, label in labels.items()
    ]
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx("seeing", list(quantiles.values()), accuracy)
    return (
        readings(telemetry)
        .coalesce(get_parallelism(telemetry.sparkSession))
        .select("seeing", inline(array(*groups)))
        .groupBy("grain", "label")
        .agg(
            count("*").alias("n_readings"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles))
        )
    )


def _aggregate_within_bounds(histogram: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and standard deviation of each night's readings between ``low`` and ``high``."""
    value, weight = col("seeing"), col(COPIES)
    # Shift by the lower bound, which stays close to the retained readings, to avoid catastrophic cancellation.
    offset = value - col("low")
    mean_offset, mean_square = (
        F.sum(term * weight) / F.sum(weight) for term in (offset, offset * offset)
    )
    all_equal = F.min(value) == F.max(value)
    inliers = histogram.join(broadcast(bounds), "night").filter(
        value.between(col("low"), col("high"))
    )
    return inliers.groupBy("night", "n_readings", "n_rounds").agg(
        F.sum(weight).alias("n_kept"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        when(all_equal, F.min(value)).otherwise(_weighted_mean()).alias("mean"),
        when(all_equal, 0)
        .otherwise(sqrt(F.abs(mean_square - mean_offset * mean_offset)))
        .alias("deviation"),
    )


def sigma_clipped_stats(telemetry: DataFrame, n_sigmas: float = 3) -> DataFrame:
    """Compute each night's mean and standard deviation, iteratively clipping outliers until none remain.

    A night's retained values always form an interval, so its state fits in one row. Those rows are
    broadcast, and each iteration is one aggregation that keeps a skewed night distributed across tasks.
    """
    histogram = checkpoint(
        count_copies(readings(telemetry).select(night().alias("night"), "seeing"))
    )
    initial_bounds = histogram.groupBy("night").agg(
        F.sum(COPIES).alias("n_readings"),
        lit(0).alias("n_rounds"),
        F.min("seeing").alias("low"),
        F.max("seeing").alias("high"),
        _weighted_mean().alias("mean"),
    )
    max_distance = col("deviation") * (n_sigmas * (1 + CLIP_MARGIN))
    low = col("mean") - max_distance
    high = col("mean") + max_distance
    has_outliers = ~isnan(low) & ((col("low") < low) | (col("high") > high))
    next_bounds = {
        "low": greatest("low", low),
        "high": least("high", high),
        "n_rounds": col("n_rounds") + 1,
    }

    stats = checkpoint(_aggregate_within_bounds(histogram, initial_bounds))
    converged_df = stats.filter(~has_outliers)
    while not stats.filter(has_outliers).isEmpty():
        stats = checkpoint(
            _aggregate_within_bounds(
                histogram, stats.filter(has_outliers).withColumns(next_bounds)
            )
        )
        converged_df = converged_df.unionByName(stats.filter(~has_outliers))
    result_df = converged_df.withColumnsRenamed(
        {"mean": "clipped_mean", "deviation": "clipped_stddev"}
    )
    return result_df.select(
        "night", "n_readings", "n_kept", "n_rounds", "clipped_mean", "clipped_stddev"
    )
