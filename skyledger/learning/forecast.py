"""Forecast seeing for the next ten minutes."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    sequence,
    transform,
    when,
)

from skyledger.functions.clock import TimestampLike, instant, slot, slot_start
from skyledger.reports.events import readings
from skyledger.runtime import checkpoint

BIN = timedelta(minutes=10)
# Lookback window sizes, in bins. Features use the geometric mean of each window, which is robust to spikes.
HORIZONS = (1, 3, 9)
# Just enough regularization to give a unique solution when features are collinear.
RIDGE_PENALTY = 1e-5


def build_binned_history(telemetry_df: DataFrame) -> DataFrame:
    """Return mean seeing and lagged features for each bin where both it and the previous bin have readings."""
    bins_df = (
        readings(telemetry_df)
        .groupBy(slot("ts", BIN).alias("bin"))
        .agg(
            avg("seeing").alias("mean"),
            count("*").alias("n"),
            F.sum(log("seeing")).alias("log_sum"),
        )
    )
    lag = col("age")

    def geometric_mean(lookback: int) -> Column:
        in_window = lag.between(1, lookback)
        return exp(
            F.sum(when(in_window, col("log_sum"))) / F.sum(when(in_window, col("n")))
        )

    return (
        bins_df.withColumn("age", explode(sequence(lit(0), lit(max(HORIZONS)))))
        .groupBy(slot_start(col("bin") + lag, BIN).alias("bin_start"))
        .agg(
            F.max(when(lag == 0, col("mean"))).alias("seeing"),
            F.max(when(lag == 1, col("mean"))).alias("previous_seeing"),
            array(*map(geometric_mean, HORIZONS)).alias("levels"),
        )
        .dropna(subset=["seeing", "previous_seeing"])
    )


def _with_features(history_df: DataFrame) -> DataFrame:
    deltas = transform("levels", lambda level: level - col("previous_seeing"))
    return history_df.withColumn("features", array_to_vector(deltas))


@dataclass(frozen=True)
class SeeingForecaster:
    """A ridge regression model that predicts the change in seeing from the previous bin.

    Features are the differences between the rolling geometric means and the previous bin. Predicting changes
    rather than absolute values helps the model generalize to nights unlike its training data. With no training
    data, it falls back to the previous bin's value.
    """

    model: LinearRegressionModel | None

    @classmethod
    def fit(cls, history_df: DataFrame) -> "SeeingForecaster":
        if history_df.isEmpty():
            return cls(None)
        regression = LinearRegression(
            labelCol="change", regParam=RIDGE_PENALTY, standardization=False
        )
        train_df = _with_features(history_df).withColumn(
            "change", col("seeing") - col("previous_seeing")
        )
        return cls(regression.fit(train_df))

    def predict(self, history_df: DataFrame) -> DataFrame:
        predicted = col("previous_seeing")
        if self.model:
            history_df = self.model.transform(_with_features(history_df))
            # Round away floating-point noise caused by nondeterministic summation order across tasks.
            estimate = F.round(predicted + col("prediction"), 6)
            predicted = when(
                (estimate > 0) & (estimate < float("inf")), estimate
            ).otherwise(predicted)
        return history_df.select(
            "bin_start", "seeing", "previous_seeing", predicted.alias("predicted")
        )


def forecast_seeing(telemetry_df: DataFrame, train_until: TimestampLike) -> DataFrame:
    """Train on bins that end by ``train_until`` and forecast bins that start at or after it."""
    history_df = checkpoint(build_binned_history(telemetry_df))
    is_training_bin = slot("bin_start", BIN) < slot(instant(train_until), BIN)
    test_df = history_df.filter(col("bin_start") >= instant(train_until))
    return SeeingForecaster.fit(history_df.filter(is_training_bin)).predict(test_df)
