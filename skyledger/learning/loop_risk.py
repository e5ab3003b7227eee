"""Model the probability of an open control loop as a function of seeing."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    isnotnull,
    lit,
    posexplode,
    when,
)

from skyledger.functions.clock import HOUR, TimestampLike, floor_to, instant
from skyledger.functions.payload import number
from skyledger.instrument import LOOP_CLOSED, LOOP_OPEN, LOOP_STATE, SEEING
from skyledger.operators.widening import setting_rows
from skyledger.runtime import checkpoint


def build_hourly_examples(telemetry_df: DataFrame) -> DataFrame:
    """Compute mean seeing and total and open loop state counts for each hour with both seeing and loop data."""
    seeing = number(SEEING.name)
    state = col(LOOP_STATE.name)
    hourly_df = (
        setting_rows(telemetry_df, [LOOP_STATE, SEEING])
        .groupBy(floor_to("ts", HOUR).alias("hour_start"))
        .agg(
            avg(when(seeing > 0, seeing)).alias("mean_seeing"),
            count_if(state.isin(LOOP_OPEN, LOOP_CLOSED)).alias("n_examples"),
            count_if(state == LOOP_OPEN).alias("n_open"),
        )
    )
    return hourly_df.filter(isnotnull("mean_seeing") & (col("n_examples") > 0))


def _with_features(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumn("features", array_to_vector(array("mean_seeing")))


def fit(hourly_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression, or return ``None`` if no maximum-likelihood estimate exists.

    There is no estimate if a class is missing or a seeing threshold separates the classes. All examples in an
    hour have the same feature value, so two weighted rows per hour give the exact fit.
    """
    class_counts = array(col("n_examples") - col("n_open"), col("n_open"))
    train_df = hourly_df.select(
        "mean_seeing", posexplode(class_counts).alias("label", "weight")
    ).filter("weight > 0")
    range_aggs = F.min("mean_seeing").alias("low"), F.max("mean_seeing").alias("high")
    ranges = train_df.groupBy("label").agg(*range_aggs).collect()
    if (
        len(ranges) < 2
        or ranges[0].low >= ranges[1].high
        or ranges[1].low >= ranges[0].high
    ):
        return None
    return LogisticRegression(weightCol="weight", regParam=0, tol=1e-8).fit(
        _with_features(train_df)
    )


def score(hourly_df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add the predicted open-loop probability ``p_open``, which is null if ``model`` is ``None``."""
    if model is None:
        return hourly_df.withColumn("p_open", lit(None).cast("double"))
    scored_df = model.transform(_with_features(hourly_df))
    return scored_df.select(
        *hourly_df.columns, vector_to_array(col("probability"))[1].alias("p_open")
    )


def open_loop_risk(telemetry_df: DataFrame, train_until: TimestampLike) -> DataFrame:
    """Train on hours that end by ``train_until`` and score hours that start at or after it."""
    hourly_df = checkpoint(build_hourly_examples(telemetry_df))
    hour_start = col("hour_start")
    model = fit(hourly_df.filter(hour_start < floor_to(instant(train_until), HOUR)))
    return score(hourly_df.filter(hour_start >= instant(train_until)), model)
