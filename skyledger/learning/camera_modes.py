"""Cluster science camera settings to identify typical operating modes."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, log10

from skyledger.functions.logic import all_of
from skyledger.functions.payload import number, with_fields
from skyledger.instrument import CAMERA_CODE, SCIENCE_CAMERAS, EmitterFilter
from skyledger.operators.filters import filter_allowlist
from skyledger.runtime import checkpoint, run_concurrently, create_local_df

FEATURE_COLUMNS = ("exptime", "em_gain", "roi_pixels")
POINTS_PER_TASK = 500_000
NUM_INITS = 4
MAX_INITS = 100


def count_configurations(telemetry_df: DataFrame) -> DataFrame:
    """Count rows per combination of exposure time, gain and readout area, where all three are positive."""
    fields = {
        "exptime": "exptime",
        "em_gain": "emGain",
        "height": "roi.h",
        "width": "roi.w",
    }
    cameras_df = with_fields(
        filter_allowlist(telemetry_df, [EmitterFilter(SCIENCE_CAMERAS, CAMERA_CODE)]),
        fields,
    )
    counts_df = (
        cameras_df.groupBy(*fields)
        .count()
        .withColumns({name: number(name) for name in fields})
    )
    positive_df = counts_df.filter(all_of(col(name) > 0 for name in fields))
    with_area_df = positive_df.withColumn("roi_pixels", col("height") * col("width"))
    valid_df = with_area_df.filter(
        (col("roi_pixels") > 0) & (col("roi_pixels") < float("inf"))
    )
    return valid_df.groupBy(*FEATURE_COLUMNS).agg(F.sum("count").alias("n_rows"))


def _fit_kmeans(points: DataFrame, modes: int, seed: int) -> KMeansModel:
    return KMeans(
        k=modes,
        seed=seed,
        weightCol="n_rows",
        predictionCol="mode_id",
        maxIter=10_000,
        tol=1e-9,
    ).fit(points)


def cluster_modes(telemetry_df: DataFrame, modes: int = 4) -> DataFrame:
    """Return ``count_configurations`` with a ``mode_id`` from k-means on log features, weighted by row count.

    Selects the lowest-cost model from several initializations. Points are repartitioned and sorted by feature
    values, so the random initializations and the result are independent of the input partitioning.
    """
    spark = telemetry_df.sparkSession
    configs_df = checkpoint(count_configurations(telemetry_df))
    num_configs = configs_df.count()
    if num_configs <= modes:
        labeled_rows = [
            (*point, mode_id)
            for mode_id, point in enumerate(sorted(configs_df.collect()))
        ]
        return create_local_df(
            spark,
            labeled_rows,
            f"{configs_df.schema.toNullable().toDDL()}, mode_id int",
        )

    partitioned_df = configs_df.repartition(
        num_configs // POINTS_PER_TASK + 1, *FEATURE_COLUMNS
    ).sortWithinPartitions(*FEATURE_COLUMNS)
    points_df = checkpoint(
        partitioned_df.withColumn(
            "features", array_to_vector(array(*map(log10, FEATURE_COLUMNS)))
        )
    )
    for first_seed in range(0, MAX_INITS, NUM_INITS):
        seeds = range(first_seed, first_seed + NUM_INITS)
        models = run_concurrently(
            spark, [partial(_fit_kmeans, points_df, modes, seed) for seed in seeds]
        )
        if valid_models := [
            model
            for model in models
            if sum(map(bool, model.summary.clusterSizes)) == modes
        ]:
            best_model = min(
                valid_models, key=lambda model: round(model.summary.trainingCost, 6)
            )
            return best_model.transform(points_df).drop("features")
    raise ValueError(f"The camera settings are too alike to form {modes} modes.")
