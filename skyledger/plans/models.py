"""Model training and scoring jobs."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning.anomalies import find_anomalies
from skyledger.learning.camera_modes import cluster_modes
from skyledger.learning.forecast import forecast_seeing
from skyledger.learning.loop_risk import open_loop_risk
from skyledger.learning.topics import tag_comments
from skyledger.plans import campaign
from skyledger.sources.archive import Archive


def seeing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten-minute seeing forecasts from December onward, using a model trained on earlier months."""
    return forecast_seeing(Archive(spark, data_dir).read("telem"), campaign.TRAIN_UNTIL)


def loop_open_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an open control loop for each hour from December onward, given its seeing."""
    return open_loop_risk(Archive(spark, data_dir).read("telem"), campaign.TRAIN_UNTIL)


def camera_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster science camera configurations into four operating modes."""
    return cluster_modes(Archive(spark, data_dir).read("telem"))


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each comment its dominant topic, labelled with the topic's top terms."""
    return tag_comments(Archive(spark, data_dir).read("user_log"))


def telemetry_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals where a device's numeric readings deviate strongly from its baseline."""
    return find_anomalies(Archive(spark, data_dir).read("telem"))


def sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals where an engineering sensor's readings remain anomalous for several minutes."""
    return find_anomalies(Archive(spark, data_dir).read("telem_sensors"))
