"""Time series jobs for instrument settings and astronomical seeing."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.reports import seeing, settings
from skyledger.sources.archive import Archive


def setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in a setting's value, with the previous and new values."""
    return settings.detect_changes(Archive(spark, data_dir).read("telem"))


def filled_telemetry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled instrument state at each timestamp where any setting was reported."""
    return settings.forward_fill_settings(Archive(spark, data_dir).read("telem"))


def observation_start_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instrument settings as of the start of each observation."""
    archive = Archive(spark, data_dir)
    return settings.setup_at_start(
        archive.read("active_observing"), archive.read("telem")
    )


def setting_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each setting spent at each value, per night."""
    return settings.dwell_times(Archive(spark, data_dir).read("telem"))


def open_shutter_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exposure time of each science camera, per observation and filter."""
    return settings.exposure_times(Archive(spark, data_dir).read("telem"))


def observation_seeing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, mean, median and maximum seeing per observation."""
    return seeing.summarize_by_observation(Archive(spark, data_dir).read("telem"))


def seeing_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each night's seeing to one-minute intervals."""
    return seeing.resample_by_minute(Archive(spark, data_dir).read("telem"))


def seeing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seeing readings that exceed twice the mean of the preceding 30 minutes."""
    return seeing.detect_spikes(Archive(spark, data_dir).read("telem"))


def seeing_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate seeing quantiles per night, per month and overall."""
    return seeing.approximate_quantiles(Archive(spark, data_dir).read("telem"))


def seeing_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean seeing per night after removing outliers by sigma clipping."""
    return seeing.sigma_clipped_stats(Archive(spark, data_dir).read("telem"))
