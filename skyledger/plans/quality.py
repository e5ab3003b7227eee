"""Data quality checks for incoming device and relay data."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.curation import audits
from skyledger.curation.rules import TELEMETRY
from skyledger.instrument import COMMENT_CODE
from skyledger.operators.filters import filter_event_code
from skyledger.reports import nights, payloads
from skyledger.sources.archive import Archive
from skyledger.tables.base import AppendTable
from skyledger.tables.warehouse import Warehouse


def telemetry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw telemetry that fails the curated table's validation, with a flag for each violation."""
    invalid_df = audits.find_invalid_rows(
        Archive(spark, data_dir).read("telem"), TELEMETRY
    )
    quarantine = AppendTable(
        Warehouse.for_run(spark), "quarantine", invalid_df.schema.toNullable().toDDL()
    )
    quarantine.append(invalid_df, "validation")
    return quarantine.read()


def unroutable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eligible telemetry and user log rows that have no provisioned monthly partition."""
    archive = Archive(spark, data_dir)
    return audits.find_rows_without_partition(
        archive.read("telem"), archive.read("user_log"), archive.provisioned_months()
    )


def user_log_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps where an incoming batch would violate the user log's unique key."""
    archive = Archive(spark, data_dir)
    incoming_df = filter_event_code(archive.read("user_log_resend"), COMMENT_CODE)
    return audits.find_key_violations(
        incoming_df, stored=filter_event_code(archive.read("user_log"), COMMENT_CODE)
    )


def allowlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each emitter's data volume and which of the two allowlists include it."""
    return audits.compute_emitter_coverage(Archive(spark, data_dir).read("telem"))


def repeated_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps where an emitter sent duplicate or conflicting events."""
    return audits.repeated_events(Archive(spark, data_dir).read("telem"))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and types in each emitter's payloads, including when they were first and last seen."""
    return audits.profile_payload_keys(Archive(spark, data_dir).read("telem"))


def resend_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival delay of redelivered rows per device and count those too late to be retained."""
    return audits.compute_lateness_stats(Archive(spark, data_dir).read("telem_resend"))


def device_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 15 minutes in each device's telemetry within a night."""
    return nights.find_device_gaps(Archive(spark, data_dir).read("telem"))


def distinct_payloads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payload sketches per device and month, and use them to estimate distinct payload counts."""
    sketches = payloads.PayloadSketches(Warehouse.for_run(spark))
    sketches.replace_months(Archive(spark, data_dir).read("telem"))
    return sketches.estimates()


def frequent_payloads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads that each account for at least 0.1% of telemetry rows."""
    return payloads.frequent_payloads(Archive(spark, data_dir).read("telem"))


def device_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 50 rows per device."""
    return payloads.sample_of_devices(Archive(spark, data_dir).read("telem"))
