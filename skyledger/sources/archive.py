"""The raw table archive, with one Parquet file or directory per table. All reads use explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, sort_array
from pyspark.sql.streaming import DataStreamReader

from skyledger.functions.clock import month_key_of_date

TELEMETRY_SCHEMA = "ts timestamp, device string, msg string, ec string"
USER_LOG = "ts timestamp, device string, ec string, msg string"
HEARTBEAT_SCHEMA = "ts timestamp, msg string"
_BATCH_METADATA_SCHEMA = "batch_id bigint, received_at timestamp"
# By default, Spark ignores files last modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"

SCHEMAS = {
    "telem": TELEMETRY_SCHEMA,
    "telem_sensors": TELEMETRY_SCHEMA,
    "user_log": USER_LOG,
    "active_observing": HEARTBEAT_SCHEMA,
    "telem_resend": f"{_BATCH_METADATA_SCHEMA}, {TELEMETRY_SCHEMA}",
    "user_log_resend": f"{_BATCH_METADATA_SCHEMA}, {USER_LOG}",
    "telem_lines": "file_name string, raw_line string",
    "db_activity": (
        "pid bigint, query string, state string, query_start timestamp, "
        "sampled_at timestamp, monitor_pid bigint"
    ),
    "table_stats": (
        "schemaname string, relname string, seq_scan bigint, seq_tup_read bigint, "
        "idx_scan bigint, sampled_at timestamp"
    ),
    "partition_catalog": "partition_name string, parent_table string, month_start date",
}


def file_stream_reader(
    spark: SparkSession, schema: str, max_bytes: int | None = None
) -> DataStreamReader:
    """Return a streaming reader that discovers new files recursively under a folder.

    ``max_bytes`` splits a backlog into micro-batches of that size. A larger file gets its own micro-batch.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, max_bytes: int | None = None) -> DataFrame:
        """Stream rows from files as they arrive under the table's directory."""
        return file_stream_reader(self.spark, SCHEMAS[table], max_bytes).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def partitions(self) -> DataFrame:
        """Return the partition catalog with columns ``partition_name``, ``parent_table`` and ``month_key``."""
        month_key = month_key_of_date(col("month_start")).alias("month_key")
        return self.read("partition_catalog").select(
            "partition_name", "parent_table", month_key
        )

    def provisioned_months(self) -> dict[str, list[str]]:
        """Return the sorted month keys listed in the partition catalog for each curated table."""
        months = (
            self.partitions()
            .groupBy("parent_table")
            .agg(sort_array(collect_set("month_key")))
        )
        return dict(months.collect())
