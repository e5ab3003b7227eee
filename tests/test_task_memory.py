"""Tests that per-task memory usage during writes does not grow with table size. All rows are synthetic."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha1, spark_partition_id, timestamp_seconds

from skyledger import runtime
from skyledger.functions.clock import night, utc_text
from skyledger.operators import ordering
from skyledger.plans.catalog import discover_jobs
from skyledger.reports.nights import NightlyLogs
from skyledger.sources.archive import TELEMETRY_SCHEMA
from skyledger.streaming.replay import BATCH_COLUMN, Replay
from skyledger.tables.monthly import MonthlyTable
from tests.support import collect_rows, settings, sort_keys

APPENDING_JOBS = [
    "monthly_retention_roll",
    "retention_sweep",
    "partition_inventory",
    "telemetry_resend_merge",
    "feed_listener_replica",
]
REPLAYING_JOBS = [
    "live_combined_log",
    "live_comment_seeing",
    "live_device_rates",
    "live_device_uptime",
    "live_observing_periods",
    "telemetry_live_routing",
    "telemetry_change_feed",
]


@pytest.fixture
def events(spark, monkeypatch):
    """20,000 out-of-order events from one night, with the per-task sort limit set to about a sixth of them."""
    monkeypatch.setattr(ordering, "SORT_BYTES", 600_000, raising=False)
    epoch_seconds = col("id") * 7919 % 20_000
    columns = (
        timestamp_seconds(epoch_seconds),
        (epoch_seconds % 3).cast("string"),
        sha1(F.hex("id")),
        lit("code"),
    )
    return (
        spark.range(0, 20_000, 1, 4).select(*columns).toDF("ts", "device", "msg", "ec")
    )


def read_rows_by_file(table, *columns: str) -> list[list[tuple]]:
    (partition_dir,) = table.folders()
    files = sorted(Path(partition_dir.removeprefix("file:")).glob("*.parquet"))
    return [collect_rows(pq.ParquetFile(file).read().select(columns)) for file in files]


@pytest.mark.parametrize("job", APPENDING_JOBS)
def test_append_does_not_sort_by_partition_key(spark, odd_dir, job):
    with sort_keys(spark, "load_id") as keys:
        discover_jobs()[job](spark, odd_dir)
    assert "month_key" not in keys


def test_concurrent_writes_isolate_sort_mode_and_restore_session_conf(spark, tmp_path):
    def write(name, sort):
        df = spark.range(0, 700, 1, 1).withColumn(
            name, col("id") % (runtime.MAX_OPEN_FILES + 6)
        )
        runtime.write_partitioned(df, str(tmp_path / name), [name], sort)

    sort_modes = {"a": False, "b": True, "c": False, "d": True}
    with settings(spark, {runtime.OPEN_FILES_SETTING: "3"}):
        with sort_keys(spark, "id") as keys:
            runtime.run_concurrently(
                spark, [partial(write, *args) for args in sort_modes.items()]
            )
        with pytest.raises(AnalysisException, match="already exists"):
            write("a", False)
        assert spark.conf.get(runtime.OPEN_FILES_SETTING) == "3"
    assert keys == {"b", "d"}
    assert [
        spark.read.parquet(str(tmp_path / name)).count() for name in sort_modes
    ] == [700] * 4


def test_replace_months_does_not_sort(spark, warehouse, events):
    table = MonthlyTable(warehouse, "raw", TELEMETRY_SCHEMA)
    with sort_keys(spark, "msg") as keys:
        table.replace_months(events, "all")
    assert not keys and table.row_counts() == {"1970_01": 20_000}


def test_large_nightly_log_is_sorted_in_chunks_and_summarized_without_sort(
    spark, warehouse, events
):
    logs = NightlyLogs(warehouse)
    logs.replace_nights(
        events.select("ts", night(), utc_text(), "ec").toDF(
            "ts", "night", "ts_utc", "fwsci1"
        )
    )
    rows_by_file = read_rows_by_file(logs, "ts_utc")
    assert max(map(len, rows_by_file)) < 3000 and sum(rows_by_file, []) == sorted(
        sum(rows_by_file, [])
    )
    with sort_keys(spark, "ts_utc") as keys:
        (summary,) = collect_rows(logs.contents().drop("night"))
    assert not keys and summary == (
        0,
        0,
        20_000,
        "1970-01-01 00:00:00",
        "1970-01-01 05:33:19",
    )


def test_rewrite_builds_large_files_from_small_sorted_partitions(
    spark, warehouse, events, monkeypatch
):
    table = MonthlyTable(warehouse, "raw", TELEMETRY_SCHEMA)
    partition_sizes = []
    original_sort = type(events).sortWithinPartitions

    def record_sizes_and_sort(df, *keys):
        partition_sizes.extend(
            size
            for _, size in df.select(spark_partition_id().alias("n"))
            .groupBy("n")
            .count()
            .collect()
        )
        return original_sort(df, *keys)

    table.append(events, "all")
    monkeypatch.setattr(type(events), "sortWithinPartitions", record_sizes_and_sort)
    table.rewrite("1970_01", 2)
    rows_by_file = read_rows_by_file(table, *events.columns)
    assert max(partition_sizes) < 5000
    assert len(rows_by_file) == 2 and sum(rows_by_file, []) == sorted(
        collect_rows(events)
    )


def test_clustered_table_is_sorted_in_chunks(spark, warehouse, events):
    table = MonthlyTable(
        warehouse, "clustered", TELEMETRY_SCHEMA, clustered_by=["device", "ts"]
    )
    table.append(events, "all")
    rows_by_file = read_rows_by_file(table, "device", "ts")
    assert max(map(len, rows_by_file)) < 5000 and sum(rows_by_file, []) == sorted(
        collect_rows(events.select("device", "ts"))
    )


@pytest.mark.parametrize("job", REPLAYING_JOBS)
def test_replay_splits_tables_into_batches_without_sort(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(Replay, "play", lambda replay, start: None)
    with sort_keys(spark, "msg") as keys:
        discover_jobs()[job](spark, odd_dir)
    assert BATCH_COLUMN not in keys
