"""Tests for the physical plan properties that jobs need in order to scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    sha1,
    spark_partition_id,
    struct,
    timestamp_millis,
    timestamp_seconds,
    to_json,
    when,
)

from skyledger import runtime
from skyledger.curation import audits, merging
from skyledger.curation.rules import TELEMETRY
from skyledger.operators import intervals
from skyledger.operators.joins import lookup_join
from skyledger.operators.multiset import repeat_rows
from skyledger.operators.ordering import sort_by_time, first_per_key
from skyledger.operators.timeline import as_of_join
from skyledger.plans.catalog import discover_jobs
from skyledger.reports import logs, payloads, periods
from skyledger.streaming.monitoring import DeviceRates
from skyledger.streaming.replay import Replay
from skyledger.tables.monthly import MonthlyTable
from tests.support import get_executed_plan, create_df, settings, shuffled_rows

# Lower Spark's skew thresholds so that small inputs behave like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def crowded(spark):
    """Skewed events, a third of which share one timestamp."""
    epoch_seconds = when(col("id") % 3 == 0, 45_000).otherwise(col("id"))
    columns = timestamp_seconds(epoch_seconds).alias("ts"), sha1(F.hex("id")).alias(
        "msg"
    )
    with settings(spark, LARGE_TABLE_CONF):
        yield spark.range(0, 90_000, 1, 8).select(*columns)


@pytest.fixture
def telemetry(spark):
    """30,000 distinct events from three devices, plus duplicates of the first 90."""
    event_id = col("id") % 30_000
    columns = (
        timestamp_seconds(event_id),
        (event_id % 3).cast("string"),
        sha1(F.hex(event_id)),
        lit("code"),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark.range(0, 30_090, 1, 4).select(*columns).toDF(
            "ts", "device", "msg", "ec"
        )


def build_status_events(df, ts, is_status, observing):
    device = when(is_status, "observers").otherwise("holoop")
    msg = to_json(struct(observing.alias("observing"), F.hex("id").alias("obsName")))
    return df.select(ts, device, msg, lit("code")).toDF("ts", "device", "msg", "ec")


def get_max_task_row_fraction(df) -> float:
    partition_ids = df.select("*", spark_partition_id().alias("task")).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_sort_distributes_skewed_timestamp_across_tasks(crowded):
    assert get_max_task_row_fraction(sort_by_time(crowded)) < 0.2


def test_joins_distribute_skewed_timestamp_across_tasks(crowded):
    counts_df = crowded.groupBy("ts").count()
    assert get_max_task_row_fraction(lookup_join(crowded, counts_df, ["ts"])) < 0.2
    assert get_max_task_row_fraction(as_of_join(crowded, counts_df)) < 0.2


def test_hot_key_is_reduced_before_shuffle(crowded):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(first_per_key(crowded, ["ts"], [col("msg")])),
    )


def test_repeat_rows_distributes_hot_row_across_tasks(spark):
    assert (
        get_max_task_row_fraction(
            repeat_rows(create_df(spark, [(1, 4_000_000)], "id int, n_copies bigint"))
        )
        < 0.25
    )


@pytest.mark.parametrize("sizing", [{}, LARGE_TABLE_CONF])
def test_report_distributes_copies_of_skewed_marker_timestamp(spark, sizing):
    is_hot_key = col("id").between(45_000, 47_999)
    ts = timestamp_seconds(when(is_hot_key, 45_000).otherwise(col("id")))
    with settings(spark, sizing):
        report_df = logs.report_while_observing(
            build_status_events(spark.range(0, 90_000, 1, 8), ts, lit(True), lit(True))
        )
        partition_sizes = dict(
            report_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .count()
            .collect()
        ).values()
    assert sum(partition_sizes) == 3000 * 3001 + 2 * 87_000 - 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_only_statuses_are_windowed_and_events_are_joined_once(spark):
    event_id = col("id")
    events_df = build_status_events(
        spark.range(0, 60_000, 1, 4),
        timestamp_millis("id"),
        event_id % 10 == 0,
        event_id % 20 == 0,
    )
    with settings(spark, LARGE_TABLE_CONF), shuffled_rows(spark, "ts") as counts:
        observed_df = periods.events_while_observing(events_df, events_df)
        assert "Window" not in get_executed_plan(observed_df)
    assert sorted(counts)[-1] == 60_000 and sorted(counts)[-2] <= 6000
    assert observed_df.count() == 30_000


def test_dense_periods_are_split_into_bounded_buckets(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        intervals, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    bounds_df = spark.range(20_000).select(
        timestamp_millis("id"), timestamp_millis(col("id") + 1)
    )
    intervals.join_disjoint_periods(
        bounds_df.toDF("ts", "other"), bounds_df.toDF(*intervals.BOUND_COLUMNS)
    )
    (max_bucket_size,) = (
        materialized_dfs[-1]
        .groupBy("_minute", "_cell")
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_bucket_size <= intervals.PERIODS_PER_BUCKET + 2


@pytest.mark.parametrize("report", [audits.repeated_events, payloads.sample_of_devices])
def test_selective_reports_shuffle_few_payloads(spark, telemetry, report):
    with shuffled_rows(spark, "msg") as counts:
        assert len(report(telemetry).collect()) >= 90
    assert sum(counts) < 1000


def test_merge_shuffles_only_redelivered_payloads(spark, warehouse, telemetry):
    table = MonthlyTable(warehouse, "raw", TELEMETRY.schema)
    table.append(telemetry, "original")
    redelivered_df = telemetry.where("unix_seconds(ts) BETWEEN 100 AND 199").withColumn(
        "batch_id", lit(1)
    )
    with shuffled_rows(spark, "msg") as counts:
        assert (
            merging.merge_redelivered(
                table, redelivered_df.union(redelivered_df), "resent"
            ).count()
            == 100
        )
    assert 100 <= sum(counts) < 1000


def test_streaming_device_rates_do_not_shuffle_or_store_payloads(
    spark, warehouse, telemetry
):
    replay = Replay({"telem": telemetry.withColumn("delivery", lit(0))})
    rates = DeviceRates(warehouse)
    with shuffled_rows(spark, "msg") as counts:
        replay.run(lambda: rates.start(replay.stream("telem")), [0])
    assert not counts and "msg" not in rates.seen.columns
    assert tuple(rates.read().agg(F.sum("n_rows"), F.sum("n_distinct")).first()) == (
        30_090,
        30_000,
    )


@pytest.mark.parametrize(
    "job, scans",
    [
        ("telemetry_report", 1),
        ("observing_periods", 1),
        ("observing_periods_by_status", 1),
        ("observing_sessions", 1),
        ("observer_time_rollup", 1),
        ("setting_changes", 1),
        ("setting_dwell_time", 1),
        ("filled_telemetry_report", 1),
        ("seeing_minute_grid", 1),
        ("combined_log_clean", 3),
        ("comment_context", 4),
    ],
)
def test_plan_reuses_scans_and_avoids_python_udfs(spark, sample_dir, job, scans):
    plan = get_executed_plan(discover_jobs()[job](spark, sample_dir))
    assert plan.count("FileScan parquet") == scans
    assert re.search(r"PushedFilters: \[[^\n]*\(device,", plan)
    assert not re.search("NestedLoop|Cartesian|Python|Pandas", plan)


def test_payload_is_parsed_once_for_multiple_fields(spark, sample_dir):
    report_df = discover_jobs()["telemetry_report"](spark, sample_dir).where(
        "fwsci1 = 'open' OR camsci1_roi IS NULL"
    )
    assert get_executed_plan(report_df).count('presetName": *') == 1


def test_cluster_requires_shared_checkpoint_dir():
    def make_mock_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert runtime.new_run_folder(
        make_mock_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    ).startswith("hdfs:///shared/sky")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_mock_session({}))
