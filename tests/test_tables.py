import shutil
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.functions.months import add_months, month_of
from skyledger.maintenance import retention
from skyledger.maintenance.compaction import compact, get_file_usage
from skyledger.sources import files
from skyledger.sources.archive import TELEMETRY_SCHEMA, Archive
from skyledger.tables.monthly import MonthlyTable
from skyledger.tables.versioned import MAX_LAYERS, VersionedTable
from skyledger.tables.warehouse import Warehouse
from tests.support import (
    Crash,
    assert_same_rows,
    at,
    crash_once,
    get_executed_plan,
    list_parquet_files,
    create_df,
    reopen_warehouse,
    make_loop_state_row,
    collect_rows,
    settings,
)

MONTHLY_ROWS = [
    make_loop_state_row(datetime(2024, month, day))
    for month in (9, 10, 11)
    for day in (1, 1, 30)
]


@pytest.fixture
def table(warehouse):
    return retention.get_telemetry_table(warehouse)


@pytest.fixture
def scattered(spark, table):
    """An uncompacted table with three monthly partitions of three files each."""
    for load_index in range(3):
        table.append(
            create_df(spark, MONTHLY_ROWS, "telem").coalesce(1), f"load-{load_index}"
        )
    return table


def list_data_files(table, month="*") -> list[Path]:
    return sorted(
        Path(table.location.removeprefix("file:")).glob(
            f"month_key={month}/generation=*/*.parquet"
        )
    )


def contents(table):
    return table.read().select(table.columns)


def test_resumed_load_appends_only_missing_rows(spark, table):
    rows = [make_loop_state_row(at())] * 3 + [make_loop_state_row(None)]
    table.append(create_df(spark, rows[:1], "telem"), "another load")
    table.append(create_df(spark, rows[:2], "telem"), "interrupted")
    for _ in range(2):
        table.append(create_df(spark, rows, "telem"), "interrupted", resume=True)
        assert_same_rows(contents(table), rows + rows[:1])


def test_equivalent_warehouse_paths_resolve_to_same_tables(spark, tmp_path):
    warehouse_dir = tmp_path / "two o'clock"
    retention.get_telemetry_table(Warehouse(spark, f"{warehouse_dir}/")).append(
        create_df(spark, MONTHLY_ROWS, "telem"), "all"
    )
    reopened_table = retention.get_telemetry_table(
        Warehouse(spark, f"file:{warehouse_dir}")
    )
    reopened_table.drop(["2024_09"])
    assert_same_rows(contents(reopened_table), MONTHLY_ROWS[3:])


def test_orphaned_staging_files_are_never_committed(spark, scattered):
    generation_dir, month_dir, table_dir, *_ = list_data_files(scattered)[0].parents
    orphan_dir = (
        table_dir
        / "_temporary/0/task_1_0001_m_000000"
        / month_dir.name
        / generation_dir.name
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(list_data_files(scattered)[0], orphan_dir / "part-orphan.parquet")
    scattered.append(create_df(spark, MONTHLY_ROWS, "telem"), "next")
    assert_same_rows(contents(scattered), MONTHLY_ROWS * 4)


def test_maintenance_preserves_files_written_by_other_runs(spark, scattered):
    def reopen_table():
        return retention.get_telemetry_table(reopen_warehouse(scattered.warehouse))

    files_before = list_parquet_files(scattered.location)
    new_row_df = create_df(spark, [make_loop_state_row(at())], "telem")
    reopen_table().append(new_row_df, "more")
    retention.roll_retention(reopen_table(), "2024-12-01")
    compact(reopen_table(), "2024-12-01")
    assert reopen_table().row_counts() == {
        "2024_09": 9,
        "2024_11": 10,
        "2024_12": 0,
        "2025_01": 0,
    }
    assert len(list_data_files(scattered)) == 2
    reopen_table().replace_months(new_row_df, "again")
    assert (
        spark.read.parquet(scattered.location).count()
        == reopen_table().read().count()
        == 10
    )
    reopen_table().clear()
    assert reopen_table().read().isEmpty() and len(reopen_table().months()) == 4
    assert files_before < list_parquet_files(scattered.location)


def test_drop_deletes_own_files_unless_another_run_wrote_to_partition(spark, scattered):
    files_before = list_parquet_files(scattered.location)
    scattered.drop(["2024_09"])
    assert len(files_before - list_parquet_files(scattered.location)) == 3
    other_run_table = retention.get_telemetry_table(
        reopen_warehouse(scattered.warehouse)
    )
    other_run_table.append(
        create_df(spark, [make_loop_state_row(at())], "telem"), "more"
    )
    files_before = list_parquet_files(scattered.location)
    scattered.drop(["2024_11"])
    assert (
        scattered.months() == ["2024_10"]
        and list_parquet_files(scattered.location) == files_before
    )


def test_unmanaged_directory_is_rejected(spark, tmp_path):
    df = create_df(spark, MONTHLY_ROWS, "telem")
    table = retention.get_telemetry_table(Warehouse(spark, str(tmp_path)))
    df.write.parquet(f"{table.location}/month_key=2024_10")
    paths_before = sorted(tmp_path.rglob("*"))
    for operation in (
        table.read,
        table.clear,
        lambda: table.append(df, "more"),
        lambda: retention.roll_retention(table, "2024-12-01"),
        lambda: compact(table, "2024-12-01"),
        lambda: table.replace_months(df, "again"),
    ):
        with pytest.raises(PermissionError):
            operation()
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_retention_roll_defaults_to_current_date(warehouse):
    current_month = month_of(datetime.now(UTC))
    assert list(retention.roll_telemetry(warehouse)) == [
        current_month,
        add_months(current_month, 1),
    ]


@pytest.mark.parametrize("keys", [("ts",), ("device", "ts")])
def test_clustered_files_have_disjoint_key_ranges(spark, warehouse, sample_dir, keys):
    table = MonthlyTable(warehouse, "clustered", TELEMETRY_SCHEMA, clustered_by=keys)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.append(Archive(spark, sample_dir).read("telem").dropna(), "all")
    rows_by_file = [
        collect_rows(pq.ParquetFile(file).read().select(keys))
        for file in list_data_files(table, "2024_11")
    ]
    assert len(rows_by_file) > 2 and all(rows == sorted(rows) for rows in rows_by_file)
    assert all(
        previous_rows[-1] < next_rows[0]
        for previous_rows, next_rows in pairwise(rows_by_file)
    )
    assert (
        pq.ParquetFile(list_data_files(table)[0])
        .metadata.row_group(0)
        .column(0)
        .statistics.has_min_max
    )


def test_reads_prune_month_partitions(scattered):
    for file in list_data_files(scattered, "2024_09"):
        file.write_text("Overwritten by the test, so that reading it would fail.")
    in_range_df = scattered.read_between("2024-10-30", "2024-11-01")
    assert_same_rows(in_range_df, MONTHLY_ROWS[5:8] * 3)
    assert "GreaterThanOrEqual(ts" in get_executed_plan(in_range_df)
    assert_same_rows(scattered.read_month("2024_11"), MONTHLY_ROWS[6:] * 3)


def test_retention_roll_drops_only_month_before_last_and_is_idempotent(
    warehouse, scattered
):
    testing_table = retention.get_telemetry_table(warehouse, testing=True)
    testing_table.provision(["2024_10"])
    retained_files = list_data_files(scattered, "2024_09") + list_data_files(
        scattered, "2024_11"
    )
    assert retention.roll_telemetry(warehouse, "2024-12-15") == {
        "2024_09": "kept",
        "2024_10": "dropped",
        "2024_11": "kept",
        "2024_12": "created",
        "2025_01": "created",
    }
    assert set(retention.roll_telemetry(warehouse, "2024-12-15").values()) == {"kept"}
    assert scattered.row_counts() == {
        "2024_09": 9,
        "2024_11": 9,
        "2024_12": 0,
        "2025_01": 0,
    }
    assert list_data_files(scattered) == retained_files
    assert testing_table.months() == ["2024_10"]


def test_dry_run_reports_sweep_without_modifying_table(scattered):
    state_before = scattered.months(), list_data_files(scattered)
    planned_actions = retention.roll_retention(
        scattered, "2024-12-01", sweep=True, dry_run=True
    )
    assert (scattered.months(), list_data_files(scattered)) == state_before
    assert (
        retention.roll_retention(scattered, "2024-12-01", sweep=True) == planned_actions
    )
    assert scattered.months() == ["2024_11", "2024_12", "2025_01"]


def test_compaction_rewrites_closed_months_once(scattered):
    open_month_files = list_data_files(scattered, "2024_11")
    rows_before = collect_rows(scattered.stored())
    compact(scattered, "2024-11-15")
    file_counts = {
        month: usage.n_files for month, usage in get_file_usage(scattered).items()
    }
    assert file_counts == {"2024_09": 1, "2024_10": 1, "2024_11": 3}
    assert list_data_files(scattered, "2024_11") == open_month_files
    assert_same_rows(scattered.stored(), rows_before)
    compacted_files = list_data_files(scattered)
    compact(scattered, "2024-11-15")
    assert list_data_files(scattered) == compacted_files


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize(
    "step, call",
    [("write_new_text", 1), ("move", 2), ("write_new_text", 2), ("move", 4)],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, scattered, monkeypatch, step, call, after
):
    failing_table, reader_table, resumed_table = (
        retention.get_telemetry_table(reopen_warehouse(scattered.warehouse))
        for _ in range(3)
    )
    crash_once(monkeypatch, files, step, call, after)
    with pytest.raises(Crash):
        compact(failing_table, "2024-12-15")
    assert_same_rows(contents(reader_table), MONTHLY_ROWS * 3)
    compact(resumed_table, "2024-12-15")
    assert_same_rows(
        spark.read.parquet(scattered.location).select(scattered.columns),
        MONTHLY_ROWS * 3,
    )
    assert (
        scattered.partitions() == ["2024_09", "2024_10", "2024_11"]
        and len(list_data_files(scattered)) == 3
    )


def test_compaction_preserves_concurrently_appended_rows(spark, scattered, monkeypatch):
    original_stage = scattered.stage

    def stage_with_concurrent_append(df):
        scattered.append(create_df(spark, MONTHLY_ROWS[:1], "telem"), "late")
        return original_stage(df)

    monkeypatch.setattr(scattered, "stage", stage_with_concurrent_append)
    with pytest.raises(RuntimeError, match="new rows"):
        compact(scattered, "2024-10-15")
    assert scattered.row_counts()["2024_09"] == 10


def test_replace_months_preserves_other_partitions(spark, scattered):
    scattered.replace_months(
        create_df(spark, [make_loop_state_row(at())], "telem"), "again"
    )
    assert scattered.row_counts() == {"2024_09": 9, "2024_10": 9, "2024_11": 1}


def test_versions_can_be_replayed_and_squashed(spark, warehouse, monkeypatch):
    table = VersionedTable(warehouse, "versions", "name string, value int", ["name"])
    updates = [
        [("a", 1, False), (None, 1, False), ("b", 1, False)],
        [("b", 1, True)],
        [(None, 2, False)],
        [("a", 3, False)],
    ]
    for version in (0, 1, 2, 2, 3):
        table.upsert(
            create_df(
                spark, updates[version], "name string, value int, retracted boolean"
            ),
            version,
        )

    crash_once(monkeypatch, files, "write_new_text")
    with pytest.raises(Crash):
        table.squash()
    assert_same_rows(table.read(), [("a", 3), (None, 2)])
    table.squash()
    assert table.stored().count() == 3
    assert_same_rows(table.read(), [("a", 3), (None, 2)])
    assert_same_rows(table.read(before=3), [("a", 1), (None, 2)])


def test_layer_and_file_counts_stay_bounded_over_many_upserts(spark, warehouse):
    table = VersionedTable(warehouse, "versions", "name int, value int", ["name"])
    for version in range(40):
        table.upsert(
            create_df(spark, [(version % 3, version)], "name int, value int"), version
        )
        assert (
            len(table.partitions()) <= MAX_LAYERS
            and len(list_parquet_files(table.location)) <= MAX_LAYERS
        )
    assert_same_rows(table.read(), [(0, 39), (1, 37), (2, 38)])
