"""Tests for loads, change feeds and merges. User comments and malformed payloads are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, timestamp_seconds, udf

from skyledger.curation import merging
from skyledger.curation.feed import build_change_messages
from skyledger.curation.loading import (
    CuratedTable,
    LoadRejectedError,
    load_batches_atomically,
)
from skyledger.curation.rules import TELEMETRY, USER_LOG
from skyledger.maintenance.compaction import compact
from skyledger.plans.loads import nightly_log_export, observation_logbook
from skyledger.tables.monthly import MonthlyTable
from tests.odd_tables import write_tables
from tests.support import (
    Crash,
    assert_same_rows,
    at,
    make_comment_row,
    crash_once,
    create_df,
    reopen_warehouse,
    make_loop_state_row,
    collect_rows,
    status,
)

VALID_ROWS = [
    make_loop_state_row(at()),
    make_loop_state_row(at()),
    (at(), None, None, None),
]
INVALID_ROWS = {
    "no_ts": make_loop_state_row(None),
    "no_partition": make_loop_state_row(datetime(2024, 12, 1)),
    "long_device": (at(), "d" * 51, "{}", None),
    "long_ec": make_loop_state_row(at(), ec="e" * 21),
    "bad_json": (at(), "holoop", '{"state": ', None),
}


def create_november_table(warehouse, rules, publish=False) -> CuratedTable:
    curated = CuratedTable(warehouse, rules, publish)
    curated.table.provision(["2024_11"])
    return curated


def contents(table):
    return table.read().select(table.columns)


def test_rebuild_stores_valid_rows_and_rejects_invalid_rows_with_reason(
    spark, warehouse
):
    curated = CuratedTable(warehouse, TELEMETRY)
    curated.table.provision(["2024_12"])
    for _ in range(2):
        curated.rebuild(
            create_df(spark, [*VALID_ROWS, *INVALID_ROWS.values()], "telem"),
            ["2024_10", "2024_11"],
        )
        assert curated.table.months() == ["2024_10", "2024_11"]
        assert_same_rows(contents(curated.table), VALID_ROWS)
        assert_same_rows(
            curated.rejects.read(),
            [(*row, reason) for reason, row in INVALID_ROWS.items()],
        )


def test_failed_rebuild_preserves_existing_rows(spark, warehouse, monkeypatch):
    create_november_table(warehouse, TELEMETRY).load(
        create_df(spark, [*VALID_ROWS, INVALID_ROWS["no_ts"]], "telem"), "first"
    )
    curated = CuratedTable(reopen_warehouse(warehouse), TELEMETRY)
    new_df = create_df(spark, VALID_ROWS[:1], "telem")
    with pytest.raises(PySparkException):
        curated.rebuild(
            new_df.withColumn("msg", raise_error("unreadable").cast("string")),
            ["2024_10"],
        )
    crash_once(monkeypatch, curated.rejects, "stage", after=True)
    with pytest.raises(Crash):
        curated.rebuild(new_df, ["2024_10"])
    assert (
        curated.table.row_counts() == {"2024_11": len(VALID_ROWS)}
        and curated.rejects.read().count() == 1
    )
    curated.reload(new_df)
    assert (
        curated.table.row_counts() == {"2024_11": 1}
        and curated.rejects.read().isEmpty()
    )


@pytest.mark.parametrize("rules", [TELEMETRY, USER_LOG])
def test_load_reads_each_payload_once(spark, warehouse, rules):
    read_count = spark.sparkContext.accumulator(0)

    def make_payload(row_id):
        read_count.add(1)
        return "{" if row_id % 10 == 0 else "{}"

    ts = timestamp_seconds(col("id") % 70 + 1_731_888_000).alias("ts")
    events = spark.range(0, 100, 1, 2).select(
        ts, lit("d").alias("device"), lit("e").alias("ec"), "id"
    )
    curated = create_november_table(warehouse, rules, publish=True)
    curated.load(events.withColumn("msg", udf(make_payload)("id")), "only")
    assert (
        read_count.value
        == curated.table.read().count() + curated.rejects.read().count()
        == 100
    )


def test_strict_load_with_invalid_rows_changes_nothing(spark, warehouse):
    curated = create_november_table(warehouse, TELEMETRY, publish=True)
    curated.load(create_df(spark, VALID_ROWS, "telem"), "first", strict=True)
    mixed_df = create_df(spark, [*VALID_ROWS, *INVALID_ROWS.values()], "telem")
    with pytest.raises(LoadRejectedError) as exc_info:
        curated.load(mixed_df, "second", strict=True)
    with pytest.raises(LoadRejectedError):
        curated.rebuild(mixed_df, ["2024_11"], strict=True)
    assert exc_info.value.reasons == dict.fromkeys(INVALID_ROWS, 1)
    assert_same_rows(contents(curated.table), VALID_ROWS)
    assert (
        curated.feed.read().count() == len(VALID_ROWS)
        and curated.rejects.read().isEmpty()
    )


def test_enforces_unique_key_within_and_across_loads_and_publishes_only_stored_rows(
    spark, warehouse
):
    curated = create_november_table(warehouse, USER_LOG, publish=True)
    accepted_row = make_comment_row(at(), "a")
    later_row = make_comment_row(at(1e-6), "c")
    first_batch = [
        make_comment_row(at(), "b"),
        accepted_row,
        accepted_row,
        (at(), "desk", "user_log", None),
    ]
    second_batch = [make_comment_row(at(), "A"), later_row]
    for load_id, rows in [
        ("first", first_batch),
        ("first", first_batch),
        ("second", second_batch),
        ("third", [later_row]),
    ]:
        curated.load(create_df(spark, rows, "user_log"), load_id)
    assert_same_rows(contents(curated.table), [accepted_row, later_row])
    assert_same_rows(
        curated.feed.read().select("ts"), [accepted_row[:1], later_row[:1]]
    )
    rejected_rows = [first_batch[0], accepted_row, first_batch[3], *second_batch]
    assert_same_rows(
        curated.rejects.read(), [(*row, "duplicate_key") for row in rejected_rows]
    )
    with pytest.raises(LoadRejectedError):
        curated.load(create_df(spark, [later_row], "user_log"), "fourth", strict=True)


def test_truncation_keeps_partitions_and_allows_key_reuse(spark, warehouse):
    curated = create_november_table(warehouse, USER_LOG)
    curated.load(create_df(spark, [make_comment_row(at(), "old")], "user_log"), "first")
    curated.clear()
    curated.load(
        create_df(spark, [make_comment_row(at(), "young")], "user_log"), "second"
    )
    assert_same_rows(contents(curated.table), [make_comment_row(at(), "young")])
    curated.reload(create_df(spark, [], "user_log"))
    assert curated.table.row_counts() == {"2024_11": 0}


def test_change_messages_embed_payload_verbatim(spark):
    events = create_df(
        spark,
        [(at(600.9), "holoop", '{"gain": 0.50}', None), (at(), 'a"\x1f\n', None, "é")],
        "telem",
    )
    assert collect_rows(build_change_messages(events, "news").select("payload")) == [
        (
            '{"ts":"2024-11-18T00:10:00.9+00:00","device":"holoop","msg":{"gain": 0.50},"ec":null}',
        ),
        (
            '{"ts":"2024-11-18T00:00:00+00:00","device":"a\\"\\u001f\\n","msg":null,"ec":"é"}',
        ),
    ]


def test_compaction_publishes_nothing(spark, warehouse):
    curated = create_november_table(warehouse, TELEMETRY, publish=True)
    for load_id in ("first", "second"):
        curated.load(create_df(spark, VALID_ROWS, "telem"), load_id)
    feed_files = curated.feed.read().inputFiles()
    assert compact(curated.table, "2024-12-01")["2024_11"].n_files > 1
    assert curated.feed.read().inputFiles() == feed_files


def test_invalid_row_rejects_only_its_own_batch(spark, warehouse):
    curated = create_november_table(warehouse, TELEMETRY)
    excluded_row = (None, "rack", "{", None)
    batches = {
        1: [VALID_ROWS[0], VALID_ROWS[0], excluded_row],
        2: [VALID_ROWS[0], INVALID_ROWS["bad_json"]],
        3: [excluded_row],
    }
    deliveries = create_df(
        spark,
        [(batch, at(), *row) for batch in batches for row in batches[batch]],
        "telem_resend",
    )
    for _ in range(2):
        report = load_batches_atomically(deliveries, curated)
        assert_same_rows(
            report,
            [(1, "loaded", 2, 0, 2), (2, "refused", 2, 1, 0), (3, "loaded", 0, 0, 0)],
        )
        assert_same_rows(
            curated.rejects.stored(),
            [(*INVALID_ROWS["bad_json"], "bad_json", "batch-2", None)],
        )


def test_redelivered_events_are_neither_duplicated_nor_lost(spark, warehouse):
    table = MonthlyTable(warehouse, "raw", TELEMETRY.schema)
    existing = make_loop_state_row(at(1))
    repeated = make_loop_state_row(at(2))
    null_ts = make_loop_state_row(None)
    table.append(
        create_df(spark, [existing, existing, repeated, null_ts], "telem"), "original"
    )
    batches = {
        1: [existing, repeated, repeated, null_ts],
        2: [repeated, repeated, null_ts, null_ts],
    }
    deliveries = create_df(
        spark,
        [(batch, at(), *row) for batch in batches for row in batches[batch]],
        "telem_resend",
    )
    for load_id, expected_inserts in [
        ("merge", [(*repeated, 1, 2), (*null_ts, 1, 2)]),
        ("merge again", []),
    ]:
        assert_same_rows(
            merging.merge_redelivered(table, deliveries, load_id), expected_inserts
        )
        assert_same_rows(contents(table), [existing, repeated, null_ts] * 2)
    for _ in range(2):
        merging.merge_backfill(
            table,
            create_df(spark, [existing, *[repeated] * 3], "telem"),
            at(),
            at(2),
            "backfill",
        )
        assert_same_rows(
            contents(table), [existing, repeated, null_ts] * 2 + [repeated]
        )


def test_merged_log_keeps_existing_rows_and_quarantines_conflicts(spark, warehouse):
    log = merging.MergedLog(warehouse)
    log.start_from(create_df(spark, [make_comment_row(at(), "stored")], "user_log"))
    consistent_rows = [
        (7, at(10), *make_comment_row(at(), "stored")),
        (7, at(10), *make_comment_row(at(1), "earliest")),
    ]
    conflicting_rows = [
        (7, at(10), *make_comment_row(at(), "altered")),
        (2, at(20), *make_comment_row(at(1), "a later one")),
    ] * 2
    for load_id in ("merge", "merge again"):
        log.merge(
            create_df(spark, consistent_rows + conflicting_rows, "user_log_resend"),
            load_id,
        )
        assert_same_rows(
            log.read(),
            [
                (*make_comment_row(at(), "stored"), None),
                (*make_comment_row(at(1), "earliest"), 7),
            ],
        )
        assert_same_rows(log.conflicts.read(), conflicting_rows)


def test_latest_state_ignores_stale_and_replayed_rows(spark, warehouse):
    state = merging.LatestState(warehouse)
    latest = make_loop_state_row(at(5), 2)
    for version, row in [
        (0, make_loop_state_row(at(5), 1)),
        (1, latest),
        (1, latest),
        (2, make_loop_state_row(at(4), 9)),
        (3, latest),
    ]:
        state.update(create_df(spark, [row], "telem"), version)
    assert_same_rows(state.read().select("ts", "device", "msg", "ec"), [latest])
    assert state.table.stored().count() == 2


def test_nightly_log_export_is_sorted_by_time_and_idempotent(spark, tmp_path):
    special_char_text = 'two\nlines, "quotes" and λ'
    tables = {
        "telem": [
            make_loop_state_row(at(0.9), 1),
            make_loop_state_row(at(0.1), 0),
            make_loop_state_row(at(hours=12), 2),
        ],
        "user_log": [make_comment_row(at(0.5), special_char_text)],
        "active_observing": [
            (at(hours=hour), '{"obsName": "A"}') for hour in (13, 2, 1)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    output = tmp_path / "export"
    first_run, second_run = (
        collect_rows(nightly_log_export(spark, data_dir, str(output))) for _ in range(2)
    )
    assert_same_rows(first_run, second_run)

    def read_entries(night):
        files = sorted(
            (output / "nightly_log" / f"night={night}").glob("generation=*/*.parquet")
        )
        columns = ["obsname", "comments_changes", "holoop_state"]
        return [
            row
            for file in files
            for row in collect_rows(pq.ParquetFile(file).read(columns))
        ]

    assert read_entries("2024-11-17") == [
        (None, None, "0"),
        (None, special_char_text, None),
        (None, None, "1"),
        ("A", None, None),
    ]
    assert read_entries("2024-11-18") == [(None, None, "2"), ("A", None, None)]


def test_logbook_export_is_partitioned_by_observer_sorted_and_idempotent(
    spark, tmp_path
):
    observers = ["a/b", "a b", "", None]
    telemetry = [
        make_loop_state_row(at(-5), 0),
        *(status(at(100 * n), observer=name) for n, name in enumerate(observers)),
    ]
    comments = [make_comment_row(at(second), f"at {second}") for second in (30, 0, 10)]
    tables = {
        "telem": [*telemetry, make_loop_state_row(at(20), 1)],
        "user_log": comments,
    }
    data_dir = write_tables(tmp_path, tables)
    output = tmp_path / "export"
    first_run, second_run = (
        collect_rows(observation_logbook(spark, data_dir, str(output)))
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    logbooks = [
        [
            row
            for file in sorted(partition_dir.glob("*.parquet"))
            for row in collect_rows(pq.ParquetFile(file).read())
        ]
        for partition_dir in output.glob("logbooks/logbook=*/generation=*")
    ]
    texts_by_observer = {
        logbook[0][2]: [entry[-1] for entry in logbook] for logbook in logbooks
    }
    assert texts_by_observer == {
        "a/b": ["0", "at 0", "at 10", "1", "at 30"],
        "a b": ["1"],
        "": ["1"],
        None: ["1"],
    }
