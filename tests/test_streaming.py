"""Tests for crash recovery and late data in streaming jobs. User comments and malformed lines are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.curation.loading import CuratedTable
from skyledger.curation.rules import TELEMETRY
from skyledger.plans.catalog import load_reference_queries
from skyledger.sources.archive import SCHEMAS, Archive
from skyledger.streaming.aggregates import InstrumentState, SeeingWindows
from skyledger.streaming.corrections import CommentSeeing, LivePeriods
from skyledger.streaming.intake import RelayIngestor, Replica
from skyledger.streaming.log import LiveLog
from skyledger.streaming.monitoring import DeviceRates, DeviceUptime
from skyledger.streaming.replay import Replay
from skyledger.streaming.routing import CurationService, route_telemetry
from skyledger.streaming.service import FolderService
from skyledger.tables.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    at,
    make_comment_row,
    crash_once,
    create_df,
    reopen_warehouse,
    make_loop_state_row,
    connect_raw_tables,
    make_seeing_row,
    status,
)

AVAILABLE_NOW_TRIGGER = {"availableNow": True}


def create_replay(spark, **batches_by_table: list[list[tuple]]) -> Replay:
    tables = {}
    for name, batches in batches_by_table.items():
        rows_with_batch_id = [
            (*row, batch_id) for batch_id, rows in enumerate(batches) for row in rows
        ]
        tables[name] = create_df(
            spark, rows_with_batch_id, f"{SCHEMAS[name]}, delivery int"
        )
    return Replay(tables, max(map(len, batches_by_table.values())))


@pytest.mark.parametrize(
    "job, live_table, sources",
    [
        ("live_combined_log", LiveLog, ["user_log", "active_observing", "telem"]),
        ("live_instrument_state", InstrumentState, ["telem"]),
        ("live_seeing_windows", SeeingWindows, ["telem"]),
        ("live_observing_periods", LivePeriods, ["telem"]),
        ("live_device_rates", DeviceRates, ["telem"]),
        ("live_device_uptime", DeviceUptime, ["telem"]),
        ("live_comment_seeing", CommentSeeing, ["user_log", "telem"]),
    ],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, warehouse, odd_dir, monkeypatch, job, live_table, sources
):
    replay = Replay.of(Archive(spark, odd_dir), *sources)

    def start_streaming():
        return live_table(warehouse).start(*map(replay.stream, sources))

    crash_once(monkeypatch, VersionedTable, "upsert", on_call=2, after=True)
    with pytest.raises(StreamingQueryException, match="Crash"):
        replay.run(start_streaming, [0, 1])
    warehouse = reopen_warehouse(warehouse)
    replay.run(start_streaming, [2])
    assert_same_rows(
        live_table(warehouse).read(),
        connect_raw_tables(odd_dir).sql(load_reference_queries()[job]).to_arrow_table(),
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_service_recovers_from_crash_before_or_after_publish(
    spark, warehouse, monkeypatch, after_publishing
):
    event = make_loop_state_row(at())
    first_comment = make_comment_row(at(), "z arrives first")
    other_comment = make_comment_row(at(1), "other")
    replay = create_replay(
        spark,
        telem=[[event, event], [event]],
        user_log=[[first_comment], [make_comment_row(at(), "a"), other_comment]],
    )
    service = CurationService(warehouse)
    for curated in service.tables:
        curated.table.provision(["2024_11"])
        crash_once(monkeypatch, curated.feed, "publish", after=after_publishing)

    def start_streaming():
        return service.start(replay.stream("telem"), replay.stream("user_log"))

    with pytest.raises(StreamingQueryException, match="Crash"):
        replay.run(start_streaming, [0])
    assert [curated.table.read().count() for curated in service.tables] == [2, 1]
    replay.run(start_streaming, [1])
    assert_same_rows(service.telemetry.table.read_month("2024_11"), [event] * 3)
    assert_same_rows(
        service.user_log.table.read_month("2024_11"), [first_comment, other_comment]
    )
    assert [curated.feed.read().count() for curated in service.tables] == [3, 2]
    assert_same_rows(
        service.user_log.rejects.read(),
        [(*make_comment_row(at(), "a"), "duplicate_key")],
    )


def test_routing_writes_only_to_provisioned_partitions(spark, warehouse):
    rows = [make_loop_state_row(at()), make_loop_state_row(datetime(2024, 12, 1))]
    replay = create_replay(spark, telem=[rows, rows])
    curated = CuratedTable(warehouse, TELEMETRY)
    for batch_id, month in enumerate(["2024_11", "2024_12"]):
        curated.table.reset([month])
        replay.run(lambda: route_telemetry(replay.stream("telem"), curated), [batch_id])
        assert curated.table.row_counts() == {month: 1}
    assert_same_rows(curated.rejects.read(), [(*row, "no_partition") for row in rows])


def test_late_markers_split_and_precede_stored_periods(spark, warehouse):
    days_by_batch = [[], [10, 90], [20], [50, 1], [90]]
    replay = create_replay(
        spark,
        telem=[[status(at(days=day)) for day in batch] for batch in days_by_batch],
    )
    periods = LivePeriods(warehouse)
    for batch_ids in ([0, 1, 2], [3], [4]):
        replay.run(lambda: periods.start(replay.stream("telem")), batch_ids)
        marker_timestamps = [
            at(days=day)
            for batch in days_by_batch[: batch_ids[-1] + 1]
            for day in batch
        ]
        starts = sorted(set(marker_timestamps))
        assert_same_rows(
            periods.read(),
            zip(starts, [*starts[1:], None], map(marker_timestamps.count, starts)),
        )


def test_late_event_merges_two_uptime_sessions(spark, warehouse):
    minutes_by_batch = [[0, 60, 90.001], [30]]
    replay = create_replay(
        spark,
        telem=[
            [make_loop_state_row(at(minutes=m)) for m in batch]
            for batch in minutes_by_batch
        ],
    )
    uptime = DeviceUptime(warehouse)
    replay.run(lambda: uptime.start(replay.stream("telem")), [0])
    assert uptime.read().count() == 3
    replay.run(lambda: uptime.start(replay.stream("telem")), [1])
    last_ts = at(minutes=90.001)
    assert_same_rows(
        uptime.read(),
        [("holoop", at(), at(minutes=60), 3), ("holoop", last_ts, last_ts, 1)],
    )


def test_comment_is_stored_immediately_and_updated_by_late_readings(spark, warehouse):
    readings = [
        [make_seeing_row(at(-600.001), 9), make_seeing_row(at(0.001), 9)],
        [make_seeing_row(at(-600), 1)],
        [make_seeing_row(at(-5), 0.5)],
    ]
    replay = create_replay(
        spark, user_log=[[make_comment_row(at(), "windy")]], telem=readings
    )
    comment_seeing = CommentSeeing(warehouse)
    for batch_id, expected_reading in enumerate(
        [(None, None), (at(-600), 1.0), (at(-5), 0.5)]
    ):
        replay.run(
            lambda: comment_seeing.start(
                replay.stream("user_log"), replay.stream("telem")
            ),
            [batch_id],
        )
        assert_same_rows(comment_seeing.read(), [(at(), "windy", *expected_reading)])


def test_relay_files_are_ingested_once_and_invalid_lines_quarantined_verbatim(
    warehouse, tmp_path, monkeypatch
):
    valid_line = json.dumps(
        {
            "ts": "2024-11-17T21:00:00.5-03:00",
            "device": "holoop",
            "msg": {"state": 2},
            "hop": 1,
        }
    )
    invalid_lines = {
        ' {"ts": "cut\t': "bad_json",
        "[]": "bad_json",
        '{"ts": "2024-02-30T00:00:00Z"}': "bad_ts",
    }
    (tmp_path / "first.jsonl").write_text(
        "\n".join([valid_line, "", "  ", valid_line, *invalid_lines])
    )
    ingestor = RelayIngestor(warehouse)
    crash_once(monkeypatch, ingestor.quarantine, "append")
    with pytest.raises(StreamingQueryException, match="Crash"):
        ingestor.start(str(tmp_path), AVAILABLE_NOW_TRIGGER).awaitTermination()
    (tmp_path / "second.jsonl").write_text(valid_line)
    for _ in range(2):
        ingestor.start(str(tmp_path), AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert_same_rows(
        ingestor.table.read(),
        [(at(0.5), "holoop", '{"state": 2}', None, "2024_11")] * 3,
    )
    assert_same_rows(
        ingestor.quarantine.read(),
        [("first.jsonl", *line) for line in invalid_lines.items()],
    )


def test_replica_resumes_without_adding_duplicates(spark, warehouse, monkeypatch):
    curated = CuratedTable(warehouse, TELEMETRY, publish=True)
    replica = Replica(warehouse)
    curated.table.provision(["2024_11"])
    replica.start([curated.feed], AVAILABLE_NOW_TRIGGER).awaitTermination()
    event = (at(1e-6), 'λ"\x01', '"just text"', None)
    curated.load(create_df(spark, [event] * 2, "telem"), "first")
    crash_once(monkeypatch, replica.table, "append", after=True)
    with pytest.raises(StreamingQueryException, match="Crash"):
        replica.start([curated.feed], AVAILABLE_NOW_TRIGGER).awaitTermination()
    replica.start([curated.feed], AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert_same_rows(
        replica.table.read().select("ts", "device", "msg", "ec"), [event] * 2
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_backlog_is_processed_in_bounded_batches_across_crash(
    spark, warehouse, tmp_path, monkeypatch, after_publishing
):
    def make_line(device="holoop", day="2024-11-18", ec="telem_loopgain"):
        return json.dumps(
            {"ts": f"{day}T00:00:00Z", "device": device, "msg": {"state": 2}, "ec": ec}
        )

    relay_dir = tmp_path / "relays"
    log_dir = tmp_path / "log"
    relay_dir.mkdir()
    for name in ("a.jsonl", "b c.jsonl"):
        lines = [
            make_line(),
            make_line(),
            "",
            "{",
            make_line("rack"),
            make_line(day="2023-01-01"),
            make_line("observers", ec="e" * 21),
        ]
        (relay_dir / name).write_text("\n".join(lines))
    create_df(spark, [make_comment_row(at(), "once")] * 2, "user_log").coalesce(
        1
    ).write.parquet(str(log_dir))

    failing_service = FolderService(warehouse)
    resumed_service = FolderService(reopen_warehouse(warehouse))
    for curated in failing_service.curation.tables:
        curated.table.provision(["2024_11"])
        crash_once(monkeypatch, curated.feed, "publish", after=after_publishing)
    for query in failing_service.start(
        str(relay_dir), str(log_dir), 10, AVAILABLE_NOW_TRIGGER
    ):
        with pytest.raises(StreamingQueryException, match="Crash"):
            query.awaitTermination()
    for query in resumed_service.start(
        str(relay_dir), str(log_dir), 10, AVAILABLE_NOW_TRIGGER
    ):
        query.awaitTermination()

    expected_per_file = [
        ("telem_updated", name, 6, 1, 1, 1, 1, 2, 2)
        for name in ("a.jsonl", "b c.jsonl")
    ]
    assert_same_rows(
        resumed_service.account(),
        [*expected_per_file, ("user_log_update", None, 2, 0, 0, 0, 1, 1, 1)],
    )
    assert (
        resumed_service.curation.telemetry.table.stored()
        .select("load_id")
        .distinct()
        .count()
        == 2
    )
