"""Tests comparing the hierarchical time-bucket operators with plain Python loops over the full history."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest

from skyledger.operators import snapshots, timeline
from skyledger.operators.intervals import (
    with_marker_period_counts,
    join_disjoint_periods,
    range_join_periods,
)
from skyledger.operators.multiset import explode_copies
from tests.odd_tables import ANCHOR_TIMESTAMPS
from tests.support import assert_same_rows, at, create_df

PERIODS_SCHEMA = "observing_start timestamp, observing_end timestamp"


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def instants(chance):
    """Sorted timestamps covering dense buckets, bucket and day boundaries, and multi-year gaps."""
    boundary_offsets = [0, 1e-6, -1e-6, 10, 10 - 1e-6, 1800, 1800 + 1e-6, 86400]
    offsets = [
        *boundary_offsets,
        *(chance.uniform(-25, 25) for _ in range(12)),
        *(chance.uniform(0, 9000) for _ in range(12)),
    ]
    clustered = {
        anchor + timedelta(seconds=offset)
        for anchor in ANCHOR_TIMESTAMPS
        for offset in chance.sample(offsets, 24)
    }
    return sorted(clustered | {at(days=99)})


def test_lead_and_lag_across_buckets_and_days(spark, chance, instants):
    series = {
        key: [
            (key, ts, chance.choice([1, 2, None]))
            for ts in instants
            if chance.random() < 0.6
        ]
        for key in ("a", None)
    }
    df = create_df(
        spark, sum(series.values(), []), "key string, ts timestamp, value int"
    )
    null_padding = [(None, None, None)]
    column_mapping = {"other_ts": "ts", "other_value": "value"}
    assert_same_rows(
        timeline.with_next(df, column_mapping, ["key"]),
        [
            (*row, *next_row[1:])
            for rows in series.values()
            for row, next_row in zip(rows, rows[1:] + null_padding)
        ],
    )
    assert_same_rows(
        timeline.with_previous(df, column_mapping, ["key"]),
        [
            (*row, *previous_row[1:])
            for rows in series.values()
            for row, previous_row in zip(rows, null_padding + rows)
        ],
    )


@pytest.mark.parametrize("restlessness", [0, 0.05, 0.6])
def test_runs_merge_across_buckets_and_days(spark, chance, instants, restlessness):
    rows, value = [], 1
    for ts in instants:
        rows.append((ts, value, str(ts)))
        if chance.random() < restlessness:
            value = chance.choice([1, 2, None])
    groups = [list(group) for _, group in groupby(rows, lambda row: row[1])]
    ends = [group[0][0] for group in groups[1:]] + [None]
    result_df = timeline.collapse_runs(
        create_df(spark, rows, "ts timestamp, value int, note string"), ["value"]
    )
    assert_same_rows(
        result_df.select("ts", "value", "note", "n_instants", "until"),
        [(*group[0], len(group), end) for group, end in zip(groups, ends)],
    )


def test_forward_fill_spans_gaps_of_any_length(spark, chance, instants):
    rows = [
        (ts, chance.choice(["", "x", None]), n if n in (40, 41, 150) else None)
        for n, ts in enumerate(instants)
    ]
    filled = accumulate(
        rows,
        lambda acc, row: tuple(
            old if new is None else new for old, new in zip(acc, row)
        ),
    )
    assert_same_rows(
        timeline.forward_fill(
            create_df(spark, rows, "ts timestamp, often string, rarely int")
        ),
        [
            (ts, until, *values)
            for (ts, *values), until in zip(filled, [*instants[1:], None])
        ],
    )


def test_running_sums(spark, chance, instants):
    amounts = [chance.randint(-5, 5) for _ in instants]
    result_df = timeline.running_sum(
        create_df(spark, list(zip(instants, amounts)), "ts timestamp, amount bigint")
    )
    assert_same_rows(result_df.drop("until"), zip(instants, accumulate(amounts)))


def test_as_of_join_uses_latest_report_and_breaks_ties_by_max_value(
    spark, chance, instants
):
    reports = [
        (ts, chance.choice(["a", "b", None]))
        for ts in chance.choices([None, *instants[20:]], k=120)
    ]
    events = [
        (ts, event_id)
        for event_id, ts in enumerate([None, *chance.choices(instants, k=300)])
    ]

    def get_value_as_of(as_of_ts):
        candidates = [
            report
            for report in reports
            if None not in (*report, as_of_ts) and report[0] <= as_of_ts
        ]
        return max(candidates)[1] if candidates else None

    reports_df = create_df(spark, reports, "ts timestamp, value string")
    result_df = timeline.as_of_join(
        create_df(spark, events, "ts timestamp, id int"), reports_df
    )
    assert_same_rows(
        result_df, [(ts, event_id, get_value_as_of(ts)) for ts, event_id in events]
    )


def test_snapshots_contain_latest_value_of_each_setting(spark, chance, instants):
    reports = [
        (chance.choice("ab"), ts, chance.choice("xyz"))
        for ts in chance.choices(instants[20:], k=300)
    ]
    snapshot_timestamps = chance.choices(instants[:-20], k=80)

    def get_value_as_of(name, as_of_ts):
        candidates = [
            (ts, value)
            for setting, ts, value in reports
            if setting == name and ts <= as_of_ts
        ]
        return max(candidates)[1] if candidates else None

    result_df = snapshots.snapshots_at(
        create_df(spark, list(zip([None, *snapshot_timestamps])), "ts timestamp"),
        create_df(spark, reports, "setting string, ts timestamp, setting_value string"),
        ["a", "b", "c"],
    )
    assert_same_rows(
        result_df,
        [
            (ts, get_value_as_of("a", ts), get_value_as_of("b", ts), None)
            for ts in set(snapshot_timestamps)
        ],
    )


def test_trailing_sums_include_window_start_and_keep_precision_after_outlier(
    spark, chance, instants
):
    window_size = timedelta(minutes=30)
    rows = [
        (ts, 1, 1e200 if n == 30 else chance.random()) for n, ts in enumerate(instants)
    ]
    windows = {
        ts: [value for row_ts, _, value in rows if ts - window_size <= row_ts < ts]
        for ts in instants
    }
    assert_same_rows(
        timeline.trailing_sums(
            create_df(spark, rows, "ts timestamp, n bigint, value double"), window_size
        ),
        [(ts, len(values), float(sum(values))) for ts, values in windows.items()],
    )


@pytest.mark.parametrize(
    "closed, open_end",
    [("both", False), ("left", False), ("both", True), ("left", True)],
)
def test_range_join_matches_all_containing_periods(
    spark, chance, instants, closed, open_end
):
    bounds = [None, *chance.sample(instants, 12)]
    periods = [(chance.choice(bounds), chance.choice(bounds)) for _ in range(60)] + [
        (bounds[1], bounds[1])
    ] * 40
    events = [(ts,) for ts in (*instants, *bounds)]

    def contains(start, end, ts):
        before_end = (
            open_end if end is None else ts < end or (ts == end and closed == "both")
        )
        return start is not None and start <= ts and before_end

    result_df = range_join_periods(
        create_df(spark, events, "ts timestamp"),
        create_df(spark, periods, PERIODS_SCHEMA),
        closed,
        open_end,
    )
    assert_same_rows(
        result_df,
        [
            (ts,)
            for (ts,) in events
            for period in periods
            if ts and contains(*period, ts)
        ],
    )


@pytest.mark.parametrize(
    "seconds", [[], [5], [5, 5], [1, 9], [1, 1, 1, 4, 6, 6, 9, 9], [2] + [4] * 50 + [8]]
)
def test_marker_period_counts_match_naive_range_join(spark, seconds):
    marker_timestamps = [at(second) for second in seconds]
    events = [(at(second),) for second in range(11)] * 2
    markers_df = create_df(
        spark, [(marker_ts,) for marker_ts in marker_timestamps], "ts timestamp"
    )
    counts_df = with_marker_period_counts(
        create_df(spark, [*events, (None,)], "ts timestamp"), markers_df
    )
    result_df = explode_copies(counts_df).select("ts")
    assert_same_rows(
        result_df,
        [
            (ts,)
            for (ts,) in events
            for start, end in zip(marker_timestamps, marker_timestamps[1:])
            if start <= ts <= end
        ],
    )


def test_join_disjoint_periods_handles_dense_and_long_periods(spark, chance, instants):
    bounds = sorted(chance.sample(instants, len(instants) // 2))
    periods = [
        period
        for period in zip(bounds, [*bounds[1:], None])
        if chance.random() < 0.7 or period[1] is None
    ]
    result_df = join_disjoint_periods(
        create_df(spark, list(zip([None, *instants])), "ts timestamp"),
        create_df(spark, periods, PERIODS_SCHEMA),
    )
    assert_same_rows(
        result_df,
        [
            (ts, start, end)
            for ts in instants
            for start, end in periods
            if start <= ts and (end is None or ts < end)
        ],
    )
