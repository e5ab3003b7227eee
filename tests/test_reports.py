"""Example-based tests for the reports. User comments are synthetic."""

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from skyledger.plans.catalog import discover_jobs
from skyledger.reports import comments, logs, periods, seeing
from skyledger.reports.payloads import PayloadSketches
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    make_comment_row,
    create_df,
    make_loop_state_row,
    make_seeing_row,
    collect_rows,
    status,
)

EVENING_EVENTS = [
    status(at(0)),
    make_loop_state_row(at(10), 0),
    status(at(20), "true"),
    status(at(30), False),
    make_loop_state_row(at(40)),
    status(at(50)),
]


def test_only_strict_periods_end_when_observing_stops(spark):
    telemetry = create_df(spark, EVENING_EVENTS, "telem")
    assert_same_rows(
        periods.periods_between_markers(telemetry),
        [(at(0), at(20)), (at(20), at(50)), (at(50), None)],
    )
    assert_same_rows(
        periods.periods_until_next_status(telemetry),
        [(at(0), at(20)), (at(20), at(30)), (at(50), None)],
    )


def test_observing_report_duplicates_rows_on_shared_period_boundary(spark):
    report = logs.report_while_observing(
        create_df(spark, [make_loop_state_row(at(51)), *EVENING_EVENTS[::-1]], "telem")
    )
    assert [row[0][-2:] for row in collect_rows(report)] == [
        "00",
        "10",
        "20",
        "20",
        "30",
        "40",
        "50",
    ]
    assert len(report.columns) == 25


def test_legacy_log_adds_every_source_row_with_shifted_columns(spark):
    sources = (
        create_df(spark, [make_comment_row(at(1), "hello")], "user_log"),
        create_df(
            spark,
            [(at(second), '{"obsName": "A", "observer": "ann"}') for second in (3, 2)],
            "active_observing",
        ),
        create_df(spark, [make_loop_state_row(at(4.9)), status(at(5))], "telem"),
    )

    def summarize(log):
        return [(row[0][-1], *row[1:5]) for row in collect_rows(log)]

    entries = [
        ("1", None, None, "hello", None),
        ("2", "A", "ann", None, None),
        ("4", None, None, None, "2"),
    ]
    shifted = [
        ("1", "hello", None, None, None),
        ("2", None, "A", "ann", None),
        ("3", None, "A", "ann", None),
    ]
    assert_same_rows(summarize(logs.observing_log(*sources)), entries)
    assert_same_rows(
        summarize(logs.legacy_observing_log(*sources)),
        [*entries, *shifted, ("5", None, None, None, None)],
    )


@pytest.mark.parametrize(
    "job, column, descending",
    [
        ("telemetry_report", "ts_utc", False),
        ("observing_report", "ts_utc", False),
        ("recent_user_logs", "ts", True),
        ("long_running_queries", "query_start", True),
        ("scan_hotspots", "seq_tup_read", True),
    ],
)
def test_reports_have_expected_sort_order(spark, data_root, job, column, descending):
    values = (
        discover_jobs()[job](spark, str(data_root / "sf0.01"))
        .toArrow()[column]
        .to_pylist()
    )
    assert len(values) > 10 and values == sorted(values, reverse=descending)


def test_instrument_report_sorts_with_subsecond_precision(spark):
    telemetry = create_df(
        spark,
        [make_loop_state_row(at(tenths / 10), tenths) for tenths in (5, 9, 1)],
        "telem",
    )
    assert logs.instrument_report(telemetry).toArrow()["holoop_state"].to_pylist() == [
        "1",
        "5",
        "9",
    ]


def test_sigma_clipping_keeps_boundary_values_and_iterates_to_convergence(spark):
    nights = [
        [0.7] * 9 + [1.3],
        [0.1] * 10 + [0.4],
        [0.3],
        [1.0] * 20 + [1 + 4.0**n for n in range(12)],
    ]
    nights += [[0.5, 0.6, 0.7] * 10 + [1e15], [0.9, 0.901] * 20 + [0.001]]
    rows = [
        make_seeing_row(at(days=day), value)
        for day, values in enumerate(nights)
        for value in values
    ]
    expected = [(len(values), *brute_force.sigma_clip(values)) for values in nights]
    assert [row[2] for row in expected] == [0, 1, 0, 12, 1, 1]
    assert_same_rows(
        seeing.sigma_clipped_stats(create_df(spark, rows, "telem")).drop("night"),
        expected,
    )


def test_distinct_payload_estimates_are_accurate_and_ignore_duplicates_and_order(
    spark, warehouse
):
    def make_telemetry(n_rows, n_partitions):
        return spark.range(0, n_rows, 1, n_partitions).select(
            timestamp_seconds(floor(col("id") / 30_000) % 2 * 3_000_000).alias("ts"),
            lit("rack").alias("device"),
            (col("id") % 60_000 % 45_000).cast("string").alias("msg"),
        )

    sketches = PayloadSketches(warehouse)
    estimates = []
    for n_rows, n_partitions in [(60_000, 1), (180_000, 7)]:
        sketches.replace_months(make_telemetry(n_rows, n_partitions))
        estimates.append(
            dict(
                collect_rows(
                    sketches.estimates().select("month_key", "approx_payloads")
                )
            )
        )
    assert estimates[0] == estimates[1]
    assert estimates[0] == pytest.approx(
        {"1970_01": 30_000, "1970_02": 30_000, "all": 45_000}, rel=0.03
    )


@pytest.mark.parametrize("words", [[], ["two words"], ["a|b"]])
def test_search_accepts_only_plain_words(spark, words):
    with pytest.raises(ValueError):
        comments.search(create_df(spark, [], "user_log"), words)
