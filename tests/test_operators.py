import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest

from skyledger.instrument import (
    BACKFILL_ALLOWLIST,
    LIVE_ALLOWLIST,
    LOG_SETTINGS,
    SETTING_NAMES,
    SETTINGS,
)
from skyledger.operators import filters, joins, multiset
from skyledger.operators.components import connected_components
from skyledger.operators.footprint import MAX_RANGES, Footprint
from skyledger.operators.ordering import sort_by_time
from skyledger.operators.quantiles import medians, order_statistics, percentile_position
from skyledger.operators.sampling import sample_per_key
from skyledger.operators.widening import widen
from skyledger.runtime import checkpoint
from tests import brute_force
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    make_loop_state_row,
    collect_rows,
)


def test_allowlists_differ_only_on_control_loop(spark):
    telemetry = create_df(
        spark,
        [*make_edge_case_rows()["telem"], make_loop_state_row(at(), ec=None)],
        "telem",
    )
    backfill_df, live_df = (
        filters.filter_allowlist(telemetry, rules)
        for rules in (BACKFILL_ALLOWLIST, LIVE_ALLOWLIST)
    )
    backfill_only = set(
        collect_rows(backfill_df.exceptAll(live_df).select("device", "ec"))
    )
    assert {device for device, _ in backfill_only} == {"holoop"} and (
        "holoop",
        None,
    ) in backfill_only
    assert live_df.exceptAll(backfill_df).isEmpty()


@pytest.mark.parametrize("months", [[], ["2024_10", "2024_12"]])
def test_routable_and_unroutable_filters_are_complementary(spark, months):
    rows = make_edge_case_rows()["telem"]
    events = create_df(spark, rows, "telem")
    routable_rows = [row for row in rows if row[0] and f"{row[0]:%Y_%m}" in months]
    assert_same_rows(filters.filter_routable(events, months), routable_rows)
    assert_same_rows(
        collect_rows(filters.filter_unroutable(events, months)) + routable_rows, rows
    )


def test_widen_returns_one_sparse_row_per_event(spark):
    payload = '{"exptime": 1.50, "shutter": {"state": 1}, "roi": {"h": 512}}'
    telemetry = create_df(
        spark,
        [(at(), "camsci1", payload, ec) for ec in ("telem_stdcam", "other")],
        "telem",
    )
    columns = [
        "camsci1_exptime",
        "camsci1_shutter_state",
        "camsci1_roi",
        "camsci2_exptime",
        "holoop_state",
    ]
    expected_row = ("1.50", "1", None, None, None)
    assert collect_rows(widen(telemetry, SETTINGS).select(columns)) == [
        expected_row,
        (None,) * 5,
    ]
    assert collect_rows(widen(telemetry, LOG_SETTINGS).select(columns)) == [
        expected_row,
        expected_row,
    ]
    assert (
        checkpoint(filters.filter_any_not_null(widen(telemetry), SETTING_NAMES)).count()
        == 1
    )


def test_sort_by_time_puts_null_timestamps_last(spark):
    expected = [(at(),), (at(),), (at(1e-6),), (at(days=400),), (None,)]
    assert (
        collect_rows(sort_by_time(create_df(spark, expected[::-1], "ts timestamp")))
        == expected
    )


def test_repeat_rows_is_inverse_of_count_copies(spark):
    thresholds = (multiset.MAX_LOCAL_COPIES, multiset.COPIES_PER_CHUNK)
    counts = [
        (None, 3),
        *(
            (str(n), n)
            for threshold in thresholds
            for n in (threshold, threshold + 1, 2 * threshold)
        ),
    ]
    repeated_df = multiset.repeat_rows(
        create_df(spark, [*counts, ("none", 0)], "name string, n_copies bigint")
    )
    assert_same_rows(multiset.count_copies(repeated_df), counts)


def test_multiset_subtract_handles_duplicates_and_nulls(spark):
    left = [("a",), ("a",), ("a",), (None,), (None,), ("b",)]
    right = [("a",), (None,), ("b",), ("b",), ("c",)]
    remaining_df = multiset.subtract(
        create_df(spark, left, "name string"), create_df(spark, right, "name string")
    )
    assert_same_rows(remaining_df, [("a",), ("a",), (None,)])


def test_bloom_prefilter_has_no_false_negatives_at_any_fill_ratio(spark, monkeypatch):
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 10)
    assert joins.bloom_prefilter(df, keys_df, ["id"]).count() == 500
    monkeypatch.setattr(joins, "FILTER_WORDS", 32)
    filtered_df = joins.bloom_prefilter(df, keys_df, ["id"])
    assert 500 < filtered_df.count() < 2500
    assert keys_df.subtract(filtered_df).isEmpty()


def test_sparse_lookup_join_matches_left_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    df = create_df(spark, [(key,) for key in (*range(50), 3, None)], "id long")
    lookup_df = create_df(
        spark,
        [(key, str(key)) for key in (*range(0, 50, 3), None)],
        "id long, name string",
    )
    assert_same_rows(
        joins.sparse_lookup_join(df, lookup_df, ["id"]),
        joins.lookup_join(df, lookup_df, ["id"]),
    )


def test_footprint_covers_all_events_and_excludes_largest_gaps(spark):
    events = create_df(
        spark,
        [(None,), *((at(hours=2**n, minutes=59),) for n in range(12))],
        "ts timestamp",
    )
    footprint = Footprint.of(events)
    assert len(footprint.ranges) == MAX_RANGES
    months = create_df(
        spark,
        [(key,) for key in ("2024_10", "2024_11", "2024_12", "2025_01", "2025_02")],
        "key string",
    )
    assert collect_rows(months.filter(footprint.contains_month("key"))) == [
        ("2024_11",),
        ("2024_12",),
        ("2025_02",),
    ]
    assert events.filter(footprint.contains()).count() == 12
    gap_df = create_df(spark, [(at(hours=1500),)], "ts timestamp")
    assert gap_df.filter(footprint.contains()).isEmpty()
    assert (
        gap_df.filter(footprint.widened(later=timedelta(hours=500)).contains()).count()
        == 1
    )
    assert months.filter(Footprint.of(events.limit(0)).contains_month("key")).isEmpty()


def test_order_statistics_are_exact_for_64_bit_values(spark):
    rng = random.Random(1)
    groups = {
        "close": [2**62 + rng.randrange(50) for _ in range(101)],
        "signed": [rng.choice([-1, 0, 1]) * rng.randrange(2**40) for _ in range(200)],
        None: [7],
    }
    df = create_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value bigint",
    )
    percents = (1, 50, 95, 100)
    positions = {f"p{percent}": percentile_position(percent) for percent in percents}
    assert_same_rows(
        order_statistics(multiset.count_copies(df), ["key"], "value", positions),
        [
            (key, *(sorted(v)[-(-len(v) * percent // 100) - 1] for percent in percents))
            for key, v in groups.items()
        ],
    )


def test_medians_are_exact_across_double_range(spark):
    groups = {
        "even": [1e-300, 0.5, 0.75, 1e300],
        "odd": [0.1, 0.1, 0.1 + 1e-15],
        "around zero": [-2.0, 0.0, 0.0, 3.0],
    }
    df = create_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    medians_df = medians(multiset.count_copies(df), ["key"], "value", "median")
    assert dict(collect_rows(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(100, 200), 100)
    edges = [
        *((n, n + 1) for n in range(70)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((999, n) for n in range(200, 260)),
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)),
        (500, 500),
    ]
    expected = [
        (node, min(group))
        for group in brute_force.find_components(edges)
        for node in group - {min(group)}
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, "a int, b int")), expected
    )


def test_sample_per_key_ignores_row_order_and_samples_duplicates_uniformly(spark):
    rows = [(group, max(value, 299)) for group in range(100) for value in range(900)]
    df, reversed_df = (
        create_df(spark, input_rows, "group int, value int")
        for input_rows in (rows, rows[::-1])
    )
    sample = collect_rows(sample_per_key(df, ["group"], 30))
    assert_same_rows(sample_per_key(reversed_df.repartition(5), ["group"], 30), sample)
    assert set(Counter(group for group, _ in sample).values()) == {30}
    bucket_counts = Counter(value // 300 for _, value in sample)
    assert (
        all(abs(count - 1000) < 100 for count in bucket_counts.values())
        and len(bucket_counts) == 3
    )
    assert max(Counter(row for row in sample if row[1] == 299).values()) < 22
