"""Tests for the models on held-out data and data with known ground truth. User comments are synthetic."""

import json
import math
import random
from collections import Counter
from itertools import accumulate, cycle, product

import pytest
from pyspark.sql import functions as F

from skyledger.learning import topics
from skyledger.learning.anomalies import (
    find_anomalies,
    fit_baselines,
    extract_numeric_readings,
)
from skyledger.learning.camera_modes import cluster_modes
from skyledger.learning.forecast import forecast_seeing
from skyledger.learning.loop_risk import open_loop_risk
from skyledger.learning.packs import (
    PACK_COLUMN,
    READINGS_PER_PACK,
    pack_readings,
    unpack_readings,
)
from skyledger.learning.topics import tag_comments
from skyledger.reports.events import extract_comments
from skyledger.sources.archive import Archive
from tests.support import (
    assert_same_rows,
    at,
    make_comment_row,
    create_df,
    make_loop_state_row,
    make_seeing_row,
    collect_rows,
    sort_keys,
)


def test_forecast_beats_persistence_baseline_on_held_out_months(spark, data_root):
    telemetry = Archive(spark, str(data_root / "sf0.01")).read("telem")
    _, actual, previous, predicted = zip(
        *sorted(collect_rows(forecast_seeing(telemetry, "2024-12-01")))
    )
    assert len(actual) > 150 and math.dist(predicted, actual) < 0.9 * math.dist(
        previous, actual
    )
    repartitioned_forecast = sorted(
        collect_rows(forecast_seeing(telemetry.repartition(7), "2024-12-01"))
    )
    assert tuple(row[3] for row in repartitioned_forecast) == predicted


def test_forecast_error_is_close_to_persistence_baseline_on_random_walk(spark):
    rng = random.Random(5)
    walk = accumulate((rng.gauss(0, 0.02) for _ in range(900)), initial=2)
    telemetry = create_df(
        spark,
        [make_seeing_row(at(minutes=10 * n), seeing) for n, seeing in enumerate(walk)],
        "telem",
    )
    _, actual, previous, predicted = zip(
        *collect_rows(forecast_seeing(telemetry, at(minutes=5000)))
    )
    assert math.dist(predicted, actual) < 1.05 * math.dist(previous, actual)


def test_forecast_has_no_leakage_from_current_or_future_bins(spark):
    series = [
        make_seeing_row(at(minutes=10 * n), 1 + math.sin(n / 5) / 2) for n in range(80)
    ]
    altered = series[:70] + [make_seeing_row(row[0], 9) for row in series[70:]]
    forecasts = [
        forecast_seeing(create_df(spark, rows, "telem"), at(minutes=600))
        for rows in (series, altered)
    ]
    original_forecast, altered_forecast = (
        sorted(collect_rows(forecast)) for forecast in forecasts
    )
    assert [row[3] for row in original_forecast[:11]] == [
        row[3] for row in altered_forecast[:11]
    ]
    assert original_forecast[11][3] != altered_forecast[11][3]


def test_forecast_falls_back_to_previous_bin_without_training_data(spark):
    telemetry = create_df(
        spark,
        [
            make_seeing_row(at(), 0.5),
            make_seeing_row(at(600), 0.75),
            make_seeing_row(at(1800), 1),
        ],
        "telem",
    )
    assert collect_rows(forecast_seeing(telemetry, at())) == [(at(600), 0.75, 0.5, 0.5)]


@pytest.mark.parametrize("training_bins", [1, 5])
def test_forecast_fits_with_few_training_bins(spark, training_bins):
    telemetry = create_df(
        spark,
        [make_seeing_row(at(minutes=10 * n), 1 + n / 10) for n in range(9)],
        "telem",
    )
    forecasts = collect_rows(
        forecast_seeing(telemetry, at(minutes=10 * (training_bins + 1)))
    )
    assert forecasts and all(
        predicted == pytest.approx(actual, abs=0.01)
        for _, actual, _, predicted in forecasts
    )


@pytest.mark.parametrize("states", [(2, 0), (2, 2)])
def test_open_loop_risk_is_null_when_training_data_has_no_finite_fit(spark, states):
    rows = [
        make_seeing_row(at(hours=hour), seeing)
        for hour, seeing in enumerate((0.5, 1.5, 1.0))
    ]
    rows += [
        make_loop_state_row(at(hours=hour), state)
        for hour, state in enumerate((*states, 0))
    ]
    assert collect_rows(
        open_loop_risk(create_df(spark, rows, "telem"), at(hours=2))
    ) == [(at(hours=2), 1.0, 1, 1, None)]


def camera(exptime, gain) -> tuple:
    return (
        None,
        "camsci1",
        json.dumps({"exptime": exptime, "emGain": gain, "roi": {"h": 8, "w": "4"}}),
        "telem_stdcam",
    )


def test_clustering_recovers_known_camera_modes_in_any_row_order(spark):
    rows = [
        camera(exptime * factor, gain)
        for exptime in (0.001, 10)
        for gain in (1, 500)
        for factor in (1, 1.2, 1.5)
    ]
    clustered_rows = collect_rows(cluster_modes(create_df(spark, rows, "telem")))
    assignments = {
        (exptime > 1, gain, mode) for exptime, gain, _, _, mode in clustered_rows
    }
    assert sorted(mode for *_, mode in assignments) == [0, 1, 2, 3]
    assert_same_rows(
        cluster_modes(create_df(spark, rows[::-1], "telem").repartition(3)),
        clustered_rows,
    )


def test_clustering_assigns_one_mode_per_configuration_for_small_inputs(spark):
    telemetry = create_df(
        spark, [camera(1, 2), camera("1.0", 2), camera(5, 2), camera(0, 2)], "telem"
    )
    assert_same_rows(
        cluster_modes(telemetry), [(1.0, 2.0, 32.0, 2, 0), (5.0, 2.0, 32.0, 1, 1)]
    )


def test_tag_comments_recovers_known_topics(spark):
    rng = random.Random(3)
    phrases_by_topic = {
        "weather": ["thick cloud again", "wind is rising", "fog near the dome"],
        "loop": ["loop opened", "gain lowered", "mirror saturates near the edge"],
        "camera": ["shutter stuck", "frames dropped", "cooler alarm"],
    }
    rows = [
        make_comment_row(
            at(n), "; ".join(rng.sample(phrases, rng.choice([1, 1, 2]))), desk=topic
        )
        for topic, phrases in phrases_by_topic.items()
        for n in range(100)
    ]
    edge_cases = [
        make_comment_row(at(), "xylophone", "rare"),
        make_comment_row(at(), "", "wordless"),
        make_comment_row(at(), "42, it is", "wordless"),
    ]
    tagged_df = tag_comments(create_df(spark, rows + edge_cases, "user_log"), themes=3)
    topic_counts = Counter(
        collect_rows(tagged_df.filter("device != 'rare'").select("device", "topic_id"))
    )
    assert (
        topic_counts.pop(("wordless", -1)) == 2
        and tagged_df.filter("device = 'rare'").first().topic_id >= 0
    )
    assert sorted(topic_id for _, topic_id in topic_counts) == [0, 1, 2] and set(
        topic_counts.values()
    ) == {100}


def test_topic_model_uses_every_term_in_large_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(topics, "SKETCH_BUCKETS", 256)
    rare_terms = ["".join(letters) for letters in product("bcdfghjklmnpq", repeat=3)]
    topic_texts = {"sky": "cloud wind fog", "loop": "gain mirror opened"}
    rows = [
        make_comment_row(at(), f"{topic_texts[topic]} {term}", topic)
        for term, topic in zip(rare_terms, cycle(topic_texts))
    ]
    documents = topics.with_terms(extract_comments(create_df(spark, rows, "user_log")))
    model = topics.TopicModel.fit(documents, 2)
    rare_term_tags = model.tag(documents.withColumn("terms", F.slice("terms", -1, 1)))
    assert model.affinities.count() == len(rare_terms) + 6
    assert sorted(
        topic_id
        for _, topic_id in set(
            collect_rows(rare_term_tags.select("device", "topic_id"))
        )
    ) == [0, 1]


def generate_sensor_events(per_minute: int) -> list[tuple]:
    """Generate a day of events for two devices, with isolated spikes in both and three separate faults in the rack."""
    rng = random.Random(4)

    def make_event(device, baseline, minute):
        def fault_offset(start, magnitude):
            return magnitude * (device == "rack" and start <= minute < start + 25)

        celsius = (
            rng.gauss(baseline, 1) + fault_offset(300, 15) + 40 * (rng.random() < 0.02)
        )
        int_value = round(rng.gauss(baseline, 0.3)) + fault_offset(500, 500)
        fields = {
            "air": {"celsius": celsius},
            "whole": int_value,
            "volts": 12.5 - fault_offset(700, 1),
            "fan": minute // 100 % 2,
        }
        return at(minutes=minute), device, json.dumps(fields), None

    steps = range(1440 * per_minute)
    return [
        make_event(device, baseline, n / per_minute)
        for device, baseline in [("rack", 40), ("oven", 55)]
        for n in steps
    ]


@pytest.mark.parametrize("per_minute", [1, 10])
def test_detects_only_injected_faults_at_any_sampling_rate(spark, per_minute):
    anomalies = find_anomalies(
        create_df(spark, generate_sensor_events(per_minute), "telem")
    )
    episodes = sorted(
        collect_rows(anomalies.select("first_ts", "device", "field", "n_readings"))
    )
    assert [row[1:3] for row in episodes] == [
        ("rack", field) for field in ("air.celsius", "whole", "volts")
    ]
    for (first_ts, *_, n_readings), start in zip(episodes, (300, 500, 700)):
        assert at(minutes=start - 1) <= first_ts <= at(minutes=start)
        assert n_readings / per_minute == pytest.approx(25, abs=1)


def test_detects_faults_below_between_and_above_two_baseline_levels(spark):
    rng = random.Random(6)
    faults = {100: 10, 280: 70, 460: 105}

    def make_event(minute):
        baseline = 94 if minute // 30 % 3 == 2 else 47
        watts = next(
            (watts for start, watts in faults.items() if start <= minute < start + 30),
            baseline,
        )
        return (
            at(minutes=minute),
            "heater",
            json.dumps({"watts": round(rng.gauss(watts, 0.6), 1)}),
            None,
        )

    # One night of synthetic readings.
    anomalies = find_anomalies(
        create_df(spark, [make_event(n / 2) for n in range(1260)], "telem")
    )
    episodes = sorted(
        collect_rows(
            anomalies.select("first_ts", "n_readings", "normal_value", "normal_spread")
        )
    )
    assert [row[:2] for row in episodes] == [
        (at(minutes=start), 60) for start in faults
    ]
    assert [row[2] for row in episodes[::2]] == pytest.approx([47, 94], abs=0.2)
    assert [row[3] for row in episodes] == pytest.approx([0.6] * 3, abs=0.1)


def test_anomaly_gap_threshold_scales_with_reporting_interval(spark):
    rng = random.Random(7)

    def generate_events(device, interval):
        for n in [*range(150), *range(200, 260)]:
            celsius = rng.gauss(20, 0.5) + 30 * (
                n == 20 or 60 <= n < 70 or 148 <= n < 202
            )
            yield at(minutes=n * interval), device, json.dumps(
                {"celsius": celsius}
            ), None

    # Synthetic data: a spike, a fault lasting ten readings, and two outliers on each side of an outage.
    anomalies = find_anomalies(
        create_df(
            spark,
            [*generate_events("hourly", 60), *generate_events("minutely", 1)],
            "telem",
        )
    )
    expected = [
        ("hourly", at(hours=60), at(hours=69), 10),
        ("minutely", at(minutes=60), at(minutes=69), 10),
    ]
    assert_same_rows(
        anomalies.select("device", "first_ts", "last_ts", "n_readings"), expected
    )


def test_nightly_recurring_level_is_not_anomalous(spark):
    def make_exposure_row(day, minute):
        seconds = 100 if minute < 5 else 300 if day == 2 and 50 <= minute < 55 else 0.25
        return (
            at(days=day, minutes=minute),
            "camera",
            json.dumps({"exptime": seconds}),
            None,
        )

    rows = [make_exposure_row(day, minute) for day in range(4) for minute in range(100)]
    assert collect_rows(
        find_anomalies(create_df(spark, rows, "telem")).select(
            "peak_value", "n_readings"
        )
    ) == [(300.0, 5)]


def test_every_numeric_series_has_a_baseline(spark, sample_dir):
    readings = extract_numeric_readings(Archive(spark, sample_dir).read("telem"))
    baselines = fit_baselines(readings).filter("normal_spread > 0")
    assert (
        baselines.count() == readings.select("device", "ec", "field").distinct().count()
    )


def test_anomaly_scoring_does_not_sort_normal_readings(spark):
    # Synthetic data: a constant sensor with a null device name and one five-minute fault.
    rows = [
        (at(minutes=n), None, json.dumps({"volts": 90 if 40 <= n < 45 else 12}), None)
        for n in range(200)
    ]
    with sort_keys(spark, "nearest") as keys:
        anomalies = collect_rows(
            find_anomalies(create_df(spark, rows, "telem")).select(
                "first_ts", "n_readings", "peak_value"
            )
        )
    assert not keys and anomalies == [(at(minutes=40), 5, 90.0)]


def test_packing_respects_size_limit_and_preserves_all_readings(spark, monkeypatch):
    monkeypatch.setattr("skyledger.learning.packs.GATHERED_READINGS", 15_000)
    series_keys = [
        ("rack", "a"),
        ("rack", "b"),
        (None, "a"),
        ("", "a"),
        ("rack", None),
        (None, None),
    ]
    rows = [
        (*key, at(n // 12), n // 12 / 4)
        for n, key in zip(range(24_000), cycle(series_keys))
    ]
    readings = create_df(
        spark, rows, "device string, field string, ts timestamp, value double"
    ).coalesce(1)
    packs = pack_readings(readings, ["device", "field"])
    sizes = [len(pack) for (pack,) in collect_rows(packs.select(PACK_COLUMN))]
    assert max(sizes) == READINGS_PER_PACK and len(sizes) < 70
    assert_same_rows(unpack_readings(packs).select(readings.columns), rows)
