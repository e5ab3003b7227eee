"""Reports on instrument setting history. Conflicting reports at the same timestamp resolve to the maximum value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    unix_micros,
    zeroifnull,
)

from skyledger.functions.clock import HOUR, floor_to, micros_between, night
from skyledger.functions.payload import number, parse_small_int, with_fields
from skyledger.instrument import (
    CAMERA_CODE,
    CAMERAS,
    CONTROLS,
    FILTER_WHEELS,
    SETTINGS,
    SHUTTER_OPEN,
    EmitterFilter,
    Setting,
)
from skyledger.operators.filters import filter_allowlist
from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import snapshots_at
from skyledger.operators.timeline import (
    BUCKET_WIDTH,
    forward_fill,
    max_per_timestamp,
    with_next,
    with_previous,
)
from skyledger.operators.widening import setting_reports, setting_rows
from skyledger.reports.events import (
    OBSERVATION,
    OBSERVING,
    observation_starts,
    extract_status_reports,
)
from skyledger.runtime import checkpoint

CAMERA_SCHEMA = (
    "ts timestamp, device string, exptime double, em_gain double, adc_speed double, "
    "shutter_state int, roi_h int, roi_w int"
)
HOURLY_SCHEMA = (
    "setting string, hour_start timestamp, n_reports bigint, n_values bigint, "
    "opening_value string, closing_value string"
)


def detect_changes(
    telemetry: DataFrame, settings: Sequence[Setting] = CONTROLS
) -> DataFrame:
    """Return each setting's first report and every report whose value differs from the previous one."""
    reports = max_per_timestamp(setting_reports(telemetry, settings), ["setting"])
    lagged = with_previous(reports, {"old_value": "setting_value"}, ["setting"])
    changed = lagged.filter(~col("old_value").eqNullSafe(col("setting_value")))
    return changed.select(
        "setting", "ts", "old_value", col("setting_value").alias("new_value")
    )


def forward_fill_settings(
    telemetry: DataFrame, settings: Sequence[Setting] = SETTINGS
) -> DataFrame:
    """Return the forward-filled value of every setting at each timestamp where any setting was reported."""
    return forward_fill(max_per_timestamp(setting_rows(telemetry, settings))).drop(
        "until"
    )


def setup_at_start(
    heartbeats: DataFrame, telemetry: DataFrame, settings: Sequence[Setting] = SETTINGS
) -> DataFrame:
    """Return a snapshot of all settings as of each observation's earliest start time."""
    starts = checkpoint(observation_starts(heartbeats))
    names = [setting.name for setting in settings]
    snapshots = lookup_join(
        starts,
        snapshots_at(starts, setting_reports(telemetry, settings), names),
        ["ts"],
    )
    return snapshots.select(*OBSERVATION, col("ts").alias("started_at"), *names)


def dwell_times(
    telemetry: DataFrame, settings: Sequence[Setting] = CONTROLS
) -> DataFrame:
    """Sum the time each setting spent at each value per night. A night's last report has zero duration."""
    reports = max_per_timestamp(
        setting_reports(telemetry, settings), ["setting"]
    ).withColumn("night", night())
    intervals = with_next(
        reports, {"until": "ts"}, ["night", "setting"], spans=[BUCKET_WIDTH]
    )
    return intervals.groupBy("night", "setting", "setting_value").agg(
        count("*").alias("n_reports"),
        F.sum(zeroifnull(micros_between("ts", "until"))).alias("held_us"),
    )


def hourly_summary(
    telemetry: DataFrame, settings: Sequence[Setting] = SETTINGS
) -> DataFrame:
    """Return the report count, distinct value count, and first and last value per setting and hour."""
    per_value = (
        setting_reports(telemetry, settings)
        .groupBy(
            "setting",
            floor_to("ts", HOUR).alias("hour_start"),
            col("setting_value").alias("value"),
        )
        .agg(
            count("*").alias("n"),
            (-unix_micros(F.min("ts"))).alias("earliness"),
            F.max("ts").alias("last"),
        )
    )
    return per_value.groupBy("setting", "hour_start").agg(
        F.sum("n").alias("n_reports"),
        count("*").alias("n_values"),
        F.max(struct("earliness", "value"))["value"].alias("opening_value"),
        F.max(struct("last", "value"))["value"].alias("closing_value"),
    )


def typed_camera_settings(telemetry: DataFrame) -> DataFrame:
    """Parse camera payloads into numeric columns. Values that are invalid for the target type become null."""
    double_fields = {"exptime": "exptime", "em_gain": "emGain", "adc_speed": "adcSpeed"}
    int_fields = {"shutter_state": "shutter.state", "roi_h": "roi.h", "roi_w": "roi.w"}
    camera_events = filter_allowlist(telemetry, [EmitterFilter(CAMERAS, CAMERA_CODE)])
    return with_fields(camera_events, double_fields | int_fields).select(
        "ts",
        "device",
        *(number(name).alias(name) for name in double_fields),
        *(parse_small_int(name).alias(name) for name in int_fields),
    )


def exposure_times(telemetry: DataFrame) -> DataFrame:
    """Sum each science camera's open-shutter time while observing, per observation and filter.

    Time after the last status report is excluded because the end of that observation is unknown.
    """
    shutters = {camera: f"{camera}_shutter_state" for camera in FILTER_WHEELS}
    exposure_settings = [
        s for s in SETTINGS if s.name in (*shutters.values(), *FILTER_WHEELS.values())
    ]
    status = extract_status_reports(telemetry)
    reports = status.unionByName(
        setting_rows(telemetry, exposure_settings), allowMissingColumns=True
    )
    timeline = max_per_timestamp(reports).withColumn(
        "status", col("status").dropFields("msg")
    )
    observing = forward_fill(timeline).filter(
        (col("status.observing") == OBSERVING)
        & (col("ts") < status.agg(F.max("ts")).scalar())
    )
    is_open = {
        camera: col(shutter) == SHUTTER_OPEN for camera, shutter in shutters.items()
    }
    states = [
        struct(
            lit(camera).alias("camera"),
            col(wheel).alias("filter_name"),
            is_open[camera].alias("exposing"),
        )
        for camera, wheel in FILTER_WHEELS.items()
    ]
    spans = observing.select(
        "status.obsname",
        micros_between("ts", "until").alias("us"),
        inline(array(*states)),
    )
    return (
        spans.filter("exposing")
        .groupBy("obsname", "camera", "filter_name")
        .agg(F.sum("us").alias("open_us"))
    )
