"""Extract the event types used by reports from raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from skyledger.functions.payload import number, with_fields
from skyledger.instrument import COMMENT_CODE, SEEING, STATUS_DEVICE
from skyledger.operators.filters import (
    drop_null_timestamps,
    filter_allowlist,
    filter_event_code,
    filter_any_not_null,
)
from skyledger.operators.timeline import max_per_timestamp

# Parsed value of the ``observing`` field during an observation, whether the JSON holds a boolean or a string.
OBSERVING = "true"
OBSERVATION_FIELDS = {"obsname": "obsName", "observer": "observer"}
OBSERVATION = tuple(OBSERVATION_FIELDS)


def extract_status_rows(telemetry: DataFrame) -> DataFrame:
    """Return status device rows with a non-null timestamp, adding ``observing``, ``obsname`` and ``observer``."""
    status_rows = drop_null_timestamps(telemetry).filter(col("device") == STATUS_DEVICE)
    return with_fields(status_rows, {"observing": "observing", **OBSERVATION_FIELDS})


def extract_markers(telemetry: DataFrame) -> DataFrame:
    """Return the status rows that indicate an active observation."""
    return extract_status_rows(telemetry).filter(col("observing") == OBSERVING)


def extract_status_reports(telemetry: DataFrame) -> DataFrame:
    """Return ``ts`` and a ``status`` struct that sorts by payload, for rows where ``observing`` is not null."""
    status_rows = extract_status_rows(telemetry).filter(isnotnull("observing"))
    return status_rows.select(
        "ts", struct("msg", "observing", *OBSERVATION).alias("status")
    )


def deduplicate_statuses(telemetry: DataFrame) -> DataFrame:
    """Return one status per timestamp, resolving conflicts by keeping the payload that sorts last."""
    return (
        max_per_timestamp(extract_status_reports(telemetry))
        .select("ts", "status.*")
        .drop("msg")
    )


def filter_seeing_rows(telemetry: DataFrame) -> DataFrame:
    return filter_allowlist(drop_null_timestamps(telemetry), [SEEING.emitter]).select(
        "ts", "msg"
    )


def with_seeing(df: DataFrame) -> DataFrame:
    """Replace ``msg`` with ``seeing`` in arcseconds, dropping sentinel values such as -1 and "nan"."""
    parsed_df = with_fields(df, {"seeing": SEEING.paths[0]}).withColumn(
        "seeing", number("seeing")
    )
    return parsed_df.filter(col("seeing") > 0).drop("msg")


def readings(telemetry: DataFrame) -> DataFrame:
    """Return ``ts`` and ``seeing`` for every valid measurement, including duplicates."""
    return with_seeing(filter_seeing_rows(telemetry))


def filter_comment_rows(user_log: DataFrame) -> DataFrame:
    return filter_event_code(drop_null_timestamps(user_log), COMMENT_CODE)


def with_message(df: DataFrame) -> DataFrame:
    """Replace ``msg`` with ``message``, dropping rows where it is null. Empty messages are kept."""
    return (
        with_fields(df, {"message": "message"}).filter(isnotnull("message")).drop("msg")
    )


def extract_comments(user_log: DataFrame) -> DataFrame:
    """Return ``ts``, ``device`` and ``message`` for every operator comment, including duplicates."""
    return with_message(filter_comment_rows(user_log)).select("ts", "device", "message")


def observation_starts(heartbeats: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Return the earliest ``ts`` by observation name and observer (unless both are null) within each ``per`` group."""
    observations = filter_any_not_null(
        with_fields(drop_null_timestamps(heartbeats), OBSERVATION_FIELDS), OBSERVATION
    )
    return observations.groupBy(*per, *OBSERVATION).agg(F.min("ts").alias("ts"))
