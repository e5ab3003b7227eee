"""Reports on operator comments and the instrument state when they were written."""

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skyledger.functions.clock import TimestampLike, default_to_now
from skyledger.functions.logic import all_of
from skyledger.functions.text import count_words
from skyledger.instrument import COMMENT_CODE, LOOP_CLOSED, LOOP_STATE
from skyledger.operators.filters import filter_event_code, filter_recent
from skyledger.operators.ordering import latest
from skyledger.operators.timeline import as_of_join, max_per_timestamp, collapse_runs
from skyledger.operators.widening import setting_rows
from skyledger.reports.events import (
    filter_comment_rows,
    extract_comments,
    extract_status_reports,
    with_message,
)
from skyledger.runtime import checkpoint


def get_latest_comments(
    user_log: DataFrame,
    now: TimestampLike | None = None,
    lookback: timedelta = timedelta(days=2),
    limit: int = 20,
) -> DataFrame:
    """Return the latest ``limit`` comment rows within the lookback window, newest first."""
    recent_comments = filter_recent(
        filter_event_code(user_log, COMMENT_CODE), default_to_now(now), lookback
    )
    return latest(recent_comments, limit, ties=["msg", "device"])


def search(user_log: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return the comments containing all ``words`` (whole-word, case-insensitive match), with ``n_hits``."""
    if not words or not all(re.fullmatch("[A-Za-z0-9]+", word) for word in words):
        raise ValueError("Give one or more words of ASCII letters and digits.")
    # Prefilter before parsing: a word in the message also appears in the raw payload unless it is Unicode-escaped.
    prefilter = all_of(col("msg").rlike(f"(?i){word}") for word in words) | col(
        "msg"
    ).contains("\\u")
    matches = extract_comments(user_log.filter(prefilter)).filter(
        all_of(count_words("message", [w]) > 0 for w in words)
    )
    return matches.withColumn("n_hits", count_words("message", words))


def with_context(user_log: DataFrame, telemetry: DataFrame) -> DataFrame:
    """As-of join each comment to the latest status and loop state, with no lookback limit."""
    states = extract_status_reports(telemetry).unionByName(
        setting_rows(telemetry, [LOOP_STATE]), allowMissingColumns=True
    )
    joined_df = with_message(
        as_of_join(filter_comment_rows(user_log).select("ts", "msg"), states)
    )
    return joined_df.select(
        "ts",
        "message",
        "status.observing",
        "status.obsname",
        "status.observer",
        LOOP_STATE.name,
    )


def loop_outages(telemetry: DataFrame, user_log: DataFrame) -> DataFrame:
    """Return each control loop transition out of the closed state, with its recovery time and comment count."""
    states = max_per_timestamp(setting_rows(telemetry, [LOOP_STATE]))
    intervals = checkpoint(
        collapse_runs(
            states.withColumn("closed", col(LOOP_STATE.name) == LOOP_CLOSED), ["closed"]
        )
    )
    outage_intervals = intervals.filter(
        ~col("closed") & (col("ts") > intervals.agg(F.min("ts")).scalar())
    )
    interval_starts = intervals.select("ts", col("ts").alias("dropped_at"))
    joined_df = with_message(
        as_of_join(filter_comment_rows(user_log).select("ts", "msg"), interval_starts)
    )
    comment_counts = joined_df.groupBy("dropped_at").agg(count("*").alias("n_comments"))
    outages = outage_intervals.select("ts", LOOP_STATE.name, "until").toDF(
        "dropped_at", "drop_state", "recovered_at"
    )
    return outages.join(comment_counts, "dropped_at", "left").fillna({"n_comments": 0})
