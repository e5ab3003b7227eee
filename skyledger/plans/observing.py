"""Jobs that build observing periods, the instrument report and the observing log."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.curation.rules import TELEMETRY, filter_valid_metadata
from skyledger.functions.clock import utc_text
from skyledger.operators.filters import filter_between, filter_routable
from skyledger.plans import campaign
from skyledger.reports import comments, logs, nights, periods
from skyledger.reports.events import OBSERVATION, extract_markers, observation_starts
from skyledger.reports.programs import group_observers_into_programs
from skyledger.sources.archive import Archive

LOST_LOOP_WORDS = ("loop", "lost")


def _read_unvalidated_telemetry(archive: Archive) -> DataFrame:
    """Read telemetry with every curation rule except payload validation, since the reports parse payloads anyway."""
    return filter_valid_metadata(
        campaign.read_selected_telemetry(archive), TELEMETRY, campaign.TELEMETRY_MONTHS
    )


def _filter_log_range(*sources: DataFrame) -> list[DataFrame]:
    return [filter_between(source, *campaign.LOG_RANGE) for source in sources]


def telemetry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all curated telemetry ordered by timestamp, with one column per setting."""
    return logs.instrument_report(
        _read_unvalidated_telemetry(Archive(spark, data_dir)), drop_invalid=True
    )


def observing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the instrument report for November's observing periods."""
    telemetry = _read_unvalidated_telemetry(Archive(spark, data_dir))
    return logs.report_while_observing(
        telemetry, campaign.OBSERVING_MONTH, drop_invalid=True
    )


def observing_report_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the instrument report for active observing time, without duplicating rows at period boundaries."""
    telemetry = _read_unvalidated_telemetry(Archive(spark, data_dir))
    return logs.instrument_report(
        periods.events_while_observing(telemetry, telemetry), drop_invalid=True
    )


def combined_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a two-day observing log in the legacy layout, which duplicates source rows with shifted columns."""
    archive = Archive(spark, data_dir)
    sources = (
        campaign.build_curated_user_log(archive),
        archive.read("active_observing"),
        campaign.build_curated_telemetry(archive),
    )
    return logs.legacy_observing_log(*_filter_log_range(*sources))


def combined_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a two-day observing log with separate observation, comment and setting columns and no duplication."""
    archive = Archive(spark, data_dir)
    sources = (
        campaign.build_curated_user_log(archive),
        archive.read("active_observing"),
        _read_unvalidated_telemetry(archive),
    )
    return logs.observing_log(*_filter_log_range(*sources))


def combined_log_from_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full campaign's observing log from observing markers, for sites that have no heartbeats."""
    archive = Archive(spark, data_dir)
    telemetry = _read_unvalidated_telemetry(archive)
    return logs.observing_log(
        campaign.build_curated_user_log(archive),
        extract_markers(telemetry).select("ts", "msg"),
        telemetry,
    )


def combined_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all raw user log, heartbeat and telemetry rows into one sparse DataFrame."""
    return logs.union_sources(
        *map(Archive(spark, data_dir).read, ("user_log", "active_observing", "telem"))
    )


def first_row_per_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest timestamp for each (observation name, observer) pair."""
    starts = observation_starts(Archive(spark, data_dir).read("active_observing"))
    return starts.select(utc_text().alias("ts_utc"), *OBSERVATION)


def observing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods between consecutive observing markers in November."""
    return periods.periods_between_markers(
        filter_routable(
            Archive(spark, data_dir).read("telem"), [campaign.OBSERVING_MONTH]
        )
    )


def observing_periods_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods from each observing marker to the next status event of any kind, over the full history."""
    return periods.periods_until_next_status(Archive(spark, data_dir).read("telem"))


def telemetry_while_observing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw telemetry from all devices during observing periods, with each period's start time."""
    telemetry = Archive(spark, data_dir).read("telem")
    return periods.events_while_observing(telemetry, telemetry)


def observing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions, each a contiguous interval with the same observation and observer."""
    return periods.build_sessions(Archive(spark, data_dir).read("telem"))


def observer_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observing time by observer and month, with rollup totals."""
    return periods.observing_time(Archive(spark, data_dir).read("telem"))


def observing_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group observers into programs, linking them transitively through shared observation names."""
    return group_observers_into_programs(
        Archive(spark, data_dir).read("active_observing")
    )


def night_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize telemetry, observations, comments and median seeing per night."""
    return nights.summarize_nights(
        *map(Archive(spark, data_dir).read, ("telem", "user_log", "active_observing"))
    )


def recent_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 comment rows from the campaign's final two days, for a shift handover."""
    return comments.get_latest_comments(
        Archive(spark, data_dir).read("user_log"), now=campaign.LAST_DAY
    )


def comment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search comments for keywords that indicate a lost control loop."""
    return comments.search(Archive(spark, data_dir).read("user_log"), LOST_LOOP_WORDS)


def comment_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each comment with the observation and loop state as of its timestamp."""
    archive = Archive(spark, data_dir)
    return comments.with_context(archive.read("user_log"), archive.read("telem"))


def loop_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each control loop outage with the number of comments written during it."""
    archive = Archive(spark, data_dir)
    return comments.loop_outages(archive.read("telem"), archive.read("user_log"))
