"""Per-observer logbooks with each session's initial setup, setting changes and comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, md5, regexp_replace

from skyledger.instrument import CONTROLS
from skyledger.operators.intervals import join_disjoint_periods
from skyledger.operators.ordering import cluster_by
from skyledger.operators.snapshots import snapshots_at
from skyledger.reports import periods, settings
from skyledger.reports.events import extract_comments
from skyledger.runtime import run_concurrently, materialize
from skyledger.tables.base import Table
from skyledger.tables.warehouse import Warehouse

SCHEMA = (
    "session_start timestamp, obsname string, observer string, ts timestamp, "
    "kind string, setting string, old_value string, entry_text string"
)


def entries(telemetry: DataFrame, user_log: DataFrame) -> DataFrame:
    """Return one row per ``setup``, ``change`` or ``comment`` entry. A change at session start counts as setup."""
    sessions, changes = run_concurrently(
        telemetry.sparkSession,
        [
            lambda: materialize(periods.build_sessions(telemetry).drop("n_statuses")),
            lambda: materialize(settings.detect_changes(telemetry)),
        ],
    )
    starts = sessions.withColumn("ts", col("session_start"))
    names = [setting.name for setting in CONTROLS]
    snapshots = snapshots_at(
        starts,
        changes.select("setting", "ts", col("new_value").alias("setting_value")),
        names,
    )
    setup = starts.join(
        snapshots.unpivot("ts", names, "setting", "entry_text").dropna(), "ts"
    )

    change_rows = changes.withColumnRenamed("new_value", "entry_text").withColumn(
        "kind", lit("change")
    )
    comments = extract_comments(user_log).select(
        "ts", col("message").alias("entry_text"), lit("comment").alias("kind")
    )
    events = join_disjoint_periods(
        change_rows.unionByName(comments, True),
        sessions,
        ("session_start", "session_end"),
    )
    non_setup = events.filter(
        (col("kind") == "comment") | (col("ts") > col("session_start"))
    )
    return non_setup.unionByName(
        setup.withColumn("kind", lit("setup")), allowMissingColumns=True
    ).drop("session_end")


def _folder_name() -> Column:
    """Return a path-safe observer name with a hash suffix to avoid collisions between similar names."""
    sanitized_name = regexp_replace("observer", "[^A-Za-z0-9]+", "_").substr(1, 40)
    return coalesce(
        concat(sanitized_name, lit("-"), md5("observer").substr(1, 12)), lit("unnamed")
    )


class Logbooks(Table):
    """Logbook entries partitioned by observer. Reading a partition's files in name order yields time order."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "logbooks", SCHEMA, "logbook string")

    def write(self, df: DataFrame) -> None:
        """Overwrite all logbooks with the output of ``entries``. Setup entries sort first on timestamp ties."""
        keyed_df = materialize(df).withColumns(
            {"logbook": _folder_name(), "follows": col("kind") != "setup"}
        )
        self.replace(cluster_by(keyed_df, ["logbook", "ts", "follows", "setting"]))

    def read(self) -> DataFrame:
        return self.stored().drop("logbook")
