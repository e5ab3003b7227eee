"""The command line: operate a lasting warehouse, or list and run the campaign's jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from skyledger import operations
from skyledger.functions.clock import as_utc, default_to_now
from skyledger.functions.months import first_day, month_of
from skyledger.maintenance.retention import roll_telemetry
from skyledger.plans import loads
from skyledger.plans.catalog import discover_jobs
from skyledger.runtime import build_session
from skyledger.sources.archive import Archive
from skyledger.streaming.service import FolderService
from skyledger.tables.warehouse import Warehouse

MAX_DISPLAY_MONTHS = 2400
POLL_INTERVAL_SECONDS = 1


def month(text: str) -> str:
    return month_of(first_day(text))


_OPTIONS = {
    "data": {"required": True, "help": "the folder of raw tables"},
    "warehouse": {"required": True, "help": "the folder of curated tables"},
    "output": {
        "required": True,
        "help": "the folder to write to; a rerun replaces what this command wrote there",
    },
    "since": {
        "required": True,
        "type": as_utc,
        "help": "the first instant, in ISO 8601; a date is its UTC midnight",
    },
    "until": {"type": as_utc, "help": "the last instant (default: now)"},
    "log-since": {
        "type": as_utc,
        "help": "the first instant of the operator log (default: as --since)",
    },
    "as-of": {"type": as_utc, "help": "the date to act on (default: today)"},
    "months": {
        "required": True,
        "type": month,
        "nargs": "+",
        "help": "months like 2024_11",
    },
    "marker-month": {
        "type": month,
        "help": "the month whose markers bound the periods (default: that of --since)",
    },
    "strict": {
        "action": "store_true",
        "help": "leave a table unchanged if any of its new rows is bad",
    },
    "sweep": {
        "action": "store_true",
        "help": "also drop the months that earlier rolls missed",
    },
    "dry-run": {"action": "store_true", "help": "only say what would happen"},
    "testing": {"action": "store_true", "help": "roll the rehearsal table instead"},
    "relays": {
        "required": True,
        "help": "the folder in which the relays' JSON-lines files appear",
    },
    "user-log": {
        "required": True,
        "help": "the folder in which Parquet files of log rows appear",
    },
    "max-bytes": {
        "type": int,
        "default": 1 << 30,
        "help": "the size of one delivery at most (default: 1 GiB)",
    },
    "once": {
        "action": "store_true",
        "help": "stop when the files that are there now are done",
    },
}


def backfill(spark: SparkSession, data: str, warehouse: str, **selection) -> None:
    """Rebuild the curated tables and the heartbeats from raw tables."""
    archive = Archive(spark, data)
    target = Warehouse(spark, warehouse)
    operations.backfill(target, archive, **selection)
    operations.store_heartbeats(target, archive)


def provision(spark: SparkSession, warehouse: str, months: list[str]) -> None:
    """Add empty months to both curated tables."""
    operations.provision(Warehouse(spark, warehouse), months)


def route(spark: SparkSession, data: str, warehouse: str) -> None:
    """Route re-sent rows into the months that exist."""
    operations.route_deliveries(Warehouse(spark, warehouse), Archive(spark, data))


def serve(
    spark: SparkSession,
    warehouse: str,
    relays: str,
    user_log: str,
    max_bytes: int,
    once: bool,
) -> None:
    """Curate and publish the files that appear in two folders, until interrupted."""
    trigger = {"availableNow": True} if once else None
    queries = FolderService(Warehouse(spark, warehouse)).start(
        relays, user_log, max_bytes, trigger
    )
    try:
        while not all(
            [query.awaitTermination(POLL_INTERVAL_SECONDS) for query in queries]
        ):
            pass
    finally:
        for query in queries:
            query.stop()


def roll(spark: SparkSession, warehouse: str, **how) -> None:
    """Drop the telemetry of the month before last, and provision this month and the next."""
    roll_telemetry(Warehouse(spark, warehouse), **how)


def compact(spark: SparkSession, warehouse: str, as_of) -> None:
    """Rewrite the small files of closed months."""
    operations.compact(Warehouse(spark, warehouse), as_of)


def inventory(spark: SparkSession, warehouse: str) -> None:
    """Show every month's rows and time span."""
    months = operations.build_inventory(Warehouse(spark, warehouse))
    months.orderBy("parent_table", "month_key").show(MAX_DISPLAY_MONTHS, truncate=False)


def report(
    spark: SparkSession,
    warehouse: str,
    output: str,
    since,
    until,
    marker_month: str | None,
) -> None:
    """Write the instrument reports and the observing log of a time range from the curated tables."""
    source = Warehouse(spark, warehouse)
    target = Warehouse(spark, output)
    operations.write_reports(
        source, target, since, default_to_now(until), marker_month or month_of(since)
    )


def logbooks(spark: SparkSession, data: str, output: str) -> None:
    """Write every observer's logbook."""
    loads.observation_logbook(spark, data, output)


def nights(spark: SparkSession, data: str, output: str) -> None:
    """Write every night's observing log."""
    loads.nightly_log_export(spark, data, output)


def run(spark: SparkSession, job: str, data: str, output: str | None) -> None:
    """Run one of the listed jobs."""
    result = discover_jobs()[job](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Spark jobs for instrument telemetry and logs."
    )
    parser.add_argument(
        "--web-ui", action="store_true", help="turn Spark's web page on"
    )
    commands = parser.add_subparsers(dest="name", required=True)
    commands.add_parser("list", help="Name every job and say what it does.")

    def add(command: Callable, *options: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for option in options:
            added.add_argument(f"--{option}", **_OPTIONS[option])
        return added

    running = add(run, "data")
    running.add_argument("job", choices=discover_jobs(), metavar="JOB")
    running.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    add(backfill, "data", "warehouse", "since", "until", "log-since", "strict")
    add(provision, "warehouse", "months")
    add(route, "data", "warehouse")
    add(serve, "warehouse", "relays", "user-log", "max-bytes", "once")
    add(roll, "warehouse", "as-of", "sweep", "dry-run", "testing")
    add(compact, "warehouse", "as-of")
    add(inventory, "warehouse")
    add(report, "warehouse", "output", "since", "until", "marker-month")
    add(logbooks, "data", "output")
    add(nights, "data", "output")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(arguments))
    name = options.pop("name")
    web_ui = options.pop("web_ui")
    if name == "list":
        for job_name, job in discover_jobs().items():
            print(f"{job_name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    options.pop("command")(build_session(f"skyledger {name}", web_ui), **options)
