"""End-to-end plans for a persistent warehouse: independent runs that share only its location."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from skyledger import operations
from skyledger.maintenance.retention import roll_telemetry
from skyledger.plans import campaign
from skyledger.reports.logs import LOG_COLUMNS
from skyledger.runtime import materialize, new_run_folder
from skyledger.sources.archive import Archive
from skyledger.streaming.replay import (
    Replay,
    assign_batches_by_position,
    assign_batches_by_file,
)
from skyledger.streaming.service import FolderService
from skyledger.tables.warehouse import Warehouse

MAX_BYTES_PER_TRIGGER = 4 << 30


def standing_warehouse_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backfill, retention, late-data ingestion, compaction and retention again, with an inventory after each."""
    archive = Archive(spark, data_dir)
    location = new_run_folder(spark)
    since, (log_since, until) = campaign.FIRST_CURATED_DAY, campaign.BACKFILL_RANGE
    jobs = (
        partial(
            operations.backfill,
            archive=archive,
            since=since,
            until=until,
            log_since=log_since,
        ),
        partial(roll_telemetry, as_of=campaign.ROLL_DATE),
        partial(operations.route_deliveries, archive=archive),
        partial(operations.compact, as_of=campaign.MAINTENANCE_DATE),
        partial(roll_telemetry, as_of=campaign.MAINTENANCE_DATE),
    )
    inventories = []
    for run_no, job in enumerate(jobs, 1):
        job(Warehouse(spark, location))
        inventory = operations.build_inventory(Warehouse(spark, location))
        inventories.append(
            materialize(inventory.select(lit(run_no).alias("run_no"), "*"))
        )
    return reduce(DataFrame.union, inventories)


def warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, write three weeks of reports from it in a separate run, and return the report rows."""
    archive = Archive(spark, data_dir)
    ingest_warehouse = Warehouse.for_run(spark)
    operations.backfill(ingest_warehouse, archive, *campaign.BACKFILL_RANGE)
    operations.store_heartbeats(ingest_warehouse, archive)
    source = Warehouse(spark, ingest_warehouse.location)
    output = Warehouse.for_run(spark)
    reports = operations.write_reports(
        source, output, *campaign.REPORT_RANGE, campaign.OBSERVING_MONTH
    )
    report_dfs = (
        table.stored().withColumn("report", lit(name))
        for name, table in reports.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    ).select("report", *LOG_COLUMNS)


def watched_folder_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service while partitions are provisioned and files arrive in batches, then reconcile all input lines."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.for_run(spark)
    service = FolderService(warehouse)
    lines = assign_batches_by_file(archive.read("telem_lines"))
    log_rows = assign_batches_by_position(archive.read("user_log"))
    replay = Replay({"relays": lines, "log": log_rows}, as_text=["relays"])

    def start_then_provision() -> list[StreamingQuery]:
        months = archive.provisioned_months()
        queries = service.start(
            replay.inbox("relays"), replay.inbox("log"), MAX_BYTES_PER_TRIGGER
        )
        for curated in service.curation.tables:
            curated.table.provision(months.get(curated.rules.name, ()))
        return queries

    replay.run(start_then_provision, range(replay.deliveries))
    return service.account()
