"""Plans for retention, compaction, table layout and source database health checks."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    zeroifnull,
)

from skyledger.curation.rules import TELEMETRY, USER_LOG, deduplicate_by_ts
from skyledger.functions.clock import month_first_day
from skyledger.functions.months import month_of
from skyledger.instrument import LIVE_ALLOWLIST, STATUS_DEVICE
from skyledger.maintenance import health, retention
from skyledger.maintenance.compaction import compact, get_file_usage
from skyledger.maintenance.inventory import month_inventory
from skyledger.operators.filters import (
    drop_null_timestamps,
    filter_allowlist,
    filter_routable,
)
from skyledger.operators.multiset import COPIES, count_copies
from skyledger.plans import campaign
from skyledger.reports.events import filter_comment_rows
from skyledger.runtime import run_concurrently, create_local_df
from skyledger.sources.archive import SCHEMAS, Archive
from skyledger.streaming.replay import (
    NUM_BATCHES,
    BATCH_COLUMN,
    assign_batches_by_position,
)
from skyledger.tables.monthly import MONTH, MonthlyTable
from skyledger.tables.warehouse import Warehouse

# Partitions created by the retention job are named with this prefix followed by the month key.
MANAGED_PREFIX = "partition_"

_ROLL_AUDIT_SCHEMA = (
    "month_key string, action string, rows_before bigint, rows_after bigint"
)


def _run_audited_roll(
    table: MonthlyTable, roll_fn: Callable[[], dict[str, str]]
) -> list[tuple]:
    """Run a retention roll and return each month's action with its row counts before and after."""
    before = table.row_counts()
    actions = roll_fn()
    after = table.row_counts()
    return [
        (table.name, month, action, before.get(month, 0), after.get(month, 0))
        for month, action in actions.items()
    ]


def monthly_retention_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run December's retention on the telemetry table and its test copy, and report the result per month."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.for_run(spark)
    provisioned = archive.provisioned_months()

    def load_and_roll(testing: bool) -> list[tuple]:
        table = retention.get_telemetry_table(warehouse, testing)
        table.provision(provisioned.get(table.name, ()))
        table.append(filter_routable(archive.read("telem"), table.months()), "archive")
        return _run_audited_roll(
            table,
            lambda: retention.roll_telemetry(warehouse, campaign.ROLL_DATE, testing),
        )

    prod_audit, test_audit = run_concurrently(
        spark, [partial(load_and_roll, testing) for testing in (False, True)]
    )
    report = create_local_df(
        spark, prod_audit + test_audit, f"parent_table string, {_ROLL_AUDIT_SCHEMA}"
    )
    partition_names = (
        archive.partitions()
        .groupBy("parent_table", MONTH)
        .agg(F.min("partition_name").alias("name"))
    )
    return report.join(partition_names, ["parent_table", MONTH], "left").select(
        "parent_table",
        MONTH,
        "action",
        coalesce("name", concat(lit(MANAGED_PREFIX), MONTH)).alias("partition_name"),
        month_first_day(MONTH).alias("range_start"),
        add_months(month_first_day(MONTH), 1).alias("range_end"),
        "rows_before",
        "rows_after",
    )


def retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on missed retention for both sources: do a dry run, then drop all expired partitions."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.for_run(spark)

    def load_and_sweep(name: str) -> list[tuple]:
        table = MonthlyTable(warehouse, name, SCHEMAS[name])
        table.append(drop_null_timestamps(archive.read(name)), "archive")
        sweep = partial(
            retention.roll_retention, table, campaign.MAINTENANCE_DATE, sweep=True
        )
        sweep(dry_run=True)
        return _run_audited_roll(table, sweep)

    telemetry_audit, log_audit = run_concurrently(
        spark, [partial(load_and_sweep, name) for name in ("telem", "user_log")]
    )
    return create_local_df(
        spark, telemetry_audit + log_audit, f"table_name string, {_ROLL_AUDIT_SCHEMA}"
    )


def routing_under_rolling_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest late-arriving data as the retention window advances, and reconcile row counts per month."""
    late_rows = filter_allowlist(
        Archive(spark, data_dir).read("telem_resend"), LIVE_ALLOWLIST
    )
    monthly_counts = retention.route_month_by_month(
        late_rows, retention.get_telemetry_table(Warehouse.for_run(spark))
    )
    schema = "received_month string, n_dropped bigint, n_stored bigint, n_skipped bigint, n_held bigint"
    return create_local_df(spark, monthly_counts, schema)


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every table in the partition catalog and return each partition's row count and time range."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.for_run(spark)
    provisioned = archive.provisioned_months() or {TELEMETRY.name: []}

    def load_and_inventory(index: int, parent_table: str) -> DataFrame:
        is_log = parent_table == USER_LOG.name
        months = provisioned[parent_table]
        df = (
            deduplicate_by_ts(filter_comment_rows(archive.read("user_log")))
            if is_log
            else archive.read("telem")
        )
        table = MonthlyTable(
            warehouse,
            f"listed_{index}",
            USER_LOG.schema if is_log else TELEMETRY.schema,
        )
        table.provision(months)
        table.append(filter_routable(df, months), "archive")
        return month_inventory(table).withColumn("parent_table", lit(parent_table))

    inventories = run_concurrently(
        spark, [partial(load_and_inventory, *args) for args in enumerate(provisioned)]
    )
    inventory = reduce(DataFrame.unionByName, inventories)
    is_managed = col("partition_name").like(f"{MANAGED_PREFIX}%").alias("managed_name")
    return inventory.join(archive.partitions(), ["parent_table", MONTH]).select(
        "partition_name",
        "parent_table",
        MONTH,
        "n_rows",
        "first_ts",
        "last_ts",
        is_managed,
    )


def month_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append telemetry in batches, compact the closed months, and return row and file statistics per month."""
    table = MonthlyTable(Warehouse.for_run(spark), "telem", TELEMETRY.schema)
    batched_df = drop_null_timestamps(
        assign_batches_by_position(Archive(spark, data_dir).read("telem"))
    )
    for batch_id in range(NUM_BATCHES):
        table.append(
            batched_df.filter(col(BATCH_COLUMN) == batch_id), f"delivery-{batch_id}"
        )
    usage_before = compact(table, campaign.MAINTENANCE_DATE)
    usage_after = get_file_usage(table)

    file_counts = [
        (month, usage_before[month].n_files, usage_after[month].n_files)
        for month in usage_after
    ]
    stats = (
        count_copies(table.read())
        .groupBy(MONTH)
        .agg(
            (col(MONTH) < month_of(campaign.MAINTENANCE_DATE)).alias("closed"),
            F.sum(COPIES).alias("n_rows"),
            count("*").alias("n_distinct_rows"),
            F.sum(zeroifnull(octet_length("msg")) * col(COPIES)).alias("msg_bytes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return stats.join(
        create_local_df(
            spark,
            file_counts,
            f"{MONTH} string, files_before bigint, files_after bigint",
        ),
        MONTH,
    )


def _write_clustered_telemetry(archive: Archive, *columns: str) -> MonthlyTable:
    table = MonthlyTable(
        Warehouse.for_run(archive.spark),
        "telem",
        TELEMETRY.schema,
        clustered_by=columns,
    )
    table.append(drop_null_timestamps(archive.read("telem")), "archive")
    return table


def time_clustered_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all telemetry clustered by time, then read two days using partition pruning and file skipping."""
    return _write_clustered_telemetry(Archive(spark, data_dir), "ts").read_between(
        *campaign.LOG_RANGE
    )


def device_clustered_month_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all telemetry clustered by device, then read one month of status rows, skipping other devices' data."""
    month_df = _write_clustered_telemetry(
        Archive(spark, data_dir), "device", "ts"
    ).read_month(campaign.OBSERVING_MONTH)
    return month_df.filter(col("device") == STATUS_DEVICE)


def long_running_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database sessions in each snapshot whose statement had been running for over a minute."""
    return health.long_running_sessions(Archive(spark, data_dir).read("db_activity"))


def slow_query_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query patterns that ran for over a minute, with their frequency and duration."""
    return health.slow_statement_shapes(Archive(spark, data_dir).read("db_activity"))


def scan_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank database tables by full-scan read volume to identify index candidates."""
    return health.full_scan_ranking(Archive(spark, data_dir).read("table_stats"))


def table_scan_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database table's full-scan deltas between consecutive snapshots."""
    return health.scan_deltas(Archive(spark, data_dir).read("table_stats"))
