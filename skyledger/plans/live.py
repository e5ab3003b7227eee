"""Streaming jobs that replay the raw tables in several batches, with a restart partway through."""

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from skyledger.curation.feed import ChangeFeed
from skyledger.curation.loading import CuratedTable, select_telemetry
from skyledger.curation.rules import TELEMETRY, USER_LOG, TableRules
from skyledger.plans import campaign
from skyledger.sources.archive import Archive
from skyledger.sources.lines import LOADED
from skyledger.streaming.aggregates import InstrumentState, SeeingWindows
from skyledger.streaming.corrections import CommentSeeing, LivePeriods
from skyledger.streaming.intake import RelayIngestor, Replica
from skyledger.streaming.log import LiveLog
from skyledger.streaming.monitoring import DeviceRates, DeviceUptime
from skyledger.streaming.replay import Replay, assign_batches_by_file
from skyledger.streaming.routing import (
    CurationService,
    route,
    route_telemetry,
    route_user_log,
)
from skyledger.tables.monthly import MONTH
from skyledger.tables.warehouse import Warehouse


def _provision_curated_table(archive: Archive, rules: TableRules) -> CuratedTable:
    curated = CuratedTable(Warehouse.for_run(archive.spark), rules)
    curated.table.provision(archive.provisioned_months().get(rules.name, ()))
    return curated


def _replay_and_read(table_cls: type, archive: Archive, *sources: str) -> DataFrame:
    table = table_cls(Warehouse.for_run(archive.spark))
    replay = Replay.of(archive, *sources)
    replay.play(lambda: table.start(*map(replay.stream, sources)))
    return table.read()


def telemetry_live_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream allowlisted telemetry into the provisioned monthly partitions and return the table."""
    archive = Archive(spark, data_dir)
    curated = _provision_curated_table(archive, TELEMETRY)
    replay = Replay.of(archive, "telem")
    replay.play(lambda: route_telemetry(replay.stream("telem"), curated))
    return curated.table.read()


def user_log_live_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream comments into the user log, keeping the first row per timestamp, and return the table."""
    archive = Archive(spark, data_dir)
    curated = _provision_curated_table(archive, USER_LOG)
    replay = Replay.of(archive, "user_log")
    replay.play(lambda: route_user_log(replay.stream("user_log"), curated))
    return curated.table.read()


def telemetry_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream campaign telemetry into a table with the change feed enabled and return the published messages."""
    curated = CuratedTable(Warehouse.for_run(spark), TELEMETRY, publish=True)
    curated.table.provision(campaign.TELEMETRY_MONTHS)
    replay = Replay.of(Archive(spark, data_dir), "telem")
    replay.play(
        lambda: route(
            select_telemetry(replay.stream("telem"), *campaign.BACKFILL_RANGE), curated
        )
    )
    return curated.feed.read()


class _FailingFeed(ChangeFeed):
    """Fault-injection feed that fails the streaming query after rows are written but before they are published."""

    OUTAGE = "Recovery drill: the feed is unreachable."

    def publish(self, events: DataFrame, load_id: str, resume: bool = False) -> None:
        raise ConnectionError(self.OUTAGE)


def route_and_publish_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by failing the curation service mid-write, restarting it and reconciling tables with feeds."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.for_run(spark)
    replay = Replay.of(archive, "telem", "user_log")
    streams = replay.stream("telem"), replay.stream("user_log")

    failing_service = CurationService(warehouse)
    months = archive.provisioned_months()
    for curated in failing_service.tables:
        curated.table.provision(months.get(curated.rules.name, ()))
    failing_service.user_log.feed = _FailingFeed(warehouse, USER_LOG.channel)
    failing_service.telemetry.feed = _FailingFeed(warehouse, TELEMETRY.channel)
    try:
        replay.run(lambda: failing_service.start(*streams), [0])
    except StreamingQueryException as exc:
        if _FailingFeed.OUTAGE not in str(exc):
            raise

    service = CurationService(warehouse)
    replay.run(lambda: service.start(*streams), range(replay.deliveries))
    return reduce(
        DataFrame.unionByName, map(_reconcile_table_with_feed, service.tables)
    )


def _reconcile_table_with_feed(curated: CuratedTable) -> DataFrame:
    table_stats = (
        curated.table.read()
        .groupBy(MONTH)
        .agg(
            count("*").alias("n_stored"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    feed_counts = (
        curated.feed.table.read().groupBy(MONTH).agg(count("*").alias("n_published"))
    )
    return table_stats.join(feed_counts, MONTH, "full").select(
        lit(curated.rules.channel).alias("channel"),
        MONTH,
        zeroifnull("n_stored").alias("n_stored"),
        zeroifnull("n_published").alias("n_published"),
        "first_ts",
        "last_ts",
    )


def feed_listener_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both curated sources and replicate them from their feeds, with the consumer stopped in between."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.for_run(spark)
    feeds = [
        ChangeFeed(warehouse, TELEMETRY.channel),
        ChangeFeed(warehouse, USER_LOG.channel),
    ]
    replica = Replica(warehouse)
    for feed, events in zip(
        feeds,
        [
            campaign.build_curated_telemetry(archive),
            campaign.build_curated_user_log(archive),
        ],
    ):
        feed.publish(events, "backfill")
        replica.start(feeds, {"availableNow": True}).awaitTermination()
    return replica.table.read().drop(MONTH)


def telemetry_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay relay lines as text files, ingest them and return the outcome for each line."""
    ingestor = RelayIngestor(Warehouse.for_run(spark))
    replay = Replay(
        {
            "relays": assign_batches_by_file(
                Archive(spark, data_dir).read("telem_lines")
            )
        },
        as_text=["relays"],
    )
    replay.play(lambda: ingestor.start(replay.inbox("relays")))
    loaded = ingestor.table.read().select(
        lit(LOADED).alias("outcome"), *ingestor.table.columns
    )
    return loaded.unionByName(
        ingestor.quarantine.read().select("outcome"), allowMissingColumns=True
    )


def live_combined_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full observing log incrementally from the user log, heartbeat and telemetry streams."""
    return _replay_and_read(
        LiveLog, Archive(spark, data_dir), "user_log", "active_observing", "telem"
    )


def live_instrument_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each setting, as shown on an operator console."""
    return _replay_and_read(InstrumentState, Archive(spark, data_dir), "telem")


def live_observing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the periods between observing markers, updating them for late-arriving markers."""
    return _replay_and_read(LivePeriods, Archive(spark, data_dir), "telem")


def live_device_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct rows per device in five-minute windows."""
    return _replay_and_read(DeviceRates, Archive(spark, data_dir), "telem")


def live_seeing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate seeing over ten-minute windows that slide every two minutes."""
    return _replay_and_read(SeeingWindows, Archive(spark, data_dir), "telem")


def live_device_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events into uptime intervals, using a 30-minute inactivity gap."""
    return _replay_and_read(DeviceUptime, Archive(spark, data_dir), "telem")


def live_comment_seeing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the user log and telemetry streams to enrich each comment with the preceding seeing reading."""
    return _replay_and_read(
        CommentSeeing, Archive(spark, data_dir), "user_log", "telem"
    )
