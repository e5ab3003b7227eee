"""Read-only data quality checks on raw and delivered events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from skyledger.curation.rules import (
    TELEMETRY,
    USER_LOG,
    TableRules,
    build_violation_flags,
)
from skyledger.functions.clock import calendar_months_between, micros_between, month_key
from skyledger.functions.logic import any_of, is_true
from skyledger.functions.payload import explode_keys, normalize_payload_values
from skyledger.instrument import BACKFILL_ALLOWLIST, COMMENT_CODE, LIVE_ALLOWLIST
from skyledger.operators.filters import (
    drop_null_timestamps,
    filter_allowlist,
    filter_event_code,
    is_allowlisted,
    filter_unroutable,
)
from skyledger.operators.joins import lookup_join, bloom_prefilter
from skyledger.operators.multiset import (
    COPIES,
    DIGEST_COLUMNS,
    count_copies,
    with_digest,
)
from skyledger.operators.quantiles import order_statistics, percentile_position


def find_invalid_rows(events: DataFrame, rules: TableRules) -> DataFrame:
    """Return events that violate a column constraint, with one flag column per constraint."""
    flags = build_violation_flags(rules)
    return events.filter(any_of(flags.values())).withColumns(flags)


def find_rows_without_partition(
    telemetry: DataFrame,
    user_log: DataFrame,
    months_by_table: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return rows that qualify for live routing but have no month partition in their target table."""

    def select_unroutable(candidates: DataFrame, table: str) -> DataFrame:
        return filter_unroutable(candidates, months_by_table.get(table, ())).select(
            lit(table).alias("parent_table"),
            month_key().alias("month_key"),
            "ts",
            "device",
            "ec",
            "msg",
        )

    return select_unroutable(
        filter_allowlist(telemetry, LIVE_ALLOWLIST), TELEMETRY.name
    ).unionByName(
        select_unroutable(filter_event_code(user_log, COMMENT_CODE), USER_LOG.name)
    )


def find_key_violations(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return keys that are null, duplicated within a batch or already stored, per ``batch_id`` and ``ts``."""
    key_counts = deliveries.groupBy("batch_id", "ts").agg(count("*").alias("n_rows"))
    existing_keys = (
        drop_null_timestamps(stored)
        .select("ts")
        .distinct()
        .withColumn("already_stored", lit(True))
    )
    flags = {
        "null_key": isnull("ts"),
        "repeated": isnotnull("ts") & (col("n_rows") > 1),
        "already_stored": is_true(col("already_stored")),
    }
    violations = lookup_join(key_counts, existing_keys, ["ts"]).filter(
        any_of(flags.values())
    )
    return violations.select(
        *key_counts.columns, *(flag.alias(name) for name, flag in flags.items())
    )


def compute_emitter_coverage(telemetry: DataFrame) -> DataFrame:
    """Return the row count, payload bytes and allowlist membership of each emitter."""
    volumes = telemetry.groupBy("device", "ec").agg(
        count("*").alias("n_rows"),
        zeroifnull(F.sum(octet_length("msg"))).alias("msg_bytes"),
    )
    return volumes.withColumns(
        {
            "in_backfill": is_true(is_allowlisted(BACKFILL_ALLOWLIST)),
            "in_live": is_true(is_allowlisted(LIVE_ALLOWLIST)),
        }
    )


def repeated_events(telemetry: DataFrame) -> DataFrame:
    """Find duplicate timestamps per emitter and flag those with conflicting payloads.

    A first pass finds duplicate keys by hash. Payloads are then compared by digest, for those keys only.
    """
    key_cols = ("device", "ec", "ts")
    events = drop_null_timestamps(telemetry).withColumn("_key", xxhash64(*key_cols))
    candidates = bloom_prefilter(
        events, events.groupBy("_key").count().filter("count > 1"), ["_key"]
    )
    payload_counts = count_copies(
        with_digest(candidates, ["msg"]).select(*key_cols, *DIGEST_COLUMNS)
    )
    key_counts = payload_counts.groupBy(*key_cols).agg(
        F.sum(COPIES).alias("n_rows"), count("*").alias("n_payloads")
    )
    return key_counts.filter(col("n_rows") > 1).withColumn(
        "conflicting", col("n_payloads") > 1
    )


def profile_payload_keys(telemetry: DataFrame) -> DataFrame:
    """Return the row count and first and last timestamps per emitter, payload key and JSON type."""
    shape_stats = telemetry.groupBy(
        "device", "ec", normalize_payload_values().alias("shape")
    ).agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return (
        explode_keys(shape_stats, "shape")
        .groupBy("device", "ec", "key_path", "json_type")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def compute_lateness_stats(
    deliveries: DataFrame, retention_months: int = 2
) -> DataFrame:
    """Compute exact delivery delay quantiles per device, and count rows that arrived after their month expired."""
    delays = drop_null_timestamps(deliveries).withColumn(
        "delay", micros_between("ts", "received_at")
    )
    months_late = calendar_months_between("ts", "received_at")
    totals = delays.groupBy("device").agg(
        count("*").alias("n_rows"),
        F.max("delay").alias("max_delay_us"),
        count_if(months_late >= 1).alias("n_later_month"),
        count_if(months_late >= retention_months).alias("n_expired"),
    )
    positions = {
        "median_delay_us": percentile_position(50),
        "p95_delay_us": percentile_position(95),
    }
    quantiles = order_statistics(
        count_copies(delays.select("device", "delay")), ["device"], "delay", positions
    )
    return lookup_join(totals, quantiles, ["device"]).select(
        "device", "n_rows", *positions, "max_delay_us", "n_later_month", "n_expired"
    )
