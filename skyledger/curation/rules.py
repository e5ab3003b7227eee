"""Validation rules for curated tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, length, when

from skyledger.functions.logic import is_true
from skyledger.functions.months import in_months
from skyledger.functions.payload import is_invalid_json
from skyledger.operators.filters import filter_routable
from skyledger.operators.ordering import ascending, first_per_key
from skyledger.sources import archive


@dataclass(frozen=True)
class TableRules:
    """A curated table's name, schema, change feed channel and length limits. ``keyed`` makes ``ts`` a unique key."""

    name: str
    schema: str
    channel: str
    max_device_length: int
    max_ec_length: int
    keyed: bool


TELEMETRY = TableRules(
    "telem_partition", archive.TELEMETRY_SCHEMA, "telem_updated", 50, 20, keyed=False
)
USER_LOG = TableRules(
    "user_log_partition", archive.USER_LOG, "user_log_update", 50, 50, keyed=True
)

# When rows share a key, keep the first in ascending order of these columns.
KEY_TIE_BREAK = ("msg", "device")
DUPLICATE_KEY = "duplicate_key"
# Rejection reasons for rows that cannot be routed to a month partition.
PARTITION_REJECTION_REASONS = ("no_ts", "no_partition")


def build_violation_flags(rules: TableRules) -> dict[str, Column]:
    """Return a non-null violation flag for each of the table's column constraints."""
    return {
        "no_ts": isnull("ts"),
        "long_device": is_true(length("device") > rules.max_device_length),
        "long_ec": is_true(length("ec") > rules.max_ec_length),
        "bad_json": is_invalid_json(),
    }


def rejection_reason(rules: TableRules, months: Iterable[str]) -> Column:
    """Return a row's first failed check for a table with these month partitions, or null if all pass."""
    flags = build_violation_flags(rules)
    flags = {"no_ts": flags.pop("no_ts"), "no_partition": ~in_months(months), **flags}
    return coalesce(*(when(failed, reason) for reason, failed in flags.items()))


def filter_valid_metadata(
    events: DataFrame, rules: TableRules, months: Iterable[str]
) -> DataFrame:
    """Keep events whose timestamp, device and event code are valid for the table. Payloads are not validated."""
    flags = build_violation_flags(rules)
    return filter_routable(events, months).filter(
        ~flags["long_device"] & ~flags["long_ec"]
    )


def deduplicate_by_ts(events: DataFrame) -> DataFrame:
    return first_per_key(events, ["ts"], ascending(KEY_TIE_BREAK))


def filter_loadable_rows(
    events: DataFrame, rules: TableRules, months: Iterable[str]
) -> DataFrame:
    """Return the rows that an empty table with these month partitions would accept."""
    valid_rows = filter_valid_metadata(events, rules, months).filter(~is_invalid_json())
    return deduplicate_by_ts(valid_rows) if rules.keyed else valid_rows
