"""Point-in-interval joins that scale with the number of events plus periods, regardless of period density.

Window functions run only on the periods. Events are matched to them with a single equi-join.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    some,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from skyledger.functions.clock import (
    DAY,
    MINUTE,
    MICROSECOND,
    shift_timestamp,
    slot,
    slot_start,
)
from skyledger.functions.logic import integer_divide
from skyledger.operators.filters import drop_null_timestamps
from skyledger.operators.joins import lookup_join
from skyledger.operators.multiset import (
    COPIES,
    MAX_LOCAL_COPIES,
    CHUNK_ID,
    count_copies,
    distribute_in_chunks,
    repeat_rows,
)
from skyledger.operators.timeline import running_sum
from skyledger.runtime import materialize

BOUND_COLUMNS = ("observing_start", "observing_end")
PERIODS_PER_BUCKET = 4


def _plan_skewed_minute_splits(periods: DataFrame) -> DataFrame:
    """Plan bucket splits for minutes in which many periods start. The broadcast is at most ~500k rows per year."""
    start = unix_micros("_from")
    minutes = periods.groupBy(slot("_from", MINUTE).alias("_minute")).agg(
        F.min(start).alias("_origin"),
        (F.max(start) - F.min(start) + 1).alias("_span"),
        ceil(count("*") / PERIODS_PER_BUCKET).alias("_cells"),
    )
    return broadcast(minutes.filter("_cells > 1"))


def _cell(ts: str) -> Column:
    """Return the timestamp's bucket index, clamped to the buckets of the row's minute. Unskewed minutes have one bucket."""
    offset = greatest(least(unix_micros(ts) - col("_origin"), col("_span") - 1), lit(0))
    return zeroifnull(integer_divide(offset * col("_cells"), col("_span")))


def join_disjoint_periods(
    events: DataFrame, periods: DataFrame, bounds: tuple[str, str] = BOUND_COLUMNS
) -> DataFrame:
    """Inner join each event to the period that contains it. The periods must be disjoint.

    Periods are half-open, ``[start, end)``, and a null end is unbounded. They are split into one-minute
    buckets on days that have events, and skewed minutes are split further into buckets of a few periods each.
    """
    days = [
        day
        for (day,) in drop_null_timestamps(events)
        .select(slot("ts", DAY))
        .distinct()
        .collect()
    ]
    start, end = map(col, bounds)
    max_end = slot_start(lit(max(days, default=0) + 1).cast("long"), DAY)
    intervals = periods.withColumns(
        {"_from": start, "_to": shift_timestamp(least(end, max_end), -MICROSECOND)}
    )
    intervals = materialize(intervals.filter("_from <= _to"))
    skewed_minutes = _plan_skewed_minute_splits(intervals)

    by_day = intervals.withColumn(
        "_day", explode(sequence(slot("_from", DAY), slot("_to", DAY)))
    )
    first_minute = greatest(slot("_from", MINUTE), col("_day") * (DAY // MINUTE))
    last_minute = least(slot("_to", MINUTE), (col("_day") + 1) * (DAY // MINUTE) - 1)
    by_minute = by_day.filter(col("_day").isin(days)).withColumn(
        "_minute", explode(sequence(first_minute, last_minute))
    )
    buckets = explode(sequence(_cell("_from"), _cell("_to"))).alias("_cell")
    by_bucket = materialize(
        by_minute.join(skewed_minutes, "_minute", "left").select(
            *intervals.columns, "_minute", buckets
        )
    )

    keyed_events = (
        drop_null_timestamps(events)
        .withColumn("_minute", slot("ts", MINUTE))
        .join(skewed_minutes, "_minute", "left")
    )
    candidates = keyed_events.select(
        *events.columns, "_minute", _cell("ts").alias("_cell")
    ).join(by_bucket, ["_minute", "_cell"])
    return candidates.filter(col("ts").between(col("_from"), col("_to"))).select(
        *events.columns, *periods.columns
    )


def range_join_periods(
    events: DataFrame,
    periods: DataFrame,
    closed: Literal["both", "left"] = "both",
    open_end: bool = False,
    bounds: tuple[str, str] = BOUND_COLUMNS,
) -> DataFrame:
    """Return each event once for every period that contains its ``ts``.

    ``closed="left"`` makes the end exclusive. A period with a null end matches nothing, unless
    ``open_end`` is set to treat it as unbounded. Periods may overlap or be duplicated: the number that
    contain a timestamp is the running sum of period starts minus period ends.
    """
    if closed not in ("both", "left"):
        raise ValueError(f"closed must be 'both' or 'left', not {closed!r}.")
    start, end = map(col, bounds)
    valid_periods = periods.filter(
        start.isNotNull() & coalesce(start <= end, lit(open_end))
    )
    deltas = array(
        struct(start.alias("ts"), lit(1).alias(COPIES)),
        struct(
            (shift_timestamp(end, MICROSECOND) if closed == "both" else end).alias(
                "ts"
            ),
            lit(-1).alias(COPIES),
        ),
    )
    net_deltas = (
        drop_null_timestamps(valid_periods.select(inline(deltas)))
        .groupBy("ts")
        .agg(F.sum(COPIES).alias(COPIES))
    )
    overlap_counts = (
        running_sum(net_deltas)
        .filter(col(COPIES) > 0)
        .withColumnsRenamed({"ts": "_since", "until": "_until"})
    )
    return repeat_rows(
        join_disjoint_periods(events, overlap_counts, ("_since", "_until")).drop(
            "_since", "_until"
        )
    )


def with_marker_period_counts(events: DataFrame, markers: DataFrame) -> DataFrame:
    """Add ``n_copies``, the number of closed periods between consecutive markers that contain each event.

    These periods cover every timestamp from the first marker to the last once, and each marker except the
    first and last adds one at its own timestamp, so no window function is needed. However, k markers with
    the same timestamp produce k^2 rows. At these hot timestamps, duplicate events are counted and the counts
    are split into small numbered chunks, so that every output row represents a similar amount of work.
    """
    marker_counts = materialize(
        drop_null_timestamps(markers).groupBy("ts").agg(count("*").alias("_markers"))
    )
    ts = col("ts")
    n_markers = zeroifnull("_markers")
    is_hot = n_markers >= MAX_LOCAL_COPIES
    any_hot, *bounds = marker_counts.agg(
        some(is_hot), unix_micros(F.min(ts)), unix_micros(F.max(ts))
    ).first()
    first_ts, last_ts = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
    n_periods = (
        1 + n_markers - (ts == first_ts).cast("int") - (ts == last_ts).cast("int")
    )
    in_range = events.filter(ts.between(first_ts, last_ts))

    unskewed = (
        lookup_join(in_range, marker_counts, ["ts"])
        .filter(~is_hot)
        .withColumns({COPIES: n_periods, CHUNK_ID: lit(0)})
    )
    skewed = count_copies(
        lookup_join(
            in_range, marker_counts.filter(is_hot & bool(any_hot)), ["ts"], "inner"
        )
    )
    return unskewed.unionByName(
        distribute_in_chunks(skewed.withColumn(COPIES, col(COPIES) * n_periods))
    ).drop("_markers")
