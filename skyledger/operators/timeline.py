"""Scalable window operations over a full time series, without moving all rows to one partition.

``Window.orderBy("ts")`` runs in a single task. These operators use hierarchical time buckets instead:
ten-second buckets first, then their boundary rows within each day, and finally each day's boundary rows.

Input must have one row per key and timestamp. Callers deduplicate with an aggregation that combines rows
map-side. Partition size is then bounded regardless of skew: a ten-second bucket has at most ten million
timestamps, a day has 8,640 buckets, and the final level processes one or two rows per day.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    first,
    isnull,
    lag,
    last,
    lead,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.clock import DAY, to_micros, shift_timestamp, slot
from skyledger.operators.filters import drop_null_timestamps

BUCKET_WIDTH = timedelta(seconds=10)
BUCKET_WIDTHS = (BUCKET_WIDTH, DAY)


def _cell(span: timedelta | None) -> Column:
    # A non-nullable bucket gets no inferred IsNotNull filter, so all branches reuse the upstream shuffle.
    return lit(0) if span is None else coalesce(slot("ts", span), lit(0))


def _bucket_window(keys: Sequence[str] = ()) -> WindowSpec:
    return Window.partitionBy(*keys, "_cell").orderBy("ts")


def _with_adjacent_row(
    df: DataFrame,
    offset: int,
    columns: Mapping[str, str],
    keys: Sequence[str],
    spans: Sequence[timedelta],
) -> DataFrame:
    window = _bucket_window(keys)
    adjacent_in_bucket = lead(struct(*dict.fromkeys(columns.values())), offset).over(
        window
    )
    is_boundary = adjacent_in_bucket.isNull() | lag("ts", offset).over(window).isNull()
    resolved_dfs = []
    adjacent_row = adjacent_in_bucket
    for span in spans:
        level_df = df.withColumn("_cell", _cell(span)).withColumns(
            {"_beside": adjacent_row, "_edge": is_boundary}
        )
        resolved_dfs.append(level_df.filter(~col("_edge")).drop("_cell", "_edge"))
        df = level_df.filter("_edge").drop("_edge")
        adjacent_row = coalesce("_beside", adjacent_in_bucket)
    resolved_dfs.append(
        df.withColumn("_cell", _cell(None))
        .withColumn("_beside", adjacent_row)
        .drop("_cell")
    )
    output_columns = {name: col("_beside")[column] for name, column in columns.items()}
    return (
        reduce(DataFrame.unionByName, resolved_dfs)
        .withColumns(output_columns)
        .drop("_beside")
    )


def with_next(
    df: DataFrame,
    columns: Mapping[str, str],
    keys: Sequence[str] = (),
    spans: Sequence[timedelta] = BUCKET_WIDTHS,
) -> DataFrame:
    """For each ``name: column`` pair, add ``lead(column)`` as ``name``, per key and ordered by ``ts``."""
    return _with_adjacent_row(df, 1, columns, keys, spans)


def with_previous(
    df: DataFrame,
    columns: Mapping[str, str],
    keys: Sequence[str] = (),
    spans: Sequence[timedelta] = BUCKET_WIDTHS,
) -> DataFrame:
    """For each ``name: column`` pair, add ``lag(column)`` as ``name``, per key and ordered by ``ts``."""
    return _with_adjacent_row(df, -1, columns, keys, spans)


def collapse_runs(df: DataFrame, compare_columns: Sequence[str]) -> DataFrame:
    """Collapse consecutive rows with equal values in ``compare_columns``, using null-safe comparison.

    Return the first row of each run with ``n_instants`` (its row count) and ``until`` (the start of the
    next run, or null for the last run).
    """
    window = _bucket_window()
    value = struct(*compare_columns)
    continues_run = lag("until").over(window).isNull() & (
        lag(value).over(window) == value
    )
    next_differs = lead(value).over(window) != value
    passthrough_columns = [
        column
        for column in df.columns
        if column != "ts" and column not in compare_columns
    ]

    partial_runs = df.withColumns(
        {"n_instants": lit(1), "until": lit(None).cast("timestamp")}
    )
    resolved_dfs = []
    for span in (*BUCKET_WIDTHS, None):
        flagged_runs = partial_runs.withColumn("_cell", _cell(span)).withColumns(
            {
                "_head": when(continues_run, None).otherwise(col("ts")),
                "_first": lag("ts").over(window).isNull(),
                "_until": coalesce(
                    "until", when(next_differs, lead("ts").over(window))
                ),
            }
        )
        merged_runs = (
            flagged_runs.withColumn("_run", F.max("_head").over(window))
            .groupBy("_cell", col("_run").alias("ts"), *compare_columns)
            .agg(
                *(min_by(column, "ts").alias(column) for column in passthrough_columns),
                F.sum("n_instants").alias("n_instants"),
                F.max("_until").alias("until"),
                F.max("_first").alias("_first"),
            )
        )
        is_boundary = col("_first") | col("until").isNull() if span else lit(False)
        resolved_dfs.append(merged_runs.filter(~is_boundary).drop("_cell", "_first"))
        partial_runs = merged_runs.filter(is_boundary).drop("_first")
    return reduce(DataFrame.unionByName, resolved_dfs)


def _prefix_scan(
    df: DataFrame,
    window_agg: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a cumulative associative aggregate, given as a window function and a binary ``combine`` function.

    The last row of each bucket holds the bucket total. These totals are scanned recursively at the next
    coarser level, then joined back to give each bucket its preceding aggregate and the next bucket's
    first timestamp.
    """
    columns = df.drop("ts").columns
    window = _bucket_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_exprs = {
        "_state": struct(
            *(
                window_agg(column).over(cumulative_window).alias(column)
                for column in columns
            )
        ),
        "_cell_start": first("ts").over(cumulative_window),
        "until": lead("ts").over(window),
    }
    combined_exprs = {
        "_state": struct(
            *(
                combine(col(f"_before.{c}"), col(f"_state.{c}")).alias(c)
                for c in columns
            )
        ),
        "until": coalesce("until", "_next_cell_start"),
    }

    def scan_level(
        level_df: DataFrame, spans: Sequence[timedelta], exclusive: bool
    ) -> DataFrame:
        level_df = level_df.withColumn(
            "_cell", _cell(spans[0] if spans else None)
        ).withColumns(local_exprs)
        result = (
            level_df.withColumn("_state", lag("_state").over(window))
            if exclusive
            else level_df
        )
        if not spans:
            return result
        totals = level_df.filter(isnull("until")).select(
            col("_cell_start").alias("ts"), "_state.*"
        )
        prefixes = scan_level(totals, spans[1:], exclusive=True).select(
            _cell(spans[0]), "_state", "until"
        )
        prefixes = prefixes.toDF("_cell", "_before", "_next_cell_start")
        return result.join(prefixes.hint("merge"), "_cell").withColumns(combined_exprs)

    return scan_level(df, BUCKET_WIDTHS, exclusive=False).select(
        "ts", "until", "_state.*"
    )


def forward_fill(df: DataFrame) -> DataFrame:
    """Fill nulls in each column with the last non-null value, and add the next timestamp as ``until``."""
    return _prefix_scan(
        df,
        partial(last, ignorenulls=True),
        lambda earlier, later: coalesce(later, earlier),
    )


def running_sum(df: DataFrame) -> DataFrame:
    """Replace each value column with its inclusive cumulative sum, and add the next timestamp as ``until``."""
    return _prefix_scan(
        df, F.sum, lambda earlier, later: coalesce(earlier + later, earlier, later)
    )


def max_per_timestamp(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by key and non-null timestamp, taking the maximum of every other column."""
    columns = df.drop("ts", *keys).columns
    return (
        drop_null_timestamps(df)
        .groupBy(*keys, "ts")
        .agg(*(F.max(column).alias(column) for column in columns))
    )


def values_as_of(timestamps: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest non-null value of each ``updates`` column as of each distinct ``ts`` in ``timestamps``.

    Exact timestamp matches are included. Ties are broken by taking the maximum value.
    """
    requested = timestamps.select("ts", col("ts").alias("_asked"))
    filled = forward_fill(
        max_per_timestamp(updates.unionByName(requested, allowMissingColumns=True))
    )
    return filled.filter(col("_asked").eqNullSafe(col("ts"))).drop("_asked", "until")


def as_of_join(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Left-join each event to the latest values as of its ``ts``, as computed by ``values_as_of``.

    The window functions process only distinct timestamps. Events are then equi-joined to the result,
    so adaptive query execution can split partitions skewed by a frequent timestamp.
    """
    return events.join(values_as_of(events, updates), "ts", "left")


def trailing_sums(df: DataFrame, width: timedelta) -> DataFrame:
    """Replace each value column with its rolling sum over the half-open interval ``[ts - width, ts)``.

    With time split into blocks of size ``width``, each window is a suffix of one block plus a prefix of
    the next. Each row is therefore copied and shifted forward by ``width``, so a window consists of the
    block's original rows before ``ts`` and its shifted rows at or after ``ts``. This avoids subtracting
    cumulative sums, which would accumulate rounding error.
    """
    if to_micros(width) % to_micros(BUCKET_WIDTH):
        raise ValueError(f"The width must be a multiple of {BUCKET_WIDTH}.")
    columns = df.drop("ts").columns
    is_shifted = col("_echo")
    exploded = (
        df.withColumn("_echo", explode(lit([False, True])))
        .withColumn(
            "ts", when(is_shifted, shift_timestamp("ts", width)).otherwise(col("ts"))
        )
        .select(
            "ts",
            is_shifted,
            _cell(BUCKET_WIDTH).alias("_cell"),
            *(
                when(is_shifted, 0).otherwise(col(column)).alias(f"_head_{column}")
                for column in columns
            ),
            *(
                when(is_shifted, col(column)).otherwise(0).alias(f"_tail_{column}")
                for column in columns
            ),
        )
    )

    def build_partial_sums(
        partition_key: Column, order_by: Sequence[str], prefix: str
    ) -> list[Column]:
        preceding_window = Window.partitionBy(partition_key).rowsBetween(
            Window.unboundedPreceding, -1
        )
        asc_window = preceding_window.orderBy(*order_by)
        desc_window = preceding_window.orderBy(*map(desc, order_by))
        return [
            (
                zeroifnull(F.sum(f"_head_{column}").over(asc_window))
                + zeroifnull(F.sum(f"_tail_{column}").over(desc_window))
            ).alias(prefix + column)
            for column in columns
        ]

    partial_columns = exploded.drop("ts", "_echo", "_cell").columns
    bucket_totals = exploded.groupBy("_cell", slot("ts", width).alias("_block")).agg(
        *(F.sum(column).alias(column) for column in partial_columns)
    )
    cross_bucket = bucket_totals.select(
        "_cell", *build_partial_sums(col("_block"), ["_cell"], "_far_")
    )
    in_bucket = exploded.select(
        "ts",
        is_shifted,
        "_cell",
        *build_partial_sums(col("_cell"), ["ts", "_echo"], "_near_"),
    )
    sums = [
        (col(f"_near_{column}") + col(f"_far_{column}")).alias(column)
        for column in columns
    ]
    return (
        in_bucket.filter(~is_shifted)
        .join(cross_bucket.hint("merge"), "_cell")
        .select("ts", *sums)
    )
