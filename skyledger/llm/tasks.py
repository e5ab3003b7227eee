"""Helpers for running small Python functions in Spark tasks, transferring rows in Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BYTES_PER_BATCH = 4 << 20
BYTES_AT_ONCE = 2 << 20
ROWS_PER_OUTPUT_BATCH = 4096


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already configured.

    An executor holds several off-heap copies of each task's batch, and the Python worker holds another.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BYTES_PER_BATCH)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _with_memory_release(batches: Iterator) -> Iterator:
    """Release unused memory before and after a task's batches, so a reused worker does not stay at peak usage."""
    _release_memory()
    yield from batches
    _release_memory()


def _slice_batch(arrays: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split a batch into chunks of about ``BYTES_AT_ONCE`` bytes to keep intermediate results small."""
    num_rows = len(arrays[0])
    step = max(
        num_rows * BYTES_AT_ONCE // (1 + sum(array.nbytes for array in arrays)), 1
    )
    return (
        [array[start : start + step] for array in arrays]
        for start in range(0, num_rows, step)
    )


def _iter_rows(arrays: Sequence[pa.Array]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*(array.to_pylist() for array in chunk)) for chunk in _slice_batch(arrays)
    )


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to chunks of Arrow arrays, evaluating it once however often the plan references the result."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for arrays in _with_memory_release(batches):
            yield from starmap(
                func, _slice_batch(arrays if isinstance(arrays, tuple) else [arrays])
            )

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic, or the optimizer inlines it into every filter and projection that uses it.
    return arrow_udf(process_batches, return_type).asNondeterministic()(*columns)


def apply_row_udf(
    func: Callable[..., object], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to each row's values. It should return structs as tuples and may return NumPy arrays."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_rows(*arrays):
        return pa.array(list(starmap(func, _iter_rows(arrays))), arrow_type)

    return apply_batch_udf(process_rows, return_type, *columns)


def flat_map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch and stream the tuples it yields in output batches with a bounded row count."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches):
        output_rows = chain.from_iterable(map(func, _with_memory_release(batches)))
        while chunk := list(islice(output_rows, ROWS_PER_OUTPUT_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), arrow_schema.types)),
                schema=arrow_schema,
            )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row's values and flatten the tuples it yields into a DataFrame."""

    def process_rows(batch):
        return chain.from_iterable(starmap(func, _iter_rows(batch.columns)))

    return flat_map_batches(df, process_rows, schema)
