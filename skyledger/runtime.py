"""Utilities for Spark session setup, shared cluster storage and concurrent job execution."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
VECTORED_READS_OPTION = "parquet.hadoop.vectored.io.enabled"
MAX_CONCURRENT_JOBS = 8
MAX_OPEN_FILES = 64


@dataclass
class _ActiveWrites:
    """A session's active write count, the open-file limit those writes share, and the original limit to restore."""

    open_files: int
    usual: str
    count: int = 0


_setting_lock = threading.Lock()
_active_writes: dict[object, _ActiveWrites] = {}
_writes_changed = threading.Condition()


def build_session(app_name: str = "skyledger", web_ui: bool = False) -> SparkSession:
    """Build a Spark session for the CLI. The master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", web_ui)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/skyledger-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def sequential_reader(spark: SparkSession) -> DataFrameReader:
    """Return a Parquet reader with vectored I/O disabled, so each task reads its columns sequentially.

    Vectored reads on a mounted filesystem use a thread pool in which each thread retains an
    off-heap buffer the size of the largest column chunk it has read.
    """
    return spark.read.option(VECTORED_READS_OPTION, False)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the planner size statistics.
    """
    spark = rows.sparkSession
    folder = new_run_folder(spark)
    rows.write.parquet(folder, compression="zstd")
    return sequential_reader(spark).schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the cluster's default parallelism."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def shuffle_partitions_of(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily use ``count`` shuffle partitions. A stream started in the block keeps that count after it exits."""
    with _setting_lock:
        original_count = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, count)
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_SETTING, original_count)


@contextmanager
def _limit_open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the limit on concurrent output file writers.

    The setting is session-wide, so blocks with the same limit run concurrently while others wait.
    """
    session = spark._jsparkSession
    with _writes_changed:
        _writes_changed.wait_for(
            lambda: session not in _active_writes
            or _active_writes[session].open_files == count
        )
        active = _active_writes.setdefault(
            session, _ActiveWrites(count, spark.conf.get(OPEN_FILES_SETTING))
        )
        active.count += 1
    try:
        spark.conf.set(OPEN_FILES_SETTING, count)
        yield
    finally:
        with _writes_changed:
            active.count -= 1
            if not active.count:
                del _active_writes[session]
                _writes_changed.notify_all()
                spark.conf.set(OPEN_FILES_SETTING, active.usual)


def write_partitioned(
    rows: DataFrame,
    location: str,
    columns: Sequence[str],
    sort: bool = False,
    **options,
) -> None:
    """Write ``rows`` partitioned by ``columns``, passing ``options`` to ``DataFrameWriter.save``.

    Each task keeps one file open per output partition and avoids sorting until it reaches ``MAX_OPEN_FILES``.
    With ``sort``, it sorts by the partition columns instead. For presorted input, this is free and preserves row order.
    """
    with _limit_open_files(rows.sparkSession, 0 if sort else MAX_OPEN_FILES):
        rows.write.format("parquet").partitionBy(*columns).save(location, **options)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow embeds them in the plan, so Spark knows their size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too. If one
    fails, its exception is raised after all of them have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
