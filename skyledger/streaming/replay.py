"""Replay archived tables through the streaming jobs, one batch at a time."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.logic import integer_divide
from skyledger.runtime import run_concurrently, new_run_folder, write_partitioned
from skyledger.sources import files
from skyledger.sources.archive import Archive

BATCH_COLUMN = "delivery"
NUM_BATCHES = 3

QueryStarter = Callable[[], StreamingQuery | Sequence[StreamingQuery]]


def assign_batches_by_position(
    df: DataFrame, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Add a batch ID in the ``delivery`` column, based on each row's position in its Parquet file."""
    row_index = col("_metadata.row_index")
    max_rows_per_file = df.agg(F.max(row_index) + 1).scalar()
    return df.withColumn(
        BATCH_COLUMN, integer_divide(row_index * num_batches, max_rows_per_file)
    )


def assign_batches_by_file(
    lines: DataFrame, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Add a batch ID in the ``delivery`` column, hashing the file name so each relay file stays in one batch."""
    return lines.withColumn(BATCH_COLUMN, pmod(xxhash64("file_name"), lit(num_batches)))


def _process_available(query: StreamingQuery) -> None:
    # Wait twice: a file listing that started before the batch arrived can make the first call return early.
    query.processAllAvailable()
    query.processAllAvailable()


class Replay:
    """Stages copies of tables as batches and moves them into streaming source folders one at a time."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        num_batches: int = NUM_BATCHES,
        as_text: Collection[str] = (),
    ):
        """Stage ``tables``, each of which must have a zero-based batch ID in its ``delivery`` column.

        Tables listed in ``as_text`` are written as text lines, partitioned by batch ID and ``file_name``.
        """
        self.spark = next(iter(tables.values())).sparkSession
        self.deliveries = num_batches
        self._folder = new_run_folder(self.spark)
        self._formats = {
            name: "text" if name in as_text else "parquet" for name in tables
        }
        run_concurrently(
            self.spark, [partial(self._stage, name, df) for name, df in tables.items()]
        )

    @classmethod
    def of(cls, archive: Archive, *names: str) -> "Replay":
        return cls(
            {name: assign_batches_by_position(archive.read(name)) for name in names}
        )

    def inbox(self, name: str) -> str:
        return f"{self._folder}/delivered/{name}.{self._formats[name]}"

    def stream(self, name: str) -> DataFrame:
        return Archive(self.spark, f"{self._folder}/delivered").stream(name)

    def play(self, start_queries: QueryStarter) -> None:
        """Replay all batches, stopping the job after the first and restarting it from its checkpoint."""
        self.run(start_queries, [0])
        self.run(start_queries, range(1, self.deliveries))

    def run(self, start_queries: QueryStarter, batch_ids: Iterable[int]) -> None:
        """Start the job, process the given batches one at a time, then stop it."""
        started = start_queries()
        queries = [started] if isinstance(started, StreamingQuery) else started
        try:
            for batch_id in batch_ids:
                self._deliver(batch_id)
                run_concurrently(
                    self.spark,
                    [partial(_process_available, query) for query in queries],
                )
        finally:
            for query in queries:
                query.stop()

    def _stage(self, name: str, df: DataFrame) -> None:
        partition_cols = (
            [BATCH_COLUMN, "file_name"]
            if self._formats[name] == "text"
            else [BATCH_COLUMN]
        )
        write_partitioned(
            df,
            f"{self._folder}/pending/{name}",
            partition_cols,
            format=self._formats[name],
        )
        files.make_folder(self.spark, self.inbox(name))

    def _deliver(self, batch_id: int) -> None:
        for name in self._formats:
            staging_path = f"{self._folder}/pending/{name}/{BATCH_COLUMN}={batch_id}"
            if files.exists(self.spark, staging_path):
                files.move(self.spark, staging_path, f"{self.inbox(name)}/{batch_id}")
