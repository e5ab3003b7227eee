"""Parquet tables with atomic partition replacement and appends that can be retried after a crash."""

import re
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from skyledger.operators.joins import lookup_join
from skyledger.operators.multiset import subtract
from skyledger.runtime import create_local_df, write_partitioned
from skyledger.sources import files
from skyledger.tables.record import Record
from skyledger.tables.warehouse import Warehouse

LOAD_ID = "load_id"
SOURCE_FILE = "source_file"
GENERATION = "generation"
# Parquet readers skip folders with this prefix.
SUPERSEDED_PREFIX = "_superseded-"

# Name of the single partition of an unpartitioned table.
_UNPARTITIONED = ""


class Table:
    """A table that is created on first write. Its rows must have only one writer at a time.

    New data is staged alongside the old, then committed atomically by writing a new metadata record.
    Readers therefore see a consistent table wherever a writer is interrupted. Stale files are deleted only
    if the current run wrote them. Files from other runs are never deleted: they are marked as superseded,
    which also hides them from plain Parquet readers.
    """

    clustered_by: Sequence[str] = ()

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, partition: str | None = None
    ):
        if not re.fullmatch("[a-z0-9_]+", name):
            raise ValueError(f"{name!r} cannot name a table.")
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.location = f"{warehouse.location}/{name}"
        self._schema = f"{schema}, {partition}" if partition else schema
        self._layout = StructType.fromDDL(self._schema)
        self._partitioned_by = self._layout.names[-1:] if partition else []
        self._switching = threading.RLock()

    def exists(self) -> bool:
        return self._record().number > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._own_record()

    def folders(self, predicate: Callable[[str], bool] | None = None) -> list[str]:
        """Return the current data folder of each partition, optionally only those matching ``predicate``."""
        current = self._generations(self._record()).items()
        return [
            self._folder(name, generation)
            for name, generation in current
            if not predicate or predicate(name)
        ]

    def stored(self, predicate: Callable[[str], bool] | None = None) -> DataFrame:
        """Read all partitions, or those matching ``predicate``, including metadata columns."""
        folders = self.folders(predicate)
        if not folders:
            return create_local_df(self.spark, [], self._schema)
        reader = self.spark.read.schema(f"{self._schema}, {GENERATION} string").option(
            "basePath", self.location
        )
        return reader.parquet(*folders).drop(GENERATION)

    def partitions(self) -> list[str]:
        """Return the sorted partition values as strings."""
        return sorted(self._generations(self._record()))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.switch(self.stage(df, sort=True), dropped=self.partitions())

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self.switch(self.stage(df, sort=True))

    def clear(self) -> None:
        """Truncate the table, keeping its partitions."""
        names = self.partitions()
        self.switch({}, dropped=names, ensured=names)

    def drop(self, partitions: Iterable[str]) -> None:
        """Drop the given partitions and their rows."""
        self.switch({}, dropped=partitions)

    def stage(self, df: DataFrame, sort: bool = False) -> dict[str, str]:
        """Write ``df`` to a hidden staging folder and return the partition-to-generation mapping for ``switch``.

        Use ``sort`` for input already sorted by partition; a task can then write any number of partitions.
        """
        generation = self._own_record().new_generation()
        staging_path = self._staging(generation)
        write_partitioned(self._conformed(df), staging_path, self._partitioned_by, sort)
        staged = dict.fromkeys(self._partitions_in(staging_path), generation)
        if not staged:
            files.remove(self.spark, staging_path)
        return staged

    def switch(
        self,
        staged: Mapping[str, str],
        dropped: Iterable[str] = (),
        ensured: Iterable[str] = (),
    ) -> None:
        """Atomically remove ``dropped`` partitions, create missing ``ensured`` ones and commit ``staged`` ones."""
        dropped, ensured = set(dropped), set(ensured)
        if invalid := [name for name in ensured if not re.fullmatch(r"[\w+-]*", name)]:
            raise ValueError(f"{invalid} cannot name partitions.")
        with self._switching:
            record = self._own_record()
            previous = self._generations(record)
            retained = {
                name: generation
                for name, generation in previous.items()
                if name not in dropped
            }
            empty = dict.fromkeys(
                ensured - retained.keys() - staged.keys(), record.new_generation()
            )
            for name, generation in empty.items():
                files.make_folder(self.spark, self._folder(name, generation))
            self._move_in(staged)
            if (current := {**retained, **empty, **staged}) != previous:
                record = record.succeed(self.spark, self.location, current)
            self._tidy(record, current, dropped | staged.keys())

    def tidy(self) -> None:
        """Clean up generations orphaned by an interrupted commit. This library's readers already ignore them."""
        with self._switching:
            record = self._record()
            self._tidy(
                record, self._generations(record), self._partitions_in(self.location)
            )

    def _record(self) -> Record:
        return Record.latest(self.spark, self.location)

    def _own_record(self) -> Record:
        """Register this run as the writer and return the metadata record, retrying if another run commits first."""
        with self._switching:
            while (record := self._record()).run != self.warehouse.run:
                current = self._generations(record)
                with suppress(FileExistsError):
                    return record.taken_over_by(self.warehouse.run).succeed(
                        self.spark, self.location, current
                    )
            return record

    def _generations(self, record: Record) -> dict[str, str]:
        """Return each partition's current generation, including partitions created by appends since ``record``."""
        unrecorded = (
            name
            for name in self._partitions_in(self.location)
            if name not in record.current
        )
        appended = [
            name
            for name in unrecorded
            if files.exists(self.spark, self._folder(name, record.default))
        ]
        return record.current | dict.fromkeys(appended, record.default)

    def _partitions_in(self, folder: str) -> list[str]:
        if not self._partitioned_by:
            return [_UNPARTITIONED]
        return _parse_partition_values(
            self._partitioned_by[0], files.list_folder(self.spark, folder)
        )

    def _within(self, folder: str, partition: str) -> str:
        return "/".join(
            [folder, *(f"{column}={partition}" for column in self._partitioned_by)]
        )

    def _folder(self, partition: str, generation: str) -> str:
        return f"{self._within(self.location, partition)}/{GENERATION}={generation}"

    def _staging(self, generation: str) -> str:
        return f"{self.location}/_staged-{generation}"

    def _move_in(self, staged: Mapping[str, str]) -> None:
        for name, generation in staged.items():
            files.make_folder(self.spark, self._within(self.location, name))
            files.move(
                self.spark,
                self._within(self._staging(generation), name),
                self._folder(name, generation),
            )
        for generation in set(staged.values()):
            files.remove(self.spark, self._staging(generation))

    def _tidy(
        self, record: Record, current: Mapping[str, str], partitions: Iterable[str]
    ) -> None:
        for name in partitions:
            parent = self._within(self.location, name)
            for generation in set(
                _parse_partition_values(
                    GENERATION, files.list_folder(self.spark, parent)
                )
            ) - {current.get(name)}:
                if record.run == self.warehouse.run and record.made_in_tenure(
                    generation
                ):
                    files.remove(self.spark, self._folder(name, generation))
                else:
                    files.move(
                        self.spark,
                        self._folder(name, generation),
                        f"{parent}/{SUPERSEDED_PREFIX}{generation}",
                    )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(self._layout)

    def _insert(self, df: DataFrame) -> None:
        """Append files to the current generation of each partition present in ``df``."""
        record = self._own_record()
        partition = (
            col(*self._partitioned_by).cast("string")
            if self._partitioned_by
            else lit(_UNPARTITIONED)
        )
        generation_cases = (
            when(partition == name, generation)
            for name, generation in record.current.items()
        )
        output_df = self._conformed(df).withColumn(
            GENERATION, coalesce(*generation_cases, lit(record.default))
        )
        partition_columns = (*self._partitioned_by, GENERATION)
        if self.clustered_by:
            output_df = output_df.sortWithinPartitions(
                *partition_columns, *self.clustered_by
            )
        write_partitioned(
            output_df,
            self.location,
            partition_columns,
            sort=bool(self.clustered_by),
            mode="append",
        )


class AppendTable(Table):
    """A table that tags each row with its load ID and, if provided, its ``source_file``.

    Parquet has no transactions, so a crash can leave a load partially written. Rerunning it with
    ``resume`` appends only the missing rows and preserves legitimate duplicates.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, partition: str | None = None
    ):
        super().__init__(
            warehouse,
            name,
            f"{schema}, {LOAD_ID} string, {SOURCE_FILE} string",
            partition,
        )
        self.columns = self._layout.names[: self._layout.names.index(LOAD_ID)]

    def read(self) -> DataFrame:
        return self.stored().drop(LOAD_ID, SOURCE_FILE)

    def append(self, df: DataFrame, load_id: str, resume: bool = False) -> None:
        tagged_df = self._tagged(df.withColumn(LOAD_ID, lit(load_id)))
        if resume:
            tagged_df = _exclude_written_rows(
                tagged_df, self.stored().filter(col(LOAD_ID) == load_id)
            )
        self._insert(self._laid_out(tagged_df))

    def append_loads(self, df: DataFrame) -> None:
        """Append or resume multiple loads in one write. The ``load_id`` column identifies each row's load."""
        written_df = lookup_join(
            self.stored(), df.select(LOAD_ID).distinct(), [LOAD_ID], "left_semi"
        )
        self._insert(
            self._laid_out(_exclude_written_rows(self._tagged(df), written_df))
        )

    def stage_load(self, df: DataFrame, load_id: str) -> dict[str, str]:
        """Add lineage columns as ``append`` does, then ``stage`` the result."""
        tagged_df = self._tagged(df.withColumn(LOAD_ID, lit(load_id)))
        return self.stage(self._laid_out(tagged_df), sort=bool(self.clustered_by))

    def _tagged(self, df: DataFrame) -> DataFrame:
        return with_source_file(df).select(*self.columns, LOAD_ID, SOURCE_FILE)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files, since each task of a large scan may output only a few rows."""
        return df.hint("rebalance")


def with_source_file(df: DataFrame) -> DataFrame:
    return (
        df
        if SOURCE_FILE in df.columns
        else df.withColumn(SOURCE_FILE, lit(None).cast("string"))
    )


def _parse_partition_values(column: str, folders: Iterable[str]) -> list[str]:
    return [
        name.removeprefix(f"{column}=")
        for name in folders
        if name.startswith(f"{column}=")
    ]


def _exclude_written_rows(df: DataFrame, written_df: DataFrame) -> DataFrame:
    return df if written_df.isEmpty() else subtract(df, written_df)
