"""The metadata record that marks a folder as a table and tracks its current files."""

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from skyledger.sources import files

METADATA_FOLDER = "_skyledger"
# Retain this many recent records, since concurrent readers may be about to open them.
MAX_RETAINED_RECORDS = 8


def _generate_token() -> str:
    return uuid.uuid4().hex[:12]


def _record_path(table_path: str, version: int) -> str:
    return f"{table_path}/{METADATA_FOLDER}/{version:012d}.json"


@dataclass(frozen=True)
class Record:
    """One version of a table's metadata.

    ``current`` maps each partition to its generation subfolder. New partitions use the ``default`` generation.
    ``run`` identifies the last writer, and ``tenure`` is a token created when it took ownership. The token
    prefixes every generation created since, so those generations contain only that run's files.
    """

    number: int = 0
    run: str = ""
    tenure: str = ""
    default: str = ""
    current: dict[str, str] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, table_path: str) -> "Record":
        """Return the latest record, or record 0 if the table does not exist. Raise if the folder holds other data."""
        names = [
            name
            for name in files.list_folder(spark, f"{table_path}/{METADATA_FOLDER}")
            if not name.startswith(".")
        ]
        if names:
            return cls._read(spark, f"{table_path}/{METADATA_FOLDER}/{names[-1]}")
        if (
            contents := files.list_folder(spark, table_path)
        ) and METADATA_FOLDER not in contents:
            raise PermissionError(
                f"{table_path} was not made by this library, so it is not used as a table."
            )
        return cls()

    @classmethod
    def _read(cls, spark: SparkSession, path: str) -> "Record":
        return cls(**json.loads(files.read_text(spark, path)))

    def taken_over_by(self, run_id: str) -> "Record":
        return replace(self, run=run_id, tenure=_generate_token())

    def new_generation(self) -> str:
        return f"{self.tenure}-{_generate_token()}"

    def made_in_tenure(self, generation: str) -> bool:
        return generation.startswith(f"{self.tenure}-")

    def succeed(
        self, spark: SparkSession, table_path: str, current: dict[str, str]
    ) -> "Record":
        """Commit the next record, making the change visible to readers."""
        next_record = replace(
            self, number=self.number + 1, default=self.new_generation(), current=current
        )
        files.write_new_text(
            spark,
            _record_path(table_path, next_record.number),
            json.dumps(asdict(next_record)),
        )
        if next_record.number > MAX_RETAINED_RECORDS:
            expired_path = _record_path(
                table_path, next_record.number - MAX_RETAINED_RECORDS
            )
            if (
                files.exists(spark, expired_path)
                and self._read(spark, expired_path).run == self.run
            ):
                files.remove(spark, expired_path)
        return next_record
