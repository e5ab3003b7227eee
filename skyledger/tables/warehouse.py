"""The warehouse root folder that contains the tables."""

import time
import uuid

from pyspark.sql import SparkSession

from skyledger.runtime import new_run_folder
from skyledger.sources import files

_WRITER_SETTINGS = {
    # The default INT96 timestamps have no usable statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Hadoop's committer stages files under this attempt ID and commits everything it finds there. A unique
    # ID per process avoids committing files left behind by a crashed process.
    "mapreduce.job.application.attempt.id": str(time.time_ns() // 10**6 % 2**31),
}


class Warehouse:
    """A per-run handle to a folder of tables. All state is stored in the folder; there is no metastore."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.run = uuid.uuid4().hex
        for setting, value in _WRITER_SETTINGS.items():
            spark.conf.set(setting, value)

    @classmethod
    def for_run(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, new_run_folder(spark))

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. The hyphen in the folder name avoids collisions with table names."""
        return f"{self.location}/stream-progress/{stream_name}"
