"""A ``foreachBatch`` wrapper that gives handlers the metadata needed for exactly-once writes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources import files
from skyledger.tables.base import Table

# Keyword arguments for ``DataStreamWriter.trigger``. If omitted, micro-batches run as soon as data is available.
Trigger = Mapping[str, bool | str] | None


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its metadata. After a failure, Spark retries it with the same rows, number and load ID."""

    rows: DataFrame
    number: int
    load_id: str
    is_repeat: bool


def for_each_micro_batch(
    stream: DataFrame,
    target: Table,
    handler: Callable[[MicroBatch], None],
    trigger: Trigger = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start the streaming query that writes to ``target``, or resume it from its checkpoint.

    Each micro-batch creates a start marker before writing. An existing marker identifies a retry,
    so sinks only need to check for previously written rows in that case.
    """
    checkpoint_dir = target.warehouse.stream_checkpoint(target.name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        load_id = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        )
        marker_path = f"{checkpoint_dir}/begun/{batch_id}"
        is_retry = files.exists(spark, marker_path)
        files.make_folder(spark, marker_path)
        handler(MicroBatch(batch_df, batch_id, load_id, is_retry))

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint_dir)
