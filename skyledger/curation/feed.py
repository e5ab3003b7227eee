"""Change feeds: one durable JSON message for every row stored in a curated table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

from skyledger.functions.clock import iso_text
from skyledger.functions.text import json_string
from skyledger.sources.archive import file_stream_reader
from skyledger.tables.base import SOURCE_FILE, with_source_file
from skyledger.tables.monthly import MonthlyTable
from skyledger.tables.warehouse import Warehouse

MESSAGE_SCHEMA = "channel string, payload string"


def _as_json(column: str) -> Column:
    if column == "msg":
        return col(column)
    if column == "ts":
        return concat(lit('"'), iso_text(column), lit('"'))
    return json_string(col(column))


def build_change_messages(events: DataFrame, channel: str) -> DataFrame:
    """Build messages with ``channel``, ``ts`` and ``payload``, the event serialized as JSON in column order.

    The stored ``msg`` is embedded verbatim, so consumers see numbers exactly as the device wrote them.
    """
    columns = events.drop(SOURCE_FILE).columns
    members = [
        concat(lit(f'"{name}":'), coalesce(_as_json(name), lit("null")))
        for name in columns
    ]
    payload = concat(lit("{"), concat_ws(",", *members), lit("}"))
    return with_source_file(events).select(
        lit(channel).alias("channel"), "ts", payload.alias("payload"), SOURCE_FILE
    )


class ChangeFeed:
    """An append-only message log for one channel.

    Messages are stored in a separate table because consumers stream new files. Streaming from the curated
    table would emit every row again after compaction.
    """

    def __init__(self, warehouse: Warehouse, channel: str):
        self.channel = channel
        self.table = MonthlyTable(
            warehouse, f"feed_{channel}", "channel string, ts timestamp, payload string"
        )

    def publish(self, events: DataFrame, load_id: str, resume: bool = False) -> None:
        self.table.append(build_change_messages(events, self.channel), load_id, resume)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.table.columns)

    def listen(self, max_bytes: int | None = None) -> DataFrame:
        """Stream all existing and future messages in micro-batches of up to roughly ``max_bytes``."""
        self.table.create()
        return file_stream_reader(self.table.spark, MESSAGE_SCHEMA, max_bytes).parquet(
            self.table.location
        )
