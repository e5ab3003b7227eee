"""Pack readings into arrays by series, so series keys are stored, read and joined once per array, not per reading."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, timestamp_micros, unix_micros

PACK_COLUMN = "pack"
READINGS_PER_PACK = 512
# Approximate number of readings each task buffers before packing them.
GATHERED_READINGS = 2**18


def pack_readings(readings_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Pack ``ts`` and ``value`` into arrays that each belong to one series. Packed input is returned unchanged.

    Requires no shuffle and preserves the order of readings within a series. Null keys are grouped together.
    """
    if PACK_COLUMN in readings_df.columns:
        return readings_df

    def pack_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        *key_arrays, timestamps, values = (
            column.combine_chunks() for column in table.columns
        )
        key_codes = np.stack(
            [
                key_array.dictionary_encode(null_encoding="encode").indices
                for key_array in key_arrays
            ]
        )
        sort_indices = np.lexsort(key_codes)
        is_pack_start = np.diff(key_codes[:, sort_indices], prepend=-1).any(axis=0)
        is_pack_start[::READINGS_PER_PACK] = True
        offsets = np.flatnonzero(is_pack_start)
        structs = pa.StructArray.from_arrays(
            [timestamps.take(sort_indices), values.take(sort_indices)],
            ["micros", "value"],
        )
        packs = pa.ListArray.from_arrays(
            np.append(offsets, len(sort_indices)).astype(np.int32), structs
        )
        return pa.record_batch(
            [
                *(key_array.take(sort_indices[offsets]) for key_array in key_arrays),
                packs,
            ],
            [*series_keys, PACK_COLUMN],
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += len(batch)
            if num_rows >= GATHERED_READINGS:
                yield pack_batches(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield pack_batches(buffer)

    key_schema = readings_df.select(*series_keys).schema.toNullable().toDDL()
    input_df = readings_df.select(
        *series_keys, unix_micros("ts").alias("micros"), col("value").cast("double")
    )
    return input_df.mapInArrow(
        pack_partition,
        f"{key_schema}, {PACK_COLUMN} array<struct<micros: bigint, value: double>>",
    )


def unpack_readings(packed_df: DataFrame) -> DataFrame:
    """Explode packed arrays into one row per reading with ``ts`` and ``value``, keeping all other columns."""
    readings_df = packed_df.select(
        *packed_df.drop(PACK_COLUMN).columns, inline(PACK_COLUMN)
    )
    return readings_df.withColumn("ts", timestamp_micros("micros")).drop("micros")
