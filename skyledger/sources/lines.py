"""Read and parse JSON-lines relay telemetry: one object with ``ts``, ``device``, ``msg`` and ``ec`` per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    split,
    trim,
    try_url_decode,
    when,
)

from skyledger.functions.clock import parse_iso
from skyledger.functions.payload import is_invalid_json, with_fields
from skyledger.sources.archive import file_stream_reader

LOADED, BLANK = "loaded", "blank"

# Placeholder Spark uses in partition folder names for null or empty values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def file_name() -> Column:
    """Return a row's source file name, or the partition value for part files in a ``file_name=<name>`` folder."""
    segments = split(_percent_decode(col("_metadata.file_path")), "/")
    folder = element_at(segments, -2)
    partition_value = _percent_decode(
        regexp_replace(folder, f"^file_name=({_HIVE_DEFAULT_PARTITION}$)?", "")
    )
    return when(folder.startswith("file_name="), partition_value).otherwise(
        element_at(segments, -1)
    )


def stream_lines(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``raw_line`` from text files discovered recursively under ``folder``."""
    lines = file_stream_reader(spark, "raw_line string", max_bytes).text(
        folder, lineSep="\n"
    )
    return lines.select(file_name().alias("file_name"), "raw_line")


def with_event(df: DataFrame, json_col: str) -> DataFrame:
    """Add typed event columns parsed from ``json_col``. ``msg`` remains a JSON string."""
    fields = {name: name for name in ("ts", "device", "msg", "ec")}
    return with_fields(df, fields, json_col, as_json=["msg"]).withColumn(
        "ts", parse_iso(col("ts"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into event columns and record the parse status in ``outcome``.

    The outcome is ``loaded``, ``blank``, ``bad_json`` (not a single strict JSON object) or ``bad_ts``
    (no valid ISO 8601 timestamp). Event columns are null unless the outcome is ``loaded``.
    """
    line, valid = col("raw_line"), isnotnull("ts")
    malformed = ~line.rlike(r"\A\s*\{") | is_invalid_json("raw_line")
    outcome = (
        when(valid, LOADED)
        .when(trim(line) == "", BLANK)
        .when(malformed, "bad_json")
        .otherwise("bad_ts")
    )
    events = with_event(lines, "raw_line")
    return events.withColumns(
        {
            "outcome": outcome,
            **{name: when(valid, col(name)) for name in ("device", "msg", "ec")},
        }
    )
