"""Compact the small files produced by streaming writes."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_extract

from skyledger.functions.clock import TimestampLike
from skyledger.functions.months import month_of
from skyledger.runtime import run_concurrently
from skyledger.tables.monthly import MONTH, MonthlyTable

TARGET_FILE_BYTES = 128 * 2**20
# Compact a monthly partition once it exceeds this multiple of its target file count.
TOLERANCE = 1.5


@dataclass(frozen=True)
class FileUsage:
    n_files: int
    n_bytes: int


def get_file_usage(table: MonthlyTable) -> dict[str, FileUsage]:
    """Return the file count and total size of each month that has data files. Files are listed, not opened."""
    folders = table.folders()
    if not folders:
        return {}
    files = table.spark.read.load(
        folders, format="binaryFile", recursiveFileLookup=True
    )
    month = regexp_extract("path", f"{MONTH}=([^/]+)/[^/]+/[^/]+$", 1)
    totals = files.groupBy(month).agg(count("*"), F.sum("length"))
    return {
        month: FileUsage(n_files, n_bytes)
        for month, n_files, n_bytes in totals.collect()
    }


def compact(
    table: MonthlyTable, as_of: TimestampLike, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, FileUsage]:
    """Compact the months before ``as_of`` into fewer, time-sorted files, and return the pre-compaction file usage.

    Already compacted months and the change feed are left unchanged. If the job is interrupted at
    any point, readers still see every row exactly once, and a rerun completes the compaction.
    """
    table.tidy()
    usage = get_file_usage(table)
    target_files = {
        month: math.ceil(stats.n_bytes / target_bytes) for month, stats in usage.items()
    }
    closed_months = [
        month for month in table.months() if month in usage and month < month_of(as_of)
    ]
    fragmented_months = [
        month
        for month in closed_months
        if usage[month].n_files > TOLERANCE * target_files[month]
    ]
    run_concurrently(
        table.spark,
        [
            partial(table.rewrite, month, target_files[month])
            for month in fragmented_months
        ],
    )
    return usage
