"""Partition statistics for monthly tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skyledger.runtime import create_local_df
from skyledger.tables.monthly import MONTH, MonthlyTable


def month_inventory(table: MonthlyTable) -> DataFrame:
    """Return ``n_rows``, ``first_ts`` and ``last_ts`` for every provisioned month, including empty ones."""
    provisioned = create_local_df(
        table.spark, [(month,) for month in table.months()], f"{MONTH} string"
    )
    partition_stats = (
        table.stored()
        .groupBy(MONTH)
        .agg(
            count("*").alias("n_rows"),
            F.min(table.time).alias("first_ts"),
            F.max(table.time).alias("last_ts"),
        )
    )
    return provisioned.join(partition_stats, MONTH, "left").fillna({"n_rows": 0})
