"""Tests that text does not accumulate in executor off-heap memory. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, octet_length

from skyledger.llm import jobs, repeats
from skyledger.runtime import materialize
from tests.llm.support import create_docs_df
from tests.support import assert_same_rows, get_executed_plan

TEXT_BYTES = 20_000


def get_direct_buffer_bytes(spark) -> int:
    pool = getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$")
    return getattr(pool, "MODULE$").getMetricValue(None)


@pytest.mark.parametrize("count, materialized", [(2000, False), (5000, True)])
def test_reading_text_does_not_retain_large_direct_buffers(
    spark, tmp_path, count, materialized
):
    rng = random.Random(count)
    path = tmp_path / "documents.parquet"
    texts = [rng.randbytes(TEXT_BYTES // 2).hex() for _ in range(count)]
    pq.write_table(
        pa.table({"text": texts}),
        path,
        row_group_size=50 if materialized else count,
        compression="zstd",
    )
    docs_df = (
        materialize(spark.read.parquet(str(path)).coalesce(1))
        if materialized
        else jobs.read_table(spark, tmp_path)
    )
    baseline_bytes = get_direct_buffer_bytes(spark)
    assert docs_df.agg(F.sum(octet_length("text"))).first()[0] == count * TEXT_BYTES
    assert get_direct_buffer_bytes(spark) - baseline_bytes < path.stat().st_size / 10


def test_segmentation_does_not_send_text_to_python_workers(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        if "crowded" in df.columns:
            plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(repeats, "materialize", materialize_spy)
    passage = random.Random(0).randbytes(TEXT_BYTES // 2).hex()
    result_df = repeats.find_repeats(
        create_docs_df(spark, [f"é{passage}!", passage])
    ).select("doc_id", inline("repeats"))
    assert_same_rows(result_df, [(0, 2, TEXT_BYTES + 2), (1, 0, TEXT_BYTES)])
    (plan,) = plans
    assert "Arrow" not in plan and "Python" not in plan
