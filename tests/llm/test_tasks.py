import pytest
from pyspark.sql.functions import lit, repeat

from skyledger.llm import tasks

NUM_TEXTS = 100
TEXT_BYTES = 200_000


@pytest.fixture
def texts(spark):
    spark.conf.unset(tasks.BATCH_BYTES_SETTING)
    yield spark.range(NUM_TEXTS, numPartitions=1).select(
        repeat(lit("a"), TEXT_BYTES).alias("text")
    )
    spark.conf.unset(tasks.BATCH_BYTES_SETTING)


def get_batch_sizes(df) -> list[int]:
    return [
        row.n
        for row in tasks.flat_map_batches(
            df, lambda batch: [(len(batch),)], "n long"
        ).collect()
    ]


def test_processes_all_rows_in_size_bounded_batches(texts):
    batch_sizes = get_batch_sizes(texts)
    assert sum(batch_sizes) == NUM_TEXTS
    assert (max(batch_sizes) - 1) * TEXT_BYTES <= tasks.BYTES_PER_BATCH


def test_respects_session_batch_size_config(spark, texts):
    spark.conf.set(tasks.BATCH_BYTES_SETTING, "32m")
    assert get_batch_sizes(texts) == [NUM_TEXTS]


def test_text_exceeding_batch_size_is_not_split(texts):
    size = 2 * tasks.BYTES_PER_BATCH
    oversized_df = texts.limit(2).select(repeat(lit("a"), size).alias("text"))
    assert [
        row[0]
        for row in oversized_df.select(
            tasks.apply_row_udf(len, "long", tasks.to_utf8_bytes())
        ).collect()
    ] == [size, size]
