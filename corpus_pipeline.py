"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but the
last preserve the ``documents`` schema and pass through any extra columns, regardless of their names.

The first stage drops null and empty texts, and the second drops duplicate rows. If passed directly to a later
stage, such texts are left unchanged and packed as a single end token. Rows are not dropped for a null ``doc_id``,
``lang``, ``source`` or ``n_chars``. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyledger.llm import jobs, language, near_duplicates, repeats, secret_scan
from skyledger.llm.secret_examples import generate_synthetic_findings
from skyledger.runtime import materialize

# A repeated passage is removed if it reaches either the byte or the word threshold.
MIN_PASSAGE_BYTES = 250
MIN_PASSAGE_WORDS = 51


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on ``lang`` labels and drop texts that match none, such as null or letterless ones."""
    return language.keep_known_languages(docs, language.learn_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the lowest id, from each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once, and drop documents left empty as a result."""
    return _recompute_n_chars(
        repeats.remove_repeats(docs, MIN_PASSAGE_BYTES, MIN_PASSAGE_WORDS)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _recompute_n_chars(
        secret_scan.redact(docs, secret_scan.train(generate_synthetic_findings(spark)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's position in the training sequences."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = jobs.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
