"""End-to-end corpus jobs, each taking a SparkSession and a data directory.

The directory contains the Parquet tables ``documents``, ``pages`` and ``embeddings``. Vocabulary files are read
from ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``. The jobs report sizes and
digests for auditing; the underlying operators return the actual text and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from skyledger.llm import (
    bpe,
    extraction,
    language,
    near_duplicates,
    packing,
    repeats,
    secret_scan,
    sharding,
)
from skyledger.llm.secret_examples import generate_synthetic_findings
from skyledger.llm.tasks import to_utf8_bytes
from skyledger.llm.vector_search import build_index, search
from skyledger.llm.word_tokens import WordTokenizer
from skyledger.runtime import sequential_reader

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
FOLDS = 4
HELD_OUT_FOLD = 2
QUERY_ID_STRIDE = 50
NUM_NEIGHBOURS = 5
PASSAGE_WORDS = 51


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return sequential_reader(spark).parquet(f"{data_dir}/{table}.parquet")


def _vocabulary_file(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and report which page it was diffed against."""
    texts = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared_lines"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate counts, secret counts and secret locations per document, without exposing any values."""
    scanned = secret_scan.scan(
        read_table(spark, data_dir),
        secret_scan.train(generate_synthetic_findings(spark)),
    )
    confirmed = scanned.withColumn(
        "secrets", F.filter("findings", lambda finding: finding["is_secret"])
    )
    return confirmed.select(
        "doc_id",
        size("findings").alias("n_candidates"),
        size("secrets").alias("n_secrets"),
        col("secrets.start").alias("secret_starts"),
        transform("secrets.value", lambda value: length(value)).alias("secret_lengths"),
        sha2(to_utf8_bytes("redacted"), 256).alias("redacted_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 equally weighted shards, and report its shard if one more were added."""
    records = read_table(spark, data_dir).select(
        "doc_id",
        (length(to_utf8_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(to_utf8_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_of(col("doc_id"), [1] * (SHARDS + 1))
    return sharding.assign_shards(records, [1] * SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign document chunks to packed sequences, replacing each chunk's token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, WordTokenizer(_vocabulary_file(WORD_VOCABULARY, tokenizer_dir))
    )
    return packing.pack_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, returning one row per chunk."""
    return build_packing_plan(read_table(spark, data_dir), tokenizer_dir)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with one of four folds held out."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    docs = read_table(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    profiles = language.learn_profiles(docs.filter(~col("held_out")))
    return language.identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir))


def _sum_span_bytes(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate spans of at least 400 bytes, with a digest of the rest.

    ``n_passage_bytes`` counts the bytes in duplicate passages of over 50 words, including those too short to remove.
    """
    docs_with_repeats = repeats.find_repeats(
        read_table(spark, data_dir).select("doc_id", "text"),
        passage_words=PASSAGE_WORDS,
    )
    return docs_with_repeats.select(
        "doc_id",
        length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        _sum_span_bytes("repeats").alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(repeats.remaining_bytes(), 256).alias("kept_sha256"),
        _sum_span_bytes("passages").alias("n_passage_bytes"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return search(build_index(vectors), queries, NUM_NEIGHBOURS)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting digests of the token ids and the decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(
        _vocabulary_file(BYTE_VOCABULARY, tokenizer_dir)
    )
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
