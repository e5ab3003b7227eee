"""Small test corpora. All text is synthetic."""

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """_digest _word bucket candidates copy document draw findings gaps ids key label length list node offset
    page path piece pool range rank record repeats row score shard signature slot start values a.b""".split()


def generate_random_text(seed, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "1234 !?",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul é 日本語 🙂  \x00\x1c \x01 end's",
    "ab" * 700,
    generate_random_text("long", 40_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, plus a duplicate row, a duplicate ID and a null ID."""
    duplicate_row = 100, generate_random_text("repeated", 90)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (100, generate_random_text("same id", 30)),
        (None, generate_random_text("no id", 30)),
    ]


def create_docs_df(spark, texts) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("other").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def create_edge_case_docs_df(spark) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, make_edge_case_rows(), DOCS_SCHEMA)
    )
