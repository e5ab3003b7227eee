"""Tests for the corpus pipeline. The credential in the test data is fake."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from skyledger.llm import jobs
from skyledger.runtime import materialize
from tests.llm.support import (
    create_docs_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_its_injected_documents(spark, sample_dir):
    sample_df = jobs.read_table(spark, sample_dir)
    words = sorted(
        {
            word
            for (text,) in collect_rows(sample_df.filter("lang = 'en'").select("text"))
            for word in text.split()
        }
    )
    clean, original, passage, left, right = (
        " ".join(filter(str.isalpha, words[n::40])) for n in range(5)
    )
    injected_texts = {
        1000: clean,
        1001: None,
        1002: "Это совсем другой язык.",
        1003: original,
        1004: f"{original} again",
        1005: f"{left}:{passage}",
        1006: f"{right};{passage}",
        1007: 'and the token = "3f9a1c0be47d25568a90cd1e7b34f6a2c8d0e195" of the other one',
    }
    rows = [
        (doc_id, text, None, None, text and len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs_df = with_conflicting_columns(
        sample_df.union(create_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA))
    )

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    columns, stage_outputs = docs_df.columns, []
    for _, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert (
            docs_df.columns == columns
            and docs_df.filter(length("text") != col("n_chars")).isEmpty()
        )
        stage_outputs.append(
            sorted(
                collect_rows(docs_df.filter("doc_id >= 1000").select("doc_id", "text"))
            )
        )
    assert [doc_id for doc_id, _ in stage_outputs[0]] == [
        1000,
        1000,
        1003,
        1004,
        1005,
        1006,
        1007,
    ]
    assert [doc_id for doc_id, _ in stage_outputs[1]] == [1000, 1003, 1005, 1006, 1007]
    assert [text for _, text in stage_outputs[2]] == [
        clean,
        original,
        f"{left}:",
        f"{right};",
        injected_texts[1007],
    ]
    assert stage_outputs[3] == [
        *stage_outputs[2][:-1],
        (1007, 'and the token = "[SECRET]" of the other one'),
    ]
    assert (
        pack(spark, docs_df, sample_dir).filter("start = 0").count() == docs_df.count()
    )


def test_removes_repeats_over_fifty_words_regardless_of_word_length(spark):
    def generate_short_words(seed, num_words, max_word_length, separator=" "):
        return separator.join(
            word[:max_word_length]
            for word in generate_random_text(seed, num_words).split()
        )

    # The passages are synthetic test data.
    long_passages = [
        generate_short_words(1, 51, 1),
        generate_short_words(2, 51, 3),
        generate_short_words(3, 60, 2, "\n"),
        generate_short_words(4, 51, 2, "\xa0"),
        generate_random_text(5, 99)[:250],
    ]
    long_passages.append(
        f"{generate_random_text(6, 90)} {generate_short_words(7, 60, 1)} {generate_random_text(8, 90)}"
    )
    short_passages = [
        generate_short_words(9, 50, 1),
        generate_short_words(10, 50, 3),
        generate_random_text(11, 30),
    ]
    texts, expected = [], []
    for n, passage in enumerate(long_passages + short_passages):
        for delimiter in ":;":
            prefix = generate_random_text(f"{n}{delimiter}", 60) + delimiter
            suffix = delimiter + generate_random_text(f"{delimiter}{n}", 60)
            texts.append(prefix + passage + suffix)
            expected.append(prefix + suffix if passage in long_passages else texts[-1])
    unchanged_texts = [generate_short_words(12, 80, 2), "", None]
    cleaned_df = corpus_pipeline.remove_repeated_passages(
        spark, create_docs_df(spark, texts + unchanged_texts), ""
    )
    assert dict(collect_rows(cleaned_df.select("doc_id", "text"))) == dict(
        enumerate(expected + unchanged_texts)
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, "the one text", "en", None, None)]], ids=["empty", "one row"]
)
def test_handles_empty_and_single_row_corpora(spark, tmp_path, rows):
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
