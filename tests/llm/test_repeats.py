import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from skyledger.llm import repeats, suffixes
from tests.llm.support import (
    DOCS_SCHEMA,
    create_docs_df,
    create_edge_case_docs_df,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + length]
        for _, data in encoded_docs
        for i in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded_docs:
        repeat_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        results.append(
            (doc_id, spans, np.frombuffer(data, np.uint8)[~repeat_mask].tobytes())
        )
    return results


def brute_force_word_repeats(rows: list[tuple], length: int) -> list[tuple]:
    def get_word_windows(text):
        byte_offsets = np.cumsum(
            [0, *(len(character.encode()) for character in text)]
        ).tolist()
        word_spans = [word.span() for word in re.finditer(r"\S+", text)]
        return [
            (text[start:end], byte_offsets[start], byte_offsets[end])
            for (start, _), (_, end) in zip(word_spans, word_spans[length - 1 :])
        ]

    doc_windows = [(doc_id, get_word_windows(text or "")) for doc_id, text in rows]
    counts = Counter(window for _, windows in doc_windows for window, _, _ in windows)
    results = []
    for doc_id, windows in doc_windows:
        spans = []
        for window, start, end in windows:
            if counts[window] > 1:
                overlaps = spans and spans[-1]["end"] >= start
                spans.append(
                    {"start": spans.pop()["start"] if overlaps else start, "end": end}
                )
        results.append((doc_id, spans))
    return results


def run_find_repeats(docs_df, *args):
    return repeats.find_repeats(docs_df, *args).select(
        "doc_id", "repeats", repeats.remaining_bytes()
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00a\xff"), min_size=1, max_size=120).map(bytes),
    st.integers(1, 30),
)
def test_bucket_pointers_rank_windows_lexicographically(data, depth):
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    ranks = np.unique(
        suffixes.bucket_pointers(data, depth)[: len(windows)], return_inverse=True
    )[1]
    assert ranks.tolist() == [sorted(set(windows)).index(window) for window in windows]


@pytest.mark.parametrize("length, bucket_limit", [(1, 5), (12, 1000), (40, 2)])
def test_repeats_match_brute_force_on_small_alphabet(spark, length, bucket_limit):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("abé", k=rng.randrange(1, 25))) for _ in range(12)]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(120)]
    expected = brute_force_repeats(list(enumerate(texts)), length)
    assert_same_rows(
        run_find_repeats(create_docs_df(spark, texts), length, bucket_limit), expected
    )


def test_length_threshold_is_exact_in_oversized_buckets_and_within_a_document(
    spark, monkeypatch
):
    monkeypatch.setattr(suffixes, "WINDOWS_AT_ONCE", 300)
    below_threshold, at_threshold, split_passage, intra_doc_repeat = (
        generate_random_text(seed, 200)[:size]
        for seed, size in enumerate((399, 400, 600, 450))
    )
    delimiters = [chr(33 + n) for n in range(60)]
    texts = [
        f"{generate_random_text(delimiter, 50)}{delimiter}{below_threshold}{delimiter}{generate_random_text(delimiter * 2, 50)}"
        for delimiter in delimiters
    ]
    texts += [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        split_passage,
        split_passage[:300],
        split_passage[300:],
        f"{intra_doc_repeat}1{intra_doc_repeat}2",
        "q" * 400,
        "z" * 401,
    ]
    texts += [
        f"<{(generate_random_text(period, 99)[:period] * 300)[: 400 + period]}>"
        for period in (2, 37, 250)
    ]
    assert_same_rows(
        run_find_repeats(create_docs_df(spark, texts), 400, 10),
        brute_force_repeats(list(enumerate(texts)), 400),
    )


def test_handles_edge_case_documents(spark):
    assert_same_rows(
        run_find_repeats(create_edge_case_docs_df(spark)),
        brute_force_repeats(make_edge_case_rows(), 400),
    )
    assert run_find_repeats(create_docs_df(spark, [])).isEmpty()


@pytest.mark.parametrize("words, bucket_limit", [(2, 3), (9, 1000), (25, 2)])
def test_passages_match_brute_force_on_small_vocabulary(spark, words, bucket_limit):
    rng = random.Random(words)
    anagrams = list(map("".join, permutations("abé")))
    tokens = [
        word + separator
        for word in (*anagrams, "x", "🙂")
        for separator in (" ", " \n", "\u3000")
    ]
    fragments = [
        "".join(rng.choices(tokens, k=rng.randrange(1, 25))) for _ in range(12)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(120)]
    texts += [" ".join(rng.choices(anagrams, k=words + 3)) for _ in range(10)]
    result_df = repeats.find_repeats(
        create_docs_df(spark, texts), bucket_limit=bucket_limit, passage_words=words
    )
    assert_same_rows(
        result_df.select("doc_id", "passages"),
        brute_force_word_repeats(list(enumerate(texts)), words),
    )


def test_passage_detection_preserves_byte_repeats_on_edge_cases(spark):
    below_threshold = generate_random_text(1, 50)
    at_threshold = generate_random_text(2, 51)
    intra_doc_repeat = generate_random_text(3, 55)
    texts = [
        f"A {below_threshold} B",
        f"C {below_threshold} D",
        f"É {at_threshold} F",
        at_threshold,
        f"{intra_doc_repeat} 1 {intra_doc_repeat} 2",
        "q " * 51,
        "z " * 52,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 200)]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA)).withColumn(
        "passages", lit("other")
    )
    result_df = repeats.find_repeats(docs_df, passage_words=51)
    assert_same_rows(
        result_df.select("doc_id", "passages"), brute_force_word_repeats(rows, 51)
    )
    assert_same_rows(
        result_df.select("doc_id", "repeats", repeats.remaining_bytes()),
        brute_force_repeats(rows, 400),
    )
    assert repeats.find_repeats(create_docs_df(spark, []), passage_words=51).isEmpty()


def test_removal_leaves_valid_text_and_drops_emptied_rows(spark):
    passage = generate_random_text(1, 100)
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark, [f"one:{passage}é!", f"two;{passage}è?", passage, "", None, "clean"]
        )
    )
    cleaned_df = repeats.remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert dict(collect_rows(cleaned_df.select("doc_id", "text"))) == {
        0: "one:!",
        1: "two;?",
        3: "",
        4: None,
        5: "clean",
    }
