import os
import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import packing, word_tokens
from tests.llm.support import (
    create_docs_df,
    create_edge_case_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), max_size=80))
def test_every_chunk_is_packed_once_and_short_windows_are_full(lengths):
    tiers = packing.pack_tiers(lengths, [8, 16, 32])
    assert sorted(
        chunk for tier in tiers.values() for sequence in tier for chunk in sequence
    ) == [*range(len(lengths))]
    for window, sequences in tiers.items():
        sizes = [sum(lengths[chunk] for chunk in sequence) for sequence in sequences]
        assert all(size == window or 0 < size < window == 32 for size in sizes)


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    lengths = [27, 5, 13, 3, 4, 4]
    assert packing.pack_tiers(lengths, [8, 16, 32]) == {
        32: [[0, 1]],
        16: [[2, 3]],
        8: [[5, 4]],
    }


def test_packing_has_low_padding_and_balanced_steps(spark):
    rng = random.Random(2)
    rows = [(n, int(rng.lognormvariate(5.8, 1)) % 2048 + 1) for n in range(6000)]
    chunks_df = create_df(spark, rows, "doc_id long, length long")
    packed_pdf = packing.pack_sequences(chunks_df).toPandas().sort_values("offset")
    packed_pdf["cost"] = packed_pdf["length"] ** 2
    sequences_pdf = packed_pdf.groupby(
        ["step_id", "window", "sequence_id"], as_index=False
    )[["length", "cost"]].sum()
    assert sequences_pdf["sequence_id"].is_unique and set(
        sequences_pdf["window"]
    ) == set(packing.WINDOWS)
    assert (
        packed_pdf.groupby("sequence_id")["length"].cumsum() - packed_pdf["length"]
    ).equals(packed_pdf["offset"])
    assert sequences_pdf["length"].sum() > 0.995 * sequences_pdf["window"].sum()
    steps = sequences_pdf.groupby("step_id")
    assert (
        steps.size().max() == packing.SEQUENCES_PER_STEP
        and steps["window"].nunique().max() == 1
    )
    assert steps["cost"].mean().sum() > 0.95 * steps["cost"].max().sum()
    assert_same_rows(
        packing.pack_sequences(chunks_df.repartition(3)),
        map(tuple, packed_pdf.drop(columns="cost").values.tolist()),
    )


def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer_file, monkeypatch
):
    monkeypatch.setattr(word_tokens, "BYTES_AT_ONCE", 500)
    monkeypatch.setattr(word_tokens, "MEMO_ENTRIES", 100)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer = word_tokens.WordTokenizer(tokenizer_file)
    packed_df = packing.pack_sequences(
        with_conflicting_columns(
            packing.tokenize_and_chunk(
                create_edge_case_docs_df(spark).coalesce(1), tokenizer
            )
        )
    )

    actual = defaultdict(list)
    expected = defaultdict(list)
    for _, _, window, doc_ids, lengths, token_ids in collect_rows(
        packing.assemble_sequences(packed_df, pad_id=7)
    ):
        *chunks, padding = np.split(
            np.frombuffer(token_ids, "<u4"), list(accumulate(lengths))
        )
        assert padding.tolist() == [7] * (window - sum(lengths))
        for doc_id, chunk in zip(doc_ids, chunks):
            actual[doc_id].append(chunk.tolist())
    for doc_id, text in make_edge_case_rows():
        token_ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            packing.EOS_TOKEN_ID,
        ]
        expected[doc_id] += [
            token_ids[start : start + 2048] for start in range(0, len(token_ids), 2048)
        ]
    assert {key: sorted(chunks) for key, chunks in actual.items()} == {
        key: sorted(expected[key]) for key in expected
    }
    assert packing.pack_sequences(
        packing.tokenize_and_chunk(create_docs_df(spark, []), tokenizer)
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError):
        packing.pack_sequences(create_df(spark, [(length,)], "length long"))


def test_rejects_whitespace_preserving_tokenizer(tokenizer_file):
    with pytest.raises(ValueError):
        word_tokens.WordTokenizer(
            str(Path(tokenizer_file).with_name("byte_bpe_50k.json"))
        )
