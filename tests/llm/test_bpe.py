import base64
import os
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import bpe
from skyledger.llm.perfect_hash import PerfectHashTable
from tests.llm.support import (
    create_docs_df,
    create_edge_case_docs_df,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def tokenizers(request):
    path = Path(os.environ["TOKENIZER_DIR"]) / request.param
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Vocabulary.from_file(str(path)), reference


@settings(deadline=None)
@given(st.sets(st.binary(max_size=6), min_size=1, max_size=200), st.binary(min_size=7))
def test_hash_is_minimal_and_perfect(keys, missing_key):
    table = PerfectHashTable({key: len(key) for key in keys})
    assert sorted(map(table.slot, keys)) == list(range(len(keys)))
    assert (
        all(table.get(key) == len(key) for key in keys)
        and table.get(missing_key) is None
    )


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("aab 's\n1é", max_size=300))
def test_token_ids_match_tiktoken(tokenizers, text):
    vocabulary, reference = tokenizers
    ids = [
        token
        for piece in vocabulary.pattern.findall(text)
        for token in vocabulary.ids_of(piece.encode())
    ]
    assert ids == reference.encode_ordinary(text)


def test_edge_case_documents_round_trip(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 1000)
    vocabulary, reference = tokenizers
    result_df = bpe.decode(
        bpe.encode(create_edge_case_docs_df(spark), vocabulary), vocabulary
    ).select("doc_id", "ids", "decoded")
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    assert_same_rows(
        result_df,
        [
            (doc_id, reference.encode_ordinary(text), text.encode())
            for doc_id, text in texts
        ],
    )
    assert bpe.decode(
        bpe.encode(create_docs_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_encodes_long_words_and_special_tokens_as_ordinary_text(spark, tokenizers):
    vocabulary, reference = tokenizers
    texts = ["a" * 30_001, "<|endoftext|>"]
    result_df = bpe.encode(create_docs_df(spark, texts), vocabulary).select(
        "text", "ids"
    )
    assert_same_rows(
        result_df, [(text, reference.encode_ordinary(text)) for text in texts]
    )


def test_arrays_with_unknown_ids_decode_to_null(spark, tokenizers):
    ids_df = create_df(
        spark,
        [(None,), ([],), ([0, None],), ([-1],), ([10**6],), ([0, 0],)],
        "ids array<int>",
    )
    assert [row[1] for row in collect_rows(bpe.decode(ids_df, tokenizers[0]))] == [
        None,
        b"",
        None,
        None,
        None,
        b"!!",
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})
