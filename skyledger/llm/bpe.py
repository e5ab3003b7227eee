"""Byte-level BPE encoding and decoding with a two-tier lookup.

Text is split into pre-tokens with a regex. Pre-tokens in the vocabulary are resolved by a minimal perfect hash.
The rest are turned into a linked list of bytes, and a heap is used to merge adjacent pairs in rank order.
Encoding and decoding are both row-wise and require no shuffle.
"""

import base64
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from skyledger.llm.perfect_hash import PerfectHashTable
from skyledger.llm.tasks import apply_batch_udf, apply_row_udf, to_utf8_bytes

# Pre-tokenization regex used to build the rank files: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each task caches the ids of up to this many short pre-tokens (about 100 MB) and clears the cache when it is full.
MEMO_ENTRIES = 600_000
CACHE_KEY_LENGTH = 64

_MERGED = -1


class Vocabulary:
    """A BPE vocabulary. A token's rank is both its id and its merge priority, with lower ranks merged first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.pattern = regex.compile(pattern)
        self.whole = PerfectHashTable(ranks)
        self.byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self.merges = [{} for _ in range(max(ranks.values()) + 1)]
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self.merges[ranks[token[:split]]][ranks[token[split:]]] = rank

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def tokens(self) -> pa.Array:
        """Return the token bytes indexed by id, with null for unassigned ids."""
        tokens_by_id = dict(zip(self.whole.values, self.whole.keys))
        return pa.array(map(tokens_by_id.get, range(len(self.merges))), pa.binary())

    def ids_of(self, pre_token: bytes) -> list[int]:
        """Encode a single pre-token as token ids."""
        token_id = self.whole.get(pre_token)
        return self._merged(pre_token) if token_id is None else [token_id]

    def _merged(self, pre_token: bytes) -> list[int]:
        """Apply BPE merges, lowest rank first and leftmost on ties, until none remain. O(n log n) for n bytes.

        Stale heap entries, whose pair has changed since they were pushed, are skipped when popped.
        """
        merges, size = self.merges, len(pre_token)
        ids = [*map(self.byte_ids.__getitem__, pre_token), _MERGED]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = [
            (rank, pos)
            for pos in range(size - 1)
            if (rank := merges[ids[pos]].get(ids[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right = next_pos[pos]
            if ids[pos] == _MERGED or merges[ids[pos]].get(ids[right]) != rank:
                continue
            ids[pos], ids[right] = rank, _MERGED
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if (merge_rank := merges[rank].get(ids[right])) is not None:
                heappush(heap, (merge_rank, pos))
            if left >= 0 and (merge_rank := merges[ids[left]].get(rank)) is not None:
                heappush(heap, (merge_rank, left))
        return [token_id for token_id in ids if token_id != _MERGED]


class _Encoder(dict):
    """Text encoder with a per-task cache from pre-token to packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, pre_token: str) -> bytes:
        packed_ids = array("i", self.vocabulary.ids_of(pre_token.encode())).tobytes()
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(pre_token) <= CACHE_KEY_LENGTH:
            self[pre_token] = packed_ids
        return packed_ids

    def __call__(self, text: bytes) -> np.ndarray:
        pre_tokens = self.vocabulary.pattern.findall(
            text.decode(errors="replace"), concurrent=False
        )
        return np.frombuffer(b"".join(map(self.__getitem__, pre_tokens)), np.int32)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace an ``ids`` column with the token ids of each row's full ``text``.

    Null or empty text produces no ids. Special tokens are not recognised and are encoded as ordinary text.
    """
    return docs.withColumn(
        "ids", apply_row_udf(_Encoder(vocabulary), "array<int>", to_utf8_bytes())
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace a ``decoded`` column with the bytes decoded from each row's ``ids``.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    tokens = vocabulary.tokens()

    def decode_batch(id_lists):
        ids = id_lists.flatten()
        offsets = np.r_[0, np.cumsum(id_lists.value_lengths().fill_null(0))]
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        token_lists = pa.ListArray.from_arrays(
            offsets, tokens.take(pc.if_else(in_range, ids, None))
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)

    return df.withColumn("decoded", apply_batch_udf(decode_batch, "binary", "ids"))
