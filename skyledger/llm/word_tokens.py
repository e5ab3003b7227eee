"""Encode text with a ``tokenizers`` file that is case-insensitive, drops whitespace and has an end-of-word suffix."""

import json
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BYTES_AT_ONCE = 8 << 20
WORDS_PER_CALL = 1024
# A task caches token IDs for about this many words (roughly 50 MB) before resetting the cache.
MEMO_ENTRIES = 1_000_000

ID_TYPE = np.dtype("<u4")

# Latin-1 letters, where normalization affects only case, followed by common trailing punctuation.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[!#$%&*,.:;?]*)$"


class _MemoizedMapper:
    """Maps a function over arrays of byte strings, calling it only for cache misses."""

    def __init__(self):
        self.keys = self.values = pa.array([], pa.binary())

    def map(self, func: Callable[[pa.Array], pa.Array], keys: pa.Array) -> pa.Array:
        num_cached = len(self.keys) if len(self.keys) < MEMO_ENTRIES else 0
        # Dictionary encoding assigns indices in order of appearance, so cached keys keep their indices.
        encoded = pa.concat_arrays(
            [self.keys[:num_cached], keys.view(pa.binary())]
        ).dictionary_encode()
        self.keys = encoded.dictionary
        misses = (
            self.keys[start : start + WORDS_PER_CALL]
            for start in range(num_cached, len(self.keys), WORDS_PER_CALL)
        )
        self.values = pa.concat_arrays([self.values[:num_cached], *map(func, misses)])
        return self.values.take(encoded.indices[num_cached:])


class WordTokenizer:
    """Produces the same token IDs as encoding the full text, but encodes each distinct word only once."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        suffix = json.loads(self._definition)["model"].get("end_of_word_suffix")
        tokenizer = Tokenizer.from_str(self._definition)
        if (
            not suffix
            or tokenizer.encode("Éa,\nWord?!").ids
            != tokenizer.encode("éa , word ?!").ids
        ):
            raise ValueError(
                f"The ids of {path} depend on case or white space, or do not mark the ends of words."
            )
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._letters = _MemoizedMapper()
        self._others = _MemoizedMapper()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of_texts(self, texts: pa.Array) -> pa.Array:
        decoded_texts = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(
            decoded_texts, add_special_tokens=False
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _ids_of_letters(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as one text, then split the IDs at end-of-word tokens (one per non-empty word)."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b" ")
        ids = self._ids_of_texts(joined)[0].as_buffer()
        ends = (
            np.r_[0, np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1]
            * ID_TYPE.itemsize
        )
        offsets = ends[
            np.r_[0, np.cumsum(pc.binary_length(words).to_numpy() > 0)]
        ].astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), ids]
        )

    def _encode_some(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = word_lists.values.dictionary_encode()
        letters, punctuation = pc.extract_regex(
            words.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        letter_ids = self._letters.map(
            self._ids_of_letters, pc.utf8_lower(letters.fill_null(""))
        )
        remainder_ids = self._others.map(
            self._ids_of_texts, pc.coalesce(punctuation, words.dictionary)
        )
        ids = pc.binary_join_element_wise(letter_ids, remainder_ids, b"").take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield token IDs as little-endian uint32 bytes for each UTF-8 text in a binary array without nulls."""
        chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // BYTES_AT_ONCE
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield from self._encode_some(texts[start:end].cast(pa.binary()))
