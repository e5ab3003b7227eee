"""Partition the suffixes of a text into buckets, and sort the suffixes in a subset of buckets.

A *window* is the first ``length`` bytes of a suffix. Identical windows indicate a repeated substring.
"""

from collections.abc import Iterator

import numpy as np

from skyledger.llm.hashing import GOLDEN_GAMMA, mix

QGRAM_SIZE = 8
WINDOWS_AT_ONCE = 1 << 18


def _encode_qgrams(data: bytes, size: int) -> np.ndarray:
    """Encode the first ``size`` bytes (at most eight) of every suffix as an integer, zero-padding past the end."""
    words = np.ndarray(len(data), ">u8", data + bytes(QGRAM_SIZE), strides=1)
    return words.astype(np.uint64) >> 8 * (QGRAM_SIZE - size)


def _doubling_offsets(prefix_len: int, target_len: int) -> Iterator[int]:
    """Yield the prefix-doubling offsets that extend a prefix from ``prefix_len`` to ``target_len``."""
    while prefix_len < target_len:
        offset = min(prefix_len, target_len - prefix_len)
        yield offset
        prefix_len += offset


def window_buckets(data: bytes, length: int, choices: int) -> np.ndarray:
    """Return each window's minimizer: the smallest hash among the ``choices`` q-grams it contains.

    Identical windows get the same bucket, and so do long runs of consecutive windows.
    """
    qgram_len = length - choices + 1
    prefix_len = min(QGRAM_SIZE, qgram_len)
    hashes = mix(_encode_qgrams(data, prefix_len)[: len(data) - prefix_len + 1])
    for offset in _doubling_offsets(prefix_len, qgram_len):
        hashes = (hashes[:-offset] ^ hashes[:-offset] >> 32) * GOLDEN_GAMMA + hashes[
            offset:
        ]
    for offset in _doubling_offsets(1, choices):
        hashes = np.minimum(hashes[:-offset], hashes[offset:])
    return hashes.view(np.int64)


def segments(data: bytes, length: int, choices: int) -> Iterator[tuple[int, int, int]]:
    """Yield (bucket, start byte, exclusive end) for each run of at most ``choices`` windows that share a bucket."""
    for base in range(0, len(data) - length + 1, WINDOWS_AT_ONCE):
        buckets = window_buckets(
            data[base : base + WINDOWS_AT_ONCE + length - 1], length, choices
        )
        run_starts = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist()]
        for bucket, run_start, run_end in zip(
            buckets[run_starts].tolist(), run_starts, [*run_starts[1:], len(buckets)]
        ):
            for start in range(run_start, run_end, choices):
                yield bucket, base + start, base + min(
                    start + choices, run_end
                ) + length - 1


def bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return the one-based start of each suffix's bucket in the suffix array sorted by the first ``depth`` bytes.

    Uses bucket-pointer refinement (Schürmann and Stoye, "An incomplex algorithm for fast suffix array
    construction", 2007). Suffixes are first bucketed by q-gram. Those that share a bucket are sorted
    by the bucket pointer of the suffix at a later offset, and the pointers are updated. Each pass reads
    the updated pointers, doubling the sorted prefix length. Singleton buckets need no further refinement.
    """
    prefix_len = min(QGRAM_SIZE, depth)
    pointers = np.zeros(len(data) + depth, np.int64)
    suffixes = np.arange(len(data))
    ranks = np.arange(1, len(data) + 1)
    for offset in (0, *_doubling_offsets(prefix_len, depth)):
        if not len(suffixes):
            break
        keys = (
            pointers[suffixes] << 32 | pointers[suffixes + offset]
            if offset
            else _encode_qgrams(data, prefix_len)
        )
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        pointers[suffixes] = np.maximum.accumulate(ranks * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        suffixes, ranks = suffixes[tied], ranks[tied]
    return pointers[: len(data)]


def repeated_windows(
    buckets: np.ndarray, text_ids: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of duplicate windows in a text. Duplicates share a bucket."""
    is_repeated = np.bincount(buckets, copies[text_ids])[buckets] > 1
    continues_run = np.r_[
        False,
        is_repeated[1:] & is_repeated[:-1] & (text_ids[1:] == text_ids[:-1]),
        False,
    ]
    return np.flatnonzero(is_repeated & ~continues_run[:-1]), np.flatnonzero(
        is_repeated & ~continues_run[1:]
    )


def repeated_runs(
    texts: list[bytes], copies: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start byte and exclusive end of each run of windows that occur at least twice.

    ``copies`` gives the number of occurrences of each text.
    """
    sizes = np.array([len(text) for text in texts])
    text_offsets = np.cumsum(sizes) - sizes
    window_counts = np.maximum(sizes - length + 1, 0)
    text_ids = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        np.arange(len(text_ids)) - (np.cumsum(window_counts) - window_counts)[text_ids]
    )
    buckets = bucket_pointers(b"".join(texts), length)[text_offsets[text_ids] + starts]
    first, last = repeated_windows(buckets, text_ids, copies)
    return text_ids[first], starts[first], starts[last] + length
