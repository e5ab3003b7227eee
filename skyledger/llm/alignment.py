"""Longest common subsequence (LCS) in linear space, using Hirschberg's algorithm."""

from collections.abc import Iterator, Sequence

import numpy as np


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_array = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_array == item)),
            out=lengths[1:],
        )
    return lengths


def _lcs_positions(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    min_len = min(len(left), len(right))
    prefix_len = next((i for i in range(min_len) if left[i] != right[i]), min_len)
    suffix_len = next(
        (i for i in range(min_len - prefix_len) if left[~i] != right[~i]),
        min_len - prefix_len,
    )
    yield from range(offset, offset + prefix_len)
    yield from range(offset + len(left) - suffix_len, offset + len(left))
    left, right, offset = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
        offset + prefix_len,
    )
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and right:
        mid = len(left) // 2
        first_half, second_half = left[:mid], left[mid:]
        split = int(
            np.argmax(
                _lcs_lengths(first_half, right)
                + _lcs_lengths(second_half[::-1], right[::-1])[::-1]
            )
        )
        yield from _lcs_positions(first_half, right[:split], offset)
        yield from _lcs_positions(second_half, right[split:], offset + mid)


def common_subsequence(left: Sequence[int], right: Sequence[int]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common_items = set(left) & set(right)
    left_indices = [i for i, item in enumerate(left) if item in common_items]
    matched = _lcs_positions(
        [left[i] for i in left_indices],
        [item for item in right if item in common_items],
        0,
    )
    return {left_indices[position] for position in matched}
