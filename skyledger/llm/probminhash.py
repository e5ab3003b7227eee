"""Weighted word shingles, ProbMinHash signatures, and the probability Jaccard similarity they estimate.

See Ertl, "ProbMinHash" (TKDE 2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard
Index of Probability Distributions" (ICDM 2018).
"""

import math
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from skyledger.llm.hashing import GOLDEN_GAMMA, mix

# Distinct elements in ascending order, and their positive weights.
WeightedSet = tuple[np.ndarray, np.ndarray]

ELEMENTS_PER_PRODUCT = 2048


def shingles(text: bytes, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` lowercased words. A shorter or empty text yields one shingle."""
    words = " ".join(text.decode(errors="replace").lower().split()).encode().split(b" ")
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - width + 1, 1)
    shingle_hashes = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(words))):
        shingle_hashes = (
            shingle_hashes * GOLDEN_GAMMA + word_hashes[offset : offset + num_shingles]
        )
    return mix(shingle_hashes)


def build_weighted_set(elements: np.ndarray) -> WeightedSet:
    """Weight each distinct element by 1 + ln(count), so that frequent elements do not dominate."""
    distinct, counts = np.unique(elements, return_counts=True)
    return distinct, (1 + np.log(counts)).astype(np.float32)


def signature(weighted_set: WeightedSet, size: int) -> np.ndarray:
    """Compute the ProbMinHash signature: the element with the earliest arrival in each of ``size`` registers.

    Each element is a Poisson process whose rate is its weight, and each arrival goes to a random register.
    An element is dropped once its arrival time passes the largest register minimum, since it can no longer
    update any register. This takes about n + size * ln(size) arrivals for n elements, instead of n * size.
    """
    elements, weights = weighted_set
    min_times = np.full(size, np.inf)
    min_elements = np.zeros(size, np.uint64)
    time_offsets = np.zeros(len(elements))
    num_draws = 0
    draws_per_round = math.ceil(size * math.log(size + 1) / len(elements))
    while len(elements):
        random_bits = mix(
            elements
            + np.arange(num_draws, num_draws + draws_per_round, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        interarrival_times = -np.log(((random_bits >> 24) + 0.5) * 2.0**-40)
        interarrival_times[0] += time_offsets
        elapsed = np.cumsum(interarrival_times, axis=0)
        arrival_times = elapsed / weights
        registers = ((random_bits & 0xFFFFFF) * size >> 24).astype(np.intp)
        np.minimum.at(min_times, registers.ravel(), arrival_times.ravel())
        draw_indices, element_indices = np.nonzero(
            arrival_times == min_times[registers]
        )
        min_elements[registers[draw_indices, element_indices]] = elements[
            element_indices
        ]
        is_active = arrival_times[-1] < min_times.max()
        elements = elements[is_active]
        weights = weights[is_active]
        time_offsets = elapsed[-1][is_active]
        num_draws = num_draws + draws_per_round
    return min_elements


def band_keys(
    weighted_set: WeightedSet, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one signed 64-bit LSH key per band. Salting makes the keys of different bands independent."""
    salted = mix(
        signature(weighted_set, num_bands * rows_per_band)
        ^ mix(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64))
    )
    return salted.reshape(num_bands, rows_per_band).sum(axis=1).view(np.int64)


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(dtype=np.float64)


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the probability Jaccard similarity, which reduces to the Jaccard index for equal weights.

    It is the sum over common elements i of 1 / sum_j max(p_j / p_i, q_j / q_i). After sorting by p / q, the
    first ratio is the maximum for j >= i and the second for j < i, so cumulative sums are sufficient.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    p = _normalize_weights(left[1])[left_indices]
    q = _normalize_weights(right[1])[right_indices]
    order = np.argsort(p / q)
    p, q = p[order], q[order]
    p_suffix_sum = 1 - np.cumsum(p) + p
    q_prefix_sum = 1 - q.sum() + np.cumsum(q) - q
    return float(np.sum(1 / (p_suffix_sum / p + q_prefix_sum / q)))


def similarity_bounds(weighted_sets: Sequence[WeightedSet]) -> np.ndarray:
    """Return pairwise upper bounds on the probability Jaccard similarity, up to single-precision rounding.

    If P and Q are the fractions of two sets' weights that fall on their common elements, the bound is
    1 / (1 / P + 1 / Q - 1). It is exact for equal weights, and a matrix product gives P for all pairs.
    """
    set_indices = np.repeat(
        np.arange(len(weighted_sets)), [len(elements) for elements, _ in weighted_sets]
    )
    probabilities = np.concatenate(
        [_normalize_weights(weights) for _, weights in weighted_sets]
    )
    elements = np.concatenate([elements for elements, _ in weighted_sets])
    order = np.argsort(elements)
    is_boundary = np.r_[True, np.diff(elements[order]) != 0, True]
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_indices = set_indices[order][is_shared]
    probabilities = probabilities[order][is_shared]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1

    overlap = np.zeros((len(weighted_sets), len(weighted_sets)), np.float32)
    num_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, num_columns, ELEMENTS_PER_PRODUCT):
        batch = slice(*np.searchsorted(columns, [start, start + ELEMENTS_PER_PRODUCT]))
        matrix = np.zeros(
            (len(weighted_sets), min(ELEMENTS_PER_PRODUCT, num_columns - start)),
            np.float32,
        )
        matrix[set_indices[batch], columns[batch] - start] = probabilities[batch]
        overlap += matrix @ np.sign(matrix).T
    overlap_product = overlap * overlap.T
    return overlap_product / np.maximum(
        overlap + overlap.T - overlap_product, np.finfo(np.float32).tiny
    )
