"""Nearest-neighbour scan of one vector list for a batch of queries, with early pruning of candidates.

The hypothesis test is from Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with
Reliable and Efficient Distance Comparison Operations" (SIGMOD 2023). The column-block layout follows
Kuffo, Krippner and Boncz, "PDX: A Data Layout for Vector Similarity Search" (SIGMOD 2025).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ROWS_PER_BATCH = 256
ELEMENTS_PER_BATCH = 1 << 20
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering individual pairs.
DENSE_SHARE = 0.1

_TOLERANCE = 1e-9


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Scaling by a power of two first avoids overflow and underflow."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the row-wise inner products of ``left[left_idx]`` and ``right[right_idx]``.

    Identical pairs give bit-identical results regardless of their position.
    """
    batch_size = max(ELEMENTS_PER_BATCH // left.shape[1], 1)
    products = np.empty(len(left_idx))
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(left_idx), batch_size)
    ):
        products[batch] = (left[left_idx[batch]] * right[right_idx[batch]]).sum(axis=1)
    return products


@dataclass(frozen=True)
class DimensionScan:
    """A k-nearest-neighbour scan that prunes candidates using partial distances.

    After a random ``rotation``, d of D dimensions account for about d / D of a squared distance. A candidate
    is pruned once the resulting estimate exceeds the query's squared radius by a factor of
    (1 + confidence / sqrt(d)) ** 2. The probability of pruning a true neighbour decays as exp(-c * confidence ** 2).
    """

    rotation: np.ndarray
    block_width: int
    confidence: float

    def _column_blocks(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        starts = range(0, len(self.rotation), self.block_width)
        return [
            unit_vectors @ self.rotation[:, start : start + self.block_width]
            for start in starts
        ]

    def _tolerance(self, dims_scanned: int) -> float:
        """Return the pruning threshold after ``dims_scanned`` dimensions, as a fraction of the squared radius."""
        return min(
            dims_scanned
            / len(self.rotation)
            * (1 + self.confidence / math.sqrt(dims_scanned)) ** 2,
            1.0,
        )

    def _distances(
        self,
        queries: list[np.ndarray],
        rows: list[np.ndarray],
        sq_radii: np.ndarray,
        active: np.ndarray,
    ):
        """Return the squared distances of the pairs that pass every pruning test, and infinity for the rest."""
        partial, dims_scanned = np.zeros(active.shape), 0
        for query_block, row_block in zip(queries, rows):
            query_sq_norms = (query_block * query_block).sum(axis=1)
            row_sq_norms = (row_block * row_block).sum(axis=1)
            if np.count_nonzero(active) > DENSE_SHARE * active.size:
                partial += (
                    query_sq_norms[:, None]
                    + row_sq_norms
                    - 2 * query_block @ row_block.T
                )
            else:
                i, j = np.nonzero(active)
                partial[i, j] += (
                    query_sq_norms[i]
                    + row_sq_norms[j]
                    - 2 * _inner_products(query_block, i, row_block, j)
                )
            dims_scanned += query_block.shape[1]
            active = active & (
                partial
                <= (sq_radii * self._tolerance(dims_scanned) + _TOLERANCE)[:, None]
            )
        return np.where(active, partial, np.inf)

    def _finalists(
        self, query_ids, queries, sq_radii, ids, vectors, k
    ) -> Iterator[np.ndarray]:
        """Yield each batch's (query, row) index pairs that enter the running top k, tightening the radii as it goes."""
        query_blocks = self._column_blocks(queries)
        top_k = np.repeat(sq_radii[:, None], k, axis=1)
        for start in range(0, len(ids), ROWS_PER_BATCH):
            batch = slice(start, start + ROWS_PER_BATCH)
            non_self_mask = query_ids[:, None] != ids[batch]
            distances = self._distances(
                query_blocks,
                self._column_blocks(vectors[batch]),
                top_k[:, -1],
                non_self_mask,
            )
            top_k = np.partition(np.hstack([top_k, distances]), k - 1, axis=1)[:, :k]
            yield np.argwhere(distances <= top_k[:, -1:] + _TOLERANCE) + (0, start)

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_cosines: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, row ids and exact cosine similarities of each query's k nearest neighbours.

        Self-matches and rows below the query's threshold in ``min_cosines`` are excluded.
        """
        queries = normalize_rows(queries)
        vectors = normalize_rows(vectors)
        query_idx, row_idx = np.vstack(
            list(
                self._finalists(
                    query_ids, queries, 2 - 2 * min_cosines, ids, vectors, k
                )
            )
        ).T
        cosines = _inner_products(queries, query_idx, vectors, row_idx)
        order = np.lexsort((ids[row_idx], -cosines, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return query_ids[query_idx[top_k]], ids[row_idx[top_k]], cosines[top_k]
