import math
from dataclasses import replace

import numpy as np
import pytest

from skyledger.llm import vector_search
from skyledger.llm.dimension_scan import DimensionScan, normalize_rows
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(
    vectors: np.ndarray, query_id: int, k: int
) -> dict[int, float]:
    similarities = (
        (vectors * vectors[query_id]).sum(axis=1)
        / np.linalg.norm(vectors, axis=1)
        / np.linalg.norm(vectors[query_id])
    )
    neighbour_ids = [
        vec_id
        for vec_id in np.argsort(-similarities, kind="stable").tolist()
        if vec_id != query_id
    ]
    return {vec_id: similarities[vec_id] for vec_id in neighbour_ids[:k]}


@pytest.mark.parametrize("clustering", [0, 2])
def test_recall_against_brute_force_with_skewed_data_and_small_blocks(
    spark, monkeypatch, clustering
):
    monkeypatch.setattr(vector_search, "ROWS_PER_BLOCK", 60)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 50)
    rng = np.random.default_rng(clustering)
    vectors = (
        rng.normal(size=(3000, 40))
        + clustering * rng.normal(size=(30, 40))[rng.integers(30, size=3000)]
    )
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = vector_search.build_index(vectors_df, sample_size=1500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    results = sorted(collect_rows(vector_search.search(index, queries_df, 5)))

    ground_truth = {
        query_id: find_exact_neighbours(vectors, query_id, 5)
        for query_id in range(0, 3000, 20)
    }
    hits = [
        (score, ground_truth[query_id][vec_id])
        for query_id, _, vec_id, score in results
        if vec_id in ground_truth[query_id]
    ]
    assert (
        len(results) == 750
        and len(hits) >= 0.95 * 750
        and all(math.isclose(*pair, rel_tol=1e-12) for pair in hits)
    )
    assert [row[1:3] for row in results[:5]] == [
        (1, 3),
        (2, 6),
        (3, 9),
        (4, 12),
        (5, 15),
    ]
    assert index.rows.count() == 3000 and (
        not clustering or index.probes < len(index.centroids) / 2
    )
    assert vector_search.measure_recall(index, queries_df, 5) == pytest.approx(
        len(hits) / 750
    )


def test_outlier_query_returns_k_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(np.eye(12), [1] + [40] * 11, axis=0) + 0.01 * rng.normal(
        size=(441, 12)
    )
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    assert (
        vector_search.search(
            replace(vector_search.build_index(vectors_df), probes=1), vectors_df, 50
        ).count()
        == 441 * 50
    )


def test_prunes_distant_candidates_after_first_block():
    rng = np.random.default_rng(1)
    scan = DimensionScan(np.linalg.qr(rng.normal(size=(64, 64)))[0], 16, 2.1)
    vectors = normalize_rows(rng.normal(size=(200, 64)))
    queries = normalize_rows(vectors[:5] + 0.02 * rng.normal(size=(5, 64)))
    first_blocks = (scan._column_blocks(matrix)[:1] for matrix in (queries, vectors))
    candidate_mask = np.isfinite(
        scan._distances(*first_blocks, np.full(5, 0.1), np.ones((5, 200), bool))
    )
    assert np.argwhere(candidate_mask).tolist() == [[n, n] for n in range(5)]


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (1, [1e200, 1e200]),
        (2, [-1e-200, 0.0]),
        (2, [5.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])],
            VECTORS_SCHEMA,
        )
    )
    cos_45 = math.sqrt(0.5)
    expected = [
        (0, 1, 1, cos_45),
        (0, 2, 2, -1.0),
        (1, 1, 0, cos_45),
        (1, 2, 2, -cos_45),
        (2, 1, 1, -cos_45),
        (2, 2, 0, -1.0),
    ]
    assert_same_rows(
        vector_search.search(vector_search.build_index(vectors_df), vectors_df, 5),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_neighbours_for_empty_or_single_row_input(spark, rows):
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    assert vector_search.search(
        vector_search.build_index(vectors_df), vectors_df, 5
    ).isEmpty()
