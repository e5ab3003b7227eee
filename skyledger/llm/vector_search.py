"""Approximate nearest neighbour search by cosine similarity, over inverted lists (IVF) scanned in dimension blocks.

A query first scans its nearest list. The k-th best score there is used as a lower bound when probing the
other lists, so most of their rows are pruned before all dimensions are read. Large lists and large
query sets are split into blocks, and a task holds only one block of each at a time.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from skyledger.llm.dimension_scan import (
    ELEMENTS_PER_BATCH,
    DimensionScan,
    normalize_rows,
)
from skyledger.llm.tasks import apply_batch_udf
from skyledger.runtime import materialize

SAMPLE_SIZE = 32_768
TARGET_RECALL = 0.99
MAX_LISTS = 4096
BLOCK_WIDTH = 16
CONFIDENCE = 2.1
ROWS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024

_KMEANS_ITERATIONS = 8
_VALIDATION_QUERIES = 256
_VALIDATION_NEIGHBOURS = 10
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """IVF index. ``rows`` holds every valid ``vec_id`` and ``embedding`` with the ``list`` of its nearest centroid."""

    rows: DataFrame
    centroids: np.ndarray
    probes: int
    scan: DimensionScan


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(
        isnotnull("vec_id") & is_finite & is_nonzero
    )


def _deduplicate_by_id(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(
        size("embedding") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)


def _top_k_indices(
    unit_vectors: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest rows of ``candidates`` for each unit vector, nearest first."""
    indices = []
    for batch in np.array_split(
        unit_vectors,
        math.ceil(len(unit_vectors) * len(candidates) / ELEMENTS_PER_BATCH),
    ):
        similarities = batch @ candidates.T
        indices.append(
            similarities.argmax(axis=1)[:, None]
            if k == 1
            else np.argsort(-similarities)[:, :k].copy()
        )
    return np.vstack(indices)


def _nearest_lists(centroids: np.ndarray, k: int) -> Column:
    def rank_lists(embeddings):
        return pa.array(
            list(
                _top_k_indices(
                    normalize_rows(_to_matrix(embeddings)), centroids, k
                ).astype(np.int32)
            )
        )

    return apply_batch_udf(rank_lists, "array<int>", "embedding")


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means, initialized from the first rows. Centroids of empty clusters are dropped."""
    centroids = sample[:num_lists].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _top_k_indices(sample, centroids, 1)[:, 0], sample)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_rows(sums[is_nonzero])
    return centroids[np.unique(_top_k_indices(sample, centroids, 1))]


def _estimate_nprobe(
    queries: np.ndarray, sample: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    """Estimate how many lists the validation queries must probe to reach ``recall`` on the sample."""
    if not len(queries):
        return len(centroids)
    neighbour_lists = _top_k_indices(sample, centroids, 1)[:, 0][
        _top_k_indices(queries, sample, _VALIDATION_NEIGHBOURS)
    ]
    probe_ranks = np.argsort(_top_k_indices(queries, centroids, len(centroids)))
    return (
        int(
            np.quantile(
                np.take_along_axis(probe_ranks, neighbour_lists, axis=1),
                recall,
                method="higher",
            )
        )
        + 1
    )


def build_index(
    vectors: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    target_recall: float = TARGET_RECALL,
    seed: int = 0,
) -> VectorIndex:
    """Build an index from the ``vec_id`` and ``embedding`` columns. Other columns are ignored.

    Centroids are fitted on at most ``sample_size`` rows, sampled by hash. Some of these are held out to
    estimate how many lists must be probed to reach ``target_recall``.

    A row is dropped if its ID is null, or its vector is null, all zeros, contains a null or non-finite value, or
    does not have the most common length. Rows are deduplicated by ID, keeping the lexicographically smallest vector.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("dimensions"))
        .count()
    )
    dimensions, count = dimension_counts.orderBy(
        desc("count"), "dimensions"
    ).first() or (1, 0)
    rows = _deduplicate_by_id(vectors, dimensions)

    sampled_embeddings = (
        rows.orderBy(xxhash64("vec_id", lit(seed)))
        .limit(sample_size)
        .toArrow()["embedding"]
    )
    sample = (
        normalize_rows(_to_matrix(sampled_embeddings)) if count else np.ones((1, 1))
    )
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    validation_queries, sample = np.split(
        sample, [min(_VALIDATION_QUERIES, len(sample) // 4)]
    )
    centroids = _fit_centroids(sample, min(math.isqrt(count) // 2 + 1, MAX_LISTS))

    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    )[0]
    indexed_rows = materialize(rows.withColumn("list", _nearest_lists(centroids, 1)[0]))
    nprobe = _estimate_nprobe(validation_queries, sample, centroids, target_recall)
    return VectorIndex(
        indexed_rows,
        centroids,
        nprobe,
        DimensionScan(rotation, BLOCK_WIDTH, CONFIDENCE),
    )


def _block_counts(df: DataFrame, block_size: int, output_col: str) -> DataFrame:
    return df.groupBy("list").agg(ceil(F.count("*") / block_size).alias(output_col))


def _scan_lists(
    rows: DataFrame, probes: DataFrame, scan: DimensionScan, k: int
) -> DataFrame:
    """Scan every (row block, query block) pair of each list for nearest neighbours."""
    counts = _block_counts(rows, ROWS_PER_BLOCK, "row_blocks"), _block_counts(
        probes, QUERIES_PER_BLOCK, "query_blocks"
    )
    # Safe to broadcast: one row per list, so at most MAX_LISTS rows.
    layout = broadcast(counts[0].join(counts[1], "list"))

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        bucketed = df.join(layout, "list").withColumn(
            block_col, pmod(xxhash64("vec_id"), f"{block_col}s")
        )
        replicated = bucketed.withColumn(
            other_block_col, explode(sequence(lit(0), col(f"{other_block_col}s") - 1))
        )
        # Both sides derive from the layout, so re-alias the columns to avoid ambiguous references in the cogroup.
        return replicated.toDF(*replicated.columns).groupBy(
            "list", "row_block", "query_block"
        )

    def scan_tile(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(row_block) and len(query_block):
            row_block = row_block.sort_by("vec_id")
            queries = (
                query_block["vec_id"].to_numpy(),
                _to_matrix(query_block["embedding"]),
                query_block["floor"].to_numpy(),
            )
            matches = scan.nearest(
                *queries,
                row_block["vec_id"].to_numpy(),
                _to_matrix(row_block["embedding"]),
                k,
            )
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    cogrouped = group_by_tile(rows, "row_block", "query_block").cogroup(
        group_by_tile(probes, "query_block", "row_block")
    )
    return cogrouped.applyInArrow(scan_tile, _MATCH_SCHEMA)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for each query's approximate top k.

    Queries use the same schema and validation rules as the indexed rows. A query never matches its own ID.
    The score is the double-precision cosine similarity of the original vectors, and ties go to the smaller ID.
    """
    # Duplicate vectors tie, so keep only their k smallest IDs, plus one in case the query itself is among them.
    duplicate_rank = row_number().over(
        Window.partitionBy("list", "embedding").orderBy("vec_id")
    )
    rows = materialize(
        index.rows.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    # No list is empty, so probing k + 1 lists yields at least k matches.
    probe_lists = _nearest_lists(index.centroids, max(index.probes, k + 1))
    valid_queries = materialize(
        _deduplicate_by_id(queries, index.centroids.shape[1]).withColumn(
            "lists", probe_lists
        )
    )

    initial_probes = valid_queries.select(
        "vec_id", "embedding", lit(-1.0).alias("floor"), col("lists")[0].alias("list")
    )
    initial_matches = materialize(
        _rank_top_k(_scan_lists(rows, initial_probes, index.scan, k), k)
    )
    lower_bounds = (
        initial_matches.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    queries_with_bounds = valid_queries.join(lower_bounds, "vec_id", "left").fillna(
        {"floor": -1.0}
    )
    remaining_probes = queries_with_bounds.withColumn(
        "list", explode(F.slice("lists", 2, MAX_LISTS))
    ).drop("lists")
    return _rank_top_k(
        initial_matches.drop("rank").union(
            _scan_lists(rows, remaining_probes, index.scan, k)
        ),
        k,
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int) -> float:
    """Return the recall@k of ``search``, measured against an exhaustive scan of all lists without pruning."""
    exhaustive_index = replace(
        index,
        probes=len(index.centroids),
        scan=replace(index.scan, confidence=math.inf),
    )
    retrieved = search(index, queries, k).select(
        "query_id", "vec_id", lit(1.0).alias("found")
    )
    ground_truth = search(exhaustive_index, queries, k).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(
        coalesce(avg(coalesce("found", lit(0.0))), lit(1.0))
    ).first()[0]
