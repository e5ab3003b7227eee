"""Near-duplicate detection using ProbMinHash LSH banding and exact verification.

Identical texts map to one *node*, identified by their 64-bit hash. Nodes that collide in a band share a
*bucket*, whose minimum node is its *leader*. Buckets with the same leader form a *candidate group*. A node's
shingles are shuffled once per group rather than once per pair, and only edges that merge two duplicate
classes are emitted.

A group too large for one task is hash-partitioned into blocks, which connects a true set of duplicates in
linear time. Members outside the group's largest class are then compared with all others, one block pair at
a time, so no candidate is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from skyledger.llm import probminhash
from skyledger.llm.tasks import apply_row_udf, to_utf8_bytes
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join, bloom_prefilter, sparse_lookup_join
from skyledger.runtime import materialize

_TOLERANCE = 1e-9
_BOUND_TOLERANCE = 1e-3


@dataclass(frozen=True)
class MatchConfig:
    """Similarity settings and block size limits for near-duplicate matching.

    With the default bands, the false negative rate is 1 in 20,000 at the threshold and 1 in 5 billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    texts_per_block: int = 400
    bytes_per_block: int = 8 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 1 <= self.bands <= 64:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and there must be 1 to 64 bands."
            )

    def buckets(self, text: bytes) -> np.ndarray:
        weighted_set = probminhash.build_weighted_set(
            probminhash.shingles(text, self.shingle_words)
        )
        return probminhash.band_keys(weighted_set, self.bands, self.rows_per_band)

    def bag(self, text: bytes) -> probminhash.WeightedSet:
        """Return the weighted shingles for verification. 32-bit hashes are enough to compare two candidates."""
        return probminhash.build_weighted_set(
            probminhash.shingles(text, self.shingle_words).astype(np.int32)
        )


def _node_id() -> Column:
    return xxhash64(to_utf8_bytes()).alias("node")


def _bucket_memberships(sketches: DataFrame) -> DataFrame:
    """Return ``node``, ``leader``, a bitmask of their matching ``bands``, and the node's ``load`` on a block."""
    entries = sketches.select(
        "node", "load", posexplode("buckets").alias("band", "bucket")
    )
    node_ranges = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_buckets = materialize(
        node_ranges.filter(col("leader") != col("last")).drop("last")
    )
    with_leader = lookup_join(
        bloom_prefilter(entries, shared_buckets, ["bucket"]),
        shared_buckets,
        ["bucket"],
        "inner",
    )
    return with_leader.groupBy("node", "leader", "load").agg(
        expr("bit_or(shiftleft(1L, band))").alias("bands")
    )


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its ``shingles``, ``weights`` and group memberships (``places``)."""
    members = materialize(_bucket_memberships(sketches))
    block_counts = members.groupBy("leader").agg(
        ceil(F.sum("load") / config.bytes_per_block).alias("blocks")
    )
    membership = struct("leader", "bands", "load", "blocks")
    memberships = (
        lookup_join(members, block_counts, ["leader"])
        .groupBy("node")
        .agg(collect_list(membership).alias("places"))
    )
    texts = bloom_prefilter(
        docs.select(_node_id(), "text"), members, ["node"]
    ).dropDuplicates(["node"])
    weighted_set = apply_row_udf(
        config.bag, "shingles array<int>, weights array<float>", to_utf8_bytes()
    )
    return (
        texts.join(memberships, "node")
        .select("node", "places", weighted_set.alias("bag"))
        .select("node", "places", "bag.*")
    )


def _find_verified_edges(
    members: DataFrame, group_cols: list[str], threshold: float
) -> DataFrame:
    """Return a spanning forest over the ``label`` values connected by verified matches within each group."""

    def build_spanning_forest(rows: pa.Table) -> pa.Table:
        labels = rows["label"].to_numpy().copy()
        bands = rows["bands"].to_numpy()
        weighted_sets = [
            (a.values.to_numpy(), b.values.to_numpy())
            for a, b in zip(rows["shingles"], rows["weights"])
        ]
        passes_bound = (
            probminhash.similarity_bounds(weighted_sets) >= threshold - _BOUND_TOLERANCE
        )
        candidate_mask = np.triu(passes_bound & (bands[:, None] & bands != 0), 1)
        for i in np.flatnonzero(candidate_mask.any(axis=1)):
            for j in np.flatnonzero(candidate_mask[i] & (labels != labels[i])):
                low, high = sorted((labels[i], labels[j]))
                if (
                    low != high
                    and probminhash.probability_jaccard(
                        weighted_sets[i], weighted_sets[j]
                    )
                    >= threshold - _TOLERANCE
                ):
                    labels[labels == high] = low
        return pa.table({"high": rows["label"], "low": labels}).filter(
            rows["label"].to_numpy() != labels
        )

    projected = members.select(*group_cols, "label", "bands", "shingles", "weights")
    return projected.groupBy(*group_cols).applyInArrow(
        build_spanning_forest, "high long, low long"
    )


def _find_edges_within_blocks(candidates: DataFrame, threshold: float) -> DataFrame:
    """Find edges within each block. Multi-block groups are partitioned twice so blocks overlap and classes merge."""
    members = candidates.select(
        col("node").alias("label"), "shingles", "weights", inline("places")
    )
    replicated = members.withColumn(
        "deal", explode(sequence(lit(1), least("blocks", lit(2))))
    )
    blocks = replicated.withColumn(
        "block", pmod(xxhash64("label", "leader", "deal"), "blocks")
    )
    return _find_verified_edges(blocks, ["leader", "deal", "block"], threshold)


def _find_isolated_nodes(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return nodes with too much weight on unshared shingles to match any other candidate.

    These are the many texts that skew a bucket only because they quote the same passage.
    """
    total_weight = aggregate("weights", lit(0.0), lambda acc, weight: acc + weight)
    totals = candidates.select("node", total_weight.alias("total"))
    exploded = candidates.select("node", inline(arrays_zip("shingles", "weights")))
    shingle_stats = exploded.groupBy("shingles").agg(
        F.min("node").alias("node"),
        F.max("node").alias("last"),
        F.max("weights").alias("weight"),
    )
    unshared_weights = (
        shingle_stats.filter(col("node") == col("last"))
        .groupBy("node")
        .agg(F.sum("weight").alias("own"))
    )
    return (
        unshared_weights.join(totals, "node")
        .filter(col("own") / col("total") > 1 - threshold + 2 * _TOLERANCE)
        .select("node")
    )


def _find_edges_across_blocks(
    skewed_candidates: DataFrame, classes: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find edges that the within-block pass may have missed. Pairs within a group's largest class are skipped."""
    matchable = skewed_candidates.select("node", "places").join(
        _find_isolated_nodes(skewed_candidates, config.threshold), "node", "left_anti"
    )
    labelled = matchable.join(classes, "node", "left").withColumn(
        "label", coalesce("component", "node")
    )
    members = materialize(
        labelled.select("node", "label", inline("places"))
        .filter("blocks > 1")
        .drop("blocks")
    )

    class_loads = members.groupBy("leader", "label").agg(F.sum("load").alias("load"))
    layouts = class_loads.groupBy("leader").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        ceil(F.max("load") / config.bytes_per_block).alias("main_blocks"),
        ceil((F.sum("load") - F.max("load")) / config.bytes_per_block).alias(
            "open_blocks"
        ),
    )
    in_largest_class = col("label") == col("main")
    node_hash = xxhash64("node")
    num_other_blocks = col("open_blocks")
    block = when(
        in_largest_class, num_other_blocks + pmod(node_hash, "main_blocks")
    ).otherwise(pmod(node_hash, num_other_blocks))
    num_paired_blocks = when(in_largest_class, num_other_blocks).otherwise(
        num_other_blocks + col("main_blocks")
    )
    assignment = struct(
        "leader", "bands", "label", block.alias("block"), num_paired_blocks.alias("met")
    )
    unresolved = lookup_join(
        members, layouts.filter(num_other_blocks > 0), ["leader"], "inner"
    )
    assignments = unresolved.groupBy("node").agg(
        collect_list(assignment).alias("seats")
    )

    assigned = skewed_candidates.join(assignments, "node").select(
        "shingles", "weights", inline("seats")
    )
    replicated = assigned.withColumn("other", explode(sequence(lit(0), col("met") - 1)))
    block_pairs = replicated.withColumns(
        {"first": least("block", "other"), "second": greatest("block", "other")}
    )
    return _find_verified_edges(
        block_pairs, ["leader", "first", "second"], config.threshold
    )


def _assign_duplicate_classes(docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``node``, ``class_size`` and ``keeper`` (the canonical ``doc_id`` and ``node``)."""
    min_load = config.bytes_per_block // config.texts_per_block
    load = least(
        greatest(octet_length("text"), lit(min_load)), lit(config.bytes_per_block)
    )
    buckets = apply_row_udf(config.buckets, "array<long>", to_utf8_bytes())
    sketches = materialize(
        docs.select("doc_id", _node_id(), load.alias("load"), buckets.alias("buckets"))
    )

    candidates = materialize(_find_candidates(docs, sketches, config))
    classes = connected_components(
        _find_edges_within_blocks(candidates, config.threshold)
    )
    skewed_candidates = candidates.filter(array_max("places.blocks") > 1)
    if not skewed_candidates.isEmpty():
        classes = connected_components(
            classes.union(_find_edges_across_blocks(skewed_candidates, classes, config))
        )

    rows = lookup_join(sketches.select("doc_id", "node"), classes, ["node"])
    rows = rows.withColumn("component", coalesce("component", "node"))
    canonical_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "node"))
    canonical_docs = rows.groupBy("component").agg(
        canonical_doc.alias("keeper"), count("*").alias("class_size")
    )
    return lookup_join(rows, canonical_docs, ["component"])


def near_duplicate_classes(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum id in its duplicate class) and ``class_size``.

    Two texts match if the probability Jaccard similarity of their weighted shingles reaches the threshold,
    and a class is a connected component of matches. Case and whitespace are ignored. A text shorter than a
    shingle matches only the same words, and null, empty and blank texts form one class. Matching uses only
    ``text``: repeated rows count as duplicates, and a class whose ids are all null has a null id. Other
    columns are ignored.
    """
    return _assign_duplicate_classes(docs, config).select(
        "doc_id", col("keeper.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep the unmodified row with the lowest ``doc_id`` (nulls last) in each class, breaking ties by row hash."""
    duplicates = _assign_duplicate_classes(docs, config).filter("class_size > 1")
    canonical_docs = materialize(duplicates.select("node", "keeper").distinct())
    rows = sparse_lookup_join(
        docs.select(struct("*").alias("row"), _node_id()), canonical_docs, ["node"]
    )
    is_canonical = (col("node") == col("keeper.node")) & col("row.doc_id").eqNullSafe(
        col("keeper.doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = (
        rows.filter(is_canonical).withColumn("copy", row_number).filter("copy = 1")
    )
    return (
        rows.filter(col("keeper").isNull())
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
