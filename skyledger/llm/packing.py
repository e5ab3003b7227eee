"""Hierarchical multi-length packing of documents into training sequences.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each chunk is routed to the smallest context window
that fits it. Tiers are packed from the longest window down, and gaps are filled from the shorter tiers.
Sequences with the same window and similar attention cost are then batched into training steps to avoid stragglers.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.llm.tasks import flat_map_batches, to_utf8_bytes
from skyledger.llm.word_tokens import ID_TYPE, WordTokenizer
from skyledger.runtime import materialize

WINDOWS = (512, 1024, 2048)
EOS_TOKEN_ID = 1
SEQUENCES_PER_STEP = 8
# Chunks are hash-partitioned into pools of about this size, and each pool is packed independently.
PIECES_PER_POOL = 2048

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "window", "step_id")
_POOL_SHIFT = 32


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    max_length: int = WINDOWS[-1],
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split it into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the chunk's ``ids`` as little-endian unsigned
    32-bit integers. A null or empty text yields only the EOS token. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    bytes_per_token = ID_TYPE.itemsize

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"])
        ):
            ids = encoded + eos_bytes
            num_tokens = len(ids) // bytes_per_token
            for start in range(0, num_tokens, max_length):
                yield doc_id, start, min(
                    max_length, num_tokens - start
                ), num_tokens, ids[
                    start * bytes_per_token : (start + max_length) * bytes_per_token
                ]

    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    return flat_map_batches(
        texts,
        chunk_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


class _LengthBuckets:
    """Chunks not yet assigned to a sequence, bucketed by length."""

    def __init__(self, lengths: list[int], max_length: int):
        self.lengths = lengths
        self.stock = np.zeros(max_length + 1, np.int64)
        self.pieces = [[] for _ in range(max_length + 1)]

    def put(self, chunk_indices: Iterable[int]) -> None:
        for chunk_idx in chunk_indices:
            self.stock[self.lengths[chunk_idx]] += 1
            self.pieces[self.lengths[chunk_idx]].append(chunk_idx)

    def longest_within(self, capacity: int) -> int:
        available_lengths = np.flatnonzero(self.stock[: capacity + 1])
        return int(available_lengths[-1]) if len(available_lengths) else 0

    def _best_for(self, capacity: int) -> int:
        """Return a length that fills ``capacity`` alone or with one more chunk, else the longest that fits, else 0."""
        if self.stock[capacity]:
            return capacity
        pair_lengths = np.flatnonzero(
            self.stock[: capacity + 1] * self.stock[capacity::-1]
        )
        if len(pair_lengths) and (
            2 * pair_lengths[-1] != capacity or self.stock[pair_lengths[-1]] > 1
        ):
            return int(pair_lengths[-1])
        return self.longest_within(capacity)

    def fill(self, window: int) -> tuple[list[int], int]:
        """Pack one sequence, longest fitting chunk first. Return the chunk indices and the remaining capacity."""
        sequence = []
        remaining = window
        length = self.longest_within(window)
        while length:
            self.stock[length] -= 1
            sequence.append(self.pieces[length].pop())
            remaining -= length
            length = self._best_for(remaining)
        return sequence, remaining


def pack_tiers(
    lengths: list[int], windows: Sequence[int]
) -> dict[int, list[list[int]]]:
    """Return the packed sequences for each window, as lists of indices into ``lengths``.

    ``windows`` must be ascending. A shorter window is used only if it is filled exactly. Otherwise its chunks
    are promoted to the longest window, which is therefore the only one with padding.
    """
    max_window = windows[-1]
    buckets = _LengthBuckets(lengths, max_window)
    buckets.put(range(len(lengths)))
    tiers = {window: [] for window in windows}
    promoted = []
    for shorter_window, window in reversed(list(zip([0, *windows], windows))):
        while buckets.longest_within(window) > shorter_window:
            sequence, remaining = buckets.fill(window)
            if remaining and window < max_window:
                promoted += sequence
            else:
                tiers[window].append(sequence)
    buckets.put(promoted)
    while buckets.longest_within(max_window):
        tiers[max_window].append(buckets.fill(max_window)[0])
    return tiers


def _compute_placements(
    lengths: list[int], windows: Sequence[int], step_size: int, first_id: int
) -> np.ndarray:
    """Compute the placement of each chunk in a pool. A step's id is the id of its first sequence."""
    placement = np.empty((len(_PLACEMENT_COLUMNS), len(lengths)), np.int64)
    sequence_id = first_id
    for window, sequences in pack_tiers(lengths, windows).items():
        by_attention_cost = sorted(
            sequences,
            key=lambda sequence: -sum(
                lengths[chunk_idx] ** 2 for chunk_idx in sequence
            ),
        )
        for rank, sequence in enumerate(by_attention_cost):
            offset = 0
            for chunk_idx in sequence:
                placement[:, chunk_idx] = (
                    sequence_id,
                    offset,
                    window,
                    sequence_id - rank % step_size,
                )
                offset += lengths[chunk_idx]
            sequence_id += 1
    return placement


def pack_sequences(
    chunks: DataFrame,
    windows: Sequence[int] = WINDOWS,
    step_size: int = SEQUENCES_PER_STEP,
    pool_size: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each chunk a ``sequence_id``, an ``offset`` in that sequence, and its ``window`` and ``step_id``.

    Existing columns with those names are replaced. Only ``length`` is required, between 1 and the longest window.
    Other columns are passed through, so drop the token ids first if only the packing plan is needed. Sequence and
    step ids are unique but not consecutive. Duplicate chunks are each placed, and ties are broken by row hash,
    so the result does not depend on the partitioning.
    """
    windows = sorted(set(windows))
    materialized = materialize(chunks.drop(*_PLACEMENT_COLUMNS))
    total_count, valid_count = materialized.agg(
        count("*"), count_if(col("length").between(1, windows[-1]))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces do not have a length from 1 to {windows[-1]}."
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("draw", "ascending"), ("length", "ascending")])
        placement = _compute_placements(
            pool["length"].to_pylist(),
            windows,
            step_size,
            pool["pool"][0].as_py() << _POOL_SHIFT,
        )
        return pa.table([pool["piece"], *placement], ["piece", *_PLACEMENT_COLUMNS])

    hashed = materialized.select(
        struct("*").alias("piece"),
        "length",
        xxhash64(to_json(struct("*"))).alias("draw"),
    )
    pools = hashed.withColumn(
        "pool", pmod("draw", lit(max(1, math.ceil(total_count / pool_size))))
    ).groupBy("pool")
    schema = StructType(
        [
            hashed.schema["piece"],
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return pools.applyInArrow(pack_pool, schema).select("piece.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame, pad_id: int = 0) -> DataFrame:
    """Concatenate packed chunks into one row per sequence. The chunks must still have their token ids.

    Returns ``sequence_id``, ``step_id``, ``window``, the ordered ``doc_ids`` and ``lengths`` of the chunks
    (for the attention mask), and ``ids`` padded to the window length.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id", "step_id", "window").agg(
        sorted_chunks.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    window_bytes = (col("window") * ID_TYPE.itemsize).cast("int")
    padding = np.array([pad_id], ID_TYPE).tobytes()
    return sequences.select(
        "sequence_id",
        "step_id",
        "window",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        rpad(concatenated_ids, window_bytes, lit(padding)).alias("ids"),
    )
