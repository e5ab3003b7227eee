"""Exact substring deduplication using a bucketed suffix array.

1. Each suffix is bucketed by one q-gram within its first ``min_bytes`` bytes. Consecutive suffixes usually
   select the same q-gram, so they are shuffled as one *segment* of text, initially only as hashes.
2. A bucket with a single segment contains no repeat and is dropped. Identical segments are counted and
   their bytes are fetched once, so additional copies add no cost.
3. Tasks sort the suffixes of whole buckets by bucket-pointer refinement, to a depth of ``min_bytes``.
4. A bucket with too many distinct segments for one task is processed recursively with longer q-grams.
   Recursion ends when the q-gram spans the whole window, because each bucket then has only one segment.

Word-level passages follow the same steps, using only suffixes that start at a word.
Their windows vary in byte length, so step 3 compares them by hash.
"""

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    get,
    inline,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from skyledger.llm import suffixes
from skyledger.llm.tasks import flat_map, apply_row_udf, to_utf8_bytes
from skyledger.operators.joins import lookup_join, bloom_prefilter, sparse_lookup_join
from skyledger.runtime import materialize

MIN_BYTES = 400
SEGMENTS_PER_BUCKET = 1024
BYTES_PER_SORT = 1 << 17

# Initially, q-grams may start anywhere in this fraction of a window. Each recursion level narrows the range.
_INITIAL_QGRAM_FRACTION = 0.64
_INITIAL_WORD_QGRAM_FRACTION = 0.8
_NARROWING_FACTOR = 16

# Whitespace characters recognised by ``str.split``; U+3000 is the highest.
_SPACES = [
    character.encode() for character in map(chr, range(0x3001)) if character.isspace()
]
_MULTIBYTE_SPACE_PATTERN = re.compile(
    b"|".join(space for space in _SPACES if len(space) > 1)
)
_IS_WORD_BYTE = bytes(bytes([byte]) not in _SPACES for byte in range(256))


class _WindowUnit(NamedTuple):
    """Segmentation and repeat detection functions for one unit of window length (bytes or words)."""

    segments: Callable[[bytes, int, int], Iterator[tuple[int, int, int, bool]]]
    repeated_runs: Callable[
        [list[bytes], np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]
    ]


def _byte_segments(
    body: bytes, length: int, choices: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield each segment's bucket, start and end byte offsets, and whether it may contain a duplicate window."""
    qgram_length = length - choices + 1
    for bucket, start, end in suffixes.segments(body, length, choices):
        # Identical windows in a segment overlap, so the substring common to all its windows must occur again.
        overlap_start = end - length
        yield bucket, start, end, body.find(
            body[overlap_start : overlap_start + qgram_length], overlap_start + 1, end
        ) >= 0


def _word_segments(
    body: bytes, length: int, choices: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Like ``_byte_segments``, but for windows of ``length`` words. Q-grams use a one-byte checksum per word."""
    starts, ends = _word_boundaries(body)
    prefix_sums = np.frombuffer(bytes(1) + body, np.uint8).cumsum(dtype=np.uint8)
    for bucket, start_word, end_word, periodic in _byte_segments(
        (prefix_sums[ends] - prefix_sums[starts]).tobytes(), length, choices
    ):
        start = starts.item(start_word)
        end = ends.item(end_word - 1)
        # Checksums can collide, so the last recursion level buckets windows by a hash of their bytes.
        yield (
            bucket if choices > 1 else xxh3_64_intdigest(body[start:end]) >> 1
        ), start, end, periodic


def _find_repeated_word_runs(
    texts: list[bytes], copies: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and start and end byte offsets of each run of repeated ``length``-word windows."""
    text_indices = []
    window_starts = []
    window_ends = []
    window_hashes = []
    for text_idx, text in enumerate(texts):
        starts, ends = _word_boundaries(text)
        ends = ends[length - 1 :].tolist()
        starts = starts[: len(ends)].tolist()
        text_indices += [text_idx] * len(starts)
        window_starts += starts
        window_ends += ends
        window_hashes += [
            xxh3_128_digest(text[start:end]) for start, end in zip(starts, ends)
        ]
    text_indices, window_starts, window_ends = map(
        np.array, (text_indices, window_starts, window_ends)
    )
    buckets = (
        pa.array(window_hashes, pa.binary()).dictionary_encode().indices.to_numpy()
    )
    first, last = suffixes.repeated_windows(buckets, text_indices, copies)
    return text_indices[first], window_starts[first], window_ends[last]


_BYTE_UNIT = _WindowUnit(_byte_segments, suffixes.repeated_runs)
_WORD_UNIT = _WindowUnit(_word_segments, _find_repeated_word_runs)


def _find_candidate_segments(
    texts: DataFrame, length: int, choices: int, unit: _WindowUnit
) -> DataFrame:
    """Return the source (``owner``), offsets, ``bucket`` and content ``key`` of segments that may contain a repeat."""

    def segment_text(source_key: bytes, body: bytes, copies: int) -> Iterator[tuple]:
        for bucket, start, end, periodic in unit.segments(body, length, choices):
            yield source_key, start, end, bucket, xxh3_128_digest(
                body[start:end]
            ), copies, periodic

    schema = "owner binary, start int, end int, bucket long, key binary, copies long, periodic boolean"
    occurrences = materialize(
        flat_map(texts.select("key", "body", "copies"), segment_text, schema)
    )
    bucket_sizes = occurrences.groupBy("bucket").agg(
        F.sum(col("copies") + col("periodic").cast("int")).alias("size")
    )
    shared_buckets = bucket_sizes.filter("size > 1").select("bucket")
    return lookup_join(
        bloom_prefilter(occurrences.drop("periodic"), shared_buckets, ["bucket"]),
        shared_buckets,
        ["bucket"],
        "left_semi",
    )


def _deduplicate_segments(
    texts: DataFrame, occurrences: DataFrame, bucket_limit: int
) -> DataFrame:
    """Return distinct segments: ``key``, ``body``, ``size``, ``copies``, ``bucket`` and a skew flag (``crowded``)."""
    first_occurrence = F.min(struct("owner", "start", "end"))
    distinct_segments = occurrences.groupBy("bucket", "key").agg(
        F.sum("copies").alias("copies"), first_occurrence.alias("at")
    )
    skewed_buckets = (
        occurrences.groupBy("bucket")
        .agg((count_distinct("key") > bucket_limit).alias("crowded"))
        .filter("crowded")
    )
    segment_ref = struct(
        "at.start",
        "at.end",
        "key",
        "copies",
        "bucket",
        col("crowded").isNotNull().alias("crowded"),
    )
    refs_by_source = (
        lookup_join(distinct_segments, skewed_buckets, ["bucket"])
        .groupBy("at.owner")
        .agg(collect_list(segment_ref).alias("wanted"))
    )
    source_texts = bloom_prefilter(
        texts.select(col("key").alias("owner"), "body"), occurrences, ["owner"]
    ).dropDuplicates(["owner"])
    # Join each text to all its segment references in one row, so it is copied once rather than once per segment.
    joined = source_texts.join(refs_by_source, "owner").select("body", inline("wanted"))
    size = col("end") - col("start")
    segment = substring("body", col("start") + 1, size)
    return joined.select(
        segment.alias("body"), size.alias("size"), "key", "copies", "bucket", "crowded"
    )


def _sort_buckets(
    segments: DataFrame, length: int, num_groups: int, unit: _WindowUnit
) -> DataFrame:
    def sort_suffixes(rows: pa.Table) -> pa.Table:
        row_indices, starts, ends = unit.repeated_runs(
            rows["body"].to_pylist(), rows["copies"].to_numpy(), length
        )
        return pa.table(
            {"key": rows["key"].take(row_indices), "first": starts, "stop": ends}
        )

    partitioned = segments.select(
        "key", "body", "copies", pmod(xxhash64("bucket"), lit(num_groups)).alias("sort")
    )
    return partitioned.groupBy("sort").applyInArrow(
        sort_suffixes, "key binary, first long, stop long"
    )


def _find_repeated_runs(
    texts: DataFrame,
    length: int,
    choices: int,
    bucket_limit: int,
    unit: _WindowUnit = _BYTE_UNIT,
) -> DataFrame:
    """Find runs of repeated windows (``key``, ``first``, ``stop``) in ``texts`` (``key``, ``body``, ``copies``)."""
    occurrences = materialize(_find_candidate_segments(texts, length, choices, unit))
    segments = materialize(_deduplicate_segments(texts, occurrences, bucket_limit))
    total_bytes, has_skew = segments.agg(F.sum("size"), bool_or("crowded")).first()
    runs = _sort_buckets(
        segments.filter("not crowded"),
        length,
        math.ceil((total_bytes or 1) / BYTES_PER_SORT),
        unit,
    )
    if has_skew:
        next_choices = math.ceil(choices / _NARROWING_FACTOR)
        runs = runs.union(
            _find_repeated_runs(
                segments.filter("crowded"), length, next_choices, bucket_limit, unit
            )
        )
    source_offsets = (
        (col("start") + col(name)).alias(name) for name in ("first", "stop")
    )
    return lookup_join(occurrences, runs, ["key"], "inner").select(
        col("owner").alias("key"), *source_offsets
    )


def _merged(runs: Column) -> Column:
    """Merge adjacent or overlapping sorted runs. Runs are never nested, as all windows have the same length."""
    start_runs = F.filter(
        runs, lambda run, i: (i == 0) | (get(runs, i - 1)["stop"] < run["first"])
    )
    end_runs = F.filter(
        runs,
        lambda run, i: (i == F.size(runs) - 1)
        | (get(runs, i + 1)["first"] > run["stop"]),
    )
    return zip_with(
        start_runs,
        end_runs,
        lambda a, b: struct(a["first"].alias("start"), b["stop"].alias("end")),
    )


def _word_boundaries(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each whitespace-delimited word."""
    normalized = (
        body
        if body.isascii()
        else _MULTIBYTE_SPACE_PATTERN.sub(lambda match: b" " * len(match[0]), body)
    )
    in_word = np.frombuffer((b" " + normalized + b" ").translate(_IS_WORD_BYTE), bool)
    (boundaries,) = (in_word[1:] != in_word[:-1]).nonzero()
    return boundaries[::2], boundaries[1::2]


def _find_word_dense_ranges(
    body: bytes, min_words: int, length: int
) -> Iterator[tuple[int, int]]:
    """Yield disjoint byte ranges covering every passage with at least ``min_words`` words in under ``length`` bytes."""
    starts, ends = _word_boundaries(body)
    # The shortest such passages span from the last byte of one word to the first byte of another.
    passage_ends = starts[min_words - 1 :] + 1
    passage_starts = ends[: len(passage_ends)] - 1
    is_dense = passage_ends - passage_starts < length
    if is_dense.any():
        range_starts = np.maximum(passage_ends[is_dense] - length, 0)
        range_ends = np.minimum(passage_starts[is_dense] + length, len(body))
        is_boundary = np.r_[True, range_starts[1:] > range_ends[:-1], True]
        yield from zip(
            range_starts[is_boundary[:-1]].tolist(),
            range_ends[is_boundary[1:]].tolist(),
        )


def _find_word_dense_runs(
    texts: DataFrame, min_words: int, length: int, bucket_limit: int
) -> DataFrame:
    """Return ``key``, ``first`` and ``stop`` of repeats that contain ``min_words`` words in under ``length`` bytes.

    This requires windows as short as ``min_words`` one-letter words, so only word-dense ranges are searched.
    """
    window = 2 * min_words - 1

    def extract_excerpts(
        source_key: bytes, body: bytes, copies: int
    ) -> Iterator[tuple]:
        for start, end in _find_word_dense_ranges(body, min_words, length):
            yield source_key, start, xxh3_128_digest(body[start:end]), body[
                start:end
            ], copies

    def filter_by_word_count(
        source_key: bytes, offset: int, body: bytes, starts: list[int], ends: list[int]
    ) -> Iterator[tuple]:
        for start, end in zip(starts, ends):
            stop = end + window - 1
            if len(_word_boundaries(body[start:stop])[0]) >= min_words:
                yield source_key, offset + start, offset + stop

    excerpts = materialize(
        flat_map(
            texts,
            extract_excerpts,
            "owner binary, base int, key binary, body binary, copies long",
        )
    )
    runs = _find_repeated_runs(
        excerpts, window, math.ceil(window * _INITIAL_QGRAM_FRACTION), bucket_limit
    )
    # Merge runs by window start offsets, so the word counts of two merely adjacent repeats are not combined.
    start_range = struct("first", (col("stop") - window + 1).alias("stop"))
    runs_by_key = runs.groupBy("key").agg(
        sort_array(collect_set(start_range)).alias("runs")
    )
    matched = lookup_join(
        excerpts,
        runs_by_key.select("key", _merged(col("runs")).alias("spans")),
        ["key"],
        "inner",
    )
    spans = matched.select("owner", "base", "body", "spans.start", "spans.end")
    return flat_map(spans, filter_by_word_count, "key binary, first long, stop long")


def _remove_nested_runs(runs: Column) -> Column:
    """Return sorted runs that cover the same bytes without nesting."""
    return arrays_zip(
        runs["first"].alias("first"), sort_array(runs["stop"]).alias("stop")
    )


def _merge_runs(runs: DataFrame, output_col: str, nested: bool = False) -> DataFrame:
    """Merge the runs of each ``key`` into maximal ranges. Set ``nested`` if one run may contain another."""
    sorted_runs = sort_array(collect_set(struct("first", "stop")))
    runs_by_key = runs.groupBy("key").agg(
        (_remove_nested_runs(sorted_runs) if nested else sorted_runs).alias("runs")
    )
    return materialize(
        runs_by_key.select("key", _merged(col("runs")).alias(output_col))
    )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_limit: int = SEGMENTS_PER_BUCKET,
    min_words: int | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Add a ``repeats`` column with the maximal repeated byte ranges (``start``, ``end``) of each row's ``text``.

    A byte is repeated if it lies in a ``min_bytes`` window that also occurs elsewhere in any document, including
    overlapping occurrences in the same one. All occurrences are reported, including the first. Null, empty and
    shorter texts have no repeats. Only ``text`` is read, so a duplicate row repeats its whole text. An existing
    ``repeats`` column is replaced. ``bucket_limit`` caps the segments per bucket that a task processes, and does
    not affect the result.

    With ``min_words``, shorter repeats also count if they have that many whitespace-delimited words. A range
    qualifies when all of its windows of ``2 * min_words - 1`` bytes are repeated.

    With ``passage_words``, ``repeats`` is unaffected and a ``passages`` column is added or replaced. It holds the
    maximal ranges covered by that many consecutive whole words that also occur elsewhere, byte for byte.
    """
    if min_bytes < 1 or bucket_limit < 1:
        raise ValueError(
            "The length of a repeat and the bucket limit must be positive."
        )
    if any(
        num_words is not None and num_words < 2
        for num_words in (min_words, passage_words)
    ):
        raise ValueError("A repeat that is measured in words needs at least two.")
    key = unhex(sha2(to_utf8_bytes(), 256).substr(1, 32)).alias("key")
    texts = docs.select(key, to_utf8_bytes().alias("body"), lit(1).alias("copies"))
    runs = _find_repeated_runs(
        texts, min_bytes, math.ceil(min_bytes * _INITIAL_QGRAM_FRACTION), bucket_limit
    )
    if min_words is not None:
        runs = runs.union(
            _find_word_dense_runs(texts, min_words, min_bytes, bucket_limit)
        )
    spans = _merge_runs(runs, "repeats", nested=min_words is not None)
    if passage_words is not None:
        runs = _find_repeated_runs(
            texts,
            passage_words,
            math.ceil(passage_words * _INITIAL_WORD_QGRAM_FRACTION),
            bucket_limit,
            _WORD_UNIT,
        )
        spans = spans.join(_merge_runs(runs, "passages"), "key", "full")
    output_cols = spans.drop("key").columns
    rows = sparse_lookup_join(
        docs.drop(*output_cols).select(struct("*").alias("row"), key), spans, ["key"]
    )
    return rows.select(
        "row.*", *(coalesce(name, array()).alias(name) for name in output_cols)
    )


def _slices_outside_spans(
    body: bytes, starts: list[int], ends: list[int]
) -> Iterator[bytes]:
    return (body[end:start] for end, start in zip([0, *ends], [*starts, len(body)]))


def remaining_bytes() -> Column:
    """Concatenate the bytes of ``text`` outside its ``repeats``. Use on the output of ``find_repeats``."""
    return apply_row_udf(
        lambda *args: b"".join(_slices_outside_spans(*args)),
        "binary",
        to_utf8_bytes(),
        "repeats.start",
        "repeats.end",
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove all repeated ranges from ``text``, and drop rows whose entire text is repeated.

    A character split by a range boundary is also removed. Rows without repeats, and all other columns, are unchanged.
    """

    def decode_remaining_text(*args) -> str:
        return "".join(
            part.decode(errors="ignore") for part in _slices_outside_spans(*args)
        )

    wrapped = docs.select(
        struct("*").withField("text", lit("")).alias("document"), "text"
    )
    with_repeats = find_repeats(wrapped, min_bytes, min_words=min_words)
    cleaned = with_repeats.withColumn(
        "rest",
        apply_row_udf(
            decode_remaining_text,
            "string",
            to_utf8_bytes(),
            "repeats.start",
            "repeats.end",
        ),
    )
    has_no_repeats = F.size("repeats") == 0
    document = col("document").withField(
        "text", when(has_no_repeats, col("text")).otherwise(col("rest"))
    )
    return (
        cleaned.filter(has_no_repeats | (col("rest") != ""))
        .select(document.alias("document"))
        .select("document.*")
    )
