"""Skew-tolerant equi-joins, and a fixed-size Bloom filter that avoids shuffling unmatched rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of 64-bit words in the Bloom filter, which keeps its broadcast under 64 MB.
FILTER_WORDS = 1 << 20
# Offsets of the three 6-bit fields in a key's hash that select which bits to set.
_BLOOM_BIT_OFFSETS = (40, 46, 52)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key, using null-safe equality.

    Adaptive query execution can split a hot key only if both sides come directly from a shuffle. Unlike
    plain equality, the null-safe comparison forces that shuffle on a freshly aggregated ``lookup_df``.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def _split_by_bloom_filter(
    df: DataFrame, probes: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``probes`` and definite non-matches using a blocked Bloom filter."""
    digest = col("_digest")
    word_index = digest.bitwiseAND(FILTER_WORDS - 1)
    bit_positions = (
        shiftrightunsigned(digest, offset).bitwiseAND(63).cast("int")
        for offset in _BLOOM_BIT_OFFSETS
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )

    hashed_probes, hashed_rows = (
        side.withColumn("_digest", xxhash64(*columns)) for side in (probes, df)
    )
    bloom_filter = hashed_probes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = hashed_rows.join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    temp_columns = ("_digest", "_word", "_bits")
    return joined.filter(might_match).drop(*temp_columns), joined.filter(
        ~might_match
    ).drop(*temp_columns)


def bloom_prefilter(
    df: DataFrame, probes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep every row that matches ``probes`` on ``columns``, plus possible false positives, without shuffling ``df``.

    The false positive rate is about 0.1% with one million probes and 5% with ten million.
    """
    return _split_by_bloom_filter(df, probes, columns)[0]


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` on wide rows with few matches. Reads both sides twice to avoid shuffling unmatched rows."""
    candidates, unmatched = _split_by_bloom_filter(df, lookup_df, keys)
    return lookup_join(candidates, lookup_df, keys).unionByName(
        unmatched, allowMissingColumns=True
    )
