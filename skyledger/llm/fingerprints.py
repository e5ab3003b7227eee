"""Document fingerprinting with consistent weighted sampling (weighted MinHash), using only Spark built-ins.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (ICDM 2010).
For term weights a and b, two signatures match in a given sample with probability
sum(min(a, b)) / sum(max(a, b)), which is their generalised Jaccard similarity.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    inline_outer,
    lit,
    log,
    lower,
    lpad,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

# This many aggregates, plus the grouping keys, still fit within whole-stage code generation.
NUM_SAMPLES = 64
# The minimum hash times the total weight is exponentially distributed, so it exceeds this once in 10^14 samples.
MAX_WEIGHTED_HASH = 32.0


def _uniform(seed: str, bit_offset: int, num_bits: int) -> str:
    """Build SQL that maps a bit range of a hash to a uniform value in the open interval (0, 1)."""
    return f"(((shiftrightunsigned({seed}, {bit_offset}) & {2**num_bits - 1}L) + 0.5D) * {2.0**-num_bits}D)"


def _weighted_hash(seed: str) -> Column:
    """Return a term's weighted hash for one sample, or null if it cannot be the minimum.

    The algorithm draws r and c from Gamma(2, 1) and a uniform b, quantizes the weight to the level
    t = floor(ln(weight) / r + b), and computes c / exp(r * (t - b + 1)). Here c = -ln(x * y), r = -ln(u * v) and
    b = -ln(v) / r, which is uniform and independent of r. The hash is then c * u * (u * v) ** t. It depends
    only on the term and level, so the minimum also identifies which pair was sampled.

    If weight * u < 1, then t <= 0 and the hash exceeds (1 - x * y) * u. This prunes most terms without a logarithm.
    """
    u = _uniform(seed, 32, 32)
    x = _uniform(seed, 16, 16)
    y = _uniform(seed, 0, 16)
    v = _uniform(f"xxhash64({seed})", 0, 52)
    is_candidate = f"_weight * {u} >= 1 OR (1 - {x} * {y}) * {u} <= _ceiling"
    level = f"floor(ln({v} / _weight) / ln({u} * {v}))"
    level_factor = (
        f"if(_weight * {u} < 1 AND {v} <= _weight, 1D, pow({u} * {v}, {level}))"
    )
    return expr(f"if({is_candidate}, -ln({x} * {y}) * {u} * {level_factor}, NULL)")


def sample_terms(
    terms: DataFrame,
    keys: Sequence[str],
    term: Column,
    weight: Column,
    num_samples: int = NUM_SAMPLES,
    min_total_weight: Column | float = 0.0,
) -> DataFrame:
    """Group weighted terms, one per row, by ``keys`` and compute a ``signature`` of ``num_samples`` integers.

    Null terms and terms with a null, NaN, infinite or non-positive weight are ignored. Duplicate terms use
    their maximum weight. All keys with no terms get the same signature. ``min_total_weight`` is a lower
    bound on the sum of a key's weights and is only a performance hint.
    """
    is_valid = term.isNotNull() & (weight > 0) & (weight < math.inf)
    weighted = terms.select(
        *keys,
        xxhash64(term).alias("_term"),
        when(is_valid, weight).alias("_weight"),
        coalesce(
            try_divide(lit(MAX_WEIGHTED_HASH), lit(min_total_weight)), lit(math.inf)
        ).alias("_ceiling"),
    )
    seeds = {f"_sample_{i}": expr(f"xxhash64(_term ^ {i})") for i in range(num_samples)}
    min_hashes = (
        weighted.withColumns(seeds)
        .groupBy(*keys)
        .agg(*(F.min(_weighted_hash(name)).alias(name) for name in seeds))
    )
    return min_hashes.select(*keys, array(*map(F.hash, seeds)).alias("signature"))


def word_counts(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, each lowercased word's hash (``_word``), its ``_count`` and the distinct count (``_variety``).

    Words are sorted and counted within each row to avoid a shuffle. Text with no words produces
    one row with a null word.
    """
    words, ends = col("_words"), col("_ends")
    hashes = transform(
        array_remove(split(lower("text"), r"\s"), ""), lambda word: xxhash64(word)
    )
    run_ends = transform(
        words, lambda word, i: when(word == get(words, i + 1), -1).otherwise(i)
    )

    def build_word_count(end: Column, run_index: Column) -> Column:
        count = end - coalesce(get(ends, run_index - 1), lit(-1))
        return struct(
            get(words, end).alias("_word"),
            count.alias("_count"),
            size(ends).alias("_variety"),
        )

    runs = docs.select(*keys, sort_array(hashes).alias("_words")).withColumn(
        "_ends", array_remove(run_ends, -1)
    )
    return runs.select(*keys, inline_outer(transform(ends, build_word_count)))


def fingerprint(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), num_samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return each document's ``keys`` and the ``signature`` of its full ``text``. Other columns are ignored.

    Terms are lowercased, whitespace-separated words weighted by 1 + ln(count). Null, empty and blank
    texts share one signature. Null keys are grouped like any other value. Rows with the same keys are
    merged using each word's maximum weight, so duplicate rows do not affect the result.
    """
    weight = when(col("_count") == 1, 1.0).otherwise(1 + log("_count"))
    return sample_terms(
        word_counts(docs, keys),
        keys,
        col("_word"),
        weight,
        num_samples,
        col("_variety"),
    )


def as_hex(signature: Column) -> Column:
    """Format a signature as a hex string with eight digits per sample."""
    return lower(
        array_join(
            transform(
                signature, lambda sample: lpad(F.hex(sample), 16, "0").substr(9, 8)
            ),
            "",
        )
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples, an unbiased estimate of generalised Jaccard similarity."""
    return size(array_remove(zip_with(left, right, lambda a, b: a == b), False)) / size(
        left
    )
