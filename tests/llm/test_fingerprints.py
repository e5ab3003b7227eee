import math
import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import lit, xxhash64

from skyledger.llm.fingerprints import (
    NUM_SAMPLES,
    as_hex,
    fingerprint,
    estimate_jaccard,
    sample_terms,
    word_counts,
)
from tests.llm.support import (
    create_docs_df,
    create_edge_case_docs_df,
    make_edge_case_rows,
    generate_random_text,
)
from tests.support import assert_same_rows, get_executed_plan, create_df, collect_rows


def compute_match_rate(left, right) -> float:
    return fmean(a == b for a, b in zip(left, right, strict=True))


def test_sample_collision_rate_matches_generalised_jaccard(spark):
    rng, num_trials = random.Random(1), 60
    base = [rng.lognormvariate(0, 2) for _ in range(30)]
    variants = {
        "base": base,
        "doubled": [2 * weight for weight in base],
        "jittered": [weight * rng.uniform(0.3, 3) for weight in base],
        "flat": [1.0] * 20 + [0.0] * 10,
    }
    rows = [
        (name, trial, f"{trial} {term}", weight)
        for name, weights in variants.items()
        for trial in range(num_trials)
        for term, weight in enumerate(weights)
    ]
    terms_df = create_df(
        spark, rows, "name string, trial int, term string, weight double"
    )
    signatures = {
        row[:2]: row[2]
        for row in collect_rows(
            sample_terms(terms_df, ["name", "trial"], terms_df.term, terms_df.weight)
        )
    }
    for name, weights in variants.items():
        rate = fmean(
            compute_match_rate(signatures["base", trial], signatures[name, trial])
            for trial in range(num_trials)
        )
        assert rate == pytest.approx(
            sum(map(min, base, weights)) / sum(map(max, base, weights)), abs=0.025
        )


def test_ignores_invalid_terms_and_weights(spark):
    rows = [(1, "a", 2.0), (2, "a", 2.0), (2, "a", 1.0), (2, None, 5.0)]
    rows += [(2, "b", weight) for weight in (None, 0.0, -1.0, math.nan, math.inf)]
    terms_df = create_df(spark, rows, "id int, term string, weight double")
    (_, clean_signature), (_, noisy_signature) = collect_rows(
        sample_terms(terms_df, ["id"], terms_df.term, terms_df.weight)
    )
    assert clean_signature == noisy_signature


def test_word_counts_cover_full_text(spark):
    texts = ["b A\ta  b\nb", None, generate_random_text(0, 20_000)]
    expected = [
        (n, *count)
        for n, text in enumerate(texts)
        for count in Counter((text or "").lower().split()).items()
    ]
    hashed_df = create_df(
        spark, expected, "doc_id long, word string, n int"
    ).withColumn("word", xxhash64("word"))
    counts_df = word_counts(create_docs_df(spark, texts), ["doc_id"]).drop("_variety")
    assert_same_rows(counts_df, [*collect_rows(hashed_df), (1, None, None)])


def test_handles_edge_case_documents(spark):
    result_df = fingerprint(create_edge_case_docs_df(spark))
    signatures = dict(collect_rows(result_df))
    assert signatures.keys() == {
        doc_id for doc_id, _ in make_edge_case_rows()
    } and result_df.count() == len(signatures)
    assert (
        signatures[0] == signatures[1] == signatures[2]
        and len(set(map(tuple, signatures.values()))) == len(signatures) - 2
    )
    assert "Python" not in get_executed_plan(result_df)
    assert fingerprint(create_docs_df(spark, [])).isEmpty()


def test_similarity_reflects_word_overlap_regardless_of_position(spark):
    text = generate_random_text(1, 3000)
    signatures_df = fingerprint(
        create_docs_df(
            spark,
            [
                text,
                text.upper(),
                f"{text} {generate_random_text(2, 3000)}",
                generate_random_text(3, 3000),
            ],
        )
    )
    base_signature = lit(dict(collect_rows(signatures_df))[0])
    comparisons = sorted(
        collect_rows(
            signatures_df.select(
                "doc_id",
                estimate_jaccard(signatures_df.signature, base_signature),
                as_hex(signatures_df.signature),
            )
        )
    )
    assert [row[1] for row in comparisons] == pytest.approx([1, 1, 0.5, 0], abs=0.18)
    assert (
        comparisons[0][2] == comparisons[1][2]
        and len(bytes.fromhex(comparisons[0][2])) == 4 * NUM_SAMPLES
    )
