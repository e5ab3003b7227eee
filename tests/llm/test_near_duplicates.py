import random
from itertools import combinations

import numpy as np
import pytest

from skyledger.llm import probminhash
from skyledger.llm.hashing import mix
from skyledger.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests import brute_force
from tests.llm.support import (
    create_docs_df,
    create_edge_case_docs_df,
    make_edge_case_rows,
    generate_random_text,
)
from tests.support import assert_same_rows, collect_rows


def generate_weighted_sets(seed: int, count: int, universe: int = 40):
    rng = np.random.default_rng(seed)
    dense = rng.lognormal(0, 1, (count, universe)) * (
        rng.random((count, universe)) < 0.8
    )
    elements = np.sort(
        mix(np.arange(universe, dtype=np.uint64) + np.uint64(seed * universe))
    )
    return dense, [(elements[weights > 0], weights[weights > 0]) for weights in dense]


def brute_force_probability_jaccard(p, q) -> float:
    return sum(1 / np.maximum(p / p[i], q / q[i]).sum() for i in np.flatnonzero(p * q))


def test_probability_jaccard_matches_brute_force_and_respects_upper_bound(monkeypatch):
    monkeypatch.setattr(probminhash, "ELEMENTS_PER_PRODUCT", 7)
    dense, weighted_sets = generate_weighted_sets(0, 12)
    bounds = probminhash.similarity_bounds(weighted_sets)
    for i, j in combinations(range(12), 2):
        exact = probminhash.probability_jaccard(weighted_sets[i], weighted_sets[j])
        assert (
            exact == pytest.approx(brute_force_probability_jaccard(dense[i], dense[j]))
            and exact <= bounds[i, j]
        )


@pytest.mark.parametrize("universe", [8, 40, 1500])
def test_signatures_estimate_probability_jaccard(universe):
    errors = []
    for seed in range(60):
        _, weighted_sets = generate_weighted_sets(seed, 2, universe)
        left, right = (
            probminhash.signature(weighted_set, 125) for weighted_set in weighted_sets
        )
        errors.append(
            (left == right).mean() - probminhash.probability_jaccard(*weighted_sets)
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(texts_per_block=6)],
    ids=["whole", "in blocks"],
)
def test_clusters_match_all_pairs_comparison(spark, matching):
    rng = random.Random(5)
    variants = [generate_random_text("family", 150)]
    edit_chain = [generate_random_text("chain", 200)]
    for _ in range(70):
        variants.append(
            apply_random_edits(rng.choice(variants[:8]), rng.randrange(6), rng)
        )
    for _ in range(10):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, rng))
    shared_prefix_texts = [
        f"{generate_random_text('passage', 80)} {generate_random_text(n, rng.randrange(4, 40))}"
        for n in range(50)
    ]
    texts = [
        *variants,
        *edit_chain,
        *shared_prefix_texts,
        *(generate_random_text(-n, 60) for n in range(100, 120)),
    ]
    rng.shuffle(texts)

    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    pairs = combinations(enumerate(shingles), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if len(left & right) / len(left | right) >= 0.8
    ]
    components = brute_force.find_components([*edges, *zip(range(len(texts)))])
    expected = [
        (doc_id, min(component), len(component))
        for component in components
        for doc_id in component
    ]
    assert_same_rows(
        near_duplicate_classes(create_docs_df(spark, texts), matching), expected
    )


def test_matches_pair_at_threshold_but_not_below(spark):
    first, second = (generate_random_text(seed, 104).split() for seed in "ab")
    texts = [
        " ".join(first),
        "\n".join(first[:84]).upper(),
        " ".join(second),
        " ".join(second[:83]),
    ]
    assert [
        row[1]
        for row in sorted(
            collect_rows(near_duplicate_classes(create_docs_df(spark, texts)))
        )
    ] == [0, 0, 2, 3]


def test_handles_edge_case_documents(spark):
    blank_cluster = [(n, 0, 3) for n in range(3)]
    singletons = [(n, n, 1) for n in (*range(3, 8), 100, None)]
    assert_same_rows(
        near_duplicate_classes(create_edge_case_docs_df(spark)),
        [*blank_cluster, *singletons, (100, 100, 2), (100, 100, 2)],
    )
    deduplicated_df = drop_near_duplicates(create_edge_case_docs_df(spark))
    assert deduplicated_df.columns == create_edge_case_docs_df(spark).columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [row for row in set(make_edge_case_rows()) if row[0] not in (1, 2)],
    )
    assert drop_near_duplicates(create_docs_df(spark, [])).isEmpty()
