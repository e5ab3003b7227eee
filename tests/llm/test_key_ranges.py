import random

import pytest
from pyspark.sql.functions import col

from skyledger.llm.key_ranges import KeyRanges
from tests.support import assert_same_rows, create_df


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_neighbours_match_global_sort(spark, count):
    rng = random.Random(count)
    sorted_rows = sorted(
        (rng.choice([-(2**62), 0, 2**62]) + rng.randrange(500), tiebreaker)
        for tiebreaker in range(count)
    )
    df = create_df(spark, rng.sample(sorted_rows, count), "key long, tie int")
    key = col("key")
    tiebreaker = col("tie")
    result_df = KeyRanges.of(df, key).with_neighbours(df, key, tiebreaker, tiebreaker)
    tiebreakers = [tiebreaker for _, tiebreaker in sorted_rows]
    assert_same_rows(
        result_df.select("previous", "tie", "following"),
        zip(
            tiebreakers[-1:] + tiebreakers,
            tiebreakers,
            tiebreakers[1:] + tiebreakers[:1],
        ),
    )
    assert result_df.select("range", "position").distinct().count() == count
