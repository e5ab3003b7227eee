from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from skyledger.llm.sharding import (
    assign_shards,
    find_shard_moves,
    shard_of,
    write_shards,
)
from tests.llm.support import (
    create_docs_df,
    create_edge_case_docs_df,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture
def records(spark):
    return spark.range(20_000).toDF("doc_id")


def assert_contiguous_slots(assigned_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(assigned_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_match_weights_regardless_of_partitioning(records):
    assigned_df = assign_shards(records, [1, 0, 3, 6])
    sizes = Counter(shard for _, shard, _ in collect_rows(assigned_df))
    assert [sizes[shard] for shard in range(4)] == pytest.approx(
        [2000, 0, 6000, 12_000], rel=0.06
    )
    assert_contiguous_slots(assigned_df)
    assert_same_rows(assign_shards(records.repartition(3), [1, 0, 3, 6]), assigned_df)
    assert "Python" not in get_executed_plan(assigned_df)


def test_resharding_moves_records_only_to_added_or_from_removed_shards(records):
    scale_out_moves, scale_in_moves = (
        collect_rows(find_shard_moves(records, [1] * 9, new_weights))
        for new_weights in ([1] * 10, [1, 0] + [1] * 7)
    )
    assert {target for *_, target in scale_out_moves} == {9} and len(
        scale_out_moves
    ) == pytest.approx(2000, rel=0.08)
    assert {source for _, source, _ in scale_in_moves} == {1} and len(
        {target for *_, target in scale_in_moves}
    ) == 8


def test_assigns_slot_to_every_edge_case_record(spark):
    assigned_df = assign_shards(create_edge_case_docs_df(spark), [1, 1])
    assert_same_rows(assigned_df.select("doc_id", "text"), make_edge_case_rows())
    assert_contiguous_slots(assigned_df)
    assert assigned_df.filter("doc_id = 100").select("shard").distinct().count() == 1
    assert assigned_df.first()["record"] == "other"
    assert assign_shards(create_docs_df(spark, []), [1]).isEmpty()


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_of(lit(1), weights)


def test_written_shards_are_in_slot_order(records, tmp_path):
    write_shards(assign_shards(records, [1, 1]), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(slots) > 9000 and slots == list(range(len(slots)))
