"""The reproducible shuffle of rows into shards; all rows are made up for the tests."""

import numpy as np
import pytest

from wattline.llm import sharding

SCHEMA = "doc_id long, text string, shard string, _order0 string"


@pytest.mark.parametrize("total", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permutation_can_be_taken_back(total):
    numbers = np.arange(total)
    there = sharding.permuted(numbers, total, seed=5)
    assert sorted(there) == list(range(total))
    assert list(sharding.permuted(there, total, seed=5, back=True)) == list(range(total))


def test_seed_makes_another_shuffle_and_few_rows_stay_in_place():
    numbers = np.arange(10_000)
    one, two = sharding.permuted(numbers, 10_000, 1), sharding.permuted(numbers, 10_000, 2)
    assert (one == two).sum() < 20 and (one == numbers).sum() < 20
    assert abs(np.corrcoef(one, numbers)[0, 1]) < 0.05


def test_shards_are_even_gapless_and_the_same_however_rows_are_spread(spark):
    """Most rows have no id and the same text; the others repeat."""
    rows = [(None, "same", "x", "y")] * 60 + [(i // 2, f"text {i // 2}", "x", "y") for i in range(41)]
    frame = spark.createDataFrame(rows, SCHEMA)
    order = ["doc_id", "text"]
    deals = []
    for parts in (1, 7):
        found = sharding.deal(frame.repartition(parts), 6, order, seed=3).collect()
        assert len(found) == len(rows)
        slots = [sorted(r.slot for r in found if r.shard == s) for s in range(6)]
        assert all(s == list(range(len(s))) for s in slots)
        assert {len(s) for s in slots} <= {16, 17}
        assert all(sharding.row_at(r.shard, r.slot, len(rows), 6, seed=3) == r.row_number for r in found)
        deals.append(sorted((r.shard, r.slot, r.doc_id or -1, r.text) for r in found))
    assert deals[0] == deals[1]


def test_stored_shards_are_in_order_of_slots(spark, tmp_path):
    frame = spark.createDataFrame([(i, f"t{i}", None, None) for i in range(50)], SCHEMA)
    dealt = sharding.deal(frame, 4, ["doc_id"])
    sharding.write(dealt, f"{tmp_path}/shards")
    for shard in range(4):
        read = spark.read.parquet(f"{tmp_path}/shards/shard={shard}").collect()
        assert sorted(r.slot for r in read) == list(range(len(read)))


def test_fewer_rows_than_shards_and_none(spark):
    frame = spark.createDataFrame([(1, None, None, None), (2, "", None, None)], SCHEMA)
    assert sorted(r.slot for r in sharding.deal(frame, 5, ["doc_id"]).collect()) == [0, 0]
    assert sharding.deal(frame.limit(0), 5, ["doc_id"]).collect() == []
