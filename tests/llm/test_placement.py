from collections import Counter

import numpy as np
import pytest

from retailmine.llm import placement


def test_slots_are_shared_evenly_and_mostly_stay_when_a_shard_goes():
    shards = [f"s{i}" for i in range(20)]
    before, after = placement.fill_slots(shards, 10_007), placement.fill_slots(shards[:-1], 10_007)
    sizes = Counter(before.tolist())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    stayed = np.mean(before[before != 19] == after[before != 19])
    assert stayed > 0.8


def test_placement_covers_every_row(spark, odd_documents):
    placed = placement.place_documents(odd_documents, ["a", "b", "c"])
    assert placed.count() == odd_documents.count()
    assert placed.where("shard is null").count() == 0
    assert placed.groupBy("doc_id").agg({"shard": "collect_set"}).where("size(`collect_set(shard)`) > 1").count() == 0


def test_written_shards_hold_the_rows(spark, tmp_path, odd_documents):
    placement.write_shards(placement.place_documents(odd_documents, ["a", "b"]), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == odd_documents.count()


def test_bad_tables_are_refused():
    for shards, slots in ((["a"], 10), ([], 7), (["a", "a"], 7)):
        with pytest.raises(ValueError):
            placement.fill_slots(shards, slots)
