"""Places documents on shards by a lookup table that the shards fill in turn.

Each shard has its own order of preference over all slots of a table of prime size.
The shards take turns, each claiming the first slot of its order that is still
free, until the table is full. So shards hold nearly equal numbers of slots, and
when a shard is added or removed most slots keep their owner. A document's key is
hashed to a slot, whose owner stores it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, over 100 times the number of shards keeps their sizes within a percent.
SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """Position in `shards` of the owner of each slot. `slots` must be prime and no fewer than the shards."""
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, at least one and no more than the slots")
    offsets = [xxhash.xxh3_64_intdigest(s, seed=1) % slots for s in shards]
    skips = [xxhash.xxh3_64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    owner = np.full(slots, -1, dtype="int32")
    free, turn = slots, 0
    while free:
        shard = turn % len(shards)
        while owner[slot := offsets[shard]] >= 0:
            offsets[shard] = (slot + skips[shard]) % slots
        owner[slot] = shard
        free, turn = free - 1, turn + 1
    return owner


def place_documents(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Adds `slot` and `shard`, replacing columns of these names.

    Equal keys, nulls included, go to the same shard. The table has `slots` rows
    whatever the input, so it is broadcast and each document costs one lookup.
    """
    owner = fill_slots(shards, slots)
    spark = docs.sparkSession
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(owner.tolist())], "slot int, shard string")
    hashed = docs.drop("shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int"))
    return hashed.join(F.broadcast(table), "slot").select(*[c for c in hashed.columns if c != "slot"], "slot", "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Writes placed documents as Parquet, one folder for each shard, replacing earlier contents.

    Rows are dealt by slot, so a large shard is written by many tasks.
    """
    placed.repartition("shard", F.col("slot") % 16).write.mode("overwrite").partitionBy("shard").parquet(path)
