"""Groups near-duplicate documents by similarity sketches, banding and exact verification.

A document is the set of its runs of five words. Its sketch has a fixed number of
coordinates, filled in rounds: a round hashes every element to a coordinate and a value,
and a coordinate keeps the smallest value of the first round that reached it. If some are
still empty after as many rounds as there are coordinates, one more round for each
coordinate fills it for certain. Two sketches agree in a coordinate with a probability
equal to the sets' similarity, with the concentration of independent hashing, though
most documents need only a few rounds.

Bands of coordinates that agree make candidates. These are not expanded into pairs:
each text of a band is tied to the band's smallest one, and the connected ties form
families. Every family is compared completely and exactly, in tiles of bounded
size, as a matrix product over the runs that its texts share.
"""

from __future__ import annotations

from itertools import count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmine.llm.chunks import text_values
from retailmine.llm.components import connected_components

#: Bands and coordinates in each, by the lowest percentage they serve: 36 of 7 miss one in a million
#: pairs with a similarity of 0.85, and 42 of 6 miss three in a million with 0.8.
BANDS = {85: (36, 7), 80: (42, 6)}
COORDINATES = 252
RUN = 5

#: Runs in a tile of texts compared at once; each text counts for 256 more, so a tile has 1,024 at most.
TILE_RUNS, TEXT_COST = 2**18, 256

_GOLDEN, _M1, _M2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit hash of each element."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def word_runs(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words; all words are one run if they are fewer."""
    words = (text or "").encode().lower().split()  # of bytes, both know only ASCII
    if len(words) <= RUN:
        runs = [b" ".join(words)] if words else []
    else:
        runs = map(b" ".join, zip(*(islice(words, i, None) for i in range(RUN))))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, runs), "uint64"))


def sketch(elements: np.ndarray) -> np.ndarray:
    """The filled coordinates of a set that isn't empty: round and value packed in 64 bits."""
    t = np.uint64(COORDINATES)
    filled = np.full(COORDINATES, np.iinfo("uint64").max)
    at_once = max(1, 2048 // len(elements))
    for first in count(0, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * COORDINATES), dtype="uint64")[:, None]
        hashed = mixed(elements + (rounds + np.uint64(1)) * _GOLDEN)
        place = np.where(rounds < t, hashed % t, rounds % t)
        np.minimum.at(filled, place.ravel().astype("intp"), (rounds << np.uint64(53) | hashed >> np.uint64(11)).ravel())
        if filled.max() < np.iinfo("uint64").max:
            return filled


def band_keys(filled: np.ndarray, percent: int) -> np.ndarray:
    """One 64-bit key for each band of a sketch, for pairs that are similar by `percent` or more."""
    bands, rows = next(shape for least, shape in BANDS.items() if percent >= least)
    keys = np.arange(bands, dtype="uint64")
    for column in filled.reshape(bands, rows).T:
        keys = mixed(keys * _GOLDEN + column)
    return keys.view("int64")


def with_sketches(docs: DataFrame, percent: int, text: str = "text") -> DataFrame:
    """Adds `n_shingles`, `set_id` (a digest of the set of runs) and `bands`; the last two are null without words."""

    @F.arrow_udf("struct<n_shingles:long,set_id:binary,bands:array<long>>")
    def describe(texts: pa.Array) -> pa.Array:
        sizes, digests, bands = [], [], []
        for runs in map(word_runs, text_values(texts)):
            sizes.append(len(runs))
            digests.append(xxhash.xxh3_128_digest(runs.tobytes()) if len(runs) else None)
            bands.append(band_keys(sketch(runs), percent) if len(runs) else None)
        columns = pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(columns, ["n_shingles", "set_id", "bands"])

    made = ("n_shingles", "set_id", "bands")
    found = docs.withColumn("_sketch", describe(F.col(text)))
    return found.withColumns({c: F.col("_sketch")[c] for c in made}).drop("_sketch")


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether 100 * intersection >= percent * union, for each set on the left and each on the right."""
    values, where, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    keep = times[where] > 1
    column, owner = shared[where[keep]], owner[keep]
    common = np.zeros((len(left), len(right)), "float32")
    for first in range(0, int(shared[-1]) + 1 if len(shared) else 0, 4096):
        part = (column >= first) & (column < first + 4096)
        block = np.zeros((len(left) + len(right), 4096), "float32")
        block[owner[part], column[part] - first] = 1
        common += block[: len(left)] @ block[len(left) :].T
    sizes = np.add.outer([float(len(s)) for s in left], [float(len(s)) for s in right])
    return 100 * common.astype("float64") >= percent * (sizes - common)


def joined_texts(ids: list, other_ids: list, links: np.ndarray) -> list[tuple]:
    """Ties each text to the first of those it is linked with, directly or through others."""
    own, other = np.arange(len(ids)), np.arange(len(other_ids)) + len(ids)
    if ids is other_ids:
        other = own
    far = len(ids) + len(other_ids)
    while True:
        new_other = np.minimum(other, np.where(links, own[:, None], far).min(0, initial=far))
        new_own = np.minimum(own, np.where(links, new_other, far).min(1, initial=far))
        if (new_own == own).all() and (new_other == other).all():
            break
        own, other = new_own, new_other
    names = [*ids, *other_ids]
    ties = {(name, names[first]) for name, first in zip(names, [*own, *other]) if name != names[first]}
    return sorted(ties)


def verified_links(docs: DataFrame, families: DataFrame, percent: int, id_type: str) -> DataFrame:
    """Ties `a`, `b` that connect exactly the texts of each family that are linked, directly or not.

    `docs` has id and text, `families` id, component and n_shingles.
    """
    tiles = families.groupBy("component").agg(F.ceil(F.sum(F.col("n_shingles") + TEXT_COST) / TILE_RUNS).cast("int").alias("tiles"))
    placed = families.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    meets = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "id", "component", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    )

    def compare(table: pa.Table) -> pa.Table:
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        tile = np.array(table["tile"].to_pylist())
        ids, sets = table["id"].to_pylist(), [word_runs(t) for t in table["text"].to_pylist()]

        def pick(values: list, t: int) -> list:
            return [values[i] for i in np.flatnonzero(tile == t)]

        left = pick(ids, low)
        right = left if low == high else pick(ids, high)
        ties = joined_texts(left, right, linked(pick(sets, low), pick(sets, high), percent)) if left and right else []
        kind = table.schema.field("id").type
        return pa.table({"a": pa.array([a for a, _ in ties], kind), "b": pa.array([b for _, b in ties], kind)})

    return docs.join(meets, "id").groupBy("component", "low", "high").applyInArrow(compare, f"a {id_type}, b {id_type}")


def group_near_duplicates(docs: DataFrame, folder: str, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds `n_shingles`, `component_id` and `kept` to the ids of `docs`, one row for each row.

    Documents are linked if 100 * intersection >= `percent` * union of their sets of runs,
    for a `percent` of at least 80. `component_id` is the smallest key that links lead
    to, and `kept` marks the document with that key. Texts that are null or without
    words are linked with nothing. Rows with a null key stay, with a null component.
    `folder` must be new and reachable by every executor; tables are written there.
    """
    if percent < min(BANDS):
        raise ValueError(f"the bands find pairs from {min(BANDS)} percent on")
    spark = docs.sparkSession
    named = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    with_sketches(named, percent).drop("text").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    known = sketches.where("id is not null and set_id is not null")
    copies = known.groupBy("set_id").agg(F.min("id").alias("first"), F.max("n_shingles").alias("n"))
    first = known.join(copies.select("set_id", F.col("first").alias("id")), ["set_id", "id"], "left_semi")
    members = first.select("id", F.explode("bands").alias("band"))
    bands = members.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    ties = members.join(bands, "band").where("id != leader").select("id", "leader")
    families = connected_components(ties, f"{folder}/families").withColumnRenamed("node", "id")
    sized = families.join(first.select("id", "n_shingles").distinct(), "id")
    links = verified_links(named, sized, percent, named.schema["id"].dataType.simpleString())
    groups = connected_components(links, f"{folder}/groups").select(F.col("node").alias("first"), "component")
    found = sketches.select("id", "n_shingles", "set_id").join(copies.select("set_id", "first"), "set_id", "left").join(groups, "first", "left")
    component = F.coalesce("component", "first", "id")
    return found.select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
