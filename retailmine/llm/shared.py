"""Small helpers that the corpus operators share."""

from __future__ import annotations

import shutil
import tempfile
import zlib
from collections.abc import Callable
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

_built: WeakKeyDictionary = WeakKeyDictionary()
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once for each application, as it may not be installed there."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


#: Texts in one batch between Spark and Python, if the session keeps Spark's default of 10,000, which suits short rows.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Readies a session for work on texts: ships this package and makes the batches that tasks hold in memory smaller."""
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def built(shared: Any, make: Callable[[Any], T]) -> T:
    """`make` applied to a broadcast value, once in each worker process."""
    if shared not in _built:
        _built[shared] = make(shared.value)
    return _built[shared]


#: Bits of a key filter; half a megabyte, whatever the number of keys.
FILTER_BITS = 2**22


def key_filter(keys: DataFrame) -> Broadcast:
    """A filter of fixed size over the one column of `keys`, for `may_hold`.

    It holds every key, and others by chance, more of them the more keys there are. So it only
    keeps rows out of a shuffle; a join must follow.
    """
    return bit_table(keys.select((F.crc32(F.col(keys.columns[0]).cast("string")) % FILTER_BITS).alias("b")))


def bit_table(places: DataFrame) -> Broadcast:
    """A table of `FILTER_BITS` bits that are set at the places in the one column `b`."""
    marked = places.groupBy(F.expr("b div 64").alias("at"))
    words = np.zeros(FILTER_BITS // 64, "int64")
    for at, word in marked.agg(F.expr("bit_or(shiftleft(1L, cast(b % 64 as int)))")).collect():
        words[at] = word
    return places.sparkSession.sparkContext.broadcast(words)


def bits_of(table: Broadcast) -> np.ndarray:
    """The bits of a `bit_table`, one in each element."""
    return built(table, lambda words: np.unpackbits(words.view("uint8"), bitorder="little"))


def may_hold(bits: Broadcast, key: str) -> bool:
    """Whether a key, as text, may be in the filter."""
    return bool(bits_of(bits)[zlib.crc32(key.encode()) % FILTER_BITS])


def passes(bits: Broadcast, key: Column) -> Column:
    """Whether a column's value may be in the filter."""

    @F.arrow_udf("boolean")
    def test(keys: pa.Array) -> pa.Array:
        return pa.array([k is not None and may_hold(bits, k) for k in keys.to_pylist()], pa.bool_())

    return test(key.cast("string"))


#: Places of a frequency sketch; a megabyte, whatever the number of keys.
SKETCH_PLACES = 2**20


def frequency_sketch(counts: DataFrame, largest: bool = False) -> Broadcast:
    """A table of fixed size with the magnitude of each key's count, for `magnitude_of`.

    `counts` has a key and a count. Of the keys that share a place the smallest magnitude is kept, or the largest.
    """
    key, n = (F.col(c) for c in counts.columns)
    magnitude = (F.floor(F.log2(n)) + 1).cast("long")
    places = counts.groupBy((F.crc32(key.cast("string")) % SKETCH_PLACES).alias("place")).agg((F.max if largest else F.min)(magnitude).alias("m"))
    words = np.zeros(SKETCH_PLACES // 8, "int64")
    packed = places.groupBy(F.expr("place div 8").alias("at")).agg(F.expr("bit_or(shiftleft(m, cast(8 * (place % 8) as int)))"))
    for at, word in packed.collect():
        words[at] = word
    return counts.sparkSession.sparkContext.broadcast(words)


def magnitude_of(sketch: Broadcast, key: str) -> int:
    """The bits in the key's count, or in that of another in its place; 0 for keys that were not counted."""
    return int(built(sketch, lambda words: words.view("uint8"))[zlib.crc32(key.encode()) % SKETCH_PLACES])


def sampled_texts(docs: DataFrame, text: str, group: str, most_rows: int) -> DataFrame:
    """About `most_rows` different texts of each group, chosen by a hash; all of a group that has fewer.

    Copies count once, so a text that is everywhere neither fills the sample nor keeps others out.
    """
    marked = docs.withColumn("_mark", F.xxhash64(text))
    sizes = marked.groupBy(group).agg(F.count_distinct("_mark").alias("n")).where(F.col(group).isNotNull()).collect()
    if not sizes:
        return docs.limit(0)
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row[group], min(1.0, most_rows / row["n"]))])
    chosen = marked.where(F.pmod("_mark", F.lit(1_000_003)) < share[F.col(group)] * 1_000_003)
    return chosen.dropDuplicates([group, "_mark"]).drop("_mark")
