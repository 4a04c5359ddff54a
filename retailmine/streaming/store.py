"""Batch-keyed tables that make `foreachBatch` sinks idempotent.

A store is a folder of `batch=<id>` subfolders. Append-style stores keep
the rows first seen in each batch; state stores keep a full version of a
keyed table after each batch. Only committed folders (with `_SUCCESS`)
count, and reads for batch `id` only look at folders of earlier batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to `path` finished (its _SUCCESS marker exists)."""
    marker, fs = _fs(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(marker))


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batch folders under `root` whose write completed."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            done = status.getPath().suffix("/_SUCCESS")
            if fs.exists(done):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write the batch's rows to its own folder (replacing a partial earlier try) and read them back."""
    path = batch_path(root, batch_id)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_before(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """Union of the committed batch folders with an id below `batch_id`."""
    ids = [i for i in committed_batches(spark, root) if i < batch_id]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_path(root, i) for i in ids])


def latest_before(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """The newest committed state version written by a batch before `batch_id` (empty if none)."""
    ids = [i for i in committed_batches(spark, root) if i < batch_id]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, ids[-1]))


def latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest committed version in a state store (empty if none)."""
    return latest_before(spark, root, 1 << 62, schema)


def new_keys(spark: SparkSession, root: str, batch_id: int, keys: DataFrame) -> DataFrame:
    """Keys of this batch never seen in an earlier batch; recorded under the batch's id."""
    seen = read_before(spark, root, batch_id, keys.schema)
    fresh = keys.distinct().join(seen, list(keys.columns), "left_anti")
    return write_batch(fresh, root, batch_id)


def merge_state(
    spark: SparkSession,
    root: str,
    batch_id: int,
    delta: DataFrame,
    keys: Sequence[str],
    merge: Sequence[Column],
) -> DataFrame:
    """New state version: the previous version and this batch's delta, re-aggregated by key."""
    previous = latest_before(spark, root, batch_id, delta.schema)
    merged = previous.unionByName(delta).groupBy(*keys).agg(*merge)
    return write_batch(merged, root, batch_id)
