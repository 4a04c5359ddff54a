"""Work folders for tables a job writes while it runs.

Jobs write intermediate and output tables under the shared folder named by
the session's `spark.checkpoint.dir`, which every executor can reach. Each
call gets a fresh, uniquely named subfolder, so concurrent or repeated runs
never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints; fails when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint root for one run of job `name`."""
    return f"{checkpoint_root(spark)}/retailmine/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a new work folder and read from there.

    Like a checkpoint, this cuts the lineage and fixes the rows; but the files are columnar and
    compressed, and their size tells Spark how to join them.
    """
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
