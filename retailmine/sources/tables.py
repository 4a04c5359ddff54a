"""Loading the shop's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<tables_dir>/<name>.parquet`.

    Parquet keeps the scan columnar: Catalyst prunes unused columns and pushes
    filters into the reader, and the scan is split by file and row group.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
