"""Running totals over an order that spans many partitions.

A window without keys would bring all rows to one task. Here the rows are dealt by ranges of the
order, so that each partition holds a stretch of it. Each is summed up by itself and starts from
the sum of those before, of which there is one figure for each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailmine.sources.workspace import checkpoint_root


def in_stretches(rows: DataFrame, *order: str) -> DataFrame:
    """The rows dealt by ranges of `order`, with the number of their stretch as `_stretch`; stored, so that it stays."""
    checkpoint_root(rows.sparkSession)
    return rows.repartitionByRange(*order).withColumn("_stretch", F.spark_partition_id()).checkpoint()


def running_total(rows: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Adds the sum of `value` over all rows up to this one in the order of `order`, whose values must differ."""
    placed = in_stretches(rows, order)
    every = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    before = placed.groupBy("_stretch").agg(F.sum(value).alias("_sum")).select("_stretch", F.coalesce(F.sum("_sum").over(every), F.lit(0)).alias("_before"))
    own = Window.partitionBy("_stretch").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    total = (F.sum(value).over(own) + F.col("_before")).alias(out)
    return placed.join(F.broadcast(before), "_stretch").select(*[c for c in rows.columns if c != out], total)
