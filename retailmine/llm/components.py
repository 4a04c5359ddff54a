"""Connected components of an edge table, by alternating star operations.

Each round hangs every node's larger neighbours on its smallest neighbour, then every
node and its smaller neighbours on the smallest of them. No component is ever gathered:
a round is aggregations and joins over edges. Rounds end when the edges no longer change,
after a number that grows with the logarithm of the component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Columns `node` and `component` (its smallest node) for each node of an edge with another node.

    `edges` has two columns of one type; rows with nulls are no edges. Each round is
    written below `folder`, which must be new and reachable by every executor.
    """
    spark, (a, b) = edges.sparkSession, edges.columns
    stars = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before, turn = None, 0
    while True:
        path = f"{folder}/{turn}"
        stars.write.parquet(path)
        stars = spark.read.schema(stars.schema).parquet(path)
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct()
            )
        before, turn = mark, turn + 1
        stars = small_star(large_star(stars))


def large_star(stars: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to the smallest node among it and its neighbours."""
    both = stars.union(stars.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def small_star(stars: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of these."""
    least = stars.groupBy("u").agg(F.min("v").alias("m"))
    inner = stars.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return inner.union(least).distinct()
