"""A stored customer segmentation that scores later data.

K-means fitted anew on each month's customers would number and place its clusters anew as well, so moves between them
would mean little. The model keeps what the first fit found: how each measure was scaled, and
the mean scaled point of each cluster. It is a table of a few rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailmine.functions.numeric import scaled_zscore
from retailmine.operators.clustering import Centers, nearest_center


@dataclass
class SegmentModel:
    """Mean and sigma of each measure, and the mean scaled point of each cluster, in the order of its number."""

    measures: list[str]
    scaling: list[tuple[float, float]]
    centers: Centers

    def assign(self, customers: DataFrame, out: str = "cluster") -> DataFrame:
        """Adds the cluster with the nearest mean point, the lowest number among equally near ones."""
        scaled = [f"_scaled_{m}" for m in self.measures]
        points = [scaled_zscore(F.col(m).cast("double"), *s).alias(c) for m, s, c in zip(self.measures, self.scaling, scaled)]
        return customers.select("*", *points).withColumn(out, nearest_center(scaled, self.centers)).drop(*scaled)

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes a row for each measure: its mean, sigma and coordinate in each cluster's mean point."""
        rows = [(i, m, *s, [c[i] for c in self.centers]) for i, (m, s) in enumerate(zip(self.measures, self.scaling))]
        schema = "position int, measure string, mean double, sigma double, centers array<double>"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        rows = sorted(spark.read.parquet(path).collect())
        return cls([r.measure for r in rows], [(r["mean"], r.sigma) for r in rows], list(zip(*(r.centers for r in rows))))


def count_moves(assigned: DataFrame, month: str, customer: str, cluster: str = "cluster") -> DataFrame:
    """Customers by month, cluster the month before (null if absent then) and cluster now, those who stay included.

    `assigned` has one row for each customer and month, `month` as the first day.
    """
    before = Window.partitionBy(customer).orderBy(month)
    follows = F.lag(month).over(before) == F.add_months(month, -1)
    moves = assigned.select(month, F.when(follows, F.lag(cluster).over(before)).alias("from_cluster"), F.col(cluster).alias("to_cluster"))
    return moves.groupBy(month, "from_cluster", "to_cluster").agg(F.count("*").alias("customers"))
