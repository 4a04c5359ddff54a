"""Dealing rows to as many tasks as a table needs.

A session shuffles everything into one number of partitions, so the rows that a task
holds in memory grow with the table. Steps that hold all their rows have them dealt here first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task of a large table gets on average.
TASK_ROWS = 500_000


def dealt(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """The rows dealt by `keys`, in at least one part for each TASK_ROWS of `n_rows`."""
    parts = -(-n_rows // TASK_ROWS)
    if parts <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(*keys)  # Spark may merge small parts of these
    return rows.repartition(parts, *keys)
