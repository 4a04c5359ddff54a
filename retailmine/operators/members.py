"""Current member records out of a change log, and merging new versions in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(records: DataFrame, key: str = "member_id", version: str = "updated_at") -> DataFrame:
    """One row per key: the row with the latest `version`, all columns unchanged.

    `max_by` over a struct of the row is a partial aggregate: each task
    keeps one candidate per key before the shuffle, so members with many
    versions never pile up in one task.
    """
    others = [c for c in records.columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version))
    return records.groupBy(key).agg(latest.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*records.columns)


def merge_versions(stored: DataFrame, incoming: DataFrame, key: str = "member_id", version: str = "updated_at") -> DataFrame:
    """Stored current table merged with new records; the newer version wins.

    Merging records that were already merged changes nothing, because the
    result depends only on the set of versions seen.
    """
    return latest_versions(stored.unionByName(incoming.select(*stored.columns)), key, version)
