"""Feature preparation: imputation, category encodings and labelled bins."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailmine.sources.workspace import checkpoint_root

# A table of values and their positions is broadcast up to this measured size, and joined by shuffling beyond.
BROADCAST_BYTES = 8 << 20

# Income segmentations: upper bin edges (bins closed on the right) and their labels.
INCOME_SEGMENT_EDGES = (0.0, 800.0, 1500.0, 3000.0)
INCOME_SEGMENT_LABELS = ("Bajo", "Medio", "Alto")
INCOME_TIER_EDGES = (0.0, 1000.0, 1800.0, 3000.0)
INCOME_TIER_LABELS = ("Básico", "Avanzado", "Premium")


def impute_mean(df: DataFrame, columns: Sequence[str], flag_suffix: str | None = "_imputed") -> DataFrame:
    """Replace NULLs with the column mean of the present values, kept fractional.

    Integer columns become doubles first, so the mean is never truncated. A
    column with no value stays NULL. With `flag_suffix`, a boolean column
    marks each replaced value.
    """
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    out = []
    for c in df.columns:
        if c in columns:
            mean = row[c]
            filled = F.col(c).cast("double")
            if mean is not None:
                filled = F.coalesce(filled, F.lit(float(mean)))
            out.append(filled.alias(c))
        else:
            out.append(F.col(c))
    if flag_suffix:
        mean_known = {c: row[c] is not None for c in columns}
        out += [(F.col(c).isNull() & F.lit(mean_known[c])).alias(f"{c}{flag_suffix}") for c in columns]
    return df.select(*out)


def sorted_positions(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Table of the distinct non-NULL values with their 0-based `position` by code point, and how many there are.

    The values are sorted over all tasks; only a count per task reaches the session's own process.
    """
    checkpoint_root(df.sparkSession)
    values = df.select(column).where(F.col(column).isNotNull()).distinct().repartitionByRange(column)
    values = values.withColumn("_part", F.spark_partition_id()).checkpoint()
    size = F.sum(F.octet_length(F.col(column).cast("string")) + F.lit(16)).alias("size")
    parts = values.groupBy("_part").agg(F.count("*").alias("n"), size).orderBy("_part").collect()
    if not parts:
        return values.select(column, F.lit(0).cast("long").alias("position")), 0
    starts = [0, *accumulate(p["n"] for p in parts)]
    start = F.create_map(*[F.lit(x) for p, n in zip(parts, starts) for x in (p["_part"], n)])[F.col("_part")]
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    positions = values.select(column, (start + rank).cast("long").alias("position"))
    small = sum(p["size"] for p in parts) <= BROADCAST_BYTES
    return F.broadcast(positions) if small else positions, starts[-1]


def label_encode(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """0-based position of the value among its sorted distinct values; NULL stays NULL."""
    positions, _ = sorted_positions(df, column)
    coded = df.join(positions.withColumnRenamed("position", "_code"), column, "left")
    kept = [c for c in df.columns if c != (out or f"{column}_code")]
    return coded.select(*kept, F.col("_code").cast("int").alias(out or f"{column}_code"))


def one_hot_long(df: DataFrame, key: str, column: str, prefix: str | None = None) -> DataFrame:
    """One-hot flags with the first sorted category dropped, one row per key and kept category.

    Columns: key, category, column_name ('<prefix>_<category>') and flag.
    Each row is repeated for the positions of the categories, which then get their names by a join.
    """
    positions, n = sorted_positions(df, column)
    names = positions.select(F.col(column).alias("category"), "position")
    wanted = (F.sequence(F.lit(1), F.lit(n - 1)) if n > 1 else F.array()).cast("array<long>")
    long = df.select(key, column, F.explode(wanted).alias("position")).join(names, "position")
    return long.select(
        key,
        "category",
        F.concat(F.lit(f"{prefix or column}_"), F.col("category")).alias("column_name"),
        F.coalesce(F.col(column) == F.col("category"), F.lit(False)).alias("flag"),
    )


def one_hot_wide(df: DataFrame, column: str) -> DataFrame:
    """The column replaced by boolean '<column>_<category>' columns, first category dropped.

    Every category becomes part of the schema; `one_hot_long` suits columns with many.
    """
    positions, _ = sorted_positions(df, column)
    vocab = [r[0] for r in positions.where("position > 0").orderBy("position").collect()]
    flags = [F.coalesce(F.col(column) == F.lit(v), F.lit(False)).alias(f"{column}_{v}") for v in vocab]
    return df.select(*[c for c in df.columns if c != column], *flags)


def bin_labeled(value: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin (lo, hi] holding the value; NULL outside all bins."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    col = F.col(value) if isinstance(value, str) else value
    expr: Column = F.lit(None).cast("string")
    for lo, hi, lab in reversed(list(zip(edges[:-1], edges[1:], labels))):
        expr = F.when((col > F.lit(lo)) & (col <= F.lit(hi)), F.lit(lab)).otherwise(expr)
    return expr
