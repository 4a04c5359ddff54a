"""Seeded tables of uniform random integers, generated in parallel.

Each value depends only on (seed, column, row id): it is
lo + (first 32 bits of md5('seed:column:id')) mod (hi - lo), so any
partition can produce its rows independently and a rerun gives the same
table at any parallelism.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column ranges [lo, hi) of the health-survey shaped table.
HEALTH_SURVEY_RANGES: dict[str, tuple[int, int]] = {
    "edad": (18, 65),
    "ingresos": (300, 5000),
    "gasto_salud": (100, 2000),
    "horas_trabajo": (20, 60),
    "horas_estudio": (0, 30),
    "actividad_fisica": (0, 10),
    "consumo_frutas": (0, 7),
    "consumo_alcohol": (0, 5),
    "diagnostico": (0, 2),
}


def uniform_integers(
    spark: SparkSession, n_rows: int, ranges: Mapping[str, tuple[int, int]] = HEALTH_SURVEY_RANGES, seed: int = 42
) -> DataFrame:
    """`n_rows` rows with one column per range, values uniform in [lo, hi)."""
    base = spark.range(n_rows)
    cols = []
    for name, (lo, hi) in ranges.items():
        if hi <= lo:
            raise ValueError(f"empty range for {name}")
        key = F.concat_ws(":", F.lit(str(seed)), F.lit(name), F.col("id").cast("string"))
        bits = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
        cols.append((F.lit(lo) + F.pmod(bits, F.lit(hi - lo))).cast("bigint").alias(name))
    return base.select(*cols)
