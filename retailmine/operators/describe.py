"""Descriptive statistics over one or many numeric columns, optionally per group.

Measures are turned to long form (group..., measure, value), so one
aggregation serves any number of columns and groups. Box-plot figures need
two passes: quartiles first, then whiskers and outlier counts against them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmine.functions.numeric import round_half_even
from retailmine.operators.quantiles import exact_quantiles
from retailmine.operators.running import running_total

QUARTILES = (0.25, 0.5, 0.75)

# percentile_approx accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def long_form(df: DataFrame, measures: Sequence[str], keep: Sequence[str] = (), cast: str = "double") -> DataFrame:
    """(keep..., measure, value) rows, one per input row and measure."""
    return df.select(*keep, *[F.col(m).cast(cast).alias(m) for m in measures]).unpivot(
        list(keep), list(measures), "measure", "value"
    )


def mode_of(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Most frequent non-NULL value per key, the smallest among ties."""
    counted = long.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    return counted.groupBy(*keys).agg(
        F.max_by(F.col(value), F.struct(F.col("_n"), -F.col(value))).alias("mode")
    )


def summary_stats(long: DataFrame, keys: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """n, n_null, mean, exact median, mode, sample variance and sigma, min and max per key.

    All but the median are partial aggregates; the median comes from the
    bounded-memory exact selection in `quantiles`.
    """
    v = F.col(value)
    stats = long.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("variance"),
        F.stddev_samp(v).alias("std_dev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    medians = exact_quantiles(long, keys, [0.5], value).select(*keys, F.col("q0").alias("median"))
    return (
        stats.join(medians, list(keys), "left")
        .join(mode_of(long, keys, value), list(keys), "left")
        .select(*keys, "n", "n_null", "mean", "median", "variance", "std_dev", "min", "max", "mode")
    )


def _quartile_columns(q: Column) -> list[Column]:
    return [q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3")]


def quartiles(
    long: DataFrame, keys: Sequence[str] = ("measure",), value: str = "value", approx: bool = False
) -> DataFrame:
    """q1, median and q3 per key: exact (linear interpolation at p*(n-1)) or approximate.

    Both keep memory bounded per key. The exact form narrows value intervals
    by distributed histograms (`quantiles.exact_quantiles`); the approximate
    form keeps a sketch per key (rank error at most n / APPROX_ACCURACY) and
    reports values present in the data, in one aggregation.
    """
    v = F.col(value)
    if not approx:
        exact = exact_quantiles(long, keys, QUARTILES, value)
        return exact.select(*keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    probs = F.array(*[F.lit(p) for p in QUARTILES])
    q = F.percentile_approx(v, probs, APPROX_ACCURACY)
    return (
        long.where(v.isNotNull())
        .groupBy(*keys)
        .agg(F.count(v).alias("n"), q.alias("_q"))
        .select(*keys, "n", *_quartile_columns(F.col("_q").cast("array<double>")))
    )


def boxplot_stats(long: DataFrame, keys: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """Quartiles, whiskers and outlier counts per key.

    A whisker is the furthest value within 1.5 IQR of the box, never inside
    the box; outliers lie strictly beyond the whiskers. Values below the
    lower whisker are exactly those below the lower fence, so one pass over
    the values with the quartiles attached gives whiskers and counts. The quartiles
    of few groups are broadcast, so that the values stay where they are.
    """
    v = F.col(value)
    q = quartiles(long, keys, value)
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumns({"_lo": F.col("q1") - 1.5 * iqr, "_hi": F.col("q3") + 1.5 * iqr})
    joined = long.where(v.isNotNull()).join(fences, list(keys)) if keys else None
    if joined is None:
        raise ValueError("boxplot_stats needs at least one key column")
    agg = joined.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("_lw"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("_uw"),
        F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), 1)).alias("n_outliers"),
    )
    return agg.select(
        *keys, "n", "q1", "median", "q3",
        F.least(F.col("_lw"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_uw"), F.col("q3")).alias("upper_whisker"),
        "n_outliers",
    )


def histogram_table(values: DataFrame, value: str, width: int = 5) -> DataFrame:
    """Frequency table of integer values in bins [lo, lo + width), empty bins kept.

    Bins run from floor(min / width) * width to floor(max / width) * width.
    Counts come from one grouped aggregation. The value range sets the number of
    bins, which are spread over tasks, the running count included.
    """
    v = F.col(value).cast("bigint")
    present = values.where(v.isNotNull()).select(v.alias("v"))
    low = F.col("v") - F.pmod(F.col("v"), F.lit(width))
    counts = present.groupBy(low.alias("bin_low")).agg(F.count("*").alias("count"))
    span = present.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("n")).first()
    spark = values.sparkSession
    if span is None or span["n"] == 0:
        return spark.createDataFrame(
            [], "bin_low bigint, bin_high bigint, label string, midpoint double, count bigint, percent double, cumulative bigint"
        )
    first = span["lo"] - span["lo"] % width
    last = span["hi"] - span["hi"] % width
    n = span["n"]
    grid = spark.range(first, last + 1, width).select(F.col("id").alias("bin_low"))
    table = grid.join(counts, "bin_low", "left").select(
        "bin_low", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )
    high = F.col("bin_low") + F.lit(width)
    return running_total(table, "bin_low", "count", "cumulative").select(
        "bin_low",
        high.alias("bin_high"),
        F.concat(F.col("bin_low").cast("string"), F.lit("–"), (high - 1).cast("string")).alias("label"),
        ((F.col("bin_low") + high) / 2.0).alias("midpoint"),
        "count",
        round_half_even(F.col("count") / F.lit(float(n)) * 100.0, 2).alias("percent"),
        F.col("cumulative").cast("bigint").alias("cumulative"),
    )


def beyond_whiskers(df: DataFrame, value: str, lower: float, upper: float) -> DataFrame:
    """Rows whose value lies strictly outside [lower, upper]."""
    return df.where((F.col(value) < F.lit(lower)) | (F.col(value) > F.lit(upper)))
