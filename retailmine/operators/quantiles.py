"""Exact quantiles in bounded memory, by histogram refinement.

Spark's exact `percentile` merges every distinct value of a group in one
task. Here each wanted order statistic (rank r of a group's sorted values)
is found by narrowing a value interval: every round, one distributed
aggregation counts the values of each open interval in BUCKETS equal-width
buckets; the bucket holding rank r becomes the next interval. A target is
settled when its bucket holds a single distinct value, or when it holds at
most SLICE values, which are then counted by value and read directly. Only
bucket counts (targets x BUCKETS rows) and bounded slices reach the driver.

That suits few groups of any size. With more than MOST_GROUPS groups, whose figures would not fit
the driver, the distinct values are sorted by group instead, in partitions of which each knows how many values of its
first group lie in earlier ones. So ranks are found where the values are.

Quantiles interpolate linearly between the order statistics at positions
floor(p*(n-1)) and ceil(p*(n-1)), as numpy and Spark's `percentile` do.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailmine.operators.running import in_stretches

BUCKETS = 1024
SLICE = 4096
LARGEST = sys.float_info.max
#: Groups whose figures are collected; with more, ranks are found from sorted partitions.
MOST_GROUPS = 10_000
#: Sought intervals are broadcast up to this many, and joined by shuffling beyond.
BROADCAST_ROWS = 100_000


def _key(row, keys: Sequence[str]) -> tuple:
    return tuple(row[k] for k in keys)


def _same(a: float, b: float) -> bool:
    """Whether two values are equal; NaN equals itself here, as it does in Spark."""
    return a == b or (math.isnan(a) and math.isnan(b))


def _bucket() -> Column:
    """Bucket of `_v` in [_lo, _hi]. Both ends never share one, so every round narrows the interval."""
    v, lo, hi = (F.greatest(F.least(F.col(c), F.lit(LARGEST)), F.lit(-LARGEST)) / 2 for c in ("_v", "_lo", "_hi"))
    within = F.coalesce(F.try_divide(v - lo, hi - lo), F.lit(0.0))
    return F.when(F.col("_v") == F.col("_hi"), BUCKETS - 1).otherwise(F.least(F.floor(within * BUCKETS), F.lit(BUCKETS - 2))).cast("int")


def order_statistics(
    long: DataFrame, keys: Sequence[str], ranks: dict[tuple, set[int]], bounds: dict[tuple, tuple[float, float]], value: str = "value"
) -> dict[tuple, dict[int, float]]:
    """Exact value at each wanted 0-based rank of each key's non-NULL values, which lie within `bounds`."""
    spark = long.sparkSession
    keys = list(keys)
    values = long.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    # Open targets: (key, rank) -> [lo, hi, values below lo]
    open_: dict[tuple, list] = {}
    found: dict[tuple, dict[int, float]] = {k: {} for k in ranks}
    for k, rs in ranks.items():
        lo, hi = bounds[k]
        for r in rs:
            if _same(lo, hi):
                found[k][r] = lo
            else:
                open_[(k, r)] = [lo, hi, 0]

    schema = ", ".join([f"`{c}` {long.schema[c].dataType.simpleString()}" for c in keys] + ["_t long", "_lo double", "_hi double"])

    def values_within(rows: list[tuple]) -> DataFrame:
        """Values in the interval of each row (key, number, low, high)."""
        windows = spark.createDataFrame(rows, schema)
        if len(rows) <= BROADCAST_ROWS:
            windows = F.broadcast(windows)
        return values.join(windows, keys).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))

    while open_:
        targets = list(open_.items())
        rows = [(*k, i, lo, hi) for i, ((k, _), (lo, hi, _)) in enumerate(targets)]
        hist = values_within(rows).groupBy("_t", _bucket().alias("_b")).agg(
            F.count("*").alias("n"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax")
        ).collect()
        by_target: dict[int, list] = {}
        for h in hist:
            by_target.setdefault(h["_t"], []).append(h)
        to_slice = []
        for i, ((k, r), state) in enumerate(targets):
            lo, hi, below = state
            seen = below
            for h in sorted(by_target.get(i, []), key=lambda x: x["_b"]):
                if seen + h["n"] > r:
                    if _same(h["bmin"], h["bmax"]):
                        found[k][r] = h["bmin"]
                        del open_[(k, r)]
                    else:
                        open_[(k, r)] = [h["bmin"], h["bmax"], seen]
                        if h["n"] <= SLICE:
                            to_slice.append((k, r))
                    break
                seen += h["n"]
        if to_slice:
            rows = [(*k, i, open_[(k, r)][0], open_[(k, r)][1]) for i, (k, r) in enumerate(to_slice)]
            counted = values_within(rows).groupBy("_t", "_v").agg(F.count("*").alias("n")).collect()
            per: dict[int, list] = {}
            for c in counted:
                per.setdefault(c["_t"], []).append((c["_v"], c["n"]))
            for i, (k, r) in enumerate(to_slice):
                seen = open_[(k, r)][2]
                for v, n in sorted(per.get(i, []), key=lambda c: (math.isnan(c[0]), c[0])):
                    if seen + n > r:
                        found[k][r] = v
                        break
                    seen += n
                del open_[(k, r)]
    return found


def exact_quantiles(
    long: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "value"
) -> DataFrame:
    """Per key: n and the exact, linearly interpolated quantile for each p (columns q0, q1, ...).

    The result is small enough to be broadcast if there are MOST_GROUPS groups at most, and is marked so.
    """
    spark = long.sparkSession
    keys = list(keys)
    v = F.col(value).cast("double")
    groups = long.where(v.isNotNull()).groupBy(*keys).agg(F.count("*").alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"))
    extent = groups.limit(MOST_GROUPS + 1).collect()
    if len(extent) > MOST_GROUPS:
        return quantiles_of_many(long, keys, probs, value)
    counts = {_key(r, keys): r["n"] for r in extent}
    bounds = {_key(r, keys): (r["lo"], r["hi"]) for r in extent}
    ranks: dict[tuple, set[int]] = {}
    for k, n in counts.items():
        ranks[k] = set()
        for p in probs:
            pos = p * (n - 1)
            ranks[k] |= {math.floor(pos), math.ceil(pos)}
    stats = order_statistics(long, keys, ranks, bounds, value)
    rows = []
    for k, n in counts.items():
        qs = []
        for p in probs:
            pos = p * (n - 1)
            lo_r, hi_r = math.floor(pos), math.ceil(pos)
            lo_v, hi_v = stats[k][lo_r], stats[k][hi_r]
            qs.append(lo_v + (pos - lo_r) * (hi_v - lo_v))
        rows.append((*k, n, *qs))
    schema = ", ".join(
        [f"`{c}` {long.schema[c].dataType.simpleString()}" for c in keys]
        + ["n long"]
        + [f"q{i} double" for i in range(len(probs))]
    )
    return F.broadcast(spark.createDataFrame(rows, schema))


def quantiles_of_many(long: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "value") -> DataFrame:
    """As `exact_quantiles`, for any number of groups: nothing but the sorted partitions' own figures is brought together."""
    keys, v = list(keys), F.col(value).cast("double")
    counted = long.where(v.isNotNull()).groupBy(*keys, v.alias("_v")).agg(F.count("*").alias("_k"))
    placed = in_stretches(counted, *keys, "_v")
    # A group has one row for each stretch that it lies in.
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*keys, "_stretch").agg(F.sum("_k").alias("_sum")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_stretch").alias("_part"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"), F.sum("_sum").over(group).alias("n"),
    )
    own = Window.partitionBy(*keys, "_stretch").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    ranked = placed.withColumn("_upto", F.sum("_k").over(own)).join(parts, [*same, F.col("_stretch") == F.col("_part")])
    end, places = F.col("_upto") + F.col("_before"), [(F.col("n") - 1) * p for p in probs]

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < end) & (rank >= end - F.col("_k")), F.col("_v")))

    found = ranked.groupBy(*keys, "n").agg(*[at(f(x)).alias(f"_{side}{i}") for i, x in enumerate(places) for side, f in (("lo", F.floor), ("hi", F.ceil))])
    between = [F.col(f"_lo{i}") + (x - F.floor(x)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}")) for i, x in enumerate(places)]
    return found.select(*keys, "n", *[F.when(F.col(f"_lo{i}") == F.col(f"_hi{i}"), F.col(f"_lo{i}")).otherwise(b).alias(f"q{i}") for i, b in enumerate(between)])
