"""K-means segmentation in a scaled feature space.

MLlib's k-means (k-means|| initialisation, distributed Lloyd steps) gives
the starting centres; Lloyd refinement then runs as DataFrame aggregations
until the assignment no longer changes, so every point ends nearest to the
mean of its own cluster. Centres are a few numbers and travel as literals.
Clusters are numbered by their centres in ascending order of the feature
columns, which makes the numbering independent of initialisation order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmine.functions.numeric import scaled_zscore
from retailmine.operators.scaling import zscore_stats

Centers = list[tuple[float, ...]]


def _sq_dist(features: Sequence[str], center: Sequence[float]) -> Column:
    terms = [(F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v))) for f, v in zip(features, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_center(features: Sequence[str], centers: Centers) -> Column:
    """Index of the nearest centre (the lowest index among equally near ones)."""
    options = [F.struct(_sq_dist(features, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centers)]
    best = options[0] if len(options) == 1 else F.least(*options)
    return best["j"].cast("int")


def _cluster_means(points: DataFrame, features: Sequence[str], label: str) -> dict[int, tuple[float, ...]]:
    rows = points.groupBy(label).agg(*[F.avg(f).alias(f) for f in features]).collect()
    return {int(r[label]): tuple(float(r[f]) for f in features) for r in rows}


def distinct_point_count(points: DataFrame, features: Sequence[str], cap: int) -> int:
    """Number of distinct points, counted only up to `cap`."""
    return points.select(*features).distinct().limit(cap).count()


def lloyd_refine(
    points: DataFrame, features: Sequence[str], centers: Centers, tolerance: float = 1e-9
) -> tuple[Centers, int]:
    """Lloyd steps until no centre moves by more than `tolerance` of its size; empty clusters are re-seeded.

    Partial sums arrive in any order on a cluster, so means of an unchanged assignment
    may differ in their last digits.

    Each step is one aggregation of the (persisted) points by nearest
    centre. A cluster left empty restarts at the point farthest from its
    own centre, so the requested number of clusters is kept whenever the
    data holds that many distinct points.
    """
    k = len(centers)
    current = list(centers)
    for rounds in count(1):
        labelled = points.select(*features, nearest_center(features, current).alias("_c"))
        means = _cluster_means(labelled, features, "_c")
        if len(means) < k:
            own_dist = F.greatest(
                *[F.when(F.col("_c") == j, _sq_dist(features, c)) for j, c in enumerate(current)]
            ) if k > 1 else _sq_dist(features, current[0])
            far = labelled.select(*features, own_dist.alias("_d")).orderBy(F.col("_d").desc(), *features).first()
            new_centers = [means.get(j, current[j]) for j in range(k)]
            missing = [j for j in range(k) if j not in means]
            new_centers[missing[0]] = tuple(float(far[f]) for f in features)
            current = new_centers
            continue
        new_centers = [means[j] for j in range(k)]
        moved = any(abs(a - b) > tolerance * max(1.0, abs(b)) for new, old in zip(new_centers, current) for a, b in zip(new, old))
        if not moved:
            return current, rounds
        current = new_centers


# Points per partition of a k-means input; the partition count follows the data, not the cluster.
POINTS_PER_PARTITION = 100_000


def fit_partitions(spark, n_points: int) -> int:
    """Partitions for `n_points` points: one per POINTS_PER_PARTITION, at most the shuffle setting."""
    cap = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(cap, math.ceil(n_points / POINTS_PER_PARTITION)))


def prepare_points(
    points: DataFrame, features: Sequence[str], id_col: str | None, n_points: int | None = None
) -> DataFrame:
    """Feature vectors laid out deterministically: hash-partitioned on `id_col`, sorted.

    The partition count depends only on the number of points, so a seed
    gives the same fit however the input arrived, and small inputs are not
    spread over many near-empty tasks.
    """
    from pyspark.ml.feature import VectorAssembler

    data = points
    if id_col is not None:
        n = n_points if n_points is not None else points.count()
        data = points.repartition(fit_partitions(points.sparkSession, n), id_col).sortWithinPartitions(id_col)
    return VectorAssembler(inputCols=list(features), outputCol="_features").transform(data)


def kmeans_centers(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 42,
    max_iter: int = 300,
    id_col: str | None = None,
    prepared: DataFrame | None = None,
    n_distinct: int | None = None,
) -> Centers:
    """Sorted, stable k-means centres for `k` clusters (lowered to the distinct point count).

    MLlib's k-means (k-means|| start, seed `seed`, at most `max_iter` Lloyd
    steps) runs on `prepare_points` output, then `lloyd_refine` makes the
    partition stable.
    """
    from pyspark.ml.clustering import KMeans

    if k <= 0:
        raise ValueError("k must be positive")
    distinct = n_distinct if n_distinct is not None else distinct_point_count(points, features, k)
    k_eff = min(k, distinct)
    if k_eff == 0:
        raise ValueError("no point to cluster")
    if k_eff == 1:
        row = points.agg(*[F.avg(f).alias(f) for f in features]).first()
        return [tuple(float(row[f]) for f in features)]
    vec = prepared if prepared is not None else prepare_points(points, features, id_col)
    model = KMeans(k=k_eff, seed=seed, maxIter=max_iter, featuresCol="_features").fit(vec)
    centers: Centers = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    while len(centers) < k_eff:
        centers.append(centers[-1])
    refined, _ = lloyd_refine(points, features, centers)
    return sorted(refined)


def kmeans_sweep(
    points: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    seed: int = 42,
    max_iter: int = 300,
    id_col: str | None = None,
    parallel: int = 4,
) -> dict[int, Centers]:
    """Stable centres for several k, fitted concurrently over one prepared input.

    Each fit is its own distributed job; running them from a few driver
    threads lets their small per-step jobs share the cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not ks:
        return {}
    prepared = prepare_points(points, features, id_col, points.count()).persist()
    distinct = distinct_point_count(points, features, max(ks))
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(ks)))) as pool:
            fits = {
                k: pool.submit(kmeans_centers, points, features, k, seed, max_iter, id_col, prepared, distinct)
                for k in ks
            }
            return {k: f.result() for k, f in fits.items()}
    finally:
        prepared.unpersist()


def assign_clusters(points: DataFrame, features: Sequence[str], centers: Centers, out: str = "cluster") -> DataFrame:
    """Adds the index of the nearest centre."""
    return points.withColumn(out, nearest_center(features, centers))


def _nearest_sq_dist(features: Sequence[str], centers: Centers) -> Column:
    return F.least(*[_sq_dist(features, c) for c in centers]) if len(centers) > 1 else _sq_dist(features, centers[0])


def inertia(points: DataFrame, features: Sequence[str], centers: Centers) -> float:
    """Within-cluster sum of squared distances to the nearest centre."""
    return inertias(points, features, {0: centers})[0]


def inertias(points: DataFrame, features: Sequence[str], centers_by_k: dict[int, Centers]) -> dict[int, float]:
    """Within-cluster sums of squares of several clusterings in one aggregation."""
    if not centers_by_k:
        return {}
    row = points.agg(
        *[F.sum(_nearest_sq_dist(features, c)).alias(f"w{k}") for k, c in centers_by_k.items()]
    ).first()
    return {k: float(row[f"w{k}"] or 0.0) for k in centers_by_k}


def cluster_profile(assigned: DataFrame, measures: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """Per cluster: size and the mean of each measure, ordered by cluster."""
    return (
        assigned.groupBy(cluster)
        .agg(F.count("*").alias("size"), *[F.avg(m).alias(f"mean_{m}") for m in measures])
        .orderBy(cluster)
    )


def profile_zscores(profile: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Z-scores of each cluster mean across the cluster rows (unweighted, population sigma)."""
    cols = [f"mean_{m}" for m in measures]
    stats = zscore_stats(profile, cols)
    return profile.select(
        "*", *[scaled_zscore(F.col(f"mean_{m}"), *stats[f"mean_{m}"]).alias(f"{m}_z") for m in measures]
    )


def elbow_ks(n_points: int, max_k: int) -> list[int]:
    """The k values of the elbow sweep: 2 .. min(max_k, n_points - 1)."""
    return list(range(2, min(max_k, n_points - 1) + 1))

