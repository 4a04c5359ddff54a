"""Feature selection by chi-squared scores and principal components.

Both reduce the data to small matrices in one distributed aggregation each:
class sums for chi-squared (classes x features) and the correlation matrix
for PCA (features x features). Those small results are solved on the
driver; scores of rows are then plain projections.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmine.functions.distributions import chi2_survival


def chi2_scores(df: DataFrame, features: Sequence[str], label: str) -> list[tuple[str, int, float | None, float | None]]:
    """(feature, position, score, p_value) with feature values taken as counts.

    O is a feature's sum within a class, E the class's share of rows times
    the feature's total; score = sum over classes of (O - E)^2 / E. A
    negative value anywhere is an error.
    """
    aggs = [F.count("*").alias("_n")]
    for i, f in enumerate(features):
        aggs += [F.sum(F.col(f).cast("double")).alias(f"s{i}"), F.min(F.col(f)).alias(f"m{i}")]
    rows = df.groupBy(label).agg(*aggs).collect()
    for i, f in enumerate(features):
        lows = [r[f"m{i}"] for r in rows if r[f"m{i}"] is not None]
        if lows and min(lows) < 0:
            raise ValueError(f"chi-squared needs non-negative values; {f} has {min(lows)}")
    n_all = sum(r["_n"] for r in rows)
    out = []
    for i, f in enumerate(features):
        total = sum((r[f"s{i}"] or 0.0) for r in rows)
        if total == 0 or n_all == 0:
            out.append((f, i + 1, None, None))
            continue
        score = 0.0
        for r in rows:
            expected = r["_n"] / n_all * total
            observed = r[f"s{i}"] or 0.0
            score += (observed - expected) ** 2 / expected
        out.append((f, i + 1, score, chi2_survival(score, len(rows) - 1)))
    return out


def select_k_best(scores: Sequence[tuple[str, int, float | None, float | None]], k: int = 2) -> list[tuple[str, int, float | None]]:
    """The k best-scoring features in original order; ties favour the later one, NULLs rank last."""
    ranked = sorted(scores, key=lambda r: (r[2] is not None, r[2] if r[2] is not None else 0.0, r[1]), reverse=True)
    chosen = sorted(ranked[: max(k, 0)], key=lambda r: r[1])
    return [(f, pos, score) for f, pos, score, _ in chosen]


def correlation_pca(df: DataFrame, features: Sequence[str], n_components: int = 2):
    """Principal axes of the standardised features.

    Returns (means, sigmas, eigenvalues in descending order, unit
    eigenvectors as columns). Standardisation uses population sigma; the
    correlation matrix comes from one aggregation of centred products. Each
    eigenvector is signed so its largest-magnitude entry is positive (the
    first such entry, within 1e-9, among ties).
    """
    p = len(features)
    first = df.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    means = [float(first[f"m{i}"]) for i in range(p)]
    sigmas = [float(first[f"s{i}"] or 0.0) for i in range(p)]
    z = [
        ((F.col(f).cast("double") - F.lit(means[i])) / F.lit(sigmas[i])) if sigmas[i] > 0 else F.lit(0.0)
        for i, f in enumerate(features)
    ]
    products = [F.avg(z[i] * z[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
    row = df.agg(*products).first()
    corr = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            corr[i, j] = corr[j, i] = float(row[f"c{i}_{j}"])
    values, vectors = np.linalg.eigh(corr)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for c in range(p):
        v = vectors[:, c]
        biggest = np.max(np.abs(v))
        lead = int(np.flatnonzero(np.abs(v) >= biggest - 1e-9)[0])
        if v[lead] < 0:
            vectors[:, c] = -v
    return means, sigmas, values, vectors


def pca_project(
    df: DataFrame, features: Sequence[str], means, sigmas, vectors, n_components: int = 2, keep: Sequence[str] = ()
) -> DataFrame:
    """Scores of each row on the first components (dot products with the z-score vector)."""
    z = [
        ((F.col(f).cast("double") - F.lit(means[i])) / F.lit(sigmas[i])) if sigmas[i] > 0 else F.lit(0.0)
        for i, f in enumerate(features)
    ]
    cols = []
    for c in range(n_components):
        total = z[0] * F.lit(float(vectors[0, c]))
        for i in range(1, len(features)):
            total = total + z[i] * F.lit(float(vectors[i, c]))
        cols.append(total.alias(f"pc{c + 1}"))
    return df.select(*keep[:1], *cols, *keep[1:])
