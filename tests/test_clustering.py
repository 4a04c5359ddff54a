"""K-means segmentation, cluster profiles and silhouettes."""

from __future__ import annotations

import numpy as np
import pytest

from retailmine.operators import clustering


def points(spark, xs):
    return spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "id long, x double")


def brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == lab].mean() for lab in set(labels) if lab != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_k_is_lowered_to_distinct_points(spark):
    df = points(spark, [1, 1, 1, 5])
    assert len(clustering.kmeans_centers(df, ["x"], 4, id_col="id")) == 2
    assert clustering.kmeans_centers(df, ["x"], 1) == [(2.0,)]
    with pytest.raises(ValueError):
        clustering.kmeans_centers(df, ["x"], 0)


def test_partition_is_stable(spark):
    rng = np.random.default_rng(7)
    xs = np.concatenate([rng.normal(0, 1, 40), rng.normal(6, 1, 40), rng.normal(12, 2, 40)])
    ys = rng.normal(0, 3, 120)
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(xs, ys))], "id long, x double, y double")
    centers = clustering.kmeans_centers(df, ["x", "y"], 4, id_col="id")
    assert centers == sorted(centers) and len(centers) == 4
    rows = clustering.assign_clusters(df, ["x", "y"], centers).collect()
    pts = np.array([(r.x, r.y) for r in rows])
    lab = np.array([r.cluster for r in rows])
    means = np.array([pts[lab == j].mean(axis=0) for j in range(4)])
    d = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(pts)), lab]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)
    # The same input in another partitioning gives the same fit.
    again = clustering.kmeans_centers(df.repartition(3), ["x", "y"], 4, id_col="id")
    assert np.allclose(again, centers)


def test_profile_zscores_across_clusters(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 3.0), (1, 10.0)], "cluster int, m double")
    prof = clustering.profile_zscores(clustering.cluster_profile(df, ["m"]), ["m"]).collect()
    assert [(r.cluster, r.size, r.mean_m, r.m_z) for r in prof] == [(0, 2, 2.0, -1.0), (1, 1, 10.0, 1.0)]


def test_elbow_range():
    assert clustering.elbow_ks(4, 6) == [2, 3]
    assert clustering.elbow_ks(2, 6) == []
