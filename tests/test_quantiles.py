"""Exact quantiles by histogram refinement against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from retailmine.operators import quantiles


@pytest.mark.parametrize("buckets,slice_rows", [(1024, 4096), (4, 3)])
def test_matches_numpy(spark, monkeypatch, buckets, slice_rows):
    monkeypatch.setattr(quantiles, "BUCKETS", buckets)
    monkeypatch.setattr(quantiles, "SLICE", slice_rows)
    rng = np.random.default_rng(4)
    groups = {
        "ties": rng.integers(0, 4, 500).astype(float),
        "spread": np.concatenate([rng.normal(0, 1, 400), [1e9, -1e9, 1e-9]]),
        "one": np.array([7.5]),
        "two": np.array([1.0, 2.0]),
        "extreme": np.array([-1.7e308, 5e-324, 0.0, 1.0, 3.0, 1.7e308, 1.7e308]),
    }
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("ties", None)]
    df = spark.createDataFrame(rows, "g string, value double")
    probs = [0.25, 0.5, 0.75]
    got = {r.g: (r.n, r.q0, r.q1, r.q2) for r in quantiles.exact_quantiles(df, ["g"], probs).collect()}
    for g, vs in groups.items():
        want = np.quantile(vs, probs)
        assert got[g][0] == len(vs)
        assert np.allclose(got[g][1:], want, rtol=1e-12, atol=1e-12), g


def test_infinite_values_and_nan_settle(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SLICE", 1)
    df = spark.createDataFrame([("a", v) for v in [-np.inf, 1.0, 2.0, 3.0, np.inf, np.nan, np.nan]], "g string, value double")
    got = quantiles.exact_quantiles(df, ["g"], [1 / 6, 0.5]).first()
    assert (got.n, got.q0, got.q1) == (7, 1.0, 3.0)


def test_many_groups_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MOST_GROUPS", 100)
    rng = np.random.default_rng(9)
    # One group has most of the values, so that it lies in several partitions; one has no name.
    groups = {None: rng.normal(size=50), "big": rng.integers(0, 900, 20_000) / 8} | {f"g{i}": rng.normal(size=rng.integers(1, 9)) for i in range(300)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("g1", None), ("nothing", None)]
    probs = [0.0, 0.25, 0.5, 0.99]
    found = quantiles.exact_quantiles(spark.createDataFrame(rows, "g string, value double"), ["g"], probs).collect()
    assert {r.g: r.n for r in found} == {g: len(v) for g, v in groups.items()}
    for row in found:
        assert np.allclose(row[2:], np.quantile(groups[row.g], probs), rtol=1e-12, atol=1e-12), row.g
