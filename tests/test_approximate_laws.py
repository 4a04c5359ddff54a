"""Approximate queries on real tables stay within their stated error bounds."""

from __future__ import annotations

import os

import pytest

from retailmine.plans import descriptive, market_basket


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_delivery_quartiles_rank_error(spark, tables):
    values = {}
    for r in descriptive.delivery_times(spark, tables).where("delivery_time is not null").collect():
        values.setdefault(r.carrier, []).append(r.delivery_time)
    for q in descriptive.approx_delivery_quartiles(spark, tables).collect():
        vs = values[q.carrier]
        n = len(vs)
        assert q.n == n
        for p, v in ((0.25, q.q1), (0.5, q.median), (0.75, q.q3)):
            assert v in vs
            assert sum(1 for x in vs if x < v) <= (p + 0.01) * n
            assert sum(1 for x in vs if x <= v) >= (p - 0.01) * n


def test_frequent_items_bounds(spark, tables):
    baskets = market_basket.baskets(spark, tables).collect()
    n = len(baskets)
    support = {}
    for b in baskets:
        for item in b["items"]:
            support[item] = support.get(item, 0) + 1
    got = {r.item: r.support_estimate for r in market_basket.approx_frequent_items(spark, tables).collect()}
    for item, count in support.items():
        s = count / n
        if s >= 0.011:
            assert item in got
        if s < 0.009:
            assert item not in got
        if item in got:
            assert abs(got[item] - s) <= 0.001
