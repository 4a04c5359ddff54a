"""Segmentation and rule jobs on the smallest real tables, checked by their laws."""

from __future__ import annotations

import numpy as np
import pytest

from retailmine.operators.segment_model import count_moves
from retailmine.plans import market_basket, sales


def test_rule_metrics_and_lift_filter(spark, small_tables):
    rules = market_basket.association_rules(spark, small_tables).collect()
    strict = {(tuple(r.antecedents), tuple(r.consequents)) for r in market_basket.rules_by_lift(spark, small_tables).collect()}
    for r in rules:
        assert r.support == pytest.approx(r.confidence * r.antecedent_support)
        assert r.lift == pytest.approx(r.confidence / r.consequent_support)
        assert r.leverage == pytest.approx(r.support - r.antecedent_support * r.consequent_support)
        assert r.confidence >= 0.1 - 1e-12
        if r.confidence < 1:
            assert r.conviction == pytest.approx((1 - r.consequent_support) / (1 - r.confidence))
        else:
            assert r.conviction is None
        if (tuple(r.antecedents), tuple(r.consequents)) in strict:
            assert r.lift > 1
    top = market_basket.mine_basket_rules(spark, small_tables).collect()
    assert len(top) <= 10
    supports = [r.support for r in top]
    assert supports == sorted(supports, reverse=True)
    for r in top:
        assert r.label == ", ".join(r.antecedents) + " → " + ", ".join(r.consequents)


def test_monthly_snapshots_end_at_rfm_table(spark, small_tables):
    snaps = sales.rfm_monthly_snapshots(spark, small_tables)
    last = snaps.agg({"snapshot_month": "max"}).first()[0]
    final = {tuple(r)[1:] for r in snaps.where(snaps.snapshot_month == last).collect()}
    table = {tuple(r) for r in sales.rfm_table(spark, small_tables).collect()}
    assert final == table


def test_absent_months_have_no_cluster_before(spark):
    rows = [("a", "2024-01-01", 1), ("a", "2024-02-01", 2), ("a", "2024-04-01", 2), ("b", "2024-02-01", 0)]
    frame = spark.createDataFrame(rows, "customer_id string, m string, cluster int").selectExpr("customer_id", "date(m) AS m", "cluster")
    found = {(str(r.m)[:7], r.from_cluster, r.to_cluster): r.customers for r in count_moves(frame, "m", "customer_id").collect()}
    assert found == {("2024-01", None, 1): 1, ("2024-02", 1, 2): 1, ("2024-04", None, 2): 1, ("2024-02", None, 0): 1}
