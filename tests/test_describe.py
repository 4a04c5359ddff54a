"""Descriptive statistics, box plots, frequency tables and column roles."""

from __future__ import annotations

import pytest

from retailmine.operators import describe
from retailmine.operators.running import running_total
from retailmine.sources.columns import resolve_columns


def long_of(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return describe.long_form(df, ["x"])


def test_median_and_smallest_mode(spark):
    s = describe.summary_stats(long_of(spark, [9, 9, 2, 2, 5, 7])).first()
    assert s.median == 6.0 and s.mode == 2.0


def test_sample_variance(spark):
    s = describe.summary_stats(long_of(spark, [1, 2, 3, 4, 10])).first()
    assert (s.n, s.mean, s.median, s.min, s.max) == (5, 4.0, 3.0, 1.0, 10.0)
    assert s.variance == pytest.approx(12.5) and s.std_dev == pytest.approx(12.5**0.5)


def test_one_value_has_no_variance(spark):
    s = describe.summary_stats(long_of(spark, [4.0])).first()
    assert s.variance is None and s.std_dev is None


def test_boxplot_whiskers_never_inside_box(spark):
    b = describe.boxplot_stats(long_of(spark, [0, 0, 0, 100])).first()
    assert (b.q1, b.median, b.q3) == (0.0, 0.0, 25.0)
    assert b.upper_whisker == 25.0 and b.lower_whisker == 0.0 and b.n_outliers == 1


def test_boxplot_delivery_demo(spark):
    times = [20, 22, 24, 25, 26, 27, 28, 29, 30, 40, 50]
    b = describe.boxplot_stats(long_of(spark, times)).first()
    assert (b.q1, b.median, b.q3) == (24.5, 27.0, 29.5)
    assert (b.lower_whisker, b.upper_whisker, b.n_outliers) == (20.0, 30.0, 2)


def test_histogram_floors_negative_values(spark):
    df = spark.createDataFrame([(-7,), (-1,), (0,), (10,)], "v long")
    rows = describe.histogram_table(df, "v", 5).collect()
    assert [(r.bin_low, r["count"]) for r in rows] == [(-10, 1), (-5, 1), (0, 1), (5, 0), (10, 1)]
    assert rows[0].label == "-10–-6" and rows[-1].cumulative == 4


def test_histogram_percent_rounds_half_even(spark):
    df = spark.createDataFrame([(1,)] + [(10,)] * 31, "v long")
    rows = describe.histogram_table(df, "v", 5).collect()
    assert rows[0].percent == 3.12


def test_quartiles_approx_within_rank_error(spark):
    values = list(range(1000))
    q = describe.quartiles(long_of(spark, values), approx=True).first()
    for p, v in zip((0.25, 0.5, 0.75), (q.q1, q.median, q.q3)):
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= (p + 0.01) * 1000 and at_or_below >= (p - 0.01) * 1000


def test_resolve_columns_by_alias_order():
    assert resolve_columns(["Age", "EDAD"], roles=["age"])["age"] == "EDAD"
    assert resolve_columns(["x"], roles=["sales"])["sales"] is None
    with pytest.raises(ValueError, match="sales"):
        resolve_columns(["x"], roles=["sales"], required=True)


def test_box_plot_leaves_the_values_where_they_are(spark):
    frame = describe.boxplot_stats(long_of(spark, range(100)))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_running_total_over_many_partitions(spark):
    rows = spark.range(0, 50_000, 1, 9).selectExpr("id * 7 % 50000 AS at", "id % 5 AS n")
    found = running_total(rows, "at", "n", "total").orderBy("at").collect()
    want = 0
    for row in found:
        want += row.n
        assert row.total == want
    assert len(found) == 50_000 and running_total(rows.limit(0), "at", "n", "total").count() == 0
