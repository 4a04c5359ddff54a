"""Whole jobs over the smallest test tables: their side outputs and stored tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from retailmine.plans import descriptive, member_features, reduction
from retailmine.sources.tables import read_table


def test_feature_prep_writes_side_output(spark, small_tables):
    out = tempfile.mkdtemp(prefix="prep-")
    prepared, one_hot = member_features.run_feature_prep(spark, read_table(spark, small_tables, "members"), out)
    n = prepared.count()
    cats = prepared.where("gender is not null").select("gender").distinct().count()
    assert one_hot.count() == n * (cats - 1)
    assert os.path.isdir(os.path.join(out, "gender_one_hot"))


def test_member_store_merge_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="members-")
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    schema = "member_id long, full_name string, age double, gender string, income double, country string, updated_at timestamp_ntz"
    first = spark.createDataFrame([(1, "A", 30.0, "Mujer", 900.0, "Peru", t0)], schema)
    second = spark.createDataFrame([(1, "A", 31.0, "Mujer", 950.0, "Peru", t1), (2, "B", None, None, None, "Chile", t0)], schema)
    member_features.upsert_members(spark, first, root, 1)
    v2 = member_features.upsert_members(spark, second, root, 2)
    v3 = member_features.upsert_members(spark, second, root, 3)
    rows = sorted(tuple(r) for r in v2.collect())
    assert rows == sorted(tuple(r) for r in v3.collect())
    assert [r.age for r in sorted(v2.collect())] == [31.0, None]


def test_reduction_job_reports_choice_and_ratios(spark, small_tables):
    points, chosen, ratios = reduction.run_reduction(spark, small_tables)
    assert chosen.count() == 2
    r = [x.ratio for x in ratios.orderBy("component").collect()]
    assert r[0] >= r[1] > 0 and sum(r) <= 1
    stats = points.agg({"pc1": "avg", "pc2": "avg"}).first()
    assert abs(stats[0]) < 1e-9 and abs(stats[1]) < 1e-9


@pytest.mark.parametrize("mode,names", [
    ("boxplot", {"delivery_boxplot", "delivery_outliers"}),
    ("scatter", {"ad_sales_points"}),
    ("hist", {"age_summary", "age_frequency"}),
])
def test_descriptive_modes(spark, small_tables, mode, names):
    assert set(descriptive.run_descriptive(spark, small_tables, mode)) == names


def test_descriptive_outliers_match_count(spark, small_tables):
    out = descriptive.run_descriptive(spark, small_tables, "boxplot")
    assert out["delivery_outliers"].count() == out["delivery_boxplot"].first().n_outliers
