"""Member records and feature preparation."""

from __future__ import annotations

import datetime as dt

import pytest

from retailmine.operators import features, members


def test_impute_keeps_fraction(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v long")
    got = [(r.v, r.v_imputed) for r in features.impute_mean(df, ["v"]).collect()]
    assert got == [(1.0, False), (2.0, False), (1.5, True)]


def test_one_hot_drops_first_sorted_category(spark):
    df = spark.createDataFrame([(1, "z"), (2, "z"), (3, "a"), (4, "m"), (5, None)], "id long, g string")
    wide = features.one_hot_wide(df, "g")
    assert wide.columns == ["id", "g_m", "g_z"]
    rows = {r.id: (r.g_m, r.g_z) for r in wide.collect()}
    assert rows[3] == (False, False) and rows[5] == (False, False) and rows[1] == (False, True)
    long = features.one_hot_long(df, "id", "g")
    assert long.count() == 10
    assert {(r.id, r.column_name) for r in long.where("flag").collect()} == {(1, "g_z"), (2, "g_z"), (4, "g_m")}


def test_label_encode_sorted_codes(spark):
    df = spark.createDataFrame([("z",), ("z",), ("a",), ("m",), (None,)], "g string")
    assert [r.g_code for r in features.label_encode(df, "g").collect()] == [2, 2, 0, 1, None]


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (10.5,), (20.0,), (21.0,)], "v double")
    labels = [r[0] for r in df.select(features.bin_labeled("v", [0, 10, 20], ["low", "high"])).collect()]
    assert labels == [None, "low", "high", "high", None]


def test_latest_versions_and_merge(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, "a", 30.0, t0), (1, "a", None, t1), (1, "a", None, t1), (2, "b", 40.0, t0)]
    df = spark.createDataFrame(rows, "member_id long, name string, age double, updated_at timestamp_ntz")
    cur = {r.member_id: (r.age, r.updated_at) for r in members.latest_versions(df).collect()}
    assert cur == {1: (None, t1), 2: (40.0, t0)}
    incoming = spark.createDataFrame([(2, "b", 41.0, t1), (1, "a", 99.0, t0)], df.schema)
    merged = members.merge_versions(members.latest_versions(df), incoming)
    again = members.merge_versions(merged, incoming)
    want = {1: (None, t1), 2: (41.0, t1)}
    assert {r.member_id: (r.age, r.updated_at) for r in merged.collect()} == want
    assert {r.member_id: (r.age, r.updated_at) for r in again.collect()} == want
