"""Plans that must not shuffle or hold more than their input when tables grow."""

import pytest

from retailmine.operators import dealing
from retailmine.plans import market_basket, sales, upsert


@pytest.mark.parametrize("job", [upsert.rfm_store_history, sales.rfm_monthly_snapshots])
def test_states_of_each_day_or_month_are_not_dealt_anew(spark, small_tables, capsys, job):
    # A customer's state is repeated for each day or month it holds, so a shuffle of these rows would dwarf the input.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small enough by itself
    try:
        rows = job(spark, small_tables)
        capsys.readouterr()
        rows.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    above, repeated, _ = capsys.readouterr().out.partition("Generate explode(sequence(")
    assert repeated and "Exchange" not in above


@pytest.mark.parametrize("job", [sales.repeated_line_report, market_basket.basket_matrix, market_basket.baskets])
def test_tasks_do_not_grow_with_the_table(spark, small_tables, monkeypatch, job):
    n_lines = market_basket.count_lines(spark, small_tables)
    want = {tuple(map(str, r)) for r in job(spark, small_tables).collect()}
    monkeypatch.setattr(dealing, "TASK_ROWS", n_lines // 20)
    rows = job(spark, small_tables)
    assert {tuple(map(str, r)) for r in rows.collect()} == want
    assert rows.rdd.getNumPartitions() >= 20
