"""Streaming jobs and the incremental RFM store: restarts never lose or repeat lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from retailmine.operators import baskets as bk
from retailmine.operators import cleaning, rfm
from retailmine.plans import upsert
from retailmine.streaming import jobs, store

T = dt.datetime

# Made-up upload lines: invoice A1 is completed by a late line in the second upload,
# one line is uploaded twice, one line is junk.
FIRST = [
    ("A1", "P1", "mug", "2", "2024-03-01 10:00:00", "5.0", "7", "Spain", "u1.csv", T(2024, 3, 1, 11)),
    ("A2", "P2", "pen", "1", "2024-03-01 12:00:00", "1.5", "8", "Peru", "u1.csv", T(2024, 3, 1, 13)),
    ("A2", "P3", "pad", "4", "2024-03-01 12:00:00", "2.0", "8", "Peru", "u1.csv", T(2024, 3, 1, 13)),
]
SECOND = [
    ("A1", "P3", "pad", "1", "2024-03-01 10:00:00", "2.0", "7.0", "SPAIN", "u2.csv", T(2024, 3, 4, 9)),
    ("A3", "P1", "mug", "1", "2024-03-03 08:00:00", "5.0", "7", "Spain", "u2.csv", T(2024, 3, 4, 9)),
    ("A3", "P1", "mug", "1", "2024-03-03 08:00:00", "5.0", "7", "Spain", "u2.csv", T(2024, 3, 4, 9)),
    ("A4", "P2", "pen", "x", "TBD", "1.5", "9", "Peru", "u2.csv", T(2024, 3, 4, 9)),
]


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, jobs.LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def dirs():
    root = tempfile.mkdtemp(prefix="stream-test-")
    return os.path.join(root, "landing"), os.path.join(root, "out")


def test_stream_results_equal_batch_results(spark, dirs):
    landing, out = dirs
    land(spark, landing, "day1", FIRST)
    jobs.run_ingest(spark, landing, f"{out}/ingest")
    jobs.run_rfm(spark, landing, f"{out}/rfm")
    jobs.run_daily_revenue(spark, landing, f"{out}/daily")
    jobs.run_item_pair_counts(spark, landing, f"{out}/pairs")

    land(spark, landing, "day2", SECOND)
    clean, quarantine = jobs.run_ingest(spark, landing, f"{out}/ingest")
    stream_rfm = jobs.run_rfm(spark, landing, f"{out}/rfm")
    daily = jobs.run_daily_revenue(spark, landing, f"{out}/daily")
    pairs = jobs.run_item_pair_counts(spark, landing, f"{out}/pairs")

    everything = spark.createDataFrame(FIRST + SECOND, jobs.LINE_SCHEMA)
    assert as_set(clean) == as_set(cleaning.clean_sales_lines(everything))
    assert as_set(quarantine) == as_set(cleaning.quarantine_sales_lines(everything))
    assert as_set(stream_rfm) == as_set(rfm.rfm_table(cleaning.clean_sales_lines(everything)))
    assert {r.customer_id: r.frequency for r in stream_rfm.collect()} == {"7": 2, "8": 1}
    day = {r.sale_date: (r.n_lines, r.n_invoices, r.n_customers, r.revenue) for r in daily.collect()}
    assert day == {dt.date(2024, 3, 1): (4, 2, 2, 21.5), dt.date(2024, 3, 3): (2, 1, 1, 10.0)}
    basket = cleaning.basket_lines(cleaning.clean_basket_lines(everything))
    assert as_set(pairs) == as_set(bk.item_pair_counts(bk.baskets_from_lines(basket)))

    # Restarting with nothing new changes nothing.
    again = jobs.run_rfm(spark, landing, f"{out}/rfm")
    assert as_set(again) == as_set(stream_rfm)


def test_replayed_batch_is_not_counted_twice(spark, dirs):
    _, out = dirs
    keys = spark.createDataFrame([("7", "A1"), ("7", "A1"), ("8", "A2")], "customer_id string, invoice_no string")
    first = store.new_keys(spark, f"{out}/k", 0, keys).count()
    replay = store.new_keys(spark, f"{out}/k", 0, keys).count()
    later = store.new_keys(spark, f"{out}/k", 1, keys).count()
    assert (first, replay, later) == (2, 2, 0)
    delta = spark.createDataFrame([("7", 2)], "customer_id string, n long")
    merge = [F.sum("n").alias("n")]
    store.merge_state(spark, f"{out}/s", 0, delta, ["customer_id"], merge)
    store.merge_state(spark, f"{out}/s", 1, delta, ["customer_id"], merge)
    replayed = store.merge_state(spark, f"{out}/s", 1, delta, ["customer_id"], merge)
    assert replayed.collect()[0].n == 4


def test_hourly_revenue_drops_lines_after_watermark(spark, dirs):
    landing, out = dirs
    rows = [
        ("B1", "P1", "mug", "1", "2024-03-01 10:10:00", "5.0", "7", "Spain", "u.csv", T(2024, 3, 1, 11)),
        ("B2", "P1", "mug", "1", "2024-03-02 10:10:00", "5.0", "7", "Spain", "u.csv", T(2024, 3, 2, 11)),
    ]
    land(spark, landing, "a", rows)
    os.utime(os.path.join(landing, "a"), (1_000_000, 1_000_000))
    late = [("B3", "P1", "mug", "1", "2024-03-01 10:20:00", "5.0", "7", "Spain", "u.csv", T(2024, 3, 5, 11))]
    land(spark, landing, "b", late)
    later = [("B4", "P1", "mug", "1", "2024-03-04 10:10:00", "5.0", "7", "Spain", "u.csv", T(2024, 3, 5, 11))]
    land(spark, landing, "c", later)
    # Spark judges lateness against the watermark of the batch before, so the late
    # file comes after one more batch has moved event time on.
    for name, t in (("a", 1), ("c", 2), ("b", 3)):
        for f in os.listdir(os.path.join(landing, name)):
            os.utime(os.path.join(landing, name, f), (1_000_000 + t * 100, 1_000_000 + t * 100))
    hours = jobs.run_hourly_revenue(spark, landing, out, max_files_per_trigger=1)
    got = {(r.hour_start, r.n_lines) for r in hours.collect()}
    assert (T(2024, 3, 1, 10), 1) in got
    assert all(n == 1 for _, n in got)


def test_hourly_revenue_sets_postdated_lines_aside(spark, dirs):
    landing, out = dirs
    line = ("P1", "mug", "1")
    rows = [  # made up: one sale is dated 70 years after it arrived
        ("C1", *line, "2094-03-01 10:10:00", "5.0", "7", "Spain", "u.csv", T(2024, 3, 1, 11)),
        ("C2", *line, "2024-03-01 10:10:00", "5.0", "7", "Spain", "u.csv", T(2024, 3, 1, 11)),
        ("C3", *line, "2024-03-02 10:10:00", "5.0", "7", "Spain", "u.csv", T(2024, 3, 2, 11)),
        ("C4", *line, "2024-03-03 10:10:00", "5.0", "7", "Spain", "u.csv", T(2024, 3, 3, 11)),
    ]
    for number, row in enumerate(rows):
        land(spark, landing, str(number), [row])
        for f in os.listdir(os.path.join(landing, str(number))):
            os.utime(os.path.join(landing, str(number), f), (1_000_000 + number * 100,) * 2)
    hours = {r.hour_start for r in jobs.run_hourly_revenue(spark, landing, out, max_files_per_trigger=1).collect()}
    assert hours == {T(2024, 3, 1, 10), T(2024, 3, 2, 10)}
    assert [r.invoice_no for r in spark.read.parquet(f"{out}/postdated").collect()] == ["C1"]


def test_upsert_day_by_day_equals_full_table(spark):
    root = tempfile.mkdtemp(prefix="upsert-test-")
    lines = spark.createDataFrame(FIRST + SECOND, jobs.LINE_SCHEMA)
    days = sorted({r[-1].date() for r in FIRST + SECOND})
    for day in days:
        arrived = lines.where(F.to_date("ingested_at") <= F.lit(day))
        got = upsert.upsert_rfm(spark, lines, root, max_days=1)
        want = rfm.rfm_table(cleaning.clean_sales_lines(arrived))
        assert as_set(got) == as_set(want)
    before = as_set(upsert.stored_rfm(spark, root))
    assert as_set(upsert.upsert_rfm(spark, lines, root)) == before


def test_a_day_with_one_customer_writes_one_part(spark):
    root = tempfile.mkdtemp(prefix="upsert-parts-")
    day, later = dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 2, 12)

    def line(customer, invoice, arrived):
        return invoice, "P1", "Mug", "1", "2024-03-01 10:00:00", "2", str(customer), "Spain", "f", arrived

    rows = [line(i, f"n{i}", day) for i in range(300)] + [line(7, "again", later)]
    lines = spark.createDataFrame(rows, jobs.LINE_SCHEMA)
    upsert.upsert_rfm(spark, lines, root, max_days=1)
    got = upsert.upsert_rfm(spark, lines, root, max_days=1)
    written = [[d for d in os.listdir(f"{root}/run={run}/customers") if d.startswith("part=")] for run in (0, 1)]
    assert len(written[0]) > 50 and len(written[1]) == 1
    assert as_set(got) == as_set(rfm.rfm_table(cleaning.clean_sales_lines(lines)))


def test_upsert_catch_up_keeps_every_daily_table(spark):
    root = tempfile.mkdtemp(prefix="upsert-log-")
    lines = spark.createDataFrame(FIRST + SECOND, jobs.LINE_SCHEMA)
    upsert.upsert_rfm(spark, lines, root)
    for day in sorted({r[-1].date() for r in FIRST + SECOND}):
        arrived = lines.where(F.to_date("ingested_at") <= F.lit(day))
        got = upsert.stored_rfm(spark, root, int(day.strftime("%Y%m%d")))
        want = as_set(rfm.rfm_table(cleaning.clean_sales_lines(arrived)))
        assert as_set(got) == want
        assert as_set(upsert.rfm_history(spark, root).where(F.col("arrival_day") == day).drop("arrival_day")) == want


@pytest.mark.parametrize("part", ["lines", "invoices", "deltas", "customers", "parts", "days"])
def test_upsert_goes_on_after_a_stop_before_any_write(spark, monkeypatch, part):
    root = tempfile.mkdtemp(prefix="upsert-stop-")
    lines = spark.createDataFrame(FIRST + SECOND, jobs.LINE_SCHEMA)
    upsert.upsert_rfm(spark, lines, root, max_days=1)
    write = DataFrameWriter.parquet

    def stop(writer, path, *args, **options):
        if path.endswith(f"/{part}"):
            raise InterruptedError(path)
        write(writer, path, *args, **options)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(DataFrameWriter, "parquet", stop)
        upsert.upsert_rfm(spark, lines, root)
    assert upsert.applied_days(spark, root) == [20240301]
    got = upsert.upsert_rfm(spark, lines, root)
    assert {r.customer_id: (r.frequency, r.monetary) for r in got.collect()} == {"7": (2, 22.0), "8": (1, 9.5)}
    assert upsert.applied_days(spark, root) == [20240301, 20240304]


def test_upsert_passes_days_without_usable_lines(spark):
    root = tempfile.mkdtemp(prefix="upsert-empty-day-")
    junk = ("A9", "P1", "mug", "x", "TBD", "1", "7", "Spain", "u.csv")  # made up
    rows = [(*junk, None), (*junk, T(2024, 2, 28)), *FIRST, (*junk, T(2024, 3, 2)), *SECOND]
    lines = spark.createDataFrame(rows, jobs.LINE_SCHEMA)
    for n in range(1, 6):
        got = upsert.upsert_rfm(spark, lines, root, max_days=1)
        assert len(upsert.applied_days(spark, root)) == n
    assert as_set(got) == as_set(rfm.rfm_table(cleaning.clean_sales_lines(lines)))


def test_a_pair_counts_once_however_its_lines_arrive(spark):
    first, second = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    # "a" came in both batches and is nothing new; "c" and "d" are.
    items = [("a", first), ("b", first), ("a", second), ("c", second), ("d", second)]
    invoices = spark.createDataFrame([(items,), ([("a", first), ("a", second)],)], "items array<struct<item:string,batch_time:timestamp>>")
    added = jobs.pair_delta(jobs.item_changes(invoices)).collect()
    assert {tuple(r) for r in added} == {(*pair, 1) for pair in ("ac", "ad", "bc", "bd", "cd")}
