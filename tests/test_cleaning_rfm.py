"""Cleaning of dirty sales lines and the RFM table built from them."""

from __future__ import annotations

import datetime as dt

import pytest

from retailmine.operators import cleaning, reports, rfm

COLUMNS = "invoice_no string, description string, quantity string, invoice_date string, unit_price string, customer_id string"

# Made-up sales lines, each exercising one cleaning rule.
DIRTY = [
    ("A1", "pen", "2", "2024-03-01 23:00:00", "5.0", "7.0"),
    ("A1", "ink", "1", "2024-03-01 23:00:00", "0", "7"),
    ("A2", "pen", "1", "2024-02-01 10:00:00", "5.0", "7"),
    ("A3", "pad", "3", "2024-03-02 01:00:00", "2.5", "8"),
    ("A4", "pad", "-1", "2024-03-09 00:00:00", "2.5", "8"),
    ("A5", "pen", "1", "never", "5.0", "9"),
    ("A6", "pen", "1", "2024-02-10 00:00:00", "5.0", None),
    ("A7", "pen", "x", "2024-02-11 00:00:00", "5.0", "9"),
    (None, "pen", "1", "2024-02-12 00:00:00", "5.0", "9"),
    ("A8", "pen", "1", "2024-02-13", "1,5", "9"),
    ("A9", "pen", "1", "2024-02-14", "1.0", "abc"),
]


@pytest.fixture()
def dirty(spark):
    return spark.createDataFrame(DIRTY, COLUMNS)


def test_kept_lines_and_reasons(dirty):
    kept = cleaning.clean_sales_lines(dirty)
    assert sorted(r.invoice_no for r in kept.collect()) == ["A1", "A1", "A2", "A3"]
    ids = {r.customer_id for r in kept.collect()}
    assert ids == {"7", "8"}
    reasons = {r.invoice_no: r.reason for r in cleaning.quarantine_sales_lines(dirty).collect()}
    assert reasons == {
        "A4": "not_positive",
        "A5": "bad_date",
        "A6": "no_customer",
        "A7": "bad_number",
        None: "no_invoice",
        "A8": "bad_number",
        "A9": "bad_customer",
    }


def test_every_line_lands_once(dirty):
    kept = cleaning.clean_sales_lines(dirty).count()
    rejected = cleaning.quarantine_sales_lines(dirty).count()
    assert kept + rejected == dirty.count()


def test_rfm_uses_elapsed_days(dirty):
    clean = cleaning.clean_sales_lines(dirty)
    table = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in rfm.rfm_table(clean).collect()}
    # Reference is 2024-03-03 01:00: customer 7 bought 26 hours before, which is one whole day.
    assert table == {"7": (1, 2, 15.0), "8": (1, 1, 7.5)}
    ref = rfm.reference_date_table(clean).first()
    assert ref.reference_date == dt.datetime(2024, 3, 3, 1, 0)


def test_missing_price_column_counts_units(spark):
    lines = spark.createDataFrame([("A1", "2024-01-01", "5"), ("A1", "2024-01-02", "5")], "invoice_no string, invoice_date string, customer_id string")
    clean = cleaning.clean_sales_lines(lines)
    assert [r.total_price for r in clean.collect()] == [1.0, 1.0]


def test_missing_required_column_is_named(spark):
    lines = spark.createDataFrame([("A1", "2024-01-01")], "invoice_no string, invoice_date string")
    with pytest.raises(ValueError, match="customer_id"):
        cleaning.clean_sales_lines(lines)


def test_basket_cleaning_keeps_bad_dates_and_drops_zero_prices(dirty):
    kept = cleaning.clean_basket_lines(dirty).collect()
    invoices = sorted(str(r.invoice_no) for r in kept)
    assert invoices == ["A1", "A2", "A3", "A5", "A9", "None"]
    assert [r.invoice_date for r in kept if r.invoice_no == "A5"] == [None]


def test_number_and_date_parsing(spark):
    from pyspark.sql import functions as F

    from retailmine.functions.parsing import customer_key, parse_number, parse_sale_time

    texts = [" 3", "2.0", "-35.00", "1e2", "1,5", "x", "", "NaN", "1e999", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [3.0, 2.0, -35.0, 100.0, None, None, None, None, None, 0.5]
    dates = ["2024-02-29", " 2023-02-28 23:59:59 ", "2023-02-30", "24/02/2023 10:00", "0000-00-00 00:00:00", "2023-01-01 24:00:00"]
    df = spark.createDataFrame([(t,) for t in dates], "t string")
    got = [r[0] for r in df.select(parse_sale_time("t")).collect()]
    assert got == [dt.datetime(2024, 2, 29), dt.datetime(2023, 2, 28, 23, 59, 59), None, None, None, None]
    ids = ["17", " 17", "017", "17.0", "1000000001.0", "abc", None]
    df = spark.createDataFrame([(t,) for t in ids], "t string")
    got = [r[0] for r in df.select(customer_key(F.col("t"))).collect()]
    assert got == ["17", "17", "17", "17", "1000000001", None, None]


def test_repeated_rows_count_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "k string, v string")
    got = [(r.k, r.v, r.copies) for r in reports.repeated_rows(df).collect()]
    assert got == [("a", None, 2)]


def test_monthly_snapshot_ends_at_rfm_table(dirty):
    clean = cleaning.clean_sales_lines(dirty)
    snaps = rfm.rfm_monthly_snapshots(clean)
    last = max(r.snapshot_month for r in snaps.collect())
    final = {(r.customer_id, r.recency, r.frequency, r.monetary) for r in snaps.where(snaps.snapshot_month == last).collect()}
    table = {(r.customer_id, r.recency, r.frequency, r.monetary) for r in rfm.rfm_table(clean).collect()}
    assert final == table
    feb = {r.customer_id: (r.recency, r.frequency) for r in snaps.where(snaps.snapshot_month == dt.date(2024, 2, 1)).collect()}
    # Through February only A2 (2024-02-01 10:00) counts; its reference is one day later.
    assert feb == {"7": (1, 1)}
