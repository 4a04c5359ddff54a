"""Single odd values in sales lines that once failed or bent whole jobs; all values are made up."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from retailmine.functions import parsing
from retailmine.operators import rfm
from retailmine.plans import sales


def test_ids_and_dates_are_read_to_the_letter(spark):
    ids = {"123456789012345678901234567890": "123456789012345678901234567890", "16.99999999999999999999": "16", "007.0": "7",
           "-0": "0", "-5": "-5", "000": "0", "1e3": "1000", "12\n": None, "x": None, "": None, None: None}
    rows = spark.createDataFrame([(i,) for i in ids], "t string").select("t", parsing.customer_key("t").alias("k")).collect()
    assert {r.t: r.k for r in rows} == ids
    dates = spark.createDataFrame([("2023-01-01\n",), ("2023-01-01",)], "t string")
    assert [r[0] for r in dates.select(parsing.parse_sale_time("t")).collect()] == [None, dt.datetime(2023, 1, 1)]


def test_a_placeholder_date_does_not_fail_the_job(spark):
    lines = spark.createDataFrame(
        [("1", "a", "9999-12-31", 2.0), ("1", "b", "2023-01-01", 3.0), ("2", "c", "9999-12-30", 1.0)],
        "customer_id string, invoice_no string, d string, total_price double",
    ).withColumn("invoice_date", F.col("d").cast("timestamp_ntz"))
    found = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in rfm.rfm_table(lines).collect()}
    assert found == {"1": (1, 2, 5.0), "2": (2, 1, 1.0)}


def test_amounts_beyond_decimals_are_added(spark):
    rows = [("a", 1e30), ("a", 1e30), ("a", 0.1), ("b", 0.1), ("b", 0.2), ("c", None), ("d", 1e308), ("d", 1e308)]
    df = spark.createDataFrame(rows, "k string, v double")
    assert dict(df.groupBy("k").agg(rfm.money_sum("v")).collect()) == {"a": 2e30, "b": 0.3, "c": 0.0, "d": float("inf")}


def test_ingestion_writes_what_it_was_given(spark):
    columns = "invoice_no string, invoice_date string, customer_id string, quantity string, unit_price string"
    good, bad = ("A1", "2024-01-01", "7.0", "2", "1.5"), ("A2", "never", "8", "1", "1")
    folder = tempfile.mkdtemp(prefix="ingest-test-")
    for n in (1, 3):  # the second call gets other lines for the same folder
        clean, rejected = sales.ingest_sales_lines(spark, spark.createDataFrame([good] * n + [bad], columns), folder)
        assert [tuple(r) for r in clean.collect()] == [("A1", dt.datetime(2024, 1, 1), "7", 2.0, 1.5, 3.0)] * n
        assert [tuple(r) for r in rejected.collect()] == [(*bad, "bad_date")]
    assert spark.read.parquet(f"{folder}/quarantine").columns == [*rejected.columns]
    with pytest.raises(ValueError, match="kept no line"):
        sales.ingest_sales_lines(spark, spark.createDataFrame([bad], columns), folder)
