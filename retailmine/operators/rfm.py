"""Recency, frequency and monetary value (RFM) per customer.

The heavy step is one aggregation of the cleaned lines by customer. Spark
combines map-side before the shuffle, so a wholesale account that holds a
large share of all lines still sends one partial row per task; the distinct
invoice count is planned as a first aggregation on (customer, invoice) that
spreads the hot customer's invoices over many tasks.

Money is summed as DECIMAL, so totals do not depend on the order rows meet;
amounts too large for that are added as doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from retailmine.functions.numeric import ntz_literal
from retailmine.functions.parsing import country_key
from retailmine.sources.workspace import stored

MONEY = "decimal(38,10)"


# Amounts from here on have no exact cents as doubles; ten trillion smaller ones fit MONEY.
EXACT_BELOW = 1e15


def money_sum(c: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum of money as a double; 0 for no amount.

    Amounts below EXACT_BELOW are added as DECIMAL, in any order with one result.
    Sums can be summed again: a double and its shortest text name the same amount.
    """
    col = F.col(c) if isinstance(c, str) else c
    exact = F.abs(col) < F.lit(EXACT_BELOW)
    parts = [F.sum(F.when(exact, col).cast(MONEY)), F.sum(F.when(~exact, col))]
    if over is not None:
        parts = [p.over(over) for p in parts]
    return F.coalesce(parts[0].cast("double"), F.lit(0.0)) + F.coalesce(parts[1], F.lit(0.0))


def customer_activity(
    clean: DataFrame, keys: tuple[str, ...] = ("customer_id",)
) -> DataFrame:
    """Per key: last purchase time, distinct invoices and summed line totals."""
    return clean.groupBy(*keys).agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        money_sum("total_price").alias("monetary"),
    )


def reference_date(activity: DataFrame) -> tuple[dt.datetime, Column]:
    """(latest sale, latest sale + 1 day) over per-customer last purchases.

    Spark adds the day, as a sale on the last day of year 9999 is beyond Python's dates then.

    Reads the already aggregated activity table, one row per customer.
    """
    row = activity.agg(F.max("last_purchase").alias("latest")).first()
    if row is None or row["latest"] is None:
        raise ValueError("no valid sale to measure recency from")
    latest = row["latest"]
    return latest, ntz_literal(latest) + F.expr("INTERVAL 1 DAY")


def reference_date_table(clean: DataFrame) -> DataFrame:
    """One row: latest_sale and reference_date = latest_sale + 24 hours."""
    latest = F.max("invoice_date")
    return clean.agg(latest.alias("latest_sale")).select(
        "latest_sale", (F.col("latest_sale") + F.expr("INTERVAL 1 DAY")).alias("reference_date")
    )


def recency_days(last: Column, reference: Column) -> Column:
    """Whole 24-hour periods from the last purchase to the reference time."""
    return F.timestamp_diff("DAY", last, reference)


def rfm_from_activity(activity: DataFrame, reference: dt.datetime | Column, keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """RFM rows from customer activity; customers with negative monetary are left out."""
    ref = reference if isinstance(reference, Column) else ntz_literal(reference)
    return activity.where(F.col("monetary") >= 0).select(
        *keys,
        recency_days(F.col("last_purchase"), ref).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary"),
    )


def rfm_table(clean: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Recency (days), frequency (distinct invoices) and monetary (sum) per customer.

    Pass an already computed (and persisted) `activity` to avoid aggregating
    the lines twice: once for the reference date, once for the rows.
    """
    activity = activity if activity is not None else customer_activity(clean)
    _, ref = reference_date(activity)
    return rfm_from_activity(activity, ref)


def rfm_by_country(clean: DataFrame) -> DataFrame:
    """RFM of each customer within each upper-cased country, against the global reference date."""
    keys = ("customer_id", "country_key")
    activity = customer_activity(clean.withColumn("country_key", country_key("country")), keys)
    _, ref = reference_date(activity)
    return rfm_from_activity(activity, ref, keys)


def rfm_monthly_snapshots(clean: DataFrame) -> DataFrame:
    """RFM as it stood at the end of every month, from the first to the last sale month.

    Each month's snapshot holds the lines dated before the next month starts,
    with its own reference date (latest sale so far + 1 day). Built from
    per-(customer, month) aggregates and running totals over months within
    each customer, never by re-reading the lines once per month.
    """
    month = F.trunc("invoice_date", "month").alias("month")
    # The lines are read once; all that follows needs only a row for each invoice and month.
    invoices = stored(
        clean.groupBy("customer_id", "invoice_no", month).agg(
            F.max("invoice_date").alias("last_in_month"), money_sum("total_price").alias("spent")
        ),
        "invoice-months",
    )
    span = invoices.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    if span is None or span["lo"] is None:
        raise ValueError("no valid sale to build snapshots from")
    last_month = span["hi"]

    # An invoice counts in frequency from the first month it appears in.
    earlier = F.lag("month").over(Window.partitionBy("customer_id", "invoice_no").orderBy("month"))
    monthly = invoices.withColumn("is_new", earlier.isNull()).groupBy("customer_id", "month").agg(
        F.max("last_in_month").alias("last_in_month"),
        money_sum("spent").alias("spent"),
        F.count_if("is_new").alias("new_invoices"),
    )
    so_far = Window.partitionBy("customer_id").orderBy("month")  # one row a month
    following = F.lead("month").over(so_far)
    running = monthly.select(
        "customer_id",
        F.max("last_in_month").over(so_far).alias("last_purchase"),
        F.sum("new_invoices").over(so_far).alias("frequency"),
        money_sum("spent", so_far).alias("monetary"),
        "month",
        F.coalesce(F.add_months(following, -1), F.lit(last_month)).alias("until"),
    )
    # A customer's figures hold until the month before their next purchase.
    running = running.withColumn("month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))

    # Reference date of each snapshot: latest sale up to that month + 1 day (a row per month).
    month_max = invoices.groupBy("month").agg(F.max("last_in_month").alias("latest"))
    mw = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    refs = month_max.select(
        "month", (F.max("latest").over(mw) + F.expr("INTERVAL 1 DAY")).alias("reference")
    )
    all_months = clean.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(span["lo"]), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    refs = all_months.join(refs, "month", "left").select(
        "month",
        F.max("reference").over(mw).alias("reference"),
    )
    out = running.join(F.broadcast(refs), "month").where(F.col("monetary") >= 0)
    return out.select(
        F.col("month").alias("snapshot_month"),
        "customer_id",
        recency_days(F.col("last_purchase"), F.col("reference")).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )
