"""Incremental RFM: merge newly arrived sales lines into a stored RFM table.

Lines are applied by the calendar day they arrived (`ingested_at`), in day
order. Every run writes one folder, `run=<number>`, with

* `lines`: money and latest purchase per customer, invoice and arrival day;
* `invoices`: the (customer, invoice) pairs never seen before, with the day
  they were first seen, so an invoice whose lines arrive on several days counts once;
* `deltas`: what each arrival day adds to each customer;
* `customers`: the rows of the stored table that changed, in parts by a hash of the customer;
* `parts`: the parts written, which replace those of earlier runs, so a run with few customers writes few of them;
* `days`: the arrival days applied, with or without usable lines.

`days` is written last and makes the run count. A run that stopped earlier is
ignored and its folder overwritten by the next one, which starts at the first
day not yet applied. Days already applied are never applied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailmine.functions.numeric import ntz_literal
from retailmine.operators import cleaning
from retailmine.operators.rfm import money_sum, recency_days
from retailmine.sources.tables import read_table
from retailmine.sources.workspace import new_work_dir
from retailmine.streaming import jobs, store

TOTALS = "last_purchase timestamp_ntz, monetary double, frequency long"
SCHEMAS = {
    "days": "arrival_day int",
    "invoices": "customer_id string, invoice_no string, arrival_day int",
    "deltas": f"customer_id string, {TOTALS}, arrival_day int",
    "customers": f"customer_id string, {TOTALS}",
    "parts": "part int, run int",
}

#: Parts of the stored table; the same for all runs of a store.
PARTS = 128

#: Lines without an arrival time count as there before the first day; a later run takes no more of them.
BEFORE_ALL = 0


def _arrival_day() -> Column:
    return F.coalesce(F.date_format("ingested_at", "yyyyMMdd").cast("int"), F.lit(BEFORE_ALL))


def finished_runs(spark: SparkSession, store_dir: str) -> list[str]:
    """Folders of the runs whose days are all in the store, oldest first."""
    root, folders = store_dir.rstrip("/"), []
    while store.is_written(spark, f"{root}/run={len(folders)}/days"):
        folders.append(f"{root}/run={len(folders)}")
    return folders


def _read(spark: SparkSession, runs: list[str], part: str) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], SCHEMAS[part])
    return spark.read.schema(SCHEMAS[part]).parquet(*[f"{run}/{part}" for run in runs])


def _part() -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(PARTS)).cast("int").alias("part")


def _customers(spark: SparkSession, runs: list[str], parts: set[int] | None = None) -> DataFrame:
    """The stored table, or some of its parts: each as the last run that changed it wrote it."""
    latest = _read(spark, runs, "parts").groupBy("part").agg(F.max("run").alias("run")).collect()
    paths = [f"{runs[r['run']]}/customers/part={r['part']}" for r in latest if parts is None or r["part"] in parts]
    return spark.read.schema(SCHEMAS["customers"]).parquet(*paths) if paths else _read(spark, [], "customers")


def applied_days(spark: SparkSession, store_dir: str) -> list[int]:
    """Arrival days (yyyymmdd) already merged into the store, in order."""
    return sorted(r[0] for r in _read(spark, finished_runs(spark, store_dir), "days").collect())


def stored_rfm(spark: SparkSession, store_dir: str, through_day: int | None = None) -> DataFrame:
    """The stored RFM table, or the table as it stood after day `through_day`."""
    runs = finished_runs(spark, store_dir)
    if through_day is None:
        return jobs.rfm_from_state(_customers(spark, runs))
    deltas = _read(spark, runs, "deltas").where(F.col("arrival_day") <= F.lit(through_day))
    return jobs.rfm_from_state(deltas.groupBy("customer_id").agg(*jobs.rfm_merge()))


def rfm_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored RFM table as it stood after each applied arrival day, restored from what each day added.

    One row for each arrival day and customer known by then.
    """
    runs = finished_runs(spark, store_dir)
    # As many rows as days, so one task can number them.
    days = _read(spark, runs, "days").withColumn("n", F.row_number().over(Window.orderBy("arrival_day")))
    n_days = days.count()
    deltas = _read(spark, runs, "deltas").join(days, "arrival_day")
    so_far = Window.partitionBy("customer_id").orderBy("n")  # at most one row a day
    states = deltas.select(
        "customer_id",
        F.max("last_purchase").over(so_far).alias("last_purchase"),
        F.sum("frequency").over(so_far).alias("frequency"),
        money_sum("monetary", so_far).alias("monetary"),
        "n",
        (F.lead("n", 1, n_days + 1).over(so_far) - 1).alias("last"),  # the state holds until the customer's next day
    )
    states = states.withColumn("n", F.explode(F.sequence("n", "last")))
    latest = days.join(deltas.groupBy("n").agg(F.max("last_purchase").alias("latest")), "n", "left")
    reference = F.max("latest").over(Window.orderBy("n")) + F.expr("INTERVAL 1 DAY")
    dated = latest.select("n", F.try_to_date(F.col("arrival_day").cast("string"), "yyyyMMdd").alias("day"), reference.alias("reference"))
    # A row for each day, so the many states needn't be dealt anew to meet it.
    return states.join(F.broadcast(dated), "n").where("monetary >= 0 and day is not null").select(
        F.col("day").alias("arrival_day"),
        "customer_id",
        recency_days(F.col("last_purchase"), F.col("reference")).cast("bigint").alias("recency"),
        "frequency",
        "monetary",
    )


def upsert_rfm(spark: SparkSession, lines: DataFrame, store_dir: str, max_days: int | None = None) -> DataFrame:
    """Apply the pending arrival days of `lines` in day order; returns the stored RFM table.

    `max_days` limits how many pending days one run applies (one for a
    strictly daily schedule).
    """
    runs = finished_runs(spark, store_dir)
    done = _read(spark, runs, "days").agg(F.max("arrival_day")).first()[0]
    pending = lines
    if done is not None and done != BEFORE_ALL:
        next_day = dt.datetime.strptime(str(done), "%Y%m%d") + dt.timedelta(days=1)
        pending = lines.where(F.col("ingested_at") >= ntz_literal(next_day))
    elif done is not None:
        pending = lines.where(F.col("ingested_at").isNotNull())
    days = sorted(r[0] for r in pending.select(_arrival_day().alias("day")).distinct().collect())[:max_days]
    if not days:
        return stored_rfm(spark, store_dir)
    run = f"{store_dir.rstrip('/')}/run={len(runs)}"

    def write(part: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{run}/{part}")
        return spark.read.parquet(f"{run}/{part}")

    clean = cleaning.clean_sales_lines(pending.where(_arrival_day() <= F.lit(days[-1])))
    invoice = ["customer_id", "invoice_no"]
    per_day = write("lines", clean.groupBy(*invoice, _arrival_day().alias("arrival_day")).agg(
        F.max("invoice_date").alias("last_purchase"), money_sum("total_price").alias("monetary")
    ))
    first = per_day.groupBy(*invoice).agg(F.min("arrival_day").alias("arrival_day"))
    # The pairs of a new day are few: earlier ones are reduced to those before anything else is compared.
    seen = _read(spark, runs, "invoices").select(*invoice).join(per_day.select(*invoice), invoice, "left_semi")
    fresh = write("invoices", first.join(seen, invoice, "left_anti").select(*invoice, "arrival_day"))
    parts = per_day.select("customer_id", "arrival_day", "last_purchase", "monetary", F.lit(0).cast("long").alias("frequency"))
    counts = fresh.select(
        "customer_id", "arrival_day", F.lit(None).cast("timestamp_ntz").alias("last_purchase"),
        F.lit(0.0).alias("monetary"), F.lit(1).cast("long").alias("frequency"),
    )
    deltas = write("deltas", parts.unionByName(counts).groupBy("customer_id", "arrival_day").agg(*jobs.rfm_merge()))
    touched = {r["part"] for r in deltas.select(_part()).distinct().collect()}
    merged = _customers(spark, runs, touched).unionByName(deltas.drop("arrival_day")).groupBy("customer_id").agg(*jobs.rfm_merge())
    merged.select("*", _part()).repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{run}/customers")
    write("parts", spark.createDataFrame([(part, len(runs)) for part in touched], SCHEMAS["parts"]).coalesce(1))
    write("days", spark.createDataFrame([(day,) for day in days], SCHEMAS["days"]).coalesce(1))
    return stored_rfm(spark, store_dir)


def upsert_rfm_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM kept current by merging each arrival day's lines into a stored table."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    return upsert_rfm(spark, lines, new_work_dir(spark, "rfm-store"))


def rfm_store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after each arrival day, to check that applying lines day by day is right every day."""
    store_dir = new_work_dir(spark, "rfm-store")
    upsert_rfm(spark, read_table(spark, tables_dir, "invoice_lines"), store_dir)
    return rfm_history(spark, store_dir)
