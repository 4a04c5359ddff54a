"""Sales-line jobs: ingestion with quarantine, line reports and RFM tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmine.functions.parsing import country_key, customer_key, parse_number, parse_sale_time
from retailmine.operators import cleaning, reports, rfm
from retailmine.sources import csv
from retailmine.sources.columns import require_rows
from retailmine.sources.tables import read_table
from retailmine.sources.workspace import new_work_dir

LINES_TABLE = "invoice_lines"


def ingest_sales_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes the usable lines to `<out_dir>/clean` and the rejected ones to `<out_dir>/quarantine`.

    Both tables are always written whole from `lines` and replace what was there, so a job
    started again after a stop neither loses nor repeats a line. The two writes run side by side.
    Returns (clean lines, quarantined lines) read back from the tables.
    """
    parts = {"clean": cleaning.clean_sales_lines(lines), "quarantine": cleaning.quarantine_sales_lines(lines)}
    paths = [f"{out_dir.rstrip('/')}/{name}" for name in parts]
    with ThreadPoolExecutor(len(parts)) as pool:
        list(pool.map(lambda part, path: part.write.mode("overwrite").parquet(path), parts.values(), paths))
    clean, rejected = map(spark.read.parquet, paths)
    require_rows(clean, "sales cleaning kept no line")
    return clean, rejected


def _ingested(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, tables_dir, LINES_TABLE)
    return ingest_sales_lines(spark, lines, new_work_dir(spark, job))


def ingest_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales lines: typed values, normalised customer ids and a line total."""
    return _ingested(spark, tables_dir, "ingest")[0]


def quarantine_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales lines the cleaning rejects, each with its first failing check."""
    return _ingested(spark, tables_dir, "ingest")[1]


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lazily cleaned sales lines (no table written), for jobs that aggregate them at once."""
    return cleaning.clean_sales_lines(read_table(spark, tables_dir, LINES_TABLE))


def ingest_lines_for_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket cleaning of the sales lines, written as a table and read back."""
    lines = read_table(spark, tables_dir, LINES_TABLE)
    path = f"{new_work_dir(spark, 'basket-lines')}/lines"
    cleaning.clean_basket_lines(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def normalize_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw customer id text with its grouping key and how many lines carry it."""
    lines = read_table(spark, tables_dir, LINES_TABLE)
    return reports.value_counts(lines, "customer_id").select(
        "customer_id", customer_key("customer_id").alias("customer_key"), "lines"
    )


def parse_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw sale-date text, how it parses and how many lines carry it."""
    lines = read_table(spark, tables_dir, LINES_TABLE)
    return reports.value_counts(lines, "invoice_date").select(
        "invoice_date", parse_sale_time("invoice_date").alias("parsed"), "lines"
    )


def parse_line_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw quantity and unit-price text, the number it reads as, and its line count."""
    lines = read_table(spark, tables_dir, LINES_TABLE)
    long_form = lines.select(
        F.explode(
            F.array(
                F.struct(F.lit("quantity").alias("field"), F.col("quantity").alias("text")),
                F.struct(F.lit("unit_price").alias("field"), F.col("unit_price").alias("text")),
            )
        ).alias("v")
    ).select("v.field", "v.text")
    counted = long_form.groupBy("field", "text").agg(F.count("*").alias("lines"))
    return counted.select("field", "text", parse_number("text").alias("value"), "lines")


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of lines identical in every column that were uploaded more than once."""
    return reports.repeated_rows(read_table(spark, tables_dir, LINES_TABLE), "copies")


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrived more than a day after their sale."""
    return reports.late_lines(read_table(spark, tables_dir, LINES_TABLE))


def rfm_reference_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid sale and the reference date one day later."""
    return rfm.reference_date_table(clean_lines(spark, tables_dir))


def write_rfm_table(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Compute the RFM table, write it under `out_dir` and return it read back.

    The per-customer aggregate is kept between the two actions that use it
    (the reference date and the written rows), so the lines are read once.
    """
    activity = rfm.customer_activity(clean).persist(StorageLevel.MEMORY_AND_DISK)
    table = rfm.rfm_table(clean, activity)
    path = f"{out_dir.rstrip('/')}/rfm"
    table.write.mode("overwrite").parquet(path)
    activity.unpersist()
    stored = spark.read.parquet(path)
    require_rows(stored, "RFM table has no customer")
    return stored


def rfm_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every customer, written as a table."""
    return write_rfm_table(spark, clean_lines(spark, tables_dir), new_work_dir(spark, "rfm"))


def rfm_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM of each customer within each country they bought in, written as a table."""
    clean = clean_lines(spark, tables_dir).withColumn("country_key", country_key("country"))
    keys = ("customer_id", "country_key")
    activity = rfm.customer_activity(clean, keys).persist(StorageLevel.MEMORY_AND_DISK)
    _, ref = rfm.reference_date(activity)
    path = f"{new_work_dir(spark, 'rfm-country')}/rfm_by_country"
    rfm.rfm_from_activity(activity, ref, keys).write.mode("overwrite").parquet(path)
    activity.unpersist()
    return spark.read.parquet(path)


def rfm_monthly_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The RFM table as it stood at the end of every month."""
    return rfm.rfm_monthly_snapshots(clean_lines(spark, tables_dir))



# DuckDB statements of what the sales queries return, over the raw tables
# registered as views under their own names. Tests compare the jobs with them.

def _num_sql(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _ts_sql(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN TRY_CAST({t} AS TIMESTAMP) END)"
    )


def _key_sql(x: str) -> str:
    return f"(CASE WHEN {_num_sql(x)} IS NOT NULL THEN CAST(CAST(trunc({_num_sql(x)}) AS BIGINT) AS VARCHAR) END)"


PARSED_LINES_SQL = f"""
SELECT *, {_num_sql('quantity')} AS q_, {_num_sql('unit_price')} AS p_, {_ts_sql('invoice_date')} AS ts_,
       {_key_sql('customer_id')} AS ck_,
       CASE WHEN {_ts_sql('invoice_date')} IS NULL THEN 'bad_date'
            WHEN invoice_no IS NULL THEN 'no_invoice'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN {_key_sql('customer_id')} IS NULL THEN 'bad_customer'
            WHEN {_num_sql('quantity')} IS NULL OR {_num_sql('unit_price')} IS NULL THEN 'bad_number'
            WHEN {_num_sql('quantity')} <= 0 OR {_num_sql('unit_price')} < 0 THEN 'not_positive'
       END AS reason_
FROM invoice_lines
"""

CLEAN_LINES_SQL = f"""
SELECT invoice_no, stock_code, description, q_ AS quantity, ts_ AS invoice_date, p_ AS unit_price,
       ck_ AS customer_id, country, source_file, ingested_at, q_ * p_ AS total_price
FROM ({PARSED_LINES_SQL}) WHERE reason_ IS NULL
"""

QUARANTINED_LINES_SQL = f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       source_file, ingested_at, reason_ AS reason
FROM ({PARSED_LINES_SQL}) WHERE reason_ IS NOT NULL
"""

BASKET_LINES_SQL = f"""
SELECT invoice_no, stock_code, description, {_num_sql('quantity')} AS quantity, {_ts_sql('invoice_date')} AS invoice_date,
       {_num_sql('unit_price')} AS unit_price, customer_id, country, source_file, ingested_at,
       {_num_sql('quantity')} * {_num_sql('unit_price')} AS total_price
FROM invoice_lines
WHERE customer_id IS NOT NULL AND {_num_sql('quantity')} > 0 AND {_num_sql('unit_price')} > 0
"""

CUSTOMER_KEYS_SQL = f"""
SELECT customer_id, {_key_sql('customer_id')} AS customer_key, count(*) AS lines
FROM invoice_lines GROUP BY customer_id
"""

SALE_TIMES_SQL = f"""
SELECT invoice_date, {_ts_sql('invoice_date')} AS parsed, count(*) AS lines
FROM invoice_lines GROUP BY invoice_date
"""

LINE_NUMBERS_SQL = f"""
SELECT 'quantity' AS field, quantity AS text, {_num_sql('quantity')} AS value, count(*) AS lines
FROM invoice_lines GROUP BY quantity
UNION ALL
SELECT 'unit_price', unit_price, {_num_sql('unit_price')}, count(*) FROM invoice_lines GROUP BY unit_price
"""

REPEATED_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       source_file, ingested_at, count(*) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
"""

LATE_LINES_SQL = f"""
SELECT invoice_no, stock_code, customer_id, source_file, sale_time, ingested_at,
       (epoch_us(ingested_at) - epoch_us(sale_time)) / 3600000000.0 AS delay_hours
FROM (SELECT *, {_ts_sql('invoice_date')} AS sale_time FROM invoice_lines)
WHERE sale_time IS NOT NULL AND epoch_us(ingested_at) - epoch_us(sale_time) > 86400000000
"""

REFERENCE_DATE_SQL = f"""
SELECT max(invoice_date) AS latest_sale, max(invoice_date) + INTERVAL 1 DAY AS reference_date
FROM ({CLEAN_LINES_SQL})
"""

RFM_TABLE_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
ref AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS r FROM clean)
SELECT customer_id, (epoch_us(r) - epoch_us(max(invoice_date))) // 86400000000 AS recency,
       count(DISTINCT invoice_no) AS frequency,
       CAST(sum(CAST(total_price AS DECIMAL(38,10))) AS DOUBLE) AS monetary
FROM clean, ref GROUP BY customer_id, r HAVING sum(total_price) >= 0
"""

RFM_BY_COUNTRY_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
ref AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS r FROM clean)
SELECT customer_id, upper(country) AS country_key,
       (epoch_us(r) - epoch_us(max(invoice_date))) // 86400000000 AS recency,
       count(DISTINCT invoice_no) AS frequency,
       CAST(sum(CAST(total_price AS DECIMAL(38,10))) AS DOUBLE) AS monetary
FROM clean, ref GROUP BY customer_id, upper(country), r HAVING sum(total_price) >= 0
"""

RFM_MONTHLY_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
months AS (
  SELECT CAST(m AS DATE) AS month FROM (
    SELECT unnest(generate_series(date_trunc('month', min(invoice_date)), date_trunc('month', max(invoice_date)),
                                  INTERVAL 1 MONTH)) AS m FROM clean)),
snap AS (SELECT month, c.* FROM months JOIN clean c ON c.invoice_date < month + INTERVAL 1 MONTH),
ref AS (SELECT month, max(invoice_date) + INTERVAL 1 DAY AS r FROM snap GROUP BY month)
SELECT s.month AS snapshot_month, customer_id,
       (epoch_us(r) - epoch_us(max(invoice_date))) // 86400000000 AS recency,
       count(DISTINCT invoice_no) AS frequency,
       CAST(sum(CAST(total_price AS DECIMAL(38,10))) AS DOUBLE) AS monetary
FROM snap s JOIN ref USING (month) GROUP BY s.month, customer_id, r HAVING sum(total_price) >= 0
"""


EXPORTED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "source_file",
)


def export_import_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales lines written as headed CSV into a new folder and read back as text."""
    lines = read_table(spark, tables_dir, LINES_TABLE).select(*EXPORTED_COLUMNS)
    path = f"{new_work_dir(spark, 'csv')}/invoice_lines"
    csv.write_csv(lines, path)
    return csv.read_csv_text(spark, path, EXPORTED_COLUMNS, multi_line=True)

EXPORT_IMPORT_CSV_SQL = f"""
SELECT {', '.join(
    f"CASE WHEN {c} = '' OR {c} IN ({', '.join(repr(t) for t in csv.MISSING_TOKENS)}) THEN NULL ELSE {c} END AS {c}"
    for c in EXPORTED_COLUMNS)}
FROM invoice_lines
"""


def import_typed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly advertising figures written as headed CSV and imported with types found from the values."""
    path = f"{new_work_dir(spark, 'csv')}/ad_weeks"
    csv.write_csv(read_table(spark, tables_dir, "ad_weeks"), path)
    return csv.read_csv(spark, path, multi_line=True, times=False)


IMPORT_TYPED_CSV_SQL = f"""
SELECT ad_id, {', '.join(
    f"CASE WHEN {c} = '' OR {c} IN ({', '.join(repr(t) for t in csv.MISSING_TOKENS)}) THEN NULL ELSE {c} END AS {c}"
    for c in ("region", "channel"))},
       strftime(week_start, '%Y-%m-%d') AS week_start,
       CASE WHEN NOT isnan(advertising) THEN advertising END AS advertising,
       CASE WHEN NOT isnan(sales) THEN sales END AS sales
FROM ad_weeks
"""
