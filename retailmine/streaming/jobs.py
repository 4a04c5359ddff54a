"""Streaming jobs: ingestion with quarantine, running RFM, daily revenue,
item co-purchase counts and watermarked hourly revenue.

Each `start_*` function starts a query over a folder of landed upload files
and returns it; `run_*` functions process everything available and return
the resulting table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from retailmine.functions.numeric import ntz_literal
from retailmine.functions.parsing import country_key
from retailmine.operators import cleaning
from retailmine.operators.rfm import money_sum, recency_days
from retailmine.streaming import store

# Declared schema of landed sales-line files (never inferred from the stream).
LINE_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", StringType()),
        StructField("invoice_date", StringType()),
        StructField("unit_price", StringType()),
        StructField("customer_id", StringType()),
        StructField("country", StringType()),
        StructField("source_file", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]

RFM_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("recency", LongType()),
        StructField("frequency", LongType()),
        StructField("monetary", DoubleType()),
    ]
)


def read_line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Landed upload files as a stream, oldest files first, with the declared schema."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
        .select(*LINE_COLUMNS)
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(stream: DataFrame, out_dir: str, name: str, handler, mode: str = "append") -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )


# Ingestion ---------------------------------------------------------------

def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Judge every arriving line on its own: kept lines to `clean`, rejected ones to `quarantine`."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = cleaning.tag_sales_lines(batch).persist()
        store.write_batch(cleaning.kept_from_tagged(tagged, LINE_COLUMNS), f"{out}/clean", batch_id)
        store.write_batch(cleaning.rejected_from_tagged(tagged, LINE_COLUMNS), f"{out}/quarantine", batch_id)
        tagged.unpersist()

    return _start(read_line_stream(spark, source_dir, max_files_per_trigger), out, "ingest", handle)


def run_ingest(spark: SparkSession, source_dir: str, out_dir: str, **kw) -> tuple[DataFrame, DataFrame]:
    """Ingest everything available; returns the (clean, quarantine) tables."""
    _run(start_ingest(spark, source_dir, out_dir, **kw))
    out = out_dir.rstrip("/")
    clean = spark.read.parquet(f"{out}/clean").drop("batch")
    quarantine = spark.read.parquet(f"{out}/quarantine").drop("batch")
    return clean, quarantine


# First-seen keys -------------------------------------------------------------

def with_first_seen(lines: DataFrame, *keys: list[str]) -> DataFrame:
    """The stream's lines, and a row of its own for each combination of keys when it is first seen.

    `first_of` says which of the `keys` such a row is for; its other columns are null. Spark's
    state store remembers the combinations, so a batch only looks up those that it holds.
    """
    marked = lines.withColumn("first_of", F.lit(None).cast("int"))
    for number, key in enumerate(keys):
        first = lines.select(*key).dropna().dropDuplicates(key).withColumn("first_of", F.lit(number))
        marked = marked.unionByName(first, allowMissingColumns=True)
    return marked


# Running RFM ---------------------------------------------------------------

def rfm_delta(batch: DataFrame) -> DataFrame:
    """Per customer in the batch: last purchase, money and invoices not seen before."""
    return batch.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        money_sum("total_price").alias("monetary"),
        F.count("first_of").alias("frequency"),
    )


def rfm_merge() -> list:
    """How customer accumulators combine across batches."""
    return [
        F.max("last_purchase").alias("last_purchase"),
        money_sum("monetary").alias("monetary"),
        F.sum("frequency").alias("frequency"),
    ]


def rfm_from_state(state: DataFrame) -> DataFrame:
    """RFM rows from customer accumulators, recency against the latest purchase + 1 day."""
    row = state.agg(F.max("last_purchase")).first()
    if row is None or row[0] is None:
        return state.sparkSession.createDataFrame([], "customer_id string, recency bigint, frequency bigint, monetary double")
    reference = ntz_literal(row[0]) + F.expr("INTERVAL 1 DAY")
    return state.where(F.col("monetary") >= 0).select(
        "customer_id",
        recency_days(F.col("last_purchase"), reference).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def start_rfm(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Keep per-customer accumulators across batches and write the RFM table after each batch."""
    out = out_dir.rstrip("/")
    clean = cleaning.clean_sales_lines(read_line_stream(spark, source_dir, max_files_per_trigger))
    lines = clean.select("customer_id", "invoice_no", "invoice_date", "total_price")

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = store.merge_state(spark, f"{out}/state/customers", batch_id, rfm_delta(batch), ["customer_id"], rfm_merge())
        store.write_batch(rfm_from_state(state), f"{out}/rfm", batch_id)

    return _start(with_first_seen(lines, ["customer_id", "invoice_no"]), out, "rfm", handle)


def run_rfm(spark: SparkSession, source_dir: str, out_dir: str, **kw) -> DataFrame:
    """Process everything available; returns the RFM table after the last batch."""
    _run(start_rfm(spark, source_dir, out_dir, **kw))
    return store.latest(spark, f"{out_dir.rstrip('/')}/rfm", RFM_SCHEMA)


# Daily revenue ------------------------------------------------------------

def daily_merge() -> list:
    """How daily totals combine across batches."""
    return [
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_invoices").alias("n_invoices"),
        F.sum("n_customers").alias("n_customers"),
        money_sum("revenue").alias("revenue"),
    ]

DAILY_SCHEMA = StructType(
    [
        StructField("sale_date", DateType()),
        StructField("n_lines", LongType()),
        StructField("n_invoices", LongType()),
        StructField("n_customers", LongType()),
        StructField("revenue", DoubleType()),
    ]
)


def daily_delta(batch: DataFrame) -> DataFrame:
    """Per sale date in the batch: lines, money, and invoices and customers new to that date."""
    return batch.groupBy("sale_date").agg(
        F.count(F.when(F.col("first_of").isNull(), 1)).alias("n_lines"),
        F.count(F.when(F.col("first_of") == 0, 1)).alias("n_invoices"),
        F.count(F.when(F.col("first_of") == 1, 1)).alias("n_customers"),
        money_sum("total_price").alias("revenue"),
    )


def start_daily_revenue(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Keep a table of totals per sale date, updated by each batch (late lines included)."""
    out = out_dir.rstrip("/")
    clean = cleaning.clean_sales_lines(read_line_stream(spark, source_dir, max_files_per_trigger))
    lines = clean.select(F.to_date("invoice_date").alias("sale_date"), "invoice_no", "customer_id", "total_price")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge_state(spark, f"{out}/daily", batch_id, daily_delta(batch), ["sale_date"], daily_merge())

    return _start(with_first_seen(lines, ["sale_date", "invoice_no"], ["sale_date", "customer_id"]), out, "daily", handle)


def run_daily_revenue(spark: SparkSession, source_dir: str, out_dir: str, **kw) -> DataFrame:
    """Process everything available; returns the daily table after the last batch."""
    _run(start_daily_revenue(spark, source_dir, out_dir, **kw))
    return store.latest(spark, f"{out_dir.rstrip('/')}/daily", DAILY_SCHEMA)


# Item co-purchase counts -------------------------------------------------

PAIR_SCHEMA = StructType(
    [StructField("item_a", StringType()), StructField("item_b", StringType()), StructField("n_baskets", LongType())]
)


def item_changes(invoices: DataFrame) -> DataFrame:
    """The items that are new to an invoice and those it had before, from its `items` with the batches that brought them.

    An invoice only comes up when a batch has lines of it, so its latest items are of this batch.
    """
    latest = F.array_max(F.transform("items", lambda i: i["batch_time"]))
    earlier = F.array_distinct(F.transform(F.filter("items", lambda i: i["batch_time"] < F.col("latest")), lambda i: i["item"]))
    names = F.array_distinct(F.transform("items", lambda i: i["item"]))
    split = invoices.withColumn("latest", latest).select(names.alias("names"), earlier.alias("earlier"))
    return split.select(F.array_except("names", "earlier").alias("fresh"), "earlier")


def pair_delta(changes: DataFrame) -> DataFrame:
    """Pair counts added by `item_changes`: a pair gains a basket when at least one of its items is new to it."""
    first = changes.select("fresh", "earlier", F.explode("fresh").alias("x"))
    others = F.concat("earlier", F.filter("fresh", lambda y: y > F.col("x")))
    pairs = first.select("x", F.explode(others).alias("y"))
    return pairs.groupBy(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")).agg(F.count("*").alias("n_baskets"))


def start_item_pair_counts(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Keep the pair counts up to date as lines arrive. Each invoice's item set is in Spark's state store, so a batch reads only its own."""
    out = out_dir.rstrip("/")
    lines = cleaning.basket_lines(cleaning.clean_basket_lines(read_line_stream(spark, source_dir, max_files_per_trigger)))
    # All lines of a batch have one current time, also when the batch is done again.
    members = lines.select("invoice_no", F.struct(F.col("description").alias("item"), F.current_timestamp().alias("batch_time")).alias("member"))
    invoices = members.groupBy("invoice_no").agg(F.collect_set("member").alias("items"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = [F.sum("n_baskets").alias("n_baskets")]
        store.merge_state(spark, f"{out}/pairs", batch_id, pair_delta(item_changes(batch)), ["item_a", "item_b"], merged)

    return _start(invoices, out, "pairs", handle, "update")


def run_item_pair_counts(spark: SparkSession, source_dir: str, out_dir: str, **kw) -> DataFrame:
    """Process everything available; returns the pair counts after the last batch."""
    _run(start_item_pair_counts(spark, source_dir, out_dir, **kw))
    return store.latest(spark, f"{out_dir.rstrip('/')}/pairs", PAIR_SCHEMA)


# Watermarked hourly revenue ----------------------------------------------

def _postdated() -> Column:
    return F.coalesce(F.col("invoice_date") > F.col("ingested_at"), F.lit(False))


def start_postdated_lines(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Keep the lines dated after their arrival in `postdated`, for someone to correct."""
    out = out_dir.rstrip("/")
    clean = cleaning.clean_sales_lines(read_line_stream(spark, source_dir, max_files_per_trigger))
    return (
        clean.where(_postdated())
        .writeStream.format("parquet")
        .option("path", f"{out}/postdated")
        .option("checkpointLocation", f"{out}/_checkpoints/postdated")
        .trigger(availableNow=True)
        .start()
    )


def start_hourly_revenue(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    lateness: str = "6 hours",
    max_files_per_trigger: int = 64,
) -> StreamingQuery:
    """Hourly revenue per country, each hour written once the watermark passes it.

    Event time is the sale time. Lines arriving after their hour was
    finalised (sale time older than the latest seen minus `lateness`) are
    dropped by the watermark, so every hour is written exactly once. Lines dated after their
    arrival take no part, as one wrong year would end every hour; see `start_postdated_lines`.
    """
    out = out_dir.rstrip("/")
    clean = cleaning.clean_sales_lines(read_line_stream(spark, source_dir, max_files_per_trigger))
    timed = clean.where(~_postdated()).select(
        F.col("invoice_date").cast("timestamp").alias("event_time"),
        country_key("country").alias("country_key"),
        "total_price",
    )
    hourly = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "country_key")
        .agg(F.count("*").alias("n_lines"), money_sum("total_price").alias("revenue"))
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
            "country_key",
            "n_lines",
            "revenue",
        )
    )
    return (
        hourly.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/hourly")
        .option("checkpointLocation", f"{out}/_checkpoints/hourly")
        .trigger(availableNow=True)
        .start()
    )


def run_hourly_revenue(spark: SparkSession, source_dir: str, out_dir: str, **kw) -> DataFrame:
    """Process everything available; returns the finalised hours. Postdated lines go to a table beside them."""
    _run(start_postdated_lines(spark, source_dir, out_dir))
    _run(start_hourly_revenue(spark, source_dir, out_dir, **kw))
    return spark.read.parquet(f"{out_dir.rstrip('/')}/hourly")
