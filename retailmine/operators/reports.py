"""Data-quality reports over raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmine.functions.parsing import parse_sale_time
from retailmine.operators.dealing import dealt


def value_counts(df: DataFrame, column: str, out: str = "lines") -> DataFrame:
    """Rows per distinct value of `column`, NULL included as its own value."""
    return df.groupBy(column).agg(F.count("*").alias(out))


def repeated_rows(df: DataFrame, out: str = "copies") -> DataFrame:
    """Sets of rows equal in every column (NULLs equal), with more than one member."""
    return (
        dealt(df, df.count(), *df.columns)
        .groupBy(*df.columns)
        .agg(F.count("*").alias(out))
        .where(F.col(out) > 1)
    )


def late_lines(
    lines: DataFrame, limit_hours: float = 24.0, sale: str = "invoice_date", arrival: str = "ingested_at"
) -> DataFrame:
    """Lines whose arrival is strictly more than `limit_hours` after their parsed sale time."""
    sale_time = parse_sale_time(sale)
    # Microseconds between two zone-less timestamps: no session time zone involved.
    delay_us = F.timestamp_diff("MICROSECOND", sale_time, F.col(arrival))
    limit_us = int(round(limit_hours * 3_600_000_000))
    return (
        lines.select(
            "invoice_no",
            "stock_code",
            "customer_id",
            "source_file",
            sale_time.alias("sale_time"),
            arrival,
            delay_us.alias("_delay_us"),
        )
        .where(F.col("_delay_us") > F.lit(limit_us))
        .select(
            "invoice_no",
            "stock_code",
            "customer_id",
            "source_file",
            "sale_time",
            F.col(arrival).alias("ingested_at"),
            (F.col("_delay_us") / F.lit(3_600_000_000.0)).alias("delay_hours"),
        )
    )
