"""Cleaning of raw uploaded sales lines.

Raw lines arrive as text exactly as uploaded. Two cleanings exist:

* the segmentation cleaning (`clean_sales_lines`) keeps a line only when its
  date, invoice, customer and numbers are all usable, normalises the customer
  id and rejects the rest with a reason (`quarantine_sales_lines`);
* the basket cleaning (`clean_basket_lines`) keeps member lines with positive
  quantity and price and tolerates a bad date.

Both are one projection and filter over the scan: no shuffle, and Catalyst
fuses them into the Parquet reader's whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmine.functions.parsing import customer_key, parse_number, parse_sale_time
from retailmine.sources.columns import require_columns

REQUIRED_SALES_COLUMNS = ("invoice_no", "invoice_date", "customer_id")

# Rejection reasons, in the order the checks are applied.
REJECTION_REASONS = (
    "bad_date",
    "no_invoice",
    "no_customer",
    "bad_customer",
    "bad_number",
    "not_positive",
)

_QTY = "__quantity"
_PRICE = "__unit_price"
_TS = "__invoice_date"
_CUST = "__customer_key"
_REASON = "reason"


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of `columns`."""
    return df.dropna(subset=list(columns))


def filter_valid_lines(
    df: DataFrame, quantity: str = "quantity", price: str = "unit_price", allow_zero_price: bool = True
) -> DataFrame:
    """Keep lines with quantity > 0 and price >= 0 (or > 0 without `allow_zero_price`)."""
    price_ok = F.col(price) >= 0 if allow_zero_price else F.col(price) > 0
    return df.where((F.col(quantity) > 0) & price_ok)


def add_line_total(
    df: DataFrame, quantity: str = "quantity", price: str = "unit_price", out: str = "total_price"
) -> DataFrame:
    """Line total = quantity * price."""
    return df.withColumn(out, F.col(quantity) * F.col(price))


def _has_numbers(df: DataFrame) -> bool:
    return "quantity" in df.columns and "unit_price" in df.columns


def tag_sales_lines(lines: DataFrame) -> DataFrame:
    """Raw lines plus their parsed values and the first reason each would be rejected.

    `reason` is NULL for lines the segmentation cleaning keeps. When the
    quantity or price column is absent every line counts as one unit at
    price one: totals are 1.0 and no line is judged on its numbers.
    """
    require_columns(lines, REQUIRED_SALES_COLUMNS, "sales lines")
    numbers = _has_numbers(lines)
    qty = parse_number("quantity") if "quantity" in lines.columns else F.lit(1.0)
    price = parse_number("unit_price") if "unit_price" in lines.columns else F.lit(1.0)
    if not numbers:
        qty, price = F.lit(1.0), F.lit(1.0)
    tagged = lines.select(
        "*",
        qty.alias(_QTY),
        price.alias(_PRICE),
        parse_sale_time("invoice_date").alias(_TS),
        customer_key("customer_id").alias(_CUST),
    )
    checks: list[tuple[Column, str]] = [
        (F.col(_TS).isNull(), "bad_date"),
        (F.col("invoice_no").isNull(), "no_invoice"),
        (F.col("customer_id").isNull(), "no_customer"),
        (F.col(_CUST).isNull(), "bad_customer"),
    ]
    if numbers:
        checks += [
            (F.col(_QTY).isNull() | F.col(_PRICE).isNull(), "bad_number"),
            ((F.col(_QTY) <= 0) | (F.col(_PRICE) < 0), "not_positive"),
        ]
    reason: Column = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return tagged.withColumn(_REASON, reason)


def kept_from_tagged(tagged: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Typed, normalised kept lines out of `tag_sales_lines` output."""
    replaced = {
        "quantity": F.col(_QTY).alias("quantity"),
        "unit_price": F.col(_PRICE).alias("unit_price"),
        "invoice_date": F.col(_TS).alias("invoice_date"),
        "customer_id": F.col(_CUST).alias("customer_id"),
    }
    cols = [replaced.get(c, F.col(c)) for c in input_columns]
    for extra in ("quantity", "unit_price"):
        if extra not in input_columns:
            cols.append(replaced[extra])
    total = (F.col(_QTY) * F.col(_PRICE)).alias("total_price")
    return tagged.where(F.col(_REASON).isNull()).select(*cols, total)


def rejected_from_tagged(tagged: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Raw rejected lines with their reason out of `tag_sales_lines` output."""
    return tagged.where(F.col(_REASON).isNotNull()).select(*input_columns, _REASON)


def clean_sales_lines(lines: DataFrame) -> DataFrame:
    """Lines usable for segmentation, typed, with customer ids normalised and a line total.

    Kept: a valid sale date, an invoice, a customer id that reads as a
    number, finite quantity > 0 and price >= 0. Repeated lines stay repeated.
    """
    return kept_from_tagged(tag_sales_lines(lines), lines.columns)


def quarantine_sales_lines(lines: DataFrame) -> DataFrame:
    """Every line `clean_sales_lines` rejects, unchanged, with the first failing check."""
    return rejected_from_tagged(tag_sales_lines(lines), lines.columns)


def clean_basket_lines(lines: DataFrame) -> DataFrame:
    """Member lines with finite quantity > 0 and price > 0, for basket analysis.

    The customer id text is kept as is; a bad or missing date gives NULL
    instead of dropping the line.
    """
    require_columns(lines, ("customer_id", "quantity", "unit_price"), "sales lines")
    replaced = {
        "quantity": parse_number("quantity").alias("quantity"),
        "unit_price": parse_number("unit_price").alias("unit_price"),
    }
    if "invoice_date" in lines.columns:
        replaced["invoice_date"] = parse_sale_time("invoice_date").alias("invoice_date")
    typed = lines.select(*[replaced.get(c, F.col(c)) for c in lines.columns])
    kept = typed.where(F.col("customer_id").isNotNull())
    kept = filter_valid_lines(kept, allow_zero_price=False)
    return add_line_total(kept)


def basket_lines(clean_basket: DataFrame, invoice: str = "invoice_no", item: str = "description") -> DataFrame:
    """Cleaned basket lines that name both an invoice and an item."""
    return drop_missing(clean_basket, [invoice, item])
