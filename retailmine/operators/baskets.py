"""From cleaned sales lines to baskets, and item-level basket statistics.

The item is the description text exactly as printed (case and spaces
matter), not the stock code. Baskets are kept sparse, one sorted item array
per invoice; the invoice-by-item matrix comes in blocks of items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmine.operators.dealing import dealt
from retailmine.operators.features import sorted_positions
from retailmine.operators.rfm import money_sum

# Items in one block of the boolean matrix.
MATRIX_BLOCK = 256
# First items of pairs that one row of a large basket stands for.
FIRST_ITEMS = 256


def basket_quantities(
    lines: DataFrame,
    invoice: str = "invoice_no",
    item: str = "description",
    quantity: str = "quantity",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Summed quantity per (invoice, item); lines missing either key are dropped."""
    keys = [*group_cols, invoice, item]
    return lines.dropna(subset=[invoice, item]).groupBy(*keys).agg(F.sum(quantity).alias(quantity))


def basket_items(
    quantities: DataFrame,
    invoice: str = "invoice_no",
    item: str = "description",
    quantity: str = "quantity",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """One row per invoice: its items with positive quantity, sorted, and how many."""
    items = F.array_sort(F.collect_set(F.when(F.col(quantity) > 0, F.col(item))))
    return (
        quantities.groupBy(*group_cols, invoice)
        .agg(items.alias("items"))
        .select(*group_cols, invoice, "items", F.size("items").alias("n_items"))
    )


def baskets_from_lines(
    lines: DataFrame,
    invoice: str = "invoice_no",
    item: str = "description",
    quantity: str = "quantity",
    group_cols: Sequence[str] = (),
    n_lines: int = 0,
) -> DataFrame:
    """Baskets straight from basket lines (quantities summed per item first).

    The lines are dealt by basket once, which serves the sums as well as the arrays.
    `n_lines`, about how many there are, keeps the tasks of a large table small.
    """
    needed = lines.dropna(subset=[invoice, item]).select(*group_cols, invoice, item, quantity)
    q = basket_quantities(dealt(needed, n_lines, *group_cols, invoice), invoice, item, quantity, group_cols)
    return basket_items(q, invoice, item, quantity, group_cols)


def basket_matrix(
    quantities: DataFrame,
    invoice: str = "invoice_no",
    item: str = "description",
    quantity: str = "quantity",
    width: int = MATRIX_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Boolean invoice-by-item matrix (true where the summed quantity is > 0) in blocks of `width` items.

    Returns the matrix (invoice, block, cells) and its columns (item, block, cell), the items
    being in code-point order. A block that would hold no true cell is left out, so the size
    follows the baskets and not the number of items sold.
    """
    positions, _ = sorted_positions(quantities, item)
    place = [F.floor(F.col("position") / width).alias("block"), (F.col("position") % width).cast("int").alias("cell")]
    summed = quantities.groupBy(invoice, item).agg(F.sum(quantity).alias("_q")).where("_q > 0")
    filled = summed.join(positions, item).select(invoice, *place).groupBy(invoice, "block").agg(F.collect_set("cell").alias("_filled"))
    cells = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.array_contains("_filled", i))
    return filled.select(invoice, "block", cells.alias("cells")), positions.select(item, *place)


def item_pairs(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """One row per basket and unordered pair of its (sorted, distinct) items.

    A basket is cut into ranges of first items, which spread over all tasks. Within a range the
    first items are listed one by one, each with the items after it, so no row ever holds all pairs.
    """
    items = F.col(items_col)
    starts = F.explode(F.sequence(F.lit(0), F.size(items) - 2, F.lit(FIRST_ITEMS)))
    ranges = baskets.where(F.size(items) > 1).select(items.alias("items"), starts.alias("start"))
    ranges = ranges.repartition(F.xxhash64("items"), "start")
    last = F.least(F.col("start") + FIRST_ITEMS, F.size("items") - 1) - 1
    firsts = ranges.select("items", F.explode(F.sequence("start", last)).alias("at"))
    after = F.slice("items", F.col("at") + 2, F.size("items"))
    return firsts.select(F.get("items", "at").alias("item_a"), F.explode(after).alias("item_b"))


def item_pair_counts(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """Baskets containing each co-purchased pair (item_a < item_b by code point)."""
    return item_pairs(baskets, items_col).groupBy("item_a", "item_b").agg(F.count("*").alias("n_baskets"))


def item_popularity(
    lines: DataFrame,
    n_baskets_total: int,
    invoice: str = "invoice_no",
    item: str = "description",
) -> DataFrame:
    """Per item: baskets, lines, units, revenue and share of all baskets."""
    stats = lines.dropna(subset=[invoice, item]).groupBy(item).agg(
        F.count_distinct(invoice).alias("n_baskets"),
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("quantity"),
        money_sum("total_price").alias("revenue"),
    )
    return stats.select(
        item, "n_baskets", "n_lines", "quantity", "revenue",
        (F.col("n_baskets") / F.lit(float(n_baskets_total))).alias("support"),
    )


def approx_frequent_items(baskets: DataFrame, min_support: float = 0.01, items_col: str = "items") -> DataFrame:
    """Items in at least `min_support` of baskets, with their support.

    One aggregation, combined before its shuffle and spilling to disk, so memory stays
    bounded and wide baskets lose no item.
    """
    n_baskets = baskets.count()
    counted = baskets.select(F.explode(items_col).alias("item")).where("item is not null").groupBy("item").agg(F.count("*").alias("n"))
    support = (F.col("n") / F.lit(float(max(n_baskets, 1)))).alias("support_estimate")
    return counted.select("item", support).where(F.col("support_estimate") >= F.lit(min_support))
