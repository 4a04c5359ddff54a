"""Market-basket jobs: clean, form baskets, mine itemsets and rules, rank them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmine.functions.parsing import country_key, customer_key
from retailmine.operators import baskets as bk
from retailmine.operators import cleaning, itemsets, recommend
from retailmine.operators.dealing import dealt
from retailmine.plans.sales import BASKET_LINES_SQL
from retailmine.sources.tables import read_table
from retailmine.sources.workspace import new_work_dir, stored

RULE_COLUMNS = ("antecedents", "consequents", "support", "confidence", "lift")


def basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket-cleaned sales lines that name an invoice and an item (lazy)."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    return cleaning.basket_lines(cleaning.clean_basket_lines(lines))


def count_lines(spark: SparkSession, tables_dir: str) -> int:
    """Raw sales lines, counted from the files' footers."""
    return read_table(spark, tables_dir, "invoice_lines").count()


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sorted, duplicate-free item array per invoice."""
    return bk.baskets_from_lines(basket_lines(spark, tables_dir), n_lines=count_lines(spark, tables_dir))


def mine_rules(
    basket_df: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.1,
    min_lift: float = 1.0,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Itemsets, rules and the lift filter, per group when group columns are given."""
    freq = itemsets.frequent_itemsets(basket_df, min_support=min_support, group_cols=group_cols)
    rules = itemsets.association_rules(freq, min_confidence=min_confidence, group_cols=group_cols)
    return itemsets.rules_above_lift(rules, min_lift)


def run_basket_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    min_support: float = 0.002,
    min_confidence: float = 0.1,
    min_lift: float = 1.0,
    top_n: int = 10,
) -> DataFrame:
    """Whole basket job: write the cleaned basket lines, mine rules, return the top `top_n`.

    Finding no rule is a normal outcome and gives an empty table.
    """
    path = f"{out_dir.rstrip('/')}/basket_lines"
    cleaning.clean_basket_lines(lines).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    basket_df = stored(bk.baskets_from_lines(cleaning.basket_lines(written), n_lines=written.count()), "baskets")
    rules = mine_rules(basket_df, min_support, min_confidence, min_lift)
    top = itemsets.top_rules(rules, top_n)
    return top.select(*RULE_COLUMNS, itemsets.rule_label().alias("label"))


def mine_basket_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-support rules (support >= 0.002, confidence >= 0.1, lift > 1)."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    return run_basket_job(spark, lines, new_work_dir(spark, "baskets"))


def rule_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, confidence and lift of the ten highest-support rules with their labels, to draw them as points."""
    return mine_basket_rules(spark, tables_dir).select("label", "support", "confidence", "lift")


def basket_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed quantity per invoice and item."""
    return bk.basket_quantities(basket_lines(spark, tables_dir))


def basket_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per invoice: sorted distinct items and their count."""
    return baskets(spark, tables_dir)


def basket_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boolean invoice-by-item matrix in blocks of items, in the items' code-point order."""
    # Dealt by invoice once, which serves the sums as well as the blocks.
    lines = dealt(basket_lines(spark, tables_dir), count_lines(spark, tables_dir), "invoice_no")
    return bk.basket_matrix(bk.basket_quantities(lines))[0]


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets of any length in at least 0.2% of baskets (and at least 2)."""
    freq = itemsets.frequent_itemsets(stored(baskets(spark, tables_dir), "baskets"))
    return freq.select("items", "n_baskets", "support")


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rules with confidence >= 0.1 and the full set of rule metrics."""
    freq = itemsets.frequent_itemsets(stored(baskets(spark, tables_dir), "baskets"))
    rules = itemsets.association_rules(freq, 0.1)
    return rules.drop("n_ac", "n_a", "n_c", "n_total")


def rules_by_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules with lift strictly above one."""
    return mine_rules(stored(baskets(spark, tables_dir), "baskets")).select(*RULE_COLUMNS)


def recommend_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each customer, the items still sold that they never bought but that the rules suggest from what they have."""
    lines = basket_lines(spark, tables_dir)
    named = lines.select(customer_key("customer_id").alias("customer_id"), F.col("description").alias("item"))
    bought = stored(named.dropna().distinct(), "bought")
    sold = read_table(spark, tables_dir, "products").where("is_active").select(F.col("description").alias("item"))
    return recommend.recommend_items(mine_rules(stored(baskets(spark, tables_dir), "baskets")), bought, sold)


def rules_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten rules by support within each (upper-cased) country's own baskets."""
    lines = basket_lines(spark, tables_dir).withColumn("country_key", country_key("country"))
    groups = ["country_key"]
    basket_df = stored(bk.baskets_from_lines(lines, group_cols=groups, n_lines=count_lines(spark, tables_dir)), "baskets")
    rules = mine_rules(basket_df, group_cols=groups)
    top = itemsets.top_rules(rules, 10, groups)
    return top.select("country_key", F.col("rank").cast("int").alias("rank"), *RULE_COLUMNS)


def item_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets holding each pair of items bought together at least once."""
    return bk.item_pair_counts(baskets(spark, tables_dir))


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: baskets, lines, units, revenue and share of baskets."""
    lines = basket_lines(spark, tables_dir)
    n_baskets = lines.select("invoice_no").distinct().count()
    return bk.item_popularity(lines, n_baskets)


def approx_frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items in at least about 1% of baskets, found in bounded memory."""
    return bk.approx_frequent_items(stored(baskets(spark, tables_dir), "baskets"))


# DuckDB statements of what the basket queries return, over the raw tables.

BASKET_QUANTITIES_SQL = f"""
SELECT invoice_no, description, sum(quantity) AS quantity
FROM ({BASKET_LINES_SQL}) WHERE invoice_no IS NOT NULL AND description IS NOT NULL
GROUP BY invoice_no, description
"""

BASKET_ITEMS_SQL = f"""
SELECT invoice_no, list_sort(list(description) FILTER (WHERE quantity > 0)) AS items,
       CAST(count(*) FILTER (WHERE quantity > 0) AS INTEGER) AS n_items
FROM ({BASKET_QUANTITIES_SQL}) GROUP BY invoice_no
"""

ITEM_PAIR_COUNTS_SQL = f"""
WITH q AS ({BASKET_QUANTITIES_SQL})
SELECT a.description AS item_a, b.description AS item_b, count(*) AS n_baskets
FROM q a JOIN q b ON a.invoice_no = b.invoice_no AND a.description < b.description
GROUP BY a.description, b.description
"""

ITEM_POPULARITY_SQL = f"""
WITH l AS (SELECT * FROM ({BASKET_LINES_SQL}) WHERE invoice_no IS NOT NULL AND description IS NOT NULL),
n AS (SELECT count(DISTINCT invoice_no) AS n FROM l)
SELECT description, count(DISTINCT invoice_no) AS n_baskets, count(*) AS n_lines, sum(quantity) AS quantity,
       sum(total_price) AS revenue, count(DISTINCT invoice_no) / any_value(n.n) AS support
FROM l, n GROUP BY description
"""
