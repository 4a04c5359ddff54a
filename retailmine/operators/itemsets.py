"""Frequent itemsets and association rules, mined with DataFrame joins.

The miner is level-wise and exact. Level 1 counts items per group and numbers
the frequent ones; from then on a basket is a sorted array of such numbers.
Each basket goes on from level to level as one row for every frequent itemset
that it holds, with the items that may still extend it: those numbered after its last one.
Level k counts each itemset with each of its extensions, and keeps those
reaching the group's threshold. So no basket is expanded into all of its subsets,
and as counts are combined before they are shuffled, what is shuffled follows
the number of different candidates rather than that of baskets.

Optional group columns (a country, a customer segment) mine every group
separately in the same jobs, each against its own basket count.

Thresholds are decided on exact counts with rational arithmetic, so a
support of 0.07 over 100 baskets keeps an itemset seen in exactly 7 of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailmine.operators.dealing import dealt
from retailmine.sources.workspace import stored


def _fraction(x: float) -> Fraction:
    """The decimal value as written (0.1 is 1/10, not the nearest binary double)."""
    return Fraction(str(x))


def _at_least(count: Column, share: Fraction, total: Column) -> Column:
    """count >= share * total, exactly, on integers."""
    return count * F.lit(share.denominator) >= F.lit(share.numerator) * total


def _min_baskets(n_total: Column, share: Fraction) -> Column:
    """ceil(share * n_total) on exact integers."""
    scaled = n_total.cast("decimal(38,0)") * F.lit(share.numerator) + F.lit(share.denominator - 1)
    return F.floor(scaled / F.lit(share.denominator)).cast("bigint")


def basket_counts(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Number of baskets per group (one row when there are no groups)."""
    return baskets.groupBy(*group_cols).agg(F.count("*").alias("n_total"))


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = 0.002,
    min_count: int = 2,
    items_col: str = "items",
    basket_col: str = "invoice_no",
    group_cols: Sequence[str] = (),
    max_len: int | None = None,
) -> DataFrame:
    """Itemsets in at least `min_support` of their group's baskets and at least `min_count`.

    `baskets` holds one row per (group, basket) with a duplicate-free item
    array. Returns group columns, items (sorted by code point), n_baskets,
    support and n_total (the group's basket count).
    """
    groups = list(group_cols)
    share = _fraction(min_support)

    if groups:
        totals = basket_counts(baskets, groups)
        needed = F.greatest(_min_baskets(F.col("n_total"), share), F.lit(int(min_count)))
        thresholds = totals.select(*groups, "n_total", needed.alias("needed"))

        def with_threshold(counted: DataFrame) -> DataFrame:
            return counted.join(thresholds, groups)
    else:
        # One group: the threshold is a number known before mining starts.
        n_total = baskets.count()
        need = max(-(-(n_total * share.numerator) // share.denominator), int(min_count))

        def with_threshold(counted: DataFrame) -> DataFrame:
            return counted.select("*", F.lit(n_total).alias("n_total"), F.lit(need).alias("needed"))

    members = baskets.select(*groups, basket_col, F.explode(items_col).alias("item"))
    level = with_threshold(members.groupBy(*groups, "item").agg(F.count("*").alias("n_baskets")))
    # A number stands for one itemset of one group, so later levels need no group columns to tell them apart.
    number = F.monotonically_increasing_id().alias("number")
    level = stored(
        level.where(F.col("n_baskets") >= F.col("needed")).select(
            number, *groups, F.array("item").alias("items"), "n_baskets", "n_total", "needed"
        ),
        "itemsets",
    )
    found = [level]
    singles = level.select(F.col("number").alias("next"), *groups, F.col("items")[0].alias("item"))

    n_members = baskets.agg(F.sum(F.size(items_col))).first()[0] or 0
    held = dealt(members.join(singles, [*groups, "item"]), n_members, *groups, basket_col).groupBy(*groups, basket_col)
    coded = stored(held.agg(F.array_sort(F.collect_list("next")).alias("rest")).select("rest"), "baskets")
    # One row per basket and frequent itemset in it, with the frequent items after its last one.
    current = _extended(coded.select(F.posexplode("rest").alias("at", "number"), "rest"))

    k = 1
    while (max_len is None or k < max_len) and not level.isEmpty():
        k += 1
        candidates = current.select("number", F.explode("rest").alias("next"))
        counted = candidates.groupBy("number", "next").agg(F.count("*").alias("n"))
        shorter = level.select("number", *groups, "items", "n_total", "needed")
        frequent = counted.join(shorter, "number").where(F.col("n") >= F.col("needed"))
        level = stored(
            frequent.join(singles.select("next", "item"), "next").select(
                number, F.col("number").alias("shorter"), "next", *groups,
                F.array_append("items", F.col("item")).alias("items"), F.col("n").alias("n_baskets"), "n_total", "needed",
            ),
            "itemsets",
        )
        found.append(level)
        placed = current.select(F.col("number").alias("shorter"), F.posexplode("rest").alias("at", "next"), "rest")
        longer = placed.join(level.select("shorter", "next", "number"), ["shorter", "next"])
        current = stored(_extended(longer), "baskets")

    result = found[0].drop("number", "needed")
    for part in found[1:]:
        result = result.unionByName(part.select(result.columns))
    return result.select(
        *groups,
        F.array_sort("items").alias("items"),
        F.col("n_baskets").cast("bigint").alias("n_baskets"),
        (F.col("n_baskets") / F.col("n_total")).alias("support"),
        "n_total",
    )


def _extended(placed: DataFrame) -> DataFrame:
    """Itemsets of baskets with the items of `rest` after position `at`; those without any are done."""
    after = F.slice("rest", F.col("at") + 2, F.size("rest"))
    return placed.where(F.col("at") + 1 < F.size("rest")).select("number", after.alias("rest"))


def association_rules(
    itemsets: DataFrame,
    min_confidence: float = 0.1,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Every split A -> C of a frequent itemset with confidence >= `min_confidence`.

    Antecedents and consequents are non-empty, disjoint and sorted; C may
    hold several items. Splits are enumerated as bit masks over each
    itemset's items, and the supports of A and C come from two equi-joins
    with the itemsets themselves (every subset of a frequent itemset is
    frequent). Confidence is compared on exact counts.
    """
    groups = list(group_cols)
    share = _fraction(min_confidence)
    sized = itemsets.where(F.size("items") >= 2).select(
        *groups, "items", F.col("n_baskets").alias("n_ac"), "n_total"
    )
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 2)
    split = sized.select("*", F.explode(masks).alias("mask")).select(
        *groups,
        "n_ac",
        "n_total",
        F.filter("items", lambda x, i: F.bit_get(F.col("mask"), i) == 1).alias("antecedents"),
        F.filter("items", lambda x, i: F.bit_get(F.col("mask"), i) == 0).alias("consequents"),
    )
    lookup = itemsets.select(*groups, "items", "n_baskets")
    with_a = split.join(
        lookup.withColumnRenamed("items", "antecedents").withColumnRenamed("n_baskets", "n_a"),
        [*groups, "antecedents"],
    )
    rules = with_a.where(_at_least(F.col("n_ac"), share, F.col("n_a"))).join(
        lookup.withColumnRenamed("items", "consequents").withColumnRenamed("n_baskets", "n_c"),
        [*groups, "consequents"],
    )
    return rule_metrics(rules, groups)


def rule_metrics(rules: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Support, confidence, lift and the other rule measures from basket counts."""
    n = F.col("n_total").cast("double")
    a = F.col("n_a") / n
    c = F.col("n_c") / n
    s = F.col("n_ac") / n
    confidence = F.col("n_ac") / F.col("n_a")
    lift = F.col("n_ac") * n / (F.col("n_a").cast("double") * F.col("n_c"))
    leverage = s - a * c
    zhang_div = F.greatest(s * (1 - a), a * (c - s))
    return rules.select(
        *group_cols,
        "antecedents",
        "consequents",
        a.alias("antecedent_support"),
        c.alias("consequent_support"),
        s.alias("support"),
        confidence.alias("confidence"),
        lift.alias("lift"),
        leverage.alias("leverage"),
        F.when(F.col("n_ac") != F.col("n_a"), (1 - c) / (1 - confidence)).alias("conviction"),
        F.when(zhang_div != 0, leverage / zhang_div).otherwise(F.lit(0.0)).alias("zhangs_metric"),
        (s / (a + c - s)).alias("jaccard"),
        F.when(F.col("n_c") != F.col("n_total"), (confidence - c) / (1 - c)).otherwise(F.lit(0.0)).alias(
            "certainty"
        ),
        ((s / a + s / c) / 2).alias("kulczynski"),
        "n_ac",
        "n_a",
        "n_c",
        "n_total",
    )


def rules_above_lift(rules: DataFrame, min_lift: float = 1.0) -> DataFrame:
    """Rules whose lift is strictly above `min_lift`, decided on exact counts."""
    share = _fraction(min_lift)
    lhs = F.col("n_ac").cast("decimal(38,0)") * F.col("n_total").cast("decimal(38,0)") * F.lit(share.denominator)
    rhs = F.col("n_a").cast("decimal(38,0)") * F.col("n_c").cast("decimal(38,0)") * F.lit(share.numerator)
    return rules.where(lhs > rhs)


def top_rules(rules: DataFrame, n: int = 10, group_cols: Sequence[str] = ()) -> DataFrame:
    """The `n` rules of highest support, ties by antecedents then consequents.

    With group columns, the top `n` within each group, numbered by `rank`.
    """
    order = [F.col("support").desc(), F.col("antecedents").asc(), F.col("consequents").asc()]
    if not group_cols:
        return rules.orderBy(*order).limit(n)
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return rules.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def rule_label(antecedents: str = "antecedents", consequents: str = "consequents") -> Column:
    """'a, b → c' label of a rule."""
    return F.concat_ws(" → ", F.array_join(antecedents, ", "), F.array_join(consequents, ", "))
