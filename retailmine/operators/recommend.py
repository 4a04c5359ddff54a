"""Item recommendations from association rules.

A rule applies to a customer who has bought all its antecedents. The items of the rules are numbered, and
each customer becomes one row with the numbers of those that they have. Rules that share antecedents
are matched once, and a set of antecedents is looked up by the item that the fewest customers
have. The other items are then sought in the customer's own row, so no customer is joined
with all rules, and the many matches needn't be shuffled to be checked and summed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailmine.functions.numeric import fraction_key
from retailmine.sources.workspace import stored


def contained_sets(sets: DataFrame, holdings: DataFrame, holder: str, item: str) -> DataFrame:
    """(holder, items) for each set of which the holder has every item.

    `sets` has distinct, non-empty arrays `items` without repeats; `holdings` has distinct (holder, item) rows.
    """
    numbers = _numbered(sets.select(F.explode("items").alias(item)), holdings, item)
    return _matches(_coded_sets(sets, numbers, item), _held(holdings, numbers, holder, item), holder).select(holder, "items")


def recommend_items(rules: DataFrame, bought: DataFrame, offered: DataFrame, customer: str = "customer_id", item: str = "item") -> DataFrame:
    """For each customer, the offered items that they never bought and that a rule suggests, ranked by its confidence.

    `rules` has antecedents, consequents and the basket counts n_ac and n_a; `bought` distinct (customer, item)
    rows, and `offered` an item column. Of several rules for an item the most confident counts. Confidences are compared
    as exact fractions; ties rank by item.
    """
    suggested = rules.select(F.col("antecedents").alias("items"), F.explode("consequents").alias(item), "n_ac", "n_a")
    digits = fraction_key("n_ac", "n_a")
    high, low = ((digits[i] * 2**20 + digits[i + 1]).cast("decimal(13,0)") for i in (0, 2))
    exact = (high * F.lit(2**40).cast("decimal(13,0)") + low).alias("exact")
    offers = suggested.join(offered.select(item).distinct(), item, "left_semi").select("items", item, exact, (F.col("n_ac") / F.col("n_a")).alias("confidence"))
    # The largest fraction also has the largest quotient, so both can be looked for separately.
    best = [F.max("exact").alias("exact"), F.max("confidence").alias("confidence")]
    offers = stored(offers.groupBy("items", item).agg(*best), "offers")

    numbers = _numbered(offers.select(F.explode("items").alias(item)).union(offers.select(item)), bought, item)
    listed = offers.join(numbers, item).groupBy("items").agg(F.collect_list(F.struct("number", "exact", "confidence")).alias("offers"))
    sets = stored(_coded_sets(listed, numbers, item).drop("items"), "offers")
    matches = _matches(sets, _held(bought, numbers, customer, item), customer)
    new = matches.select(customer, "held", F.explode("offers").alias("o")).where(~F.array_contains("held", F.col("o.number")))
    new = new.select(customer, "o.*").groupBy(customer, "number").agg(*best).join(numbers, "number")
    order = Window.partitionBy(customer).orderBy(F.col("exact").desc(), item)
    return new.select(customer, item, "confidence", F.row_number().over(order).alias("rank"))


def _numbered(items: DataFrame, holdings: DataFrame, item: str) -> DataFrame:
    """A number for each different item, and how many holders have it."""
    holders = holdings.groupBy(item).agg(F.count("*").alias("holders"))
    counted = items.distinct().join(holders, item, "left")
    return stored(counted.select(item, F.monotonically_increasing_id().alias("number"), F.coalesce("holders", F.lit(0)).alias("holders")), "items")


def _held(holdings: DataFrame, numbers: DataFrame, holder: str, item: str) -> DataFrame:
    """One row for each holder, with the numbers of their items."""
    return holdings.join(numbers, item).groupBy(holder).agg(F.collect_list("number").alias("held"))


def _coded_sets(sets: DataFrame, numbers: DataFrame, item: str) -> DataFrame:
    """The sets with the numbers of their items, and that of the item with the fewest holders."""
    members = sets.select("items", F.explode("items").alias(item)).join(numbers, item)
    rarest = F.min(F.struct("holders", "number"))["number"].alias("rarest")
    return sets.join(members.groupBy("items").agg(rarest, F.collect_list("number").alias("needed")), "items")


def _matches(sets: DataFrame, held: DataFrame, holder: str) -> DataFrame:
    """Each holder's row with each set of which they have every item."""
    found = held.select(holder, "held", F.explode("held").alias("rarest")).join(sets, "rarest")
    return found.where(F.forall("needed", lambda n: F.array_contains("held", n)))
