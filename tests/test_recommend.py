"""Recommendations against a plain search over all rules and customers."""

from __future__ import annotations

import os
import random
from fractions import Fraction

import pytest

from retailmine.functions.numeric import fraction_key
from retailmine.operators.recommend import contained_sets, recommend_items
from retailmine.plans import market_basket


def plain_recommendations(rules, bought, offered):
    """Tries every rule on every customer."""
    found = {}
    for customer, items in bought.items():
        best = {}
        for antecedents, consequents, n_ac, n_a in rules:
            if set(antecedents) <= items:
                for item in set(consequents) & offered - items:
                    best[item] = max(best.get(item, 0), Fraction(n_ac, n_a))
        ranked = sorted(best, key=lambda i: (-best[i], i.encode()))
        found |= {(customer, item): (float(best[item]), rank) for rank, item in enumerate(ranked, 1)}
    return found


def collected(frame):
    return {(r[0], r[1]): (r[2], r[3]) for r in frame.collect()}


def test_rules_apply_to_customers_who_have_all_antecedents(spark):
    draw, items = random.Random(2), [f"item {c}" for c in "abcdefghijÉ "]
    bought = {f"c{i}": set(draw.sample(items, draw.randrange(1, 9))) for i in range(60)}
    rules = []
    for _ in range(150):
        chosen = draw.sample([*items, "never bought"], draw.randrange(2, 6))
        cut = draw.randrange(1, len(chosen))
        n_a = draw.randrange(1, 12)
        rules.append((sorted(chosen[:cut]), sorted(chosen[cut:]), draw.randrange(1, n_a + 1), n_a))
    offered = set(items[::2])
    found = recommend_items(
        spark.createDataFrame(rules, "antecedents array<string>, consequents array<string>, n_ac long, n_a long"),
        spark.createDataFrame([(c, i) for c, own in bought.items() for i in own], "customer_id string, item string"),
        spark.createDataFrame([(i,) for i in offered] * 2, "item string"),
    )
    assert found.count() == len(collected(found)) > 50
    assert collected(found) == plain_recommendations(rules, bought, offered)


def test_sets_with_unknown_items_and_empty_tables(spark):
    sets = spark.createDataFrame([(["a"],), (["a", "z"],), (["a", "b"],)], "items array<string>")
    holdings = spark.createDataFrame([("x", "a"), ("x", "b"), ("y", "a")], "who string, item string")
    assert {(r.who, *r["items"]) for r in contained_sets(sets, holdings, "who", "item").collect()} == {("x", "a"), ("y", "a"), ("x", "a", "b")}
    assert contained_sets(sets, holdings.limit(0), "who", "item").count() == 0
    assert contained_sets(sets.limit(0), holdings, "who", "item").count() == 0


def test_fractions_of_large_counts_are_told_apart(spark):
    big = 2**39
    pairs = [(big - 2, big - 1), (big - 1, big), (1, 3), (2, 6), (0, 5), (7, 7), (big // 3, big - 1)]
    keys = [r[0] for r in spark.createDataFrame(pairs, "n long, total long").select(fraction_key("n", "total")).collect()]
    assert [[a < b for b in keys] for a in keys] == [[Fraction(*a) < Fraction(*b) for b in pairs] for a in pairs]
    assert keys[2] == keys[3]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recommendations_on_stored_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rules = market_basket.mine_rules(market_basket.baskets(spark, tables).checkpoint()).select("antecedents", "consequents", "n_ac", "n_a").collect()
    bought = {}
    for row in market_basket.basket_lines(spark, tables).select("customer_id", "description").collect():
        try:
            key = str(int(float(row.customer_id)))
        except (TypeError, ValueError, OverflowError):
            continue
        bought.setdefault(key, set()).add(row.description)
    products = spark.read.parquet(f"{tables}/products.parquet").where("is_active").collect()
    want = plain_recommendations(rules, bought, {r.description for r in products})
    found = market_basket.recommend_items(spark, tables)
    assert found.dtypes == [("customer_id", "string"), ("item", "string"), ("confidence", "double"), ("rank", "int")]
    assert collected(found) == want and want
