"""Itemsets and rules on the smallest real tables against an independent Python count."""

from __future__ import annotations

import os
from fractions import Fraction

import pytest

from retailmine.functions.parsing import customer_key
from retailmine.operators import itemsets
from retailmine.plans import market_basket


def python_frequent(baskets: list[frozenset], min_support: float, min_count: int = 2) -> dict[tuple, int]:
    """Level-wise counting with per-item basket-id sets (an independent, plain-Python miner)."""
    n = len(baskets)
    share = Fraction(str(min_support))
    need = max(-(-(share.numerator * n) // share.denominator), min_count)
    holders: dict[str, set[int]] = {}
    for i, b in enumerate(baskets):
        for item in b:
            holders.setdefault(item, set()).add(i)
    level = {(item,): len(ids) for item, ids in holders.items() if len(ids) >= need}
    found = dict(level)
    items = sorted({i for k in level for i in k}, key=lambda s: s.encode())
    while level:
        candidates = set()
        for k in level:
            for i in items:
                if i.encode() > k[-1].encode():
                    cand = k + (i,)
                    if all(cand[:j] + cand[j + 1:] in level for j in range(len(cand))):
                        candidates.add(cand)
        counted = {c: len(set.intersection(*(holders[i] for i in c))) for c in candidates}
        level = {c: v for c, v in counted.items() if v >= need}
        found.update(level)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frequent_itemsets_and_rules_on_real_baskets(spark, data_root, folder):
    basket_df = market_basket.baskets(spark, os.path.join(data_root, folder))
    rows = basket_df.collect()
    baskets = [frozenset(r["items"]) for r in rows]
    want = python_frequent(baskets, 0.002)
    freq = itemsets.frequent_itemsets(basket_df)
    got = {tuple(r["items"]): r["n_baskets"] for r in freq.collect()}
    assert got == want
    rules = itemsets.association_rules(freq, 0.1).collect()
    for r in rules[:500]:
        a, c = tuple(r["antecedents"]), tuple(r["consequents"])
        assert not set(a) & set(c)
        both = tuple(sorted(a + c, key=lambda s: s.encode()))
        assert r["n_ac"] == want[both] and r["n_a"] == want[a] and r["n_c"] == want[c]
        assert Fraction(want[both], want[a]) >= Fraction(1, 10)
    n_rules = sum(
        1
        for items, n_ac in want.items()
        if len(items) > 1
        for mask in range(1, 2 ** len(items) - 1)
        if Fraction(n_ac, want[tuple(x for j, x in enumerate(items) if mask >> j & 1)]) >= Fraction(1, 10)
    )
    assert len(rules) == n_rules
