"""Cross-selling on small made-up orders, against all rules counted by hand."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from basketlab.operators import itemsets
from basketlab.operators.baskets import _gathered, frequent_itemsets, suggestions


def _expected(orders, min_orders, min_confidence):
    baskets = {order: {i for i in items if i} for _, order, _, items in orders}
    baskets = {order: items for order, items in baskets.items() if items}
    freq = lambda s: sum(set(s) <= b for b in baskets.values())
    every = sorted(set().union(*baskets.values()))
    rows = set()
    for user in {o[0] for o in orders}:
        latest = max((n, order) for u, order, n, _ in orders if u == user)[1]
        have, best = baskets.get(latest, set()), {}
        for y in set(every) - have:
            for k in range(1, len(have) + 1):
                for x in combinations(sorted(have), k):
                    both = freq((*x, y))
                    if both >= min_orders and both / freq(x) >= min_confidence:
                        best[y] = max(best.get(y, 0), both / freq(x))
        for rank, y in enumerate(sorted(best, key=lambda y: (-best[y], y)), 1):
            rows.add((user, rank, y, round(best[y], 9), round(best[y] * len(baskets) / freq([y]), 9)))
    return rows


def test_suggestions_equal_all_rules_applied(spark):
    orders = [
        (1, 1, 1, ["tea", "milk", "jam"]), (1, 2, 2, ["tea", "milk"]), (2, 3, 1, ["tea", "jam", "bread"]),
        (2, 4, 2, ["jam"]), (3, 5, 1, ["milk", "jam", "tea", "bread"]), (4, 6, 1, ["bread", None]), (4, 7, 1, ["tea"]), (5, 8, 1, [None]),
    ]
    rows = [(u, o, n, item) for u, o, n, items in orders for item in items for _ in range(2)]
    lines = spark.createDataFrame(rows, "user_id bigint, order_id bigint, order_number int, product_name string")
    found = suggestions(lines, min_orders=2, min_confidence=0.5).collect()
    expected = _expected(orders, 2, 0.5)
    assert expected and len(found) == len(expected)
    assert {(r.user_id, r.rank, r.product_name, round(r.confidence, 9), round(r.lift, 9)) for r in found} == expected


def test_itemsets_of_many_chunks_equal_all_sets_counted(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "LEAST_CHUNK", 60)
    monkeypatch.setattr(itemsets, "CHUNK_CELLS", 1)
    rng = random.Random(3)
    baskets = [sorted(rng.sample("abcdefgh", rng.choice([1, 2, 3, 5]))) for _ in range(500)]
    found = frequent_itemsets(spark.createDataFrame(list(enumerate(baskets)), "order_id long, products array<string>"), 0.05).collect()
    counted = {s: sum(set(s) <= set(b) for b in baskets) for k in range(1, 6) for s in combinations("abcdefgh", k)}
    assert len(found) == len({tuple(r["items"]) for r in found})
    assert {tuple(r["items"]): r.freq for r in found} == {s: n for s, n in counted.items() if n >= 25}


def test_given_sets_have_the_counts_of_frequent_ones():
    has = np.random.default_rng(1).random((9, 500)) < 0.4
    frequent = itemsets._frequent_sets(has, 12)
    given = itemsets._given_sets(has, frequent["codes"].to_pylist())
    assert len(frequent) > 100 and given["freq"].equals(frequent["freq"])


def test_baskets_of_small_batches_are_gathered_before_rules_are_tried():
    batches = [pa.record_batch({"user_id": ids}) for ids in ([1, 2], [3], [4])]
    assert [table["user_id"].to_pylist() for table in _gathered(iter(batches), 3)] == [[1, 2, 3], [4]]
    assert list(_gathered(iter([]), 3)) == []
