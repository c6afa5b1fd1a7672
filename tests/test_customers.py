"""Customer behaviour jobs against SQL, brute-force searches on small made-up histories, and held-out orders."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from basketlab.operators import activity as A
from basketlab.operators import communities as M
from basketlab.operators import visits as V
from basketlab.operators.drift import weekly_drift
from basketlab.plans import baskets as PB
from basketlab.plans.common import clean


# ---------------------------------------------------------------- activity


def test_survival_counts_unfinished_spells(spark):
    spells = [("d", 2, True), ("d", 2, False), ("d", 3, True), ("d", 5, False), ("d", 5, True), ("e", 0, False)]
    rows = A.survival_curve(spark.createDataFrame(spells, "department string, days int, rebought boolean")).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.rebought, round(r.not_rebought, 9)) for r in rows] == [(2, 5, 1, 0.8), (3, 3, 1, round(0.8 * 2 / 3, 9)), (5, 2, 1, round(0.8 / 3, 9))]


def test_stored_days_answer_other_ranges(spark):
    lines = [(u, u, datetime(2026, 3, 1 + u % 3, 12)) for u in range(1, 30_001)] + [(1, 70_000, datetime(2026, 3, 9)), (1, 70_000, datetime(2026, 3, 20))]
    days = A.daily_customer_summaries(spark.createDataFrame(lines, "user_id long, order_id long, received_at timestamp"))
    assert days.count() == 4 and days.agg(F.max(F.length("customers"))).first()[0] < 20_000
    asked = [(date(2026, 3, 1), date(2026, 3, 2)), (date(2026, 3, 4), date(2026, 3, 8)), (date(2026, 3, 1), date(2026, 3, 30))]
    found = {tuple(r)[:2]: r.num_customers for r in A.customers_in_ranges(days, spark.createDataFrame(asked, "from_day date, to_day date")).collect()}
    assert abs(found[asked[0]] - 20_000) < 1000 and found[asked[1]] == 0 and abs(found[asked[2]] - 30_000) < 1500


# ---------------------------------------------------------------- sequences


def contains(history, pattern):
    at = 0
    for products in history:
        if at < len(pattern) and pattern[at] <= products:
            at += 1
    return at == len(pattern)


# ---------------------------------------------------------------- communities


def test_communities_equal_a_plain_search(spark):
    rng = random.Random(4)
    groups = [range(1, 6), range(6, 10), range(10, 15)]
    lines = [(o, p) for o in range(150) for p in {*rng.sample(list(groups[o % 3]), 3), rng.randrange(1, 16)} for _ in range(1 + o % 2)]
    baskets = {o: {p for x, p in lines if x == o} for o, _ in lines}
    w = {(a, b): sum(a in s and b in s for s in baskets.values()) for a in range(1, 16) for b in range(1, 16) if a != b}
    parts = [{p} for p in sorted({p for _, p in lines})]
    total = sum(w.values())
    while True:
        between = lambda x, y: sum(w[a, b] for a in x for b in y)
        degree = lambda x: sum(n for (a, _), n in w.items() if a in x)
        gains = [(total * between(x, y) - degree(x) * degree(y), -min(x), -min(y), x, y) for x in parts for y in parts if min(x) < min(y)]
        best = max(gains, key=lambda g: g[:3], default=(0,))
        if best[0] <= 0:
            break
        parts = [p for p in parts if p not in best[3:]] + [best[3] | best[4]]
    found = {r.product_id: (r.community, r.num_products) for r in M.product_communities(spark.createDataFrame(lines, "order_id long, product_id int")).collect()}
    assert found == {p: (min(part), len(part)) for part in parts for p in part}
    with pytest.raises(ValueError):
        M.product_communities(spark.createDataFrame(lines, "order_id long, product_id int"), max_products=5)


def test_communities_cover_all_products(spark, sf001):
    found = PB.product_communities(spark, sf001)
    assert found.count() == clean(spark, sf001).select("product_id").distinct().count()
    assert found.where("community > product_id").count() == 0


# ---------------------------------------------------------------- segments and recommendations


# ---------------------------------------------------------------- drift and events


def test_drift_is_zero_for_equal_shares_and_one_for_a_shift(spark):
    first, second, third = datetime(2026, 3, 2), datetime(2026, 3, 16), datetime(2026, 3, 24)
    rows = [(first, v, float("nan")) for v in (1, 2, 3)] + [(second, v, None) for v in (1, 2, 3) * 2] + [(third, 9, 1.0)]
    found = weekly_drift(spark.createDataFrame(rows, "received_at timestamp, a int, b double"), ["a", "b"])
    assert sorted((r.week.day, r.column_name, r.num_rows, r.previous_rows, r.drift) for r in found.collect()) == [
        (16, "a", 6, 3, 0.0), (16, "b", 6, 3, 0.0), (23, "a", 1, 6, 1.0), (23, "b", 1, 6, 1.0),
    ]


def test_latest_event_equals_a_search_of_all(spark):
    rng = random.Random(5)
    times = [datetime(2026, 1, 1 + d, 23, 59, 59, us) for d in range(3) for us in (0, 1, 2)]
    events = [(rng.randrange(30), rng.choice([1, 1, 1, 2, None]), rng.choice([*times, None]), rng.choice(["purchase", "purchase", "view", "click", None])) for _ in range(300)]
    table = spark.createDataFrame([(*e, 1) for e in events], "event_id long, user_id long, ts timestamp_ntz, event_type string, value int")
    expected = []
    for e, u, t, kind in set(events):
        if kind == "purchase":
            earlier = [(s, i, k) for i, v, s, k in events if None not in (u, t, s, k) and v == u and s < t and k != "purchase"]
            s, i, k = max(earlier, default=(None, None, None))
            expected.append((e, u, t, i, k, s))
    assert sorted(map(str, map(tuple, V.latest_event_before_purchase(table).collect()))) == sorted(map(str, expected))
