"""Baskets, evaluation and chi-square jobs against SQL that states their results and MLlib."""

from __future__ import annotations

import pytest
from basketlab.operators import stats as ST
from basketlab.operators import baskets as B
from basketlab.operators.stats import chi_square_report, chi_square_select
from basketlab.plans import baskets as PB
from basketlab.plans import evaluation as PE
from basketlab.plans import stats as PS
from tests.oracle import assert_matches

CASES = [
    (PB.order_baskets, PB.ORDER_BASKETS_SQL),
    (PB.frequent_itemsets, PB.FREQUENT_ITEMSETS_SQL),
    (PB.order_basket_rules, PB.ORDER_BASKET_RULES_SQL),
    (PB.department_affinity, PB.DEPARTMENT_AFFINITY_SQL),
    (PE.roc_curve, PE.ROC_CURVE_SQL),
    (PE.exact_auc, PE.EXACT_AUC_SQL),
    (PE.binned_auc, PE.BINNED_AUC_SQL),
    (PE.classification_report, PE.CLASSIFICATION_REPORT_SQL),
    (PS.chi_square_factor_report, PS.CHI_SQUARE_FACTOR_REPORT_SQL),
    (PS.chi_square_select, PS.CHI_SQUARE_SELECT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sql, sf001) > 0


SCORED = [(0.9, 1, 1), (0.8, 1, 1), (0.8, 0, 1), (0.6, 1, 1), (0.4, 0, 0), (0.2, 0, 0)]


@pytest.fixture
def scored(spark):
    # Hand-made scores with one score tied across the classes.
    return spark.createDataFrame(SCORED, "score double, label int, prediction int")


def test_chi_square_on_hand_made_scores(scored):
    r = ST.chi_square_tests(scored, ["prediction"], "label").first()
    assert r.statistic == pytest.approx(3.0)
    assert r.degrees_of_freedom == 1
    assert r.p_value == pytest.approx(0.083265, abs=1e-6)


def test_roc_is_monotone_and_ends_at_one(spark, sf001):
    pts = PE.roc_curve(spark, sf001).orderBy("point").collect()
    assert [p.point for p in pts] == list(range(len(pts)))
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(pts, pts[1:]))
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)


ODD_CASES = [c for c in CASES if c[0] not in (PB.frequent_itemsets, PB.order_basket_rules)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_matches(job(spark, odd_dir), sql, odd_dir) > 0


def test_top_rules_by_lift(spark):
    # made-up baskets: a and b always together, c with d half of the time, e everywhere
    rows = [["a", "b", "e"]] * 4 + [["c", "d", "e"]] * 3 + [["c", "e"]] * 3 + [["f", "g"]]
    baskets = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "order_id long, products array<string>")
    top = B.top_rules_by_lift(baskets, k=4, min_orders=3)
    got = [(r.rank, r.antecedent, r.consequent, r.num_orders, r.confidence) for r in top.collect()]
    assert got == [(1, ["a"], "b", 4, 1.0), (2, ["a", "e"], "b", 4, 1.0), (3, ["b"], "a", 4, 1.0), (4, ["b", "e"], "a", 4, 1.0)]
    assert abs(top.first()["lift"] - 11 / 4) < 1e-12
    assert B.top_rules_by_lift(baskets, min_orders=12).count() == 0


def test_chi_square_of_no_lines(spark):
    none = spark.createDataFrame([], "x int, reordered int")
    assert chi_square_report(none, ["x"]).count() == 0 and chi_square_select(none, ["x"]).count() == 0
