"""Report jobs against the SQL that states their result, on a scale folder and odd rows."""

from __future__ import annotations

import pytest

from basketlab.plans import reports as P
from tests.oracle import assert_matches

CASES = [
    (P.top_reordered_products, P.TOP_REORDERED_PRODUCTS_SQL),
    (P.bottom_reordered_products, P.BOTTOM_REORDERED_PRODUCTS_SQL),
    (P.reorder_rate_by_product, P.REORDER_RATE_BY_PRODUCT_SQL),
    (P.reorder_rate_by_department, P.REORDER_RATE_BY_DEPARTMENT_SQL),
    (P.reorder_rate_by_time_slot, P.REORDER_RATE_BY_TIME_SLOT_SQL),
    (P.reorder_rate_by_order_number, P.REORDER_RATE_BY_ORDER_NUMBER_SQL),
    (P.reorder_rate_by_customer, P.REORDER_RATE_BY_CUSTOMER_SQL),
    (P.overall_reorder_rate, P.OVERALL_REORDER_RATE_SQL),
    (P.top_products, P.TOP_PRODUCTS_SQL),
    (P.top_departments, P.TOP_DEPARTMENTS_SQL),
    (P.top_products_share, P.TOP_PRODUCTS_SHARE_SQL),
    (P.purchases_by_day, P.PURCHASES_BY_DAY_SQL),
    (P.purchases_by_hour, P.PURCHASES_BY_HOUR_SQL),
    (P.conversion_rate_by_product, P.CONVERSION_RATE_BY_PRODUCT_SQL),
    (P.top_conversion_rates, P.TOP_CONVERSION_RATES_SQL),
    (P.order_gap_frequency, P.ORDER_GAP_FREQUENCY_SQL),
    (P.department_product_counts, P.DEPARTMENT_PRODUCT_COUNTS_SQL),
    (P.department_top_products_global, P.DEPARTMENT_TOP_PRODUCTS_GLOBAL_SQL),
    (P.department_top_products_each, P.DEPARTMENT_TOP_PRODUCTS_EACH_SQL),
    (P.reorder_rate_by_department_and_hour, P.REORDER_RATE_BY_DEPARTMENT_AND_HOUR_SQL),
    (P.basket_size_distribution, P.BASKET_SIZE_DISTRIBUTION_SQL),
    (P.reorder_rate_by_landing_week, P.REORDER_RATE_BY_LANDING_WEEK_SQL),
    (P.customer_order_gaps, P.CUSTOMER_ORDER_GAPS_SQL),
    (P.product_reorder_interval, P.PRODUCT_REORDER_INTERVAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_matches(job(spark, odd_dir), sql, odd_dir) > 0


def test_top_reordered_plan_is_top_k_not_full_sort(spark, sf001):
    plan = P.top_reordered_products(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
