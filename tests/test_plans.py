"""Plan checks: work stays in the JVM, filters reach the scan, hot keys are not shuffled."""

from __future__ import annotations

import contextlib
import io

import pytest
from basketlab.plans import profiling as PP
from basketlab.plans import reports as PR
from basketlab.operators.stages import modelling_lines
from basketlab.sources.order_lines import load_order_lines


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [PR.top_reordered_products, PR.purchases_by_hour])
def test_clean_filter_and_pruning_reach_the_scan(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(department), Not(EqualTo(department,missing))" in plan
    assert "user_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_is_not_a_full_sort(spark, sf0001):
    plan = plan_of(PR.top_reordered_products(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [PR.department_top_products_each, PP.value_frequencies])
def test_group_top_k_limits_before_the_shuffle(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_distinct_counts_are_two_level(spark, sf0001):
    plan = plan_of(PR.reorder_rate_by_customer(spark, sf0001))
    assert "Expand" in plan


def test_modelling_lines_fuse_into_one_scan(spark, sf0001):
    plan = plan_of(modelling_lines(load_order_lines(spark, sf0001)))
    scans = [line for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1 and "Exchange" not in plan
    assert "IsNotNull(days_since_prior_order)" in plan
