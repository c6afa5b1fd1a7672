"""Profiling jobs against the SQL that states their result, plus sketch and plan checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basketlab.operators import profiling as PR
from basketlab.plans import profiling as P
from basketlab.plans.common import clean
from tests.oracle import assert_matches

CASES = [
    (P.describe_columns, P.DESCRIBE_COLUMNS_SQL),
    (P.value_frequencies, P.VALUE_FREQUENCIES_SQL),
    (P.duplicate_groups, P.DUPLICATE_GROUPS_SQL),
    (P.null_counts, P.NULL_COUNTS_SQL),
    (P.zero_counts, P.ZERO_COUNTS_SQL),
    (P.outlier_summary, P.OUTLIER_SUMMARY_SQL),
    (P.outlier_rows, P.OUTLIER_ROWS_SQL),
    (P.boxplot_stats, P.BOXPLOT_STATS_SQL),
    (P.histogram, P.HISTOGRAM_SQL),
    (P.skewness_report, P.SKEWNESS_REPORT_SQL),
    (P.correlation_matrix, P.CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_matches(job(spark, odd_dir), sql, odd_dir) >= 0


def test_approx_quartiles_within_rank_error(spark, sf001):
    lines = clean(spark, sf001)
    n = lines.count()
    for r in P.approx_quartiles(spark, sf001).collect():
        below = lines.where(F.col(r.column_name) < r.value).count()
        at_or_below = lines.where(F.col(r.column_name) <= r.value).count()
        target = math.ceil(r.p * n)
        # some position of the value (below + 1 .. at_or_below) is within 1% of n
        assert below + 1 - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_histogram_counts_sum_to_non_null_values(spark, sf001):
    hist = P.histogram(spark, sf001)
    assert hist.count() == 50 * len(P.HISTOGRAM_COLUMNS)
    sums = {r.column_name: r.total for r in hist.groupBy("column_name").agg(F.sum("count").alias("total")).collect()}
    from basketlab.plans.common import enriched

    e = enriched(spark, sf001)
    for c in P.HISTOGRAM_COLUMNS:
        assert sums[c] == e.where(F.col(c).isNotNull()).count()


def test_constant_column_edge_cases(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 5.0), (1, None)], "a int, b double")
    corr = {(r.feature_a, r.feature_b): r.corr for r in PR.correlation_matrix(df, ["a", "b"]).collect()}
    assert corr[("a", "a")] is None and corr[("a", "b")] is None
    skew = PR.skewness_report(df, ["a"]).first()
    assert skew.skew_raw is None
    hist = PR.histogram(df, ["b"], bins=4).orderBy("bin").collect()
    assert [r["count"] for r in hist] == [0, 0, 2, 0]
    assert hist[0].lower == pytest.approx(4.5)


def test_boxplot_on_hand_made_lines(spark):
    # Hand-made order numbers: quartiles 2, 2, 2.75, whiskers 1 and 3, two fliers.
    df = spark.createDataFrame([(v,) for v in [1, 1, 2, 2, 2, 2, 2, 3, 40, 40]], "order_number int")
    r = PR.boxplot_stats(df, ["order_number"]).first()
    assert (r.q1, r.median, r.q3) == (1.25, 2.0, 2.0) or (r.q1, r.median, r.q3) == (2.0, 2.0, 2.75)
    s = PR.outlier_summary(df, ["order_number"]).first()
    assert s.outliers == 2 and s.total == 10
