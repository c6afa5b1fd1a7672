"""Profiling jobs over the raw, clean and enriched lines, with SQL that states the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import profiling as PR
from basketlab.operators.drift import weekly_drift
from basketlab.operators.stages import MODEL_FEATURES
from basketlab.plans.common import clean, enriched, raw, with_stages
from basketlab.sources.order_lines import ALL_COLUMNS, SOURCE_COLUMNS

TEXT_COLUMNS = ["department", "product_name"]
NUMERIC_SOURCE_COLUMNS = [c for c in SOURCE_COLUMNS if c not in TEXT_COLUMNS]
POSITION_COLUMNS = ["order_number", "add_to_cart_order"]


def _present_sql(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if c == "days_since_prior_order" else c


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing count, mean, sample stddev, min and max of every raw column."""
    return PR.describe(raw(spark, data_dir), SOURCE_COLUMNS)


DESCRIBE_COLUMNS_SQL = _union(
    [
        f"SELECT '{c}' AS column_name, count({_present_sql(c)}) AS count, "
        f"avg(CAST({_present_sql(c)} AS DOUBLE)) AS mean, stddev_samp(CAST({_present_sql(c)} AS DOUBLE)) AS stddev, "
        f"CAST(min({_present_sql(c)}) AS DOUBLE) AS min, CAST(max({_present_sql(c)}) AS DOUBLE) AS max FROM order_lines"
        if c in NUMERIC_SOURCE_COLUMNS
        else f"SELECT '{c}', count({c}), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM order_lines"
        for c in SOURCE_COLUMNS
    ]
)


def value_frequencies(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most frequent values of each raw column, NULL counted as a value."""
    return PR.value_frequencies(raw(spark, data_dir), SOURCE_COLUMNS, top)


def _text_sql(c: str) -> str:
    if c == "days_since_prior_order":
        return f"CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} AS VARCHAR) END"
    return f"CAST({c} AS VARCHAR)"


VALUE_FREQUENCIES_SQL = f"""
WITH long AS (
{_union([f"SELECT '{c}' AS column_name, {_text_sql(c)} AS value FROM order_lines" for c in SOURCE_COLUMNS])}
), counts AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY column_name, value)
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS FIRST) AS INTEGER) AS rank,
       value, count
FROM counts QUALIFY rank <= 20
"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of raw lines equal in all 13 columns, with their sizes."""
    return PR.duplicate_groups(raw(spark, data_dir), ALL_COLUMNS)


DUPLICATE_GROUPS_SQL = f"""
SELECT {", ".join(ALL_COLUMNS)}, count(*) AS count FROM order_lines
GROUP BY {", ".join(ALL_COLUMNS)} HAVING count(*) > 1
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL (or NaN) values per raw column."""
    return PR.null_counts(raw(spark, data_dir), ALL_COLUMNS)


NULL_COUNTS_SQL = _union(
    [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c == "days_since_prior_order" else "")
        + ") AS missing FROM order_lines"
        for c in ALL_COLUMNS
    ]
)

ZERO_COLUMNS = ["order_number", "add_to_cart_order", "order_dow", "order_hour_of_day", "days_since_prior_order"]


def zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeros per numeric column of the clean lines, the check before logarithms."""
    return PR.zero_counts(clean(spark, data_dir), ZERO_COLUMNS)


ZERO_COUNTS_SQL = with_stages(
    _union([f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 0) AS zeros FROM clean" for c in ZERO_COLUMNS])
)


def approx_quartiles(spark: SparkSession, data_dir: str, rel_error: float = 0.01) -> DataFrame:
    """Approximate quartiles of order number and cart position (1% rank error)."""
    out = PR.approx_quantiles(clean(spark, data_dir), POSITION_COLUMNS, (0.25, 0.5, 0.75), rel_error)
    return out.select("column_name", "p", F.col("value").cast("int").alias("value"))


def _discrete_quartiles_sql(source: str) -> str:
    return _union(
        [
            f"""SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value, count(*) AS cnt FROM {source} GROUP BY {c}"""
            for c in POSITION_COLUMNS
        ]
    )


_FENCES_SQL = f"""
, vc AS ({_discrete_quartiles_sql("clean")}),
cum AS (SELECT column_name, value, sum(cnt) OVER (PARTITION BY column_name ORDER BY value) AS cum,
               sum(cnt) OVER (PARTITION BY column_name) AS n FROM vc),
q AS (SELECT column_name,
             min(value) FILTER (WHERE cum >= ceil(0.25 * n)) AS q1,
             min(value) FILTER (WHERE cum >= ceil(0.75 * n)) AS q3
      FROM cum GROUP BY column_name),
f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
"""


def outlier_summary(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Tukey fences and outlier counts for order number and cart position."""
    return PR.outlier_summary(clean(spark, data_dir), POSITION_COLUMNS, k)


OUTLIER_SUMMARY_SQL = with_stages(
    _FENCES_SQL
    + """
, c AS (
  SELECT 'order_number' AS column_name, order_number AS x FROM clean UNION ALL
  SELECT 'add_to_cart_order', add_to_cart_order FROM clean)
SELECT f.column_name, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (WHERE x < lower_fence OR x > upper_fence) AS outliers,
       count(*) FILTER (WHERE NOT (x < lower_fence OR x > upper_fence)) AS inliers,
       count(*) AS total
FROM c JOIN f USING (column_name)
GROUP BY f.column_name, q1, q3, lower_fence, upper_fence
"""
)


def outlier_rows(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Clean lines outside the Tukey fences of order number or cart position."""
    return PR.outlier_rows(clean(spark, data_dir), POSITION_COLUMNS, k)


OUTLIER_ROWS_SQL = with_stages(
    _FENCES_SQL
    + f"""
SELECT f.column_name, {", ".join("clean." + c for c in SOURCE_COLUMNS)}
FROM clean JOIN f ON (f.column_name = 'order_number' AND (clean.order_number < f.lower_fence OR clean.order_number > f.upper_fence))
                  OR (f.column_name = 'add_to_cart_order' AND (clean.add_to_cart_order < f.lower_fence
                                                              OR clean.add_to_cart_order > f.upper_fence))
"""
)


def boxplot_stats(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Interpolated quartiles, whiskers and flier count of order number and cart position."""
    return PR.boxplot_stats(clean(spark, data_dir), POSITION_COLUMNS, k)


BOXPLOT_STATS_SQL = with_stages("""
, c AS (
  SELECT 'order_number' AS column_name, CAST(order_number AS DOUBLE) AS x FROM clean UNION ALL
  SELECT 'add_to_cart_order', CAST(add_to_cart_order AS DOUBLE) FROM clean),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM c GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, q1, median, q3,
       min(x) FILTER (WHERE x BETWEEN lo AND hi) AS whisker_low,
       max(x) FILTER (WHERE x BETWEEN lo AND hi) AS whisker_high,
       count(*) FILTER (WHERE x < lo OR x > hi) AS fliers
FROM c JOIN f USING (column_name)
GROUP BY f.column_name, q1, median, q3
""")

HISTOGRAM_COLUMNS = [
    "order_number",
    "add_to_cart_order",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "department_id",
    "order_number_log",
    "add_to_cart_order_log",
]


def histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins per numeric column of the enriched lines."""
    return PR.histogram(enriched(spark, data_dir), HISTOGRAM_COLUMNS, bins)


HISTOGRAM_SQL = with_stages(
    f"""
, v AS ({_union([f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM enriched" for c in HISTOGRAM_COLUMNS])}),
b0 AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM v GROUP BY column_name),
b AS (SELECT column_name, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
counts AS (
  SELECT v.column_name, CAST(least(49, floor((x - lo) * 50.0 / (hi - lo))) AS INTEGER) AS bin, count(*) AS n
  FROM v JOIN b USING (column_name) WHERE x IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT column_name, CAST(g.bin AS INTEGER) AS bin, lo, hi FROM b, range(0, 50) AS g(bin))
SELECT grid.column_name, grid.bin, lo + grid.bin * ((hi - lo) / 50.0) AS lower,
       lo + (grid.bin + 1) * ((hi - lo) / 50.0) AS upper, coalesce(n, 0) AS count
FROM grid LEFT JOIN counts ON grid.column_name = counts.column_name AND grid.bin = counts.bin
"""
)


def skewness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness of order number and cart position, raw and logged."""
    return PR.skewness_report(clean(spark, data_dir), POSITION_COLUMNS)


def _skew_sql(expr: str) -> str:
    return f"""(SELECT CASE WHEN avg(power(x - m, 2)) > 0 THEN avg(power(x - m, 3)) / power(avg(power(x - m, 2)), 1.5) END
       FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT CAST({expr} AS DOUBLE) AS x FROM clean) WHERE x IS NOT NULL))"""


SKEWNESS_REPORT_SQL = with_stages(
    _union(
        [
            f"SELECT '{c}' AS column_name, {_skew_sql(c)} AS skew_raw, "
            f"{_skew_sql(f'CASE WHEN {c} > 0 THEN ln({c}) END')} AS skew_log"
            for c in POSITION_COLUMNS
        ]
    )
)

CORRELATION_COLUMNS = MODEL_FEATURES + ["product_id"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the six model features and the product id."""
    return PR.correlation_matrix(enriched(spark, data_dir), CORRELATION_COLUMNS)


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN var_samp(CAST({a} AS DOUBLE)) > 0 THEN 1.0 END"
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"CASE WHEN var_samp(CAST({a} AS DOUBLE)) FILTER (WHERE {both}) > 0 "
        f"AND var_samp(CAST({b} AS DOUBLE)) FILTER (WHERE {both}) > 0 "
        f"THEN covar_samp(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) FILTER (WHERE {both}) / "
        f"sqrt(var_samp(CAST({a} AS DOUBLE)) FILTER (WHERE {both}) * var_samp(CAST({b} AS DOUBLE)) FILTER (WHERE {both})) END"
    )


CORRELATION_MATRIX_SQL = with_stages(
    _union(
        [
            f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_corr_sql(a, b)} AS corr FROM enriched"
            for a in CORRELATION_COLUMNS
            for b in CORRELATION_COLUMNS
        ]
    )
)


DRIFT_COLUMNS = ["department_id", "order_number", "add_to_cart_order", "order_hour_of_day", "days_since_prior_order", "order_dow"]


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the distribution of every model input moved from one landing week to
    the next, to notice a changed feed before models use it."""
    found = weekly_drift(raw(spark, data_dir), DRIFT_COLUMNS)
    return found.select("week", "column_name", "num_rows", "previous_rows", "drift")


def _feed_drift_sql() -> str:
    values = " UNION ALL ".join(
        f"SELECT week, '{c}' AS column_name, CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS value FROM landed"
        for c in DRIFT_COLUMNS
    )
    return f"""
WITH landed AS (
  SELECT *, CAST(date_trunc('week', CAST(received_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS DATE) AS week FROM order_lines),
weeks AS (
  SELECT week, count(*) AS num_rows, lag(week) OVER (ORDER BY week) AS previous, lag(count(*)) OVER (ORDER BY week) AS previous_rows
  FROM landed GROUP BY week),
counted AS (
  SELECT week, column_name, coalesce(value, -1e300) AS value, count(*) AS n FROM ({values}) GROUP BY 1, 2, 3),
cuts AS (
  SELECT DISTINCT w.week, w.previous, w.num_rows, w.previous_rows, c.column_name, c.value
  FROM weeks w JOIN counted c ON c.week IN (w.week, w.previous) WHERE w.previous IS NOT NULL),
shares AS (
  SELECT u.week, u.column_name, u.num_rows, u.previous_rows, u.value,
         coalesce(sum(c.n) FILTER (WHERE c.week = u.week), 0) / u.num_rows AS now,
         coalesce(sum(c.n) FILTER (WHERE c.week = u.previous), 0) / u.previous_rows AS before
  FROM cuts u JOIN counted c ON c.column_name = u.column_name AND c.value <= u.value AND c.week IN (u.week, u.previous)
  GROUP BY u.week, u.column_name, u.num_rows, u.previous_rows, u.value)
SELECT week, column_name, num_rows, previous_rows, max(abs(now - before)) AS drift FROM shares GROUP BY 1, 2, 3, 4
"""


FEED_DRIFT_REPORT_SQL = _feed_drift_sql()
