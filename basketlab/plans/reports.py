"""Report jobs over the order lines, each with the SQL that states its result.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds
``order_lines.parquet``, and returns a DataFrame.  The ``*_SQL`` constants
state the same result in plain SQL over the ``order_lines`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import reports as R
from basketlab.plans.common import clean, raw, with_stages

# ---------------------------------------------------------------- reorder rates


def top_reordered_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten product names whose clean lines are most often reorders."""
    return R.top_reorder_rates(clean(spark, data_dir), k=k)


TOP_REORDERED_PRODUCTS_SQL = with_stages("""
, rates AS (
  SELECT product_name, count(*) AS num_orders, CAST(sum(reordered) AS BIGINT) AS num_reordered,
         CAST(sum(reordered) AS DOUBLE) / count(*) AS reorder_rate
  FROM clean GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY reorder_rate DESC, product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, num_orders, num_reordered, reorder_rate
FROM rates QUALIFY rank <= 10
""")


def bottom_reordered_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten product names whose clean lines are least often reorders."""
    return R.top_reorder_rates(clean(spark, data_dir), k=k, lowest=True)


BOTTOM_REORDERED_PRODUCTS_SQL = with_stages("""
, rates AS (
  SELECT product_name, count(*) AS num_orders, CAST(sum(reordered) AS BIGINT) AS num_reordered,
         CAST(sum(reordered) AS DOUBLE) / count(*) AS reorder_rate
  FROM clean GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY reorder_rate ASC, product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, num_orders, num_reordered, reorder_rate
FROM rates QUALIFY rank <= 10
""")


def reorder_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean lines that are reorders, per product name as stored."""
    return R.reorder_rate(clean(spark, data_dir), "product_name")


def _rate_sql(key: str, source: str = "clean", key_expr: str | None = None) -> str:
    expr = key_expr or key
    return with_stages(f"""
SELECT {expr} AS {key}, count(*) AS num_orders, CAST(sum(reordered) AS BIGINT) AS num_reordered,
       CAST(sum(reordered) AS DOUBLE) / count(*) AS reorder_rate
FROM {source} GROUP BY 1
""")


REORDER_RATE_BY_PRODUCT_SQL = _rate_sql("product_name")


def reorder_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean lines that are reorders, per department."""
    return R.reorder_rate(clean(spark, data_dir), "department")


REORDER_RATE_BY_DEPARTMENT_SQL = _rate_sql("department")


def reorder_rate_by_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean lines that are reorders, per weekday/weekend part-of-day slot."""
    return R.reorder_rate_by_time_slot(clean(spark, data_dir))


REORDER_RATE_BY_TIME_SLOT_SQL = _rate_sql("time_slot", source="enriched")


def reorder_rate_by_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean lines that are reorders, per position in the customer's history."""
    return R.reorder_rate(clean(spark, data_dir), "order_number")


REORDER_RATE_BY_ORDER_NUMBER_SQL = _rate_sql("order_number")


def reorder_rate_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer reorder profile for targeting loyal customers."""
    return R.customer_reorder_profile(clean(spark, data_dir))


REORDER_RATE_BY_CUSTOMER_SQL = with_stages("""
SELECT user_id, count(*) AS num_lines, count(DISTINCT order_id) AS num_orders,
       count(DISTINCT product_id) AS num_products, CAST(sum(reordered) AS BIGINT) AS num_reordered,
       CAST(sum(reordered) AS DOUBLE) / count(*) AS reorder_rate, max(order_number) AS last_order_number
FROM clean GROUP BY user_id
""")


def overall_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean lines and the mean reorder label over them."""
    return R.overall_reorder_rate(clean(spark, data_dir))


OVERALL_REORDER_RATE_SQL = with_stages("""
SELECT count(*) AS lines, avg(CAST(reordered AS DOUBLE)) AS reorder_rate FROM clean
""")

# ---------------------------------------------------------------- purchase counts


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten product names with the most clean lines."""
    return R.top_groups(clean(spark, data_dir), "product_name", k)


TOP_PRODUCTS_SQL = with_stages("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, count(*) AS count
FROM clean GROUP BY product_name QUALIFY rank <= 10
""")


def top_departments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The departments with the most clean lines, five by default."""
    return R.top_groups(clean(spark, data_dir), "department", k)


TOP_DEPARTMENTS_SQL = with_stages("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, department ASC NULLS LAST) AS INTEGER) AS rank,
       department, count(*) AS count
FROM clean GROUP BY department QUALIFY rank <= 5
""")


def top_products_share(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most-bought product names with their share of the top-ten total."""
    return R.top_k_share(clean(spark, data_dir), "product_name", k)


TOP_PRODUCTS_SHARE_SQL = with_stages("""
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_name ASC NULLS LAST) AS INTEGER) AS rank,
         product_name, count(*) AS count
  FROM clean GROUP BY product_name QUALIFY rank <= 10)
SELECT rank, product_name, count, 100.0 * count / sum(count) OVER () AS share_pct FROM top
""")


def purchases_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines per day name, listed Monday to Sunday (other days last)."""
    return R.purchases_by_day(clean(spark, data_dir))


PURCHASES_BY_DAY_SQL = with_stages("""
SELECT order_day, count(*) AS count,
       CAST(CASE order_day WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3
            WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7
            ELSE 8 END AS INTEGER) AS position
FROM enriched GROUP BY order_day
""")


def purchases_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines per hour of day, out-of-range hours included."""
    return R.purchases_by_hour(clean(spark, data_dir))


PURCHASES_BY_HOUR_SQL = with_stages("""
SELECT order_hour_of_day, count(*) AS count FROM clean GROUP BY order_hour_of_day
""")


def conversion_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order numbers over distinct cart positions per product name (can exceed 1)."""
    return R.conversion_rate(clean(spark, data_dir))


CONVERSION_RATE_BY_PRODUCT_SQL = with_stages("""
SELECT product_name, count(DISTINCT add_to_cart_order) AS add_to_cart_count,
       count(DISTINCT order_number) AS purchase_count,
       CAST(count(DISTINCT order_number) AS DOUBLE) / count(DISTINCT add_to_cart_order) AS conversion_rate
FROM clean GROUP BY product_name
""")


def top_conversion_rates(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five product names with the highest conversion rate."""
    return R.top_conversion_rates(clean(spark, data_dir), k)


TOP_CONVERSION_RATES_SQL = with_stages("""
, rates AS (
  SELECT product_name, count(DISTINCT add_to_cart_order) AS add_to_cart_count,
         count(DISTINCT order_number) AS purchase_count,
         CAST(count(DISTINCT order_number) AS DOUBLE) / count(DISTINCT add_to_cart_order) AS conversion_rate
  FROM clean GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY conversion_rate DESC, product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, add_to_cart_count, purchase_count, conversion_rate
FROM rates QUALIFY rank <= 5
""")

# ---------------------------------------------------------------- raw-line reports


def order_gap_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per days-since-prior-order value, ranked by count; NULL and NaN are groups."""
    return R.order_gap_frequency(raw(spark, data_dir))


ORDER_GAP_FREQUENCY_SQL = """
SELECT days_since_prior_order, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC,
                               CASE WHEN days_since_prior_order IS NULL THEN 0
                                    WHEN isnan(days_since_prior_order) THEN 2 ELSE 1 END,
                               days_since_prior_order) AS INTEGER) AS rank
FROM order_lines GROUP BY days_since_prior_order
"""


def department_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line counts per (department, product name), placeholders and NULLs included."""
    return R.department_product_counts(raw(spark, data_dir))


DEPARTMENT_PRODUCT_COUNTS_SQL = """
SELECT department, product_name, count(*) AS count FROM order_lines GROUP BY department, product_name
"""


def department_top_products_global(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten (department, product) pairs overall, by department then count."""
    return R.department_top_products(raw(spark, data_dir), k, per_department=False)


DEPARTMENT_TOP_PRODUCTS_GLOBAL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY department ASC NULLS FIRST, count(*) DESC,
                                        product_name ASC NULLS FIRST) AS INTEGER) AS position,
       department, product_name, count(*) AS count
FROM order_lines GROUP BY department, product_name QUALIFY position <= 10
"""


def department_top_products_each(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most-bought product names within every department."""
    return R.department_top_products(raw(spark, data_dir), k, per_department=True)


DEPARTMENT_TOP_PRODUCTS_EACH_SQL = """
SELECT department,
       CAST(row_number() OVER (PARTITION BY department ORDER BY count(*) DESC,
                                                   product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, count(*) AS count
FROM order_lines GROUP BY department, product_name QUALIFY rank <= 10
"""


# ---------------------------------------------------------------- campaign timing and basket sizes


def reorder_rate_by_department_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder share of clean lines per department and hour of day, to time
    department-specific reorder campaigns."""
    return R.reorder_rate_by_two(clean(spark, data_dir), "department", "order_hour_of_day")


REORDER_RATE_BY_DEPARTMENT_AND_HOUR_SQL = with_stages("""
SELECT department, order_hour_of_day, count(*) AS num_orders, CAST(sum(reordered) AS BIGINT) AS num_reordered,
       CAST(sum(reordered) AS DOUBLE) / count(*) AS reorder_rate
FROM clean GROUP BY department, order_hour_of_day
""")


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per basket size (distinct product names on the order's clean lines),
    the input to choosing basket-mining support thresholds."""
    from basketlab.operators.baskets import baskets

    return R.basket_size_distribution(baskets(clean(spark, data_dir).select("order_id", "product_name")))


BASKET_SIZE_DISTRIBUTION_SQL = with_stages("""
SELECT CAST(n AS INTEGER) AS basket_size, count(*) AS orders
FROM (SELECT order_id, count(DISTINCT product_name) AS n FROM clean GROUP BY order_id HAVING count(product_name) > 0)
GROUP BY n
""")


def reorder_rate_by_landing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder share of clean lines per week the lines landed in (weeks start on
    Monday, UTC), to notice a feed whose reorder mix drifts."""
    from basketlab.functions.columns import is_clean_line

    lines = raw(spark, data_dir).where(is_clean_line("department"))
    return R.reorder_rate_by_landing_week(lines)


REORDER_RATE_BY_LANDING_WEEK_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(floor((floor(epoch(received_at) / 86400) + 3) / 7) * 7 - 3 AS INTEGER) AS DATE)
         AS landing_week,
       count(*) AS num_orders, CAST(sum(reordered) AS BIGINT) AS num_reordered,
       CAST(sum(reordered) AS DOUBLE) / count(*) AS reorder_rate
FROM order_lines WHERE department IS NOT NULL AND department <> 'missing'
GROUP BY 1
"""


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the median and spread of days between orders on clean lines,
    for timing reorder reminders."""
    from basketlab.functions.columns import is_clean_line

    return R.customer_order_gaps(raw(spark, data_dir).where(is_clean_line("department")))


CUSTOMER_ORDER_GAPS_SQL = """
WITH orders AS (
  SELECT user_id, order_id,
         max(CASE WHEN NOT isnan(days_since_prior_order) THEN days_since_prior_order END) AS gap
  FROM order_lines WHERE department IS NOT NULL AND department <> 'missing'
  GROUP BY user_id, order_id)
SELECT user_id, count(*) AS orders, quantile_cont(gap, 0.5) AS median_gap, avg(gap) AS mean_gap,
       stddev_samp(gap) AS stddev_gap
FROM orders WHERE gap IS NOT NULL GROUP BY user_id
"""


def product_reorder_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product group, orders between a customer's consecutive purchases of it
    (clean lines), to time product-level reorder reminders."""
    return R.product_reorder_interval(clean(spark, data_dir))


PRODUCT_REORDER_INTERVAL_SQL = with_stages("""
, bought AS (SELECT DISTINCT user_id, product_id, order_number FROM clean),
gaps AS (
  SELECT user_id, product_id,
         order_number - lag(order_number) OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS interval
  FROM bought)
SELECT product_id, count(*) AS repeats, count(DISTINCT user_id) AS customers, avg(interval) AS mean_interval,
       quantile_cont(interval, 0.5) AS median_interval
FROM gaps WHERE interval IS NOT NULL GROUP BY product_id
""")
