"""Stage loaders for the jobs, and the SQL text of the stages.

The SQL constants state each stage in plain SQL over the ``order_lines`` and
``products`` tables; the result SQL of every job starts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators.stages import clean_lines, enriched_lines, modelling_lines
from basketlab.sources.order_lines import load_order_lines

# Clean lines: department set and not the placeholder; integer gap, -1 for none.
CLEAN_LINES_SQL = """
SELECT order_id, user_id, order_number, order_dow, order_hour_of_day,
       CASE WHEN days_since_prior_order IS NULL OR isnan(days_since_prior_order) THEN -1
            ELSE CAST(trunc(days_since_prior_order) AS INTEGER) END AS days_since_prior_order,
       product_id, add_to_cart_order, department_id, department, product_name, reordered
FROM order_lines
WHERE department IS NOT NULL AND department <> 'missing'
"""

# Time slot of a line: weekday/weekend and part of day.
TIME_SLOT_SQL = """
COALESCE(
  (CASE WHEN order_dow BETWEEN 1 AND 5 THEN 'Weekday' WHEN order_dow IN (0, 6) THEN 'Weekend' END)
  || ' ' ||
  (CASE WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'Morning'
        WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'Afternoon'
        WHEN order_hour_of_day BETWEEN 18 AND 21 THEN 'Evening'
        WHEN order_hour_of_day BETWEEN 22 AND 23 OR order_hour_of_day BETWEEN 0 AND 5 THEN 'Night' END),
  'Unknown Time Slot')
"""

# Enriched lines: clean lines with logs, day name and time slot, no customer.
ENRICHED_LINES_SQL = f"""
SELECT order_id, order_number, order_dow, order_hour_of_day, days_since_prior_order, product_id,
       add_to_cart_order, department_id, department, product_name, reordered,
       CASE WHEN order_number > 0 THEN ln(order_number) END AS order_number_log,
       CASE WHEN add_to_cart_order > 0 THEN ln(add_to_cart_order) END AS add_to_cart_order_log,
       CASE order_dow WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday'
            WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday'
            WHEN 6 THEN 'Saturday' END AS order_day,
       {TIME_SLOT_SQL} AS time_slot
FROM ({CLEAN_LINES_SQL}) AS clean
"""

# Modelling lines: clean lines whose raw gap is a number.
MODELLING_LINES_SQL = f"""
SELECT order_id, order_number, order_dow, order_hour_of_day,
       CAST(trunc(days_since_prior_order) AS INTEGER) AS days_since_prior_order,
       product_id, add_to_cart_order, department_id, department, product_name, reordered,
       CASE WHEN order_number > 0 THEN ln(order_number) END AS order_number_log,
       CASE WHEN add_to_cart_order > 0 THEN ln(add_to_cart_order) END AS add_to_cart_order_log,
       {TIME_SLOT_SQL} AS time_slot
FROM order_lines
WHERE department IS NOT NULL AND department <> 'missing'
  AND days_since_prior_order IS NOT NULL AND NOT isnan(days_since_prior_order)
"""


def with_stages(body: str) -> str:
    """Prefix ``body`` with the ``clean``, ``enriched`` and ``modelling`` CTEs."""
    return (
        f"WITH clean AS ({CLEAN_LINES_SQL}),\n"
        f"enriched AS ({ENRICHED_LINES_SQL}),\n"
        f"modelling AS ({MODELLING_LINES_SQL})\n{body}"
    )


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_order_lines(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(load_order_lines(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_lines(load_order_lines(spark, data_dir))


def modelling(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return modelling_lines(load_order_lines(spark, data_dir), extra)
