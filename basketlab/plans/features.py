"""Feature jobs: time-slot index and one-hot codes, row-normalised features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import features as FE
from basketlab.operators.stages import MODEL_FEATURES
from basketlab.plans.common import modelling, with_stages


def _slot_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.category_index(modelling(spark, data_dir), "time_slot", "slot_index")


def time_slot_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time slots of the modelling lines numbered from most to least frequent."""
    return _slot_index(spark, data_dir).select("time_slot", "count", "slot_index")


TIME_SLOT_INDEX_SQL = with_stages("""
SELECT time_slot, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, time_slot) - 1 AS DOUBLE) AS slot_index
FROM modelling GROUP BY time_slot
""")


def time_slot_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot code of each time slot's index, the last slot all zeros."""
    return FE.one_hot_codes(_slot_index(spark, data_dir), "time_slot", "slot_index")


TIME_SLOT_ONE_HOT_SQL = with_stages("""
, idx AS (
  SELECT time_slot, row_number() OVER (ORDER BY count(*) DESC, time_slot) - 1 AS i FROM modelling GROUP BY time_slot),
k AS (SELECT count(*) AS k FROM idx)
SELECT time_slot, CAST(i AS DOUBLE) AS slot_index,
       list_transform(range(0, k - 1), lambda j: CASE WHEN j = i THEN 1.0 ELSE 0.0 END) AS code
FROM idx, k
""")


def normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six model features of each modelling line scaled to unit length."""
    lines = modelling(spark, data_dir)
    return FE.normalized_columns(lines, MODEL_FEATURES, keep=["order_id", "add_to_cart_order", "reordered"])


NORMALIZED_FEATURES_SQL = with_stages("""
, v AS (
  SELECT order_id, add_to_cart_order, reordered,
         CAST(department_id AS DOUBLE) AS a, order_number_log AS b, add_to_cart_order_log AS c,
         CAST(order_hour_of_day AS DOUBLE) AS d, CAST(days_since_prior_order AS DOUBLE) AS e,
         CAST(order_dow AS DOUBLE) AS f
  FROM modelling),
n AS (SELECT *, sqrt(a * a + b * b + c * c + d * d + e * e + f * f) AS norm FROM v)
SELECT order_id, add_to_cart_order, reordered,
       CASE WHEN norm > 0 THEN a / norm ELSE a END AS department_id,
       CASE WHEN norm > 0 THEN b / norm ELSE b END AS order_number_log,
       CASE WHEN norm > 0 THEN c / norm ELSE c END AS add_to_cart_order_log,
       CASE WHEN norm > 0 THEN d / norm ELSE d END AS order_hour_of_day,
       CASE WHEN norm > 0 THEN e / norm ELSE e END AS days_since_prior_order,
       CASE WHEN norm > 0 THEN f / norm ELSE f END AS order_dow
FROM n
""")
