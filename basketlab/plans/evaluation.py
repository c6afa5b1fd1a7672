"""Evaluation jobs for a fixed reorder score on the modelling lines.

The score ``order_number / (order_number + 8)`` grows with the customer's
history; it needs no model, so the curve and metrics can be checked
exactly.  The same operators evaluate fitted models' probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import evaluation as EV
from basketlab.plans.common import modelling, with_stages

SCORE_SHIFT = 8


def history_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(score, label, prediction)`` of the fixed score on modelling lines."""
    lines = modelling(spark, data_dir)
    score = F.col("order_number") / (F.col("order_number") + F.lit(SCORE_SHIFT))
    return lines.select(
        score.cast("double").alias("score"),
        F.col("reordered").alias("label"),
        F.when(score > 0.5, 1).otherwise(0).alias("prediction"),
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the fixed score, one per distinct score."""
    return EV.roc_curve(history_score(spark, data_dir), "score", "label")


_SCORE_COUNTS_SQL = """
, s AS (SELECT CAST(order_number AS DOUBLE) / (order_number + 8) AS score, reordered AS label FROM modelling),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY score),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM c),
cum AS (SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn,
               row_number() OVER (ORDER BY score DESC) AS pt FROM c)
"""

ROC_CURVE_SQL = with_stages(
    _SCORE_COUNTS_SQL
    + """
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT CAST(pt AS INTEGER), score, CASE WHEN n > 0 THEN cn / n END, CASE WHEN p > 0 THEN cp / p END FROM cum, t
"""
)


def exact_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the fixed score, with class sizes."""
    return EV.exact_auc(history_score(spark, data_dir), "score", "label")


EXACT_AUC_SQL = with_stages(
    _SCORE_COUNTS_SQL
    + """
SELECT CASE WHEN max(p) * max(n) > 0 THEN sum(neg * (cp - pos / 2.0)) / (max(p) * max(n)) END AS auc,
       CAST(max(p) AS BIGINT) AS positives, CAST(max(n) AS BIGINT) AS negatives
FROM cum, t
"""
)


def binned_auc(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """AUC of the fixed score from at most 1000 score bins, as MLlib reports it."""
    auc = EV.binned_auc(history_score(spark, data_dir), "score", "label", num_bins)
    return spark.createDataFrame([(auc,)], "auc double")


# The fixed score has at most 100 distinct values, so the binned area is the exact one.
BINNED_AUC_SQL = with_stages(
    _SCORE_COUNTS_SQL
    + """
SELECT CASE WHEN max(p) * max(n) > 0 THEN sum(neg * (cp - pos / 2.0)) / (max(p) * max(n)) END AS auc FROM cum, t
"""
)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 of the fixed prediction."""
    return EV.classification_report(history_score(spark, data_dir), "label", "prediction")


CLASSIFICATION_REPORT_SQL = with_stages("""
, s AS (SELECT CAST(reordered AS DOUBLE) AS y, CASE WHEN order_number > 8 THEN 1.0 ELSE 0.0 END AS p FROM modelling),
cls AS (SELECT y AS c FROM s UNION SELECT p FROM s),
m AS (
  SELECT c,
         (SELECT count(*) FROM s WHERE y = c) AS actual,
         (SELECT count(*) FROM s WHERE p = c) AS predicted,
         (SELECT count(*) FROM s WHERE y = c AND p = c) AS tp
  FROM cls),
k AS (
  SELECT actual, tp,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec,
         CASE WHEN actual > 0 THEN tp / actual ELSE 0 END AS rec
  FROM m)
SELECT sum(tp) / sum(actual) AS accuracy,
       sum(actual * prec) / sum(actual) AS weighted_precision,
       sum(actual * rec) / sum(actual) AS weighted_recall,
       sum(actual * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END) / sum(actual) AS weighted_f1
FROM k
""")
