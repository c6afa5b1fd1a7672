"""Chi-square jobs: which order factors are associated with reordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import stats as ST
from basketlab.plans.common import modelling, with_stages

# Order factors tested against the reorder label.
FACTORS = ["order_dow", "order_hour_of_day", "days_since_prior_order", "department_id", "add_to_cart_order", "order_number"]


def chi_square_factor_report(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pearson's independence test of reordering against each factor, with a
    reject decision at ``alpha``."""
    return ST.chi_square_report(modelling(spark, data_dir), FACTORS, "reordered", alpha)


def chi_square_select(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` factors most dependent on reordering by p-value."""
    return ST.chi_square_select(modelling(spark, data_dir), FACTORS, "reordered", k)


def _chi_square_sql() -> str:
    cells = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS v, CAST(reordered AS DOUBLE) AS y FROM modelling" for f in FACTORS
    )
    # p-value: upper tail of the chi-square distribution, 1 - P(k/2, x/2), with the
    # regularised lower incomplete gamma P(a, z) = sum_n exp((a+n) ln z - z - lgamma(a+n+1)).
    # For statistics in the thousands each term's exponent is a difference of
    # numbers near 1e4, so the sum is good to about 1e-11; a remainder under
    # 1e-9 is read as 0 (such tails are far below any test level).
    return f"""
, cells AS ({cells}),
o AS (SELECT feature, v, y, count(*) AS n FROM cells GROUP BY ALL),
rt AS (SELECT feature, v, sum(n) AS r FROM o GROUP BY ALL),
ct AS (SELECT feature, y, sum(n) AS c FROM o GROUP BY ALL),
tot AS (SELECT feature, sum(n) AS total, count(DISTINCT v) AS nv, count(DISTINCT y) AS ny FROM o GROUP BY ALL),
stat AS (
  SELECT o.feature, sum(CAST(o.n AS DOUBLE) * o.n / (rt.r * ct.c)) * max(tot.total) - max(tot.total) AS statistic,
         CAST((max(nv) - 1) * (max(ny) - 1) AS INTEGER) AS degrees_of_freedom
  FROM o JOIN rt USING (feature, v) JOIN ct USING (feature, y) JOIN tot USING (feature)
  GROUP BY o.feature),
terms AS (
  SELECT feature, statistic, degrees_of_freedom, degrees_of_freedom / 2.0 AS a, statistic / 2.0 AS z, g.i AS i
  FROM stat, range(0, 400000) AS g(i)
  WHERE g.i <= statistic / 2.0 + 50 * sqrt(statistic / 2.0 + 1) + 100),
tail AS (
  SELECT feature, statistic, degrees_of_freedom,
         1.0 - fsum(CASE WHEN z > 0 THEN exp((a + i) * ln(z) - z - lgamma(a + i + 1)) ELSE 0 END) AS q
  FROM terms GROUP BY ALL),
pv AS (
  SELECT feature, statistic, degrees_of_freedom, CASE WHEN q < 1e-9 THEN 0.0 ELSE q END AS p_value FROM tail)
"""


CHI_SQUARE_FACTOR_REPORT_SQL = with_stages(
    _chi_square_sql() + "SELECT feature, statistic, degrees_of_freedom, p_value, p_value < 0.05 AS reject FROM pv"
)

CHI_SQUARE_SELECT_SQL = with_stages(
    _chi_square_sql()
    + """
SELECT CAST(row_number() OVER (ORDER BY p_value, statistic DESC, feature) AS INTEGER) AS rank, feature, statistic, p_value
FROM pv QUALIFY rank <= 1
"""
)
