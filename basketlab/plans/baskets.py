"""Basket jobs: order baskets, frequent itemsets and association rules of clean lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import baskets as B
from basketlab.operators import communities
from basketlab.plans.common import clean, with_stages
from basketlab.workspace import run_dir


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.baskets(clean(spark, data_dir).select("order_id", "product_name"))


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's sorted set of distinct product names."""
    return _baskets(spark, data_dir)


ORDER_BASKETS_SQL = with_stages("""
SELECT order_id, list_sort(list(DISTINCT product_name) FILTER (WHERE product_name IS NOT NULL)) AS products
FROM clean GROUP BY order_id HAVING count(product_name) > 0
""")


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    """Every set of product names found together in at least 0.1% of baskets."""
    return B.frequent_itemsets(_baskets(spark, data_dir), min_support)


def order_basket_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.001, min_confidence: float = 0.5
) -> DataFrame:
    """Association rules between product groups bought in the same order,
    mined once and written under the run folder."""
    path = f"{run_dir(spark, 'order_basket_rules')}/rules"
    return B.write_association_rules(_baskets(spark, data_dir), path, min_support, min_confidence)


def _itemsets_sql(max_size: int, min_support: float = 0.001) -> str:
    """Frequent itemsets by level-wise self-joins, up to ``max_size`` items."""
    parts = [
        f"""
, items AS (SELECT DISTINCT order_id, product_name AS item FROM clean WHERE product_name IS NOT NULL),
nb AS (SELECT count(DISTINCT order_id) AS n, ceil({min_support} * count(DISTINCT order_id)) AS m FROM items),
f1 AS (SELECT [item] AS items, count(*) AS freq FROM items GROUP BY item HAVING count(*) >= (SELECT m FROM nb)),
t1 AS (SELECT i.order_id, f.items FROM items i JOIN f1 f ON f.items = [i.item])"""
    ]
    for k in range(2, max_size + 1):
        parts.append(
            f""",
c{k} AS (SELECT t.order_id, list_append(t.items, i.item) AS items
        FROM t{k - 1} t JOIN items i ON i.order_id = t.order_id AND i.item > t.items[-1]
        JOIN f1 ON f1.items = [i.item]),
f{k} AS (SELECT items, count(*) AS freq FROM c{k} GROUP BY items HAVING count(*) >= (SELECT m FROM nb)),
t{k} AS (SELECT c.order_id, c.items FROM c{k} c JOIN f{k} f ON f.items = c.items)"""
        )
    union = " UNION ALL ".join(f"SELECT items, freq FROM f{k}" for k in range(1, max_size + 1))
    return "".join(parts) + f",\nfreq_sets AS ({union})\n"


# Itemsets are grown level by level up to this size, beyond the longest
# frequent itemset of the order data at hand (12 items).
ITEMSET_SQL_LEVELS = 16

FREQUENT_ITEMSETS_SQL = with_stages(_itemsets_sql(ITEMSET_SQL_LEVELS) + "SELECT items, freq FROM freq_sets")

ORDER_BASKET_RULES_SQL = with_stages(
    _itemsets_sql(ITEMSET_SQL_LEVELS)
    + """
, rules AS (
  SELECT s.items, y.item AS consequent, list_filter(s.items, lambda x: x <> y.item) AS antecedent, s.freq
  FROM freq_sets s, unnest(s.items) AS y(item) WHERE len(s.items) >= 2)
SELECT r.antecedent, r.consequent, CAST(r.freq AS DOUBLE) / a.freq AS confidence,
       (CAST(r.freq AS DOUBLE) / a.freq) / (CAST(c.freq AS DOUBLE) / (SELECT n FROM nb)) AS lift,
       CAST(r.freq AS DOUBLE) / (SELECT n FROM nb) AS support
FROM rules r JOIN freq_sets a ON a.items = r.antecedent JOIN freq_sets c ON c.items = [r.consequent]
WHERE CAST(r.freq AS DOUBLE) / a.freq >= 0.5
"""
)


def top_basket_rules_by_lift(spark: SparkSession, data_dir: str, k: int = 5, min_orders: int = 20) -> DataFrame:
    """The basket rules with the highest lift among those seen in enough orders."""
    return B.top_rules_by_lift(B.baskets(clean(spark, data_dir)), k, min_orders)


def cross_sell_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to offer each customer: what the basket rules add to their latest order."""
    return B.suggestions(clean(spark, data_dir).select("user_id", "order_id", "order_number", "product_name"))


def department_affinity(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Which departments are bought together: for every pair of departments found
    together in at least 1% of orders (clean lines), the confidence, lift and
    support of 'an order with a also has b'."""
    department_baskets = B.baskets(clean(spark, data_dir).select("order_id", "department"), item="department")
    return B.pair_affinity(department_baskets, min_support)


DEPARTMENT_AFFINITY_SQL = with_stages("""
, d AS (SELECT DISTINCT order_id, department FROM clean),
nb AS (SELECT count(DISTINCT order_id) AS n, ceil(0.01 * count(DISTINCT order_id)) AS m FROM d),
single AS (SELECT department, count(*) AS freq FROM d GROUP BY department),
pair AS (
  SELECT x.department AS a, y.department AS b, count(*) AS freq
  FROM d x JOIN d y ON x.order_id = y.order_id AND x.department <> y.department
  GROUP BY 1, 2)
SELECT pair.a AS antecedent, pair.b AS consequent, CAST(pair.freq AS DOUBLE) / sa.freq AS confidence,
       (CAST(pair.freq AS DOUBLE) / sa.freq) / (CAST(sb.freq AS DOUBLE) / (SELECT n FROM nb)) AS lift,
       CAST(pair.freq AS DOUBLE) / (SELECT n FROM nb) AS support
FROM pair JOIN single sa ON sa.department = pair.a JOIN single sb ON sb.department = pair.b
WHERE pair.freq >= (SELECT m FROM nb)
""")


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product groups divided into communities that are bought together, to arrange
    shop pages and bundles."""
    return communities.product_communities(clean(spark, data_dir).select("order_id", "product_id"))
