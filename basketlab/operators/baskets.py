"""Market-basket analysis: order baskets, frequent itemsets and association rules.

Baskets are one grouped aggregate (``collect_set`` combines inside each task,
so a very large order costs one set per task).  Itemsets are mined in chunks of
baskets (:mod:`basketlab.operators.itemsets`) and returned sorted, so that they
compare as sets; rules are joins of the itemsets with themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlab.operators.itemsets import CHUNK_CELLS, holdings, mine_itemsets, packed_flags
from basketlab.workspace import materialize


def baskets(df: DataFrame, key: str = "order_id", item: str = "product_name", out: str = "products") -> DataFrame:
    """``(key, out)``: the distinct non-NULL items of each key, sorted; empty baskets dropped."""
    grouped = df.groupBy(key).agg(F.array_sort(F.collect_set(item)).alias(out))
    return grouped.where(F.size(out) > 0)


def _mined(basket_df: DataFrame, min_support: float, items: str, min_orders: int = 1) -> tuple[DataFrame, int]:
    """Itemsets in at least ``min_orders`` and ``ceil(min_support * N)`` baskets, and ``N``, the number of baskets."""
    kept = basket_df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = kept.count()
        return mine_itemsets(kept, total, max(math.ceil(min_support * total), min_orders, 1), items), total
    finally:
        kept.unpersist()


def frequent_itemsets(basket_df: DataFrame, min_support: float = 0.001, items: str = "products") -> DataFrame:
    """``(items, freq)`` for every frequent itemset of any size, items sorted."""
    return _mined(basket_df, min_support, items)[0]


def _counted_rules(
    basket_df: DataFrame, min_support: float, min_confidence: float, items: str = "products", min_orders: int = 1
) -> DataFrame:
    """Rules X -> y with one consequent item, and the baskets with X, with y and with both.

    ``confidence = freq(X + y) / freq(X)``, ``lift = confidence / (freq(y) / N)``
    and ``support = freq(X + y) / N``; X is returned sorted.
    """
    itemsets, total = _mined(basket_df, min_support, items, min_orders)
    itemsets = materialize(itemsets)
    both = itemsets.where(F.size("items") > 1).select("items", F.explode("items").alias("consequent"), F.col("freq").alias("num_orders"))
    both = both.select(F.array_except("items", F.array("consequent")).alias("antecedent"), "consequent", "num_orders")
    rules = both.join(itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("having_x")), "antecedent")
    rules = rules.withColumn("confidence", F.col("num_orders") / F.col("having_x")).where(F.col("confidence") >= min_confidence)
    single = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("having_y"))
    return rules.join(F.broadcast(single), "consequent").withColumns(
        {"lift": F.col("confidence") / (F.col("having_y") / F.lit(total)), "support": F.col("num_orders") / F.lit(total)}
    )


def association_rules(
    basket_df: DataFrame, min_support: float = 0.001, min_confidence: float = 0.5, items: str = "products"
) -> DataFrame:
    """Association rules of ``basket_df`` (see :func:`write_association_rules`)."""
    rules = _counted_rules(basket_df, min_support, min_confidence, items)
    return rules.select("antecedent", "consequent", "confidence", "lift", "support")


def write_association_rules(
    basket_df: DataFrame, path: str, min_support: float = 0.001, min_confidence: float = 0.5, items: str = "products"
) -> DataFrame:
    """Mine the rules once and write them to ``path``; returns the written table."""
    association_rules(basket_df, min_support, min_confidence, items).write.mode("errorifexists").parquet(path)
    return basket_df.sparkSession.read.parquet(path)


def pair_affinity(basket_df: DataFrame, min_support: float = 0.01, items: str = "products") -> DataFrame:
    """Confidence, lift and support of every frequent ordered item pair a -> b.

    Meant for baskets of few distinct items, such as departments: each basket
    is expanded into its ordered pairs, an item paired with itself giving the
    item's own count.
    """
    baskets_in_all = basket_df.count()
    first = basket_df.select(F.explode(items).alias("antecedent"), items)
    pairs = first.select("antecedent", F.explode(items).alias("consequent"))
    counts = materialize(pairs.groupBy("antecedent", "consequent").agg(F.count(F.lit(1)).alias("both")))
    single = counts.where("antecedent = consequent")
    frequent = counts.where((F.col("antecedent") != F.col("consequent")) & (F.col("both") >= math.ceil(min_support * baskets_in_all)))
    frequent = frequent.join(single.select("antecedent", F.col("both").alias("n_a")), "antecedent")
    frequent = frequent.join(single.select("consequent", F.col("both").alias("n_b")), "consequent")
    confidence = F.col("both") / F.col("n_a")
    return frequent.select(
        "antecedent",
        "consequent",
        confidence.alias("confidence"),
        (confidence / (F.col("n_b") / F.lit(baskets_in_all))).alias("lift"),
        (F.col("both") / F.lit(baskets_in_all)).alias("support"),
    )


def top_rules_by_lift(
    basket_df: DataFrame, k: int = 5, min_orders: int = 20, min_support: float = 0.001, min_confidence: float = 0.5, items: str = "products"
) -> DataFrame:
    """The ``k`` rules with the highest lift among those found in at least ``min_orders`` baskets.

    Rules are mined only from itemsets in at least that many baskets.  Equal
    lifts are compared as fractions of counts and ordered by antecedent, then
    consequent.
    """
    rules = _counted_rules(basket_df, min_support, min_confidence, items, min_orders)
    # one division of exact whole numbers, so that equal fractions are equal numbers
    rules = rules.withColumn("_lift", F.col("num_orders") / (F.col("having_x") * F.col("having_y")))
    top = rules.orderBy(F.desc("_lift"), F.asc("antecedent"), F.asc("consequent")).limit(k).collect()
    rows = [(i + 1, r.antecedent, r.consequent, r.num_orders, r.confidence, r.lift) for i, r in enumerate(top)]
    schema = "rank int, antecedent array<string>, consequent string, num_orders bigint, confidence double, lift double"
    return basket_df.sparkSession.createDataFrame(rows, schema)


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches joined into tables of at least ``rows`` rows, the last one excepted.

    Trying a rule costs about as much for one batch as for many joined ones.
    """
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _best_offers(basket_df: DataFrame, rules: DataFrame) -> DataFrame:
    """What the rules add to each ``(user_id, products)``, with the highest confidence among the rules that apply.

    The rules, whose number depends on their support only, are sent to every
    task; each is tried on many baskets at once, the most confident first.
    """
    found = rules.select("antecedent", "consequent", "confidence", "lift").orderBy(F.desc("confidence")).toPandas()
    names = pa.array(sorted({*found["consequent"], *chain.from_iterable(found["antecedent"])}), pa.string())
    code = {name: i for i, name in enumerate(names.to_pylist())}
    needed = [np.array([code[item] for item in items]) for items in found["antecedent"]]
    added = found["consequent"].map(code).to_numpy(np.int64)
    sent = basket_df.sparkSession.sparkContext.broadcast((names, needed, added, found["confidence"].to_numpy(), found["lift"].to_numpy()))

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, needed, added, confidence, lift = sent.value
        for table in _gathered(batches, CHUNK_CELLS // max(1, len(names))):
            has = holdings(table["products"].combine_chunks(), names)
            has, lacks = packed_flags(has), packed_flags(~has)  # an offer counts as had
            users, used = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for rule, (items, item) in enumerate(zip(needed, added)):
                applies = np.bitwise_and.reduce(has[items]) & lacks[item]
                if applies.any():
                    lacks[item] &= ~applies
                    users.append(np.flatnonzero(np.unpackbits(applies.view(np.uint8))))
                    used.append(np.full(len(users[-1]), rule))
            user, rule = np.concatenate(users), np.concatenate(used)
            columns = [table["user_id"].combine_chunks().take(pa.array(user)), names.take(pa.array(added[rule])), pa.array(confidence[rule]), pa.array(lift[rule])]
            yield pa.RecordBatch.from_arrays(columns, ["user_id", "product_name", "confidence", "lift"])

    spread = basket_df.select("user_id", "products").repartition(basket_df.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(offer, "user_id bigint, product_name string, confidence double, lift double")


def suggestions(
    lines: DataFrame, min_orders: int = 20, min_support: float = 0.001, min_confidence: float = 0.5
) -> DataFrame:
    """Products that the basket rules add to each customer's latest order, most confident first.

    A rule applies if the order has all of its antecedent and lacks its
    consequent.
    """
    in_orders = materialize(baskets(lines))
    rules = _counted_rules(in_orders, min_support, min_confidence, min_orders=min_orders)
    orders = lines.groupBy("user_id", "order_number").agg(F.max("order_id").alias("order_id"))
    latest = orders.groupBy("user_id").agg(F.max(F.struct("order_number", "order_id")).alias("latest"))
    latest = latest.select("user_id", F.col("latest.order_id").alias("order_id")).join(in_orders, "order_id")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("confidence"), "product_name"))
    return _best_offers(latest, rules).select("user_id", rank.alias("rank"), "product_name", "confidence", "lift")
