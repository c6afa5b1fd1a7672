"""Communities of products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most products whose pair counts are brought together: the merging is then a matter of seconds.
MAX_PRODUCTS = 2_000


def pair_counts(lines: DataFrame) -> DataFrame:
    """``(a, b, orders)`` for products ``a < b``: the orders that have both.

    An order holds each product once, however often its lines repeat.  Pairs
    are counted within each task before the shuffle, so what is shuffled
    depends on the catalogue and not on the number of orders.
    """
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    later = F.transform("products", lambda a, i: F.struct(a.alias("a"), F.slice("products", i + 2, F.size("products")).alias("later")))
    pairs = baskets.select(F.inline(later)).select("a", F.explode("later").alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))


def merged_communities(products: list[int], pairs: list[tuple[int, int, int]]) -> dict[int, int]:
    """The community of each product, named by its smallest product, by greedy modularity.

    Every product begins alone.  The two communities whose union raises
    modularity most are merged until none does; of equal gains the pair with
    the smallest numbers comes first.  Whole numbers keep the gains exact.
    """
    community = {p: p for p in products}
    weight: dict[int, dict[int, int]] = {p: {} for p in products}
    for a, b, n in pairs:
        weight[a][b] = weight[b][a] = n
    degree = {p: sum(near.values()) for p, near in weight.items()}
    total = sum(degree.values())

    def gain(a: int, b: int) -> int:
        return total * weight[a][b] - degree[a] * degree[b]

    def best_of(a: int) -> tuple[int, int, int]:
        """The best merge of ``a`` with a community of a higher number, as (gain, -a, -b)."""
        return max(((gain(a, b), -a, -b) for b in weight[a] if b > a), default=(0, -a, -a))

    best = {a: best_of(a) for a in weight}
    while best:
        most, a, b = max(best.values())
        a, b = -a, -b
        if most <= 0:
            break
        for c, n in weight.pop(b).items():
            del weight[c][b]
            if c != a:
                weight[a][c] = weight[c][a] = weight[a].get(c, 0) + n
        degree[a] += degree.pop(b)
        del best[b]
        community = {p: a if own == b else own for p, own in community.items()}
        for c in {a, *weight[a], *(c for c, (_, _, other) in best.items() if -other in (a, b))}:
            best[c] = best_of(c)
    return community


def product_communities(lines: DataFrame, max_products: int = MAX_PRODUCTS) -> DataFrame:
    """``(product_id, community, num_products)`` for every product of ``lines``.

    Orders are counted by Spark; only the pair counts of the catalogue reach
    the driver, where each merge depends on the one before.  A catalogue of
    more than ``max_products`` is refused.
    """
    found = [r.product_id for r in lines.select("product_id").distinct().limit(max_products + 1).collect()]
    if len(found) > max_products:
        raise ValueError(f"more than {max_products} products: group them into a smaller catalogue first")
    pairs = [(r.a, r.b, r.orders) for r in pair_counts(lines).collect()]  # a pair of the catalogue each
    community = merged_communities(found, pairs)
    sizes: dict[int, int] = {}
    for own in community.values():
        sizes[own] = sizes.get(own, 0) + 1
    rows = [(p, own, sizes[own]) for p, own in sorted(community.items())]
    return lines.sparkSession.createDataFrame(rows, "product_id int, community int, num_products bigint")
