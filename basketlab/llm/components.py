"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link; a component is named by its smallest node.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links
    do not matter.  Each pass points every node's larger neighbours, and then
    its smaller ones, at the smallest node around it, until the links form
    stars.  The number of passes grows with the logarithm of the longest
    path.  Links are never gathered in one place, and each pass continues
    from a stored table.
    """
    links = stored(_ordered(links))
    state = None
    while True:
        links = _ordered(_rewired(links, larger=True))
        links = stored(_ordered(_rewired(links, larger=False)))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now[0] == 0 or now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller node ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _rewired(links: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's larger (or smaller) neighbours to the smallest node around it."""
    if larger:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    lowest = near.groupBy("a").agg(F.min("b").alias("lowest")).withColumn("lowest", F.least("a", "lowest"))
    moved = near.join(lowest, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("lowest").alias("b")).unionByName(
        lowest.select("a", F.col("lowest").alias("b"))
    )
