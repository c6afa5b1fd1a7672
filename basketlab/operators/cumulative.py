"""Running sums in a global order without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row to one task.
Here the ordering key is cut into ranges at approximate quantiles; each range
is summed, the (few) range totals are turned into offsets, and the running
sum is finished inside each range with a window partitioned by range.  The
work is spread over as many tasks as there are ranges, and the only
single-task step sees one row per range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.operators.joins import join_bounded
from basketlab.workspace import materialize

RANGE = "_range"


def _default_ranges(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def range_boundaries(df: DataFrame, col: str, ranges: int) -> list[float]:
    """Sorted distinct cut points splitting ``col`` into about ``ranges`` parts."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    row = df.select(F.percentile_approx(F.col(col).cast("double"), probs, 10 * ranges).alias("q")).first()
    cuts = sorted({float(v) for v in (row["q"] or []) if v is not None and v == v})
    return cuts


def prefix_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    ranges: int | None = None,
    descending: bool = False,
    prefix: str = "cum_",
    cuts: Sequence[float] | None = None,
    max_groups: int = 1,
    materialized: bool = False,
) -> DataFrame:
    """Add ``<prefix><c>``: the sum of ``c`` over rows at or before each row.

    Rows are ordered by ``order_cols`` (all ascending, or all descending),
    within each group of ``group_cols``.  The first order column must be
    numeric; rows should be unique in ``group_cols + order_cols`` (ties are
    summed in an arbitrary but consistent order).

    ``cuts`` gives the range boundaries when the key's distribution is known
    (a uniform draw needs no pass to find them); otherwise they come from an
    approximate-quantile pass.  ``max_groups`` bounds the number of groups,
    which bounds the broadcast table of range offsets.  The input is read
    several times (cuts, range totals, running sums), so unless the caller
    says it is ``materialized`` it is computed once into a checkpoint.
    """
    if not materialized:
        df = materialize(df)
    spark = df.sparkSession
    n_ranges = ranges or _default_ranges(spark)
    first = order_cols[0]
    found = sorted(set(cuts)) if cuts is not None else range_boundaries(df, first, n_ranges)
    # the outer bounds are infinite already; a cut must lie strictly between them
    found = [c for c in found if math.isfinite(c)]
    splits = [float("-inf")] + list(found) + [float("inf")]
    keyed = df.withColumn("_order_key", F.col(first).cast("double"))
    if found:
        ranged = Bucketizer(splits=splits, inputCol="_order_key", outputCol=RANGE, handleInvalid="keep").transform(keyed)
    else:
        # no cut points (empty input or a single distinct key): one range
        ranged = keyed.withColumn(RANGE, F.lit(0.0))
    if descending:
        ranged = ranged.withColumn(RANGE, F.lit(float(len(splits))) - F.col(RANGE))

    groups = list(group_cols)
    totals = ranged.groupBy(*groups, RANGE).agg(*[F.sum(c).alias(f"_total_{c}") for c in sum_cols])
    before = Window.partitionBy(*groups).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, RANGE, *[F.coalesce(F.sum(f"_total_{c}").over(before), F.lit(0)).alias(f"_offset_{c}") for c in sum_cols]
    )
    with_offsets = join_bounded(ranged, offsets, on=[*groups, RANGE], max_rows=max_groups * (len(splits) + 1))

    direction = (lambda c: F.col(c).desc()) if descending else (lambda c: F.col(c).asc())
    within = (
        Window.partitionBy(*groups, RANGE)
        .orderBy(*[direction(c) for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = with_offsets.withColumns({f"{prefix}{c}": F.col(f"_offset_{c}") + F.sum(c).over(within) for c in sum_cols})
    return out.drop(RANGE, "_order_key", *[f"_offset_{c}" for c in sum_cols])
