"""How much the distribution of each column changes from one landing week to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlab.operators.reports import landing_week


def weekly_drift(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per week and column the greatest gap between its running shares and those of the week before.

    This is the Kolmogorov-Smirnov distance of the two weeks: 0 if every value
    has the same share, 1 if the weeks have no range of values in common.  The
    week before is the nearest earlier one with lines.  NULL and NaN are one
    value below all others.

    Values are counted per week first, so only distinct values are compared.
    """
    weekly = lines.select(landing_week("received_at").alias("week"), *columns)
    weeks = weekly.groupBy("week").agg(F.count(F.lit(1)).alias("num_rows"))
    in_time = Window.orderBy("week")  # one row per week
    weeks = weeks.select("week", "num_rows", F.lag("num_rows").over(in_time).alias("previous_rows"), F.lead("week").over(in_time).alias("next_week"))

    values = F.array(*(F.struct(F.lit(name).alias("column_name"), F.nanvl(F.col(name).cast("double"), F.lit(None)).alias("value")) for name in columns))
    counted = weekly.select("week", F.inline(values)).groupBy("week", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # each count takes part in two comparisons: of its own week and of the week after
    counted = counted.join(F.broadcast(weeks.select("week", "next_week")), "week")
    sides = F.array(
        F.struct(F.col("week"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.col("next_week").alias("week"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")),
    )
    both = counted.select("column_name", "value", F.inline(sides)).groupBy("week", "column_name", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    upwards = Window.partitionBy("week", "column_name").orderBy(F.asc_nulls_first("value"))
    running = both.select("week", "column_name", F.sum("now").over(upwards).alias("now"), F.sum("before").over(upwards).alias("before"))
    compared = running.join(F.broadcast(weeks.where("previous_rows IS NOT NULL").drop("next_week")), "week")
    gap = F.abs(F.col("now") / F.col("num_rows") - F.col("before") / F.col("previous_rows"))
    return compared.groupBy("week", "column_name", "num_rows", "previous_rows").agg(F.max(gap).alias("drift"))
