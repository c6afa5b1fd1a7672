"""On which days customers are active, and how long they take to buy a product group again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_DAY_MICROS = 86_400_000_000

# 2 ** 14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14


def utc_day(timestamp: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / _DAY_MICROS).cast("int"))


def with_order_day(lines: DataFrame) -> DataFrame:
    """One row per customer and order with its ``day``: that of its earliest line, so later copies do not move it."""
    return lines.groupBy("user_id", "order_id").agg(utc_day(F.min("received_at")).alias("day"))


def daily_customer_summaries(lines: DataFrame) -> DataFrame:
    """``(day, customers)``: a distinct-count sketch of the customers with an order on each day.

    A sketch's size is bounded, however many customers a day has, and every
    task sends one per day to the shuffle.
    """
    return with_order_day(lines).groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("customers"))


def customers_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` with ``num_customers``: distinct customers from ``from_day`` to ``to_day``, both included.

    Only the daily summaries are read.  They are merged, so a customer who is
    active on several days counts once; a range without any has 0.
    """
    days = ranges.select("from_day", "to_day").distinct().withColumn("day", F.explode(F.sequence("from_day", "to_day")))
    merged = days.join(summaries, "day").groupBy("from_day", "to_day").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("num_customers"))
    return ranges.join(merged, ["from_day", "to_day"], "left").fillna(0, ["num_customers"])


def trailing_ranges(summaries: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """For each calendar day between the first and the last summary, the ranges of ``lengths`` days that end on it."""
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("to_day"))
    ranges = days.select("to_day", F.explode(F.array(*map(F.lit, lengths))).alias("num_days"))
    return ranges.withColumn("from_day", F.date_sub("to_day", F.col("num_days") - 1))


def rebuy_spells(lines: DataFrame) -> DataFrame:
    """One row per day on which a customer buys a product group: ``(department, days, rebought)``.

    ``days`` pass until the customer buys it again (``rebought``) or, if that
    has not happened yet, until the last day of the data.
    """
    days = with_order_day(lines)
    bought = lines.select("user_id", "order_id", "product_id", "department").distinct().join(days, ["user_id", "order_id"])
    bought = bought.select("user_id", "product_id", "department", "day").distinct()
    again = F.lead("day").over(Window.partitionBy("user_id", "product_id", "department").orderBy("day"))
    last = days.agg(F.max("day")).scalar()
    return bought.withColumn("again", again).select(
        "department", F.datediff(F.coalesce("again", last), "day").alias("days"), F.col("again").isNotNull().alias("rebought")
    )


def survival_curve(spells: DataFrame) -> DataFrame:
    """Share of purchases per department that are not yet followed by another after so many days.

    The Kaplan-Meier estimate: at each length with a repurchase, the spells
    that lasted at least as long are at risk, unfinished ones included.  Spells
    are counted per department and length first, so the running sums go over
    a few hundred rows per department.
    """
    counted = spells.groupBy("department", "days").agg(F.count(F.lit(1)).alias("spells"), F.count_if("rebought").alias("rebought"))
    longest_first = Window.partitionBy("department").orderBy(F.desc("days"))
    counted = counted.withColumn("at_risk", F.sum("spells").over(longest_first)).where("rebought > 0")
    still = F.product(1 - F.col("rebought") / F.col("at_risk")).over(Window.partitionBy("department").orderBy("days"))
    return counted.select("department", "days", "at_risk", "rebought", still.alias("not_rebought"))
