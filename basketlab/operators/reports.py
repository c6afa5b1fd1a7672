"""Purchase and reorder reports: grouped counts, rates and ranked lists.

Every report is a single grouped aggregate.  Spark aggregates each partition
before the shuffle, so a product that carries a large share of all lines
costs one partial row per task, not a hot reducer.  Top-k lists keep
``orderBy`` next to ``limit`` so the plan is a ``TakeOrderedAndProject``
(a per-task top-k), never a full sort; per-group top-k uses ``row_number``,
which Spark turns into a partial window group limit before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.columns import day_name, time_slot, weekday_position
from basketlab.operators.cumulative import prefix_sums
from basketlab.operators.joins import BOUNDED_MAX_ROWS
from basketlab.workspace import materialize


def with_rank(df: DataFrame, order: Sequence[Column], k: int | None, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``name`` column.

    The rank is numbered after the limit, so the window sees at most ``k``
    rows.  ``k=None`` numbers every row (use only on small aggregates).
    """
    ordered = df.orderBy(*order)
    if k is not None:
        ordered = ordered.limit(k)
    return ordered.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order if given (arbitrary otherwise)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def sort_by_category(df: DataFrame, col: str, order: Sequence[str], position: str = "position") -> DataFrame:
    """Sort by a given category order; unlisted values (NULL too) come last.

    Adds ``position`` (1-based place in ``order``, NULL when unlisted).
    """
    pos = F.nullif(F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col)), F.lit(0))
    return df.withColumn(position, pos.cast("int")).orderBy(F.col(position).asc_nulls_last(), F.col(col))


def line_counts(df: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Lines per group: ``(by..., count)``; NULL is a group."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def reorder_rate(df: DataFrame, by: str = "product_name", label: str = "reordered") -> DataFrame:
    """``num_orders`` (lines), ``num_reordered`` and their ratio per group."""
    return (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).alias("num_orders"), F.sum(label).cast("long").alias("num_reordered"))
        .withColumn("reorder_rate", F.col("num_reordered") / F.col("num_orders"))
    )


def overall_reorder_rate(df: DataFrame, label: str = "reordered") -> DataFrame:
    """One row: ``lines`` and the mean label."""
    return df.agg(F.count(F.lit(1)).alias("lines"), F.avg(F.col(label).cast("double")).alias("reorder_rate"))


def top_reorder_rates(df: DataFrame, k: int = 10, by: str = "product_name", lowest: bool = False) -> DataFrame:
    """The ``k`` groups with the highest (or lowest) reorder rate, ranked.

    Ties go to the group name ascending with NULL last.
    """
    rates = reorder_rate(df, by)
    rate = F.col("reorder_rate")
    order = [rate.asc() if lowest else rate.desc(), F.col(by).asc_nulls_last()]
    return with_rank(rates, order, k).select("rank", by, "num_orders", "num_reordered", "reorder_rate")


def top_groups(df: DataFrame, by: str, k: int = 10) -> DataFrame:
    """The ``k`` groups with the most lines: ``(rank, by, count)``."""
    order = [F.col("count").desc(), F.col(by).asc_nulls_last()]
    return with_rank(line_counts(df, by), order, k).select("rank", by, "count")


def top_k_share(df: DataFrame, by: str, k: int = 10) -> DataFrame:
    """Top-k groups with ``share_pct``, each count's percentage of the top-k total."""
    top = top_groups(df, by, k)
    total = F.sum("count").over(Window.partitionBy())
    return top.withColumn("share_pct", F.lit(100.0) * F.col("count") / total)


def conversion_rate(df: DataFrame, by: str = "product_name") -> DataFrame:
    """Distinct order numbers over distinct cart positions per group.

    The ratio of two distinct counts, not a funnel rate; it can exceed 1.
    """
    return (
        df.groupBy(by)
        .agg(
            F.countDistinct("add_to_cart_order").alias("add_to_cart_count"),
            F.countDistinct("order_number").alias("purchase_count"),
        )
        .withColumn("conversion_rate", F.col("purchase_count") / F.col("add_to_cart_count"))
    )


def top_conversion_rates(df: DataFrame, k: int = 5, by: str = "product_name") -> DataFrame:
    rates = conversion_rate(df, by)
    order = [F.col("conversion_rate").desc(), F.col(by).asc_nulls_last()]
    return with_rank(rates, order, k).select("rank", by, "add_to_cart_count", "purchase_count", "conversion_rate")


def purchases_by_day(df: DataFrame) -> DataFrame:
    """Lines per day name, with Monday-first display ``position`` (NULL is 8)."""
    counts = line_counts(df.withColumn("order_day", day_name("order_dow")), "order_day")
    return counts.withColumn("position", weekday_position("order_day"))


def purchases_by_hour(df: DataFrame) -> DataFrame:
    return line_counts(df, "order_hour_of_day")


def reorder_rate_by_time_slot(df: DataFrame) -> DataFrame:
    return reorder_rate(df.withColumn("time_slot", time_slot("order_dow", "order_hour_of_day")), "time_slot")


def order_gap_frequency(raw: DataFrame, col: str = "days_since_prior_order") -> DataFrame:
    """Lines per raw gap value, ranked by count; NULL and NaN are groups.

    Ties go to the value ascending with NULL first and NaN last (Spark sorts
    NaN above every number).  The rank of a value is the number of values
    with a higher count (running sums over the distinct counts) plus its
    place among values with the same count (running sums over the values,
    grouped by count), so no step ranks all values in one task.
    """
    counts = materialize(line_counts(raw, col))
    per_count = counts.groupBy("count").agg(F.count(F.lit(1)).alias("values"))
    above = prefix_sums(per_count, ["count"], ["values"], descending=True).select(
        "count", (F.col("cum_values") - F.col("values")).alias("above")
    )
    keyed = counts.select(
        col,
        "count",
        F.coalesce(F.col(col).cast("double"), F.lit(float("-inf"))).alias("_key"),
        F.col(col).isNotNull().cast("int").alias("_present"),
        F.lit(1).cast("long").alias("_one"),
    )
    within = prefix_sums(keyed, ["_key", "_present"], ["_one"], group_cols=["count"], max_groups=BOUNDED_MAX_ROWS, materialized=True)
    ranked = within.join(above, on="count").withColumn("rank", (F.col("above") + F.col("cum__one")).cast("int"))
    return ranked.select(col, "count", "rank")


def department_product_counts(raw: DataFrame) -> DataFrame:
    return line_counts(raw, ["department", "product_name"])


def department_top_products(raw: DataFrame, k: int = 10, per_department: bool = False) -> DataFrame:
    """Most-bought product names by department.

    ``per_department=False`` is the global report: all (department, product)
    pairs by department (NULL first), count descending and name (NULL first),
    first ``k`` overall with ``position``.  ``per_department=True`` keeps the
    top ``k`` within every department (ties by name, NULL last) with ``rank``.
    """
    counts = department_product_counts(raw)
    if not per_department:
        order = [F.col("department").asc_nulls_first(), F.col("count").desc(), F.col("product_name").asc_nulls_first()]
        return with_rank(counts, order, k, "position").select("position", "department", "product_name", "count")
    w = Window.partitionBy("department").orderBy(F.col("count").desc(), F.col("product_name").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("department", "rank", "product_name", "count")


def customer_reorder_profile(clean: DataFrame) -> DataFrame:
    """Per customer: lines, orders, product groups, reorders and last order number.

    The distinct counts are planned as an expand plus two-level aggregate, so
    the first shuffle is keyed by (customer, value) and a customer with a very
    long history is spread over many tasks.
    """
    return (
        clean.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("num_lines"),
            F.countDistinct("order_id").alias("num_orders"),
            F.countDistinct("product_id").alias("num_products"),
            F.sum("reordered").cast("long").alias("num_reordered"),
            F.max("order_number").alias("last_order_number"),
        )
        .withColumn("reorder_rate", F.col("num_reordered") / F.col("num_lines"))
        .select("user_id", "num_lines", "num_orders", "num_products", "num_reordered", "reorder_rate", "last_order_number")
    )


def reorder_rate_by_two(df: DataFrame, first: str, second: str, label: str = "reordered") -> DataFrame:
    """Reorder counts and rate per pair of groups, e.g. department and hour."""
    return (
        df.groupBy(first, second)
        .agg(F.count(F.lit(1)).alias("num_orders"), F.sum(label).cast("long").alias("num_reordered"))
        .withColumn("reorder_rate", F.col("num_reordered") / F.col("num_orders"))
    )


def basket_size_distribution(basket_df: DataFrame, items: str = "products") -> DataFrame:
    """``(basket_size, orders)``: how many orders have each number of distinct items."""
    return basket_df.groupBy(F.size(items).alias("basket_size")).agg(F.count(F.lit(1)).alias("orders"))


_DAY_SECONDS = 86400
# 1970-01-01 was a Thursday; shifting by three days makes weeks start on Monday.
_MONDAY_SHIFT_DAYS = 3


def landing_week(col: str = "received_at") -> Column:
    """Monday (a date, UTC) of the week a line landed in, independent of the session time zone."""
    days = F.floor(F.unix_seconds(F.col(col)) / F.lit(_DAY_SECONDS))
    week = F.floor((days + F.lit(_MONDAY_SHIFT_DAYS)) / F.lit(7))
    return F.date_from_unix_date((week * 7 - F.lit(_MONDAY_SHIFT_DAYS)).cast("int"))


def reorder_rate_by_landing_week(lines: DataFrame, col: str = "received_at") -> DataFrame:
    """Lines, reorders and reorder rate per landing week: a drift watch on the feed."""
    weekly = lines.withColumn("landing_week", landing_week(col))
    return reorder_rate(weekly, "landing_week").select("landing_week", "num_orders", "num_reordered", "reorder_rate")


def customer_order_gaps(lines: DataFrame, gap: str = "days_since_prior_order") -> DataFrame:
    """Per customer: orders with a known gap and the median, mean and sample
    standard deviation of days between orders.

    Order attributes repeat on every line, so lines are first reduced to one
    row per order (combined inside each task); the per-customer median is an
    exact percentile over at most one value per order.
    """
    value = F.when(~F.isnan(F.col(gap)), F.col(gap))
    orders = lines.groupBy("user_id", "order_id").agg(F.max(value).alias("gap"))
    known = orders.where(F.col("gap").isNotNull())
    return known.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile(F.col("gap"), 0.5).alias("median_gap"),
        F.avg("gap").alias("mean_gap"),
        F.stddev_samp("gap").alias("stddev_gap"),
    )


def product_reorder_interval(lines: DataFrame) -> DataFrame:
    """Per product group: how many orders pass between a customer's purchases of it.

    Lines are reduced to distinct (customer, product, order number) first, so
    the window that pairs each purchase with the customer's previous one
    holds one customer's history of one product (at most one row per order).
    ``(product_id, repeats, customers, mean_interval, median_interval)``.
    """
    bought = lines.select("user_id", "product_id", "order_number").distinct()
    w = Window.partitionBy("user_id", "product_id").orderBy("order_number")
    gaps = bought.withColumn("interval", F.col("order_number") - F.lag("order_number").over(w)).where(
        F.col("interval").isNotNull()
    )
    return gaps.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("repeats"),
        F.countDistinct("user_id").alias("customers"),
        F.avg("interval").alias("mean_interval"),
        F.percentile(F.col("interval"), 0.5).alias("median_interval"),
    )
