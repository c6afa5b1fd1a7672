"""The stages of the order-line table: raw -> clean -> enriched -> modelling.

* clean: placeholder and NULL departments removed; the order gap becomes an
  integer with -1 for a first order.  Outliers and repeated rows stay.
* enriched: clean plus natural logs of order number and cart position, a day
  name and a time slot, without the customer.
* modelling: lines with a prior order (a first order is never a reorder, so it
  carries no signal), which is what the models and statistical tests read.

Each stage is a projection and a filter, so Catalyst fuses the whole chain
into the scan: the filters reach the Parquet reader and only the columns a
report needs are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.columns import (
    clean_gap,
    day_name,
    has_prior_order,
    is_clean_line,
    positive_log,
    time_slot,
)
from basketlab.sources.order_lines import SOURCE_COLUMNS

GAP = "days_since_prior_order"

# The six model features, in vector order.
MODEL_FEATURES = [
    "department_id",
    "order_number_log",
    "add_to_cart_order_log",
    "order_hour_of_day",
    "days_since_prior_order",
    "order_dow",
]

ENRICHED_COLUMNS = [c for c in SOURCE_COLUMNS if c != "user_id"] + [
    "order_number_log",
    "add_to_cart_order_log",
    "order_day",
    "time_slot",
]


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns (pruned at the scan)."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str] = ("user_id",)) -> DataFrame:
    """Remove the named columns; the customer by default."""
    return df.drop(*cols)


def impute_sentinel(df: DataFrame, col: str, value: int | float = -1) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by an out-of-domain constant."""
    c = F.col(col)
    missing = c.isNull() | F.isnan(c) if dict(df.dtypes)[col] in ("double", "float") else c.isNull()
    return df.withColumn(col, F.when(missing, F.lit(value)).otherwise(c))


def cast_column(df: DataFrame, col: str, dtype: str) -> DataFrame:
    """Cast a column; values that do not fit become NULL rather than failing."""
    return df.withColumn(col, F.col(col).try_cast(dtype))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows equal to ``value``, to audit sentinel and placeholder markers."""
    return df.where(F.col(col) == F.lit(value))


def drop_nulls(df: DataFrame, subset: Sequence[str] = ("department",)) -> DataFrame:
    """Remove rows with NULL (or NaN) in any listed column."""
    return df.dropna(subset=list(subset))


def drop_placeholder(df: DataFrame, col: str = "department") -> DataFrame:
    """Remove lines whose ``col`` is NULL or the placeholder 'missing'."""
    return df.where(is_clean_line(col))


def impute_gap(df: DataFrame, sentinel: int = -1) -> DataFrame:
    """Replace a NULL or NaN order gap by ``sentinel`` and truncate it to int."""
    return df.withColumn(GAP, clean_gap(GAP, sentinel))


def clean_lines(raw: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """The clean stage: 12 source columns (landing time dropped)."""
    cols = list(keep) if keep is not None else SOURCE_COLUMNS
    return impute_gap(drop_placeholder(raw)).select(*cols)


def add_log_columns(df: DataFrame, cols: Sequence[str] = ("order_number", "add_to_cart_order")) -> DataFrame:
    """Add ``<col>_log``, the natural log, NULL where the value is not positive."""
    return df.withColumns({f"{c}_log": positive_log(c) for c in cols})


def add_calendar_labels(df: DataFrame) -> DataFrame:
    """Add ``order_day`` (day name) and ``time_slot``."""
    return df.withColumns({"order_day": day_name("order_dow"), "time_slot": time_slot("order_dow", "order_hour_of_day")})


def enrich_lines(clean: DataFrame) -> DataFrame:
    """The enriched stage from clean lines."""
    return add_calendar_labels(add_log_columns(clean.drop("user_id"))).select(*ENRICHED_COLUMNS)


def enriched_lines(raw: DataFrame) -> DataFrame:
    """Raw lines straight to the enriched stage."""
    return enrich_lines(clean_lines(raw))


def modelling_lines(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Clean lines that have a prior order, with the model features.

    Columns: the clean source columns (without the customer), the two log
    columns, ``time_slot`` and any ``extra`` raw columns (such as the landing
    time, which identifies a line for keyed sampling).
    """
    base = raw.where(is_clean_line("department") & has_prior_order(GAP))
    cols = [c for c in SOURCE_COLUMNS if c != "user_id"] + list(extra)
    out = impute_gap(base).select(*cols)
    out = add_log_columns(out)
    return out.withColumn("time_slot", time_slot("order_dow", "order_hour_of_day"))


def exclude_first_orders(enriched: DataFrame, sentinel: int = -1) -> DataFrame:
    """Enriched lines without first orders (gap equal to the sentinel)."""
    return enriched.where(F.col(GAP) != F.lit(sentinel))
