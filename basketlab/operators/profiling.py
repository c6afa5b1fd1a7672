"""Profiling: summaries, frequencies, duplicates, missing values, quantiles,
outliers, histograms, skewness and correlations.

Every profile reads its input once for all columns: per-column statistics
are aggregates side by side in one ``agg`` (one scan), and per-value
statistics unpivot the columns and aggregate once.  Results come back in
long form, one row per column (or column and value), never as driver-side
arrays.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.operators.cumulative import prefix_sums
from basketlab.operators.joins import join_bounded
from basketlab.workspace import materialize

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, _NUMERIC)


def _is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.FloatType, T.DoubleType))


def _present(df: DataFrame, col: str) -> Column:
    """The value, with NaN read as missing for floating columns."""
    c = F.col(col)
    return F.when(~F.isnan(c), c) if _is_floating(df, col) else c


def _long_form(row: DataFrame, names: Sequence[str], fields: dict[str, str], name_col: str = "column_name") -> DataFrame:
    """Turn a one-row frame with ``<field>__<name>`` columns into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(name_col), *[F.col(f"{f}__{n}").cast(t).alias(f) for f, t in fields.items()])
        for n in names
    ]
    return row.select(F.inline(F.array(*structs)))


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: non-missing count, mean, sample stddev, min and max.

    NULL and NaN are missing.  Text columns report the count only.
    """
    cols = list(cols or df.columns)
    aggs = []
    for c in cols:
        v = _present(df, c)
        aggs.append(F.count(v).alias(f"count__{c}"))
        if _is_numeric(df, c):
            x = v.cast("double")
            aggs += [
                F.avg(x).alias(f"mean__{c}"),
                F.stddev_samp(x).alias(f"stddev__{c}"),
                F.min(x).alias(f"min__{c}"),
                F.max(x).alias(f"max__{c}"),
            ]
        else:
            aggs += [F.lit(None).cast("double").alias(f"{s}__{c}") for s in ("mean", "stddev", "min", "max")]
    fields = {"count": "long", "mean": "double", "stddev": "double", "min": "double", "max": "double"}
    return _long_form(df.agg(*aggs), cols, fields)


def unpivot_as_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` with every value cast to text (NULL stays NULL)."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    return df.select(F.inline(F.array(*pairs)))


def value_frequencies(df: DataFrame, cols: Sequence[str] | None = None, top: int | None = 20) -> DataFrame:
    """Rows per value of every column, most frequent first; NULL is a value.

    ``(column_name, rank, value, count)``, ties by value text ascending with
    NULL first.  The per-column top-``top`` uses ``row_number``, which Spark
    plans with a partial group limit before the shuffle, so a column with
    many distinct values does not land whole on one task.
    """
    cols = list(cols or df.columns)
    counts = unpivot_as_text(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_first())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("column_name", "rank", "value", "count")


def duplicate_groups(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Groups of rows equal in ``cols`` (all by default) occurring more than once.

    NULL equals NULL and NaN equals NaN.  Rows are reported, not removed.
    """
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, missing)``: NULL, or NaN for floating columns."""
    cols = list(cols or df.columns)
    aggs = []
    for c in cols:
        missing = F.col(c).isNull()
        if _is_floating(df, c):
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(f"missing__{c}"))
    return _long_form(df.agg(*aggs), cols, {"missing": "long"})


def zero_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, zeros)``: rows equal to 0 per column."""
    aggs = [F.count_if(F.col(c) == 0).alias(f"zeros__{c}") for c in cols]
    return _long_form(df.agg(*aggs), cols, {"zeros": "long"})


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75), rel_error: float = 0.01
) -> DataFrame:
    """``(column_name, p, value)`` from Spark's quantile sketch.

    ``value`` is a value of the column (not interpolated) whose rank is within
    ``rel_error * n`` of the requested one.  One scan for all columns.
    """
    accuracy = max(1, int(math.ceil(1.0 / rel_error)))
    row = df.agg(*[F.percentile_approx(c, list(probs), accuracy).alias(c) for c in cols])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"), F.col(c)[i].alias("value"))
        for c in cols
        for i, p in enumerate(probs)
    ]
    return row.select(F.inline(F.array(*structs)))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, count, cum, n)``: per column, each distinct non-NULL
    value, its count, the count of values at or below it, and the total."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    long = df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = materialize(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    cum = prefix_sums(
        counts, ["value"], ["count"], group_cols=["column_name"], prefix="cum_", max_groups=len(cols), materialized=True
    )
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("n"))
    return join_bounded(cum.withColumnRenamed("cum_count", "cum"), totals, on="column_name", max_rows=len(cols))


def exact_quantiles(counts: DataFrame, probs: Sequence[float], interpolate: bool) -> DataFrame:
    """Quantiles per column from :func:`value_counts`.

    Discrete (``interpolate=False``): the smallest value with at least
    ``ceil(p * n)`` values at or below it.  Interpolated: linear between the
    sorted values at 0-based position ``(n - 1) p``.
    """
    aggs = []
    for i, p in enumerate(probs):
        if not interpolate:
            need = F.greatest(F.ceil(F.lit(float(p)) * F.col("n")), F.lit(1))
            aggs.append(F.min(F.when(F.col("cum") >= need, F.col("value"))).alias(f"q{i}"))
        else:
            pos = (F.col("n") - 1) * F.lit(float(p))
            k = F.floor(pos)
            aggs += [
                F.min(F.when(F.col("cum") > k, F.col("value"))).alias(f"lo{i}"),
                F.min(F.when(F.col("cum") > k + 1, F.col("value"))).alias(f"hi{i}"),
                F.first(pos - k).alias(f"frac{i}"),
            ]
    out = counts.groupBy("column_name").agg(*aggs)
    if interpolate:
        for i in range(len(probs)):
            lo, hi = F.col(f"lo{i}"), F.coalesce(F.col(f"hi{i}"), F.col(f"lo{i}"))
            out = out.withColumn(f"q{i}", lo + F.col(f"frac{i}") * (hi - lo))
    return out.select("column_name", *[f"q{i}" for i in range(len(probs))])


def tukey_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """``(column_name, q1, q3, lower_fence, upper_fence)`` from exact discrete quartiles."""
    q = exact_quantiles(value_counts(df, cols), [0.25, 0.75], interpolate=False).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lower_fence": F.col("q1") - k * iqr, "upper_fence": F.col("q3") + k * iqr})


def _fence_literals(fences: DataFrame) -> dict[str, tuple[float, float]]:
    """Fences per column on the driver: one pair of numbers per column."""
    return {r["column_name"]: (r["lower_fence"], r["upper_fence"]) for r in fences.collect()}


def _outside(col: str, lo: float | None, hi: float | None) -> Column:
    if lo is None or hi is None:
        return F.lit(False)
    c = F.col(col)
    return (c < F.lit(lo)) | (c > F.lit(hi))


def filter_outliers(df: DataFrame, col: str, k: float = 1.5, keep: str = "outliers") -> DataFrame:
    """Rows strictly outside ``col``'s Tukey fences (``keep="outliers"``), or the
    inclusive complement (``keep="inliers"``)."""
    lo, hi = _fence_literals(tukey_fences(df, [col], k)).get(col, (None, None))
    outside = _outside(col, lo, hi)
    return df.where(outside if keep == "outliers" else ~outside)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def outlier_summary(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Fences and counts: ``q1, q3, lower_fence, upper_fence, outliers, inliers, total``.

    The quartiles are computed once and read back as a few numbers; the
    counting pass then filters with them as literals.
    """
    fences = {r["column_name"]: r for r in tukey_fences(df, cols, k).collect()}
    aggs = [F.count(F.lit(1)).alias("total")]
    for c in cols:
        f = fences.get(c)
        lo, hi = (f["lower_fence"], f["upper_fence"]) if f else (None, None)
        aggs.append(F.count_if(_outside(c, lo, hi)).alias(f"outliers__{c}"))
    structs = []
    for c in cols:
        f = fences.get(c)
        values = [F.lit(f[n] if f else None).cast("double").alias(n) for n in ("q1", "q3", "lower_fence", "upper_fence")]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                *values,
                F.col(f"outliers__{c}").alias("outliers"),
                (F.col("total") - F.col(f"outliers__{c}")).alias("inliers"),
                F.col("total").alias("total"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def outlier_rows(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row per (line, column) with the line outside that column's fences.

    The fences are computed first (a handful of numbers), then one scan tags
    each line with the columns it falls outside of; the filter is pushed into
    the scan.
    """
    limits = _fence_literals(tukey_fences(df, cols, k))
    tags = F.array(*[F.when(_outside(c, *limits.get(c, (None, None))), F.lit(c)) for c in cols])
    any_outside = F.lit(False)
    for c in cols:
        any_outside = any_outside | _outside(c, *limits.get(c, (None, None)))
    flagged = df.where(any_outside).withColumn("_tags", F.filter(tags, lambda t: t.isNotNull()))
    return flagged.select(F.explode("_tags").alias("column_name"), *df.columns)


def boxplot_stats(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Interpolated quartiles, whiskers at the furthest values inside the fences, fliers."""
    q = exact_quantiles(value_counts(df, cols), [0.25, 0.5, 0.75], interpolate=True).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    rows = {r["column_name"]: r for r in q.collect()}
    aggs = []
    for c in cols:
        r = rows.get(c)
        if r is None or r["q1"] is None:
            lo = hi = None
        else:
            iqr = r["q3"] - r["q1"]
            lo, hi = r["q1"] - k * iqr, r["q3"] + k * iqr
        x = F.col(c).cast("double")
        inside = F.lit(False) if lo is None else x.between(F.lit(lo), F.lit(hi))
        aggs += [
            F.min(F.when(inside, x)).alias(f"whisker_low__{c}"),
            F.max(F.when(inside, x)).alias(f"whisker_high__{c}"),
            F.count_if(_outside(c, lo, hi)).alias(f"fliers__{c}"),
        ]
    fields = {"whisker_low": "double", "whisker_high": "double", "fliers": "long"}
    whiskers = _long_form(df.agg(*aggs), cols, fields)
    return q.join(whiskers, on="column_name", how="right").select(
        "column_name", "q1", "median", "q3", "whisker_low", "whisker_high", "fliers"
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 50) -> DataFrame:
    """``(column_name, bin, lower, upper, count)``: equal-width bins over [min, max].

    A value goes to bin ``min(bins - 1, floor((x - lo) * bins / (hi - lo)))``,
    so the maximum lands in the last bin; a constant column gets the range
    [x - 0.5, x + 0.5].  Empty bins are kept.  The bounds are one pass, the
    counts a second pass with the bounds as literals.
    """
    bounds_row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo__{c}") for c in cols],
                        *[F.max(F.col(c).cast("double")).alias(f"hi__{c}") for c in cols]).first()
    bounds = {}
    for c in cols:
        lo, hi = bounds_row[f"lo__{c}"], bounds_row[f"hi__{c}"]
        if lo is not None and lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        bounds[c] = (lo, hi)
    pairs = []
    for c in cols:
        lo, hi = bounds[c]
        if lo is None:
            b = F.lit(None).cast("int")
        else:
            x = F.col(c).cast("double")
            raw_bin = F.floor((x - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo))
            # least() skips NULLs, so a missing value is kept out explicitly
            b = F.when(x.isNotNull() & ~F.isnan(x), F.least(F.lit(bins - 1), raw_bin)).cast("int")
        pairs.append(F.struct(F.lit(c).alias("column_name"), b.alias("bin")))
    counts = (
        df.select(F.inline(F.array(*pairs)))
        .where(F.col("bin").isNotNull())
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(c, bounds[c][0], bounds[c][1]) for c in cols], "column_name string, lo double, hi double"
    ).select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = grid.select(
        "column_name",
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
    )
    out = grid.join(counts, on=["column_name", "bin"], how="left")
    return out.select("column_name", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).alias("count"))


def skewness_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population skewness of each column and of its natural log (NULL if constant)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.skewness(x).alias(f"skew_raw__{c}"),
            F.skewness(F.when(x > 0, F.log(x))).alias(f"skew_log__{c}"),
        ]
    long = _long_form(df.agg(*aggs), cols, {"skew_raw": "double", "skew_log": "double"})
    return long.select(
        "column_name",
        *[F.when(~F.isnan(F.col(s)), F.col(s)).alias(s) for s in ("skew_raw", "skew_log")],
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair: ``(feature_a, feature_b, corr)``.

    Two passes: the column means and missing counts, then sums of centred
    values and products.  Without missing values one count, the column sums
    and the pair products suffice; with them, every pair is summed over the
    rows where both values are present.  Centring keeps the sums well
    conditioned, and plain ``sum`` aggregates keep the pass in generated code.
    A constant column gives NULL instead of a division error.
    """
    first = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"mean__{c}") for c in cols],
        *[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(f"missing__{c}") for c in cols],
    ).first()
    complete = all(first[f"missing__{c}"] == 0 for c in cols)
    centred = {
        c: F.col(c).cast("double") - F.lit(first[f"mean__{c}"] if first[f"mean__{c}"] is not None else 0.0)
        for c in cols
    }
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    if complete:
        aggs.append(F.count(F.lit(1)).cast("double").alias("n"))
        aggs += [F.sum(centred[c]).alias(f"s__{c}") for c in cols]
        aggs += [F.sum(centred[a] * centred[b]).alias(f"p{j}") for j, (a, b) in enumerate(pairs)]
        index = {pair: j for j, pair in enumerate(pairs)}

        def moments(j: int, a: str, b: str):
            return (F.col("n"), F.col(f"s__{a}"), F.col(f"s__{b}"), F.col(f"p{index[(a, a)]}"),
                    F.col(f"p{index[(b, b)]}"), F.col(f"p{j}"))
    else:
        for j, (a, b) in enumerate(pairs):
            both = centred[a].isNotNull() & centred[b].isNotNull() & ~F.isnan(centred[a]) & ~F.isnan(centred[b])
            xa, xb = F.when(both, centred[a]), F.when(both, centred[b])
            aggs += [
                F.count(xa).cast("double").alias(f"n{j}"),
                F.sum(xa).alias(f"sa{j}"),
                F.sum(xb).alias(f"sb{j}"),
                F.sum(xa * xa).alias(f"saa{j}"),
                F.sum(xb * xb).alias(f"sbb{j}"),
                F.sum(xa * xb).alias(f"sab{j}"),
            ]

        def moments(j: int, a: str, b: str):
            return tuple(F.col(f"{m}{j}") for m in ("n", "sa", "sb", "saa", "sbb", "sab"))
    row = df.agg(*aggs)
    structs = []
    for j, (a, b) in enumerate(pairs):
        n, sa, sb, saa, sbb, sab = moments(j, a, b)
        var_a = n * saa - sa * sa
        var_b = n * sbb - sb * sb
        cov = n * sab - sa * sb
        tiny_a = F.lit(1e-12) * F.abs(n * saa)
        tiny_b = F.lit(1e-12) * F.abs(n * sbb)
        ok = (var_a > tiny_a) & (var_b > tiny_b)
        v = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b))))
        if a == b:
            v = F.when(var_a > tiny_a, F.lit(1.0))
        structs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), v.alias("corr")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"), v.alias("corr")))
    return row.select(F.inline(F.array(*structs)))
