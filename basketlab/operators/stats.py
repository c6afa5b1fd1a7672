"""Hypothesis tests: Pearson chi-square independence tests and selection by them.

The contingency counts and statistics come from MLlib's ``ChiSquareTest``,
which aggregates (feature, value, label) counts on the executors in one job
for all features; each distinct value is a category and empty cells count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chi_square_tests(df: DataFrame, features: Sequence[str], label: str = "reordered") -> DataFrame:
    """``(feature, statistic, degrees_of_freedom, p_value)`` per feature.

    Statistic ``sum((O - E)^2 / E)`` over the value-by-label table, degrees
    of freedom ``(values - 1)(labels - 1)``, no continuity correction.
    A table without lines has no tests.
    """
    columns = "feature string, statistic double, degrees_of_freedom int, p_value double"
    if df.isEmpty():
        return df.sparkSession.createDataFrame([], columns)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("_label"))
    vectors = VectorAssembler(inputCols=list(features), outputCol="_features").transform(data)
    result = ChiSquareTest.test(vectors, "_features", "_label", flatten=True)
    names = df.sparkSession.createDataFrame(list(enumerate(features)), "featureIndex int, feature string")
    return result.join(F.broadcast(names), on="featureIndex").select(
        "feature",
        F.col("statistic").cast("double").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("degrees_of_freedom"),
        F.col("pValue").cast("double").alias("p_value"),
    )


def chi_square_report(df: DataFrame, features: Sequence[str], label: str = "reordered", alpha: float = 0.05) -> DataFrame:
    """:func:`chi_square_tests` with ``reject`` = p-value below ``alpha``."""
    return chi_square_tests(df, features, label).withColumn("reject", F.col("p_value") < F.lit(alpha))


def chi_square_select(df: DataFrame, features: Sequence[str], label: str = "reordered", k: int = 1) -> DataFrame:
    """The ``k`` features with the smallest p-value (ties: larger statistic, then name)."""
    tests = chi_square_tests(df, features, label)
    order = [F.col("p_value").asc(), F.col("statistic").desc(), F.col("feature").asc()]
    ranked = tests.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "feature", "statistic", "p_value")
