"""Ids that tell all rows of a table of documents apart, and names that its columns leave free."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlab.workspace import run_dir


def unique_ids(docs: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
    """``docs`` with a ``doc_id`` of its own in every row, never NULL, and a function that gives a column's original ids.

    Ids that are so already stay as they are.  Where some are missing or
    repeat, as in tables merged from several origins, ids are extended by the
    row's content and its number among equal rows.  They keep their order,
    missing ones last, and do not depend on how the table is partitioned.  The
    extended rows are written once, so every later read finds the same ids.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs, F.col
    content = F.xxhash64(*[name for name in ("source", "text") if name in docs.columns])
    number = F.row_number().over(Window.partitionBy("doc_id", content).orderBy(content))
    missing = F.col("doc_id").isNull()
    extended = F.struct(missing.alias("missing"), F.col("doc_id").alias("id"), content.alias("content"), number.alias("number"))
    folder = run_dir(docs.sparkSession, "rows")
    docs.withColumn("doc_id", extended).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder), lambda name: F.col(name)["id"]


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``docs`` has a column of that name already."""
    while name.lower() in {column.lower() for column in docs.columns}:
        name += "_"
    return name
