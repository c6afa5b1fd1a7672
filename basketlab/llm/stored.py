"""Steps of long jobs, kept as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlab.workspace import run_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a compressed table, and read from there by every later step.

    This cuts the lineage as a checkpoint does, so a lost executor costs a
    re-read, but keeps no second copy on the executors' disks and stores
    repeated values once per column.  Column names must differ.
    """
    folder = run_dir(df.sparkSession, "steps")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
