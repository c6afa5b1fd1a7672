"""Load, validation and stage jobs against the SQL that states their result."""

from __future__ import annotations

import pytest
from basketlab.sources.order_lines import split_quarantine
from basketlab.workspace import OPEN_FILES, write_partitioned


def test_quarantine_names_first_failing_field(spark):
    # Hand-made lines: one good, one without user and day, one with an unreadable order id.
    header = "order_id,user_id,order_number,order_dow,order_hour_of_day,days_since_prior_order,product_id,add_to_cart_order,department_id,department,product_name,reordered,received_at"
    rows = [
        ("1", "7", "2", "3", "10", "7.5", "24", "1", "4", "larder", "tea", "1", "2026-03-01 10:00:00"),
        ("2", None, "2", None, "10", None, "24", "1", "4", "larder", "tea", "0", "2026-03-01 10:00:00"),
        ("x9", "7", "2", "3", "10", "7.0", "24", "2", "4", "larder", "tea", "0", "2026-03-01 10:00:00"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in header.split(",")))
    accepted, quarantined = split_quarantine(df)
    assert accepted.count() == 1
    assert sorted(r.failed_field for r in quarantined.collect()) == ["order_id", "user_id"]
    assert dict(accepted.dtypes)["days_since_prior_order"] == "double"


def test_partitioned_tables_are_written_without_a_sort(spark, scratch_dir):
    seen = []

    class Rows:
        """Stands for a table and notes the setting under which it is written."""

        sparkSession = spark
        write = property(lambda self: seen.append(spark.conf.get(setting)) or table.write)

    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    table = spark.range(1000).selectExpr("id", f"id % {2 * OPEN_FILES} AS part")  # more values than open files
    write_partitioned(Rows(), f"{scratch_dir}/table", "part", mode="errorifexists")
    assert seen == [str(OPEN_FILES)] and spark.conf.get(setting) == before
    assert sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/table").collect())) == sorted(map(tuple, table.collect()))
