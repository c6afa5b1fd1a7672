"""Small operators on hand-made order lines, and a CSV round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketlab.operators import profiling as PR
from basketlab.operators import reports as RE
from basketlab.operators import stages as S
from basketlab.sources.order_lines import ORDER_LINES_SCHEMA, csv_scan, load_order_lines, write_csv

# Hand-made order lines: a first order, a zero gap, a placeholder, a NULL
# department, a duplicate row, an outlier and an invalid day.
EDGE_LINES = """order_id,user_id,order_number,order_dow,order_hour_of_day,days_since_prior_order,product_id,add_to_cart_order,reordered,department_id,department,product_name
1,1,1,0,5,,1,1,0,1,produce,apples
1,1,1,0,5,,2,2,0,2,dairy,milk
2,1,2,1,6,7.0,1,1,1,1,produce,apples
2,1,2,1,6,7.0,2,2,1,2,dairy,milk
2,1,2,1,6,7.0,3,3,0,3,bakery,bread
3,1,3,5,12,0.0,1,1,1,1,produce,apples
3,1,3,5,12,0.0,9,2,0,21,missing,missing
4,2,40,6,18,30.0,2,1,1,2,dairy,milk
4,2,40,6,18,30.0,2,1,1,2,dairy,milk
5,3,2,3,22,7.0,1,1,0,1,produce,apples
5,3,2,3,22,7.0,4,2,0,4,,tea
6,4,2,7,11,3.0,3,1,1,3,bakery,bread
"""


@pytest.fixture
def edge(spark, scratch_dir):
    path = os.path.join(scratch_dir, "edge.csv")
    with open(path, "w") as f:
        f.write(EDGE_LINES)
    return csv_scan(spark, path)


def test_inferred_csv_and_stage_counts(edge):
    assert dict(edge.dtypes)["days_since_prior_order"] == "double"
    clean = S.clean_lines(edge.withColumn("received_at", F.current_timestamp()))
    assert PR.row_count(edge).first().rows == 12
    assert clean.count() == 10
    assert S.exclude_first_orders(clean).count() == 8
    assert PR.duplicate_groups(edge).count() == 1


def test_cleaning_helpers(edge):
    imputed = S.impute_sentinel(edge, "days_since_prior_order", -1)
    assert S.filter_equals(imputed, "days_since_prior_order", -1).count() == 2
    assert S.drop_nulls(edge, ["department"]).count() == 11
    assert S.drop_placeholder(edge).count() == 10
    assert dict(S.cast_column(edge, "reordered", "double").dtypes)["reordered"] == "double"
    assert S.drop_columns(edge).columns == [c for c in edge.columns if c != "user_id"]
    assert S.select_columns(edge, ["order_id"]).columns == ["order_id"]


def test_outliers_and_labels(edge):
    clean = S.clean_lines(edge.withColumn("received_at", F.current_timestamp()))
    assert PR.filter_outliers(clean, "order_number").count() == 2
    assert PR.filter_outliers(clean, "order_number", keep="inliers").count() == 8
    labelled = S.add_calendar_labels(edge).select("order_id", "order_day", "time_slot").distinct()
    got = {r.order_id: (r.order_day, r.time_slot) for r in labelled.collect()}
    assert got[1] == ("Sunday", "Weekend Night") and got[2] == ("Monday", "Weekday Morning")
    assert got[3] == ("Friday", "Weekday Afternoon") and got[4] == ("Saturday", "Weekend Evening")
    assert got[5] == ("Wednesday", "Weekday Night") and got[6] == (None, "Unknown Time Slot")


def test_reports_on_edge_lines(edge):
    clean = S.clean_lines(edge.withColumn("received_at", F.current_timestamp()))
    rates = {r.product_name: r.reorder_rate for r in RE.reorder_rate(clean).collect()}
    assert rates["milk"] == 0.75 and rates["apples"] == 0.5 and rates["bread"] == 0.5
    conv = {r.product_name: r.conversion_rate for r in RE.conversion_rate(clean).collect()}
    assert conv["apples"] == 3.0 and conv["milk"] == 1.5 and conv["bread"] == 0.5
    days = RE.sort_by_category(RE.purchases_by_day(clean).drop("position"), "order_day",
                               ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"])
    assert [r.order_day for r in days.collect()][-1] is None
    assert RE.preview(edge, 2, ["order_id"]).count() == 2


def test_csv_round_trip_keeps_the_table(spark, sf0001, scratch_dir):
    lines = load_order_lines(spark, sf0001)
    path = os.path.join(scratch_dir, "lines_csv")
    write_csv(lines, path)
    back = csv_scan(spark, path, ORDER_LINES_SCHEMA)
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_shuffle_partitions_follow_input_size():
    from basketlab.workspace import PARTITION_TARGET_BYTES, shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * PARTITION_TARGET_BYTES + 1) == 101


def test_command_line_runs_every_job_into_tables(spark, sf001, scratch_dir, monkeypatch):
    import basketlab.__main__ as cli

    picked = {n: f for n, f in cli.available_jobs().items() if n in ("top_products", "null_counts")}
    monkeypatch.setattr(cli, "available_jobs", lambda: picked)
    out = os.path.join(scratch_dir, "reports")
    assert cli.main(["all", sf001, "--out", out]) == 0
    assert sorted(os.listdir(out)) == ["null_counts", "top_products"]
    assert spark.read.parquet(os.path.join(out, "top_products")).count() == 10


def test_gap_frequency_ranks_ties_with_null_first_and_nan_last(spark):
    nan = float("nan")
    values = [None, None, 0.0, 0.0, nan, nan, 7.0, 7.0, 7.0, 3.0, 30.0, 30.0]
    df = spark.createDataFrame([(v,) for v in values], "days_since_prior_order double")
    got = RE.order_gap_frequency(df).orderBy("rank").collect()
    order = ["7.0", "None", "0.0", "30.0", "nan", "3.0"]
    assert [str(r.days_since_prior_order) for r in got] == order
    assert [r.rank for r in got] == [1, 2, 3, 4, 5, 6]
