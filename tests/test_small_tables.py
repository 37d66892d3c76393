"""Tables of a few rows belong to the plans that read them."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from sessionlens.operators.folds import fold_schedule
from sessionlens.session import small_table


def plan(table) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def test_folds_need_no_python_workers(spark):
    days = spark.range(400).select(F.date_add(F.lit("2024-01-01"), F.col("id").cast("int")).alias("session_date"))
    folds = fold_schedule(days)
    assert "LocalTableScan" in plan(folds) and "ExistingRDD" not in plan(folds)
    assert [row.split_type for row in folds.orderBy("fold").collect()] == ["TRAIN", "VAL", "TEST"]


def test_rows_are_kept_as_they_are(spark):
    schema = "id int, day date, name string, share double"
    rows = [(1, datetime.date(2024, 2, 29), "é", 0.5), (None, None, None, None)]
    assert [tuple(row) for row in small_table(spark, rows, schema).collect()] == rows
    assert small_table(spark, [], schema).schema == spark.createDataFrame([], schema).schema and small_table(spark, [], schema).isEmpty()
