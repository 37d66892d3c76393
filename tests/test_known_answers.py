"""Known sample sizes, detectable uplifts, profits and fold schedules recomputed by the library."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sessionlens.operators.folds import FoldSpec, fold_schedule
from sessionlens.plans.campaigns import detectable_uplift, pooled_sample_size_sql


def test_pooled_sample_size_for_seven_percent_and_fifteen_percent_uplift(spark):
    df = spark.createDataFrame([(0.07, 0.07 * 1.15)], "p1 double, p2 double")
    assert df.select(F.expr(pooled_sample_size_sql("p1", "p2")).alias("n")).first()["n"] == 9896


def test_detectable_uplift_per_test_length(spark):
    base = spark.createDataFrame([(244965, 79263, 638)], "V long, VC long, days long")
    rows = {r["duration_days"]: r for r in detectable_uplift(base).collect()}
    assert [rows[d]["per_group"] for d in (14, 28, 42, 56, 84)] == [2688, 5375, 8063, 10751, 16126]
    assert [rows[d]["min_uplift_points"] for d in (14, 28, 42, 56, 84)] == [3.7, 2.6, 2.1, 1.9, 1.5]


def test_fix_profit_matches_known_case():
    uplift, views, cart_to_buy, aov, margin, cost = 0.026, 244965, 14873 / 79263, 1951343.38 / 15344, 0.3, 500
    assert math.isclose(uplift * views * cart_to_buy * aov * margin - cost, 45095.48, abs_tol=0.01)


def test_fold_schedule_known_example(spark):
    dates = spark.createDataFrame([("2016-08-01",), ("2018-04-30",)], "d string").selectExpr(
        "to_date(d) AS session_date")
    folds = fold_schedule(dates, FoldSpec()).orderBy("fold").collect()
    assert len(folds) == 7
    assert str(folds[0]["feature_end"]) == "2017-01-16"
    assert str(folds[-1]["target_end"]) == "2018-04-13"
    assert [f["split_type"] for f in folds][-2:] == ["VAL", "TEST"]


def test_fold_schedule_rejects_short_span(spark):
    import pytest
    dates = spark.createDataFrame([("2024-01-01",), ("2024-12-01",)], "d string").selectExpr(
        "to_date(d) AS session_date")
    with pytest.raises(ValueError):
        fold_schedule(dates, FoldSpec())
