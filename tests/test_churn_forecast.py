"""The churn forecast knows nothing of the time after its window, and is good on that time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionlens.plans.churn import churn_risk, fit_churn, predict_churn
from sessionlens.plans.common import clean
from sessionlens.plans.modeling import folds_of


def test_forecast_is_good_and_calibrated(spark, sf_small):
    rows = sorted(churn_risk(spark, sf_small).collect(), key=lambda row: -row["p_churn"])
    churned = [row["churned"] for row in rows]
    rate = sum(churned) / len(rows)
    precision = [sum(churned[:i + 1]) / (i + 1) for i, hit in enumerate(churned) if hit]
    assert len(rows) >= 100 and sum(precision) / len(precision) > rate + 0.3 * (1 - rate)
    assert 0.5 * rate < sum(row["p_churn"] for row in rows) / len(rows) < 2 * rate


def test_later_sessions_change_no_forecast(spark, sf_small, tmp_path):
    sessions = clean(spark, sf_small, "member_sessions")
    folds = spark.createDataFrame(folds_of(sessions).collect())
    end = folds.filter("split_type = 'TEST'").first()["feature_end"]
    forecasts = []
    for name, known in (("all", sessions), ("past", sessions.filter(F.col("session_date") < F.lit(end)))):
        fit_churn(known, folds, str(tmp_path / name))
        found = predict_churn(known, folds, str(tmp_path / name)).filter(F.col("fold") == folds.count())
        forecasts.append({row["fullVisitorId"]: round(row["p_churn"], 9) for row in found.collect()})
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) > 100


def test_no_known_outcome_is_an_error(spark, sf_small, tmp_path):
    sessions = clean(spark, sf_small, "member_sessions")
    with pytest.raises(ValueError, match="no earlier fold"):
        fit_churn(sessions.withColumn("revenue_micros", F.lit(0).cast("long")), folds_of(sessions), str(tmp_path / "model"))
