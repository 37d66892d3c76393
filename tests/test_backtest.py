"""Forecasts of members' purchases against what happened, and what they may depend on."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlens.plans import backtest
from sessionlens.plans.common import clean
from sessionlens.plans.modeling import folds_of


def average_precision(rows) -> float:
    bought = rows.sort_values("p_buy", ascending=False)["bought"].to_numpy()
    return (np.cumsum(bought) / np.arange(1, len(bought) + 1))[bought].mean()


def test_forecasts_are_close_to_what_members_bought(spark, sf_small):
    found = backtest.walk_forward_backtest(spark, sf_small).toPandas()
    assert not found.duplicated(["fold", "fullVisitorId"]).any() and found["p_buy"].between(0, 1).all()
    assert found["fold"].nunique() >= 3
    metrics = spark.read.parquet(f"{backtest.saved_backtest(spark, sf_small)}/metrics").toPandas().set_index("fold")
    for fold, rows in found.groupby("fold"):
        rate, saved = rows["bought"].mean(), metrics.loc[fold]
        assert saved["buyers"] == rows["bought"].sum() >= 50
        assert average_precision(rows) > 1.3 * rate
        assert 0.5 < rows["p_buy"].mean() / rate < 2
        assert 0.5 < saved["expected_purchases"] / saved["actual_purchases"] < 2


def test_later_sessions_do_not_change_a_forecast(spark, sf_small, tmp_path):
    sessions = clean(spark, sf_small, "member_sessions")
    folds = folds_of(sessions).orderBy("fold").collect()
    fold, past = folds[4], folds[:3]
    # The later sessions are made up: every member comes back and buys.
    later = sessions.withColumns({"session_date": F.lit(fold.feature_end), "revenue_micros": F.lit(10**9)})
    made = [backtest.forecast_fold(rows, fold, past, f"file://{tmp_path}/{i}").toPandas().sort_values("fullVisitorId", ignore_index=True)
            for i, rows in enumerate((sessions, sessions.filter(F.col("session_date") < F.lit(fold.feature_end)).unionByName(later)))]
    assert made[0]["fullVisitorId"].equals(made[1]["fullVisitorId"])
    assert np.allclose(made[0].drop(columns=["fold", "fullVisitorId"]), made[1].drop(columns=["fold", "fullVisitorId"]), rtol=1e-6)


def test_too_little_history_is_an_error(spark, sf_small, tmp_path):
    sessions = clean(spark, sf_small, "member_sessions").filter("session_date < '2024-06-01'")
    with pytest.raises(ValueError, match="known outcomes"):
        backtest.walk_forward(sessions, f"file://{tmp_path}/backtest")


def test_seeds_averaged_are_no_worse_than_one(spark, sf_small):
    runs = backtest.seed_stability(spark, sf_small).toPandas().set_index("run")
    seeds = runs.loc[[str(seed) for seed in backtest.STABILITY_SEEDS]]
    assert seeds["brier"].nunique() > 1
    for metric in backtest.METRICS:
        assert runs.loc["mean", metric] == pytest.approx(seeds[metric].mean())
        assert runs.loc["std", metric] == pytest.approx(seeds[metric].std(ddof=0))
    assert (runs.loc["ensemble", ["brier", "rmse"]] <= runs.loc["mean", ["brier", "rmse"]] + 1e-12).all()
    assert runs.loc["ensemble", "calibration_ratio"] == pytest.approx(runs.loc["mean", "calibration_ratio"])
    assert runs.loc["ensemble", "average_precision"] > 1.3 * runs["n_pos"].iloc[0] / runs["n"].iloc[0]
