"""How good would the forecasts have been?  History replayed fold by fold, and the spread between random seeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.folds import FoldSpec, assign_windows
from sessionlens.plans.common import clean
from sessionlens.plans.lifetime import purchase_summary, training_sessions
from sessionlens.plans.modeling import SPEC, fold_targets_of, folds_of
from sessionlens.plans.models import (FEATURES, KEYS, MODEL_VERSION, classification_metrics_of, feature_rows, fit_hurdle, fitted_state, labelled_rows,
                                      predict_hurdle, predict_seeds, trained_model)
from sessionlens.session import materialize, side_by_side, small_table
from sessionlens.sources.saved import saved_once

MEMBER_INPUTS = ("member_sessions", "source_families")
FEWEST_PAST_FOLDS = 3
BACKTEST_SEED = 11
STABILITY_SEEDS = (0, 1, 2, 3, 4)
FOLD_SCHEMA = "fold int, feature_start date, feature_end date, target_start date, target_end date, split_type string"
METRICS = ("average_precision", "brier", "calibration_ratio", "rmse")


def forecast_fold(sessions: DataFrame, fold: Row, past: list[Row], folder: str, spec: FoldSpec = SPEC) -> DataFrame:
    """Forecasts for the visitors of a fold's feature window, made only from sessions before that window's end.

    The purchase model learns from the ``past`` folds, whose outcomes were known by then; the latest of them serves early
    stopping and calibration.  The purchase-count model is fitted on all purchases so far.
    """
    spark = sessions.sparkSession
    known = sessions.filter(F.col("session_date") < F.lit(fold.feature_end))
    split = {one.fold: "TRAIN" for one in past} | {past[-1].fold: "VAL", fold.fold: "TEST"}
    schedule = small_table(spark, [(*tuple(one)[:5], split[one.fold]) for one in (*past, fold)], FOLD_SCHEMA)
    state = materialize(fitted_state(training_sessions(known, schedule), purchase_summary(known), spend=False))
    rows = materialize(feature_rows(known, schedule, state, spec).na.fill(0.0, FEATURES))
    labels = fold_targets_of(known, schedule, spec)
    fit_hurdle(rows.join(labels.filter("split_type <> 'TEST'"), KEYS), folder, seeds=(BACKTEST_SEED,), calibrate_on_val=True)
    now = rows.filter(F.col("fold") == fold.fold)
    expected = now.select(*KEYS, F.coalesce("expected_purchases_92d", F.lit(0.0)).alias("expected_purchases"))
    return predict_hurdle(now, folder, KEYS).join(expected, KEYS)


def walk_forward(sessions: DataFrame, folder: str, spec: FoldSpec = SPEC) -> None:
    """Forecast every fold that has three folds with known outcomes before it, and set the forecasts beside what happened.

    Writes ``forecasts``, partitioned by fold, ``metrics``, one row for each fold, and each fold's models.  It is an error
    when no fold can be forecast.
    """
    folds = folds_of(sessions, spec).orderBy("fold").collect()
    past = {fold.fold: [one for one in folds if one.target_end <= fold.feature_end] for fold in folds}
    ready = [fold for fold in folds if len(past[fold.fold]) >= FEWEST_PAST_FOLDS]
    if not ready:
        raise ValueError(f"no fold has {FEWEST_PAST_FOLDS} folds with known outcomes before it")
    spark = sessions.sparkSession
    schedule = small_table(spark, ready, FOLD_SCHEMA)
    everything = small_table(spark, folds, FOLD_SCHEMA)
    days = assign_windows(sessions.filter("revenue_micros > 0"), everything, "target", spec).groupBy(*KEYS).agg(
        F.count_distinct("session_date").cast("int").alias("actual_purchase_days"))
    buyers = assign_windows(sessions.filter("revenue_micros > 0"), everything, "feature", spec).select(*KEYS).distinct().withColumn("bought_before", F.lit(True))
    outcome = materialize(fold_targets_of(sessions, everything, spec).join(F.broadcast(schedule.select("fold")), "fold").join(days, KEYS, "left")
                          .join(buyers, KEYS, "left").na.fill(0, ["actual_purchase_days"]).na.fill(False, ["bought_before"]))
    one = lambda fold: materialize(forecast_fold(sessions, fold, past[fold.fold], f"{folder}/model_{fold.fold}", spec).join(outcome, KEYS))
    # Folds are forecast side by side, but written one after the other: appends to one table disturb each other.
    for fold, forecast in zip(ready, side_by_side(spark, [partial(one, fold) for fold in ready])):
        forecast.select(*FORECAST_COLUMNS).write.mode("append").partitionBy("fold").parquet(f"{folder}/forecasts")
        counts = forecast.agg(F.lit(fold.fold).alias("fold"), F.count_if("bought").alias("buyers"),
                              F.sum(F.when(F.col("bought_before"), F.col("expected_purchases"))).alias("expected_purchases"),
                              F.sum(F.when(F.col("bought_before"), F.col("actual_purchase_days"))).alias("actual_purchases"))
        quality = classification_metrics_of(forecast).select("average_precision", "calibration_ratio")
        counts.crossJoin(quality).write.mode("append").parquet(f"{folder}/metrics")


FORECAST_COLUMNS = ["fold", "fullVisitorId", "p_buy", "e_revenue", "final_score", "expected_purchases", "bought", "target_revenue_micros", "actual_purchase_days"]


def saved_backtest(spark: SparkSession, data_dir: str) -> str:
    """Folder with the members' backtest; run once for each state of their sessions."""
    return saved_once(spark, data_dir, MEMBER_INPUTS, f"backtest-v{MODEL_VERSION}", lambda folder: walk_forward(clean(spark, data_dir, "member_sessions"), folder))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of members' purchases in each later fold beside what they bought, every model fitted on what was known then."""
    return spark.read.parquet(f"{saved_backtest(spark, data_dir)}/forecasts").select(*FORECAST_COLUMNS)


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the members' purchase model for each of five seeds, their average prediction, and mean and deviation."""
    def build(folder: str) -> None:
        test = labelled_rows(spark, data_dir, "member_sessions").filter("split_type = 'TEST'")
        model = f"{trained_model(spark, data_dir, 'member_sessions', STABILITY_SEEDS)}/model"
        predict_seeds(test, model).join(test.select("fullVisitorId", "bought", "target_log_revenue"), "fullVisitorId").write.parquet(folder)

    predictions = spark.read.parquet(saved_once(spark, data_dir, MEMBER_INPUTS, f"seed-predictions-v{MODEL_VERSION}", build))
    mean = lambda name: F.aggregate(name, F.lit(0.0), lambda total, x: total + x) / F.size(name)
    pick = {str(seed): (lambda name, i=i: F.col(name)[i]) for i, seed in enumerate(STABILITY_SEEDS)} | {"ensemble": mean}
    runs = None
    for run, of in pick.items():
        rows = predictions.select(of("p_seeds").alias("p_buy"), of("e_seeds").alias("e_revenue"), "bought", "target_log_revenue")
        rmse = rows.filter("bought").agg(F.sqrt(F.avg((F.col("target_log_revenue") - F.col("e_revenue")) ** 2)).alias("rmse"))
        one = classification_metrics_of(rows).crossJoin(rmse).select(F.lit(run).alias("run"), "n", "n_pos", *METRICS)
        runs = one if runs is None else runs.unionByName(one)
    runs = materialize(runs)
    seeds = runs.filter("run <> 'ensemble'").groupBy("n", "n_pos")
    spread = [seeds.agg(*(of(m).alias(m) for m in METRICS)).select(F.lit(name).alias("run"), "n", "n_pos", *METRICS)
              for name, of in (("mean", F.avg), ("std", F.stddev_pop))]
    return runs.unionByName(spread[0]).unionByName(spread[1])
