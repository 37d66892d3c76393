"""Lifetime-value jobs: BG/NBD and gamma-gamma fits on training buyers, and per-fold forecasts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import lifetime_value as LV
from sessionlens.operators.folds import FoldSpec, assign_windows, in_any_window
from sessionlens.plans.common import SESSION_INPUTS, clean
from sessionlens.plans.modeling import SPEC, btyd_summary_of, folds_of
from sessionlens.sources.saved import saved_once


def training_sessions(sessions: DataFrame, folds: DataFrame) -> DataFrame:
    """Sessions whose date lies in any TRAIN feature window, each row once (a filter on the row's fold ids)."""
    train_ids = [r["fold"] for r in folds.filter("split_type = 'TRAIN'").select("fold").collect()]
    return in_any_window(sessions, folds, train_ids, "feature", SPEC)


def training_summary(sessions: DataFrame, folds: DataFrame) -> DataFrame:
    """:func:`purchase_summary` of the training sessions."""
    return purchase_summary(training_sessions(sessions, folds))


def purchase_summary(sessions: DataFrame) -> DataFrame:
    """Per buyer: x repeat purchase days, t_x span, T age at the latest session date, m mean repeat spend."""
    end = sessions.agg(F.max("session_date").alias("end_date"))
    daily = sessions.filter("revenue_micros > 0 AND session_date IS NOT NULL").groupBy("fullVisitorId", "session_date").agg(
        F.sum("revenue_micros").alias("spend"))
    per_buyer = daily.groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).alias("days"), F.min("session_date").alias("first_day"),
        F.max("session_date").alias("last_day"), F.sum("spend").alias("total"),
        F.min_by("spend", "session_date").alias("first_spend"))
    return per_buyer.crossJoin(F.broadcast(end)).selectExpr(
        "fullVisitorId", "days - 1 AS x", "datediff(last_day, first_day) AS t_x", "datediff(end_date, first_day) AS T",
        "CASE WHEN days > 1 THEN (total - first_spend) / (days - 1) ELSE 0D END AS m")


# Raised whenever the fits change, so parameters saved by older ones are not read.
FIT_VERSION = 1
BGNBD_SCHEMA = "r double, alpha double, a double, b double, n_buyers bigint, neg_log_likelihood double"
GAMMA_GAMMA_SCHEMA = "p double, q double, v double, n_repeat_buyers bigint, neg_log_likelihood double"


def _saved_fit(spark: SparkSession, data_dir: str, name: str, fit: Callable[[DataFrame], object], schema: str) -> DataFrame:
    """One row with the parameters that ``fit`` finds for the training buyers; fitted once for each state of the sessions."""
    def build(folder: str) -> None:
        sessions = clean(spark, data_dir)
        found = fit(training_summary(sessions, folds_of(sessions)))
        spark.createDataFrame([astuple(found)], schema).coalesce(1).write.parquet(folder)

    return spark.read.schema(schema).parquet(saved_once(spark, data_dir, SESSION_INPUTS, f"{name}-v{FIT_VERSION}", build))


def bgnbd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """BG/NBD parameters (r, alpha, a, b) fitted on training buyers by penalised maximum likelihood."""
    return _saved_fit(spark, data_dir, "bgnbd-parameters", LV.fit_bgnbd, BGNBD_SCHEMA)


def gamma_gamma_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamma-gamma spend parameters (p, q, v) fitted on repeat training buyers."""
    return _saved_fit(spark, data_dir, "gamma-gamma-parameters", LV.fit_gamma_gamma, GAMMA_GAMMA_SCHEMA)


MIN_FOLD_PURCHASES = 10


def clv_forecast_of(sessions: DataFrame, folds: DataFrame, bg: LV.BgNbd, gg: LV.GammaGamma, spec: FoldSpec = SPEC) -> DataFrame:
    """Forecasts of every feature-window buyer by fitted parameters; folds with few purchases get zeros."""
    summary = btyd_summary_of(sessions, folds, spec).selectExpr(
        "fold", "fullVisitorId", "frequency AS x", "recency AS t_x", "age AS T", "monetary AS m")
    buys = assign_windows(sessions.filter("revenue_micros > 0"), folds, "feature", spec).groupBy("fold").agg(
        F.count(F.lit(1)).alias("fold_purchases"))
    # Buyers are few bytes but much arithmetic: left to their size, all of them would be forecast by one task.
    spread = summary.repartition(sessions.sparkSession.sparkContext.defaultParallelism, "fold", "fullVisitorId")
    forecast = spread.selectExpr("fold", "fullVisitorId", *LV.clv_columns(bg, gg))
    small = "coalesce(fold_purchases, 0) <= " + str(MIN_FOLD_PURCHASES)
    return forecast.join(F.broadcast(buys), "fold", "left").selectExpr(
        "fold", "fullVisitorId", f"CASE WHEN {small} THEN 0D ELSE p_alive END AS p_alive",
        f"CASE WHEN {small} THEN 0D ELSE expected_purchases_92d END AS expected_purchases_92d",
        f"CASE WHEN {small} THEN 0D ELSE expected_monetary END AS expected_monetary")


def clv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer and fold: probability alive, expected purchases in 92 days and expected spend, by the saved parameters."""
    bg = LV.BgNbd(**bgnbd_fit(spark, data_dir).first().asDict())
    gg = LV.GammaGamma(**gamma_gamma_fit(spark, data_dir).first().asDict())
    sessions = clean(spark, data_dir)
    return clv_forecast_of(sessions, folds_of(sessions), bg, gg)
