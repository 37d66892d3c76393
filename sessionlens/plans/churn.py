"""Which recent buyers are about to churn, forecast by a model of earlier folds."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.folds import FoldSpec, assign_windows
from sessionlens.plans.common import clean
from sessionlens.plans.modeling import SPEC, churn_labels_of, folds_of
from sessionlens.plans.retention import lapse_summary
from sessionlens.session import materialize, new_output_path
from sessionlens.sources.saved import saved_once

CHURN_VERSION = 1
KEYS = ["fold", "fullVisitorId"]
LAPSE_SCHEMA = "lapse_days double"
FEATURES = {
    "lapses_if_silent": "CAST(recency_days + target_days > lapse_days AS DOUBLE)",
    "days_to_lapse": "(lapse_days - recency_days) / target_days",
    "silence": "silent_days / target_days",
    "log_buy_days": "ln(buy_days)",
    "log_spend": "ln(1 + revenue_micros / 1e6)",
    "log_visits": "ln(visits)",
    "recent_visits": "ln(1 + recent_visits)",
    "overdue": "least(recency_days / greatest(typical_gap, 1), 10)",
}


def buyer_features(sessions: DataFrame, folds: DataFrame, lapse: DataFrame, spec: FoldSpec = SPEC) -> DataFrame:
    """One row per fold and visitor who bought in its feature window, from that window alone."""
    days = assign_windows(sessions, folds, "feature", spec).groupBy(*KEYS, "feature_end", "session_date").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("revenue_micros").alias("revenue_micros"), F.expr("bool_or(revenue_micros > 0)").alias("bought"))
    buyers = days.groupBy(*KEYS, "feature_end").agg(
        F.count_if("bought").alias("buy_days"), F.sum("visits").alias("visits"), F.sum("revenue_micros").alias("revenue_micros"),
        F.max("session_date").alias("last_visit"), F.expr("max(session_date) FILTER (WHERE bought)").alias("last_buy"),
        F.expr("min(session_date) FILTER (WHERE bought)").alias("first_buy"),
        F.expr("coalesce(sum(visits) FILTER (WHERE datediff(feature_end, session_date) <= 30), 0)").alias("recent_visits")).filter("buy_days > 0")
    known = buyers.crossJoin(F.broadcast(lapse)).selectExpr(
        "*", "datediff(feature_end, last_buy) AS recency_days", "datediff(feature_end, last_visit) AS silent_days", f"{spec.target_days} AS target_days",
        f"CASE WHEN buy_days > 1 THEN datediff(last_buy, first_buy) / (buy_days - 1) ELSE {spec.feature_days} END AS typical_gap")
    return known.selectExpr(*KEYS, "recency_days", *[f"CAST({value} AS DOUBLE) AS {name}" for name, value in FEATURES.items()])


def fit_churn(sessions: DataFrame, folds: DataFrame, folder: str, spec: FoldSpec = SPEC) -> None:
    """Learn churn from the folds whose outcome was known when the TEST fold's feature window ended.

    Saves the ``model`` and the ``lapse`` point, which also follows from purchases before that day.  It is an error when no
    fold can be learned from: none ended in time, or none has buyers with a known label.
    """
    spark = sessions.sparkSession
    schedule = folds.collect()
    test = next(fold for fold in schedule if fold.split_type == "TEST")
    past = [fold.fold for fold in schedule if fold.target_end <= test.feature_end]
    known = sessions.filter(F.col("session_date") < F.lit(test.feature_end))
    lapse_days = lapse_summary(known).first()["lapse_days"]
    lapse = spark.createDataFrame([(lapse_days,)], LAPSE_SCHEMA)
    labels = churn_labels_of(known, folds, spec, lapse).filter(F.col("fold").isin(past) & F.col("churn").isNotNull())
    rows = materialize(buyer_features(known, folds, lapse, spec).join(labels.select(*KEYS, F.col("churn").cast("double").alias("label")), KEYS))
    if rows.isEmpty():
        raise ValueError("no earlier fold has buyers whose churn was known in time")
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(regParam=0.01)]
    Pipeline(stages=stages).fit(rows).write().save(f"{folder}/model")
    lapse.coalesce(1).write.parquet(f"{folder}/lapse")


def predict_churn(sessions: DataFrame, folds: DataFrame, folder: str, spec: FoldSpec = SPEC) -> DataFrame:
    """``(fold, fullVisitorId, recency_days, p_churn)`` by the model saved in ``folder``; nothing is fitted."""
    lapse = sessions.sparkSession.read.schema(LAPSE_SCHEMA).parquet(f"{folder}/lapse")
    scored = PipelineModel.load(f"{folder}/model").transform(buyer_features(sessions, folds, lapse, spec))
    return scored.select(*KEYS, "recency_days", vector_to_array("probability")[1].alias("p_churn"))


def latest_window(sessions: DataFrame, spec: FoldSpec = SPEC) -> DataFrame:
    """The feature window that ends with the last day of ``sessions``, as a schedule of one fold."""
    return sessions.agg(F.date_add(F.max("session_date"), 1).alias("feature_end")).selectExpr(
        "1 AS fold", f"date_sub(feature_end, {spec.feature_days}) AS feature_start", "feature_end")


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and outcome of the members who bought in the last fold's feature window.

    The buyers of the latest days, whose outcome is still open, are written as the list for retention offers.
    """
    sessions = clean(spark, data_dir, "member_sessions")
    folds = folds_of(sessions)
    folder = saved_once(spark, data_dir, ("member_sessions", "source_families"), f"churn-model-v{CHURN_VERSION}", lambda path: fit_churn(sessions, folds, path))
    predict_churn(sessions, latest_window(sessions), folder).select("fullVisitorId", "recency_days", "p_churn") \
        .write.parquet(new_output_path(spark, "churn_risk_list"))
    lapse = spark.read.schema(LAPSE_SCHEMA).parquet(f"{folder}/lapse")
    outcome = churn_labels_of(sessions, folds, lapse=lapse).filter("split_type = 'TEST'").select(*KEYS, F.col("churn").alias("churned"))
    return predict_churn(sessions, folds, folder).join(outcome, KEYS).select("fullVisitorId", "recency_days", "p_churn", "churned")
