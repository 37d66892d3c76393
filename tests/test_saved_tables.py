"""Tables and models that are saved once for an input and read by later jobs."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sessionlens.plans import models, profiles, retention
from sessionlens.plans.common import clean
from sessionlens.plans.lifetime import training_sessions
from sessionlens.plans.modeling import folds_of, hibernation_of


@pytest.fixture
def own_tables(sf_tiny, tmp_path):
    """A copy of the session tables that a test may change."""
    for name in ("web_sessions", "source_families"):
        shutil.copyfile(f"{sf_tiny}/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def test_changed_export_gives_a_new_clean_table(spark, own_tables):
    folder = str(own_tables)
    first = clean(spark, folder)
    assert clean(spark, folder).inputFiles() == first.inputFiles()
    rows = first.count()
    fewer = spark.read.parquet(f"{folder}/web_sessions.parquet").filter("visitNumber = 1").toPandas()
    fewer.to_parquet(own_tables / "web_sessions.parquet", coerce_timestamps="us")
    again = clean(spark, folder)
    assert not set(again.inputFiles()) & set(first.inputFiles())
    assert 0 < again.count() < rows
    assert again.filter("visitNumber > 1").isEmpty()


@pytest.mark.parametrize("job", [profiles.daily_series, profiles.class_balance, retention.user_rfm_cohort, retention.business_overview])
def test_jobs_read_the_clean_table(spark, sf_tiny, job):
    files = job(spark, sf_tiny).inputFiles()
    assert files and not [file for file in files if "web_sessions" in file]


def test_scoring_needs_saved_models(spark, sf_tiny, tmp_path):
    with pytest.raises(FileNotFoundError):
        models.score_visitors(clean(spark, sf_tiny), f"file://{tmp_path}/nothing")


def test_scoring_again_gives_the_same_rows(spark, sf_tiny):
    folder = models.trained_model(spark, sf_tiny)
    first, second = (sorted(models.score_visitors(clean(spark, sf_tiny), folder).collect()) for _ in range(2))
    assert first and first == second


def test_feature_table_has_diversity_purchases_and_hibernation(spark, sf_tiny):
    sessions = clean(spark, sf_tiny)
    folds = folds_of(sessions)
    table = models.fold_feature_table(spark, sf_tiny)
    assert set(models.FEATURES) <= set(table.columns)
    threshold = hibernation_of(training_sessions(sessions, folds)).first().threshold
    window = folds.orderBy("fold").first()
    inside = sessions.filter(F.col("session_date").between(window.feature_start, window.feature_end - timedelta(days=1)))
    expected = inside.groupBy("fullVisitorId").agg(
        F.count_distinct("city").alias("n_city"), F.count_distinct("browser").alias("n_browser"),
        (F.date_diff(F.lit(window.feature_end), F.max("session_date")) > threshold).cast("int").alias("hibernating"),
        F.coalesce(F.date_diff(F.lit(window.feature_end), F.max(F.when(F.col("revenue_micros") > 0, F.col("session_date")))), F.lit(169)).alias("days_since_purchase"))
    found = table.filter(F.col("fold") == window.fold).select(expected.columns)
    assert sorted(found.collect()) == sorted(expected.collect()) != []


def test_unseen_categories_are_minus_one(spark):
    rows = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "touch_code double")
    found = rows.withColumns(models.ordinal_codes(["touch_code"], [("a", "b")])).collect()
    assert [row.touch_code for row in found] == [0.0, 1.0, -1.0]
    assert not rows.withColumns(models.ordinal_codes(["touch_code"], [("a", "b")])).filter(F.col("touch_code").isNull()).count()
