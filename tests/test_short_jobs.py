"""Tables that many short jobs read lie in few partitions, and independent fits run at the same time."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from sessionlens.plans import models
from sessionlens.session import packed, side_by_side


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_packed_rows_decide_the_number_of_partitions(spark, many_partitions):
    rows = spark.range(1000).repartition(60)
    assert packed(rows).rdd.getNumPartitions() == 1
    assert packed(rows, rows_per_task=300).rdd.getNumPartitions() == 4
    assert packed(rows).count() == 1000


def test_jobs_run_side_by_side_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=30)
    assert side_by_side(spark, [lambda: both.wait() * 0 + 1, lambda: both.wait() * 0 + 2]) == [1, 2]
    assert side_by_side(spark, []) == []


def training_rows(spark):
    return spark.range(600).withColumns(
        {"fold": (F.col("id") % 6 + 1).cast("int"), "fullVisitorId": F.col("id").cast("string"), "bought": F.col("id") % 5 == 0,
         "split_type": F.expr("CASE id % 6 WHEN 5 THEN 'TEST' WHEN 4 THEN 'VAL' ELSE 'TRAIN' END"), "target_log_revenue": F.lit(15.0)}
        | {name: F.lit(0.0) for name in models.FEATURES})


def test_small_training_tables_take_few_tasks(spark, many_partitions, tmp_path, monkeypatch):
    rows = training_rows(spark)
    parts, fit = [], models.fit_boosted

    def counted(booster, table):
        parts.append(table.rdd.getNumPartitions())
        return fit(booster, table)

    monkeypatch.setattr(models, "fit_boosted", counted)
    models.fit_hurdle(rows, f"file://{tmp_path}/model", seeds=(11,))
    assert parts == [models.FEWEST_TRAINING_PARTS] * 2


def test_revenue_models_read_buyers_alone(spark, tmp_path, monkeypatch):
    parts, fit = [], models.fit_boosted
    monkeypatch.setattr(models, "fit_boosted", lambda booster, table: parts.append(table.rdd.getNumPartitions()) or fit(booster, table))
    monkeypatch.setattr(models, "ROWS_PER_TRAINING_PART", 50)
    models.fit_hurdle(training_rows(spark), f"file://{tmp_path}/model", seeds=(11,))
    assert parts == [10, 2]  # 500 rows, 100 of them buyers


def test_large_tables_train_fewer_models_at_once(spark, tmp_path, monkeypatch):
    running, most, lock, fit = [], [], threading.Lock(), models.fit_boosted

    def watched(booster, table):
        with lock:
            running.append(booster)
            most.append(len(running))
        try:
            return fit(booster, table)
        finally:
            with lock:
                running.remove(booster)

    monkeypatch.setattr(models, "fit_boosted", watched)
    monkeypatch.setattr(models, "ROWS_IN_TRAINING", 600)
    models.fit_hurdle(training_rows(spark), f"file://{tmp_path}/model", seeds=(11, 23))
    assert max(most[:2]) == 1
