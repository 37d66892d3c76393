"""Silhouettes, segment names, purchase series and the two-stage model on rows made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sessionlens.operators.lifetime_value import _hyp2f1_sql
from sessionlens.plans import models, segments


def test_every_segment_name_can_be_reached(spark):
    medians = [name for name, _ in segments.MEDIAN_SCORES if name != "median_H"]
    grid = spark.createDataFrame([tuple(map(float, row)) for row in itertools.product((1, 3, 5), repeat=len(medians))],
                                 ", ".join(f"{m} double" for m in medians)).withColumn("over", F.lit(False))
    for names in (segments.BUYER_NAMES, segments.NON_BUYER_NAMES):
        found = grid.select(F.expr(segments._name_case(names)).alias("name")).distinct().collect()
        assert {row.name for row in found} == {name for name, _ in names}


@pytest.mark.parametrize("a, b, c, z", [(1, 1, 2, 0.5), (0.5, 1, 1, 0.99), (6, 3, 3, 0.9)])
def test_series_is_summed_to_its_end(spark, a, b, c, z):
    # 2F1(1, 1; 2; z) = -ln(1 - z) / z and 2F1(a, b; b; z) = (1 - z)^-a.
    exact = -np.log(1 - z) / z if c == 2 else (1 - z) ** -a
    found = spark.range(1).select(F.expr(_hyp2f1_sql(f"{a}D", f"{b}D", f"{c}D", f"{z}D")).alias("s")).first().s
    assert found == pytest.approx(exact, rel=1e-9)


def purchase_rows(spark, buyers: bool):
    """Visitors of six folds; one in five buys if ``buyers``, mostly those with many hits."""
    rows = spark.range(3000, numPartitions=4).withColumns({"fold": (F.col("id") % 6 + 1).cast("int"), "u": F.rand(1), "v": F.rand(2)})
    rows = rows.withColumns({"fullVisitorId": F.col("id").cast("string"), "bought": F.lit(buyers) & (F.col("u") * F.col("v") > 0.5),
                             "split_type": F.expr("CASE fold WHEN 6 THEN 'TEST' WHEN 5 THEN 'VAL' ELSE 'TRAIN' END")})
    rows = rows.withColumn("target_log_revenue", F.when(F.col("bought"), 15 + F.col("u")).otherwise(0.0))
    noise = {name: F.lit(0.0) for name in models.FEATURES}
    return rows.withColumns(noise | {"hits_sum": F.col("u"), "pageviews_sum": F.rand(3)})


def test_purchase_model_beats_the_base_rate(spark, tmp_path):
    rows = purchase_rows(spark, True)
    models.fit_hurdle(rows, f"file://{tmp_path}/model", seeds=(11,))
    test = rows.filter("fold = 6")
    found = models.predict_hurdle(test, f"file://{tmp_path}/model").join(test.select("fullVisitorId", "bought"), "fullVisitorId").toPandas()
    ranked = found.sort_values("p_buy", ascending=False)["bought"].to_numpy()
    precision = (np.cumsum(ranked) / np.arange(1, len(ranked) + 1))[ranked].mean()
    assert precision > 1.5 * ranked.mean()
    assert 0.5 < found["p_buy"].mean() / ranked.mean() < 2
    assert found["p_buy"].between(0, 1).all() and found["e_revenue"].between(14, 17).all()


def test_purchase_model_without_buyers_scores_zero(spark, tmp_path):
    rows = purchase_rows(spark, False)
    models.fit_hurdle(rows, f"file://{tmp_path}/model", seeds=(11,))
    found = models.predict_hurdle(rows.filter("fold = 6"), f"file://{tmp_path}/model")
    assert found.filter("final_score <> 0 OR p_buy <> 0 OR e_revenue <> 0").isEmpty()
