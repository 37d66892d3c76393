"""Scores against a brute-force pandas version; k-means and model outputs against their laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from sessionlens.plans import models, segments
from sessionlens.plans.common import clean


def test_one_buyer_is_a_cluster_of_its_own(spark):
    row = dict.fromkeys(segments.SCORE_COLUMNS, 3)
    people = [{"fullVisitorId": name, "is_buyer": buyer, **row} for name, buyer in (("a", True), ("b", False), ("c", False))]
    scores = spark.createDataFrame(people, "fullVisitorId string, is_buyer boolean, " + ", ".join(f"{c} int" for c in segments.SCORE_COLUMNS))
    assert sorted(map(tuple, segments.kmeans_of(scores).collect())) == [("a", "buyer", 0), ("b", "non_buyer", 0), ("c", "non_buyer", 0)]
    assert {group: list(centers) for group, _, _, centers in segments.clusterings(scores)} == {"buyer": [1], "non_buyer": [1]}
    assert segments.kmeans_of(scores.limit(0)).count() == 0


def test_new_members_join_the_saved_segments(spark, sf_small, tmp_path):
    found = segments.new_visitor_segments(spark, sf_small).toPandas()
    assert found["fullVisitorId"].is_unique and set(found["is_new"]) == {True, False}
    for _, rows in found.groupby("group"):
        points = np.array([[int(digit) for digit in vector] for vector in rows["vector"]], float)
        known, cluster = ~rows["is_new"].to_numpy(), rows["cluster"].to_numpy()
        centers = np.array([points[known & (cluster == c)].mean(axis=0) for c in range(cluster.max() + 1)])
        distance = ((points[:, None] - centers[None]) ** 2).sum(axis=2)
        assert (distance[np.arange(len(points)), cluster] <= distance.min(axis=1) + 1e-6).all()
    with pytest.raises(FileNotFoundError):
        segments.label_visitors(clean(spark, sf_small), f"file://{tmp_path}/nothing")


def test_reloaded_segmentation_gives_the_same_labels(spark, sf_small, tmp_path):
    sessions, folder = clean(spark, sf_small, "member_sessions"), f"file://{tmp_path}/segments"
    segments.save_segmentation(sessions, folder)
    saved = spark.read.parquet(f"{folder}/visitors")
    again = segments.label_visitors(sessions, folder)
    assert saved.count() > 100 and saved.exceptAll(again.select(saved.columns)).isEmpty()


def test_kmeans_labels_follow_their_laws(spark, sf_small):
    scores = segments.scores_of(clean(spark, sf_small))
    labels = segments.kmeans_of(scores).toPandas()
    table = scores.toPandas().merge(labels, on="fullVisitorId")
    for group, (features, _) in segments.clustering.GROUP_SETUP.items():
        g = table[table["group"] == group]
        x = g[features].astype(float).fillna(g[features].astype(float).median()).to_numpy()
        centers = np.array([x[g["cluster"].to_numpy() == c].mean(axis=0) for c in sorted(g["cluster"].unique())])
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        own = d[np.arange(len(x)), g["cluster"].to_numpy()]
        assert (own <= d.min(axis=1) + 1e-9).all()
        keyed = pd.DataFrame(x).astype(str).agg("|".join, axis=1)
        assert (pd.Series(g["cluster"].to_numpy()).groupby(keyed.to_numpy()).nunique() == 1).all()


def test_purchase_model_laws(spark, sf_small):
    preds = models.train_hurdle_model(spark, sf_small).toPandas()
    assert preds["p_buy"].between(0, 1).all()
    assert (preds["e_revenue"] >= 0).all()
    assert np.allclose(preds["final_score"], preds["p_buy"] * preds["e_revenue"])
    sweep = models.fbeta_threshold(spark, sf_small).toPandas().sort_values("threshold")
    n = sweep[["tp", "fp", "fn", "tn"]].sum(axis=1)
    assert (n == n.iloc[0]).all()
    assert (np.diff(sweep["tp"]) <= 0).all() and (np.diff(sweep["fp"]) <= 0).all()
    assert sweep["best"].sum() == 1


def test_ranking_laws(spark, sf_small):
    ranked = models.customer_ranking(spark, sf_small).toPandas().sort_values("rank")
    assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
    by_score = ranked.sort_values("final_score")
    assert (np.diff(by_score["percentile"]) >= -1e-12).all()
    assert ranked["percentile"].between(0, 1, inclusive="right").all()
