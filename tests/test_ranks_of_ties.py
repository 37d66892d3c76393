"""Ranks stay exact, and no task gets all rows, when most rows share one value."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sessionlens.functions.stats import _range_buckets, global_row_number, text_place


def test_tied_rows_are_spread_and_ranked_exactly(spark):
    rng = random.Random(4)
    names = ["", "é", "a", "aa", "a\x00", "日本"] + [f"{rng.randrange(10**19):019d}" for _ in range(3000)]
    rows = [(name, 0.0 if rng.random() < 0.7 else rng.choice([None, 0.5, rng.random() - 0.5])) for name in names]
    scores = spark.createDataFrame(rows, "name string, score double").repartition(7)
    found = global_row_number(scores, [F.asc("score"), F.asc("name")], F.col("score"), tie_key=text_place(F.col("name")))
    order = sorted(rows, key=lambda row: (row[1] is not None, row[1] or 0.0, row[0].encode()))
    assert [(row["name"], row["score"]) for row in found.orderBy("row_number").collect()] == order
    largest = _range_buckets(scores, F.col("score"), 64, text_place(F.col("name"))).filter("score IS NOT NULL").groupBy("_bucket").count().agg(F.max("count"))
    assert largest.first()[0] < len(rows) / 20
