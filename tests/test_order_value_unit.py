"""The money unit of segment order values is decided by members alone; all sessions here are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from sessionlens.plans import campaigns


def test_orders_of_others_do_not_change_the_unit(spark, sf_tiny, monkeypatch):
    # Two members order for 40 and 60 dollars, written as dollars; a hundred other visitors' money is in millionths.
    rows = [("m1", 40, 1), ("m2", 60, 1), ("m2", 0, 0)] + [(f"other{i}", 50_000_000, 1) for i in range(100)]
    sessions = spark.createDataFrame(rows, "fullVisitorId string, revenue_micros long, transactions long")
    members = spark.createDataFrame([("stars", "m1"), ("stars", "m2"), ("loyal", "m2")], "segment string, fullVisitorId string")
    monkeypatch.setattr(campaigns, "clean", lambda *_: sessions)
    monkeypatch.setattr(campaigns, "segment_members", lambda *_: members)
    found = {row.segment: row.aov for row in campaigns.segment_aov(spark, sf_tiny).collect()}
    assert found == {"stars": 50.0, "loyal": 60.0}
    monkeypatch.setattr(campaigns, "clean", lambda *_: sessions.withColumn("revenue_micros", F.col("revenue_micros") * 1_000_000))
    assert {row.segment: row.aov for row in campaigns.segment_aov(spark, sf_tiny).collect()} == found
