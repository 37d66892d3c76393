"""Inputs that broke jobs before: Java number suffixes, sessions without a date, empty funnels, tables stored as folders."""

from __future__ import annotations

from sessionlens.functions.parsing import numeric_text_sql
from sessionlens.plans.modeling import hibernation_of
from sessionlens.sources.tables import read_table
from sessionlens.streaming.jobs import stream_daily_kpis


def test_numeric_text_rejects_java_suffixes(spark):
    rows = spark.createDataFrame([("12",), ("12d",), ("3f",), (" 7.9 ",), ("1e2",), ("12a",), (None,)], "t string")
    found = [row[0] for row in rows.selectExpr(numeric_text_sql("t")).collect()]
    assert found == [12, None, None, 7, 100, None, None]


def test_hibernation_keeps_visitors_without_dates(spark):
    rows = spark.createDataFrame([("a", 1, "2024-01-01"), ("a", 2, None), ("b", 3, None)], "fullVisitorId string, visitId long, d string")
    found = {row.fullVisitorId: row.visits for row in hibernation_of(rows.selectExpr("*", "CAST(d AS DATE) AS session_date")).collect()}
    assert found == {"a": 2, "b": 1}


def test_streams_read_tables_stored_as_folders(spark, sf_tiny, tmp_path):
    read_table(spark, sf_tiny, "web_sessions").repartition(2).write.parquet(f"{tmp_path}/web_sessions.parquet")
    read_table(spark, sf_tiny, "source_families").write.parquet(f"{tmp_path}/source_families.parquet")
    order = lambda df: sorted(map(str, df.collect()))
    assert order(stream_daily_kpis(spark, str(tmp_path))) == order(stream_daily_kpis(spark, sf_tiny))
