"""A restarted stream neither skips nor repeats input."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from sessionlens.operators import sessions as S
from sessionlens.plans.common import source_rules
from sessionlens.sources.tables import RAW_SESSIONS
from sessionlens.streaming.daily import run_daily_stream
from sessionlens.streaming.jobs import _daily_kpis, stream_clean_sessions


def _snapshot(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).drop("_month").collect())


def test_restart_from_checkpoint_keeps_counts(spark, sf_small):
    rules = source_rules(spark, sf_small)
    out = tempfile.mkdtemp(prefix="stream-") + "/kpis"

    def to_rows(batch):
        return S.clean_sessions(batch, rules).filter("session_date IS NOT NULL").select(
            "session_date", "fullVisitorId", "transactions", "revenue_micros")

    run_daily_stream(spark, sf_small, out, to_rows, _daily_kpis)
    first = _snapshot(spark, f"{out}/daily")
    rows_first = spark.read.parquet(f"{out}/rows").count()
    run_daily_stream(spark, sf_small, out, to_rows, _daily_kpis)
    assert _snapshot(spark, f"{out}/daily") == first
    assert spark.read.parquet(f"{out}/rows").count() == rows_first
    total = sum(r[1] for r in first)
    assert total == rows_first


def test_stream_reads_only_the_columns_it_needs(spark, sf_small, tmp_path):
    seen = []
    to_rows = lambda batch: seen.append(batch.columns) or batch.selectExpr("try_to_date(date, 'yyyyMMdd') AS session_date")
    run_daily_stream(spark, sf_small, f"{tmp_path}/out", to_rows, None, columns=("date",))
    assert seen == [["date"]]


def test_clean_stream_parses_a_batch_once(spark, sf_small, monkeypatch):
    parsed, flatten = [], S.flatten_sessions
    monkeypatch.setattr(S, "flatten_sessions", lambda *args, **kwargs: parsed.append(1) or flatten(*args, **kwargs))
    assert not stream_clean_sessions(spark, sf_small).isEmpty()
    assert parsed == [1]


def test_files_of_one_month_update_its_days_together(spark, tmp_path):
    day = spark.range(12, numPartitions=4).selectExpr("CAST(id AS STRING) AS fullVisitorId", "'20240105' AS date")
    missing = [f.name for f in RAW_SESSIONS if f.name not in day.columns]
    rows = day.withColumns({name: F.lit(None).cast(RAW_SESSIONS[name].dataType) for name in missing}).select(RAW_SESSIONS.names)
    rows.write.parquet(f"{tmp_path}/web_sessions.parquet")
    updates = []

    def to_daily(sessions):
        updates.append(1)
        return sessions.groupBy("session_date").count()

    to_rows = lambda batch: batch.selectExpr("to_date(date, 'yyyyMMdd') AS session_date")
    run_daily_stream(spark, str(tmp_path), f"{tmp_path}/out", to_rows, to_daily)
    assert len(updates) == 1
    # Later files bring late rows of the same day.
    rows.write.mode("append").parquet(f"{tmp_path}/web_sessions.parquet")
    run_daily_stream(spark, str(tmp_path), f"{tmp_path}/out", to_rows, to_daily)
    assert len(updates) == 2
    assert [row["count"] for row in spark.read.parquet(f"{tmp_path}/out/daily").collect()] == [24]
