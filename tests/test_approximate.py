"""Approximate reports stay inside their stated error bounds against exact DuckDB counts."""

from __future__ import annotations

from oracle import duckdb_rows
from sessionlens.plans import duckdb_sql, profiles


def test_daily_visitor_estimates_within_bounds(spark, sf_small):
    got = {(r["grain"], r["period"]): r for r in profiles.approx_daily_visitors(spark, sf_small).collect()}
    _, exact = duckdb_rows(sf_small, duckdb_sql.with_clean("""
        SELECT 'day', strftime(session_date, '%Y-%m-%d'), count(DISTINCT fullVisitorId), count(*)
        FROM clean WHERE session_date IS NOT NULL GROUP BY 1, 2
        UNION ALL
        SELECT 'month', strftime(session_date, '%Y-%m'), count(DISTINCT fullVisitorId), count(*)
        FROM clean WHERE session_date IS NOT NULL GROUP BY 1, 2"""))
    assert len(got) == len(exact)
    within5 = 0
    for grain, period, visitors, sessions in exact:
        row = got[(grain, period)]
        assert row["sessions"] == sessions
        err = abs(row["visitors_est"] - visitors) / visitors
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_revenue_quantiles_rank_within_one_percent(spark, sf_small):
    _, values = duckdb_rows(sf_small, duckdb_sql.with_clean(
        "SELECT channel, revenue_micros FROM clean WHERE revenue_micros > 0"))
    by_channel = {}
    for ch, v in values:
        by_channel.setdefault(ch, []).append(v)
    for row in profiles.approx_revenue_quantiles(spark, sf_small).collect():
        vals = by_channel[row["channel"]]
        assert row["n"] == len(vals)
        share = sum(v <= row["revenue_q"] for v in vals) / len(vals)
        below = sum(v < row["revenue_q"] for v in vals) / len(vals)
        assert below - 0.01 <= row["q"] <= share + 0.01 or row["q"] - 0.01 <= share <= row["q"] + 0.01


def test_top_sources_bounds(spark, sf_small):
    _, exact = duckdb_rows(sf_small, duckdb_sql.with_clean("SELECT source, count(*) FROM clean GROUP BY 1"))
    n = sum(c for _, c in exact)
    true = dict(exact)
    got = {r["source"]: r["sessions_est"] for r in profiles.approx_top_sources(spark, sf_small).collect()}
    for source, count in true.items():
        if count >= 0.01 * n:
            assert source in got
    for source, est in got.items():
        assert true[source] >= 0.005 * n
        assert true[source] - 0.005 * n <= est <= true[source]
