"""Streaming jobs: clean table, daily KPIs, junk monitor and funnel counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.parsing import parse_nested_sql
from sessionlens.operators import funnel as FN
from sessionlens.operators import sessions as S
from sessionlens.plans import duckdb_sql
from sessionlens.plans.common import source_rules
from sessionlens.session import new_output_path
from sessionlens.streaming.daily import run_daily_stream

STREAM_CLEAN_COLUMNS = ["fullVisitorId", "visitId", "start_time", "session_date", "channel", "hits", "pageviews",
                        "time_on_site", "transactions", "revenue_micros", "source_family"]


def stream_clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export into the clean session table; unparseable rows go to a quarantine table."""
    rules = source_rules(spark, data_dir)
    out = new_output_path(spark, "stream_clean_sessions")

    def to_rows(flat: DataFrame) -> DataFrame:
        return S.clean_flat_sessions(flat, rules)

    def bad_rows(flat: DataFrame) -> DataFrame:
        return flat.filter("bad_device OR bad_geoNetwork OR bad_totals OR bad_trafficSource").select(
            "fullVisitorId", "visitId", "start_time", "bad_device", "bad_geoNetwork", "bad_totals",
            "bad_trafficSource")

    run_daily_stream(spark, data_dir, out, to_rows, None, bad_rows, S.flatten_sessions, S.FLAT_INPUTS)
    return spark.read.parquet(f"{out}/rows").select(*STREAM_CLEAN_COLUMNS)


def _daily_kpis(rows: DataFrame) -> DataFrame:
    return rows.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("fullVisitorId").alias("visitors"),
        F.count_distinct(F.when(F.col("revenue_micros") > 0, F.col("fullVisitorId"))).alias("buyers"),
        F.sum("transactions").alias("transactions"), F.sum("revenue_micros").alias("revenue_micros"))


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions, visitors, buyers, transactions and revenue kept current as sessions stream in."""
    rules = source_rules(spark, data_dir)
    out = new_output_path(spark, "stream_daily_kpis")

    def to_rows(batch: DataFrame) -> DataFrame:
        return S.clean_sessions(batch, rules).filter("session_date IS NOT NULL").select(
            "session_date", "fullVisitorId", "transactions", "revenue_micros")

    run_daily_stream(spark, data_dir, out, to_rows, _daily_kpis, columns=S.FLAT_INPUTS)
    return spark.read.parquet(f"{out}/daily").selectExpr(
        "session_date", "CAST(sessions AS BIGINT) AS sessions", "CAST(visitors AS BIGINT) AS visitors",
        "CAST(buyers AS BIGINT) AS buyers", "CAST(transactions AS BIGINT) AS transactions",
        "CAST(revenue_micros AS BIGINT) AS revenue_micros")


JUNK_RULE_NAMES = ("internal", "bot", "tracking_error")


def _junk_daily(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("total_sessions"), *[F.count_if(f"junk_{r}").alias(r) for r in JUNK_RULE_NAMES])
    return agg.unpivot(["session_date", "total_sessions"], list(JUNK_RULE_NAMES), "rule", "sessions")


def stream_junk_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and junk rule: flagged sessions, all sessions and their share, late rows included."""
    out = new_output_path(spark, "stream_junk_monitor")

    def to_rows(batch: DataFrame) -> DataFrame:
        flagged = S.junk_flags(S.default_counters(S.flatten_sessions(batch)))
        return flagged.select("session_date", *[f"junk_{r}" for r in JUNK_RULE_NAMES])

    run_daily_stream(spark, data_dir, out, to_rows, _junk_daily, columns=S.FLAT_INPUTS)
    return spark.read.parquet(f"{out}/daily").filter("sessions > 0").selectExpr(
        "session_date", "rule", "CAST(sessions AS BIGINT) AS sessions",
        "CAST(total_sessions AS BIGINT) AS total_sessions", "sessions / total_sessions AS share")


def _funnel_daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("has_action_2").alias("view_sessions"),
        F.count_if("has_action_3").alias("cart_sessions"), F.count_if("has_action_5").alias("checkout_sessions"),
        F.count_if("has_action_6").alias("purchase_sessions"), F.count_if("cart_abandonment").alias("cart_abandoned"),
        F.count_if("checkout_abandonment").alias("checkout_abandoned"))


def stream_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funnel step counts from the streaming hit lists (junk kept)."""
    out = new_output_path(spark, "stream_funnel_counts")

    def to_rows(batch: DataFrame) -> DataFrame:
        parsed = batch.selectExpr("try_to_date(date, 'yyyyMMdd') AS session_date",
                                  f"{parse_nested_sql('hits', S.HITS)} AS _hits")
        seq = parsed.selectExpr("session_date", f"{FN.SEQUENCES_SQL['actions']} AS actions")
        flags = seq.selectExpr("session_date", *[f"{FN.FLAGS_SQL[c]} AS {c}" for c in
                                                 ("has_action_2", "has_action_3", "has_action_5", "has_action_6")])
        return flags.selectExpr("*", "has_action_3 AND NOT has_action_6 AS cart_abandonment",
                                "has_action_5 AND NOT has_action_6 AS checkout_abandonment")

    run_daily_stream(spark, data_dir, out, to_rows, _funnel_daily, columns=("date", "hits"))
    return spark.read.parquet(f"{out}/daily").selectExpr(
        "session_date", *[f"CAST({c} AS BIGINT) AS {c}" for c in (
            "sessions", "view_sessions", "cart_sessions", "checkout_sessions", "purchase_sessions",
            "cart_abandoned", "checkout_abandoned")])


# Final state of each stream once the whole export has streamed, stated in DuckDB SQL for the tests.
STREAM_CLEAN_SESSIONS_SQL = duckdb_sql.with_clean(f"SELECT {', '.join(STREAM_CLEAN_COLUMNS)} FROM clean")

STREAM_DAILY_KPIS_SQL = duckdb_sql.with_clean("""
SELECT session_date, count(*) AS sessions, count(DISTINCT fullVisitorId) AS visitors,
       count(DISTINCT fullVisitorId) FILTER (WHERE revenue_micros > 0) AS buyers,
       sum(transactions) AS transactions, sum(revenue_micros) AS revenue_micros
FROM clean WHERE session_date IS NOT NULL GROUP BY session_date
""")

STREAM_JUNK_MONITOR_SQL = duckdb_sql.with_flat("""
, d AS (SELECT session_date, count(*) AS total_sessions, count(*) FILTER (WHERE junk_internal) AS internal,
               count(*) FILTER (WHERE junk_bot) AS bot, count(*) FILTER (WHERE junk_tracking_error) AS tracking_error
        FROM flagged GROUP BY session_date)
SELECT session_date, rule, sessions, total_sessions, sessions / total_sessions AS share
FROM d UNPIVOT (sessions FOR rule IN (internal, bot, tracking_error)) WHERE sessions > 0
""")

STREAM_FUNNEL_COUNTS_SQL = f"""
WITH f AS (SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS session_date, * EXCLUDE (date)
           FROM ({duckdb_sql.FUNNEL_FLAGS_SQL}) x)
SELECT session_date, count(*) AS sessions, count(*) FILTER (WHERE has_action_2) AS view_sessions,
       count(*) FILTER (WHERE has_action_3) AS cart_sessions, count(*) FILTER (WHERE has_action_5) AS checkout_sessions,
       count(*) FILTER (WHERE has_action_6) AS purchase_sessions,
       count(*) FILTER (WHERE has_action_3 AND NOT has_action_6) AS cart_abandoned,
       count(*) FILTER (WHERE has_action_5 AND NOT has_action_6) AS checkout_abandoned
FROM f GROUP BY session_date
"""
