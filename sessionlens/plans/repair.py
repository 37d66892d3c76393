"""Sessions counted once: re-exported copies left out, and sessions cut at midnight joined again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import sessions as S
from sessionlens.plans.common import raw_sessions
from sessionlens.plans.duckdb_sql import flat_sessions_sql, junk_flags_sql
from sessionlens.session import new_output_path

SUMMED = ("hits", "pageviews", "time_on_site", "transactions", "revenue_micros")


def repaired_sessions(raw: DataFrame) -> DataFrame:
    """One row per visitor and visit id of the sessions that are not junk.

    Rows that agree in every raw column are copies of one part; the parts of a visit are added up.  Copies are told by a
    SHA-256 of the whole row, so the long raw texts are not shuffled.  The channel is that of the earliest part, null last.
    """
    digest = f"sha2(to_json(struct({', '.join(f'`{c}`' for c in raw.columns)})), 256) AS row_digest"
    flat = S.junk_flags(S.default_counters(S.flatten_sessions(raw, keep=(digest,)))).filter("NOT is_junk")
    values = ("start_time", "session_date", "channel", "bounces", *SUMMED)
    parts = flat.groupBy("fullVisitorId", "visitId", "row_digest").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in values])
    place = F.expr("struct(session_date IS NULL, session_date, start_time, channel IS NULL, channel)")
    return parts.groupBy("fullVisitorId", "visitId").agg(
        F.min("start_time").alias("start_time"), F.min("session_date").alias("session_date"),
        F.min_by("channel", place).alias("channel"), F.count(F.lit(1)).alias("parts"), F.sum(F.col("n") - 1).alias("copies"),
        *[F.sum(c).alias(c) for c in SUMMED], F.expr("count(*) = 1 AND max(bounces) = 1").alias("bounced"))


def session_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired session table, written and reloaded."""
    path = new_output_path(spark, "repaired_sessions")
    repaired_sessions(raw_sessions(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


_NUMBERED = """(SELECT *, dense_rank() OVER (ORDER BY fullVisitorId, visitId, visitNumber, visitStartTime, date, channelGrouping,
    socialEngagementType, device, geoNetwork, totals, trafficSource, customDimensions, hits) AS row_id FROM web_sessions)"""

SESSION_REPAIR_SQL = f"""
WITH kept AS (SELECT * FROM ({junk_flags_sql(flat_sessions_sql(_NUMBERED, 'row_id'))}) j
              WHERE NOT (junk_internal OR junk_bot OR junk_tracking_error OR junk_fake_whale)),
     part AS (SELECT DISTINCT row_id, fullVisitorId, visitId, start_time, session_date, channel, hits_d, coalesce(pageviews, 0) AS views,
                     time_on_site_d, coalesce(transactions, 0) AS orders, revenue_d, bounces_d FROM kept),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY fullVisitorId, visitId
                    ORDER BY session_date NULLS LAST, start_time, channel NULLS LAST) AS place FROM part),
     total AS (SELECT fullVisitorId, visitId, count(*) AS n FROM kept GROUP BY ALL)
SELECT r.fullVisitorId, r.visitId, min(start_time) AS start_time, min(session_date) AS session_date,
       max(channel) FILTER (WHERE place = 1) AS channel, count(*) AS parts, max(t.n) - count(*) AS copies,
       sum(hits_d)::BIGINT AS hits, sum(views)::BIGINT AS pageviews, sum(time_on_site_d)::BIGINT AS time_on_site,
       sum(orders)::BIGINT AS transactions, sum(revenue_d)::BIGINT AS revenue_micros, count(*) = 1 AND max(bounces_d) = 1 AS bounced
FROM ranked r JOIN total t ON t.fullVisitorId = r.fullVisitorId AND t.visitId = r.visitId
GROUP BY r.fullVisitorId, r.visitId
"""
