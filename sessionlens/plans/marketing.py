"""What advertising and landing pages bring: campaigns by the purchases after them, pages by the visitors they keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions.parsing import parse_nested_sql
from sessionlens.operators import sessions as S
from sessionlens.operators.funnel import ACTION_PURCHASE, SEQUENCES_SQL
from sessionlens.plans.common import clean, raw_sessions
from sessionlens.plans.duckdb_sql import FUNNEL_FLAGS_SQL, PLACEHOLDERS_SQL, flat_sessions_sql, junk_flags_sql, literal_to_json_sql, with_clean
from sessionlens.session import materialize

AD = "struct<keyword:string,adwordsClickInfo:struct<slot:string,gclId:string>>"
AD_KEYS = ["campaign", "keyword", "slot"]


def campaign_sessions(raw: DataFrame) -> DataFrame:
    """Sessions that a campaign brought, junk left out, with keyword, ad position and click id."""
    flat = S.flatten_sessions(raw, keep=(f"{parse_nested_sql('trafficSource', AD)} AS ad",))
    kept = S.junk_flags(S.default_counters(flat)).filter(f"NOT is_junk AND campaign <> '{S.FILL_DEFAULTS['campaign']}'")
    value = S.null_placeholder_sql
    return kept.selectExpr("fullVisitorId", "start_time", "campaign", f"coalesce({value('ad.keyword')}, 'NA') AS keyword",
                           f"coalesce({value('ad.adwordsClickInfo.slot')}, 'NA') AS slot", f"{value('ad.adwordsClickInfo.gclId')} AS click")


def revenue_since(moments: DataFrame, purchases: DataFrame) -> DataFrame:
    """``moments`` (fullVisitorId, start_time) with ``revenue_after``: what the visitor spent at that time or later.

    Purchases are added up backwards, within each day and over the days after it, so that no purchase is paired with
    every moment before it and no task sorts all purchases of one visitor.
    """
    spent = moments.select("fullVisitorId", "start_time").distinct().withColumn("revenue_micros", F.lit(0).cast("long")).withColumn("wanted", F.lit(True)) \
        .unionByName(purchases.select("fullVisitorId", "start_time", "revenue_micros", F.lit(False).alias("wanted"))) \
        .groupBy("fullVisitorId", "start_time").agg(F.sum("revenue_micros").alias("revenue"), F.bool_or("wanted").alias("wanted")) \
        .withColumn("day", F.to_date("start_time"))
    rest_of_day = Window.partitionBy("fullVisitorId", "day").orderBy(F.desc("start_time")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later_days = Window.partitionBy("fullVisitorId").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = spent.groupBy("fullVisitorId", "day").agg(F.sum("revenue").alias("revenue"), F.bool_or("wanted").alias("wanted")) \
        .select("fullVisitorId", "day", "wanted", F.coalesce(F.sum("revenue").over(later_days), F.lit(0)).alias("later")).filter("wanted").drop("wanted")
    since = spent.withColumn("today", F.sum("revenue").over(rest_of_day)).filter("wanted").join(days, ["fullVisitorId", "day"]) \
        .select("fullVisitorId", "start_time", (F.col("today") + F.col("later")).alias("revenue_after"))
    return moments.join(since, ["fullVisitorId", "start_time"])


def campaign_results(reached: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per campaign, keyword and ad position: visitors reached, and what they bought from their first such session on."""
    reached = materialize(reached)
    clicks = reached.filter("click IS NOT NULL").select(*AD_KEYS, "click").distinct().groupBy(*AD_KEYS).agg(F.count(F.lit(1)).alias("ad_clicks"))
    exposed = reached.groupBy(*AD_KEYS, "fullVisitorId").agg(F.count(F.lit(1)).alias("n"), F.min("start_time").alias("start_time"))
    results = revenue_since(exposed, sessions.filter("revenue_micros > 0")).groupBy(*AD_KEYS).agg(
        F.sum("n").alias("sessions"), F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("revenue_after") > 0).alias("purchasers"),
        F.sum("revenue_after").alias("revenue_after_micros"))
    return results.join(clicks, AD_KEYS, "left").selectExpr(
        *AD_KEYS, "sessions", "coalesce(ad_clicks, 0L) AS ad_clicks", "visitors", "purchasers", "purchasers / visitors AS conversion_rate",
        "revenue_after_micros")


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns, keywords and ad positions by visitors reached and purchases afterwards, to move advertising money."""
    return campaign_results(campaign_sessions(raw_sessions(spark, data_dir)), clean(spark, data_dir))


# Page views in the order of the hit list; times that are not plain digits are null.
_VIEWS = """transform(filter(coalesce(_hits, array()), h -> h.type = 'PAGE' AND h.page.pagePath IS NOT NULL), h -> named_struct(
    'page', h.page.pagePath, 'at', CASE WHEN h.time rlike r'\\A[0-9]{1,18}\\z' THEN CAST(h.time AS BIGINT) END))"""


def page_results(raw: DataFrame) -> DataFrame:
    """Per page: views, time until the next view, and the sessions that began, ended or bounced there.

    Each session gives one entry for each view and one for each different page, so sessions are counted without a shuffle
    by session.  A session without views adds nothing.
    """
    parsed = S.evaluate_once(raw.selectExpr(f"{parse_nested_sql('hits', S.HITS)} AS _hits").selectExpr(
        f"{_VIEWS} AS views", f"exists({SEQUENCES_SQL['actions']}, a -> a = {ACTION_PURCHASE}) AS bought"))
    view = """transform(views, (v, i) -> named_struct('page_path', v.page, 'is_view', true, 'entrance', i = 0, 'exit', i = size(views) - 1,
        'bounce', size(views) = 1, 'purchase', i = 0 AND bought, 'gap', get(views, i + 1).at - v.at))"""
    page = """transform(array_distinct(transform(views, v -> v.page)), p -> named_struct('page_path', p, 'is_view', false, 'entrance', false,
        'exit', false, 'bounce', false, 'purchase', false, 'gap', CAST(NULL AS BIGINT)))"""
    entries = parsed.selectExpr(f"inline(concat({view}, {page}))")
    counts = entries.groupBy("page_path").agg(
        F.count_if("is_view").alias("views"), F.count_if(~F.col("is_view")).alias("sessions"),
        *[F.count_if(one).alias(name) for one, name in (("entrance", "entrances"), ("exit", "exits"), ("bounce", "bounces"), ("purchase", "purchases"))],
        F.expr("sum(CAST(gap AS DECIMAL(18, 0))) FILTER (WHERE gap >= 0)").alias("total"), F.count_if(F.col("gap") >= 0).alias("timed"))
    return counts.selectExpr("page_path", "views", "sessions", "entrances", "exits", "bounces", "try_divide(bounces, entrances) AS bounce_rate",
                             "purchases", "try_divide(CAST(total AS DOUBLE), timed) / 1000 AS mean_seconds")


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages by views, time and the visitors who leave there."""
    return page_results(raw_sessions(spark, data_dir, spread=True))


def _ad_value(path: str) -> str:
    value = f"json_extract_string(ad, '$.{path}')"
    return f"CASE WHEN {value} NOT IN ({PLACEHOLDERS_SQL}, '') THEN {value} END"


_ADS = f"(SELECT *, CASE WHEN json_valid({literal_to_json_sql('trafficSource')}) THEN {literal_to_json_sql('trafficSource')} END AS ad FROM web_sessions)"

CAMPAIGN_PERFORMANCE_SQL = with_clean(f"""
, reached AS (SELECT fullVisitorId, start_time, campaign, coalesce({_ad_value('keyword')}, 'NA') AS keyword,
                     coalesce({_ad_value('adwordsClickInfo.slot')}, 'NA') AS slot, {_ad_value('adwordsClickInfo.gclId')} AS click
              FROM ({junk_flags_sql(flat_sessions_sql(_ADS, 'ad'))}) j
              WHERE campaign <> 'no_campaign' AND NOT (junk_internal OR junk_bot OR junk_tracking_error OR junk_fake_whale)),
ads AS (SELECT campaign, keyword, slot, count(*) AS sessions, count(DISTINCT click) AS ad_clicks FROM reached GROUP BY ALL),
exposed AS (SELECT campaign, keyword, slot, fullVisitorId, min(start_time) AS since FROM reached GROUP BY ALL),
spent AS (SELECT e.campaign, e.keyword, e.slot, e.fullVisitorId, coalesce(sum(c.revenue_micros), 0) AS revenue
          FROM exposed e LEFT JOIN clean c ON c.fullVisitorId = e.fullVisitorId AND c.revenue_micros > 0 AND c.start_time >= e.since GROUP BY ALL)
SELECT campaign, keyword, slot, any_value(sessions) AS sessions, any_value(ad_clicks) AS ad_clicks, count(*) AS visitors,
       count(*) FILTER (WHERE revenue > 0) AS purchasers, count(*) FILTER (WHERE revenue > 0) / count(*) AS conversion_rate,
       sum(revenue)::BIGINT AS revenue_after_micros
FROM spent JOIN ads USING (campaign, keyword, slot) GROUP BY ALL
""")

PAGE_ENGAGEMENT_SQL = f"""
WITH hit AS (SELECT row_number() OVER () AS session, has_action_6, hs FROM ({FUNNEL_FLAGS_SQL})),
each_hit AS (SELECT session, has_action_6, unnest(hs) AS h, generate_subscripts(hs, 1) AS place FROM hit),
viewed AS (SELECT session, has_action_6, place, json_extract_string(h, '$.page.pagePath') AS page, json_extract_string(h, '$.time') AS clock
           FROM each_hit WHERE json_extract_string(h, '$.type') = 'PAGE' AND json_extract_string(h, '$.page.pagePath') IS NOT NULL),
numbers AS (SELECT *, CASE WHEN regexp_full_match(clock, '[0-9]{{1,18}}') THEN clock::BIGINT END AS ms FROM viewed),
ordered AS (SELECT *, row_number() OVER s AS nth, count(*) OVER (PARTITION BY session) AS n, lead(ms) OVER s - ms AS gap
            FROM numbers WINDOW s AS (PARTITION BY session ORDER BY place))
SELECT page AS page_path, count(*) AS views, count(DISTINCT session) AS sessions, count(*) FILTER (WHERE nth = 1) AS entrances,
       count(*) FILTER (WHERE nth = n) AS exits, count(*) FILTER (WHERE n = 1) AS bounces,
       CASE WHEN entrances > 0 THEN bounces / entrances END AS bounce_rate, count(*) FILTER (WHERE nth = 1 AND has_action_6) AS purchases,
       avg(gap) FILTER (WHERE gap >= 0) / 1000 AS mean_seconds
FROM ordered GROUP BY page
"""
