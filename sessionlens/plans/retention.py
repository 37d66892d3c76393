"""Visitor-level cohort, retention, churn and dashboard jobs over clean sessions.

Every job groups by visitor first (one shuffle on ``fullVisitorId`` with
map-side partial aggregation, so a visitor owning a third of all rows is
pre-aggregated inside each task before the shuffle), then summarises the
much smaller visitor table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.plans import duckdb_sql
from sessionlens.plans.common import clean

SECONDS_PER_DAY = 86400


def _floor_days(later: str, earlier: str) -> str:
    """Whole days elapsed between two timestamps (floor of seconds / 86400)."""
    return (f"CAST(floor((unix_seconds({later}) - unix_seconds({earlier})) / {SECONDS_PER_DAY}) AS BIGINT)")


def user_rfm_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visitor: first/last visit, sessions, revenue, cohort, lifetime, retention, recency."""
    sessions = clean(spark, data_dir)
    per_visitor = sessions.groupBy("fullVisitorId").agg(
        F.min("start_time").alias("first_time"), F.max("start_time").alias("last_time"),
        F.count_distinct("visitId").alias("sessions"),
        F.sum("revenue_micros").alias("revenue_micros"),
        F.count_distinct(F.when(F.col("revenue_micros") > 0, F.col("visitId"))).alias("buy_sessions"),
        F.sum("transactions").alias("transactions"))
    snapshot = sessions.agg(F.max("start_time").alias("snapshot"))
    return per_visitor.crossJoin(F.broadcast(snapshot)).selectExpr(
        "fullVisitorId", "first_time", "last_time", "CAST(sessions AS BIGINT) AS sessions",
        "CAST(revenue_micros AS BIGINT) AS revenue_micros",
        "date_format(first_time, 'yyyy-MM') AS cohort_month", "date_format(last_time, 'yyyy-MM') AS last_month",
        f"{_floor_days('last_time', 'first_time')} AS lifetime_days",
        f"{_floor_days('last_time', 'first_time')} >= 7 AS retained_7",
        f"{_floor_days('last_time', 'first_time')} >= 30 AS retained_30",
        "sessions > 1 AS returning",
        f"{_floor_days('snapshot', 'last_time')} AS recency_days",
        "ln(1 + revenue_micros / 1e6) AS log_target",
        "buy_sessions / sessions AS conversion_rate",
        "CASE WHEN transactions = 0 THEN 0D ELSE revenue_micros / transactions END AS order_value")


def purchase_times(sessions: DataFrame) -> DataFrame:
    """Distinct (visitor, purchase start time) pairs."""
    return sessions.filter("revenue_micros > 0").select("fullVisitorId", "start_time").distinct()


def purchase_gaps(sessions: DataFrame) -> DataFrame:
    """Whole-day gaps between each buyer's consecutive distinct purchase times.

    A visitor may own a large share of all purchases, so the ordered scan is
    split by (visitor, month): gaps inside a month come from a window over
    that month only, and the gap across months pairs each month's first
    purchase with the previous active month's last one, found from a small
    per-(visitor, month) summary.
    """
    times = purchase_times(sessions).withColumn("month", F.date_trunc("month", "start_time"))
    inside = Window.partitionBy("fullVisitorId", "month").orderBy("start_time")
    within = times.withColumn("prev", F.lag("start_time").over(inside)).filter("prev IS NOT NULL")
    months = times.groupBy("fullVisitorId", "month").agg(F.min("start_time").alias("first_t"),
                                                         F.max("start_time").alias("last_t"))
    by_month = Window.partitionBy("fullVisitorId").orderBy("month")
    across = months.withColumn("prev", F.lag("last_t").over(by_month)).filter("prev IS NOT NULL") \
        .select("fullVisitorId", F.col("first_t").alias("start_time"), "prev")
    gaps = within.select("fullVisitorId", "start_time", "prev").unionByName(across)
    return gaps.selectExpr("fullVisitorId", f"{_floor_days('start_time', 'prev')} AS gap_days")


def lapse_summary(sessions: DataFrame) -> DataFrame:
    """Pooled purchase-gap statistics and the lapse point mean + 2 sample std (one row)."""
    buyers = purchase_times(sessions).agg(F.count_distinct("fullVisitorId").alias("n_buyers"))
    gaps = purchase_gaps(sessions).agg(
        F.count_distinct("fullVisitorId").alias("n_repeat_buyers"), F.count(F.lit(1)).alias("n_gaps"),
        F.avg("gap_days").alias("mean_gap"), F.stddev_samp("gap_days").alias("std_gap"))
    return buyers.crossJoin(gaps).selectExpr(
        "CAST(n_buyers AS BIGINT) AS n_buyers", "CAST(n_repeat_buyers AS BIGINT) AS n_repeat_buyers",
        "CAST(n_gaps AS BIGINT) AS n_gaps", "mean_gap",
        "CASE WHEN n_gaps >= 2 THEN std_gap END AS std_gap",
        "CASE WHEN n_gaps >= 2 THEN mean_gap + 2 * std_gap END AS lapse_days")


def interpurchase_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled gap between consecutive purchases and the churn lapse point."""
    return lapse_summary(clean(spark, data_dir))


def buyer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history churn view per buyer against the pooled lapse point."""
    sessions = clean(spark, data_dir)
    buys = sessions.filter("revenue_micros > 0")
    per_buyer = buys.groupBy("fullVisitorId").agg(
        F.count_distinct("start_time").alias("n_purchases"), F.sum("revenue_micros").alias("revenue_micros"),
        F.min("start_time").alias("first_buy"), F.max("start_time").alias("last_buy"))
    scalars = sessions.agg(F.max("start_time").alias("snapshot")).crossJoin(
        lapse_summary(sessions).select("lapse_days"))
    return per_buyer.crossJoin(F.broadcast(scalars)).selectExpr(
        "fullVisitorId", "CAST(n_purchases AS BIGINT) AS n_purchases",
        "CAST(revenue_micros AS BIGINT) AS revenue_micros",
        f"{_floor_days('snapshot', 'last_buy')} AS recency_days",
        f"{_floor_days('last_buy', 'first_buy')} AS lifetime_days",
        f"CASE WHEN n_purchases > 1 THEN {_floor_days('last_buy', 'first_buy')} / (n_purchases - 1) END AS mean_gap_days",
        f"CASE WHEN {_floor_days('last_buy', 'first_buy')} = 0 THEN 0D "
        f"ELSE n_purchases / ({_floor_days('last_buy', 'first_buy')} / 30D) END AS monthly_rate",
        f"coalesce({_floor_days('snapshot', 'last_buy')} > lapse_days, false) AS churn")


def channel_return_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first channel: visitors, returning, buying and repeat-buying visitors and revenue."""
    sessions = clean(spark, data_dir)
    first = F.min_by(F.col("channel"), F.struct("start_time", "visitId", "channel"))
    per_visitor = sessions.groupBy("fullVisitorId").agg(
        first.alias("first_channel"), F.count_distinct("visitId").alias("sessions"),
        F.count_distinct(F.when(F.col("revenue_micros") > 0, F.col("visitId"))).alias("purchases"),
        F.sum("revenue_micros").alias("revenue"))
    per_channel = per_visitor.groupBy("first_channel").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("sessions") > 1).alias("returning"),
        F.count_if(F.col("purchases") >= 1).alias("buyers"), F.count_if(F.col("purchases") >= 2).alias("repeat_buyers"),
        F.sum("revenue").alias("revenue_micros"))
    return per_channel.selectExpr(
        "first_channel", "CAST(visitors AS BIGINT) AS visitors", "CAST(returning AS BIGINT) AS returning",
        "CAST(buyers AS BIGINT) AS buyers", "CAST(repeat_buyers AS BIGINT) AS repeat_buyers",
        "returning / visitors AS return_rate", "buyers / visitors AS buy_rate",
        "CAST(revenue_micros AS BIGINT) AS revenue_micros", "revenue_micros / visitors AS revenue_per_visitor")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active share and revenue per first-visit cohort month and months elapsed, overall and per first channel."""
    sessions = clean(spark, data_dir)
    first = F.min_by(F.col("channel"), F.struct("start_time", "visitId", "channel"))
    visitors = sessions.groupBy("fullVisitorId").agg(
        F.date_format(F.min("start_time"), "yyyy-MM").alias("cohort_month"), first.alias("first_channel"))
    activity = sessions.groupBy("fullVisitorId", F.date_format("start_time", "yyyy-MM").alias("month")).agg(
        F.sum("revenue_micros").alias("revenue"))
    joined = activity.join(visitors, "fullVisitorId")
    joined = joined.withColumn("months_elapsed", F.expr(
        "CAST(months_between(to_date(month || '-01'), to_date(cohort_month || '-01')) AS INT)"))
    both = joined.withColumn("channel", F.explode(F.array(F.col("first_channel"), F.lit("ALL"))))
    cells = both.groupBy("channel", "cohort_month", "months_elapsed").agg(
        F.count(F.lit(1)).alias("active_visitors"), F.sum("revenue").alias("revenue_micros"))
    sizes = visitors.withColumn("channel", F.explode(F.array(F.col("first_channel"), F.lit("ALL")))) \
        .groupBy("channel", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return cells.join(sizes, ["channel", "cohort_month"]).selectExpr(
        "channel", "cohort_month", "months_elapsed", "CAST(cohort_size AS BIGINT) AS cohort_size",
        "CAST(active_visitors AS BIGINT) AS active_visitors", "active_visitors / cohort_size AS active_share",
        "CAST(revenue_micros AS BIGINT) AS revenue_micros")


def business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, visitors, new/returning, transactions, revenue and buyers by month x channel with totals."""
    sessions = clean(spark, data_dir).selectExpr(
        "fullVisitorId", "date_format(session_date, 'yyyy-MM') AS month", "channel", "new_visits",
        "transactions", "revenue_micros")
    # Pre-aggregate per (visitor, month, channel) so the cube shuffles visitor-level rows, not sessions.
    per_visitor = sessions.groupBy("fullVisitorId", "month", "channel").agg(
        F.count(F.lit(1)).alias("s"), F.count_if(F.col("new_visits") == 1).alias("new_s"),
        F.sum("transactions").alias("tx"), F.sum("revenue_micros").alias("rev"),
        F.count_if(F.col("revenue_micros") > 0).alias("buy_s"))
    cubed = per_visitor.cube("month", "channel").agg(
        F.grouping_id().alias("gid"), F.sum("s").alias("sessions"), F.count_distinct("fullVisitorId").alias("visitors"),
        F.sum("new_s").alias("new_sessions"), F.sum("tx").alias("transactions"), F.sum("rev").alias("revenue_micros"),
        F.count_distinct(F.when(F.col("rev") > 0, F.col("fullVisitorId"))).alias("buyers"),
        F.sum("buy_s").alias("buy_sessions"))
    # A null month is only counted under ALL: drop cube rows that group on a null month.
    kept = cubed.filter("NOT (month IS NULL AND (gid & 2) = 0)")
    return kept.selectExpr(
        "CASE WHEN (gid & 2) = 2 THEN 'ALL' ELSE month END AS month",
        "CASE WHEN (gid & 1) = 1 THEN 'ALL' ELSE channel END AS channel",
        "CAST(sessions AS BIGINT) AS sessions", "CAST(visitors AS BIGINT) AS visitors",
        "CAST(new_sessions AS BIGINT) AS new_sessions", "CAST(sessions - new_sessions AS BIGINT) AS returning_sessions",
        "CAST(transactions AS BIGINT) AS transactions", "CAST(revenue_micros AS BIGINT) AS revenue_micros",
        "CAST(buyers AS BIGINT) AS buyers", "buy_sessions / sessions AS conversion_rate")


def session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rate, mean depth and transactions by hit band, channel, device and continent, plus overall."""
    sessions = clean(spark, data_dir).selectExpr(
        "CASE WHEN hits <= 1 THEN '1' WHEN hits <= 5 THEN '2-5' WHEN hits <= 10 THEN '6-10' "
        "WHEN hits <= 30 THEN '11-30' ELSE '31+' END AS hit_band",
        "channel", "device_category", "continent", "'ALL' AS `ALL`",
        "bounces", "pageviews", "hits", "time_on_site", "transactions")
    long = sessions.unpivot(["bounces", "pageviews", "hits", "time_on_site", "transactions"],
                            ["hit_band", "channel", "device_category", "continent", "ALL"], "dimension", "value")
    agg = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg((F.col("bounces") == 1).cast("double")).alias("bounce_rate"),
        F.avg("pageviews").alias("mean_pageviews"), F.avg("hits").alias("mean_hits"),
        F.avg("time_on_site").alias("mean_time_on_site"), F.sum("transactions").alias("transactions"))
    return agg.selectExpr("dimension", "value", "CAST(sessions AS BIGINT) AS sessions", "bounce_rate",
                          "mean_pageviews", "mean_hits", "mean_time_on_site",
                          "CAST(transactions AS BIGINT) AS transactions",
                          "transactions / sessions AS transactions_per_session")


# The same results stated in DuckDB SQL, used by the tests.
def _days(later: str, earlier: str) -> str:
    return f"floor((epoch({later}) - epoch({earlier})) / {SECONDS_PER_DAY})::BIGINT"


USER_RFM_COHORT_SQL = duckdb_sql.with_clean(f"""
, v AS (SELECT fullVisitorId, min(start_time) AS first_time, max(start_time) AS last_time,
               count(DISTINCT visitId) AS sessions, sum(revenue_micros) AS revenue_micros,
               count(DISTINCT visitId) FILTER (WHERE revenue_micros > 0) AS buy_sessions,
               sum(transactions) AS transactions FROM clean GROUP BY 1),
s AS (SELECT max(start_time) AS snapshot FROM clean)
SELECT fullVisitorId, first_time, last_time, sessions, revenue_micros,
       strftime(first_time, '%Y-%m') AS cohort_month, strftime(last_time, '%Y-%m') AS last_month,
       {_days('last_time', 'first_time')} AS lifetime_days, {_days('last_time', 'first_time')} >= 7 AS retained_7,
       {_days('last_time', 'first_time')} >= 30 AS retained_30, sessions > 1 AS returning,
       {_days('snapshot', 'last_time')} AS recency_days, ln(1 + revenue_micros / 1e6) AS log_target,
       buy_sessions / sessions AS conversion_rate,
       CASE WHEN transactions = 0 THEN 0.0 ELSE revenue_micros / transactions END AS order_value
FROM v, s
""")

_GAPS_SQL = f"""
, p AS (SELECT DISTINCT fullVisitorId, start_time FROM clean WHERE revenue_micros > 0),
g AS (SELECT fullVisitorId, {_days('start_time', 'prev')} AS gap_days
      FROM (SELECT *, lag(start_time) OVER (PARTITION BY fullVisitorId ORDER BY start_time) AS prev FROM p)
      WHERE prev IS NOT NULL),
lapse AS (SELECT (SELECT count(DISTINCT fullVisitorId) FROM p) AS n_buyers,
                 count(DISTINCT fullVisitorId) AS n_repeat_buyers, count(*) AS n_gaps, avg(gap_days) AS mean_gap,
                 CASE WHEN count(*) >= 2 THEN stddev_samp(gap_days) END AS std_gap,
                 CASE WHEN count(*) >= 2 THEN avg(gap_days) + 2 * stddev_samp(gap_days) END AS lapse_days FROM g)
"""

INTERPURCHASE_LAPSE_SQL = duckdb_sql.with_clean(_GAPS_SQL + "SELECT * FROM lapse")

BUYER_CHURN_SQL = duckdb_sql.with_clean(_GAPS_SQL + f"""
, b AS (SELECT fullVisitorId, count(DISTINCT start_time) AS n_purchases, sum(revenue_micros) AS revenue_micros,
               min(start_time) AS first_buy, max(start_time) AS last_buy FROM clean WHERE revenue_micros > 0 GROUP BY 1),
s AS (SELECT max(start_time) AS snapshot FROM clean)
SELECT fullVisitorId, n_purchases, revenue_micros, {_days('snapshot', 'last_buy')} AS recency_days,
       {_days('last_buy', 'first_buy')} AS lifetime_days,
       CASE WHEN n_purchases > 1 THEN {_days('last_buy', 'first_buy')} / (n_purchases - 1) END AS mean_gap_days,
       CASE WHEN {_days('last_buy', 'first_buy')} = 0 THEN 0.0
            ELSE n_purchases / ({_days('last_buy', 'first_buy')} / 30.0) END AS monthly_rate,
       coalesce({_days('snapshot', 'last_buy')} > lapse_days, false) AS churn
FROM b, s, lapse
""")

_FIRST_CHANNEL_SQL = """
, firsts AS (SELECT fullVisitorId, arg_min(channel, (start_time, visitId, channel)) AS first_channel,
                    strftime(min(start_time), '%Y-%m') AS cohort_month FROM clean GROUP BY 1)
"""

CHANNEL_RETURN_BUYERS_SQL = duckdb_sql.with_clean(_FIRST_CHANNEL_SQL + """
, v AS (SELECT fullVisitorId, count(DISTINCT visitId) AS sessions,
               count(DISTINCT visitId) FILTER (WHERE revenue_micros > 0) AS purchases,
               sum(revenue_micros) AS revenue FROM clean GROUP BY 1)
SELECT first_channel, count(*) AS visitors, count(*) FILTER (WHERE sessions > 1) AS returning,
       count(*) FILTER (WHERE purchases >= 1) AS buyers, count(*) FILTER (WHERE purchases >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE sessions > 1) / count(*) AS return_rate,
       count(*) FILTER (WHERE purchases >= 1) / count(*) AS buy_rate,
       sum(revenue) AS revenue_micros, sum(revenue) / count(*) AS revenue_per_visitor
FROM v JOIN firsts USING (fullVisitorId) GROUP BY first_channel
""")

COHORT_RETENTION_SQL = duckdb_sql.with_clean(_FIRST_CHANNEL_SQL + """
, act AS (SELECT fullVisitorId, strftime(start_time, '%Y-%m') AS month, sum(revenue_micros) AS revenue
          FROM clean GROUP BY 1, 2),
j AS (SELECT a.*, f.cohort_month, f.first_channel,
             datediff('month', strptime(f.cohort_month || '-01', '%Y-%m-%d'),
                      strptime(a.month || '-01', '%Y-%m-%d'))::INT AS months_elapsed
      FROM act a JOIN firsts f USING (fullVisitorId)),
both_ AS (SELECT *, unnest([first_channel, 'ALL']) AS channel FROM j),
sizes AS (SELECT channel, cohort_month, count(*) AS cohort_size
          FROM (SELECT *, unnest([first_channel, 'ALL']) AS channel FROM firsts) GROUP BY 1, 2)
SELECT channel, cohort_month, months_elapsed, cohort_size, count(*) AS active_visitors,
       count(*) / cohort_size AS active_share, sum(revenue) AS revenue_micros
FROM both_ JOIN sizes USING (channel, cohort_month) GROUP BY channel, cohort_month, months_elapsed, cohort_size
""")

BUSINESS_OVERVIEW_SQL = duckdb_sql.with_clean("""
, s AS (SELECT fullVisitorId, strftime(session_date, '%Y-%m') AS month, channel, new_visits, transactions,
               revenue_micros FROM clean),
cubed AS (SELECT grouping(month, channel) AS gid, month, channel, count(*) AS sessions,
                 count(DISTINCT fullVisitorId) AS visitors, count(*) FILTER (WHERE new_visits = 1) AS new_sessions,
                 sum(transactions) AS transactions, sum(revenue_micros) AS revenue_micros,
                 count(DISTINCT fullVisitorId) FILTER (WHERE revenue_micros > 0) AS buyers,
                 count(*) FILTER (WHERE revenue_micros > 0) AS buy_sessions
          FROM s GROUP BY CUBE (month, channel))
SELECT CASE WHEN gid & 2 = 2 THEN 'ALL' ELSE month END AS month,
       CASE WHEN gid & 1 = 1 THEN 'ALL' ELSE channel END AS channel, sessions, visitors, new_sessions,
       sessions - new_sessions AS returning_sessions, transactions, revenue_micros, buyers,
       buy_sessions / sessions AS conversion_rate
FROM cubed WHERE NOT (month IS NULL AND gid & 2 = 0)
""")

SESSION_QUALITY_SQL = duckdb_sql.with_clean("""
, s AS (SELECT CASE WHEN hits <= 1 THEN '1' WHEN hits <= 5 THEN '2-5' WHEN hits <= 10 THEN '6-10'
                    WHEN hits <= 30 THEN '11-30' ELSE '31+' END AS hit_band, channel, device_category, continent,
               'ALL' AS "ALL", bounces, pageviews, hits, time_on_site, transactions FROM clean),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (value FOR dimension IN (hit_band, channel, device_category, continent, "ALL")))
SELECT dimension, value, count(*) AS sessions, avg(CASE WHEN bounces = 1 THEN 1.0 ELSE 0.0 END) AS bounce_rate,
       avg(pageviews) AS mean_pageviews, avg(hits) AS mean_hits, avg(time_on_site) AS mean_time_on_site,
       sum(transactions) AS transactions, sum(transactions) / count(*) AS transactions_per_session
FROM long GROUP BY ALL
""")
