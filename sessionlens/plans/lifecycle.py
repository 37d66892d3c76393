"""How customers move between prospect, first order, repeat and lapsed, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.plans.common import clean
from sessionlens.plans.duckdb_sql import with_clean
from sessionlens.plans.retention import lapse_summary
from sessionlens.session import new_output_path


def monthly_states(sessions: DataFrame) -> DataFrame:
    """Each visitor's state at the end of every month from their first session to the last month of the table.

    Sessions are first added up by day and month, so a visitor's history is at most one row a month when it is put in
    order.  Months without sessions follow from the month before them.  Undated sessions are left out.
    """
    dated = sessions.filter("session_date IS NOT NULL")
    scalars = dated.agg(F.expr("trunc(max(session_date), 'month')").alias("last_month")).crossJoin(lapse_summary(dated).select("lapse_days"))
    days = dated.groupBy("fullVisitorId", "session_date").agg(
        F.sum("revenue_micros").alias("revenue_micros"), F.expr("bool_or(revenue_micros > 0)").alias("bought"))
    months = days.groupBy("fullVisitorId", F.trunc("session_date", "month").alias("month")).agg(
        F.sum("revenue_micros").alias("revenue_micros"), F.count_if("bought").alias("buy_days"),
        F.expr("max(session_date) FILTER (WHERE bought)").alias("last_buy"))
    history = Window.partitionBy("fullVisitorId").orderBy("month")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = months.select("fullVisitorId", F.col("month").alias("active_month"), "revenue_micros", F.sum("buy_days").over(so_far).alias("buy_days"),
                           F.max("last_buy").over(so_far).alias("last_buy"), F.lead("month").over(history).alias("next_month"))
    every = active.crossJoin(F.broadcast(scalars)).selectExpr(
        "*", "explode(sequence(active_month, coalesce(add_months(next_month, -1), last_month), INTERVAL 1 MONTH)) AS month")
    states = every.selectExpr(
        "fullVisitorId", "month", "CASE WHEN buy_days = 0 THEN 'prospect' WHEN datediff(last_day(month), last_buy) > lapse_days THEN 'lapsed' "
        "WHEN buy_days = 1 THEN 'first_order' ELSE 'repeat' END AS state", "CASE WHEN month = active_month THEN revenue_micros ELSE 0L END AS revenue_micros")
    return states.withColumn("from_state", F.lag("state", 1, "new").over(history))


def state_moves(states: DataFrame) -> DataFrame:
    """Visitors and revenue of every move that occurs, by month."""
    return states.groupBy(F.date_format("month", "yyyy-MM").alias("month"), "from_state", F.col("state").alias("to_state")).agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("revenue_micros").alias("revenue_micros"))


def customer_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' moves between customer states; each member's state per month is written first."""
    path = new_output_path(spark, "customer_states")
    monthly_states(clean(spark, data_dir, "member_sessions")).write.parquet(path)
    return state_moves(spark.read.parquet(path))


CUSTOMER_STATE_HISTORY_SQL = with_clean("""
, dated AS (SELECT * FROM clean WHERE session_date IS NOT NULL),
gaps AS (SELECT floor((epoch(start_time) - epoch(lag(start_time) OVER (PARTITION BY fullVisitorId ORDER BY start_time))) / 86400) AS gap
         FROM (SELECT DISTINCT fullVisitorId, start_time FROM dated WHERE revenue_micros > 0)),
lapse AS (SELECT CASE WHEN count(gap) >= 2 THEN avg(gap) + 2 * stddev_samp(gap) END AS days FROM gaps),
visitor_month AS (
  SELECT fullVisitorId, unnest(generate_series(date_trunc('month', min(session_date)),
         (SELECT date_trunc('month', max(session_date)) FROM dated), INTERVAL 1 MONTH)) AS month FROM dated GROUP BY fullVisitorId),
facts AS (
  SELECT v.fullVisitorId, v.month, last_day(v.month) AS month_end, count(DISTINCT d.session_date) FILTER (WHERE d.revenue_micros > 0) AS buy_days,
         max(d.session_date) FILTER (WHERE d.revenue_micros > 0) AS last_buy,
         coalesce(sum(d.revenue_micros) FILTER (WHERE d.session_date >= v.month), 0) AS revenue
  FROM visitor_month v JOIN dated d ON d.fullVisitorId = v.fullVisitorId AND d.session_date <= last_day(v.month) GROUP BY v.fullVisitorId, v.month),
states AS (SELECT *, CASE WHEN buy_days = 0 THEN 'prospect' WHEN month_end - last_buy > (SELECT days FROM lapse) THEN 'lapsed'
                     WHEN buy_days = 1 THEN 'first_order' ELSE 'repeat' END AS state FROM facts)
SELECT strftime(month, '%Y-%m') AS month, from_state, state AS to_state, count(*) AS visitors, sum(revenue)::BIGINT AS revenue_micros
FROM (SELECT *, lag(state, 1, 'new') OVER (PARTITION BY fullVisitorId ORDER BY month) AS from_state FROM states) GROUP BY ALL
""").replace("FROM web_sessions", "FROM member_sessions")
