"""Fold schedule, labels and per-visitor, per-fold features for purchase modelling.

Targets come only from target windows and features only from feature
windows; every fold keeps its labels (TEST included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.folds import FoldSpec, assign_windows, fold_schedule
from sessionlens.plans import duckdb_sql
from sessionlens.plans.common import clean
from sessionlens.plans.retention import lapse_summary
from sessionlens.session import new_output_path

SPEC = FoldSpec()


def folds_of(sessions: DataFrame, spec: FoldSpec = SPEC) -> DataFrame:
    return fold_schedule(sessions.filter("session_date IS NOT NULL").select("session_date"), spec)


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding feature/target windows (168/92 days, slide 60) with TRAIN/VAL/TEST marks."""
    return folds_of(clean(spark, data_dir))


def fold_targets_of(sessions: DataFrame, folds: DataFrame, spec: FoldSpec = SPEC) -> DataFrame:
    """Target-window revenue for every visitor seen in each fold's feature window."""
    seen = assign_windows(sessions, folds, "feature", spec).select("fold", "fullVisitorId", "split_type").distinct()
    target = assign_windows(sessions, folds, "target", spec).groupBy("fold", "fullVisitorId").agg(
        F.sum("revenue_micros").alias("target_revenue_micros"))
    return seen.join(target, ["fold", "fullVisitorId"], "left").selectExpr(
        "fold", "fullVisitorId", "split_type",
        "CAST(coalesce(target_revenue_micros, 0) AS BIGINT) AS target_revenue_micros",
        "ln(1 + coalesce(target_revenue_micros, 0)) AS target_log_revenue",
        "coalesce(target_revenue_micros, 0) > 0 AS bought")


def fold_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and feature-window visitor: target-window revenue, its log and a bought flag."""
    sessions = clean(spark, data_dir)
    return fold_targets_of(sessions, folds_of(sessions))


STAT_MEASURES = ("hits", "pageviews", "revenue_micros")


def stat_exprs() -> list:
    """Aggregates behind :data:`STAT_COLUMNS`."""
    aggs = []
    for m in STAT_MEASURES:
        aggs += [F.sum(m).alias(f"{m}_sum"), F.avg(m).alias(f"{m}_mean"), F.min(m).alias(f"{m}_min"),
                 F.max(m).alias(f"{m}_max"), F.percentile(m, 0.5).alias(f"{m}_median"),
                 F.coalesce(F.stddev_samp(m), F.lit(0.0)).alias(f"{m}_std")]
    return aggs + [F.min("session_date").alias("first_date"), F.max("session_date").alias("last_date")]


STAT_COLUMNS = [sql for m in STAT_MEASURES for sql in (
    f"CAST({m}_sum AS BIGINT) AS {m}_sum", f"{m}_mean", f"CAST({m}_min AS BIGINT) AS {m}_min",
    f"CAST({m}_max AS BIGINT) AS {m}_max", f"{m}_median", f"{m}_std")] + [
    "datediff(first_date, feature_start) AS days_from_start", "datediff(feature_end, last_date) AS days_to_end",
    "datediff(last_date, first_date) AS active_span"]


def visit_counts(rows: DataFrame) -> DataFrame:
    """Distinct visits and start times per visitor and fold."""
    return rows.groupBy("fold", "fullVisitorId").agg(F.count_distinct("visitId").alias("n_sessions"), F.count_distinct("start_time").alias("n_times"))


def fold_stat_features_of(sessions: DataFrame, folds: DataFrame, spec: FoldSpec = SPEC) -> DataFrame:
    """Summary statistics of session measures inside each feature window, per visitor."""
    rows = assign_windows(sessions, folds, "feature", spec)
    stats = rows.groupBy("fold", "fullVisitorId", "feature_start", "feature_end").agg(*stat_exprs())
    return stats.selectExpr("fold", "fullVisitorId", *STAT_COLUMNS).join(visit_counts(rows), ["fold", "fullVisitorId"]).select(
        "fold", "fullVisitorId", *[f"{m}_{part}" for m in STAT_MEASURES for part in ("sum", "mean", "min", "max", "median", "std")],
        "n_sessions", "n_times", "days_from_start", "days_to_end", "active_span")


def fold_stat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor and fold: sums, means, extremes, medians and spreads of hits, pageviews and revenue."""
    sessions = clean(spark, data_dir)
    return fold_stat_features_of(sessions, folds_of(sessions))


LAST_TOUCH_ATTRIBUTES = ("channel", "source", "medium", "campaign", "browser", "operating_system",
                         "device_category", "country", "city")


def latest_session_order() -> str:
    """SQL that is smallest for a visitor's latest session."""
    return f"struct(-unix_micros(start_time), -visitId, -unix_date(session_date), {', '.join(LAST_TOUCH_ATTRIBUTES)})"


def last_touch_of(sessions: DataFrame, folds: DataFrame, spec: FoldSpec = SPEC) -> DataFrame:
    """Attributes of each visitor's latest feature-window session (ties broken deterministically)."""
    rows = assign_windows(sessions, folds, "feature", spec)
    attrs = ", ".join(LAST_TOUCH_ATTRIBUTES)
    latest = F.expr(f"min_by(struct({attrs}), {latest_session_order()})")
    return rows.groupBy("fold", "fullVisitorId").agg(latest.alias("t")).selectExpr(
        "fold", "fullVisitorId", *[f"t.{a} AS {a}" for a in LAST_TOUCH_ATTRIBUTES])


def last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor and fold: channel, source, medium, campaign, device and place of the latest session."""
    sessions = clean(spark, data_dir)
    return last_touch_of(sessions, folds_of(sessions))


def velocity_exprs(end: str) -> list:
    """Aggregates comparing the last 30 days before ``end`` with the 60 days before them."""
    recent = f"session_date >= date_sub({end}, 30) AND session_date < {end}"
    previous = f"session_date >= date_sub({end}, 90) AND session_date < date_sub({end}, 30)"
    return [
        F.expr(f"count_if({recent})").alias("_rc"), F.expr(f"count_if({previous})").alias("_pc"),
        F.expr(f"coalesce(avg(CASE WHEN {recent} THEN pageviews END), 0)").alias("_rp"),
        F.expr(f"coalesce(avg(CASE WHEN {previous} THEN pageviews END), 0)").alias("_pp"),
        F.expr(f"coalesce(avg(CASE WHEN {recent} THEN hits END), 0)").alias("_rh"),
        F.expr(f"coalesce(avg(CASE WHEN {previous} THEN hits END), 0)").alias("_ph"),
    ]


VELOCITY_COLUMNS = ["(_rc + 1) / (_pc + 1) AS vel_sessions", "(_rp + 1) / (_pp + 1) AS vel_pageviews",
                    "(_rh + 1) / (_ph + 1) AS vel_hits"]


def visitor_velocity_of(sessions: DataFrame, folds: DataFrame, spec: FoldSpec = SPEC) -> DataFrame:
    rows = assign_windows(sessions, folds, "feature", spec)
    return rows.groupBy("fold", "fullVisitorId").agg(*velocity_exprs("feature_end")) \
        .selectExpr("fold", "fullVisitorId", *VELOCITY_COLUMNS)


def visitor_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor and fold: recent (30-day) activity against the previous 60 days."""
    sessions = clean(spark, data_dir)
    return visitor_velocity_of(sessions, folds_of(sessions))


DIVERSITY_ATTRIBUTES = (("n_city", "city"), ("n_country", "country"), ("n_source", "source"),
                        ("n_medium", "medium"), ("n_channel", "channel"), ("n_browser", "browser"),
                        ("n_os", "operating_system"))


def diversity_of(sessions: DataFrame, keys: tuple[str, ...] = ("fullVisitorId",)) -> DataFrame:
    """Distinct non-null values of seven attributes per visitor (or other ``keys``), and their sum.

    ``collect_set`` is combined map-side, and each set is bounded by the
    attribute's vocabulary, so even a visitor with a third of all rows stays small.
    """
    agg = sessions.groupBy(*keys).agg(
        *[F.size(F.collect_set(c)).cast("bigint").alias(n) for n, c in DIVERSITY_ATTRIBUTES])
    return agg.withColumn("diversity_score", sum(F.col(n) for n, _ in DIVERSITY_ATTRIBUTES).cast("bigint"))


def visitor_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities, countries, sources, media, channels, browsers and systems per visitor."""
    return diversity_of(clean(spark, data_dir))


def hibernation_of(sessions: DataFrame) -> DataFrame:
    """Hibernation flag: recency above mean + 2 std of repeat visitors' mean gap (p90 recency fallback)."""
    snapshot = sessions.agg(F.date_add(F.max("session_date"), 1).alias("snapshot"))
    per_visitor = sessions.groupBy("fullVisitorId").agg(
        F.count_distinct("visitId").alias("visits"), F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date")).crossJoin(F.broadcast(snapshot)).selectExpr(
        "fullVisitorId", "CAST(visits AS BIGINT) AS visits", "datediff(snapshot, last_date) AS recency_days",
        "datediff(last_date, first_date) AS lifetime_days",
        "CASE WHEN visits > 1 THEN datediff(last_date, first_date) / (visits - 1) END AS mean_gap")
    stats = per_visitor.agg(
        F.count("mean_gap").alias("n_gap"), F.avg("mean_gap").alias("m"), F.stddev_samp("mean_gap").alias("s"),
        F.percentile("recency_days", 0.9).alias("p90")).selectExpr(
        "CASE WHEN n_gap >= 2 THEN m + 2 * s ELSE p90 END AS threshold")
    return per_visitor.crossJoin(F.broadcast(stats)).selectExpr(
        "fullVisitorId", "visits", "recency_days", "lifetime_days", "mean_gap", "threshold",
        "recency_days > threshold AS hibernating")


def hibernation_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: visits, recency, lifetime, mean gap and whether the silence counts as hibernation."""
    return hibernation_of(clean(spark, data_dir))


def fold_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: visitors, buyers, buyer rate and target statistics of the chronological split."""
    targets = fold_targets(spark, data_dir)
    return targets.groupBy("fold", "split_type").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if("bought").alias("buyers"),
        F.sum("target_revenue_micros").alias("target_sum"),
        F.avg(F.when(F.col("bought"), F.col("target_revenue_micros"))).alias("target_mean_buyers"),
        F.max("target_revenue_micros").alias("target_max")).selectExpr(
        "fold", "split_type", "CAST(visitors AS BIGINT) AS visitors", "CAST(buyers AS BIGINT) AS buyers",
        "buyers / visitors AS buyer_rate", "CAST(target_sum AS BIGINT) AS target_sum", "target_mean_buyers",
        "CAST(target_max AS BIGINT) AS target_max")


def btyd_summary_of(sessions: DataFrame, folds: DataFrame, spec: FoldSpec = SPEC) -> DataFrame:
    """Per buyer and fold: repeat purchase days x, span t_x, age T and mean repeat-day spend m."""
    buys = assign_windows(sessions.filter("revenue_micros > 0"), folds, "feature", spec)
    daily = buys.groupBy("fold", "fullVisitorId", "feature_end", "session_date").agg(
        F.sum("revenue_micros").alias("spend"))
    per_buyer = daily.groupBy("fold", "fullVisitorId", "feature_end").agg(
        F.count(F.lit(1)).alias("days"), F.min("session_date").alias("first_day"),
        F.max("session_date").alias("last_day"), F.sum("spend").alias("total"),
        F.min_by("spend", "session_date").alias("first_spend"))
    return per_buyer.selectExpr(
        "fold", "fullVisitorId", "CAST(days - 1 AS INT) AS frequency",
        "datediff(last_day, first_day) AS recency", "datediff(feature_end, first_day) AS age",
        "CASE WHEN days > 1 THEN (total - first_spend) / (days - 1) ELSE 0D END AS monetary")


def btyd_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer and fold: the frequency/recency/age/monetary summary lifetime-value models use."""
    sessions = clean(spark, data_dir)
    return btyd_summary_of(sessions, folds_of(sessions))


def churn_labels_of(sessions: DataFrame, folds: DataFrame, spec: FoldSpec = SPEC, lapse: DataFrame | None = None) -> DataFrame:
    """Per fold and feature-window buyer: recency against the lapse point, target purchase and churn.

    ``lapse`` is one row with ``lapse_days``; by default it follows from all of ``sessions``.
    """
    lapse = lapse_summary(sessions).select("lapse_days") if lapse is None else lapse
    buys = sessions.filter("revenue_micros > 0")
    feature = assign_windows(buys, folds, "feature", spec).groupBy("fold", "fullVisitorId").agg(
        F.max("session_date").alias("last_feature_purchase"))
    target = assign_windows(buys, folds, "target", spec).groupBy("fold", "fullVisitorId").agg(
        F.max("session_date").alias("last_target_purchase"))
    labelled = feature.join(target, ["fold", "fullVisitorId"], "left") \
        .join(F.broadcast(folds), "fold").crossJoin(F.broadcast(lapse))
    return labelled.selectExpr(
        "fold", "fullVisitorId", "last_feature_purchase",
        "datediff(feature_end, last_feature_purchase) AS recency_days",
        "datediff(feature_end, last_feature_purchase) > lapse_days AS past_lapsed",
        "last_target_purchase IS NOT NULL AS purchased_in_target",
        "greatest(last_feature_purchase, coalesce(last_target_purchase, last_feature_purchase)) AS last_purchase",
        "datediff(target_end, greatest(last_feature_purchase, coalesce(last_target_purchase, "
        "last_feature_purchase))) AS days_to_target_end",
        "datediff(target_end, greatest(last_feature_purchase, coalesce(last_target_purchase, "
        "last_feature_purchase))) > lapse_days AS churn")


def churn_summary_of(labels: DataFrame) -> DataFrame:
    return labels.groupBy("fold").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if("churn").alias("churners"),
        F.avg("recency_days").alias("mean_recency"), F.count_if("purchased_in_target").alias("target_buyers")
    ).selectExpr("fold", "CAST(buyers AS BIGINT) AS buyers", "CAST(churners AS BIGINT) AS churners",
                 "churners / buyers AS churn_rate", "mean_recency", "CAST(target_buyers AS BIGINT) AS target_buyers")


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn label per fold and buyer; writes the label table by fold and its per-fold summary."""
    sessions = clean(spark, data_dir)
    labels = churn_labels_of(sessions, folds_of(sessions))
    path = new_output_path(spark, "churn_labels")
    labels.write.mode("overwrite").partitionBy("fold").parquet(path)
    written = spark.read.parquet(path).select(*CHURN_LABEL_COLUMNS)
    churn_summary_of(written).write.mode("overwrite").parquet(path + "_summary")
    return written


CHURN_LABEL_COLUMNS = ["fold", "fullVisitorId", "last_feature_purchase", "recency_days", "past_lapsed",
                       "purchased_in_target", "last_purchase", "days_to_target_end", "churn"]


def churn_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, churners, churn rate, mean recency and target buyers per fold."""
    sessions = clean(spark, data_dir)
    return churn_summary_of(churn_labels_of(sessions, folds_of(sessions)))


# The same results stated in DuckDB SQL, used by the tests.
FOLDS_SQL = f"""
, span AS (SELECT min(session_date) AS min_date, max(session_date) AS max_date FROM clean
           WHERE session_date IS NOT NULL),
f0 AS (SELECT k::INT AS fold, min_date + {SPEC.slide_days} * (k - 1) AS feature_start, max_date
       FROM span, (SELECT CAST(range AS INTEGER) AS k FROM range(1, 10000)) t
       WHERE min_date + {SPEC.slide_days} * (k - 1) + {SPEC.feature_days + SPEC.target_days} < max_date),
folds AS (SELECT fold, feature_start, feature_start + {SPEC.feature_days} AS feature_end,
                 feature_start + {SPEC.feature_days} AS target_start,
                 feature_start + {SPEC.feature_days + SPEC.target_days} AS target_end,
                 CASE WHEN fold = (SELECT max(fold) FROM f0) THEN 'TEST'
                      WHEN fold = (SELECT max(fold) FROM f0) - 1 THEN 'VAL' ELSE 'TRAIN' END AS split_type FROM f0),
fs AS (SELECT c.*, f.* EXCLUDE (fold), f.fold FROM clean c JOIN folds f
       ON c.session_date >= f.feature_start AND c.session_date < f.feature_end),
ts AS (SELECT c.*, f.fold FROM clean c JOIN folds f
       ON c.session_date >= f.target_start AND c.session_date < f.target_end)
"""

TIME_FOLDS_SQL = duckdb_sql.with_clean(FOLDS_SQL + "SELECT * FROM folds")

_TARGETS_SQL = """
, tgt AS (SELECT s.fold, s.fullVisitorId, s.split_type, coalesce(t.rev, 0) AS target_revenue_micros,
                 ln(1 + coalesce(t.rev, 0)) AS target_log_revenue, coalesce(t.rev, 0) > 0 AS bought
          FROM (SELECT DISTINCT fold, fullVisitorId, split_type FROM fs) s
          LEFT JOIN (SELECT fold, fullVisitorId, sum(revenue_micros) AS rev FROM ts GROUP BY 1, 2) t
          USING (fold, fullVisitorId))
"""

FOLD_TARGETS_SQL = duckdb_sql.with_clean(FOLDS_SQL + _TARGETS_SQL + "SELECT * FROM tgt")

FOLD_SPLIT_SUMMARY_SQL = duckdb_sql.with_clean(FOLDS_SQL + _TARGETS_SQL + """
SELECT fold, split_type, count(*) AS visitors, count(*) FILTER (WHERE bought) AS buyers,
       count(*) FILTER (WHERE bought) / count(*) AS buyer_rate, sum(target_revenue_micros) AS target_sum,
       avg(target_revenue_micros) FILTER (WHERE bought) AS target_mean_buyers,
       max(target_revenue_micros) AS target_max
FROM tgt GROUP BY fold, split_type
""")

FOLD_STAT_FEATURES_SQL = duckdb_sql.with_clean(FOLDS_SQL + "SELECT fold, fullVisitorId, " + ", ".join(
    f"sum({m}) AS {m}_sum, avg({m}) AS {m}_mean, min({m}) AS {m}_min, max({m}) AS {m}_max, "
    f"quantile_cont({m}, 0.5) AS {m}_median, coalesce(stddev_samp({m}), 0) AS {m}_std" for m in STAT_MEASURES) + """,
       count(DISTINCT visitId) AS n_sessions, count(DISTINCT start_time) AS n_times,
       (min(session_date) - min(feature_start))::INT AS days_from_start,
       (min(feature_end) - max(session_date))::INT AS days_to_end,
       (max(session_date) - min(session_date))::INT AS active_span
FROM fs GROUP BY fold, fullVisitorId
""")

LAST_TOUCH_SQL = duckdb_sql.with_clean(FOLDS_SQL + f"""
SELECT fold, fullVisitorId, {', '.join(f't.{a} AS {a}' for a in LAST_TOUCH_ATTRIBUTES)}
FROM (SELECT fold, fullVisitorId, {', '.join(LAST_TOUCH_ATTRIBUTES)},
             row_number() OVER (PARTITION BY fold, fullVisitorId ORDER BY start_time DESC, visitId DESC,
                                session_date DESC, {', '.join(a + ' ASC NULLS FIRST' for a in LAST_TOUCH_ATTRIBUTES)}) AS rn
      FROM fs) t
WHERE rn = 1
""")

VISITOR_VELOCITY_SQL = duckdb_sql.with_clean(FOLDS_SQL + """
, v AS (SELECT fold, fullVisitorId,
               count(*) FILTER (WHERE session_date >= feature_end - 30) AS rc,
               count(*) FILTER (WHERE session_date >= feature_end - 90 AND session_date < feature_end - 30) AS pc,
               coalesce(avg(pageviews) FILTER (WHERE session_date >= feature_end - 30), 0) AS rp,
               coalesce(avg(pageviews) FILTER (WHERE session_date >= feature_end - 90
                                               AND session_date < feature_end - 30), 0) AS pp,
               coalesce(avg(hits) FILTER (WHERE session_date >= feature_end - 30), 0) AS rh,
               coalesce(avg(hits) FILTER (WHERE session_date >= feature_end - 90
                                          AND session_date < feature_end - 30), 0) AS ph
        FROM fs GROUP BY fold, fullVisitorId)
SELECT fold, fullVisitorId, (rc + 1) / (pc + 1) AS vel_sessions, (rp + 1) / (pp + 1) AS vel_pageviews,
       (rh + 1) / (ph + 1) AS vel_hits FROM v
""")

VISITOR_DIVERSITY_SQL = duckdb_sql.with_clean(f"""
SELECT fullVisitorId, {', '.join(f'count(DISTINCT {c}) AS {n}' for n, c in DIVERSITY_ATTRIBUTES)},
       {' + '.join(f'count(DISTINCT {c})' for _, c in DIVERSITY_ATTRIBUTES)} AS diversity_score
FROM clean GROUP BY fullVisitorId
""")

HIBERNATION_THRESHOLD_SQL = duckdb_sql.with_clean("""
, d AS (SELECT * FROM clean),
v AS (SELECT fullVisitorId, count(DISTINCT visitId) AS visits,
             ((SELECT max(session_date) FROM d) + 1 - max(session_date))::INT AS recency_days,
             (max(session_date) - min(session_date))::INT AS lifetime_days,
             CASE WHEN count(DISTINCT visitId) > 1 THEN
               (max(session_date) - min(session_date)) / (count(DISTINCT visitId) - 1) END AS mean_gap
      FROM d GROUP BY 1),
t AS (SELECT CASE WHEN count(mean_gap) >= 2 THEN avg(mean_gap) + 2 * stddev_samp(mean_gap)
                  ELSE quantile_cont(recency_days, 0.9) END AS threshold FROM v)
SELECT v.*, threshold, recency_days > threshold AS hibernating FROM v, t
""")

BTYD_SUMMARY_SQL = duckdb_sql.with_clean(FOLDS_SQL + """
, daily AS (SELECT fold, fullVisitorId, feature_end, session_date, sum(revenue_micros) AS spend
            FROM fs WHERE revenue_micros > 0 GROUP BY ALL)
SELECT fold, fullVisitorId, (count(*) - 1)::INT AS frequency, (max(session_date) - min(session_date))::INT AS recency,
       (min(feature_end) - min(session_date))::INT AS age,
       CASE WHEN count(*) > 1 THEN (sum(spend) - arg_min(spend, session_date)) / (count(*) - 1) ELSE 0 END AS monetary
FROM daily GROUP BY fold, fullVisitorId
""")

_CHURN_SQL = FOLDS_SQL + """
, p AS (SELECT DISTINCT fullVisitorId, start_time FROM clean WHERE revenue_micros > 0),
g AS (SELECT floor((epoch(start_time) - epoch(prev)) / 86400) AS gap_days
      FROM (SELECT *, lag(start_time) OVER (PARTITION BY fullVisitorId ORDER BY start_time) AS prev FROM p)
      WHERE prev IS NOT NULL),
lapse AS (SELECT CASE WHEN count(*) >= 2 THEN avg(gap_days) + 2 * stddev_samp(gap_days) END AS L FROM g),
fb AS (SELECT fold, fullVisitorId, max(session_date) AS lfp FROM fs WHERE revenue_micros > 0 GROUP BY 1, 2),
tb AS (SELECT fold, fullVisitorId, max(session_date) AS ltp FROM ts WHERE revenue_micros > 0 GROUP BY 1, 2),
labels AS (SELECT fb.fold, fb.fullVisitorId, lfp AS last_feature_purchase,
                  (f.feature_end - lfp)::INT AS recency_days, (f.feature_end - lfp) > L AS past_lapsed,
                  ltp IS NOT NULL AS purchased_in_target, greatest(lfp, coalesce(ltp, lfp)) AS last_purchase,
                  (f.target_end - greatest(lfp, coalesce(ltp, lfp)))::INT AS days_to_target_end,
                  (f.target_end - greatest(lfp, coalesce(ltp, lfp))) > L AS churn
           FROM fb LEFT JOIN tb USING (fold, fullVisitorId) JOIN folds f ON f.fold = fb.fold, lapse)
"""

CHURN_LABELS_SQL = duckdb_sql.with_clean(_CHURN_SQL + "SELECT * FROM labels")

CHURN_FOLD_SUMMARY_SQL = duckdb_sql.with_clean(_CHURN_SQL + """
SELECT fold, count(*) AS buyers, count(*) FILTER (WHERE churn) AS churners,
       count(*) FILTER (WHERE churn) / count(*) AS churn_rate, avg(recency_days) AS mean_recency,
       count(*) FILTER (WHERE purchased_in_target) AS target_buyers
FROM labels GROUP BY fold
""")
