"""Data-quality profiles and distribution reports over the clean session table.

Every report is one or two aggregations; per-column reports unpivot with
``stack`` and let partial (map-side) aggregation shrink the data before the
shuffle, so the shuffle carries at most one row per (column, value) per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions.stats import exact_percentiles, global_running_sums, sample_skewness
from sessionlens.operators import sessions as S
from sessionlens.plans.common import CLEAN_NAMES, clean, raw_sessions, source_rules
from sessionlens.plans import duckdb_sql

MEASURES = ("hits", "pageviews", "bounces", "new_visits", "time_on_site", "session_quality",
            "transactions", "revenue_micros")


def unpivot(df: DataFrame, ids: list[str], columns: list[str], key: str, value: str,
            cast: str | None = None) -> DataFrame:
    """Long form (ids..., key, value) of ``columns``."""
    cols = [F.col(c).cast(cast) if cast else F.col(c) for c in columns]
    wide = df.select(*ids, *[c.alias(n) for c, n in zip(cols, columns)])
    return wide.unpivot(ids, columns, key, value)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every clean-session column before default filling."""
    unfilled = S.unfilled_sessions(raw_sessions(spark, data_dir), source_rules(spark, data_dir))
    one = unfilled.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in CLEAN_NAMES])
    stacked = ", ".join(f"'{c}', `{c}`" for c in CLEAN_NAMES)
    return one.selectExpr("_rows", f"stack({len(CLEAN_NAMES)}, {stacked}) AS (column_name, null_count)") \
        .select("column_name", F.col("null_count").cast("bigint"),
                (F.col("null_count") / F.col("_rows")).alias("null_share"))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, common and rare values, top value and top-1/5/10 coverage per string column."""
    table = clean(spark, data_dir)
    string_cols = [c for c, t in S.CLEAN_COLUMNS if t == "string" and c != "fullVisitorId"]
    long = unpivot(table, [], string_cols, "column_name", "value")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    by_col = Window.partitionBy("column_name")
    ranked = counts.withColumn("total", F.sum("n").over(by_col)).withColumn(
        "rk", F.row_number().over(by_col.orderBy(F.desc("n"), F.col("value").cast("binary"))))
    ranked = ranked.withColumn("share", F.col("n") / F.col("total"))
    per_col = ranked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("share") >= 0.01).alias("n_common"),
        F.count_if(F.col("share") < 0.01).alias("n_rare"),
        F.max_by("value", F.when(F.col("rk") == 1, F.lit(1)).otherwise(F.lit(0))).alias("top_value"),
        F.max(F.when(F.col("rk") == 1, F.col("share"))).alias("top_share"),
        F.sum(F.when(F.col("rk") <= 1, F.col("share"))).alias("cover_1"),
        F.sum(F.when(F.col("rk") <= 5, F.col("share"))).alias("cover_5"),
        F.sum(F.when(F.col("rk") <= 10, F.col("share"))).alias("cover_10"),
    )
    all_cols = spark.createDataFrame([(c,) for c in string_cols], "column_name string")
    return all_cols.join(F.broadcast(per_col), "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce(F.col("n_common"), F.lit(0)).cast("bigint").alias("n_common"),
        F.coalesce(F.col("n_rare"), F.lit(0)).cast("bigint").alias("n_rare"),
        "top_value", "top_share", "cover_1", "cover_5", "cover_10")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing/zero/sign counts and the distribution of each session measure (junk kept, no defaults)."""
    flat = S.flatten_sessions(raw_sessions(spark, data_dir))
    long = unpivot(flat, [], list(MEASURES), "measure", "x", cast="double")
    x = F.col("x")
    stats = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(x.isNull()).alias("n_missing"), F.count_if(x == 0).alias("n_zero"),
        F.count_if(x > 0).alias("n_positive"), F.count_if(x < 0).alias("n_negative"),
        F.min(x).alias("min"), F.max(x).alias("max"), F.avg(x).alias("mean"),
        F.percentile(x, 0.5).alias("median"), F.stddev_samp(x).alias("std"),
        F.count_distinct(x).alias("n_distinct"),
        F.percentile(x, F.array(*[F.lit(q) for q in (0.25, 0.75, 0.9, 0.99)])).alias("pcts"),
    )
    return stats.select(
        "measure", "n_missing", "n_zero", "n_positive", "n_negative",
        (F.col("n_missing") / F.col("rows")).alias("missing_rate"),
        (F.col("n_zero") / F.col("rows")).alias("zero_rate"),
        (F.col("n_positive") / F.col("rows")).alias("positive_rate"),
        "min", "max", "mean", "median", "std", F.col("n_distinct").cast("bigint").alias("n_distinct"),
        F.col("pcts")[0].alias("p25"), F.col("pcts")[1].alias("p75"),
        F.col("pcts")[2].alias("p90"), F.col("pcts")[3].alias("p99"))


def revenue_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session revenue against total transaction revenue: mismatches, sign disagreements, ratio."""
    flat = S.flatten_sessions(raw_sessions(spark, data_dir))
    a = F.coalesce(F.col("revenue_micros"), F.lit(0))
    b = F.coalesce(F.col("total_revenue_micros"), F.lit(0))
    ratios = exact_percentiles(flat.select(F.when(a > 0, b / a).alias("ratio")), [], "ratio", [0.5, 0.9])
    return flat.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(a != b).alias("mismatches"),
        F.max(F.abs(a - b)).alias("max_gap"),
        F.count_if((a > 0) != (b > 0)).alias("sign_disagree"),
    ).crossJoin(F.broadcast(ratios)).select(F.col("rows").cast("bigint"), F.col("mismatches").cast("bigint"),
             (F.col("mismatches") / F.col("rows")).alias("mismatch_rate"),
             F.col("max_gap").cast("bigint"), F.col("sign_disagree").cast("bigint"),
             F.col("percentiles")[0].alias("ratio_median"), F.col("percentiles")[1].alias("ratio_p90"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer rate and imbalance at session and at visitor grain."""
    table = clean(spark, data_dir)
    per_visitor = table.groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("revenue_micros") > 0).alias("buys"))
    one = per_visitor.agg(F.sum("rows").alias("s_total"), F.sum("buys").alias("s_pos"),
                          F.count(F.lit(1)).alias("v_total"), F.count_if(F.col("buys") > 0).alias("v_pos"))
    long = one.selectExpr("stack(2, 'session', s_total, s_pos, 'visitor', v_total, v_pos) AS (grain, total, positives)")
    return long.select(
        "grain", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        (F.col("positives") / F.col("total")).alias("rate"),
        F.when(F.col("positives") > 0, (F.col("total") - F.col("positives")) / F.col("positives")).alias("imbalance"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of revenue held by the top 1, 5, 10 and 20 percent of buyers.

    The k-th largest buyer revenue is found from the distinct-revenue table
    (far smaller than the buyer table) and the top-k sum is
    sum(revenue above it) + (k - count above it) x that revenue, so ties at the
    cut cannot change the answer and no global sort of buyers is needed.
    """
    table = clean(spark, data_dir)
    buyers = table.groupBy("fullVisitorId").agg(F.sum("revenue_micros").alias("rev")).filter(F.col("rev") > 0)
    by_value = buyers.groupBy("rev").agg(F.count(F.lit(1)).alias("cnt"))
    totals = by_value.agg(F.sum("cnt").alias("n"), F.sum(F.col("rev") * F.col("cnt")).alias("total"))
    pcts = spark.createDataFrame([(1,), (5,), (10,), (20,)], "pct int")
    targets = pcts.crossJoin(totals).withColumn(
        "k", F.least(F.floor(F.col("n") * F.col("pct") / 100) + 1, F.col("n")).cast("bigint"))
    cum = global_running_sums(by_value, [F.desc("rev")], {"cum_cnt": F.col("cnt"),
                                                          "cum_rev": F.col("rev") * F.col("cnt")},
                              bucket_key=-F.col("rev"))
    cum = cum.withColumn("prev_cnt", F.col("cum_cnt") - F.col("cnt")) \
        .withColumn("prev_rev", F.col("cum_rev") - F.col("rev") * F.col("cnt"))
    hit = cum.join(F.broadcast(targets),
                   (F.col("prev_cnt") < F.col("k")) & (F.col("cum_cnt") >= F.col("k")), "right")
    return hit.select(
        "pct", F.col("k").alias("top_buyers"),
        F.when(F.col("total") > 0, (F.col("prev_rev") + (F.col("k") - F.col("prev_cnt")) * F.col("rev"))
               / F.col("total")).alias("revenue_share"))


def revenue_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness of buyer-session revenue (dollars) before and after ``log1p``."""
    x = clean(spark, data_dir).filter(F.col("revenue_micros") > 0) \
        .select((F.col("revenue_micros") / 1e6).alias("x"))
    one = x.agg(F.count(F.lit(1)).alias("n"), sample_skewness(F.col("x")).alias("raw"),
                sample_skewness(F.log1p("x")).alias("log1p"))
    return one.selectExpr("stack(2, 'raw', n, raw, 'log1p', n, log1p) AS (transform, n, skewness)") \
        .select("transform", F.col("n").cast("bigint"), F.col("skewness").cast("double"))


HIST_BINS = 20


def revenue_histogram(spark: SparkSession, data_dir: str, bins: int = HIST_BINS) -> DataFrame:
    """Buyer sessions per channel in equal-width bins of log10(revenue in dollars)."""
    y = clean(spark, data_dir).filter(F.col("revenue_micros") > 0) \
        .select("channel", F.log10(F.col("revenue_micros") / 1e6).alias("y"))
    bounds = y.agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = y.crossJoin(F.broadcast(bounds)).withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("y") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int"))
    counts = binned.groupBy("channel", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("sessions"))
    w = Window.partitionBy("channel")
    return counts.select(
        "channel", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.col("sessions").cast("bigint"),
        (F.col("sessions") / F.sum("sessions").over(w)).alias("share"))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and revenue per session date."""
    daily = clean(spark, data_dir).filter(F.col("session_date").isNotNull()).groupBy("session_date").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("revenue_micros").alias("revenue_micros"))
    dollars = F.when(F.col("revenue_micros") != 0, F.col("revenue_micros") / 1e6)
    return daily.select("session_date", F.col("visits").cast("bigint"), F.col("revenue_micros").cast("bigint"),
                        dollars.alias("revenue_dollars"), F.log1p(dollars).alias("log_revenue"))


BREAKDOWN_DIMENSIONS = ("channel", "country", "device_category", "browser", "operating_system", "medium",
                        "source_family")


def dimension_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, revenue and conversion per value of each traffic dimension, ranked by visits."""
    table = clean(spark, data_dir).select(*BREAKDOWN_DIMENSIONS, "revenue_micros")
    long = table.select("revenue_micros", *BREAKDOWN_DIMENSIONS).unpivot(
        ["revenue_micros"], list(BREAKDOWN_DIMENSIONS), "dimension", "value")
    per_value = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("revenue_micros").alias("revenue_micros"),
        F.count_if(F.col("revenue_micros") > 0).alias("buys"))
    totals = table.agg(F.count(F.lit(1)).alias("all_visits"), F.sum("revenue_micros").alias("all_revenue"))
    w = Window.partitionBy("dimension").orderBy(F.desc("visits"), F.col("value").asc_nulls_first())
    return per_value.crossJoin(F.broadcast(totals)).select(
        "dimension", "value", F.col("visits").cast("bigint"),
        (F.col("visits") / F.col("all_visits")).alias("visit_share"),
        F.col("revenue_micros").cast("bigint"),
        (F.col("revenue_micros") / F.col("visits")).alias("revenue_mean"),
        F.when(F.col("all_revenue") != 0, F.col("revenue_micros") / F.col("all_revenue")).alias("revenue_share"),
        (F.col("buys") / F.col("visits")).alias("conversion_rate"),
        F.row_number().over(w).cast("int").alias("rank_visits"))


TOP_K = 100


def top_sessions_by_revenue(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k largest purchase sessions by revenue (a top-k: each task keeps only its own k best)."""
    order = [F.desc("revenue_micros"), F.asc("fullVisitorId"), F.asc("visitId"), F.asc("start_time")]
    top = clean(spark, data_dir).filter(F.col("revenue_micros") > 0) \
        .select("fullVisitorId", "visitId", "start_time", "channel", "country", "revenue_micros") \
        .orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def _band(x, cuts: list[tuple[float, str]], top: str):
    expr = None
    for upper, label in cuts:
        cond = x <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))


def user_activity_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per band of visits, hits, bounces, pageviews and new visits."""
    per_visitor = clean(spark, data_dir).groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("hits").alias("hits"), F.sum("bounces").alias("bounces"),
        F.sum("pageviews").alias("pageviews"), F.sum("new_visits").alias("new_visits"))
    bands = per_visitor.select(
        _band(F.col("visits"), [(1, "1"), (2, "2"), (3, "3"), (4, "4")], "5+").alias("visits"),
        _band(F.col("hits"), [(5, "1-5"), (10, "6-10"), (30, "11-30"), (50, "31-50"), (100, "51-100")],
              "100+").alias("hits"),
        F.when(F.col("bounces") >= 5, F.lit("5+")).otherwise(F.col("bounces").cast("string")).alias("bounces"),
        F.when(F.col("pageviews") >= 50, F.lit("50+")).otherwise(F.col("pageviews").cast("string")).alias("pageviews"),
        F.when(F.col("new_visits") >= 2, F.lit("2+")).otherwise(F.col("new_visits").cast("string")).alias("new_visits"),
    )
    long = bands.unpivot([], ["visits", "hits", "bounces", "pageviews", "new_visits"], "measure", "band")
    counts = long.groupBy("measure", "band").agg(F.count(F.lit(1)).alias("visitors"))
    return counts.select("measure", "band", F.col("visitors").cast("bigint"),
                         (F.col("visitors") / F.sum("visitors").over(Window.partitionBy("measure"))).alias("share"))


CORRELATION_FEATURES = ("sessions", "hits_sum", "pageviews_sum", "time_on_site_sum", "bounces_mean",
                        "quality_mean", "revenue_sum", "transactions_sum", "purchased")


def visitor_feature_frame(sessions: DataFrame) -> DataFrame:
    """Per-visitor activity features used by the correlation report."""
    return sessions.groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).cast("double").alias("sessions"),
        F.sum("hits").cast("double").alias("hits_sum"),
        F.sum("pageviews").cast("double").alias("pageviews_sum"),
        F.sum("time_on_site").cast("double").alias("time_on_site_sum"),
        F.avg("bounces").alias("bounces_mean"),
        F.avg("session_quality").alias("quality_mean"),
        F.sum("revenue_micros").cast("double").alias("revenue_sum"),
        F.sum("transactions").cast("double").alias("transactions_sum"),
    ).withColumn("purchased", F.when(F.col("revenue_sum") > 0, 1.0).otherwise(0.0))


def pairwise_correlations(features: DataFrame, names: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair over rows where both are non-null (one pass)."""
    pairs = [(a, b) for a in sorted(names) for b in sorted(names) if a < b]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(xa, xb).alias(f"c{i}"),
                 F.var_pop(xa).alias(f"va{i}"), F.var_pop(xb).alias(f"vb{i}")]
    one = features.agg(*aggs)
    stacked = ", ".join(f"'{a}', '{b}', n{i}, c{i}, va{i}, vb{i}" for i, (a, b) in enumerate(pairs))
    long = one.selectExpr(f"stack({len(pairs)}, {stacked}) AS (feature_a, feature_b, n_pairs, c, va, vb)")
    ok = (F.col("n_pairs") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0)
    return long.select("feature_a", "feature_b", F.when(ok, F.col("c")).alias("correlation"),
                       F.col("n_pairs").cast("bigint"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among visitor features, the purchase flag included."""
    return pairwise_correlations(visitor_feature_frame(clean(spark, data_dir)), list(CORRELATION_FEATURES))


def approx_daily_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct visitors per day and month from HyperLogLog++ sketches; sessions exact."""
    table = clean(spark, data_dir).filter(F.col("session_date").isNotNull()) \
        .select("fullVisitorId", "session_date")
    day = table.groupBy(F.date_format("session_date", "yyyy-MM-dd").alias("period")).agg(
        F.approx_count_distinct("fullVisitorId", rsd).alias("visitors_est"), F.count(F.lit(1)).alias("sessions"))
    month = table.groupBy(F.date_format("session_date", "yyyy-MM").alias("period")).agg(
        F.approx_count_distinct("fullVisitorId", rsd).alias("visitors_est"), F.count(F.lit(1)).alias("sessions"))
    return day.select(F.lit("day").alias("grain"), "*").unionByName(
        month.select(F.lit("month").alias("grain"), "*")).select(
        "grain", "period", F.col("visitors_est").cast("bigint"), F.col("sessions").cast("bigint"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate revenue quantiles per channel over buyer sessions (bounded-memory sketch)."""
    buys = clean(spark, data_dir).filter(F.col("revenue_micros") > 0)
    agg = buys.groupBy("channel").agg(
        F.percentile_approx("revenue_micros", list(QUANTILES), accuracy).alias("qs"),
        F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.select("channel", F.arrays_zip(qs.alias("q"), F.col("qs").alias("v")).alias("z"), "n") \
        .select("channel", F.explode("z").alias("z"), "n") \
        .select("channel", F.col("z.q").cast("double").alias("q"), F.col("z.v").cast("bigint").alias("revenue_q"),
                F.col("n").cast("bigint"))


def approx_top_sources(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Traffic sources with at least ``min_share`` of all sessions.

    A frequent-items sketch names the candidates, twice as many as can reach the share; only those are counted.
    """
    sources = clean(spark, data_dir).select("source")
    most = int(2 / min_share)
    named = sources.agg(F.expr(f"approx_top_k(source, {most}, {100 * most})").alias("top")).select(F.explode("top.item").alias("source"))
    counts = sources.join(F.broadcast(named), "source", "left_semi").groupBy("source").agg(F.count(F.lit(1)).alias("sessions_est"))
    return counts.crossJoin(F.broadcast(sources.agg(F.count(F.lit(1)).alias("n")))).filter(F.col("sessions_est") >= min_share * F.col("n")).drop("n")


# The same results stated in DuckDB SQL, used by the tests.
_CLEAN_STRING_COLUMNS = [c for c, t in S.CLEAN_COLUMNS if t == "string" and c != "fullVisitorId"]

MISSING_PROFILE_SQL = f"""
WITH u AS ({duckdb_sql.UNFILLED_SESSIONS_SQL})
SELECT column_name, null_count, null_count / (SELECT count(*) FROM u) AS null_share
FROM (SELECT {', '.join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in CLEAN_NAMES)} FROM u)
UNPIVOT (null_count FOR column_name IN ({', '.join(f'"{c}"' for c in CLEAN_NAMES)}))
"""

CARDINALITY_PROFILE_SQL = duckdb_sql.with_clean(f"""
, long AS (SELECT column_name, value FROM (SELECT {', '.join(f'"{c}"' for c in _CLEAN_STRING_COLUMNS)} FROM clean)
           UNPIVOT (value FOR column_name IN ({', '.join(f'"{c}"' for c in _CLEAN_STRING_COLUMNS)}))),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL),
ranked AS (SELECT *, n / sum(n) OVER (PARTITION BY column_name) AS share,
                  row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value::BLOB) AS rk FROM counts),
cols AS (SELECT unnest([{', '.join(f"'{c}'" for c in _CLEAN_STRING_COLUMNS)}]) AS column_name)
SELECT cols.column_name, coalesce(count(r.value), 0) AS n_distinct,
       coalesce(count(*) FILTER (WHERE r.share >= 0.01), 0) AS n_common,
       coalesce(count(*) FILTER (WHERE r.share < 0.01), 0) AS n_rare,
       max(r.value) FILTER (WHERE r.rk = 1) AS top_value, max(r.share) FILTER (WHERE r.rk = 1) AS top_share,
       sum(r.share) FILTER (WHERE r.rk <= 1) AS cover_1, sum(r.share) FILTER (WHERE r.rk <= 5) AS cover_5,
       sum(r.share) FILTER (WHERE r.rk <= 10) AS cover_10
FROM cols LEFT JOIN ranked r USING (column_name) GROUP BY cols.column_name
""")

NUMERIC_PROFILE_SQL = duckdb_sql.with_flat(f"""
, long AS (SELECT measure, x::DOUBLE AS x FROM (SELECT {', '.join(MEASURES)} FROM flat)
           UNPIVOT INCLUDE NULLS (x FOR measure IN ({', '.join(MEASURES)})))
SELECT measure, count(*) FILTER (WHERE x IS NULL) AS n_missing, count(*) FILTER (WHERE x = 0) AS n_zero,
       count(*) FILTER (WHERE x > 0) AS n_positive, count(*) FILTER (WHERE x < 0) AS n_negative,
       count(*) FILTER (WHERE x IS NULL) / count(*) AS missing_rate,
       count(*) FILTER (WHERE x = 0) / count(*) AS zero_rate,
       count(*) FILTER (WHERE x > 0) / count(*) AS positive_rate,
       min(x) AS min, max(x) AS max, avg(x) AS mean, quantile_cont(x, 0.5) AS median, stddev_samp(x) AS std,
       count(DISTINCT x) AS n_distinct, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.99) AS p99
FROM long GROUP BY measure
""")

REVENUE_CONSISTENCY_SQL = duckdb_sql.with_flat("""
, ab AS (SELECT coalesce(revenue_micros, 0) AS a, coalesce(total_revenue_micros, 0) AS b FROM flat)
SELECT count(*) AS rows, count(*) FILTER (WHERE a <> b) AS mismatches,
       count(*) FILTER (WHERE a <> b) / count(*) AS mismatch_rate, max(abs(a - b)) AS max_gap,
       count(*) FILTER (WHERE (a > 0) <> (b > 0)) AS sign_disagree,
       quantile_cont(b / a, 0.5) FILTER (WHERE a > 0) AS ratio_median,
       quantile_cont(b / a, 0.9) FILTER (WHERE a > 0) AS ratio_p90
FROM ab
""")

CLASS_BALANCE_SQL = duckdb_sql.with_clean("""
SELECT 'session' AS grain, count(*) AS total, count(*) FILTER (WHERE revenue_micros > 0) AS positives,
       count(*) FILTER (WHERE revenue_micros > 0) / count(*) AS rate,
       CASE WHEN count(*) FILTER (WHERE revenue_micros > 0) > 0 THEN
         (count(*) - count(*) FILTER (WHERE revenue_micros > 0)) / count(*) FILTER (WHERE revenue_micros > 0) END
         AS imbalance
FROM clean
UNION ALL
SELECT 'visitor', count(DISTINCT fullVisitorId), count(DISTINCT fullVisitorId) FILTER (WHERE revenue_micros > 0),
       count(DISTINCT fullVisitorId) FILTER (WHERE revenue_micros > 0) / count(DISTINCT fullVisitorId),
       CASE WHEN count(DISTINCT fullVisitorId) FILTER (WHERE revenue_micros > 0) > 0 THEN
         (count(DISTINCT fullVisitorId) - count(DISTINCT fullVisitorId) FILTER (WHERE revenue_micros > 0))
         / count(DISTINCT fullVisitorId) FILTER (WHERE revenue_micros > 0) END
FROM clean
""")

REVENUE_CONCENTRATION_SQL = duckdb_sql.with_clean("""
, buyers AS (SELECT fullVisitorId, sum(revenue_micros) AS rev FROM clean GROUP BY 1 HAVING sum(revenue_micros) > 0),
ranked AS (SELECT rev, row_number() OVER (ORDER BY rev DESC, fullVisitorId) AS rn FROM buyers),
n AS (SELECT count(*) AS n, sum(rev) AS total FROM buyers),
p AS (SELECT pct, least(floor(n * pct / 100) + 1, n)::BIGINT AS k, total
      FROM (VALUES (1), (5), (10), (20)) v(pct), n)
SELECT pct, k AS top_buyers, (SELECT sum(rev) FROM ranked WHERE rn <= k) / total AS revenue_share FROM p
""")

REVENUE_SKEW_SQL = duckdb_sql.with_clean("""
, x AS (SELECT revenue_micros / 1e6 AS x FROM clean WHERE revenue_micros > 0)
SELECT 'raw' AS transform, count(*) AS n, CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN skewness(x) END AS skewness FROM x
UNION ALL
SELECT 'log1p', count(*), CASE WHEN count(*) >= 3 AND var_pop(ln(1 + x)) > 0 THEN skewness(ln(1 + x)) END FROM x
""")

REVENUE_HISTOGRAM_SQL = duckdb_sql.with_clean(f"""
, y AS (SELECT channel, log10(revenue_micros / 1e6) AS y FROM clean WHERE revenue_micros > 0),
b AS (SELECT min(y) AS lo, max(y) AS hi FROM y),
binned AS (SELECT channel, lo, hi, CASE WHEN hi = lo THEN 1
             ELSE least(floor((y - lo) / ((hi - lo) / {HIST_BINS})) + 1, {HIST_BINS}) END::INT AS bin FROM y, b)
SELECT channel, bin, lo + (bin - 1) * (hi - lo) / {HIST_BINS} AS bin_low,
       CASE WHEN bin = {HIST_BINS} THEN hi ELSE lo + bin * (hi - lo) / {HIST_BINS} END AS bin_high,
       count(*) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM binned GROUP BY channel, bin, lo, hi
""")

DAILY_SERIES_SQL = duckdb_sql.with_clean("""
SELECT session_date, count(*) AS visits, sum(revenue_micros) AS revenue_micros,
       CASE WHEN sum(revenue_micros) <> 0 THEN sum(revenue_micros) / 1e6 END AS revenue_dollars,
       CASE WHEN sum(revenue_micros) <> 0 THEN ln(1 + sum(revenue_micros) / 1e6) END AS log_revenue
FROM clean WHERE session_date IS NOT NULL GROUP BY session_date
""")

DIMENSION_BREAKDOWN_SQL = duckdb_sql.with_clean(f"""
, long AS (SELECT dimension, value, revenue_micros FROM (SELECT revenue_micros, {', '.join(BREAKDOWN_DIMENSIONS)} FROM clean)
           UNPIVOT INCLUDE NULLS (value FOR dimension IN ({', '.join(BREAKDOWN_DIMENSIONS)}))),
t AS (SELECT count(*) AS all_visits, sum(revenue_micros) AS all_revenue FROM clean),
g AS (SELECT dimension, value, count(*) AS visits, sum(revenue_micros) AS revenue_micros,
             count(*) FILTER (WHERE revenue_micros > 0) AS buys FROM long GROUP BY ALL)
SELECT dimension, value, visits, visits / all_visits AS visit_share, revenue_micros,
       revenue_micros / visits AS revenue_mean,
       CASE WHEN all_revenue <> 0 THEN revenue_micros / all_revenue END AS revenue_share,
       buys / visits AS conversion_rate,
       row_number() OVER (PARTITION BY dimension ORDER BY visits DESC, value NULLS FIRST)::INT AS rank_visits
FROM g, t
""")

TOP_SESSIONS_BY_REVENUE_SQL = duckdb_sql.with_clean(f"""
SELECT row_number() OVER (ORDER BY revenue_micros DESC, fullVisitorId, visitId, start_time)::INT AS rank,
       fullVisitorId, visitId, start_time, channel, country, revenue_micros
FROM clean WHERE revenue_micros > 0
ORDER BY rank LIMIT {TOP_K}
""")

USER_ACTIVITY_BINS_SQL = duckdb_sql.with_clean("""
, v AS (SELECT fullVisitorId, count(*) AS visits, sum(hits) AS hits, sum(bounces) AS bounces,
               sum(pageviews) AS pageviews, sum(new_visits) AS new_visits FROM clean GROUP BY 1),
b AS (SELECT CASE WHEN visits >= 5 THEN '5+' ELSE visits::VARCHAR END AS visits,
             CASE WHEN hits <= 5 THEN '1-5' WHEN hits <= 10 THEN '6-10' WHEN hits <= 30 THEN '11-30'
                  WHEN hits <= 50 THEN '31-50' WHEN hits <= 100 THEN '51-100' ELSE '100+' END AS hits,
             CASE WHEN bounces >= 5 THEN '5+' ELSE bounces::VARCHAR END AS bounces,
             CASE WHEN pageviews >= 50 THEN '50+' ELSE pageviews::VARCHAR END AS pageviews,
             CASE WHEN new_visits >= 2 THEN '2+' ELSE new_visits::VARCHAR END AS new_visits FROM v),
long AS (SELECT measure, band FROM b UNPIVOT (band FOR measure IN (visits, hits, bounces, pageviews, new_visits)))
SELECT measure, band, count(*) AS visitors, count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share
FROM long GROUP BY measure, band
""")

_PAIRS = [(a, b) for a in sorted(CORRELATION_FEATURES) for b in sorted(CORRELATION_FEATURES) if a < b]

CORRELATION_MATRIX_SQL = duckdb_sql.with_clean("""
, f AS (SELECT fullVisitorId, count(*)::DOUBLE AS sessions, sum(hits)::DOUBLE AS hits_sum,
               sum(pageviews)::DOUBLE AS pageviews_sum, sum(time_on_site)::DOUBLE AS time_on_site_sum,
               avg(bounces) AS bounces_mean, avg(session_quality) AS quality_mean,
               sum(revenue_micros)::DOUBLE AS revenue_sum, sum(transactions)::DOUBLE AS transactions_sum,
               CASE WHEN sum(revenue_micros) > 0 THEN 1.0 ELSE 0.0 END AS purchased
        FROM clean GROUP BY 1)
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END AS correlation, "
    f"count(*) AS n_pairs FROM f WHERE {a} IS NOT NULL AND {b} IS NOT NULL" for a, b in _PAIRS))
