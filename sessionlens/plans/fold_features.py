"""All features of a visitor in a fold's window, from one pass over the sessions.

Each group of features is a list of aggregates and the columns made from them, so any choice of groups shares one
assignment of sessions to folds and one aggregation.  Aggregates are combined inside each task before rows are shuffled;
a visitor with a third of all sessions is no heavier than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import encoding as EN
from sessionlens.operators.folds import FoldSpec, assign_windows
from sessionlens.plans import duckdb_sql
from sessionlens.plans.common import clean
from sessionlens.plans.modeling import (DIVERSITY_ATTRIBUTES, FOLDS_SQL, LAST_TOUCH_ATTRIBUTES, SPEC, STAT_COLUMNS, VELOCITY_COLUMNS, folds_of,
                                        latest_session_order, stat_exprs, velocity_exprs, visit_counts)

KEYS = ["fold", "fullVisitorId"]

# name: (aggregates it needs are in behaviour_exprs, SQL over them)
BEHAVIOUR_COLUMNS = {
    "visits": "_visits", "max_visit_number": "_number", "time_sum": "CAST(_time AS BIGINT)", "time_mean": "_time / _visits",
    "bounce_rate": "_bounces / _visits", "mobile_share": "_mobile", "quality_mean": "_quality_mean", "quality_max": "_quality_max",
    "transactions": "CAST(_transactions AS BIGINT)", "pct_weekend": "_weekend / _visits", "pct_evening": "_evening / _visits",
    "days_since_purchase": "coalesce(datediff(feature_end, _purchase), datediff(feature_end, feature_start) + 1)",
    "hits_x_visits": "ln(1 + _hits * _number)", "time_x_visits": "ln(1 + _time)", "pageviews_per_visit": "_pageviews / _visits",
    "revenue_per_hit": "_revenue / (_hits + 1)", "returning": "_number > 1",
}
MEAN_ENCODED = ("country", "region", "city", "metro", "sub_continent", "source", "campaign", "browser", "operating_system", "channel", "medium",
                "device_category")
MAX_ENCODED = ("city", "country", "campaign", "channel", "medium", "source")
LAST_ENCODED = ("channel", "medium", "source", "device_category", "browser", "operating_system")
ENCODED_COLUMNS = [f"{c}_mean" for c in MEAN_ENCODED] + [f"{c}_max" for c in MAX_ENCODED] + [f"{c}_last" for c in LAST_ENCODED]
OTHER = "Other"


def behaviour_exprs() -> list[Column]:
    """Aggregates behind :data:`BEHAVIOUR_COLUMNS`: engagement, quality, timing and purchase recency."""
    return [
        F.count(F.lit(1)).alias("_visits"), F.max("visitNumber").alias("_number"), F.sum("time_on_site").alias("_time"), F.sum("bounces").alias("_bounces"),
        F.avg(F.col("is_mobile").cast("double")).alias("_mobile"), F.avg("session_quality").alias("_quality_mean"),
        F.max("session_quality").alias("_quality_max"), F.sum("transactions").alias("_transactions"),
        F.count_if(F.dayofweek("session_date").isin(1, 7)).alias("_weekend"), F.count_if(F.hour("start_time") >= 20).alias("_evening"),
        F.max(F.when(F.col("revenue_micros") > 0, F.col("session_date"))).alias("_purchase"), F.sum("hits").alias("_hits"),
        F.sum("pageviews").alias("_pageviews"), F.sum("revenue_micros").alias("_revenue")]


def with_state(sessions: DataFrame, state: DataFrame) -> DataFrame:
    """Sessions with the saved encoding ``_e_<column>`` of each category and the grouped value ``_g_<column>``.

    Values that training did not keep or never saw become ``Other`` and have the mean revenue of training sessions.  The
    kept values, some fifty for each grouped column, go to every task as one row of maps.
    """
    maps = (state.filter("kept AND value IS NOT NULL").groupBy("column_name").agg(F.map_from_entries(F.collect_list(F.struct("value", "encoding"))).alias("m"))
            .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "m"))).alias("_encodings")))
    rest = state.agg(F.max("global_mean").alias("_global"), F.collect_set(F.when(F.col("kept") & F.col("value").isNull(), F.col("column_name"))).alias("_nulls"))
    rows = sessions.crossJoin(F.broadcast(maps.crossJoin(rest)))
    known = lambda c: F.try_element_at(F.try_element_at("_encodings", F.lit(c)), F.col(c).cast("string"))
    encoded = {f"_e_{c}": F.coalesce(known(c), F.col("_global")) for c in MEAN_ENCODED}
    grouped = {}
    for _, c in DIVERSITY_ATTRIBUTES:
        missing = F.when(~F.array_contains("_nulls", c), OTHER)
        grouped[f"_g_{c}"] = F.col(c) if c in EN.ENCODED_ONLY else F.when(F.col(c).isNull(), missing).when(known(c).isNull(), OTHER).otherwise(F.col(c))
    return rows.withColumns(encoded | grouped).drop("_encodings", "_global", "_nulls")


def state_exprs() -> list[Column]:
    """Aggregates behind the encodings and the diversity of grouped values."""
    latest = F.expr(f"min_by(struct({', '.join(f'_e_{c} AS {c}' for c in LAST_ENCODED)}), {latest_session_order()})")
    return [*(F.avg(f"_e_{c}").alias(f"{c}_mean") for c in MEAN_ENCODED), *(F.max(f"_e_{c}").alias(f"{c}_max") for c in MAX_ENCODED), latest.alias("_latest"),
            *(F.collect_set(f"_g_{c}").alias(f"_{n}") for n, c in DIVERSITY_ATTRIBUTES), F.max("session_date").alias("_last_date")]


def state_columns(threshold: float | None) -> dict[str, Column]:
    last = {f"{c}_last": F.col(f"_latest.{c}") for c in LAST_ENCODED}
    counts = {n: F.size(f"_{n}").cast("bigint") for n, _ in DIVERSITY_ATTRIBUTES}
    silent = F.date_diff("feature_end", "_last_date") > F.lit(threshold).cast("double")
    return ({c: F.col(c) for c in ENCODED_COLUMNS[: len(MEAN_ENCODED) + len(MAX_ENCODED)]} | last | counts
            | {"diversity_score": sum(counts.values()), "hibernating": F.coalesce(silent, F.lit(False))})


def _per_visitor(rows: DataFrame, *aggregates: Column) -> DataFrame:
    return rows.groupBy(*KEYS, "feature_start", "feature_end").agg(*aggregates)


def fold_behaviour_features_of(sessions: DataFrame, folds: DataFrame, spec: FoldSpec = SPEC) -> DataFrame:
    wide = _per_visitor(assign_windows(sessions, folds, "feature", spec), *behaviour_exprs())
    return wide.selectExpr(*KEYS, *(f"{sql} AS {name}" for name, sql in BEHAVIOUR_COLUMNS.items()))


def fold_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement, quality, timing, purchase recency and interactions of each visitor in each fold's feature window."""
    sessions = clean(spark, data_dir)
    return fold_behaviour_features_of(sessions, folds_of(sessions))


def fold_state_features_of(sessions: DataFrame, folds: DataFrame, state: DataFrame, threshold: float | None, spec: FoldSpec = SPEC) -> DataFrame:
    wide = _per_visitor(assign_windows(with_state(sessions, state), folds, "feature", spec), *state_exprs())
    return wide.select(*KEYS, *(column.alias(name) for name, column in state_columns(threshold).items()))


def window_features(sessions: DataFrame, folds: DataFrame, state: DataFrame, threshold: float | None, spec: FoldSpec = SPEC) -> DataFrame:
    """Statistics, velocity, behaviour, encodings and diversity of every visitor and fold, from one aggregation.

    ``n_<attribute>`` count all values of an attribute, ``grouped_diversity`` those left after rare ones became ``Other``.
    """
    rows = assign_windows(with_state(sessions, state), folds, "feature", spec)
    every = [F.collect_set(c).alias(f"_all_{n}") for n, c in DIVERSITY_ATTRIBUTES]
    wide = _per_visitor(rows, *stat_exprs(), *velocity_exprs("feature_end"), *behaviour_exprs(), *state_exprs(), *every)
    saved = state_columns(threshold)
    saved["grouped_diversity"] = saved.pop("diversity_score")
    counts = {n: F.size(f"_all_{n}").cast("bigint") for n, _ in DIVERSITY_ATTRIBUTES}
    saved |= counts | {"diversity_score": sum(counts.values())}
    return wide.select(*KEYS, *map(F.expr, STAT_COLUMNS), *map(F.expr, VELOCITY_COLUMNS), *(F.expr(f"{sql} AS {name}") for name, sql in BEHAVIOUR_COLUMNS.items()),
                       *(column.alias(name) for name, column in saved.items())).join(visit_counts(rows), KEYS)


# The same results stated in DuckDB SQL, used by the tests.
FOLD_BEHAVIOUR_FEATURES_SQL = duckdb_sql.with_clean(FOLDS_SQL + """
SELECT fold, fullVisitorId, count(*) AS visits, max(visitNumber) AS max_visit_number, sum(time_on_site) AS time_sum, avg(time_on_site) AS time_mean,
       avg(bounces) AS bounce_rate, avg(is_mobile::INT) AS mobile_share, avg(session_quality) AS quality_mean, max(session_quality) AS quality_max,
       sum(transactions) AS transactions, avg((dayofweek(session_date) IN (0, 6))::INT) AS pct_weekend, avg((hour(start_time) >= 20)::INT) AS pct_evening,
       coalesce((min(feature_end) - max(session_date) FILTER (WHERE revenue_micros > 0))::INT, 169) AS days_since_purchase,
       ln(1 + sum(hits) * max(visitNumber)) AS hits_x_visits, ln(1 + avg(time_on_site) * count(*)) AS time_x_visits,
       sum(pageviews) / count(*) AS pageviews_per_visit, sum(revenue_micros) / (sum(hits) + 1) AS revenue_per_hit, max(visitNumber) > 1 AS "returning"
FROM fs GROUP BY fold, fullVisitorId
""")


def fold_state_features_sql(state_sql: str) -> str:
    """:func:`fold_state_features_of` over the state that ``state_sql`` returns."""
    encoding = lambda c: f"coalesce((SELECT any_value(encoding) FROM st WHERE kept AND column_name = '{c}' AND value = fs.{c}), mean) AS e_{c}"
    kept = lambda c: f"EXISTS (SELECT 1 FROM st WHERE kept AND column_name = '{c}' AND value IS NOT DISTINCT FROM fs.{c})"
    grouped = lambda c: f"{c} AS g_{c}" if c in EN.ENCODED_ONLY else f"CASE WHEN {kept(c)} THEN {c} ELSE '{OTHER}' END AS g_{c}"
    counts = [f"count(DISTINCT g_{c})" for _, c in DIVERSITY_ATTRIBUTES]
    order = ", ".join(["start_time DESC", "visitId DESC", "session_date DESC", *(f"{c} ASC NULLS FIRST" for c in LAST_TOUCH_ATTRIBUTES)])
    columns = [*(f"avg(e_{c}) AS {c}_mean" for c in MEAN_ENCODED), *(f"max(e_{c}) AS {c}_max" for c in MAX_ENCODED),
               *(f"max(e_{c}) FILTER (WHERE latest = 1) AS {c}_last" for c in LAST_ENCODED),
               *(f"{count} AS {n}" for count, (n, _) in zip(counts, DIVERSITY_ATTRIBUTES)), f"{' + '.join(counts)} AS diversity_score"]
    return duckdb_sql.with_clean(FOLDS_SQL + f"""
, st AS MATERIALIZED ({state_sql}),
train AS (SELECT * FROM clean c WHERE EXISTS (SELECT 1 FROM folds f WHERE split_type = 'TRAIN' AND c.session_date >= f.feature_start AND c.session_date < f.feature_end)),
gaps AS (SELECT (max(session_date) - min(session_date))::INT / (count(DISTINCT visitId) - 1) AS gap FROM train GROUP BY fullVisitorId HAVING count(DISTINCT visitId) > 1),
silence AS (SELECT avg(gap) + 2 * stddev_samp(gap) AS threshold FROM gaps),
e AS (SELECT fs.*, row_number() OVER (PARTITION BY fold, fullVisitorId ORDER BY {order}) AS latest,
             {', '.join(map(encoding, MEAN_ENCODED))}, {', '.join(grouped(c) for _, c in DIVERSITY_ATTRIBUTES)}
      FROM fs, (SELECT avg(revenue_micros) AS mean FROM train))
SELECT fold, fullVisitorId, {', '.join(columns)}, (min(feature_end) - max(session_date))::INT > (SELECT threshold FROM silence) AS hibernating
FROM e GROUP BY fold, fullVisitorId
""")
