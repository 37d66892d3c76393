"""Fitted categorical state: which values to keep (Gini elbow) and each value's revenue encoding.

Fitting works on the (column, value) count table, a few rows per category
value, never on session rows held in one place; applying the state is a
broadcast join of that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPED_COLUMNS = ("country", "region", "city", "metro", "sub_continent", "source", "campaign", "browser",
                   "operating_system")
ENCODED_ONLY = ("channel", "medium", "device_category")
MAX_ELBOW = 50
ELBOW_TOLERANCE = 0.01


def value_stats(sessions: DataFrame, columns=GROUPED_COLUMNS + ENCODED_ONLY) -> DataFrame:
    """Sessions and revenue per (column, value), nulls included as a value."""
    long = sessions.select("revenue_micros", *[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot(["revenue_micros"], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("revenue_micros").alias("revenue"))


def gini_elbow(stats: DataFrame) -> DataFrame:
    """Per column: how many of the most frequent non-null values to keep (smallest n >= 2 where the Gini curve flattens)."""
    non_null = stats.filter("value IS NOT NULL")
    by_col = Window.partitionBy("column_name")
    ranked = non_null.withColumn("p", F.col("n_sessions") / F.sum("n_sessions").over(by_col)) \
        .withColumn("n", F.row_number().over(by_col.orderBy(F.desc("n_sessions"), F.asc("value")))) \
        .filter(F.col("n") <= MAX_ELBOW)
    running = Window.partitionBy("column_name").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    curve = ranked.withColumn("cp", F.sum("p").over(running)).withColumn("cp2", F.sum(F.col("p") ** 2).over(running)) \
        .withColumn("g", 1 - F.col("cp2") - (1 - F.col("cp")) ** 2)
    curve = curve.withColumn("diff", F.abs(F.col("g") - F.lag("g").over(Window.partitionBy("column_name").orderBy("n"))))
    curve = curve.withColumn("g_range", F.max("g").over(by_col) - F.min("g").over(by_col)) \
        .withColumn("n_max", F.max("n").over(by_col))
    suffix = Window.partitionBy("column_name").orderBy("n").rowsBetween(0, Window.unboundedFollowing)
    curve = curve.withColumn("tail_max", F.max("diff").over(suffix))
    return curve.groupBy("column_name").agg(
        F.coalesce(F.min(F.when((F.col("n") >= 2) & (F.col("tail_max") < ELBOW_TOLERANCE * F.col("g_range")),
                                F.col("n"))), F.max("n_max")).alias("keep_n"))


def fit_state(training_sessions: DataFrame) -> DataFrame:
    """One row per (column, value) seen in training: n_sessions, kept, encoding (mean revenue; null value: global mean)."""
    stats = value_stats(training_sessions)
    elbows = gini_elbow(stats)
    overall = training_sessions.agg(F.avg("revenue_micros").alias("global_mean"))
    by_col = Window.partitionBy("column_name").orderBy(F.desc("n_sessions"), F.asc_nulls_last("value"))
    ranked = stats.join(F.broadcast(elbows), "column_name", "left").withColumn("rank_all", F.row_number().over(by_col))
    return ranked.crossJoin(F.broadcast(overall)).selectExpr(
        "column_name", "value", "CAST(n_sessions AS BIGINT) AS n_sessions",
        f"column_name IN ({', '.join(repr(c) for c in ENCODED_ONLY)}) OR rank_all <= coalesce(keep_n, 1) AS kept",
        "CASE WHEN value IS NULL THEN global_mean ELSE revenue / n_sessions END AS encoding", "global_mean")


def encode(rows: DataFrame, state: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Replace each categorical column by its encoding: kept values their mean revenue, the rest the global mean."""
    global_mean = state.select("global_mean").limit(1)
    long = rows.select(*keys, *[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot(keys, columns, "column_name", "value")
    lookup = F.broadcast(state.filter("kept").selectExpr("column_name AS s_col", "value AS s_val", "kept", "encoding"))
    cond = (F.col("column_name") == F.col("s_col")) & F.col("value").eqNullSafe(F.col("s_val"))
    joined = long.join(lookup, cond, "left").select(*keys, "column_name", "kept", "encoding")
    enc = joined.crossJoin(F.broadcast(global_mean)).withColumn(
        "enc", F.when(F.col("kept"), F.col("encoding")).otherwise(F.col("global_mean")))
    # Unseen values (no state row) and grouped-away values both take the global mean.
    return enc.groupBy(*keys).pivot("column_name", columns).agg(F.first("enc")) \
        .select(*keys, *[F.col(c).alias(f"enc_{c}") for c in columns])
