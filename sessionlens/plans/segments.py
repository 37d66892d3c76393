"""Customer profile, scores, k-means segments and their business names.

Flow: sessions -> one row per visitor (single groupBy) -> 1-5 scores within
buyers and within non-buyers -> k-means on distinct score vectors weighted
by their visitor counts (at most 5^8 points whatever the data size) ->
cluster medians -> ordered naming rules -> playbook.
"""

from __future__ import annotations

import json
from datetime import date, timedelta

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions.stats import exact_percentiles
from sessionlens.operators import clustering, scoring
from sessionlens.plans import duckdb_sql
from sessionlens.plans.common import SESSION_INPUTS, clean
from sessionlens.session import materialize, new_output_path
from sessionlens.sources.saved import saved_once
from sessionlens.sources.sinks import export_csv
from sessionlens.sources.tables import read_table
from sessionlens.plans.modeling import VELOCITY_COLUMNS, diversity_of, velocity_exprs

# Raised whenever profiles, scores or clustering change, so an older segmentation is not read.
SEGMENT_VERSION = 1
PROFILE_COLUMNS = ["fullVisitorId", "R", "F", "M", "L", "D", "E", "bounce_rate", "quality_mean", "quality_max",
                   "funnel_depth", "pct_weekend", "pct_evening", "vel_sessions", "vel_pageviews", "vel_hits",
                   "hibernating", "is_buyer"]


def profile_of(sessions: DataFrame) -> DataFrame:
    """Whole-history behaviour profile per visitor (rows with a null session date ignored)."""
    return profile_and_threshold(sessions)[0]


def profile_and_threshold(sessions: DataFrame, end_date: date | None = None, threshold: float | None = None) -> tuple[DataFrame, float | None]:
    """The profile and the days of silence after which its visitors count as hibernating.

    Recency counts back from ``end_date``, by default the day after the last session.  A saved hibernation ``threshold``
    takes the place of the one that these visitors give.
    """
    dated = sessions.filter("session_date IS NOT NULL")
    end = dated.agg(F.coalesce(F.lit(end_date).cast("date"), F.date_add(F.max("session_date"), 1)).alias("end_date"))
    rows = dated.crossJoin(F.broadcast(end))
    per_visitor = rows.groupBy("fullVisitorId", "end_date").agg(
        F.max("session_date").alias("last_date"), F.min("session_date").alias("first_date"),
        F.count_distinct("visitId").alias("F"), F.sum("revenue_micros").alias("M"),
        F.sum("pageviews").alias("pv"), F.sum("hits").alias("h"), F.sum("time_on_site").alias("tos"),
        F.avg("bounces").alias("bounce_rate"), F.avg("session_quality").alias("quality_mean"),
        F.max("session_quality").alias("quality_max"), F.avg("hits").alias("funnel_depth"),
        F.avg(F.dayofweek("session_date").isin(1, 7).cast("double")).alias("pct_weekend"),
        F.avg((F.hour("start_time") >= 20).cast("double")).alias("pct_evening"),
        *velocity_exprs("end_date"))
    base = per_visitor.selectExpr(
        "fullVisitorId", "datediff(end_date, last_date) AS R", "CAST(F AS BIGINT) AS F", "CAST(M AS BIGINT) AS M",
        "datediff(last_date, first_date) AS L", "ln(1 + pv) + ln(1 + h) + ln(1 + tos) AS E", "bounce_rate",
        "quality_mean", "CAST(quality_max AS BIGINT) AS quality_max", "funnel_depth", "pct_weekend",
        "pct_evening", *VELOCITY_COLUMNS,
        "CASE WHEN F > 1 THEN datediff(last_date, first_date) / (F - 1) END AS mean_gap")
    if threshold is None:
        base = materialize(base)
        threshold = silence_threshold(base)
    diversity = diversity_of(sessions).select("fullVisitorId", F.col("diversity_score").alias("D"))
    return base.join(diversity, "fullVisitorId", "left").select(
        *[c for c in PROFILE_COLUMNS if c not in ("hibernating", "is_buyer")],
        (F.col("R") > F.lit(threshold).cast("double")).alias("hibernating"), (F.col("M") > 0).alias("is_buyer")), threshold


def silence_threshold(visitors: DataFrame) -> float | None:
    """Days of silence after which a visitor hibernates: mean and two deviations of the gaps between visits.

    With fewer than two gaps it is the 90th percentile of ``R``.  ``R`` has few values, so its percentile needs little memory.
    """
    return visitors.agg(F.when(F.count("mean_gap") >= 2, F.avg("mean_gap") + 2 * F.stddev_samp("mean_gap"))
                        .otherwise(F.percentile("R", 0.9))).first()[0]


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, money, lifetime, diversity, engagement, quality, velocity and hibernation per visitor."""
    return profile_of(clean(spark, data_dir))


def purchase_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: purchase sessions, first/last purchase, revenue, gap between the two latest purchase dates."""
    return purchases_of(clean(spark, data_dir))


def purchases_of(sessions: DataFrame) -> DataFrame:
    buys = sessions.filter("revenue_micros > 0 AND session_date IS NOT NULL")
    per_buyer = buys.groupBy("fullVisitorId").agg(
        F.count_distinct("visitId").alias("purchase_sessions"), F.min("session_date").alias("first_purchase"),
        F.max("session_date").alias("last_purchase"), F.sum("revenue_micros").alias("purchase_revenue"),
        F.max_by("session_date", "session_date").alias("d1"))
    # Latest purchase date strictly before the last one: one more aggregate over distinct dates, no sort of sets.
    dates = buys.select("fullVisitorId", "session_date").distinct().join(
        per_buyer.select("fullVisitorId", "last_purchase"), "fullVisitorId").filter("session_date < last_purchase") \
        .groupBy("fullVisitorId").agg(F.max("session_date").alias("prev_date"))
    return per_buyer.join(dates, "fullVisitorId", "left").selectExpr(
        "fullVisitorId", "CAST(purchase_sessions AS BIGINT) AS purchase_sessions", "first_purchase", "last_purchase",
        "CAST(purchase_revenue AS BIGINT) AS purchase_revenue",
        "coalesce(datediff(last_purchase, prev_date), 0) AS last_gap_days", "purchase_sessions > 1 AS is_repeat")


def buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers against non-buyers: count, share, revenue and mean recency, frequency and engagement."""
    profile = materialize(customer_profile(spark, data_dir))
    profile = profile.withColumn("group", scoring.group_of_visitor())
    medians = exact_percentiles(profile, ["group"], "M", [0.5]).selectExpr("`group`", "percentiles[0] AS revenue_median")
    grouped = profile.groupBy("group").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("M").alias("revenue_sum"), F.avg("M").alias("revenue_mean"),
        F.avg("R").alias("mean_R"), F.avg("F").alias("mean_F"), F.avg("E").alias("mean_E")).join(F.broadcast(medians), "group")
    total = profile.agg(F.count(F.lit(1)).alias("all_visitors"))
    return grouped.crossJoin(F.broadcast(total)).selectExpr(
        "`group`", "CAST(visitors AS BIGINT) AS visitors", "visitors / all_visitors AS share",
        "CAST(revenue_sum AS BIGINT) AS revenue_sum", "revenue_mean", "revenue_median", "mean_R", "mean_F", "mean_E")


def scores_of(sessions: DataFrame) -> DataFrame:
    """Profile (materialised once) and its scores (materialised once)."""
    profile = materialize(profile_of(sessions))
    return materialize(scoring.visitor_scores(profile))


def visitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-5 scores on recency, frequency, money, lifetime, engagement, bounce, quality, depth and hibernation."""
    return scoring.visitor_scores(materialize(profile_of(clean(spark, data_dir))))


SCORE_COLUMNS = ["score_R", "score_F", "score_M", "score_L", "score_E", "score_B", "score_Q", "score_N", "score_H"]


def score_screen_of(scores: DataFrame) -> DataFrame:
    """Distribution, distinct count, top share and spread of each score per group; flags the useful ones.

    One aggregation over the long (visitor, score) table: value counts are
    conditional counts, since scores only take the values 1 to 5.
    """
    long = scores.selectExpr("CASE WHEN is_buyer THEN 'buyer' ELSE 'non_buyer' END AS `group`", *SCORE_COLUMNS) \
        .unpivot(["group"], SCORE_COLUMNS, "score", "v")
    agg = long.groupBy("group", "score").agg(
        F.count(F.lit(1)).alias("size"), F.count("v").alias("non_null"), F.stddev_pop("v").alias("std"),
        *[F.count_if(F.col("v") == i).alias(f"c{i}") for i in range(1, 6)])
    shares = [f"c{i} / size AS share_{i}" for i in range(1, 6)]
    return agg.filter("non_null > 0").selectExpr(
        "`group`", "score", *shares,
        "CAST(" + " + ".join(f"CASE WHEN c{i} > 0 THEN 1 ELSE 0 END" for i in range(1, 6)) + " AS INT) AS n_distinct",
        "greatest(" + ", ".join(f"c{i}" for i in range(1, 6)) + ") / size AS top_share", "std") \
        .selectExpr("*", "n_distinct > 1 AND top_share < 0.95 AS keep")


def score_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each score per group: share of each value, distinct values, top share, spread and keep flag."""
    return score_screen_of(visitor_scores(spark, data_dir))


def members_of(scores: DataFrame, group: str) -> DataFrame:
    return scores.filter(F.col("is_buyer") if group == "buyer" else ~F.col("is_buyer"))


def fit_segments(scores: DataFrame) -> dict[str, list[list[float]]]:
    """Centroids of buyers (3) and non-buyers (5) on their unscaled scores; fewer where there are fewer distinct vectors."""
    return {group: clustering.fit_centroids(materialize(clustering.weighted_vectors(members_of(scores, group), features)), features, k)
            for group, (features, k) in clustering.GROUP_SETUP.items()}


def label_segments(scores: DataFrame, centroids: dict[str, list[list[float]]]) -> DataFrame:
    """``(fullVisitorId, group, cluster)``: the nearest centroid of the visitor's group; null where the group has none."""
    cluster = F.lit(None).cast("int")
    for group, (features, _) in clustering.GROUP_SETUP.items():
        if centroids.get(group):
            cluster = F.when(scoring.group_of_visitor() == group, clustering.nearest_cluster(features, centroids[group])).otherwise(cluster)
    return scores.select("fullVisitorId", scoring.group_of_visitor().alias("group"), cluster.alias("cluster"))


def kmeans_of(scores: DataFrame) -> DataFrame:
    """Cluster buyers and non-buyers on their scores; returns visitor, group, cluster."""
    return label_segments(scores, fit_segments(scores))


def save_segmentation(sessions: DataFrame, folder: str) -> None:
    """Profile, score and cluster the visitors of ``sessions``; save what labelling needs and their own labels.

    ``state`` has the hibernation threshold and centroids, ``limits`` the scoring limits, ``visitors`` each visitor's
    scores and cluster.
    """
    profile, threshold = profile_and_threshold(sessions)
    profile = materialize(profile)
    limits = materialize(scoring.score_limits(profile))
    scores = materialize(scoring.with_codes(scoring.apply_scores(profile, limits)))
    centroids = fit_segments(scores)
    state = json.dumps({"threshold": threshold, "centroids": centroids})
    sessions.sparkSession.createDataFrame([(state,)], "value string").coalesce(1).write.text(f"{folder}/state")
    limits.write.parquet(f"{folder}/limits")
    scores.join(label_segments(scores, centroids), "fullVisitorId").write.parquet(f"{folder}/visitors")


def label_visitors(sessions: DataFrame, folder: str, end_date: date | None = None) -> DataFrame:
    """Scores, group and cluster of the visitors of ``sessions`` by the segmentation saved in ``folder``.

    Nothing is ranked or clustered again, so a visitor's label depends on that visitor's sessions and the saved state alone.
    A folder without state is an error.
    """
    spark = sessions.sparkSession
    try:
        state = json.loads(spark.read.text(f"{folder}/state").first()[0])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no saved segmentation under {folder}") from error
    profile, _ = profile_and_threshold(sessions, end_date, state["threshold"])
    scores = scoring.with_codes(scoring.apply_scores(profile, spark.read.parquet(f"{folder}/limits")))
    return scores.join(label_segments(scores, state["centroids"]), "fullVisitorId")


def saved_segmentation(spark: SparkSession, data_dir: str) -> str:
    """Folder with the segmentation of all web visitors; made once for each state of the export."""
    return saved_once(spark, data_dir, SESSION_INPUTS, f"segmentation-v{SEGMENT_VERSION}", lambda folder: save_segmentation(clean(spark, data_dir), folder))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters per visitor (buyers 3, non-buyers 5), with centroids saved for later visitors."""
    return spark.read.parquet(f"{saved_segmentation(spark, data_dir)}/visitors").select("fullVisitorId", "group", "cluster")


NEW_DAYS = 168


def new_visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who came in the last 168 days, put into the segments of the members known before them.

    The earlier sessions alone make the segments; both kinds of members are returned, marked by ``is_new``.
    """
    sessions = clean(spark, data_dir, "member_sessions").filter("session_date IS NOT NULL")
    last = sessions.agg(F.max("session_date")).first()[0]
    if last is None:
        raise ValueError("no session has a date")
    end = last + timedelta(days=1)
    history = sessions.filter(F.col("session_date") < F.lit(end - timedelta(days=NEW_DAYS)))
    folder = saved_once(spark, data_dir, ("member_sessions", "source_families"), f"member-segments-v{SEGMENT_VERSION}",
                        lambda path: save_segmentation(history, path))
    known = spark.read.parquet(f"{folder}/visitors")
    new = label_visitors(sessions.join(history.select("fullVisitorId").distinct(), "fullVisitorId", "left_anti"), folder, end)
    digits = {group: F.when(F.col("cluster").isNotNull(), F.concat_ws("", *(F.col(f).cast("string") for f in features)))
              for group, (features, _) in clustering.GROUP_SETUP.items()}
    vector = F.when(F.col("group") == "buyer", digits["buyer"]).otherwise(digits["non_buyer"])
    both = known.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    return both.select("fullVisitorId", "is_new", "group", vector.alias("vector"), "cluster")


def composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rest of the scorecard: purchase frequency and gap, peak quality, timing, velocity, and the totals for ranking."""
    profile = materialize(profile_of(clean(spark, data_dir)))
    purchases = purchase_behavior(spark, data_dir).select("fullVisitorId", "purchase_sessions", "last_gap_days")
    return scoring.composite_scores(materialize(profile.join(purchases, "fullVisitorId", "left")), scoring.visitor_scores(profile))


MEDIAN_SCORES = [("median_R", "score_R"), ("median_F", "score_F"), ("median_M", "score_M"), ("median_L", "score_L"),
                 ("median_E", "score_E"), ("median_B", "score_B"), ("median_Q", "score_Q"), ("median_N", "score_N"),
                 ("median_H", "score_H")]


def cluster_profile_of(labels: DataFrame, scores: DataFrame, profile: DataFrame) -> DataFrame:
    """Per (group, cluster): size, customer and revenue share, and the median of every score."""
    joined = labels.join(scores, "fullVisitorId").join(profile.select("fullVisitorId", "M"), "fullVisitorId")
    per_cluster = joined.groupBy("group", "cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("M").alias("rev"),
        *[F.percentile(F.col(s).cast("double"), 0.5).alias(m) for m, s in MEDIAN_SCORES])
    per_group = joined.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"), F.sum("M").alias("group_rev"))
    return per_cluster.join(F.broadcast(per_group), "group").selectExpr(
        "`group`", "cluster", "CAST(size AS BIGINT) AS size", "size / group_size AS customer_share",
        "CASE WHEN `group` = 'buyer' AND group_rev > 0 THEN rev / group_rev END AS revenue_share",
        "coalesce(CASE WHEN `group` = 'buyer' AND group_rev > 0 THEN rev / group_rev END > size / group_size, false)"
        " AS over", *[m for m, _ in MEDIAN_SCORES])


def _segment_inputs(spark: SparkSession, data_dir: str):
    sessions = clean(spark, data_dir)
    profile = materialize(profile_of(sessions))
    scores = materialize(scoring.visitor_scores(profile))
    labels = materialize(kmeans_of(scores))
    return profile, scores, labels


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, customer share, revenue share and score medians per cluster."""
    profile, scores, labels = _segment_inputs(spark, data_dir)
    return cluster_profile_of(labels, scores, profile)


def cluster_separation_of(clusters: DataFrame) -> DataFrame:
    """Per (group, score): spread of the cluster medians."""
    long = clusters.unpivot(["group", "cluster"], [m for m, _ in MEDIAN_SCORES], "score", "med") \
        .filter("med IS NOT NULL")
    return long.groupBy("group", "score").agg(
        F.min("med").alias("min_median"), F.max("med").alias("max_median"),
        F.count_distinct("med").cast("int").alias("n_distinct_medians")).selectExpr(
        "`group`", "score", "min_median", "max_median", "max_median - min_median AS range", "n_distinct_medians")


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart cluster medians lie for each score."""
    profile, scores, labels = _segment_inputs(spark, data_dir)
    return cluster_separation_of(cluster_profile_of(labels, scores, profile))


# What a cluster's median scores say about it; earning more than its share of customers counts as half a step of value.
TRAITS = {
    "fresh": "median_R", "habit": "(median_F + median_L) / 2", "interest": "(median_E + median_N) / 2", "quality": "median_Q",
    "ease": "median_B", "value": "median_M + CASE WHEN over THEN 0.5 ELSE 0 END",
}
LEVELS = {"high": ">= 3.5", "low": "<= 2.5"}

# Each name's traits follow from what its playbook entry sets out to do; the first name that fits is taken.
BUYER_NAMES = [
    ("At-Risk High-Value", {"fresh": "low", "value": "high"}),
    ("At-Risk Low-Activity", {"fresh": "low", "interest": "low"}),
    ("High-Value with Friction", {"value": "high", "ease": "low"}),
    ("High-Value Engaged", {"value": "high", "habit": "high"}),
    ("Recent Quality", {"value": "high", "habit": "low", "quality": "high"}),
    ("Loyal", {"habit": "high"}),
    ("Engaged Low-Spend", {"value": "low", "interest": "high"}),
    ("New Low-Value", {"fresh": "high", "value": "low"}),
    ("Recent Occasional", {"fresh": "high", "habit": "low"}),
    ("Regular", {}),
]
NON_BUYER_NAMES = [
    ("Browsers with Friction", {"interest": "high", "ease": "low"}),
    ("Hot Prospects", {"fresh": "high", "interest": "high"}),
    ("New Low-Intent", {"fresh": "high", "interest": "low"}),
    ("Warm Prospects", {"fresh": "high"}),
    ("Dormant High-Quality Researchers", {"fresh": "low", "quality": "high"}),
    ("Dormant Engaged", {"fresh": "low", "interest": "high"}),
    ("Dormant Low-Intent", {"fresh": "low", "interest": "low"}),
    ("Persistent", {"habit": "high"}),
    ("General", {}),
]


def _name_case(names) -> str:
    """SQL for the first name whose traits the cluster has; a missing median has no level."""
    def fits(traits):
        return " AND ".join(f"coalesce({TRAITS[t]} {LEVELS[level]}, false)" for t, level in traits.items()) or "true"

    return "CASE " + " ".join(f"WHEN {fits(traits)} THEN '{name}'" for name, traits in names) + " END"


def segment_names_of(clusters: DataFrame, labels: DataFrame) -> DataFrame:
    """Segment name per visitor from the ordered rules applied to cluster medians."""
    named = clusters.selectExpr(
        "`group`", "cluster",
        f"CASE WHEN `group` = 'buyer' THEN {_name_case(BUYER_NAMES)} ELSE {_name_case(NON_BUYER_NAMES)} END"
        " AS segment_name")
    return labels.join(F.broadcast(named), ["group", "cluster"]).select("fullVisitorId", "group", "cluster",
                                                                          "segment_name")


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business name of each visitor's cluster (ordered rules on the cluster's median scores)."""
    profile, scores, labels = _segment_inputs(spark, data_dir)
    return segment_names_of(cluster_profile_of(labels, scores, profile), labels)


def normalise_name(c: str) -> str:
    """SQL: trim, collapse white space runs (no-break space included) to one space, lower-case."""
    return f"lower(trim(regexp_replace({c}, r'[\\s\\x{{00A0}}]+', ' ')))"


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole segmentation job: profile, scores, clusters, names and playbook per visitor; written and exported."""
    profile, scores, labels = _segment_inputs(spark, data_dir)
    names = segment_names_of(cluster_profile_of(labels, scores, profile), labels)
    playbook = read_table(spark, data_dir, "segment_playbook").selectExpr(
        f"{normalise_name('segment_name')} AS _key", "objective", "strategy", "avoid", "kpi")
    table = profile.join(scores.drop("is_buyer"), "fullVisitorId").join(names, "fullVisitorId") \
        .withColumn("_key", F.expr(normalise_name("segment_name"))) \
        .join(F.broadcast(playbook), "_key", "left").drop("_key")
    table = table.orderBy(F.desc("is_buyer"), "fullVisitorId")
    path = new_output_path(spark, "customer_segmentation")
    table.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    export_csv(written, path + "_csv")
    return written


SELECT_K_RANGE = range(2, 11)


def _cluster_quality(labelled: DataFrame, features: list[str], label: str, centers: list[list[float]]) -> tuple:
    """Inertia, Davies-Bouldin and Calinski-Harabasz of one clustering of the weighted distinct vectors."""
    def dist_to(center):
        return "sqrt(" + " + ".join(f"pow({f} - {value}D, 2)" for f, value in zip(features, center)) + ")"

    own = f"CASE {label} " + " ".join(f"WHEN {j} THEN {dist_to(center)}" for j, center in enumerate(centers)) + " END"
    per = labelled.groupBy(label).agg(F.sum("weight").alias("size"), F.expr(f"sum(weight * {own})").alias("distance"),
                                      F.expr(f"sum(weight * pow({own}, 2))").alias("squares")).orderBy(label).collect()
    center = np.array([centers[row[label]] for row in per])
    size = np.array([row["size"] for row in per])
    spread = np.array([row["distance"] for row in per]) / size
    inertia, n, k = float(sum(row["squares"] for row in per)), size.sum(), len(per)
    between = float((size * ((center - size @ center / n) ** 2).sum(axis=1)).sum())
    calinski_harabasz = float(between / (k - 1) / (inertia / (n - k))) if k > 1 and inertia > 0 and n > k else None
    apart = np.sqrt(((center[:, None] - center[None]) ** 2).sum(axis=2))
    ratios = np.divide(spread[:, None] + spread[None], apart, out=np.zeros((k, k)), where=apart > 0)
    return inertia, float(ratios.max(axis=1).mean()) if k > 1 else None, calinski_harabasz


def clusterings(scores: DataFrame):
    """Per group: name, score columns, distinct vectors with their cluster and silhouette for each k, and the centroids.

    A group with fewer distinct vectors than k is clustered into as many as it has.
    """
    for group, (features, _) in clustering.GROUP_SETUP.items():
        vectors = materialize(clustering.weighted_vectors(members_of(scores, group), features))
        distinct = vectors.count()
        if distinct == 0:
            continue
        centers = {k: clustering.fit_centroids(vectors, features, k) for k in SELECT_K_RANGE if k <= distinct} \
            or {1: clustering.fit_centroids(vectors, features, 1)}
        labelled = vectors.withColumns({f"k{k}": clustering.nearest_cluster(features, found) for k, found in centers.items()})
        yield group, features, materialize(clustering.silhouettes(labelled, features, [f"k{k}" for k in centers])), centers


def kmeans_select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia, silhouette, Davies-Bouldin and Calinski-Harabasz for k = 2..10 per group; best k by silhouette."""
    rows = []
    for group, features, measured, centers in clusterings(scores_of(clean(spark, data_dir))):
        for k in SELECT_K_RANGE:
            used = min(k, max(centers))
            inertia, davies_bouldin, calinski_harabasz = _cluster_quality(measured, features, f"k{used}", centers[used])
            silhouette = measured.selectExpr(f"sum(weight * silhouette_k{used}) / sum(weight)").first()[0]
            rows.append((group, k, inertia, silhouette, davies_bouldin, calinski_harabasz))
    table = spark.createDataFrame(rows, "`group` string, k int, inertia double, silhouette double, "
                                        "davies_bouldin double, calinski_harabasz double")
    w = Window.partitionBy("group").orderBy("k")
    best = Window.partitionBy("group").orderBy(F.desc_nulls_last("silhouette"), F.asc("k"))
    return table.withColumn("inertia_drop", F.col("inertia") - F.lead("inertia").over(w)) \
        .withColumn("drop_pct", F.expr("try_divide(inertia_drop, inertia)")) \
        .withColumn("best", F.row_number().over(best) == 1)


def kmeans_select_k_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and silhouette of every distinct score vector for each k, so that the choice of k can be checked."""
    out = spark.createDataFrame([], "`group` string, k int, vector string, weight bigint, cluster int, silhouette double, "
                                    "mean_silhouette double")
    for group, features, measured, centers in clusterings(scores_of(clean(spark, data_dir))):
        vector = "concat(" + ", ".join(f"CAST(CAST({f} AS INT) AS STRING)" for f in features) + ")"
        for k in (k for k in centers if k in SELECT_K_RANGE):
            mean = measured.selectExpr(f"sum(weight * silhouette_k{k}) / sum(weight) AS mean_silhouette")
            out = out.unionByName(measured.crossJoin(F.broadcast(mean)).selectExpr(
                f"'{group}' AS `group`", f"{k} AS k", f"{vector} AS vector", "CAST(weight AS BIGINT) AS weight",
                f"k{k} AS cluster", f"silhouette_k{k} AS silhouette", "mean_silhouette"))
    return out


# The same results stated in DuckDB SQL, used by the tests.
CUSTOMER_PROFILE_SQL = duckdb_sql.with_clean("""
, d AS (SELECT *, (SELECT max(session_date) FROM clean WHERE session_date IS NOT NULL) + 1 AS end_date
        FROM clean WHERE session_date IS NOT NULL),
v AS (SELECT fullVisitorId, (end_date - max(session_date))::INT AS R, count(DISTINCT visitId) AS F,
             sum(revenue_micros) AS M, (max(session_date) - min(session_date))::INT AS L,
             ln(1 + sum(pageviews)) + ln(1 + sum(hits)) + ln(1 + sum(time_on_site)) AS E,
             avg(bounces) AS bounce_rate, avg(session_quality) AS quality_mean, max(session_quality) AS quality_max,
             avg(hits) AS funnel_depth, avg(CASE WHEN dayofweek(session_date) IN (0, 6) THEN 1.0 ELSE 0.0 END)
               AS pct_weekend, avg(CASE WHEN hour(start_time) >= 20 THEN 1.0 ELSE 0.0 END) AS pct_evening,
             count(*) FILTER (WHERE session_date >= end_date - 30) AS rc,
             count(*) FILTER (WHERE session_date >= end_date - 90
                              AND session_date < end_date - 30) AS pc,
             coalesce(avg(pageviews) FILTER (WHERE session_date >= end_date - 30), 0) AS rp,
             coalesce(avg(pageviews) FILTER (WHERE session_date >= end_date - 90
                                             AND session_date < end_date - 30), 0) AS pp,
             coalesce(avg(hits) FILTER (WHERE session_date >= end_date - 30), 0) AS rh,
             coalesce(avg(hits) FILTER (WHERE session_date >= end_date - 90
                                        AND session_date < end_date - 30), 0) AS ph
      FROM d GROUP BY fullVisitorId, end_date),
g AS (SELECT *, CASE WHEN F > 1 THEN L / (F - 1) END AS mean_gap FROM v),
t AS (SELECT CASE WHEN count(mean_gap) >= 2 THEN avg(mean_gap) + 2 * stddev_samp(mean_gap)
                  ELSE quantile_cont(R, 0.9) END AS threshold FROM g),
div AS (SELECT fullVisitorId, count(DISTINCT city) + count(DISTINCT country) + count(DISTINCT source)
               + count(DISTINCT medium) + count(DISTINCT channel) + count(DISTINCT browser)
               + count(DISTINCT operating_system) AS D FROM clean GROUP BY 1)
SELECT g.fullVisitorId, R, F, M, L, D, E, bounce_rate, quality_mean, quality_max, funnel_depth, pct_weekend,
       pct_evening, (rc + 1) / (pc + 1) AS vel_sessions, (rp + 1) / (pp + 1) AS vel_pageviews,
       (rh + 1) / (ph + 1) AS vel_hits, R > threshold AS hibernating, M > 0 AS is_buyer
FROM g LEFT JOIN div USING (fullVisitorId), t
""")

PURCHASE_BEHAVIOR_SQL = duckdb_sql.with_clean("""
, b AS (SELECT * FROM clean WHERE revenue_micros > 0 AND session_date IS NOT NULL),
dd AS (SELECT DISTINCT fullVisitorId, session_date FROM b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY fullVisitorId ORDER BY session_date DESC) AS rn FROM dd)
SELECT fullVisitorId, count(DISTINCT visitId) AS purchase_sessions, min(session_date) AS first_purchase,
       max(session_date) AS last_purchase, sum(revenue_micros) AS purchase_revenue,
       coalesce((SELECT (max(r1.session_date) - max(r2.session_date))::INT FROM ranked r1, ranked r2
                 WHERE r1.fullVisitorId = b.fullVisitorId AND r2.fullVisitorId = b.fullVisitorId
                   AND r1.rn = 1 AND r2.rn = 2), 0) AS last_gap_days,
       count(DISTINCT visitId) > 1 AS is_repeat
FROM b GROUP BY fullVisitorId
""")

BUYER_SUMMARY_SQL = f"""
WITH prof AS ({CUSTOMER_PROFILE_SQL})
SELECT CASE WHEN is_buyer THEN 'buyer' ELSE 'non_buyer' END AS "group", count(*) AS visitors,
       count(*) / (SELECT count(*) FROM prof) AS share, sum(M) AS revenue_sum, avg(M) AS revenue_mean,
       quantile_cont(M, 0.5) AS revenue_median, avg(R) AS mean_R, avg(F) AS mean_F, avg(E) AS mean_E
FROM prof GROUP BY 1
"""


def _scores_sql() -> str:
    measures = sorted({r.measure for r in scoring.SCORE_RULES})
    filled = ", ".join(f"coalesce({m}::DOUBLE, quantile_cont({m}::DOUBLE, 0.5) OVER (PARTITION BY grp)) AS {m}"
                       for m in measures)
    parts = []
    for r in scoring.SCORE_RULES:
        m = r.measure
        if r.kind == "percentile":
            below = f"(rank() OVER (PARTITION BY grp, {m} IS NULL ORDER BY {m}) - 1)"
            n = f"count({m}) OVER (PARTITION BY grp)"
            s5 = f"floor(5 * {below} / {n})"
            score = f"{s5} + 1" if r.higher_better else f"5 - {s5}"
        else:
            below = f"(rank() OVER (PARTITION BY grp, {m} > {r.base} ORDER BY {m}) - 1)"
            n = f"count(*) FILTER (WHERE {m} > {r.base}) OVER (PARTITION BY grp)"
            score = f"CASE WHEN {m} <= {r.base} THEN 1 ELSE floor(4 * {below} / {n}) + 2 END"
        score = f"CASE WHEN {m} IS NULL THEN 1 ELSE {score} END"
        if r.buyers_only:
            score = f"CASE WHEN grp = 'buyer' THEN {score} END"
        parts.append(f"({score})::INT AS {r.score}")
    return f"""
WITH prof AS ({CUSTOMER_PROFILE_SQL}),
f AS (SELECT fullVisitorId, is_buyer, hibernating, CASE WHEN is_buyer THEN 'buyer' ELSE 'non_buyer' END AS grp,
             {filled} FROM prof),
s AS (SELECT fullVisitorId, is_buyer, {', '.join(parts)},
             CASE WHEN hibernating THEN 1 ELSE 5 END AS score_H FROM f)
SELECT *, CASE WHEN is_buyer THEN score_R::VARCHAR || score_F::VARCHAR || score_M::VARCHAR
               ELSE score_R::VARCHAR || score_F::VARCHAR END AS rfm_code,
       (score_R + score_F + CASE WHEN is_buyer THEN score_M ELSE 0 END)::INT AS rfm_total
FROM s
"""


VISITOR_SCORES_SQL = _scores_sql()

SCORE_SCREEN_SQL = f"""
WITH sc AS ({VISITOR_SCORES_SQL}),
long AS (SELECT CASE WHEN is_buyer THEN 'buyer' ELSE 'non_buyer' END AS "group", score, v
         FROM (SELECT is_buyer, {', '.join(SCORE_COLUMNS)} FROM sc)
         UNPIVOT INCLUDE NULLS (v FOR score IN ({', '.join(SCORE_COLUMNS)}))),
a AS (SELECT "group", score, count(*) AS size, count(v) AS non_null, stddev_pop(v) AS std,
             {', '.join(f'count(*) FILTER (WHERE v = {i}) AS c{i}' for i in range(1, 6))}
      FROM long GROUP BY ALL)
SELECT "group", score, {', '.join(f'c{i} / size AS share_{i}' for i in range(1, 6))},
       ({' + '.join(f'CASE WHEN c{i} > 0 THEN 1 ELSE 0 END' for i in range(1, 6))})::INT AS n_distinct,
       greatest({', '.join(f'c{i}' for i in range(1, 6))}) / size AS top_share, std,
       ({' + '.join(f'CASE WHEN c{i} > 0 THEN 1 ELSE 0 END' for i in range(1, 6))}) > 1
         AND greatest({', '.join(f'c{i}' for i in range(1, 6))}) / size < 0.95 AS keep
FROM a WHERE non_null > 0
"""
