"""Fitted feature state, the per-fold feature table, feature filters and the two-stage purchase model.

Training uses TRAIN folds only, early stopping uses the VAL fold and every
metric is computed on the TEST fold.  Fitted state (keep-sets, encodings,
thresholds, lifetime-value parameters) and models are saved under the work
folder and reloaded for scoring, which never refits.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce
from operator import add

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, IsotonicRegression, IsotonicRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions.stats import exact_percentiles, global_running_sums
from sessionlens.operators import encoding as EN
from sessionlens.operators.folds import FoldSpec, assign_windows
from sessionlens.operators.lifetime_value import BgNbd, GammaGamma, fit_bgnbd, fit_gamma_gamma
from sessionlens.plans import duckdb_sql
from sessionlens.plans import modeling as _modeling
from sessionlens.plans.common import SESSION_INPUTS, clean
from sessionlens.plans.fold_features import BEHAVIOUR_COLUMNS, ENCODED_COLUMNS, fold_state_features_of, fold_state_features_sql, window_features
from sessionlens.plans.lifetime import clv_forecast_of, training_sessions, training_summary
from sessionlens.plans.modeling import (DIVERSITY_ATTRIBUTES, LAST_TOUCH_ATTRIBUTES, SPEC, btyd_summary_of, diversity_of,
                                        fold_stat_features_of, fold_targets_of, folds_of, hibernation_of, last_touch_of, visitor_velocity_of)
from sessionlens.session import materialize, side_by_side, small_table
from sessionlens.sources.saved import saved_once

STAT_FEATURES = ["hits_sum", "hits_mean", "hits_min", "hits_max", "hits_median", "hits_std", "pageviews_sum",
                 "pageviews_mean", "pageviews_min", "pageviews_max", "pageviews_median", "pageviews_std",
                 "revenue_micros_sum", "revenue_micros_mean", "revenue_micros_min", "revenue_micros_max",
                 "revenue_micros_median", "revenue_micros_std", "n_sessions", "n_times", "days_from_start",
                 "days_to_end", "active_span"]
VELOCITY_FEATURES = ["vel_sessions", "vel_pageviews", "vel_hits"]
CANDIDATE_FEATURES = STAT_FEATURES + VELOCITY_FEATURES
DIVERSITY_FEATURES = [name for name, _ in DIVERSITY_ATTRIBUTES] + ["diversity_score"]
PURCHASE_FEATURES = ["frequency", "recency", "age", "monetary"]
FORECAST_FEATURES = ["p_alive", "expected_purchases_92d", "expected_monetary"]
SEEDS = (11, 23, 37, 41, 53)
# Boosting ends when the validation loss stops falling by this share; the rounds only bound a loss that never settles.
LOSS_TOLERANCE = 0.001
CLASSIFIER_ROUNDS, REGRESSOR_ROUNDS = 1000, 2000
# Boosting runs several short jobs for each tree, so its rows lie in few partitions; models trained side by side fill the other cores.
FEWEST_TRAINING_PARTS, ROWS_PER_TRAINING_PART = 2, 200_000
# Each model in training keeps its own binned copy of the rows, about 600 bytes a row.
ROWS_IN_TRAINING = 10_000_000
KEYS = ["fold", "fullVisitorId"]
# Raised whenever features or training change, so what an older recipe saved is not read.
MODEL_VERSION = 7


def state_of(sessions: DataFrame, folds: DataFrame) -> DataFrame:
    """:func:`fitted_state` of the training sessions and their buyers."""
    train = training_sessions(sessions, folds)
    return fitted_state(train, training_summary(sessions, folds))


def fitted_state(train: DataFrame, purchases: DataFrame, spend: bool = True) -> DataFrame:
    """Encodings learned on ``train``, each row with its hibernation threshold and lifetime-value parameters too.

    The parameters are fitted on a purchase summary; without ``spend`` there is no spend model, and expected spend is 0.
    """
    purchases = materialize(purchases)
    bg = fit_bgnbd(purchases)
    gg = fit_gamma_gamma(purchases) if spend else GammaGamma(None, None, None, 0, None)
    threshold = hibernation_of(train).select("threshold").first()
    fitted = {"hibernation_threshold": threshold and threshold[0], "gg_p": gg.p, "gg_q": gg.q, "gg_v": gg.v} | {
        f"bg_{name}": getattr(bg, name) if bg.n_buyers else None for name in ("r", "alpha", "a", "b")}
    return EN.fit_state(train).withColumns({name: F.lit(value).cast("double") for name, value in fitted.items()})


def forecasts(sessions: DataFrame, folds: DataFrame, fitted: Mapping | Row, spec: FoldSpec = SPEC) -> DataFrame:
    """Lifetime-value forecasts of feature-window buyers by saved parameters; no rows when training had no buyers."""
    if fitted["bg_r"] is None:
        return small_table(sessions.sparkSession, [], "fold int, fullVisitorId string, " + ", ".join(f"{c} double" for c in FORECAST_FEATURES))
    bg = BgNbd(*(fitted[f"bg_{name}"] for name in ("r", "alpha", "a", "b")), 0, 0.0)
    return clv_forecast_of(sessions, folds, bg, GammaGamma(fitted["gg_p"], fitted["gg_q"], fitted["gg_v"], 0, None), spec)


def saved_state(spark: SparkSession, data_dir: str, table: str = "web_sessions") -> DataFrame:
    """The fitted feature state of the present input; learned and saved on first use."""
    def build(folder: str) -> None:
        sessions = clean(spark, data_dir, table)
        state_of(sessions, folds_of(sessions)).write.parquet(folder)

    return spark.read.parquet(saved_once(spark, data_dir, (table, "source_families"), f"feature-state-{table}-v{MODEL_VERSION}", build))


def fit_feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep-sets and revenue encodings learned on training sessions; saved and reloaded as fitted state."""
    return saved_state(spark, data_dir).select("column_name", "value", "n_sessions", "kept", "encoding")


def fold_state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved state applied to every fold: revenue encodings, diversity without rare categories, and hibernation."""
    sessions, state = clean(spark, data_dir), saved_state(spark, data_dir)
    fitted = state.first() or defaultdict(lambda: None)
    return fold_state_features_of(sessions, folds_of(sessions), state, fitted["hibernation_threshold"])


def feature_rows(sessions: DataFrame, folds: DataFrame, state: DataFrame, spec: FoldSpec = SPEC) -> DataFrame:
    """Per (fold, visitor): everything :func:`window_features` gives, purchases and forecasts.

    Purchase and forecast columns are null without a purchase in the window; ``days_since_purchase`` then exceeds the window.
    """
    fitted = state.first() or defaultdict(lambda: None)
    rows = window_features(sessions, folds, state, fitted["hibernation_threshold"], spec)
    rows = rows.withColumns({flag: F.col(flag).cast("int") for flag in ("hibernating", "returning")})
    return rows.join(btyd_summary_of(sessions, folds, spec), KEYS, "left").join(forecasts(sessions, folds, fitted, spec), KEYS, "left")


FEATURES = (CANDIDATE_FEATURES + DIVERSITY_FEATURES + PURCHASE_FEATURES + FORECAST_FEATURES + ["hibernating", "grouped_diversity"] + list(BEHAVIOUR_COLUMNS)
            + ENCODED_COLUMNS)


def fold_feature_table(spark: SparkSession, data_dir: str, table: str = "web_sessions") -> DataFrame:
    """Full per-visitor, per-fold feature table with targets and split, written for modelling."""
    def build(folder: str) -> None:
        sessions = clean(spark, data_dir, table)
        folds = folds_of(sessions)
        rows = feature_rows(sessions, folds, saved_state(spark, data_dir, table))
        rows.join(fold_targets_of(sessions, folds), KEYS).write.parquet(folder)

    return spark.read.parquet(saved_once(spark, data_dir, (table, "source_families"), f"fold-features-{table}-v{MODEL_VERSION}", build))


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = clean(spark, data_dir)
    folds = folds_of(sessions)
    keys = ["fold", "fullVisitorId"]
    stats = fold_stat_features_of(sessions, folds).join(visitor_velocity_of(sessions, folds), keys)
    train = folds.filter("split_type = 'TRAIN'").select("fold")
    return stats.join(F.broadcast(train), "fold").na.fill(0, CANDIDATE_FEATURES)


VARIANCE_THRESHOLD = 0.995 * 0.005


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance of each candidate feature over TRAIN rows; near-constant ones are dropped."""
    rows = _train_rows(spark, data_dir)
    one = rows.agg(*[F.var_pop(F.col(c).cast("double")).alias(c) for c in CANDIDATE_FEATURES])
    long = one.unpivot([], CANDIDATE_FEATURES, "feature", "variance")
    return long.selectExpr("feature", "variance", f"variance > {VARIANCE_THRESHOLD} AS kept")


CORRELATION_LIMIT = 0.95


def correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest absolute correlation of each kept feature with any earlier one; near-copies are dropped."""
    rows = _train_rows(spark, data_dir).selectExpr(*[f"CAST({c} AS DOUBLE) AS {c}" for c in CANDIDATE_FEATURES]) \
        .cache()
    variances = rows.selectExpr(*[f"var_pop({c}) AS {c}" for c in CANDIDATE_FEATURES]).first()
    kept = [c for c in CANDIDATE_FEATURES if (variances[c] or 0.0) > VARIANCE_THRESHOLD]
    pairs = [(i, j) for i in range(len(kept)) for j in range(i)]
    if pairs:
        # All pairwise correlations in one pass; the expressions go to the JVM as SQL text in one call.
        one = rows.selectExpr(*[f"corr({kept[i]}, {kept[j]}) AS c{i}_{j}" for i, j in pairs]).first()
    best = {}
    for i, j in pairs:
        value = one[f"c{i}_{j}"]
        best[i] = max(best.get(i, 0.0), abs(value) if value is not None else 0.0)
    rows.unpersist()
    out = [(c, i + 1, float(best.get(i, 0.0)), best.get(i, 0.0) > CORRELATION_LIMIT) for i, c in enumerate(kept)]
    return spark.createDataFrame(out, "feature string, position int, max_abs_corr double, dropped boolean")


MI_BINS = 10


def mutual_info_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned mutual information of each feature with log target revenue; the top 95% are kept."""
    sessions = clean(spark, data_dir)
    folds = folds_of(sessions)
    keys = ["fold", "fullVisitorId"]
    rows = _train_rows(spark, data_dir).join(fold_targets_of(sessions, folds).select(*keys, "target_log_revenue"),
                                             keys)
    long = rows.unpivot([*keys, "target_log_revenue"], CANDIDATE_FEATURES, "feature", "x") \
        .withColumn("x", F.col("x").cast("double"))
    cuts = long.groupBy("feature").agg(
        F.percentile_approx("x", [i / MI_BINS for i in range(1, MI_BINS)], 1000).alias("xc"))
    ycuts = rows.agg(F.percentile_approx("target_log_revenue", [i / MI_BINS for i in range(1, MI_BINS)], 1000)
                     .alias("yc"))
    binned = long.join(F.broadcast(cuts), "feature").crossJoin(F.broadcast(ycuts)).select(
        "feature", F.size(F.filter("xc", lambda c: c < F.col("x"))).alias("bx"),
        F.size(F.filter("yc", lambda c: c < F.col("target_log_revenue"))).alias("by"))
    joint = binned.groupBy("feature", "bx", "by").agg(F.count(F.lit(1)).alias("nxy"))
    w_f, w_x, w_y = (Window.partitionBy("feature"), Window.partitionBy("feature", "bx"),
                     Window.partitionBy("feature", "by"))
    mi = joint.withColumn("n", F.sum("nxy").over(w_f)).withColumn("nx", F.sum("nxy").over(w_x)) \
        .withColumn("ny", F.sum("nxy").over(w_y)) \
        .groupBy("feature").agg(F.sum(F.col("nxy") / F.col("n") * F.log(F.col("nxy") * F.col("n") /
                                                                          (F.col("nx") * F.col("ny")))).alias("mi"))
    pct = 90 if len(CANDIDATE_FEATURES) >= 100 else 95
    keep_n = max(1, int(len(CANDIDATE_FEATURES) * pct / 100))
    ranked = mi.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mi"), F.asc("feature"))).cast("int"))
    return ranked.selectExpr("feature", "coalesce(mi, -1D) AS mutual_information", "rank", f"rank <= {keep_n} AS kept")


def labelled_rows(spark: SparkSession, data_dir: str, table: str = "web_sessions") -> DataFrame:
    """(fold, visitor) feature rows with their labels; absent values are 0."""
    return fold_feature_table(spark, data_dir, table).na.fill(0.0, FEATURES)


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")


def _calibration_folds(rows: DataFrame, share: float = 0.2) -> list[int]:
    """The latest ``share`` of the training folds, rounded up."""
    folds = sorted(row.fold for row in rows.filter("split_type = 'TRAIN'").select("fold").distinct().collect())
    return folds[len(folds) - math.ceil(share * len(folds)):]


def fit_boosted(booster, rows: DataFrame):
    """Add trees until the loss on the rows marked ``is_val`` settles; without such rows, the loss on all rows decides."""
    if rows.filter("is_val").isEmpty():
        rows = rows.unionByName(rows.withColumn("is_val", F.lit(True)))
    return booster.setParams(stepSize=0.05, validationTol=LOSS_TOLERANCE, validationIndicatorCol="is_val").fit(rows)


def _prob1(col: str) -> F.Column:
    return vector_to_array(F.col(col))[1]


def _dealt(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, ``count`` of them, computed once in as many partitions as boosting needs.

    Subsampling follows the order of rows, so equal rows give equal trees only when they lie in the same order.
    """
    parts = max(FEWEST_TRAINING_PARTS, math.ceil(count / ROWS_PER_TRAINING_PART))
    return materialize(rows.repartition(parts, *KEYS).sortWithinPartitions(*KEYS))


def fit_hurdle(rows: DataFrame, path: str, seeds=SEEDS, calibrate_on_val: bool = False) -> None:
    """Fit and save, per seed, the calibrated classifier and the buyers-only regressor.

    Trees stop on the VAL fold.  Calibration has the latest training folds to itself or, where folds are few, shares the
    VAL fold.  Without buyers in the calibration folds there is no classifier, and without any in training no regressor; the
    prediction is then 0.  The saved ``meta`` says whether there were VAL rows to stop on (``stopped_on_val``).
    """
    spark = rows.sparkSession
    used = rows.filter("split_type IN ('TRAIN', 'VAL')")
    is_val = F.col("split_type") == "VAL"
    calibration = is_val if calibrate_on_val else F.col("fold").isin(_calibration_folds(used))
    n_rows = used.count()
    used = _dealt(_assembler().transform(used).select(
        *KEYS, is_val.alias("is_val"), calibration.alias("is_calibration"), "features", F.col("bought").cast("double").alias("label"), "target_log_revenue"), n_rows)
    counts = used.agg(F.expr("count_if(label = 1 AND NOT is_calibration AND NOT is_val)").alias("pos"),
                      F.expr("count_if(label = 0 AND NOT is_calibration AND NOT is_val)").alias("neg"),
                      F.expr("count_if(label = 1 AND is_calibration)").alias("held_out"),
                      F.expr("count_if(label = 1 AND NOT is_val)").alias("buyers"),
                      F.expr("count_if(label = 1 AND is_val)").alias("val_buyers"), F.expr("count_if(is_val)").alias("val"),
                      F.expr("percentile(target_log_revenue, 0.99) FILTER (WHERE label = 1 AND NOT is_val)").alias("p99")).first()
    pos, neg = counts["pos"], counts["neg"]
    weight = (neg / pos) ** 0.5 if pos else 1.0
    fit_rows = used.filter("is_val OR NOT is_calibration").withColumn("w", F.when(F.col("label") == 1, weight).otherwise(1.0))
    # Buyers are few: apart from the other rows, the regressors don't read the whole table again and again.
    buyers = _dealt(used.filter("label = 1").withColumn("label", F.col("target_log_revenue")), counts["buyers"] + counts["val_buyers"])
    meta = {"pos": pos, "neg": neg, "weight": weight, "p99": counts["p99"], "features": FEATURES, "seeds": list(seeds),
            "classifier": counts["held_out"] > 0 and pos + neg > 0, "regressor": counts["buyers"] > 0,
            "stopped_on_val": {"classifier": counts["val"] > 0, "regressor": counts["val_buyers"] > 0}}

    def classifier(seed: int) -> None:
        clf = fit_boosted(GBTClassifier(weightCol="w", maxDepth=4, maxIter=CLASSIFIER_ROUNDS, subsamplingRate=0.8,
                                        featureSubsetStrategy="0.8", seed=seed), fit_rows)
        clf.write().save(f"{path}/classifier_{seed}")
        calib = clf.transform(used.filter("is_calibration")).select(_prob1("probability").alias("raw_p"), "label")
        IsotonicRegression(featuresCol="raw_p", labelCol="label").fit(calib) \
            .write().save(f"{path}/calibration_{seed}")

    def regressor(seed: int) -> None:
        fit_boosted(GBTRegressor(maxDepth=3, maxIter=REGRESSOR_ROUNDS, subsamplingRate=0.8, seed=seed), buyers) \
            .write().save(f"{path}/regressor_{seed}")

    for fit, n in ((classifier, n_rows), (regressor, counts["buyers"] + counts["val_buyers"])):
        if meta[fit.__name__]:
            side_by_side(spark, [partial(fit, seed) for seed in seeds], at_once=min(5, max(1, ROWS_IN_TRAINING // max(1, n))))
    small_table(spark, [(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/meta")


def load_meta(spark: SparkSession, path: str) -> dict:
    try:
        return json.loads(spark.read.text(f"{path}/meta").first()[0])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no fitted purchase model under {path}; train it first") from error


def predict_seeds(rows: DataFrame, path: str, keys=("fullVisitorId",)) -> DataFrame:
    """``(keys..., p_seeds, e_seeds)``: every seed's calibrated purchase probability and expected log revenue, as arrays.

    Probabilities lie between 0 and 1 and revenues between 0 and the saved 99th percentile; nothing is fitted here.
    """
    from pyspark.ml.classification import GBTClassificationModel
    from pyspark.ml.regression import GBTRegressionModel
    meta = load_meta(rows.sparkSession, path)
    out = _assembler().transform(rows.na.fill(0.0, FEATURES)).select(*keys, "features")
    kinds = {"classifier": GBTClassificationModel, "calibration": IsotonicRegressionModel} if meta["classifier"] else {}
    kinds |= {"regressor": GBTRegressionModel} if meta["regressor"] else {}
    names = [(kind, seed) for kind in kinds for seed in meta["seeds"]]
    loaded = dict(zip(names, side_by_side(rows.sparkSession, [partial(kinds[kind].load, f"{path}/{kind}_{seed}") for kind, seed in names])))
    for seed in meta["seeds"] if meta["classifier"] else ():
        out = loaded["classifier", seed].transform(out).withColumn("raw_p", _prob1("probability")).drop("rawPrediction", "probability", "prediction")
        out = loaded["calibration", seed].transform(out).withColumnRenamed("prediction", f"p_{seed}").drop("raw_p")
    for seed in meta["seeds"] if meta["regressor"] else ():
        out = loaded["regressor", seed].transform(out).withColumnRenamed("prediction", f"e_{seed}")
    within = lambda column, most: F.least(F.greatest(column, F.lit(0.0)), F.lit(float(most)))
    chances = [within(F.col(f"p_{seed}"), 1) if meta["classifier"] else F.lit(0.0) for seed in meta["seeds"]]
    revenues = [within(F.col(f"e_{seed}"), meta["p99"]) if meta["regressor"] else F.lit(0.0) for seed in meta["seeds"]]
    return out.select(*keys, F.array(*chances).alias("p_seeds"), F.array(*revenues).alias("e_seeds"))


def predict_hurdle(rows: DataFrame, path: str, keys=("fullVisitorId",)) -> DataFrame:
    """Average over seeds of purchase probability and expected log revenue, and their product; never refits."""
    mean = lambda name: F.aggregate(name, F.lit(0.0), add) / F.size(name)
    return predict_seeds(rows, path, keys).select(*keys, mean("p_seeds").alias("p_buy"), mean("e_seeds").alias("e_revenue")) \
        .withColumn("final_score", F.col("p_buy") * F.col("e_revenue"))


def trained_model(spark: SparkSession, data_dir: str, table: str = "web_sessions", seeds=SEEDS) -> str:
    """Folder with the feature state (``state``) and purchase models (``model``) for the present input; trained on first use."""
    def build(folder: str) -> None:
        saved_state(spark, data_dir, table).write.parquet(f"{folder}/state")
        fit_hurdle(labelled_rows(spark, data_dir, table), f"{folder}/model", seeds)

    name = f"purchase-model-{table}-{'-'.join(map(str, seeds))}-v{MODEL_VERSION}"
    return saved_once(spark, data_dir, (table, "source_families"), name, build)


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST-fold predictions joined to their labels (written once per input)."""
    def build(folder: str) -> None:
        test = labelled_rows(spark, data_dir).filter("split_type = 'TEST'")
        predict_hurdle(test, f"{trained_model(spark, data_dir)}/model").join(
            test.select("fullVisitorId", "bought", "target_revenue_micros", "target_log_revenue"), "fullVisitorId").write.parquet(folder)

    return spark.read.parquet(saved_once(spark, data_dir, SESSION_INPUTS, f"test-predictions-v{MODEL_VERSION}", build))


def train_hurdle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-stage purchase model trained on TRAIN folds; TEST-fold predictions (written)."""
    return test_predictions(spark, data_dir).select("fullVisitorId", "p_buy", "e_revenue", "final_score")


def classification_metrics_of(preds: DataFrame) -> DataFrame:
    """One row of metrics for the columns ``p_buy`` and ``bought``."""
    preds = preds.select("p_buy", F.col("bought").cast("int").alias("y"))
    by_score = preds.groupBy("p_buy").agg(F.count(F.lit(1)).alias("n_at"), F.sum("y").alias("pos_at"))
    cum = global_running_sums(by_score, [F.desc("p_buy")], {"cn": F.col("n_at"), "cp": F.col("pos_at")},
                              bucket_key=-F.col("p_buy"))
    totals = preds.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("n_pos"),
                       F.avg((F.col("p_buy") - F.col("y")) ** 2).alias("brier"), F.avg("p_buy").alias("mean_p"))
    ap = cum.crossJoin(F.broadcast(totals)).agg(
        F.sum(F.when(F.col("n_pos") > 0, F.col("pos_at") / F.col("n_pos") * F.col("cp") / F.col("cn"))).alias("ap"))
    return totals.crossJoin(ap).selectExpr(
        "CAST(n AS BIGINT) AS n", "CAST(n_pos AS BIGINT) AS n_pos", "n_pos / n AS base_rate",
        "CASE WHEN n_pos > 0 THEN ap END AS average_precision", "brier",
        "CASE WHEN n_pos > 0 THEN mean_p / (n_pos / n) END AS calibration_ratio",
        "CASE WHEN n_pos > 0 THEN ap / (n_pos / n) END AS lift_over_base")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision, Brier score and calibration of TEST-fold purchase probabilities."""
    return classification_metrics_of(test_predictions(spark, data_dir))


def fbeta_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F2 for cut-offs 0.001-0.499; the first best is marked."""
    preds = test_predictions(spark, data_dir).select("p_buy", F.col("bought").cast("int").alias("y"))
    # Each score falls in one bucket of the 0.001 grid: predicted positive at t when p >= t.
    buckets = preds.withColumn("k", F.least(F.floor(F.col("p_buy") * 1000 + 1e-9), F.lit(500)).cast("int")) \
        .groupBy("k").agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("pos"))
    grid = spark.range(1, 500).selectExpr("CAST(id AS INT) AS t_k")
    joined = grid.crossJoin(F.broadcast(buckets)).groupBy("t_k").agg(
        F.sum(F.when(F.col("k") >= F.col("t_k"), F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("k") >= F.col("t_k"), F.col("c") - F.col("pos")).otherwise(0)).alias("fp"))
    totals = preds.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("n_pos"))
    table = grid.join(joined, "t_k", "left").na.fill(0, ["tp", "fp"]).crossJoin(F.broadcast(totals)).selectExpr(
        "t_k / 1000D AS threshold", "CAST(tp AS BIGINT) AS tp", "CAST(fp AS BIGINT) AS fp",
        "CAST(n_pos - tp AS BIGINT) AS fn", "CAST(n - n_pos - fp AS BIGINT) AS tn",
        "CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision",
        "CASE WHEN n_pos > 0 THEN tp / n_pos END AS recall")
    table = table.withColumn("f2", F.expr(
        "coalesce(CASE WHEN 4 * precision + recall > 0 THEN 5 * precision * recall / (4 * precision + recall) END, 0D)"))
    best = table.agg(F.max("f2").alias("best_f2"))
    first = table.crossJoin(best).filter("f2 = best_f2").agg(F.min("threshold").alias("best_t"))
    return table.crossJoin(F.broadcast(first)).selectExpr("threshold", "tp", "fp", "fn", "tn", "precision", "recall",
                                                          "f2", "threshold = best_t AS best")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of buyers-only revenue predictions on the TEST fold, log scale and money, against predicting 0."""
    rows = test_predictions(spark, data_dir).filter("bought").selectExpr(
        "target_log_revenue AS y", "e_revenue AS p", "abs(target_log_revenue - e_revenue) AS ae")
    return rows.agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((F.col("y") - F.col("p")) ** 2)).alias("rmse"),
        F.avg("ae").alias("mae"),
        F.sum((F.col("y") - F.col("p")) ** 2).alias("sse"), F.var_pop("y").alias("vy"),
        F.sqrt(F.avg((F.expm1("y") - F.expm1("p")) ** 2)).alias("rmse_money"),
        F.avg(F.abs(F.expm1("y") - F.expm1("p"))).alias("mae_money"),
        F.sqrt(F.avg(F.col("y") ** 2)).alias("baseline_rmse"), F.avg("y").alias("mean_y"),
        F.avg("p").alias("mean_prediction")).crossJoin(F.broadcast(exact_percentiles(rows, [], "ae", [0.5]))).selectExpr(
        "CAST(n AS BIGINT) AS n", "rmse", "mae", "percentiles[0] AS median_abs_error",
        "CASE WHEN vy * n > 0 THEN 1 - sse / (vy * n) END AS r2", "rmse_money", "mae_money", "baseline_rmse",
        "mean_y", "mean_prediction")


def lift_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of target revenue and buyers held by the top tenth of TEST visitors by final score."""
    from sessionlens.functions.stats import global_row_number, text_place
    preds = test_predictions(spark, data_dir)
    n = preds.count()
    k = max(1, int(0.1 * n))
    ranked = global_row_number(preds, [F.desc("final_score"), F.asc("fullVisitorId")], bucket_key=-F.col("final_score"),
                               tie_key=text_place(F.col("fullVisitorId")))
    top = ranked.withColumn("top", F.col("row_number") <= k)
    return top.agg(
        F.sum(F.when(F.col("top"), F.col("target_revenue_micros"))).alias("top_rev"),
        F.sum("target_revenue_micros").alias("all_rev"),
        F.avg(F.when(F.col("top"), F.col("bought").cast("double"))).alias("top_rate"),
        F.avg(F.col("bought").cast("double")).alias("rate"),
        F.avg(F.when(F.col("top"), F.col("p_buy"))).alias("top_p"), F.avg("p_buy").alias("mean_p")).selectExpr(
        f"CAST({n} AS BIGINT) AS n", f"CAST({k} AS BIGINT) AS k",
        "CASE WHEN all_rev > 0 THEN top_rev / all_rev END AS revenue_captured",
        "CASE WHEN rate > 0 THEN top_rate / rate END AS buyer_lift",
        "CASE WHEN mean_p > 0 THEN top_p / mean_p END AS mean_p_buy_ratio")


SCORING_DAYS = 168


def scoring_window(sessions: DataFrame) -> DataFrame:
    """One-fold table for the latest 168 days ending at max session date + 1."""
    return sessions.filter("session_date IS NOT NULL").agg(F.max("session_date").alias("m")).selectExpr(
        "1 AS fold", f"date_sub(date_add(m, 1), {SCORING_DAYS}) AS feature_start", "date_add(m, 1) AS feature_end",
        "date_add(m, 1) AS target_start", "date_add(m, 1) AS target_end", "'SCORE' AS split_type")


def score_visitors(sessions: DataFrame, folder: str) -> DataFrame:
    """Scores for visitors of the latest 168 days of ``sessions`` from what :func:`trained_model` saved in ``folder``.

    Nothing is fitted here; a folder without models is an error.
    """
    spark = sessions.sparkSession
    load_meta(spark, f"{folder}/model")
    state = spark.read.parquet(f"{folder}/state")
    window = small_table(spark, scoring_window(sessions).collect(),
                         "fold int, feature_start date, feature_end date, target_start date, target_end date, split_type string")
    spec = FoldSpec(feature_days=SCORING_DAYS, target_days=0, slide_days=SPEC.slide_days, min_folds=1)
    return predict_hurdle(feature_rows(sessions, window, state, spec), f"{folder}/model")


def score_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the latest window's visitors by the saved models, written once for each state of the input."""
    def build(folder: str) -> None:
        score_visitors(clean(spark, data_dir), trained_model(spark, data_dir)).write.parquet(folder)

    return spark.read.parquet(saved_once(spark, data_dir, SESSION_INPUTS, f"visitor-scores-v{MODEL_VERSION}", build))


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored visitors ranked by final score with a tie-aware percentile."""
    from sessionlens.functions.stats import count_below, global_row_number, text_place
    scores = score_new_visitors(spark, data_dir)
    n = scores.count()
    ranked = global_row_number(scores, [F.desc("final_score"), F.asc("fullVisitorId")],
                               bucket_key=-F.col("final_score"), name="rank", tie_key=text_place(F.col("fullVisitorId")))
    below = count_below(scores.select(F.lit(1).alias("g"), F.col("final_score").alias("x")), ["g"], "x")
    ties = scores.groupBy(F.col("final_score").alias("x")).agg(F.count(F.lit(1)).alias("same"))
    return ranked.join(below.withColumnRenamed("x", "final_score"), "final_score") \
        .join(ties.withColumnRenamed("x", "final_score"), "final_score").selectExpr(
        "fullVisitorId", "final_score", "rank", f"(below + (same - 1 + 1) / 2D) / {n} AS percentile",
        "exp(final_score) - 1 AS value_expm1")


def predictive_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars and Low Priority from k-means (k=2) on standardised purchase probability and expected revenue."""
    from pyspark.ml.clustering import KMeans
    scores = score_new_visitors(spark, data_dir).filter("final_score > 0")
    stats = scores.agg(F.avg("p_buy").alias("mp"), F.stddev_pop("p_buy").alias("sp"), F.avg("e_revenue").alias("me"),
                       F.stddev_pop("e_revenue").alias("se"))
    z = scores.crossJoin(F.broadcast(stats)).selectExpr(
        "fullVisitorId", "p_buy", "e_revenue", "CASE WHEN sp > 0 THEN (p_buy - mp) / sp ELSE 0D END AS zp",
        "CASE WHEN se > 0 THEN (e_revenue - me) / se ELSE 0D END AS ze")
    points = VectorAssembler(inputCols=["zp", "ze"], outputCol="features").transform(z).cache()
    if points.limit(1).count() == 0:
        return spark.createDataFrame([], "fullVisitorId string, p_buy double, e_revenue double, segment string")
    best, cost = None, None
    for model in side_by_side(spark, [partial(KMeans(k=2, seed=seed, maxIter=300, tol=0.0).fit, points) for seed in range(10)]):
        if cost is None or model.summary.trainingCost < cost - 1e-12:
            best, cost = model, model.summary.trainingCost
    labelled = best.transform(points)
    means = labelled.groupBy("prediction").agg(F.avg("zp").alias("mzp"))
    stars = means.orderBy(F.desc("mzp")).first()["prediction"]
    return labelled.selectExpr("fullVisitorId", "p_buy", "e_revenue",
                               f"CASE WHEN prediction = {stars} THEN 'Stars' ELSE 'Low Priority' END AS segment")


def _history(sessions: DataFrame) -> DataFrame:
    window = scoring_window(sessions).select("feature_start")
    return sessions.crossJoin(F.broadcast(window)).filter("session_date < feature_start")


def expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected money per scored visitor and whether they are new or returning against the history."""
    scores = score_new_visitors(spark, data_dir)
    history = _history(clean(spark, data_dir)).groupBy("fullVisitorId").agg(
        F.max((F.col("revenue_micros") > 0).cast("int")).alias("bought"))
    return scores.join(history, "fullVisitorId", "left").selectExpr(
        "fullVisitorId", "p_buy", "e_revenue", "final_score",
        "(exp(e_revenue) - 1) * p_buy / 1000000D AS expected_revenue_dollars",
        "CASE WHEN bought IS NULL THEN 'New' ELSE 'Returning' END AS visitor_type",
        "coalesce(bought = 1, false) AS has_purchased")


def clv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted value per predictive segment: visitors, mean probability, value totals and shares."""
    from sessionlens.plans.modeling import hibernation_of
    values = expected_revenue(spark, data_dir)
    labels = predictive_segments(spark, data_dir).select("fullVisitorId", "segment")
    hib = hibernation_of(clean(spark, data_dir)).select("fullVisitorId", "hibernating")
    rows = values.join(labels, "fullVisitorId", "left").join(hib, "fullVisitorId", "left") \
        .withColumn("segment", F.coalesce("segment", F.lit("Unscored")))
    per = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("visitors"), F.avg("p_buy").alias("mean_p_buy"),
        F.sum("expected_revenue_dollars").alias("total_value"), F.avg("expected_revenue_dollars").alias("mean_value"),
        F.avg((F.col("visitor_type") == "New").cast("double")).alias("new_share"),
        F.avg(F.col("has_purchased").cast("double")).alias("purchased_share"),
        F.avg(F.coalesce(F.col("hibernating"), F.lit(False)).cast("double")).alias("hibernating_share"))
    total = per.agg(F.sum("total_value").alias("all_value"))
    medians = exact_percentiles(rows, ["segment"], "expected_revenue_dollars", [0.5]).selectExpr("segment", "percentiles[0] AS median_value")
    return per.join(F.broadcast(medians), "segment", "left").crossJoin(F.broadcast(total)).selectExpr(
        "segment", "CAST(visitors AS BIGINT) AS visitors", "mean_p_buy", "total_value", "mean_value", "median_value",
        "CASE WHEN all_value <> 0 THEN total_value / all_value END AS value_share", "new_share", "purchased_share",
        "hibernating_share")


def _overlap(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    l_ = left.select("fullVisitorId").distinct().withColumn("l", F.lit(1))
    r_ = right.select("fullVisitorId").distinct().withColumn("r", F.lit(1))
    return l_.join(r_, "fullVisitorId", "full").agg(
        F.expr("count_if(l = 1 AND r = 1)").alias("in_both"), F.expr("count_if(l = 1 AND r IS NULL)").alias("only_left"),
        F.expr("count_if(l IS NULL AND r = 1)").alias("only_right")).select(F.lit(name).alias("comparison"), "*")


def population_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of history against scored visitors, and of training buyers against validation buyers."""
    sessions = clean(spark, data_dir)
    window = scoring_window(sessions).select("feature_start", "feature_end")
    dated = sessions.crossJoin(F.broadcast(window))
    history = dated.filter("session_date < feature_start")
    scored = dated.filter("session_date >= feature_start AND session_date < feature_end")
    targets = fold_targets_of(sessions, folds_of(sessions)).filter("bought")
    train = targets.filter("split_type = 'TRAIN'")
    val = targets.filter("split_type = 'VAL'")
    return _overlap("history_vs_scored", history, scored).unionByName(_overlap("train_vs_val_buyers", train, val)) \
        .selectExpr("comparison", "CAST(in_both AS BIGINT) AS in_both", "CAST(only_left AS BIGINT) AS only_left",
                    "CAST(only_right AS BIGINT) AS only_right")


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tab of historical segment names against predictive segments, with ALL totals."""
    from sessionlens.plans.segments import _segment_inputs, cluster_profile_of, segment_names_of
    profile, scores, labels = _segment_inputs(spark, data_dir)
    historical = segment_names_of(cluster_profile_of(labels, scores, profile), labels) \
        .select("fullVisitorId", F.col("segment_name").alias("historical"))
    predicted = predictive_segments(spark, data_dir).select("fullVisitorId", F.col("segment").alias("predicted"))
    joined = historical.join(predicted, "fullVisitorId")
    return joined.cube("historical", "predicted").agg(F.grouping_id().alias("g"), F.count(F.lit(1)).alias("visitors")) \
        .selectExpr("CASE WHEN (g & 2) = 2 THEN 'ALL' ELSE historical END AS historical",
                    "CASE WHEN (g & 1) = 1 THEN 'ALL' ELSE predicted END AS predicted",
                    "CAST(visitors AS BIGINT) AS visitors")


def _segment_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predictive segment: visitors and their whole clean-session revenue in dollars."""
    labels = predictive_segments(spark, data_dir).select("fullVisitorId", "segment")
    revenue = clean(spark, data_dir).groupBy("fullVisitorId").agg(F.sum("revenue_micros").alias("rev"))
    return labels.join(revenue, "fullVisitorId", "left").groupBy("segment").agg(
        F.count(F.lit(1)).alias("N"), (F.coalesce(F.sum("rev"), F.lit(0)) / 1e6).alias("revenue"))


def sensitivity_of(money: DataFrame, grid: DataFrame) -> DataFrame:
    """Profit, return and break-even response rate of every segment under every scenario."""
    return money.crossJoin(F.broadcast(grid)).selectExpr(
        "segment", "scenario_id", "CAST(N AS BIGINT) AS N", "revenue", "cac", "gross_margin",
        "revenue * response_rate * gross_margin - N * cac AS profit",
        "CASE WHEN N * cac > 0 THEN (revenue * response_rate * gross_margin - N * cac) / (N * cac) END AS roi",
        "CASE WHEN revenue * gross_margin > 0 THEN least(bround(100 * N * cac / (revenue * gross_margin), 2), 9999D)"
        " ELSE 9999D END AS breakeven_pct",
        "revenue * response_rate * gross_margin - N * cac > 0 AS profitable")


SENSITIVITY_COLUMNS = ["segment", "scenario_id", "N", "revenue", "profit", "roi", "breakeven_pct", "profitable"]


def campaign_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit, return and break-even rate for each predictive segment under the 64-scenario grid."""
    from sessionlens.sources.tables import read_table
    grid = read_table(spark, data_dir, "scenario_grid")
    return sensitivity_of(_segment_money(spark, data_dir), grid).select(*SENSITIVITY_COLUMNS)


def feasibility_of(sensitivity: DataFrame, baselines: DataFrame) -> DataFrame:
    """Per segment, cost and margin: can an experiment detect the break-even rate, and how long would it take?"""
    rows = sensitivity.select("segment", "cac", "gross_margin", "N", "breakeven_pct").dropDuplicates(
        ["segment", "cac", "gross_margin"]).join(
        F.broadcast(baselines.selectExpr("segment_name AS segment", "baseline_rate AS p1", "daily_visitors")),
        "segment", "left")
    n_expr = ("CAST(ceil(pow(1.96D + 0.84D, 2) * (p1 * (1 - p1) + be * (1 - be)) / pow(be - p1, 2)) AS BIGINT)")
    staged = rows.selectExpr("*", "breakeven_pct / 100D AS be").selectExpr(
        "*", f"CASE WHEN be <= p1 OR be >= 1 OR be > 0.2 THEN NULL ELSE {n_expr} END AS n_per_group")
    staged = staged.selectExpr("*", "CAST(ceil(2 * n_per_group / daily_visitors) AS BIGINT) AS days")
    return staged.selectExpr(
        "segment", "cac", "gross_margin", "breakeven_pct", "n_per_group", "days",
        "CAST(ceil(days / 7D) AS BIGINT) AS weeks",
        "CASE WHEN be <= p1 THEN 'profitable at baseline' WHEN be >= 1 THEN 'infeasible' "
        "WHEN be > 0.2 THEN 'unrealistic' WHEN 2 * n_per_group > N THEN 'insufficient sample' "
        "WHEN days <= 30 THEN 'feasible' WHEN days <= 90 THEN 'long' ELSE 'infeasible' END AS verdict")


def ab_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment sample size, duration and verdict per predictive segment, acquisition cost and margin."""
    from sessionlens.sources.tables import read_table
    money = _segment_money(spark, data_dir)
    sens = sensitivity_of(money, read_table(spark, data_dir, "scenario_grid"))
    return feasibility_of(sens, read_table(spark, data_dir, "experiment_baselines"))


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profitable share per segment and margin, top five scenarios by return, and verdict counts."""
    from sessionlens.sources.tables import read_table
    money = _segment_money(spark, data_dir)
    sens = sensitivity_of(money, read_table(spark, data_dir, "scenario_grid"))
    feas = feasibility_of(sens, read_table(spark, data_dir, "experiment_baselines"))
    share = sens.groupBy("segment", "gross_margin").agg(F.avg(F.col("profitable").cast("double")).alias("value")) \
        .selectExpr("'profitable_share' AS kind", "segment", "CAST(gross_margin AS STRING) AS item", "value",
                    "CAST(NULL AS INT) AS rank")
    ranked = sens.withColumn("rank", F.row_number().over(
        Window.partitionBy("segment").orderBy(F.desc_nulls_last("roi"), F.asc("scenario_id"))).cast("int")) \
        .filter("rank <= 5").selectExpr("'top_roi' AS kind", "segment", "CAST(scenario_id AS STRING) AS item",
                                        "roi AS value", "rank")
    verdicts = feas.groupBy("segment", "verdict").agg(F.count(F.lit(1)).cast("double").alias("value")) \
        .selectExpr("'verdict' AS kind", "segment", "verdict AS item", "value", "CAST(NULL AS INT) AS rank")
    return share.unionByName(ranked).unionByName(verdicts)


IMPORTANCE_SHARE = 0.95


def _importance_list(name: str, importances: list[float], features: list[str]) -> list[tuple]:
    order = sorted(zip(features, importances), key=lambda fi: (-fi[1], fi[0]))
    out, cum = [], 0.0
    total = sum(importances) or 1.0
    for rank, (f, imp) in enumerate(order, start=1):
        out.append((name, f, rank, float(imp)))
        cum += imp / total
        if cum >= IMPORTANCE_SHARE - 1e-12:
            break
    return out


def importance_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features chosen by cumulative tree importance for the purchase classifier and the revenue regressor."""
    rows = labelled_rows(spark, data_dir)
    features = [r["feature"] for r in correlation_filter(spark, data_dir).filter("NOT dropped").collect()]
    assembled = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(
        rows.filter("split_type IN ('TRAIN', 'VAL')")).withColumns(
        {"label": F.col("bought").cast("double"), "is_val": F.col("split_type") == "VAL"}).cache()
    lists = []
    buyers = assembled.filter("label = 1").withColumn("label", F.col("target_log_revenue"))
    if not buyers.filter("NOT is_val").isEmpty():
        clf, reg = side_by_side(spark, [
            partial(fit_boosted, GBTClassifier(maxDepth=3, maxIter=CLASSIFIER_ROUNDS, seed=SEEDS[0]), assembled),
            partial(fit_boosted, GBTRegressor(maxDepth=3, maxIter=REGRESSOR_ROUNDS, seed=SEEDS[0]), buyers)])
        lists += _importance_list("classifier", clf.featureImportances.toArray().tolist(), features)
        lists += _importance_list("regressor", reg.featureImportances.toArray().tolist(), features)
    best = {}
    for name, f, rank, imp in lists:
        if f not in best or rank < best[f][0]:
            best[f] = (rank, imp)
    union = sorted(best.items(), key=lambda kv: (kv[1][0], kv[0]))
    lists += [("union", f, i + 1, v[1]) for i, (f, v) in enumerate(union)]
    return spark.createDataFrame(lists, "list string, feature string, rank int, importance double")


def forest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on log target revenue (100 trees, depth 10, 20 rows per leaf) as a baseline; TEST predictions."""
    from pyspark.ml.feature import Imputer, StringIndexer
    sessions = clean(spark, data_dir)
    folds = folds_of(sessions)
    stats = fold_stat_features_of(sessions, folds).join(visitor_velocity_of(sessions, folds), KEYS)
    touch = last_touch_of(sessions, folds).na.fill("missing", list(LAST_TOUCH_ATTRIBUTES))
    rows = stats.join(touch, KEYS).join(fold_targets_of(sessions, folds), KEYS)
    train = rows.filter("split_type = 'TRAIN'")
    cast = [F.col(c).cast("double").alias(c) if c in CANDIDATE_FEATURES else F.col(c) for c in rows.columns]
    imputed, codes = [f"{c}_imp" for c in CANDIDATE_FEATURES], [f"{c}_code" for c in LAST_TOUCH_ATTRIBUTES]
    prepared = Pipeline(stages=[
        Imputer(strategy="median", inputCols=CANDIDATE_FEATURES, outputCols=imputed),
        StringIndexer(inputCols=list(LAST_TOUCH_ATTRIBUTES), outputCols=codes, stringOrderType="alphabetAsc", handleInvalid="keep"),
    ]).fit(train.select(*cast))
    # As plain numbers the codes are ordinal, and a column may have any number of values.
    ordinal = ordinal_codes(codes, prepared.stages[1].labelsArray)
    assembler = VectorAssembler(inputCols=imputed + codes, outputCol="features")
    coded = lambda part: assembler.transform(prepared.transform(part.select(*cast)).withColumns(ordinal))
    forest = RandomForestRegressor(labelCol="target_log_revenue", numTrees=100, maxDepth=10, minInstancesPerNode=20, maxBins=256, seed=SEEDS[0])
    return forest.fit(coded(train)).transform(coded(rows.filter("split_type = 'TEST'"))) \
        .selectExpr("fullVisitorId", "greatest(prediction, 0D) AS prediction")


def ordinal_codes(columns: list[str], labels: list) -> dict[str, F.Column]:
    """Each column of label indexes as a plain number, with -1 for values that were not among the ``labels`` learned."""
    return {c: F.when(F.col(c) < len(known), F.col(c)).otherwise(-1.0) for c, known in zip(columns, labels)}


# The same results stated in DuckDB SQL, used by the tests.
_WINDOW_SQL = """
, win AS (SELECT max(session_date) + 1 - 168 AS ws, max(session_date) + 1 AS we FROM clean)
"""

POPULATION_OVERLAP_SQL = duckdb_sql.with_clean(_modeling.FOLDS_SQL + _modeling._TARGETS_SQL + _WINDOW_SQL + """
, h AS (SELECT DISTINCT fullVisitorId FROM clean, win WHERE session_date < ws),
s AS (SELECT DISTINCT fullVisitorId FROM clean, win WHERE session_date >= ws AND session_date < we),
tb AS (SELECT DISTINCT fullVisitorId FROM tgt WHERE bought AND split_type = 'TRAIN'),
vb AS (SELECT DISTINCT fullVisitorId FROM tgt WHERE bought AND split_type = 'VAL')
SELECT 'history_vs_scored' AS comparison,
       (SELECT count(*) FROM h JOIN s USING (fullVisitorId)) AS in_both,
       (SELECT count(*) FROM h ANTI JOIN s USING (fullVisitorId)) AS only_left,
       (SELECT count(*) FROM s ANTI JOIN h USING (fullVisitorId)) AS only_right
UNION ALL
SELECT 'train_vs_val_buyers', (SELECT count(*) FROM tb JOIN vb USING (fullVisitorId)),
       (SELECT count(*) FROM tb ANTI JOIN vb USING (fullVisitorId)),
       (SELECT count(*) FROM vb ANTI JOIN tb USING (fullVisitorId))
""")

_TRAIN_ROWS_SQL = f"""
WITH st AS ({_modeling.FOLD_STAT_FEATURES_SQL}),
ve AS ({_modeling.VISITOR_VELOCITY_SQL}),
fo AS ({_modeling.TIME_FOLDS_SQL}),
rows AS (SELECT row_number() OVER () AS rid, {', '.join(f'coalesce({c}, 0)::DOUBLE AS {c}' for c in CANDIDATE_FEATURES)}
         FROM st JOIN ve USING (fold, fullVisitorId) JOIN fo USING (fold) WHERE split_type = 'TRAIN'),
long AS (SELECT rid, feature, x FROM rows UNPIVOT (x FOR feature IN ({', '.join(CANDIDATE_FEATURES)}))),
pos AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i + 1})" for i, c in enumerate(CANDIDATE_FEATURES))}) t(feature, p)),
var AS (SELECT feature, var_pop(x) AS variance FROM long GROUP BY feature)
"""

VARIANCE_FILTER_SQL = _TRAIN_ROWS_SQL + f"SELECT feature, variance, variance > {VARIANCE_THRESHOLD} AS kept FROM var"

CORRELATION_FILTER_SQL = _TRAIN_ROWS_SQL + f"""
, kept AS (SELECT feature, p, row_number() OVER (ORDER BY p) AS position FROM var JOIN pos USING (feature)
           WHERE variance > {VARIANCE_THRESHOLD}),
pairs AS (SELECT a.feature, abs(corr(a.x, b.x)) AS c
          FROM long a JOIN kept ka ON ka.feature = a.feature
          JOIN long b ON b.rid = a.rid JOIN kept kb ON kb.feature = b.feature AND kb.p < ka.p
          GROUP BY a.feature, b.feature)
SELECT kept.feature, position::INT AS position, coalesce(max(c), 0) AS max_abs_corr,
       coalesce(max(c), 0) > {CORRELATION_LIMIT} AS dropped
FROM kept LEFT JOIN pairs USING (feature) GROUP BY kept.feature, position
"""

_STATE_COLUMNS = list(EN.GROUPED_COLUMNS + EN.ENCODED_ONLY)

FIT_FEATURE_STATE_SQL = duckdb_sql.with_clean(_modeling.FOLDS_SQL + f"""
, tr AS (SELECT c.* FROM clean c WHERE EXISTS (SELECT 1 FROM folds f WHERE f.split_type = 'TRAIN'
         AND c.session_date >= f.feature_start AND c.session_date < f.feature_end)),
long AS (SELECT column_name, value, revenue_micros
         FROM (SELECT revenue_micros, {', '.join(f'{c}::VARCHAR AS {c}' for c in _STATE_COLUMNS)} FROM tr)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(_STATE_COLUMNS)}))),
stats AS (SELECT column_name, value, count(*) AS n_sessions, sum(revenue_micros) AS revenue FROM long GROUP BY ALL),
nn AS (SELECT *, n_sessions / sum(n_sessions) OVER (PARTITION BY column_name) AS p,
              row_number() OVER (PARTITION BY column_name ORDER BY n_sessions DESC, value) AS n
       FROM stats WHERE value IS NOT NULL),
curve AS (SELECT *, sum(p) OVER w AS cp, sum(p * p) OVER w AS cp2 FROM nn WHERE n <= {EN.MAX_ELBOW}
          WINDOW w AS (PARTITION BY column_name ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
g AS (SELECT *, 1 - cp2 - (1 - cp) ** 2 AS g FROM curve),
d AS (SELECT *, abs(g - lag(g) OVER (PARTITION BY column_name ORDER BY n)) AS diff,
             max(g) OVER (PARTITION BY column_name) - min(g) OVER (PARTITION BY column_name) AS rng,
             max(n) OVER (PARTITION BY column_name) AS nmax FROM g),
t AS (SELECT *, max(diff) OVER (PARTITION BY column_name ORDER BY n
                                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tail FROM d),
elbow AS (SELECT column_name, coalesce(min(n) FILTER (WHERE n >= 2 AND tail < {EN.ELBOW_TOLERANCE} * rng),
                                       max(nmax)) AS keep_n FROM t GROUP BY column_name),
gm AS (SELECT avg(revenue_micros) AS global_mean FROM tr),
ranked AS (SELECT s.*, e.keep_n, row_number() OVER (PARTITION BY s.column_name ORDER BY n_sessions DESC,
                                                    value NULLS LAST) AS rank_all
           FROM stats s LEFT JOIN elbow e USING (column_name))
SELECT column_name, value, n_sessions,
       column_name IN ({', '.join(repr(c) for c in EN.ENCODED_ONLY)}) OR rank_all <= coalesce(keep_n, 1) AS kept,
       CASE WHEN value IS NULL THEN global_mean ELSE revenue / n_sessions END AS encoding
FROM ranked, gm
""")

FOLD_STATE_FEATURES_SQL = fold_state_features_sql(FIT_FEATURE_STATE_SQL)
