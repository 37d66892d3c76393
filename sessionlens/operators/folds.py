"""Sliding time folds and leakage-safe per-fold visitor features.

Folds are a tiny table (one row per fold).  Sessions are assigned to the
folds whose window contains them by arithmetic on the date (an ``explode`` of
at most ceil(window / slide) fold ids), so there is no range join and no
nested loop; features for all folds come from one ``groupBy(fold, visitor)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.session import small_table


@dataclass(frozen=True)
class FoldSpec:
    """Window lengths in days: features, then targets, sliding by ``slide_days``."""

    feature_days: int = 168
    target_days: int = 92
    slide_days: int = 60
    min_folds: int = 3


def fold_schedule(dates: DataFrame, spec: FoldSpec = FoldSpec(), date_col: str = "session_date") -> DataFrame:
    """Fold table: fold, feature/target window bounds (half-open) and split type.

    Folds are kept while target_end < max date.  The last fold is TEST, the one
    before VAL, the rest TRAIN.  Raises when fewer than ``spec.min_folds`` fit.
    """
    span = dates.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))
    total = spec.feature_days + spec.target_days
    folds = span.selectExpr(
        "min_date", "max_date",
        f"CASE WHEN datediff(max_date, min_date) > {total} THEN "
        f"CAST(ceil((datediff(max_date, min_date) - {total}) / {spec.slide_days}D) AS INT) ELSE 0 END AS n_folds")
    folds = folds.selectExpr("min_date", "n_folds", "explode(sequence(1, greatest(n_folds, 1))) AS fold") \
        .filter("fold <= n_folds").selectExpr(
            "fold", f"date_add(min_date, {spec.slide_days} * (fold - 1)) AS feature_start", "n_folds")
    folds = folds.selectExpr(
        "CAST(fold AS INT) AS fold", "feature_start",
        f"date_add(feature_start, {spec.feature_days}) AS feature_end",
        f"date_add(feature_start, {spec.feature_days}) AS target_start",
        f"date_add(feature_start, {total}) AS target_end",
        "CASE WHEN fold = n_folds THEN 'TEST' WHEN fold = n_folds - 1 THEN 'VAL' ELSE 'TRAIN' END AS split_type")
    rows = folds.collect()
    if len(rows) < spec.min_folds:
        raise ValueError(f"only {len(rows)} folds fit the date span; at least {spec.min_folds} are needed")
    return small_table(dates.sparkSession, rows, folds.schema)


def _window_ids(date_col: str, offset_days: int, length_days: int, spec: FoldSpec) -> str:
    """SQL array of fold ids whose window [origin + offset + slide(k-1), +length) holds the date."""
    d = f"datediff({date_col}, _origin) - {offset_days}"
    lo = f"greatest(1, CAST(ceil(({d} - {length_days} + 1) / {spec.slide_days}D) AS INT) + 1)"
    hi = f"least(_n_folds, CAST(floor(({d}) / {spec.slide_days}D) AS INT) + 1)"
    return f"CASE WHEN {date_col} IS NOT NULL AND {lo} <= {hi} THEN sequence({lo}, {hi}) ELSE array() END"


def assign_windows(sessions: DataFrame, folds: DataFrame, which: str = "feature",
                   spec: FoldSpec = FoldSpec(), date_col: str = "session_date") -> DataFrame:
    """One row per (session, fold) for every fold whose ``which`` window holds the session.

    Adds ``fold`` and the fold's bounds and split type (from the broadcast fold
    table, a handful of rows).
    """
    params = folds.agg(F.min("feature_start").alias("_origin"), F.max("fold").alias("_n_folds"))
    offset, length = (0, spec.feature_days) if which == "feature" else (spec.feature_days, spec.target_days)
    ids = _window_ids(date_col, offset, length, spec)
    exploded = sessions.crossJoin(F.broadcast(params)).selectExpr("*", f"explode({ids}) AS fold") \
        .drop("_origin", "_n_folds")
    return exploded.join(F.broadcast(folds), "fold")


def in_any_window(sessions: DataFrame, folds: DataFrame, fold_ids: list[int], which: str = "feature",
                  spec: FoldSpec = FoldSpec(), date_col: str = "session_date") -> DataFrame:
    """Sessions lying in the ``which`` window of at least one of ``fold_ids``, each row once (a filter, no shuffle)."""
    params = folds.agg(F.min("feature_start").alias("_origin"), F.max("fold").alias("_n_folds"))
    offset, length = (0, spec.feature_days) if which == "feature" else (spec.feature_days, spec.target_days)
    ids = _window_ids(date_col, offset, length, spec)
    wanted = ", ".join(str(int(i)) for i in fold_ids) or "NULL"
    return sessions.crossJoin(F.broadcast(params)).filter(F.expr(f"exists({ids}, k -> k IN ({wanted}))")) \
        .drop("_origin", "_n_folds")
