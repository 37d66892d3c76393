"""Statistics helpers expressed as Spark aggregates and column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_skewness(x: Column) -> Column:
    """Bias-corrected sample skewness G1 (pandas' ``skew``); null below 3 values or zero variance."""
    n = F.count(x)
    g1 = F.skewness(x)
    return F.when((n >= 3) & (F.var_pop(x) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def text_place(text: Column) -> Column:
    """A number that grows with ``text`` in Spark's string order, from its first six bytes."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double")


def _range_index(value: Column, cuts: list[float]) -> Column:
    """How many of the sorted ``cuts`` lie below ``value``."""
    index = F.lit(0)
    for i, cut in enumerate(cuts):
        index = F.when(value > F.lit(cut), F.lit(i + 1)).otherwise(index)
    return index


def _range_buckets(df: DataFrame, key: Column, n_buckets: int, tie_key: Column | None = None) -> DataFrame:
    """Add ``_bucket``: ranges of ``key`` cut at approximate quantiles (a few numbers on the driver).

    A value that many rows share is a cut itself.  With ``tie_key`` its rows get a range of their own, cut further by that key.
    """
    keyed = df.withColumn("_key", key.cast("double")).withColumn("_tie", F.lit(0.0) if tie_key is None else tie_key.cast("double"))
    quantiles = keyed.approxQuantile(["_key", "_tie"], [i / n_buckets for i in range(1, n_buckets)], 0.001)
    cuts, tie_cuts = (sorted({c for c in found if c is not None and not math.isnan(c)}) for found in quantiles)
    bucket = _range_index(F.col("_key"), cuts)
    if tie_key is not None and cuts:
        within = F.when(F.col("_key").isin(cuts), F.lit(1) + F.coalesce(_range_index(F.col("_tie"), tie_cuts), F.lit(0))).otherwise(F.lit(0))
        bucket = bucket * F.lit(len(tie_cuts) + 2) + within
    return keyed.withColumn("_bucket", F.when(F.col("_key").isNull(), F.lit(-1)).otherwise(bucket)).drop("_tie")


def global_running_sums(df: DataFrame, order: list[Column], sums: dict[str, Column],
                        bucket_key: Column, n_buckets: int = 64, tie_key: Column | None = None) -> DataFrame:
    """Running sums over a total order, without a single-partition window.

    Rows are cut into ranges of ``bucket_key`` (numeric, non-decreasing along
    ``order``); each range gets its local running sums from a window
    partitioned by range, and the totals of all earlier ranges (one small row
    per range) are added back through a broadcast join.  Exact for any order
    that is total (include a tie-breaker).  Where one value may hold many rows,
    ``tie_key`` (numeric, non-decreasing among rows of equal ``bucket_key``)
    spreads them over several ranges.
    """
    bucketed = _range_buckets(df, bucket_key, n_buckets, tie_key)
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(v).alias(f"_t_{k}") for k, v in sums.items()])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}")
                                         for k in sums])
    local = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bucketed.join(F.broadcast(offsets), "_bucket")
    for k, v in sums.items():
        out = out.withColumn(k, F.sum(v).over(local) + F.col(f"_o_{k}"))
    return out.drop("_key", "_bucket", *[f"_o_{k}" for k in sums])


def global_row_number(df: DataFrame, order: list[Column], bucket_key: Column,
                      name: str = "row_number", n_buckets: int = 64, tie_key: Column | None = None) -> DataFrame:
    """Exact 1-based position in a total order (see :func:`global_running_sums`)."""
    return global_running_sums(df, order, {name: F.lit(1)}, bucket_key, n_buckets, tie_key) \
        .withColumn(name, F.col(name).cast("bigint"))


def count_below(values: DataFrame, keys: list[str], value: str = "x", n_buckets: int = 64) -> DataFrame:
    """For every distinct ``value`` per key group: how many rows of the group are strictly smaller.

    Returns (keys..., value, below, n).  Exact, and no window ever spans a
    whole group: distinct values are cut into ranges at approximate quantiles
    (``n_buckets`` cut points per group, broadcast), counted per range, and
    per-range offsets come from a window over the small range table.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = counts.groupBy(*keys).agg(F.percentile_approx(F.col(value).cast("double"), probs, 1000).alias("_cuts"),
                                     F.sum("_cnt").alias("n"))
    bucketed = counts.join(F.broadcast(cuts), keys).withColumn(
        "_b", F.size(F.filter("_cuts", lambda c: c < F.col(value).cast("double"))))
    totals = bucketed.groupBy(*keys, "_b").agg(F.sum("_cnt").alias("_tot"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0))).drop("_tot")
    within = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.join(offsets, keys + ["_b"]).select(
        *keys, value, (F.coalesce(F.sum("_cnt").over(within), F.lit(0)) + F.col("_off")).cast("bigint").alias("below"),
        F.col("n").cast("bigint").alias("n"))


def exact_percentiles(values: DataFrame, keys: list[str], value: str, probabilities: list[float], name: str = "percentiles") -> DataFrame:
    """``(keys..., name)``: interpolated percentiles of each key group as an array, equal to Spark's ``percentile``.

    ``percentile`` gathers all distinct values of a group in one task; this reads them off exact ranks instead, for
    measures that have about as many values as rows.  Nulls are left out.  Without keys there is one row, null without values.
    """
    if not keys:
        return exact_percentiles(values.withColumn("_all", F.lit(1)), ["_all"], value, probabilities, name).agg(F.max(name).alias(name))
    ranks = count_below(values.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("x")), keys)
    at = [(F.col("n") - 1) * F.lit(float(p)) for p in probabilities]
    # The value at position r is the largest one with at most r smaller ones.
    ends = [[F.max(F.when(F.col("below") <= end(place), F.col("x"))) for end in (F.floor, F.ceil)] for place in at]
    found = ranks.groupBy(*keys, "n").agg(*(end.alias(f"_{i}_{side}") for i, pair in enumerate(ends) for side, end in enumerate(pair)))
    low, high = (lambda i: F.col(f"_{i}_0")), (lambda i: F.col(f"_{i}_1"))
    between = [F.when(low(i) == high(i), low(i)).otherwise((F.ceil(place) - place) * low(i) + (place - F.floor(place)) * high(i))
               for i, place in enumerate(at)]
    return found.select(*keys, F.array(*between).alias(name))
