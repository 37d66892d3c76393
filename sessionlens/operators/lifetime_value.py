"""BG/NBD purchase and gamma-gamma spend models (Fader, Hardie and Lee 2005; Fader and Hardie 2013).

Fitting is penalised maximum likelihood over log-parameters.  The buyer
table stays in Spark: each optimiser step is one aggregation returning the
likelihood and its gradient.  The log-gamma terms depend on the parameters
and on the repeat count x only, so they are evaluated on the driver from the
per-x buyer counts (x is bounded by the number of days in the window).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.optimize import bfgs, digamma
from sessionlens.session import packed

PENALTY = 0.01


@dataclass
class BgNbd:
    r: float
    alpha: float
    a: float
    b: float
    n_buyers: int
    neg_log_likelihood: float


@dataclass
class GammaGamma:
    p: float | None
    q: float | None
    v: float | None
    n_repeat_buyers: int
    neg_log_likelihood: float | None


#: Parameters outside these bounds overflow the likelihood; a search never needs to go there.
LOG_RANGE = 60.0


def _out_of_range(theta) -> bool:
    return not np.all(np.abs(theta) < LOG_RANGE)


def _x_counts(weighted: DataFrame) -> list[tuple[int, float]]:
    """(x, buyers) pairs from a weighted table: one per distinct repeat count (at most one per day)."""
    return [(int(r[0]), float(r[1])) for r in weighted.groupBy("x").agg(F.sum("w")).collect()]


def fit_bgnbd(summary: DataFrame, penalty: float = PENALTY) -> BgNbd:
    """Fit (r, alpha, a, b) on a table with columns x, t_x, T (days); times are scaled by 1/max T."""
    weighted = packed(summary.groupBy("x", "t_x", "T").agg(F.count(F.lit(1)).cast("double").alias("w")))
    stats = weighted.agg(F.sum("w").alias("n"), F.max("T").alias("max_t")).first()
    n, scale = float(stats["n"] or 0), float(stats["max_t"] or 1.0) or 1.0
    if n == 0:
        weighted.unpersist()
        return BgNbd(float("nan"), float("nan"), float("nan"), float("nan"), 0, float("nan"))
    xs = _x_counts(weighted)
    scaled = weighted.selectExpr("x", f"t_x / {scale} AS tx", f"T / {scale} AS tt", "w")
    objective = bgnbd_objective(scaled, xs, n, penalty)
    theta, _ = bfgs(objective, np.zeros(4))
    r, alpha, a, b = np.exp(theta)
    f_pen, _ = objective(theta)
    nll = f_pen - penalty * float(theta @ theta)
    weighted.unpersist()
    # Back in days, each buyer's log-likelihood shifts by -x ln(scale).
    repeat_days = sum(x * c for x, c in xs)
    return BgNbd(float(r), float(alpha * scale), float(a), float(b), int(n),
                 float(nll * n + math.log(scale) * repeat_days))


def bgnbd_objective(scaled: DataFrame, xs: list[tuple[int, float]], n: float, penalty: float = PENALTY):
    """Penalised mean negative log-likelihood and gradient over log-parameters (one aggregation per call)."""

    def data_terms(r, alpha, a, b):
        ra = f"({r} + x)"
        la = f"(-{ra} * ln({alpha} + tt))"
        lb = f"(CASE WHEN x > 0 THEN ln({a}) - ln({b} + x - 1) - {ra} * ln({alpha} + tx) END)"
        m = f"greatest({la}, coalesce({lb}, {la}))"
        ea, eb = f"exp({la} - {m})", f"coalesce(exp({lb} - {m}), 0D)"
        d = f"({m} + ln({ea} + {eb}))"
        wa, wb = f"({ea} / ({ea} + {eb}))", f"({eb} / ({ea} + {eb}))"
        return scaled.agg(
            F.expr(f"sum(w * {d})").alias("d"),
            F.expr(f"sum(w * ({wa} * -ln({alpha} + tt) + {wb} * -ln({alpha} + tx)))").alias("dr"),
            F.expr(f"sum(w * ({wa} * -{ra} / ({alpha} + tt) + {wb} * -{ra} / ({alpha} + tx)))").alias("dalpha"),
            F.expr(f"sum(w * {wb} / {a})").alias("da"),
            F.expr(f"sum(w * {wb} * CASE WHEN x > 0 THEN -1D / ({b} + x - 1) ELSE 0D END)").alias("db"),
        ).first()

    def objective(theta):
        if _out_of_range(theta):
            return math.inf, np.zeros(4)
        r, alpha, a, b = np.exp(theta)
        t = data_terms(r, alpha, a, b)
        ll = t["d"] + n * r * math.log(alpha)
        g = np.array([t["dr"] + n * math.log(alpha), t["dalpha"] + n * r / alpha, t["da"], t["db"]])
        for x, c in xs:
            ll += c * (math.lgamma(r + x) - math.lgamma(r) + math.lgamma(a + b) + math.lgamma(b + x)
                       - math.lgamma(b) - math.lgamma(a + b + x))
            g[0] += c * (digamma(r + x) - digamma(r))
            g[2] += c * (digamma(a + b) - digamma(a + b + x))
            g[3] += c * (digamma(a + b) + digamma(b + x) - digamma(b) - digamma(a + b + x))
        f = -ll / n + penalty * float(theta @ theta)
        grad = -(g * np.exp(theta)) / n + 2 * penalty * theta
        return f, grad

    return objective


def fit_gamma_gamma(summary: DataFrame, penalty: float = PENALTY) -> GammaGamma:
    """Fit (p, q, v) on repeat buyers: columns x (> 0) and m (mean repeat spend, > 0)."""
    rows = packed(summary.filter("x > 0 AND m > 0").groupBy("x", "m").agg(F.count(F.lit(1)).cast("double").alias("w")))
    const = rows.agg(F.sum("w").alias("n"), F.expr("sum(w * x * ln(m))").alias("xlnm"),
                     F.expr("sum(w * ln(m))").alias("lnm"), F.expr("sum(w * x * ln(x))").alias("xlnx"),
                     F.expr("sum(w * m)").alias("m")).first()
    n = float(const["n"] or 0)
    if n == 0:
        rows.unpersist()
        return GammaGamma(None, None, None, 0, None)
    xs = _x_counts(rows)

    def objective(theta):
        if _out_of_range(theta):
            return math.inf, np.zeros(3)
        p, q, v = np.exp(theta)
        t = rows.agg(F.expr(f"sum(w * x * ln(x * m + {v}))").alias("s1"),
                     F.expr(f"sum(w * ln(x * m + {v}))").alias("s2"),
                     F.expr(f"sum(w * x / (x * m + {v}))").alias("s3"),
                     F.expr(f"sum(w / (x * m + {v}))").alias("s4")).first()
        ll = (q * math.log(v) * n + p * const["xlnm"] - const["lnm"] + p * const["xlnx"]
              - p * t["s1"] - q * t["s2"])
        g = np.array([const["xlnm"] + const["xlnx"] - t["s1"], n * math.log(v) - t["s2"],
                      n * q / v - p * t["s3"] - q * t["s4"]])
        for x, c in xs:
            ll += c * (math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q))
            g[0] += c * x * (digamma(p * x + q) - digamma(p * x))
            g[1] += c * (digamma(p * x + q) - digamma(q))
        f = -ll / n + penalty * float(theta @ theta)
        return f, -(g * np.exp(theta)) / n + 2 * penalty * theta

    # Spend may be in cents or in millionths: v starts at its scale.
    theta, _ = bfgs(objective, np.array([0.0, 0.0, math.log(const["m"] / n)]))
    p, q, v = np.exp(theta)
    f, _ = objective(theta)
    rows.unpersist()
    return GammaGamma(float(p), float(q), float(v), int(n), float((f - penalty * float(theta @ theta)) * n))


def _hyp2f1_sql(a: str, b: str, c: str, z: str) -> str:
    """Gauss series 2F1(a, b; c; z) for 0 < z < 1, summed with a running term until the rest is below double precision.

    Term j behaves like j^p z^j with p = a + b - c - 1, which bounds the number of terms that each row needs.
    """
    p, fall = f"greatest({a} + {b} - {c} - 1, 0D)", f"(-ln({z}))"
    terms = f"CAST(ceil((40 + 2 * {p} * ln(2 + (40 + {p}) / {fall})) / {fall}) AS INT)"
    return (f"aggregate(sequence(0, {terms}), named_struct('t', 1D, 's', 0D), "
            f"(acc, j) -> named_struct('t', acc.t * ({a} + j) * ({b} + j) / (({c} + j) * (j + 1)) * {z}, "
            f"'s', acc.s + acc.t), acc -> acc.s)")


def clv_columns(bg: BgNbd, gg: GammaGamma, horizon: int = 92) -> list[str]:
    """SQL for p_alive, expected purchases over ``horizon`` days and expected spend, from x, t_x, T, m."""
    r, alpha, a, b = bg.r, bg.alpha, bg.a, bg.b
    p_alive = (f"CASE WHEN x > 0 THEN try_divide(1D, 1D + try_divide({a}, {b} + x - 1) * exp(({r} + x) * "
               f"(ln({alpha} + T) - ln({alpha} + t_x)))) ELSE 1D END")
    z = f"({horizon}D / ({alpha} + T + {horizon}))"
    # (1-z)^(r+x) 2F1(r+x, b+x; a+b+x-1; z) = (1-z)^(a-1) 2F1(a+b-1-r, a-1; a+b+x-1; z), stable for large x.
    tail = (f"pow(1D - {z}, {a} - 1) * " + _hyp2f1_sql(f"({a} + {b} - 1 - {r})", f"({a} - 1)",
                                                        f"({a} + {b} + x - 1)", z))
    expected = f"({p_alive}) * try_divide({a} + {b} + x - 1, {a} - 1) * (1D - {tail})"
    if gg.p is None:
        monetary = "0D"
    else:
        monetary = f"CASE WHEN x > 0 THEN try_divide({gg.p} * ({gg.v} + x * m), {gg.p} * x + {gg.q} - 1) ELSE 0D END"
    return [f"{p_alive} AS p_alive", f"{expected} AS expected_purchases_92d", f"{monetary} AS expected_monetary"]
