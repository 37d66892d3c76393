"""Lifetime-value fits: the Spark likelihood matches a direct computation and the fit is a minimum."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlens.functions.optimize import digamma
from sessionlens.operators import lifetime_value as LV
from sessionlens.plans import lifetime
from sessionlens.plans.modeling import folds_of


def bgnbd_ll(params, rows):
    r, alpha, a, b = params
    total = 0.0
    for x, tx, t in rows:
        la = -(r + x) * math.log(alpha + t)
        terms = [la]
        if x > 0:
            terms.append(math.log(a) - math.log(b + x - 1) - (r + x) * math.log(alpha + tx))
        m = max(terms)
        total += (math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b)
                  + math.lgamma(b + x) - math.lgamma(b) - math.lgamma(a + b + x)
                  + m + math.log(sum(math.exp(v - m) for v in terms)))
    return total


def _simulated_buyers(seed=3, n=400):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        lam, p = rng.gamma(0.8, 1 / 20.0), rng.beta(1.2, 3.0)
        t_end, t, times = float(rng.integers(60, 300)), 0.0, []
        while True:
            t += rng.exponential(1 / lam)
            if t > t_end:
                break
            times.append(t)
            if rng.random() < p:
                break
        x = len(times)
        rows.append((x, int(times[-1]) if x else 0, int(t_end)))
    return rows


def test_digamma_against_known_values():
    assert math.isclose(digamma(1.0), -0.5772156649015329, rel_tol=1e-10)
    assert math.isclose(digamma(0.5), -1.9635100260214235, rel_tol=1e-10)


def test_bgnbd_fit_is_a_penalised_minimum(spark):
    rows = _simulated_buyers()
    df = spark.createDataFrame(rows, "x int, t_x int, T int")
    fit = LV.fit_bgnbd(df)
    scale = max(t for _, _, t in rows)
    scaled = [(x, tx / scale, t / scale) for x, tx, t in rows]

    def objective(theta):
        r, alpha, a, b = np.exp(theta)
        return -bgnbd_ll((r, alpha, a, b), scaled) / len(rows) + LV.PENALTY * float(theta @ theta)

    best = np.log([fit.r, fit.alpha / scale, fit.a, fit.b])
    f0 = objective(best)
    rng = np.random.default_rng(0)
    for _ in range(20):
        assert objective(best + rng.normal(0, 0.02, 4)) >= f0 - 1e-9
    unpenalised_days = -bgnbd_ll((fit.r, fit.alpha, fit.a, fit.b), rows)
    assert math.isclose(fit.neg_log_likelihood, unpenalised_days, rel_tol=1e-6)
    assert fit.n_buyers == len(rows)


def test_gamma_gamma_without_repeat_buyers_gives_nulls(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 0.0)], "x int, m double")
    fit = LV.fit_gamma_gamma(df)
    assert fit.p is None and fit.n_repeat_buyers == 0


def gg_ll(params, rows):
    p, q, v = params
    return sum(math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(v)
               + (p * x - 1) * math.log(m) + p * x * math.log(x) - (p * x + q) * math.log(x * m + v)
               for x, m in rows)


@pytest.mark.parametrize("unit", [1, 1_000_000])  # spend in dollars and in millionths
def test_gamma_gamma_fit_is_a_penalised_minimum(spark, unit):
    rng = np.random.default_rng(5)
    rows = [(int(rng.integers(1, 8)), unit * float(rng.gamma(6.0, 1 / rng.gamma(3.0, 1 / 15.0)))) for _ in range(300)]
    fit = LV.fit_gamma_gamma(spark.createDataFrame(rows, "x int, m double"))

    def objective(theta):
        return -gg_ll(np.exp(theta), rows) / len(rows) + LV.PENALTY * float(theta @ theta)

    best = np.log([fit.p, fit.q, fit.v])
    f0 = objective(best)
    rng2 = np.random.default_rng(1)
    for _ in range(20):
        assert objective(best + rng2.normal(0, 0.02, 3)) >= f0 - 1e-9
    assert math.isclose(fit.neg_log_likelihood, -gg_ll((fit.p, fit.q, fit.v), rows), rel_tol=1e-6)


def test_forecast_reads_saved_parameters(spark, sf_tiny, monkeypatch):
    saved = lifetime.bgnbd_fit(spark, sf_tiny).collect() + lifetime.gamma_gamma_fit(spark, sf_tiny).collect()

    def no_fit(*_):
        raise AssertionError("fitted again")

    monkeypatch.setattr(lifetime.LV, "fit_bgnbd", no_fit)
    monkeypatch.setattr(lifetime.LV, "fit_gamma_gamma", no_fit)
    assert lifetime.bgnbd_fit(spark, sf_tiny).collect() + lifetime.gamma_gamma_fit(spark, sf_tiny).collect() == saved
    assert all(0 <= row["p_alive"] <= 1 for row in lifetime.clv_forecast(spark, sf_tiny).collect())


def test_few_buyers_are_forecast_by_several_tasks(spark):
    sessions = spark.range(450).selectExpr("CAST(id AS STRING) AS fullVisitorId", "date_add(DATE'2020-01-01', CAST(id AS INT)) AS session_date",
                                           "1000000L AS revenue_micros")
    found = lifetime.clv_forecast_of(sessions, folds_of(sessions), LV.BgNbd(0.8, 20.0, 1.2, 3.0, 0, 0.0), LV.GammaGamma(None, None, None, 0, None))
    assert found.select(F.spark_partition_id()).distinct().count() > 1
