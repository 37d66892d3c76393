"""Read-out of A/B tests in which visitors, not sessions, were assigned to a group."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Metric -> (whole-number numerator of a session, sessions that count, units of the numerator in one unit of the metric).
SHOP_METRICS = {
    "add_to_cart": ("CAST(has_action_3 AS INT)", "has_action_2", 1),
    "checkout_success": ("CAST(has_action_6 AS INT)", "has_action_5", 1),
    "revenue_per_view": ("revenue_micros", "has_action_2", 1_000_000),
}
READOUT_SCHEMA = ("metric string, control_visitors bigint, treatment_visitors bigint, control_rate double, treatment_rate double, difference double, "
                  "std_error double, ci_low double, ci_high double, p_value double, regressed boolean")
Z_95 = 1.96
SIGNIFICANT = 0.05


def _rate_and_variance(sums: Row | None, units: int) -> tuple[int, Fraction | None, Fraction | None]:
    """Visitors, rate and its variance (ratio of sums over visitors), without rounding."""
    if sums is None:
        return 0, None, None
    k, n, x = sums["visitors"], int(sums["n"]), int(sums["x"])
    rate = Fraction(x, n)
    spread = int(sums["xx"]) - 2 * rate * int(sums["xn"]) + rate * rate * int(sums["nn"])
    return k, rate / units, Fraction(k, k - 1) * spread / n**2 / units**2 if k > 1 else None


def read_out(sessions: DataFrame, metrics: dict[str, tuple[str, str, int]] = SHOP_METRICS) -> DataFrame:
    """Per metric: rate of the treatment against the control group, with an interval and a two-sided normal test.

    ``sessions`` has ``fullVisitorId``, ``treated`` (null: not in the test) and the columns that the metrics name.  A
    visitor's sessions depend on one another, so the variance is taken over visitors.  Six sums for each metric and group
    come to the driver and are evaluated there exactly: groups without any spread get no p-value, and not one from rounding.
    A value that can't be told (an empty group, fewer than two visitors) is null, and so is all that follows from it.
    """
    entries = ", ".join(f"named_struct('metric', '{name}', 'eligible', {eligible}, 'x', CAST({x} AS BIGINT))" for name, (x, eligible, _) in metrics.items())
    visitors = sessions.filter("treated IS NOT NULL").selectExpr("fullVisitorId", "treated", f"inline(array({entries}))").filter("eligible") \
        .groupBy("metric", "treated", "fullVisitorId").agg(F.count(F.lit(1)).cast("decimal(18, 0)").alias("n"), F.sum("x").cast("decimal(18, 0)").alias("x"))
    sums = visitors.groupBy("metric", "treated").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("n").alias("n"), F.sum("x").alias("x"), F.sum(F.expr("x * x")).alias("xx"),
        F.sum(F.expr("x * n")).alias("xn"), F.sum(F.expr("n * n")).alias("nn"))
    found = {(row["metric"], row["treated"]): row for row in sums.collect()}
    return sessions.sparkSession.createDataFrame(
        [(name, *_compare(*(_rate_and_variance(found.get((name, treated)), units) for treated in (False, True))))
         for name, (_, _, units) in metrics.items()], READOUT_SCHEMA).coalesce(1)


def _compare(control: tuple, treatment: tuple) -> tuple:
    (k0, rate0, variance0), (k1, rate1, variance1) = control, treatment
    number = lambda value: None if value is None else float(value)
    difference = None if rate0 is None or rate1 is None else float(rate1 - rate0)
    error = None if variance0 is None or variance1 is None else math.sqrt(variance0 + variance1)
    low, high = (None, None) if error is None else (difference - Z_95 * error, difference + Z_95 * error)
    p_value = math.erfc(abs(difference / error) / math.sqrt(2)) if error else None
    return (k0, k1, number(rate0), number(rate1), difference, error, low, high, p_value,
            None if p_value is None else difference < 0 and p_value < SIGNIFICANT)
