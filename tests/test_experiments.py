"""Read-out of made-up A/B tests, against the formulas written out in plain Python."""

from __future__ import annotations

import math
import random

import pytest

from sessionlens.operators.experiments import read_out

SCHEMA = "fullVisitorId string, treated boolean, has_action_2 boolean, has_action_3 boolean, has_action_5 boolean, has_action_6 boolean, revenue_micros bigint"


def expected(rows, treated):
    """Visitors, rate and variance of add to cart."""
    visitors = {}
    for visitor, group, viewed, added, *_ in rows:
        if group is treated and viewed:
            x, n = visitors.get(visitor, (0, 0))
            visitors[visitor] = (x + added, n + 1)
    k, total = len(visitors), sum(n for _, n in visitors.values())
    rate = sum(x for x, _ in visitors.values()) / total
    return k, rate, k / (k - 1) * sum((x - rate * n) ** 2 for x, n in visitors.values()) / total**2


def test_matches_the_formulas_with_dependent_sessions(spark):
    rng = random.Random(5)
    rows = []
    for v in range(300):
        treated, taste = rng.choice([True, False, None]), rng.random()
        rows += [(f"v{v}", treated, rng.random() < 0.8, rng.random() < taste, False, False, 0) for _ in range(rng.randint(1, 9))]
    found = {row["metric"]: row for row in read_out(spark.createDataFrame(rows, SCHEMA)).collect()}
    (k0, r0, v0), (k1, r1, v1) = expected(rows, False), expected(rows, True)
    row, error = found["add_to_cart"], math.sqrt(v0 + v1)
    assert (row["control_visitors"], row["treatment_visitors"]) == (k0, k1)
    assert [row["difference"], row["std_error"], row["ci_low"]] == pytest.approx([r1 - r0, error, r1 - r0 - 1.96 * error])
    assert row["p_value"] == pytest.approx(math.erfc(abs((r1 - r0) / error) / math.sqrt(2)))
    assert found["checkout_success"]["control_visitors"] == 0 and found["checkout_success"]["difference"] is None


def test_a_clear_loss_is_a_regression(spark):
    rows = [(f"{group}{v}", group, True, v % 10 < (2 if group else 8), False, False, 0) for group in (True, False) for v in range(200)]
    row = read_out(spark.createDataFrame(rows, SCHEMA)).first()
    assert row["regressed"] is True and row["difference"] == pytest.approx(-0.6)


def test_no_spread_and_lone_visitors_give_no_p_value(spark):
    # One cart in three views for everybody: the spread is zero, though a third can't be written exactly.
    even = [(f"{group}{v}", group, True, i == 0, False, False, 0) for group in (True, False) for v in range(7) for i in range(3)]
    row = read_out(spark.createDataFrame(even, SCHEMA)).first()
    assert (row["std_error"], row["p_value"], row["regressed"], row["ci_low"]) == (0.0, None, None, 0.0)
    lone = read_out(spark.createDataFrame(even[:3] + even[-6:], SCHEMA)).first()
    assert lone["treatment_rate"] is not None and lone["std_error"] is None
    assert [row["control_rate"] for row in read_out(spark.createDataFrame([], SCHEMA)).collect()] == [None] * 3
