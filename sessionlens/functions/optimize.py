"""Small numeric helpers for fitting a handful of parameters against Spark-computed sums."""

from __future__ import annotations

import math

import numpy as np


def digamma(x: float) -> float:
    """psi(x) for x > 0: recurrence up to 6, then the asymptotic series."""
    result = 0.0
    while x < 6.0:
        result -= 1.0 / x
        x += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    return result + math.log(x) - 0.5 * inv - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (
        1 / 240 - inv2 * 5 / 660))))


def bfgs(fun_grad, x0: np.ndarray, max_iter: int = 200, gtol: float = 1e-6, ftol: float = 1e-12):
    """Minimise ``fun_grad(x) -> (f, g)`` with BFGS and a backtracking (Armijo) line search."""
    x = np.asarray(x0, dtype=float)
    f, g = fun_grad(x)
    h = np.eye(len(x))
    for _ in range(max_iter):
        if not np.all(np.isfinite(g)) or np.linalg.norm(g, np.inf) < gtol:
            break
        direction = -h @ g
        if g @ direction >= 0:
            h = np.eye(len(x))
            direction = -g
        step, accepted = 1.0, False
        while step > 1e-12:
            x_new = x + step * direction
            f_new, g_new = fun_grad(x_new)
            if np.isfinite(f_new) and f_new <= f + 1e-4 * step * (g @ direction):
                accepted = True
                break
            step *= 0.5
        if not accepted:
            break
        s, y = x_new - x, g_new - g
        improvement = f - f_new
        x, f, g = x_new, f_new, g_new
        sy = s @ y
        if sy > 1e-12:
            rho = 1.0 / sy
            eye = np.eye(len(x))
            h = (eye - rho * np.outer(s, y)) @ h @ (eye - rho * np.outer(y, s)) + rho * np.outer(s, s)
        if abs(improvement) <= ftol * max(1.0, abs(f)):
            break
    return x, f
