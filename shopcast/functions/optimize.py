"""Small dense minimiser for model fits with a handful of parameters.

BFGS with central-difference gradients and a backtracking line search.  It is
used inside executor tasks (one fit per segment) and on aggregated statistics
on the driver; inputs are already reduced to a size bounded by the calendar.
"""

from __future__ import annotations

import numpy as np


def _grad(f, x, h=1e-6):
    g = np.empty_like(x)
    for i in range(len(x)):
        e = np.zeros_like(x)
        e[i] = h
        g[i] = (f(x + e) - f(x - e)) / (2 * h)
    return g


def minimize(f, x0, max_iter: int = 300, gtol: float = 1e-7, ftol: float = 1e-14):
    """Minimise ``f`` from ``x0``; returns (x, f(x), converged).

    Stops when the largest gradient component is below ``gtol``, or when two
    successive steps each improve f by less than ``ftol * (1 + |f|)``.
    """
    with np.errstate(all="ignore"):
        return _bfgs(f, x0, max_iter, gtol, ftol)


def _bfgs(f, x0, max_iter, gtol, ftol):
    x = np.asarray(x0, dtype=float)
    fx = f(x)
    if not np.isfinite(fx):
        return x, fx, False
    n = len(x)
    H = np.eye(n)
    g = _grad(f, x)
    stalls = 0
    for _ in range(max_iter):
        if np.max(np.abs(g)) < gtol:
            return x, fx, True
        d = -H @ g
        if g @ d >= 0:
            H = np.eye(n)
            d = -g
        step, accepted = 1.0, False
        for _ in range(50):
            xn = x + step * d
            fn = f(xn)
            if np.isfinite(fn) and fn <= fx + 1e-4 * step * (g @ d):
                accepted = True
                break
            step *= 0.5
        if not accepted:
            return x, fx, np.max(np.abs(g)) < 1e-5
        gn = _grad(f, xn)
        s, y = xn - x, gn - g
        sy = s @ y
        if sy > 1e-12:
            rho = 1.0 / sy
            I = np.eye(n)
            H = (I - rho * np.outer(s, y)) @ H @ (I - rho * np.outer(y, s)) + rho * np.outer(s, s)
        stalls = stalls + 1 if fx - fn < ftol * (1.0 + abs(fx)) else 0
        x, fx, g = xn, fn, gn
        if stalls >= 2:
            return x, fx, np.max(np.abs(g)) < 1e-5
    return x, fx, False
