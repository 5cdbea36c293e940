"""Special functions as Spark column expressions and as NumPy array functions.

Spark SQL has no log-gamma or hypergeometric function, so the scoring formulas
of the purchase and spend models build them from arithmetic, the long series in
NumPy.  Log-gamma uses the Lanczos approximation (g = 7, nine coefficients),
accurate to about 1e-15 for positive arguments; smaller arguments are shifted up
by two with the recurrence lgamma(x) = lgamma(x + 2) - ln(x) - ln(x + 1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanczos approximation coefficients for g = 7, n = 9 (published constants).
LANCZOS_G = 7.0
LANCZOS_COEFFS = (
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
)
HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
#: A task forgets the series it has summed when they are more than this.
MOST_KNOWN = 200_000


def _lanczos_col(x: Column) -> Column:
    """log-gamma for x >= 0.5."""
    z = x - 1.0
    series = F.lit(LANCZOS_COEFFS[0])
    for i, c in enumerate(LANCZOS_COEFFS[1:], start=1):
        series = series + F.lit(c) / (z + float(i))
    t = z + (LANCZOS_G + 0.5)
    return F.lit(HALF_LOG_2PI) + (z + 0.5) * F.log(t) - t + F.log(series)


def lgamma(x: Column) -> Column:
    """Log-gamma of a positive argument, as a column expression."""
    x = x.cast("double")
    return F.when(
        x >= 0.5, _lanczos_col(x)
    ).otherwise(_lanczos_col(x + 2.0) - F.log(x) - F.log(x + 1.0))


def lbeta(x: Column, y: Column) -> Column:
    """Log of the beta function B(x, y) for positive arguments."""
    return lgamma(x) + lgamma(y) - lgamma(x + y)


def hyp2f1_series(a: Column, b: Column, c: Column, z: Column, terms: Column) -> Column:
    """Gauss series 2F1(a, b; c; z) summed over ``terms`` terms after the first.

    The series starts at 1 and each term is the previous one times
    (a + j)(b + j) z / ((c + j)(j + 1)).  Rows of a task with equal arguments
    are summed once, many terms at a time.
    """
    return F.pandas_udf(_series_of_task, "double")(a, b, c, z, terms)


def _series_of_task(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    known: dict[tuple, float] = {}
    for batch in batches:
        yield _series_of_batch(*batch, known=known)
        if len(known) > MOST_KNOWN:
            known.clear()


def _series_of_batch(a, b, c, z, terms, known: dict[tuple, float] | None = None) -> pd.Series:
    """The sums of one batch; those in ``known`` are taken from there, and new ones are added to it."""
    known = {} if known is None else known
    rows = pd.DataFrame({"a": a, "b": b, "c": c, "z": z, "terms": terms})
    at = rows.groupby(list(rows), sort=False, dropna=False).ngroup()
    distinct = rows[~at.duplicated()].to_numpy(float)
    keys = list(map(tuple, distinct.tolist()))
    sums = np.array([known.get(key, np.nan) for key in keys])
    new = np.array([key not in known for key in keys], bool)
    if new.any():
        sums[new] = hyp2f1_np(*distinct[new].T)
        known.update(zip(keys, sums.tolist()))
    return pd.Series(sums[at.to_numpy()])


def hyp2f1_np(a, b, c, z, terms, block: int = 128) -> np.ndarray:
    """``hyp2f1_series`` for arrays of arguments."""
    a, b, c, z, terms = (np.asarray(v, dtype=float)[:, None] for v in (a, b, c, z, terms))
    term, total = np.ones(len(a)), np.ones(len(a))
    for start in range(0, int(terms.max(initial=0)), block):
        j = np.arange(start, start + block, dtype=float)
        ratio = np.where(j < terms, (a + j) * (b + j) * z / ((c + j) * (j + 1.0)), 0.0)
        ratio[:, 0] *= term
        found = np.cumprod(ratio, axis=1)
        term, total = found[:, -1], total + found.sum(axis=1)
    return total


def series_terms(z: Column, tol: float = 1e-15, most: int = 20_000_000) -> Column:
    """Number of 2F1 terms needed for a ratio tending to ``z``: enough for z^n < tol.

    A ``z`` so close to 1 that it needs more than ``most`` raises an error.
    """
    need = F.ceil(F.lit(math.log(tol)) / F.log(z)) + 40
    return (
        F.when((z <= 0) | z.isNull(), F.lit(1))
        .when(need > most, F.raise_error(F.lit("alpha is too small for the series of expected purchases")).cast("int"))
        .otherwise(F.greatest(need, F.lit(40)))
        .cast("int")
    )


def lgamma_np(x) -> np.ndarray:
    """Vectorised log-gamma for positive arguments (same Lanczos scheme)."""
    x = np.asarray(x, dtype=float)
    small = x < 0.5
    xs = np.where(small, x + 2.0, x)
    z = xs - 1.0
    series = np.full_like(z, LANCZOS_COEFFS[0])
    for i, c in enumerate(LANCZOS_COEFFS[1:], start=1):
        series = series + c / (z + i)
    t = z + LANCZOS_G + 0.5
    out = HALF_LOG_2PI + (z + 0.5) * np.log(t) - t + np.log(series)
    return np.where(small, out - np.log(x) - np.log(x + 1.0), out)


def erfc_np(x) -> np.ndarray:
    """Vectorised complementary error function (``math.erfc`` per element)."""
    return np.vectorize(math.erfc, otypes=[float])(np.asarray(x, dtype=float))
