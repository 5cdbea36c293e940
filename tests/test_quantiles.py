"""Exact banded quantiles against NumPy's linear interpolation."""

import numpy as np
import pytest

from shopcast.operators.lines import quantile_row

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 0.9999, 0.99995, 1.0]


@pytest.mark.parametrize("n,seed", [(1, 0), (2, 1), (7, 2), (5000, 3), (40000, 4), (120000, 5)])
def test_quantiles_match_numpy(spark, n, seed):
    rng = np.random.default_rng(seed)
    # Made-up values: heavy ties, a long tail, negatives and nulls.
    vals = np.round(rng.lognormal(2.0, 1.5, n), 1) * rng.choice([1, 1, 1, -1], n)
    vals[rng.random(n) < 0.3] = 1.0
    rows = [(float(v) if i % 17 else None, "a" if i % 3 else "b") for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "x double, g string")
    specs = [("x", p, f"q{i}") for i, p in enumerate(PROBS)]
    got = quantile_row(df, specs).first()
    clean = np.array([r[0] for r in rows if r[0] is not None])
    for i, p in enumerate(PROBS):
        if len(clean):
            assert got[f"q{i}"] == pytest.approx(float(np.quantile(clean, p)), rel=1e-12, abs=1e-12)
    grouped = {r["g"]: r for r in quantile_row(df, specs, by=["g"]).collect()}
    for g, r in grouped.items():
        part = np.array([v for v, gg in rows if gg == g and v is not None])
        for i, p in enumerate(PROBS):
            assert r[f"q{i}"] == pytest.approx(float(np.quantile(part, p)), rel=1e-12, abs=1e-12)
