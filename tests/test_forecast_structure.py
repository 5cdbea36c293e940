"""The structure that TBATS chooses for made-up series whose structure is known."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcast.operators import tbats


def season(days, harmonics):
    t = np.arange(days)
    year = sum(12 * np.cos(2 * np.pi * j * t / 365.25 + j) for j in range(1, harmonics + 1))
    return 100 + 0.02 * t + year + 8 * np.sin(2 * np.pi * t / 7)


def noise(days, ar=(), ma=(), seed=5):
    shocks = np.random.default_rng(seed).normal(0, 3, days)
    found = np.zeros(days)
    for t in range(days):
        found[t] = shocks[t] + sum(a * found[t - i] for i, a in enumerate(ar, 1) if i <= t)
        found[t] += sum(m * shocks[t - i] for i, m in enumerate(ma, 1) if i <= t)
    return found


@pytest.mark.parametrize("harmonics", [1, 4])
def test_harmonics_are_found(harmonics):
    assert tbats.choose_harmonics(season(1096, harmonics) + noise(1096), (7, 365.25)) == (1, harmonics)


@pytest.mark.parametrize(("ar", "ma"), [((0.7,), ()), ((0.5, -0.3), ()), ((), (0.6,)), ((), ())])
def test_autocorrelated_errors_are_found(ar, ma):
    y = season(1500, 1) + noise(1500, ar, ma)
    fits = [tbats.fit_series(y, (7, 365.25), c) for c in (("none", False, False, (1, 1)), ("linear", False, False, (1, 1)))]
    best = min(fits, key=lambda m: m["aic"])
    assert best["converged"]
    assert np.allclose(best["parameters"].ar, ar, atol=0.1) and np.allclose(best["parameters"].ma, ma, atol=0.1)


def test_errors_match_a_step_by_step_filter():
    s = tbats.Structure(True, True, False, (7.0,), (2,), 1, 1)
    p = tbats._parameters(np.array([-1.0, -2.0, 1.0, 0.2, -0.1, 0.5, -0.4]), s)
    step, w, g = tbats._matrices(s, p)
    y = 20 + noise(60, (0.4,))
    errors, x = tbats._errors(y, step, w, g, s.plain_states)
    for value, error in zip(y, errors, strict=True):
        assert value - w @ x == pytest.approx(error, abs=1e-8)
        x = step @ x + g * (value - w @ x)


def test_partial_autocorrelations_turn_back():
    for partial in ([0.5], [0.3, -0.6], [-0.9, 0.2, 0.4]):
        assert np.allclose(tbats._to_partial(tbats._from_partial(np.array(partial))), partial)


def test_one_structure_per_series(spark):
    days = 800
    series = {"a": season(days, 1) + noise(days), "b": season(days, 1) + noise(days, (0.7,)), "c": np.zeros(days), "short": np.ones(9)}
    rows = [(name, "orders", t, float(v)) for name, values in series.items() for t, v in enumerate(values)]
    table = spark.createDataFrame(rows, "segment string, measure string, t int, value double")
    table = table.withColumn("purchase_date", F.date_add(F.lit("2012-01-01").cast("date"), F.col("t")))
    got = {r.segment: r for r in tbats.fit_tbats(table, h=5).collect()}
    assert set(got) == set(series)
    assert len(got["b"].ar) + len(got["b"].ma) >= 1 and got["a"].harmonics == [1, 1]
    assert got["short"].trend is None and "too few" in got["short"].model
    assert np.allclose(got["c"].pred, 0, atol=1e-6) and len(got["a"].pred) == 5
