"""Damped forecasts against smoothing with every factor in turn."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from starlens.operators.damping import damped_forecasts
from starlens.operators.timeseries import holt_winters_forecast


def months(spark, series):
    rows = [(name, dt.date(2010 + t // 12, t % 12 + 1, 1), float(y)) for name, ys in series.items()
            for t, y in enumerate(ys)]
    return spark.createDataFrame(rows, "business_id string, period date, value double")


def plain_holt(ys, phi, alpha=0.9, beta=0.9):
    level, trend, error = ys[0], ys[1] - ys[0], 0.0
    for t, y in enumerate(ys[1:], 2):
        ahead = level + phi * trend
        error += (y - ahead) ** 2 if t >= 3 else 0.0
        new = alpha * y + (1 - alpha) * ahead
        level, trend = new, beta * (new - level) + (1 - beta) * phi * trend
    return error, level, trend


def fitted(df):
    return {(r.business_id, r.model, r.step): r for r in df.collect()}


def test_holt_factor_has_the_least_error(spark):
    rng = np.random.default_rng(4)
    series = {f"b{i}": rng.poisson(8 + 5 * np.sin(np.arange(n) / 3)).astype(float)
              for i, n in enumerate((2, 3, 7, 23, 24, 60))}
    series |= {"one": [5.0], "example": [10.0, 20.0, 25.0, 30.0], "flat": [3.0] * 9}
    got = fitted(damped_forecasts(months(spark, series), h=3))
    assert got["example", "holt", 1].phi == 0.66
    assert got["example", "holt", 1].forecast == pytest.approx(32.9547, abs=1e-4)
    assert got["example", "holt", 2].period == dt.date(2010, 6, 1)
    assert got["flat", "holt", 1].phi == 1.0 and not [k for k in got if k[0] == "one"]
    for name in (n for n in series if n != "one"):
        tried = {phi: plain_holt(series[name], phi) for phi in np.arange(101) / 100}
        least = min(e for e, _, _ in tried.values())
        phi = max(p for p, (e, _, _) in tried.items() if e <= least + 1e-9)
        _, level, trend = tried[phi]
        for k in (1, 2, 3):
            row = got[name, "holt", k]
            assert row.phi == phi
            assert row.forecast == pytest.approx(level + trend * sum(phi ** j for j in range(1, k + 1)))
    assert {k[0] for k in got if k[1] == "holt_winters"} == {"b4", "b5"}
    row = got["b5", "holt_winters", 3]
    assert row.forecast == pytest.approx(holt_winters_forecast(series["b5"], 0.3, 0.1, 0.1, row.phi, "additive", 3)[2])


def test_damped_series_gets_its_own_factor_back(spark):
    level, trend, ys = 100.0, 40.0, [100.0]
    for _ in range(40):
        trend *= 0.8
        level += trend
        ys.append(level)
    row = fitted(damped_forecasts(months(spark, {"a": ys}), h=1))["a", "holt", 1]
    assert row.phi == pytest.approx(0.8, abs=0.011)
