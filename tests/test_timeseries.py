"""Smoothing folds, errors and lag features on small hand-made series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from starlens.operators import timeseries as ts


def _series(spark, values, key="b1", start=(2020, 1)):
    y, m = start
    rows = []
    for i, v in enumerate(values):
        yy, mm = y + (m - 1 + i) // 12, (m - 1 + i) % 12 + 1
        rows.append((key, dt.date(yy, mm, 1), int(v)))
    return spark.createDataFrame(rows, "business_id string, period date, value long")


def test_simple_smoothing_fold(spark):
    out = ts.smooth_simple(_series(spark, [10, 20, 30]), alpha=0.9, h=2).orderBy("step").collect()
    assert [r.step for r in out] == [1, 2]
    assert out[0].level == pytest.approx(28.9)
    assert out[1].forecast == pytest.approx(28.9)
    assert out[0].period == dt.date(2020, 4, 1)


def test_holt_fold_and_forecast(spark):
    out = ts.smooth_holt(_series(spark, [10, 20, 40]), h=2).orderBy("step").collect()
    assert out[0].level == pytest.approx(39.0)
    assert out[0].trend == pytest.approx(18.1)
    assert out[0].forecast == pytest.approx(57.1)
    assert out[1].forecast == pytest.approx(39 + 2 * 18.1)


def test_holt_needs_two_points(spark):
    assert ts.smooth_holt(_series(spark, [5])).count() == 0


def test_damped_holt_matches_numpy(spark):
    y = [3, 5, 4, 8, 9, 7]
    a, b, phi = 0.5, 0.3, 0.8
    lvl, tr = y[0], y[1] - y[0]
    for v in y[1:]:
        new = a * v + (1 - a) * (lvl + phi * tr)
        tr = b * (new - lvl) + (1 - b) * phi * tr
        lvl = new
    out = ts.smooth_holt(_series(spark, y), alpha=a, beta=b, phi=phi, h=3).orderBy("step").collect()
    want = [lvl + sum(phi ** j for j in range(1, k + 1)) * tr for k in (1, 2, 3)]
    assert [r.forecast for r in out] == pytest.approx(want)


def test_baseline_errors(spark):
    s = _series(spark, [1, 2, 10, 20, 30])
    out = ts.evaluate_baseline(s, c=20.0, h=3).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.n, r.rmse, r.mae, r.mape) == pytest.approx((3, 8.164966, 6.666667, 0.444444), rel=1e-5)


def test_baseline_skips_short_series(spark):
    assert ts.evaluate_baseline(_series(spark, [1, 2, 3]), c=1.0, h=3).count() == 0


def test_holt_winters_additive_recovers_season(spark):
    season = [5, 7, 9, 6, 4, 3, 2, 4, 6, 8, 10, 12]
    y = [s + 10 for s in season * 3]
    f = ts.holt_winters_forecast(np.array(y), 0.3, 0.1, 0.1, 1.0, "additive", 12)
    want = [s + 10 for s in season]
    assert f == pytest.approx(want, rel=1e-6)


def test_holt_winters_unfit_when_short(spark):
    out = ts.smooth_holt_winters(_series(spark, list(range(1, 20))), h=2).collect()
    assert {r.status for r in out} == {"unfit"} and all(r.forecast is None for r in out)


def test_holt_winters_multiplicative_runs(spark):
    y = [(i % 12 + 1) * (1.01 ** i) * 10 for i in range(30)]
    out = ts.smooth_holt_winters(_series(spark, y), mode="multiplicative", h=13).collect()
    assert len(out) == 13 and all(r.status == "fit" and r.forecast > 0 for r in out)


def test_regression_frame_lags_by_position(spark):
    s = _series(spark, [1, 2, 3, 4, 5])
    rows = ts.regression_frame(s, lags=3).orderBy("period").collect()
    assert [(r.value, r.lag_1, r.lag_2, r.lag_3) for r in rows] == [(4, 3, 2, 1), (5, 4, 3, 2)]
    assert rows[0].yearly_sine == pytest.approx(math.sin(2 * math.pi * 4 / 12))


def test_fill_gaps_adds_zero_months(spark):
    rows = [("b", dt.date(2020, 1, 1), 2), ("b", dt.date(2020, 4, 1), 5)]
    s = spark.createDataFrame(rows, "business_id string, period date, value long")
    got = ts.fill_gaps(s, "business_id").orderBy("period").collect()
    assert [r.value for r in got] == [2, 0, 0, 5]


def test_lag_regression_recovers_coefficients(spark):
    rng = np.random.default_rng(0)
    rows = []
    for b in range(20):
        y = list(rng.integers(1, 9, size=3).astype(float))
        for t in range(3, 40):
            month = (t % 12) + 1
            y.append(2.0 + 0.5 * y[-1] + 0.2 * y[-2] - 0.1 * y[-3] + 0.3 * month)
        rows += [(f"b{b}", dt.date(2000 + t // 12, t % 12 + 1, 1), float(v))
                 for t, v in enumerate(y)]
    s = spark.createDataFrame(rows, "business_id string, period date, value double")
    frame = ts.regression_frame(s, lags=3)
    coef = {r.term: r.coefficient for r in ts.fit_lag_regression(frame, lags=3, h=5).collect()}
    assert coef["lag_1"] == pytest.approx(0.5, abs=1e-6)
    assert coef["month"] == pytest.approx(0.3, abs=1e-6)
    err = ts.evaluate_regression(frame, ts.fit_lag_regression(frame, lags=3, h=5), lags=3, h=5)
    assert err.agg({"rmse": "max"}).first()[0] == pytest.approx(0.0, abs=1e-6)


def test_adf_flags_white_noise_not_random_walk():
    noise_rejected = walk_rejected = 0
    for seed in range(10):
        rng = np.random.default_rng(seed)
        noise_rejected += ts.adf_statistic(rng.normal(size=200))[0] < -2.88
        walk_rejected += ts.adf_statistic(np.cumsum(rng.normal(size=200)))[0] < -2.88
    assert noise_rejected == 10 and walk_rejected <= 2


@pytest.mark.parametrize("stat,p", [(-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.10)])
def test_adf_p_value_agrees_with_published_critical_values(stat, p):
    assert ts.adf_p_value(stat) == pytest.approx(p, abs=0.001)
    assert ts.adf_p_value(-30.0) == 0.0 and ts.adf_p_value(5.0) == 1.0


def test_stationarity_keeps_every_series(spark):
    rng = np.random.default_rng(3)
    rows = (_series(spark, rng.poisson(20, size=80), key="noise")
            .unionByName(_series(spark, [4] * 30, key="flat"))
            .unionByName(_series(spark, [1, 2], key="new")))
    out = {r.business_id: r for r in ts.stationarity_test(rows).collect()}
    assert {k: r.status for k, r in out.items()} == {
        "noise": "tested", "flat": "constant", "new": "short"}
    assert out["noise"].stationary and out["noise"].p_value < 0.05
    assert out["flat"].adf_stat is None and out["new"].stationary is None


def test_smoothing_errors_on_hand_made_series(spark):
    out = {r.model: r for r in ts.evaluate_smoothing(
        _series(spark, [10, 20, 40, 50, 60]), h=2).collect()}
    # simple ends at 0.9 * 40 + 0.1 * 19; Holt at level 39 and trend 18.1
    assert out["simple"].rmse == pytest.approx(math.sqrt((12.1 ** 2 + 22.1 ** 2) / 2))
    assert out["holt"].mae == pytest.approx((7.1 + 15.2) / 2)
    assert set(out) == {"simple", "holt"} and out["holt"].n == 2
