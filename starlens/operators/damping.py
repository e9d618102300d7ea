"""Forecasts whose trend is damped as much as suits each series.

Every damping factor of a grid is followed through a series at once, and all
series of a batch together, so a month is one step on whole arrays. The factor
whose one-step forecasts were closest is then used for the forecast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.timeseries import monthly_counts, series_arrays
from starlens.sources.tables import load_tables

PHIS = np.arange(101) / 100.0
TIE = 1e-9  # sums of squared errors this close count as equal
SEASON = 12


def _pick(errors: np.ndarray) -> np.ndarray:
    """Place of the best factor of each series; of equal ones, the largest."""
    close = errors <= errors.min(axis=1, keepdims=True) + TIE
    return len(PHIS) - 1 - close[:, ::-1].argmax(axis=1)


def _forecast(level: np.ndarray, trend: np.ndarray, errors: np.ndarray, h: int) -> tuple[np.ndarray, np.ndarray]:
    """The chosen factor of each series, and its forecasts without a season."""
    best = _pick(errors)
    rows, phi = np.arange(len(best)), PHIS[best]
    damped = np.cumsum(phi[:, None] ** np.arange(1, h + 1), axis=1)
    return phi, level[rows, best][:, None] + damped * trend[rows, best][:, None]


def _by_length(series: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Series of falling length as rows of one array, and their lengths."""
    sizes = np.array([len(y) for y in series])
    table = np.zeros((len(series), sizes.max()))
    for row, y in zip(table, series):
        row[:len(y)] = y
    return table, sizes


def damped_holt(series: Sequence[np.ndarray], h: int, alpha: float = 0.9,
                beta: float = 0.9) -> tuple[np.ndarray, np.ndarray]:
    """(factor, forecasts) of Holt smoothing for series of falling length, two
    months at least. Errors count from the third month on."""
    y, sizes = _by_length(series)
    level = np.repeat(y[:, :1], len(PHIS), axis=1)
    trend = np.repeat(y[:, 1:2] - y[:, :1], len(PHIS), axis=1)
    errors = np.zeros_like(level)
    for t in range(1, y.shape[1]):
        own = slice(0, int((sizes > t).sum()))
        now, before = y[own, t:t + 1], level[own].copy()
        ahead = before + PHIS * trend[own]
        if t >= 2:
            errors[own] += (now - ahead) ** 2
        level[own] = alpha * now + (1 - alpha) * ahead
        trend[own] = beta * (level[own] - before) + (1 - beta) * PHIS * trend[own]
    return _forecast(level, trend, errors, h)


def damped_holt_winters(series: Sequence[np.ndarray], h: int, alpha: float = 0.3, beta: float = 0.1,
                        gamma: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """(factor, forecasts) of additive Holt-Winters smoothing for series of
    falling length, two years at least. Errors count from the second year on."""
    y, sizes = _by_length(series)
    first, second = y[:, :SEASON].mean(axis=1), y[:, SEASON:2 * SEASON].mean(axis=1)
    level = np.repeat(first[:, None], len(PHIS), axis=1)
    trend = np.repeat(((second - first) / SEASON)[:, None], len(PHIS), axis=1)
    # The last twelve seasonal values, by month of the year.
    season = np.repeat((y[:, :SEASON] - first[:, None])[:, :, None], len(PHIS), axis=2)
    errors = np.zeros_like(level)
    for t in range(SEASON, y.shape[1]):
        own, month = slice(0, int((sizes > t).sum())), t % SEASON
        now, before, usual = y[own, t:t + 1], level[own].copy(), season[own, month].copy()
        ahead = before + PHIS * trend[own]
        errors[own] += (now - ahead - usual) ** 2
        level[own] = alpha * (now - usual) + (1 - alpha) * ahead
        trend[own] = beta * (level[own] - before) + (1 - beta) * PHIS * trend[own]
        season[own, month] = gamma * (now - ahead) + (1 - gamma) * usual
    phi, forecasts = _forecast(level, trend, errors, h)
    months = (sizes[:, None] + np.arange(h)) % SEASON
    return phi, forecasts + season[np.arange(len(y))[:, None], months, _pick(errors)[:, None]]


MODELS = {"holt": (damped_holt, 2), "holt_winters": (damped_holt_winters, 2 * SEASON)}


def damped_forecasts(series: DataFrame, key: str = "business_id", h: int = 13) -> DataFrame:
    """(key, model, step, period, phi, forecast) for steps 1..h of each series
    and smoothing model, with the damping factor ``phi`` fitted to the series.

    ``series`` has (key, period, value), a row a month. Series under two months
    have no rows for 'holt', those under two years none for 'holt_winters'.
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.iloc[np.argsort(-pdf["n"].to_numpy(), kind="stable")]
            for name, (model, least) in MODELS.items():
                own = pdf[pdf["n"] >= least]
                if len(own):
                    phi, forecasts = model(own["ys"].to_list(), h)
                    yield pd.DataFrame({key: own[key], "last": own["last"], "model": name, "phi": phi,
                                        "forecasts": list(forecasts)})
    fitted = series_arrays(series, key).mapInPandas(
        fit, f"{key} string, last date, model string, phi double, forecasts array<double>")
    return fitted.select(key, "model", "last", "phi", F.posexplode("forecasts").alias("at", "forecast")).select(
        key, "model", (F.col("at") + 1).alias("step"), F.add_months("last", F.col("at") + 1).alias("period"),
        "phi", "forecast")


def damped_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped forecasts of every business's monthly review counts."""
    return damped_forecasts(monthly_counts(load_tables(spark, data_dir).reviews))
