"""Monthly review series and the tables built from them: counts per month,
sentiment per month, seasonal grids, lag-feature frames, exponential
smoothing, unit-root tests and hold-out errors.

A series is (key, period, value): one row per key and calendar month that
has reviews, value = distinct review_ids. Counting distinct review_ids per
(key, month) is a two-phase aggregate whose first phase runs keyed by
review_id as well, so a business holding a tenth of all reviews still
spreads over many tasks. After that step a series has one row per month,
at most a few hundred per key, and per-key folds over an ordered array of
its months are bounded whatever the table size.

Simple and Holt smoothing run as JVM-side ``aggregate`` folds over that
array. Holt-Winters and the Dickey-Fuller regression need a seasonal state
and least squares, so they run per key in ``applyInPandas`` over NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.columns import month_start
from starlens.operators.prep import distinct_reviews, focus_city, open_businesses
from starlens.sources.tables import load_tables

EPS = 2.220446049250313e-16  # machine epsilon: the MAPE floor on |y|


# ------------------------------------------------------------------ series

def monthly_counts(reviews: DataFrame, key: str = "business_id") -> DataFrame:
    """(key, period, value): distinct review_ids per key and calendar month."""
    return (reviews.groupBy(F.col(key), month_start(F.col("date")).alias("period"))
            .agg(F.count_distinct("review_id").alias("value")))


def monthly_review_counts(businesses: DataFrame, reviews: DataFrame,
                          by: str = "business") -> DataFrame:
    """Reviews per month for all reviews, each city of open businesses, or
    each business_id (unknown ones included)."""
    if by == "all":
        rows = reviews.select(F.lit("all").alias("series_key"), "review_id", "date")
    elif by == "city":
        b = open_businesses(businesses).where(F.col("city").isNotNull()) \
            .select("business_id", F.col("city").alias("series_key"))
        rows = reviews.select("review_id", "business_id", "date").join(b, "business_id")
    elif by == "business":
        rows = reviews.select(F.col("business_id").alias("series_key"), "review_id", "date")
    else:
        raise ValueError("by must be 'all', 'city' or 'business'")
    return monthly_counts(rows, "series_key").select(
        "series_key", F.col("period").alias("month"), F.col("value").alias("reviews"))


def sentiment_series(businesses: DataFrame, reviews: DataFrame, city=None) -> DataFrame:
    """Positive (stars >= 4), negative (<= 2) and net counts per month, for
    every review or for the open businesses of one city."""
    r = distinct_reviews(reviews, ["business_id", "stars", "date"])
    if city is not None:
        r = r.join(open_businesses(businesses, city).select("business_id"), "business_id",
                   "left_semi")
    return (r.groupBy(month_start(F.col("date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(F.when(F.col("stars") >= 4, 1)).alias("positive"),
                 F.count(F.when(F.col("stars") <= 2, 1)).alias("negative"))
            .withColumn("net", F.col("positive") - F.col("negative")))


def seasonal_pivot(reviews: DataFrame, years: Sequence[int] = ()) -> DataFrame:
    """Month-by-year grid of review counts per business; null where a month
    of a chosen year has no review."""
    counts = (reviews.groupBy("business_id", F.year("date").alias("year"),
                              F.month("date").alias("month"))
              .agg(F.count_distinct("review_id").alias("count")))
    if years:
        years = sorted({int(y) for y in years})
        chosen = F.array(*[F.lit(y) for y in years])
        frame = (counts.where(F.col("year").isin(years))
                 .select("business_id").distinct()
                 .select("business_id", F.explode(chosen).alias("year")))
    else:
        frame = counts.select("business_id", "year").distinct()
    grid = frame.select("business_id", "year", F.explode(F.sequence(F.lit(1), F.lit(12)))
                        .alias("month"))
    return (grid.join(counts, ["business_id", "year", "month"], "left")
            .select("business_id", F.col("month").cast("int"), F.col("year").cast("int"),
                    "count"))


def top_business_series(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Monthly review counts of the k most reviewed business_ids."""
    top = (reviews.groupBy("business_id").agg(F.count_distinct("review_id").alias("_n"))
           .orderBy(F.col("_n").desc(), F.col("business_id").asc()).limit(k)
           .select("business_id"))
    rows = reviews.join(F.broadcast(top), "business_id", "left_semi")
    return monthly_counts(rows).select(
        "business_id", F.col("period").alias("date"), F.col("value").alias("count"),
        F.year("period").alias("year"))


def fill_gaps(series: DataFrame, key: str) -> DataFrame:
    """Adds the missing months between each key's first and last month, value 0."""
    span = series.groupBy(key).agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    months = span.select(key, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                         .alias("period"))
    return (months.join(series, [key, "period"], "left")
            .select(key, "period", F.coalesce(F.col("value"), F.lit(0)).alias("value")))


def regression_frame(series: DataFrame, key: str = "business_id", lags: int = 3,
                     gaps: bool = False) -> DataFrame:
    """Calendar and lag features of each monthly series; lags are by
    position, and the first ``lags`` rows of a series are dropped. The
    window is partitioned by key over monthly rows, a few hundred per key."""
    s = fill_gaps(series, key) if gaps else series
    w = Window.partitionBy(key).orderBy("period")
    month = F.month("period")
    out = s.select(key, "period", "value",
                   month.alias("month"), F.quarter("period").alias("quarter"),
                   F.sin(2 * math.pi * month / 12).alias("yearly_sine"),
                   F.cos(2 * math.pi * month / 12).alias("yearly_cosine"),
                   *[F.lag("value", i).over(w).alias(f"lag_{i}")
                     for i in range(1, lags + 1)],
                   F.row_number().over(w).alias("_pos"),
                   F.count(F.lit(1)).over(Window.partitionBy(key)).alias("_len"))
    return out.where(F.col("_pos") > lags)


def feature_names(lags: int) -> list[str]:
    return ["month", "quarter", "yearly_sine", "yearly_cosine"] + [
        f"lag_{i}" for i in range(1, lags + 1)]


# ------------------------------------------------------------- smoothing

def series_arrays(series: DataFrame, key: str) -> DataFrame:
    """(key, ys, last, n): each key's values in month order as an array.

    An array holds one key's months only, so it is bounded by the calendar
    span of the data, not by the number of reviews.
    """
    return (series.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("period", F.col("value").cast("double")
                                                      .alias("y")))).alias("_s"))
            .select(key, F.transform("_s", lambda s: s["y"]).alias("ys"),
                    F.element_at("_s", -1)["period"].alias("last"),
                    F.size("_s").alias("n")))


def ses_level(ys: Column, alpha: float) -> Column:
    """Final level of simple exponential smoothing, l_1 = y_1."""
    return F.aggregate(F.slice(ys, 2, F.greatest(F.size(ys) - 1, F.lit(0))), ys[0],
                       lambda acc, y: F.lit(alpha) * y + F.lit(1 - alpha) * acc)


def holt_state(ys: Column, alpha: float, beta: float, phi: float) -> Column:
    """Final struct(l, b) of Holt smoothing with l_1 = y_1, b_1 = y_2 - y_1."""
    init = F.struct(ys[0].alias("l"), (ys[1] - ys[0]).alias("b"))

    def step(acc: Column, y: Column) -> Column:
        lvl = F.lit(alpha) * y + F.lit(1 - alpha) * (acc["l"] + F.lit(phi) * acc["b"])
        trend = F.lit(beta) * (lvl - acc["l"]) + F.lit((1 - beta) * phi) * acc["b"]
        return F.struct(lvl.alias("l"), trend.alias("b"))

    return F.aggregate(F.slice(ys, 2, F.greatest(F.size(ys) - 1, F.lit(0))), init, step)


def damped_sum(phi: float, step: Column) -> Column:
    """phi + phi^2 + ... + phi^step."""
    if phi == 1.0:
        return step.cast("double")
    return F.lit(phi) * (1 - F.pow(F.lit(phi), step)) / F.lit(1 - phi)


def _steps(h: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step")


def smooth_simple(series: DataFrame, key: str = "business_id", alpha: float = 0.9,
                  h: int = 13) -> DataFrame:
    """Flat forecast of simple exponential smoothing for steps 1..h."""
    arr = series_arrays(series, key).withColumn("level", ses_level(F.col("ys"), alpha))
    return arr.select(key, _steps(h), "last", "level").select(
        key, F.col("step").cast("int"), F.add_months("last", F.col("step")).alias("period"),
        F.col("level").alias("forecast"), "level")


def smooth_holt(series: DataFrame, key: str = "business_id", alpha: float = 0.9,
                beta: float = 0.9, phi: float = 1.0, h: int = 13) -> DataFrame:
    """Holt forecasts l + (phi + ... + phi^k) b for steps 1..h; series of
    fewer than two points are left out."""
    arr = (series_arrays(series, key).where(F.col("n") >= 2)
           .withColumn("st", holt_state(F.col("ys"), alpha, beta, phi)))
    return arr.select(key, _steps(h), "last", F.col("st.l").alias("level"),
                      F.col("st.b").alias("trend")).select(
        key, F.col("step").cast("int"), F.add_months("last", F.col("step")).alias("period"),
        (F.col("level") + damped_sum(phi, F.col("step")) * F.col("trend")).alias("forecast"),
        "level", "trend")


def holt_winters_forecast(y: np.ndarray, alpha: float, beta: float, gamma: float,
                          phi: float, mode: str, h: int, period: int = 12):
    """Holt-Winters fold with closed-form start; None when the series cannot
    be fitted (under two seasons, or non-positive when multiplicative)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    mult = mode == "multiplicative"
    if n < 2 * period or (mult and np.any(y <= 0)):
        return None
    m1, m2 = y[:period].mean(), y[period:2 * period].mean()
    level = m1
    if mult:
        trend = (m2 / m1) ** (1.0 / period)
        season = list(y[:period] / level)
    else:
        trend = (m2 - m1) / period
        season = list(y[:period] - level)
    for t in range(period, n):
        s_old = season[t - period]
        if mult:
            base = level * trend ** phi
            new_level = alpha * (y[t] / s_old) + (1 - alpha) * base
            new_trend = beta * (new_level / level) + (1 - beta) * trend ** phi
            season.append(gamma * (y[t] / base) + (1 - gamma) * s_old)
        else:
            base = level + phi * trend
            new_level = alpha * (y[t] - s_old) + (1 - alpha) * base
            new_trend = beta * (new_level - level) + (1 - beta) * phi * trend
            season.append(gamma * (y[t] - base) + (1 - gamma) * s_old)
        level, trend = new_level, new_trend
    out = np.empty(h)
    for k in range(1, h + 1):
        damp = sum(phi ** j for j in range(1, k + 1))
        s = season[n - period + (k - 1) % period]
        out[k - 1] = level * trend ** damp * s if mult else level + damp * trend + s
    return out


def smooth_holt_winters(series: DataFrame, key: str = "business_id", alpha: float = 0.3,
                        beta: float = 0.1, gamma: float = 0.1, phi: float = 1.0,
                        mode: str = "additive", h: int = 13) -> DataFrame:
    """Holt-Winters forecasts per key with a 12-month season; keys that
    cannot be fitted get status 'unfit' and null forecasts."""
    if mode not in ("additive", "multiplicative"):
        raise ValueError("mode must be 'additive' or 'multiplicative'")
    schema = T.StructType([T.StructField(key, T.StringType()),
                           T.StructField("step", T.IntegerType()),
                           T.StructField("forecast", T.DoubleType()),
                           T.StructField("status", T.StringType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        f = holt_winters_forecast(pdf["value"].to_numpy(), alpha, beta, gamma, phi, mode, h)
        return pd.DataFrame({key: pdf[key].iloc[0], "step": np.arange(1, h + 1, dtype="int32"),
                             "forecast": f if f is not None else [None] * h,
                             "status": "fit" if f is not None else "unfit"})

    last = series.groupBy(key).agg(F.max("period").alias("last"))
    fitted = series.select(key, "period", F.col("value").cast("double")).groupBy(key) \
        .applyInPandas(fit, schema)
    return fitted.join(last, key).select(
        key, "step", F.add_months("last", F.col("step")).alias("period"), "forecast", "status")


# ------------------------------------------------------------- evaluation

def _errors(y: Column, f: Column) -> list[Column]:
    err = y - f
    return [F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(F.abs(err)).alias("mae"),
            F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(EPS))).alias("mape")]


def evaluate_baseline(series: DataFrame, key: str = "business_id", c: float = 0.0,
                      h: int = 13) -> DataFrame:
    """Error of the constant forecast c on each series' last h points; series
    of h points or fewer are skipped."""
    w = Window.partitionBy(key).orderBy(F.col("period").desc())
    tail = (series.withColumn("_r", F.row_number().over(w))
            .withColumn("_len", F.count(F.lit(1)).over(Window.partitionBy(key)))
            .where((F.col("_len") > h) & (F.col("_r") <= h)))
    return tail.groupBy(key).agg(*_errors(F.col("value").cast("double"), F.lit(float(c))))


def evaluate_smoothing(series: DataFrame, key: str = "business_id", h: int = 13,
                       alpha: float = 0.9, beta: float = 0.9, phi: float = 1.0,
                       hw_alpha: float = 0.3, hw_beta: float = 0.1, hw_gamma: float = 0.1,
                       hw_phi: float = 1.0, hw_mode: str = "additive") -> DataFrame:
    """Hold-out error of simple, Holt and Holt-Winters smoothing: each is
    fitted on all but the last h points and scored on those h by position."""
    arr = series_arrays(series, key).where(F.col("n") > h).select(
        key, "ys", (F.col("n") - h).alias("m"), F.slice("ys", F.col("n") - h + 1, h).alias("y"))
    train = F.slice("ys", 1, F.col("m"))
    steps = F.sequence(F.lit(1), F.lit(h))
    # each fold over a series runs once; the steps only expand its final state
    simple = arr.select(key, F.lit("simple").alias("model"), "y",
                        F.array_repeat(ses_level(train, alpha), h).alias("f"))
    level, trend = F.col("state.l"), F.col("state.b")
    holt = (arr.where(F.col("m") >= 2)
            .select(key, "y", holt_state(train, alpha, beta, phi).alias("state"))
            .select(key, F.lit("holt").alias("model"), "y",
                    F.transform(steps, lambda k: level + damped_sum(phi, k) * trend).alias("f")))
    schema = T.StructType([T.StructField(key, T.StringType()),
                           T.StructField("y", T.ArrayType(T.DoubleType())),
                           T.StructField("f", T.ArrayType(T.DoubleType()))])

    def fit_hw(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for k, ys in zip(pdf[key], pdf["ys"]):
            ys = np.asarray(ys, dtype=float)
            f = holt_winters_forecast(ys[:-h], hw_alpha, hw_beta, hw_gamma, hw_phi, hw_mode, h)
            if f is not None:
                rows.append((k, list(ys[-h:]), list(f)))
        return pd.DataFrame(rows, columns=[key, "y", "f"])

    hw = (arr.select(key, "ys").mapInPandas(lambda it: (fit_hw(p) for p in it), schema)
          .select(key, F.lit("holt_winters").alias("model"), "y", "f"))
    both = simple.unionByName(holt).unionByName(hw)
    pairs = both.select(key, "model", F.inline(F.arrays_zip(F.col("y").alias("y"),
                                                            F.col("f").alias("f"))))
    return pairs.groupBy(key, "model").agg(*_errors(F.col("y"), F.col("f")))


def fit_lag_regression(frame: DataFrame, key: str = "business_id", lags: int = 3,
                       h: int = 13) -> DataFrame:
    """Pooled least squares of value on calendar and lag features over the
    training rows (all but each series' last h rows).

    The normal equations are summed in one distributed aggregate (a few
    dozen sums of products) and solved on the driver; their size depends on
    the number of features only. A rank-deficient system gives null
    coefficients.
    """
    names = feature_names(lags)
    train = frame.where(F.col("_pos") <= F.col("_len") - h)
    cols = ["_one"] + names
    x = train.select(F.lit(1.0).alias("_one"), *[F.col(c).cast("double") for c in names],
                     F.col("value").cast("double").alias("_y"))
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}")
            for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    sums += [F.sum(F.col(a) * F.col("_y")).alias(f"xy_{i}") for i, a in enumerate(cols)]
    row = x.agg(*sums).first()
    p = len(cols)
    spark = frame.sparkSession
    coef: list[float | None] = [None] * p
    if row is not None and row["xy_0"] is not None:
        xtx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
        xty = np.array([row[f"xy_{i}"] for i in range(p)])
        if np.linalg.matrix_rank(xtx) == p:
            coef = [float(v) for v in np.linalg.solve(xtx, xty)]
    terms = ["intercept"] + names
    return spark.createDataFrame(list(zip(terms, coef)), "term string, coefficient double")


def evaluate_regression(frame: DataFrame, coefficients: DataFrame, key: str = "business_id",
                        lags: int = 3, h: int = 13) -> DataFrame:
    """One-step-ahead error of a lag regression on each series' last h rows.

    The coefficient table has one row per term, so it is read on the driver
    and the prediction becomes a plain column expression.
    """
    coef = {r["term"]: r["coefficient"] for r in coefficients.collect()}
    # a missing or null coefficient means that no fit exists: errors are null
    pred = F.lit(coef.get("intercept")).cast("double")
    for name in feature_names(lags):
        pred = pred + F.lit(coef.get(name)).cast("double") * F.col(name).cast("double")
    test = frame.where(F.col("_pos") > F.col("_len") - h)
    return test.groupBy(key).agg(*_errors(F.col("value").cast("double"), pred))


# MacKinnon (2010) response-surface critical values of the Dickey-Fuller
# test with a constant: tau(T) = b0 + b1 / T + b2 / T^2 + b3 / T^3.
ADF_CRITICAL = {
    "crit_1pct": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5pct": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10pct": (-2.56677, -1.5384, -2.809, 0.0),
}


# MacKinnon (1994) approximate p-values of the same test: the normal
# distribution function of a polynomial in the statistic (constant term
# first), one polynomial up to ADF_P_SPLIT and one above it. Outside
# ADF_P_RANGE the p-value is 0 or 1.
ADF_P_RANGE = (-18.83, 2.74)
ADF_P_SPLIT = -1.61
ADF_P_LOW = (2.1659, 1.4412, 0.038269)
ADF_P_HIGH = (1.7339, 0.93202, -0.12745, -0.010368)


def adf_p_value(stat: float) -> float:
    """Chance of a statistic this low or lower when the series has a unit root."""
    low, high = ADF_P_RANGE
    if stat < low or stat > high:
        return float(stat > high)
    coef = ADF_P_LOW if stat <= ADF_P_SPLIT else ADF_P_HIGH
    return NormalDist().cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def adf_statistic(y: np.ndarray, max_lag: int | None = None):
    """(statistic, lag, nobs) of the augmented Dickey-Fuller regression
    dy_t = a + g y_(t-1) + sum_i c_i dy_(t-i), lag chosen by AIC on a common
    sample; None when the series is too short or the fit degenerate."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(max_lag, n // 2 - 2))
    dy = np.diff(y)
    if len(dy) - max_lag < max_lag + 3:
        return None

    def fit(lag: int, start: int):
        """Orthogonal columns, triangle and target of the regression with ``lag`` lags."""
        m = len(dy)
        x = [np.ones(m - start), y[start:m]] + [dy[start - i:m - i] for i in range(1, lag + 1)]
        return *np.linalg.qr(np.column_stack(x)), dy[start:]

    # The models are nested: column by column, the longest one gives the error of all.
    q, r, z = fit(max_lag, max_lag)
    ssr = (z @ z - np.cumsum((q.T @ z) ** 2))[1:]
    independent = np.cumprod(np.abs(np.diag(r)) > 1e-10 * np.abs(r).max())[1:].astype(bool)
    usable = np.flatnonzero(independent & (ssr > 1e-12 * (z @ z)))
    if len(usable) == 0:
        return None
    lag = int(usable[np.argmin(len(z) * np.log(ssr[usable] / len(z)) + 2 * (usable + 2))])
    q, r, z = fit(lag, lag)
    dof = len(z) - r.shape[1]
    if dof <= 0 or np.abs(np.diag(r)).min() <= 1e-10 * np.abs(r).max():
        return None
    inverse = np.linalg.inv(r)
    beta = inverse @ (q.T @ z)
    resid = z - q @ (q.T @ z)
    error = math.sqrt(resid @ resid / dof * (inverse[1] @ inverse[1]))
    return (beta[1] / error, lag, len(z)) if error > 0 else None


def stationarity_test(series: DataFrame, key: str = "business_id",
                      max_lag: int | None = None) -> DataFrame:
    """ADF statistic, p-value, chosen lag and critical values of every series;
    stationary when the statistic is below the 5% critical value.

    ``status`` is 'tested', 'constant' when all months are equal, or 'short'
    when there are too few months for the regression or they leave it no
    error; the test columns are null then.
    """
    schema = T.StructType([T.StructField(key, T.StringType()),
                           T.StructField("status", T.StringType()),
                           T.StructField("nobs", T.LongType()),
                           T.StructField("lag", T.IntegerType()),
                           T.StructField("adf_stat", T.DoubleType()),
                           T.StructField("p_value", T.DoubleType())]
                          + [T.StructField(c, T.DoubleType()) for c in ADF_CRITICAL]
                          + [T.StructField("stationary", T.BooleanType())])

    def test(name: str, values: np.ndarray) -> tuple:
        constant = bool(np.all(values == values[0]))
        res = None if constant else adf_statistic(values, max_lag)
        if res is None:
            return (name, "constant" if constant else "short") + (None,) * (len(schema) - 2)
        stat, lag, nobs = res
        crit = {c: b[0] + b[1] / nobs + b[2] / nobs ** 2 + b[3] / nobs ** 3
                for c, b in ADF_CRITICAL.items()}
        return (name, "tested", nobs, lag, float(stat), adf_p_value(stat), *crit.values(),
                bool(stat < crit["crit_5pct"]))

    def test_batch(batches):
        for pdf in batches:
            rows = [test(k, np.asarray(ys, dtype=float)) for k, ys in zip(pdf[key], pdf["ys"])]
            yield pd.DataFrame(rows, columns=schema.fieldNames()).astype(
                {"nobs": "Int64", "lag": "Int32", "stationary": "boolean"})

    return series_arrays(series, key).select(key, "ys").mapInPandas(test_batch, schema)


# ---------------------------------------------------------------- jobs

def _business_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts(load_tables(spark, data_dir).reviews)


def monthly_review_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return monthly_review_counts(t.businesses, t.reviews, by="business")


def sentiment_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment per month over the city with most open businesses."""
    t = load_tables(spark, data_dir)
    return sentiment_series(t.businesses, t.reviews, city=focus_city(t.businesses))


def regression_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_frame(_business_series(spark, data_dir), lags=3).drop("_pos", "_len")


def seasonal_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_pivot(load_tables(spark, data_dir).reviews, years=())


def top_business_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_business_series(load_tables(spark, data_dir).reviews, k=5)


def stationarity_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stationarity_test(_business_series(spark, data_dir))


def smooth_simple_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return smooth_simple(_business_series(spark, data_dir), alpha=0.9, h=13)


def smooth_holt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return smooth_holt(_business_series(spark, data_dir), alpha=0.9, beta=0.9, phi=1.0, h=13)


def smooth_holt_winters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return smooth_holt_winters(_business_series(spark, data_dir), alpha=0.3, beta=0.1,
                               gamma=0.1, mode="additive", h=13)


def evaluate_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A constant forecast of one review a month."""
    return evaluate_baseline(_business_series(spark, data_dir), c=1.0, h=13)


def evaluate_smoothing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_smoothing(_business_series(spark, data_dir), h=13)


def fit_lag_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = regression_frame(_business_series(spark, data_dir), lags=3)
    return fit_lag_regression(frame, lags=3, h=13)


def evaluate_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = regression_frame(_business_series(spark, data_dir), lags=3).cache()
    coef = fit_lag_regression(frame, lags=3, h=13)
    return evaluate_regression(frame, coef, lags=3, h=13)


# ----------------------------------------------------- reference SQL (DuckDB)

_SERIES_SQL = """series AS (
  SELECT business_id, date_trunc('month', date)::DATE AS period, count(DISTINCT review_id) AS value
  FROM reviews GROUP BY 1, 2)"""

MONTHLY_REVIEW_COUNTS_SQL = """
SELECT business_id AS series_key, date_trunc('month', date)::DATE AS month,
       count(DISTINCT review_id) AS reviews FROM reviews GROUP BY 1, 2
"""

SENTIMENT_SERIES_SQL = """
WITH city AS (SELECT city FROM businesses WHERE is_open = 1 AND city IS NOT NULL
              GROUP BY city ORDER BY count(*) DESC, city LIMIT 1),
r AS (SELECT DISTINCT review_id, business_id, stars, date FROM reviews
      WHERE business_id IN (SELECT business_id FROM businesses
                            WHERE is_open = 1 AND city = (SELECT city FROM city)))
SELECT date_trunc('month', date)::DATE AS month, count(*) AS reviews,
       count(*) FILTER (WHERE stars >= 4) AS positive, count(*) FILTER (WHERE stars <= 2) AS negative,
       count(*) FILTER (WHERE stars >= 4) - count(*) FILTER (WHERE stars <= 2) AS net
FROM r GROUP BY 1
"""

REGRESSION_FRAME_SQL = f"""
WITH {_SERIES_SQL},
f AS (SELECT business_id, period, value, month(period)::INT AS month, quarter(period)::INT AS quarter,
             sin(2 * pi() * month(period) / 12) AS yearly_sine,
             cos(2 * pi() * month(period) / 12) AS yearly_cosine,
             lag(value, 1) OVER w AS lag_1, lag(value, 2) OVER w AS lag_2, lag(value, 3) OVER w AS lag_3,
             row_number() OVER w AS pos
      FROM series WINDOW w AS (PARTITION BY business_id ORDER BY period))
SELECT * EXCLUDE (pos) FROM f WHERE pos > 3
"""

SEASONAL_PIVOT_SQL = """
WITH c AS (SELECT business_id, year(date)::INT AS year, month(date)::INT AS month,
                  count(DISTINCT review_id) AS count FROM reviews GROUP BY 1, 2, 3),
g AS (SELECT DISTINCT business_id, year FROM c),
grid AS (SELECT business_id, year, unnest(range(1, 13))::INT AS month FROM g)
SELECT business_id, month, year, count FROM grid LEFT JOIN c USING (business_id, year, month)
"""

TOP_BUSINESS_SERIES_SQL = """
WITH top AS (SELECT business_id FROM reviews GROUP BY business_id
             ORDER BY count(DISTINCT review_id) DESC, business_id LIMIT 5)
SELECT business_id, m AS date, count(DISTINCT review_id) AS count, year(m)::INT AS year
FROM (SELECT *, date_trunc('month', date)::DATE AS m FROM reviews)
WHERE business_id IN (SELECT business_id FROM top) GROUP BY business_id, m
"""

SMOOTH_SIMPLE_SQL = f"""
WITH RECURSIVE {_SERIES_SQL},
s AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY period) AS t,
             count(*) OVER (PARTITION BY business_id) AS n, max(period) OVER (PARTITION BY business_id) AS last
      FROM series),
fold AS (SELECT business_id, t, n, last, value::DOUBLE AS level FROM s WHERE t = 1
         UNION ALL
         SELECT s.business_id, s.t, s.n, s.last, 0.9 * s.value + 0.1 * fold.level
         FROM fold JOIN s ON s.business_id = fold.business_id AND s.t = fold.t + 1)
SELECT business_id, step::INT AS step, (last + to_months(step::INT))::DATE AS period,
       level AS forecast, level
FROM (SELECT * FROM fold WHERE t = n), range(1, 14) r(step)
"""

SMOOTH_HOLT_SQL = f"""
WITH RECURSIVE {_SERIES_SQL},
s AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY period) AS t,
             count(*) OVER (PARTITION BY business_id) AS n, max(period) OVER (PARTITION BY business_id) AS last,
             lead(value) OVER (PARTITION BY business_id ORDER BY period) AS nxt
      FROM series),
fold AS (SELECT business_id, t, n, last, value::DOUBLE AS l, (nxt - value)::DOUBLE AS b
         FROM s WHERE t = 1 AND n >= 2
         UNION ALL
         SELECT s.business_id, s.t, s.n, s.last,
                0.9 * s.value + 0.1 * (fold.l + fold.b),
                0.9 * ((0.9 * s.value + 0.1 * (fold.l + fold.b)) - fold.l) + 0.1 * fold.b
         FROM fold JOIN s ON s.business_id = fold.business_id AND s.t = fold.t + 1)
SELECT business_id, step::INT AS step, (last + to_months(step::INT))::DATE AS period,
       l + step * b AS forecast, l AS level, b AS trend
FROM (SELECT * FROM fold WHERE t = n), range(1, 14) r(step)
"""

EVALUATE_BASELINE_SQL = f"""
WITH {_SERIES_SQL},
s AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY period DESC) AS r,
             count(*) OVER (PARTITION BY business_id) AS len FROM series)
SELECT business_id, count(*) AS n, sqrt(avg((value - 1.0) ^ 2)) AS rmse, avg(abs(value - 1.0)) AS mae,
       avg(abs(value - 1.0) / greatest(abs(value), 2.220446049250313e-16)) AS mape
FROM s WHERE len > 13 AND r <= 13 GROUP BY business_id
"""
