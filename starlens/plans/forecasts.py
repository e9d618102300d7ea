"""Whole job that forecasts every business's monthly review counts with the
smoothing model that did best on that business's own last months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.timeseries import (
    evaluate_smoothing, monthly_counts, smooth_holt, smooth_holt_winters, smooth_simple)
from starlens.session import output_dir
from starlens.sources.tables import load_tables

# Simpler models come first and win ties.
MODELS = ("simple", "holt", "holt_winters")
TIE = 1e-9


def best_models(errors: DataFrame) -> DataFrame:
    """(business_id, model, rmse): each business's model of smallest rmse; an
    error within ``TIE`` of the smallest counts as equal to it."""
    by_model = errors.groupBy("business_id").agg(*[
        F.min(F.when(F.col("model") == m, F.col("rmse"))).alias(m) for m in MODELS])
    least = F.least(*MODELS)
    pick = F.coalesce(*[F.when(F.col(m) - least < TIE, F.struct(
        F.lit(m).alias("model"), F.col(m).alias("rmse"))) for m in MODELS])
    return by_model.select("business_id", pick.alias("p")).select("business_id", "p.*")


def best_forecasts(reviews: DataFrame, out_dir: str, h: int = 13) -> DataFrame:
    """(business_id, step, period, model, rmse, forecast) for steps 1..h.

    Series of h months or fewer cannot be tested: they are forecast by simple
    smoothing, with a null rmse. Stores the monthly ``series``, the ``errors``
    of every model and the ``forecasts``.
    """
    spark = reviews.sparkSession
    monthly_counts(reviews).write.mode("errorifexists").parquet(f"{out_dir}/series")
    series = spark.read.parquet(f"{out_dir}/series")
    evaluate_smoothing(series, h=h).write.mode("errorifexists").parquet(f"{out_dir}/errors")
    best = best_models(spark.read.parquet(f"{out_dir}/errors"))
    chosen = (series.join(best, "business_id", "left")
              .withColumn("model", F.coalesce("model", F.lit(MODELS[0]))))
    smoothers = dict(zip(MODELS, (smooth_simple, smooth_holt, smooth_holt_winters)))
    forecasts = None
    for name, smoother in smoothers.items():
        part = smoother(chosen.where(F.col("model") == name), h=h).select(
            "business_id", "step", "period", F.lit(name).alias("model"), "forecast")
        forecasts = part if forecasts is None else forecasts.unionByName(part)
    (forecasts.join(best.select("business_id", "rmse"), "business_id", "left")
     .select("business_id", "step", "period", "model", "rmse", "forecast")
     .write.mode("errorifexists").parquet(f"{out_dir}/forecasts"))
    return spark.read.parquet(f"{out_dir}/forecasts")


def best_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_forecasts(load_tables(spark, data_dir).reviews, output_dir(spark, "forecasts"))
