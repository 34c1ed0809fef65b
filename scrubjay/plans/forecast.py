"""Seasonal trend forecast of a monthly series.

The model is a least-squares linear trend over the month index times a
multiplicative factor per calendar month (the mean ratio of actual to trend
in that month, 1 when the month has no history).  The fit is a handful of
aggregates over the monthly series, which has one row per month however
large the underlying table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _month_index(c: Column) -> Column:
    return (F.year(c) * 12 + F.month(c)).cast("double")


def monthly_forecast(series: DataFrame, month: str, value: str, horizon: int = 12) -> DataFrame:
    """(month, trend, seasonal_factor, forecast_applications) for the ``horizon`` months after the series ends."""
    s = series.select(F.col(month).alias("month"), F.col(value).cast("double").alias("y")).where(
        F.col("month").isNotNull()
    ).withColumn("t", _month_index(F.col("month")))
    fit = s.agg(
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.avg("y").alias("mean_y"),
    ).first()
    slope = fit["slope"] if fit["slope"] is not None else 0.0
    intercept = fit["intercept"] if fit["intercept"] is not None else (fit["mean_y"] or 0.0)

    def trend(t: Column) -> Column:
        return F.lit(intercept) + F.lit(slope) * t

    seasonal = (
        s.select(F.month("month").alias("moy"), F.when(trend(F.col("t")) > 0, F.col("y") / trend(F.col("t"))).alias("r"))
        .groupBy("moy").agg(F.avg("r").alias("seasonal_factor"))
    )
    future = (
        s.agg(F.max("month").alias("last"))
        .where(F.col("last").isNotNull())
        .select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last")
        .select(F.add_months("last", F.col("step")).alias("month"))
        .withColumn("moy", F.month("month"))
    )
    out = future.join(F.broadcast(seasonal), "moy", "left").select(
        "month",
        F.greatest(trend(_month_index(F.col("month"))), F.lit(0.0)).alias("trend"),
        F.coalesce("seasonal_factor", F.lit(1.0)).alias("seasonal_factor"),
    )
    return out.select(
        "month", "trend", "seasonal_factor",
        (F.col("trend") * F.col("seasonal_factor")).alias("forecast_applications"),
    )
