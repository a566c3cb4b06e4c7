"""Forecasts of past years from what was known at several cutoffs, and their scores side by side.

Every series appears once per cutoff, as a series of its own whose name starts with the
cutoff. All cutoffs are then fitted and forecast by the same plan, next to each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators import baseline

CUTOFF_LENGTH = len("2021-12-31")


def per_cutoff(rows: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Every row once per cutoff, with ``cutoff`` added to it and to its ``series_id``."""
    dates = rows.sparkSession.createDataFrame([(c,) for c in cutoffs], "cutoff date")
    return rows.crossJoin(F.broadcast(dates)).withColumn(
        "series_id", F.concat(F.col("cutoff").cast("string"), F.lit(" "), F.col("series_id")))


def cutoff_of(series_id: str = "series_id") -> Column:
    return F.to_date(F.substring(series_id, 1, CUTOFF_LENGTH))


def split_series(rows: DataFrame) -> DataFrame:
    """Undo ``per_cutoff``: the plain ``series_id`` and the ``cutoff`` as a column."""
    plain = F.substring("series_id", CUTOFF_LENGTH + 2, 1 << 30)
    return rows.withColumns({"cutoff": cutoff_of(), "series_id": plain})


def next_years(years: int = 1) -> Column:
    """Whether a row's date lies in the ``years`` after its cutoff."""
    return (F.col("date") > F.col("cutoff")) & (F.col("date") <= F.add_months("cutoff", 12 * years))


def seasonal_backtests(series: DataFrame, cutoffs: list[dt.date], first_year: int, years: int = 1) -> DataFrame:
    """``series_id, cutoff, target, date, forecast`` of the seasonal baseline, unrounded.

    Growth, base-year total and seasonal index come from the days up to each cutoff; the
    cutoff's year is the base year. The history days of the next ``years`` are forecast.
    """
    rows = per_cutoff(series, cutoffs)
    forecast = baseline.seasonal_forecast_long(
        rows.where("date <= cutoff").drop("cutoff"), rows.where(next_years(years)).select("series_id", "date"),
        (first_year, max(c.year for c in cutoffs)), F.year(cutoff_of()))
    return split_series(forecast)


def compare_models(series: DataFrame, forecasts: dict[str, DataFrame], cutoffs: list[dt.date]) -> DataFrame:
    """Errors of several models on the same days, one row per series, cutoff, target and model.

    ``forecasts`` maps a model's name to its ``series_id, cutoff, target, date, forecast``. Days
    are scored where every value exists; a model without a forecast keeps its row with NULLs and
    0 days. ``is_best`` marks the lowest RMSE of a target and cutoff, in a tie all of them.
    """
    keys = ["series_id", "cutoff", "target", "model"]
    predicted = None
    for name, rows in forecasts.items():
        rows = rows.select("series_id", "cutoff", "target", "date", "forecast", F.lit(name).alias("model"))
        predicted = rows if predicted is None else predicted.unionByName(rows)
    scored_days = baseline.long_targets(series).crossJoin(F.broadcast(
        series.sparkSession.createDataFrame([(c, m) for c in cutoffs for m in forecasts], "cutoff date, model string")))
    scored_days = scored_days.where(next_years())
    scores = baseline.forecast_metrics(scored_days, predicted, keys)
    relative = F.abs(F.col("value") - F.col("forecast")) / F.when(F.col("value") != 0, F.col("value"))
    percent = scored_days.join(predicted, [*keys, "date"]).groupBy(*keys).agg((100 * F.avg(relative)).alias("mape"))
    grid = scored_days.select(*keys).distinct()
    # One row per model of a cutoff's target.
    best = F.min("rmse").over(Window.partitionBy("series_id", "cutoff", "target"))
    return (grid.join(scores, keys, "left").join(percent, keys, "left")
            .select(*keys, "mae", "rmse", "r2", "mape", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
                    F.coalesce(F.col("rmse") == best, F.lit(False)).alias("is_best")))
