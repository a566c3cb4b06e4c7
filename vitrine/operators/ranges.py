"""Forecasts with a range per day, taken from how far earlier forecasts of the same series missed.

The seasonal baseline is fitted once per past year end, all of them in one plan. What then
happened over what it had said is a ratio. Ratios are kept by calendar month and by years ahead,
so each group has a few hundred of them at most, however many lines the shop has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import backtests, baseline
from vitrine.operators.signals import CATEGORY_SERIES_CTE

YEARS_AHEAD = 2
FIRST_CUTOFF_YEAR = 2016
LOW_SHARE, HIGH_SHARE = 0.1, 0.9
# A forecast below this is too small to state a miss as a ratio.
LEAST_FORECAST = 0.01


def miss_quantiles(series: DataFrame, cutoff_years: range, first_year: int = baseline.DEFAULT_YEARS[0]) -> DataFrame:
    """``series_id, target, month, ahead, low, high``: quantiles of actual over forecast value.

    Forecasts are made at the end of each of ``cutoff_years`` for the two years after it, as far as
    ``series`` goes, and know nothing later. ``ahead`` counts calendar years from the cutoff's.
    """
    cutoffs = [dt.date(year, 12, 31) for year in cutoff_years]
    past = backtests.seasonal_backtests(series, cutoffs, first_year, YEARS_AHEAD).where(F.col("forecast") >= LEAST_FORECAST)
    misses = past.join(baseline.long_targets(series), ["series_id", "target", "date"]).select(
        "series_id", "target", F.month("date").alias("month"), (F.year("date") - F.year("cutoff")).alias("ahead"),
        (F.col("value") / F.col("forecast")).alias("ratio"))
    return misses.groupBy("series_id", "target", "month", "ahead").agg(
        F.percentile("ratio", F.lit(LOW_SHARE)).alias("low"), F.percentile("ratio", F.lit(HIGH_SHARE)).alias("high"))


def forecast_ranges(series: DataFrame, dates: DataFrame, last_year: int = baseline.DEFAULT_YEARS[1],
                    first_cutoff_year: int = FIRST_CUTOFF_YEAR, first_year: int = baseline.DEFAULT_YEARS[0]) -> DataFrame:
    """``series_id, target, date, forecast, low, high`` for ``dates`` (``series_id, date``), unrounded.

    ``last_year`` is the last full year of ``series`` and the base year of the forecast. The range is
    NULL where past forecasts say nothing about that month and distance, or the forecast is near 0.
    """
    ahead = baseline.seasonal_forecast_long(series, dates, (first_year, last_year))
    misses = miss_quantiles(series, range(first_cutoff_year, last_year), first_year)
    rows = ahead.withColumns({"month": F.month("date"), "ahead": F.year("date") - last_year})
    scale = F.when(F.col("forecast") >= LEAST_FORECAST, F.col("forecast"))
    return rows.join(misses, ["series_id", "target", "month", "ahead"], "left").select(
        "series_id", "target", "date", "forecast", (scale * F.col("low")).alias("low"), (scale * F.col("high")).alias("high"))


def wide_ranges(ranges: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per series and date: each target's forecast and the ends of its range."""
    columns = [F.max(F.when(F.col("target") == label, F.col(value))).alias(name + suffix)
               for label, name in baseline.TARGET_LABELS
               for value, suffix in (("forecast", ""), ("low", "_low"), ("high", "_high"))]
    return dates.join(ranges.groupBy("series_id", "date").agg(*columns), ["series_id", "date"], "left")


def range_coverage(series: DataFrame, year: int, first_cutoff_year: int = FIRST_CUTOFF_YEAR,
                   first_year: int = baseline.DEFAULT_YEARS[0]) -> DataFrame:
    """``series_id, target, days, share_inside``: days of ``year`` with a range made from earlier
    years only, and the share of them on which the actual value lies inside."""
    dates = series.where(F.year("date") == year).select("series_id", "date")
    made = forecast_ranges(series.where(F.year("date") < year), dates, year - 1, first_cutoff_year, first_year)
    inside = F.col("value").between(F.col("low"), F.col("high"))
    return (made.where("low is not null").join(baseline.long_targets(series), ["series_id", "target", "date"])
            .groupBy("series_id", "target").agg(F.count(F.lit(1)).alias("days"),
                                                F.avg(inside.cast("double")).alias("share_inside")))


# Reference SQL (DuckDB). The first part needs ``src``, daily series on one calendar. It gives the
# baseline's parts as known at the end of each year from 2016 on; 2022 stands for all history.
KNOWN_BASELINE_CTE = """
long AS (
  SELECT series_id, 'Revenue' AS target, date, revenue AS value FROM src
  UNION ALL SELECT series_id, 'COGS', date, cogs FROM src
), known AS (
  SELECT c.y AS cutoff, long.* FROM long JOIN range(2016, 2023) c(y) ON year(date) <= c.y OR c.y = 2022
), totals AS (
  SELECT cutoff, series_id, target, year(date) AS y, SUM(value) AS total
  FROM known WHERE year(date) BETWEEN 2013 AND cutoff GROUP BY ALL
), steps AS (
  SELECT *, LAG(total) OVER (PARTITION BY cutoff, series_id, target ORDER BY y) AS before FROM totals
), growth AS (
  SELECT cutoff, series_id, target, MAX(total) FILTER (WHERE y = cutoff) AS base_total,
         CASE WHEN COUNT(before) > 0 AND NOT BOOL_OR(COALESCE(before = 0, FALSE))
                   AND PRODUCT(total / NULLIF(before, 0)) >= 0
              THEN pow(PRODUCT(total / NULLIF(before, 0)), 1.0 / COUNT(before)) END AS factor
  FROM steps GROUP BY ALL
), day_ratios AS (
  SELECT cutoff, series_id, target, date,
         value / NULLIF(AVG(value) OVER (PARTITION BY cutoff, series_id, target, year(date)), 0) AS ratio FROM known
), idx AS (
  SELECT cutoff, series_id, target, month(date) AS m, day(date) AS d, AVG(ratio) AS seasonal
  FROM day_ratios GROUP BY ALL
), req AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2024-07-02', INTERVAL 1 DAY) r(d))"""

FORECAST_RANGES_SQL = "WITH" + CATEGORY_SERIES_CTE + """,
src AS (SELECT * FROM series UNION ALL SELECT * FROM cat_series),""" + KNOWN_BASELINE_CTE + """,
dates AS (
  SELECT 2022 AS cutoff, date FROM req
  UNION ALL SELECT c.y, cal.date FROM cal JOIN range(2016, 2022) c(y) ON year(cal.date) BETWEEN c.y + 1 AND c.y + 2
), forecasts AS (
  SELECT g.cutoff, g.series_id, g.target, t.date, month(t.date) AS m, year(t.date) - g.cutoff AS ahead,
         base_total / 365 * pow(factor, year(t.date) - g.cutoff) * COALESCE(seasonal, 1) AS f
  FROM growth g JOIN dates t USING (cutoff)
  LEFT JOIN idx i ON i.cutoff = g.cutoff AND i.series_id = g.series_id AND i.target = g.target
                 AND i.m = month(t.date) AND i.d = day(t.date)
), misses AS (
  SELECT series_id, target, f.m, ahead, quantile_cont(value / f, 0.1) AS low, quantile_cont(value / f, 0.9) AS high
  FROM forecasts f JOIN long USING (series_id, target, date) WHERE cutoff < 2022 AND f >= 0.01 GROUP BY ALL
), ranged AS (
  SELECT f.*, CASE WHEN f >= 0.01 THEN f * low END AS low, CASE WHEN f >= 0.01 THEN f * high END AS high
  FROM forecasts f LEFT JOIN misses USING (series_id, target, m, ahead) WHERE cutoff = 2022
)
SELECT series_id, date, MAX(f) FILTER (WHERE target = 'Revenue') AS revenue,
       MAX(low) FILTER (WHERE target = 'Revenue') AS revenue_low, MAX(high) FILTER (WHERE target = 'Revenue') AS revenue_high,
       MAX(f) FILTER (WHERE target = 'COGS') AS cogs, MAX(low) FILTER (WHERE target = 'COGS') AS cogs_low,
       MAX(high) FILTER (WHERE target = 'COGS') AS cogs_high
FROM ranged GROUP BY series_id, date
"""
