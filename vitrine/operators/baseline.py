"""Seasonal-index × geometric-trend forecast, its in-sample error and forecast scoring.

All steps carry ``series_id`` and ``target`` as keys, so one plan forecasts any number
of series. Each per-series step works on yearly totals or (month, day) groups, never
on a whole series in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import div_or_null
from vitrine.operators.signals import CATEGORY_SERIES_CTE, SALES_SERIES_CTE

TARGET_LABELS = [("Revenue", "revenue"), ("COGS", "cogs")]
DEFAULT_YEARS = (2013, 2022)


def long_targets(series: DataFrame) -> DataFrame:
    """``series_id, target, date, value`` with target labels Revenue and COGS."""
    stacked = F.explode(F.array(*[F.struct(F.lit(label).alias("target"), F.col(col).alias("value"))
                                  for label, col in TARGET_LABELS]))
    return series.select("series_id", "date", stacked.alias("t")).select("series_id", "t.target", "date", "t.value")


def annual_growth(series: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Yearly totals, year-on-year change and the geometric mean growth factor per series and target.

    The factor is NULL when a year's total is 0 (growth undefined) or no change exists.
    """
    first, last = years
    long = long_targets(series).where(F.year("date").between(first, last))
    totals = long.groupBy("series_id", "target", F.year("date").alias("year")).agg(F.sum("value").alias("total"))
    w = Window.partitionBy("series_id", "target").orderBy("year")
    prev = F.lag("total").over(w)
    totals = totals.withColumn("yoy", div_or_null("total", prev) - 1).withColumn("_zero_prev", prev == 0)
    per = Window.partitionBy("series_id", "target")
    product = F.product(F.col("yoy") + 1).over(per)
    n = F.count("yoy").over(per)
    undefined = F.max(F.col("_zero_prev").cast("int")).over(per) == 1
    factor = F.when(undefined | (n == 0), F.lit(None).cast("double")).otherwise(F.pow(product, F.lit(1.0) / n))
    factor = F.nanvl(factor, F.lit(None).cast("double"))
    return totals.select("series_id", "target", F.col("year").cast("int").alias("year"),
                         F.col("total").cast("double").alias("total"), "yoy", factor.alias("growth_factor"))


def seasonal_index(series: DataFrame) -> DataFrame:
    """Mean by (month, day) of each day's value over its calendar year's daily mean."""
    long = long_targets(series).withColumn("year", F.year("date"))
    w = Window.partitionBy("series_id", "target", "year")
    ratio = div_or_null(F.col("value"), F.avg("value").over(w))
    rows = long.select("series_id", "target", "date", ratio.alias("ratio"))
    return (rows.groupBy("series_id", "target", F.month("date").alias("month"), F.dayofmonth("date").alias("day"))
            .agg(F.avg("ratio").alias("seasonal_index")))


def seasonal_forecast_long(series: DataFrame, dates: DataFrame, years: tuple[int, int] = DEFAULT_YEARS,
                           base_year: int | None = None, growth: DataFrame | None = None,
                           index: DataFrame | None = None) -> DataFrame:
    """Unrounded forecast ``series_id, target, date, forecast`` for ``dates`` (``series_id, date``).

    forecast = (base-year total / 365) · growth^(year − base year) · index(month, day), with
    a missing index read as 1.
    """
    base_year = base_year if base_year is not None else years[1]
    growth = growth if growth is not None else annual_growth(series, years)
    index = index if index is not None else seasonal_index(series)
    scalars = growth.groupBy("series_id", "target").agg(
        F.max(F.when(F.col("year") == base_year, F.col("total"))).alias("base_total"),
        F.first("growth_factor").alias("growth_factor"))
    targets = scalars.select("series_id", "target", "base_total", "growth_factor")
    rows = dates.select("series_id", "date").join(targets, "series_id")
    rows = rows.join(index, [rows.series_id == index.series_id, rows.target == index.target,
                             F.month(rows.date) == index.month, F.dayofmonth(rows.date) == index.day], "left") \
        .select(rows.series_id, rows.target, rows.date, rows.base_total, rows.growth_factor, index.seasonal_index)
    forecast = (F.col("base_total") / 365.0 * F.pow(F.col("growth_factor"), F.year("date") - base_year)
                * F.coalesce(F.col("seasonal_index"), F.lit(1.0)))
    return rows.select("series_id", "target", "date", forecast.alias("forecast"))


def wide_forecast(long: DataFrame, value: str = "forecast", decimals: int | None = 2,
                  keys: list[str] | None = None) -> DataFrame:
    """The ``keys`` (series and date) with ``revenue, cogs`` from the long forecast, optionally rounded."""
    v = F.col(value) if decimals is None else F.round(F.col(value), decimals)
    return (long.groupBy(*(keys or ["series_id", "date"]))
            .agg(*[F.max(F.when(F.col("target") == label, v)).alias(col) for label, col in TARGET_LABELS]))


def requested_per_series(series: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each series with every requested date from ``start`` to ``end``."""
    return series.select("series_id").distinct().select(
        "series_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))


def seasonal_trend_forecast(series: DataFrame, start: dt.date, end: dt.date,
                            years: tuple[int, int] = DEFAULT_YEARS, base_year: int | None = None) -> DataFrame:
    """Seasonal-times-trend forecast of revenue and cost for each requested date, rounded to cents."""
    dates = requested_per_series(series, start, end)
    return wide_forecast(seasonal_forecast_long(series, dates, years, base_year))


def baseline_backtest(series: DataFrame, years: tuple[int, int] = DEFAULT_YEARS,
                      base_year: int | None = None) -> DataFrame:
    """In-sample MAPE of the unrounded baseline over the last two years of the range."""
    last = years[1]
    hist = series.where(F.year("date").between(last - 1, last))
    pred = seasonal_forecast_long(series, hist.select("series_id", "date"), years, base_year)
    actual = long_targets(hist)
    joined = actual.join(pred, ["series_id", "target", "date"])
    ok = F.col("value") != 0
    return (joined.groupBy("series_id", "target")
            .agg(F.avg(F.when(ok, F.abs(F.col("value") - F.col("forecast")) / F.col("value"))).alias("_ape"),
                 F.count(F.when(ok & F.col("forecast").isNotNull(), 1)).alias("days"))
            .select("series_id", "target", (F.col("_ape") * 100).alias("mape"), "days"))


def forecast_metrics(actual_long: DataFrame, predicted_long: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """MAE, RMSE and R² = 1 − SSE/SST per target over days with both values.

    ``actual_long`` has ``value``, ``predicted_long`` has ``forecast``; both are keyed by
    ``keys`` (default series and target) and ``date``.
    """
    keys = keys or ["series_id", "target"]
    joined = (actual_long.join(predicted_long, keys + ["date"])
              .where(F.col("value").isNotNull() & F.col("forecast").isNotNull()))
    err = F.col("value") - F.col("forecast")
    stats = joined.groupBy(*keys).agg(
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"), (F.var_pop("value") * F.count(F.lit(1))).alias("_sst"),
        F.count(F.lit(1)).alias("days"))
    return stats.select(*keys, "mae", "rmse", (1 - div_or_null("_sse", "_sst")).alias("r2"), "days")


def notable_dates(forecast: DataFrame, value: str = "revenue") -> DataFrame:
    """First date, highest and lowest value and largest day-on-day rise; ties go to the earliest date."""
    keys = [c for c in ["series_id"] if c in forecast.columns]
    w = Window.partitionBy(*keys).orderBy("date")
    rows = forecast.select(*keys, "date", F.col(value).alias("v")).withColumn("rise", F.col("v") - F.lag("v").over(w))
    pick = rows.groupBy(*keys).agg(
        F.min("date").alias("first_day"),
        F.min(F.when(F.col("v").isNotNull(), F.struct((-F.col("v")).alias("k"), "date"))).alias("peak"),
        F.min(F.when(F.col("v").isNotNull(), F.struct(F.col("v").alias("k"), "date"))).alias("low"),
        F.min(F.when(F.col("rise").isNotNull(), F.struct((-F.col("rise")).alias("k"), "date"))).alias("rise"))
    out = pick.select(*keys, F.explode(F.array(
        F.struct(F.lit("first_day").alias("reason"), F.col("first_day").alias("date")),
        F.struct(F.lit("peak_revenue").alias("reason"), F.col("peak.date").alias("date")),
        F.struct(F.lit("lowest_revenue").alias("reason"), F.col("low.date").alias("date")),
        F.struct(F.lit("largest_rise").alias("reason"), F.col("rise.date").alias("date")))).alias("r"))
    return out.select(*keys, "r.reason", "r.date").where(F.col("date").isNotNull())


# Reference SQL (DuckDB, over the raw tables as views) stating what the queries return,
# with the default years 2013-2022, base year 2022 and requested dates 2023-01-01 to 2024-07-01.

_BASELINE_BODY = """
long AS (
  SELECT series_id, 'Revenue' AS target, date, revenue AS value FROM src
  UNION ALL SELECT series_id, 'COGS', date, cogs FROM src
), totals AS (
  SELECT series_id, target, CAST(year(date) AS INTEGER) AS year, SUM(value) AS total
  FROM long WHERE year(date) BETWEEN 2013 AND 2022 GROUP BY 1, 2, 3
), yoy AS (
  SELECT *, total / NULLIF(LAG(total) OVER w, 0) - 1 AS yoy, LAG(total) OVER w = 0 AS zero_prev
  FROM totals WINDOW w AS (PARTITION BY series_id, target ORDER BY year)
), growth AS (
  SELECT series_id, target,
         CASE WHEN BOOL_OR(COALESCE(zero_prev, FALSE)) OR COUNT(yoy) = 0 THEN NULL
              ELSE exp(SUM(ln(1 + yoy)) / COUNT(yoy)) END AS growth_factor,
         MAX(total) FILTER (WHERE year = 2022) AS base_total
  FROM yoy GROUP BY 1, 2
), ratios AS (
  SELECT series_id, target, date,
         value / NULLIF(AVG(value) OVER (PARTITION BY series_id, target, year(date)), 0) AS ratio
  FROM long
), idx AS (
  SELECT series_id, target, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
         AVG(ratio) AS seasonal_index
  FROM ratios GROUP BY 1, 2, 3, 4
)"""

_BASELINE_CTE = "WITH" + SALES_SERIES_CTE + ",\nsrc AS (SELECT * FROM series)," + _BASELINE_BODY
CATEGORY_BASELINE_CTE = "WITH" + CATEGORY_SERIES_CTE + ",\nsrc AS (SELECT * FROM cat_series)," + _BASELINE_BODY

_FORECAST_TAIL = """,
req AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2024-07-02', INTERVAL 1 DAY) r(d)),
fc AS (
  SELECT g.series_id, g.target, req.date,
         g.base_total / 365.0 * pow(g.growth_factor, year(req.date) - 2022) * COALESCE(i.seasonal_index, 1) AS forecast
  FROM growth g CROSS JOIN req
  LEFT JOIN idx i ON i.series_id = g.series_id AND i.target = g.target AND i.month = month(req.date)
                 AND i.day = day(req.date)
)
SELECT series_id, date, round(MAX(forecast) FILTER (WHERE target = 'Revenue'), 2) AS revenue,
       round(MAX(forecast) FILTER (WHERE target = 'COGS'), 2) AS cogs
FROM fc GROUP BY series_id, date
"""

ANNUAL_GROWTH_SQL = _BASELINE_CTE + """
SELECT y.target, y.year, y.total, y.yoy, g.growth_factor
FROM yoy y JOIN growth g USING (series_id, target)
"""

SEASONAL_INDEX_SQL = _BASELINE_CTE + "\nSELECT target, month, day, seasonal_index FROM idx\n"

SEASONAL_TREND_FORECAST_SQL = ("SELECT date, revenue, cogs FROM (" + _BASELINE_CTE + _FORECAST_TAIL + ")")

CATEGORY_SEASONAL_FORECAST_SQL = CATEGORY_BASELINE_CTE + _FORECAST_TAIL

_IN_SAMPLE_CTE = _BASELINE_CTE + """,
pred AS (
  SELECT l.target, l.date, l.value,
         g.base_total / 365.0 * pow(g.growth_factor, year(l.date) - 2022) * COALESCE(i.seasonal_index, 1) AS forecast
  FROM long l JOIN growth g USING (series_id, target)
  LEFT JOIN idx i ON i.series_id = l.series_id AND i.target = l.target AND i.month = month(l.date)
                 AND i.day = day(l.date)
)"""

BASELINE_BACKTEST_SQL = _IN_SAMPLE_CTE + """
SELECT target, 100 * AVG(abs(value - forecast) / value) FILTER (WHERE value <> 0) AS mape,
       COUNT(*) FILTER (WHERE value <> 0 AND forecast IS NOT NULL) AS days
FROM pred WHERE year(date) BETWEEN 2021 AND 2022 GROUP BY target
"""

FORECAST_METRICS_SQL = _IN_SAMPLE_CTE + """
SELECT target, AVG(abs(value - forecast)) AS mae, sqrt(AVG((value - forecast) ^ 2)) AS rmse,
       1 - SUM((value - forecast) ^ 2) / NULLIF(VAR_POP(value) * COUNT(*), 0) AS r2, COUNT(*) AS days
FROM pred WHERE year(date) = 2022 AND value IS NOT NULL AND forecast IS NOT NULL GROUP BY target
"""

NOTABLE_DATES_SQL = """
WITH f AS (""" + SEASONAL_TREND_FORECAST_SQL + """),
r AS (SELECT date, revenue, revenue - LAG(revenue) OVER (ORDER BY date) AS rise FROM f)
SELECT 'first_day' AS reason, MIN(date) AS date FROM r
UNION ALL SELECT 'peak_revenue', (SELECT date FROM r WHERE revenue IS NOT NULL ORDER BY revenue DESC, date LIMIT 1)
UNION ALL SELECT 'lowest_revenue', (SELECT date FROM r WHERE revenue IS NOT NULL ORDER BY revenue, date LIMIT 1)
UNION ALL SELECT 'largest_rise', (SELECT date FROM r WHERE rise IS NOT NULL ORDER BY rise DESC, date LIMIT 1)
"""
