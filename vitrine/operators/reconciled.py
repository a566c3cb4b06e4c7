"""Forecasts by category, by region and in total that add up.

Every pair of a category and a region is a daily series, and so are the sums over categories, over
regions and over both, named ``(all)``. Each has a forecast of its own, so the parts rarely add up
to the totals. The adjusted values are the nearest ones that do, by least squares.

The condition is the same for regions within a category as for categories within a region. The
nearest values are therefore found one way after the other, each a sum over a handful of rows of a
day, and no system of equations is solved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators import baseline, signals
from vitrine.operators.facts import unique_side
from vitrine.operators.ranges import KNOWN_BASELINE_CTE
from vitrine.operators.signals import SALES_SERIES_CTE
from vitrine.session import materialize

TOTAL, UNKNOWN = "(all)", "(none)"
PAIR = ["category", "region"]


def paired_series(fact: DataFrame, shop_orders: DataFrame, zip_regions: DataFrame) -> DataFrame:
    """Daily series of every category in every region, totals included, on the calendar of all lines.

    ``series_id`` joins region and category (see ``split_pair``). Lines without a category, or with
    a zip outside the three regions, count for ``(none)``. Both joins keep the lines' order key.
    """
    zips = unique_side(zip_regions.select("zip", "region"), ["zip"], "zip_regions")
    known = F.when(F.col("region").isin([value for _, value in signals.REGIONS]), F.col("region"))
    placed = shop_orders.select("order_id", "zip").join(zips, "zip", "left").select("order_id", known.alias("region"))
    lines = fact.join(placed, "order_id", "left").withColumns({c: F.coalesce(c, F.lit(UNKNOWN)) for c in PAIR})
    sums = materialize(signals.daily_line_totals(lines, PAIR))  # a row per day and pair, read several times
    for part in PAIR:
        sums = sums.withColumn(part, F.explode(F.array(part, F.lit(TOTAL))))
    daily = sums.groupBy("date", *PAIR).agg(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"))
    # A pair that never sold gets a day without an amount, so it has a series too.
    first = daily.agg(F.min("date").alias("date")).where("date is not null")
    pairs = daily.select("category").distinct().crossJoin(daily.select("region").distinct()).crossJoin(F.broadcast(first))
    empty = F.lit(None).cast("double")
    daily = daily.unionByName(pairs.withColumns({"revenue": empty, "cogs": empty}))
    return signals.series_from_totals(daily.withColumn("series_id", F.concat_ws("|", "region", "category")), "series_id")


def split_pair(rows: DataFrame) -> DataFrame:
    """Replace the ``series_id`` of a pair by its ``category`` and ``region``."""
    region = F.substring_index("series_id", "|", 1)
    category = F.expr("substring(series_id, length(substring_index(series_id, '|', 1)) + 2)")
    return rows.withColumns({"category": category, "region": region}).drop("series_id")


def pair_forecasts(series: DataFrame, dates: DataFrame, years: tuple[int, int] = baseline.DEFAULT_YEARS) -> DataFrame:
    """``category, region, target, date, forecast``, each series by itself; growth that is undefined
    or not positive counts as none."""
    growth = baseline.annual_growth(series, years)
    steady = F.when(F.col("growth_factor") > 0, F.col("growth_factor")).otherwise(F.lit(1.0))
    return split_pair(baseline.seasonal_forecast_long(series, dates, years, growth=growth.withColumn("growth_factor", steady)))


def _add_up(rows: DataFrame, part: str, keys: list[str], value: str) -> DataFrame:
    """Spread the gap between the total over ``part`` and its parts evenly over all of them."""
    group = Window.partitionBy(*keys)
    is_total = F.col(part) == TOTAL
    gap: Column = F.sum(F.when(is_total, F.col(value)).otherwise(-F.col(value))).over(group)
    share = gap / F.count(F.lit(1)).over(group)
    return rows.withColumn(value, F.col(value) + F.when(is_total, -share).otherwise(share))


def reconcile(forecasts: DataFrame, value: str = "forecast") -> DataFrame:
    """Change ``value`` by the least sum of squares so that every ``(all)`` is the sum of its parts.

    ``forecasts`` has one row for every pair of ``category`` and ``region``, totals included, per
    ``target`` and ``date``. Negative values stay.
    """
    rows = _add_up(forecasts, "region", ["target", "date", "category"], value)
    return _add_up(rows, "category", ["target", "date", "region"], value)


def reconciliation_errors(series: DataFrame, year: int, first_year: int = baseline.DEFAULT_YEARS[0]) -> DataFrame:
    """Errors on ``year`` of forecasts that know only earlier years, before and after they add up.

    One row per category, region, target and ``stage`` (``before``, ``after``).
    """
    dates = series.where(F.year("date") == year).select("series_id", "date")
    plain = pair_forecasts(series.where(F.year("date") < year), dates, (first_year, year - 1))
    both = reconcile(plain.withColumn("after", F.col("forecast")), "after").withColumnRenamed("forecast", "before")
    staged = both.unpivot([*PAIR, "target", "date"], ["before", "after"], "stage", "forecast")
    stages = F.explode(F.array(F.lit("before"), F.lit("after")))
    actual = split_pair(baseline.long_targets(series)).withColumn("stage", stages)
    return baseline.forecast_metrics(actual, staged, [*PAIR, "target", "stage"])


# Reference SQL (DuckDB). The values are stated at once from the gaps of a day's rows, columns and total.
RECONCILED_FORECAST_SQL = "WITH" + SALES_SERIES_CTE + """,
lines AS (
  SELECT o.order_date AS date, COALESCE(p.category, '(none)') AS category,
         CASE WHEN z.region IN ('East', 'Central', 'West') THEN z.region ELSE '(none)' END AS region,
         l.quantity * l.unit_price - COALESCE(l.discount_amount, 0) AS revenue, l.quantity * p.cogs AS cogs
  FROM order_lines l LEFT JOIN products p USING (product_id) JOIN shop_orders o ON o.order_id = l.order_id
  LEFT JOIN zip_regions z ON z.zip = o.zip WHERE o.order_date IS NOT NULL
), pairs AS (
  SELECT category, region FROM (SELECT DISTINCT category FROM lines UNION ALL SELECT '(all)'),
                               (SELECT DISTINCT region FROM lines UNION ALL SELECT '(all)')
), sums AS (
  SELECT date, COALESCE(category, '(all)') AS category, COALESCE(region, '(all)') AS region,
         SUM(revenue) AS revenue, SUM(cogs) AS cogs
  FROM lines GROUP BY GROUPING SETS ((date, category, region), (date, category), (date, region), (date))
), src AS (
  SELECT region || '|' || category AS series_id, date, COALESCE(revenue, 0) AS revenue, COALESCE(cogs, 0) AS cogs
  FROM pairs CROSS JOIN cal LEFT JOIN sums USING (date, category, region)
),""" + KNOWN_BASELINE_CTE + """,
forecasts AS (
  SELECT split_part(g.series_id, '|', 2) AS category, split_part(g.series_id, '|', 1) AS region, g.target, req.date,
         base_total / 365 * pow(CASE WHEN factor > 0 THEN factor ELSE 1 END, year(req.date) - 2022)
         * COALESCE(seasonal, 1) AS f
  FROM growth g CROSS JOIN req
  LEFT JOIN idx i ON i.cutoff = 2022 AND i.series_id = g.series_id AND i.target = g.target
                 AND i.m = month(req.date) AND i.d = day(req.date)
  WHERE g.cutoff = 2022
), signed AS (
  SELECT *, CASE WHEN category = '(all)' THEN -1 ELSE 1 END AS c, CASE WHEN region = '(all)' THEN -1 ELSE 1 END AS r
  FROM forecasts
), gaps AS (
  SELECT *, AVG(c * f) OVER (PARTITION BY target, date, region) AS by_category,
         AVG(r * f) OVER (PARTITION BY target, date, category) AS by_region,
         AVG(c * r * f) OVER (PARTITION BY target, date) AS by_both
  FROM signed
), adjusted AS (SELECT *, f - c * by_category - r * by_region + c * r * by_both AS x FROM gaps)
SELECT date, category, region, MAX(x) FILTER (WHERE target = 'Revenue') AS revenue,
       MAX(x) FILTER (WHERE target = 'COGS') AS cogs
FROM adjusted GROUP BY ALL
"""
