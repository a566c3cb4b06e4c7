"""Purchase planning: expected units of each product against its stock.

Stock counts are summed up per product, map side first, so a best seller is one small row
before anything is joined. What a category is expected to sell comes from its forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.baseline import CATEGORY_BASELINE_CTE
from vitrine.operators.facts import unique_side

DEFAULT_PLANNED = (dt.date(2023, 1, 1), dt.date(2023, 3, 31))
DEFAULT_BASE_YEAR = 2022


def category_factors(category_series: DataFrame, forecast_long: DataFrame, base_year: int = DEFAULT_BASE_YEAR) -> DataFrame:
    """``category, factor``: forecast cost of the planned dates over the cost of the base year.

    NULL where the forecast is undefined or the base year has no cost.
    """
    planned = forecast_long.where("target = 'COGS'").groupBy("series_id").agg(F.sum("forecast").alias("_planned"))
    sold = category_series.where(F.year("date") == base_year).groupBy("series_id").agg(F.sum("cogs").alias("_sold"))
    return planned.join(sold, "series_id").select(
        F.col("series_id").alias("category"),
        F.when(F.col("_sold") != 0, F.col("_planned") / F.col("_sold")).alias("factor"))


def restock_plan(inventory: DataFrame, products: DataFrame, factors: DataFrame, planned_days: int,
                 base_year: int = DEFAULT_BASE_YEAR) -> DataFrame:
    """One row per counted product: stock, expected units, what to order or has no use, and its cash.

    A product's yearly units, estimated from its month-end counts of the base year, are scaled by
    its category's factor, or by the share of the year where there is none. Copies of a count are
    one. Cash is NULL without a known unit cost. ``category`` follows the plan's own columns.
    """
    counts = inventory.dropDuplicates(["product_id", "snapshot_date"])
    units = F.avg(F.when(F.year("snapshot_date") == base_year, F.col("units_sold")))
    stock = counts.groupBy("product_id").agg(F.max_by("stock_on_hand", "snapshot_date").alias("stock_on_hand"),
                                             (12 * F.coalesce(units, F.lit(0.0))).alias("_yearly"))
    catalogue = unique_side(products.select("product_id", "category", "cogs"), ["product_id"], "products")
    rows = stock.join(catalogue, "product_id", "left").join(factors, "category", "left")
    expected = F.col("_yearly") * F.coalesce("factor", F.lit(planned_days / 365))
    rows = rows.withColumn("expected_units", expected)
    missing = F.col("expected_units") - F.col("stock_on_hand")
    rows = rows.withColumns({"order_units": F.greatest(missing, F.lit(0.0)),
                             "surplus_units": F.greatest(-missing, F.lit(0.0))})
    return rows.select("product_id", "stock_on_hand", "expected_units", "order_units", "surplus_units",
                       (F.col("order_units") * F.col("cogs")).alias("order_cash"),
                       (F.col("surplus_units") * F.col("cogs")).alias("surplus_cash"), "category")


# Reference SQL (DuckDB) for the default dates and base year.
RESTOCK_PLAN_SQL = CATEGORY_BASELINE_CTE + """,
planned AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2023-04-01', INTERVAL 1 DAY) r(d)),
ahead AS (
  SELECT g.series_id, SUM(g.base_total / 365.0 * g.growth_factor * COALESCE(i.seasonal_index, 1)) AS cogs
  FROM growth g CROSS JOIN planned p
  LEFT JOIN idx i ON i.series_id = g.series_id AND i.target = g.target AND i.month = month(p.date) AND i.day = day(p.date)
  WHERE g.target = 'COGS' GROUP BY 1
), factors AS (
  SELECT series_id AS category, ahead.cogs / NULLIF(base.cogs, 0) AS factor
  FROM ahead JOIN (SELECT series_id, SUM(cogs) AS cogs FROM src WHERE year(date) = 2022 GROUP BY 1) base USING (series_id)
), counts AS (
  SELECT DISTINCT product_id, snapshot_date, stock_on_hand, units_sold FROM inventory
), stock AS (
  SELECT product_id, arg_max(stock_on_hand, snapshot_date) AS stock_on_hand,
         12 * COALESCE(AVG(units_sold) FILTER (WHERE year(snapshot_date) = 2022), 0) AS yearly
  FROM counts GROUP BY 1
), plan AS (
  SELECT s.product_id, s.stock_on_hand, yearly * COALESCE(factor, 90 / 365.0) AS expected_units, p.cogs
  FROM stock s LEFT JOIN products p USING (product_id) LEFT JOIN factors f ON f.category = p.category
)
SELECT product_id, stock_on_hand, expected_units, greatest(expected_units - stock_on_hand, 0) AS order_units,
       greatest(stock_on_hand - expected_units, 0) AS surplus_units,
       greatest(expected_units - stock_on_hand, 0) * cogs AS order_cash,
       greatest(stock_on_hand - expected_units, 0) * cogs AS surplus_cash
FROM plan
"""
