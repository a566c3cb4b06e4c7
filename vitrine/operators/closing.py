"""Daily and monthly totals kept up to date as orders arrive, some of them late.

The daily totals are stored by the month in which their orders arrived. An update writes the
parts of its own arrival months and leaves all others alone, so taking in the same arrivals
again replaces them by themselves. Every order arrives once; counts therefore add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

MEASURES = ["order_count", "net_revenue", "gross_margin"]
DAILY_SCHEMA = "order_date date, order_count bigint, net_revenue double, gross_margin double, arrival_month date"


def arrival_months(shop_orders: DataFrame) -> DataFrame:
    """``order_id, arrival_month``: the month of the latest order date up to each order id.

    The running maximum is taken within ranges of ids. What came before a range is known from a
    table with one row per range, so no task sees all orders.
    """
    tasks = int(shop_orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(shop_orders.select("order_id", "order_date").repartitionByRange(tasks, "order_id")
                         .withColumn("_range", F.spark_partition_id()))
    upto = Window.partitionBy("_range").orderBy("order_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    latest = ranged.groupBy("_range").agg(F.max("order_date").alias("_latest"))
    before = latest.select("_range", F.max("_latest").over(earlier).alias("_before"))
    return ranged.withColumn("_own", F.max("order_date").over(upto)).join(F.broadcast(before), "_range").select(
        "order_id", F.trunc(F.greatest("_own", "_before"), "month").alias("arrival_month"))


def daily_totals(arrivals: DataFrame) -> DataFrame:
    """Totals of newly arrived lines by order date and arrival month; lines without a date are left out."""
    orders = arrivals.where(F.col("order_date").isNotNull()).groupBy("order_id", "order_date", "arrival_month").agg(
        F.sum("net_revenue").alias("net_revenue"), F.sum("gross_margin").alias("gross_margin"))
    return orders.groupBy("order_date", "arrival_month").agg(
        F.count(F.lit(1)).alias("order_count"),
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("net_revenue", "gross_margin")))


def monthly_totals(daily: DataFrame) -> DataFrame:
    """Per order month: totals of all arrivals, of those of the month itself, and the latest arrival month."""
    month = F.trunc("order_date", "month")
    in_time = F.col("arrival_month") == month
    return daily.groupBy(month.alias("order_month")).agg(
        *(F.sum(c).alias(c) for c in MEASURES),
        *(F.sum(F.when(in_time, F.col(c)).otherwise(0)).alias(f"closed_{c}") for c in MEASURES),
        F.max("arrival_month").alias("last_arrival_month"))


def take_in(spark: SparkSession, arrivals: DataFrame, folder: str) -> DataFrame:
    """Add newly arrived lines to the totals stored under ``folder`` and return the monthly ones.

    ``arrivals`` holds all lines of the orders of some arrival months: ``order_id, order_date,
    arrival_month, net_revenue, gross_margin``.
    """
    daily_totals(arrivals).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("arrival_month").parquet(f"{folder}/daily")
    # Only daily totals are read again, a few rows for each day.
    monthly = monthly_totals(spark.read.schema(DAILY_SCHEMA).parquet(f"{folder}/daily"))
    monthly.write.mode("overwrite").parquet(f"{folder}/monthly")
    return spark.read.schema(monthly.schema).parquet(f"{folder}/monthly")


# Reference SQL (DuckDB, over the raw tables as views) stating the monthly totals after all arrivals.

MONTHLY_CLOSE_SQL = """
WITH a AS (
  SELECT order_id, order_date, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(date_trunc('month', MAX(order_date) OVER (ORDER BY order_id ROWS UNBOUNDED PRECEDING)) AS DATE) AS arrival_month
  FROM shop_orders
), f AS (
  SELECT a.*, l.quantity * l.unit_price - COALESCE(l.discount_amount, 0) AS net_revenue,
         l.quantity * l.unit_price - COALESCE(l.discount_amount, 0) - l.quantity * p.cogs AS gross_margin
  FROM order_lines l JOIN a ON a.order_id = l.order_id LEFT JOIN products p ON p.product_id = l.product_id
  WHERE order_date IS NOT NULL
)
SELECT order_month, COUNT(DISTINCT order_id) AS order_count, COALESCE(SUM(net_revenue), 0) AS net_revenue,
       COALESCE(SUM(gross_margin), 0) AS gross_margin,
       COUNT(DISTINCT order_id) FILTER (WHERE arrival_month = order_month) AS closed_order_count,
       COALESCE(SUM(net_revenue) FILTER (WHERE arrival_month = order_month), 0) AS closed_net_revenue,
       COALESCE(SUM(gross_margin) FILTER (WHERE arrival_month = order_month), 0) AS closed_gross_margin,
       MAX(arrival_month) AS last_arrival_month
FROM f GROUP BY order_month
"""
