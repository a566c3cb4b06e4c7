"""The stock level behind each sale: every order line with its product's last count before the order.

A count holds until the next one. It is listed once for every month it holds in, so lines
meet it through an equality join on product and month. A best seller's lines are spread over
all months, and each line is compared with the one or two counts of its month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.facts import unique_side


def stock_periods(inventory: DataFrame, last_day: DataFrame) -> DataFrame:
    """Each count with ``month`` and the days ``after`` and ``until`` (included) between which it holds.

    ``last_day`` has one row, the last day that is asked for. Copies of a count are one.
    """
    counts = inventory.select("product_id", "snapshot_date", "stock_on_hand", "stockout_flag").dropDuplicates(
        ["product_id", "snapshot_date"])
    # A product has one count per month, so its window partition is small.
    later = F.lead("snapshot_date").over(Window.partitionBy("product_id").orderBy("snapshot_date"))
    held = counts.withColumn("_next", later).crossJoin(F.broadcast(last_day)).withColumn(
        "until", F.coalesce("_next", "last_day")).where("until > snapshot_date")
    months = F.sequence(F.trunc(F.date_add("snapshot_date", 1), "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    return held.select("product_id", "snapshot_date", "stock_on_hand", "stockout_flag", "until", F.explode(months).alias("month"))


def stock_at_sale(order_lines: DataFrame, shop_orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every order line, repeated ones included, with the latest count taken before the order's day."""
    orders = unique_side(shop_orders.select("order_id", "order_date"), ["order_id"], "shop_orders")
    lines = order_lines.select("order_id", "product_id", "quantity").join(orders, "order_id", "left")
    periods = stock_periods(inventory, shop_orders.agg(F.max("order_date").alias("last_day")))
    lines = lines.withColumn("month", F.trunc("order_date", "month"))
    held = (F.col("order_date") > F.col("snapshot_date")) & (F.col("order_date") <= F.col("until"))
    found = lines.alias("l").join(periods.alias("p"), (F.col("l.product_id") == F.col("p.product_id"))
                                  & (F.col("l.month") == F.col("p.month")) & held, "left")
    return found.select(
        "order_id", "l.product_id", "order_date", "quantity", "snapshot_date", "stock_on_hand", "stockout_flag",
        F.datediff("order_date", "snapshot_date").alias("snapshot_age"),
        (F.col("quantity") > F.col("stock_on_hand")).alias("exceeds_stock"))


# Reference SQL (DuckDB, over the raw tables as views) stating what the query returns.

STOCK_AT_SALE_SQL = """
WITH counts AS (SELECT DISTINCT product_id, snapshot_date, stock_on_hand, stockout_flag FROM inventory),
lines AS (SELECT l.order_id, l.product_id, o.order_date, l.quantity
          FROM order_lines l LEFT JOIN shop_orders o ON o.order_id = l.order_id)
SELECT l.order_id, l.product_id, l.order_date, l.quantity, c.snapshot_date, c.stock_on_hand, c.stockout_flag,
       CAST(l.order_date - c.snapshot_date AS INTEGER) AS snapshot_age, l.quantity > c.stock_on_hand AS exceeds_stock
FROM lines l ASOF LEFT JOIN counts c ON l.product_id = c.product_id AND l.order_date > c.snapshot_date
"""
