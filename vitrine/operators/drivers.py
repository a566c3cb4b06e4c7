"""Order experience, churn factors, web-traffic conversion and what High-tier customers buy.

Each per-order input (returns, lines, shipments, reviews) is aggregated to one row per
order before it meets the orders. The aggregates are all hash-partitioned on
``order_id``, so the chain of left joins reuses one partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.exprs import div_or_null, sum_or_zero
from vitrine.operators.customers import DROPPED, NEW
from vitrine.operators.facts import TIERED_LINES_CTE, unique_side

# A task that joins this many orders with all their inputs needs about half a GB.
TASK_ORDERS = 1 << 18


def _spread_orders(orders: DataFrame, rows: int) -> DataFrame:
    """Deal many orders to a number of tasks that grows with them.

    Order ids compress so well that partitions merged by their size on disk would overfill a task.
    """
    tasks = -(-rows // TASK_ORDERS)
    if tasks <= 1:
        return orders
    usual = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return orders.repartition(max(tasks, usual), "order_id")


def order_experience(shop_orders: DataFrame, order_lines: DataFrame, order_returns: DataFrame,
                     shipments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order: returned, used a promotion, mean shipping days and mean review rating."""
    # Dealt before the key check, or one task would count the ids of many more orders.
    orders = _spread_orders(shop_orders.select("order_id", "customer_id", "order_date"), shop_orders.count())
    orders = unique_side(orders, ["order_id"], "shop_orders")
    returned = order_returns.select("order_id").distinct().withColumn("_returned", F.lit(True))
    promo = order_lines.groupBy("order_id").agg(F.bool_or(F.col("promo_id").isNotNull()).alias("_promo"))
    # Mean of (ship_date - order_date) = mean ship day - order day, since the order day is fixed per order.
    ships = shipments.groupBy("order_id").agg(F.avg(F.unix_date("ship_date")).alias("_ship_day"))
    rating = reviews.groupBy("order_id").agg(F.avg("rating").alias("avg_rating"))
    out = (orders.join(returned, "order_id", "left").join(promo, "order_id", "left")
           .join(ships, "order_id", "left").join(rating, "order_id", "left"))
    return out.select(
        "order_id", "customer_id", "order_date",
        F.coalesce("_returned", F.lit(False)).alias("is_returned"),
        F.coalesce("_promo", F.lit(False)).alias("has_promo"),
        (F.col("_ship_day") - F.unix_date("order_date")).cast("double").alias("shipping_time"),
        F.col("avg_rating").cast("double").alias("avg_rating"))


def customer_year_metrics(experience: DataFrame) -> DataFrame:
    """Per customer and year: orders, returned and promotion orders, their rates, shipping and rating."""
    rows = experience.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    out = (rows.groupBy("customer_id", F.year("order_date").alias("year"))
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.count(F.when(F.col("is_returned"), 1)).alias("returned_orders"),
                F.count(F.when(F.col("has_promo"), 1)).alias("promo_orders"),
                F.avg("shipping_time").alias("avg_shipping_time"),
                F.avg("avg_rating").alias("avg_rating")))
    return out.select("customer_id", "year", "total_orders", "returned_orders", "promo_orders",
                      (F.col("returned_orders") / F.col("total_orders")).alias("return_rate"),
                      (F.col("promo_orders") / F.col("total_orders")).alias("promo_rate"),
                      "avg_shipping_time", "avg_rating")


def customer_status_factors(panel: DataFrame, metrics: DataFrame) -> DataFrame:
    """Mean return rate, rating, shipping time and promotion rate by lifecycle status.

    A Dropped row is matched to its last active year (``year − 1``).
    """
    keyed = panel.select("customer_id", "status",
                         F.when(F.col("status") == DROPPED, F.col("year") - 1).otherwise(F.col("year"))
                         .alias("year"))
    joined = keyed.join(metrics, ["customer_id", "year"], "inner")
    return (joined.groupBy(F.col("status").alias("customer_status"))
            .agg(F.avg("return_rate").alias("Return_Rate"), F.avg("avg_rating").alias("Avg_Review"),
                 F.avg("avg_shipping_time").alias("Avg_Shipping_Time"), F.avg("promo_rate").alias("Promo_Rate")))


def new_customer_orders(shop_orders: DataFrame, panel: DataFrame) -> DataFrame:
    """Orders by source and year placed by High-tier customers in a year in which they are New."""
    new_years = panel.where(F.col("status") == NEW).select("customer_id", "year")
    orders = (shop_orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
              .select("order_source", "customer_id", F.year("order_date").alias("year")))
    return (orders.join(new_years, ["customer_id", "year"], "left_semi")
            .groupBy("order_source", "year").agg(F.count(F.lit(1)).alias("total_orders")))


def traffic_summary(web_traffic: DataFrame) -> DataFrame:
    """Sessions and session-weighted bounce rate by traffic source and year."""
    rated = F.col("bounce_rate").isNotNull()
    return (web_traffic.groupBy("traffic_source", F.year("date").alias("year"))
            .agg(sum_or_zero("sessions").cast("bigint").alias("total_sessions"),
                 F.sum(F.when(rated, F.col("bounce_rate") * F.col("sessions"))).alias("_num"),
                 F.sum(F.when(rated, F.col("sessions"))).alias("_den"))
            .select("traffic_source", "year", "total_sessions",
                    div_or_null("_num", F.col("_den").cast("double")).alias("avg_bounce_rate")))


def traffic_conversion(summary: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Sessions converted into orders of new High-tier customers, by source and year."""
    orders = new_orders.withColumnRenamed("order_source", "traffic_source")
    out = summary.join(orders, ["traffic_source", "year"], "left")
    total_orders = F.coalesce("total_orders", F.lit(0)).cast("bigint")
    return out.select("year", "traffic_source", "total_sessions", total_orders.alias("total_orders"),
                      div_or_null(total_orders.cast("double"), "total_sessions").alias("conversion_rate"),
                      "avg_bounce_rate")


def high_customer_categories(hc_lines: DataFrame) -> DataFrame:
    """Units, gross revenue, distinct products and revenue share by category, for High-tier customers."""
    sums = lambda quantity, revenue: [sum_or_zero(quantity).cast("bigint").alias("total_quantity"),
                                      sum_or_zero(revenue).cast("double").alias("total_revenue")]
    products = (hc_lines.where(F.col("category").isNotNull()).groupBy("category", "product_id")
                .agg(*sums("quantity", "gross_revenue")))
    per = products.groupBy("category").agg(*sums("total_quantity", "total_revenue"),
                                           F.count("product_id").alias("unique_products"))
    total = per.agg(F.sum("total_revenue").alias("_all"))
    return (per.crossJoin(F.broadcast(total))
            .select("category", "total_quantity", "total_revenue", "unique_products",
                    div_or_null("total_revenue", "_all").alias("revenue_share")))


def high_customer_promo_sources(shop_orders: DataFrame, order_lines: DataFrame,
                                high_customers: DataFrame) -> DataFrame:
    """Promotion orders of High-tier customers by order source, with share."""
    promo_orders = order_lines.where(F.col("promo_id").isNotNull()).select("order_id").distinct()
    orders = (shop_orders.select("order_id", "customer_id", "order_source")
              .join(high_customers, "customer_id", "left_semi")
              .join(promo_orders, "order_id", "left_semi"))
    per = orders.groupBy("order_source").agg(F.count_distinct("order_id").alias("order_count"))
    total = per.agg(F.sum("order_count").alias("_all"))
    return per.crossJoin(F.broadcast(total)).select(
        "order_source", "order_count", div_or_null(F.col("order_count").cast("double"), "_all").alias("share"))


# Reference SQL (DuckDB, over the raw tables as views) stating what the queries return.

_EXPERIENCE_CTE = """
exp AS (
  SELECT o.order_id, o.customer_id, o.order_date,
         o.order_id IN (SELECT order_id FROM order_returns) AS is_returned,
         COALESCE((SELECT BOOL_OR(l.promo_id IS NOT NULL) FROM order_lines l WHERE l.order_id = o.order_id), FALSE)
           AS has_promo,
         (SELECT AVG(s.ship_date - o.order_date) FROM shipments s WHERE s.order_id = o.order_id) AS shipping_time,
         (SELECT AVG(r.rating) FROM reviews r WHERE r.order_id = o.order_id) AS avg_rating
  FROM shop_orders o
), metrics AS (
  SELECT customer_id, CAST(year(order_date) AS INTEGER) AS year, COUNT(*) AS total_orders,
         COUNT(*) FILTER (WHERE is_returned) AS returned_orders, COUNT(*) FILTER (WHERE has_promo) AS promo_orders,
         COUNT(*) FILTER (WHERE is_returned) / COUNT(*) AS return_rate,
         COUNT(*) FILTER (WHERE has_promo) / COUNT(*) AS promo_rate,
         AVG(shipping_time) AS avg_shipping_time, AVG(avg_rating) AS avg_rating
  FROM exp WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
)"""

ORDER_EXPERIENCE_SQL = "WITH" + _EXPERIENCE_CTE + "\nSELECT * FROM exp\n"

CUSTOMER_YEAR_METRICS_SQL = "WITH" + _EXPERIENCE_CTE + "\nSELECT * FROM metrics\n"

TRAFFIC_SUMMARY_SQL = """
SELECT traffic_source, CAST(year(date) AS INTEGER) AS year, CAST(COALESCE(SUM(sessions), 0) AS BIGINT) AS total_sessions,
       SUM(bounce_rate * sessions) FILTER (WHERE bounce_rate IS NOT NULL)
         / NULLIF(SUM(sessions) FILTER (WHERE bounce_rate IS NOT NULL), 0) AS avg_bounce_rate
FROM web_traffic GROUP BY 1, 2
"""

HIGH_CUSTOMER_PROMO_SOURCES_SQL = "WITH" + TIERED_LINES_CTE + """,
o AS (
  SELECT order_source, order_id FROM shop_orders
  WHERE customer_id IN (SELECT customer_id FROM tiered WHERE price_tier = 'High' AND customer_id IS NOT NULL)
    AND order_id IN (SELECT order_id FROM order_lines WHERE promo_id IS NOT NULL)
), c AS (SELECT order_source, COUNT(DISTINCT order_id) AS order_count FROM o GROUP BY order_source)
SELECT order_source, order_count, order_count / SUM(order_count) OVER () AS share FROM c
"""

HIGH_CUSTOMER_CATEGORIES_SQL = "WITH" + TIERED_LINES_CTE + """,
f AS (
  SELECT l.product_id, l.quantity, l.quantity * COALESCE(p.price, l.unit_price) AS gross_revenue, p.category
  FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.customer_id IN (SELECT customer_id FROM tiered WHERE price_tier = 'High' AND customer_id IS NOT NULL)
    AND p.category IS NOT NULL
), c AS (
  SELECT category, CAST(SUM(quantity) AS BIGINT) AS total_quantity, COALESCE(SUM(gross_revenue), 0) AS total_revenue,
         COUNT(DISTINCT product_id) AS unique_products
  FROM f GROUP BY category
)
SELECT *, total_revenue / NULLIF(SUM(total_revenue) OVER (), 0) AS revenue_share FROM c
"""
