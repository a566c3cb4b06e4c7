"""What promotions sold, and whether they lift the sales of their goods.

Lines are summed before they meet the promotions: per order for the results, per day and
category for the uplift. A promotion with a large share of all lines is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.exprs import div_or_null, sum_or_zero
from vitrine.operators.facts import unique_side

COMPARED_DAYS = 28


def promotion_results(promotions: DataFrame, fact: DataFrame) -> DataFrame:
    """Per promotion: lines, orders, customers, units, discount, revenue, margin and lines outside its dates.

    ``fact`` is the line fact. A line belongs to the promotion with exactly its ``promo_id``.
    """
    promos = unique_side(promotions.select("promo_id", "promo_type", "promo_channel", "start_date", "end_date"),
                         ["promo_id"], "promotions")
    measures = ["quantity", "discount_amount", "net_revenue", "gross_margin"]
    orders = (fact.where(F.col("promo_id").isNotNull()).groupBy("promo_id", "order_id", "customer_id", "order_date")
              .agg(F.count(F.lit(1)).alias("lines"), *(F.sum(m).alias(m) for m in measures)))
    dated = orders.join(promos.select("promo_id", "start_date", "end_date"), "promo_id").withColumn(
        "lines_outside", F.when((F.col("order_date") < F.col("start_date")) | (F.col("order_date") > F.col("end_date")),
                                F.col("lines")).otherwise(0))
    # Per customer first, so that customers are counted without sending every order to one task.
    totals = ["lines", *measures, "lines_outside"]
    buyers = dated.groupBy("promo_id", "customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                                          *(F.sum(c).alias(c) for c in totals))
    sold = buyers.groupBy("promo_id").agg(F.count("customer_id").alias("customers"),
                                          *(F.sum(c).alias(c) for c in ("orders", *totals)))
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    money = lambda c: F.coalesce(c, F.lit(0.0)).cast("double").alias(c)
    return promos.join(sold, "promo_id", "left").select(
        "promo_id", "promo_type", "promo_channel", whole("lines"), whole("orders"), whole("customers"), whole("quantity"),
        money("discount_amount"), money("net_revenue"), money("gross_margin"), whole("lines_outside"))


def promotion_uplift(promotions: DataFrame, fact: DataFrame, calendar: DataFrame,
                     days_around: int = COMPARED_DAYS) -> DataFrame:
    """Daily revenue and margin of each promotion's goods while it runs, against nearby days without one.

    ``calendar`` holds the days of the sales history. A day outside counts only when no promotion
    of the same goods is active. A promotion without a category covers everything.
    """
    promos = promotions.select("promo_id", "start_date", "end_date", F.col("applicable_category").alias("goods"))
    sales = (fact.where(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("date"), "category")
             .agg(F.sum("net_revenue").alias("revenue"), F.sum("gross_margin").alias("margin")))
    # One row per day with the goods on promotion that day.
    running = promos.where("start_date <= end_date").select("goods", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    active = running.groupBy("date").agg(F.collect_set("goods").alias("_promoted"),
                                         F.bool_or(F.col("goods").isNull()).alias("_everything"))
    near = promos.where("start_date <= end_date").select(
        "promo_id", "goods", "start_date", "end_date",
        F.explode(F.sequence(F.date_sub("start_date", days_around), F.date_add("end_date", days_around))).alias("date"))
    inside = F.col("date").between(F.col("start_date"), F.col("end_date"))
    # Missing on days without any promotion.
    shared = F.col("_everything").isNotNull() & (
        F.col("_everything") | F.col("goods").isNull() | F.array_contains("_promoted", F.col("goods")))
    days = near.join(calendar.select("date"), "date").join(active, "date", "left").withColumn("inside", inside).where(
        F.col("inside") | ~F.coalesce(shared, F.lit(False))).select("promo_id", "goods", "date", "inside")

    counted = [F.count(F.when(F.col("inside") == side, 1)).alias(f"{name}_days")
               for name, side in (("inside", True), ("outside", False))]
    sums = [F.sum(F.when(F.col("inside") == side, F.col(m))).alias(f"{name}_{m}")
            for m in ("revenue", "margin") for name, side in (("inside", True), ("outside", False))]
    own = F.col("goods").isNull() | (F.col("goods") == F.col("category"))
    sold = days.join(sales, "date").where(own).groupBy("promo_id").agg(*sums)
    found = (promos.select("promo_id").join(days.groupBy("promo_id").agg(*counted), "promo_id", "left")
             .join(sold, "promo_id", "left"))
    number = lambda side: F.coalesce(f"{side}_days", F.lit(0)).cast("bigint")
    mean = lambda side, m: div_or_null(F.coalesce(f"{side}_{m}", F.lit(0.0)), number(side)).alias(f"{side}_{m}")
    out = found.select("promo_id", number("inside").alias("inside_days"), number("outside").alias("outside_days"),
                       mean("inside", "revenue"), mean("outside", "revenue"), mean("inside", "margin"), mean("outside", "margin"))
    return out.withColumn("uplift", F.when(F.col("outside_revenue") > 0, F.col("inside_revenue") / F.col("outside_revenue") - 1))


# Reference SQL (DuckDB, over the raw tables as views) stating what the queries return.

_LINES_CTE = """
WITH f AS (
  SELECT l.order_id, l.promo_id, o.customer_id, o.order_date, p.category, l.quantity, l.discount_amount,
         l.quantity * l.unit_price - COALESCE(l.discount_amount, 0) AS net_revenue,
         l.quantity * l.unit_price - COALESCE(l.discount_amount, 0) - l.quantity * p.cogs AS gross_margin
  FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN shop_orders o ON l.order_id = o.order_id
)"""

PROMOTION_RESULTS_SQL = _LINES_CTE + """
SELECT p.promo_id, p.promo_type, p.promo_channel, COUNT(f.order_id) AS lines, COUNT(DISTINCT f.order_id) AS orders,
       COUNT(DISTINCT f.customer_id) AS customers, CAST(COALESCE(SUM(f.quantity), 0) AS BIGINT) AS quantity,
       COALESCE(SUM(f.discount_amount), 0) AS discount_amount, COALESCE(SUM(f.net_revenue), 0) AS net_revenue,
       COALESCE(SUM(f.gross_margin), 0) AS gross_margin,
       COUNT(*) FILTER (WHERE f.order_date < p.start_date OR f.order_date > p.end_date) AS lines_outside
FROM promotions p LEFT JOIN f ON f.promo_id = p.promo_id GROUP BY 1, 2, 3
"""

PROMOTION_UPLIFT_SQL = _LINES_CTE + """,
cal AS (SELECT CAST(d AS DATE) AS date FROM (SELECT MIN(order_date) AS lo, MAX(order_date) AS hi FROM f) b,
        range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
days AS (
  SELECT p.promo_id, p.applicable_category AS goods, cal.date, cal.date BETWEEN p.start_date AND p.end_date AS inside
  FROM promotions p JOIN cal ON cal.date BETWEEN p.start_date - 28 AND p.end_date + 28
  WHERE p.start_date <= p.end_date AND (cal.date BETWEEN p.start_date AND p.end_date OR NOT EXISTS (
    SELECT 1 FROM promotions q WHERE cal.date BETWEEN q.start_date AND q.end_date
      AND (q.applicable_category = p.applicable_category OR q.applicable_category IS NULL OR p.applicable_category IS NULL)))
), n AS (
  SELECT promo_id, COUNT(*) FILTER (WHERE inside) AS i, COUNT(*) FILTER (WHERE NOT inside) AS o FROM days GROUP BY 1
), s AS (
  SELECT days.promo_id, SUM(net_revenue) FILTER (WHERE inside) AS ir, SUM(net_revenue) FILTER (WHERE NOT inside) AS o_r,
         SUM(gross_margin) FILTER (WHERE inside) AS im, SUM(gross_margin) FILTER (WHERE NOT inside) AS om
  FROM days JOIN f ON f.order_date = days.date AND (goods IS NULL OR goods = f.category) GROUP BY 1
), m AS (
  SELECT p.promo_id, COALESCE(n.i, 0) AS inside_days, COALESCE(n.o, 0) AS outside_days,
         COALESCE(ir, 0) / NULLIF(n.i, 0) AS inside_revenue, COALESCE(o_r, 0) / NULLIF(n.o, 0) AS outside_revenue,
         COALESCE(im, 0) / NULLIF(n.i, 0) AS inside_margin, COALESCE(om, 0) / NULLIF(n.o, 0) AS outside_margin
  FROM promotions p LEFT JOIN n USING (promo_id) LEFT JOIN s USING (promo_id)
)
SELECT *, CASE WHEN outside_revenue > 0 THEN inside_revenue / outside_revenue - 1 END AS uplift FROM m
"""
