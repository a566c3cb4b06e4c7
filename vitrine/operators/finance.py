"""Monthly P&L, instalment cash flow, stock purchases and the combined financial summary.

Everything here is built on the sales fact, payments and inventory snapshots. The heavy
steps are per-line or per-order aggregations that Spark combines map-side. Everything
after the monthly grain is small (one row per month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.exprs import div_or_null, div_or_zero, sum_or_zero
from vitrine.operators.facts import unique_side

MONEY = ["gross_revenue", "net_revenue", "cogs", "gross_margin", "cash_in", "cash_out_inventory", "net_cash_flow"]


def monthly_pnl(fact: DataFrame) -> DataFrame:
    """Per order month: revenue, cost, margin and units summed, distinct orders, mean discount rate."""
    return (fact.where(F.col("order_month").isNotNull())
            .groupBy("order_month")
            .agg(sum_or_zero("gross_revenue").cast("double").alias("gross_revenue"),
                 sum_or_zero("net_revenue").cast("double").alias("net_revenue"),
                 sum_or_zero("cogs_value").cast("double").alias("cogs"),
                 sum_or_zero("gross_margin").cast("double").alias("gross_margin"),
                 sum_or_zero("quantity").cast("bigint").alias("quantity"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.avg("discount_rate").alias("avg_discount_rate")))


def cash_in_schedule(payments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Each order's payments spread evenly over its instalment months, from the order month on.

    Payments are summed per order first, so the explode works on one row per order.
    """
    per_order = payments.groupBy("order_id").agg(
        sum_or_zero("payment_value").cast("double").alias("total"),
        F.max(F.when(F.col("installments").isNull() | (F.col("installments") < 1), F.lit(1))
              .otherwise(F.col("installments"))).cast("bigint").alias("n"))
    orders = unique_side(shop_orders.select("order_id", "order_date"), ["order_id"], "shop_orders") \
        .where(F.col("order_date").isNotNull())
    joined = per_order.join(orders, "order_id", "inner")
    return joined.select(
        "order_id",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))).alias("installment_no"),
        "order_date", "total", "n",
    ).select(
        "order_id", "installment_no",
        F.add_months(F.trunc("order_date", "month"), (F.col("installment_no") - 1).cast("int")).alias("cash_month"),
        (F.col("total") / F.col("n")).alias("cash_in"),
    )


def inventory_cash_out(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per inventory row (repeats kept): cash paid for received units at the product's unit cost."""
    prods = unique_side(products.select("product_id", "cogs"), ["product_id"], "products")
    received = F.coalesce(F.col("units_received"), F.lit(0)).cast("bigint")
    return (inventory.select("snapshot_date", "product_id", "units_received", "overstock_flag",
                             "days_of_supply", "sell_through_rate")
            .join(prods, "product_id", "left")
            .select("snapshot_date",
                    F.trunc("snapshot_date", "month").alias("snapshot_month"),
                    "product_id",
                    received.alias("units_received"),
                    "cogs",
                    (received * F.col("cogs")).alias("cash_out"),
                    "overstock_flag", "days_of_supply", "sell_through_rate"))


def monthly_cash_out(inventory_cash: DataFrame) -> DataFrame:
    """Per snapshot month: cash paid for stock and units received."""
    return (inventory_cash.groupBy("snapshot_month")
            .agg(sum_or_zero("cash_out").cast("double").alias("cash_out_inventory"),
                 sum_or_zero("units_received").cast("bigint").alias("units_received")))


def _zero_filled(c: str, dtype: str = "double"):
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)


def financial_summary(pnl: DataFrame, cash_in: DataFrame, cash_out: DataFrame) -> DataFrame:
    """Monthly P&L, instalment cash in and stock cash out on one calendar of months.

    Months present in any input appear once; a measure missing for a month is 0.
    """
    cin = cash_in.groupBy(F.col("cash_month").alias("month_start")).agg(
        sum_or_zero("cash_in").cast("double").alias("cash_in"))
    p = pnl.withColumnRenamed("order_month", "month_start")
    co = cash_out.withColumnRenamed("snapshot_month", "month_start")
    joined = p.join(cin, "month_start", "full").join(co, "month_start", "full")
    out = joined.select(
        "month_start",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.date_format("month_start", "yyyy-MM").alias("month_label"),
        _zero_filled("gross_revenue"), _zero_filled("net_revenue"), _zero_filled("cogs"), _zero_filled("gross_margin"),
        _zero_filled("quantity", "bigint"), _zero_filled("order_count", "bigint"), _zero_filled("avg_discount_rate"),
        _zero_filled("cash_in"), _zero_filled("cash_out_inventory"), _zero_filled("units_received", "bigint"),
    )
    return out.withColumn("net_cash_flow", F.col("cash_in") - F.col("cash_out_inventory"))


def annual_summary(summary: DataFrame) -> DataFrame:
    """Yearly sums of the financial summary and margin rate, for years with sales or cash in."""
    sums = [F.sum(c).cast("double").alias(c) for c in MONEY] + [F.sum("order_count").cast("bigint").alias("order_count")]
    out = summary.groupBy("year").agg(*sums)
    out = out.where((F.col("net_revenue") != 0) | (F.col("cash_in") != 0))
    return out.withColumn("margin_rate", div_or_zero("gross_margin", "net_revenue"))


def active_pnl_periods(summary: DataFrame) -> DataFrame:
    """The P&L report: months with non-zero net revenue or cost."""
    return (summary.where((F.col("net_revenue") != 0) | (F.col("cogs") != 0))
            .select("year", "month_label",
                    F.col("gross_revenue").alias("Gross_Revenue"), F.col("net_revenue").alias("Net_Revenue"),
                    F.col("cogs").alias("COGS"), F.col("gross_margin").alias("Gross_Margin")))


def active_pnl_years(annual: DataFrame) -> DataFrame:
    """Years of the annual summary with non-zero net revenue."""
    return annual.where(F.col("net_revenue") != 0)


def cash_flow_periods(summary: DataFrame) -> DataFrame:
    """The cash-flow report: every month with cash in, cash out and net cash flow."""
    return summary.select("year", "month_label",
                          F.col("cash_in").alias("Cash_In_Actual"),
                          F.col("cash_out_inventory").alias("Cash_Out_Inventory"),
                          F.col("net_cash_flow").alias("Net_Cash_Flow"))


def financial_long_extract(summary: DataFrame) -> DataFrame:
    """Seven rows per month (four P&L and three cash-flow metrics), tagged by statement."""
    long = summary.unpivot(["month_start", "year", "month_label"], MONEY, "metric", "amount")
    pnl = ["gross_revenue", "net_revenue", "cogs", "gross_margin"]
    return long.select("month_start", "year", "month_label",
                       F.when(F.col("metric").isin(pnl), "P&L Proxy").otherwise("Cash Flow Proxy").alias("statement"),
                       "metric", F.col("amount").cast("double").alias("amount"))


def overstock_exposure(inventory_cash: DataFrame) -> DataFrame:
    """Cash tied in overstocked rows and how they differ from the rest, as ``metric, value``."""
    over = F.col("overstock_flag") == 1
    normal = ~over | F.col("overstock_flag").isNull()
    stats = inventory_cash.agg(
        sum_or_zero(F.when(over, F.col("cash_out"))).cast("double").alias("overstock_cash_out"),
        sum_or_zero("cash_out").cast("double").alias("_all_cash"),
        F.avg(F.when(over, F.col("days_of_supply"))).alias("overstock_days_of_supply"),
        F.avg(F.when(normal, F.col("days_of_supply"))).alias("normal_days_of_supply"),
        F.avg(F.when(over, F.col("sell_through_rate"))).alias("overstock_sell_through"),
        F.avg(F.when(normal, F.col("sell_through_rate"))).alias("normal_sell_through"),
    ).withColumn("overstock_cash_share", div_or_null("overstock_cash_out", "_all_cash"))
    names = ["overstock_cash_out", "overstock_cash_share", "overstock_days_of_supply", "normal_days_of_supply",
             "overstock_sell_through", "normal_sell_through"]
    return stats.unpivot([], names, "metric", "value").select("metric", F.col("value").cast("double"))


def _one_decimal(x):
    """One decimal place, without thousands separators."""
    return F.regexp_replace(F.format_number(x, 1), ",", "")


def _compact_money(c):
    v = F.col(c)
    a = F.abs(v)
    return (F.when(a >= 1_000_000, F.concat(_one_decimal(v / 1_000_000), F.lit("M")))
            .when(a >= 1_000, F.concat(_one_decimal(v / 1_000), F.lit("K")))
            .otherwise(F.format_number(v, 0)))


def report_format(annual: DataFrame) -> DataFrame:
    """The annual summary as display strings: compact money, grouped counts, one-decimal percent."""
    pct = F.when(F.col("margin_rate").isNull(), F.lit("")).otherwise(
        F.concat(F.regexp_replace(F.format_number(F.col("margin_rate") * 100, 1), ",", ""), F.lit("%")))
    return annual.select(
        F.col("year").cast("string").alias("year"),
        *[_compact_money(c).alias(c) for c in MONEY],
        F.format_number(F.col("order_count"), 0).alias("order_count"),
        pct.alias("margin_rate"),
    )


# Reference SQL (DuckDB, over the raw tables as views) stating what the queries return.

_FACT_CTE = """
fact AS (
  SELECT l.order_id, o.order_date, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, l.quantity,
         l.quantity * COALESCE(p.price, l.unit_price) AS gross_revenue,
         l.quantity * l.unit_price - COALESCE(l.discount_amount, 0) AS net_revenue,
         l.quantity * p.cogs AS cogs_value,
         CASE WHEN l.quantity * COALESCE(p.price, l.unit_price) > 0
              THEN COALESCE(l.discount_amount, 0) / (l.quantity * COALESCE(p.price, l.unit_price))
              ELSE 0 END AS discount_rate
  FROM order_lines l
  LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN shop_orders o ON l.order_id = o.order_id
)"""

MONTHLY_PNL_SQL = "WITH" + _FACT_CTE + """
SELECT order_month,
       COALESCE(SUM(gross_revenue), 0) AS gross_revenue, COALESCE(SUM(net_revenue), 0) AS net_revenue,
       COALESCE(SUM(cogs_value), 0) AS cogs, COALESCE(SUM(net_revenue - cogs_value), 0) AS gross_margin,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity, COUNT(DISTINCT order_id) AS order_count,
       AVG(discount_rate) AS avg_discount_rate
FROM fact WHERE order_month IS NOT NULL GROUP BY order_month
"""

_CASH_IN_CTE = """
per_order AS (
  SELECT p.order_id, COALESCE(SUM(p.payment_value), 0) AS total,
         MAX(CASE WHEN p.installments IS NULL OR p.installments < 1 THEN 1 ELSE p.installments END) AS n
  FROM payments p GROUP BY p.order_id
), cash_in AS (
  SELECT po.order_id, k AS installment_no,
         CAST(date_trunc('month', o.order_date) + to_months(CAST(k - 1 AS INTEGER)) AS DATE) AS cash_month,
         po.total / po.n AS cash_in
  FROM per_order po JOIN shop_orders o ON po.order_id = o.order_id AND o.order_date IS NOT NULL,
       range(1, po.n + 1) r(k)
)"""

CASH_IN_SCHEDULE_SQL = "WITH" + _CASH_IN_CTE + """
SELECT order_id, CAST(installment_no AS BIGINT) AS installment_no, cash_month, cash_in FROM cash_in
"""

_CASH_OUT_CTE = """
inv AS (
  SELECT i.snapshot_date, CAST(date_trunc('month', i.snapshot_date) AS DATE) AS snapshot_month, i.product_id,
         COALESCE(i.units_received, 0) AS units_received, p.cogs,
         COALESCE(i.units_received, 0) * p.cogs AS cash_out,
         i.overstock_flag, i.days_of_supply, i.sell_through_rate
  FROM inventory i LEFT JOIN products p ON i.product_id = p.product_id
)"""

INVENTORY_CASH_OUT_SQL = "WITH" + _CASH_OUT_CTE + "\nSELECT * FROM inv\n"

MONTHLY_CASH_OUT_SQL = "WITH" + _CASH_OUT_CTE + """
SELECT snapshot_month, COALESCE(SUM(cash_out), 0) AS cash_out_inventory,
       CAST(SUM(units_received) AS BIGINT) AS units_received
FROM inv GROUP BY snapshot_month
"""

_SUMMARY_CTE = "WITH" + _FACT_CTE + "," + _CASH_IN_CTE + "," + _CASH_OUT_CTE + """,
pnl AS (
  SELECT order_month AS m, COALESCE(SUM(gross_revenue), 0) AS gross_revenue,
         COALESCE(SUM(net_revenue), 0) AS net_revenue, COALESCE(SUM(cogs_value), 0) AS cogs,
         COALESCE(SUM(net_revenue - cogs_value), 0) AS gross_margin, SUM(quantity) AS quantity,
         COUNT(DISTINCT order_id) AS order_count, AVG(discount_rate) AS avg_discount_rate
  FROM fact WHERE order_month IS NOT NULL GROUP BY order_month
), cin AS (SELECT cash_month AS m, SUM(cash_in) AS cash_in FROM cash_in GROUP BY cash_month),
cout AS (SELECT snapshot_month AS m, COALESCE(SUM(cash_out), 0) AS cash_out_inventory,
                SUM(units_received) AS units_received FROM inv GROUP BY snapshot_month),
months AS (SELECT m FROM pnl UNION SELECT m FROM cin UNION SELECT m FROM cout),
summary AS (
  SELECT months.m AS month_start, CAST(year(months.m) AS INTEGER) AS year, CAST(month(months.m) AS INTEGER) AS month,
         strftime(months.m, '%Y-%m') AS month_label,
         COALESCE(gross_revenue, 0) AS gross_revenue, COALESCE(net_revenue, 0) AS net_revenue,
         COALESCE(cogs, 0) AS cogs, COALESCE(gross_margin, 0) AS gross_margin,
         CAST(COALESCE(quantity, 0) AS BIGINT) AS quantity, CAST(COALESCE(order_count, 0) AS BIGINT) AS order_count,
         COALESCE(avg_discount_rate, 0) AS avg_discount_rate, COALESCE(cash_in, 0) AS cash_in,
         COALESCE(cash_out_inventory, 0) AS cash_out_inventory,
         CAST(COALESCE(units_received, 0) AS BIGINT) AS units_received,
         COALESCE(cash_in, 0) - COALESCE(cash_out_inventory, 0) AS net_cash_flow
  FROM months LEFT JOIN pnl USING (m) LEFT JOIN cin USING (m) LEFT JOIN cout USING (m)
)"""

FINANCIAL_SUMMARY_SQL = _SUMMARY_CTE + "\nSELECT * FROM summary\n"

ANNUAL_SUMMARY_SQL = _SUMMARY_CTE + """
SELECT year, SUM(gross_revenue) AS gross_revenue, SUM(net_revenue) AS net_revenue, SUM(cogs) AS cogs,
       SUM(gross_margin) AS gross_margin, SUM(cash_in) AS cash_in, SUM(cash_out_inventory) AS cash_out_inventory,
       SUM(net_cash_flow) AS net_cash_flow, CAST(SUM(order_count) AS BIGINT) AS order_count,
       CASE WHEN SUM(net_revenue) = 0 THEN 0 ELSE SUM(gross_margin) / SUM(net_revenue) END AS margin_rate
FROM summary GROUP BY year HAVING SUM(net_revenue) <> 0 OR SUM(cash_in) <> 0
"""

ACTIVE_PNL_PERIODS_SQL = _SUMMARY_CTE + """
SELECT year, month_label, gross_revenue AS Gross_Revenue, net_revenue AS Net_Revenue, cogs AS COGS,
       gross_margin AS Gross_Margin
FROM summary WHERE net_revenue <> 0 OR cogs <> 0
"""

ACTIVE_PNL_YEARS_SQL = "SELECT * FROM (" + ANNUAL_SUMMARY_SQL + ") WHERE net_revenue <> 0\n"

CASH_FLOW_PERIODS_SQL = _SUMMARY_CTE + """
SELECT year, month_label, cash_in AS Cash_In_Actual, cash_out_inventory AS Cash_Out_Inventory,
       net_cash_flow AS Net_Cash_Flow
FROM summary
"""

FINANCIAL_LONG_EXTRACT_SQL = _SUMMARY_CTE + """
SELECT month_start, year, month_label,
       CASE WHEN metric IN ('gross_revenue', 'net_revenue', 'cogs', 'gross_margin') THEN 'P&L Proxy'
            ELSE 'Cash Flow Proxy' END AS statement, metric, amount
FROM (UNPIVOT (SELECT month_start, year, month_label, gross_revenue, net_revenue, cogs, gross_margin, cash_in,
                      cash_out_inventory, net_cash_flow FROM summary)
      ON gross_revenue, net_revenue, cogs, gross_margin, cash_in, cash_out_inventory, net_cash_flow
      INTO NAME metric VALUE amount)
"""

OVERSTOCK_EXPOSURE_SQL = "WITH" + _CASH_OUT_CTE + """,
s AS (
  SELECT COALESCE(SUM(cash_out) FILTER (WHERE overstock_flag = 1), 0) AS overstock_cash_out,
         COALESCE(SUM(cash_out), 0) AS all_cash,
         AVG(days_of_supply) FILTER (WHERE overstock_flag = 1) AS overstock_days_of_supply,
         AVG(days_of_supply) FILTER (WHERE overstock_flag IS DISTINCT FROM 1) AS normal_days_of_supply,
         AVG(sell_through_rate) FILTER (WHERE overstock_flag = 1) AS overstock_sell_through,
         AVG(sell_through_rate) FILTER (WHERE overstock_flag IS DISTINCT FROM 1) AS normal_sell_through
  FROM inv
)
SELECT 'overstock_cash_out' AS metric, overstock_cash_out AS value FROM s
UNION ALL SELECT 'overstock_cash_share', CASE WHEN all_cash = 0 THEN NULL ELSE overstock_cash_out / all_cash END FROM s
UNION ALL SELECT 'overstock_days_of_supply', overstock_days_of_supply FROM s
UNION ALL SELECT 'normal_days_of_supply', normal_days_of_supply FROM s
UNION ALL SELECT 'overstock_sell_through', overstock_sell_through FROM s
UNION ALL SELECT 'normal_sell_through', normal_sell_through FROM s
"""
