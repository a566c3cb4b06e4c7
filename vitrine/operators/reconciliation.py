"""Compare what each order was billed with what was paid and refunded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTLED_WITHIN = 0.005
CANCELLED = "cancelled"
UNKNOWN, INCOMPLETE, SETTLED, UNDERPAID, OVERPAID = "unknown order", "incomplete", "settled", "underpaid", "overpaid"


def reconcile_payments(shop_orders: DataFrame, order_lines: DataFrame, payments: DataFrame,
                       order_returns: DataFrame) -> DataFrame:
    """One row per order id of any of the tables, with ``order_date``, the amounts and a status.

    The tables are stacked and summed by order in one shuffle, so an order that is missing from
    some of them keeps its amounts. A cancelled order owes only what was refunded.
    """
    billed = F.col("quantity") * F.col("unit_price") - F.coalesce("discount_amount", F.lit(0.0))
    fields = {"billed": "double", "paid": "double", "refunded": "double", "order_date": "date", "cancelled": "boolean",
              "known": "boolean", "missing": "boolean"}

    def part(table: DataFrame, **values) -> DataFrame:
        return table.select("order_id", *(values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields.items()))

    stacked = reduce(DataFrame.unionByName, [
        part(shop_orders, order_date=F.col("order_date"), cancelled=F.col("order_status") == CANCELLED, known=F.lit(True)),
        part(order_lines, billed=billed, missing=F.col("unit_price").isNull()),
        part(payments, paid=F.col("payment_value"), missing=F.col("payment_value").isNull()),
        part(order_returns, refunded=F.col("refund_amount"))])
    orders = stacked.groupBy("order_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("billed", "paid", "refunded")), F.max("order_date").alias("order_date"),
        *(F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("cancelled", "known", "missing")))
    owed = F.when(F.col("cancelled"), F.col("refunded")).otherwise(F.col("billed"))
    status = (F.when(~F.col("known"), UNKNOWN).when(F.col("missing"), INCOMPLETE)
              .when(F.abs(F.col("paid") - F.col("owed")) < SETTLED_WITHIN, SETTLED)
              .when(F.col("paid") < F.col("owed"), UNDERPAID).otherwise(OVERPAID))
    return orders.withColumn("owed", owed).select("order_id", "order_date", "billed", "paid", "refunded", "owed",
                                                  status.alias("status"))


def monthly_status(reconciled: DataFrame) -> DataFrame:
    """Orders and amounts per order month and status."""
    return reconciled.groupBy(F.trunc("order_date", "month").alias("order_month"), "status").agg(
        F.count(F.lit(1)).alias("orders"), *(F.sum(c).alias(c) for c in ("billed", "paid", "refunded", "owed")))


# Reference SQL (DuckDB, over the raw tables as views) stating what the reconciliation returns.

PAYMENT_RECONCILIATION_SQL = """
WITH ids AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_lines
             UNION SELECT order_id FROM payments UNION SELECT order_id FROM order_returns),
b AS (SELECT order_id, SUM(quantity * unit_price - COALESCE(discount_amount, 0)) AS billed, bool_or(unit_price IS NULL) AS gap
      FROM order_lines GROUP BY 1),
p AS (SELECT order_id, SUM(payment_value) AS paid, bool_or(payment_value IS NULL) AS gap FROM payments GROUP BY 1),
r AS (SELECT order_id, SUM(refund_amount) AS refunded FROM order_returns GROUP BY 1),
a AS (
  SELECT i.order_id, COALESCE(billed, 0) AS billed, COALESCE(paid, 0) AS paid, COALESCE(refunded, 0) AS refunded,
         CASE WHEN o.order_status = 'cancelled' THEN COALESCE(refunded, 0) ELSE COALESCE(billed, 0) END AS owed,
         o.order_id IS NULL AS unknown, COALESCE(b.gap, false) OR COALESCE(p.gap, false) AS gap
  FROM ids i LEFT JOIN b USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id)
  LEFT JOIN shop_orders o USING (order_id)
)
SELECT order_id, billed, paid, refunded, owed,
       CASE WHEN unknown THEN 'unknown order' WHEN gap THEN 'incomplete' WHEN abs(paid - owed) < 0.005 THEN 'settled'
            WHEN paid < owed THEN 'underpaid' ELSE 'overpaid' END AS status
FROM a
"""
