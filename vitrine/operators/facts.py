"""Order-line sales fact, key checks and catalogue price tiers.

The sales fact is the base of the finance, segment and customer reports: one row per
order line with the catalogue price and cost, the order's date and customer, and the
line's money measures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ranking import exact_percentiles
from vitrine.sources.schemas import ONE_SIDE_KEYS
from vitrine.sources.tables import ShopTables


class DuplicateKeyError(RuntimeError):
    """The one side of a many-to-one join repeats a key."""


def unique_side(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """``df`` with a run-time check that ``keys`` are unique; rows with a NULL key are dropped.

    The keys are counted beside the join, to one row that every task gets. The join itself
    reads the plain table, so adaptive execution can still split a hot key. A repeated key
    stops the job with an error naming the table and the key.
    """
    not_null = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    repeated = not_null.groupBy(*keys).count().where("count > 1")
    key_text = F.min(F.concat_ws(",", *[F.col(k).cast("string") for k in keys]))
    error = F.raise_error(F.concat(F.lit(f"repeated key in {label}: "), F.col("_repeated")))
    check = repeated.agg(key_text.alias("_repeated")).select(
        F.when(F.col("_repeated").isNotNull(), error.cast("boolean")).otherwise(F.lit(True)).alias("_unique"))
    return not_null.crossJoin(F.broadcast(check)).where("_unique").select(*df.columns)


def key_uniqueness_check(tables: ShopTables, keys=ONE_SIDE_KEYS) -> DataFrame:
    """Per checked key: rows, NULL keys, distinct non-NULL keys and keys that repeat."""
    parts = []
    for table, column in keys:
        df = tables.table(table).select(F.col(column).alias("k"))
        per_key = df.where(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
        keyed = per_key.agg(F.count(F.lit(1)).alias("distinct_keys"),
                            F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"))
        counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("k").isNull(), 1)).alias("null_keys"))
        parts.append(counts.crossJoin(keyed).select(
            F.lit(f"{table}.{column}").alias("key_name"), "rows", "null_keys", "distinct_keys", "repeated_keys"))
    return reduce(DataFrame.unionByName, parts)


def assert_unique_keys(report: DataFrame) -> None:
    """Raise ``DuplicateKeyError`` when a row of ``key_uniqueness_check`` has repeated keys."""
    bad = report.where(F.col("repeated_keys") > 0).select("key_name").collect()
    if bad:
        raise DuplicateKeyError("repeated keys in " + ", ".join(r.key_name for r in bad))


def line_fact(order_lines: DataFrame, products: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """The sales fact with the extra line columns some reports need (price, category, promo)."""
    prods = unique_side(products.select("product_id", "price", "cogs", "category"), ["product_id"], "products")
    orders = unique_side(shop_orders.select("order_id", "order_date", "customer_id"), ["order_id"], "shop_orders")
    lines = order_lines.select("order_id", "product_id", "quantity", "unit_price", "discount_amount", "promo_id")
    joined = lines.join(prods, "product_id", "left").join(orders, "order_id", "left")
    qty = F.col("quantity")
    tier_price = F.coalesce(F.col("price"), F.col("unit_price"))
    discount = F.coalesce(F.col("discount_amount"), F.lit(0.0))
    gross = qty * tier_price
    net = qty * F.col("unit_price") - discount
    cogs_value = qty * F.col("cogs")
    return joined.select(
        "order_id", "product_id", "customer_id", "order_date",
        F.trunc("order_date", "month").alias("order_month"),
        "quantity",
        gross.alias("gross_revenue"),
        net.alias("net_revenue"),
        cogs_value.alias("cogs_value"),
        (net - cogs_value).alias("gross_margin"),
        F.when(gross > 0, discount / gross).otherwise(F.lit(0.0)).alias("discount_rate"),
        tier_price.alias("tier_price"),
        "category", "promo_id", "unit_price", "discount_amount",
    )


SALES_FACT_COLUMNS = ["order_id", "product_id", "customer_id", "order_date", "order_month", "quantity",
                      "gross_revenue", "net_revenue", "cogs_value", "gross_margin", "discount_rate"]


def sales_fact(order_lines: DataFrame, products: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """One row per order line (repeats kept) with money measures; fails on repeated dimension keys."""
    return line_fact(order_lines, products, shop_orders).select(*SALES_FACT_COLUMNS)


def price_thresholds(products: DataFrame, low_q: float = 0.4, high_q: float = 0.7) -> DataFrame:
    """``metric, value``: the 40th and 70th percentiles of catalogue list prices."""
    return exact_percentiles(products, "price", [("medium_start_p40", low_q), ("high_start_p70", high_q)])


def thresholds_row(thresholds: DataFrame) -> DataFrame:
    """The two thresholds as one row ``p40, p70``, ready for a broadcast cross join."""
    return thresholds.groupBy().agg(
        F.max(F.when(F.col("metric") == "medium_start_p40", F.col("value"))).alias("p40"),
        F.max(F.when(F.col("metric") == "high_start_p70", F.col("value"))).alias("p70"))


def tier_expr(price_col="tier_price", p40="p40", p70="p70"):
    p = F.col(price_col)
    return (F.when(p.isNull() | (p < F.col(p40)), F.lit("Low"))
            .when(p < F.col(p70), F.lit("Medium"))
            .otherwise(F.lit("High")))


PRICE_BUCKET_COLUMNS = ["order_id", "product_id", "customer_id", "order_date", "tier_price", "price_tier",
                        "quantity", "net_revenue", "cogs_value", "gross_margin"]


def price_bucket(fact: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Tag each line of ``line_fact`` with its price tier: Low, Medium or High.

    The thresholds are one row, broadcast to every task.
    """
    one = F.broadcast(thresholds_row(thresholds))
    return fact.crossJoin(one).withColumn("price_tier", tier_expr()).drop("p40", "p70")


# Reference SQL (DuckDB, over the raw tables as views) stating what the queries return.

SALES_FACT_SQL = """
SELECT l.order_id, l.product_id, o.customer_id, o.order_date,
       CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       l.quantity,
       l.quantity * COALESCE(p.price, l.unit_price) AS gross_revenue,
       l.quantity * l.unit_price - COALESCE(l.discount_amount, 0) AS net_revenue,
       l.quantity * p.cogs AS cogs_value,
       l.quantity * l.unit_price - COALESCE(l.discount_amount, 0) - l.quantity * p.cogs AS gross_margin,
       CASE WHEN l.quantity * COALESCE(p.price, l.unit_price) > 0
            THEN COALESCE(l.discount_amount, 0) / (l.quantity * COALESCE(p.price, l.unit_price))
            ELSE 0 END AS discount_rate
FROM order_lines l
LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN shop_orders o ON l.order_id = o.order_id
"""

PRICE_THRESHOLDS_SQL = """
SELECT 'medium_start_p40' AS metric, quantile_cont(price, 0.4) AS value FROM products WHERE price IS NOT NULL
UNION ALL
SELECT 'high_start_p70', quantile_cont(price, 0.7) FROM products WHERE price IS NOT NULL
"""

PRICE_BUCKET_SQL = """
WITH t AS (
  SELECT quantile_cont(price, 0.4) AS p40, quantile_cont(price, 0.7) AS p70 FROM products WHERE price IS NOT NULL
), f AS (
  SELECT l.order_id, l.product_id, o.customer_id, o.order_date,
         COALESCE(p.price, l.unit_price) AS tier_price, l.quantity,
         l.quantity * l.unit_price - COALESCE(l.discount_amount, 0) AS net_revenue,
         l.quantity * p.cogs AS cogs_value
  FROM order_lines l
  LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN shop_orders o ON l.order_id = o.order_id
)
SELECT order_id, product_id, customer_id, order_date, tier_price,
       CASE WHEN tier_price IS NULL OR tier_price < t.p40 THEN 'Low'
            WHEN tier_price < t.p70 THEN 'Medium' ELSE 'High' END AS price_tier,
       quantity, net_revenue, cogs_value, net_revenue - cogs_value AS gross_margin
FROM f, t
"""

KEY_UNIQUENESS_CHECK_SQL = """
WITH k AS (
  SELECT 'products.product_id' AS key_name, CAST(product_id AS VARCHAR) AS k FROM products
  UNION ALL SELECT 'shop_orders.order_id', CAST(order_id AS VARCHAR) FROM shop_orders
  UNION ALL SELECT 'customers.customer_id', CAST(customer_id AS VARCHAR) FROM customers
  UNION ALL SELECT 'zip_regions.zip', zip FROM zip_regions
  UNION ALL SELECT 'promotions.promo_id', promo_id FROM promotions
), per AS (
  SELECT key_name, k, COUNT(*) AS n FROM k WHERE k IS NOT NULL GROUP BY key_name, k
)
SELECT a.key_name, a.rows, a.null_keys, b.distinct_keys, b.repeated_keys
FROM (SELECT key_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE k IS NULL) AS null_keys FROM k GROUP BY key_name) a
JOIN (SELECT key_name, COUNT(*) AS distinct_keys, COUNT(*) FILTER (WHERE n > 1) AS repeated_keys
      FROM per GROUP BY key_name) b USING (key_name)
"""

# Lines with their price tier, shared by the tier and customer reference queries.
TIERED_LINES_CTE = """
th AS (
  SELECT quantile_cont(price, 0.4) AS p40, quantile_cont(price, 0.7) AS p70 FROM products WHERE price IS NOT NULL
), lines AS (
  SELECT l.order_id, l.product_id, o.customer_id, o.order_date, p.category, l.quantity,
         COALESCE(p.price, l.unit_price) AS tier_price,
         l.quantity * l.unit_price - COALESCE(l.discount_amount, 0) AS net_revenue,
         l.quantity * p.cogs AS cogs_value,
         l.quantity * l.unit_price - COALESCE(l.discount_amount, 0) - l.quantity * p.cogs AS gross_margin
  FROM order_lines l
  LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN shop_orders o ON l.order_id = o.order_id
), tiered AS (
  SELECT lines.*, CASE WHEN tier_price IS NULL OR tier_price < th.p40 THEN 'Low'
                       WHEN tier_price < th.p70 THEN 'Medium' ELSE 'High' END AS price_tier
  FROM lines, th
)"""
