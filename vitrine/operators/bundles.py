"""Products bought together in one order: exact pair counts with lift and price tiers.

An order's products form one sorted array, from which its pairs are listed without a join.
A very large order is cut into blocks first, and pairs of blocks are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.facts import thresholds_row, unique_side

BLOCK = 200


def order_pairs(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """``product_a, product_b`` for every order and pair of its products, the smaller id first.

    ``items`` holds each ``order_id, product_id`` once.
    """
    orders = items.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    within = lambda df, products: df.select(F.posexplode(products).alias("_at", "product_a"), products.alias("_all")).select(
        "product_a", F.explode(F.slice("_all", F.col("_at") + 2, F.size("_all"))).alias("product_b"))
    small = within(orders.where(F.size("products") <= block), F.col("products"))

    starts = F.sequence(F.lit(1), F.size("products"), F.lit(block))
    blocks = F.transform(starts, lambda at: F.slice("products", at, block))
    cut = orders.where(F.size("products") > block).select(blocks.alias("_blocks"))
    # Each block with itself and the later ones. Only these few rows are dealt out anew, to a fixed
    # number of tasks: by their size alone they would be put together again.
    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = cut.select(F.posexplode("_blocks").alias("_at", "_left"), "_blocks").select(
        "_left", F.posexplode(F.slice("_blocks", F.col("_at") + 1, F.size("_blocks"))).alias("_apart", "_right")).repartition(tasks)
    across = both.where("_apart > 0").select(F.explode("_left").alias("product_a"), "_right").select(
        "product_a", F.explode("_right").alias("product_b"))
    return small.union(within(both.where("_apart = 0"), F.col("_left"))).union(across)


def tier_or_null(price: Column) -> Column:
    return (F.when(price < F.col("p40"), "Low").when(price < F.col("p70"), "Medium").when(price.isNotNull(), "High"))


def bundle_candidates(order_lines: DataFrame, products: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Every pair of catalogue products that at least one order holds together.

    ``lift`` compares the orders holding both with what chance would give if customers chose each
    product on its own. Quantities and repeated lines don't matter.
    """
    catalogue = unique_side(products.select("product_id", "price"), ["product_id"], "products")
    items = order_lines.select("order_id", "product_id").distinct().join(
        catalogue.select("product_id"), "product_id", "left_semi")
    pairs = order_pairs(items).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    all_orders = order_lines.agg(F.count_distinct("order_id").cast("double").alias("_orders"))
    sold = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).join(catalogue, "product_id")
            .crossJoin(F.broadcast(thresholds_row(thresholds)))
            .select("product_id", "orders", tier_or_null(F.col("price")).alias("tier")))
    side = lambda end: sold.select(F.col("product_id").alias(f"product_{end}"), F.col("orders").alias(f"orders_{end}"),
                                   F.col("tier").alias(f"tier_{end}"))
    lift = F.col("orders_both") * F.col("_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(side("a"), "product_a").join(side("b"), "product_b").crossJoin(F.broadcast(all_orders))
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"), "tier_a", "tier_b"))


# Reference SQL (DuckDB, over the raw tables as views) stating what the query returns.

BUNDLE_CANDIDATES_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IN (SELECT product_id FROM products)),
sold AS (SELECT product_id, COUNT(*) AS orders FROM items GROUP BY product_id),
th AS (SELECT quantile_cont(price, 0.4) AS p40, quantile_cont(price, 0.7) AS p70 FROM products WHERE price IS NOT NULL),
tiers AS (SELECT product_id, CASE WHEN price < p40 THEN 'Low' WHEN price < p70 THEN 'Medium'
                                  WHEN price IS NOT NULL THEN 'High' END AS tier FROM products, th),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_both
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_both, sa.orders AS orders_a, sb.orders AS orders_b,
       orders_both * (SELECT COUNT(DISTINCT order_id) FROM order_lines) / (CAST(sa.orders AS DOUBLE) * sb.orders) AS lift,
       ta.tier AS tier_a, tb.tier AS tier_b
FROM pairs JOIN sold sa ON sa.product_id = product_a JOIN sold sb ON sb.product_id = product_b
JOIN tiers ta ON ta.product_id = product_a JOIN tiers tb ON tb.product_id = product_b
"""
