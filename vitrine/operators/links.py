"""Rows of the shop tables that link to nothing.

All keys of a table are checked in one read of it. They are counted by value first, so a key
that a tenth of all lines share is looked up once, and one join serves every link.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.tables import ShopTables

# Linking table and column with the table that holds the key.
LINKS = [("order_lines", "order_id", "shop_orders"), ("payments", "order_id", "shop_orders"),
         ("shipments", "order_id", "shop_orders"), ("order_returns", "order_id", "shop_orders"),
         ("reviews", "order_id", "shop_orders"), ("order_lines", "product_id", "products"),
         ("inventory", "product_id", "products"), ("order_lines", "promo_id", "promotions"),
         ("shop_orders", "customer_id", "customers"), ("shop_orders", "zip", "zip_regions")]


def link_report(tables: ShopTables, links: list[tuple[str, str, str]] = LINKS) -> DataFrame:
    """Per link: rows of the linking table, missing keys, and rows and keys without a parent.

    Keys match exactly, case and white space included. An empty table has a row of zeros.
    """
    def keys(name: str) -> DataFrame:
        own = [F.struct(F.lit(f"{name}.{column}").alias("link"), F.lit(parent).alias("parent"),
                        F.col(column).cast("string").alias("key")) for table, column, parent in links if table == name]
        return tables.table(name).select(F.explode(F.array(*own)).alias("k")).select("k.*")

    counted = reduce(DataFrame.union, [keys(name) for name in dict.fromkeys(table for table, _, _ in links)]) \
        .groupBy("link", "parent", "key").agg(F.count(F.lit(1)).alias("n"))
    held = {(parent, column) for _, column, parent in links}
    known = reduce(DataFrame.union, [tables.table(parent).select(F.lit(parent).alias("parent"), F.col(column).cast("string").alias("key"))
                                     for parent, column in sorted(held)]).distinct().withColumn("_known", F.lit(True))
    missing, dangling = F.col("key").isNull(), F.col("key").isNotNull() & F.col("_known").isNull()
    found = counted.join(known, ["parent", "key"], "left").groupBy("link").agg(
        F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n"))).alias("null_keys"),
        F.sum(F.when(dangling, F.col("n"))).alias("dangling_rows"), F.count(F.when(dangling, 1)).alias("dangling_keys"))
    every = tables.spark.createDataFrame([(f"{table}.{column}", parent) for table, column, parent in links],
                                         "link string, parent string")
    return every.join(found, "link", "left").select(
        "link", "parent", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                            for c in ("rows", "null_keys", "dangling_rows", "dangling_keys")))


# Reference SQL (DuckDB, over the raw tables as views) stating what the report returns.

LINK_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}.{column}' AS link, '{parent}' AS parent, COUNT(*) AS rows, COUNT(*) - COUNT({column}) AS null_keys,
       COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent})) AS dangling_rows,
       COUNT(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {column} FROM {parent})) AS dangling_keys
FROM {table}""" for table, column, parent in LINKS)
