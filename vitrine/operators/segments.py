"""Price tiers, category shares, gender/age profit segments and report pivots.

The reports here work on small aggregates (one row per year and segment). Lines are
aggregated first, with map-side combining, and windows run over the aggregated rows,
partitioned by segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import div_or_null, div_or_zero, sum_or_zero
from vitrine.operators.facts import TIERED_LINES_CTE, unique_side
from vitrine.operators.ranking import global_rank

TIER_ORDER = {"Low": 0, "Medium": 1, "High": 2}
# Age bands in report order; "All Ages" sorts first (-1) and any other value last (99).
AGE_BANDS = ["18-24", "25-34", "35-44", "45-54", "55+"]


def share_and_change(table: DataFrame, period: str, segment: str, value: str) -> DataFrame:
    """For a value by period and segment: period total, share, change from the segment's previous
    existing period, percent change, contribution to the total, and the total's own percent change."""
    by_seg = Window.partitionBy(segment).orderBy(period)
    totals = table.groupBy(period).agg(F.sum(value).alias("total"))
    totals = totals.withColumn("_prev_total", F.lag("total").over(Window.orderBy(period)))
    totals = totals.withColumn("total_pct_change", div_or_null(F.col("total") - F.col("_prev_total"), "_prev_total"))
    out = table.join(F.broadcast(totals.drop("_prev_total")), period)
    out = (out.withColumn("share", div_or_zero(value, "total"))
           .withColumn("prev", F.lag(value).over(by_seg))
           .withColumn("change", F.col(value) - F.col("prev"))
           .withColumn("pct_change", div_or_null("change", "prev"))
           .withColumn("contribution", div_or_null("change", "total")))
    return out.select(period, segment, value, "total", "share", "prev", "change", "pct_change",
                      "contribution", "total_pct_change")


def category_share_and_change(fact: DataFrame) -> DataFrame:
    """Yearly net revenue by product category with share, change and contribution."""
    per = (fact.where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
           .groupBy(F.year("order_date").alias("year"), "category")
           .agg(sum_or_zero("net_revenue").cast("double").alias("value")))
    return share_and_change(per, "year", "category", "value")


def price_histogram(products: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of non-NULL list prices; the last bin also holds the maximum.

    A constant price is widened by 0.5 on each side. Empty bins are kept.
    """
    spark: SparkSession = products.sparkSession
    prices = products.select(F.col("price").cast("double").alias("p")).where(F.col("p").isNotNull())
    rng = prices.agg(F.min("p").alias("lo0"), F.max("p").alias("hi0"))
    rng = rng.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    rng = rng.withColumn("width", (F.col("hi") - F.col("lo")) / bins)

    def edge(i):
        return F.col("lo") + i * F.col("width")

    raw = F.least(F.floor((F.col("p") - F.col("lo")) / F.col("width")), F.lit(bins - 1))
    # Align the index with the bin edges exactly as they are printed.
    idx = (F.when(F.col("p") < edge(raw), raw - 1)
           .when((F.col("p") >= edge(raw + 1)) & (raw != bins - 1), raw + 1)
           .otherwise(raw))
    counted = (prices.crossJoin(F.broadcast(rng)).select(idx.cast("int").alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("product_count")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    out = grid.join(counted, "bin", "left")
    return out.select(edge(F.col("bin")).alias("bin_start"),
                      F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(edge(F.col("bin") + 1)).alias("bin_end"),
                      F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"))


def price_bucket_summary(tiered: DataFrame) -> DataFrame:
    """Yearly margin by price tier, for years with positive total margin, with share and change."""
    per = (tiered.where(F.col("order_date").isNotNull())
           .groupBy(F.year("order_date").alias("year"), F.col("price_tier").alias("price_bucket"))
           .agg(sum_or_zero("gross_margin").cast("double").alias("profit")))
    year_total = Window.partitionBy("year")
    per = per.withColumn("total_profit", F.sum("profit").over(year_total)).where(F.col("total_profit") > 0)
    by_tier = Window.partitionBy("price_bucket").orderBy("year")
    out = (per.withColumn("prev_profit", F.lag("profit").over(by_tier))
           .withColumn("profit_change", F.col("profit") - F.col("prev_profit"))
           .withColumn("profit_share", div_or_zero("profit", "total_profit"))
           .withColumn("pct_change_vs_last_year", div_or_null("profit_change", "prev_profit"))
           .withColumn("pct_contribute_to_year_change", div_or_null("profit_change", "total_profit")))
    return out.select("year", "price_bucket", "profit", "total_profit", "prev_profit", "profit_change",
                      "profit_share", "pct_change_vs_last_year", "pct_contribute_to_year_change")


def gender_weights(spark: SparkSession) -> DataFrame:
    """Normalised gender to report gender and weight; non-binary is split half and half."""
    rows = [("male", "Male", 1.0), ("female", "Female", 1.0),
            ("non-binary", "Male", 0.5), ("non-binary", "Female", 0.5)]
    return spark.createDataFrame(rows, "gender_key string, gender string, weight double")


def _allocate(amounts: DataFrame, customers: DataFrame, keep: list[str]) -> DataFrame:
    """Split ``net_revenue``, ``cogs_value`` and ``gross_margin`` of each row by its customer's gender."""
    cust = unique_side(customers.select("customer_id", "gender", "age_group"), ["customer_id"], "customers")
    key = F.lower(F.regexp_replace(F.col("raw_gender"), r"^\s+|\s+$", ""))
    rows = (amounts.join(cust.withColumnRenamed("gender", "raw_gender"), "customer_id", "inner")
            .withColumn("gender_key", key))
    out = rows.join(F.broadcast(gender_weights(amounts.sparkSession)), "gender_key", "inner")
    return out.select(*keep, "price_tier", "age_group", "gender", "weight",
                      (F.col("net_revenue") * F.col("weight")).alias("weighted_revenue"),
                      (F.col("cogs_value") * F.col("weight")).alias("weighted_cost"),
                      (F.col("gross_margin") * F.col("weight")).alias("weighted_profit"))


def weighted_gender_allocation(tiered: DataFrame, customers: DataFrame) -> DataFrame:
    """Each line's revenue, cost and profit allocated to Male and Female by weight."""
    lines = tiered.select("order_id", "customer_id", "order_date", "price_tier", "net_revenue", "cogs_value",
                          "gross_margin")
    return _allocate(lines, customers, ["order_id", "customer_id", "order_date"])


def profit_segment_summary(tiered: DataFrame, customers: DataFrame) -> DataFrame:
    """Weighted profit by year, gender, tier and age band, plus All Ages subtotals.

    Lines are summed per customer, year and tier before they meet the customers, so one
    customer with very many lines is a few rows in the join. The subtotals are sums of the
    finest rows (NULL age kept).
    """
    yearly = (tiered.where(F.col("order_date").isNotNull())
              .groupBy("customer_id", F.year("order_date").alias("year"), "price_tier")
              .agg(*[F.sum(c).alias(c) for c in ("net_revenue", "cogs_value", "gross_margin")]))
    fine = (_allocate(yearly, customers, ["year"])
            .groupBy("year", "gender", "price_tier", "age_group")
            .agg(sum_or_zero("weighted_revenue").cast("double").alias("revenue"),
                 sum_or_zero("weighted_cost").cast("double").alias("cost"),
                 sum_or_zero("weighted_profit").cast("double").alias("profit")))
    detail = fine.where(F.col("age_group").isNotNull()).withColumn("row_type", F.lit("detail"))
    bucket = (fine.groupBy("year", "gender", "price_tier")
              .agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"), F.sum("profit").alias("profit"))
              .withColumn("age_group", F.lit("All Ages")).withColumn("row_type", F.lit("bucket")))
    rows = detail.unionByName(bucket)
    totals = (bucket.groupBy("year", "gender").agg(F.sum("profit").alias("total_profit")))
    out = rows.join(totals, ["year", "gender"], "left")
    seg = Window.partitionBy("gender", "price_tier", "age_group").orderBy("year")
    out = (out.withColumn("profit_share", div_or_zero("profit", "total_profit"))
           .withColumn("prev_profit", F.lag("profit").over(seg))
           .withColumn("profit_change", F.col("profit") - F.col("prev_profit"))
           .withColumn("pct_change", div_or_null("profit_change", "prev_profit"))
           .withColumn("pct_contribute", div_or_null("profit_change", "total_profit")))
    return out.select("year", "gender", "price_tier", "age_group", "row_type", "revenue", "cost", "profit",
                      "total_profit", "profit_share", "prev_profit", "profit_change", "pct_change", "pct_contribute")


def tier_order_expr(col: str = "price_tier"):
    c = F.col(col)
    expr = F.lit(99)
    for name, pos in reversed(list(TIER_ORDER.items())):
        expr = F.when(c == name, F.lit(pos)).otherwise(expr)
    return expr.cast("int")


def age_order_expr(col: str = "age_group"):
    c = F.col(col)
    expr = F.when(c == "All Ages", F.lit(-1))
    for pos, band in enumerate(AGE_BANDS):
        expr = expr.when(c == band, F.lit(pos))
    return expr.otherwise(F.lit(99)).cast("int")


def business_order(summary: DataFrame) -> DataFrame:
    """Segment summary rows with tier and age order columns and their 1-based report position."""
    ordered = summary.select("year", "gender", "price_tier", "age_group", "profit",
                             tier_order_expr().alias("tier_order"), age_order_expr().alias("age_order"))
    ranked = global_rank(ordered, [F.col("year").asc(), F.col("gender").asc(), F.col("tier_order").asc(),
                                   F.col("age_order").asc(), F.col("age_group").asc()], rank_col="sort_rank")
    return ranked.select("year", "gender", "price_tier", "age_group", "tier_order", "age_order", "sort_rank", "profit")


def distinct_values(df: DataFrame, col: str) -> list:
    """Sorted distinct values of a low-cardinality report column (years, statuses)."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


def year_pivot(table: DataFrame, index: list[str], measures: dict[str, str], years: list[int] | None = None,
               fill_zero: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``index`` with ``y<year>_<name>`` columns for each measure.

    ``years`` fixes the output schema; without it the years present are used. Measures
    listed in ``fill_zero`` read a present NULL as 0; absent cells stay NULL.
    """
    years = years if years is not None else distinct_values(table, "year")
    aggs = []
    for name, col in measures.items():
        v = F.coalesce(F.col(col), F.lit(0.0)) if name in fill_zero else F.col(col)
        aggs.append(F.first(v, ignorenulls=False).alias(name))
    wide = table.groupBy(*index).pivot("year", years).agg(*aggs)
    rename = {}
    for y in years:
        for name in measures:
            src = f"{y}_{name}" if len(measures) > 1 else str(y)
            rename[src] = f"y{y}_{name}"
    return wide.select(*index, *[F.col(f"`{src}`").alias(dst) for src, dst in rename.items()])


def segment_year_pivot(summary: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Per gender, one row per tier (All Ages) or indented age band, with yearly profit,
    share, percent change and contribution columns, in business order."""
    rows = summary.select(
        "gender", "price_tier", "age_group", "year", "profit", "profit_share", "pct_change", "pct_contribute",
        tier_order_expr().alias("tier_order"), age_order_expr().alias("age_order"),
        F.when(F.col("age_group") == "All Ages", F.col("price_tier"))
         .otherwise(F.concat(F.lit("  "), F.col("age_group"))).alias("segment"))
    return year_pivot(rows, ["gender", "tier_order", "age_order", "price_tier", "age_group", "segment"],
                      {"profit": "profit", "share": "profit_share", "pct_change": "pct_change",
                       "pct_contribute": "pct_contribute"}, years, fill_zero=("profit",))


def metric_matrix(long: DataFrame, index: str, columns: str, value: str, values: list | None = None,
                  transpose: bool = False) -> DataFrame:
    """One measure laid out as ``index`` by ``columns`` (or the transpose), empty cells 0."""
    if transpose:
        index, columns = columns, index
    values = values if values is not None else distinct_values(long, columns)
    wide = long.groupBy(index).pivot(columns, values).agg(F.sum(value))
    return wide.select(index, *[F.coalesce(F.col(f"`{v}`"), F.lit(0.0)).cast("double").alias(str(v)) for v in values])


# Reference SQL (DuckDB, over the raw tables as views) stating what the queries return.

PRICE_HISTOGRAM_SQL = """
WITH r AS (
  SELECT CASE WHEN MIN(price) = MAX(price) THEN MIN(price) - 0.5 ELSE MIN(price) END AS lo,
         CASE WHEN MIN(price) = MAX(price) THEN MAX(price) + 0.5 ELSE MAX(price) END AS hi
  FROM products WHERE price IS NOT NULL
), b AS (
  SELECT LEAST(CAST(floor((p.price - r.lo) / ((r.hi - r.lo) / 30)) AS INTEGER), 29) AS bin
  FROM products p, r WHERE p.price IS NOT NULL
)
SELECT r.lo + g.i * ((r.hi - r.lo) / 30) AS bin_start,
       CASE WHEN g.i = 29 THEN r.hi ELSE r.lo + (g.i + 1) * ((r.hi - r.lo) / 30) END AS bin_end,
       (SELECT COUNT(*) FROM b WHERE b.bin = g.i) AS product_count
FROM range(30) g(i), r
"""

SHARE_AND_CHANGE_SQL = "WITH" + TIERED_LINES_CTE + """,
v AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, category, COALESCE(SUM(net_revenue), 0) AS value
  FROM tiered WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT year, SUM(value) AS total FROM v GROUP BY year
), t2 AS (
  SELECT year, total, LAG(total) OVER (ORDER BY year) AS prev_total FROM t
)
SELECT v.year, v.category, v.value, t2.total,
       CASE WHEN t2.total = 0 THEN 0 ELSE v.value / t2.total END AS share,
       LAG(v.value) OVER (PARTITION BY v.category ORDER BY v.year) AS prev,
       v.value - LAG(v.value) OVER (PARTITION BY v.category ORDER BY v.year) AS change,
       (v.value - LAG(v.value) OVER (PARTITION BY v.category ORDER BY v.year))
         / NULLIF(LAG(v.value) OVER (PARTITION BY v.category ORDER BY v.year), 0) AS pct_change,
       (v.value - LAG(v.value) OVER (PARTITION BY v.category ORDER BY v.year)) / NULLIF(t2.total, 0) AS contribution,
       (t2.total - t2.prev_total) / NULLIF(t2.prev_total, 0) AS total_pct_change
FROM v JOIN t2 USING (year)
"""

PRICE_BUCKET_SUMMARY_SQL = "WITH" + TIERED_LINES_CTE + """,
p AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, price_tier AS price_bucket,
         COALESCE(SUM(gross_margin), 0) AS profit
  FROM tiered WHERE order_date IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT p.*, SUM(profit) OVER (PARTITION BY year) AS total_profit FROM p
), f AS (SELECT * FROM k WHERE total_profit > 0)
SELECT year, price_bucket, profit, total_profit,
       LAG(profit) OVER w AS prev_profit, profit - LAG(profit) OVER w AS profit_change,
       CASE WHEN total_profit = 0 THEN 0 ELSE profit / total_profit END AS profit_share,
       (profit - LAG(profit) OVER w) / NULLIF(LAG(profit) OVER w, 0) AS pct_change_vs_last_year,
       (profit - LAG(profit) OVER w) / NULLIF(total_profit, 0) AS pct_contribute_to_year_change
FROM f WINDOW w AS (PARTITION BY price_bucket ORDER BY year)
"""

_ALLOCATION_CTE = TIERED_LINES_CTE + """,
alloc AS (
  SELECT t.order_id, t.customer_id, t.order_date, t.price_tier, c.age_group, w.gender, w.weight,
         t.net_revenue * w.weight AS weighted_revenue, t.cogs_value * w.weight AS weighted_cost,
         t.gross_margin * w.weight AS weighted_profit
  FROM tiered t JOIN customers c ON t.customer_id = c.customer_id
  JOIN (VALUES ('male', 'Male', 1.0), ('female', 'Female', 1.0), ('non-binary', 'Male', 0.5),
               ('non-binary', 'Female', 0.5)) w(gkey, gender, weight)
    ON lower(regexp_replace(c.gender, '^\\s+|\\s+$', '', 'g')) = w.gkey
)"""

WEIGHTED_GENDER_ALLOCATION_SQL = "WITH" + _ALLOCATION_CTE + "\nSELECT * FROM alloc\n"

_SEGMENT_CTE = "WITH" + _ALLOCATION_CTE + """,
fine AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, gender, price_tier, age_group,
         COALESCE(SUM(weighted_revenue), 0) AS revenue, COALESCE(SUM(weighted_cost), 0) AS cost,
         COALESCE(SUM(weighted_profit), 0) AS profit
  FROM alloc WHERE order_date IS NOT NULL GROUP BY 1, 2, 3, 4
), rows AS (
  SELECT year, gender, price_tier, age_group, 'detail' AS row_type, revenue, cost, profit
  FROM fine WHERE age_group IS NOT NULL
  UNION ALL
  SELECT year, gender, price_tier, 'All Ages', 'bucket', SUM(revenue), SUM(cost), SUM(profit)
  FROM fine GROUP BY 1, 2, 3
), seg AS (
  SELECT r.*, SUM(CASE WHEN row_type = 'bucket' THEN profit END) OVER (PARTITION BY year, gender) AS total_profit
  FROM rows r
), summary AS (
  SELECT year, gender, price_tier, age_group, row_type, revenue, cost, profit, total_profit,
         CASE WHEN total_profit = 0 THEN 0 ELSE profit / total_profit END AS profit_share,
         LAG(profit) OVER w AS prev_profit, profit - LAG(profit) OVER w AS profit_change,
         (profit - LAG(profit) OVER w) / NULLIF(LAG(profit) OVER w, 0) AS pct_change,
         (profit - LAG(profit) OVER w) / NULLIF(total_profit, 0) AS pct_contribute
  FROM seg WINDOW w AS (PARTITION BY gender, price_tier, age_group ORDER BY year)
)"""

PROFIT_SEGMENT_SUMMARY_SQL = _SEGMENT_CTE + "\nSELECT * FROM summary\n"

BUSINESS_ORDER_SQL = _SEGMENT_CTE + """,
o AS (
  SELECT year, gender, price_tier, age_group, profit,
         CASE price_tier WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 ELSE 99 END AS tier_order,
         CASE age_group WHEN 'All Ages' THEN -1 WHEN '18-24' THEN 0 WHEN '25-34' THEN 1 WHEN '35-44' THEN 2
                        WHEN '45-54' THEN 3 WHEN '55+' THEN 4 ELSE 99 END AS age_order
  FROM summary
)
SELECT year, gender, price_tier, age_group, tier_order, age_order,
       ROW_NUMBER() OVER (ORDER BY year, gender, tier_order, age_order, age_group) AS sort_rank, profit
FROM o
"""
