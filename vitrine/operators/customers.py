"""High-tier customers: yearly groups, lifecycle panel, KPIs, Pareto ranking and purchase mix.

A customer who bought at least one High-tier line in a year forms a customer-year. The
panel marks each customer-year New or Old and adds a Dropped row in the year after a
customer's last active year. Line-level work is aggregated per order first, so a
reseller account with millions of orders is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import div_or_null, div_or_zero, sum_or_zero
from vitrine.operators.facts import TIERED_LINES_CTE, thresholds_row, unique_side
from vitrine.operators.ranking import global_rank

GROUP_ORDER = {"High only": 0, "High overlap medium": 1, "High overlap low": 2, "High + medium + low": 3}
NEW, OLD, DROPPED = "New customer", "Old customer", "Dropped customer from last year"
STATUS_ORDER = {OLD: 0, NEW: 1, DROPPED: 2}

PANEL_COLUMNS = ["customer_id", "year", "status", "customer_group", "all_orders", "high_orders", "high_revenue",
                 "high_profit", "frequency", "aov"]


def customer_year_groups(tiered: DataFrame) -> DataFrame:
    """Per customer-year with a High line: all-tier and High-tier orders, revenue and profit, tier mix."""
    high = F.col("price_tier") == "High"
    lines = tiered.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_order = (lines.groupBy("customer_id", F.year("order_date").alias("year"), "order_id")
                 .agg(sum_or_zero("net_revenue").alias("rev"),
                      F.sum(F.when(high, F.col("net_revenue"))).alias("high_rev"),
                      F.sum(F.when(high, F.col("gross_margin"))).alias("high_margin"),
                      F.bool_or(high).alias("has_high"),
                      F.bool_or(F.col("price_tier") == "Medium").alias("has_medium"),
                      F.bool_or(F.col("price_tier") == "Low").alias("has_low")))
    per_year = (per_order.groupBy("customer_id", "year")
                .agg(F.count(F.lit(1)).cast("bigint").alias("all_orders"),
                     sum_or_zero("rev").cast("double").alias("all_revenue"),
                     F.count(F.when(F.col("has_high"), 1)).cast("bigint").alias("high_orders"),
                     sum_or_zero("high_rev").cast("double").alias("high_revenue"),
                     sum_or_zero("high_margin").cast("double").alias("high_profit"),
                     F.bool_or("has_high").alias("has_high"),
                     F.bool_or("has_medium").alias("has_medium"),
                     F.bool_or("has_low").alias("has_low"))
                .where(F.col("has_high")))
    group = (F.when(~F.col("has_medium") & ~F.col("has_low"), "High only")
             .when(F.col("has_medium") & ~F.col("has_low"), "High overlap medium")
             .when(~F.col("has_medium") & F.col("has_low"), "High overlap low")
             .otherwise("High + medium + low"))
    return per_year.select("customer_id", "year", "all_orders", "all_revenue", "high_orders", "high_revenue",
                           "high_profit", group.alias("customer_group"))


def customer_lifecycle(groups: DataFrame) -> DataFrame:
    """The customer-year panel: New or Old rows plus a Dropped row after each last active year.

    Old means the customer also has a row in exactly the previous year. The window is
    partitioned by customer, so it holds at most one row per customer and year.
    """
    w = Window.partitionBy("customer_id").orderBy("year")
    marked = (groups.withColumn("_prev", F.lag("year").over(w))
              .withColumn("_next", F.lead("year").over(w)))
    active = F.struct(
        F.col("year"),
        F.when(F.col("_prev") == F.col("year") - 1, F.lit(OLD)).otherwise(F.lit(NEW)).alias("status"),
        F.col("all_orders"), F.col("high_orders"), F.col("high_revenue"), F.col("high_profit"),
        (F.lit(365.0) / F.col("all_orders")).alias("frequency"),
        div_or_null("high_revenue", "high_orders").alias("aov"))
    dropped = F.when(
        F.col("_next").isNull() | (F.col("_next") != F.col("year") + 1),
        F.struct((F.col("year") + 1).alias("year"), F.lit(DROPPED).alias("status"),
                 F.lit(0).cast("bigint").alias("all_orders"), F.lit(0).cast("bigint").alias("high_orders"),
                 F.lit(0.0).alias("high_revenue"), F.lit(0.0).alias("high_profit"),
                 F.lit(0.0).alias("frequency"), F.lit(0.0).alias("aov")))
    rows = marked.select("customer_id", "customer_group",
                         F.explode(F.filter(F.array(active, dropped), lambda r: r.isNotNull())).alias("r"))
    return rows.select("customer_id", F.col("r.year").cast("int").alias("year"), "r.status", "customer_group",
                       "r.all_orders", "r.high_orders", "r.high_revenue", "r.high_profit", "r.frequency", "r.aov")


def _change(df: DataFrame, cols: list[str], keys: list[str], prefix_prev: str = "prev_") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("year")
    for c in cols:
        df = (df.withColumn(f"{prefix_prev}{c}", F.lag(c).over(w))
              .withColumn(f"{c}_change", div_or_null(F.col(c) - F.col(f"{prefix_prev}{c}"), f"{prefix_prev}{c}")))
    return df


def lifecycle_kpis(panel: DataFrame) -> DataFrame:
    """Per year, group and status: customers, mean frequency and order value, High revenue and profit,
    each of the first three with its change from the previous existing year."""
    kpis = (panel.groupBy("year", "customer_group", "status")
            .agg(F.count(F.lit(1)).alias("customers"),  # one row per customer and year
                 F.avg("frequency").alias("avg_frequency"),
                 F.avg("aov").alias("avg_aov"),
                 sum_or_zero("high_revenue").cast("double").alias("high_revenue"),
                 sum_or_zero("high_profit").cast("double").alias("high_profit")))
    kpis = _change(kpis, ["customers", "avg_frequency", "avg_aov"], ["customer_group", "status"])
    return kpis.select("year", "customer_group", "status", "customers", "avg_frequency", "avg_aov", "high_revenue",
                       "high_profit", F.col("prev_customers").cast("bigint").alias("prev_customers"),
                       "customers_change", "prev_avg_frequency", "avg_frequency_change", "prev_avg_aov",
                       "avg_aov_change")


def revenue_change_drivers(kpis: DataFrame) -> DataFrame:
    """Which group and status drove each year's change in High-tier revenue."""
    years = kpis.groupBy("year").agg(F.sum("high_revenue").alias("year_revenue"))
    last = years.select((F.col("year") + 1).alias("year"), F.col("year_revenue").alias("_last_year_revenue"))
    years = years.join(last, "year", "left").withColumn(
        "year_total_change", F.col("year_revenue") - F.col("_last_year_revenue"))
    w = Window.partitionBy("customer_group", "status").orderBy("year")
    out = (kpis.select("year", "customer_group", "status", "high_revenue")
           .join(F.broadcast(years.drop("_last_year_revenue")), "year")
           .withColumn("revenue_share", div_or_zero("high_revenue", "year_revenue"))
           .withColumn("prev_revenue", F.lag("high_revenue").over(w))
           .withColumn("revenue_change", F.col("high_revenue") - F.col("prev_revenue"))
           .withColumn("revenue_pct_change", div_or_null("revenue_change", "prev_revenue"))
           .withColumn("driver_share", div_or_null("revenue_change", "year_total_change")))
    return out.select("year", "customer_group", "status", "high_revenue", "year_revenue", "revenue_share",
                      "prev_revenue", "revenue_change", "revenue_pct_change", "year_total_change", "driver_share")


def _position(col: str, order: dict[str, int]):
    """The report position of a label; unknown labels come last."""
    cases = [F.when(F.col(col) == name, F.lit(pos)) for name, pos in order.items()]
    return F.coalesce(*cases, F.lit(99)).cast("int")


def group_order_expr(col: str = "customer_group"):
    return _position(col, GROUP_ORDER)


def lifecycle_report(kpis: DataFrame) -> DataFrame:
    """KPIs and revenue drivers side by side, by year, customer group and status in business order."""
    drivers = revenue_change_drivers(kpis).drop("high_revenue")
    rows = (kpis.join(drivers, ["year", "customer_group", "status"])
            .withColumns({"group_order": group_order_expr(), "status_order": _position("status", STATUS_ORDER)}))
    ranked = global_rank(rows, [F.col(c).asc() for c in ("year", "group_order", "status_order")], rank_col="sort_rank")
    return ranked.select("year", "customer_group", "status", "group_order", "status_order", "sort_rank", "customers",
                         "customers_change", "avg_frequency", "avg_frequency_change", "avg_aov", "avg_aov_change",
                         "high_revenue", "high_profit", "revenue_share", "revenue_change", "revenue_pct_change",
                         "year_total_change", "driver_share")


def lifecycle_kpis_long(kpis: DataFrame) -> DataFrame:
    """Customers, frequency and order value as one row per year, group, status and metric."""
    values = [F.col(source).cast("double").alias(name) for source, name in
              (("customers", "total_customer"), ("avg_frequency", "frequency"), ("avg_aov", "aov"))]
    keys = ["year", "customer_group", "status"]
    return kpis.select(*keys, *values).unpivot(keys, ["total_customer", "frequency", "aov"], "metric", "value")


def high_value_group_summary(panel: DataFrame, positive_years_only: bool = True) -> DataFrame:
    """High-tier profit by year and group with share, change and contribution.

    With ``positive_years_only`` (the report default) years whose total is ≤ 0 are
    dropped before the changes are taken.
    """
    per = panel.groupBy("year", "customer_group").agg(sum_or_zero("high_profit").cast("double").alias("high_profit"))
    per = per.withColumn("total_high_profit", F.sum("high_profit").over(Window.partitionBy("year")))
    if positive_years_only:
        per = per.where(F.col("total_high_profit") > 0)
    w = Window.partitionBy("customer_group").orderBy("year")
    out = (per.withColumn("group_order", group_order_expr())
           .withColumn("profit_share", div_or_zero("high_profit", "total_high_profit"))
           .withColumn("prev_high_profit", F.lag("high_profit").over(w))
           .withColumn("high_profit_change", F.col("high_profit") - F.col("prev_high_profit"))
           .withColumn("pct_change_vs_last_year", div_or_null("high_profit_change", "prev_high_profit"))
           .withColumn("pct_contribute_to_year_change", div_or_null("high_profit_change", "total_high_profit")))
    return out.select("year", "customer_group", "high_profit", "total_high_profit", "group_order", "profit_share",
                      "prev_high_profit", "high_profit_change", "pct_change_vs_last_year",
                      "pct_contribute_to_year_change")


def high_customers(tiered: DataFrame) -> DataFrame:
    """Customers who ever bought a High-tier line, once each."""
    return (tiered.where((F.col("price_tier") == "High") & F.col("customer_id").isNotNull())
            .select("customer_id").distinct())


def high_customer_lines(tiered: DataFrame, high_customers: DataFrame) -> DataFrame:
    """Every line, of any tier and year, of the ``high_customers``."""
    return tiered.where(F.col("customer_id").isNotNull()).join(high_customers, "customer_id", "left_semi")


def _purchase_mix(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Orders, lines, customers and sums by ``keys``.

    An order has one customer, so lines are summed per order, then per customer; orders and
    customers are then plain counts.
    """
    sums = [sum_or_zero("quantity").cast("bigint").alias("quantity"),
            sum_or_zero("net_revenue").cast("double").alias("net_revenue"),
            sum_or_zero("gross_margin").cast("double").alias("gross_margin")]
    per_order = lines.groupBy(*keys, "customer_id", "order_id").agg(F.count(F.lit(1)).alias("lines"), *sums)
    per_customer = (per_order.groupBy(*keys, "customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), *sums))
    return per_customer.groupBy(*keys).agg(F.sum("orders").alias("orders"), F.sum("lines").alias("lines"),
                                           F.count(F.lit(1)).alias("customers"), *sums)


def order_mix_by_bucket(hc_lines: DataFrame) -> DataFrame:
    """What High-tier customers buy, by price tier."""
    return _purchase_mix(hc_lines, ["price_tier"])


def order_mix_by_product(hc_lines: DataFrame, thresholds: DataFrame | None = None,
                         high_only: bool = False) -> DataFrame:
    """The same purchase measures by product and tier price; optionally only tier price ≥ p70."""
    out = _purchase_mix(hc_lines, ["product_id", "tier_price"])
    if high_only:
        out = out.crossJoin(F.broadcast(thresholds_row(thresholds))).where(
            F.col("tier_price") >= F.col("p70")).drop("p40", "p70")
    return out


def customer_pareto(tiered: DataFrame, customers: DataFrame) -> DataFrame:
    """Profitable High-tier customers ranked by profit, with cumulative share of total profit.

    Ranking is global but never single-task: see ``global_rank``.
    """
    cust = unique_side(customers.select("customer_id", "gender", "age_group"), ["customer_id"], "customers")
    high = tiered.where(F.col("price_tier") == "High").select("customer_id", "net_revenue", "cogs_value")
    per = (high.groupBy("customer_id")
           .agg(sum_or_zero("net_revenue").cast("double").alias("revenue"),
                sum_or_zero("cogs_value").cast("double").alias("cost"))
           .join(cust, "customer_id", "inner")
           .where(F.col("gender").isNotNull() & F.col("age_group").isNotNull())
           .withColumn("profit", F.col("revenue") - F.col("cost"))
           .where(F.col("profit") > 0))
    ranked = global_rank(per, [F.col("profit").desc(), F.col("customer_id").asc()],
                         running_sum="profit", running_col="cum_profit")
    stats = ranked.agg(F.count(F.lit(1)).alias("_n"), F.sum("profit").alias("_total"))
    out = ranked.crossJoin(F.broadcast(stats))
    return out.select("customer_id", "gender", "age_group", "revenue", "cost", "profit", "rank",
                      (F.col("rank") / F.col("_n")).alias("customer_share"), "cum_profit",
                      (F.col("cum_profit") / F.col("_total")).alias("cum_profit_share"))


PARETO_TARGETS = [0.01, 0.05, 0.1, 0.2, 0.5, 1.0]


def pareto_checkpoints(pareto: DataFrame, targets: list[float] = PARETO_TARGETS) -> DataFrame:
    """Share of profit earned by the top 1, 5, 10, 20, 50 and 100 percent of customers."""
    spark = pareto.sparkSession
    t = spark.createDataFrame([(float(x),) for x in targets], "customer_share_target double")
    n = pareto.agg(F.count(F.lit(1)).alias("n"))
    ranks = t.crossJoin(n).withColumn(
        "target_rank",
        F.when(F.col("n") == 0, F.lit(0)).otherwise(
            F.greatest(F.ceil(F.col("n") * F.col("customer_share_target")), F.lit(1))).cast("bigint"))
    hit = pareto.select(F.col("rank").alias("target_rank"), "cum_profit_share")
    out = ranks.join(hit, "target_rank", "left")
    return out.select("customer_share_target", "target_rank",
                      F.coalesce("cum_profit_share", F.lit(0.0)).alias("cum_profit_share"))


def top_customers(pareto: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` most profitable High-tier customers (a top-k report)."""
    return pareto.where(F.col("rank") <= k)


def group_year_pivot(group_summary: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Customer groups as rows with yearly profit, share, change and contribution columns."""
    from vitrine.operators.segments import year_pivot
    rows = group_summary.select("customer_group", "group_order", "year", "high_profit", "profit_share",
                                "pct_change_vs_last_year", "pct_contribute_to_year_change")
    return year_pivot(rows, ["group_order", "customer_group"],
                      {"profit": "high_profit", "share": "profit_share", "pct_change": "pct_change_vs_last_year",
                       "pct_contribute": "pct_contribute_to_year_change"}, years, fill_zero=("profit",))


KPI_METRICS = ["customers", "avg_frequency", "avg_aov", "customers_change", "avg_frequency_change", "avg_aov_change"]
STATUS_SHORT = {OLD: "old", NEW: "new", DROPPED: "dropped"}


def kpi_matrix(kpis: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Lifecycle KPIs as rows (customer group × metric) and one column per year and status.

    The row grid is fixed (four groups × six metrics), so missing cells stay NULL.
    """
    from vitrine.operators.segments import distinct_values
    spark = kpis.sparkSession
    years = years if years is not None else distinct_values(kpis, "year")
    long = kpis.select("year", "customer_group", "status",
                       *[F.col(m).cast("double").alias(m) for m in KPI_METRICS]) \
        .unpivot(["year", "customer_group", "status"], KPI_METRICS, "metric", "value")
    status_key = F.col("status")
    for full, short in STATUS_SHORT.items():
        status_key = F.when(F.col("status") == full, F.lit(short)).otherwise(status_key)
    long = long.withColumn("cell", F.concat(F.lit("y"), F.col("year").cast("string"), F.lit("_"), status_key))
    cells = [f"y{y}_{s}" for y in years for s in STATUS_SHORT.values()]
    wide = long.groupBy("customer_group", "metric").pivot("cell", cells).agg(F.first("value"))
    grid = spark.createDataFrame(
        [(g, o, m, i) for g, o in GROUP_ORDER.items() for i, m in enumerate(KPI_METRICS)],
        "customer_group string, group_order int, metric string, metric_order int")
    return grid.join(wide, ["customer_group", "metric"], "left").select(
        "customer_group", "group_order", "metric", "metric_order", *cells)


def retention_opportunity(panel: DataFrame, rate: float = 0.15) -> DataFrame:
    """Revenue kept if yearly dropped High-tier customers fell by ``rate``, as ``metric, value``."""
    active = panel.where(F.col("status") != DROPPED)
    last_year = active.agg(F.max("year").alias("_last"))
    dropped = (panel.where(F.col("status") == DROPPED).crossJoin(F.broadcast(last_year))
               .where(F.col("year") <= F.col("_last"))
               .groupBy("year").agg(F.count_distinct("customer_id").alias("n")))
    avg_dropped = dropped.agg(F.avg("n").alias("avg_dropped_per_year"))
    old_rev = panel.where(F.col("status") == OLD).agg(F.avg("high_revenue").alias("old_customer_revenue"))
    out = (avg_dropped.crossJoin(old_rev)
           .withColumn("customers_retained", F.col("avg_dropped_per_year") * F.lit(rate))
           .withColumn("revenue_opportunity", F.col("customers_retained") * F.col("old_customer_revenue")))
    names = ["avg_dropped_per_year", "customers_retained", "old_customer_revenue", "revenue_opportunity"]
    return out.select(*[F.col(c).cast("double") for c in names]).unpivot([], names, "metric", "value")


def cross_sell_opportunity(panel: DataFrame, rate: float = 0.10) -> DataFrame:
    """Revenue if ``rate`` of High-only customers bought like multi-tier customers, as ``metric, value``."""
    active = panel.where(F.col("status") != DROPPED)
    only = F.col("customer_group") == "High only"
    stats = active.agg(
        F.count_distinct(F.when(only, F.col("customer_id"))).cast("double").alias("high_only_customers"),
        (F.avg(F.when(~only, F.col("frequency"))) - F.avg(F.when(only, F.col("frequency")))).alias("frequency_gap"),
        (F.avg(F.when(~only, F.col("aov"))) - F.avg(F.when(only, F.col("aov")))).alias("aov_gap"),
        (F.avg(F.when(~only, F.col("high_revenue"))) - F.avg(F.when(only, F.col("high_revenue")))).alias("_rev_gap"))
    stats = stats.withColumn("revenue_opportunity",
                             F.col("high_only_customers") * F.lit(rate) * F.col("_rev_gap"))
    names = ["high_only_customers", "frequency_gap", "aov_gap", "revenue_opportunity"]
    return stats.select(*[F.col(c).cast("double") for c in names]).unpivot([], names, "metric", "value")


# Reference SQL (DuckDB, over the raw tables as views) stating what the queries return.

_PANEL_CTE = "WITH" + TIERED_LINES_CTE + """,
groups AS (
  SELECT customer_id, CAST(year(order_date) AS INTEGER) AS year,
         COUNT(DISTINCT order_id) AS all_orders, COALESCE(SUM(net_revenue), 0) AS all_revenue,
         COUNT(DISTINCT order_id) FILTER (WHERE price_tier = 'High') AS high_orders,
         COALESCE(SUM(net_revenue) FILTER (WHERE price_tier = 'High'), 0) AS high_revenue,
         COALESCE(SUM(gross_margin) FILTER (WHERE price_tier = 'High'), 0) AS high_profit,
         BOOL_OR(price_tier = 'Medium') AS has_medium, BOOL_OR(price_tier = 'Low') AS has_low
  FROM tiered WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY 1, 2 HAVING BOOL_OR(price_tier = 'High')
), grouped AS (
  SELECT customer_id, year, all_orders, all_revenue, high_orders, high_revenue, high_profit,
         CASE WHEN NOT has_medium AND NOT has_low THEN 'High only'
              WHEN has_medium AND NOT has_low THEN 'High overlap medium'
              WHEN NOT has_medium AND has_low THEN 'High overlap low'
              ELSE 'High + medium + low' END AS customer_group
  FROM groups
), panel AS (
  SELECT g.customer_id, g.year,
         CASE WHEN EXISTS (SELECT 1 FROM grouped p WHERE p.customer_id = g.customer_id AND p.year = g.year - 1)
              THEN 'Old customer' ELSE 'New customer' END AS status,
         g.customer_group, g.all_orders, g.high_orders, g.high_revenue, g.high_profit,
         365.0 / g.all_orders AS frequency, g.high_revenue / g.high_orders AS aov
  FROM grouped g
  UNION ALL
  SELECT g.customer_id, g.year + 1, 'Dropped customer from last year', g.customer_group, 0, 0, 0.0, 0.0, 0.0, 0.0
  FROM grouped g
  WHERE NOT EXISTS (SELECT 1 FROM grouped n WHERE n.customer_id = g.customer_id AND n.year = g.year + 1)
)"""

CUSTOMER_YEAR_GROUPS_SQL = _PANEL_CTE + "\nSELECT * FROM grouped\n"

CUSTOMER_LIFECYCLE_SQL = _PANEL_CTE + "\nSELECT * FROM panel\n"

_KPI_CTE = _PANEL_CTE + """,
k AS (
  SELECT year, customer_group, status, COUNT(DISTINCT customer_id) AS customers, AVG(frequency) AS avg_frequency,
         AVG(aov) AS avg_aov, SUM(high_revenue) AS high_revenue, SUM(high_profit) AS high_profit
  FROM panel GROUP BY 1, 2, 3
), kpis AS (
  SELECT year, customer_group, status, customers, avg_frequency, avg_aov, high_revenue, high_profit,
         LAG(customers) OVER w AS prev_customers,
         (customers - LAG(customers) OVER w) / NULLIF(LAG(customers) OVER w, 0) AS customers_change,
         LAG(avg_frequency) OVER w AS prev_avg_frequency,
         (avg_frequency - LAG(avg_frequency) OVER w) / NULLIF(LAG(avg_frequency) OVER w, 0) AS avg_frequency_change,
         LAG(avg_aov) OVER w AS prev_avg_aov,
         (avg_aov - LAG(avg_aov) OVER w) / NULLIF(LAG(avg_aov) OVER w, 0) AS avg_aov_change
  FROM k WINDOW w AS (PARTITION BY customer_group, status ORDER BY year)
)"""

LIFECYCLE_KPIS_SQL = _KPI_CTE + "\nSELECT * FROM kpis\n"

_DRIVERS_CTE = _KPI_CTE + """,
yr AS (SELECT year, SUM(high_revenue) AS year_revenue FROM kpis GROUP BY year),
drivers AS (
SELECT k.year, k.customer_group, k.status, k.high_revenue, yr.year_revenue,
       CASE WHEN yr.year_revenue = 0 THEN 0 ELSE k.high_revenue / yr.year_revenue END AS revenue_share,
       LAG(k.high_revenue) OVER w AS prev_revenue,
       k.high_revenue - LAG(k.high_revenue) OVER w AS revenue_change,
       (k.high_revenue - LAG(k.high_revenue) OVER w) / NULLIF(LAG(k.high_revenue) OVER w, 0) AS revenue_pct_change,
       yr.year_revenue - py.year_revenue AS year_total_change,
       (k.high_revenue - LAG(k.high_revenue) OVER w) / NULLIF(yr.year_revenue - py.year_revenue, 0) AS driver_share
FROM kpis k JOIN yr USING (year) LEFT JOIN yr py ON py.year = k.year - 1
WINDOW w AS (PARTITION BY k.customer_group, k.status ORDER BY k.year)
)"""

REVENUE_CHANGE_DRIVERS_SQL = _DRIVERS_CTE + "\nSELECT * FROM drivers\n"

LIFECYCLE_KPIS_LONG_SQL = _KPI_CTE + """
SELECT year, customer_group, status, 'total_customer' AS metric, CAST(customers AS DOUBLE) AS value FROM kpis
UNION ALL SELECT year, customer_group, status, 'frequency', avg_frequency FROM kpis
UNION ALL SELECT year, customer_group, status, 'aov', avg_aov FROM kpis
"""

LIFECYCLE_REPORT_SQL = _DRIVERS_CTE + """,
placed AS (
  SELECT *, CASE customer_group WHEN 'High only' THEN 0 WHEN 'High overlap medium' THEN 1
                                WHEN 'High overlap low' THEN 2 ELSE 3 END AS group_order,
         CASE status WHEN 'Old customer' THEN 0 WHEN 'New customer' THEN 1 ELSE 2 END AS status_order
  FROM kpis
)
SELECT year, customer_group, status, group_order, status_order,
       ROW_NUMBER() OVER (ORDER BY year, group_order, status_order) AS sort_rank, customers, customers_change,
       avg_frequency, avg_frequency_change, avg_aov, avg_aov_change, p.high_revenue, high_profit, revenue_share,
       revenue_change, revenue_pct_change, year_total_change, driver_share
FROM placed p JOIN drivers d USING (year, customer_group, status)
"""

HIGH_VALUE_GROUP_SUMMARY_SQL = _PANEL_CTE + """,
g AS (
  SELECT year, customer_group, SUM(high_profit) AS high_profit,
         SUM(SUM(high_profit)) OVER (PARTITION BY year) AS total_high_profit
  FROM panel GROUP BY 1, 2
), f AS (SELECT * FROM g WHERE total_high_profit > 0)
SELECT year, customer_group, high_profit, total_high_profit,
       CASE customer_group WHEN 'High only' THEN 0 WHEN 'High overlap medium' THEN 1
                           WHEN 'High overlap low' THEN 2 WHEN 'High + medium + low' THEN 3 ELSE 99 END AS group_order,
       CASE WHEN total_high_profit = 0 THEN 0 ELSE high_profit / total_high_profit END AS profit_share,
       LAG(high_profit) OVER w AS prev_high_profit, high_profit - LAG(high_profit) OVER w AS high_profit_change,
       (high_profit - LAG(high_profit) OVER w) / NULLIF(LAG(high_profit) OVER w, 0) AS pct_change_vs_last_year,
       (high_profit - LAG(high_profit) OVER w) / NULLIF(total_high_profit, 0) AS pct_contribute_to_year_change
FROM f WINDOW w AS (PARTITION BY customer_group ORDER BY year)
"""

_HC_LINES_CTE = "WITH" + TIERED_LINES_CTE + """,
hc AS (
  SELECT * FROM tiered WHERE customer_id IN (SELECT customer_id FROM tiered WHERE price_tier = 'High'
                                             AND customer_id IS NOT NULL)
)"""

HIGH_CUSTOMER_LINES_SQL = _HC_LINES_CTE + """
SELECT order_id, product_id, customer_id, order_date, tier_price, price_tier, quantity, net_revenue, cogs_value,
       gross_margin FROM hc
"""

ORDER_MIX_BY_BUCKET_SQL = _HC_LINES_CTE + """
SELECT price_tier, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(quantity) AS BIGINT) AS quantity, COALESCE(SUM(net_revenue), 0) AS net_revenue,
       COALESCE(SUM(gross_margin), 0) AS gross_margin
FROM hc GROUP BY price_tier
"""

ORDER_MIX_BY_PRODUCT_SQL = _HC_LINES_CTE + """
SELECT product_id, tier_price, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines,
       COUNT(DISTINCT customer_id) AS customers, CAST(SUM(quantity) AS BIGINT) AS quantity,
       COALESCE(SUM(net_revenue), 0) AS net_revenue, COALESCE(SUM(gross_margin), 0) AS gross_margin
FROM hc GROUP BY product_id, tier_price
"""

_PARETO_CTE = "WITH" + TIERED_LINES_CTE + """,
per AS (
  SELECT t.customer_id, c.gender, c.age_group, COALESCE(SUM(t.net_revenue), 0) AS revenue,
         COALESCE(SUM(t.cogs_value), 0) AS cost
  FROM tiered t JOIN customers c ON t.customer_id = c.customer_id
  WHERE t.price_tier = 'High' AND c.gender IS NOT NULL AND c.age_group IS NOT NULL
  GROUP BY 1, 2, 3
), kept AS (SELECT *, revenue - cost AS profit FROM per WHERE revenue - cost > 0),
pareto AS (
  SELECT customer_id, gender, age_group, revenue, cost, profit,
         ROW_NUMBER() OVER (ORDER BY profit DESC, customer_id) AS rank,
         ROW_NUMBER() OVER (ORDER BY profit DESC, customer_id) / COUNT(*) OVER () AS customer_share,
         SUM(profit) OVER (ORDER BY profit DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum_profit,
         SUM(profit) OVER (ORDER BY profit DESC, customer_id ROWS UNBOUNDED PRECEDING) / SUM(profit) OVER ()
           AS cum_profit_share
  FROM kept
)"""

CUSTOMER_PARETO_SQL = _PARETO_CTE + "\nSELECT * FROM pareto\n"

PARETO_CHECKPOINTS_SQL = _PARETO_CTE + """,
t AS (SELECT * FROM (VALUES (0.01), (0.05), (0.1), (0.2), (0.5), (1.0)) v(customer_share_target)),
r AS (
  SELECT customer_share_target,
         CASE WHEN (SELECT COUNT(*) FROM pareto) = 0 THEN 0
              ELSE GREATEST(CAST(ceil((SELECT COUNT(*) FROM pareto) * customer_share_target) AS BIGINT), 1) END
           AS target_rank
  FROM t
)
SELECT r.customer_share_target, r.target_rank, COALESCE(p.cum_profit_share, 0) AS cum_profit_share
FROM r LEFT JOIN pareto p ON p.rank = r.target_rank
"""

TOP_CUSTOMERS_SQL = _PARETO_CTE + """
SELECT * FROM pareto WHERE rank <= 30
"""

RETENTION_OPPORTUNITY_SQL = _PANEL_CTE + """,
last AS (SELECT MAX(year) AS y FROM panel WHERE status <> 'Dropped customer from last year'),
d AS (
  SELECT year, COUNT(DISTINCT customer_id) AS n FROM panel
  WHERE status = 'Dropped customer from last year' AND year <= (SELECT y FROM last) GROUP BY year
), s AS (
  SELECT (SELECT AVG(n) FROM d) AS avg_dropped_per_year,
         (SELECT AVG(high_revenue) FROM panel WHERE status = 'Old customer') AS old_customer_revenue
)
SELECT 'avg_dropped_per_year' AS metric, avg_dropped_per_year AS value FROM s
UNION ALL SELECT 'customers_retained', avg_dropped_per_year * 0.15 FROM s
UNION ALL SELECT 'old_customer_revenue', old_customer_revenue FROM s
UNION ALL SELECT 'revenue_opportunity', avg_dropped_per_year * 0.15 * old_customer_revenue FROM s
"""

CROSS_SELL_OPPORTUNITY_SQL = _PANEL_CTE + """,
a AS (SELECT * FROM panel WHERE status <> 'Dropped customer from last year'),
s AS (
  SELECT CAST(COUNT(DISTINCT customer_id) FILTER (WHERE customer_group = 'High only') AS DOUBLE) AS n,
         AVG(frequency) FILTER (WHERE customer_group <> 'High only')
           - AVG(frequency) FILTER (WHERE customer_group = 'High only') AS frequency_gap,
         AVG(aov) FILTER (WHERE customer_group <> 'High only')
           - AVG(aov) FILTER (WHERE customer_group = 'High only') AS aov_gap,
         AVG(high_revenue) FILTER (WHERE customer_group <> 'High only')
           - AVG(high_revenue) FILTER (WHERE customer_group = 'High only') AS revenue_gap
  FROM a
)
SELECT 'high_only_customers' AS metric, n AS value FROM s
UNION ALL SELECT 'frequency_gap', frequency_gap FROM s
UNION ALL SELECT 'aov_gap', aov_gap FROM s
UNION ALL SELECT 'revenue_opportunity', n * 0.10 * revenue_gap FROM s
"""

CUSTOMER_STATUS_FACTORS_SQL = _PANEL_CTE + """,
exp AS (
  SELECT o.order_id, o.customer_id, o.order_date,
         o.order_id IN (SELECT order_id FROM order_returns) AS is_returned,
         COALESCE((SELECT BOOL_OR(l.promo_id IS NOT NULL) FROM order_lines l WHERE l.order_id = o.order_id), FALSE)
           AS has_promo,
         (SELECT AVG(s.ship_date - o.order_date) FROM shipments s WHERE s.order_id = o.order_id) AS shipping_time,
         (SELECT AVG(r.rating) FROM reviews r WHERE r.order_id = o.order_id) AS avg_rating
  FROM shop_orders o
), metrics AS (
  SELECT customer_id, CAST(year(order_date) AS INTEGER) AS year,
         COUNT(*) FILTER (WHERE is_returned) / COUNT(*) AS return_rate,
         COUNT(*) FILTER (WHERE has_promo) / COUNT(*) AS promo_rate,
         AVG(shipping_time) AS avg_shipping_time, AVG(avg_rating) AS avg_rating
  FROM exp WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
)
SELECT p.status AS customer_status, AVG(m.return_rate) AS Return_Rate, AVG(m.avg_rating) AS Avg_Review,
       AVG(m.avg_shipping_time) AS Avg_Shipping_Time, AVG(m.promo_rate) AS Promo_Rate
FROM panel p JOIN metrics m ON m.customer_id = p.customer_id
 AND m.year = CASE WHEN p.status = 'Dropped customer from last year' THEN p.year - 1 ELSE p.year END
GROUP BY p.status
"""

_NEW_ORDERS_CTE = _PANEL_CTE + """,
new_orders AS (
  SELECT o.order_source, CAST(year(o.order_date) AS INTEGER) AS year, COUNT(*) AS total_orders
  FROM shop_orders o
  WHERE o.order_date IS NOT NULL AND o.customer_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM panel p WHERE p.customer_id = o.customer_id AND p.year = year(o.order_date)
                AND p.status = 'New customer')
  GROUP BY 1, 2
)"""

NEW_CUSTOMER_ORDERS_SQL = _NEW_ORDERS_CTE + "\nSELECT * FROM new_orders\n"

TRAFFIC_CONVERSION_SQL = _NEW_ORDERS_CTE + """,
ts AS (
  SELECT traffic_source, CAST(year(date) AS INTEGER) AS year, CAST(COALESCE(SUM(sessions), 0) AS BIGINT) AS total_sessions,
         SUM(bounce_rate * sessions) FILTER (WHERE bounce_rate IS NOT NULL)
           / NULLIF(SUM(sessions) FILTER (WHERE bounce_rate IS NOT NULL), 0) AS avg_bounce_rate
  FROM web_traffic GROUP BY 1, 2
)
SELECT ts.year, ts.traffic_source, ts.total_sessions, CAST(COALESCE(n.total_orders, 0) AS BIGINT) AS total_orders,
       COALESCE(n.total_orders, 0) / NULLIF(ts.total_sessions, 0) AS conversion_rate, ts.avg_bounce_rate
FROM ts LEFT JOIN new_orders n ON n.order_source = ts.traffic_source AND n.year = ts.year
"""
