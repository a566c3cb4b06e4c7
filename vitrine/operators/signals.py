"""Daily sales series and the eleven daily signal tables that feed the forecast model.

Each signal table is a distributed aggregation of a raw table by day. The results have
one row per day, so everything after that point is bounded by the calendar length
(about 4,000 days for ten years of history), however large the raw tables grow.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import safe_share, sum_or_zero
from vitrine.operators.facts import unique_side

DEFAULT_REQUESTED = (dt.date(2023, 1, 1), dt.date(2024, 7, 1))

# Category, status, channel and source values the signals count, as they appear in the data.
ITEM_CATEGORIES = [("streetwear", "Streetwear"), ("outdoor", "Outdoor"), ("casual", "Casual")]
ORDER_KINDS = [
    ("returned", "order_status", "returned"),
    ("cancelled", "order_status", "cancelled"),
    ("mobile", "device_type", "mobile"),
    ("credit_card", "payment_method", "credit_card"),
    ("paid_search", "order_source", "paid_search"),
    ("organic_search", "order_source", "organic_search"),
    ("social", "order_source", "social_media"),
    ("email", "order_source", "email_campaign"),
]
REGIONS = [("east", "East"), ("central", "Central"), ("west", "West")]
TRAFFIC_SOURCES = ["organic_search", "paid_search", "social_media", "email_campaign", "referral", "direct"]
TRAFFIC_SHARE_SOURCES = ["organic_search", "paid_search", "social_media", "email_campaign"]
PROMO_KINDS = [
    ("percentage_promo_count", "promo_type", "percentage"),
    ("fixed_promo_count", "promo_type", "fixed"),
    ("stackable_promo_count", "stackable_flag", 1),
    ("promo_online_count", "promo_channel", "online"),
    ("promo_all_channel_count", "promo_channel", "all_channels"),
    ("promo_email_count", "promo_channel", "email"),
    ("promo_social_count", "promo_channel", "social_media"),
    ("promo_streetwear_count", "applicable_category", "Streetwear"),
    ("promo_outdoor_count", "applicable_category", "Outdoor"),
]
INVENTORY_SUMS = [("stock_on_hand", "stock_on_hand"), ("units_received", "units_received"),
                  ("inv_units_sold", "units_sold"), ("stockout_days", "stockout_days")]
INVENTORY_MEANS = ["days_of_supply", "fill_rate", "stockout_flag", "overstock_flag", "reorder_flag",
                   "sell_through_rate"]


def _d(c: Column, name: str) -> Column:
    return c.cast("double").alias(name)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


# ----------------------------------------------------------------------------------------
# Sales series and calendars


def daily_line_totals(fact: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Order lines summed by order date and ``keys``: the one pass over the lines that the
    daily sales series and the daily item mix share.

    ``date, *keys, revenue, cogs, units, discount_amount, payment_value_proxy``. Sums skip
    NULLs and stay NULL when every value is NULL, so summing these rows again over some
    keys gives the same result as summing the lines. The output has at most one row per
    day and key value, whatever the number of lines.
    """
    keys = list(keys or [])
    both = F.col("unit_price").isNotNull() & F.col("discount_amount").isNotNull()
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(F.col("order_date").alias("date"), *keys)
            .agg(F.sum("net_revenue").alias("revenue"), F.sum("cogs_value").alias("cogs"),
                 F.sum("quantity").alias("units"), F.sum("discount_amount").alias("discount_amount"),
                 F.sum(F.when(both, F.col("quantity") * F.col("unit_price") - F.col("discount_amount")))
                 .alias("payment_value_proxy")))


def series_from_totals(totals: DataFrame, series_col: str | None = None) -> DataFrame:
    """Daily net revenue and cost per series on a gap-free calendar shared by all series.

    ``totals`` is ``daily_line_totals`` by ``series_col`` (or by any finer keys). Without
    ``series_col`` there is one series, ``'all'``. With it, each non-NULL value is a
    series, and lines without a value belong to none. The calendar runs from the first
    to the last order date of all lines.
    """
    key = F.lit("all") if series_col is None else F.col(series_col)
    daily = (totals.groupBy(key.cast("string").alias("series_id"), "date")
             .agg(sum_or_zero("revenue").cast("double").alias("revenue"),
                  sum_or_zero("cogs").cast("double").alias("cogs")))
    bounds = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    known = daily.where(F.col("series_id").isNotNull())
    series = known.select("series_id").distinct()
    grid = series.crossJoin(F.broadcast(bounds)).select("series_id", F.explode(F.sequence("lo", "hi")).alias("date"))
    out = grid.join(known, ["series_id", "date"], "left")
    return out.select("series_id", "date", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                      F.coalesce("cogs", F.lit(0.0)).alias("cogs"))


def daily_sales_series(fact: DataFrame, series_col: str | None = None) -> DataFrame:
    """Daily net revenue and cost per series (see ``series_from_totals``), from the line fact.

    Lines are aggregated once, by day and series value; the calendar bounds and the
    series list come from that aggregate.
    """
    return series_from_totals(daily_line_totals(fact, [series_col] if series_col else []), series_col)


def requested_dates(spark: SparkSession, start: dt.date = DEFAULT_REQUESTED[0],
                    end: dt.date = DEFAULT_REQUESTED[1]) -> DataFrame:
    """The requested forecast dates, both ends included."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))


def date_spine(series: DataFrame, requested: tuple[dt.date, dt.date] = DEFAULT_REQUESTED) -> DataFrame:
    """History calendar of each series joined with the requested dates, each date once per series."""
    start, end = requested
    bounds = series.groupBy("series_id").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    req = bounds.select("series_id", "_lo", "_hi", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"),
                        F.lit(True).alias("is_requested"))
    hist = series.select("series_id", "date").join(bounds, "series_id")
    dates = hist.join(req, ["series_id", "date", "_lo", "_hi"], "full")
    return dates.select("series_id", "date",
                        ((F.col("date") >= F.col("_lo")) & (F.col("date") <= F.col("_hi"))).alias("is_history"),
                        F.coalesce("is_requested", F.lit(False)).alias("is_requested"))


# ----------------------------------------------------------------------------------------
# The eleven daily signal tables


def daily_item_mix(fact: DataFrame) -> DataFrame:
    """Units, discounts, a payment proxy and units by category, per order date."""
    return item_mix_from_totals(daily_line_totals(fact, ["category"]))


def item_mix_from_totals(totals: DataFrame) -> DataFrame:
    """``daily_item_mix`` from ``daily_line_totals`` by category (one small row per day and category)."""
    aggs = [sum_or_zero("units").alias("units"),
            sum_or_zero("discount_amount").alias("discount_amount"),
            sum_or_zero("payment_value_proxy").alias("payment_value_proxy")]
    aggs += [sum_or_zero(F.when(F.col("category") == value, F.col("units"))).alias(f"{name}_units")
             for name, value in ITEM_CATEGORIES]
    per = totals.groupBy("date").agg(*aggs)
    cols = [_d(F.col(c), c) for c in ["units", "discount_amount", "payment_value_proxy"]]
    cols += [_d(F.col(f"{n}_units"), f"{n}_units") for n, _ in ITEM_CATEGORIES]
    cols += [_d(safe_share(F.col(f"{n}_units"), F.col("units")), f"{n}_unit_share") for n, _ in ITEM_CATEGORIES]
    return per.select("date", *cols)


def daily_order_mix(shop_orders: DataFrame) -> DataFrame:
    """Orders, distinct customers, and counts and shares of order kinds, per order date."""
    orders = shop_orders.where(F.col("order_date").isNotNull())
    aggs = [F.count(F.lit(1)).alias("order_count"), F.count_distinct("customer_id").alias("customer_count")]
    aggs += [_count_if(F.col(col) == value).alias(f"{name}_orders") for name, col, value in ORDER_KINDS]
    per = orders.groupBy(F.col("order_date").alias("date")).agg(*aggs)
    cols = [_d(F.col("order_count"), "order_count"), _d(F.col("customer_count"), "customer_count")]
    cols += [_d(F.col(f"{n}_orders"), f"{n}_orders") for n, _, _ in ORDER_KINDS]
    cols += [_d(safe_share(F.col(f"{n}_orders"), F.col("order_count")), f"{n}_share") for n, _, _ in ORDER_KINDS]
    return per.select("date", *cols)


def daily_region_mix(shop_orders: DataFrame, zip_regions: DataFrame) -> DataFrame:
    """Orders from East, Central and West per order date, with shares of those three.

    Adaptive execution broadcasts the zip lookup when its measured size allows.
    """
    zips = unique_side(zip_regions.select("zip", "region"), ["zip"], "zip_regions")
    orders = shop_orders.where(F.col("order_date").isNotNull()).select("order_date", "zip") \
        .join(zips, "zip", "left")
    per = orders.groupBy(F.col("order_date").alias("date")).agg(
        *[_count_if(F.col("region") == value).alias(f"{name}_orders") for name, value in REGIONS])
    three = reduce(lambda a, b: a + b, [F.col(f"{n}_orders") for n, _ in REGIONS])
    cols = [_d(F.col(f"{n}_orders"), f"{n}_orders") for n, _ in REGIONS]
    cols += [_d(safe_share(F.col(f"{n}_orders"), three), f"{n}_region_share") for n, _ in REGIONS]
    return per.select("date", *cols)


def _orders_with_date(shop_orders: DataFrame) -> DataFrame:
    return unique_side(shop_orders.select("order_id", "order_date"), ["order_id"], "shop_orders") \
        .where(F.col("order_date").isNotNull())


def daily_payments(payments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Sum of payments and mean instalment count, by order date."""
    rows = payments.join(_orders_with_date(shop_orders), "order_id", "inner")
    return rows.groupBy(F.col("order_date").alias("date")).agg(
        _d(sum_or_zero("payment_value"), "payment_value"), _d(F.avg("installments"), "mean_installments"))


def daily_shipments(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Shipping fees and mean delivery days, by order date."""
    rows = shipments.join(_orders_with_date(shop_orders), "order_id", "inner")
    return rows.groupBy(F.col("order_date").alias("date")).agg(
        _d(sum_or_zero("shipping_fee"), "shipping_fee"),
        _d(F.avg(F.datediff("delivery_date", "ship_date")), "avg_delivery_days"))


def daily_returns(order_returns: DataFrame) -> DataFrame:
    """Returns per return date: count, quantity, refunds and two reasons with shares."""
    per = order_returns.groupBy(F.col("return_date").alias("date")).agg(
        F.count(F.lit(1)).alias("return_count"),
        sum_or_zero("return_quantity").alias("return_qty"),
        sum_or_zero("refund_amount").alias("refund_amount"),
        _count_if(F.col("return_reason") == "late_delivery").alias("late_delivery_returns"),
        _count_if(F.col("return_reason") == "wrong_size").alias("wrong_size_returns"))
    return per.where(F.col("date").isNotNull()).select(
        "date", _d(F.col("return_count"), "return_count"), _d(F.col("return_qty"), "return_qty"),
        _d(F.col("refund_amount"), "refund_amount"),
        _d(F.col("late_delivery_returns"), "late_delivery_returns"),
        _d(safe_share(F.col("late_delivery_returns"), F.col("return_count")), "late_delivery_share"),
        _d(F.col("wrong_size_returns"), "wrong_size_returns"),
        _d(safe_share(F.col("wrong_size_returns"), F.col("return_count")), "wrong_size_share"))


def daily_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews per review date: count, mean rating, ratings of 2 or less and their share."""
    per = reviews.groupBy(F.col("review_date").alias("date")).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("rating_mean"),
        _count_if(F.col("rating") <= 2).alias("low_rating_count"))
    return per.where(F.col("date").isNotNull()).select(
        "date", _d(F.col("review_count"), "review_count"), _d(F.col("rating_mean"), "rating_mean"),
        _d(F.col("low_rating_count"), "low_rating_count"),
        _d(safe_share(F.col("low_rating_count"), F.col("review_count")), "low_rating_share"))


def daily_signups(customers: DataFrame) -> DataFrame:
    """Signups per signup date, with female and social-media counts and shares."""
    per = customers.where(F.col("signup_date").isNotNull()).groupBy(F.col("signup_date").alias("date")).agg(
        F.count(F.lit(1)).alias("signup_count"),
        _count_if(F.col("gender") == "Female").alias("female_signups"),
        _count_if(F.col("acquisition_channel") == "social_media").alias("social_signups"))
    return per.select(
        "date", _d(F.col("signup_count"), "signup_count"), _d(F.col("female_signups"), "female_signups"),
        _d(safe_share(F.col("female_signups"), F.col("signup_count")), "female_signup_share"),
        _d(F.col("social_signups"), "social_signups"),
        _d(safe_share(F.col("social_signups"), F.col("signup_count")), "social_signup_share"))


def daily_promotions(promotions: DataFrame) -> DataFrame:
    """Active promotions per day, ends included; a promotion that ends before it starts is never active."""
    days = (promotions.where(F.col("start_date") <= F.col("end_date"))
            .withColumn("date", F.explode(F.sequence("start_date", "end_date"))))
    aggs = [F.count(F.lit(1)).alias("active_promo_count"), sum_or_zero("discount_value").alias("promo_discount_value")]
    aggs += [_count_if(F.col(col) == value).alias(name) for name, col, value in PROMO_KINDS]
    per = days.groupBy("date").agg(*aggs)
    names = ["active_promo_count", "promo_discount_value"] + [n for n, _, _ in PROMO_KINDS]
    return per.select("date", *[_d(F.col(n), n) for n in names])


def inventory_snapshots(inventory: DataFrame) -> DataFrame:
    """Per snapshot date: stock sums and means of the rate and flag columns."""
    aggs = [sum_or_zero(src).alias(name) for name, src in INVENTORY_SUMS]
    aggs += [F.avg(c).alias(c) for c in INVENTORY_MEANS]
    return inventory.groupBy(F.col("snapshot_date").alias("date")).agg(*aggs)


def carry_forward(calendar: DataFrame, snapshots: DataFrame, columns: list[str]) -> DataFrame:
    """Each calendar day takes each column from the latest snapshot on or before it.

    A NULL snapshot value carries the earlier value; days before the first snapshot get 0.
    The window runs over days, so it is bounded by the calendar length.
    """
    marked_snap = snapshots.select("date", F.lit(0).alias("_cal"), *columns)
    marked_cal = calendar.select("date", F.lit(1).alias("_cal"), *[F.lit(None).cast("double").alias(c) for c in columns])
    rows = marked_snap.unionByName(marked_cal)
    w = Window.orderBy("date", "_cal").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.select("date", "_cal", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in columns])
    return filled.where(F.col("_cal") == 1).select(
        "date", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])


def daily_inventory(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inventory snapshot totals and means carried forward to every calendar day."""
    names = [n for n, _ in INVENTORY_SUMS] + INVENTORY_MEANS
    return carry_forward(calendar, inventory_snapshots(inventory), names)


def forward_fill(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Total stock on hand per day, from the latest snapshot on or before it (0 before the first)."""
    stock = inventory.groupBy(F.col("snapshot_date").alias("date")).agg(
        sum_or_zero("stock_on_hand").cast("double").alias("stock_on_hand"))
    return carry_forward(calendar, stock, ["stock_on_hand"]).select(
        "date", F.col("stock_on_hand").cast("bigint").alias("stock_on_hand"))


def daily_web_traffic(web_traffic: DataFrame) -> DataFrame:
    """Sessions, visitors, views, unweighted mean bounce and duration, sessions per source and shares."""
    aggs = [sum_or_zero("sessions").alias("sessions"), sum_or_zero("unique_visitors").alias("unique_visitors"),
            sum_or_zero("page_views").alias("page_views"), F.avg("bounce_rate").alias("bounce_rate"),
            F.avg("avg_session_duration_sec").alias("avg_session_duration")]
    aggs += [sum_or_zero(F.when(F.col("traffic_source") == s, F.col("sessions"))).alias(f"{s}_sessions")
             for s in TRAFFIC_SOURCES]
    per = web_traffic.groupBy("date").agg(*aggs)
    names = ["sessions", "unique_visitors", "page_views", "bounce_rate", "avg_session_duration"]
    names += [f"{s}_sessions" for s in TRAFFIC_SOURCES]
    cols = [_d(F.col(n), n) for n in names]
    cols += [_d(safe_share(F.col(f"{s}_sessions"), F.col("sessions")), f"web_{s}_share")
             for s in TRAFFIC_SHARE_SOURCES]
    return per.where(F.col("date").isNotNull()).select("date", *cols)


# ----------------------------------------------------------------------------------------
# The signal matrix and calendar profiles


def signal_tables(tables, line_totals: DataFrame, calendar: DataFrame) -> list[DataFrame]:
    """The eleven daily signal tables, in matrix order. ``line_totals`` is
    ``daily_line_totals`` by category, shared with the sales series."""
    return [
        item_mix_from_totals(line_totals),
        daily_order_mix(tables.shop_orders),
        daily_region_mix(tables.shop_orders, tables.zip_regions),
        daily_payments(tables.payments, tables.shop_orders),
        daily_shipments(tables.shipments, tables.shop_orders),
        daily_returns(tables.order_returns),
        daily_reviews(tables.reviews),
        daily_signups(tables.customers),
        daily_promotions(tables.promotions),
        daily_inventory(tables.inventory, calendar),
        daily_web_traffic(tables.web_traffic),
    ]


def signal_names(signal_dfs: list[DataFrame]) -> list[str]:
    return [c for df in signal_dfs for c in df.columns if c != "date"]


def daily_signal_wide(calendar: DataFrame, signal_dfs: list[DataFrame]) -> DataFrame:
    """All daily signals side by side on the calendar, one column each, gaps 0."""
    out = calendar.select("date")
    for df in signal_dfs:
        out = out.join(df, "date", "left")
    names = signal_names(signal_dfs)
    return out.select("date", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names])


def as_map(names: list[str]) -> Column:
    """Named double columns as one ``map<string,double>`` in the given order."""
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.col(n).cast("double") for n in names]))


def daily_signal_matrix(wide: DataFrame, names: list[str]) -> DataFrame:
    return wide.select("date", as_map(names).alias("signals"))


def calendar_profiles(daily: DataFrame, names: list[str], cutoff: dt.date | None = None) -> DataFrame:
    """Means of ``names`` by (month, day of month) as profile 'md' and by (month, weekday) as 'mwd'.

    Weekday is Monday 0. Only days up to ``cutoff`` count, when it is given.
    """
    rows = daily if cutoff is None else daily.where(F.col("date") <= F.lit(cutoff))
    keys = [c for c in ["series_id"] if c in rows.columns]
    means = [F.avg(n).alias(n) for n in names]
    md = rows.groupBy(*keys, F.month("date").alias("month"), F.dayofmonth("date").alias("slot")).agg(*means) \
        .withColumn("profile", F.lit("md"))
    mwd = rows.groupBy(*keys, F.month("date").alias("month"), F.weekday("date").alias("slot")).agg(*means) \
        .withColumn("profile", F.lit("mwd"))
    return md.unionByName(mwd).select(*keys, "profile", F.col("month").cast("int"), F.col("slot").cast("int"),
                                      *names)


# Reference SQL (DuckDB, over the raw tables as views) stating what the queries return.

SALES_SERIES_CTE = """
fact AS (
  SELECT o.order_date, p.category,
         l.quantity * l.unit_price - COALESCE(l.discount_amount, 0) AS net_revenue, l.quantity * p.cogs AS cogs_value
  FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN shop_orders o ON l.order_id = o.order_id
), cal AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT MIN(order_date) AS lo, MAX(order_date) AS hi FROM fact WHERE order_date IS NOT NULL) b,
       range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
), daily AS (
  SELECT order_date AS date, COALESCE(SUM(net_revenue), 0) AS revenue, COALESCE(SUM(cogs_value), 0) AS cogs
  FROM fact WHERE order_date IS NOT NULL GROUP BY 1
), series AS (
  SELECT 'all' AS series_id, cal.date, COALESCE(daily.revenue, 0) AS revenue, COALESCE(daily.cogs, 0) AS cogs
  FROM cal LEFT JOIN daily USING (date)
)"""

DAILY_SALES_SERIES_SQL = "WITH" + SALES_SERIES_CTE + "\nSELECT * FROM series\n"

CATEGORY_SERIES_CTE = SALES_SERIES_CTE + """,
cd AS (
  SELECT category, order_date AS date, COALESCE(SUM(net_revenue), 0) AS revenue, COALESCE(SUM(cogs_value), 0) AS cogs
  FROM fact WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
), cats AS (SELECT DISTINCT category FROM cd),
cat_series AS (
  SELECT cats.category AS series_id, cal.date, COALESCE(cd.revenue, 0) AS revenue, COALESCE(cd.cogs, 0) AS cogs
  FROM cats CROSS JOIN cal LEFT JOIN cd ON cd.category = cats.category AND cd.date = cal.date
)"""

CATEGORY_SALES_SERIES_SQL = "WITH" + CATEGORY_SERIES_CTE + "\nSELECT * FROM cat_series\n"

DATE_SPINE_SQL = "WITH" + SALES_SERIES_CTE + """,
req AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2024-07-02', INTERVAL 1 DAY) r(d)),
b AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM cal),
dates AS (SELECT date FROM cal UNION SELECT date FROM req)
SELECT dates.date, dates.date BETWEEN b.lo AND b.hi AS is_history, dates.date IN (SELECT date FROM req) AS is_requested
FROM dates, b
"""

DAILY_ITEM_MIX_SQL = """
WITH f AS (
  SELECT o.order_date AS date, l.quantity, l.unit_price, l.discount_amount, p.category
  FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id
  JOIN shop_orders o ON l.order_id = o.order_id WHERE o.order_date IS NOT NULL
), a AS (
  SELECT date, CAST(SUM(quantity) AS DOUBLE) AS units, COALESCE(SUM(discount_amount), 0) AS discount_amount,
         COALESCE(SUM(quantity * unit_price - discount_amount)
                  FILTER (WHERE unit_price IS NOT NULL AND discount_amount IS NOT NULL), 0) AS payment_value_proxy,
         CAST(COALESCE(SUM(quantity) FILTER (WHERE category = 'Streetwear'), 0) AS DOUBLE) AS streetwear_units,
         CAST(COALESCE(SUM(quantity) FILTER (WHERE category = 'Outdoor'), 0) AS DOUBLE) AS outdoor_units,
         CAST(COALESCE(SUM(quantity) FILTER (WHERE category = 'Casual'), 0) AS DOUBLE) AS casual_units
  FROM f GROUP BY date
)
SELECT *, CASE WHEN abs(units) <= 1e-9 THEN 0 ELSE streetwear_units / units END AS streetwear_unit_share,
       CASE WHEN abs(units) <= 1e-9 THEN 0 ELSE outdoor_units / units END AS outdoor_unit_share,
       CASE WHEN abs(units) <= 1e-9 THEN 0 ELSE casual_units / units END AS casual_unit_share
FROM a
"""

DAILY_ORDER_MIX_SQL = """
WITH a AS (
  SELECT order_date AS date, CAST(COUNT(*) AS DOUBLE) AS order_count,
         CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS customer_count,
         CAST(COUNT(*) FILTER (WHERE order_status = 'returned') AS DOUBLE) AS returned_orders,
         CAST(COUNT(*) FILTER (WHERE order_status = 'cancelled') AS DOUBLE) AS cancelled_orders,
         CAST(COUNT(*) FILTER (WHERE device_type = 'mobile') AS DOUBLE) AS mobile_orders,
         CAST(COUNT(*) FILTER (WHERE payment_method = 'credit_card') AS DOUBLE) AS credit_card_orders,
         CAST(COUNT(*) FILTER (WHERE order_source = 'paid_search') AS DOUBLE) AS paid_search_orders,
         CAST(COUNT(*) FILTER (WHERE order_source = 'organic_search') AS DOUBLE) AS organic_search_orders,
         CAST(COUNT(*) FILTER (WHERE order_source = 'social_media') AS DOUBLE) AS social_orders,
         CAST(COUNT(*) FILTER (WHERE order_source = 'email_campaign') AS DOUBLE) AS email_orders
  FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT *, returned_orders / order_count AS returned_share, cancelled_orders / order_count AS cancelled_share,
       mobile_orders / order_count AS mobile_share, credit_card_orders / order_count AS credit_card_share,
       paid_search_orders / order_count AS paid_search_share, organic_search_orders / order_count AS organic_search_share,
       social_orders / order_count AS social_share, email_orders / order_count AS email_share
FROM a
"""

DAILY_REGION_MIX_SQL = """
WITH a AS (
  SELECT o.order_date AS date,
         CAST(COUNT(*) FILTER (WHERE z.region = 'East') AS DOUBLE) AS east_orders,
         CAST(COUNT(*) FILTER (WHERE z.region = 'Central') AS DOUBLE) AS central_orders,
         CAST(COUNT(*) FILTER (WHERE z.region = 'West') AS DOUBLE) AS west_orders
  FROM shop_orders o LEFT JOIN zip_regions z ON o.zip = z.zip WHERE o.order_date IS NOT NULL GROUP BY 1
)
SELECT *,
  CASE WHEN east_orders + central_orders + west_orders = 0 THEN 0
       ELSE east_orders / (east_orders + central_orders + west_orders) END AS east_region_share,
  CASE WHEN east_orders + central_orders + west_orders = 0 THEN 0
       ELSE central_orders / (east_orders + central_orders + west_orders) END AS central_region_share,
  CASE WHEN east_orders + central_orders + west_orders = 0 THEN 0
       ELSE west_orders / (east_orders + central_orders + west_orders) END AS west_region_share
FROM a
"""

DAILY_PAYMENTS_SQL = """
SELECT o.order_date AS date, COALESCE(SUM(p.payment_value), 0) AS payment_value,
       AVG(p.installments) AS mean_installments
FROM payments p JOIN shop_orders o ON p.order_id = o.order_id WHERE o.order_date IS NOT NULL GROUP BY 1
"""

DAILY_SHIPMENTS_SQL = """
SELECT o.order_date AS date, COALESCE(SUM(s.shipping_fee), 0) AS shipping_fee,
       AVG(s.delivery_date - s.ship_date) AS avg_delivery_days
FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id WHERE o.order_date IS NOT NULL GROUP BY 1
"""

DAILY_RETURNS_SQL = """
WITH a AS (
  SELECT return_date AS date, CAST(COUNT(*) AS DOUBLE) AS return_count,
         CAST(SUM(return_quantity) AS DOUBLE) AS return_qty, COALESCE(SUM(refund_amount), 0) AS refund_amount,
         CAST(COUNT(*) FILTER (WHERE return_reason = 'late_delivery') AS DOUBLE) AS late_delivery_returns,
         CAST(COUNT(*) FILTER (WHERE return_reason = 'wrong_size') AS DOUBLE) AS wrong_size_returns
  FROM order_returns GROUP BY 1
)
SELECT date, return_count, return_qty, refund_amount, late_delivery_returns,
       late_delivery_returns / return_count AS late_delivery_share, wrong_size_returns,
       wrong_size_returns / return_count AS wrong_size_share
FROM a
"""

DAILY_REVIEWS_SQL = """
SELECT review_date AS date, CAST(COUNT(*) AS DOUBLE) AS review_count, AVG(rating) AS rating_mean,
       CAST(COUNT(*) FILTER (WHERE rating <= 2) AS DOUBLE) AS low_rating_count,
       COUNT(*) FILTER (WHERE rating <= 2) / COUNT(*) AS low_rating_share
FROM reviews GROUP BY 1
"""

DAILY_SIGNUPS_SQL = """
SELECT signup_date AS date, CAST(COUNT(*) AS DOUBLE) AS signup_count,
       CAST(COUNT(*) FILTER (WHERE gender = 'Female') AS DOUBLE) AS female_signups,
       COUNT(*) FILTER (WHERE gender = 'Female') / COUNT(*) AS female_signup_share,
       CAST(COUNT(*) FILTER (WHERE acquisition_channel = 'social_media') AS DOUBLE) AS social_signups,
       COUNT(*) FILTER (WHERE acquisition_channel = 'social_media') / COUNT(*) AS social_signup_share
FROM customers WHERE signup_date IS NOT NULL GROUP BY 1
"""

DAILY_PROMOTIONS_SQL = """
WITH d AS (
  SELECT CAST(r.d AS DATE) AS date, p.*
  FROM promotions p, range(p.start_date, p.end_date + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
  WHERE p.start_date <= p.end_date
)
SELECT date, CAST(COUNT(*) AS DOUBLE) AS active_promo_count, SUM(discount_value) AS promo_discount_value,
       CAST(COUNT(*) FILTER (WHERE promo_type = 'percentage') AS DOUBLE) AS percentage_promo_count,
       CAST(COUNT(*) FILTER (WHERE promo_type = 'fixed') AS DOUBLE) AS fixed_promo_count,
       CAST(COUNT(*) FILTER (WHERE stackable_flag = 1) AS DOUBLE) AS stackable_promo_count,
       CAST(COUNT(*) FILTER (WHERE promo_channel = 'online') AS DOUBLE) AS promo_online_count,
       CAST(COUNT(*) FILTER (WHERE promo_channel = 'all_channels') AS DOUBLE) AS promo_all_channel_count,
       CAST(COUNT(*) FILTER (WHERE promo_channel = 'email') AS DOUBLE) AS promo_email_count,
       CAST(COUNT(*) FILTER (WHERE promo_channel = 'social_media') AS DOUBLE) AS promo_social_count,
       CAST(COUNT(*) FILTER (WHERE applicable_category = 'Streetwear') AS DOUBLE) AS promo_streetwear_count,
       CAST(COUNT(*) FILTER (WHERE applicable_category = 'Outdoor') AS DOUBLE) AS promo_outdoor_count
FROM d GROUP BY date
"""

DAILY_INVENTORY_SQL = "WITH" + SALES_SERIES_CTE + """,
snap AS (
  SELECT snapshot_date, CAST(SUM(stock_on_hand) AS DOUBLE) AS stock_on_hand,
         CAST(COALESCE(SUM(units_received), 0) AS DOUBLE) AS units_received,
         CAST(SUM(units_sold) AS DOUBLE) AS inv_units_sold, CAST(SUM(stockout_days) AS DOUBLE) AS stockout_days,
         AVG(days_of_supply) AS days_of_supply, AVG(fill_rate) AS fill_rate, AVG(stockout_flag) AS stockout_flag,
         AVG(overstock_flag) AS overstock_flag, AVG(reorder_flag) AS reorder_flag,
         AVG(sell_through_rate) AS sell_through_rate
  FROM inventory GROUP BY snapshot_date
)
SELECT cal.date,
  COALESCE((SELECT stock_on_hand FROM snap WHERE snapshot_date <= cal.date AND stock_on_hand IS NOT NULL
            ORDER BY snapshot_date DESC LIMIT 1), 0) AS stock_on_hand,
  COALESCE((SELECT units_received FROM snap WHERE snapshot_date <= cal.date AND units_received IS NOT NULL
            ORDER BY snapshot_date DESC LIMIT 1), 0) AS units_received,
  COALESCE((SELECT inv_units_sold FROM snap WHERE snapshot_date <= cal.date AND inv_units_sold IS NOT NULL
            ORDER BY snapshot_date DESC LIMIT 1), 0) AS inv_units_sold,
  COALESCE((SELECT stockout_days FROM snap WHERE snapshot_date <= cal.date AND stockout_days IS NOT NULL
            ORDER BY snapshot_date DESC LIMIT 1), 0) AS stockout_days,
  COALESCE((SELECT days_of_supply FROM snap WHERE snapshot_date <= cal.date AND days_of_supply IS NOT NULL
            ORDER BY snapshot_date DESC LIMIT 1), 0) AS days_of_supply,
  COALESCE((SELECT fill_rate FROM snap WHERE snapshot_date <= cal.date AND fill_rate IS NOT NULL
            ORDER BY snapshot_date DESC LIMIT 1), 0) AS fill_rate,
  COALESCE((SELECT stockout_flag FROM snap WHERE snapshot_date <= cal.date AND stockout_flag IS NOT NULL
            ORDER BY snapshot_date DESC LIMIT 1), 0) AS stockout_flag,
  COALESCE((SELECT overstock_flag FROM snap WHERE snapshot_date <= cal.date AND overstock_flag IS NOT NULL
            ORDER BY snapshot_date DESC LIMIT 1), 0) AS overstock_flag,
  COALESCE((SELECT reorder_flag FROM snap WHERE snapshot_date <= cal.date AND reorder_flag IS NOT NULL
            ORDER BY snapshot_date DESC LIMIT 1), 0) AS reorder_flag,
  COALESCE((SELECT sell_through_rate FROM snap WHERE snapshot_date <= cal.date AND sell_through_rate IS NOT NULL
            ORDER BY snapshot_date DESC LIMIT 1), 0) AS sell_through_rate
FROM cal
"""

FORWARD_FILL_SQL = "WITH" + SALES_SERIES_CTE + """,
snap AS (SELECT snapshot_date, SUM(stock_on_hand) AS stock FROM inventory GROUP BY snapshot_date)
SELECT cal.date,
       CAST(COALESCE((SELECT stock FROM snap WHERE snapshot_date <= cal.date ORDER BY snapshot_date DESC LIMIT 1), 0)
            AS BIGINT) AS stock_on_hand
FROM cal
"""

DAILY_WEB_TRAFFIC_SQL = """
WITH a AS (
  SELECT date, CAST(SUM(sessions) AS DOUBLE) AS sessions, CAST(SUM(unique_visitors) AS DOUBLE) AS unique_visitors,
         CAST(SUM(page_views) AS DOUBLE) AS page_views, AVG(bounce_rate) AS bounce_rate,
         AVG(avg_session_duration_sec) AS avg_session_duration,
         CAST(COALESCE(SUM(sessions) FILTER (WHERE traffic_source = 'organic_search'), 0) AS DOUBLE) AS organic_search_sessions,
         CAST(COALESCE(SUM(sessions) FILTER (WHERE traffic_source = 'paid_search'), 0) AS DOUBLE) AS paid_search_sessions,
         CAST(COALESCE(SUM(sessions) FILTER (WHERE traffic_source = 'social_media'), 0) AS DOUBLE) AS social_media_sessions,
         CAST(COALESCE(SUM(sessions) FILTER (WHERE traffic_source = 'email_campaign'), 0) AS DOUBLE) AS email_campaign_sessions,
         CAST(COALESCE(SUM(sessions) FILTER (WHERE traffic_source = 'referral'), 0) AS DOUBLE) AS referral_sessions,
         CAST(COALESCE(SUM(sessions) FILTER (WHERE traffic_source = 'direct'), 0) AS DOUBLE) AS direct_sessions
  FROM web_traffic GROUP BY date
)
SELECT *, CASE WHEN abs(sessions) <= 1e-9 THEN 0 ELSE organic_search_sessions / sessions END AS web_organic_search_share,
       CASE WHEN abs(sessions) <= 1e-9 THEN 0 ELSE paid_search_sessions / sessions END AS web_paid_search_share,
       CASE WHEN abs(sessions) <= 1e-9 THEN 0 ELSE social_media_sessions / sessions END AS web_social_media_share,
       CASE WHEN abs(sessions) <= 1e-9 THEN 0 ELSE email_campaign_sessions / sessions END AS web_email_campaign_share
FROM a
"""

SALES_PROFILES_SQL = "WITH" + SALES_SERIES_CTE + """
SELECT 'md' AS profile, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS slot,
       AVG(revenue) AS revenue_mean, AVG(cogs) AS cogs_mean
FROM series GROUP BY 1, 2, 3
UNION ALL
SELECT 'mwd', CAST(month(date) AS INTEGER), CAST(isodow(date) - 1 AS INTEGER), AVG(revenue), AVG(cogs)
FROM series GROUP BY 1, 2, 3
"""
