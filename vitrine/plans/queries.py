"""Every report, signal and forecast step as a query over one folder of shop tables.

Each function takes ``(spark, base_path)`` and returns a lazy DataFrame with the step's
documented columns. Single-series results leave out the ``series_id`` key; the
operators keep it, so the same steps run for many series at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import baseline, bundles, customers, drivers, explain, facts, features, finance, promotions
from vitrine.operators import segments, signals, stock, survival
from vitrine.plans.shop import ShopJob
from vitrine.session import materialize


def _job(spark: SparkSession, base_path: str) -> ShopJob:
    return ShopJob(spark, base_path)


def _one_series(df: DataFrame) -> DataFrame:
    return df.drop("series_id")


# -- facts and finance -------------------------------------------------------------------

def sales_fact(spark, base_path):
    """One row per order line with catalogue price and cost, order date and money measures."""
    return _job(spark, base_path).fact.select(*facts.SALES_FACT_COLUMNS)


def key_uniqueness_check(spark, base_path):
    """Rows, NULL, distinct and repeated keys of every one-side join key; fails on a repeat."""
    job = _job(spark, base_path)
    report = materialize(facts.key_uniqueness_check(job.tables))
    facts.assert_unique_keys(report)
    return report


def monthly_pnl(spark, base_path):
    return finance.monthly_pnl(_job(spark, base_path).fact)


def cash_in_schedule(spark, base_path):
    t = _job(spark, base_path).tables
    return finance.cash_in_schedule(t.payments, t.shop_orders)


def inventory_cash_out(spark, base_path):
    t = _job(spark, base_path).tables
    return finance.inventory_cash_out(t.inventory, t.products)


def monthly_cash_out(spark, base_path):
    t = _job(spark, base_path).tables
    return finance.monthly_cash_out(finance.inventory_cash_out(t.inventory, t.products))


def financial_summary(spark, base_path):
    return _job(spark, base_path).financial_summary


def annual_summary(spark, base_path):
    return _job(spark, base_path).annual_summary


def active_pnl_periods(spark, base_path):
    return finance.active_pnl_periods(_job(spark, base_path).financial_summary)


def active_pnl_years(spark, base_path):
    return finance.active_pnl_years(_job(spark, base_path).annual_summary)


def cash_flow_periods(spark, base_path):
    return finance.cash_flow_periods(_job(spark, base_path).financial_summary)


def financial_long_extract(spark, base_path):
    return finance.financial_long_extract(_job(spark, base_path).financial_summary)


def overstock_exposure(spark, base_path):
    t = _job(spark, base_path).tables
    return finance.overstock_exposure(finance.inventory_cash_out(t.inventory, t.products))


def report_format(spark, base_path):
    return finance.report_format(_job(spark, base_path).annual_summary)


# -- price tiers and segments ------------------------------------------------------------

def price_thresholds(spark, base_path):
    return _job(spark, base_path).thresholds


def price_bucket(spark, base_path):
    return _job(spark, base_path).tiered.select(*facts.PRICE_BUCKET_COLUMNS)


def price_histogram(spark, base_path):
    return segments.price_histogram(_job(spark, base_path).tables.products)


def share_and_change(spark, base_path):
    return segments.category_share_and_change(_job(spark, base_path).fact)


def price_bucket_summary(spark, base_path):
    return segments.price_bucket_summary(_job(spark, base_path).tiered)


def weighted_gender_allocation(spark, base_path):
    job = _job(spark, base_path)
    return segments.weighted_gender_allocation(job.tiered, job.tables.customers)


def profit_segment_summary(spark, base_path):
    return _job(spark, base_path).segment_summary


def business_order(spark, base_path):
    return segments.business_order(_job(spark, base_path).segment_summary)


def segment_year_pivot(spark, base_path):
    return segments.segment_year_pivot(_job(spark, base_path).segment_summary)


def metric_matrix(spark, base_path):
    """Yearly margin by price tier as a year × tier matrix, for the tier chart."""
    summary = segments.price_bucket_summary(_job(spark, base_path).tiered)
    return segments.metric_matrix(summary, "year", "price_bucket", "profit", ["Low", "Medium", "High"])


# -- High-tier customers -----------------------------------------------------------------

def customer_year_groups(spark, base_path):
    return _job(spark, base_path).groups.select("customer_id", F.col("year").cast("int"), "all_orders",
                                                "all_revenue", "high_orders", "high_revenue", "high_profit",
                                                "customer_group")


def customer_lifecycle(spark, base_path):
    return _job(spark, base_path).panel.select(*customers.PANEL_COLUMNS)


def lifecycle_kpis(spark, base_path):
    return _job(spark, base_path).kpis


def lifecycle_report(spark, base_path):
    return customers.lifecycle_report(materialize(_job(spark, base_path).kpis))


def lifecycle_kpis_long(spark, base_path):
    return customers.lifecycle_kpis_long(_job(spark, base_path).kpis)


def revenue_change_drivers(spark, base_path):
    return customers.revenue_change_drivers(_job(spark, base_path).kpis)


def high_value_group_summary(spark, base_path):
    return customers.high_value_group_summary(_job(spark, base_path).panel)


def group_year_pivot(spark, base_path):
    """High-value groups by year, unfiltered, as one row per group."""
    summary = customers.high_value_group_summary(_job(spark, base_path).panel, positive_years_only=False)
    return customers.group_year_pivot(summary)


def kpi_matrix(spark, base_path):
    return customers.kpi_matrix(_job(spark, base_path).kpis)


def high_customer_lines(spark, base_path):
    return _job(spark, base_path).hc_lines.select(*facts.PRICE_BUCKET_COLUMNS)


def order_mix_by_bucket(spark, base_path):
    return customers.order_mix_by_bucket(_job(spark, base_path).hc_lines)


def order_mix_by_product(spark, base_path):
    return customers.order_mix_by_product(_job(spark, base_path).hc_lines)


def customer_pareto(spark, base_path):
    return _job(spark, base_path).pareto


def pareto_checkpoints(spark, base_path):
    return customers.pareto_checkpoints(_job(spark, base_path).pareto)


def top_customers(spark, base_path):
    return customers.top_customers(_job(spark, base_path).pareto)


def retention_opportunity(spark, base_path):
    return customers.retention_opportunity(_job(spark, base_path).panel)


def cross_sell_opportunity(spark, base_path):
    return customers.cross_sell_opportunity(_job(spark, base_path).panel)


# -- order experience, churn and traffic -------------------------------------------------

def order_experience(spark, base_path):
    return _job(spark, base_path).experience


def customer_year_metrics(spark, base_path):
    return _job(spark, base_path).customer_metrics.withColumn("year", F.col("year").cast("int"))


def customer_status_factors(spark, base_path):
    return _job(spark, base_path).status_factors


def new_customer_orders(spark, base_path):
    return _job(spark, base_path).new_orders


def traffic_summary(spark, base_path):
    return drivers.traffic_summary(_job(spark, base_path).tables.web_traffic)


def traffic_conversion(spark, base_path):
    return _job(spark, base_path).traffic_conversion


def high_customer_categories(spark, base_path):
    job = _job(spark, base_path)
    return drivers.high_customer_categories(job.hc_lines)


def high_customer_promo_sources(spark, base_path):
    job = _job(spark, base_path)
    return drivers.high_customer_promo_sources(job.tables.shop_orders, job.tables.order_lines, job.high_customers)


# -- daily series and signals ------------------------------------------------------------

def daily_sales_series(spark, base_path):
    return _job(spark, base_path).series


def category_sales_series(spark, base_path):
    return _job(spark, base_path).category_series


def date_spine(spark, base_path):
    return _one_series(_job(spark, base_path).spine)


def daily_item_mix(spark, base_path):
    return signals.item_mix_from_totals(_job(spark, base_path).line_totals)


def daily_order_mix(spark, base_path):
    return signals.daily_order_mix(_job(spark, base_path).tables.shop_orders)


def daily_region_mix(spark, base_path):
    t = _job(spark, base_path).tables
    return signals.daily_region_mix(t.shop_orders, t.zip_regions)


def daily_payments(spark, base_path):
    t = _job(spark, base_path).tables
    return signals.daily_payments(t.payments, t.shop_orders)


def daily_shipments(spark, base_path):
    t = _job(spark, base_path).tables
    return signals.daily_shipments(t.shipments, t.shop_orders)


def daily_returns(spark, base_path):
    return signals.daily_returns(_job(spark, base_path).tables.order_returns)


def daily_reviews(spark, base_path):
    return signals.daily_reviews(_job(spark, base_path).tables.reviews)


def daily_signups(spark, base_path):
    return signals.daily_signups(_job(spark, base_path).tables.customers)


def daily_promotions(spark, base_path):
    return signals.daily_promotions(_job(spark, base_path).tables.promotions)


def daily_inventory(spark, base_path):
    job = _job(spark, base_path)
    return signals.daily_inventory(job.tables.inventory, job.calendar)


def daily_web_traffic(spark, base_path):
    return signals.daily_web_traffic(_job(spark, base_path).tables.web_traffic)


def forward_fill(spark, base_path):
    job = _job(spark, base_path)
    return signals.forward_fill(job.tables.inventory, job.calendar)


def daily_signal_matrix(spark, base_path):
    job = _job(spark, base_path)
    return signals.daily_signal_matrix(job.signal_wide, job.signal_names)


def signal_profiles(spark, base_path, cutoff: dt.date | None = None):
    job = _job(spark, base_path)
    prof = job.signal_profiles(cutoff)
    return prof.select("profile", "month", "slot", signals.as_map(job.signal_names).alias("signals"))


def sales_profiles(spark, base_path, cutoff: dt.date | None = None):
    prof = _job(spark, base_path).sales_profiles(cutoff)
    return prof.select("profile", "month", "slot", F.col("revenue").alias("revenue_mean"),
                       F.col("cogs").alias("cogs_mean"))


# -- features ----------------------------------------------------------------------------

def calendar_features(spark, base_path):
    return _one_series(features.calendar_features(_job(spark, base_path).spine))


def fourier_features(spark, base_path):
    return _one_series(features.fourier_features(_job(spark, base_path).spine))


def lag_features(spark, base_path):
    s = _job(spark, base_path).series
    return s.select("date", *features.lag_columns(s))


def rolling_features(spark, base_path):
    s = _job(spark, base_path).series
    s = s.select("*", *features.running_columns(s))
    return s.select("date", *features.rolling_columns(s))


def margin_lag_features(spark, base_path):
    s = _job(spark, base_path).series.withColumn("_margin_ratio", features.margin_ratio())
    return s.select("date", *features.margin_lag_columns(s))


def model_frame(spark, base_path):
    job = _job(spark, base_path)
    return _one_series(features.model_frame(job.frame(), job.feature_names))


def training_matrix(spark, base_path):
    job = _job(spark, base_path)
    return _one_series(features.model_frame(job.training(), job.feature_names))


# -- seasonal baseline -------------------------------------------------------------------

def annual_growth(spark, base_path):
    return _one_series(baseline.annual_growth(_job(spark, base_path).series))


def seasonal_index(spark, base_path):
    out = _one_series(baseline.seasonal_index(_job(spark, base_path).series))
    return out.select("target", F.col("month").cast("int"), F.col("day").cast("int"), "seasonal_index")


def seasonal_trend_forecast(spark, base_path):
    return _one_series(_job(spark, base_path).seasonal_forecast())


def baseline_backtest(spark, base_path):
    return _one_series(baseline.baseline_backtest(_job(spark, base_path).series))


def forecast_metrics(spark, base_path):
    """Errors of the seasonal baseline on the last full year of history."""
    job = _job(spark, base_path)
    last = job.years[1]
    days = job.series.where(F.year("date") == last)
    pred = baseline.seasonal_forecast_long(job.series, days.select("series_id", "date"), job.years, job.base_year)
    return _one_series(baseline.forecast_metrics(baseline.long_targets(days), pred))


def notable_dates(spark, base_path):
    return _one_series(baseline.notable_dates(_job(spark, base_path).seasonal_forecast()))


def category_seasonal_forecast(spark, base_path):
    job = _job(spark, base_path)
    return job.seasonal_forecast(job.category_series)


# -- ridge model, recursive forecast and explanations ------------------------------------


def ridge_fit(spark, base_path):
    return _one_series(_job(spark, base_path).model())


def recursive_forecast(spark, base_path):
    return _job(spark, base_path).refit_forecast.select("date", "revenue", "cogs")


def walk_forward_validation(spark, base_path, cutoffs: list[dt.date] | None = None):
    job = _job(spark, base_path)
    cutoffs = cutoffs or [dt.date(job.holdout_year - 1, 12, 31)]
    return _one_series(job.walk_forward(cutoffs))


def category_recursive_forecast(spark, base_path):
    """Ridge models and the recursive forecast of the requested dates for every product
    category at once: one series per category, fitted and forecast in parallel."""
    job = ShopJob(spark, base_path, series_by="category")
    return job.refit_forecast.select(F.col("series_id").alias("category"), "date", "revenue", "cogs")


def category_walk_forward_validation(spark, base_path, cutoffs: list[dt.date] | None = None):
    """Walk-forward validation of the per-category ridge forecast: MAE, RMSE and R² per
    category, cutoff and target."""
    job = ShopJob(spark, base_path, series_by="category")
    cutoffs = cutoffs or [dt.date(job.holdout_year - 1, 12, 31)]
    return job.walk_forward(cutoffs).withColumnRenamed("series_id", "category")


def forecast_explanations_by_theme(spark, base_path):
    """Per forecast day and target: the ridge contributions summed by business theme."""
    job = _job(spark, base_path)
    return _one_series(explain.theme_contributions(job.refit_contributions, job.feature_labels))


def linear_contributions(spark, base_path):
    c = _job(spark, base_path).refit_contributions
    return c.select("date", "target", "feature", "feature_value", "contribution")


def feature_signal_labels(spark, base_path):
    return _job(spark, base_path).feature_labels.select("feature", "theme")


def explain_dates(spark, base_path):
    return _one_series(_job(spark, base_path).explained).drop("rank")


def driver_summary(spark, base_path):
    return _one_series(explain.driver_summary(_job(spark, base_path).explained))


# -- promotions, baskets, stock and customer spells --------------------------------------

def promotion_results(spark, base_path):
    job = _job(spark, base_path)
    return promotions.promotion_results(job.tables.promotions, job.fact)


def promotion_uplift(spark, base_path):
    job = _job(spark, base_path)
    return promotions.promotion_uplift(job.tables.promotions, job.fact, job.calendar)


def bundle_candidates(spark, base_path):
    job = _job(spark, base_path)
    return bundles.bundle_candidates(job.tables.order_lines, job.tables.products, job.thresholds)


def stock_at_sale(spark, base_path):
    t = _job(spark, base_path).tables
    return stock.stock_at_sale(t.order_lines, t.shop_orders, t.inventory)


def customer_survival(spark, base_path):
    job = _job(spark, base_path)
    return survival.customer_survival(job.panel, job.tables.customers)


# -- sources -----------------------------------------------------------------------------
