"""Each query against its DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, data_dir, duck
from vitrine.operators import baseline, bundles, customers, drivers, facts, features, finance, promotions, segments
from vitrine.operators import signals, stock, survival
from vitrine.plans import queries

# Forecasts rounded to cents may differ by one cent where a value sits on a rounding tie.
ROUNDED = {"seasonal_trend_forecast", "category_seasonal_forecast"}

CASES = [
    ("sales_fact", facts.SALES_FACT_SQL),
    ("price_thresholds", facts.PRICE_THRESHOLDS_SQL),
    ("price_bucket", facts.PRICE_BUCKET_SQL),
    ("key_uniqueness_check", facts.KEY_UNIQUENESS_CHECK_SQL),
    ("monthly_pnl", finance.MONTHLY_PNL_SQL),
    ("cash_in_schedule", finance.CASH_IN_SCHEDULE_SQL),
    ("inventory_cash_out", finance.INVENTORY_CASH_OUT_SQL),
    ("monthly_cash_out", finance.MONTHLY_CASH_OUT_SQL),
    ("financial_summary", finance.FINANCIAL_SUMMARY_SQL),
    ("annual_summary", finance.ANNUAL_SUMMARY_SQL),
    ("active_pnl_periods", finance.ACTIVE_PNL_PERIODS_SQL),
    ("active_pnl_years", finance.ACTIVE_PNL_YEARS_SQL),
    ("cash_flow_periods", finance.CASH_FLOW_PERIODS_SQL),
    ("financial_long_extract", finance.FINANCIAL_LONG_EXTRACT_SQL),
    ("overstock_exposure", finance.OVERSTOCK_EXPOSURE_SQL),
    ("price_histogram", segments.PRICE_HISTOGRAM_SQL),
    ("share_and_change", segments.SHARE_AND_CHANGE_SQL),
    ("price_bucket_summary", segments.PRICE_BUCKET_SUMMARY_SQL),
    ("weighted_gender_allocation", segments.WEIGHTED_GENDER_ALLOCATION_SQL),
    ("profit_segment_summary", segments.PROFIT_SEGMENT_SUMMARY_SQL),
    ("business_order", segments.BUSINESS_ORDER_SQL),
    ("customer_year_groups", customers.CUSTOMER_YEAR_GROUPS_SQL),
    ("customer_lifecycle", customers.CUSTOMER_LIFECYCLE_SQL),
    ("lifecycle_kpis", customers.LIFECYCLE_KPIS_SQL),
    ("lifecycle_kpis_long", customers.LIFECYCLE_KPIS_LONG_SQL),
    ("lifecycle_report", customers.LIFECYCLE_REPORT_SQL),
    ("revenue_change_drivers", customers.REVENUE_CHANGE_DRIVERS_SQL),
    ("high_value_group_summary", customers.HIGH_VALUE_GROUP_SUMMARY_SQL),
    ("high_customer_lines", customers.HIGH_CUSTOMER_LINES_SQL),
    ("order_mix_by_bucket", customers.ORDER_MIX_BY_BUCKET_SQL),
    ("order_mix_by_product", customers.ORDER_MIX_BY_PRODUCT_SQL),
    ("customer_pareto", customers.CUSTOMER_PARETO_SQL),
    ("pareto_checkpoints", customers.PARETO_CHECKPOINTS_SQL),
    ("top_customers", customers.TOP_CUSTOMERS_SQL),
    ("retention_opportunity", customers.RETENTION_OPPORTUNITY_SQL),
    ("cross_sell_opportunity", customers.CROSS_SELL_OPPORTUNITY_SQL),
    ("customer_status_factors", customers.CUSTOMER_STATUS_FACTORS_SQL),
    ("new_customer_orders", customers.NEW_CUSTOMER_ORDERS_SQL),
    ("traffic_conversion", customers.TRAFFIC_CONVERSION_SQL),
    ("order_experience", drivers.ORDER_EXPERIENCE_SQL),
    ("customer_year_metrics", drivers.CUSTOMER_YEAR_METRICS_SQL),
    ("traffic_summary", drivers.TRAFFIC_SUMMARY_SQL),
    ("high_customer_categories", drivers.HIGH_CUSTOMER_CATEGORIES_SQL),
    ("high_customer_promo_sources", drivers.HIGH_CUSTOMER_PROMO_SOURCES_SQL),
    ("daily_sales_series", signals.DAILY_SALES_SERIES_SQL),
    ("category_sales_series", signals.CATEGORY_SALES_SERIES_SQL),
    ("date_spine", signals.DATE_SPINE_SQL),
    ("daily_item_mix", signals.DAILY_ITEM_MIX_SQL),
    ("daily_order_mix", signals.DAILY_ORDER_MIX_SQL),
    ("daily_region_mix", signals.DAILY_REGION_MIX_SQL),
    ("daily_payments", signals.DAILY_PAYMENTS_SQL),
    ("daily_shipments", signals.DAILY_SHIPMENTS_SQL),
    ("daily_returns", signals.DAILY_RETURNS_SQL),
    ("daily_reviews", signals.DAILY_REVIEWS_SQL),
    ("daily_signups", signals.DAILY_SIGNUPS_SQL),
    ("daily_promotions", signals.DAILY_PROMOTIONS_SQL),
    ("daily_inventory", signals.DAILY_INVENTORY_SQL),
    ("forward_fill", signals.FORWARD_FILL_SQL),
    ("daily_web_traffic", signals.DAILY_WEB_TRAFFIC_SQL),
    ("sales_profiles", signals.SALES_PROFILES_SQL),
    ("calendar_features", features.CALENDAR_FEATURES_SQL),
    ("fourier_features", features.FOURIER_FEATURES_SQL),
    ("lag_features", features.LAG_FEATURES_SQL),
    ("rolling_features", features.ROLLING_FEATURES_SQL),
    ("margin_lag_features", features.MARGIN_LAG_FEATURES_SQL),
    ("annual_growth", baseline.ANNUAL_GROWTH_SQL),
    ("seasonal_index", baseline.SEASONAL_INDEX_SQL),
    ("seasonal_trend_forecast", baseline.SEASONAL_TREND_FORECAST_SQL),
    ("category_seasonal_forecast", baseline.CATEGORY_SEASONAL_FORECAST_SQL),
    ("baseline_backtest", baseline.BASELINE_BACKTEST_SQL),
    ("forecast_metrics", baseline.FORECAST_METRICS_SQL),
    ("notable_dates", baseline.NOTABLE_DATES_SQL),
    ("promotion_results", promotions.PROMOTION_RESULTS_SQL),
    ("promotion_uplift", promotions.PROMOTION_UPLIFT_SQL),
    ("bundle_candidates", bundles.BUNDLE_CANDIDATES_SQL),
    ("stock_at_sale", stock.STOCK_AT_SALE_SQL),
    ("customer_survival", survival.CUSTOMER_SURVIVAL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, name, sql):
    base = data_dir("sf0.01")
    expected = duck(base, sql)
    got = getattr(queries, name)(spark, base)
    assert_same(got, expected, abs_tol=0.011 if name in ROUNDED else 1e-6)
