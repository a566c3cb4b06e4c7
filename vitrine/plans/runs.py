"""Whole jobs: reports, forecasts, churn scores, model choice, payment checks and CSV exports.

Each job reads one folder of shop tables, writes its results as header CSV folders under
an output folder (overwriting an earlier run), and returns a small summary DataFrame. The
intermediate tables of a run are removed when it ends or fails.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import baseline, churn, closing, customers, explain, facts, finance, links, reconciliation
from vitrine.operators import ranges, reconciled, restock, segments, signals
from vitrine.plans.shop import ShopJob, output_root
from vitrine.session import materialize, temporary_tables
from vitrine.sources import csv_files, files
from vitrine.sources.schemas import ONE_SIDE_KEYS, TABLE_NAMES
from vitrine.sources.tables import ShopTables, read_table


def _out(spark: SparkSession, job_name: str, out_dir: str | None) -> str:
    return (out_dir or f"{output_root(spark)}/{job_name}").rstrip("/")


def business_reports(job: ShopJob) -> dict[str, DataFrame]:
    """The seven business report tables, by report name."""
    return {
        "active_pnl_periods": finance.active_pnl_periods(job.financial_summary),
        "cash_flow_periods": finance.cash_flow_periods(job.financial_summary),
        "price_bucket_summary": segments.price_bucket_summary(job.tiered),
        "high_value_group_summary": customers.high_value_group_summary(job.panel),
        "price_histogram": segments.price_histogram(job.tables.products),
        "traffic_conversion": job.traffic_conversion,
        "customer_status_factors": job.status_factors,
    }


def business_report_run(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Check the one-side join keys, then write every business report as a header CSV folder.

    Returns ``report, rows`` counted from the files written. The tiered lines and the
    customer panel feed several reports, so they are written to the checkpoint folder once.
    """
    with temporary_tables(spark):
        job = ShopJob(spark, base_path)
        keys = materialize(facts.key_uniqueness_check(job.tables))
        facts.assert_unique_keys(keys)
        job.__dict__["tiered"] = materialize(job.tiered)
        job.__dict__["panel"] = materialize(job.panel)
        written = files.export_reports(spark, business_reports(job), _out(spark, "business_report_run", out_dir))
        return written.select("report", "rows")


def report_export(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly P&L and the price thresholds as header CSV folders and count them back."""
    with temporary_tables(spark):
        job = ShopJob(spark, base_path)
        reports = {"monthly_pnl": finance.monthly_pnl(job.fact), "price_thresholds": job.thresholds}
        return files.export_reports(spark, reports, _out(spark, "report_export", out_dir))


def submission(requested: DataFrame, forecast: DataFrame) -> DataFrame:
    """Requested dates (each once, in order) left-joined to a forecast, as ``Date, Revenue, COGS``."""
    dates = requested.select("date").distinct()
    out = dates.join(forecast.select("date", "revenue", "cogs"), "date", "left")
    return out.orderBy("date").select(F.date_format("date", "yyyy-MM-dd").alias("Date"),
                                      F.col("revenue").alias("Revenue"), F.col("cogs").alias("COGS"))


def write_submission(requested: DataFrame, forecast: DataFrame, path: str) -> DataFrame:
    """Write the submission as one header CSV file (the requested dates bound its size)."""
    sub = submission(requested, forecast)
    csv_files.write_csv(sub, path, single_file=True)
    return sub


def forecast_submission(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """The seasonal baseline forecast for the requested dates, written as a submission file."""
    with temporary_tables(spark):
        job = ShopJob(spark, base_path)
        fc = job.seasonal_forecast().drop("series_id")
        req = signals.requested_dates(spark, *job.requested)
        path = _out(spark, "forecast_submission", out_dir) + "/submission"
        write_submission(req, fc, path)
    return spark.read.option("header", True).schema("Date string, Revenue double, COGS double").csv(path)


def seasonal_baseline_run(spark: SparkSession, base_path: str, out_dir: str | None = None,
                          years: tuple[int, int] = baseline.DEFAULT_YEARS, base_year: int | None = None,
                          requested: tuple[dt.date, dt.date] = signals.DEFAULT_REQUESTED) -> DataFrame:
    """Growth and seasonal index from daily sales, forecast of the requested dates, in-sample MAPE.

    Writes the backtest and the forecast (ISO dates) under the output folder and returns
    the forecast rows.
    """
    with temporary_tables(spark):
        job = ShopJob(spark, base_path, requested=requested, years=years, base_year=base_year)
        root = _out(spark, "seasonal_baseline_run", out_dir)
        series = materialize(job.series)
        growth = baseline.annual_growth(series, years)
        index = baseline.seasonal_index(series)
        dates = baseline.requested_per_series(series, *requested)
        fc = baseline.wide_forecast(baseline.seasonal_forecast_long(series, dates, years, job.base_year, growth, index))
        fc = materialize(fc, lasting=True)  # the result, one row per requested date
        csv_files.write_csv(baseline.baseline_backtest(series, years, job.base_year).drop("series_id"), f"{root}/backtest")
        write_submission(signals.requested_dates(spark, *requested), fc.drop("series_id"), f"{root}/forecast")
        return fc.select("date", "revenue", "cogs")


def feature_forecast_run(spark: SparkSession, base_path: str, out_dir: str | None = None,
                         requested: tuple[dt.date, dt.date] = signals.DEFAULT_REQUESTED,
                         holdout_year: int = 2022) -> DataFrame:
    """Signals, features, ridge models, holdout check, refit and recursive forecast, explanations.

    Writes the input profile, the holdout metrics, the forecast file and the explanation
    tables under the output folder and returns the refit forecast of the requested dates.
    """
    with temporary_tables(spark):
        job = ShopJob(spark, base_path, requested=requested, holdout_year=holdout_year)
        root = _out(spark, "feature_forecast_run", out_dir)
        csv_files.write_csv(files.table_profile(spark, base_path), f"{root}/table_profile")
        cutoff = dt.date(holdout_year - 1, 12, 31)
        csv_files.write_csv(job.walk_forward([cutoff]).drop("series_id"), f"{root}/holdout_metrics")
        fc = materialize(job.refit_forecast.select(
            "series_id", "date", F.greatest("revenue", F.lit(0.0)).alias("revenue"),
            F.greatest("cogs", F.lit(0.0)).alias("cogs")), lasting=True)  # the result, one row per requested date
        write_submission(signals.requested_dates(spark, *requested), fc.drop("series_id"), f"{root}/submission")
        # The explanation rows (a few per notable date and target) feed both files below.
        explained = materialize(job.explained)
        csv_files.write_csv(explained.drop("series_id", "rank"), f"{root}/explanations")
        csv_files.write_csv(explain.driver_summary(explained).drop("series_id"), f"{root}/driver_summary")
        return fc.drop("series_id")


def churn_risk_run(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Learn from past years which High-tier customers drop out and score those of the latest year.

    Writes a holdout check, a model of all years but the last two applied to the year before the
    latest, whose outcome is known. Returns each customer's probability and revenue at risk.
    """
    with temporary_tables(spark):
        job = ShopJob(spark, base_path)
        rows = job.churn_rows
        latest = rows.agg(F.max("year")).first()[0] or 0
        csv_files.write_csv(churn.churn_holdout(rows, latest - 1), f"{_out(spark, 'churn_risk_run', out_dir)}/holdout")
        return materialize(churn.churn_scores(rows, latest), lasting=True)


DEFAULT_CUTOFFS = (dt.date(2019, 12, 31), dt.date(2020, 12, 31), dt.date(2021, 12, 31))


def forecast_model_comparison(spark: SparkSession, base_path: str, out_dir: str | None = None,
                              cutoffs: tuple[dt.date, ...] = DEFAULT_CUTOFFS) -> DataFrame:
    """Forecast the year after each cutoff with the ridge model and the seasonal baseline, and score both.

    Returns and writes the errors per cutoff, target and model, the better one marked.
    """
    with temporary_tables(spark):
        scores = materialize(ShopJob(spark, base_path).model_comparison(list(cutoffs)).drop("series_id"), lasting=True)
        csv_files.write_csv(scores, f"{_out(spark, 'forecast_model_comparison', out_dir)}/scores", single_file=True)
        return scores


def payment_reconciliation_run(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Compare what each order was billed, paid and refunded.

    Writes the orders that are not settled, and orders and amounts per order month and status.
    """
    with temporary_tables(spark):
        t = ShopTables(spark, base_path)
        orders = materialize(reconciliation.reconcile_payments(t.shop_orders, t.order_lines, t.payments, t.order_returns),
                             lasting=True)
        root = _out(spark, "payment_reconciliation_run", out_dir)
        csv_files.write_csv(orders.where(F.col("status") != reconciliation.SETTLED), f"{root}/open_orders")
        csv_files.write_csv(reconciliation.monthly_status(orders), f"{root}/monthly_status")
        return orders.drop("order_date")


def restock_plan_run(spark: SparkSession, base_path: str, out_dir: str | None = None,
                     planned: tuple[dt.date, dt.date] = restock.DEFAULT_PLANNED,
                     base_year: int = restock.DEFAULT_BASE_YEAR) -> DataFrame:
    """Compare each product's stock with what it should sell on the ``planned`` dates.

    Writes the purchase list and the cash that orders need and surplus stock ties up per category.
    """
    with temporary_tables(spark):
        job = ShopJob(spark, base_path)
        series = materialize(job.category_series)
        ahead = baseline.seasonal_forecast_long(series, baseline.requested_per_series(series, *planned), job.years,
                                                base_year)
        days = (planned[1] - planned[0]).days + 1
        plan = materialize(restock.restock_plan(job.tables.inventory, job.tables.products,
                                                restock.category_factors(series, ahead, base_year), days, base_year),
                           lasting=True)
        root = _out(spark, "restock_plan_run", out_dir)
        csv_files.write_csv(plan.where("order_units > 0"), f"{root}/purchase_list")
        csv_files.write_csv(plan.groupBy("category").agg(F.sum("order_cash").alias("order_cash"),
                                                         F.sum("surplus_cash").alias("surplus_cash")),
                            f"{root}/cash_by_category", single_file=True)
        return plan.drop("category")


def forecast_range_run(spark: SparkSession, base_path: str, out_dir: str | None = None,
                       requested: tuple[dt.date, dt.date] = signals.DEFAULT_REQUESTED) -> DataFrame:
    """Forecast the whole shop and each category, with a range that should hold 80% of outcomes.

    Writes how many days of the last full year fell inside ranges made from earlier years only.
    """
    with temporary_tables(spark):
        job = ShopJob(spark, base_path, requested=requested)
        series = materialize(job.series.unionByName(job.category_series))
        dates = baseline.requested_per_series(series, *requested)
        found = materialize(ranges.wide_ranges(ranges.forecast_ranges(series, dates, job.base_year), dates), lasting=True)
        csv_files.write_csv(ranges.range_coverage(series, job.base_year),
                            f"{_out(spark, 'forecast_range_run', out_dir)}/coverage", single_file=True)
        return found


def reconciled_forecast_run(spark: SparkSession, base_path: str, out_dir: str | None = None,
                            requested: tuple[dt.date, dt.date] = signals.DEFAULT_REQUESTED) -> DataFrame:
    """Forecast every category in every region, and their totals, so that the parts add up.

    Writes the errors on the last full year, before and after the adjustment, of forecasts that
    know only earlier years.
    """
    with temporary_tables(spark):
        job = ShopJob(spark, base_path, requested=requested)
        series = materialize(reconciled.paired_series(job.fact, job.tables.shop_orders, job.tables.zip_regions))
        plain = reconciled.pair_forecasts(series, baseline.requested_per_series(series, *requested), job.years)
        pairs = reconciled.PAIR
        found = materialize(baseline.wide_forecast(reconciled.reconcile(plain), decimals=None, keys=["date", *pairs]),
                            lasting=True)
        csv_files.write_csv(reconciled.reconciliation_errors(series, job.base_year),
                            f"{_out(spark, 'reconciled_forecast_run', out_dir)}/errors", single_file=True)
        return found


def csv_intake_run(spark: SparkSession, export_path: str, out_dir: str | None = None) -> DataFrame:
    """Load CSV exports of all shop tables, keep them as typed tables, and report what links to nothing.

    Columns are found by header name; a missing one stops the job. The tables are written as
    Parquet under ``tables``, where the other jobs can read them, and the report beside it.
    """
    root = _out(spark, "csv_intake_run", out_dir)
    for name in TABLE_NAMES:
        read_table(spark, export_path, name, "csv").write.mode("overwrite").parquet(f"{root}/tables/{name}.parquet")
    with temporary_tables(spark):
        report = materialize(links.link_report(ShopTables(spark, f"{root}/tables")), lasting=True)
        csv_files.write_csv(report, f"{root}/links", single_file=True)
        return report


ANALYSIS_TABLES = ("shop_orders", "order_lines", "products", "payments", "inventory", "customers")
# The amount of each analysis table that is summed as a check.
CONTROL_COLUMNS = {
    "financial_summary": "gross_revenue", "annual_summary": "gross_revenue", "sales_fact": "gross_revenue",
    "financial_long_extract": "amount", "profit_segment_summary": "profit", "customer_pareto": "profit",
    "price_thresholds": "value", "pareto_checkpoints": "cum_profit_share", "order_mix_by_bucket": "net_revenue",
    "order_mix_by_product": "net_revenue", "revenue_change_drivers": "high_revenue", "customer_lifecycle": "high_revenue",
    "cash_in_schedule": "cash_in", "inventory_cash_out": "cash_out"}


def analysis_tables(job: ShopJob) -> dict[str, DataFrame]:
    """The analysis tables by name, the shared steps behind them written once."""
    t = job.tables
    # The stored lines hold the whole sales fact, so lines and orders are joined once.
    job.__dict__["tiered"] = materialize(job.tiered)
    job.__dict__["fact"] = job.tiered.drop("price_tier")
    for step in ("financial_summary", "panel", "kpis", "segment_summary", "pareto"):
        job.__dict__[step] = materialize(getattr(job, step))
    return {
        "financial_summary": job.financial_summary, "annual_summary": job.annual_summary,
        "sales_fact": job.fact.select(*facts.SALES_FACT_COLUMNS),
        "financial_long_extract": finance.financial_long_extract(job.financial_summary),
        "profit_segment_summary": job.segment_summary, "customer_pareto": job.pareto, "price_thresholds": job.thresholds,
        "pareto_checkpoints": customers.pareto_checkpoints(job.pareto),
        "order_mix_by_bucket": customers.order_mix_by_bucket(job.hc_lines),
        "order_mix_by_product": customers.order_mix_by_product(job.hc_lines),
        "revenue_change_drivers": customers.revenue_change_drivers(job.kpis),
        "customer_lifecycle": job.panel.select(*customers.PANEL_COLUMNS),
        "cash_in_schedule": finance.cash_in_schedule(t.payments, t.shop_orders),
        "inventory_cash_out": finance.inventory_cash_out(t.inventory, t.products),
        "segment_year_pivot": segments.segment_year_pivot(job.segment_summary),
        "group_year_pivot": customers.group_year_pivot(
            customers.high_value_group_summary(job.panel, positive_years_only=False)),
        "kpi_matrix": customers.kpi_matrix(job.kpis)}


def analysis_export_run(spark: SparkSession, export_path: str, out_dir: str | None = None) -> DataFrame:
    """From CSV exports of six shop tables to every analysis table and three year pivots, as CSV.

    Repeated one-side keys stop the job. Returns, for each table but the pivots, the rows and the
    sum of its control column as read back from the files.
    """
    with temporary_tables(spark):
        job = ShopJob(spark, export_path, file_format="csv")
        job.tables.load(ANALYSIS_TABLES)
        keys = [key for key in ONE_SIDE_KEYS if key[0] in ANALYSIS_TABLES]
        facts.assert_unique_keys(facts.key_uniqueness_check(job.tables, keys))
        root = _out(spark, "analysis_export_run", out_dir)
        files.export_reports(spark, analysis_tables(job), root)
        totals = [(name, *csv_files.read_csv_text(spark, f"{root}/{name}").agg(
            F.count(F.lit(1)), F.sum(F.col(column).cast("double"))).first()) for name, column in CONTROL_COLUMNS.items()]
        return spark.createDataFrame(totals, "report string, rows bigint, control_total double")


def monthly_close_run(spark: SparkSession, base_path: str, out_dir: str | None = None, months: int = 12) -> DataFrame:
    """Take in all orders as they arrived, ``months`` arrival months at a time, and compare each
    month's totals with what was known when it closed.

    Orders arrive by ascending id, so one with an older date arrived late. The daily and monthly
    totals are kept as tables under the output folder. A new run starts from tables of its own.
    """
    with temporary_tables(spark):
        job = ShopJob(spark, base_path)
        arrived = closing.arrival_months(job.tables.shop_orders)
        lines = job.fact.select("order_id", "order_date", "net_revenue", "gross_margin").join(arrived, "order_id")
        # Stored by arrival month, so each update reads its own arrivals only.
        lines = materialize(lines.where("order_date is not null"), partition_by="arrival_month")
        due = [r.arrival_month for r in lines.select("arrival_month").distinct().orderBy("arrival_month").collect()]
        folder = f"{_out(spark, 'monthly_close_run', out_dir)}/{uuid.uuid4().hex}"
        monthly = None
        for i in range(0, max(len(due), 1), months):
            monthly = closing.take_in(spark, lines.where(F.col("arrival_month").isin(due[i:i + months])), folder)
        return monthly
