"""``ShopJob``: one run over one folder of shop tables, building each shared step once.

Reports share the sales fact, the tiered lines and the customer panel; forecasts share
the daily series, the signal matrix and the model frame. The job builds each of them
lazily on first use. It writes the few results that several later steps read (the
signal matrix, the model frame, the forecast) to the checkpoint folder, so their
lineage is cut and a lost executor recomputes only from there.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import backtests, baseline, churn, customers, drivers, explain, facts, features, finance
from vitrine.operators import forecast, ridge
from vitrine.operators import segments, signals
from vitrine.session import ensure_checkpoint_dir, materialize
from vitrine.sources.tables import ShopTables

DEFAULT_HOLDOUT_YEAR = 2022


def output_root(spark: SparkSession) -> str:
    """Where whole jobs write their files: ``vitrine.output.dir``, else under the checkpoint folder."""
    configured = spark.conf.get("vitrine.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/vitrine-output"


class ShopJob:
    """Lazily built, shared intermediate results of the report and forecast jobs."""

    def __init__(self, spark: SparkSession, base_path: str,
                 requested: tuple[dt.date, dt.date] = signals.DEFAULT_REQUESTED,
                 years: tuple[int, int] = baseline.DEFAULT_YEARS, base_year: int | None = None,
                 holdout_year: int = DEFAULT_HOLDOUT_YEAR, alpha: float = ridge.DEFAULT_ALPHA,
                 series_by: str | None = None, file_format: str = "parquet"):
        """``series_by`` names the line column whose values are the forecast series (for
        example ``"category"``); without it the whole business is one series, ``'all'``.
        Every series shares the calendar of all lines and the business-wide signals.
        ``file_format`` is that of the tables: ``parquet`` or ``csv``."""
        self.spark = spark
        self.series_by = series_by
        self.base_path = base_path
        self.tables = ShopTables(spark, base_path, file_format)
        self.requested = requested
        self.years = years
        self.base_year = base_year if base_year is not None else years[1]
        self.holdout_year = holdout_year
        self.alpha = alpha

    # -- reports -------------------------------------------------------------------------

    @cached_property
    def fact(self) -> DataFrame:
        t = self.tables
        return facts.line_fact(t.order_lines, t.products, t.shop_orders)

    @cached_property
    def thresholds(self) -> DataFrame:
        return facts.price_thresholds(self.tables.products)

    @cached_property
    def tiered(self) -> DataFrame:
        return facts.price_bucket(self.fact, self.thresholds)

    @cached_property
    def financial_summary(self) -> DataFrame:
        t = self.tables
        pnl = finance.monthly_pnl(self.fact)
        cash_in = finance.cash_in_schedule(t.payments, t.shop_orders)
        cash_out = finance.monthly_cash_out(finance.inventory_cash_out(t.inventory, t.products))
        return finance.financial_summary(pnl, cash_in, cash_out)

    @cached_property
    def annual_summary(self) -> DataFrame:
        return finance.annual_summary(self.financial_summary)

    @cached_property
    def high_customers(self) -> DataFrame:
        """Written once: joins then read a plain table, and a customer with very many lines can be split."""
        return materialize(customers.high_customers(self.tiered))

    @cached_property
    def hc_lines(self) -> DataFrame:
        return customers.high_customer_lines(self.tiered, self.high_customers)

    @cached_property
    def groups(self) -> DataFrame:
        return customers.customer_year_groups(self.tiered)

    @cached_property
    def panel(self) -> DataFrame:
        return customers.customer_lifecycle(self.groups)

    @cached_property
    def kpis(self) -> DataFrame:
        return customers.lifecycle_kpis(self.panel)

    @cached_property
    def pareto(self) -> DataFrame:
        return customers.customer_pareto(self.tiered, self.tables.customers)

    @cached_property
    def segment_summary(self) -> DataFrame:
        return segments.profit_segment_summary(self.tiered, self.tables.customers)

    @cached_property
    def experience(self) -> DataFrame:
        t = self.tables
        return drivers.order_experience(t.shop_orders, t.order_lines, t.order_returns, t.shipments, t.reviews)

    @cached_property
    def customer_metrics(self) -> DataFrame:
        return drivers.customer_year_metrics(self.experience)

    @cached_property
    def churn_rows(self) -> DataFrame:
        """Active customer-years with their features, read at every step of the churn model's fit."""
        return materialize(churn.churn_rows(self.panel, self.customer_metrics))

    @cached_property
    def new_orders(self) -> DataFrame:
        return drivers.new_customer_orders(self.tables.shop_orders, self.panel)

    @cached_property
    def traffic_conversion(self) -> DataFrame:
        return drivers.traffic_conversion(drivers.traffic_summary(self.tables.web_traffic), self.new_orders)

    @cached_property
    def status_factors(self) -> DataFrame:
        return drivers.customer_status_factors(self.panel, self.customer_metrics)

    # -- daily series and signals --------------------------------------------------------

    @cached_property
    def line_totals(self) -> DataFrame:
        """Lines summed by day and category: the only pass over the lines that the sales
        series, the category series and the item mix need. At most one row per day and
        category, kept in the checkpoint folder."""
        keys = ["category"] + ([self.series_by] if self.series_by not in (None, "category") else [])
        return materialize(signals.daily_line_totals(self.fact, keys))

    @cached_property
    def all_series(self) -> DataFrame:
        """The business-wide daily sales series, which also fixes the shared calendar."""
        return materialize(signals.series_from_totals(self.line_totals))

    @cached_property
    def series(self) -> DataFrame:
        """The daily sales series the models forecast: read by the spine, profiles, features and scores."""
        if self.series_by is None:
            return self.all_series
        return materialize(signals.series_from_totals(self.line_totals, self.series_by))

    @cached_property
    def category_series(self) -> DataFrame:
        return signals.series_from_totals(self.line_totals, "category")

    @cached_property
    def calendar(self) -> DataFrame:
        """The sales calendar, taken from the series rather than from the lines again."""
        return self.all_series.select("date")

    @cached_property
    def signal_dfs(self) -> list[DataFrame]:
        return signals.signal_tables(self.tables, self.line_totals, self.calendar)

    @cached_property
    def signal_names(self) -> list[str]:
        return signals.signal_names(self.signal_dfs)

    @cached_property
    def signal_wide(self) -> DataFrame:
        """The daily signal matrix, kept in the checkpoint folder for both profiles."""
        return materialize(signals.daily_signal_wide(self.calendar, self.signal_dfs))

    @cached_property
    def feature_names(self) -> list[str]:
        return features.feature_names(self.signal_names)

    # -- model ---------------------------------------------------------------------------

    @cached_property
    def spine(self) -> DataFrame:
        return signals.date_spine(self.series, self.requested)

    def sales_profiles(self, cutoff: dt.date | None = None) -> DataFrame:
        return signals.calendar_profiles(self.series, ["revenue", "cogs"], cutoff)

    def signal_profiles(self, cutoff: dt.date | None = None) -> DataFrame:
        return signals.calendar_profiles(self.signal_wide, self.signal_names, cutoff)

    @cached_property
    def dated_features(self) -> DataFrame:
        """Lags, rolling statistics and calendar parts. No cutoff changes them, so all frames share them."""
        return materialize(features.date_features(self.spine, self.series))

    def wide_frame(self, cutoff: dt.date | None = None) -> DataFrame:
        return features.model_frame_wide(self.dated_features, self.sales_profiles(cutoff), self.signal_profiles(cutoff),
                                         self.signal_names)

    def frame(self, cutoff: dt.date | None = None) -> DataFrame:
        """The wide model frame with profiles up to ``cutoff``, kept in the checkpoint folder."""
        key = ("frame", cutoff)
        if key not in self.__dict__:
            self.__dict__[key] = materialize(self.wide_frame(cutoff))
        return self.__dict__[key]

    def training(self, train_end: dt.date | None = None, cutoff: dt.date | None = None) -> DataFrame:
        return features.training_rows(self.frame(cutoff), self.feature_names, train_end)

    def model(self, train_end: dt.date | None = None, cutoff: dt.date | None = None) -> DataFrame:
        key = ("model", train_end, cutoff)
        if key not in self.__dict__:
            fit = ridge.ridge_fit(self.training(train_end, cutoff), self.feature_names, self.alpha)
            self.__dict__[key] = materialize(fit)
        return self.__dict__[key]

    @cached_property
    def refit_forecast(self) -> DataFrame:
        """Recursive forecast of the requested dates from a model fitted on all history."""
        fc = forecast.recursive_forecast(self.frame(), self.model(), self.feature_names, end=self.requested[1])
        return materialize(fc.where(F.col("date") >= F.lit(self.requested[0])))

    @cached_property
    def refit_contributions(self) -> DataFrame:
        return ridge.contributions(self.refit_forecast.select("series_id", "date", *self.feature_names),
                                   self.model(), self.feature_names)

    @cached_property
    def feature_labels(self) -> DataFrame:
        mf = features.model_frame(self.frame(), self.feature_names)
        return explain.feature_signal_labels(explain.model_features(mf))

    @cached_property
    def explained(self) -> DataFrame:
        dates = baseline.notable_dates(self.refit_forecast.select("series_id", "date", "revenue"))
        # Only the notable days (at most four per series) are split into contributions.
        rows = self.refit_forecast.select("series_id", "date", *self.feature_names).join(
            dates.select("series_id", "date").distinct(), ["series_id", "date"], "left_semi")
        contrib = ridge.contributions(rows, self.model(), self.feature_names)
        return explain.explain_dates(contrib, self.model(), dates, self.feature_labels)

    def ridge_backtests(self, cutoffs: list[dt.date]) -> DataFrame:
        """``series_id, cutoff, target, date, forecast`` of the next year of history after each cutoff.

        Profiles, model and recursion know no target after the cutoff: those are blanked in
        its frame. All cutoffs are fitted and forecast side by side, as series of their own.
        """
        targets = [F.when(F.col("date") <= F.col("cutoff"), F.col(t)).alias(t) for t in features.TARGETS]
        frames = [backtests.per_cutoff(self.wide_frame(c).where(F.col("revenue").isNotNull()), [c])
                  .where((F.col("date") <= F.col("cutoff")) | backtests.next_years())
                  .select("series_id", "date", *targets, *self.feature_names) for c in cutoffs]
        joint = materialize(reduce(DataFrame.unionByName, frames))
        model = ridge.ridge_fit(features.training_rows(joint, self.feature_names), self.feature_names, self.alpha)
        found = forecast.recursive_forecast(joint, model, self.feature_names)
        return backtests.split_series(forecast.forecast_long(found))

    def walk_forward(self, cutoffs: list[dt.date]) -> DataFrame:
        """Per cutoff and target: the errors of the ridge forecast of the next year of history."""
        keys = ["series_id", "cutoff", "target"]
        predicted = self.ridge_backtests(cutoffs)
        actual = baseline.long_targets(self.series).crossJoin(F.broadcast(
            self.spark.createDataFrame([(c,) for c in cutoffs], "cutoff date")))
        return baseline.forecast_metrics(actual, predicted, keys)

    def model_comparison(self, cutoffs: list[dt.date]) -> DataFrame:
        """The ridge model and the seasonal baseline on the same days after each cutoff."""
        forecasts = {"ridge": materialize(self.ridge_backtests(cutoffs)),
                     "seasonal": materialize(backtests.seasonal_backtests(self.series, cutoffs, self.years[0]))}
        return backtests.compare_models(self.series, forecasts, cutoffs)

    # -- seasonal baseline ---------------------------------------------------------------

    def seasonal_forecast(self, series: DataFrame | None = None) -> DataFrame:
        series = series if series is not None else self.series
        return baseline.seasonal_trend_forecast(series, self.requested[0], self.requested[1], self.years,
                                                self.base_year)
