"""Model features: calendar parts, Fourier terms, lags, rolling statistics and the model frame.

Every window is partitioned by ``series_id``, so many series are featurised in parallel.
One series is one calendar of days, which bounds the size of each window partition.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import finite_or_zero, safe_share
from vitrine.operators.signals import DATE_SPINE_SQL, SALES_SERIES_CTE, as_map

CALENDAR_COLUMNS = ["month", "day", "dow", "doy", "weekofyear", "quarter", "is_weekend", "is_month_start",
                    "is_month_end"]
# Fourier periods in days, all applied to the day of year.
FOURIER_PERIODS = [("week", 7.0), ("month", 30.5), ("year", 365.25)]
FOURIER_COLUMNS = [f"{p}_{f}" for p, _ in FOURIER_PERIODS for f in ("sin", "cos")]
LAGS = [1, 7, 14, 28, 56, 91, 182, 364]
ROLL_WINDOWS = [7, 14, 28, 56, 91, 182, 364]
MARGIN_LAGS = [1, 7, 28, 91, 364]
TARGETS = ["revenue", "cogs"]
SALES_PROFILE_COLUMNS = ["sales_md_revenue_mean", "sales_md_cogs_mean", "sales_mwd_revenue_mean",
                         "sales_mwd_cogs_mean"]


def calendar_columns(date: str = "date") -> list[Column]:
    d = F.col(date)
    dow = F.weekday(d)
    return [F.month(d).alias("month"), F.dayofmonth(d).alias("day"), dow.alias("dow"),
            F.dayofyear(d).alias("doy"), F.weekofyear(d).alias("weekofyear"), F.quarter(d).alias("quarter"),
            F.when(dow >= 5, 1).otherwise(0).alias("is_weekend"),
            F.when(F.dayofmonth(d) == 1, 1).otherwise(0).alias("is_month_start"),
            F.when(d == F.last_day(d), 1).otherwise(0).alias("is_month_end")]


def fourier_columns(date: str = "date") -> list[Column]:
    doy = F.dayofyear(F.col(date)).cast("double")
    cols = []
    for name, period in FOURIER_PERIODS:
        angle = F.lit(2 * math.pi) * doy / F.lit(period)
        cols += [F.sin(angle).alias(f"{name}_sin"), F.cos(angle).alias(f"{name}_cos")]
    return cols


def calendar_features(spine: DataFrame) -> DataFrame:
    return spine.select(*[c for c in ["series_id"] if c in spine.columns], "date", *calendar_columns())


def fourier_features(spine: DataFrame) -> DataFrame:
    return spine.select(*[c for c in ["series_id"] if c in spine.columns], "date", *fourier_columns())


def _by_series(df: DataFrame) -> Window:
    keys = [c for c in ["series_id"] if c in df.columns]
    return Window.partitionBy(*keys).orderBy("date")


def lag_columns(df: DataFrame) -> list[Column]:
    w = _by_series(df)
    return [F.lag(t, k).over(w).alias(f"{t}_lag_{k}") for t in TARGETS for k in LAGS]


def running_columns(df: DataFrame) -> list[Column]:
    """Running count and sum of each target over the rows up to and including each row.

    A frame from the first row grows by one row at a time, so Spark computes it in one
    pass; ``rolling_columns`` differences these totals instead of re-aggregating every
    sliding window from scratch.
    """
    upto = _by_series(df).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return [c for t in TARGETS for c in (F.count(t).over(upto).alias(f"_run_n_{t}"),
                                         F.sum(t).over(upto).alias(f"_run_s_{t}"))]


def rolling_columns(df: DataFrame) -> list[Column]:
    """Mean and sample deviation over the ``w`` rows before each row, NULL unless all ``w`` exist.

    ``df`` carries ``running_columns``. The count and sum of the rows before a row are
    the running totals one row back minus those ``w + 1`` rows back; the deviation is a
    sliding-frame aggregate, which is exact for windows of nearly equal values.
    """
    w = _by_series(df)
    cols = []
    for t in TARGETS:
        for n in ROLL_WINDOWS:
            count = F.lag(f"_run_n_{t}", 1, 0).over(w) - F.lag(f"_run_n_{t}", n + 1, 0).over(w)
            total = F.lag(f"_run_s_{t}", 1, 0.0).over(w) - F.coalesce(F.lag(f"_run_s_{t}", n + 1).over(w), F.lit(0.0))
            full = count == n
            cols += [F.when(full, total / n).alias(f"{t}_roll_mean_{n}"),
                     F.when(full, F.stddev_samp(t).over(w.rowsBetween(-n, -1))).alias(f"{t}_roll_std_{n}")]
    return cols


def margin_ratio() -> Column:
    """Gross margin ratio of a day; 0 when revenue is 0 or missing."""
    return safe_share(F.col("revenue") - F.col("cogs"), F.col("revenue"))


def margin_lag_columns(df: DataFrame) -> list[Column]:
    w = _by_series(df)
    return [F.lag("_margin_ratio", k).over(w).alias(f"margin_ratio_lag_{k}") for k in MARGIN_LAGS]


LAG_FEATURES = [f"{t}_lag_{k}" for t in TARGETS for k in LAGS]
ROLL_FEATURES = [f"{t}_roll_{s}_{n}" for t in TARGETS for n in ROLL_WINDOWS for s in ("mean", "std")]
MARGIN_FEATURES = [f"margin_ratio_lag_{k}" for k in MARGIN_LAGS]


def history_features(series: DataFrame) -> DataFrame:
    """Lags, rolling statistics and margin lags of a gap-free series, in one projection."""
    base = series.withColumn("_margin_ratio", margin_ratio())
    base = base.select("*", *running_columns(base))
    out = base.select("*", *lag_columns(base), *rolling_columns(base), *margin_lag_columns(base))
    return out.drop("_margin_ratio", *[f"_run_{k}_{t}" for t in TARGETS for k in ("n", "s")])


def feature_names(signal_names: list[str]) -> list[str]:
    """The model's features in order: calendar, Fourier, sales profiles, signal profiles, target history."""
    names = CALENDAR_COLUMNS + FOURIER_COLUMNS + SALES_PROFILE_COLUMNS
    names += [f"md_{s}" for s in signal_names] + [f"mwd_{s}" for s in signal_names]
    return names + LAG_FEATURES + ROLL_FEATURES + MARGIN_FEATURES


def date_features(spine: DataFrame, series: DataFrame) -> DataFrame:
    """One row per spine date and series: the targets and every feature that no profile is needed for.

    Targets are NULL on requested dates outside history, and so are the lags that reach them.
    """
    targets = spine.select("series_id", "date").join(series.select("series_id", "date", "revenue", "cogs"),
                                                     ["series_id", "date"], "left")
    return history_features(targets).select("*", *calendar_columns(), *fourier_columns())


def model_frame_wide(dated: DataFrame, sales_prof: DataFrame, signal_prof: DataFrame, signal_names: list[str]) -> DataFrame:
    """``date_features`` with the calendar profiles joined: every feature as its own column.

    Profile slots missing from a profile give NULL.
    """
    sp = sales_prof
    md_sales = sp.where(F.col("profile") == "md").select(
        "series_id", "month", F.col("slot").alias("day"),
        F.col("revenue").alias("sales_md_revenue_mean"), F.col("cogs").alias("sales_md_cogs_mean"))
    mwd_sales = sp.where(F.col("profile") == "mwd").select(
        "series_id", "month", F.col("slot").alias("dow"),
        F.col("revenue").alias("sales_mwd_revenue_mean"), F.col("cogs").alias("sales_mwd_cogs_mean"))
    md_sig = signal_prof.where(F.col("profile") == "md").select(
        "month", F.col("slot").alias("day"), *[F.col(s).alias(f"md_{s}") for s in signal_names])
    mwd_sig = signal_prof.where(F.col("profile") == "mwd").select(
        "month", F.col("slot").alias("dow"), *[F.col(s).alias(f"mwd_{s}") for s in signal_names])
    frame = (dated.join(md_sales, ["series_id", "month", "day"], "left")
             .join(mwd_sales, ["series_id", "month", "dow"], "left")
             .join(F.broadcast(md_sig), ["month", "day"], "left")
             .join(F.broadcast(mwd_sig), ["month", "dow"], "left"))
    names = feature_names(signal_names)
    return frame.select("series_id", "date", "revenue", "cogs", *[F.col(n).cast("double").alias(n) for n in names])


def model_frame(wide: DataFrame, names: list[str]) -> DataFrame:
    """The model frame with features as one ``map<string,double>`` in model order."""
    return wide.select("series_id", "date", "revenue", "cogs", as_map(names).alias("features"))


def training_rows(wide: DataFrame, names: list[str], train_end: dt.date | None = None) -> DataFrame:
    """Rows usable for training up to ``train_end``, each missing or infinite feature set to 0.

    Without ``train_end`` the last history date of each series is used.
    """
    rows = wide.where(F.col("revenue").isNotNull() & F.col("cogs").isNotNull()
                      & F.col("revenue_lag_364").isNotNull() & F.col("cogs_lag_364").isNotNull())
    if train_end is not None:
        rows = rows.where(F.col("date") <= F.lit(train_end))
    return rows.select("series_id", "date", "revenue", "cogs", *[finite_or_zero(n).alias(n) for n in names])


def training_matrix(wide: DataFrame, names: list[str], train_end: dt.date | None = None) -> DataFrame:
    return model_frame(training_rows(wide, names, train_end), names)


# Reference SQL (DuckDB, over the raw tables as views) stating what the queries return.
# The series and calendar are those of the daily sales series reference query.


CALENDAR_FEATURES_SQL = "WITH spine AS (" + DATE_SPINE_SQL + """)
SELECT date, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(dayofyear(date) AS INTEGER) AS doy,
       CAST(weekofyear(date) AS INTEGER) AS weekofyear, CAST(quarter(date) AS INTEGER) AS quarter,
       CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN day(date) = 1 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS is_month_end
FROM spine
"""

FOURIER_FEATURES_SQL = "WITH spine AS (" + DATE_SPINE_SQL + """)
SELECT date, sin(2 * pi() * dayofyear(date) / 7) AS week_sin, cos(2 * pi() * dayofyear(date) / 7) AS week_cos,
       sin(2 * pi() * dayofyear(date) / 30.5) AS month_sin, cos(2 * pi() * dayofyear(date) / 30.5) AS month_cos,
       sin(2 * pi() * dayofyear(date) / 365.25) AS year_sin, cos(2 * pi() * dayofyear(date) / 365.25) AS year_cos
FROM spine
"""

LAG_FEATURES_SQL = "WITH" + SALES_SERIES_CTE + """
SELECT date,
       LAG(revenue, 1) OVER w AS revenue_lag_1,
       LAG(revenue, 7) OVER w AS revenue_lag_7,
       LAG(revenue, 14) OVER w AS revenue_lag_14,
       LAG(revenue, 28) OVER w AS revenue_lag_28,
       LAG(revenue, 56) OVER w AS revenue_lag_56,
       LAG(revenue, 91) OVER w AS revenue_lag_91,
       LAG(revenue, 182) OVER w AS revenue_lag_182,
       LAG(revenue, 364) OVER w AS revenue_lag_364,
       LAG(cogs, 1) OVER w AS cogs_lag_1,
       LAG(cogs, 7) OVER w AS cogs_lag_7,
       LAG(cogs, 14) OVER w AS cogs_lag_14,
       LAG(cogs, 28) OVER w AS cogs_lag_28,
       LAG(cogs, 56) OVER w AS cogs_lag_56,
       LAG(cogs, 91) OVER w AS cogs_lag_91,
       LAG(cogs, 182) OVER w AS cogs_lag_182,
       LAG(cogs, 364) OVER w AS cogs_lag_364
FROM series WINDOW w AS (ORDER BY date)
"""

ROLLING_FEATURES_SQL = "WITH" + SALES_SERIES_CTE + """
SELECT date,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN AVG(revenue) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS revenue_roll_mean_7,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN STDDEV_SAMP(revenue) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS revenue_roll_std_7,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN AVG(revenue) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS revenue_roll_mean_14,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN STDDEV_SAMP(revenue) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS revenue_roll_std_14,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28 THEN AVG(revenue) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS revenue_roll_mean_28,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28 THEN STDDEV_SAMP(revenue) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS revenue_roll_std_28,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) = 56 THEN AVG(revenue) OVER (ORDER BY date ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) END AS revenue_roll_mean_56,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) = 56 THEN STDDEV_SAMP(revenue) OVER (ORDER BY date ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) END AS revenue_roll_std_56,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) = 91 THEN AVG(revenue) OVER (ORDER BY date ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) END AS revenue_roll_mean_91,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) = 91 THEN STDDEV_SAMP(revenue) OVER (ORDER BY date ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) END AS revenue_roll_std_91,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 182 PRECEDING AND 1 PRECEDING) = 182 THEN AVG(revenue) OVER (ORDER BY date ROWS BETWEEN 182 PRECEDING AND 1 PRECEDING) END AS revenue_roll_mean_182,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 182 PRECEDING AND 1 PRECEDING) = 182 THEN STDDEV_SAMP(revenue) OVER (ORDER BY date ROWS BETWEEN 182 PRECEDING AND 1 PRECEDING) END AS revenue_roll_std_182,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 364 PRECEDING AND 1 PRECEDING) = 364 THEN AVG(revenue) OVER (ORDER BY date ROWS BETWEEN 364 PRECEDING AND 1 PRECEDING) END AS revenue_roll_mean_364,
       CASE WHEN COUNT(revenue) OVER (ORDER BY date ROWS BETWEEN 364 PRECEDING AND 1 PRECEDING) = 364 THEN STDDEV_SAMP(revenue) OVER (ORDER BY date ROWS BETWEEN 364 PRECEDING AND 1 PRECEDING) END AS revenue_roll_std_364,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN AVG(cogs) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS cogs_roll_mean_7,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN STDDEV_SAMP(cogs) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS cogs_roll_std_7,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN AVG(cogs) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS cogs_roll_mean_14,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN STDDEV_SAMP(cogs) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS cogs_roll_std_14,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28 THEN AVG(cogs) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS cogs_roll_mean_28,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28 THEN STDDEV_SAMP(cogs) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS cogs_roll_std_28,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) = 56 THEN AVG(cogs) OVER (ORDER BY date ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) END AS cogs_roll_mean_56,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) = 56 THEN STDDEV_SAMP(cogs) OVER (ORDER BY date ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) END AS cogs_roll_std_56,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) = 91 THEN AVG(cogs) OVER (ORDER BY date ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) END AS cogs_roll_mean_91,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) = 91 THEN STDDEV_SAMP(cogs) OVER (ORDER BY date ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) END AS cogs_roll_std_91,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 182 PRECEDING AND 1 PRECEDING) = 182 THEN AVG(cogs) OVER (ORDER BY date ROWS BETWEEN 182 PRECEDING AND 1 PRECEDING) END AS cogs_roll_mean_182,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 182 PRECEDING AND 1 PRECEDING) = 182 THEN STDDEV_SAMP(cogs) OVER (ORDER BY date ROWS BETWEEN 182 PRECEDING AND 1 PRECEDING) END AS cogs_roll_std_182,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 364 PRECEDING AND 1 PRECEDING) = 364 THEN AVG(cogs) OVER (ORDER BY date ROWS BETWEEN 364 PRECEDING AND 1 PRECEDING) END AS cogs_roll_mean_364,
       CASE WHEN COUNT(cogs) OVER (ORDER BY date ROWS BETWEEN 364 PRECEDING AND 1 PRECEDING) = 364 THEN STDDEV_SAMP(cogs) OVER (ORDER BY date ROWS BETWEEN 364 PRECEDING AND 1 PRECEDING) END AS cogs_roll_std_364
FROM series
"""

MARGIN_LAG_FEATURES_SQL = "WITH" + SALES_SERIES_CTE + """,
m AS (SELECT date, CASE WHEN abs(revenue) <= 1e-9 THEN 0 ELSE (revenue - cogs) / revenue END AS margin_ratio FROM series)
SELECT date,
       LAG(margin_ratio, 1) OVER w AS margin_ratio_lag_1,
       LAG(margin_ratio, 7) OVER w AS margin_ratio_lag_7,
       LAG(margin_ratio, 28) OVER w AS margin_ratio_lag_28,
       LAG(margin_ratio, 91) OVER w AS margin_ratio_lag_91,
       LAG(margin_ratio, 364) OVER w AS margin_ratio_lag_364
FROM m WINDOW w AS (ORDER BY date)
"""
