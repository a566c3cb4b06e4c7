"""Recursive day-by-day forecast and walk-forward validation.

Each forecast day needs the previous days' predictions of both targets, so time
cannot be split. The work is split over series instead: every series is one group of a
cogrouped pandas step (its model frame rows with its two models). The group size is
bounded by the calendar length. One plan forecasts every series.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.baseline import TARGET_LABELS
from vitrine.operators.features import LAGS, MARGIN_LAGS, ROLL_WINDOWS, TARGETS

# The grouped pandas step runs on executors: ship this module's code with the task
# instead of requiring the package to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def forecast_schema(names: list[str]) -> str:
    base = "series_id string, date date, revenue double, cogs double, log_revenue double, log_cogs double"
    return ", ".join([base] + [f"`{n}` double" for n in names])


def _model_arrays(model: pd.DataFrame, label: str, p: int):
    m = model[model["target"] == label].sort_values("position")
    coef = m["coef"].to_numpy(dtype=float)
    return coef[0], m["mu"].to_numpy(dtype=float)[1:], m["sigma"].to_numpy(dtype=float)[1:], coef[1:p + 1]


def _forecast_series(frame: pd.DataFrame, model: pd.DataFrame, names: list[str],
                     train_end: dt.date | None, end: dt.date | None) -> pd.DataFrame:
    frame = frame.assign(date=pd.to_datetime(frame["date"])).sort_values("date").reset_index(drop=True)
    known = frame["revenue"].notna() & frame["cogs"].notna()
    cut = pd.Timestamp(train_end) if train_end is not None else frame.loc[known, "date"].max()
    day0 = frame["date"].min()
    idx = (frame["date"] - day0).dt.days.to_numpy()
    size = int(idx.max()) + 1
    series = {t: np.full(size, np.nan) for t in TARGETS}
    hist = (frame["date"] <= cut).to_numpy()
    for t in TARGETS:
        series[t][idx[hist]] = frame.loc[hist, t].to_numpy(dtype=float)
    todo = (frame["date"] > cut).to_numpy()
    if end is not None:
        todo &= (frame["date"] <= pd.Timestamp(end)).to_numpy()
    p = len(names)
    pos = {n: i for i, n in enumerate(names)}
    models = {label: _model_arrays(model, label, p) for label, _ in TARGET_LABELS}
    x_all = frame[names].to_numpy(dtype=float)
    out_rows, used = [], []
    with np.errstate(all="ignore"):
        for i in np.flatnonzero(todo):
            d = idx[i]
            x = x_all[i].copy()
            for t in TARGETS:
                arr = series[t]
                for k in LAGS:
                    x[pos[f"{t}_lag_{k}"]] = arr[d - k] if d - k >= 0 else np.nan
                for w in ROLL_WINDOWS:
                    window = arr[max(0, d - w):d]
                    x[pos[f"{t}_roll_mean_{w}"]] = np.nanmean(window) if window.size else np.nan
                    x[pos[f"{t}_roll_std_{w}"]] = np.nanstd(window, ddof=1) if window.size else np.nan
            rev, cogs = series["revenue"], series["cogs"]
            for k in MARGIN_LAGS:
                j = d - k
                if j < 0:
                    x[pos[f"margin_ratio_lag_{k}"]] = np.nan
                    continue
                r, c = rev[j], cogs[j]
                x[pos[f"margin_ratio_lag_{k}"]] = (r - c) / r if (np.isfinite(r) and r != 0) else 0.0
            x[~np.isfinite(x)] = 0.0
            logs = {}
            for label, col in TARGET_LABELS:
                b0, mu, sigma, coef = models[label]
                logs[col] = b0 + float(((x - mu) / sigma) @ coef)
                series[col][d] = max(np.expm1(logs[col]), 0.0)
            out_rows.append((frame.at[i, "date"].date(), series["revenue"][d], series["cogs"][d],
                             logs["revenue"], logs["cogs"]))
            used.append(x)
    head = pd.DataFrame(out_rows, columns=["date", "revenue", "cogs", "log_revenue", "log_cogs"])
    feats = pd.DataFrame(np.array(used).reshape(len(used), p), columns=names)
    head.insert(0, "series_id", frame["series_id"].iloc[0] if len(frame) else None)
    return pd.concat([head, feats], axis=1)


def recursive_forecast(frame: DataFrame, model: DataFrame, names: list[str], train_end: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    """Forecast every frame day after ``train_end`` (default: each series' last history day).

    Each day's lag, rolling and margin features are rebuilt from actuals up to
    ``train_end`` and from earlier predictions after it; targets after ``train_end`` are
    never read. Returns the predictions and the feature row used each day.
    """
    cols = ["series_id", "date", "revenue", "cogs"] + names

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=["series_id", "date", "revenue", "cogs", "log_revenue", "log_cogs"] + names)
        return _forecast_series(left, right, names, train_end, end)

    return (frame.select(*cols).groupBy("series_id")
            .cogroup(model.groupBy("series_id"))
            .applyInPandas(run, forecast_schema(names)))


def forecast_long(forecast: DataFrame) -> DataFrame:
    """``series_id, target, date, forecast`` from a recursive forecast."""
    stacked = F.explode(F.array(*[F.struct(F.lit(label).alias("target"), F.col(col).alias("forecast"))
                                  for label, col in TARGET_LABELS]))
    return forecast.select("series_id", "date", stacked.alias("t")).select("series_id", "t.target", "date",
                                                                            "t.forecast")
