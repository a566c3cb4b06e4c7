"""Forecast ranges and forecasts that add up: against reference SQL, and on small made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.compare import assert_same, data_dir, duck
from tests.shop_rows import write_tables
from vitrine.operators import ranges, reconciled
from vitrine.plans import runs
from vitrine.sources import csv_files


def test_ranges_match_reference_sql_and_hold_most_days(spark, tmp_path):
    base = data_dir("sf0.01")
    assert_same(runs.forecast_range_run(spark, base, str(tmp_path)), duck(base, ranges.FORECAST_RANGES_SQL))
    rows = {(r.series_id, r.target): r for r in csv_files.read_csv_text(spark, f"{tmp_path}/coverage").collect()}
    assert len(rows) >= 4 and all(int(r.days) > 300 for r in rows.values())
    assert 0.6 < float(rows["all", "Revenue"].share_inside) < 0.95


def test_reconciled_forecasts_match_reference_sql_and_err_less(spark, tmp_path):
    base = data_dir("sf0.01")
    found = runs.reconciled_forecast_run(spark, base, str(tmp_path))
    assert_same(found, duck(base, reconciled.RECONCILED_FORECAST_SQL), keys=["date", "category", "region"])
    errors = {"before": 0.0, "after": 0.0}
    for r in csv_files.read_csv_text(spark, f"{tmp_path}/errors").collect():
        errors[r.stage] += float(r.rmse) ** 2
    # The outcome adds up, so the nearest forecasts that do are never further from it.
    assert 0 < errors["after"] < errors["before"]


def test_reconciled_values_are_the_least_squares_ones(spark):
    categories, regions = ["a", "b|c", "(none)", "(all)"], ["East", "West", "(all)"]
    values = np.random.default_rng(3).normal(size=(4, 3)) * 100
    rows = [(dt.date(2023, 1, 1), "COGS", c, r, float(values[i, j])) for i, c in enumerate(categories) for j, r in enumerate(regions)]
    found = reconciled.reconcile(spark.createDataFrame(rows, "date date, target string, category string, region string, forecast double"))
    # Each value is a sum of the cells; the best cells solve the overdetermined system.
    sums = np.kron(np.vstack([np.eye(3), np.ones(3)]), np.vstack([np.eye(2), np.ones(2)]))
    best = sums @ np.linalg.lstsq(sums, values.ravel(), rcond=None)[0]
    got = {(r.category, r.region): r.forecast for r in found.collect()}
    assert [got[c, r] for c in categories for r in regions] == pytest.approx(best.tolist())


def test_ranges_know_nothing_of_later_years(spark):
    days = [dt.date(2013, 1, 1) + dt.timedelta(days=i) for i in range(3652)]
    noise = np.random.default_rng(1).uniform(0.5, 1.5, len(days))
    series = lambda last: spark.createDataFrame(
        [("s", d, 100.0 * float(n) * (last if d.year == 2022 else 1), 0.0) for d, n in zip(days, noise)],
        "series_id string, date date, revenue double, cogs double")
    usual, doubled = (ranges.range_coverage(series(last), 2022).collect() for last in (1, 9))
    # Sales without cost have no range for it. A year nobody could foresee falls outside its ranges.
    assert [(r.target, r.days) for r in usual] == [(r.target, r.days) for r in doubled] == [("Revenue", 365)]
    assert 0.6 < usual[0].share_inside < 0.95 and doubled[0].share_inside < 0.05


def test_planning_jobs_accept_empty_tables(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "shop"))
    assert runs.forecast_range_run(spark, base, str(tmp_path / "out")).count() == 0
    assert runs.reconciled_forecast_run(spark, base, str(tmp_path / "out")).count() == 0
