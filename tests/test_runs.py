"""Whole jobs run twice with their files checked, intermediate tables, and report layouts by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.compare import data_dir
from vitrine.operators import segments, signals
from vitrine.plans import queries, runs
from vitrine.session import ensure_checkpoint_dir, materialize, temporary_tables


def tables(spark) -> set[str]:
    folder = ensure_checkpoint_dir(spark).removeprefix("file:") + "/vitrine-tables"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def csv_rows(spark, path) -> list:
    return spark.read.option("header", True).option("inferSchema", True).csv(str(path)).collect()


def test_temporary_tables_go_also_after_a_failure(spark):
    before = tables(spark)
    with pytest.raises(ValueError), temporary_tables(spark):
        materialize(spark.range(3))
        kept = materialize(spark.range(5), lasting=True)
        with temporary_tables(spark):
            materialize(spark.range(7))
        assert len(tables(spark) - before) == 2
        raise ValueError
    assert len(tables(spark) - before) == 1
    assert kept.count() == 5


def test_business_report_run_overwrites_and_leaves_no_tables(spark, tmp_path):
    before = tables(spark)
    first, second = ({r.report: r.rows for r in runs.business_report_run(spark, data_dir("sf0.001"), str(tmp_path)).collect()}
                     for _ in range(2))
    assert first == second and len(first) == 7
    assert tables(spark) == before
    assert {name: len(csv_rows(spark, tmp_path / name)) for name in first} == first


def test_seasonal_baseline_run_writes_what_it_returns(spark, tmp_path):
    dates = (dt.date(2023, 2, 27), dt.date(2023, 3, 2))
    for _ in range(2):
        found = runs.seasonal_baseline_run(spark, data_dir("sf0.001"), str(tmp_path), requested=dates)
    written = csv_rows(spark, tmp_path / "forecast")
    assert [str(r.Date) for r in written] == ["2023-02-27", "2023-02-28", "2023-03-01", "2023-03-02"]
    expected = {str(r.date): (r.revenue, r.cogs) for r in found.collect()}
    assert {str(r.Date): (r.Revenue, r.COGS) for r in written} == expected
    assert csv_rows(spark, tmp_path / "backtest")


def test_daily_signals_fill_gaps_and_profiles_average_them(spark):
    days = [dt.date(2021, 3, 1), dt.date(2021, 3, 8), dt.date(2022, 3, 1)]  # Monday, Monday, Tuesday
    calendar = spark.createDataFrame([(d,) for d in days], "date date")
    a = spark.createDataFrame([(days[0], 4.0), (days[2], 8.0)], "date date, a double")
    b = spark.createDataFrame([(days[1], 3.0), (dt.date(2030, 1, 1), 9.0)], "date date, b double")
    wide = signals.daily_signal_wide(calendar, [a, b])
    matrix = {r.date: r.signals for r in signals.daily_signal_matrix(wide, ["a", "b"]).collect()}
    assert matrix == {days[0]: {"a": 4, "b": 0}, days[1]: {"a": 0, "b": 3}, days[2]: {"a": 8, "b": 0}}
    means = lambda cutoff=None: {tuple(r) for r in signals.calendar_profiles(wide, ["a", "b"], cutoff).collect()}
    assert means() == {("md", 3, 1, 6, 0), ("md", 3, 8, 0, 3), ("mwd", 3, 0, 2, 1.5), ("mwd", 3, 1, 8, 0)}
    assert means(days[1]) == {("md", 3, 1, 4, 0), ("md", 3, 8, 0, 3), ("mwd", 3, 0, 2, 1.5)}


def test_pivots_keep_absent_cells_apart_from_zeros(spark):
    long = spark.createDataFrame([("a", 2020, 1.0, 0.5), ("a", 2021, None, None), ("b", 2021, 3.0, 1.0)],
                                 "name string, year int, profit double, share double")
    wide = segments.year_pivot(long, ["name"], {"profit": "profit", "share": "share"}, fill_zero=("profit",))
    rows = {r.name: r.asDict() for r in wide.select("name", "y2020_profit", "y2020_share", "y2021_profit", "y2021_share").collect()}
    assert list(rows["a"].values()) == ["a", 1, 0.5, 0, None]
    assert list(rows["b"].values()) == ["b", None, None, 3, 1]
    matrix = segments.metric_matrix(long, "year", "name", "profit").collect()
    assert {tuple(r) for r in matrix} == {(2020, 1, 0), (2021, 0, 3)}
