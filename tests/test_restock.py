"""The stock plan against its reference SQL, and on a small shop."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same, data_dir, duck
from vitrine.operators import restock
from vitrine.plans import runs
from vitrine.sources import csv_files


def test_plan_matches_reference_sql_and_writes_its_lists(spark, tmp_path):
    base = data_dir("sf0.01")
    plan = runs.restock_plan_run(spark, base, str(tmp_path))
    assert_same(plan, duck(base, restock.RESTOCK_PLAN_SQL))
    wanted = {str(r.product_id) for r in plan.where("order_units > 0").collect()}
    assert wanted and {r.product_id for r in csv_files.read_csv_text(spark, f"{tmp_path}/purchase_list").collect()} == wanted


def test_stock_is_compared_with_scaled_yearly_units(spark):
    day = lambda month, year=2022: dt.date(year, month, 28)
    counts = [(1, day(11), 50, 10), (1, day(12), 5, 20), (1, day(12), 5, 20), (2, day(12), -3, 10), (3, day(12, 2021), 7, 9)]
    inventory = spark.createDataFrame(counts, "product_id bigint, snapshot_date date, stock_on_hand bigint, units_sold bigint")
    products = spark.createDataFrame([(1, "Casual", 2.0), (3, None, None)], "product_id bigint, category string, cogs double")
    factors = spark.createDataFrame([("Casual", 0.5)], "category string, factor double")
    rows = {r.product_id: r[1:7] for r in restock.restock_plan(inventory, products, factors, 73).collect()}
    # 15 units a month at half a year; an unknown product at a fifth of a year; no count in the base year.
    assert rows[1] == pytest.approx((5, 90.0, 85.0, 0.0, 170.0, 0.0))
    assert rows[2][:4] == pytest.approx((-3, 24.0, 27.0, 0.0)) and rows[2][4:] == (None, None)
    assert rows[3] == (7, 0.0, 0.0, 7.0, None, None)
