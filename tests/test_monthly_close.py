"""Totals that are updated as orders arrive equal those of a full run, however the arrivals are cut."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, data_dir, duck
from tests.shop_rows import D, write_tables
from vitrine.operators import closing
from vitrine.plans import runs


def test_updates_add_up_to_a_full_run(spark, tmp_path):
    base = data_dir("sf0.001")
    assert_same(runs.monthly_close_run(spark, base, str(tmp_path), months=50), duck(base, closing.MONTHLY_CLOSE_SQL))


def test_late_orders_change_closed_months_once(spark, tmp_path):
    lines = [(1, D(2020, 1, 5), 10.0, 4.0), (1, D(2020, 1, 5), 5.0, None), (2, D(2020, 2, 1), 7.0, 1.0), (3, D(2020, 1, 9), 1.0, 1.0)]
    months = {1: D(2020, 1, 1), 2: D(2020, 2, 1), 3: D(2020, 2, 1)}
    arrivals = spark.createDataFrame([(*r, months[r[0]]) for r in lines],
                                     "order_id bigint, order_date date, net_revenue double, gross_margin double, arrival_month date")
    january, february = (arrivals.where(f"arrival_month = '2020-0{m}-01'") for m in (1, 2))
    for part in (january, february, february, january):  # the same arrivals twice
        monthly = closing.take_in(spark, part, str(tmp_path))
    assert sorted(map(tuple, monthly.collect())) == [
        (D(2020, 1, 1), 2, 16.0, 5.0, 1, 15.0, 4.0, D(2020, 2, 1)), (D(2020, 2, 1), 1, 7.0, 1.0, 1, 7.0, 1.0, D(2020, 2, 1))]


@pytest.mark.parametrize("orders", [[], [(3, None), (1, D(2020, 3, 5)), (2, D(2020, 1, 1)), (4, D(2020, 5, 1)), (0, None)]])
def test_orders_arrive_in_the_month_of_the_latest_date_so_far(spark, tmp_path, orders):
    base = write_tables(spark, str(tmp_path / "shop"), shop_orders=[(i, d, 1, None, None, "mobile", "direct", None) for i, d in orders])
    found = {r.order_id: r.arrival_month for r in closing.arrival_months(spark.read.parquet(f"{base}/shop_orders.parquet")).collect()}
    march = D(2020, 3, 1)
    assert found == ({0: None, 1: march, 2: march, 3: march, 4: D(2020, 5, 1)} if orders else {})
    assert runs.monthly_close_run(spark, base, str(tmp_path / "out")).count() == 0
