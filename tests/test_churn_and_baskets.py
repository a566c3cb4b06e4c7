"""The churn model against an independent fit, product pairs by brute force, and stock, links and payments on small rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, data_dir, duck
from tests.shop_rows import D, write_tables
from vitrine.operators import bundles, churn, links, reconciliation, survival
from vitrine.operators.churn import logistic_fit, scaled, scaling
from vitrine.plans import queries, runs
from vitrine.sources.tables import ShopTables


def test_logistic_fit_matches_an_independent_solver(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 3)) * [1, 50, 0.1] + [0, 10, 5]
    y = (rng.random(3000) < 1 / (1 + np.exp(-(0.5 + x[:, 0] - 0.02 * x[:, 1])))).astype(int)
    missing = rng.random(3000) < 0.1
    rows = spark.createDataFrame([(*map(float, r[:2]), None if m else float(r[2]), int(t)) for r, m, t in zip(x, missing, y)],
                                 "a double, b double, c double, y int")
    scales = scaling(rows, ["a", "b", "c"])
    found = logistic_fit(rows, [scaled(c, scales) for c in "abc"], "y", penalty=1.0)

    x[missing, 2] = np.nan
    z = np.nan_to_num((x - np.nanmean(x, axis=0)) / np.nanstd(x, axis=0))
    z = np.column_stack([np.ones(len(z)), z])
    w = np.zeros(4)
    for _ in range(20_000):  # plain gradient descent
        slope = z.T @ (1 / (1 + np.exp(-z @ w)) - y) + np.array([0, 1, 1, 1]) * w
        w -= slope / (0.3 * len(z))
        if np.abs(slope).max() < 1e-9:
            break
    assert found == pytest.approx(w, abs=1e-6)


def test_logistic_fit_without_two_outcomes(spark):
    rows = spark.createDataFrame([(1.0, 1), (2.0, 1)], "a double, y int")
    assert logistic_fit(rows, [F.col("a")], "y") == [float("inf"), 0.0]
    assert rows.select(churn.probability([float("inf"), 0.0], [F.col("a")])).first()[0] == 1
    assert np.isnan(logistic_fit(rows.limit(0), [F.col("a")], "y")[0])


def test_churn_run_scores_the_latest_year_and_writes_a_holdout(spark, tmp_path):
    base = data_dir("sf0.01")
    scored = runs.churn_risk_run(spark, base, str(tmp_path)).collect()
    panel = queries.customer_lifecycle(spark, base).where("status <> 'Dropped customer from last year'").toPandas()
    latest = panel[panel.year == panel.year.max()]
    assert {r.customer_id: r.high_revenue for r in scored} == dict(zip(latest.customer_id, latest.high_revenue))
    assert all(0 < r.drop_probability < 1 and r.revenue_at_risk == pytest.approx(r.drop_probability * r.high_revenue)
               for r in scored)
    bands = spark.read.option("header", True).option("inferSchema", True).csv(f"{tmp_path}/holdout").toPandas()
    assert set(bands.year) == {panel.year.max() - 1} and bands.customers.sum() == (panel.year == panel.year.max() - 1).sum()
    assert bands.log_loss.sum() < bands.constant_log_loss.sum()


@pytest.mark.parametrize("block", [3, 200])
def test_pairs_equal_a_plain_count_with_one_very_large_order(spark, block):
    orders = {o: set(np.random.default_rng(o).integers(0, 40, size=o % 12)) for o in range(60)} | {99: set(range(500))}
    rows = [(o, int(p)) for o, products in orders.items() for p in products]
    items = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    found = bundles.order_pairs(items, block).groupBy("product_a", "product_b").count().collect()
    expected = Counter(pair for products in orders.values() for pair in combinations(sorted(map(int, products)), 2))
    assert {(r.product_a, r.product_b): r["count"] for r in found} == expected


def test_an_order_of_thousands_of_products_is_spread_over_tasks(spark):
    items = spark.range(5000).select(F.lit(1).alias("order_id"), F.col("id").alias("product_id"))
    pairs = bundles.order_pairs(items).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in pairs) == 5000 * 4999 // 2
    assert max(r["count"] for r in pairs) < 5000 * 4999 // 4


def test_links_and_payments_match_their_sql(spark, tmp_path):
    base = data_dir("sf0.01")
    assert_same(links.link_report(ShopTables(spark, base)), duck(base, links.LINK_REPORT_SQL))
    found = runs.payment_reconciliation_run(spark, base, str(tmp_path))
    assert_same(found, duck(base, reconciliation.PAYMENT_RECONCILIATION_SQL))
    written = lambda name: spark.read.option("header", True).csv(f"{tmp_path}/{name}")
    assert written("open_orders").count() == found.where("status <> 'settled'").count()
    assert written("monthly_status").agg(F.sum(F.col("orders").cast("long"))).first()[0] == found.count()


def test_links_match_exactly_and_empty_tables_have_zeros(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), promotions=[("PR-1", "a", "fixed", 1.0, D(2020, 1, 1), D(2020, 2, 1), None, "online", 0, None)],
                        order_lines=[(1, 1, 1, 1.0, None, p) for p in ("PR-1", "pr-1", "PR-1 ", None, "pr-1")])
    found = {r.link: tuple(r)[2:] for r in links.link_report(ShopTables(spark, base)).collect()}
    assert found["order_lines.promo_id"] == (5, 1, 3, 2) and found["order_lines.order_id"] == (5, 0, 5, 1)
    assert found["reviews.order_id"] == (0, 0, 0, 0) and len(found) == 10


def test_survival_counts_active_customers_as_unfinished(spark):
    new, old, gone = "New customer", "Old customer", "Dropped customer from last year"
    # One customer leaves after two years, one returns after a gap and is active in the last year, 2023.
    panel = spark.createDataFrame([(1, 2020, new), (1, 2021, old), (1, 2022, gone), (2, 2020, new), (2, 2021, gone),
                                   (2, 2022, new), (2, 2023, old), (3, 2023, new)], "customer_id bigint, year int, status string")
    known = spark.createDataFrame([(1, "direct"), (2, None)], "customer_id bigint, acquisition_channel string")
    found = {(*r[:4], round(r.survival, 9)) for r in survival.customer_survival(panel, known).collect()}
    assert found == {("direct", 1, 1, 0, 1.0), ("direct", 2, 1, 1, 0.0), ("(none)", 1, 2, 1, 0.5),
                     ("(all)", 1, 3, 1, round(2 / 3, 9)), ("(all)", 2, 1, 1, 0.0)}


def test_stock_counts_hold_from_the_day_after(spark, tmp_path):
    def count(day, product, stock):
        return (day, product, None, "s", stock, None, 0, 0, None, 1.0, 0, 0, 0, 0.5)

    days = [D(2020, 1, 30), D(2020, 1, 31), D(2020, 2, 1), D(2020, 2, 29), D(2020, 7, 5), None]
    base = write_tables(
        spark, str(tmp_path), shop_orders=[(i, d, 1, "delivered", None, "mobile", "direct", None) for i, d in enumerate(days)],
        order_lines=[(i, p, 3, 1.0, None, None) for i in range(7) for p in (1, 2)],
        inventory=[count(D(2020, 1, 31), 1, 2), count(D(2020, 1, 31), 1, 2), count(D(2020, 2, 29), 1, 9)])
    found = {(r.order_id, r.product_id): (r.snapshot_date, r.snapshot_age, r.exceeds_stock)
             for r in queries.stock_at_sale(spark, base).collect()}
    first, second, nothing = D(2020, 1, 31), D(2020, 2, 29), (None, None, None)
    assert len(found) == 14 and all(found[i, 2] == nothing for i in range(7))
    assert [found[i, 1] for i in range(7)] == [nothing, nothing, (first, 1, True), (first, 29, True),
                                               (second, (dt.date(2020, 7, 5) - second).days, False), nothing, nothing]
