"""Hand-computed cases for the report operators, on small tables the tests build.

Rows include NULLs, unknown keys, repeats and padded, mixed-case text.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.shop_rows import D, write_tables
from vitrine.operators import customers, facts, finance, segments, signals
from vitrine.plans import queries as q
from vitrine.sources.schemas import SCHEMAS
from vitrine.sources.tables import ShopTables


def _rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_line_measures_and_unknown_product(spark, tmp_path):
    base = write_tables(
        spark, str(tmp_path),
        products=[(1, "tee", "Casual", "s", 100.0, 60.0, D(2020, 1, 1))],
        shop_orders=[(10, D(2021, 3, 5), 7, "delivered", "credit_card", "mobile", "direct", "00001"),
                     (11, D(2021, 4, 5), 7, "delivered", "credit_card", "mobile", "direct", "00001")],
        order_lines=[(10, 1, 2, 90.0, 10.0, None), (11, 99, 1, 50.0, None, None)])
    fact = {r.order_id: r for r in q.sales_fact(spark, base).collect()}
    a = fact[10]
    assert (a.gross_revenue, a.net_revenue, a.cogs_value, a.gross_margin) == (200.0, 170.0, 120.0, 50.0)
    assert a.discount_rate == pytest.approx(0.05)
    b = fact[11]
    assert b.gross_revenue == 50.0 and b.cogs_value is None and b.gross_margin is None
    pnl = {r.order_month: r for r in q.monthly_pnl(spark, base).collect()}
    assert pnl[D(2021, 4, 1)].gross_margin == 0.0


def test_repeated_product_key_fails(spark, tmp_path):
    base = write_tables(
        spark, str(tmp_path),
        products=[(1, "a", "Casual", "s", 10.0, 5.0, D(2020, 1, 1)), (1, "b", "Casual", "s", 11.0, 5.0, D(2020, 1, 1))],
        shop_orders=[(10, D(2021, 3, 5), 7, "delivered", "x", "mobile", "direct", "1")],
        order_lines=[(10, 1, 1, 10.0, 0.0, None)])
    with pytest.raises(Exception, match="repeated key in products"):
        q.sales_fact(spark, base).collect()
    with pytest.raises(facts.DuplicateKeyError):
        q.key_uniqueness_check(spark, base)


def test_instalments_spread_over_months(spark, tmp_path):
    base = write_tables(
        spark, str(tmp_path),
        shop_orders=[(10, D(2020, 11, 30), 7, "delivered", "x", "mobile", "direct", "1"),
                     (11, None, 7, "delivered", "x", "mobile", "direct", "1")],
        payments=[(10, 100.0, 2), (10, 200.0, 3), (11, 50.0, 1), (12, 70.0, None)])
    rows = sorted(_rows(q.cash_in_schedule(spark, base), "cash_month", "cash_in"))
    assert rows == [(D(2020, 11, 1), 100.0), (D(2020, 12, 1), 100.0), (D(2021, 1, 1), 100.0)]


def test_tier_edges(spark):
    prices = spark.createDataFrame([(float(p),) for p in range(0, 101, 10)] + [(None,)], "price double")
    th = {r.metric: r.value for r in facts.price_thresholds(prices).collect()}
    assert th == {"medium_start_p40": 40.0, "high_start_p70": 70.0}
    lines = spark.createDataFrame([(40.0,), (70.0,), (None,), (39.9,)], "tier_price double")
    tiers = [r.price_tier for r in facts.price_bucket(lines, facts.price_thresholds(prices)).collect()]
    assert tiers == ["Medium", "High", "Low", "Low"]


def test_gender_allocation(spark):
    tiered = spark.createDataFrame(
        [(1, 1, D(2020, 1, 1), "High", 100.0, 0.0, 100.0), (2, 2, D(2020, 1, 1), "High", 100.0, 0.0, 100.0),
         (3, 3, D(2020, 1, 1), "High", 100.0, 0.0, 100.0)],
        "order_id long, customer_id long, order_date date, price_tier string, net_revenue double, "
        "cogs_value double, gross_margin double")
    custs = spark.createDataFrame([(1, None, " MALE ", "18-24", None), (2, None, "Non-binary", "18-24", None),
                                   (3, None, None, "18-24", None)], SCHEMAS["customers"])
    out = segments.weighted_gender_allocation(tiered, custs).groupBy("gender").agg(F.sum("weighted_profit"))
    assert dict(_rows(out, "gender", "sum(weighted_profit)")) == {"Male": 150.0, "Female": 50.0}


def test_lifecycle_statuses(spark):
    groups = spark.createDataFrame(
        [(1, y, 1, 10.0, 1, 10.0, 5.0, "High only") for y in (2018, 2019, 2021)],
        "customer_id long, year int, all_orders long, all_revenue double, high_orders long, "
        "high_revenue double, high_profit double, customer_group string")
    panel = dict(_rows(customers.customer_lifecycle(groups), "year", "status"))
    assert panel == {2018: customers.NEW, 2019: customers.OLD, 2020: customers.DROPPED,
                     2021: customers.NEW, 2022: customers.DROPPED}


def test_contribution_uses_year_total(spark):
    table = spark.createDataFrame([(2020, "a", 40.0), (2020, "b", 60.0), (2021, "a", 60.0), (2021, "b", 140.0)],
                                  "year int, category string, value double")
    out = {(r.year, r.category): r for r in segments.share_and_change(table, "year", "category", "value").collect()}
    assert out[(2021, "a")].contribution == pytest.approx(0.1)
    assert out[(2021, "a")].total_pct_change == pytest.approx(1.0)


def test_pareto_and_checkpoints(spark):
    per = spark.createDataFrame([(i + 1, p) for i, p in enumerate([50.0, 30.0, 20.0])], "customer_id long, profit double")
    from vitrine.operators.ranking import global_rank
    ranked = global_rank(per, [F.col("profit").desc(), F.col("customer_id")], running_sum="profit",
                         running_col="cum_profit", ranges=2)
    got = sorted(_rows(ranked, "rank", "cum_profit"))
    assert got == [(1, 50.0), (2, 80.0), (3, 100.0)]
    pareto = ranked.withColumn("cum_profit_share", F.col("cum_profit") / 100.0)
    cps = {r.customer_share_target: r for r in customers.pareto_checkpoints(pareto).collect()}
    assert cps[0.5].target_rank == 2 and cps[0.5].cum_profit_share == pytest.approx(0.8)
    empty = customers.pareto_checkpoints(pareto.where("false"))
    assert all(r.target_rank == 0 and r.cum_profit_share == 0.0 for r in empty.collect())


def test_global_rank_matches_sort_with_a_hot_value(spark):
    # A third of the rows share one value, so one range holds all of them.
    vals = [(i, 7.0 if i % 3 == 0 else float(i % 17)) for i in range(600)]
    df = spark.createDataFrame(vals, "id long, v double")
    from vitrine.operators.ranking import global_rank
    ranked = global_rank(df, [F.col("v").desc(), F.col("id")], running_sum="v", running_col="cum", ranges=5)
    got = sorted(_rows(ranked, "rank", "id", "cum"))
    expect = sorted(vals, key=lambda r: (-r[1], r[0]))
    cum = 0.0
    for (rank, rid, c), (eid, ev) in zip(got, expect):
        cum += ev
        assert rid == eid and c == pytest.approx(cum)
    assert [g[0] for g in got] == list(range(1, 601))


def test_bounce_rates(spark):
    wt = spark.createDataFrame([(D(2020, 1, 1), "direct", 100, 1, 1, 0.1, 5.0),
                                (D(2020, 1, 1), "direct", 300, 1, 1, 0.5, 5.0)], SCHEMAS["web_traffic"])
    from vitrine.operators import drivers
    assert drivers.traffic_summary(wt).first().avg_bounce_rate == pytest.approx(0.4)
    assert signals.daily_web_traffic(wt).first().bounce_rate == pytest.approx(0.3)


def test_promotions_active_days(spark):
    promos = spark.createDataFrame(
        [("P1", "a", "fixed", 5.0, D(2020, 1, 1), D(2020, 1, 3), None, "online", 0, None),
         ("P2", "b", "percentage", 10.0, D(2020, 1, 3), D(2020, 1, 4), "Outdoor", "email", 1, None),
         ("P3", "c", "fixed", 1.0, D(2020, 1, 9), D(2020, 1, 5), None, "online", 0, None)], SCHEMAS["promotions"])
    got = sorted(_rows(signals.daily_promotions(promos), "date", "active_promo_count"))
    assert [c for _, c in got] == [1.0, 1.0, 2.0, 1.0]


def test_forward_fill(spark):
    cal = spark.createDataFrame([(D(2020, 1, d),) for d in range(1, 6)], "date date")
    inv = spark.createDataFrame([(D(2020, 1, 2), 1, None, "s", 5, 0, 0, 0, None, 1.0, 0, 0, 0, 0.1),
                                 (D(2020, 1, 4), 1, None, "s", 7, 0, 0, 0, None, 1.0, 0, 0, 0, 0.1)],
                                SCHEMAS["inventory"])
    got = [s for _, s in sorted(_rows(signals.forward_fill(inv, cal), "date", "stock_on_hand"))]
    assert got == [0, 5, 5, 7, 7]


def test_histogram_two_prices(spark):
    prices = spark.createDataFrame([(0.0,), (30.0,), (None,)], "price double")
    counts = [c for _, c in sorted(_rows(segments.price_histogram(prices), "bin_start", "product_count"))]
    assert len(counts) == 30 and counts[0] == 1 and counts[-1] == 1 and sum(counts) == 2


def test_lenient_csv_read(spark, tmp_path):
    folder = tmp_path / "orders_csv"
    folder.mkdir()
    # Made up for the test: one impossible date and one empty field.
    (folder / "part-0.csv").write_text(
        "order_id,order_date,customer_id,order_status,payment_method,device_type,order_source,zip\n"
        "1,2020-01-05,7,delivered,card,mobile,direct,00001\n"
        "2,31/02/2019,8,,card,desktop,referral,00002\n")
    from vitrine.sources.csv_files import read_csv_lenient
    rows = {r.order_id: r for r in read_csv_lenient(spark, str(folder), SCHEMAS["shop_orders"]).collect()}
    assert rows[1].order_date == D(2020, 1, 5) and rows[2].order_date is None and rows[2].order_status is None


def test_declared_schema_is_enforced(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "product_id string, price string")
    bad.write.parquet(str(tmp_path / "products.parquet"))
    with pytest.raises(Exception, match="product_id"):
        ShopTables(spark, str(tmp_path)).products


def test_report_format_strings(spark):
    annual = spark.createDataFrame([(2020, 1234567.0, 1500.0, 999.4, -2500.0, 0.0, 0.0, 0.0, 1234, 0.2346)],
                                   "year int, gross_revenue double, net_revenue double, cogs double, "
                                   "gross_margin double, cash_in double, cash_out_inventory double, "
                                   "net_cash_flow double, order_count long, margin_rate double")
    r = finance.report_format(annual).first()
    assert (r.year, r.gross_revenue, r.net_revenue, r.cogs, r.gross_margin) == ("2020", "1.2M", "1.5K", "999", "-2.5K")
    assert (r.order_count, r.margin_rate) == ("1,234", "23.5%")


def test_daily_line_totals_feed_series_and_item_mix(spark, tmp_path):
    """One aggregate of the lines per day and category gives the same series and item mix
    as summing the lines directly, with NULL categories, costs and discounts, a repeated
    line, an unknown product, a line without an order date and a day without lines."""
    base = write_tables(
        spark, str(tmp_path),
        products=[(1, "tee", "Casual", "s", 100.0, 60.0, D(2020, 1, 1)),
                  (2, "coat", "Outdoor", "s", 300.0, None, D(2020, 1, 1)),
                  (3, "cap", None, "s", 20.0, 5.0, D(2020, 1, 1))],
        shop_orders=[(10, D(2021, 3, 1), 7, "delivered", "credit_card", "mobile", "direct", "00001"),
                     (11, D(2021, 3, 3), 8, "delivered", "credit_card", "mobile", "direct", "00001"),
                     (12, None, 8, "created", "credit_card", "mobile", "direct", "00001")],
        order_lines=[(10, 1, 2, 90.0, 10.0, None), (10, 1, 2, 90.0, 10.0, None),
                     (10, 2, 1, 280.0, None, None), (11, 3, 3, 20.0, 0.0, None),
                     (11, 99, 1, 50.0, 5.0, None), (11, 2, 1, None, 0.0, None), (12, 1, 1, 95.0, 0.0, None)])
    tables = ShopTables(spark, base)
    fact = facts.line_fact(tables.order_lines, tables.products, tables.shop_orders)
    totals = signals.daily_line_totals(fact, ["category"])

    series = {r.date: (r.revenue, r.cogs) for r in signals.series_from_totals(totals).collect()}
    # 1 March: 2·(2·90 − 10) + (280 − 0); cost 2·2·60 (the coat has no cost).
    # 3 March: 3·20 + (50 − 5) (unknown product); cost 3·5. The line without a price adds nothing.
    assert series == {D(2021, 3, 1): (620.0, 240.0), D(2021, 3, 2): (0.0, 0.0), D(2021, 3, 3): (105.0, 15.0)}

    by_cat = {(r.series_id, r.date): (r.revenue, r.cogs)
              for r in signals.series_from_totals(totals, "category").collect()}
    assert sorted({k[0] for k in by_cat}) == ["Casual", "Outdoor"]
    assert by_cat[("Casual", D(2021, 3, 1))] == (340.0, 240.0)
    assert by_cat[("Outdoor", D(2021, 3, 1))] == (280.0, 0.0)
    assert by_cat[("Outdoor", D(2021, 3, 3))] == (0.0, 0.0)
    assert by_cat[("Casual", D(2021, 3, 2))] == (0.0, 0.0)

    mix = {r.date: r for r in signals.item_mix_from_totals(totals).collect()}
    direct = {r.date: r for r in signals.daily_item_mix(fact).collect()}
    assert mix.keys() == direct.keys() == {D(2021, 3, 1), D(2021, 3, 3)}
    m = mix[D(2021, 3, 1)]
    # The coat's NULL discount leaves it out of the payment proxy but not out of the units.
    assert (m.units, m.discount_amount, m.payment_value_proxy) == (5.0, 20.0, 340.0)
    assert (m.casual_units, m.outdoor_units, m.streetwear_units) == (4.0, 1.0, 0.0)
    assert m.casual_unit_share == pytest.approx(0.8)
    for d in mix:
        assert mix[d].asDict() == pytest.approx(direct[d].asDict())
