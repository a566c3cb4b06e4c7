"""Pivoted reports and ranked coefficients on small tables made up for the tests, cell by cell."""

from __future__ import annotations

from vitrine.operators import customers, segments


def test_kpi_matrix_has_every_group_and_metric(spark):
    rows = [(2021, "High only", customers.OLD, 3, 1.5, 20.0, None, None, None),
            (2022, "High only", customers.DROPPED, 0, None, 7.0, -3, 0.5, 1.0)]
    kpis = spark.createDataFrame(rows, "year int, customer_group string, status string, customers bigint, avg_frequency double, "
                                 "avg_aov double, customers_change bigint, avg_frequency_change double, avg_aov_change double")
    wide = customers.kpi_matrix(kpis)
    assert wide.columns[4:] == [f"y{year}_{status}" for year in (2021, 2022) for status in ("old", "new", "dropped")]
    cells = {(r.customer_group, r.metric): tuple(r)[4:] for r in wide.collect()}
    assert len(cells) == 24
    assert cells["High only", "customers"] == (3, None, None, None, None, 0)
    assert cells["High only", "avg_frequency"] == (1.5, None, None, None, None, None)
    assert cells["High only", "customers_change"] == (None, None, None, None, None, -3)
    assert set(cells["High + medium + low", "avg_aov"]) == {None}


def test_year_pivots_keep_labels_and_order(spark):
    measures = (5.0, 0.5, None, None)
    summary = spark.createDataFrame(
        [("Female", tier, age, 2022, *measures) for tier, age in
         (("Low", "All Ages"), ("High", "25-34"), ("High", "All Ages"), ("High", "18-24"))],
        "gender string, price_tier string, age_group string, year int, profit double, profit_share double, "
        "pct_change double, pct_contribute double")
    rows = segments.segment_year_pivot(summary).orderBy("gender", "tier_order", "age_order").collect()
    tiers = sorted(("High", "Low"), key=segments.TIER_ORDER.get)
    expected = {"High": ["High", "  18-24", "  25-34"], "Low": ["Low"]}
    assert [r.segment for r in rows] == [label for tier in tiers for label in expected[tier]]
    assert {tuple(r)[6:] for r in rows} == {measures}

    groups = spark.createDataFrame(
        [("High overlap low", 2, 2021, None, None, None, None), ("High only", 0, 2022, 4.0, 1.0, 9.0, 8.0)],
        "customer_group string, group_order int, year int, high_profit double, profit_share double, "
        "pct_change_vs_last_year double, pct_contribute_to_year_change double")
    wide = customers.group_year_pivot(groups).orderBy("group_order").collect()
    assert [tuple(r) for r in wide] == [(0, "High only", None, None, None, None, 4, 1, 9, 8),
                                        (2, "High overlap low", 0, None, None, None, None, None, None, None)]
