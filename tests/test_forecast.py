"""Ridge fit, recursive forecast and explanations, checked against independent calculations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from vitrine.operators import baseline, explain, features, forecast
from vitrine.plans.shop import ShopJob


@pytest.fixture(scope="module")
def job(spark):
    return ShopJob(spark, data_dir("sf0.001"))


def test_forecast_ignores_targets_after_cutoff(job):
    cutoff = dt.date(2021, 12, 31)
    frame = job.frame(cutoff).where(F.col("revenue").isNotNull() & (F.col("date") <= dt.date(2022, 3, 31)))
    model = job.model(cutoff, cutoff)
    names = job.feature_names
    base = forecast.recursive_forecast(frame, model, names, train_end=cutoff).orderBy("date").toPandas()
    later = F.col("date") > F.lit(cutoff)
    changed = frame.withColumn("revenue", F.when(later, F.col("revenue") * 3 + 7).otherwise(F.col("revenue"))) \
        .withColumn("cogs", F.when(later, F.lit(0.0)).otherwise(F.col("cogs")))
    other = forecast.recursive_forecast(changed, model, names, train_end=cutoff).orderBy("date").toPandas()
    assert len(base) == 90
    assert np.allclose(base[["revenue", "cogs"]].to_numpy(), other[["revenue", "cogs"]].to_numpy())
    # The first forecast day's one-day lag is the last actual before the cutoff.
    last_actual = job.series.where(F.col("date") == F.lit(cutoff)).first().revenue
    assert base["revenue_lag_1"].iloc[0] == pytest.approx(last_actual)
    assert base["revenue_lag_1"].iloc[1] == pytest.approx(base["revenue"].iloc[0])


def test_contributions_rebuild_the_forecast(job):
    fc = job.refit_forecast
    sums = job.refit_contributions.groupBy("date", "target").agg(F.sum("contribution").alias("s"))
    b0 = {r.target: r.coef for r in job.model().where("position = 0").collect()}
    rows = {r.date: r for r in fc.select("date", "log_revenue", "log_cogs", "revenue").collect()}
    assert len(rows) == 548 and all(r.revenue >= 0 for r in rows.values())
    for r in sums.collect():
        want = rows[r.date].log_revenue if r.target == "Revenue" else rows[r.date].log_cogs
        assert b0[r.target] + r.s == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_feature_themes(spark):
    names = ["revenue_lag_364", "revenue_roll_mean_7", "sales_md_revenue_mean", "md_active_promo_count",
             "mwd_stock_on_hand", "md_refund_amount", "md_rating_mean", "md_sessions", "md_east_orders",
             "md_outdoor_units", "md_payment_value", "doy", "year_sin", "revenue_roll_std_7", "md_order_count"]
    df = spark.createDataFrame([(n,) for n in names], "feature string")
    got = dict((r.feature, r.theme) for r in explain.feature_signal_labels(df).collect())
    assert got == {
        "revenue_lag_364": "same-season yearly pattern", "revenue_roll_mean_7": "recent sales momentum",
        "sales_md_revenue_mean": "historical sales seasonality", "md_active_promo_count": "promotion intensity",
        "mwd_stock_on_hand": "inventory availability", "md_refund_amount": "return/refund pressure",
        "md_rating_mean": "customer satisfaction signal", "md_sessions": "web demand signal",
        "md_east_orders": "regional demand mix", "md_outdoor_units": "product category mix",
        "md_payment_value": "payment behavior", "doy": "calendar effect", "year_sin": "calendar effect",
        "revenue_roll_std_7": "other model signal", "md_order_count": "other model signal"}


def test_theme_sums_rebuild_the_forecast(job):
    themed = explain.theme_contributions(job.refit_contributions, job.feature_labels)
    b0 = {r.target: r.coef for r in job.model().where("position = 0").collect()}
    rows = {r.date: r for r in job.refit_forecast.select("date", "log_revenue", "log_cogs").collect()}
    sums = themed.groupBy("date", "target").agg(F.sum("contribution").alias("s"), F.sum("feature_count").alias("n"))
    got = sums.collect()
    assert len(got) == 2 * len(rows)
    for r in got:
        want = rows[r.date].log_revenue if r.target == "Revenue" else rows[r.date].log_cogs
        assert b0[r.target] + r.s == pytest.approx(want, rel=1e-9, abs=1e-9)
        assert r.n == len(job.feature_names)
    feats = explain.model_features(features.model_frame(job.frame(), job.feature_names)).collect()
    assert sorted((r.position, r.feature) for r in feats) == list(enumerate(job.feature_names, start=1))
    # Brute force on one day: the theme of each feature, summed by hand.
    day = min(rows)
    labels = {r.feature: r.theme for r in job.feature_labels.collect()}
    by_hand = {}
    for r in job.refit_contributions.where((F.col("date") == F.lit(day)) & (F.col("target") == "COGS")).collect():
        by_hand[labels[r.feature]] = by_hand.get(labels[r.feature], 0.0) + r.contribution
    got_day = {r.business_signal: r.contribution
               for r in themed.where((F.col("date") == F.lit(day)) & (F.col("target") == "COGS")).collect()}
    assert got_day.keys() == by_hand.keys()
    for k, v in by_hand.items():
        assert got_day[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_explanations_from_notable_days_only(job):
    """Splitting only the notable days into contributions explains them exactly as
    splitting every forecast day does."""
    dates = baseline.notable_dates(job.refit_forecast.select("series_id", "date", "revenue"))
    every_day = explain.explain_dates(job.refit_contributions, job.model(), dates, job.feature_labels)
    got = sorted(tuple(r) for r in job.explained.collect())
    want = sorted(tuple(r) for r in every_day.collect())
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert a[:3] == b[:3] and a[5] == b[5] and a[8:] == b[8:]
        assert a[3:5] == pytest.approx(b[3:5], rel=1e-9) and a[6:8] == pytest.approx(b[6:8], rel=1e-9, abs=1e-12)
