"""Rankings over many ranges, hot join keys, and CSV files that read back unchanged."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators import drivers
from vitrine.operators.facts import unique_side
from vitrine.operators.ranking import exact_percentiles, global_rank
from vitrine.plans.shop import ShopJob
from vitrine.sources.csv_files import read_csv_text, write_csv
from vitrine.sources.schemas import TABLE_NAMES
from vitrine.sources.tables import ShopTables


def test_ranks_are_complete_beyond_the_boundary_sample(spark):
    n = 200_000
    rows = spark.range(n).select(F.xxhash64("id").alias("v"), "id", F.concat(F.lit("x"), "id").alias("name"),
                                 F.lit(1.0).alias("one"))
    ranked = global_rank(rows, [F.desc("v"), F.asc("id")], running_sum="one", running_col="upto", ranges=16)
    found = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.max("upto"),
                       F.count(F.when(F.col("rank") != F.col("upto"), 1)), F.count("name")).first()
    assert tuple(found) == (n, 1, n, float(n), 0, n)


def test_percentiles_interpolate_between_repeated_values(spark):
    values = [1.0, 1.0, 2.0, 4.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    found = {r.metric: r.value for r in exact_percentiles(df, "v", [("a", 0.0), ("b", 0.5), ("c", 0.9), ("d", 1.0)]).collect()}
    assert found == pytest.approx({"a": 1.0, "b": 1.5, "c": 3.4, "d": 4.0})
    assert exact_percentiles(df.where("v > 9"), "v", [("a", 0.5)]).first().value is None


def test_hot_key_is_split_in_a_checked_join(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        lines = spark.range(400_000, numPartitions=8).select(
            F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("k"), F.xxhash64("id").alias("v"))
        side = unique_side(spark.range(500_000).select(F.col("id").alias("k"), F.xxhash64("id").alias("w")), ["k"], "side")
        joined = lines.join(side, "k", "left")
        assert len(joined.collect()) == 400_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_many_orders_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(drivers, "TASK_ORDERS", 100)
    orders = spark.range(2000).selectExpr("id as order_id", "id % 7 as customer_id", "date'2020-01-02' as order_date")
    lines = orders.selectExpr("order_id", "if(order_id % 2 = 0, 'p', null) as promo_id")
    ships = orders.selectExpr("order_id", "date'2020-01-05' as ship_date")
    rows = drivers.order_experience(orders, lines, orders.where("order_id < 5"), ships, orders.selectExpr("order_id", "4 as rating"))
    found = rows.withColumn("task", F.spark_partition_id()).agg(F.count_distinct("task"), F.count("*"), F.count_if("has_promo"),
                                                                F.count_if("is_returned"), F.sum("shipping_time")).first()
    assert tuple(found) == (20, 2000, 1000, 5, 6000.0)
    # The orders are dealt before their keys are counted, not only for the join.
    assert rows._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 2


# Made up for the test: texts with padding, quotes, commas, line breaks and missing values.
ODD_ROWS = [(1, " MALE ", dt.date(2020, 1, 2)), (2, "west ", None), (3, 'a "quoted", text', None),
            (4, "two\nlines", None), (5, "", None), (6, None, None), (7, "back\\slash\\", None)]


def test_jobs_read_csv_tables(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = ShopTables(spark, base)
    for name in TABLE_NAMES:
        write_csv(tables.table(name), str(tmp_path / f"{name}.csv"))
    summary = lambda job: sorted(map(str, job.financial_summary.select(
        *(F.round(c, 4) if t == "double" else F.col(c) for c, t in job.financial_summary.dtypes)).collect()))
    assert summary(ShopJob(spark, str(tmp_path), file_format="csv")) == summary(ShopJob(spark, base))
