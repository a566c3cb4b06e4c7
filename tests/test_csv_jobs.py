"""Jobs that start from CSV exports, and forecasts of past years compared between models."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, data_dir, duck
from vitrine.operators import links
from vitrine.plans import queries, runs
from vitrine.plans.shop import ShopJob
from vitrine.sources.csv_files import has_line_breaks, read_csv_text, write_csv
from vitrine.sources.schemas import TABLE_NAMES
from vitrine.sources.tables import ShopTables, read_table


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    """The shop tables as CSV, their columns in alphabetical order."""
    folder = str(tmp_path_factory.mktemp("exports"))
    for name in TABLE_NAMES:
        table = read_table(spark, data_dir("sf0.001"), name)
        write_csv(table.select(*sorted(table.columns)), f"{folder}/{name}.csv")
    return folder


def test_intake_keeps_all_rows_and_reports_links(spark, exports, tmp_path):
    for _ in range(2):
        report = runs.csv_intake_run(spark, exports, str(tmp_path))
    assert_same(report, duck(data_dir("sf0.001"), links.LINK_REPORT_SQL))
    before, after = ShopTables(spark, data_dir("sf0.001")), ShopTables(spark, f"{tmp_path}/tables")
    for name in TABLE_NAMES:
        old, new = before.table(name), after.table(name)
        assert old.dtypes == new.dtypes and old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty(), name


def test_intake_stops_at_a_missing_column(spark, exports, tmp_path):
    broken = str(tmp_path / "broken")
    for name in TABLE_NAMES:
        table = read_csv_text(spark, f"{exports}/{name}.csv")
        write_csv(table.drop("rating"), f"{broken}/{name}.csv")
    with pytest.raises(ValueError, match="rating"):
        runs.csv_intake_run(spark, broken, str(tmp_path / "out"))


def test_files_are_split_unless_a_value_holds_a_line_break(spark, tmp_path):
    plain, broken = str(tmp_path / "plain"), str(tmp_path / "broken")
    rows = spark.range(60_000, numPartitions=1).select("id", F.lit('a "quoted", text').alias("text"))
    write_csv(rows, plain)
    write_csv(rows.union(spark.createDataFrame([(-1, "two\nlines")], "id bigint, text string")), broken)
    assert not has_line_breaks(spark, plain) and has_line_breaks(spark, broken)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        read = read_csv_text(spark, plain)
        assert read.select(F.spark_partition_id()).distinct().count() > 4
        assert read.count() == 60_000 and read_csv_text(spark, broken).count() == 60_001
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_analysis_export_equals_the_queries(spark, exports, tmp_path):
    found = {r.report: (r.rows, r.control_total) for r in runs.analysis_export_run(spark, exports, str(tmp_path)).collect()}
    assert set(found) == set(runs.CONTROL_COLUMNS)
    assert set(os.listdir(tmp_path)) == set(found) | {"segment_year_pivot", "group_year_pivot", "kpi_matrix"}
    for name, column in runs.CONTROL_COLUMNS.items():
        rows, total = getattr(queries, name)(spark, data_dir("sf0.001")).agg(F.count(F.lit(1)), F.sum(column)).first()
        assert found[name][0] == rows and found[name][1] == pytest.approx(total, rel=1e-9), name


def test_models_are_compared_on_days_they_did_not_know(spark, tmp_path):
    base = data_dir("sf0.001")
    cutoffs = [dt.date(2020, 12, 31), dt.date(2021, 12, 31)]
    found = {(r.cutoff, r.target, r.model): r for r in runs.forecast_model_comparison(spark, base, str(tmp_path), cutoffs).collect()}
    assert len(found) == 8 and {r.days for r in found.values()} == {365}
    for r in queries.walk_forward_validation(spark, base, cutoffs).collect():
        assert tuple(found[r.cutoff, r.target, "ridge"])[3:6] == pytest.approx((r.mae, r.rmse, r.r2))
    for cutoff in cutoffs:
        for target in ("Revenue", "COGS"):
            pair = [found[cutoff, target, m] for m in ("ridge", "seasonal")]
            assert [r.is_best for r in pair] == [r.rmse == min(p.rmse for p in pair) for r in pair]

    # Later sales change the scores, never the forecasts.
    job, other = ShopJob(spark, base), ShopJob(spark, base)
    later = F.col("date") > F.lit(cutoffs[0])
    other.__dict__["series"] = job.series.select("series_id", "date", *(
        F.when(later, 3 * F.col(c) + 7).otherwise(F.col(c)).alias(c) for c in ("revenue", "cogs")))
    forecasts = [{(r.target, r.date): r.forecast for r in j.ridge_backtests(cutoffs[:1]).collect()} for j in (job, other)]
    assert len(forecasts[0]) == 730 and forecasts[0] == pytest.approx(forecasts[1])
