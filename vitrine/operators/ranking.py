"""Global ranking and running sums without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task. Here
the rows are range-partitioned on the sort key instead. Each range is ranked and
summed on its own, and the offsets of earlier ranges come from a table with one row
per range, which is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return ranges
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), spark.sparkContext.defaultParallelism)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                running_sum: str | None = None, running_col: str | None = None,
                ranges: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n in ``order`` (a total order) and, optionally, a running sum.

    ``order`` must break all ties, so the ranks are unique and deterministic. Spark samples
    the range boundaries anew for each shuffle, so the ranges are written together with the
    rows. The ranks and the offsets are then taken from the same ranges.
    """
    n = _range_count(df, ranges)
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    w = Window.partitionBy("_range").orderBy(*order)
    local = ranged.withColumn("_local_rank", F.row_number().over(w))
    per_range = [F.count(F.lit(1)).alias("_range_rows")]
    if running_sum:
        local = local.withColumn(
            "_local_sum", F.sum(running_sum).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        per_range.append(F.coalesce(F.sum(running_sum), F.lit(0.0)).alias("_range_sum"))
    totals = local.groupBy("_range").agg(*per_range)
    # One row per range: a single-partition window here is bounded by the range count.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_rows_before"),
        *([F.coalesce(F.sum("_range_sum").over(before), F.lit(0.0)).alias("_sum_before")] if running_sum else []),
    )
    out = local.join(F.broadcast(offsets), "_range")
    out = out.withColumn(rank_col, (F.col("_rows_before") + F.col("_local_rank")).cast("bigint"))
    drop = ["_range", "_local_rank", "_rows_before"]
    if running_sum:
        out = out.withColumn(running_col or f"cum_{running_sum}", F.col("_sum_before") + F.col("_local_sum"))
        drop += ["_local_sum", "_sum_before"]
    return out.drop(*drop)


def exact_percentiles(df: DataFrame, value_col: str, quantiles: list[tuple[str, float]]) -> DataFrame:
    """Linearly interpolated percentiles of the non-NULL values of ``value_col``.

    With n sorted values x0..x(n-1), quantile q lies at position q·(n-1) and is
    interpolated between its two neighbours. Returns ``metric, value`` with one row per
    ``(name, q)``. Rows are counted per distinct value first, and a running count over the
    values tells which one lies at a position. With no values, every percentile is NULL.
    """
    spark = df.sparkSession
    counts = (df.select(F.col(value_col).cast("double").alias("v")).where("v is not null")
              .groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("rows")))
    ranked = global_rank(counts, [F.col("v").asc()], running_sum="rows", running_col="upto").select("v", "upto")
    wanted = spark.createDataFrame([(name, float(q)) for name, q in quantiles], "metric string, q double")
    position = F.col("q") * (F.col("n") - 1)
    positions = wanted.crossJoin(ranked.agg(F.max("upto").alias("n"))).select("metric", position.alias("at"))
    # The few positions are sent to the values, of which the two neighbours of each are kept.
    found = ranked.join(F.broadcast(positions), F.col("upto") > F.floor("at")).groupBy("metric", "at").agg(
        F.min("v").alias("low"), F.min(F.when(F.col("upto") > F.ceil("at"), F.col("v"))).alias("high"))
    share = F.col("at") - F.floor("at")
    values = found.select("metric", (F.col("low") + (F.col("high") - F.col("low")) * share).alias("value"))
    # Without values there are no neighbours, but each quantile still has its row.
    return wanted.select("metric").join(values, "metric", "left")
