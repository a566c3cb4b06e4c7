"""How long High-tier customers stay, with those still active counted as unfinished.

Runs of active years are counted by length first, so the curves are computed on a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.customers import CUSTOMER_LIFECYCLE_SQL, DROPPED, NEW
from vitrine.operators.facts import unique_side

ALL, NO_CHANNEL = "(all)", "(none)"


def customer_survival(panel: DataFrame, customers: DataFrame) -> DataFrame:
    """Per acquisition channel and number of years: spells at risk, dropped ones and the share that survives.

    A spell is a run of consecutive active years of one customer; it starts in a year in which
    the customer is New. The outcome of the latest year isn't known, so spells that reach it are
    at risk only up to the year before.
    """
    active = panel.where(F.col("status") != DROPPED).select("customer_id", "year", "status")
    started = F.max(F.when(F.col("status") == NEW, F.col("year"))).over(
        Window.partitionBy("customer_id").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spells = active.withColumn("start", started).groupBy("customer_id", "start").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.max("year").alias("end"))
    known = unique_side(customers.select("customer_id", "acquisition_channel"), ["customer_id"], "customers")
    latest = active.agg(F.max("year").alias("_latest"))
    channel = F.coalesce("acquisition_channel", F.lit(NO_CHANNEL))
    kinds = (spells.join(known, "customer_id", "left").crossJoin(F.broadcast(latest))
             .groupBy(channel.alias("channel"), "length", (F.col("end") < F.col("_latest")).alias("ended"))
             .agg(F.count(F.lit(1)).alias("spells")))
    kinds = kinds.select(F.explode(F.array("channel", F.lit(ALL))).alias("channel"), "length", "ended", "spells")
    watched = F.when(F.col("ended"), F.col("length")).otherwise(F.col("length") - 1)
    years = kinds.where(watched > 0).select("*", F.explode(F.sequence(F.lit(1), watched)).alias("years"))
    last = F.col("ended") & (F.col("years") == F.col("length"))
    table = years.groupBy("channel", "years").agg(
        F.sum("spells").alias("at_risk"), F.coalesce(F.sum(F.when(last, F.col("spells"))), F.lit(0)).alias("dropped"))
    upto = Window.partitionBy("channel").orderBy("years").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return table.withColumn("survival", F.product(1 - F.col("dropped") / F.col("at_risk")).over(upto))


# Reference SQL (DuckDB, over the raw tables as views) stating what the query returns.

CUSTOMER_SURVIVAL_SQL = "WITH panel AS (" + CUSTOMER_LIFECYCLE_SQL + """),
a AS (SELECT customer_id, year FROM panel WHERE status <> 'Dropped customer from last year'),
g AS (SELECT customer_id, year, year - ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY year) AS run FROM a),
spells AS (SELECT customer_id, COUNT(*) AS length, MIN(year) AS start FROM g GROUP BY customer_id, run),
named AS (
  SELECT COALESCE(c.acquisition_channel, '(none)') AS channel, length, start FROM spells s LEFT JOIN customers c USING (customer_id)
  UNION ALL SELECT '(all)', length, start FROM spells
), t AS (
  SELECT channel, CAST(k AS INTEGER) AS years, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE length = k) AS dropped
  FROM named, range(1, 100) r(k) WHERE length >= k AND start + k - 1 < (SELECT MAX(year) FROM a) GROUP BY 1, 2
)
SELECT channel, years, at_risk, dropped,
       list_product(list(1 - dropped / at_risk) OVER (PARTITION BY channel ORDER BY years)) AS survival FROM t
"""
