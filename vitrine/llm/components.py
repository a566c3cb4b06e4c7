"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``links`` (``a``, ``b``, both bigint).

    The component is its smallest node. Each round links the neighbours of a node to the
    smallest of them, first upwards and then downwards, until all stars are final; the
    number of rounds grows with the logarithm of the longest path. Minima are combined
    before the shuffle, so a node with very many neighbours does no harm.
    """
    pairs = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        upward = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        upward = materialize(upward.where("a <> b").distinct())
        lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
        downward = upward.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = materialize(downward.union(lowest).distinct())
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct())
        before = state
