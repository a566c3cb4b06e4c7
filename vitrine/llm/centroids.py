"""K-means on integer vectors with plain column expressions.

The centroids are a few short arrays, so they stand in the plan as literals. Every pass
computes each vector's distance to all of them, takes the smallest and sums the vectors of
a cluster column by column before anything is shuffled. Only one row per cluster reaches
the driver. All numbers are integers, so results don't depend on the order of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import materialize

DIMENSIONS, CLUSTERS, ROUNDS, SCALE, SEED = 64, 16, 3, 64, 1
# Keeps squared distances of vectors within 64 bits.
MOST_VALUE = 1 << 27


def integer_vectors(table: DataFrame, keep: list[str], vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """Return the ``keep`` columns and ``_vector``, the components times ``scale``, rounded down.

    Rows whose vector is NULL, has another length, or holds a NULL or non-finite component are
    left out. Values beyond ``MOST_VALUE`` count as that limit.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = lambda x: F.floor(F.greatest(F.least(scale * x.cast("double"), F.lit(float(MOST_VALUE))),
                                         F.lit(float(-MOST_VALUE))))
    return table.where((F.size(vector) == dimensions) & finite).select(*keep, F.transform(vector, whole).alias("_vector"))


def nearest(centroids: list[list[int]]) -> Column:
    """``distance`` (squared) and ``cluster`` of the nearest centroid; the smaller number wins a tie."""
    def squared(centroid: list[int]) -> Column:
        parts = F.zip_with("_vector", F.array(*(F.lit(x).cast("bigint") for x in centroid)),
                           lambda x, y: (x - y) * (x - y))
        return F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return F.array_min(F.array(*(F.struct(squared(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids))))


def cluster_vectors(table: DataFrame, id_col: str, keep: list[str], vector_col: str = "embedding",
                    dimensions: int = DIMENSIONS, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Return the ``keep`` columns of the usable vectors with their cluster and how tight it is.

    The first centroids are the vectors whose ids hash lowest together with ``seed``. Each
    round replaces them by the rounded-down means of their vectors; a centroid without vectors
    stays. With fewer usable vectors than ``clusters`` there are fewer clusters, and without any
    there are no rows. Repeated rows count each time. ``inertia`` is the sum of all distances,
    ``cluster_inertia`` that of the cluster. Kept columns named like an added one are replaced.
    """
    added = {"cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"}
    keep = [c for c in keep if c.lower() not in added]
    vectors = integer_vectors(table.withColumn("_id", F.col(id_col)), [*keep, "_id"], vector_col, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "_vector").limit(clusters).select("_vector").collect()
    centroids = [list(row[0]) for row in first] or [[0] * dimensions]
    for _ in range(rounds):
        sums = [F.sum(F.get("_vector", F.lit(i))) for i in range(dimensions)]
        means = vectors.groupBy(nearest(centroids)["cluster"].alias("cluster")).agg(F.count(F.lit(1)), *sums)
        for number, size, *total in means.collect():
            centroids[number] = [x // size for x in total]
    assigned = materialize(vectors.select(*keep, nearest(centroids).alias("_nearest")).select(
        *keep, "_nearest.cluster", "_nearest.distance"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(number, total, sum(inertia.values()), ",".join(map(str, centroids[number])))
            for number, total in inertia.items()]
    tight = table.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, _centroid string")
    # One row per cluster.
    return assigned.join(F.broadcast(tight), "cluster").select(
        *keep, "cluster", "distance", "cluster_inertia", "inertia", F.sha2("_centroid", 256).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, base_path: str) -> DataFrame:
    """Cluster of every usable embedding."""
    return cluster_vectors(spark.read.parquet(f"{base_path}/embeddings.parquet"), "vec_id", ["vec_id"])
