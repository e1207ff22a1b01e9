"""Clustering of embeddings around centroids, in whole numbers and built-in functions only.

Vectors become whole numbers, so distances and means are exact and the clusters are the
same on every run and cluster. Each round is one pass over the vectors, which brings back one
row of sums per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import checkpointed, let

Centroid = Sequence[int]


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, each component times ``scale`` and rounded down.

    Leaves out null vectors, those of another length than ``dims`` and those with null, NaN
    or infinite components.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    return vectors.filter((F.size("embedding") == dims) & finite).select("vec_id", whole.alias("x"))


def _literal(values: Sequence[int]) -> Column:
    """An array of whole numbers that Spark reads once, when it plans; thousands of single literals would take it minutes."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda total, v: total + v)


def nearest(x: Column, centroids: Sequence[Centroid]) -> Column:
    """``distance, cluster`` of the centroid nearest to ``x``, the first one of equally near ones.

    The squared distance is |x|^2 + |c|^2 - 2xc. The first part is the same for all centroids,
    so only the product is computed for each.
    """
    table = F.arrays_zip(
        F.array(*map(_literal, centroids)).alias("c"),
        _literal([sum(v * v for v in c) for c in centroids]).alias("square"),
        _literal(range(len(centroids))).alias("k"),
    )

    def reach(x: Column, c: Column) -> Column:
        products = _total(F.zip_with(x, c["c"], lambda a, b: a * b))
        return F.struct((c["square"] - products * 2).alias("distance"), c["k"].cast("int").alias("cluster"))

    return let(x, lambda x: F.array_min(F.transform(table, lambda c: reach(x, c))))


def assigned(rows: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """``rows`` with the ``cluster`` and the squared ``distance`` of their nearest centroid."""
    square = _total(F.transform("x", lambda v: v * v))
    return rows.withColumn("_near", nearest(F.col("x"), centroids)).select(
        *rows.columns, F.col("_near.cluster").alias("cluster"), (F.col("_near.distance") + square).alias("distance")
    )


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> list[Centroid]:
    """The vectors with the smallest hashes of seed and id: a random choice that doesn't depend on the order of rows."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r["x"] for r in rows.orderBy(drawn.asc_nulls_last(), "x").limit(clusters).collect()]


def moved(rows: DataFrame, centroids: Sequence[Centroid]) -> list[Centroid]:
    """The centroids after a round: the means of their vectors, rounded down. Those without vectors stay."""
    dims = len(centroids[0])
    sums = [F.sum(F.col("x")[d]).alias(f"s{d}") for d in range(dims)]
    new = list(centroids)
    near = rows.select("x", nearest(F.col("x"), centroids)["cluster"].alias("cluster"))
    for cluster, n, *totals in near.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        new[cluster] = [total // n for total in totals]
    return new


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """``vec_id, cluster, distance, centroid, cluster_inertia, inertia`` of every complete vector.

    Components count in steps of 1 / ``scale``. ``distance`` is squared, ``cluster_inertia`` is its
    sum over the cluster and ``inertia`` that over all vectors. See :func:`whole_vectors` for what is
    left out. With fewer vectors than ``clusters`` each starts a cluster; without any, the result is
    empty. Repeated rows and ids count each. Other columns are not read.
    """
    rows = whole_vectors(vectors, dims, scale)
    centroids = first_centroids(rows, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(rows, centroids)
    placed = assigned(rows, centroids or [[0] * dims]).drop("x")
    placed = checkpointed(placed)
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    found = [(k, list(c), inertia.get(k, 0), sum(inertia.values())) for k, c in enumerate(centroids)]
    table = vectors.sparkSession.createDataFrame(
        found, "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint"
    )
    # One row per cluster.
    return placed.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia")
