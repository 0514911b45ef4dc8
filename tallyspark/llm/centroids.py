"""Clustering of embeddings around centroids, with exact whole-number arithmetic.

Each vector looks for its nearest centroid by walking a list: for every
centroid, the others by distance from it.  When the walk meets a closer
centroid it goes on in that one's list, without measuring any centroid twice.
It may stop at the first centroid that lies more than twice as far from the
current one as the vector does, for all that follow are farther still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.common import free_name, read_table, ship_package, stored
from tallyspark.llm.vectors import matrix, whole_vectors


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smallest of several, and the squared distance."""
    apart = squared_distances(centroids[:, None], centroids[None])
    lists = np.argsort(apart, axis=1, kind="stable")
    best, place = np.zeros(len(vectors), dtype=np.int64), np.zeros(len(vectors), dtype=np.int64)
    distance = squared_distances(vectors, centroids[0])
    seen = np.zeros((len(vectors), len(centroids)), dtype=bool)
    seen[:, 0] = True
    walking = np.arange(len(vectors))
    while len(walking):
        other = lists[best[walking], place[walking]]
        near = apart[best[walking], other] <= 4 * distance[walking]
        walking, other = walking[near], other[near]
        place[walking] += 1
        new = ~seen[walking, other]
        at, met = walking[new], other[new]
        seen[at, met] = True
        found = squared_distances(vectors[at], centroids[met])
        closer = (found < distance[at]) | ((found == distance[at]) & (met < best[at]))
        at = at[closer]
        best[at], distance[at], place[at] = met[closer], found[closer], 0
        walking = walking[place[walking] < len(centroids)]
    return best, distance


def moved(vectors: DataFrame, column: str, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of the mean of its vectors; those without vectors stay.

    Every task adds up its own vectors, so a popular centroid costs one row for each task.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            x = matrix(batch.column(0))
            cluster, _ = nearest(x, centroids)
            for c in np.unique(cluster):
                sums[c] += x[cluster == c].sum(axis=0)
            counts += np.bincount(cluster, minlength=len(centroids))
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full]), pa.array(list(sums[full]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    parts = vectors.select(column).mapInArrow(add_up, "cluster long, n long, sums array<long>")
    means = parts.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()
    after = centroids.copy()
    for r in means:
        after[r.cluster, r.at] = int(r.total) // r.n
    return after


def cluster(vectors: DataFrame, column: str, first: Column, clusters: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Whole-number vectors of one length with their ``cluster`` and squared ``distance``, and the centroids.

    The centroids start as the vectors that are smallest by ``first``, fewer
    if there are not enough.  Underscores follow a new column's name if it is taken.
    """
    ship_package(vectors.sparkSession)
    start = vectors.orderBy(first.asc_nulls_last(), column).limit(clusters).select(column).collect()
    centroids = np.array([r[0] for r in start], dtype=np.int64)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(vectors, column, centroids)
    names = [free_name(vectors, "cluster"), free_name(vectors, "distance")]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest(matrix(batch.column(column)), centroids)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.astype(np.int32)), pa.array(distance)], names=[*batch.schema.names, *names])

    fields = [T.StructField(names[0], T.IntegerType()), T.StructField(names[1], T.LongType())]
    return vectors.mapInArrow(assign, T.StructType([*vectors.schema.fields, *fields])), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str, clusters: int = 8, rounds: int = 10, length: int = 64) -> DataFrame:
    """Cluster of every embedding with ``length`` finite components, and how tight the clusters are.

    The first centroids are the vectors whose salted ids have the smallest
    hashes.  Equal ids are ordered by vector, and vectors without id come last.
    """
    whole = whole_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    whole = stored(whole.where(F.size("embedding") == length), "embeddings")
    placed, centroids = cluster(whole, "embedding", F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256), clusters, rounds)
    placed = stored(placed.drop("embedding"), "clusters")
    sums = {r.cluster: int(r.total) for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    texts = [",".join(map(str, c)) for c in centroids]
    by_cluster = lambda values, kind: F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("cluster")]
    return placed.select("vec_id", "cluster", "distance", by_cluster([sums.get(c, 0) for c in range(len(texts))], "long").alias("cluster_inertia"),
                         F.lit(sum(sums.values())).cast("long").alias("inertia"), F.sha2(by_cluster(texts, "string"), 256).alias("centroid_sha256"))
