"""Clusters against a search through all centroids. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tallyspark.llm import centroids as C


@pytest.mark.parametrize("clusters, spread", [(1, 9), (2, 3), (8, 2), (40, 4), (40, 1000)])
def test_walks_find_the_nearest_centroid(clusters, spread):
    draw = np.random.default_rng(clusters + spread)
    vectors, centroids = draw.integers(-spread, spread, (500, 3)), draw.integers(-spread, spread, (clusters, 3))
    apart = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
    found, distance = C.nearest(vectors, centroids)
    assert (found == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> tuple[list[tuple], list[list[int]]]:
    name = lambda i: "~" if i is None else hashlib.sha256(f"3:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(rows, key=lambda r: (name(r[0]), r[1]))[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = [near(v)[1] for _, v in rows]
        for k in set(own):
            mine = [v for (_, v), o in zip(rows, own) if o == k]
            centroids[k] = [sum(column) // len(mine) for column in zip(*mine)]
    return [(i, *near(v)[::-1]) for i, v in rows], centroids


@pytest.mark.parametrize("count", [0, 3, 400])
def test_clusters_match_a_plain_computation(spark, scratch, count):
    draw = random.Random(count)
    rows = [(i // 2, [float(np.float32(draw.choice([-1, 0, 2]) + draw.gauss(0, 0.3))) for _ in range(4)]) for i in range(count)]
    rows += rows[:50] + [(None, r[1]) for r in rows[:2]]
    odd = [(800, None), (801, []), (802, [0.5] * 3), (803, [None] + [0.5] * 3), (804, [math.nan] * 4), (805, [math.inf] * 4)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = C.clustered_embeddings(spark, scratch, clusters=8, rounds=5, length=4).collect()
    want, centroids = plain_clusters([(i, [math.floor(1024 * c) for c in v]) for i, v in rows], 8, 5)
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in got), key=key) == sorted(want, key=key)
    for r in got:
        assert r.inertia == sum(w[2] for w in want) and r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_new_columns_keep_clear_of_others(spark):
    rows = spark.createDataFrame([(i, "mine", [i, 2 * i]) for i in range(9)], "id long, cluster string, v array<long>")
    got, _ = C.cluster(rows, "v", rows["id"], 2, 1)
    assert got.columns == ["id", "cluster", "v", "cluster_", "distance"] and got.where("cluster = 'mine'").count() == 9
