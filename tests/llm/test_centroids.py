"""Centroid clustering against plain k-means in whole numbers, on vectors made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from ledgerforge.llm.centroids import nearest_centroids, reassign


def plainly(rows, clusters, rounds, seed=1):
    starts = sorted(rows, key=lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [vector for _, vector in starts[:clusters]]

    def nearest(vector):
        return min((sum((x - y) ** 2 for x, y in zip(vector, c)), k) for k, c in enumerate(centroids))[::-1]

    for _ in range(rounds):
        held = [[] for _ in centroids]
        for _, vector in rows:
            held[nearest(vector)[0]].append(vector)
        centroids = [[sum(column) // len(mine) for column in zip(*mine)] if mine else c for mine, c in zip(held, centroids)]
    found = [(i, *nearest(vector)) for i, vector in rows]
    total = sum(distance for _, _, distance in found)
    return sorted((i, k, d, sum(x for _, j, x in found if j == k), total, centroids[k]) for i, k, d in found)


def made_up_vectors(count=300, spread=4):
    draw = random.Random(7)
    return [(i, [draw.randint(-spread, spread) for _ in range(3)]) for i in range(count)]


@pytest.mark.parametrize("clusters, rounds", [(1, 2), (16, 0), (16, 3), (40, 6)])
def test_equals_plain_clustering(spark, clusters, rounds):
    rows = made_up_vectors() + [(1, [0, 0, 0]), (1, [0, 0, 0])]  # small whole numbers: many ties
    vectors = spark.createDataFrame([(i, v, "x", 5) for i, v in rows], "vec_id long, vector array<int>, cluster string, distance int")
    found = nearest_centroids(vectors.repartition(5), 3, clusters, rounds)
    assert sorted(map(tuple, found.collect())) == plainly(rows, clusters, rounds)


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (2, None), (3, [1, None]), (4, [1, 2, 3]), (5, []), (None, [1, 2]), (6, [3, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert sorted(map(tuple, nearest_centroids(vectors, 2).collect())) == plainly([(1, [1, 2]), (6, [3, 2])], 16, 3)
    assert nearest_centroids(vectors.limit(0), 2).count() == 0
    with pytest.raises(OverflowError):
        nearest_centroids(spark.createDataFrame([(1, [2**40, 0])], "vec_id long, vector array<long>"), 2)


def test_bounds_save_distances_even_when_centroids_wander():
    draw = np.random.default_rng(3)
    homes = draw.integers(-10_000, 10_000, (8, 5))
    vectors = (homes[draw.integers(0, 8, 2_000)] + draw.integers(-300, 300, (2_000, 5))).astype(np.int64)
    history = homes[None]
    cluster, bounds, seen = np.zeros(2_000, np.int32), np.zeros((2_000, 8)), np.zeros((2_000, 8), np.int32)
    cluster, _, first = reassign(vectors, cluster, bounds, seen, history)
    assert first == 2_000 * 8
    for i in range(12):  # to and fro: the ways add up, the places stay close
        history = np.concatenate([history, (homes + (2_000 if i % 2 == 0 else 0))[None]])
        cluster, distance, measured = reassign(vectors, cluster, bounds, seen, history)
        every = ((vectors[:, None] - history[-1][None]) ** 2).sum(2)
        assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
        assert measured < 2_000 * 8 / 2
