"""Vector clusters against plain recomputation. All vectors are made up for the tests."""

import random
from hashlib import sha256
from math import floor

import numpy as np
import pytest

from tracelens.llm.vector_clusters import VantageTree, cluster_vectors

DDL = "vec_id long, embedding array<float>, cluster string, distance int"


def plain_clusters(rows, count, rounds, length):
    kept = [(i, [floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and abs(x) < 1e5 for x in v)]
    first = sorted(kept, key=lambda r: sha256(f"2:{r[0]}".encode()).hexdigest())[:count]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c
                     for k, c in enumerate(centroids)]
    out = [(i, *nearest(v)) for i, v in kept]
    total = sum(far for _, far, _ in out)
    return sorted((i, k, far, sum(f for _, f, o in out if o == k), total,
                   sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, far, k in out)


@pytest.mark.parametrize("count", [1, 7, 40, 500])
def test_clusters_match_plain_rounds(spark, count):
    rng = random.Random(5)
    # Quarters make many equal distances; the rest are odd rows.
    rows = [(i, [rng.randrange(-4, 5) / 4 for _ in range(3)]) for i in range(300)]
    rows += [(i + 300, [round(rng.gauss(i % 5, .2), 3) for _ in range(3)]) for i in range(200)]
    rows += [(900, None), (901, []), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 2.0]),
             (904, [float("inf")] * 3), (905, [1.0, 2.0]), (7, rows[7][1])]
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], DDL).repartition(5)
    found = sorted(tuple(r) for r in cluster_vectors(table, count, rounds=3, length=3).collect())
    assert found == plain_clusters(rows, count, 3, 3)


def test_tree_finds_the_nearest_centroid_with_the_smallest_number():
    rng = np.random.default_rng(1)
    for spread in (1, 3, 1000):
        centroids = rng.integers(-spread, spread + 1, (60, 4))
        vectors = rng.integers(-spread, spread + 1, (500, 4))
        far = ((vectors[:, None] - centroids) ** 2).sum(2)
        label, best = VantageTree(centroids).nearest(vectors)
        assert label.tolist() == far.argmin(1).tolist() and best.tolist() == far.min(1).tolist()


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], DDL)).count() == 0
    assert cluster_vectors(spark.createDataFrame([(1, [1.0], "", 1)], DDL)).count() == 0
