"""Clusters of vectors against plain whole-number k-means."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tablelab.llm.centroids import WALSH, cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows: list[tuple[int, list[float]]], count: int, rounds: int) -> dict[int, tuple]:
    """k-means in Python's own numbers."""
    points = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:count]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: min((distance(p, c), n) for n, c in enumerate(centres)) for i, p in points.items()}
    for _ in range(rounds):
        found = assign()
        for n in range(len(centres)):
            if own := [points[i] for i, (_, c) in found.items() if c == n]:
                centres[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = {n: sum(d for d, c in found.values() if c == n) for n in range(len(centres))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (c, d, inertia[c], sum(inertia.values()), digest[c]) for i, (d, c) in found.items()}


def test_transform_is_exact():
    assert (WALSH @ WALSH.T == 64 * np.eye(64)).all()
    assert ((np.diff(WALSH) != 0).sum(1) == np.arange(64)).all()


@pytest.mark.parametrize("spread", [1, 30, 1 << 24])
def test_nearest_finds_the_first_of_the_nearest(spread):
    random = np.random.default_rng(5)
    centres = random.integers(-spread, spread + 1, (40, 64))
    centres[7] = centres[3]
    points = np.concatenate([random.integers(-spread, spread + 1, (200, 64)), centres, (centres[:1] + centres[1:2]) // 2])
    cluster, distance = nearest(points @ WALSH.T, centres @ WALSH.T)
    gaps = ((points[:, None] - centres[None]).astype(object) ** 2).sum(2)
    assert cluster.tolist() == gaps.argmin(1).tolist()
    assert distance.tolist() == gaps.min(1).tolist()


@pytest.mark.parametrize("count, rounds", [(6, 5), (40, 2), (300, 1)])
def test_clusters_match_the_plain_version(spark, count, rounds):
    random = np.random.default_rng(3)
    rows = [(i, (random.normal(i % 7, 0.4, 64) / 4).astype(np.float32).tolist()) for i in range(160)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)]  # a frequent vector
    found = cluster_vectors(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(5), count, rounds)
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == plain(rows, count, rounds)


def test_odd_vectors(spark):
    one, nan, inf = [1.0] * 64, float("nan"), float("inf")
    rows = [(1, one, 0), (1, one, None), (None, one, 0), (2, [1e30] * 64, 0), (3, [-1e30] * 64, 0), (4, None, 0), (5, [], 0), (6, one[:63], 0),
            (7, one + one, 0), (8, [None, *one[1:]], 0), (9, [nan, *one[1:]], 0), (10, [inf, *one[1:]], 0), (11, [-inf, *one[1:]], 0)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert sorted(((r.vec_id or 0) for r in found)) == [0, 1, 1, 2, 3]
    assert len({r.cluster for r in found if r.vec_id in (1, None)}) == 1
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
