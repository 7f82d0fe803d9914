"""Clusters against plain search through all centroids with Python's whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from wattbook.llm import centroid_clusters as cc

VECTORS = "vec_id bigint, embedding array<float>, label int, cluster string, distance string"


def plain_clusters(rows, size, clusters, rounds):
    points = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(points, key=lambda p: (hashlib.sha256(f"1:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1]))
    centres = [p[1] for p in order[:clusters]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda v: min((far(v, c), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        members = {}
        for _, v in points:
            members.setdefault(place(v)[1], []).append(v)
        centres = [[sum(c) // len(members[n]) for c in zip(*members[n])] if n in members else old for n, old in enumerate(centres)]
    found = [(i, *place(v)) for i, v in points]
    sums = {}
    for _, d, n in found:
        sums[n] = sums.get(n, 0) + d
    digest = lambda n: hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest()
    return sorted(((i, n, d, sums[n], sum(sums.values()), digest(n)) for i, d, n in found), key=str)


def test_clusters_match_full_search(spark):
    rng = random.Random(4)
    # Few different values, so that many distances tie; ids and rows repeat.
    rows = [(i % 280, [rng.choice([-0.5, -0.011, 0.0, 0.25, 1.0]) for _ in range(4)]) for i in range(300)]
    rows += [rows[0], (None, [0.1, 0.2, 0.3, 0.4]), (900, None), (901, []), (902, [1.0] * 3), (903, [1.0] * 5), (904, [1.0, None, 1.0, 1.0]),
             (905, [1.0, float("nan"), 1.0, 1.0]), (906, [1.0, float("inf"), 1.0, 1.0]), (907, [-900.3, 1e5, 0.0, -0.0])]
    df = spark.createDataFrame([(i, v, None, "x", "y") for i, v in rows], VECTORS)
    for clusters, rounds in ((16, 3), (1, 1), (400, 2)):
        got = cc.centroid_clusters(df.repartition(5), size=4, clusters=clusters, rounds=rounds).collect()
        assert sorted((tuple(r) for r in got), key=str) == plain_clusters(rows, 4, clusters, rounds)
    assert cc.centroid_clusters(df.limit(0), size=4).count() == 0


def test_search_measures_few_centroids_and_finds_the_nearest():
    rng = np.random.default_rng(2)
    centres = rng.integers(-60, 60, (50, 3))
    points = rng.integers(-60, 60, (4000, 3))
    number, distance = cc.nearest(points, centres, cc.neighbour_lists(centres))
    every = ((points[:, None] - centres) ** 2).sum(2)
    assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()
