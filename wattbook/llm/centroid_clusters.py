"""Centroid clustering of vectors with Orchard's nearest-neighbour search.

Every centroid has a list of all others, nearest first. A vector's search starts at one centroid and
goes down that centroid's list. When it meets a closer centroid, it jumps to the start of that one's
list; centroids already measured are marked and passed over. No centroid further from the current one
than twice the vector's distance can be closer to the vector, so the search ends there. It stops only
strictly beyond that distance, since a centroid at exactly that distance can tie.

Vectors are rounded down to whole steps of a grid first, so all sums, distances and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.session import stored

#: Steps of the grid in a unit.
GRID = 64
#: Largest component in steps; squared distances of up to 256 components then fit into 63 bits.
MAX_STEPS = 1 << 26
#: Vectors searched for at a time.
BATCH = 1 << 14


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid all of them, nearest first (itself included), and their squared distances."""
    far = np.array([((centroids - c) ** 2).sum(1) for c in centroids])
    order = np.argsort(far, axis=1, kind="stable")
    return order, np.take_along_axis(far, order, 1)


def nearest(vectors: np.ndarray, centroids: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector, the smallest of ties, and its squared distance."""
    order, far = lists
    current = np.zeros(len(vectors), np.int64)
    best = ((vectors - centroids[0]) ** 2).sum(1)
    measured = np.zeros((len(vectors), len(centroids)), bool)
    measured[:, 0] = True
    place, active = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    while len(active):
        here = current[active]
        # d(current, other) > 2 d(vector, current), on squared distances.
        active = active[far[here, place[active]] <= 4 * best[active]]
        other = order[current[active], place[active]]
        place[active] += 1
        fresh = ~measured[active, other]
        at, other = active[fresh], other[fresh]
        measured[at, other] = True
        distance = ((vectors[at] - centroids[other]) ** 2).sum(1)
        closer = (distance < best[at]) | ((distance == best[at]) & (other < current[at]))
        jump = at[closer]
        current[jump], best[jump], place[jump] = other[closer], distance[closer], 0
        active = active[place[active] < len(centroids)]
    return current, best


def on_grid(vectors: DataFrame, id_column: str, vector: str, size: int) -> DataFrame:
    """``id, steps`` of the vectors that have exactly ``size`` finite components."""
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(vector, lambda x: F.floor(GRID * x.cast("double")))
    checked = F.when(F.forall(steps, lambda s: F.abs(s) <= MAX_STEPS), steps).otherwise(
        F.raise_error(F.lit(f"a vector has a component beyond {MAX_STEPS // GRID}")))
    return vectors.where(usable).select(F.col(id_column).alias("id"), checked.cast("array<int>").alias("steps"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; a NULL id counts as an empty one."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = vectors.orderBy(place, "steps").limit(clusters).collect()
    return np.array([r.steps for r in chosen], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the rounded-down mean of each cluster; empty clusters keep theirs."""
    shared, size = vectors.sparkSession.sparkContext.broadcast((centroids, neighbour_lists(centroids))), centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, lists = shared.value
        for batch in batches:
            steps = _matrix(batch.column(0), size)
            sums, counts = np.zeros(centres.shape, np.int64), np.zeros(len(centres), np.int64)
            for at in range(0, len(steps), BATCH):
                part = steps[at:at + BATCH]
                own = nearest(part, centres, lists)[0]
                np.add.at(sums, own, part)
                counts += np.bincount(own, minlength=len(centres))
            used = np.flatnonzero(counts)
            yield pa.record_batch([np.repeat(used, size), np.tile(np.arange(size), len(used)), sums[used].ravel(), np.repeat(counts[used], size)],
                                  ["cluster", "component", "total", "n"])

    parts = vectors.select("steps").mapInArrow(add, "cluster bigint, component bigint, total bigint, n bigint")
    sums = parts.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    result = centroids.copy()
    for row in sums.collect():  # one row for each component of each centroid
        result[row.cluster, row.component] = int(row.total) // row.n
    return result


def with_cluster(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id, cluster, distance`` (squared) of every vector."""
    shared, size = vectors.sparkSession.sparkContext.broadcast((centroids, neighbour_lists(centroids))), centroids.shape[1]

    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            steps = _matrix(batch, size)
            found = [nearest(steps[at:at + BATCH], *shared.value) for at in range(0, len(steps), BATCH)]
            columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 2
            yield pa.StructArray.from_arrays([pa.array(columns[0].astype(np.int32)), pa.array(columns[1])], ["cluster", "distance"])

    return vectors.select("id", F.arrow_udf(assign, "struct<cluster:int,distance:bigint>")("steps").alias("found")).select("id", "found.*")


def centroid_clusters(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", size: int = 64, clusters: int = 16,
                      rounds: int = 3, seed: int = 1) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    Vectors with another number of components than ``size``, or with NULL or non-finite ones, are left
    out; components too large for exact arithmetic are an error. ``distance`` is squared and in steps
    of the grid; the inertias are its sums over the cluster and over all. The hash is that of the
    centroid's components. With fewer vectors than ``clusters`` there are as many clusters as vectors.
    Repeated rows each count; extra columns are ignored.
    """
    points = stored(on_grid(vectors, id_column, vector, size))
    centroids = first_centroids(points, clusters, seed)
    if not len(centroids):
        centroids = np.zeros((1, size), np.int64)  # no vector will ask for it
    for _ in range(rounds):
        centroids = moved(points, centroids)
    placed = stored(with_cluster(points, centroids))
    sums = {r.cluster: int(r.total) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    known = [(c, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, total in sums.items()]
    names = placed.sparkSession.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(names), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
