"""Clusters of embedding vectors around centroids, found by Orchard's search.

Every centroid keeps all others sorted by their distance from it.  A vector
walks down the list of the nearest centroid known so far, jumps to the list of
any closer one, and never measures a centroid twice.  It stops at the first
entry that lies strictly beyond twice its own distance from the list's owner:
by the triangle inequality, none of the rest can be as near.

Components are scaled to integers, so distances, sums and ties are exact and
don't depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.scratch import Stored

SCALE = 256
# Vectors whose search state is held at once.
BLOCK = 4096


def integer_vectors(vectors: DataFrame, width: int, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``point`` (components times 256, floored) of the vectors that have ``width`` finite components.

    Those with a component too large for exact 64-bit distances are left out like infinite ones.
    """
    limit = 2.0 ** ((60 - int(width).bit_length()) // 2 - 1)
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double") * SCALE) < limit))
    kept = vectors.where((F.size(column) == width) & usable)
    return kept.select("vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * SCALE)).alias("point"))


def first_centroids(points: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The points whose ids have the smallest salted hashes; repeated ids are told apart by their components."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = points.select("point", digest.alias("digest")).orderBy("digest", "point").limit(clusters).collect()
    return np.array([row["point"] for row in rows], np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point, the smaller one of equals, and the squared distance."""
    apart = np.stack([((centroids - c) ** 2).sum(1) for c in centroids])
    lists = np.argsort(apart, 1, kind="stable")
    gaps = np.take_along_axis(apart, lists, 1)
    best, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    least = ((points - centroids[0]) ** 2).sum(1)
    visited = np.zeros((len(points), len(centroids)), bool)
    visited[:, 0] = True
    active = np.arange(len(points))
    while len(active):
        owner, at = best[active], place[active]
        near = gaps[owner, at] <= 4 * least[active]
        active, other = active[near], lists[owner[near], at[near]]
        place[active] += 1
        new = ~visited[active, other]
        rows, other = active[new], other[new]
        visited[rows, other] = True
        step = points[rows] - centroids[other]
        distance = np.einsum("ij,ij->i", step, step)
        closer = (distance < least[rows]) | ((distance == least[rows]) & (other < best[rows]))
        moved = rows[closer]
        best[moved], least[moved], place[moved] = other[closer], distance[closer], 0
        active = active[place[active] < len(centroids)]
    return best, least


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            points = part.column("point").flatten().to_numpy().reshape(part.num_rows, -1)
            yield part, points, *nearest(points, centroids)


def move_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floored mean of the points nearest to each centroid; one without points stays.  Tasks send one sum per centroid."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, found, best, _ in _assigned(batches, centroids):
            np.add.at(sums, best, found)
            counts += np.bincount(best, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": counts[used], "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    totals = [F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in points.mapInArrow(add, "cluster int, n long, sums array<long>").groupBy("cluster").agg(F.sum("n"), *totals).collect():
        moved[row[0]] = [total // row[1] for total in row[2:]]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, seed: str = "2") -> DataFrame:
    """Cluster of every vector of ``width`` finite components; other rows are left out.

    Columns: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid`` (its integer components).  Repeated rows count one by one.
    With fewer vectors than ``clusters``, each starts a centroid.
    """
    spark = vectors.sparkSession
    points = Stored(integer_vectors(vectors, width), "points").df
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    centroids = first_centroids(points, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        centroids = move_centroids(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, best, least in _assigned(batches, centroids):
            yield pa.RecordBatch.from_pydict({"vec_id": part.column("vec_id"), "cluster": pa.array(best, pa.int32()), "distance": least})

    assigned = Stored(points.mapInArrow(assign, schema), "clusters").df
    sums = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [(number, total, sum(sums.values()), centroids[number].tolist()) for number, total in sums.items()]
    return assigned.join(F.broadcast(spark.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
