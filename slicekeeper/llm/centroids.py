"""K-means over integer vectors with an exact nearest-centroid search that skips most centroids.

Centroids are sorted by component sum. A vector looks outward from its own sum. Two bounds spare the
full distance: the squared difference of the sums divided by the width is never above the squared
distance, and neither is that plus the squared difference of the deviations from the mean. Once the
first bound exceeds the best distance found, no centroid further out can win. All distances, sums and
new centroids are integers, so the outcome does not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.llm.common import pinned, read_table


def _measures(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Component sum, deviation from the mean, and length of each point."""
    sums = points.sum(axis=1).astype(float)
    squares = (points.astype(float) ** 2).sum(axis=1)
    return sums, np.sqrt(np.maximum(squares - sums**2 / points.shape[1], 0)), np.sqrt(squares)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid (the smaller number on a tie) and its squared distance, both exact."""
    width = points.shape[1]
    sums, deviations, lengths = _measures(centroids)
    order = np.argsort(sums, kind="stable")
    sums, deviations = sums[order], deviations[order]
    own_sums, own_deviations, own_lengths = _measures(points)
    rounding = 1e-7 * (own_lengths + lengths.max())  # more than the deviations can be off
    right = np.searchsorted(sums, own_sums)
    left = right - 1
    sums = np.concatenate([sums, [np.inf, -np.inf]])  # past either end lies nothing
    best, winner = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(centroids))
    open_points = np.arange(len(points))
    while len(open_points):
        below = own_sums[open_points] - sums[left[open_points]]
        above = sums[right[open_points]] - own_sums[open_points]
        bound = np.minimum(below, above) ** 2 / width
        # Rounding may push a bound up a little; the slack keeps every centroid that could win or tie.
        limit = best[open_points] * (1 + 1e-9) + 1e-6
        going = bound <= limit
        open_points, bound, limit = open_points[going], bound[going], limit[going]
        down = below[going] <= above[going]
        place = np.where(down, left[open_points], right[open_points])
        left[open_points] -= down
        right[open_points] += ~down
        apart = np.abs(own_deviations[open_points] - deviations[place]) - rounding[open_points]
        asked = bound + np.maximum(apart, 0) ** 2 <= limit
        at, number = open_points[asked], order[place[asked]]
        distance = ((points[at] - centroids[number]) ** 2).sum(axis=1)
        closer = (distance < best[at]) | ((distance == best[at]) & (number < winner[at]))
        best[at[closer]], winner[at[closer]] = distance[closer], number[closer]
    return winner, best


def _points(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(len(batch), width).astype(np.int64)


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, the components times ``scale`` rounded down, of every usable vector.

    Left out are vectors of another width, those with a NULL or non-finite component, and those with a
    component too large for exact 64-bit distances (2^27 after scaling at a width of 64).
    """
    most = float(int((2**61 / width) ** 0.5))
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = (F.size("embedding") == width) & F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < most))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("point")
    )


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and ``distance`` for every usable row of ``vectors``, and the final centroids.

    Centroids start as the ``clusters`` vectors whose ids hash lowest with ``seed``; equal ids are ordered
    by their components, a NULL id counts as an empty one. Each round moves a centroid to the mean of its
    vectors, rounded down; one without vectors stays. Fewer vectors than ``clusters`` give fewer
    centroids, none give an empty result. Repeated rows count as often as they occur. See
    ``whole_vectors`` for rows that are left out.
    """
    points = pinned(whole_vectors(vectors, width, scale), "points")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = points.orderBy(F.sha2(name, 256), "point").limit(clusters).collect()
    centroids = [list(row["point"]) for row in first]
    for _ in range(rounds if centroids else 0):
        centroids = _moved(points, centroids, width)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = np.array(centroids, np.int64)
        for batch in batches:
            if len(batch):
                cluster, distance = nearest_centroids(_points(batch, width), centres)
                columns = [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    kind = points.schema["vec_id"].dataType.simpleString()
    return points.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def _moved(points: DataFrame, centroids: list[list[int]], width: int) -> list[list[int]]:
    """The centroids after one round. Each task sends one row of sums per cluster, whatever it reads."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = np.array(centroids, np.int64)
        sums, counts = np.zeros_like(centres), np.zeros(len(centres), np.int64)
        for batch in batches:
            if len(batch):
                found = _points(batch, width)
                cluster, _ = nearest_centroids(found, centres)
                np.add.at(sums, cluster, found)
                counts += np.bincount(cluster, minlength=len(centres))
        used = np.flatnonzero(counts)
        columns = [pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "rows", "sums"])

    totals = points.select("point").mapInArrow(add_up, "cluster int, rows long, sums array<long>")
    exact = [F.sum(F.col("sums")[i].cast("decimal(20,0)")).alias(f"sum_{i}") for i in range(width)]
    moved = list(centroids)
    for row in totals.groupBy("cluster").agg(F.sum("rows").alias("rows"), *exact).collect():  # one row per cluster
        moved[row["cluster"]] = [int(row[f"sum_{i}"]) // row["rows"] for i in range(width)]
    return moved


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding with its cluster, how far it lies from the centre, and how tight the clusters are."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    found = pinned(found, "clusters")
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    about = spark.createDataFrame(
        [(cluster, total, sum(inertia.values()), digests[cluster]) for cluster, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(about), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
