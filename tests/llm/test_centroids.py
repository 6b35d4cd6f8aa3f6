import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from slicekeeper.llm.centroids import cluster_vectors, clustered_vectors, nearest_centroids

SCHEMA = "vec_id long, embedding array<float>, label int, point string, cluster string"


def plainly(points, centroids):
    """Nearest centroids by trying all of them, with unbounded integers."""
    found = []
    for point in points:
        distances = [sum((a - b) ** 2 for a, b in zip(point, centroid, strict=True)) for centroid in centroids]
        found.append((distances.index(min(distances)), min(distances)))
    return found


@pytest.mark.parametrize("spread", [1, 5, 1000, 2**26])
def test_search_is_exact(spread):
    rng = np.random.default_rng(spread)
    for width, clusters in [(1, 3), (8, 40), (64, 16), (64, 1)]:
        points = rng.integers(-spread, spread + 1, (300, width))
        centroids = np.concatenate([points[: clusters // 2], rng.integers(-spread, spread + 1, (clusters - clusters // 2, width))])
        centroids[-1] = centroids[0]  # a tie
        points[0] = spread  # no deviation from the mean
        found = nearest_centroids(points, centroids)
        assert list(zip(*(part.tolist() for part in found), strict=True)) == plainly(points.tolist(), centroids.tolist())


def vectors(n=400):
    rng = random.Random(3)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(middles)], 1) for i in range(n)]
    rows += [(1000 + i, rows[0][1], None) for i in range(150)]  # copies
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [math.nan] + [0.5] * 63, [math.inf] + [0.5] * 63, [1e30] * 64]
    rows += [(2000 + i, vector, 1) for i, vector in enumerate(odd)]
    rows += [(3000, [0.0] * 64, 1), (3001, [-0.001] * 64, 1), (None, [0.25] * 64, 1), (5, rows[5][1], 1)]
    return [(*row, "x", "y") for row in rows]


def expected(rows, clusters=16, rounds=3):
    """The clustering by the rules, with plain loops."""
    kept = []
    for vec_id, vector, *_ in rows:
        if vector and len(vector) == 64 and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in vector):
            kept.append((vec_id, [math.floor(64 * float(np.float32(x))) for x in vector]))

    def digest(vec_id):
        return hashlib.sha256(f"1:{'' if vec_id is None else vec_id}".encode()).hexdigest()

    centroids = [point for _, point in sorted(kept, key=lambda row: (digest(row[0]), row[1]))[:clusters]]
    for _ in range(rounds):
        groups = {}
        for (_, point), (cluster, _) in zip(kept, plainly([p for _, p in kept], centroids), strict=True):
            groups.setdefault(cluster, []).append(point)
        for cluster, points in groups.items():
            centroids[cluster] = [sum(column) // len(points) for column in zip(*points, strict=True)]
    found = plainly([p for _, p in kept], centroids)
    inertia = Counter()
    for cluster, distance in found:
        inertia[cluster] += distance
    names = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    return Counter(
        (vec_id, cluster, distance, inertia[cluster], inertia.total(), names[cluster])
        for (vec_id, _), (cluster, distance) in zip(kept, found, strict=True)
    )


@pytest.mark.parametrize("rows", [vectors(), vectors()[:7], vectors()[550:558], []], ids=["many", "few", "odd", "none"])
def test_clusters_equal_plain_loops(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(os.path.join(tmp_path, "embeddings.parquet"))
    assert Counter(map(tuple, clustered_vectors(spark, str(tmp_path)).collect())) == expected(rows)


def test_other_widths(spark):
    table = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(20)], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(table, clusters=2, width=2, scale=1)
    assert len(centroids) == 2 and found.count() == 20
