"""Bit-plane clustering against plain whole-number k-means."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from shelfwise.llm.bitplane_clusters import cluster_vectors, component_sums, dot_products, nearest, pack_planes

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, cluster STRING"


def plain_clusters(rows: list[tuple[int, np.ndarray]], k: int, rounds: int) -> dict[int, tuple]:
    """(cluster, distance, inertia of the cluster, inertia, hash) by id."""
    x = np.stack([np.floor(v.astype(np.float64) * 1024).astype(np.int64) for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())
    centroids = x[order[:k]]
    for at in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(2)
        cluster = distance.argmin(1)
        if at < rounds:
            centroids = np.stack([x[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else centroids[c]
                                  for c in range(k)])
    best = distance.min(1)
    return {i: (int(c), int(d), int(best[cluster == c].sum()), int(best.sum()),
                hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for (i, _), c, d in zip(rows, cluster, best, strict=True)}


def test_planes_give_exact_dot_products_and_sums():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-900, 900, (50, 64)), draw.integers(-(1 << 26), 1 << 26, (3, 64))
    assert (dot_products(pack_planes(a), pack_planes(b)[1]) == a @ b[1]).all()
    assert (component_sums(pack_planes(a)) == a.sum(0)).all()
    cluster, distance = nearest(pack_planes(a), np.concatenate([b, a[:1], a[:1]]))
    assert cluster[0] == 3 and distance[0] == 0
    assert pack_planes(np.zeros((2, 64), dtype=np.int64)).shape == (2, 1)
    assert (dot_products(pack_planes(np.full((1, 64), -1)), pack_planes(np.full((1, 64), -1))[0]) == 64).all()


@pytest.mark.parametrize("rounds", [0, 2, 10])
def test_clusters_equal_plain_k_means(spark, rounds):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(5, 64)) / 8
    x = (centres[draw.integers(0, 5, 300)] + draw.normal(size=(300, 64)) / 20).astype(np.float32)
    x[7] *= 500  # needs more planes than the others
    x[100:130] = x[0]
    rows = [(i * 3, v) for i, v in enumerate(x)]
    odd = [(-1, None, "a"), (-2, [0.5] * 63, "a"), (-3, [0.5] * 63 + [None], "a"), (-4, [0.5] * 63 + [float("nan")], None),
           (-5, [0.5] * 63 + [float("-inf")], "a"), (-6, [], "a")]
    vectors = spark.createDataFrame([(i, v.tolist(), "x") for i, v in rows] + odd, SCHEMA).repartition(7)
    found = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(vectors, rounds=rounds).collect()}
    assert found == plain_clusters(rows, 8, rounds)


def test_few_repeated_and_no_vectors(spark):
    one = [0.25] * 64
    found = cluster_vectors(spark.createDataFrame([(1, one, "a"), (1, one, "a"), (None, one, None)], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance, r.inertia) for r in found) == [(0, 0, 0, 0), (1, 0, 0, 0), (1, 0, 0, 0)]
    empty = cluster_vectors(spark.createDataFrame([(1, None, "a")], SCHEMA))
    assert empty.count() == 0 and empty.columns[-1] == "centroid_sha256"


def test_components_too_large_for_exact_distances_are_refused(spark):
    with pytest.raises(Exception, match="would not fit 64 bits"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, "a")], SCHEMA))
