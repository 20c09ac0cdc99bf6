"""Exact k-means over vectors of 64 whole numbers, packed as bit planes.

Bit plane ``i`` of a vector gathers bit ``i`` of its 64 components in one
64-bit word.  The dot product of two vectors is then a sum over pairs of
planes: the number of ones that both planes share, times the planes' weights.
Numbers are in two's complement, so the last plane weighs negative and may be
repeated to lengthen a vector.  Everything stays in whole numbers; results do
not depend on how Spark divides the rows.

A vector of embeddings needs about ten words instead of 64 floats, and only
these are read in each round.  Tasks return the sums of their clusters, so a
round sends a few rows per task to the driver's 64-component centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sinks.writers import materialize
from shelfwise.sources.tables import read_table

COMPONENTS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
LARGEST = 1 << 27  # components below it keep squared distances within 64 bits
SLICE = 4096  # vectors whose planes are held unpacked or compared at once


def pack_planes(x: np.ndarray) -> np.ndarray:
    """Bit planes (n x planes, uint64) of whole numbers ``x`` (n x 64), as many as the largest of them needs."""
    planes = int(max(x.max(initial=0), ~x.min(initial=0))).bit_length() + 1
    bits = (x[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(planes: int) -> np.ndarray:
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the vectors with planes ``a`` (n x planes) and the one with planes ``b``."""
    total = np.zeros(len(a), dtype=np.int64)
    for plane, weight in zip(b, plane_weights(len(b)), strict=True):
        total += (np.bitwise_count(a & plane) @ plane_weights(a.shape[1])) * weight
    return total


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sum of the vectors with these planes, component by component."""
    total = np.zeros(COMPONENTS, dtype=np.int64)
    for at in range(0, len(planes), SLICE):
        part = np.ascontiguousarray(planes[at:at + SLICE], dtype="<u8").view(np.uint8)
        ones = np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += plane_weights(planes.shape[1]) @ ones.reshape(-1, COMPONENTS)
    return total


def even_planes(column: pa.Array) -> np.ndarray:
    """The planes of a batch as one matrix; shorter vectors repeat their last plane."""
    ends = np.asarray(column.offsets)
    longest = int(np.diff(ends).max())
    at = np.minimum(ends[:-1, None] + np.arange(longest), ends[1:, None] - 1)
    return column.values.to_numpy().view(np.uint64)[at]


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, squared distance) of each vector; the smaller number wins ties."""
    cluster, distance = np.zeros(len(planes), dtype=np.int32), np.zeros(len(planes), dtype=np.int64)
    packed = [pack_planes(c[None])[0] for c in centroids]
    for at in range(0, len(planes), SLICE):
        part = planes[at:at + SLICE]
        own = sum((np.bitwise_count(part & part[:, [i]]) @ plane_weights(part.shape[1])) * w
                  for i, w in enumerate(plane_weights(part.shape[1])))
        all_distances = np.stack([own - 2 * dot_products(part, p) + c @ c for p, c in zip(packed, centroids, strict=True)])
        cluster[at:at + SLICE] = all_distances.argmin(0)
        distance[at:at + SLICE] = all_distances.min(0)
    return cluster, distance


def packed_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, planes) of the vectors with 64 components, all of them finite, times ``scale`` and rounded down."""
    usable = (F.size("embedding") == COMPONENTS) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(batch.column(1).flatten().to_numpy().reshape(-1, COMPONENTS) * scale)
            if np.abs(x).max(initial=0) >= LARGEST:
                raise ValueError(f"a component times {scale} reaches {LARGEST}; squared distances would not fit 64 bits")
            planes = pack_planes(x.astype(np.int64))
            ends = np.arange(len(x) + 1, dtype=np.int32) * planes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, planes.reshape(-1).view(np.int64))], names=["vec_id", "planes"])

    return (vectors.where(usable).select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
            .mapInArrow(pack, "vec_id BIGINT, planes ARRAY<BIGINT>"))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE,
                    seed: int = SEED) -> DataFrame:
    """Cluster the rows of ``vectors`` (``vec_id``, ``embedding``) around centroids of whole numbers.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` (of the centroid's components joined by commas).

    The first centroids are the vectors whose ``seed:vec_id`` has the smallest
    SHA-256.  Each round moves every centroid to the mean of its vectors,
    rounded down; an empty cluster keeps its centroid.  Rows whose embedding is
    null, has another length or holds null or non-finite components are left
    out.  Repeated rows count as often as they occur, a null id is hashed as
    empty text, and fewer vectors than clusters give fewer clusters.
    """
    packed = materialize(packed_vectors(vectors, scale), "planes")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(order, "planes").limit(clusters).collect()
    if not first:
        return _described(packed.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), [])
    centroids = np.stack([component_sums(np.array([r.planes], dtype=np.int64).view(np.uint64)) for r in first])

    for _ in range(rounds):
        moved = _means(packed, centroids)
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(even_planes(batch.column(1)), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    assigned = materialize(packed.mapInArrow(assign, "vec_id BIGINT, cluster INT, distance BIGINT"), "clusters")
    return _described(assigned, [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])


def _means(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round over all vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                planes = even_planes(batch.column(0))
                cluster, _ = nearest(planes, centroids)
                count += np.bincount(cluster, minlength=len(centroids))
                for c in np.unique(cluster):
                    total[c] += component_sums(planes[cluster == c])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(count), dtype=np.int32)), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))],
            names=["cluster", "n", "total"])

    summed = (packed.select("planes").mapInArrow(sums, "cluster INT, n BIGINT, total ARRAY<BIGINT>")
              .select("cluster", "n", F.posexplode("total"))
              .groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")))
    moved = centroids.copy()
    for row in summed.where("n > 0").collect():  # one row per component and cluster
        moved[row.cluster, row.pos] = int(row.total) // row.n
    return moved


def _described(assigned: DataFrame, hashes: list[str]) -> DataFrame:
    """Add each cluster's and the whole inertia and the centroids' hashes."""
    spark = assigned.sparkSession
    names = spark.createDataFrame(list(enumerate(hashes)), "cluster INT, centroid_sha256 STRING")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    sums = spark.createDataFrame([(c, i, sum(inertia.values())) for c, i in inertia.items()],
                                 "cluster INT, cluster_inertia BIGINT, inertia BIGINT")
    return assigned.join(F.broadcast(sums.join(names, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all usable rows of the ``embeddings`` table."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
