"""Lloyd's k-means on embeddings, using exact integer arithmetic and bit-plane distances.

Vectors are quantized, packed into bit planes and materialized once. Each iteration scans that table
and each task emits only one partial sum per centroid, so vectors are never shuffled, regardless of
cluster size. There is no rounding error, so the result does not depend on partitioning.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, lit, sha2

from rollcall.llm import bit_planes
from rollcall.operators.rowwise import Batches, Columns, map_batches
from rollcall.sources.scratch import materialize, materialized

MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Quantizer:
    """Quantizes vectors of length ``dimensions`` by mapping each ``x`` to ``floor(scale * x)``."""

    dimensions: int = 64
    scale: float = 1024.0

    @property
    def limit(self) -> float:
        """The component magnitude below which squared distances cannot overflow a long."""
        return (MAX_LONG / self.dimensions) ** 0.5 / 2 - 1

    def packed(self, embeddings: DataFrame) -> DataFrame:
        """Return the ``vec_id``, bit ``planes`` and squared ``norm`` of each valid embedding."""

        def pack_vectors(batches: Batches) -> Columns:
            for batch in batches:
                components = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
                scaled = np.floor(self.scale * components.reshape(-1, self.dimensions))
                # Null components were converted to NaN, so they also fail this comparison.
                is_valid = (np.abs(scaled) < self.limit).all(axis=1)
                encoded = bit_planes.to_list_array(scaled[is_valid].astype(np.int64))
                planes = bit_planes.from_list_array(encoded, self.dimensions)
                norms = bit_planes.dot_products(planes, planes)
                yield {
                    "vec_id": batch["vec_id"].filter(is_valid),
                    "planes": encoded,
                    "norm": norms,
                }

        vectors = embeddings.select("vec_id", col("embedding").cast("array<double>"))
        valid_length_df = vectors.filter(F.size("embedding") == self.dimensions)
        return map_batches(
            valid_length_df, pack_vectors, "vec_id long, planes array<long>, norm long"
        )


@dataclass(frozen=True)
class Clustering:
    """Integer ``centroids``, and each vector's ``vec_id``, ``cluster`` and squared ``distance``."""

    centroids: np.ndarray
    members: DataFrame

    def inertias(self) -> list[int]:
        """Return the exact sum of squared distances for each cluster."""
        total_distance = F.sum(col("distance").cast("decimal(38)"))
        inertia_by_cluster = dict(
            self.members.groupBy("cluster").agg(total_distance).collect()
        )
        return [
            int(inertia_by_cluster.get(cluster, 0))
            for cluster in range(len(self.centroids))
        ]


def cluster_embeddings(
    embeddings: DataFrame,
    clusters: int = 8,
    iterations: int = 10,
    seed: int = 3,
    quantizer: Quantizer = Quantizer(),
) -> Clustering:
    """Run k-means on a DataFrame with ``vec_id`` and ``embedding``; other columns are ignored.

    The initial centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``. An iteration
    assigns each vector to its nearest centroid, breaking ties by lowest index, and updates each
    non-empty cluster's centroid to the floor of its mean. A final assignment pass follows.

    A vector is dropped if it is null, has the wrong length, or has a component that is null,
    non-finite or beyond the quantizer's ``limit``. Duplicate rows are each counted and returned.
    Rows with a null id are clustered, but are chosen last as initial centroids. With fewer vectors
    than ``clusters``, there is one centroid per vector, so empty input produces no centroids.
    """
    with materialized(quantizer.packed(embeddings)) as packed:
        centroids = _init_centroids(packed, clusters, seed, quantizer.dimensions)
        for _ in range(iterations):
            previous_centroids, centroids = centroids, _update_centroids(
                packed, centroids
            )
            if np.array_equal(previous_centroids, centroids):
                break
        return Clustering(centroids, materialize(assign(packed, centroids)))


def assign(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each row returned by :meth:`Quantizer.packed` to its nearest centroid."""

    def assign_vectors(batches: Batches) -> Columns:
        for batch in batches:
            _, cluster, distance = _find_nearest_centroids(batch, centroids)
            yield {"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance}

    return map_batches(
        packed, assign_vectors, "vec_id long, cluster int, distance long"
    )


def _init_centroids(
    packed: DataFrame, clusters: int, seed: int, dimensions: int
) -> np.ndarray:
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sorted_df = packed.select(id_hash.alias("draw"), "planes").orderBy(
        asc_nulls_last("draw"), "planes"
    )
    encoded = pa.array(
        [row.planes for row in sorted_df.take(clusters)], pa.list_(pa.int64())
    )
    planes = bit_planes.from_list_array(encoded, dimensions)
    vectors = [
        bit_planes.sum_components(vector_planes[None])[:dimensions]
        for vector_planes in planes
    ]
    return np.array(vectors, np.int64).reshape(-1, dimensions)


def _find_nearest_centroids(
    batch: pa.RecordBatch, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a batch's planes, plus each vector's nearest centroid index and squared distance."""
    planes = bit_planes.from_list_array(batch["planes"], centroids.shape[1])
    norms = batch["norm"].to_numpy()
    nearest = np.zeros(len(batch), np.int32)
    min_distances = np.full(len(batch), MAX_LONG)
    for cluster, centroid in enumerate(bit_planes.pack_planes(centroids)[:, None]):
        centroid_norm = bit_planes.dot_products(centroid, centroid)
        distances = (
            norms + centroid_norm - 2 * bit_planes.dot_products(planes, centroid)
        )
        nearest[distances < min_distances] = cluster
        min_distances = np.minimum(min_distances, distances)
    return planes, nearest, min_distances


def _update_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the centroids after one iteration. Collects one row per centroid component."""
    dimensions = centroids.shape[1]

    def sum_clusters(batches: Batches) -> Columns:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for batch in batches:
            planes, nearest, _ = _find_nearest_centroids(batch, centroids)
            sizes += np.bincount(nearest, minlength=len(sizes))
            for cluster in np.unique(nearest):
                sums[cluster] += bit_planes.sum_components(planes[nearest == cluster])[
                    :dimensions
                ]
        yield {
            "cell": np.arange(sums.size),
            "sum": sums.ravel(),
            "size": sizes.repeat(dimensions),
        }

    partial_sums = map_batches(
        packed.drop("vec_id"), sum_clusters, "cell long, sum long, size long"
    )
    totals = partial_sums.groupBy("cell").agg(
        F.sum(col("sum").cast("decimal(38)")), F.sum("size")
    )
    new_centroids = centroids.copy()
    for flat_index, total, size in totals.collect():
        if size:
            new_centroids.flat[flat_index] = int(total) // size
    return new_centroids
