"""Test bit-plane k-means against an integer-arithmetic reference, using synthetic vectors."""

import random
from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollcall.llm import bit_planes, queries
from rollcall.llm.clustering import Quantizer, cluster_embeddings
from tests.llm.corpus import stored
from tests.support import to_multiset, rows


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_k_means(records, clusters=8, iterations=10, dimensions=64):
    quantized = [
        (vec_id, [floor(1024 * x) for x in vector])
        for vec_id, vector in records
        if len(vector or []) == dimensions
        and all(x is not None and isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        quantized, key=lambda row: (row[0] is None, digest(f"3:{row[0]}"))
    )
    centroids = [vector for _, vector in shuffled[:clusters]]

    def find_nearest_centroid(vector):
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(iterations):
        labels = [find_nearest_centroid(vector)[0] for _, vector in quantized]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in quantized
    ]


def embeddings(spark, records):
    df = spark.createDataFrame(records, "vec_id long, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(["planes", "norm", "cluster", "draw"], lit("other"))
    )


@pytest.mark.parametrize("dimensions", [1, 64, 130])
def test_bit_plane_dot_products_and_sums_are_exact_at_every_bit_width(dimensions):
    rng = np.random.default_rng(dimensions)
    bounds = 1 << np.arange(27)[:, None]
    ones = np.ones(dimensions, np.int64)
    vectors = np.vstack(
        [rng.integers(-bounds, bounds, (27, dimensions)), bounds * ones]
    )
    vectors = np.vstack([vectors, -bounds * ones, 0 * ones])

    planes = bit_planes.from_list_array(
        bit_planes.to_list_array(vectors)[1:], dimensions
    )

    for other in vectors[::9]:
        products = bit_planes.dot_products(planes, bit_planes.pack_planes(other[None]))
        assert products.tolist() == (vectors[1:] @ other).tolist()
    assert (
        bit_planes.sum_components(planes)[:dimensions].tolist()
        == vectors[1:].sum(0).tolist()
    )


def test_handles_invalid_vectors_ties_and_skew(spark):
    rng = random.Random(1)
    records = [
        (vec_id, [rng.randint(-2, 2) / 1500 for _ in range(3)]) for vec_id in range(60)
    ]
    records += [(vec_id, [0.0, -0.0, 0.0]) for vec_id in range(60, 120)] + records[:5]
    records += [(None, [1.0, 2.0, -3.0]), (-7, [-5000.5, 0.25, 9000.0])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 4,
        [None, 0.0, 0.0],
        [nan, 0.0, 0.0],
        [0.0, -inf, 0.0],
    ]
    records += list(enumerate(invalid_vectors, 200))
    df = embeddings(spark, [*records, (300, [1e30, 0.0, 0.0])])

    result = cluster_embeddings(
        df, clusters=6, iterations=3, quantizer=Quantizer(dimensions=3)
    )

    centroids, members = reference_k_means(
        records, clusters=6, iterations=3, dimensions=3
    )
    assert result.centroids.tolist() == centroids
    assert rows(result.members) == to_multiset(members)


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_vectors_than_clusters(spark, tmp_path, count):
    records = [(vec_id, [vec_id / 3] * 64) for vec_id in range(count)] + [
        (9, [nan] * 64)
    ]
    embeddings(spark, records).write.parquet(f"{tmp_path}/embeddings.parquet")

    result = queries.embedding_clusters(spark, str(tmp_path))

    assert rows(result, "vec_id", "cluster", "inertia") == to_multiset(
        reference_k_means(records)[1]
    )


def test_query_matches_reference_k_means(spark, small_dir):
    centroids, members = reference_k_means(
        stored(small_dir, "embeddings", "vec_id", "embedding")
    )
    inertias = [
        sum(distance for _, label, distance in members if label == cluster)
        for cluster in range(8)
    ]
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]

    assert rows(queries.embedding_clusters(spark, small_dir)) == to_multiset(
        (vec_id, cluster, distance, inertias[cluster], sum(inertias), digests[cluster])
        for vec_id, cluster, distance in members
    )
