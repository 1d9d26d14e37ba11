"""Clustering of cameras by their rates of missing, slow and retried tiles."""

from collections.abc import Iterator
from datetime import timedelta
from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count, count_if, lit

from rollcall.functions.times import is_received_within
from rollcall.schemas import DEFAULT_MAX_OUT_OF_ORDERNESS
from rollcall.sources.scratch import materialize

FEATURE_COLUMNS = ("miss_share", "slow_share", "retry_share")
MAX_ATTEMPTS = 30


def build_camera_profiles(
    tiles: DataFrame,
    min_instants: int = 10,
    slow_after: timedelta = DEFAULT_MAX_OUT_OF_ORDERNESS,
) -> DataFrame:
    """Compute each camera's missing, slow and retry rates for required tiles in ``tile_status``."""
    is_slow = ~is_received_within(slow_after, "first_received_at")
    conditions = (~col("arrived"), is_slow, col("retried"))
    rates = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(FEATURE_COLUMNS, conditions)
    )
    return (
        tiles.filter(col("cube_count") > 0)
        .groupBy("camera_id")
        .agg(count("*").alias("instants"), *rates)
        .filter(col("instants") >= min_instants)
        .drop("instants")
    )


def cluster_cameras(
    profiles: DataFrame, num_clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Add a ``cluster_no`` from the lowest-cost of several k-means fits, each run to convergence.

    No cluster is empty. If there are too few distinct profiles, each gets its own cluster.
    """
    feature_array = array(*FEATURE_COLUMNS)
    profiles = materialize(profiles)
    points = materialize(profiles.groupBy(*FEATURE_COLUMNS).count())
    sample_points = sorted(
        map(list, points.select(*FEATURE_COLUMNS).take(num_clusters + 1))
    )
    if len(sample_points) <= num_clusters:
        centroids = array(*map(lit, sample_points)).cast("array<array<double>>")
        return profiles.withColumn(
            "cluster_no", (array_position(centroids, feature_array) - 1).cast("int")
        )

    features = array_to_vector(feature_array)
    models = _fits_without_empty_clusters(
        points.withColumn("features", features), num_clusters
    )
    best_model = min(
        islice(models, restarts), key=lambda model: model.summary.trainingCost
    )
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )


def _fits_without_empty_clusters(
    points: DataFrame, num_clusters: int
) -> Iterator[KMeansModel]:
    kmeans = KMeans(k=num_clusters, tol=0.0, maxIter=300, weightCol="count")
    kmeans.setPredictionCol("cluster_no")
    for seed in range(MAX_ATTEMPTS):
        # k-means|| initialization can pick too few centroids on small inputs; random cannot.
        init_mode = "k-means||" if seed < MAX_ATTEMPTS // 5 else "random"
        model = kmeans.setInitMode(init_mode).setSeed(seed).fit(points)
        if all(model.summary.clusterSizes):
            yield model
