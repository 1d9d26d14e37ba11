"""Connected-component analysis of cubes that share cameras and of missing-tile incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from rollcall.functions.times import MINUTE
from rollcall.operators.components import connected_components, with_component
from rollcall.operators.feeds import get_latest_manifests
from rollcall.operators.skew import skew_aware_join, with_previous
from rollcall.schemas import MANIFEST_KEY, TILE_KEY
from rollcall.sources.scratch import materialize


def find_independent_cube_groups(manifests: DataFrame) -> DataFrame:
    """Split each instant's cubes into groups that share no camera, directly or transitively.

    Each group is identified by its minimum ``cube_id`` and can be built independently.
    """
    nodes, tiles, edges = _build_shared_tile_graph(
        get_latest_manifests(manifests), "cameras"
    )
    labels = connected_components(edges)
    cube_nodes = nodes.select("node", *MANIFEST_KEY)
    cubes_and_cameras = cube_nodes.unionByName(tiles, allowMissingColumns=True)
    groups = (
        with_component(cubes_and_cameras, labels)
        .groupBy("component")
        .agg(
            F.min("cube_id").alias("group_id"),
            count("cube_id").alias("group_cubes"),
            count("camera_id").alias("group_cameras"),
        )
    )
    return skew_aware_join(
        with_component(cube_nodes, labels), groups, ["component"]
    ).drop("component", "node")


def group_outage_incidents(
    outcomes: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Group missing tiles into incidents, so that one fault raises one ticket.

    Two tiles belong to the same incident if both are missing from the same manifest, or if they
    have the same camera and are at most ``max_gap`` apart.
    """
    nodes, tiles, same_tile_edges = _build_shared_tile_graph(outcomes, "missing")
    same_camera_edges = with_previous(tiles, "camera_id", max_gap, "node").select(
        "node", col("previous.node").alias("neighbour")
    )
    labels = connected_components(same_tile_edges.union(same_camera_edges))
    blocked_manifests = nodes.select("node", "cube_id")
    tiles_and_manifests = tiles.unionByName(blocked_manifests, allowMissingColumns=True)
    first_tile = F.min(when(col("camera_id").isNotNull(), struct(*TILE_KEY)))
    return (
        with_component(tiles_and_manifests, labels)
        .groupBy("component")
        .agg(
            first_tile["ts"].alias("first_ts"),
            first_tile["camera_id"].alias("first_camera_id"),
            F.max("ts").alias("last_ts"),
            count_distinct("camera_id").alias("camera_count"),
            count("camera_id").alias("missing_tiles"),
            count("cube_id").alias("blocked_manifests"),
        )
        .drop("component")
    )


def _build_shared_tile_graph(
    manifests: DataFrame, cameras_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the nodes, tiles and edges of the graph linking manifests that share a tile.

    Each tile is assigned to the lowest ``node`` that references it, and the other nodes link to
    that one. A tile shared by many cubes therefore adds one edge per cube instead of one per pair.
    """
    nodes = materialize(
        manifests.filter(size(cameras_col) > 0)
        .select(*MANIFEST_KEY, cameras_col)
        .orderBy(*MANIFEST_KEY)
        .withColumn("node", monotonically_increasing_id())
    )
    node_tiles = nodes.select("node", "ts", explode(cameras_col).alias("camera_id"))
    tiles = materialize(node_tiles.groupBy(*TILE_KEY).agg(F.min("node").alias("node")))
    edges = skew_aware_join(
        node_tiles, tiles.withColumnRenamed("node", "neighbour"), TILE_KEY
    )
    return nodes, tiles, edges.select("node", "neighbour")
