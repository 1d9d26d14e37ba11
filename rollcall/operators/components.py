"""Connected components of a graph of any size or diameter."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from rollcall.operators.skew import skew_aware_join
from rollcall.sources.scratch import (
    ScratchFolder,
    materialize,
    materialized,
    scratch_scope,
)

MIN_TASK_EDGES = 20_000
MAX_TASK_EDGES = 2_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each node in the ``(node, neighbour)`` edges with its ``component``'s representative.

    Each task finds the local components of its own edge partition. Local components that share a
    node across partitions are linked to form a smaller graph, and this contraction repeats until no
    edges remain. A local component is represented by its minimum-hash node, with a new hash seed on
    every pass, so the graph shrinks by a constant factor on average, even for a path graph.

    Nodes are ``bigint`` IDs. Fewer passes are needed when adjacent nodes have close IDs. Only the
    final labels remain in scratch storage.
    """
    output_folder = ScratchFolder(edges.sparkSession)
    with scratch_scope():
        levels, labels = _contract_graph(edges, max_task_edges)
        while levels:
            labels = with_component(levels.pop(), labels, "leader").select(
                "node", "component"
            )
            if levels:
                labels = materialize(labels)
        return output_folder.store(labels)


def with_component(
    df: DataFrame, labels: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    labelled = skew_aware_join(
        df, labels.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return labelled.withColumn("component", coalesce("component", node_col))


def _contract_graph(
    edges: DataFrame, max_task_edges: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return each contraction pass's node-to-``leader`` mapping, and the final pass's labels."""
    levels = []
    while True:
        with materialized(edges.where(col("node") != col("neighbour"))) as stored_edges:
            num_tasks = _task_count(stored_edges, max_task_edges)
            local_labels = materialize(
                stored_edges.repartitionByRange(
                    num_tasks, "node", "neighbour"
                ).mapInArrow(
                    _make_local_component_finder(seed=len(levels)),
                    "node bigint, component bigint",
                )
            )
        if num_tasks == 1:
            return levels, local_labels
        level = local_labels.groupBy("node").agg(
            F.min("component").alias("leader"), count("*").alias("pieces")
        )
        levels.append(level)
        boundary_nodes = level.where(col("pieces") > 1)
        edges = (
            skew_aware_join(local_labels, boundary_nodes, ["node"])
            .select(col("component").alias("node"), col("leader").alias("neighbour"))
            .distinct()
        )


def _task_count(edges: DataFrame, max_task_edges: int) -> int:
    edge_count = edges.count()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(edge_count / max_task_edges),
        min(parallelism, edge_count // MIN_TASK_EDGES),
    )


def _make_local_component_finder(seed: int) -> Callable[[Batches], Batches]:
    """Build the per-partition function as a closure, so executors need not import this package."""

    def find_local_components(batches: Batches) -> Batches:
        endpoints = [
            np.column_stack([batch["node"], batch["neighbour"]]) for batch in batches
        ]
        if not endpoints:
            return
        endpoints = np.concatenate(endpoints).ravel()
        # The hash is collision-free on 64-bit integers, so a node's hash rank uniquely identifies it.
        hashes = pd.util.hash_array(pd.util.hash_array(endpoints) + np.uint64(seed))
        _, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        edges = ranks.reshape(-1, 2)

        parent = np.arange(len(nodes))
        while len(edges):
            np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            edges = parent[edges]
            edges = edges[edges[:, 0] != edges[:, 1]]
        yield pa.record_batch([nodes, nodes[parent]], names=["node", "component"])

    return find_local_components
