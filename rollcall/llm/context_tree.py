"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from byte n-gram counts.

An n-gram (``gram``) is a byte and the ``depth`` bytes before it, encoded as a little-endian
integer. The byte is predicted bit by bit, and a *node* is a prefix of its bits in a context of a
given depth. Each node averages its own Krichevsky-Trofimov (KT) estimate with the product of its
children, whose contexts are one byte longer. This mixes all prunings of the tree using only counts.

The tree is distributed. A *branch* is the subtree of contexts that end in the same two bytes. It
holds at most ``256 ** (depth - 1)`` n-grams regardless of corpus size and is processed in a single
task. Only the *trunk*, the levels above the branches, is collected to the driver and sent back to
the executors. It has at most 65,535 nodes.
"""

from collections.abc import Iterator, Sequence
from math import lgamma, log, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright

from rollcall.operators.rowwise import Batches, Columns, map_batches

TRUNK_LEVELS = 2
MAX_DEPTH = 6
CHUNK_GRAMS = 1 << 16
NODE_SCHEMA = "node long, zeros double, ones double, log_children double"


class TreeLevel(NamedTuple):
    """The sorted nodes at one depth. ``own_share`` is the posterior weight of stopping at each."""

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def score_ngrams(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return each ``gram`` with its ``uses`` and its ``score``, log10 P(byte | context).

    ``ngrams`` is a materialized table of distinct n-grams. The tree is built from their ``count``,
    which is 0 for n-grams that are scored but not used for training.
    """
    if not TRUNK_LEVELS <= depth <= MAX_DEPTH:
        raise ValueError(
            f"the depth must lie between {TRUNK_LEVELS} and {MAX_DEPTH}, not {depth}"
        )

    def aggregate_branches(batches: Batches) -> Columns:
        for chunk in _chunk_by_branch(batches):
            for _, _, (*_, top_level) in _iter_bit_decisions(chunk, depth):
                zeros, ones = top_level.counts
                node = _get_parent_nodes(top_level.nodes)
                log_children = top_level.log_weighted
                yield {
                    "node": node,
                    "zeros": zeros,
                    "ones": ones,
                    "log_children": log_children,
                }

    def score_branches(batches: Batches) -> Columns:
        for chunk in _chunk_by_branch(batches):
            score = sum(
                np.log10(_compute_bit_probabilities(nodes, bits, [*levels, *trunk]))
                for nodes, bits, levels in _iter_bit_decisions(chunk, depth)
            )
            yield {"gram": chunk["gram"], "uses": chunk["uses"], "score": score}

    context = col("gram") % (1 << 8 * depth)
    branches = (
        ngrams.select("gram", "count", "uses")
        .withColumn("branch", shiftright(context, 8 * (depth - TRUNK_LEVELS)))
        .repartition("branch")
        .sortWithinPartitions(context)
    )
    branch_stats = map_batches(branches, aggregate_branches, NODE_SCHEMA)
    node_totals = (
        branch_stats.groupBy("node").sum("zeros", "ones", "log_children").toArrow()
    )
    nodes, zeros, ones, log_children = (
        column.to_numpy() for column in node_totals.columns
    )
    trunk = _build_levels(
        _build_level(nodes, (zeros, ones), log_children), TRUNK_LEVELS
    )
    return map_batches(branches, score_branches, "gram long, uses long, score double")


def kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the natural log of the KT probability of a sequence with these bit counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - log(pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    return np.array([*map(lgamma, encoded.dictionary.to_numpy())])[
        encoded.indices.to_numpy()
    ]


def _chunk_by_branch(batches: Batches) -> Batches:
    """Regroup batches sorted by ``branch`` into chunks, never splitting a branch across chunks."""
    buffer, num_rows = [], 0
    for batch in batches:
        branches = batch["branch"].to_numpy()
        num_rows = num_rows + len(batch)
        if num_rows >= CHUNK_GRAMS and (
            split_index := int(np.searchsorted(branches, branches[-1]))
        ):
            yield pa.concat_batches([*buffer, batch[:split_index]])
            buffer = [batch[split_index:]]
            num_rows = len(batch) - split_index
        else:
            buffer.append(batch)
    if num_rows:
        yield pa.concat_batches(buffer)


def _iter_bit_decisions(chunk: pa.RecordBatch, depth: int) -> Iterator[tuple]:
    """For each bit position, yield the n-grams' leaf nodes, their bits and the branch levels."""
    counts = chunk["count"].to_numpy()
    symbols, contexts = np.divmod(chunk["gram"].to_numpy(), 1 << 8 * depth)
    for remaining_bits in range(8, 0, -1):
        # A leading 1 bit acts as a sentinel that encodes the prefix length.
        nodes = contexts << 8 | (256 | symbols) >> remaining_bits
        bits = symbols >> (remaining_bits - 1) & 1
        leaf_level = _build_level(nodes, (counts * (1 - bits), counts * bits))
        yield nodes, bits, _build_levels(leaf_level, depth + 1 - TRUNK_LEVELS)


def _get_parent_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent: the same bit prefix with the oldest context byte dropped."""
    return nodes >> 16 << 8 | nodes & 255


def _build_level(
    nodes: np.ndarray, counts: Sequence, log_children: np.ndarray | None = None
) -> TreeLevel:
    """Sum bit counts and child log probabilities by node, and compute weighted probabilities."""
    nodes, inverse_indices = np.unique(nodes, return_inverse=True)
    counts = np.stack(
        [np.bincount(inverse_indices, bit_counts) for bit_counts in counts]
    )
    log_kt = kt_log_probability(*counts)
    if log_children is None:
        return TreeLevel(nodes, counts, log_kt, np.ones(len(nodes)))
    log_total = np.logaddexp(log_kt, np.bincount(inverse_indices, log_children))
    return TreeLevel(nodes, counts, log_total - log(2), np.exp(log_kt - log_total))


def _build_levels(deepest_level: TreeLevel, count: int) -> list[TreeLevel]:
    levels = [deepest_level]
    while len(levels) < count:
        child_level = levels[-1]
        levels.append(
            _build_level(
                _get_parent_nodes(child_level.nodes),
                child_level.counts,
                child_level.log_weighted,
            )
        )
    return levels


def _compute_bit_probabilities(
    nodes: np.ndarray, bits: np.ndarray, levels: Sequence[TreeLevel]
) -> np.ndarray:
    """Return each bit's probability, mixing the estimates from its leaf node up to the root."""
    probabilities = np.zeros(len(nodes))
    for level in levels:
        indices = np.searchsorted(level.nodes, nodes)
        same_count = level.counts[bits, indices]
        other_count = level.counts[1 - bits, indices]
        weight = level.own_share[indices]
        probabilities = (
            weight * (same_count + 0.5) / (same_count + other_count + 1)
            + (1 - weight) * probabilities
        )
        nodes = _get_parent_nodes(nodes)
    return probabilities
