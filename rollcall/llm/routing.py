"""Partition a corpus so that identical windows land in the same memory-bounded shard.

A text index such as a suffix automaton only finds repeats within its own input, and a full corpus
does not fit in memory. This module partitions the input so that no repeat is missed.

Every window has an *anchor* (a minimizer): the minimum hash of its n-grams. Identical windows have
the same anchor, and adjacent windows usually share one, so there are far fewer anchors than
windows. A window with a unique anchor cannot repeat. The rest are routed to the *shard* of the
earliest text block containing their anchor, which is that shard's *reference*. Consecutive windows
routed to the same shard form one *chunk*, so duplicated text is shuffled roughly once.

Oversized shards are salted into sub-partitions (*lanes*), with the reference replicated to each.
Windows that an index leaves *unresolved* are routed again with longer anchors. Eventually the
anchor spans the whole window, so every window is co-located with its first occurrence. Hashes are
only used for routing: a collision can cost another pass, but cannot change the result.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollcall.llm.sequences import ngram_hashes, find_runs, sliding_minima
from rollcall.llm.tables import (
    DOC_KEY,
    join_with_auto_broadcast,
    select_with_doc_key,
    text_or_empty,
)
from rollcall.operators.rowwise import Rows, map_rows
from rollcall.operators.skew import skew_aware_join
from rollcall.sources.scratch import materialize, materialized

POSITION_COLUMNS = (*DOC_KEY, "start")
POSITION_SCHEMA = "doc long, text_hash long, start int"
CHUNK_SCHEMA = f"shard long, is_reference boolean, {POSITION_SCHEMA}, data binary"
MATCH_SCHEMA = f"{POSITION_SCHEMA}, end int, data binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits for a single index. These affect memory use and speed, never the result."""

    block_windows: int = 1 << 15
    lane_bytes: int = 1 << 19


@dataclass(frozen=True)
class WindowConfig:
    """Window ``length`` in tokens, and the functions that tokenize, hash and rejoin UTF-8 text."""

    length: int
    anchor_lengths: Sequence[int]
    split: Callable[[bytes], Sequence]
    codes: Callable[[Sequence], np.ndarray]
    join: Callable[[Sequence], bytes]

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("a window holds at least one unit")

    def text(self, tokens: Sequence, start: int, stop: int) -> bytes:
        """Return the text covered by the windows in ``[start, stop)``."""
        return self.join(tokens[start : stop + self.length - 1])

    def anchors(
        self, tokens: Sequence, anchor_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and whether its position differs from the previous one's."""
        hashes = ngram_hashes(self.codes(tokens), anchor_length)
        anchors = sliding_minima(hashes, self.length - anchor_length + 1)
        is_new_anchor = np.ones(len(anchors), bool)
        previous = anchors[:-1]
        is_new_anchor[1:] = (anchors[1:] != previous) | (
            hashes[: len(previous)] == previous
        )
        return anchors, is_new_anchor


class Chunk(NamedTuple):
    """Consecutive windows of one document, beginning at token offset ``start``."""

    shard: int
    is_reference: bool
    doc: int
    text_hash: int
    start: int
    data: bytes
    lane: int = 0
    lanes: int = 1

    def verdicts(
        self, window_config: WindowConfig, repeated: np.ndarray, unresolved: np.ndarray
    ) -> Rows:
        """Yield a row per run of windows, with ``end`` if repeated or ``data`` if unresolved."""
        for run_start, run_end in find_runs(repeated):
            end = self.start + run_end + window_config.length - 1
            yield self.doc, self.text_hash, self.start + run_start, end, None
        if unresolved_runs := find_runs(unresolved):
            tokens = window_config.split(self.data)
            for run_start, run_end in unresolved_runs:
                text = window_config.text(tokens, run_start, run_end)
                yield self.doc, self.text_hash, self.start + run_start, None, text


def with_repeats(
    docs: DataFrame,
    window_config: WindowConfig,
    matcher: Callable[[DataFrame], DataFrame],
    sharding: ShardingConfig,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``data`` and ``repeats``.

    See :func:`find_repeats_by_document` for how repeats are found.
    """
    repeats = find_repeats_by_document(docs, window_config, matcher, sharding)
    return skew_aware_join(
        select_with_doc_key(docs, "doc_id", _text_bytes()), repeats, DOC_KEY, "left"
    ).select("doc_id", "data", coalesce("repeats", array()).alias("repeats"))


def find_repeats_by_document(
    docs: DataFrame,
    window_config: WindowConfig,
    matcher: Callable[[DataFrame], DataFrame],
    sharding: ShardingConfig,
) -> DataFrame:
    """Return a materialized table of ``repeats`` by ``DOC_KEY``, for documents that have any.

    ``matcher`` maps a materialized table of chunks to match results. It must resolve every window
    of a reference. Repeats are (start, end) token offsets and may overlap.
    """
    full_texts = select_with_doc_key(docs, lit(0).alias("start"), _text_bytes())
    is_long = octet_length("data") > sharding.block_windows
    with ExitStack() as stack:
        blocks = _split_into_blocks(
            full_texts.filter(is_long), window_config, sharding.block_windows
        )
        texts = full_texts.filter(~is_long).union(
            stack.enter_context(materialized(blocks))
        )
        match_dfs = []
        for anchor_length in chain(
            window_config.anchor_lengths, repeat(window_config.length)
        ):
            with materialized(
                _extract_anchors(texts, window_config, anchor_length)
            ) as anchors:
                routes = stack.enter_context(materialized(_assign_shards(anchors)))
            with materialized(
                _split_into_chunks(texts, routes, window_config, anchor_length)
            ) as chunks:
                results = stack.enter_context(materialized(matcher(chunks)))
            match_dfs.append(results.filter(col("end").isNotNull()))
            texts = results.filter(col("end").isNull()).drop("end")
            if texts.isEmpty():
                break
        return materialize(
            reduce(DataFrame.union, match_dfs)
            .groupBy(*POSITION_COLUMNS)
            .agg(F.max("end").alias("end"))
            .groupBy(*DOC_KEY)
            .agg(collect_list(array("start", "end")).alias("repeats"))
        )


def map_salted_shards(
    chunks: DataFrame,
    match_lanes: Callable[[Iterator[list[Chunk]]], Rows],
    sharding: ShardingConfig,
) -> DataFrame:
    """Salt shards into lanes and apply ``match_lanes``. Each lane starts with its reference."""
    lane_count = ceil(F.sum(octet_length("data")) / sharding.lane_bytes)
    oversized_shards = (
        chunks.filter(~col("is_reference"))
        .groupBy("shard")
        .agg(lane_count.alias("lanes"))
        .filter(col("lanes") > 1)
    )
    num_salts = coalesce("lanes", lit(1))
    salts = when(col("is_reference"), sequence(lit(0), num_salts - 1)).otherwise(
        array(pmod(xxhash64(*POSITION_COLUMNS), num_salts))
    )
    salted = (
        join_with_auto_broadcast(chunks, materialize(oversized_shards), ["shard"])
        .withColumns({"lane": explode(salts), "lanes": num_salts})
        .select(*Chunk._fields)
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", desc("is_reference"), *POSITION_COLUMNS)
    )

    def process_partition(rows: Rows) -> Rows:
        distinct_chunks = (Chunk(*row) for row, _ in groupby(rows))
        return match_lanes(
            list(lane)
            for _, lane in groupby(
                distinct_chunks, lambda chunk: (chunk.shard, chunk.lane)
            )
        )

    return map_rows(salted, process_partition, MATCH_SCHEMA)


def _text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("data")


def _split_into_blocks(
    texts: DataFrame, window_config: WindowConfig, block_windows: int
) -> DataFrame:
    """Split texts into blocks that overlap just enough for each window to fit in one block."""

    def generate_blocks(rows: Rows) -> Rows:
        for doc, text_hash, _, data in rows:
            tokens = window_config.split(data)
            for start in range(
                0, len(tokens) - window_config.length + 1, block_windows
            ):
                yield doc, text_hash, start, window_config.text(
                    tokens, start, start + block_windows
                )

    return map_rows(texts, generate_blocks, f"{POSITION_SCHEMA}, data binary")


def _extract_anchors(
    texts: DataFrame, window_config: WindowConfig, anchor_length: int
) -> DataFrame:
    """Return each block's distinct anchors, with their occurrence counts in ``places``."""

    def count_anchors(rows: Rows) -> Rows:
        for *position, data in rows:
            tokens = window_config.split(data)
            if len(tokens) >= window_config.length:
                anchors, is_new_anchor = window_config.anchors(tokens, anchor_length)
                yield *position, *np.unique(anchors[is_new_anchor], return_counts=True)

    schema = f"{POSITION_SCHEMA}, anchor array<long>, places array<long>"
    anchor_counts = map_rows(texts, count_anchors, schema)
    return anchor_counts.select(
        *POSITION_COLUMNS, inline(arrays_zip("anchor", "places"))
    )


def _assign_shards(anchors: DataFrame) -> DataFrame:
    """Assign a shard to each anchor that occurs more than once, and group the routes by block."""
    position = struct(*POSITION_COLUMNS)
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.min(position).alias("reference"), F.sum("places").alias("places"))
        .filter(col("places") > 1)
        .drop("places")
    )
    route = array(
        "anchor", xxhash64("reference"), (col("reference") == position).cast("long")
    )
    return (
        skew_aware_join(anchors.drop("places"), shared_anchors, ["anchor"])
        .groupBy(*POSITION_COLUMNS)
        .agg(flatten(sort_array(collect_set(route))).alias("routes"))
    )


def _split_into_chunks(
    texts: DataFrame, routes: DataFrame, window_config: WindowConfig, anchor_length: int
) -> DataFrame:
    """Split each block into chunks of consecutive windows routed to the same shard."""

    def generate_chunks(rows: Rows) -> Rows:
        for doc, text_hash, start, data, flat_routes in rows:
            shared_anchors, shards, reference_flags = (
                np.array(flat_routes).reshape(-1, 3).T
            )
            tokens = window_config.split(data)
            anchors, is_new_anchor = window_config.anchors(tokens, anchor_length)
            offsets = [*np.flatnonzero(is_new_anchor).tolist(), len(anchors)]
            route_idx = np.searchsorted(shared_anchors, anchors[is_new_anchor]).clip(
                max=len(shared_anchors) - 1
            )
            shard_labels = np.unique(shards, return_inverse=True)[1] + 1
            for run_start, run_end in find_runs(
                shard_labels[route_idx]
                * (shared_anchors[route_idx] == anchors[is_new_anchor])
            ):
                text = window_config.text(tokens, offsets[run_start], offsets[run_end])
                shard = int(shards[route_idx[run_start]])
                is_reference = bool(reference_flags[route_idx[run_start]])
                yield shard, is_reference, doc, text_hash, start + offsets[
                    run_start
                ], text

    routed = skew_aware_join(texts, routes, POSITION_COLUMNS).select(
        *POSITION_COLUMNS, "data", "routes"
    )
    return map_rows(routed, generate_chunks, CHUNK_SCHEMA)
