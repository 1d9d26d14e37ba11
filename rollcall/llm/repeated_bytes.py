"""Exact substring deduplication by interval expansion on the Burrows-Wheeler transform (BWT).

The corpus is sharded so that identical windows land in the same shard. Each task sorts the suffixes
of one bounded batch of shards at a time and computes the longest common prefix (LCP) array from the
BWT, breadth first, as in Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform" (2013). The search stops at the minimum
repeat length: adjacent suffixes that still match at that depth start with the same window.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, struct

from rollcall.llm.routing import (
    Chunk,
    ShardingConfig,
    WindowConfig,
    map_salted_shards,
    find_repeats_by_document,
    with_repeats,
)
from rollcall.llm.sequences import merge_spans, slices_outside_spans
from rollcall.llm.tables import DOC_KEY, select_with_doc_key
from rollcall.operators.rowwise import Rows, map_rows
from rollcall.operators.skew import skew_aware_join

MIN_BYTES = 400
# 50 four-letter words plus spaces; 50 words of typical prose are longer.
PASSAGE_BYTES = 250
# A BWT of this size fits in the CPU cache.
SHARDING = ShardingConfig(lane_bytes=1 << 17)
SEPARATOR = 256
SYMBOL_BITS = 9
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, sharding: ShardingConfig = SHARDING
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary. Returns ``doc_id``, ``n_bytes``, the maximal ``removed``
    spans (UTF-8 offsets, end exclusive) and the ``kept`` bytes. ``kept`` is binary because a span
    may end in the middle of a character.

    Nothing is removed from texts that are null, empty or shorter than ``min_bytes``. Duplicate rows
    with the same id count as one document, not as a repeat. Long texts are searched in full, in
    overlapping blocks. Other columns are ignored, and empty input returns no rows.
    """

    def remove_spans(rows: Rows) -> Rows:
        for doc_id, data, repeats in rows:
            removed = merge_spans(repeats)
            yield doc_id, len(data), removed, b"".join(
                slices_outside_spans(data, removed)
            )

    repeats_df = with_repeats(
        docs, *_build_repeat_search(min_bytes, sharding), sharding
    )
    return map_rows(repeats_df, remove_spans, RESULT_SCHEMA)


def flag_repeated_bytes(
    docs: DataFrame, min_bytes: int = PASSAGE_BYTES, sharding: ShardingConfig = SHARDING
) -> DataFrame:
    """Flag documents in which :func:`remove_repeated_bytes` would find a repeat of ``min_bytes``.

    Use this to detect repeats that are too short for removal. Returns all columns except ``text``,
    plus ``has_repeat``, which replaces any existing column of that name.
    """
    repeats_df = find_repeats_by_document(
        docs, *_build_repeat_search(min_bytes, sharding), sharding
    )
    metadata_df = select_with_doc_key(
        docs, struct(*docs.drop("text", "has_repeat").columns).alias("row")
    )
    repeat_keys_df = repeats_df.select(*DOC_KEY, lit(True).alias("found")).hint("merge")
    joined_df = skew_aware_join(metadata_df, repeat_keys_df, DOC_KEY, "left")
    return joined_df.select("row.*", isnotnull("found").alias("has_repeat"))


def sort_rotations(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of a text's rotations, sorted by at least the first ``depth`` symbols."""
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    order = None
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = ranks.copy()
        ranks_per_key = 63 // rank_bits
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * prefix_length)
        # The previous order is nearly sorted, which the stable merge sort takes advantage of.
        order = (
            np.argsort(keys)
            if order is None
            else order[keys[order].argsort(kind="stable")]
        )
        if (prefix_length := prefix_length * ranks_per_key) >= depth:
            return order
        keys = keys[order]
        ranks[order] = np.cumsum(np.r_[False, keys[1:] != keys[:-1]])


def common_prefix_lengths(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation with its predecessor, capped at ``limit``.

    Step ``n`` takes intervals of rows that share a prefix of ``n`` symbols and extends each one
    backwards by every symbol that precedes it. If a new interval ends at a boundary that no shorter
    prefix has set, the rows on either side share exactly ``n`` symbols. Only those intervals are
    expanded further, so the total number of intervals is less than the number of rows.
    """
    size = len(bwt)
    row_bits = size.bit_length()
    row_mask = (1 << row_bits) - 1
    # Pack each row's preceding symbol into the high bits and its LF-mapped row into the low bits.
    packed_lf = bwt.astype(np.int64) << row_bits
    packed_lf[np.argsort(bwt, kind="stable")] |= np.arange(size)
    # Rows in a run of the same symbol share an LF offset, so they are extended together.
    run_starts = np.flatnonzero(np.r_[True, bwt[1:] != bwt[:-1]])
    run_ends = np.r_[run_starts[1:], size]
    run_offsets = packed_lf[run_starts] - run_starts
    row_to_run = np.arange(len(run_starts)).repeat(run_ends - run_starts)

    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(limit):
        first_runs = row_to_run[starts]
        last_runs = row_to_run[ends - 1]
        run_counts = last_runs - first_runs + 1
        interval_ids = np.arange(len(run_counts)).repeat(run_counts)
        run_ids = (
            np.arange(1, len(interval_ids) + 1)
            + (last_runs - run_counts.cumsum())[interval_ids]
        )
        offsets = run_offsets[run_ids] + (interval_ids << (row_bits + SYMBOL_BITS))
        lows = np.maximum(run_starts[run_ids], starts[interval_ids]) + offsets
        highs = np.minimum(run_ends[run_ids], ends[interval_ids]) + offsets
        lows.sort()
        highs.sort()
        is_boundary = np.ones(len(lows) + 1, bool)
        np.not_equal(lows[1:], highs[:-1], out=is_boundary[1:-1])
        starts = lows[is_boundary[:-1]] & row_mask
        ends = highs[is_boundary[1:]] & row_mask
        is_new = lcp[ends] == limit
        starts, ends = starts[is_new], ends[is_new]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:size]


def _build_repeat_search(
    min_bytes: int, sharding: ShardingConfig
) -> tuple[WindowConfig, Callable[[DataFrame], DataFrame]]:
    """Return the window config and the function that finds repeats in a DataFrame of chunks."""
    anchor_lengths = (ceil(min_bytes / 4), ceil(min_bytes * 0.95))
    window_config = WindowConfig(min_bytes, anchor_lengths, bytes, _byte_codes, bytes)

    def match_salt_groups(salt_groups: Iterator[list[Chunk]]) -> Rows:
        for chunks in _batch_salt_groups(salt_groups, sharding.lane_bytes):
            yield from _find_repeated_windows(chunks, window_config)

    return window_config, lambda chunks_df: map_salted_shards(
        chunks_df, match_salt_groups, sharding
    )


def _byte_codes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8)


def _batch_salt_groups(
    salt_groups: Iterator[list[Chunk]], min_batch_bytes: int
) -> Iterator[list[Chunk]]:
    """Batch whole salt groups until ``min_batch_bytes`` is reached, deduplicating references."""
    chunks_by_key, batch_bytes = {}, 0
    for salt_group in salt_groups:
        for chunk in salt_group:
            chunks_by_key.setdefault((chunk.doc, chunk.text_hash, chunk.start), chunk)
            batch_bytes += len(chunk.data)
        if batch_bytes >= min_batch_bytes:
            yield list(chunks_by_key.values())
            chunks_by_key, batch_bytes = {}, 0
    if chunks_by_key:
        yield list(chunks_by_key.values())


def _find_repeated_windows(chunks: list[Chunk], window_config: WindowConfig) -> Rows:
    """Flag the windows that occur more than once in the chunks.

    If a shard has several salt groups, one occurrence of each window missing from its reference is
    left unresolved, so that it can be compared with occurrences in the other groups.
    """
    sizes = np.array([len(chunk.data) for chunk in chunks])
    text = _byte_codes(b"".join(chunk.data for chunk in chunks)).astype(np.uint16)
    symbols = np.insert(text, np.cumsum(sizes), SEPARATOR)
    order = sort_rotations(symbols, window_config.length)
    is_group_start = (
        common_prefix_lengths(symbols[order - 1], window_config.length)
        < window_config.length
    )

    is_repeated, is_first = np.zeros((2, len(symbols)), bool)
    is_repeated[order] = ~(is_group_start & np.append(is_group_start[1:], True))
    is_first[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = True
    for chunk, end in zip(chunks, np.cumsum(sizes + 1).tolist()):
        chunk_slice = slice(end - len(chunk.data) - 1, end - window_config.length)
        is_unresolved = chunk.lanes > 1 and not chunk.is_reference
        yield from chunk.verdicts(
            window_config,
            is_repeated[chunk_slice],
            is_first[chunk_slice] & is_unresolved,
        )
