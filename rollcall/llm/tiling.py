"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of token IDs."""

import heapq
from collections import defaultdict
from itertools import chain
from typing import NamedTuple

import numpy as np

from rollcall.llm.sequences import GOLDEN_RATIO_64, find_runs

INITIAL_SEARCH_LENGTH = 32
BASE = GOLDEN_RATIO_64
INVERSE_BASE = pow(BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A contiguous span of tokens that occurs in both an item and a text."""

    item_start: int
    text_start: int
    length: int


def karp_rabin_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the polynomial hash, modulo 2^64, of each window of ``length`` consecutive tokens."""
    num_windows = max(len(tokens) - length + 1, 0)
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens.astype(np.uint64) * _powers(BASE, len(tokens)), out=prefix_sums[1:]
    )
    return (prefix_sums[length:] - prefix_sums[:num_windows]) * _powers(
        INVERSE_BASE, num_windows
    )


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to ``min_match`` tokens.

    Ties are broken by earliest position in the item, then in the text. Tiles never overlap on
    either side, and may appear in any order in the text.
    """
    # Marked tokens are overwritten with sentinel values that match nothing on the other side.
    item, text, tiles = item.astype(np.int64), text.astype(np.int64), []
    search_length, num_unmarked = max(INITIAL_SEARCH_LENGTH, min_match), len(item)
    while True:
        heap = sorted(
            (-length, *starts)
            for *starts, length in _find_maximal_matches(item, text, search_length)
        )
        while heap:
            negated_length, item_start, text_start = heapq.heappop(heap)
            item_span = item[item_start : item_start - negated_length]
            text_span = text[text_start : text_start - negated_length]
            if np.array_equal(item_span, text_span):
                item_span[:], text_span[:] = -1, -2
                tiles.append(Tile(item_start, text_start, len(item_span)))
                num_unmarked -= len(item_span)
                if num_unmarked < search_length:
                    break
                continue
            for start, end in find_runs(item_span == text_span):
                if end - start >= search_length:
                    heapq.heappush(
                        heap, (start - end, item_start + start, text_start + start)
                    )
        if search_length == min_match or num_unmarked < min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _find_maximal_matches(
    item: np.ndarray, text: np.ndarray, search_length: int
) -> list[Tile]:
    """Find common runs of at least ``search_length`` tokens that cannot be extended at either end.

    Item offsets are indexed by hash and by preceding token, so offsets in the middle of a run are
    skipped as a group, no matter how repetitive the inputs are.
    """
    item_hashes = karp_rabin_hashes(item, search_length)
    text_hashes = karp_rabin_hashes(text, search_length)
    item_index = defaultdict(lambda: defaultdict(list))
    for start, (hash_value, prev_token) in enumerate(
        zip(item_hashes.tolist(), [None, *item.tolist()])
    ):
        item_index[hash_value][prev_token].append(start)

    matches = []
    for text_start in np.flatnonzero(np.isin(text_hashes, item_hashes)).tolist():
        bucket = item_index[int(text_hashes[text_start])]
        preceding = text[max(text_start - 1, 0) : text_start].tolist()
        for item_start in chain.from_iterable(
            bucket[token] for token in bucket if token not in preceding
        ):
            max_length = min(len(item) - item_start, len(text) - text_start)
            is_equal = (
                item[item_start : item_start + max_length]
                == text[text_start : text_start + max_length]
            )
            length = max_length if is_equal.all() else int(is_equal.argmin())
            if length >= search_length:
                matches.append(Tile(item_start, text_start, length))
    return matches
