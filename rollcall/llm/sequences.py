"""Array helpers for hashing, sliding minima, runs and spans within a single text."""

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

Span = tuple[int, int]


def word_hashes(words: Sequence[bytes | str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``length`` codes, computed by prefix doubling."""
    hashes = codes.astype(np.uint64, copy=False)
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        mixed = hashes[:-step] * np.uint64(GOLDEN_RATIO_64 + 2 * covered)
        mixed ^= mixed >> np.uint64(29)
        hashes = mixed + hashes[step:]
        covered = covered + step
    return (hashes * np.uint64(GOLDEN_RATIO_64)).view(np.int64)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_runs(values: np.ndarray) -> list[Span]:
    """Return the start and exclusive end of each maximal run of equal, truthy values."""
    if not values.any():
        return []
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return [
        (start, end) for start, end in zip(boundaries, boundaries[1:]) if values[start]
    ]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def slices_outside_spans(tokens: Sequence, spans: Sequence[Span]) -> list[Sequence]:
    """Return the slices of ``tokens`` before, between and after the sorted ``spans``."""
    boundaries = [0, *(offset for span in spans for offset in span), len(tokens)]
    return [tokens[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
