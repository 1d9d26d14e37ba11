"""Benchmark contamination criteria, and an inverted index of seed n-grams to find leaked items."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rollcall.llm.tiling import greedy_string_tiling, karp_rabin_hashes
from rollcall.operators.rowwise import Rows

WORD_PATTERN = re.compile(r"\w+")
# Thai, Lao, Myanmar, Khmer, kana, and CJK ideographs.
UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]"
)


class BenchmarkItem(NamedTuple):
    """A tokenized benchmark item, with the offsets of boilerplate seeds shared by many items."""

    item_id: int | None
    words: list[str]
    stock_starts: list[int]

    def own_words(self, seed_length: int) -> np.ndarray:
        """Return a mask of the non-boilerplate words, or of all words if all are boilerplate."""
        mask = np.ones(len(self.words), bool)
        mask[np.array(self.stock_starts, int)[:, None] + np.arange(seed_length)] = False
        return mask if mask.any() else ~mask


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds that decide whether a benchmark item has leaked into a text.

    An item has leaked if tiles (matching word runs) of at least ``min_match`` words cover
    ``min_coverage`` of it. They must also cover ``min_words`` words, or all of a shorter item,
    since small overlaps occur by chance. A single tile of ``long_match`` words is a leak regardless
    of item length. Items shorter than ``min_match`` words must match in full, and items shorter
    than ``min_item_words`` are skipped.

    Boilerplate (phrases such as instructions that occur in more than ``max_sharing_items`` distinct
    items) does not count toward coverage, unless the item contains nothing else.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 10
    long_match: int = 50
    min_item_words: int = 3
    max_sharing_items: int = 10

    def is_too_short(self, item: str) -> bool:
        """Return whether an item has too few words to be checked."""
        return len(tokenize(item)) < max(self.min_item_words, 1)

    def words_needed(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of covered words for each item length."""
        return np.maximum(
            np.ceil(self.min_coverage * lengths), lengths.clip(max=self.min_words)
        )


class Postings:
    """Posting lists of start offsets for seeds of one length, sorted by seed hash."""

    def __init__(self, token_ids: np.ndarray, starts: np.ndarray, length: int):
        hashes = karp_rabin_hashes(token_ids, length)
        self.length = length
        self.starts = starts[np.argsort(hashes[starts])]
        self.seeds, offsets = np.unique(hashes[self.starts], return_index=True)
        self.firsts = np.append(offsets, len(starts))

    def spanned_by(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the indexed word positions covered by seeds that also occur in ``token_ids``."""
        hashes = karp_rabin_hashes(token_ids, self.length)
        indices = np.searchsorted(self.seeds, hashes)
        in_bounds = indices < len(self.seeds)
        matched = indices[in_bounds][
            self.seeds[indices[in_bounds]] == hashes[in_bounds]
        ]
        if not len(matched):
            return matched
        postings = [
            self.starts[self.firsts[seed] : self.firsts[seed + 1]]
            for seed in set(matched)
        ]
        return np.unique(np.concatenate(postings)[:, None] + np.arange(self.length))


class SeedIndex:
    """A block of benchmark items as token IDs, indexed by seeds with non-boilerplate words."""

    def __init__(self, items: list[BenchmarkItem], rule: ContaminationRule):
        self.rule = rule
        self.item_ids = [item.item_id for item in items]
        self.numbers = {}
        self.items = [self._learn(item.words) for item in items]
        self.own = [item.own_words(rule.min_match) for item in items]
        self.needed = rule.words_needed(
            np.array([content_mask.sum() for content_mask in self.own])
        )
        lengths = np.array([len(item) for item in self.items])
        self.owners, self.is_own = np.repeat(np.arange(len(items)), lengths), np.hstack(
            self.own
        )

        self.postings, seed_lengths = [], lengths.clip(max=rule.min_match)[self.owners]
        for length in np.unique(seed_lengths).tolist():
            has_content = sliding_window_view(
                self.is_own & (seed_lengths == length), length
            ).any(1)
            in_one_item = self.owners[: len(has_content)] == self.owners[length - 1 :]
            starts = np.flatnonzero(has_content & in_one_item)
            self.postings.append(Postings(np.hstack(self.items), starts, length))

    def leaks(self, text: str) -> Rows:
        """Yield the ID, coverage and tiles of each item that has leaked into ``text``."""
        words, rule = tokenize(text), self.rule
        token_ids = np.fromiter(
            map(self.numbers.get, words, repeat(0)), np.int64, len(words)
        )
        for candidate in self._candidates(token_ids):
            item, content_mask = self.items[candidate], self.own[candidate]
            tiles = greedy_string_tiling(
                item, token_ids, min(rule.min_match, len(item))
            )
            if sum(tile.length for tile in tiles) < min(rule.min_words, len(item)):
                continue
            covered = [
                int(content_mask[start : start + length].sum())
                for start, _, length in tiles
            ]
            if (
                max(covered, default=0) >= rule.long_match
                or sum(covered) >= self.needed[candidate]
            ):
                yield self.item_ids[candidate], sum(
                    covered
                ) / content_mask.sum(), sorted(tiles)

    def has_leak(self, text: str) -> bool:
        """Return whether any item has leaked into ``text``."""
        return any(self.leaks(text))

    def _learn(self, words: list[str]) -> np.ndarray:
        vocab = self.numbers
        return np.array(
            [vocab.setdefault(word, len(vocab) + 1) for word in words], np.int64
        )

    def _candidates(self, token_ids: np.ndarray) -> Iterator[int]:
        """Yield the indices of items whose matching seeds cover enough non-boilerplate words.

        Seed coverage is an upper bound on tile coverage, so no leak is missed.
        """
        for postings in self.postings:
            if len(positions := postings.spanned_by(token_ids)):
                item_indices = self.owners[positions[self.is_own[positions]]]
                items, counts = np.unique(item_indices, return_counts=True)
                yield from items[
                    counts >= self.needed[items].clip(max=self.rule.long_match)
                ]


def tokenize(text: str) -> list[str]:
    """Split text into case-folded words. In scripts without spaces, each character is a word."""
    return WORD_PATTERN.findall(
        (
            text if text.isascii() else UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)
        ).casefold()
    )
