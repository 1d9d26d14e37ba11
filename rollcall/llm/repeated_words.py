"""Exact passage deduplication using matching statistics on suffix automata.

The corpus is matched against itself: a *reference shard* is the text in one block of a document
that may recur later. A suffix automaton (Blumer et al., 1985) is built for each shard, and later
text is streamed through it to find the longest match ending at each word.

Streaming every document through every automaton would be quadratic, so text is only matched against
the shard it is routed to. The automata of hot shards are broadcast, up to a fixed size, and their
text is matched map-side. Every other shard is replicated only to the tasks that need it, so the
data collected to the driver never exceeds that size, regardless of corpus size.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, starmap
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length, when

from rollcall.llm.routing import (
    MATCH_SCHEMA,
    Chunk,
    ShardingConfig,
    WindowConfig,
    map_salted_shards,
    with_repeats,
)
from rollcall.llm.sequences import merge_spans, slices_outside_spans, word_hashes
from rollcall.operators.rowwise import Rows, map_rows

MIN_WORDS = 20
BROADCAST_SHARDS = 256
BROADCAST_TEXT_BYTES = 1 << 19
RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text string"
)


@dataclass
class SuffixAutomaton:
    """A word-level suffix automaton that recognizes every substring of the added passages."""

    edges: list[dict] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    last: int = 0

    def add(self, words: Sequence[Hashable]) -> list[int]:
        """Add a passage and return the length of the longest earlier match ending at each word."""
        match_lengths = [
            min(self._extend(word), count) for count, word in enumerate(words, 1)
        ]
        self._extend(None)
        return match_lengths

    def match(self, words: Sequence[Hashable]) -> list[int]:
        """Return the length of the longest match in any added passage ending at each word."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        match_lengths, state, length = [], 0, 0
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                length = lengths[state]
            state = edges[state].get(word, 0)
            length = length + 1 if state else 0
            match_lengths.append(length)
        return match_lengths

    def _extend(self, word: Hashable) -> int:
        edges = self.edges
        links = self.links
        lengths = self.lengths
        state = self.last
        self.last = new_state = self._new_state({}, 0, lengths[state] + 1)
        while state >= 0 and word not in edges[state]:
            edges[state][word] = new_state
            state = links[state]
        if state < 0:
            return 0
        target = links[new_state] = edges[state][word]
        if lengths[target] > lengths[state] + 1:
            clone = self._new_state(
                dict(edges[target]), links[target], lengths[state] + 1
            )
            links[target] = links[new_state] = clone
            while state >= 0 and edges[state][word] == target:
                edges[state][word] = clone
                state = links[state]
        return lengths[links[new_state]]

    def _new_state(self, edges: dict, link: int, length: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.edges) - 1


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    sharding: ShardingConfig = ShardingConfig(),
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by document id
    and then by start position, and the first one is kept. Returns ``doc_id``, ``n_words``,
    ``n_removed``, the maximal ``removed`` spans (zero-based word offsets, end exclusive) and the
    ``text`` of the remaining words, joined by single spaces.

    Nothing is removed from texts that are null, empty or shorter than ``min_words``. Duplicate rows
    with the same id count as one document; different texts with the same id are ordered by hash.
    Long texts are searched in full, in overlapping blocks, and empty input returns no rows.
    ``broadcast_text_bytes`` limits the text indexed by the broadcast automata, whose size is linear
    in that text.
    """
    window_config = WindowConfig(
        min_words, (ceil(min_words * 0.4),), bytes.split, word_hashes, b" ".join
    )

    def match_salt_groups(salt_groups: Iterator[list[Chunk]]) -> Rows:
        for salt_group in salt_groups:
            automaton = SuffixAutomaton()
            for chunk in salt_group:
                yield from _match_chunk(chunk, automaton, window_config)

    def match_chunks(chunks_df: DataFrame) -> DataFrame:
        automata = _build_hot_shard_automata(chunks_df, broadcast_text_bytes)
        broadcast_automata = chunks_df.sparkSession.sparkContext.broadcast(automata)

        def match_map_side(rows: Rows) -> Rows:
            for chunk in starmap(Chunk, rows):
                yield from _match_chunk(
                    chunk,
                    SuffixAutomaton(**broadcast_automata.value[chunk.shard]),
                    window_config,
                )

        use_broadcast = col("shard").isin(list(automata)) & ~col("is_reference")
        map_side_df = map_rows(
            chunks_df.filter(use_broadcast), match_map_side, MATCH_SCHEMA
        )
        return map_side_df.union(
            map_salted_shards(
                chunks_df.filter(~use_broadcast), match_salt_groups, sharding
            )
        )

    def remove_spans(rows: Rows) -> Rows:
        for doc_id, data, repeats in rows:
            words = data.split()
            removed = merge_spans(repeats)
            kept_words = list(chain.from_iterable(slices_outside_spans(words, removed)))
            yield doc_id, len(words), len(words) - len(kept_words), removed, b" ".join(
                kept_words
            )

    return map_rows(
        with_repeats(docs, window_config, match_chunks, sharding),
        remove_spans,
        RESULT_SCHEMA,
    )


def _build_hot_shard_automata(
    chunks_df: DataFrame, max_text_bytes: int
) -> dict[int, dict]:
    """Build automata for the shards with the most text to match; return their fields by shard."""
    chunk_bytes = octet_length("data")
    is_reference = col("is_reference")
    hot_shards = (
        chunks_df.groupBy("shard")
        .agg(
            F.sum(when(is_reference, chunk_bytes)).alias("indexed"),
            F.sum(when(~is_reference, chunk_bytes)).alias("streamed"),
        )
        .dropna()
        .orderBy(desc("streamed"), "shard")
        .take(BROADCAST_SHARDS)
    )
    selected_shards = []
    remaining_bytes = max_text_bytes
    for shard, indexed_bytes, _ in hot_shards:
        if indexed_bytes <= remaining_bytes:
            selected_shards.append(shard)
            remaining_bytes -= indexed_bytes

    reference_chunks = chunks_df.filter(
        is_reference & col("shard").isin(selected_shards)
    ).collect()
    automata = defaultdict(SuffixAutomaton)
    for chunk in reference_chunks:
        automata[chunk.shard].add(bytes(chunk.data).split())
    return {shard: vars(automaton) for shard, automaton in automata.items()}


def _match_chunk(
    chunk: Chunk, automaton: SuffixAutomaton, window_config: WindowConfig
) -> Rows:
    """Add a reference chunk to the automaton, or match a later chunk against it.

    A later window missing from the reference is left unresolved, since another later chunk may
    contain it.
    """
    match_fn = automaton.add if chunk.is_reference else automaton.match
    match_lengths = np.array(match_fn(chunk.data.split())[window_config.length - 1 :])
    is_repeated = match_lengths >= window_config.length
    return chunk.verdicts(
        window_config, is_repeated, ~is_repeated & (not chunk.is_reference)
    )
