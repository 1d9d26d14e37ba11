"""Tests that byte- and word-level substring deduplication match brute force under any sharding."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import queries
from rollcall.llm.repeated_bytes import (
    PASSAGE_BYTES,
    common_prefix_lengths,
    remove_repeated_bytes,
    sort_rotations,
)
from rollcall.llm.repeated_words import SuffixAutomaton, remove_repeated_passages
from rollcall.llm.routing import CHUNK_SCHEMA, ShardingConfig, map_salted_shards
from rollcall.llm.statements import REPEATED_PASSAGES_SQL
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    query_documents,
    prose,
    stored,
)
from tests.support import to_multiset, dicts, rows

TINY_SHARDING = ShardingConfig(block_windows=150, lane_bytes=1500)


def reference_byte_dedup(records, window_size):
    encoded_texts = {record: (record[1] or "").encode() for record in records}
    window_counts = Counter(
        data[start : start + window_size]
        for data in encoded_texts.values()
        for start in range(len(data) - window_size + 1)
    )
    for record in records:
        data = encoded_texts[record]
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = True
        n_spans = int(
            np.count_nonzero(np.diff(removed_mask.astype(int), prepend=0) == 1)
        )
        yield record[0], len(data), n_spans, np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def reference_word_dedup(records, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(records), key=lambda record: (record[0] is None, record[0] or 0)
    ):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        deduplicated = b" ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_indices),
            deduplicated.decode(),
        )
    return [results[record] for record in records]


def summarize_removed_bytes(result_df):
    return to_multiset(
        (row["doc_id"], row["n_bytes"], len(row["removed"]), row["kept"])
        for row in dicts(result_df)
    )


def make_overlapping_records():
    """Build records with exact duplicates, chained edits, a shared passage and internal repeats."""
    rng, passage = random.Random(1), prose(1, 14)
    texts = [prose(2, 90)] * 12 + [
        "a" * 700,
        "ab " * 300,
        prose(3, 30) + " " + prose(3, 30),
    ]
    for seed in range(10, 50):
        words = rng.choice(texts[:12] + texts[15:]).split()
        words[rng.randrange(len(words))] = rng.choice("xyz")
        texts.append(rng.choice(" \n\t").join(words))
        texts.append(f"{prose(seed, 9)} {passage} {prose(seed % 7, 9)}")
    return list(zip(rng.sample(range(500), len(texts)), texts))


@given(st.text("abc", min_size=1, max_size=60), st.integers(1, 40))
def test_interval_expansion_computes_common_prefix_lengths_up_to_limit(text, limit):
    symbols = np.frombuffer(text.encode(), np.uint8)

    order = sort_rotations(symbols, limit)
    actual = common_prefix_lengths(symbols[order - 1], limit)

    prefixes = [(text * (limit + 1))[start : start + limit] for start in order]
    assert prefixes == sorted(prefixes)
    assert actual.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


@given(st.lists(st.text("ab", max_size=20), max_size=4), st.text("abc", max_size=30))
def test_suffix_automaton_returns_longest_match_at_each_word(passages, query):
    def longest_match_length(text, end, indexed_passages):
        return max(
            size
            for size in range(end + 1)
            if text[end - size : end] in "|".join(indexed_passages)
        )

    automaton = SuffixAutomaton()
    for index, passage in enumerate(passages):
        assert automaton.add(passage) == [
            longest_match_length(passage, end, [*passages[:index], passage[: end - 1]])
            for end in range(1, len(passage) + 1)
        ]
    expected = [
        longest_match_length(query, end, passages) for end in range(1, len(query) + 1)
    ]
    assert automaton.match(query) == expected


def test_repeat_must_reach_minimum_length_within_one_document(spark):
    text = prose(1, 200).encode("ascii", "ignore").decode()
    long, short = text[:400], text[500:899]
    records = [
        (1, f"<{long}>"),
        (2, f"[{long}]"),
        (3, f"<{short}"),
        (4, f"[{short}"),
        (5, "!"),
    ]

    rows_by_id = {
        row["doc_id"]: row
        for row in dicts(remove_repeated_bytes(documents(spark, records)))
    }

    assert (
        rows_by_id[1]["removed"]
        == rows_by_id[2]["removed"]
        == [{"start": 1, "end": 401}]
    )
    assert (rows_by_id[1]["kept"], rows_by_id[2]["kept"]) == (b"<>", b"[]")
    assert rows_by_id[3]["removed"] == rows_by_id[4]["removed"] == []


def test_keeps_first_occurrence_of_repeated_passage(spark):
    twenty_words = prose(1, 20)
    nineteen_words = prose(2, 19)
    records = [
        (7, f"c {twenty_words}\nd {nineteen_words} e"),
        (3, f"a {twenty_words} b {nineteen_words}"),
    ]

    actual = dicts(
        remove_repeated_passages(documents(spark, records)).orderBy("doc_id")
    )

    assert [row["removed"] for row in actual] == [[], [{"start": 1, "end": 21}]]
    assert actual[1]["text"] == f"c d {nineteen_words} e"


@pytest.mark.parametrize("sharding", [ShardingConfig(), TINY_SHARDING])
def test_byte_dedup_is_independent_of_sharding(spark, sharding):
    records = make_overlapping_records()

    result_df = remove_repeated_bytes(documents(spark, records), 60, sharding)

    assert summarize_removed_bytes(result_df) == to_multiset(
        reference_byte_dedup(records, 60)
    )


@pytest.mark.parametrize(
    ("sharding", "broadcast"),
    [(ShardingConfig(), 10**6), (TINY_SHARDING, 0), (TINY_SHARDING, 700)],
)
def test_passage_dedup_is_independent_of_sharding_and_broadcast(
    spark, sharding, broadcast
):
    records = make_overlapping_records()

    result_df = remove_repeated_passages(
        documents(spark, records), 12, sharding, broadcast
    )

    assert rows(result_df.drop("removed")) == to_multiset(
        reference_word_dedup(records, 12)
    )


def test_skewed_shard_is_salted_into_bounded_groups_starting_with_reference_chunk(
    spark,
):
    chunks_df = spark.createDataFrame(
        [(1, doc_id == 0, doc_id, 0, 0, b"x" * 100) for doc_id in range(3001)],
        CHUNK_SCHEMA,
    )

    def summarize_groups(groups):
        for group in groups:
            yield group[0].doc, 0, 0, len(group), None

    summaries = dicts(
        map_salted_shards(
            chunks_df, summarize_groups, ShardingConfig(lane_bytes=10_000)
        )
    )

    assert [summary["doc"] for summary in summaries] == [0] * 30
    assert sum(summary["end"] - 1 for summary in summaries) == 3000
    assert max(summary["end"] for summary in summaries) < 150


@pytest.mark.parametrize(
    "records", [make_edge_case_records(), []], ids=["odd", "empty"]
)
def test_handles_edge_cases_and_empty_input(spark, records):
    docs_df = documents(spark, records)

    assert summarize_removed_bytes(remove_repeated_bytes(docs_df)) == to_multiset(
        reference_byte_dedup(records, 400)
    )
    assert rows(remove_repeated_passages(docs_df).drop("removed")) == to_multiset(
        reference_word_dedup(records, 20)
    )


def test_queries_match_brute_force_reference(spark, small_dir):
    records = stored(small_dir, "documents", "doc_id", "text")

    result_df = queries.repeated_bytes(spark, small_dir)

    doc_ids_by_window = defaultdict(set)
    for doc_id, text in records:
        words = (text or "").split()
        for start in range(len(words) - 50):
            doc_ids_by_window[" ".join(words[start : start + 51])].add(doc_id)
    shared_window_ids = set().union(
        *(doc_ids for doc_ids in doc_ids_by_window.values() if len(doc_ids) > 1)
    )
    repeated_bytes_ids = {
        doc_id
        for doc_id, _, n_spans, _ in reference_byte_dedup(records, PASSAGE_BYTES)
        if n_spans
    }
    assert (
        shared_window_ids
        <= {row["doc_id"] for row in dicts(result_df) if row["has_repeat"]}
        <= repeated_bytes_ids
    )
    assert rows(result_df.drop("has_repeat")) == to_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            n_spans,
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, deduplicated in reference_byte_dedup(records, 400)
    )
    assert rows(queries.repeated_passages(spark, small_dir)) == rows(
        query_documents(small_dir, REPEATED_PASSAGES_SQL)
    )
