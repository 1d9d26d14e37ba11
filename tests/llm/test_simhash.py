"""Tests that SimHash fingerprints and near-duplicate groups match an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rollcall.llm import queries
from rollcall.llm.golay import (
    CHECK_BITS,
    ERROR_PATTERNS,
    WORD_BITS,
    compute_fuzzy_keys,
    compute_syndromes,
)
from rollcall.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import documents, make_edge_case_records, prose, stored
from tests.support import to_multiset, rows


def reference_simhash(text):
    lowered = "".join(
        char.lower() if "A" <= char <= "Z" else char for char in text or ""
    )
    words = lowered.encode().split()
    shingles = [words[start : start + 3] for start in range(len(words) - 2)] or [words]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), 42)
        for shingle in shingles
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_pairs(fingerprints, distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_duplicate_groups(records):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in records]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_hamming_pairs(distinct_fingerprints)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_golay_code_is_perfect():
    min_weights = np.bitwise_count(ERROR_PATTERNS[:, 0])

    assert np.bincount(min_weights).tolist() == [1, 23, 253, 1771]
    assert (
        compute_syndromes(ERROR_PATTERNS) == np.arange(1 << CHECK_BITS)[:, None]
    ).all()
    assert [len(set(patterns)) for patterns in ERROR_PATTERNS] == np.where(
        min_weights == 3, 6, 1
    ).tolist()


def test_words_one_bit_apart_share_a_codeword_nearest_to_one_of_them():
    words = np.random.default_rng(1).integers(0, 1 << WORD_BITS, 5000)

    def build_key_map(values):
        positions, codewords, is_nearest = compute_fuzzy_keys(values)
        return dict(zip(zip(positions.tolist(), codewords.tolist()), is_nearest))

    original_keys = build_key_map(words)
    for bit in range(WORD_BITS):
        flipped_keys = build_key_map(words ^ 1 << bit)
        assert len(
            {
                key[0]
                for key in original_keys.keys() & flipped_keys
                if original_keys[key] or flipped_keys[key]
            }
        ) == len(words)


def test_simhash_matches_reference_for_short_texts_long_texts_and_bit_ties():
    for text in ["", "One", "ÄB\x0bcD", "a b c d", "x " * 70_000, prose(1, 300)]:
        assert simhash(text.encode()) == to_signed_int64(reference_simhash(text))


def test_finds_all_pairs_within_hamming_distance_three(spark):
    rng = random.Random(1)
    bit_flips = [bits for count in (1, 2, 3) for bits in combinations(range(64), count)]
    bit_flips += [rng.sample(range(64), 4) for _ in range(2000)]
    base_fingerprints = [rng.getrandbits(64) for _ in bit_flips]
    pairs = [
        (to_signed_int64(base), to_signed_int64(base ^ sum(1 << bit for bit in bits)))
        for base, bits in zip(base_fingerprints, bit_flips)
    ]
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for pair in pairs for fingerprint in pair], "fingerprint long"
    )

    actual = set(map(frozenset, rows(find_near_duplicate_edges(fingerprints_df))))

    assert actual == set(map(frozenset, pairs[:-2000]))


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 2048), (3, 24), (1, 24)])
def test_dense_cluster_components_match_all_pairs_reference(
    spark, distance, bucket_size
):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 26)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(variable_bits, 5)) for _ in range(700)
    ]
    fingerprints = {to_signed_int64(centre ^ mask) for mask in flip_masks}
    fingerprints |= {value ^ 1 << 9 for value in list(fingerprints)[:50]}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )

    edges = rows(find_near_duplicate_edges(fingerprints_df, distance, bucket_size))

    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, distance)
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="distances"):
        find_near_duplicate_edges(spark.range(1).toDF("fingerprint"), 4)


@pytest.mark.parametrize(
    "records", [make_edge_case_records(), []], ids=["odd", "empty"]
)
def test_handles_edge_cases_and_empty_input(spark, records):
    docs_df = documents(spark, records)
    expected = [
        (doc_id, to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in reference_duplicate_groups(records)
    ]

    deduplicated_df = drop_near_duplicates(docs_df)

    assert rows(near_duplicate_groups(docs_df)) == to_multiset(expected)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == to_multiset(
        (group_id,) for _, group_id in {row[1:] for row in expected}
    )


def test_query_matches_all_pairs_reference(spark, small_dir):
    expected = list(
        reference_duplicate_groups(stored(small_dir, "documents", "doc_id", "text"))
    )

    actual = rows(queries.near_duplicates(spark, small_dir))

    assert actual == to_multiset(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
