"""SimHash near-duplicate detection, with an exact Hamming-distance search using Golay keys.

A fingerprint is split into three segments. If two fingerprints differ in at most three bits, either

- one segment is equal and another differs in at most one bit, or
- each segment differs in one bit, so that half of the second and half of the third are equal.

Each case is a *layout*: a set of bits that must match exactly, and a segment that is fuzzy-hashed
to its nearby Golay codewords. This gives ten layouts with keys of at least 32 bits, and every
near-duplicate pair shares a key. Fingerprints are bucketed by key and verified within each bucket.

Fingerprints are deduplicated first, oversized buckets are split, and each bucket emits a spanning
forest instead of all pairs, so no step is quadratic in the size of a group.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    bit_and,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from rollcall.llm.golay import compute_fuzzy_keys
from rollcall.llm.tables import (
    DOC_KEY,
    join_with_auto_broadcast,
    select_with_doc_key,
    row_struct,
    text_or_empty,
)
from rollcall.operators.components import connected_components, with_component
from rollcall.operators.rowwise import Rows, map_rows
from rollcall.operators.skew import skew_aware_join
from rollcall.sources.scratch import materialize

SHINGLE_WORDS = 3
SHINGLE_SEED = 42
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 2048
SHINGLE_BATCH_SIZE = 1 << 16
SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and the ``component_id`` of its group.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance`` (up to
    three). A group is a connected component, labeled with its smallest ID, or null if all its IDs
    are null. Null texts and texts without words have fingerprint zero and are grouped like any
    other. ``max_bucket_size`` limits the work per key and does not affect the result.
    Long texts are not truncated, and empty input returns no rows.
    """
    members = _assign_groups(docs, shingle_words, max_distance, max_bucket_size)
    return members.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest ID and preserving all columns."""
    members = _assign_groups(docs, shingle_words, max_distance, MAX_BUCKET_SIZE)
    is_first = struct(*DOC_KEY) == struct(*(f"first.{name}" for name in DOC_KEY))
    doc_counts = members.groupBy(*DOC_KEY, is_first.alias("is_first")).count()
    # Most documents are kept as is, so join against only the duplicates.
    duplicates = materialize(doc_counts.filter(~col("is_first") | (col("count") > 1)))
    rows = select_with_doc_key(docs, row_struct())
    tied_keys = duplicates.filter("is_first").select(*DOC_KEY)
    deduplicated = join_with_auto_broadcast(
        rows, duplicates.select(*DOC_KEY), DOC_KEY, "left_anti"
    )
    if not tied_keys.isEmpty():
        canonical_row = min_by("row", to_json(col("row").dropFields("text"))).alias(
            "row"
        )
        deduplicated = deduplicated.union(
            join_with_auto_broadcast(rows, tied_keys, DOC_KEY, "left_semi")
            .groupBy(*DOC_KEY)
            .agg(canonical_row)
        )
    return deduplicated.select("row.*")


def simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed SimHash of UTF-8 text: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = data.lower().split()
    num_shingles = max(len(words) - shingle_words + 1, bool(words))
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        hashes = b"".join(
            xxhash.xxh64_digest(
                b" ".join(words[start : start + shingle_words]), SHINGLE_SEED
            )
            for start in range(
                batch_start, min(num_shingles, batch_start + SHINGLE_BATCH_SIZE)
            )
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(node, neighbour)`` edges between distinct near-duplicate fingerprints.

    The edges yield the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE}")
    if max_bucket_size < 2**MAX_DISTANCE:
        raise ValueError(
            f"buckets cannot be split below {2**MAX_DISTANCE} fingerprints"
        )

    def verify_buckets(buckets: Rows) -> Rows:
        for (members,) in buckets:
            yield from _spanning_forest(np.array(members), max_distance)

    entries = fingerprints.mapInArrow(
        _golay_entries, "fingerprint long, layout byte, key long, is_nearest boolean"
    ).select(xxhash64("layout", "key").alias("bucket"), "fingerprint", "is_nearest")
    edge_dfs = []
    while True:
        buckets = materialize(_candidate_buckets(entries))
        is_oversized = col("size") > max_bucket_size
        members = (
            skew_aware_join(
                entries, buckets.filter(~is_oversized), ["bucket"], "left_semi"
            )
            .groupBy("bucket")
            .agg(sort_array(collect_list("fingerprint")).alias("members"))
        )
        edge_dfs.append(
            map_rows(
                members.drop("bucket"), verify_buckets, "node long, neighbour long"
            )
        )
        if buckets.filter(is_oversized).isEmpty():
            return reduce(DataFrame.union, edge_dfs).distinct()
        entries = materialize(
            _split_buckets(
                skew_aware_join(entries, buckets.filter(is_oversized), ["bucket"])
            )
        )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's ID and fingerprint, and the key and ID of its group's ``first`` row."""

    def fingerprint_texts(rows: Rows) -> Rows:
        for *ids, data in rows:
            yield *ids, simhash(data, shingle_words)

    texts = select_with_doc_key(
        docs, "doc_id", text_or_empty().cast("binary").alias("data")
    )
    schema = "doc long, text_hash long, doc_id long, fingerprint long"
    fingerprints = materialize(map_rows(texts, fingerprint_texts, schema))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        )
    )
    edges = find_near_duplicate_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, max_bucket_size
    )
    labeled = materialize(
        with_component(
            distinct_fingerprints, connected_components(edges), "fingerprint"
        )
    )
    representatives = labeled.groupBy("component").agg(F.min("first").alias("first"))
    return skew_aware_join(
        fingerprints,
        skew_aware_join(labeled.drop("first"), representatives, ["component"]),
        ["fingerprint"],
    )


def _layouts() -> Iterator[tuple[range, int]]:
    """Yield each layout's fuzzy segment and the mask of bits that must match exactly."""

    def to_mask(*bit_ranges: range) -> int:
        return sum(1 << bit for bit_range in bit_ranges for bit in bit_range)

    for fuzzy, exact in permutations(SEGMENTS, 2):
        yield fuzzy, to_mask(exact)
    for halves in product(*((segment[::2], segment[1::2]) for segment in SEGMENTS[1:])):
        yield SEGMENTS[0], to_mask(*halves)


def _golay_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for layout, (fuzzy, exact_mask) in enumerate(_layouts()):
            segments = fingerprints >> fuzzy.start & (1 << len(fuzzy)) - 1
            positions, codewords, is_nearest = compute_fuzzy_keys(segments)
            entry_fingerprints = fingerprints[positions]
            yield pa.record_batch(
                {
                    "fingerprint": entry_fingerprints,
                    "layout": np.full(len(entry_fingerprints), layout, np.int8),
                    "key": entry_fingerprints & np.uint64(exact_mask).view(np.int64)
                    | codewords << fuzzy.start,
                    "is_nearest": is_nearest,
                }
            )


def _candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return the buckets that may contain an edge, with their ``size`` and ``varying`` bits.

    Every near-duplicate pair shares the bucket of the nearest codeword of one of the two, so
    buckets without an ``is_nearest`` entry can be skipped.
    """
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    return (
        entries.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            varying_bits.alias("varying"),
            F.max("is_nearest").alias("met"),
        )
        .filter((col("size") > 1) & col("met"))
        .drop("met")
    )


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Assign a bucket's varying bits round-robin to four masks and rebucket by each masked value.

    By the pigeonhole principle, three differing bits leave at least one masked value equal, so
    every near-duplicate pair still shares a bucket.
    """
    num_masks = MAX_DISTANCE + 1

    def assign_bit(masks: Column, bit_idx: Column) -> Column:
        bit = call_function("shiftleft", lit(1).cast("long"), bit_idx)
        varying_bit = col("varying").bitwiseAND(bit)
        rotated_masks = array_append(
            F.slice(masks, 2, num_masks - 1), masks[0].bitwiseOR(varying_bit)
        )
        return when(varying_bit == 0, masks).otherwise(rotated_masks)

    empty_masks = array_repeat(lit(0).cast("long"), num_masks)
    mask = explode(aggregate(sequence(lit(0), lit(63)), empty_masks, assign_bit))
    bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return entries.withColumn("mask", mask).select(
        bucket.alias("bucket"), "fingerprint", "is_nearest"
    )


def _spanning_forest(members: np.ndarray, max_distance: int) -> Rows:
    """Yield edges from the first member of each connected component in a bucket to the rest."""
    bits = members.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    unvisited = np.count_nonzero(adjacency, axis=1) > 1
    while unvisited.any():
        root = unvisited.argmax()
        unvisited[root], frontier = False, [root]
        while len(
            frontier := np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        ):
            unvisited[frontier] = False
            yield from (
                (int(members[root]), member) for member in members[frontier].tolist()
            )
